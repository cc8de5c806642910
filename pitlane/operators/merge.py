"""Row-level changes as functions from the current rows to the next rows.

Parquet tables cannot be updated in place, so ``MERGE``, ``UPDATE`` and
``DELETE`` are expressed as DataFrame plans: an upsert is one full outer join
on the key with presence flags, so each side is shuffled once.

Rules (standard SQL ``MERGE``):

* NULL keys never match; no merge deletes.
* Two source rows matching one target row is an error; duplicate source rows
  that match nothing are all inserted.
* A NULL in a matched source row overwrites the target value.
* Columns left out of an insert are NULL; columns left out of an update keep
  their value. Values are cast to the target's column types.
* Assignments see the row as it was before the update; a NULL condition
  changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_S, _T = "__s_", "__t_"
_S_HERE, _T_HERE = "__s_present", "__t_present"
_S_COUNT = "__s_rows_per_key"
AMBIGUOUS = "MERGE_AMBIGUOUS: several source rows match one target row"


class AmbiguousMergeError(ValueError):
    """More than one source row matched the same target row."""


def source(column: str) -> Column:
    """The value of a source column inside merge assignments."""
    return F.col(_S + column)


def target(column: str) -> Column:
    """The value of a target column (before the update) inside merge assignments."""
    return F.col(_T + column)


def _pairs(keys: Sequence[str | tuple[str, str]]) -> list[tuple[str, str]]:
    return [(k, k) if isinstance(k, str) else (k[0], k[1]) for k in keys]


def check_single_match(target_df: DataFrame, source_df: DataFrame, keys: Sequence[str | tuple[str, str]]) -> None:
    """Raise if a target row would be matched by more than one source row.

    Only source keys seen twice are joined to the target, so the check is an
    aggregate of the source and a semi join of a (normally empty) remainder.
    """
    pairs = _pairs(keys)
    skeys = [s for _, s in pairs]
    repeated = (
        source_df.filter(reduce(lambda a, b: a & b, [F.col(s).isNotNull() for s in skeys]))
        .groupBy(*skeys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    )
    cond = reduce(lambda a, b: a & b, [target_df[t] == repeated[s] for t, s in pairs])
    clash = repeated.join(target_df, cond, "left_semi").limit(1).collect()
    if clash:
        raise AmbiguousMergeError(f"several source rows match one target row, e.g. key {clash[0].asDict()}")


def merge(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str | tuple[str, str]],
    update: Mapping[str, Column] | None,
    insert: Mapping[str, Column] | None,
    check: bool = True,
) -> DataFrame:
    """``MERGE INTO target USING source ON keys`` with update and insert assignments.

    ``keys`` holds column names shared by both sides, or (target, source)
    pairs. ``update`` / ``insert`` map target columns to expressions built
    with :func:`source` and :func:`target`; None disables that clause. The
    result has the target's columns and types. With ``check``, a target row
    matched by several source rows fails the job when the rows are computed
    (:data:`AMBIGUOUS`), without a separate pass over the data.
    """
    pairs = _pairs(keys)
    t = target_df.select(*[F.col(c).alias(_T + c) for c in target_df.columns], F.lit(True).alias(_T_HERE))
    s = source_df.select(*[F.col(c).alias(_S + c) for c in source_df.columns], F.lit(True).alias(_S_HERE))
    if check:
        # Rows per source key, counted on the partitioning the join needs anyway.
        s = s.withColumn(_S_COUNT, F.count(F.lit(1)).over(Window.partitionBy(*[_S + sk for _, sk in pairs])))
    cond = reduce(lambda a, b: a & b, [t[_T + tk] == s[_S + sk] for tk, sk in pairs])
    joined = t.join(s, cond, "full")
    both = F.col(_T_HERE).isNotNull() & F.col(_S_HERE).isNotNull()
    only_source = F.col(_T_HERE).isNull()
    if check:
        # A filter, not an output column, so that no projection of the result can skip the check.
        clash = both & (F.col(_S_COUNT) > 1)
        joined = joined.filter(F.when(clash, F.raise_error(F.lit(AMBIGUOUS))).otherwise(F.lit(True)))
    out = []
    for field in target_df.schema.fields:
        c = field.name
        value = F.col(_T + c)
        if update is not None and c in update:
            value = F.when(both, update[c]).otherwise(value)
        if insert is not None:
            value = F.when(only_source, insert.get(c, F.lit(None))).otherwise(value)
        out.append(value.cast(field.dataType).alias(c))
    kept = joined if insert is not None else joined.filter(F.col(_T_HERE).isNotNull())
    return kept.select(*out)


def upsert_all(target_df: DataFrame, source_df: DataFrame, keys: Sequence[str], check: bool = True) -> DataFrame:
    """Matched rows take every source column; new keys are inserted; other rows stay."""
    cols = {c: source(c) for c in target_df.columns}
    return merge(target_df, source_df, keys, update=cols, insert=cols, check=check)


def insert_missing(target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows unchanged, plus each source row whose key matches no target row."""
    fresh = source_df.join(target_df.select(*keys), list(keys), "left_anti")
    return target_df.unionByName(fresh.select(*target_df.columns))


def _same_key(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(lambda x, y: x & y, [a[k].eqNullSafe(b[k]) for k in keys])


def without_keys(target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The target rows whose key no source row has; a NULL key part matches NULL."""
    given = source_df.select(*keys).distinct()
    return target_df.join(given, _same_key(target_df, given, keys), "left_anti")


_KEY_OF, _STORED, _LAST = "__delivery_of_null_key", "__stored_copies", "__stored_from"


def apply_delivery(target_df: DataFrame, source_df: DataFrame, keys: Sequence[str], delivery: str, order: str = "file_date") -> DataFrame:
    """The target after one delivery's rows, also if it came before: in whole, corrected, in part or after newer ones.

    ``order`` names the column that holds the delivery of every row. A key
    stored from an earlier delivery takes the new row in each of its copies; two
    new rows for it are an error. A key stored from this delivery is replaced as
    a whole: copies of one row keep their number, different rows are all stored.
    A key stored from a later delivery stays. A key with a NULL part only matches
    rows of its own delivery.
    """
    columns = target_df.columns
    of_null = F.when(reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys]), F.col(order)).alias(_KEY_OF)
    stored, rows = target_df.select("*", of_null), source_df.select(*columns, of_null)
    match = [*keys, _KEY_OF]
    known = stored.groupBy(*match).agg(F.count(F.lit(1)).cast("int").alias(_STORED), F.max(order).alias(_LAST))
    key = Window.partitionBy(*match)
    content = F.xxhash64(*columns)
    rows = rows.withColumns({"__sent": F.count(F.lit(1)).over(key), "__alike": F.min(content).over(key) == F.max(content).over(key),
                             "__copy": F.row_number().over(key.orderBy(content))})
    joined = rows.join(known, _same_key(rows, known, match), "left").select(*(rows[c] for c in rows.columns), _STORED, _LAST)
    copies = (F.when(F.col(_LAST).isNull(), 1)
              .when(F.col(_LAST) > delivery, 0)
              .when((F.col(_LAST) < delivery) & (F.col("__sent") > 1), F.raise_error(F.lit(AMBIGUOUS)).cast("int"))
              .when(F.col("__alike"), F.when(F.col("__copy") == 1, F.col(_STORED)).otherwise(0))
              .otherwise(1))
    taken = joined.select(*columns, _KEY_OF, F.explode(F.array_repeat(F.lit(True), copies)).alias("__taken"))
    return without_keys(stored, taken, match).select(*columns).unionByName(taken.select(*columns))


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Rewrite columns of the rows where the condition is true; all assignments read the old row."""
    return df.withColumns({c: F.when(condition, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop the rows where the condition is true; a NULL condition keeps the row."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def repair_sentinels(df: DataFrame, replace: Mapping[str, object], drop_when_null: Sequence[str]) -> DataFrame:
    """Give missing values a sentinel, then delete rows missing a required value."""
    repaired = update_where(df, F.lit(True), {c: F.coalesce(F.col(c), F.lit(v)) for c, v in replace.items()})
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in drop_when_null])
    return delete_where(repaired, missing)
