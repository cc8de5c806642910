"""Data-quality operators: duplicate keys, row profiles, reconciliations, summaries, orphans.

Each is a distributed aggregate or join; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur in more than one row, with ``rows`` = how many."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col("rows") > 1)


def partition_profile(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows per partition value (race, season, delivery)."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"))


def reconcile_counts(df: DataFrame, by: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Per group: ``raw_rows``, ``deduped_rows`` (distinct keys, a NULL part counting as a value) and ``removed``.

    Two aggregation levels, both partial: copies of one key collapse before
    the first shuffle, and groups collapse before the second.
    """
    per_key = df.groupBy(*by, *keys).agg(F.count(F.lit(1)).alias("_n"))
    totals = per_key.groupBy(*by).agg(
        F.sum("_n").cast("bigint").alias("raw_rows"), F.count(F.lit(1)).alias("deduped_rows")
    )
    return totals.withColumn("removed", F.col("raw_rows") - F.col("deduped_rows"))


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Five rows (count, mean, stddev, min, max) with one DOUBLE column per input column.

    One aggregate pass computes all statistics; ``stack`` turns the single row into five.
    """
    stats = {"count": F.count, "mean": F.avg, "stddev": F.stddev_samp, "min": F.min, "max": F.max}
    aggs = [fn(c).cast("double").alias(f"{name}__{i}") for name, fn in stats.items() for i, c in enumerate(cols)]
    one = df.agg(*aggs)
    parts = []
    for name in stats:
        parts.append(f"'{name}'")
        parts.extend(f"`{name}__{i}`" for i in range(len(cols)))
    names = ", ".join(["summary", *[f"`{c}`" for c in cols]])
    return one.selectExpr(f"stack({len(stats)}, {', '.join(parts)}) AS ({names})")


def missing_references(facts: DataFrame, refs: Mapping[str, tuple[str, DataFrame]]) -> DataFrame:
    """One row per fact and missing reference, labelled in ``missing``.

    ``refs`` maps a label to (fact column, frame of existing ids in column ``ref``).
    A NULL reference counts as missing. Each check is an anti join.
    """
    parts = []
    for label, (column, existing) in refs.items():
        lost = facts.join(existing, facts[column] == existing["ref"], "left_anti")
        parts.append(lost.withColumn("missing", F.lit(label)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
