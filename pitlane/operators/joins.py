"""Joins the DataFrame API does not spell directly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane import context

#: Parts of an even task's share of the rows; a value with more rows than one is dealt to several tasks.
HOT_PARTS = 16


def join_on_key(left: DataFrame, right: DataFrame, key: str, how: str = "inner",
                left_alias: str = "l", right_alias: str = "r") -> DataFrame:
    """Join on a column both sides share and keep both key columns.

    ``left.join(right, key)`` would merge the two key columns into one, which
    hides which side a row came from in outer joins; joining aliased sides on
    an expression keeps ``<left_alias>_<key>`` and ``<right_alias>_<key>``.
    """
    a = left.select(*[F.col(c).alias(f"{left_alias}_{c}") for c in left.columns])
    b = right.select(*[F.col(c).alias(f"{right_alias}_{c}") for c in right.columns])
    return a.join(b, a[f"{left_alias}_{key}"] == b[f"{right_alias}_{key}"], how)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of a column, left distributed (never collected)."""
    return df.select(column).distinct()


def will_be_broadcast(df: DataFrame) -> bool:
    """Whether Spark, by its own estimate of the size, sends the rows whole to every executor in a join."""
    most = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= most


def join_spread(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Inner join on a key of which a few values may hold most of the facts.

    A dimension that Spark broadcasts leaves the facts where they are. Otherwise
    the values with more than a small part of an even task's share of the rows
    are found by a count. Their facts are dealt to as many parts as they fill, and
    their dimension rows repeated for each part, so no task holds such a value whole.
    """
    if will_be_broadcast(dimension):
        return facts.join(dimension, key)
    tasks = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = context.checkpoint(facts.groupBy(key).count(), "rows-per-key")
    share = counts.agg(F.greatest(F.sum("count") / (HOT_PARTS * tasks), F.lit(1))).scalar()
    # At most HOT_PARTS values per task can be above this, however large the facts are.
    hot = F.broadcast(counts.filter(F.col("count") > share).select(key, F.ceil(F.col("count") / share).cast("int").alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = facts.join(hot, key, "left").withColumn("_part", F.pmod(F.xxhash64(*facts.columns), parts).cast("int")).drop("_parts")
    repeated = dimension.join(hot, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    return dealt.join(repeated, [key, "_part"]).drop("_part")
