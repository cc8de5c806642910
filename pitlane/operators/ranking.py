"""Ranking with ties (SQL ``rank``): ties share the lowest rank and leave a gap.

A window moves all rows of a group into one task, and without ``partitionBy``
the whole table. The ranks here instead cut the value range into buckets, rank
inside each bucket in parallel and add the number of rows in all better
buckets, which is a table with one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane import context


def rank_in_groups(df: DataFrame, groups: Sequence[str], orders: Sequence[Column], coarse: Column, name: str = "rank",
                   descending: bool = True) -> DataFrame:
    """Add ``name``: ``rank()`` within rows that share the group columns, without gathering a group in one task.

    ``coarse`` is a rounded form of what is ordered first (points by the
    dozen, the year of a date), NULL where that is NULL. Rows are ranked within
    their coarse value, and the sizes of all better ones in the group are added.
    The rows are stored first, as they are read twice.
    """
    parts = [*groups, "_coarse"]
    tagged = context.checkpoint(df.withColumn("_coarse", coarse), "to-rank")
    better = F.col("_coarse").desc_nulls_last() if descending else F.col("_coarse").asc_nulls_last()
    before = Window.partitionBy(*groups).orderBy(better).rowsBetween(Window.unboundedPreceding, -1)
    sizes = tagged.groupBy(*parts).count().select(
        *(F.col(c).alias(f"_at_{c}") for c in parts), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    local = tagged.withColumn("_local", F.rank().over(Window.partitionBy(*parts).orderBy(*orders)))
    here = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_at_{c}")) for c in parts])
    return local.join(sizes, here).select(*df.columns, (F.col("_local") + F.col("_before")).cast("int").alias(name))


def rank_over_all(df: DataFrame, value: str, name: str, descending: bool = True, buckets: int = 256) -> DataFrame:
    """Add ``name``: the rank of ``value`` over the whole frame, NULLs last.

    Buckets have equal width between the exact minimum and maximum, so the
    bucket of a value is a pure function of it: equal values share a bucket
    and every bucket only holds values better than those of later buckets.
    """
    v = F.col(value).cast("double")
    stats = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi"))
    lo, hi = stats.select("lo").scalar(), stats.select("hi").scalar()
    width = (hi - lo) / F.lit(float(buckets))
    distance = (hi - v) if descending else (v - lo)
    inner = F.least(F.floor(distance / F.when(width > 0, width).otherwise(F.lit(1.0))), F.lit(buckets - 1))
    bucket = F.when(v.isNull(), F.lit(buckets)).otherwise(inner).cast("int")

    tagged = df.withColumn("_bucket", bucket)
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_bucket")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .select("_bucket", "_offset")
    )
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    local = F.rank().over(Window.partitionBy("_bucket").orderBy(order))
    # offsets has at most buckets + 1 rows, a bound that does not grow with the data.
    return (
        tagged.withColumn("_local", local)
        .join(F.broadcast(offsets), "_bucket")
        .withColumn(name, (F.col("_local") + F.col("_offset")).cast("int"))
        .drop("_bucket", "_local", "_offset")
    )


def top_k_with_ties(df: DataFrame, value: str, k: int) -> DataFrame:
    """Rows whose descending rank of ``value`` is at most ``k``; ties can return more than ``k`` rows.

    A row's rank is at most ``k`` exactly when its value is at least the k-th
    largest value, which a bounded top-k finds without ranking everything.
    """
    kth = df.filter(F.col(value).isNotNull()).orderBy(F.col(value).desc()).limit(k).agg(F.min(value)).scalar()
    return df.filter(F.col(value) >= kth)


def first_rows(df: DataFrame, orders: Sequence[Column], n: int) -> DataFrame:
    """A bounded preview: the first ``n`` rows in the given order."""
    return df.orderBy(*orders).limit(n)
