"""Places in an order over a whole table, without sorting the table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.context import checkpoint


def numbered(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """``df`` with the place (from 1) of every row in the given order.

    The rows are dealt out by ranges of the order and stored, then counted per
    range; a row's place is that in its range plus the rows of all ranges before.
    Equal rows have neighbouring places.
    """
    part, before = f"{name} part", f"{name} before"
    dealt = checkpoint(df.repartitionByRange(*order).withColumn(part, F.spark_partition_id()), "ranges")
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(part).count().select(part, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(before))
    within = F.row_number().over(Window.partitionBy(part).orderBy(*order))
    return dealt.join(F.broadcast(sizes), part).withColumn(name, within + F.col(before)).drop(part, before)
