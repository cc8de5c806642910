"""Ingestion: deliveries of raw files into the processed layer.

Dimensions (circuits, races, constructors, drivers) are replaced by each
delivery. Facts (results, pit stops, lap times, qualifying) are upserted on
their keys into tables partitioned by race-id range; results are first cut to
one row per race and driver within the delivery (the lowest result id).

Two ways to load:

* :func:`ingest` loads one delivery of one dataset, the operation a daily
  schedule runs;
* :func:`backfill` loads many deliveries of every dataset in one job. It
  does not loop: the table that upserting each delivery in date order would
  leave is computed by one aggregation per table (:func:`replay_upserts`) and
  written once, so rerunning it after a stop rewrites the same tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane import context
from pitlane import datasets as ds
from pitlane.datasets import RACE_RANGE_COLUMN, Dataset
from pitlane.operators import merge, quality, snapshots
from pitlane.plans import shaping
from pitlane.sinks import tables
from pitlane.sources import files


@dataclass(frozen=True)
class Layer:
    """A database of tables at a location (raw, processed or presentation)."""

    database: str
    location: str

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def ensure(self, spark: SparkSession) -> None:
        tables.ensure_database(spark, self.database, self.location)

    def rebuild(self, spark: SparkSession) -> None:
        tables.rebuild_layer(spark, self.database, self.location)


def prepare(dataset: Dataset, delivered: DataFrame) -> DataFrame:
    """Delivery-level cleanup before shaping: results keep one row per race and driver."""
    if dataset.dedupe is None:
        return delivered
    group, lowest = dataset.dedupe
    return snapshots.lowest_per_key(delivered, ["file_date", *group] if "file_date" in delivered.columns else group,
                                    lowest)


def processed_rows(dataset: Dataset, delivered: DataFrame, data_source: str = "", file_date: str | None = None,
                   now: dt.datetime | None = None, race_time_fallback: bool = False) -> DataFrame:
    """Delivered rows of one or many deliveries as processed rows, partition column included for facts."""
    shaped = shaping.shape(dataset, prepare(dataset, delivered), data_source, file_date, now, race_time_fallback)
    if dataset.partition_by == RACE_RANGE_COLUMN:
        shaped = shaping.with_race_range(shaped)
    return shaped


def ingest(spark: SparkSession, raw_root: str, layer: Layer, dataset: Dataset, file_date: str,
           data_source: str = "", now: dt.datetime | None = None, race_time_fallback: bool = False) -> DataFrame:
    """Load one delivery of one dataset from its raw files; returns the processed table.

    With ``race_time_fallback`` a race without a valid start time starts at midnight.
    """
    delivered = files.scan_dataset(spark, dataset, files.delivery_path(raw_root, dataset, file_date))
    return ingest_rows(spark, layer, dataset, delivered, file_date, data_source, now, race_time_fallback)


def ingest_rows(spark: SparkSession, layer: Layer, dataset: Dataset, delivered: DataFrame, file_date: str,
                data_source: str = "", now: dt.datetime | None = None, race_time_fallback: bool = False) -> DataFrame:
    """Load one delivery's delivered rows (already read) into the processed table.

    A delivery can be loaded again: unchanged, which changes only load times,
    with corrected rows, which replace its old ones, or with late rows alone. What
    a later delivery stored stays, so the table ends as if all had arrived in order.
    """
    rows = processed_rows(dataset, delivered, data_source, file_date, now, race_time_fallback)
    name, by = layer.table(dataset.name), dataset.partition_by
    layer.ensure(spark)
    known = tables.table_exists(spark, name)
    if dataset.load == "replace":
        if known and not spark.table(name).filter(F.col("file_date") > file_date).isEmpty():
            return spark.table(name)
        return tables.save_table(rows, name, partition_by=[by] if by else [], keys=dataset.key)
    # Facts: the delivery is stored once; its partition values drive the load and the report.
    rows = context.checkpoint(rows, f"{dataset.name}-delivery")
    if known:
        current, touched = tables.touched_partitions(spark.table(name), rows, by)
        after = merge.apply_delivery(current, rows, dataset.key, file_date)
        stored = tables.replace_partitions(after, name, by, touched)
    else:
        stored, touched = tables.save_table(rows, name, partition_by=[by], keys=dataset.key), None
    if dataset.name == "results":
        report_duplicates(spark, layer, touched)
    return stored


DUPLICATES_TABLE = "results_duplicate_keys"


def report_duplicates(spark: SparkSession, layer: Layer, touched: list | None = None) -> DataFrame:
    """Store the (race_id, driver_id) pairs the processed results hold more than once.

    Per-delivery dedupe cannot prevent them: two deliveries may send one race
    and driver under different result ids, and the upsert key is the result id.
    A pair lives in one race-range partition, so after a load only the
    partitions it ``touched`` are counted again; the rest of the report stays.
    """
    name = layer.table(DUPLICATES_TABLE)
    results = spark.table(layer.table("results"))
    if touched is None or not tables.table_exists(spark, name):
        return tables.save_table(duplicate_race_drivers(results), name)
    in_touched = tables.one_of(RACE_RANGE_COLUMN, touched)
    fresh = duplicate_race_drivers(results.filter(in_touched))
    kept = spark.table(name).filter(~in_touched)
    return tables.save_table(kept.unionByName(fresh), name)


def ingest_in_order(spark: SparkSession, raw_root: str, layer: Layer, dataset: Dataset,
                    file_dates: Sequence[str], data_source: str = "") -> DataFrame:
    """Load several deliveries of a dataset one after the other, oldest first."""
    result = None
    for d in sorted(file_dates):
        result = ingest(spark, raw_root, layer, dataset, d, data_source)
    return result


def duplicate_race_drivers(processed_results: DataFrame) -> DataFrame:
    """(race_id, driver_id) pairs stored more than once, with their race-range partition."""
    keys = ["race_id", "driver_id", RACE_RANGE_COLUMN]
    return quality.duplicate_keys(processed_results.select(*keys), keys)


def replay_upserts(rows: DataFrame, key: Sequence[str], order: str = "file_date") -> DataFrame:
    """The rows that upserting each delivery in ``order`` would leave, computed in one pass.

    For each key: the row of the latest delivery holding it, repeated as many
    times as the key's first delivery held it (those copies were all
    inserted, and each later match replaces every copy). A later delivery
    holding the key twice would make that upsert ambiguous, so it raises. All
    windows share one shuffle by key and one sort.
    """
    whole = Window.partitionBy(*key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    same = Window.partitionBy(*key, order)
    first, last = F.first(order).over(whole), F.last(order).over(whole)
    placed = rows.withColumns({"_first": first, "_last": last, "_copies": F.count(F.lit(1)).over(same)})
    placed = placed.withColumn("_first_copies", F.first("_copies").over(whole))
    ambiguous = (F.col(order) > F.col("_first")) & (F.col("_copies") > 1)
    error = F.raise_error(F.lit("a delivery holds two rows for a stored key")).cast("boolean")
    left = placed.filter(F.when(ambiguous, error).otherwise(F.col(order) == F.col("_last")))
    times = F.when(F.col("_last") > F.col("_first"), F.col("_first_copies")).otherwise(1).cast("int")
    return left.withColumn("_copy", F.explode(F.sequence(F.lit(1), times))).select(*rows.columns)


def backfill_rows(dataset: Dataset, delivered: DataFrame, data_source: str = "",
                  now: dt.datetime | None = None) -> DataFrame:
    """Processed rows of a dataset after loading every given delivery in date order."""
    if dataset.load == "replace":
        latest = delivered.agg(F.max("file_date")).scalar()
        delivered = delivered.filter(F.col("file_date") == latest)
        return processed_rows(dataset, delivered, data_source, None, now)
    shaped = processed_rows(dataset, delivered, data_source, None, now)
    return replay_upserts(shaped, dataset.key)


def backfill(spark: SparkSession, raw_root: str, layer: Layer, file_dates: Sequence[str] | None = None,
             data_source: str = "", datasets: Sequence[Dataset] = ds.ALL) -> dict[str, DataFrame]:
    """Load many deliveries (all present by default) of every dataset, ending as if each had been ingested in date order.

    Each table is written once, by a whole overwrite, so a rerun after a stop
    ends with the same tables.
    """
    layer.ensure(spark)
    out = {}
    for dataset in datasets:
        delivered = files.scan_deliveries(spark, raw_root, dataset, file_dates)
        rows = backfill_rows(dataset, delivered, data_source)
        by = [dataset.partition_by] if dataset.partition_by else []
        out[dataset.name] = tables.save_table(rows, layer.table(dataset.name), partition_by=by, keys=dataset.key)
    return out


def table_profile(tables_by_name: dict[str, DataFrame]) -> DataFrame:
    """Rows per table and file_date, the summary of a load."""
    parts = [
        df.groupBy("file_date").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "file_date", "row_count")
        for name, df in tables_by_name.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
