"""Row-level change jobs over the landed tables: upserts, inserts of missing rows, updates and deletes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane import context
from pitlane import datasets as ds
from pitlane.datasets import RACE_RANGE_COLUMN
from pitlane.functions import columns as fx
from pitlane.jobs.common import PROCESSED_RESULTS_ROWS_SQL
from pitlane.operators import merge as mg
from pitlane.plans import ingest
from pitlane.sources.landed import Landing

PROCESSED_RESULTS_COLUMNS = [c for c in ds.RESULTS.processed_columns]


def processed_results(spark: SparkSession, tables_dir: str, data_source: str = "") -> DataFrame:
    """The processed results table as loading every landed delivery in date order leaves it."""
    rows = ingest.backfill_rows(ds.RESULTS, Landing(spark, tables_dir).table("results"), data_source)
    return rows.drop(RACE_RANGE_COLUMN)


def upsert_driver_snapshots(spark: SparkSession, tables_dir: str, target_date: str = "2021-03-21",
                            source_date: str = "2021-04-18") -> DataFrame:
    """Upsert one drivers snapshot into another by id: matched rows take every source column."""
    land = Landing(spark, tables_dir)
    return mg.upsert_all(land.delivery("drivers", target_date), land.delivery("drivers", source_date), ["driverId"])


def insert_missing_drivers(spark: SparkSession, tables_dir: str, target_date: str = "2021-03-21",
                           source_date: str = "2021-04-18") -> DataFrame:
    """Insert only the source drivers whose id the target lacks; existing rows stay untouched."""
    land = Landing(spark, tables_dir)
    return mg.insert_missing(land.delivery("drivers", target_date), land.delivery("drivers", source_date),
                             ["driverId"])


AUDITED_DRIVERS_SCHEMA = (
    "driver_id BIGINT, dob DATE, forename STRING, surname STRING, created_date TIMESTAMP, updated_date TIMESTAMP"
)


def merge_with_audit_dates(current: DataFrame, snapshot: DataFrame, now: dt.datetime) -> DataFrame:
    """One merge of a drivers snapshot: updates stamp ``updated_date``, inserts stamp ``created_date``."""
    at = fx.instant(now)
    values = {"dob": mg.source("dob"), "forename": mg.source("name.forename"),
              "surname": mg.source("name.surname")}
    src = snapshot.select("driverId", "dob", "name")
    update = {**values, "updated_date": at}
    insert = {"driver_id": mg.source("driverId"), **values, "created_date": at}
    return mg.merge(current, src, [("driver_id", "driverId")], update=update, insert=insert)


def upsert_with_audit_dates(spark: SparkSession, tables_dir: str,
                            file_dates: tuple[str, ...] = ds.DELIVERY_DATES, table: str | None = None) -> DataFrame:
    """Merge successive driver snapshots into an audited table, each merge committed before the next.

    Every merge writes a new version folder and reads the previous one, so a
    merge never overwrites the files it reads and its time stamps are fixed
    when it commits.
    """
    land = Landing(spark, tables_dir)
    root = table or context.fresh_folder(spark, "audited_drivers")
    current = spark.createDataFrame([], AUDITED_DRIVERS_SCHEMA)
    for version, d in enumerate(sorted(file_dates), start=1):
        merged = merge_with_audit_dates(current, land.delivery("drivers", d), dt.datetime.now(dt.timezone.utc))
        path = f"{root}/v{version}"
        merged.write.parquet(path)
        current = spark.read.parquet(path)
    return current


def rescore_points_from_position(spark: SparkSession, tables_dir: str, base: int = 11) -> DataFrame:
    """Top-ten results get ``base - position`` points; other rows keep theirs."""
    results = processed_results(spark, tables_dir)
    return mg.update_where(results, F.col("position") <= 10,
                           {"points": (F.lit(base) - F.col("position")).cast("float")})


def delete_results_outside_top_ten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results placed below tenth are deleted; unplaced rows stay."""
    return mg.delete_where(processed_results(spark, tables_dir), F.col("position") > 10)


def repair_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw results: a missing position becomes -101; rows without milliseconds are deleted."""
    raw = Landing(spark, tables_dir).table("results")
    return mg.repair_sentinels(raw, {"position": -101}, ["milliseconds"])


# Expected-result SQL (DuckDB).
UPSERT_DRIVER_SNAPSHOTS_SQL = """
SELECT * FROM drivers WHERE file_date = '2021-04-18'
UNION ALL
SELECT * FROM drivers t WHERE t.file_date = '2021-03-21'
  AND NOT EXISTS (SELECT 1 FROM drivers s WHERE s.file_date = '2021-04-18' AND s.driverId = t.driverId)
"""

INSERT_MISSING_DRIVERS_SQL = """
SELECT * FROM drivers WHERE file_date = '2021-03-21'
UNION ALL
SELECT * FROM drivers s WHERE s.file_date = '2021-04-18'
  AND NOT EXISTS (SELECT 1 FROM drivers t WHERE t.file_date = '2021-03-21' AND t.driverId = s.driverId)
"""

REPAIR_SENTINELS_SQL = """
SELECT resultId, raceId, driverId, constructorId, number, grid, COALESCE(position, -101) AS position,
       positionText, positionOrder, points, laps, time, milliseconds, fastestLap, rank, fastestLapTime,
       fastestLapSpeed, statusId, file_date
FROM results WHERE milliseconds IS NOT NULL
"""

# Rows without the load-time column (ingestion_date), for checking the jobs above.
RESCORE_POINTS_FROM_POSITION_ROWS_SQL = PROCESSED_RESULTS_ROWS_SQL + """
SELECT result_id, race_id, driver_id, constructor_id, number, grid, position, position_text, position_order,
       CASE WHEN position <= 10 THEN CAST(11 - position AS FLOAT) ELSE points END AS points,
       laps, time, milliseconds, fastest_lap, rank, fastest_lap_time, fastest_lap_speed, data_source, file_date
FROM processed
"""

DELETE_RESULTS_OUTSIDE_TOP_TEN_ROWS_SQL = PROCESSED_RESULTS_ROWS_SQL + """
SELECT * FROM processed WHERE position IS NULL OR position <= 10
"""

# Values after the three audited merges, and whether updated_date is NULL.
UPSERT_WITH_AUDIT_DATES_VALUES_SQL = """
SELECT driverId AS driver_id, dob, name.forename AS forename, name.surname AS surname,
       COUNT(*) OVER (PARTITION BY driverId) = 1 AS never_updated
FROM drivers QUALIFY row_number() OVER (PARTITION BY driverId ORDER BY file_date DESC) = 1
"""
