"""Drivers history: each delivery's upsert recorded as a version, then read back in time.

Versions 1, 2 and 3 upsert the drivers snapshots of the three deliveries and
are committed at midnight UTC of each delivery's date. Tracked columns are all
delivered driver fields; the key is ``driverId``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane import context
from pitlane import datasets as ds
from pitlane.jobs.storage import delivered_rows
from pitlane.operators.history import ChangeTable
from pitlane.sources.landed import Landing

KEYS = ["driverId"]
TRACKED = ["driverId", "driverRef", "number", "code", "name", "dob", "nationality", "url"]
UTC = dt.timezone.utc


def midnight(file_date: str) -> dt.datetime:
    return dt.datetime.fromisoformat(file_date).replace(tzinfo=UTC)


def driver_history(spark: SparkSession, tables_dir: str, file_dates: tuple[str, ...] = ds.DELIVERY_DATES,
                   root: str | None = None) -> ChangeTable:
    """Version 0 empty, then one upsert version per delivery, committed at the delivery's midnight."""
    land = Landing(spark, tables_dir)
    drivers = land.table("drivers").select(*TRACKED, "file_date")
    schema = drivers.select(*TRACKED).schema
    dates = sorted(file_dates)
    table = ChangeTable.create(spark, root or context.fresh_folder(spark, "driver_history"), KEYS, schema,
                               midnight(dates[0]))
    for d in dates:
        snapshot = drivers.filter(F.col("file_date") == d).select(*TRACKED)
        table.change(snapshot, "MERGE", midnight(d))
    return table


def record_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded change of the drivers table: values, version, commit time, operation and kind."""
    return driver_history(spark, tables_dir).changes().filter(F.col("_version") >= 1)


def change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per version with its commit time, operation and inserted, updated and deleted counts."""
    return driver_history(spark, tables_dir).history().filter(F.col("_version") >= 1)


def as_of_version(spark: SparkSession, tables_dir: str, version: int = 2) -> DataFrame:
    """The drivers table as it stood at a version."""
    return driver_history(spark, tables_dir).state(version)


def as_of_timestamp(spark: SparkSession, tables_dir: str,
                    ts: dt.datetime = dt.datetime(2021, 4, 1, tzinfo=UTC)) -> DataFrame:
    """The drivers table as it stood at a moment."""
    return driver_history(spark, tables_dir).state_at(ts)


def restore_deleted(spark: SparkSession, tables_dir: str, restore_from: int = 3) -> DataFrame:
    """Delete drivers with no birth date (version 4), then bring back from version 3 every missing key (version 5).

    Keys still present are left as they are, so later updates are not undone.
    """
    table = driver_history(spark, tables_dir)
    now = dt.datetime.now(UTC)
    undated = table.state().filter(F.col("dob").isNull())
    table.change(undated.limit(0), "DELETE", now, deleted=undated)
    missing = table.state(restore_from).join(table.state(), KEYS, "left_anti")
    table.change(missing.select(*TRACKED), "MERGE", now)
    return table.state()


def purge_history(spark: SparkSession, tables_dir: str, now: dt.datetime = dt.datetime(2021, 4, 18, tzinfo=UTC),
                  retain_hours: float = 168, allow_short_retention: bool = False) -> DataFrame:
    """The change rows kept after erasing superseded and deleted history older than the retention period."""
    table = driver_history(spark, tables_dir)
    purged = table.purge(now, retain_hours, allow_short_retention=allow_short_retention)
    return purged.changes().filter(F.col("_version") >= 1)


def adopt_parquet(spark: SparkSession, tables_dir: str, file_date: str = "2021-04-18",
                  at: dt.datetime | None = None) -> DataFrame:
    """Start history for a stored Parquet drivers table: its rows become version 0 inserts."""
    stored = context.fresh_folder(spark, "processed_drivers")
    delivered_rows(spark, tables_dir, ds.DRIVERS, file_date).write.parquet(stored)
    table = ChangeTable.adopt(spark, spark.read.parquet(stored), context.fresh_folder(spark, "drivers_history"),
                              ["driver_id"], at or dt.datetime.now(UTC))
    return table.changes()


# Expected-result SQL (DuckDB): the versions replayed with window functions over the snapshots.
_VERSIONS_SQL = """WITH
s AS (
  SELECT driverId, driverRef, number, code, name, dob, nationality, url,
         CASE file_date WHEN '2021-03-21' THEN 1 WHEN '2021-03-28' THEN 2 WHEN '2021-04-18' THEN 3 END AS v,
         CAST(CAST(file_date AS DATE) AS TIMESTAMP) AS commit_at
  FROM drivers WHERE file_date IN ('2021-03-21', '2021-03-28', '2021-04-18')
),
p AS (
  SELECT s.*, lag(v) OVER w AS pv, lag(driverRef) OVER w AS p_ref, lag(number) OVER w AS p_number,
         lag(code) OVER w AS p_code, lag(name) OVER w AS p_name, lag(dob) OVER w AS p_dob,
         lag(nationality) OVER w AS p_nat, lag(url) OVER w AS p_url
  FROM s WINDOW w AS (PARTITION BY driverId ORDER BY v)
),
changes AS (
  SELECT driverId, driverRef, number, code, name, dob, nationality, url, CAST(v AS BIGINT) AS _version,
         commit_at AS _committed_at, 'MERGE' AS _operation, CASE WHEN pv IS NULL THEN 'insert' ELSE 'update' END AS _change
  FROM p
  WHERE pv IS NULL OR driverRef IS DISTINCT FROM p_ref OR number IS DISTINCT FROM p_number
     OR code IS DISTINCT FROM p_code OR (name IS NULL) <> (p_name IS NULL)
     OR name.forename IS DISTINCT FROM p_name.forename OR name.surname IS DISTINCT FROM p_name.surname
     OR dob IS DISTINCT FROM p_dob OR nationality IS DISTINCT FROM p_nat OR url IS DISTINCT FROM p_url
)"""

RECORD_CHANGES_SQL = _VERSIONS_SQL + "\nSELECT * FROM changes"

CHANGE_HISTORY_SQL = _VERSIONS_SQL + """,
versions AS (SELECT * FROM (VALUES (1, TIMESTAMP '2021-03-21'), (2, TIMESTAMP '2021-03-28'),
                                   (3, TIMESTAMP '2021-04-18')) t(v, commit_at))
SELECT CAST(versions.v AS BIGINT) AS _version, versions.commit_at AS _committed_at, 'MERGE' AS _operation,
       COUNT(*) FILTER (WHERE _change = 'insert') AS inserted,
       COUNT(*) FILTER (WHERE _change = 'update') AS updated,
       COUNT(*) FILTER (WHERE _change = 'delete') AS deleted
FROM versions LEFT JOIN changes ON changes._version = versions.v
GROUP BY versions.v, versions.commit_at
"""


def _state_sql(version: int) -> str:
    return _VERSIONS_SQL + f"""
SELECT driverId, driverRef, number, code, name, dob, nationality, url FROM s WHERE v <= {version}
QUALIFY row_number() OVER (PARTITION BY driverId ORDER BY v DESC) = 1
"""


AS_OF_VERSION_SQL = _state_sql(2)
AS_OF_TIMESTAMP_SQL = _state_sql(2)
RESTORE_DELETED_SQL = _state_sql(3)

PURGE_HISTORY_SQL = _VERSIONS_SQL + """
SELECT * FROM changes WHERE _committed_at > TIMESTAMP '2021-04-11'
UNION ALL
(SELECT * FROM changes WHERE _committed_at <= TIMESTAMP '2021-04-11'
 QUALIFY row_number() OVER (PARTITION BY driverId ORDER BY _version DESC) = 1)
"""
