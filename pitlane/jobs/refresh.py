"""Incremental presentation jobs replayed over the landed deliveries, oldest first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlane import context
from pitlane import datasets as ds
from pitlane.plans import ingest, marts, refresh
from pitlane.sources.landed import Landing


def delivery_inputs(land: Landing, file_date: str) -> refresh.DeliveryInputs:
    """The processed rows one delivery brings: its deduplicated results and its dimension snapshot."""
    def rows(dataset: ds.Dataset) -> DataFrame:
        delivered = land.delivery(dataset.name, file_date).drop("file_date")
        return ingest.processed_rows(dataset, delivered, "", file_date)

    return refresh.DeliveryInputs(
        file_date=file_date, results=rows(ds.RESULTS), races=rows(ds.RACES), circuits=rows(ds.CIRCUITS),
        drivers=rows(ds.DRIVERS), constructors=rows(ds.CONSTRUCTORS),
    )


def _table(spark: SparkSession, purpose: str) -> tuple[str, str]:
    return f"default.{context.fresh_name(purpose)}", context.fresh_folder(spark, purpose)


def refresh_race_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The race results mart after taking every delivery in date order."""
    land = Landing(spark, tables_dir)
    mart, _ = _table(spark, "race_results")
    for d in land.file_dates("results"):
        refresh.refresh_race_results(delivery_inputs(land, d), mart)
    return spark.table(mart).select(*marts.RACE_RESULTS_COLUMNS)


def refresh_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver standings kept current per delivery, recomputing only the seasons each delivery touches."""
    land = Landing(spark, tables_dir)
    mart, _ = _table(spark, "race_results")
    drivers, _ = _table(spark, "driver_standings")
    teams, _ = _table(spark, "constructor_standings")
    for d in land.file_dates("results"):
        refresh.refresh_race_results(delivery_inputs(land, d), mart)
        refresh.refresh_standings(spark, mart, d, drivers, teams)
    return spark.table(drivers).select(*marts.DRIVER_GROUP, "total_points", "wins", "rank")


def refresh_driver_team_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standings per driver and team kept current per delivery, replacing whole the seasons each delivery touches."""
    land = Landing(spark, tables_dir)
    mart, _ = _table(spark, "race_results")
    standings, _ = _table(spark, "driver_team_standings")
    for d in land.file_dates("results"):
        refresh.refresh_race_results(delivery_inputs(land, d), mart)
        refresh.refresh_driver_team_standings(spark, mart, d, standings)
    return spark.table(standings).select(*marts.DRIVER_TEAM_GROUP, "total_points", "wins", "rank")


def refresh_calculated_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scored table after upserting every delivery's top-ten finishes in date order."""
    land = Landing(spark, tables_dir)
    scored, _ = _table(spark, "calculated_race_results")
    for d in land.file_dates("results"):
        refresh.refresh_scored(delivery_inputs(land, d), scored)
    return spark.table(scored).select(*refresh.SCORED_COLUMNS)


# Rows without the run-time columns, for checking the jobs above: per key, the latest delivery's rows.
_PER_DELIVERY_SQL = """WITH
dres AS (
  SELECT * FROM results
  QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1
),
per_delivery AS (
  SELECT r.raceId AS race_id, ra.year AS race_year, ra.name AS race_name,
         try_strptime(CAST(ra.date AS VARCHAR) || ' ' || ra.time, '%Y-%m-%d %H:%M:%S') AS race_date,
         c.location AS circuit_location, d.name.forename || ' ' || d.name.surname AS driver_name,
         d.number AS driver_number, d.nationality AS driver_nationality, k.name AS team,
         r.grid, r.fastestLap AS fastest_lap, r.time AS race_time, r.points, r.position, r.file_date,
         r.driverId AS driver_id, r.constructorId AS constructor_id
  FROM dres r
  JOIN races ra ON r.raceId = ra.raceId AND ra.file_date = r.file_date
  JOIN circuits c ON ra.circuitId = c.circuitId AND c.file_date = r.file_date
  JOIN drivers d ON r.driverId = d.driverId AND d.file_date = r.file_date
  JOIN constructors k ON r.constructorId = k.constructorId AND k.file_date = r.file_date
),
latest AS (
  SELECT * FROM per_delivery p
  WHERE p.file_date = (SELECT MAX(q.file_date) FROM per_delivery q
                       WHERE q.race_id = p.race_id AND q.driver_name IS NOT DISTINCT FROM p.driver_name)
)"""

REFRESH_RACE_RESULTS_ROWS_SQL = _PER_DELIVERY_SQL + """
SELECT race_id, race_year, race_name, race_date, circuit_location, driver_name, driver_number,
       driver_nationality, team, grid, fastest_lap, race_time, points, position, file_date
FROM latest
"""

REFRESH_DRIVER_TEAM_STANDINGS_SQL = _PER_DELIVERY_SQL + """
SELECT race_year, driver_name, driver_nationality, team, SUM(points)::DOUBLE AS total_points,
       COUNT(*) FILTER (WHERE position = 1) AS wins,
       CAST(RANK() OVER (PARTITION BY race_year ORDER BY SUM(points) DESC NULLS LAST,
                         COUNT(*) FILTER (WHERE position = 1) DESC) AS INTEGER) AS rank
FROM latest GROUP BY race_year, driver_name, driver_nationality, team
"""

REFRESH_CALCULATED_RESULTS_ROWS_SQL = """WITH
dres AS (
  SELECT * FROM results
  QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1
),
scored AS (
  SELECT ra.year AS race_year, k.name AS team_name, r.driverId AS driver_id,
         d.name.forename || ' ' || d.name.surname AS driver_name, r.raceId AS race_id, r.position,
         CAST(trunc(r.points) AS INTEGER) AS points, CAST(11 - r.position AS INTEGER) AS calculated_points,
         r.file_date
  FROM dres r
  JOIN drivers d ON r.driverId = d.driverId AND d.file_date = r.file_date
  JOIN constructors k ON r.constructorId = k.constructorId AND k.file_date = r.file_date
  JOIN races ra ON r.raceId = ra.raceId AND ra.file_date = r.file_date
  WHERE r.position <= 10
),
firsts AS (
  SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date) = 1
),
lasts AS (
  SELECT *, COUNT(*) OVER (PARTITION BY driver_id, race_id) AS loads FROM scored
  QUALIFY row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date DESC) = 1
)
SELECT f.race_year, f.team_name, f.driver_id, f.driver_name, f.race_id, l.position, l.points,
       l.calculated_points, l.loads = 1 AS never_updated
FROM firsts f JOIN lasts l ON f.driver_id = l.driver_id AND f.race_id = l.race_id
"""
