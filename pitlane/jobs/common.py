"""Shared inputs of the jobs: processed views of the current landed rows.

Also holds the building blocks of the expected-result SQL the tests run in DuckDB
to check the jobs: the same definitions written independently with window
functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pitlane import datasets as ds
from pitlane.plans import shaping
from pitlane.sources.landed import Landing


@dataclass
class Current:
    """Current rows of the five mart inputs, under processed column names."""

    results: DataFrame
    races: DataFrame
    circuits: DataFrame
    drivers: DataFrame
    constructors: DataFrame


# The delivered fields the marts read; everything else stays unread in the Parquet files.
MART_FIELDS = {
    "results": ["constructorId", "grid", "position", "points", "fastestLap", "time"],
    "races": ["year", "name", "date", "time", "circuitId"],
    "circuits": ["location"],
    "drivers": ["name", "number", "nationality"],
    "constructors": ["name"],
}


def current(spark: SparkSession, tables_dir: str, fields: dict[str, list[str]] | None = None) -> Current:
    """Current mart inputs; ``fields`` prunes each dataset (None reads every column)."""
    land = Landing(spark, tables_dir)
    want = MART_FIELDS if fields is None else fields
    return Current(
        results=shaping.processed_view(ds.RESULTS, land.current_results(want.get("results"))),
        races=shaping.processed_view(ds.RACES, land.current("races", want.get("races"))),
        circuits=shaping.processed_view(ds.CIRCUITS, land.current("circuits", want.get("circuits"))),
        drivers=shaping.processed_view(ds.DRIVERS, land.current("drivers", want.get("drivers"))),
        constructors=shaping.processed_view(ds.CONSTRUCTORS, land.current("constructors", want.get("constructors"))),
    )


# Expected-result SQL building blocks (DuckDB dialect), over the landed tables registered by name.
CURRENT_INPUTS_SQL = """WITH
dedup AS (
  SELECT * FROM results
  QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1
),
cur_results AS (
  SELECT * FROM dedup
  QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1
),
cur_races AS (
  SELECT * FROM races QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) = 1
),
cur_circuits AS (
  SELECT * FROM circuits QUALIFY row_number() OVER (PARTITION BY circuitId ORDER BY file_date DESC) = 1
),
cur_drivers AS (
  SELECT * FROM drivers QUALIFY row_number() OVER (PARTITION BY driverId ORDER BY file_date DESC) = 1
),
cur_constructors AS (
  SELECT * FROM constructors QUALIFY row_number() OVER (PARTITION BY constructorId ORDER BY file_date DESC) = 1
)"""

# race_results without the run-time column.
RACE_RESULTS_ROWS_SQL = CURRENT_INPUTS_SQL + """,
race_results AS (
  SELECT r.raceId AS race_id, ra.year AS race_year, ra.name AS race_name,
         try_strptime(CAST(ra.date AS VARCHAR) || ' ' || ra.time, '%Y-%m-%d %H:%M:%S') AS race_date,
         c.location AS circuit_location,
         d.name.forename || ' ' || d.name.surname AS driver_name,
         d.number AS driver_number, d.nationality AS driver_nationality, k.name AS team,
         r.grid, r.fastestLap AS fastest_lap, r.time AS race_time, r.points, r.position, r.file_date
  FROM cur_results r
  JOIN cur_races ra ON r.raceId = ra.raceId
  JOIN cur_circuits c ON ra.circuitId = c.circuitId
  JOIN cur_drivers d ON r.driverId = d.driverId
  JOIN cur_constructors k ON r.constructorId = k.constructorId
)"""

SCORED_ROWS_SQL = CURRENT_INPUTS_SQL + """,
scored AS (
  SELECT ra.year AS race_year, k.name AS team_name,
         d.name.forename || ' ' || d.name.surname AS driver_name,
         r.position, r.points, CAST(11 - r.position AS INTEGER) AS calculated_points
  FROM cur_results r
  JOIN cur_drivers d ON r.driverId = d.driverId
  JOIN cur_constructors k ON r.constructorId = k.constructorId
  JOIN cur_races ra ON r.raceId = ra.raceId
  WHERE r.position BETWEEN 1 AND 10
)"""

# Processed results after every delivery, without the load-time column.
PROCESSED_RESULTS_FIELDS_SQL = """
  resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, number,
  grid, position, positionText AS position_text, positionOrder AS position_order, points, laps, time,
  milliseconds, fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
  fastestLapSpeed AS fastest_lap_speed, '' AS data_source, file_date"""

PROCESSED_RESULTS_ROWS_SQL = """WITH
dedup AS (
  SELECT * FROM results
  QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1
),
cur AS (
  SELECT * FROM dedup QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1
),
processed AS (SELECT""" + PROCESSED_RESULTS_FIELDS_SQL + """ FROM cur)"""

PROCESSED_RACES_FIELDS_SQL = """
  raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name,
  try_strptime(CAST(date AS VARCHAR) || ' ' || time, '%Y-%m-%d %H:%M:%S') AS race_timestamp,
  '' AS data_source, file_date"""
