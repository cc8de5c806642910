"""Everyday questions over current drivers, races and circuits: filters, joins, ranks and date functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane import datasets as ds
from pitlane.functions import columns as fx
from pitlane.operators.ranking import rank_in_groups
from pitlane.plans import shaping
from pitlane.sources.landed import Landing


def current_drivers(spark: SparkSession, tables_dir: str, fields: list[str] | None = None) -> DataFrame:
    """Current drivers under processed names, the name built as ingestion builds it."""
    return shaping.processed_view(ds.DRIVERS, Landing(spark, tables_dir).current("drivers", fields))


def nationality_counts(spark: SparkSession, tables_dir: str, min_count: int = 100) -> DataFrame:
    """Drivers per nationality, for nationalities with more than ``min_count`` drivers."""
    drivers = current_drivers(spark, tables_dir, ["nationality"])
    counts = drivers.groupBy("nationality").agg(F.count(F.lit(1)).alias("drivers"))
    return counts.filter(F.col("drivers") > min_count).orderBy("nationality")


def drivers_age_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers ranked by age within their nationality, youngest first, unknown birth dates last."""
    drivers = current_drivers(spark, tables_dir, ["name", "dob", "nationality"])
    drivers = drivers.select("driver_id", "nationality", "name", "dob")
    ranked = rank_in_groups(drivers, ["nationality"], [F.col("dob").desc_nulls_last()], F.year("dob"), "age_rank")
    return ranked.orderBy("nationality", "age_rank")


def young_drivers_of_nationality(spark: SparkSession, tables_dir: str, nationality: str = "British",
                                 since: str = "1990-01-01", other: str = "Indian") -> DataFrame:
    """Drivers of one nationality born on or after a date, or of a second nationality, youngest first."""
    drivers = current_drivers(spark, tables_dir, ["name", "dob", "nationality"])
    keep = ((F.col("nationality") == nationality) & (F.col("dob") >= F.lit(since).cast("date"))) | (
        F.col("nationality") == other
    )
    return drivers.filter(keep).select("driver_id", "name", "nationality", "dob").orderBy(F.col("dob").desc())


def driver_name_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full names split into words, and a reference combined from ref and code."""
    drivers = current_drivers(spark, tables_dir, ["driverRef", "code", "name"])
    return drivers.select(
        "driver_id",
        fx.split_part("name", " ", 0).alias("forename"),
        fx.split_part("name", " ", 1).alias("surname"),
        F.concat(F.col("driver_ref"), F.lit("-"), F.col("code")).alias("new_driver_ref"),
    )


def dob_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Birth dates as day-month-year text, the next day, and the latest birth date of all drivers."""
    drivers = current_drivers(spark, tables_dir, ["dob"])
    latest = drivers.agg(F.max("dob")).scalar()
    return drivers.select(
        "driver_id",
        fx.format_day_month_year("dob").alias("dob_text"),
        F.date_add("dob", 1).alias("next_day"),
        latest.alias("latest_dob"),
    )


def race_timestamps_with_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race start instants, midnight of the race date when the start time is missing or malformed."""
    races = Landing(spark, tables_dir).current("races", ["date", "time"])
    return races.select(
        F.col("raceId").alias("race_id"), fx.timestamp_or_midnight("date", "time").alias("race_timestamp")
    )


def _sides(spark: SparkSession, tables_dir: str, max_circuit_id: int, year: int,
           circuit_fields: list[str], race_fields: list[str]) -> tuple[DataFrame, DataFrame]:
    land = Landing(spark, tables_dir)
    circuits = land.current("circuits", circuit_fields)
    races = land.current("races", race_fields)
    return circuits.filter(F.col("circuitId") < max_circuit_id), races.filter(F.col("year") == year)


def _circuit_race_pairs(spark: SparkSession, tables_dir: str, how: str, max_circuit_id: int, year: int) -> DataFrame:
    circuits, races = _sides(spark, tables_dir, max_circuit_id, year,
                             ["name", "location", "country"], ["circuitId", "year", "name", "round"])
    left = circuits.select(F.col("circuitId").alias("c_id"), F.col("name").alias("circuit_name"), "location", "country")
    right = races.select(F.col("circuitId").alias("r_circuit"), F.col("name").alias("race_name"), "round")
    joined = left.join(right, left.c_id == right.r_circuit, how)
    return joined.select("circuit_name", "location", "country", "race_name", "round")


def circuits_races_inner(spark: SparkSession, tables_dir: str, max_circuit_id: int = 70, year: int = 2019) -> DataFrame:
    """Each race of the season paired with its circuit, among the selected circuits."""
    return _circuit_race_pairs(spark, tables_dir, "inner", max_circuit_id, year)


def circuits_races_left(spark: SparkSession, tables_dir: str, max_circuit_id: int = 70, year: int = 2019) -> DataFrame:
    """All selected circuits with their races; circuits without a race kept once."""
    return _circuit_race_pairs(spark, tables_dir, "left", max_circuit_id, year)


def circuits_races_right(spark: SparkSession, tables_dir: str, max_circuit_id: int = 70, year: int = 2019) -> DataFrame:
    """All races of the season with their circuit when it is among the selected ones."""
    return _circuit_race_pairs(spark, tables_dir, "right", max_circuit_id, year)


def circuits_races_full(spark: SparkSession, tables_dir: str, max_circuit_id: int = 70, year: int = 2019) -> DataFrame:
    """Selected circuits and the season's races side by side, unmatched rows of both kept."""
    return _circuit_race_pairs(spark, tables_dir, "full", max_circuit_id, year)


def circuits_with_races(spark: SparkSession, tables_dir: str, max_circuit_id: int = 70, year: int = 2019) -> DataFrame:
    """Selected circuits holding at least one race of the season, circuit columns only."""
    circuits, races = _sides(spark, tables_dir, max_circuit_id, year,
                             ["circuitRef", "name", "location", "country", "lat", "lng", "alt"], ["circuitId", "year"])
    held = circuits.join(races.select(F.col("circuitId").alias("r_circuit")),
                         F.col("circuitId") == F.col("r_circuit"), "left_semi")
    return held.select(F.col("circuitId").alias("circuit_id"), F.col("circuitRef").alias("circuit_ref"),
                       "name", "location", "country", "lat", "lng", "alt")


def races_without_circuit(spark: SparkSession, tables_dir: str, max_circuit_id: int = 70, year: int = 2019) -> DataFrame:
    """Races of the season whose circuit is not among the selected circuits."""
    circuits, races = _sides(spark, tables_dir, max_circuit_id, year, [],
                             ["year", "round", "circuitId", "name", "date"])
    orphans = races.join(circuits.select(F.col("circuitId").alias("c_id")),
                         F.col("circuitId") == F.col("c_id"), "left_anti")
    return orphans.select(F.col("raceId").alias("race_id"), "year", "round",
                          F.col("circuitId").alias("circuit_id"), "name", "date")


def races_circuits_cross(spark: SparkSession, tables_dir: str, max_circuit_id: int = 70, year: int = 2019) -> DataFrame:
    """Every pairing of a race of one season with a selected circuit.

    The product is the point of this report, and both sides are bounded: one
    season's races and a filtered circuit list.
    """
    circuits, races = _sides(spark, tables_dir, max_circuit_id, year, ["name"], ["year", "name"])
    left = races.select(F.col("raceId").alias("race_id"), F.col("name").alias("race_name"))
    right = circuits.select(F.col("circuitId").alias("circuit_id"), F.col("name").alias("circuit_name"))
    return left.crossJoin(right)


# Expected-result SQL (DuckDB).
_CUR_DRIVERS = """WITH d AS (
  SELECT driverId AS driver_id, driverRef AS driver_ref, code, dob, nationality,
         name.forename || ' ' || name.surname AS name
  FROM drivers QUALIFY row_number() OVER (PARTITION BY driverId ORDER BY file_date DESC) = 1
)"""

NATIONALITY_COUNTS_SQL = _CUR_DRIVERS + """
SELECT nationality, COUNT(*) AS drivers FROM d GROUP BY nationality HAVING COUNT(*) > 100 ORDER BY nationality
"""

DRIVERS_AGE_RANK_SQL = _CUR_DRIVERS + """
SELECT driver_id, nationality, name, dob,
       CAST(RANK() OVER (PARTITION BY nationality ORDER BY dob DESC NULLS LAST) AS INTEGER) AS age_rank
FROM d ORDER BY nationality, age_rank
"""

YOUNG_DRIVERS_OF_NATIONALITY_SQL = _CUR_DRIVERS + """
SELECT driver_id, name, nationality, dob FROM d
WHERE (nationality = 'British' AND dob >= DATE '1990-01-01') OR nationality = 'Indian'
ORDER BY dob DESC
"""

DRIVER_NAME_PARTS_SQL = _CUR_DRIVERS + """
SELECT driver_id, string_split(name, ' ')[1] AS forename, string_split(name, ' ')[2] AS surname,
       driver_ref || '-' || code AS new_driver_ref
FROM d
"""

DOB_FORMATS_SQL = _CUR_DRIVERS + """
SELECT driver_id, strftime(dob, '%d-%m-%Y') AS dob_text, CAST(dob + INTERVAL 1 DAY AS DATE) AS next_day,
       (SELECT MAX(dob) FROM d) AS latest_dob
FROM d
"""

RACE_TIMESTAMPS_WITH_FALLBACK_SQL = """
SELECT raceId AS race_id,
       COALESCE(try_strptime(CAST(date AS VARCHAR) || ' ' || time, '%Y-%m-%d %H:%M:%S'),
                CAST(date AS TIMESTAMP)) AS race_timestamp
FROM races QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) = 1
"""

_SIDES = """WITH c AS (
  SELECT * FROM circuits QUALIFY row_number() OVER (PARTITION BY circuitId ORDER BY file_date DESC) = 1
), r AS (
  SELECT * FROM races QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) = 1
), lc AS (SELECT * FROM c WHERE circuitId < 70), rr AS (SELECT * FROM r WHERE year = 2019)"""


def _pairs_sql(how: str) -> str:
    return _SIDES + f"""
SELECT lc.name AS circuit_name, lc.location, lc.country, rr.name AS race_name, rr.round
FROM lc {how} JOIN rr ON lc.circuitId = rr.circuitId
"""


CIRCUITS_RACES_INNER_SQL = _pairs_sql("INNER")
CIRCUITS_RACES_LEFT_SQL = _pairs_sql("LEFT")
CIRCUITS_RACES_RIGHT_SQL = _pairs_sql("RIGHT")
CIRCUITS_RACES_FULL_SQL = _pairs_sql("FULL OUTER")

CIRCUITS_WITH_RACES_SQL = _SIDES + """
SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country, lat, lng, alt
FROM lc WHERE EXISTS (SELECT 1 FROM rr WHERE rr.circuitId = lc.circuitId)
"""

RACES_WITHOUT_CIRCUIT_SQL = _SIDES + """
SELECT raceId AS race_id, year, round, circuitId AS circuit_id, name, date
FROM rr WHERE NOT EXISTS (SELECT 1 FROM lc WHERE lc.circuitId = rr.circuitId)
"""

RACES_CIRCUITS_CROSS_SQL = _SIDES + """
SELECT rr.raceId AS race_id, rr.name AS race_name, lc.circuitId AS circuit_id, lc.name AS circuit_name
FROM rr CROSS JOIN lc
"""
