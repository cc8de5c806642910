"""Data-quality checks over the landed tables, each returning a DataFrame instead of a printout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane import context
from pitlane.operators import quality
from pitlane.sources.landed import Landing


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race and driver pairs that occur more than once within a results delivery."""
    raw = Landing(spark, tables_dir).table("results").select(
        "file_date", F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")
    )
    return quality.duplicate_keys(raw, ["file_date", "race_id", "driver_id"])


def reconcile_dedupe_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery, results before and after keeping one row per race and driver."""
    raw = Landing(spark, tables_dir).table("results").select("file_date", "raceId", "driverId")
    return quality.reconcile_counts(raw, ["file_date"], ["raceId", "driverId"])


def describe_circuit_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of current circuit coordinates."""
    circuits = Landing(spark, tables_dir).current("circuits", ["lat", "lng", "alt"])
    named = circuits.select(
        F.col("lat").alias("latitude"), F.col("lng").alias("longitude"), F.col("alt").alias("altitude")
    )
    return quality.describe_columns(named, ["latitude", "longitude", "altitude"])


def orphan_facts(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Current results whose race, driver or team does not exist, written to a quarantine folder.

    These are the rows that inner joins silently drop from the marts; one row
    per result and missing reference.
    """
    land = Landing(spark, tables_dir)
    results = land.current_results(["constructorId"]).select(
        F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"), F.col("constructorId").alias("constructor_id"),
    )
    refs = {
        "race": ("race_id", land.table("races").select(F.col("raceId").alias("ref")).distinct()),
        "driver": ("driver_id", land.table("drivers").select(F.col("driverId").alias("ref")).distinct()),
        "team": ("constructor_id", land.table("constructors").select(F.col("constructorId").alias("ref")).distinct()),
    }
    orphans = quality.missing_references(results, refs)
    target = quarantine or context.fresh_folder(spark, "orphan_facts")
    orphans.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# Expected-result SQL (DuckDB).
DUPLICATE_KEYS_SQL = """
SELECT file_date, raceId AS race_id, driverId AS driver_id, COUNT(*) AS rows
FROM results GROUP BY file_date, raceId, driverId HAVING COUNT(*) > 1
"""

RECONCILE_DEDUPE_COUNTS_SQL = """
SELECT file_date, COUNT(*) AS raw_rows, COUNT(DISTINCT (raceId, driverId)) AS deduped_rows,
       COUNT(*) - COUNT(DISTINCT (raceId, driverId)) AS removed
FROM results GROUP BY file_date
"""

DESCRIBE_CIRCUIT_COORDINATES_SQL = """
WITH c AS (
  SELECT lat, lng, alt FROM circuits
  QUALIFY row_number() OVER (PARTITION BY circuitId ORDER BY file_date DESC) = 1
)
SELECT 'count' AS summary, COUNT(lat)::DOUBLE AS latitude, COUNT(lng)::DOUBLE AS longitude,
       COUNT(alt)::DOUBLE AS altitude FROM c
UNION ALL SELECT 'mean', AVG(lat), AVG(lng), AVG(alt) FROM c
UNION ALL SELECT 'stddev', STDDEV_SAMP(lat), STDDEV_SAMP(lng), STDDEV_SAMP(alt) FROM c
UNION ALL SELECT 'min', MIN(lat), MIN(lng), MIN(alt)::DOUBLE FROM c
UNION ALL SELECT 'max', MAX(lat), MAX(lng), MAX(alt)::DOUBLE FROM c
"""

ORPHAN_FACTS_SQL = """
WITH dedup AS (
  SELECT * FROM results
  QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1
), cur AS (
  SELECT * FROM dedup QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1
)
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
       'race' AS missing
FROM cur WHERE raceId NOT IN (SELECT raceId FROM races)
UNION ALL
SELECT resultId, raceId, driverId, constructorId, 'driver' FROM cur
WHERE driverId NOT IN (SELECT driverId FROM drivers)
UNION ALL
SELECT resultId, raceId, driverId, constructorId, 'team' FROM cur
WHERE constructorId IS NULL OR constructorId NOT IN (SELECT constructorId FROM constructors)
"""
