"""Lap, pit-stop and participation reports, exact and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.sources.landed import Landing

# Accuracy of percentile_approx: the rank error is at most laps / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct count.
DISTINCT_RSD = 0.01


def fastest_lap_per_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fastest current lap of every race with the driver who set it; ties give every tied lap.

    The rank is limited to 1 before laps are shuffled, so a race moves only its fastest laps.
    """
    laps = Landing(spark, tables_dir).current_laps(["milliseconds", "time"])
    place = F.rank().over(Window.partitionBy("raceId").orderBy("milliseconds"))
    fastest = laps.filter("milliseconds IS NOT NULL").withColumn("place", place).filter("place = 1")
    return fastest.select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap", "milliseconds", "time"
    )


def pit_stop_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of current pit stops, total and longest stop time per race and driver."""
    stops = Landing(spark, tables_dir).current_stops(["milliseconds"])
    return stops.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum("milliseconds").cast("bigint").alias("total_ms"),
        F.max("milliseconds").alias("longest_ms"),
    )


def season_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's mean gap to the fastest pace of a race, over the races of a season.

    A pace is the median of a driver's undisturbed laps: not the first lap, and
    neither a lap with a pit stop nor the one after it. Every race weighs the same.
    """
    land, key = Landing(spark, tables_dir), ["raceId", "driverId"]
    laps = land.current_laps(["milliseconds"]).filter("lap > 1 AND milliseconds > 0")
    # A driver's few stops in a race come as one row, so laps stay where they are from here to the median.
    stops = land.current_stops(["lap"]).groupBy(*key).agg(F.collect_set("lap").alias("stops"))
    disturbed = F.array_contains("stops", F.col("lap")) | F.array_contains("stops", F.col("lap") - 1)
    paces = laps.join(stops, key, "left").filter(~F.coalesce(disturbed, F.lit(False))).groupBy(*key).agg(
        F.count(F.lit(1)).alias("laps"), F.median("milliseconds").alias("pace"))
    gap = F.col("pace") / F.min("pace").over(Window.partitionBy("raceId")) - 1
    races = land.current("races", ["year"]).filter("year IS NOT NULL").select("raceId", F.col("year").alias("race_year"))
    return paces.withColumn("gap", gap).join(races, "raceId").groupBy("race_year", F.col("driverId").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("races"), F.sum("laps").alias("laps"), F.avg("gap").alias("mean_gap"))


def lap_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile lap time per circuit over all seasons.

    ``percentile_approx`` merges fixed-size sketches, so a circuit holding a
    large share of all laps is summarised map-side, not gathered in one task.
    """
    land = Landing(spark, tables_dir)
    laps = land.current_laps(["milliseconds"]).filter(F.col("milliseconds").isNotNull())
    races = land.current("races", ["circuitId"]).select("raceId", F.col("circuitId").alias("circuit_id"))
    timed = laps.join(races, "raceId")
    return timed.groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.percentile_approx("milliseconds", 0.5, QUANTILE_ACCURACY).alias("p50_ms"),
        F.percentile_approx("milliseconds", 0.9, QUANTILE_ACCURACY).alias("p90_ms"),
    )


def distinct_drivers_per_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of different drivers per season (HyperLogLog++, mergeable partial sketches)."""
    land = Landing(spark, tables_dir)
    results = land.current_results([]).select("raceId", "driverId")
    races = land.current("races", ["year"]).select("raceId", F.col("year").alias("race_year"))
    return results.join(races, "raceId").groupBy("race_year").agg(
        F.approx_count_distinct("driverId", rsd=DISTINCT_RSD).alias("drivers")
    )


# Expected-result SQL (DuckDB) for the exact reports.
FASTEST_LAP_PER_RACE_SQL = """
WITH cur AS (
  SELECT * FROM lap_times
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1
)
SELECT raceId AS race_id, driverId AS driver_id, lap, milliseconds, time FROM cur
WHERE milliseconds = (SELECT MIN(milliseconds) FROM cur c2 WHERE c2.raceId = cur.raceId)
"""

PIT_STOP_SUMMARY_SQL = """
WITH cur AS (
  SELECT * FROM pit_stops
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1
)
SELECT raceId AS race_id, driverId AS driver_id, COUNT(*) AS stops, SUM(milliseconds)::BIGINT AS total_ms,
       MAX(milliseconds) AS longest_ms
FROM cur GROUP BY raceId, driverId
"""

# Exact counterparts of the approximate reports, used by the tests to bound their error.
EXACT_LAP_QUANTILE_INPUT_SQL = """
WITH cur AS (
  SELECT * FROM lap_times
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1
), r AS (
  SELECT * FROM races QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) = 1
)
SELECT r.circuitId AS circuit_id, cur.milliseconds FROM cur JOIN r ON cur.raceId = r.raceId
WHERE cur.milliseconds IS NOT NULL
"""

EXACT_DRIVERS_PER_SEASON_SQL = """
WITH dedup AS (
  SELECT * FROM results
  QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1
), cur AS (
  SELECT * FROM dedup QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1
), r AS (
  SELECT * FROM races QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) = 1
)
SELECT r.year AS race_year, COUNT(DISTINCT cur.driverId) AS drivers FROM cur JOIN r ON cur.raceId = r.raceId
GROUP BY r.year
"""

SEASON_PACE_SQL = """WITH
l AS (
  SELECT * FROM lap_times QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1
),
s AS (
  SELECT * FROM pit_stops QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1
),
r AS (SELECT * FROM races QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) = 1),
p AS (
  SELECT raceId, driverId, COUNT(*) AS laps, median(milliseconds) AS pace FROM l
  WHERE lap > 1 AND milliseconds > 0 AND NOT EXISTS (
    SELECT 1 FROM s WHERE s.raceId = l.raceId AND s.driverId = l.driverId AND s.lap IN (l.lap, l.lap - 1))
  GROUP BY ALL
),
best AS (SELECT raceId, MIN(pace) AS pace FROM p GROUP BY raceId)
SELECT r.year AS race_year, p.driverId AS driver_id, COUNT(*) AS races, CAST(SUM(p.laps) AS BIGINT) AS laps,
       AVG(p.pace / best.pace - 1) AS mean_gap
FROM p JOIN best USING (raceId) JOIN r USING (raceId) WHERE r.year IS NOT NULL
GROUP BY ALL
"""
