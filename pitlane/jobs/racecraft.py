"""Racecraft reports: places gained from the grid, qualifying pace, and overtaking during races."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.operators.snapshots import latest_per_key
from pitlane.sources.landed import Landing


def lap_time_ms(text: Column | str) -> Column:
    """``m:ss.SSS`` (or ``ss.SSS``) lap text as milliseconds; empty, ``\\N`` or malformed text gives NULL."""
    t = F.col(text) if isinstance(text, str) else text
    m = F.regexp_extract(t, r"^(?:(\d+):)?(\d{1,2})\.(\d{3})$", 1)
    s = F.regexp_extract(t, r"^(?:(\d+):)?(\d{1,2})\.(\d{3})$", 2)
    ms = F.regexp_extract(t, r"^(?:(\d+):)?(\d{1,2})\.(\d{3})$", 3)
    minutes = F.when(m == "", F.lit(0)).otherwise(m.cast("int"))
    return F.when(s == "", F.lit(None).cast("int")).otherwise(
        (minutes * 60000 + s.cast("int") * 1000 + ms.cast("int")).cast("int"))


def positions_gained(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season and driver: classified finishes and places gained from grid to flag.

    A pit-lane start (grid 0) counts from the back of the grid, the number of
    cars in that race. Unclassified results (no position) are left out.
    """
    land = Landing(spark, tables_dir)
    results = land.current_results(["grid", "position"])
    cars = results.groupBy("raceId").agg(F.count(F.lit(1)).alias("cars"))
    races = land.current("races", ["year"]).select("raceId", F.col("year").alias("race_year"))
    classified = results.filter(F.col("position").isNotNull()).join(cars, "raceId").join(races, "raceId")
    start = F.when(F.col("grid") == 0, F.col("cars")).otherwise(F.col("grid"))
    gained = (start - F.col("position")).cast("int")
    return classified.groupBy("race_year", F.col("driverId").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("finishes"),
        F.sum(gained).cast("bigint").alias("places_gained"),
        F.avg(gained).alias("avg_places_gained"),
    )


def qualifying_gap_to_pole(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per race and driver: best qualifying time over the sessions and its gap to the race's pole time."""
    quali = Landing(spark, tables_dir).table("qualifying")
    current = latest_per_key(quali.select("qualifyId", "raceId", "driverId", "q1", "q2", "q3", "file_date"),
                             ["qualifyId", "raceId"])
    best = current.select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
        F.least(lap_time_ms("q1"), lap_time_ms("q2"), lap_time_ms("q3")).alias("best_ms"),
    ).filter(F.col("best_ms").isNotNull())
    pole = best.groupBy("race_id").agg(F.min("best_ms").alias("pole_ms"))
    return best.join(pole, "race_id").select(
        "race_id", "driver_id", "best_ms", (F.col("best_ms") - F.col("pole_ms")).alias("gap_ms"))


def lap_position_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per race and driver: places gained and lost from one lap to the next in the running order."""
    laps = Landing(spark, tables_dir).current_laps(["position"])
    by_car = Window.partitionBy("raceId", "driverId").orderBy("lap")
    change = F.lag("position").over(by_car) - F.col("position")
    moves = laps.select("raceId", "driverId", change.alias("change"))
    return moves.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("laps"),
        F.sum(F.when(F.col("change") > 0, F.col("change")).otherwise(0)).cast("bigint").alias("places_gained"),
        F.sum(F.when(F.col("change") < 0, -F.col("change")).otherwise(0)).cast("bigint").alias("places_lost"),
    )


def stint_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per race, driver and stint: first and last lap, laps run and mean lap time.

    A stint ends with a pit stop; the lap a stop is made on belongs to the
    stint before it. Laps and stops of one car are put in lap order, stops
    after the lap they were made on, and a running count of stops numbers the
    stints, so no lap is compared with every stop.
    """
    land = Landing(spark, tables_dir)
    laps = land.current_laps(["milliseconds"]).select(
        "raceId", "driverId", "lap", "milliseconds", F.lit(0).alias("is_stop"))
    # A stop whose lap is unknown cannot be placed between laps, so it opens no stint.
    stops = land.current_stops(["lap"]).filter(F.col("lap").isNotNull()).select(
        "raceId", "driverId", "lap", F.lit(None).cast("int").alias("milliseconds"), F.lit(1).alias("is_stop"))
    in_order = Window.partitionBy("raceId", "driverId").orderBy("lap", "is_stop") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    events = laps.unionByName(stops).withColumn("stint", F.sum("is_stop").over(in_order) + 1)
    on_track = events.filter(F.col("is_stop") == 0)
    return on_track.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "stint").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count(F.lit(1)).alias("laps"),
        F.avg("milliseconds").alias("avg_lap_ms"),
    ).withColumn("stint", F.col("stint").cast("int"))


# Expected-result SQL (DuckDB).
_CUR_RESULTS = """WITH
dedup AS (
  SELECT * FROM results
  QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1
),
cur AS (
  SELECT * FROM dedup QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1
),
r AS (SELECT * FROM races QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) = 1)"""

POSITIONS_GAINED_SQL = _CUR_RESULTS + """,
cars AS (SELECT raceId, COUNT(*) AS cars FROM cur GROUP BY raceId),
g AS (
  SELECT r.year AS race_year, cur.driverId AS driver_id,
         CAST(CASE WHEN cur.grid = 0 THEN cars.cars ELSE cur.grid END - cur.position AS INTEGER) AS gained
  FROM cur JOIN cars ON cur.raceId = cars.raceId JOIN r ON cur.raceId = r.raceId
  WHERE cur.position IS NOT NULL
)
SELECT race_year, driver_id, COUNT(*) AS finishes, SUM(gained)::BIGINT AS places_gained,
       AVG(gained)::DOUBLE AS avg_places_gained
FROM g GROUP BY race_year, driver_id
"""

QUALIFYING_GAP_TO_POLE_SQL = """WITH
q AS (
  SELECT * FROM qualifying
  QUALIFY row_number() OVER (PARTITION BY qualifyId, raceId ORDER BY file_date DESC) = 1
),
t AS (
  SELECT raceId AS race_id, driverId AS driver_id,
         LEAST(
           CASE WHEN regexp_matches(q1, '^(\\d+:)?\\d{1,2}\\.\\d{3}$')
                THEN CAST(COALESCE(NULLIF(regexp_extract(q1, '^(?:(\\d+):)?', 1), ''), '0') AS INTEGER) * 60000
                     + CAST(regexp_extract(q1, '(\\d{1,2})\\.(\\d{3})$', 1) AS INTEGER) * 1000
                     + CAST(regexp_extract(q1, '(\\d{1,2})\\.(\\d{3})$', 2) AS INTEGER) END,
           CASE WHEN regexp_matches(q2, '^(\\d+:)?\\d{1,2}\\.\\d{3}$')
                THEN CAST(COALESCE(NULLIF(regexp_extract(q2, '^(?:(\\d+):)?', 1), ''), '0') AS INTEGER) * 60000
                     + CAST(regexp_extract(q2, '(\\d{1,2})\\.(\\d{3})$', 1) AS INTEGER) * 1000
                     + CAST(regexp_extract(q2, '(\\d{1,2})\\.(\\d{3})$', 2) AS INTEGER) END,
           CASE WHEN regexp_matches(q3, '^(\\d+:)?\\d{1,2}\\.\\d{3}$')
                THEN CAST(COALESCE(NULLIF(regexp_extract(q3, '^(?:(\\d+):)?', 1), ''), '0') AS INTEGER) * 60000
                     + CAST(regexp_extract(q3, '(\\d{1,2})\\.(\\d{3})$', 1) AS INTEGER) * 1000
                     + CAST(regexp_extract(q3, '(\\d{1,2})\\.(\\d{3})$', 2) AS INTEGER) END
         ) AS best_ms
  FROM q
)
SELECT race_id, driver_id, best_ms, best_ms - MIN(best_ms) OVER (PARTITION BY race_id) AS gap_ms
FROM t WHERE best_ms IS NOT NULL
"""

LAP_POSITION_CHANGES_SQL = """WITH
l AS (
  SELECT * FROM lap_times
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1
),
c AS (
  SELECT raceId, driverId, lag(position) OVER (PARTITION BY raceId, driverId ORDER BY lap) - position AS change
  FROM l
)
SELECT raceId AS race_id, driverId AS driver_id, COUNT(*) AS laps,
       SUM(CASE WHEN change > 0 THEN change ELSE 0 END)::BIGINT AS places_gained,
       SUM(CASE WHEN change < 0 THEN -change ELSE 0 END)::BIGINT AS places_lost
FROM c GROUP BY raceId, driverId
"""

STINT_SUMMARY_SQL = """WITH
l AS (
  SELECT * FROM lap_times
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1
),
p AS (
  SELECT * FROM pit_stops
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1
),
tagged AS (
  SELECT l.raceId, l.driverId, l.lap, l.milliseconds,
         CAST(1 + (SELECT COUNT(*) FROM p WHERE p.raceId = l.raceId AND p.driverId = l.driverId
                                             AND p.lap < l.lap) AS INTEGER) AS stint
  FROM l
)
SELECT raceId AS race_id, driverId AS driver_id, stint, MIN(lap) AS first_lap, MAX(lap) AS last_lap,
       COUNT(*) AS laps, AVG(milliseconds)::DOUBLE AS avg_lap_ms
FROM tagged GROUP BY raceId, driverId, stint
"""
