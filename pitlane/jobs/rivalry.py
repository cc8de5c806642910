"""Reports that compare cars: team-mates against each other, gaps lap by lap, and the reliability of teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.functions import columns as fx
from pitlane.sources.landed import Landing


def team_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season and team: starts, classified finishes, and what its other cars dropped out with.

    One row per retirement letter and cause, with its share of the team's
    retirements; a team without any has one row. Rows are counted per cause
    before a team's totals are formed, so no task holds a team's results.
    """
    land = Landing(spark, tables_dir)
    results = land.current_results(["constructorId", "position", "positionText", "statusId"])
    races = land.current("races", ["year"]).select("raceId", F.col("year").alias("race_year"))
    teams = land.current("constructors", ["name"]).select("constructorId", F.col("name").alias("team"))
    causes = land.table("status").select(F.col("statusId").cast("string").alias("statusId"), "status")
    finished = F.col("position").isNotNull()
    counted = results.join(races, "raceId").join(teams, "constructorId").join(causes, "statusId", "left").groupBy(
        "race_year", "team", finished.alias("finished"), F.when(~finished, F.col("positionText")).alias("position_text"),
        F.when(~finished, F.col("status")).alias("cause")).count()
    team = Window.partitionBy("race_year", "team")
    rows = counted.select("*", F.sum("count").over(team).alias("starts"),
                          F.sum(F.when(F.col("finished"), F.col("count")).otherwise(0)).over(team).alias("classified"))
    dropped_out = F.when(~F.col("finished"), F.col("count"))
    return rows.filter("NOT finished OR starts = classified").select(
        "race_year", "team", "starts", "classified", "position_text", "cause", F.coalesce(dropped_out, F.lit(0)).alias("retirements"),
        (dropped_out / (F.col("starts") - F.col("classified"))).alias("share"))


def teammate_duels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driver: races finished against team-mates, how many of them were won, and against how many others."""
    land = Landing(spark, tables_dir)
    cars = land.current_results(["constructorId", "position"]).filter("position IS NOT NULL").select(
        "raceId", "constructorId", F.col("driverId").alias("driver_id"), "position")
    others = cars.withColumnsRenamed({"driver_id": "mate", "position": "mate_position"})
    duels = cars.join(others, ["raceId", "constructorId"]).filter("driver_id != mate").groupBy("driver_id").agg(
        F.count("*").alias("duels"), F.count_if(F.col("position") < F.col("mate_position")).alias("duels_won"),
        F.countDistinct("mate").alias("teammates"))
    names = land.current("drivers", ["name"]).select(F.col("driverId").alias("driver_id"), fx.full_name("name.forename", "name.surname").alias("driver_name"))
    return duels.join(names, "driver_id", "left").select(
        "driver_id", "driver_name", "duels", "duels_won", "teammates", (F.col("duels_won") / F.col("duels")).alias("win_share"))


def lap_gap_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every car's elapsed time after each lap, and its gap to the fastest car after as many laps.

    A car drops out of the chart at its first missing or untimed lap.
    """
    laps = Landing(spark, tables_dir).current_laps(["milliseconds"]).filter("lap >= 1")
    so_far = Window.partitionBy("raceId", "driverId").orderBy("lap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    timed = laps.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap",
                        F.sum("milliseconds").over(so_far).alias("elapsed_ms"), F.count("milliseconds").over(so_far).alias("timed"))
    fastest = F.min("elapsed_ms").over(Window.partitionBy("race_id", "lap"))
    return timed.filter("timed = lap").drop("timed").withColumn("gap_ms", F.col("elapsed_ms") - fastest)


# Expected-result SQL (DuckDB).
_CURRENT = """WITH
dedup AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1),
cur AS (SELECT * FROM dedup QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1)"""

TEAM_RELIABILITY_SQL = _CURRENT + """,
r AS (SELECT * FROM races QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) = 1),
k AS (SELECT * FROM constructors QUALIFY row_number() OVER (PARTITION BY constructorId ORDER BY file_date DESC) = 1),
x AS (SELECT r.year, k.name, cur.position, cur.positionText, s.status
      FROM cur JOIN r USING (raceId) JOIN k USING (constructorId) LEFT JOIN status s ON CAST(s.statusId AS VARCHAR) = cur.statusId),
g AS (SELECT year, name, COUNT(*) AS starts, COUNT(position) AS classified FROM x GROUP BY year, name),
d AS (SELECT year, name, positionText, status, COUNT(*) AS n FROM x WHERE position IS NULL GROUP BY ALL)
SELECT g.year AS race_year, g.name AS team, starts, classified, positionText AS position_text, status AS cause,
       COALESCE(n, 0) AS retirements, n / (starts - classified) AS share
FROM g LEFT JOIN d ON g.year IS NOT DISTINCT FROM d.year AND g.name IS NOT DISTINCT FROM d.name
"""

TEAMMATE_DUELS_SQL = _CURRENT + """,
n AS (SELECT * FROM drivers QUALIFY row_number() OVER (PARTITION BY driverId ORDER BY file_date DESC) = 1)
SELECT a.driverId AS driver_id, ANY_VALUE(n.name.forename || ' ' || n.name.surname) AS driver_name, COUNT(*) AS duels,
       COUNT(*) FILTER (a.position < b.position) AS duels_won, COUNT(DISTINCT b.driverId) AS teammates,
       COUNT(*) FILTER (a.position < b.position) / COUNT(*) AS win_share
FROM cur a JOIN cur b ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId <> b.driverId
LEFT JOIN n ON n.driverId = a.driverId
WHERE a.position IS NOT NULL AND b.position IS NOT NULL GROUP BY a.driverId
"""

LAP_GAP_CHART_SQL = """WITH
l AS (SELECT * FROM lap_times WHERE lap >= 1
      QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1),
e AS (SELECT a.raceId AS race_id, a.driverId AS driver_id, a.lap, SUM(b.milliseconds)::BIGINT AS elapsed_ms
      FROM l a JOIN l b ON a.raceId = b.raceId AND a.driverId = b.driverId AND b.lap <= a.lap
      GROUP BY ALL HAVING COUNT(b.milliseconds) = a.lap)
SELECT *, elapsed_ms - MIN(elapsed_ms) OVER (PARTITION BY race_id, lap) AS gap_ms FROM e
"""
