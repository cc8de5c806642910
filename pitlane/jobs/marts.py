"""Mart jobs over the landed tables: race results, standings, scored results, dominance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane import context
from pitlane.jobs.common import RACE_RESULTS_ROWS_SQL, SCORED_ROWS_SQL, current
from pitlane.operators import quality
from pitlane.operators.ranking import rank_in_groups
from pitlane.plans import analysis, marts
from pitlane.sources.landed import Landing


def race_results_rows(spark: SparkSession, tables_dir: str, file_date: str | None = None) -> DataFrame:
    c = current(spark, tables_dir)
    return marts.race_results(c.results, c.races, c.circuits, c.drivers, c.constructors, file_date=file_date)


def scored_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = current(spark, tables_dir)
    return marts.calculated_race_results(c.results, c.drivers, c.constructors, c.races)


def race_results(spark: SparkSession, tables_dir: str, file_date: str | None = None) -> DataFrame:
    """One wide row per current result with its race, circuit, driver and team."""
    return race_results_rows(spark, tables_dir, file_date)


def driver_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season standings per driver name and nationality."""
    return marts.driver_standings(race_results_rows(spark, tables_dir))


def driver_team_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season standings per driver and team."""
    return marts.driver_team_standings(race_results_rows(spark, tables_dir))


def constructor_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season standings per team name."""
    return marts.constructor_standings(race_results_rows(spark, tables_dir))


def championship_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver standings after every race day, to follow how each title was won."""
    days = Landing(spark, tables_dir).current("races", ["date"]).select(F.col("raceId").alias("race_id"), F.col("date").alias("race_day"))
    return marts.championship_progress(race_results_rows(spark, tables_dir).join(days, "race_id"))


def calculated_race_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored top-ten finishes, stored as a Parquet table and read back."""
    name = context.fresh_name("calculated_race_results")
    path = context.fresh_folder(spark, "calculated_race_results")
    scored_rows(spark, tables_dir).write.format("parquet").option("path", path).saveAsTable(name)
    return spark.table(name)


def dominant_drivers(spark: SparkSession, tables_dir: str, min_races: int = analysis.DRIVER_MIN_RACES) -> DataFrame:
    return analysis.dominant_drivers(scored_rows(spark, tables_dir), min_races)


def dominant_drivers_in_period(spark: SparkSession, tables_dir: str, first_year: int = 2011, last_year: int = 2020,
                               min_races: int = analysis.DRIVER_MIN_RACES) -> DataFrame:
    return analysis.dominant_drivers(scored_rows(spark, tables_dir), min_races, first_year, last_year)


def dominant_teams(spark: SparkSession, tables_dir: str, min_races: int = analysis.TEAM_MIN_RACES) -> DataFrame:
    return analysis.dominant_teams(scored_rows(spark, tables_dir), min_races)


def dominant_teams_in_period(spark: SparkSession, tables_dir: str, first_year: int = 2011, last_year: int = 2020,
                             min_races: int = analysis.TEAM_MIN_RACES) -> DataFrame:
    return analysis.dominant_teams(scored_rows(spark, tables_dir), min_races, first_year, last_year)


def ranked_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.ranked_drivers(scored_rows(spark, tables_dir))


def ranked_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.ranked_teams(scored_rows(spark, tables_dir))


def top_driver_trend(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return analysis.top_driver_trend(scored_rows(spark, tables_dir), k)


def top_team_trend(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return analysis.top_team_trend(scored_rows(spark, tables_dir), k)


def compare_seasons(spark: SparkSession, tables_dir: str, year_a: int = 2018, year_b: int = 2020,
                    how: str = "full") -> DataFrame:
    """Driver-and-team standings of two seasons side by side per driver name (any join type)."""
    st = marts.driver_team_standings(race_results_rows(spark, tables_dir))
    cols = ["race_year", "driver_name", "team", "total_points", "wins", "rank"]
    left = st.filter(F.col("race_year") == year_a).select(*[F.col(c).alias(f"left_{c}") for c in cols])
    right = st.filter(F.col("race_year") == year_b).select(*[F.col(c).alias(f"right_{c}") for c in cols])
    return left.join(right, left.left_driver_name == right.right_driver_name, how)


def seasons_in_delivery(spark: SparkSession, tables_dir: str, file_date: str = "2021-04-18") -> DataFrame:
    """The seasons a delivery's results touch: what incremental standings must recompute."""
    c = current(spark, tables_dir)
    touched = Landing(spark, tables_dir).delivery("results", file_date).select(F.col("raceId").alias("race_id"))
    races = c.races.select("race_id", "race_year")
    return races.join(touched, "race_id", "left_semi").select("race_year").distinct()


def season_summary(spark: SparkSession, tables_dir: str, race_year: int = 2020) -> DataFrame:
    """Plain and distinct aggregates over one season's race results, in one row."""
    rows = race_results_rows(spark, tables_dir).filter(F.col("race_year") == race_year)
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("race_name").alias("named_races"),
        F.count_distinct("race_name").alias("distinct_races"),
        F.sum("points").cast("double").alias("total_points"),
    )


def _driver_points(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("points").cast("double").alias("total_points"),
        F.count_distinct("race_name").alias("number_of_races"),
    )


def driver_points_in_season(spark: SparkSession, tables_dir: str, race_year: int = 2020) -> DataFrame:
    """Points and number of distinct races per driver in one season."""
    rows = race_results_rows(spark, tables_dir).filter(F.col("race_year") == race_year)
    return _driver_points(rows, ["driver_name"])


def season_driver_ranks(spark: SparkSession, tables_dir: str, years: tuple[int, ...] = (2019, 2020)) -> DataFrame:
    """Drivers ranked by points within each of the given seasons."""
    rows = race_results_rows(spark, tables_dir).filter(F.col("race_year").isin(list(years)))
    totals = _driver_points(rows, ["race_year", "driver_name"])
    points = F.col("total_points")
    return rank_in_groups(totals, ["race_year"], [points.desc_nulls_last()], F.floor(points / marts.POINTS_APART))


def rows_per_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the race results mart per season: unchanged by a replayed delivery."""
    return quality.partition_profile(race_results_rows(spark, tables_dir), ["race_year"])


# Expected-result SQL (DuckDB) for the jobs above whose output does not carry a run time.
_STANDING_TOTALS = """
  SUM(points)::DOUBLE AS total_points, COUNT(*) FILTER (WHERE position = 1) AS wins"""


def _standings_sql(group: str) -> str:
    return RACE_RESULTS_ROWS_SQL + f"""
SELECT {group},{_STANDING_TOTALS},
  CAST(RANK() OVER (PARTITION BY race_year ORDER BY SUM(points) DESC NULLS LAST,
                    COUNT(*) FILTER (WHERE position = 1) DESC) AS INTEGER) AS rank
FROM race_results GROUP BY {group}
"""


DRIVER_STANDINGS_SQL = _standings_sql("race_year, driver_name, driver_nationality")
DRIVER_TEAM_STANDINGS_SQL = _standings_sql("race_year, driver_name, driver_nationality, team")
CONSTRUCTOR_STANDINGS_SQL = _standings_sql("race_year, team")

CALCULATED_RACE_RESULTS_SQL = SCORED_ROWS_SQL + "\nSELECT * FROM scored"


def _dominance_sql(by: str, min_races: int, where: str = "") -> str:
    return SCORED_ROWS_SQL + f"""
SELECT {by}, COUNT(*) AS total_races, SUM(calculated_points)::BIGINT AS total_points,
       AVG(calculated_points)::DOUBLE AS avg_points
FROM scored {where} GROUP BY {by} HAVING COUNT(*) >= {min_races} ORDER BY avg_points DESC
"""


DOMINANT_DRIVERS_SQL = _dominance_sql("driver_name", 50)
DOMINANT_DRIVERS_IN_PERIOD_SQL = _dominance_sql("driver_name", 50, "WHERE race_year BETWEEN 2011 AND 2020")
DOMINANT_TEAMS_SQL = _dominance_sql("team_name", 100)
DOMINANT_TEAMS_IN_PERIOD_SQL = _dominance_sql("team_name", 100, "WHERE race_year BETWEEN 2011 AND 2020")


def _ranked_sql(by: str, min_races: int, rank_name: str) -> str:
    return SCORED_ROWS_SQL + f"""
SELECT {by}, COUNT(*) AS total_races, SUM(calculated_points)::BIGINT AS total_points,
       AVG(calculated_points)::DOUBLE AS avg_points,
       CAST(RANK() OVER (ORDER BY AVG(calculated_points) DESC) AS INTEGER) AS {rank_name}
FROM scored GROUP BY {by} HAVING COUNT(*) >= {min_races} ORDER BY avg_points DESC
"""


RANKED_DRIVERS_SQL = _ranked_sql("driver_name", 50, "driver_rank")
RANKED_TEAMS_SQL = _ranked_sql("team_name", 100, "team_rank")


def _trend_sql(by: str, min_races: int, k: int) -> str:
    return SCORED_ROWS_SQL + f""",
ranked AS (
  SELECT {by}, RANK() OVER (ORDER BY AVG(calculated_points) DESC) AS r
  FROM scored GROUP BY {by} HAVING COUNT(*) >= {min_races}
)
SELECT race_year, {by}, COUNT(*) AS total_races, SUM(calculated_points)::BIGINT AS total_points,
       AVG(calculated_points)::DOUBLE AS avg_points
FROM scored WHERE EXISTS (SELECT 1 FROM ranked WHERE ranked.r <= {k} AND ranked.{by} IS NOT DISTINCT FROM scored.{by})
GROUP BY race_year, {by} ORDER BY race_year, avg_points DESC
"""


TOP_DRIVER_TREND_SQL = f"SELECT * FROM ({_trend_sql('driver_name', 50, 10)}) WHERE driver_name IS NOT NULL"
TOP_TEAM_TREND_SQL = _trend_sql("team_name", 100, 5)

COMPARE_SEASONS_SQL = RACE_RESULTS_ROWS_SQL + """,
st AS (
  SELECT race_year, driver_name, driver_nationality, team,""" + _STANDING_TOTALS + """,
    CAST(RANK() OVER (PARTITION BY race_year ORDER BY SUM(points) DESC NULLS LAST,
                      COUNT(*) FILTER (WHERE position = 1) DESC) AS INTEGER) AS rank
  FROM race_results GROUP BY race_year, driver_name, driver_nationality, team
),
l AS (SELECT race_year, driver_name, team, total_points, wins, rank FROM st WHERE race_year = 2018),
r AS (SELECT race_year, driver_name, team, total_points, wins, rank FROM st WHERE race_year = 2020)
SELECT l.race_year AS left_race_year, l.driver_name AS left_driver_name, l.team AS left_team,
       l.total_points AS left_total_points, l.wins AS left_wins, l.rank AS left_rank,
       r.race_year AS right_race_year, r.driver_name AS right_driver_name, r.team AS right_team,
       r.total_points AS right_total_points, r.wins AS right_wins, r.rank AS right_rank
FROM l FULL OUTER JOIN r ON l.driver_name = r.driver_name
"""

CHAMPIONSHIP_PROGRESS_SQL = RACE_RESULTS_ROWS_SQL + """,
dated AS (
  SELECT r.*, c.date AS race_day FROM race_results r JOIN cur_races c ON c.raceId = r.race_id WHERE c.date IS NOT NULL
),
days AS (SELECT DISTINCT race_year, race_day FROM dated)
SELECT d.race_year, d.race_day, r.driver_name, r.driver_nationality, SUM(r.points)::DOUBLE AS total_points,
       COUNT(*) FILTER (WHERE r.position = 1) AS wins,
       CAST(RANK() OVER (PARTITION BY d.race_year, d.race_day ORDER BY SUM(r.points) DESC NULLS LAST,
                         COUNT(*) FILTER (WHERE r.position = 1) DESC) AS INTEGER) AS rank
FROM days d JOIN dated r ON r.race_year IS NOT DISTINCT FROM d.race_year AND r.race_day <= d.race_day
GROUP BY d.race_year, d.race_day, r.driver_name, r.driver_nationality
"""

SEASONS_IN_DELIVERY_SQL = """
WITH cur_races AS (
  SELECT * FROM races QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) = 1
)
SELECT DISTINCT year AS race_year FROM cur_races
WHERE raceId IN (SELECT raceId FROM results WHERE file_date = '2021-04-18')
"""

SEASON_SUMMARY_SQL = RACE_RESULTS_ROWS_SQL + """
SELECT COUNT(*) AS rows, COUNT(race_name) AS named_races, COUNT(DISTINCT race_name) AS distinct_races,
       SUM(points)::DOUBLE AS total_points
FROM race_results WHERE race_year = 2020
"""

DRIVER_POINTS_IN_SEASON_SQL = RACE_RESULTS_ROWS_SQL + """
SELECT driver_name, SUM(points)::DOUBLE AS total_points, COUNT(DISTINCT race_name) AS number_of_races
FROM race_results WHERE race_year = 2020 GROUP BY driver_name
"""

SEASON_DRIVER_RANKS_SQL = RACE_RESULTS_ROWS_SQL + """
SELECT race_year, driver_name, SUM(points)::DOUBLE AS total_points,
       COUNT(DISTINCT race_name) AS number_of_races,
       CAST(RANK() OVER (PARTITION BY race_year ORDER BY SUM(points) DESC NULLS LAST) AS INTEGER) AS rank
FROM race_results WHERE race_year IN (2019, 2020) GROUP BY race_year, driver_name
"""

ROWS_PER_SEASON_SQL = RACE_RESULTS_ROWS_SQL + """
SELECT race_year, COUNT(*) AS rows FROM race_results GROUP BY race_year
"""

# Rows without the run-time column (created_date), for checking race_results.
RACE_RESULTS_ROWS_ONLY_SQL = RACE_RESULTS_ROWS_SQL + "\nSELECT * FROM race_results"
