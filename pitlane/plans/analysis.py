"""Dominance reports over scored results (top-ten finishes worth ``11 - position``).

``total_races`` counts top-ten finishes, not starts, and a team counts once
per car, because the scored rows are already filtered to the top ten.
Thresholds are inclusive: a driver with exactly ``min_races`` finishes counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane import context
from pitlane.operators.ranking import rank_over_all, top_k_with_ties

DRIVER_MIN_RACES = 50
TEAM_MIN_RACES = 100


def _measures() -> list:
    return [
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("bigint").alias("total_points"),
        F.avg("calculated_points").alias("avg_points"),
    ]


def dominance(
    scored: DataFrame, by: str, min_races: int, first_year: int | None = None, last_year: int | None = None
) -> DataFrame:
    """Count, sum and mean score per ``by`` value with at least ``min_races`` rows, best mean first.

    With a period, only rows of seasons ``first_year`` to ``last_year`` count, for the threshold too;
    either end may be open.
    """
    rows = scored
    if first_year is not None:
        rows = rows.filter(F.col("race_year") >= first_year)
    if last_year is not None:
        rows = rows.filter(F.col("race_year") <= last_year)
    totals = rows.groupBy(by).agg(*_measures()).filter(F.col("total_races") >= min_races)
    return totals.orderBy(F.col("avg_points").desc())


def dominant_drivers(scored: DataFrame, min_races: int = DRIVER_MIN_RACES,
                     first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    return dominance(scored, "driver_name", min_races, first_year, last_year)


def dominant_teams(scored: DataFrame, min_races: int = TEAM_MIN_RACES,
                   first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    return dominance(scored, "team_name", min_races, first_year, last_year)


def ranked(scored: DataFrame, by: str, min_races: int, rank_name: str) -> DataFrame:
    """:func:`dominance` with an all-time rank by mean score (ties share a rank and leave gaps).

    The totals (one row per driver or team) are checkpointed once, because
    the rank reads them in several branches.
    """
    totals = context.checkpoint(scored.groupBy(by).agg(*_measures()).filter(F.col("total_races") >= min_races))
    return rank_over_all(totals, "avg_points", rank_name).orderBy(F.col("avg_points").desc())


def ranked_drivers(scored: DataFrame, min_races: int = DRIVER_MIN_RACES) -> DataFrame:
    return ranked(scored, "driver_name", min_races, "driver_rank")


def ranked_teams(scored: DataFrame, min_races: int = TEAM_MIN_RACES) -> DataFrame:
    return ranked(scored, "team_name", min_races, "team_rank")


def trend(scored: DataFrame, by: str, min_races: int, k: int) -> DataFrame:
    """Per season, the measures of the all-time top ``k`` (by rank, so ties may add more), with no yearly threshold.

    The scored rows are aggregated once per season and name; the all-time
    totals and the choice of the top ``k`` are derived from that small,
    checkpointed aggregate instead of reading the scored rows again.
    """
    yearly = context.checkpoint(scored.groupBy("race_year", by).agg(
        F.count(F.lit(1)).alias("total_races"), F.sum("calculated_points").cast("bigint").alias("total_points")))
    totals = yearly.groupBy(by).agg(F.sum("total_races").alias("total_races"),
                                    F.sum("total_points").alias("total_points"))
    totals = totals.withColumn("avg_points", F.col("total_points") / F.col("total_races")) \
        .filter(F.col("total_races") >= min_races)
    chosen = top_k_with_ties(totals, "avg_points", k).select(by)
    picked = yearly.join(chosen, yearly[by].eqNullSafe(chosen[by]), "left_semi")
    out = picked.withColumn("avg_points", F.col("total_points") / F.col("total_races"))
    return out.select("race_year", by, "total_races", "total_points", "avg_points").orderBy(
        F.col("race_year").asc(), F.col("avg_points").desc())


def top_driver_trend(scored: DataFrame, k: int = 10, min_races: int = DRIVER_MIN_RACES) -> DataFrame:
    """The trend of named drivers; rows without a name keep their place in the ranking but are left out."""
    return trend(scored, "driver_name", min_races, k).filter("driver_name IS NOT NULL")


def top_team_trend(scored: DataFrame, k: int = 5, min_races: int = TEAM_MIN_RACES) -> DataFrame:
    return trend(scored, "team_name", min_races, k)
