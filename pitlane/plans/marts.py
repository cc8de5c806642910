"""Presentation marts: race results, season standings and scored results.

All functions take processed frames (snake-case columns); only the totals to
be ranked are computed at once, the rest is lazy. The joins start from the fact
table and never carry a hint: the dimension sides are small, and Spark's
adaptive execution turns a join into a broadcast only after measuring the side
at run time, falling back to a sort-merge join when it is large.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane import context
from pitlane.functions import columns as fx
from pitlane.operators.joins import join_spread
from pitlane.operators.ranking import rank_in_groups

RACE_RESULTS_COLUMNS = (
    "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_name", "driver_number",
    "driver_nationality", "team", "grid", "fastest_lap", "race_time", "points", "position", "file_date",
    "created_date",
)

#: Width of the ranges of points that are ranked apart from one another.
POINTS_APART = 12

DRIVER_GROUP = ("race_year", "driver_name", "driver_nationality")
DRIVER_TEAM_GROUP = ("race_year", "driver_name", "driver_nationality", "team")
TEAM_GROUP = ("race_year", "team")


def race_results(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    file_date: str | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """One wide row per result whose race, circuit, driver and team exist; one delivery's or all."""
    facts = results if file_date is None else results.filter(F.col("file_date") == file_date)
    facts = facts.select(
        "race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
        F.col("time").alias("race_time"), "points", "position", "file_date",
    )
    race = races.select(
        "race_id", "race_year", F.col("name").alias("race_name"),
        F.col("race_timestamp").alias("race_date"), "circuit_id",
    )
    circuit = circuits.select("circuit_id", F.col("location").alias("circuit_location"))
    driver = drivers.select(
        "driver_id", F.col("name").alias("driver_name"), F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"),
    )
    team = constructors.select("constructor_id", F.col("name").alias("team"))
    joined = facts.join(race, "race_id").join(circuit, "circuit_id")
    # A few drivers start in most races, so their rows are dealt to several tasks.
    joined = join_spread(joined, driver, "driver_id").join(team, "constructor_id")
    return joined.select(*RACE_RESULTS_COLUMNS[:-1], fx.instant(now).alias("created_date"))


def standings(race_results_df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Season totals per group: summed points, wins, and rank by points then wins within the season."""
    totals = race_results_df.groupBy(*group).agg(
        F.sum("points").cast("double").alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    return ranked_by_points(totals, ["race_year"])


def ranked_by_points(totals: DataFrame, within: Sequence[str]) -> DataFrame:
    """Add ``rank``: by ``total_points``, then ``wins``, among rows that share the given columns."""
    order = [F.col("total_points").desc_nulls_last(), F.col("wins").desc_nulls_last()]
    return rank_in_groups(totals, within, order, F.floor(F.col("total_points") / POINTS_APART))


def driver_standings(race_results_df: DataFrame) -> DataFrame:
    """Per season, driver name and nationality."""
    return standings(race_results_df, DRIVER_GROUP)


def driver_team_standings(race_results_df: DataFrame) -> DataFrame:
    """Per season, driver and team: a driver who changes team is ranked once per team."""
    return standings(race_results_df, DRIVER_TEAM_GROUP)


def constructor_standings(race_results_df: DataFrame) -> DataFrame:
    """Per season and team name."""
    return standings(race_results_df, TEAM_GROUP)


def championship_progress(race_results_df: DataFrame) -> DataFrame:
    """Driver standings after every race day (``race_day``) of every season, for all who have raced by then.

    A driver's running totals hold from one of their race days to the next, so
    they are spread over the season's days in between. Rows without a day are left out.
    """
    daily = race_results_df.filter("race_day IS NOT NULL").groupBy(*DRIVER_GROUP, "race_day").agg(
        F.sum("points").cast("double").alias("points"), F.count_if(F.col("position") == 1).alias("won"))
    daily = context.checkpoint(daily, "race-days")
    career = Window.partitionBy(*DRIVER_GROUP).orderBy("race_day")
    running = daily.select(*DRIVER_GROUP, F.col("race_day").alias("since"), F.lead("race_day").over(career).alias("until"),
                           F.sum("points").over(career).alias("total_points"), F.sum("won").over(career).alias("wins"))
    # A season has at most one race day per day of the year.
    calendar = daily.groupBy(F.col("race_year").alias("season")).agg(F.collect_set("race_day").alias("days"))
    days = F.filter("days", lambda d: (d >= F.col("since")) & (F.col("until").isNull() | (d < F.col("until"))))
    spread = running.join(calendar, F.col("race_year").eqNullSafe(F.col("season"))).select(
        "race_year", F.explode(days).alias("race_day"), "driver_name", "driver_nationality", "total_points", "wins")
    return ranked_by_points(spread, ["race_year", "race_day"])


def calculated_race_results(
    results: DataFrame, drivers: DataFrame, constructors: DataFrame, races: DataFrame, base: int = 11
) -> DataFrame:
    """Every top-ten finish scored alike, ``base - position``, so drivers of all eras compare."""
    top = results.filter(F.col("position").between(1, 10)).select(
        "race_id", "driver_id", "constructor_id", "position", "points"
    )
    joined = (
        top.join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id")
        .join(constructors.select("constructor_id", F.col("name").alias("team_name")), "constructor_id")
        .join(races.select("race_id", "race_year"), "race_id")
    )
    return joined.select(
        "race_year", "team_name", "driver_name", "position", "points",
        fx.position_points("position", base).alias("calculated_points"),
    )


def scored_with_ids(
    results: DataFrame, drivers: DataFrame, constructors: DataFrame, races: DataFrame, base: int = 11
) -> DataFrame:
    """Top-ten finishes with ids, as the incrementally maintained scored table stores them."""
    top = results.filter(F.col("position") <= 10).select("race_id", "driver_id", "constructor_id", "position", "points")
    joined = (
        top.join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id")
        .join(constructors.select("constructor_id", F.col("name").alias("team_name")), "constructor_id")
        .join(races.select("race_id", "race_year"), "race_id")
    )
    return joined.select(
        "race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
        F.col("points").cast("int").alias("points"),
        fx.position_points("position", base).alias("calculated_points"),
    )
