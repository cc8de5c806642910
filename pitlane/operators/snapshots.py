"""Current rows of delivered tables.

Deliveries repeat dimension rows and re-send facts, so most questions start
from "the current row per key". This is ``row_number() = 1`` over the key:
Spark plans it as a group limit that runs first inside each map task
(``WindowGroupLimit``, partial) and again after the shuffle, so a key with many
copies is cut to one row per task before it moves, and Catalyst still prunes
every column the question does not read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "_row_in_key"


def first_per_key(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """One row per key: the first in ``order`` (ties must be copies)."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    return df.withColumn(_RN, rank).filter(F.col(_RN) == 1).drop(_RN)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str = "file_date") -> DataFrame:
    """One row per key: the row with the greatest ``order`` value (ties must be copies)."""
    return first_per_key(df, keys, F.col(order).desc_nulls_last())


def lowest_per_key(df: DataFrame, keys: Sequence[str], by: str) -> DataFrame:
    """One row per key: the row with the smallest ``by`` value (ties must be copies)."""
    return first_per_key(df, keys, F.col(by).asc_nulls_last())


def dedupe_by_key(df: DataFrame, keys: Sequence[str], by: str | None = None) -> DataFrame:
    """One row per key, keeping the lowest ``by``; without ``by`` any one row is kept."""
    if by is None:
        return df.dropDuplicates(list(keys))
    return lowest_per_key(df, keys, by)


def dedupe_results_per_delivery(results: DataFrame) -> DataFrame:
    """Per delivery, one row per race and driver: the lowest resultId; equal rows count once."""
    return lowest_per_key(results, ["file_date", "raceId", "driverId"], "resultId")


def current_results(results: DataFrame) -> DataFrame:
    """Results as they stand after every delivery: deduplicated per delivery, then latest per result."""
    return latest_per_key(dedupe_results_per_delivery(results), ["resultId", "raceId"])


def current_laps(lap_times: DataFrame) -> DataFrame:
    """One row per race, driver and lap: the latest delivery's copy."""
    return latest_per_key(lap_times, ["raceId", "driverId", "lap"])


def current_stops(pit_stops: DataFrame) -> DataFrame:
    """One row per race, driver and stop: the latest delivery's copy."""
    return latest_per_key(pit_stops, ["raceId", "driverId", "stop"])
