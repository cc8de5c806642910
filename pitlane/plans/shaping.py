"""Turning delivered rows into processed rows.

Every dataset keeps its delivered values exactly (no trimming, ``\\N`` text
kept) and gains snake-case names and audit columns. Two columns are derived:
the races' start timestamp and the drivers' full name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.datasets import RACE_RANGE_COLUMN, RACE_RANGE_WIDTH, Dataset
from pitlane.functions import columns as fx


def derived_column(dataset: Dataset, name: str, race_time_fallback: bool = False) -> Column:
    if dataset.name == "races" and name == "race_timestamp":
        build = fx.timestamp_or_midnight if race_time_fallback else fx.parse_timestamp
        return build("date", "time")
    if dataset.name == "drivers" and name == "name":
        return fx.full_name("name.forename", "name.surname")
    raise KeyError(f"{dataset.name}.{name} is not a derived column")


def processed_columns(dataset: Dataset, race_time_fallback: bool = False) -> list[Column]:
    """The processed business columns of a dataset, built from its delivered fields."""
    out = []
    for src, name in dataset.columns:
        expr = derived_column(dataset, name, race_time_fallback) if src is None else F.col(src)
        out.append(expr.alias(name))
    return out


def shape(
    dataset: Dataset,
    delivered: DataFrame,
    data_source: str | None = "",
    file_date: str | None = None,
    now: dt.datetime | None = None,
    race_time_fallback: bool = False,
) -> DataFrame:
    """Delivered rows as processed rows with ``data_source``, ``file_date`` and ``ingestion_date``.

    ``file_date`` None keeps each row's own delivery date (the rows must carry one).
    """
    date = F.col("file_date") if file_date is None else F.lit(file_date)
    return delivered.select(
        *processed_columns(dataset, race_time_fallback),
        F.lit(data_source).cast("string").alias("data_source"),
        date.cast("string").alias("file_date"),
        fx.instant(now).alias("ingestion_date"),
    )


def add_audit_columns(df: DataFrame, data_source: str | None, file_date: str | None,
                      now: dt.datetime | None = None) -> DataFrame:
    """Lineage and load time: ``data_source``, ``file_date`` and one ``ingestion_date`` for all rows."""
    return df.select(
        *df.columns,
        F.lit(data_source).cast("string").alias("data_source"),
        F.lit(file_date).cast("string").alias("file_date"),
        fx.instant(now).alias("ingestion_date"),
    )


def processed_view(dataset: Dataset, current: DataFrame) -> DataFrame:
    """Current delivered rows under processed names, keeping their file_date, without load audit columns.

    Only the processed columns whose delivered fields are present are built, so
    a pruned input stays pruned.
    """
    present = set(current.columns)
    needs = {"race_timestamp": {"date", "time"}, "name": {"name"}}
    cols = []
    for src, name in dataset.columns:
        if src is None:
            if needs.get(name, set()) <= present:
                cols.append(derived_column(dataset, name).alias(name))
        elif src in present:
            cols.append(F.col(src).alias(name))
    return current.select(*cols, F.col("file_date").cast("string").alias("file_date"))


def with_race_range(df: DataFrame, width: int = RACE_RANGE_WIDTH) -> DataFrame:
    """Add the partition column of processed facts: the lower bound of the row's race-id range."""
    return df.withColumn(RACE_RANGE_COLUMN, (F.floor(F.col("race_id") / width) * width).cast("bigint"))
