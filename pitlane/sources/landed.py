"""The landed delivery tables: one Parquet table per dataset, every row tagged with its file_date.

A landing zone keeps each dataset's deliveries together in one columnar table,
so a question about "the current circuits" or "results of one delivery" is a
filtered scan that Spark prunes at the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pitlane.operators import snapshots

# Dataset name -> its id column, for the dimension snapshots.
DIMENSION_KEYS = {
    "circuits": "circuitId",
    "constructors": "constructorId",
    "drivers": "driverId",
    "races": "raceId",
}

#: Laps that one task sorts at a time, which takes about 100 MB.
LAPS_PER_TASK = 500_000


class Landing:
    """Reads the landed tables under one folder (``<root>/<dataset>.parquet``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Every delivered row of a dataset, repeats included."""
        return self.spark.read.parquet(self.path(name))

    def delivery(self, name: str, file_date: str) -> DataFrame:
        """The rows of one delivery; the date filter reaches the Parquet scan."""
        df = self.table(name)
        return df.filter(df.file_date == file_date)

    def columns(self, name: str, columns: Sequence[str] | None, required: Sequence[str]) -> DataFrame:
        """A dataset pruned to the columns a question needs, before any row is packed or shuffled."""
        df = self.table(name)
        if columns is None:
            return df
        wanted = list(dict.fromkeys([*required, *columns]))
        return df.select(*wanted)

    def current(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Current dimension rows: per id, the row of the latest delivery."""
        key = DIMENSION_KEYS[name]
        return snapshots.latest_per_key(self.columns(name, columns, [key, "file_date"]), [key])

    def current_results(self, columns: Sequence[str] | None = None) -> DataFrame:
        need = ["resultId", "raceId", "driverId", "file_date"]
        return snapshots.current_results(self.columns("results", columns, need))

    def current_laps(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Current laps, all of one race and driver in one partition.

        Laps are by far the largest table and few are sent again, so they are
        dealt to as many tasks as their number asks for, before any is sorted.
        """
        need = ["raceId", "driverId", "lap", "file_date"]
        tasks = max(1, -(-self.table("lap_times").count() // LAPS_PER_TASK))
        return snapshots.current_laps(self.columns("lap_times", columns, need).repartition(tasks, "raceId", "driverId"))

    def current_stops(self, columns: Sequence[str] | None = None) -> DataFrame:
        need = ["raceId", "driverId", "stop", "file_date"]
        return snapshots.current_stops(self.columns("pit_stops", columns, need))

    def file_dates(self, name: str) -> list[str]:
        """The delivery dates present in a dataset, oldest first (a handful of values)."""
        rows = self.table(name).select("file_date").distinct().orderBy("file_date").collect()
        return [r.file_date for r in rows if r.file_date is not None]
