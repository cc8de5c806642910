"""Point-in-time reads from an append-only change table.

A keyed table's history is kept as two Parquet folders:

* ``changes``: one row per key and version in which the key was inserted,
  updated or deleted, holding the tracked values after the change (before it,
  for a delete) and ``_version``, ``_committed_at``, ``_operation``,
  ``_change``;
* ``commits``: one row per version with its time and operation, and the
  retention cutoff once history has been purged.

Every read is a filter and a latest-row-per-key group limit over ``changes``;
nothing is collected except the commit log's bounds (one row per version).
A write that changes nothing still records its commit, with no change rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitlane import context
from pitlane.operators import merge as mg
from pitlane.operators.snapshots import first_per_key

META = ("_version", "_committed_at", "_operation", "_change")
COMMITS_SCHEMA = "_version BIGINT, _committed_at TIMESTAMP, _operation STRING, _retained_from TIMESTAMP"
DEFAULT_RETAIN_HOURS = 168


class HistoryError(ValueError):
    """A request the recorded history cannot answer."""


def record_changes(before: DataFrame, after: DataFrame, keys: Sequence[str], version: int,
                   at: dt.datetime, operation: str) -> DataFrame:
    """Change rows that turn ``before`` into ``after``: one full outer join on the key.

    A key is updated when any tracked value differs, NULL equal to NULL.
    """
    tracked = [c for c in after.columns]
    b = before.select(*[F.col(c).alias(f"__b_{c}") for c in tracked], F.lit(True).alias("__b"))
    a = after.select(*[F.col(c).alias(f"__a_{c}") for c in tracked], F.lit(True).alias("__a"))
    cond = reduce(lambda x, y: x & y, [b[f"__b_{k}"] == a[f"__a_{k}"] for k in keys])
    j = b.join(a, cond, "full")
    same = reduce(lambda x, y: x & y, [F.col(f"__b_{c}").eqNullSafe(F.col(f"__a_{c}")) for c in tracked])
    change = (
        F.when(F.col("__b").isNull(), F.lit("insert"))
        .when(F.col("__a").isNull(), F.lit("delete"))
        .when(~same, F.lit("update"))
    )
    values = [F.when(F.col("__a").isNull(), F.col(f"__b_{c}")).otherwise(F.col(f"__a_{c}")).alias(c) for c in tracked]
    out = j.select(*values, change.alias("_change")).filter(F.col("_change").isNotNull())
    return out.select(
        *tracked,
        F.lit(version).cast("bigint").alias("_version"),
        F.lit(_utc(at)).cast("timestamp").alias("_committed_at"),
        F.lit(operation).alias("_operation"),
        "_change",
    )


def state_from_changes(changes: DataFrame, keys: Sequence[str], version: int | None = None) -> DataFrame:
    """The table as of a version: per key, its latest change at or before it, unless that is a delete."""
    rows = changes if version is None else changes.filter(F.col("_version") <= version)
    tracked = [c for c in changes.columns if c not in META]
    latest = first_per_key(rows.select(*tracked, "_version", "_change"), keys, F.col("_version").desc())
    return latest.filter(F.col("_change") != "delete").select(*tracked)


class ChangeTable:
    """A keyed table kept as its change history under one folder."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)

    @property
    def changes_path(self) -> str:
        return f"{self.root}/changes"

    @property
    def commits_path(self) -> str:
        return f"{self.root}/commits"

    @classmethod
    def create(cls, spark: SparkSession, root: str, keys: Sequence[str], schema: StructType | str,
               at: dt.datetime, operation: str = "CREATE") -> ChangeTable:
        """An empty table as version 0."""
        table = cls(spark, root, keys)
        empty = spark.createDataFrame([], schema)
        record_changes(empty, empty, keys, 0, at, operation).write.mode("append").parquet(table.changes_path)
        table._log(0, at, operation, None)
        return table

    @classmethod
    def adopt(cls, spark: SparkSession, rows: DataFrame, root: str, keys: Sequence[str],
              at: dt.datetime) -> ChangeTable:
        """Start history for existing rows: they become version 0 inserts (the data is copied)."""
        table = cls(spark, root, keys)
        tagged = rows.select(
            *rows.columns, F.lit(0).cast("bigint").alias("_version"),
            F.lit(_utc(at)).cast("timestamp").alias("_committed_at"),
            F.lit("CONVERT").alias("_operation"), F.lit("insert").alias("_change"),
        )
        tagged.sortWithinPartitions(*keys).write.parquet(table.changes_path)
        table._log(0, at, "CONVERT", None)
        return table

    def changes(self) -> DataFrame:
        return self.spark.read.parquet(self.changes_path)

    def commits(self) -> DataFrame:
        return self.spark.read.schema(COMMITS_SCHEMA).parquet(self.commits_path)

    def _bounds(self) -> tuple[int, dt.datetime | None]:
        row = self.commits().agg(F.max("_version").alias("v"), F.max("_retained_from").alias("c")).first()
        return int(row.v), row.c

    def latest_version(self) -> int:
        return self._bounds()[0]

    def commit(self, new_state: DataFrame, operation: str, at: dt.datetime) -> int:
        """Record the writes that turn the current state into ``new_state`` as the next version.

        Both states are compared whole; :meth:`change` is for few changed rows.
        """
        version = self.latest_version() + 1
        before = self.state()
        staged = _materialize(self.spark, new_state)
        record_changes(before, staged.select(*before.columns), self.keys, version, at, operation) \
            .write.mode("append").parquet(self.changes_path)
        self._log(version, at, operation, None)
        return version

    def change(self, rows: DataFrame, operation: str, at: dt.datetime, deleted: DataFrame | None = None) -> int:
        """Upsert ``rows`` and delete the keys of ``deleted`` as the next version.

        Only the stored changes of these keys are read: the range of the first
        key column is pushed down to the files, which are sorted by key, and
        the exact keys are joined. Nothing but the changes is written. A key
        in both tables is deleted.
        """
        version = self.latest_version() + 1
        rows = _materialize(self.spark, rows)
        touched = rows.select(*self.keys)
        if deleted is not None:
            deleted = _materialize(self.spark, deleted.select(*self.keys).distinct())
            touched = touched.unionByName(deleted)
        first = self.keys[0]
        low, high = touched.agg(F.min(first), F.max(first)).first()
        stored = self.changes().filter(F.col(first).between(F.lit(low), F.lit(high))).join(touched.distinct(), self.keys, "left_semi")
        before = state_from_changes(stored.select(*self.changes().columns), self.keys)
        after = mg.upsert_all(before, rows.select(*before.columns), self.keys)
        if deleted is not None:
            after = mg.without_keys(after, deleted, self.keys)
        record_changes(before, after, self.keys, version, at, operation) \
            .sortWithinPartitions(*self.keys).write.mode("append").parquet(self.changes_path)
        self._log(version, at, operation, None)
        return version

    def state(self, version: int | None = None) -> DataFrame:
        """The table at a version (the latest by default)."""
        latest, cutoff = self._bounds()
        if version is not None:
            if version > latest or version < 0:
                raise HistoryError(f"version {version} does not exist; the latest is {latest}")
            if cutoff is not None:
                committed = self.commits().filter(F.col("_version") == version).first()._committed_at
                if committed < cutoff:
                    raise HistoryError(f"version {version} is older than the retained history ({cutoff})")
        return state_from_changes(self.changes(), self.keys, version)

    def state_at(self, moment: dt.datetime) -> DataFrame:
        """The table after the last commit at or before ``moment``; empty before the first commit."""
        _, cutoff = self._bounds()
        moment = _utc(moment)
        if cutoff is not None and moment < _utc(cutoff):
            raise HistoryError(f"{moment} is older than the retained history ({cutoff})")
        row = self.commits().filter(F.col("_committed_at") <= F.lit(moment).cast("timestamp")) \
            .agg(F.max("_version").alias("v")).first()
        if row.v is None:
            return state_from_changes(self.changes().limit(0), self.keys)
        return state_from_changes(self.changes(), self.keys, int(row.v))

    def history(self) -> DataFrame:
        """One row per version: time, operation and the numbers of inserted, updated and deleted keys."""
        counts = self.changes().groupBy("_version").agg(
            F.count_if(F.col("_change") == "insert").alias("inserted"),
            F.count_if(F.col("_change") == "update").alias("updated"),
            F.count_if(F.col("_change") == "delete").alias("deleted"),
        )
        log = self.commits().select("_version", "_committed_at", "_operation")
        return log.join(counts, "_version", "left").select(
            "_version", "_committed_at", "_operation",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("inserted", "updated", "deleted")],
        )

    def purge(self, now: dt.datetime, retain_hours: float = DEFAULT_RETAIN_HOURS, target: str | None = None,
              allow_short_retention: bool = False) -> ChangeTable:
        """Erase superseded and deleted history older than the retention period.

        Kept: every change committed after the cutoff, plus per key its last
        change at or before the cutoff unless that is a delete, so the
        current table and every later version read the same. The result is
        written as a new change table at ``target``; versions before the
        cutoff can no longer be read from it. A retention shorter than the
        default must be allowed explicitly.
        """
        if retain_hours < DEFAULT_RETAIN_HOURS and not allow_short_retention:
            raise HistoryError(f"retaining {retain_hours} h is below {DEFAULT_RETAIN_HOURS} h; allow it explicitly")
        cutoff = _utc(now) - dt.timedelta(hours=retain_hours)
        at_cut = F.lit(cutoff).cast("timestamp")
        changes = self.changes()
        later = changes.filter(F.col("_committed_at") > at_cut)
        older = changes.filter(F.col("_committed_at") <= at_cut)
        last_old = first_per_key(older, self.keys, F.col("_version").desc())
        kept = later.unionByName(last_old.filter(F.col("_change") != "delete"))
        out = ChangeTable(self.spark, target or context.fresh_folder(self.spark, "history"), self.keys)
        kept.write.parquet(out.changes_path)
        self.commits().withColumn("_retained_from", at_cut).write.parquet(out.commits_path)
        return out

    def _log(self, version: int, at: dt.datetime, operation: str, retained_from: dt.datetime | None) -> None:
        self.spark.createDataFrame([(version, _utc(at), operation, retained_from)], COMMITS_SCHEMA) \
            .write.mode("append").parquet(self.commits_path)


def _utc(moment: dt.datetime) -> dt.datetime:
    return moment.replace(tzinfo=dt.timezone.utc) if moment.tzinfo is None else moment.astimezone(dt.timezone.utc)


def _materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    path = context.fresh_folder(spark, "history-stage")
    df.write.parquet(path)
    return spark.read.parquet(path)
