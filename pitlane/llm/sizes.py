"""Bounds on what is held in memory at once: broadcast tables, and texts on their way to Python."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.context import checkpoint, session_conf

BROADCAST_ROWS = 300_000
TEXTS_PER_BATCH = 1000


def small_batches(spark: SparkSession):
    """Jobs run in this block hand whole texts to Python in small batches, as executors hold several of them at a time."""
    return session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(TEXTS_PER_BATCH)})


def broadcast_if_small(df: DataFrame, purpose: str, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Store ``df`` and mark it for broadcasting if it has at most ``rows`` rows; larger ones join by shuffling."""
    stored = checkpoint(df, purpose)
    return F.broadcast(stored) if stored.count() <= rows else stored
