"""Session helpers: where jobs keep their tables, and scoped session settings.

Jobs that write tables need a folder every executor can reach. On a cluster
that folder is the one named by ``spark.checkpoint.dir``; it is read from the
session. Only a local session (a laptop, a test) may name none; it gets a
private folder, registered as the checkpoint directory.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Spark else keeps the shuffle files of a finished query until its driver happens to collect garbage.
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "pitlane",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the library assumes: UTC, adaptive execution, no web UI."""
    builder = SparkSession.builder
    for k, v in (conf or {}).items():
        builder = builder.config(k, v)
    return (
        builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables, creating a private one only if none is set."""
    try:
        sc = spark.sparkContext
    except Exception:  # a remote session has no local context; only its settings are visible
        configured = spark.conf.get(_CHECKPOINT_CONF, None)
        if not configured:
            raise ValueError(f"set {_CHECKPOINT_CONF} to a folder shared by the cluster") from None
        return configured.rstrip("/")
    configured = sc.getConf().get(_CHECKPOINT_CONF, None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir appends a random child folder; keep the folder chosen by the user.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError(f"set {_CHECKPOINT_CONF} to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="pitlane-")
    sc.setCheckpointDir(local)
    return local


def checkpoint(df: DataFrame, purpose: str = "checkpoint") -> DataFrame:
    """Write a reused intermediate once as Parquet under the shared folder and read it back.

    Used where one intermediate result feeds several branches of a plan, so
    its inputs are read and computed once; the copy lives on shared storage
    and survives the loss of any executor. (``DataFrame.checkpoint`` would
    compute the plan twice unless it were also cached.) Once it is written,
    the shuffle files that led to it are freed.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    with session_conf(df.sparkSession, _FREE_SHUFFLES):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root, named for its purpose."""
    return f"{shared_root(spark)}/pitlane/{purpose}-{uuid.uuid4().hex[:12]}"


def fresh_name(purpose: str) -> str:
    """A catalog identifier that no other run uses."""
    return f"{purpose}_{uuid.uuid4().hex[:10]}"


@contextlib.contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Set session options for the duration of a block, then put back what was there."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
