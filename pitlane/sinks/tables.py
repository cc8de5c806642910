"""Writing tables: plain and partitioned writes, partition overwrites, merges and schema changes.

Tables live in databases created over a chosen location, so a whole layer can
be dropped and rebuilt. Every whole write of a table goes to a new folder under
a waiting name, and the table is switched to it when the write is complete. A
write that was stopped therefore leaves the old table as it was, and can be run
again. Files of replaced tables stay for readers that still use them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane import context
from pitlane.operators import merge as mg

_DYNAMIC = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a Parquet directory: ``overwrite`` replaces it, ``errorifexists`` refuses an existing one."""
    df.write.mode(mode).parquet(path)


def spread_for_write(df: DataFrame, by: Sequence[str], keys: Sequence[str] = (), tasks: int | None = None) -> DataFrame:
    """Cluster rows by partition value before a partitioned write.

    Range partitioning on the partition columns, then the keys, keeps each
    partition's rows in few files, and splits a hot partition value across
    several tasks instead of sending it whole to one. ``tasks`` fixes the
    number of writer tasks; by default adaptive execution sizes them by data
    volume, which suits few large partitions but not many small ones.
    """
    order = [*by, *keys]
    if not order:
        return df
    cols = [F.col(c) for c in order]
    return df.repartitionByRange(tasks, *cols) if tasks else df.repartitionByRange(*cols)


def tasks_for_folders(df: DataFrame, by: Sequence[str], folders_per_task: int = 128) -> int:
    """Writer tasks for a write into many partition folders: one per ``folders_per_task`` folders."""
    folders = df.select(*by).distinct().count()
    return max(1, -(-folders // folders_per_task))


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "overwrite",
                      keys: Sequence[str] = ()) -> None:
    """One directory per partition value, e.g. ``race_year=2019``."""
    spread_for_write(df, by, keys).write.mode(mode).partitionBy(*by).parquet(path)


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def rebuild_layer(spark: SparkSession, database: str, location: str) -> None:
    """Drop a layer's database with all its tables and create it empty at ``location``."""
    spark.sql(f"DROP DATABASE IF EXISTS `{database}` CASCADE")
    spark.sql(f"CREATE DATABASE `{database}` LOCATION '{location}'")


def save_table(df: DataFrame, name: str, mode: str = "overwrite", partition_by: Sequence[str] = (),
               path: str | None = None, keys: Sequence[str] = (), managed: bool = False) -> DataFrame:
    """Create or replace a Parquet table and return it.

    Its files lie at ``path``, or in a new folder of the database, so ``df``
    may read the table that it replaces. A ``managed`` table loses its files
    when it is dropped; the others keep them.
    """
    spark = df.sparkSession
    data = spread_for_write(df, partition_by, keys) if partition_by else df
    writer = data.write.format("parquet").mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if mode != "overwrite":
        (writer if path is None else writer.option("path", path)).saveAsTable(name)
        return spark.table(name)
    table_exists(spark, name)
    waiting = _waiting(name)
    spark.sql(f"DROP TABLE IF EXISTS {waiting}")
    (writer if managed else writer.option("path", path or _new_location(spark, name))).saveAsTable(waiting)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {waiting} RENAME TO {name}")
    return spark.table(name)


def companion(name: str, purpose: str) -> str:
    """The name of a table that belongs to another one."""
    return f"{name[:-1]}__{purpose}`" if name.endswith("`") else f"{name}__{purpose}"


def _waiting(name: str) -> str:
    """The name of a written table that has yet to take the place of ``name``."""
    return companion(name, "waiting")


def _new_location(spark: SparkSession, name: str) -> str:
    """A new folder in the table's database; tables of the default database lie under the shared folder."""
    database, _, table = name.replace("`", "").rpartition(".")
    if database in ("", "default"):
        return context.fresh_folder(spark, table)
    return f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{context.fresh_name(table)}"


def create_table_as(spark: SparkSession, name: str, query: str, location: str | None = None,
                    partition_by: Sequence[str] = ()) -> DataFrame:
    """Store a query's result as a Parquet table (``CREATE TABLE … AS SELECT``)."""
    parts = f"PARTITIONED BY ({', '.join(partition_by)}) " if partition_by else ""
    where = f"LOCATION '{location}' " if location else ""
    spark.sql(f"CREATE TABLE {name} USING parquet {parts}{where}AS {query}")
    return spark.table(name)


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether the table is there, after finishing a switch that was stopped between its two steps."""
    if spark.catalog.tableExists(name):
        return True
    if spark.catalog.tableExists(_waiting(name)):
        spark.sql(f"ALTER TABLE {_waiting(name)} RENAME TO {name}")
        return True
    return False


def one_of(column: str, values: Sequence) -> Column:
    """Whether a column holds one of a few values; NULL matches NULL."""
    return F.coalesce(F.col(column).isin([v for v in values if v is not None]), F.lit(None in values))


def insert_select(df: DataFrame, name: str) -> None:
    """Append by column position, keeping duplicates (``INSERT INTO … SELECT``)."""
    df.write.insertInto(name, overwrite=False)


def partition_column_last(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Reorder so partition columns come last, as positional inserts into partitioned tables need."""
    return df.select(*[c for c in df.columns if c not in by], *by)


def overwrite_partitions(df: DataFrame, name: str, by: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Replace only the partitions present in ``df``; create the table on first use.

    The dynamic overwrite mode is a session setting for catalog tables; it is
    set for this write only and the previous value is put back afterwards.
    """
    spark = df.sparkSession
    if not table_exists(spark, name):
        return save_table(df, name, partition_by=by, keys=keys)
    ordered = df.select(*spark.table(name).columns)
    with context.session_conf(spark, _DYNAMIC):
        spread_for_write(ordered, by, keys).write.insertInto(name, overwrite=True)
    return spark.table(name)


def overwrite_partitions_at(df: DataFrame, path: str, by: Sequence[str], keys: Sequence[str] = (),
                            tasks: int | None = None) -> None:
    """Path form of :func:`overwrite_partitions`; the writer option suffices for paths."""
    (spread_for_write(df, by, keys, tasks).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def drop_and_append_partitions(df: DataFrame, name: str, by: str) -> DataFrame:
    """Drop every partition the rows fall into and append them, as one overwrite of those partitions."""
    return overwrite_partitions(df, name, [by])


def write_merge_schema(df: DataFrame, name: str) -> DataFrame:
    """Overwrite a table with rows that may bring new columns; old columns missing from the rows stay, as NULL."""
    spark = df.sparkSession
    old = spark.table(name).schema
    widened = spark.createDataFrame([], old).unionByName(df, allowMissingColumns=True)
    return save_table(widened, name)


def write_replace_schema(df: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Overwrite whatever is at ``path`` so that its schema and partitioning become those of ``df``."""
    writer = df.write.mode("overwrite")
    if by:
        writer = writer.partitionBy(*by)
    writer.parquet(path)


#: Characters that Spark writes as % and two hexadecimal digits in the names of partition folders.
_ESCAPED = {chr(c) for c in range(32)} | set("\"#%'*/:=?\\\x7f{[]^")


def partition_folder(by: str, value: object) -> str:
    """The folder name of one partition value, as a partitioned write makes it."""
    if value is None:
        return f"{by}=__HIVE_DEFAULT_PARTITION__"
    return f"{by}=" + "".join(f"%{ord(c):02X}" if c in _ESCAPED else c for c in str(value))


def switch_partitions(df: DataFrame, name: str, by: str, values: Sequence) -> DataFrame:
    """Make ``df`` the content of whole partitions of a table, those of the given values; it may read the table.

    The rows are written once, to a new folder, and only then are the
    partitions pointed at it. If the write is stopped, the table is as it was; if
    the switch is, each partition holds its old or its new rows, and running the
    same change again completes it.
    """
    spark = df.sparkSession
    folder = _new_location(spark, name)
    # Rebalancing gathers each partition's rows in few files and splits large ones, without a sampling pass.
    df.select(*spark.table(name).columns).hint("rebalance", by).write.partitionBy(by).parquet(folder)
    for value in values:
        literal = "null" if value is None else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
        place = f"PARTITION (`{by}` = {literal})"
        location = f"'{folder}/{partition_folder(by, value)}'"
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {place} LOCATION {location}")
        spark.sql(f"ALTER TABLE {name} {place} SET LOCATION {location}")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def merge_into_table(
    df: DataFrame, name: str, keys: Sequence[str], by: str | None = None, path: str | None = None,
    update: dict | None = None, insert: dict | None = None, schema: str | None = None,
) -> DataFrame:
    """Create the table from ``df``, or merge ``df`` into it.

    Without assignments every source column is taken (upsert); with them,
    ``update`` and ``insert`` map target columns to expressions as in
    :func:`pitlane.operators.merge.merge`. Only the partitions the new rows
    fall into are read, merged and written; every other partition keeps its
    files. This is correct because the key determines the partition in every
    table merged this way. A missing table is created from ``df``, or empty with
    ``schema`` when the target's columns differ from the source's. One writer at
    a time.
    """
    spark = df.sparkSession
    if not table_exists(spark, name):
        if schema is None:
            return save_table(df, name, partition_by=[by] if by else [], path=path, keys=keys)
        save_table(spark.createDataFrame([], schema), name, partition_by=[by] if by else [], path=path)
    df = context.checkpoint(df)
    current, values = touched_partitions(spark.table(name), df, by)
    if update is None and insert is None:
        merged = mg.upsert_all(current, df.select(*current.columns), keys)
    else:
        merged = mg.merge(current, df, [(k, k) for k in keys], update=update, insert=insert)
    return replace_partitions(merged, name, by, values, path)


def replace_key_groups(df: DataFrame, name: str, keys: Sequence[str], by: str | None = None, path: str | None = None,
                       stored: bool = False) -> DataFrame:
    """Put ``df`` into a table so that, per key, its rows replace all present rows; a NULL key part matches NULL.

    Used for marts keyed by names: namesakes of one race are several rows of
    one key, and all of them come from the latest load that produced the key.
    ``stored`` says that ``df`` is read from files and need not be stored first.
    """
    spark = df.sparkSession
    if not table_exists(spark, name):
        return save_table(df, name, partition_by=[by] if by else [], path=path, keys=keys)
    df = df if stored else context.checkpoint(df)
    current, values = touched_partitions(spark.table(name), df, by)
    incoming = df.select(*current.columns)
    kept = mg.without_keys(current, incoming, keys)
    return replace_partitions(kept.unionByName(incoming), name, by, values, path)


def touched_partitions(current: DataFrame, df: DataFrame, by: str | None) -> tuple[DataFrame, list]:
    """The stored rows of the partitions that new rows fall into, and the short list of their values."""
    if by is None:
        return current, []
    values = [r[0] for r in df.select(by).distinct().collect()]
    return current.filter(one_of(by, values)), values


def replace_partitions(rows: DataFrame, name: str, by: str | None, values: Sequence, path: str | None = None) -> DataFrame:
    """Store rows as the new content of the given partitions, or of the whole table if it has none."""
    if by is not None:
        return switch_partitions(rows, name, by, values) if values else rows.sparkSession.table(name)
    # A table at a given path is written over in place, so its rows are first set aside.
    return save_table(rows if path is None else context.checkpoint(rows, "staging"), name, path=path)
