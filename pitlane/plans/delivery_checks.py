"""Checking raw deliveries before they are loaded.

Readers with a declared schema turn what they can't read into NULL. Here every
field is first read as text, so that fields that are missing, new or hold values
of another type are reported, rows with such values can be kept apart, and a
delivery that would lose values is refused.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from pitlane import context
from pitlane.datasets import Dataset
from pitlane.plans import ingest
from pitlane.sources import files

MISSING = "\\N"
REPORT_SCHEMA = "file_date STRING, dataset STRING, field STRING, status STRING, unreadable BIGINT"

# Numbers read as text are written anew from their parsed value. To copy them as
# they stand, Spark would read the file again for every number of a multi-line document.
_NUMBERS_AS_PARSED = {"spark.sql.json.enableExactStringParsing": "false"}


class DeliveryError(ValueError):
    """A delivery lacks declared fields or holds values that can't be read."""


def delivered_text(spark: SparkSession, raw_root: str, dataset: Dataset, file_date: str) -> DataFrame:
    """One delivery with the fields it really has, each as text; nested fields stay nested."""
    path = files.delivery_path(raw_root, dataset, file_date)
    if dataset.format == "csv" and dataset.header:
        return files.scan_csv_untyped(spark, path, header=True)
    if dataset.format == "csv":
        names = StructType.fromDDL(dataset.schema).fieldNames()
        return files.scan_csv(spark, path, ", ".join(f"`{n}` STRING" for n in names), header=False)
    return files.scan_json_inferred(spark, path, multiline=dataset.multiline, as_text=True)


def unreadable(field: str, delivered: DataType, declared: DataType) -> Column:
    """Whether a value is there but can't be read as the declared type."""
    value = F.col(f"`{field}`")
    if isinstance(declared, StringType):
        return F.lit(False)
    if isinstance(declared, StructType) or isinstance(delivered, StructType):
        return value.isNotNull() & F.lit(not (isinstance(declared, StructType) and isinstance(delivered, StructType)))
    return value.isNotNull() & (value != MISSING) & value.try_cast(declared).isNull()


def check_delivery(spark: SparkSession, raw_root: str, dataset: Dataset, file_date: str, quarantine: str | None = None) -> DataFrame:
    """One row per declared or delivered field: its status, and how many of its values are unreadable.

    A field is ``missing``, ``added``, ``retyped`` (some value can't be read as
    the declared type) or the ``same``. With ``quarantine``, the rows that hold
    unreadable values are written, as text, to a folder per dataset and date
    below it, by the same pass that counts them.
    """
    with context.session_conf(spark, _NUMBERS_AS_PARSED):
        rows, declared = delivered_text(spark, raw_root, dataset, file_date), StructType.fromDDL(dataset.schema)
        delivered = {f.name: f.dataType for f in rows.schema.fields}
        bad = {f.name: unreadable(f.name, delivered[f.name], f.dataType) for f in declared.fields if f.name in delivered}
        counts = [F.count(F.lit(1)).alias("rows"), *(F.count_if(c).alias(f"bad {name}") for name, c in bad.items())]
        if quarantine is not None and bad:
            seen = Observation()
            apart = rows.observe(seen, *counts).filter(reduce(lambda a, b: a | b, bad.values()))
            apart.write.mode("overwrite").parquet(f"{quarantine.rstrip('/')}/{dataset.name}/{file_date}")
            counted = seen.get
        else:
            counted = rows.agg(*counts).first().asDict()

    def entry(name: str) -> tuple:
        count = counted.get(f"bad {name}", 0)
        status = "added" if name not in declared.fieldNames() else "missing" if name not in bad else "retyped" if count else "same"
        return file_date, dataset.name, name, status, count

    names = dict.fromkeys([*declared.fieldNames(), *delivered]) if counted.get("rows") else ()
    return spark.createDataFrame([entry(name) for name in names], REPORT_SCHEMA)


def ingest_checked(spark: SparkSession, raw_root: str, layer: ingest.Layer, dataset: Dataset, file_date: str, data_source: str = "",
                   now: dt.datetime | None = None, quarantine: str | None = None) -> DataFrame:
    """Load one delivery, or refuse it if declared fields are missing or hold unreadable values; new fields are ignored."""
    report = check_delivery(spark, raw_root, dataset, file_date, quarantine)
    faults = report.filter(F.col("status").isin("missing", "retyped")).collect()
    if faults:
        told = ", ".join(f"{r['field']} {r['status']}" + (f" ({r['unreadable']} values)" if r["unreadable"] else "") for r in faults)
        raise DeliveryError(f"{dataset.name} of {file_date} is not loaded: {told}")
    return ingest.ingest(spark, raw_root, layer, dataset, file_date, data_source, now)
