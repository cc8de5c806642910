"""What later deliveries corrected in records that earlier ones held."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StructType

from pitlane.sources.landed import Landing

#: The columns that identify a record of each dataset.
RECORD_KEYS = {
    "circuits": ["circuitId"], "races": ["raceId"], "constructors": ["constructorId"], "drivers": ["driverId"],
    "results": ["resultId"], "pit_stops": ["raceId", "driverId", "stop"], "lap_times": ["raceId", "driverId", "lap"],
    "qualifying": ["qualifyId"],
}


def _fields(schema: StructType, prefix: str = "") -> dict[str, object]:
    """Every plain field and its type; the parts of a struct are named after it."""
    out: dict[str, object] = {}
    for f in schema:
        out |= _fields(f.dataType, f"{prefix}{f.name}.") if isinstance(f.dataType, StructType) else {prefix + f.name: f.dataType}
    return out


def corrections(delivered: DataFrame, keys: list[str], dataset: str) -> DataFrame:
    """One row for each field of a record whose value differs from the latest earlier delivery of the record.

    Repeated rows count once, and NULL equals NULL. The deliveries of a record
    are few, so its window is small however many records there are.
    """
    types = {f: t for f, t in _fields(delivered.schema).items() if f not in (*keys, "file_date")}
    before = Window.partitionBy(*keys).orderBy("file_date")
    rows = delivered.distinct().withColumn("_new", F.struct(*(F.col(f).alias(f"f{i}") for i, f in enumerate(types))))
    rows = rows.select(*keys, "file_date", "_new", F.lag("_new").over(before).alias("_old"), F.lag("file_date").over(before).alias("previous_date"))

    def change(i: int, field: str, kind: object) -> Column:
        old, new = F.col(f"_old.f{i}"), F.col(f"_new.f{i}")
        number = isinstance(kind, NumericType)
        as_text = lambda c: F.lit(None).cast("string") if number else F.date_format(c, "yyyy-MM-dd") if isinstance(kind, DateType) else c.cast("string")
        as_number = lambda c: c.cast("double") if number else F.lit(None).cast("double")
        return F.when(~old.eqNullSafe(new), F.struct(
            F.lit(field).alias("field"), as_text(old).alias("old_text"), as_text(new).alias("new_text"),
            as_number(old).alias("old_number"), as_number(new).alias("new_number")))

    changed = F.array_compact(F.array(*(change(i, f, t) for i, (f, t) in enumerate(types.items()))))
    return rows.filter("previous_date IS NOT NULL AND NOT (_old <=> _new)").select(
        F.lit(dataset).alias("dataset"), F.concat_ws("/", *(F.col(k).cast("string") for k in keys)).alias("record"),
        "file_date", "previous_date", F.inline(changed))


def delivery_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that a later delivery corrected, with its old and new value, over all datasets."""
    land = Landing(spark, tables_dir)
    return reduce(DataFrame.unionByName, (corrections(land.table(name), keys, name) for name, keys in RECORD_KEYS.items()))
