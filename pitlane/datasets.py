"""The eight racing datasets, declared once.

Each declaration says how a delivery of the dataset arrives (file name, format,
schema), how its fields map to processed snake-case columns, which columns key
a row, and how a delivery is loaded: dimensions replace the table, facts are
upserted into a table partitioned by ranges of race ids.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The delivered field types. Ids are 64-bit because real feeds outgrow INT.
CIRCUITS_SCHEMA = (
    "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
    "lat DOUBLE, lng DOUBLE, alt INT, url STRING"
)
RACES_SCHEMA = (
    "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, time STRING, url STRING"
)
CONSTRUCTORS_SCHEMA = "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING"
DRIVERS_SCHEMA = (
    "driverId BIGINT, driverRef STRING, number INT, code STRING, "
    "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING"
)
RESULTS_SCHEMA = (
    "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, grid INT, "
    "position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, time STRING, "
    "milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, fastestLapSpeed FLOAT, statusId STRING"
)
PIT_STOPS_SCHEMA = (
    "raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, duration STRING, milliseconds INT"
)
LAP_TIMES_SCHEMA = "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT"
QUALIFYING_SCHEMA = (
    "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, position INT, "
    "q1 STRING, q2 STRING, q3 STRING"
)

# Audit columns every processed table ends with.
AUDIT_COLUMNS = ("data_source", "file_date", "ingestion_date")

# Folder names of the three known deliveries, oldest first.
DELIVERY_DATES = ("2021-03-21", "2021-03-28", "2021-04-18")

# Processed fact tables are partitioned by race-id ranges of this width, so a
# delivery of a few races rewrites a few folders and folders do not shrink to
# one file per race.
RACE_RANGE_WIDTH = 1000
RACE_RANGE_COLUMN = "race_range"


@dataclass(frozen=True)
class Dataset:
    """How one dataset is delivered and loaded."""

    name: str
    schema: str
    file: str
    format: str  # "csv" or "json"
    header: bool = False
    multiline: bool = False
    # (delivered field, processed column) in output order; a field of None is derived.
    columns: tuple[tuple[str | None, str], ...] = ()
    key: tuple[str, ...] = ()
    load: str = "replace"  # "replace" or "upsert"
    partition_by: str | None = None
    dedupe: tuple[tuple[str, ...], str] | None = None  # (group keys, keep lowest of column)
    extra: dict = field(default_factory=dict)

    @property
    def raw_key(self) -> tuple[str, ...]:
        back = {out: src for src, out in self.columns}
        return tuple(back[k] for k in self.key)

    @property
    def processed_columns(self) -> list[str]:
        return [out for _, out in self.columns] + list(AUDIT_COLUMNS)


CIRCUITS = Dataset(
    name="circuits",
    schema=CIRCUITS_SCHEMA,
    file="circuits.csv",
    format="csv",
    header=True,
    columns=(
        ("circuitId", "circuit_id"),
        ("circuitRef", "circuit_ref"),
        ("name", "name"),
        ("location", "location"),
        ("country", "country"),
        ("lat", "latitude"),
        ("lng", "longitude"),
        ("alt", "altitude"),
    ),
    key=("circuit_id",),
)

RACES = Dataset(
    name="races",
    schema=RACES_SCHEMA,
    file="races.csv",
    format="csv",
    header=True,
    columns=(
        ("raceId", "race_id"),
        ("year", "race_year"),
        ("round", "round"),
        ("circuitId", "circuit_id"),
        ("name", "name"),
        (None, "race_timestamp"),
    ),
    key=("race_id",),
    partition_by="race_year",
)

CONSTRUCTORS = Dataset(
    name="constructors",
    schema=CONSTRUCTORS_SCHEMA,
    file="constructors.json",
    format="json",
    columns=(
        ("constructorId", "constructor_id"),
        ("constructorRef", "constructor_ref"),
        ("name", "name"),
        ("nationality", "nationality"),
    ),
    key=("constructor_id",),
)

DRIVERS = Dataset(
    name="drivers",
    schema=DRIVERS_SCHEMA,
    file="drivers.json",
    format="json",
    columns=(
        ("driverId", "driver_id"),
        ("driverRef", "driver_ref"),
        ("number", "number"),
        ("code", "code"),
        (None, "name"),
        ("dob", "dob"),
        ("nationality", "nationality"),
    ),
    key=("driver_id",),
)

RESULTS = Dataset(
    name="results",
    schema=RESULTS_SCHEMA,
    file="results.json",
    format="json",
    columns=(
        ("resultId", "result_id"),
        ("raceId", "race_id"),
        ("driverId", "driver_id"),
        ("constructorId", "constructor_id"),
        ("number", "number"),
        ("grid", "grid"),
        ("position", "position"),
        ("positionText", "position_text"),
        ("positionOrder", "position_order"),
        ("points", "points"),
        ("laps", "laps"),
        ("time", "time"),
        ("milliseconds", "milliseconds"),
        ("fastestLap", "fastest_lap"),
        ("rank", "rank"),
        ("fastestLapTime", "fastest_lap_time"),
        ("fastestLapSpeed", "fastest_lap_speed"),
    ),
    key=("result_id", "race_id"),
    load="upsert",
    partition_by=RACE_RANGE_COLUMN,
    dedupe=(("raceId", "driverId"), "resultId"),
)

PIT_STOPS = Dataset(
    name="pit_stops",
    schema=PIT_STOPS_SCHEMA,
    file="pit_stops.json",
    format="json",
    multiline=True,
    columns=(
        ("raceId", "race_id"),
        ("driverId", "driver_id"),
        ("stop", "stop"),
        ("lap", "lap"),
        ("time", "time"),
        ("duration", "duration"),
        ("milliseconds", "milliseconds"),
    ),
    key=("race_id", "driver_id", "stop"),
    load="upsert",
    partition_by=RACE_RANGE_COLUMN,
)

LAP_TIMES = Dataset(
    name="lap_times",
    schema=LAP_TIMES_SCHEMA,
    file="lap_times",
    format="csv",
    header=False,
    columns=(
        ("raceId", "race_id"),
        ("driverId", "driver_id"),
        ("lap", "lap"),
        ("position", "position"),
        ("time", "time"),
        ("milliseconds", "milliseconds"),
    ),
    key=("race_id", "driver_id", "lap"),
    load="upsert",
    partition_by=RACE_RANGE_COLUMN,
)

QUALIFYING = Dataset(
    name="qualifying",
    schema=QUALIFYING_SCHEMA,
    file="qualifying",
    format="json",
    multiline=True,
    columns=(
        ("qualifyId", "qualify_id"),
        ("raceId", "race_id"),
        ("driverId", "driver_id"),
        ("constructorId", "constructor_id"),
        ("number", "number"),
        ("position", "position"),
        ("q1", "q1"),
        ("q2", "q2"),
        ("q3", "q3"),
    ),
    key=("qualify_id", "race_id"),
    load="upsert",
    partition_by=RACE_RANGE_COLUMN,
)

ALL = (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
BY_NAME = {d.name: d for d in ALL}
DIMENSIONS = tuple(d for d in ALL if d.load == "replace")
FACTS = tuple(d for d in ALL if d.load == "upsert")
