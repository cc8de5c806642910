"""Change history: recorded versions, point-in-time reads, restore and purge."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitlane.jobs import history
from pitlane.operators.history import ChangeTable, HistoryError
from tests.compare import assert_same_rows

UTC = dt.timezone.utc

CASES = [
    (history.record_changes, history.RECORD_CHANGES_SQL),
    (history.change_history, history.CHANGE_HISTORY_SQL),
    (history.as_of_version, history.AS_OF_VERSION_SQL),
    (history.as_of_timestamp, history.AS_OF_TIMESTAMP_SQL),
    (history.restore_deleted, history.RESTORE_DELETED_SQL),
    (history.purge_history, history.PURGE_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_replayed_versions(spark, sf0001, job, sql):
    assert_same_rows(job(spark, sf0001), sql, sf0001)


def _twenty_drivers(spark, ids, upper=False):
    # Invented drivers for the merge scenario, made up for this test.
    rows = [(i, dt.date(1980, 1, i), f"first{i}", f"last{i}") for i in ids]
    df = spark.createDataFrame(rows, "driverId BIGINT, dob DATE, forename STRING, surname STRING")
    if upper:
        df = df.withColumn("forename", F.upper("forename")).withColumn("surname", F.upper("surname"))
    return df


def test_merge_delete_restore_scenario(spark, tmp_path):
    from pitlane.operators import merge as mg

    t0 = dt.datetime(2021, 1, 1, tzinfo=UTC)
    schema = "driverId BIGINT, dob DATE, forename STRING, surname STRING"
    table = ChangeTable.create(spark, str(tmp_path / "h"), ["driverId"], schema, t0)
    steps = [_twenty_drivers(spark, range(1, 11)), _twenty_drivers(spark, range(6, 16), True),
             _twenty_drivers(spark, [*range(1, 6), *range(16, 21)], True)]
    for i, src in enumerate(steps, start=1):
        table.commit(mg.upsert_all(table.state(), src, ["driverId"]), "MERGE", t0 + dt.timedelta(days=i))
    assert [table.state(v).count() for v in range(4)] == [0, 10, 15, 20]
    table.commit(mg.delete_where(table.state(), F.col("driverId") == 1), "DELETE", t0 + dt.timedelta(days=4))
    assert table.state().count() == 19 and table.state(3).count() == 20
    table.commit(mg.insert_missing(table.state(), table.state(3), ["driverId"]), "MERGE", t0 + dt.timedelta(days=5))
    assert table.state().exceptAll(table.state(3)).count() == 0 and table.state().count() == 20
    hist = {r._version: (r.inserted, r.updated, r.deleted) for r in table.history().collect()}
    assert hist == {0: (0, 0, 0), 1: (10, 0, 0), 2: (5, 5, 0), 3: (5, 5, 0), 4: (0, 0, 1), 5: (1, 0, 0)}
    assert table.state_at(t0).count() == 0
    assert table.state_at(t0 + dt.timedelta(days=2, hours=1)).count() == 15

    with pytest.raises(HistoryError):
        table.purge(t0 + dt.timedelta(days=5), retain_hours=0)
    purged = table.purge(t0 + dt.timedelta(days=5), retain_hours=0, allow_short_retention=True)
    assert purged.state().exceptAll(table.state()).count() == 0
    with pytest.raises(HistoryError):
        purged.state(2)
    with pytest.raises(HistoryError):
        purged.state_at(t0 + dt.timedelta(days=1))
    with pytest.raises(HistoryError):
        table.state(9)


def test_adopted_table_starts_with_its_rows(spark, sf0001):
    sql = """
    SELECT driverId AS driver_id, driverRef AS driver_ref, number, code, name.forename || ' ' || name.surname AS name, dob, nationality,
           CAST(0 AS BIGINT) AS _version, 'CONVERT' AS _operation, 'insert' AS _change
    FROM drivers WHERE file_date = '2021-04-18'"""
    changes = history.adopt_parquet(spark, sf0001)
    assert assert_same_rows(changes, sql, sf0001, drop=("data_source", "file_date", "ingestion_date", "_committed_at")) > 0


def test_changing_few_rows_equals_committing_the_whole_state(spark, tmp_path):
    from pitlane.operators import merge as mg

    t0 = dt.datetime(2021, 1, 1, tzinfo=UTC)
    whole, few = (ChangeTable.adopt(spark, _twenty_drivers(spark, range(1, 21)), str(tmp_path / name), ["driverId"], t0) for name in ("a", "b"))
    rows, gone = _twenty_drivers(spark, [3, 4, 25], True), _twenty_drivers(spark, [4, 7, 30])
    whole.commit(mg.without_keys(mg.upsert_all(whole.state(), rows, ["driverId"]), gone, ["driverId"]), "MERGE", t0)
    few.change(rows, "MERGE", t0, deleted=gone)
    for read in (ChangeTable.changes, ChangeTable.state, ChangeTable.history):
        a, b = read(whole), read(few)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    assert few.changes().filter("_version = 1").count() == 4
    few.change(rows.limit(0), "MERGE", t0)
    assert few.state().count() == 19 and few.latest_version() == 2
