"""Raw readers and table loads over small hand-written delivery files."""

from __future__ import annotations

import os

from pitlane import datasets as ds
from pitlane.plans import ingest
from pitlane.plans.ingest import Layer
from pitlane.sinks import tables


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def _results_line(result_id, race_id, driver_id, position, points):
    return (f'{{"resultId": {result_id}, "raceId": {race_id}, "driverId": {driver_id}, "constructorId": 1, '
            f'"position": {position}, "positionOrder": {position}, "points": {points}, "statusId": "1"}}\n')


def test_dimension_load_replaces_and_session_settings_survive(spark, tmp_path):
    root, where = str(tmp_path / "raw"), str(tmp_path / "wh")
    write(f"{root}/2021-03-21/races.csv/a.csv", "raceId,year,round,circuitId,name,date,time,url\n"
          "1,2019,1,1,GP,2019-03-01,15:10,u\n2,2020,1,1,GP,2020-03-01,\\N,u\n")
    write(f"{root}/2021-03-28/races.csv/a.csv", "raceId,year,round,circuitId,name,date,time,url\n"
          "1,2019,1,1,GP,2019-03-01,15:10:00,u\n")
    layer = Layer("dims_test", where)
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    ingest.ingest(spark, root, layer, ds.RACES, "2021-03-21")
    first = {r.race_id: r.race_timestamp for r in spark.table(layer.table("races")).collect()}
    assert first == {1: None, 2: None}
    ingest.ingest(spark, root, layer, ds.RACES, "2021-03-28")
    assert [r.race_id for r in spark.table(layer.table("races")).collect()] == [1]
    tables.overwrite_partitions(spark.table(layer.table("races")).limit(0), layer.table("races"), ["race_year"])
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == mode


def test_drop_and_append_partitions(spark, tmp_path):
    tables.ensure_database(spark, "drop_append_db", str(tmp_path / "db"))
    name = "drop_append_db.drop_append_test"
    first = spark.createDataFrame([(1, "a", 2019), (2, "b", 2020)], "id INT, v STRING, year INT")
    tables.drop_and_append_partitions(first, name, "year")
    again = spark.createDataFrame([(3, "c", 2020)], "id INT, v STRING, year INT")
    tables.drop_and_append_partitions(again, name, "year")
    assert sorted((r.id, r.year) for r in spark.table(name).collect()) == [(1, 2019), (3, 2020)]


def test_duplicate_report_follows_the_touched_partitions(spark, tmp_path):
    root, where = str(tmp_path / "raw"), str(tmp_path / "wh")
    write(f"{root}/2021-03-21/results.json/a.json", _results_line(10, 5, 1, 1, 25) + _results_line(30, 3005, 1, 1, 25))
    # The same race and driver arrive again under another result id: stored twice.
    write(f"{root}/2021-03-28/results.json/a.json", _results_line(13, 5, 1, 2, 18))
    # Result 13 is corrected to another driver, which removes the repeat.
    write(f"{root}/2021-04-18/results.json/a.json", _results_line(13, 5, 2, 2, 18))
    layer = Layer("report_test", where)
    report = layer.table(ingest.DUPLICATES_TABLE)
    ingest.ingest(spark, root, layer, ds.RESULTS, "2021-03-21")
    assert spark.table(report).count() == 0
    ingest.ingest(spark, root, layer, ds.RESULTS, "2021-03-28")
    assert [(r.race_id, r.driver_id, r.rows) for r in spark.table(report).collect()] == [(5, 1, 2)]
    ingest.ingest(spark, root, layer, ds.RESULTS, "2021-04-18")
    assert spark.table(report).count() == 0
