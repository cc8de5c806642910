"""Loads that are stopped, repeated, late or hold NULL partitions, on small rows written by the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitlane import context
from pitlane import datasets as ds
from pitlane.jobs import refresh
from pitlane.operators import merge
from pitlane.plans import ingest
from pitlane.plans.ingest import Layer
from pitlane.sinks import tables


@pytest.fixture
def layer(spark) -> Layer:
    made = Layer(context.fresh_name("reruns"), context.fresh_folder(spark, "reruns"))
    made.ensure(spark)
    return made


def lap_file(folder, name: str, *laps: tuple) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("".join(f"{race},1,{lap},1,1:30.000,{ms}\n" for race, lap, ms in laps))


def stored_laps(spark, layer) -> list:
    return sorted(spark.table(layer.table("lap_times")).select("race_id", "lap", "milliseconds", "file_date").collect())


def test_a_stopped_write_leaves_the_table_and_can_be_run_again(spark, layer):
    name, rows = layer.table("t"), spark.range(3)
    tables.save_table(rows, name)
    with pytest.raises(Exception, match="stopped"):
        tables.save_table(rows.select(F.raise_error(F.lit("stopped")).alias("id")), name)
    assert spark.table(name).count() == 3
    tables.save_table(spark.table(name).union(spark.range(1)), name)
    assert spark.table(name).count() == 4
    spark.sql(f"ALTER TABLE {name} RENAME TO {tables._waiting(name)}")  # as if stopped within the switch
    assert tables.table_exists(spark, name) and spark.table(name).count() == 4


def test_a_corrected_delivery_replaces_its_rows(spark, layer, tmp_path):
    first, second = (tmp_path / d / "lap_times" for d in ("2021-03-21", "2021-03-28"))
    lap_file(first, "a.csv", (1, 1, 100), (1, 2, 110), (1, 2, 110), (1, 3, 120))
    lap_file(second, "a.csv", (1, 2, 115))
    load = lambda d: ingest.ingest(spark, str(tmp_path), layer, ds.LAP_TIMES, d)
    load("2021-03-21")
    load("2021-03-28")
    loaded = spark.table(layer.table("lap_times")).agg(F.min("ingestion_date")).first()[0]
    before = stored_laps(spark, layer)
    load("2021-03-28")
    load("2021-03-21")
    assert stored_laps(spark, layer) == before
    assert spark.table(layer.table("lap_times")).filter("lap != 2").agg(F.min("ingestion_date")).first()[0] > loaded
    lap_file(first, "a.csv", (1, 1, 101), (1, 2, 999), (1, 3, 121), (1, 3, 122))
    lap_file(second, "a.csv", (1, 2, 116))
    load("2021-03-21")
    load("2021-03-28")
    old, new = "2021-03-21", "2021-03-28"
    assert stored_laps(spark, layer) == [(1, 1, 101, old), (1, 2, 116, new), (1, 2, 116, new), (1, 3, 121, old), (1, 3, 122, old)]
    lap_file(second, "a.csv", (1, 3, 1), (1, 3, 2))
    with pytest.raises(Exception, match="MERGE_AMBIGUOUS"):
        load("2021-03-28")
    assert len(stored_laps(spark, layer)) == 5


def test_rows_without_a_key_are_replaced_within_their_delivery(spark):
    schema = "id int, v string, file_date string"
    stored = spark.createDataFrame([(None, "a", "1"), (None, "b", "2"), (1, "c", "2")], schema)
    sent = spark.createDataFrame([(None, "B", "2"), (1, "C", "2")], schema)
    got = merge.apply_delivery(stored, sent, ["id"], "2").collect()
    assert {tuple(r) for r in got} == {(None, "a", "1"), (None, "B", "2"), (1, "C", "2")} and len(got) == 3


def test_an_older_dimension_does_not_replace_a_newer_one(spark, layer, tmp_path):
    head = "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
    for d, n in (("2021-03-21", 1), ("2021-03-28", 2)):
        (tmp_path / d).mkdir()
        (tmp_path / d / "circuits.csv").write_text(head + "".join(f"{i},r,n,l,c,1.0,2.0,3,u\n" for i in range(n)))
    for d in ("2021-03-21", "2021-03-28", "2021-03-21"):
        ingest.ingest(spark, str(tmp_path), layer, ds.CIRCUITS, d)
    assert [r["file_date"] for r in spark.table(layer.table("circuits")).collect()] == ["2021-03-28"] * 2


def test_a_stopped_merge_leaves_every_partition(spark, layer, monkeypatch):
    name, schema = layer.table("merged"), "id int, part string, v string"
    tables.save_table(spark.createDataFrame([(1, "a/b", "old"), (2, None, "old"), (3, "c", "old")], schema), name, partition_by=["part"])
    new = spark.createDataFrame([(1, "a/b", "new"), (2, None, "new"), (4, "it's", "new")], schema)
    stored = lambda: {(r["id"], r["v"]) for r in spark.table(name).collect()}
    with pytest.raises(Exception, match="stopped"):
        tables.replace_key_groups(new.withColumn("v", F.when(F.col("id") == 2, F.raise_error(F.lit("stopped"))).otherwise("x")), name, ["id"], by="part")
    assert stored() == {(1, "old"), (2, "old"), (3, "old")}
    folder, calls = tables.partition_folder, []

    def stop_at_the_second(by, value):
        calls.append(value)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return folder(by, value)

    monkeypatch.setattr(tables, "partition_folder", stop_at_the_second)
    with pytest.raises(RuntimeError, match="stopped"):
        tables.replace_key_groups(new, name, ["id"], by="part")
    assert {i for i, _ in stored()} >= {1, 2, 3}
    monkeypatch.undo()
    tables.replace_key_groups(new, name, ["id"], by="part")
    assert stored() == {(1, "new"), (2, "new"), (3, "old"), (4, "new")}


def test_a_stopped_overwrite_of_a_managed_table_leaves_its_rows(spark, layer):
    name = layer.table("managed")
    tables.save_table(spark.range(3), name, managed=True)
    with pytest.raises(Exception, match="stopped"):
        tables.save_table(spark.range(9).select(F.when(F.col("id") > 7, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id")), name, managed=True)
    assert spark.table(name).count() == 3
    assert tables.save_table(spark.table(name).filter("id > 0"), name, managed=True).count() == 2


def test_null_partitions_keep_their_rows(spark, layer):
    name, schema = layer.table("seasons"), "season int, driver string, points int"
    for rows in ([(None, "a", 1), (2020, "a", 1)], [(None, "b", 2), (2020, "a", 3)]):
        tables.replace_key_groups(spark.createDataFrame(rows, schema), name, ["season", "driver"], by="season")
    got = {(r["season"], r["driver"], r["points"]) for r in spark.table(name).collect()}
    assert got == {(None, "a", 1), (None, "b", 2), (2020, "a", 3)}


def test_standings_of_unknown_seasons_are_refreshed(spark, odd):
    assert refresh.refresh_standings(spark, odd).filter("race_year IS NULL").count() > 0
