"""Operators on small hand-built rows, odd rows included."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitlane import context
from pitlane.datasets import RESULTS
from pitlane.functions import columns as fx
from pitlane.operators import merge as mg
from pitlane.operators import joins, ranking, snapshots
from pitlane.plans import analysis, ingest, marts


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*(cols or df.columns)).collect()),
                  key=lambda t: tuple((v is None, v if v is not None else 0) for v in t))


# --- merges -----------------------------------------------------------------------------------------------

def test_upsert_replaces_inserts_and_keeps(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (None, "n", 0)], "k INT, s STRING, v INT")
    source = spark.createDataFrame([(2, None, 21), (3, "c", 30), (3, "c", 30), (None, "m", 1)], "k INT, s STRING, v INT")
    out = mg.upsert_all(target, source, ["k"])
    # NULL from the source overwrites; duplicate unmatched source rows are both inserted; NULL keys never match.
    got = out.collect()
    assert len(got) == 6
    assert {(r.k, r.s, r.v) for r in got} == {(1, "a", 10), (2, None, 21), (3, "c", 30), (None, "n", 0), (None, "m", 1)}


def test_two_source_rows_for_one_target_row_fail(spark):
    target = spark.createDataFrame([(1, "a")], "k INT, s STRING")
    source = spark.createDataFrame([(1, "x"), (1, "y")], "k INT, s STRING")
    with pytest.raises(mg.AmbiguousMergeError):
        mg.check_single_match(target, source, ["k"])
    with pytest.raises(Exception, match="MERGE_AMBIGUOUS"):
        mg.upsert_all(target, source, ["k"]).collect()
    with pytest.raises(Exception, match="MERGE_AMBIGUOUS"):
        mg.upsert_all(target, source, ["k"]).select("s").count()
    # Repeated source keys that match nothing are all inserted.
    fresh = spark.createDataFrame([(2, "x"), (2, "y")], "k INT, s STRING")
    assert mg.upsert_all(target, fresh, ["k"]).count() == 3


def test_merge_assignments_cast_and_keep_unassigned(spark):
    target = spark.createDataFrame([(1, 5, "keep")], "id BIGINT, pts INT, note STRING")
    source = spark.createDataFrame([(1, 7.5), (2, 3.5)], "id BIGINT, pts FLOAT")
    out = mg.merge(target, source, ["id"], update={"pts": mg.source("pts")}, insert={"id": mg.source("id"),
                                                                                        "pts": mg.source("pts")})
    assert sorted(map(tuple, out.collect())) == [(1, 7, "keep"), (2, 3, None)]
    assert dict(out.dtypes)["pts"] == "int"


def test_update_and_delete_keep_rows_when_condition_is_null(spark):
    df = spark.createDataFrame([(1, 3, 1.0), (2, None, 2.0), (3, 12, 0.0)], "id INT, position INT, points FLOAT")
    upd = mg.update_where(df, F.col("position") <= 10, {"points": (F.lit(11) - F.col("position")).cast("float")})
    assert rows(upd, "id", "points") == [(1, 8.0), (2, 2.0), (3, 0.0)]
    kept = mg.delete_where(df, F.col("position") > 10)
    assert rows(kept, "id") == [(1,), (2,)]


def test_insert_missing_and_sentinels(spark):
    target = spark.createDataFrame([(1, "a")], "k INT, s STRING")
    source = spark.createDataFrame([(1, "b"), (2, "c"), (None, "d")], "k INT, s STRING")
    assert {tuple(r) for r in mg.insert_missing(target, source, ["k"]).collect()} == {(1, "a"), (2, "c"), (None, "d")}
    df = spark.createDataFrame([(None, 5), (3, None), (None, None)], "position INT, ms INT")
    fixed = mg.repair_sentinels(df, {"position": -101}, ["ms"])
    assert rows(fixed) == [(-101, 5)]


# --- ranks and thresholds ---------------------------------------------------------------------------------

def test_standings_rank_ties_leave_gaps(spark):
    # (points, wins) of (50, 2), (50, 1), (50, 1), (40, 0): ranks 1, 2, 2, 4.
    data = [(2020, "A", "X", 25.0, 1), (2020, "A", "X", 25.0, 1),
            (2020, "B", "X", 25.0, 1), (2020, "B", "X", 25.0, 2),
            (2020, "C", "X", 25.0, 1), (2020, "C", "X", 25.0, 3),
            (2020, "D", "X", 40.0, 2), (2020, "E", "X", None, 2)]
    rr = spark.createDataFrame(data, "race_year INT, driver_name STRING, driver_nationality STRING, points FLOAT, "
                                     "position INT")
    st = {r.driver_name: (r.total_points, r.wins, r["rank"]) for r in marts.driver_standings(rr).collect()}
    assert st == {"A": (50.0, 2, 1), "B": (50.0, 1, 2), "C": (50.0, 1, 2), "D": (40.0, 0, 4), "E": (None, 0, 5)}


def test_driver_changing_team_is_one_row_or_two(spark):
    data = [(2020, "A", "X", "T1", 10.0, 1), (2020, "A", "X", "T2", 5.0, 2)]
    rr = spark.createDataFrame(data, "race_year INT, driver_name STRING, driver_nationality STRING, team STRING, "
                                     "points FLOAT, position INT")
    assert marts.driver_standings(rr).count() == 1
    assert marts.driver_team_standings(rr).count() == 2


def test_rank_over_all_equals_window_rank(spark):
    rnd = random.Random(7)
    vals = [(i, rnd.choice([None, *[rnd.randint(0, 40) / 4 for _ in range(5)]])) for i in range(400)]
    vals += [(1000 + i, 3.25) for i in range(150)]  # a value holding a large share of rows
    df = spark.createDataFrame(vals, "id INT, v DOUBLE")
    ours = ranking.rank_over_all(df, "v", "r", buckets=16)
    want = df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())))
    assert rows(ours, "id", "r") == rows(want, "id", "r")


def test_top_k_with_ties_can_return_more(spark):
    df = spark.createDataFrame([(1, 9.0), (2, 8.0), (3, 8.0), (4, 7.0)], "id INT, v DOUBLE")
    assert rows(ranking.top_k_with_ties(df, "v", 2), "id") == [(1,), (2,), (3,)]


def test_scores_and_thresholds(spark):
    res = spark.createDataFrame([(1, 1, 1, 1, 7.5), (2, 1, 1, 10, 1.0), (3, 1, 1, 11, 0.0), (4, 1, 1, None, 0.0)],
                                "race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, position INT, points FLOAT")
    drivers = spark.createDataFrame([(1, "Ann Lee")], "driver_id BIGINT, name STRING")
    teams = spark.createDataFrame([(1, "T")], "constructor_id BIGINT, name STRING")
    races = spark.createDataFrame([(r, 2000) for r in (1, 2, 3, 4)], "race_id BIGINT, race_year INT")
    scored = marts.calculated_race_results(res, drivers, teams, races)
    assert rows(scored, "position", "points", "calculated_points") == [(1, 7.5, 10), (10, 1.0, 1)]
    with_ids = marts.scored_with_ids(res, drivers, teams, races)
    assert rows(with_ids, "position", "points") == [(1, 7), (10, 1)]

    def finishes(name, n):
        return [(2000, "T", name, 1, 0.0, 10)] * n
    many = spark.createDataFrame(finishes("a", 49) + finishes("b", 50) + finishes("c", 51),
                                 "race_year INT, team_name STRING, driver_name STRING, position INT, points FLOAT, "
                                 "calculated_points INT")
    assert rows(analysis.dominant_drivers(many), "driver_name") == [("b",), ("c",)]


# --- columns ----------------------------------------------------------------------------------------------

def test_timestamps_names_and_splits(spark):
    df = spark.createDataFrame(
        [(dt.date(2019, 3, 1), "15:10:05", "Ann", "Lee"), (dt.date(2019, 3, 1), "15:10", "Bo", None),
         (dt.date(2019, 3, 1), "\\N", "Al", " Sp"), (None, None, None, "X")],
        "d DATE, t STRING, f STRING, s STRING")
    out = df.select(fx.parse_timestamp("d", "t").alias("ts"), fx.timestamp_or_midnight("d", "t").alias("ts2"),
                    fx.full_name("f", "s").alias("n")).withColumn("w1", fx.split_part("n", " ", 1)).collect()
    assert out[0].ts == dt.datetime(2019, 3, 1, 15, 10, 5)
    assert out[1].ts is None and out[1].ts2 == dt.datetime(2019, 3, 1)
    assert out[2].ts is None and out[2].n == "Al  Sp" and out[2].w1 == ""
    assert out[1].n is None and out[1].w1 is None and out[3].ts2 is None


# --- snapshots and replayed loads -------------------------------------------------------------------------

def test_dedupe_keeps_lowest_result_id(spark):
    df = spark.createDataFrame([("d1", 5, 1, 1, "copy"), ("d1", 4, 1, 1, "kept"), ("d1", 4, 1, 1, "kept")],
                               "file_date STRING, resultId BIGINT, raceId BIGINT, driverId BIGINT, tag STRING")
    assert rows(snapshots.dedupe_results_per_delivery(df), "resultId", "tag") == [(4, "kept")]


def test_replayed_upserts_equal_sequential_merges(spark):
    rnd = random.Random(3)
    deliveries = []
    for d in ("2021-01-01", "2021-01-02", "2021-01-03"):
        keys = rnd.sample(range(30), 12)
        for k in keys:
            copies = 2 if d == "2021-01-01" and k % 5 == 0 else 1
            deliveries += [(k, f"{d}-{k}", d)] * copies
    df = spark.createDataFrame(deliveries, "k INT, v STRING, file_date STRING")
    table = spark.createDataFrame([], "k INT, v STRING, file_date STRING")
    for d in sorted({r[2] for r in deliveries}):
        table = mg.upsert_all(table, df.filter(F.col("file_date") == d), ["k"])
        table = spark.createDataFrame(table.collect(), table.schema)
    assert rows(ingest.replay_upserts(df, ["k"])) == rows(table)


def test_replayed_upserts_refuse_ambiguous_delivery(spark):
    df = spark.createDataFrame([(1, "a", "d1"), (1, "b", "d2"), (1, "b", "d2")], "k INT, v STRING, file_date STRING")
    with pytest.raises(Exception, match="two rows for a stored key"):
        ingest.replay_upserts(df, ["k"]).collect()


def test_processed_results_keep_delivered_text(spark):
    raw = spark.createDataFrame(
        [(1, 1, 1, None, None, 0, None, "R", 5, 0.0, 3, "\\N", None, None, None, "\\N", None, "5", "2021-03-21")],
        RESULTS.schema + ", file_date STRING")
    out = ingest.processed_rows(RESULTS, raw).first()
    assert out.position_text == "R" and out.time == "\\N" and out.constructor_id is None
    assert out.race_range == 0 and out.file_date == "2021-03-21"


def test_join_on_key_keeps_both_keys_and_ctas(spark, tmp_path):
    from pitlane.operators.joins import join_on_key
    from pitlane.sinks.tables import create_table_as

    a = spark.createDataFrame([(1, "x"), (2, "y"), (None, "n")], "id INT, a STRING")
    b = spark.createDataFrame([(1, "p"), (3, "q")], "id INT, b STRING")
    full = join_on_key(a, b, "id", "full")
    assert full.columns == ["l_id", "l_a", "r_id", "r_b"]
    assert full.count() == 4 and full.filter(F.col("l_id").isNull() & F.col("r_id").isNotNull()).count() == 1
    a.createOrReplaceTempView("ctas_source")
    stored = create_table_as(spark, "default.ctas_test", "SELECT id, a FROM ctas_source WHERE id IS NOT NULL",
                             location=str(tmp_path / "ctas"))
    assert sorted(r.id for r in stored.collect()) == [1, 2]


def test_session_conf_puts_back_unset_and_set_values(spark):
    from pitlane.context import session_conf

    key = "spark.sql.sources.partitionOverwriteMode"
    assert spark.conf.get(key, None) is None
    with session_conf(spark, {key: "dynamic"}):
        assert spark.conf.get(key) == "dynamic"
    assert spark.conf.get(key, None) is None
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    with session_conf(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "7"
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_first_rows_and_distinct_values(spark):
    from pitlane.operators.joins import distinct_values

    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b"), (1, "a")], "n INT, s STRING")
    assert [r.n for r in ranking.first_rows(df, [F.col("n").desc()], 2).collect()] == [3, 2]
    assert sorted(r.s for r in distinct_values(df, "s").collect()) == ["a", "b", "c"]


def test_rank_over_all_ascending_and_constant_values(spark):
    vals = [(i, float(i % 7) if i % 11 else None) for i in range(120)]
    df = spark.createDataFrame(vals, "id INT, v DOUBLE")
    ours = ranking.rank_over_all(df, "v", "r", descending=False, buckets=8)
    want = df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").asc_nulls_last())))
    assert rows(ours, "id", "r") == rows(want, "id", "r")
    same = spark.createDataFrame([(i, 2.5) for i in range(10)], "id INT, v DOUBLE")
    assert {r.r for r in ranking.rank_over_all(same, "v", "r").collect()} == {1}


def test_ranks_in_groups_equal_a_plain_window(spark):
    rows = [(i % 4 if i % 4 else None, None if i % 11 == 0 else float(i * 37 % 60), i % 3) for i in range(400)]
    df = spark.createDataFrame(rows, "season int, points double, wins int")
    order = [F.col("points").desc_nulls_last(), F.col("wins").desc_nulls_last()]
    got = ranking.rank_in_groups(df, ["season"], order, F.floor(F.col("points") / 12)).collect()
    want = df.withColumn("rank", F.rank().over(Window.partitionBy("season").orderBy(*order))).collect()
    assert sorted(got, key=str) == sorted(want, key=str)


def test_a_hot_key_is_dealt_to_several_tasks(spark):
    facts = spark.range(40_000).select(F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 500).alias("driver"), "id")
    drivers = spark.range(400).select(F.col("id").alias("driver"), F.concat(F.lit("d"), "id").alias("name"))
    want = {tuple(r) for r in facts.join(drivers, "driver").collect()}
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    with context.session_conf(spark, settings):
        joined = joins.join_spread(facts, drivers, "driver")
        assert {tuple(r) for r in joined.collect()} == want and joined.count() == len(want)
        sizes = sorted(r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect())
    assert len(sizes) == 8 and sizes[-1] <= 2 * sizes[4]
