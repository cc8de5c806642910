"""Current laps are dealt to more tasks as their number grows."""

from __future__ import annotations

from pitlane.sources import landed


def test_many_laps_go_to_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landed, "LAPS_PER_TASK", 10)
    laps = spark.range(600).selectExpr("id % 40 AS raceId", "1L AS driverId", "CAST(id DIV 40 % 10 AS INT) AS lap",
                                       "CAST(id AS INT) AS milliseconds", "IF(id < 400, '2021-03-21', '2021-03-28') AS file_date")
    laps.write.parquet(f"{tmp_path}/lap_times.parquet")
    current = landed.Landing(spark, str(tmp_path)).current_laps(["milliseconds"])
    assert current.rdd.getNumPartitions() == 60
    assert current.count() == 400 and current.filter("file_date = '2021-03-28'").count() == 200
