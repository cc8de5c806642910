"""Checking deliveries: reports, rows kept apart, and how much is read for them."""

from __future__ import annotations

import json

from pitlane import datasets as ds
from pitlane.plans import delivery_checks


def _bytes_read(spark) -> int:
    return sum(s.getBytesRead() for s in spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics())


def test_multiline_delivery_is_read_a_few_times_only(spark, tmp_path):
    # Pit stops made up for the test; one has a lap that is no number.
    stops = [{"raceId": i, "driverId": 1, "stop": "1", "lap": i % 50, "time": "15:00:00", "duration": "21.5", "milliseconds": 21500} for i in range(3000)]
    stops[7]["lap"] = "out"
    path = tmp_path / "2021-03-21" / "pit_stops.json"
    path.parent.mkdir()
    path.write_text(json.dumps(stops, indent=1))
    before = _bytes_read(spark)
    report = delivery_checks.check_delivery(spark, str(tmp_path), ds.PIT_STOPS, "2021-03-21", str(tmp_path / "apart")).collect()
    assert _bytes_read(spark) - before < 10 * path.stat().st_size
    assert {(r["field"], r["unreadable"]) for r in report if r["status"] != "same"} == {("lap", 1)} and len(report) == 7
    apart = spark.read.parquet(str(tmp_path / "apart/pit_stops/2021-03-21")).collect()
    assert [(r["raceId"], r["lap"], r["duration"]) for r in apart] == [("7", "out", "21.5")]
