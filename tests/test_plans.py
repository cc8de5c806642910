"""Plan checks: the scans read only needed columns, filters reach the reader, no Python runs in a job."""

from __future__ import annotations

from pitlane.jobs import laps, marts


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_race_results_prunes_columns_and_runs_no_python(spark, sf001):
    plan = executed(marts.race_results(spark, sf001))
    assert "url" not in plan and "statusId" not in plan and "positionText" not in plan
    assert "PythonEval" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_delivery_filter_is_pushed_to_the_scan(spark, sf001):
    plan = executed(marts.seasons_in_delivery(spark, sf001))
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date,2021-04-18)" in plan


def test_no_window_over_the_whole_table(spark, sf001):
    """Windows without a partition only ever run over the per-bucket offsets of a global rank."""
    seen = 0
    for df in (marts.ranked_drivers(spark, sf001), marts.driver_standings(spark, sf001),
               laps.fastest_lap_per_race(spark, sf001)):
        plan = executed(df)
        windows = [line for line in plan.split("\n") if "Window [" in line]
        unpartitioned = [line for line in windows if line.split("windowspecdefinition")[-1].count("], [") == 1]
        assert all("_bucket" in line for line in unpartitioned), unpartitioned
        seen += len(unpartitioned)
    assert seen == 1  # the offsets of the bucketed rank, one row per bucket
