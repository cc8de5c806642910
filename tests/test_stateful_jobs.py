"""Jobs that write tables or stamp load times: rows checked against SQL, times checked for shape."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitlane.jobs import changes, marts, views
from tests.compare import assert_same_rows


def test_race_results_rows(spark, sf001):
    df = marts.race_results(spark, sf001)
    assert_same_rows(df, marts.RACE_RESULTS_ROWS_ONLY_SQL, sf001, drop=("created_date",))
    assert df.select("created_date").distinct().count() == 1


def test_rescore_points_from_position(spark, sf001):
    df = changes.rescore_points_from_position(spark, sf001)
    assert_same_rows(df, changes.RESCORE_POINTS_FROM_POSITION_ROWS_SQL, sf001, drop=("ingestion_date",))


def test_delete_results_outside_top_ten(spark, sf001):
    df = changes.delete_results_outside_top_ten(spark, sf001)
    assert_same_rows(df, changes.DELETE_RESULTS_OUTSIDE_TOP_TEN_ROWS_SQL, sf001, drop=("ingestion_date",))


def test_upsert_with_audit_dates(spark, sf001):
    df = changes.upsert_with_audit_dates(spark, sf001)
    values = df.select("driver_id", "dob", "forename", "surname", F.col("updated_date").isNull().alias("never_updated"))
    assert_same_rows(values, changes.UPSERT_WITH_AUDIT_DATES_VALUES_SQL, sf001)
    assert df.filter(F.col("created_date").isNull()).count() == 0
    assert df.filter(F.col("updated_date") <= F.col("created_date")).count() == 0


def test_race_results_for_year(spark, sf001):
    df = views.race_results_for_year(spark, sf001)
    assert_same_rows(df, views.RACE_RESULTS_FOR_YEAR_ROWS_SQL, sf001, drop=("created_date",))


def test_shared_view_across_sessions(spark, sf001):
    assert_same_rows(views.shared_view_across_sessions(spark, sf001), views.SHARED_VIEW_ACROSS_SESSIONS_SQL, sf001)
