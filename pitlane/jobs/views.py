"""Sharing results through views: session views with bound parameters, global views and catalog views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane import context
from pitlane.jobs.common import RACE_RESULTS_ROWS_SQL
from pitlane.jobs.marts import race_results_rows
from pitlane.sinks import tables
from pitlane.sources import catalog


def race_results_for_year(spark: SparkSession, tables_dir: str, race_year: int = 2020) -> DataFrame:
    """Race results of one season through a session view; the season is a bound parameter."""
    view = context.fresh_name("v_race_results")
    return catalog.query_temp_view(
        race_results_rows(spark, tables_dir), view, f"SELECT * FROM {view} WHERE race_year = :race_year",
        {"race_year": race_year},
    )


def shared_view_across_sessions(spark: SparkSession, tables_dir: str, race_year: int = 2020) -> DataFrame:
    """Count one season from a second session, through a global view and through a catalog view.

    The catalog view is defined over the stored race_results table and is
    dropped afterwards, so the result holds the two counts, not the views.
    """
    stored = f"default.{context.fresh_name('race_results')}"
    rows = tables.save_table(race_results_rows(spark, tables_dir), stored,
                             path=context.fresh_folder(spark, "race_results"))
    global_view = context.fresh_name("gv_race_results")
    permanent_view = f"default.{context.fresh_name('pv_race_results')}"
    rows.createOrReplaceGlobalTempView(global_view)
    catalog.create_permanent_view(spark, permanent_view, f"SELECT * FROM {stored}")

    other = spark.newSession()
    counts = []
    for kind, source in (("global", f"global_temp.{global_view}"), ("permanent", permanent_view)):
        n = other.table(source).filter(F.col("race_year") == race_year).count()
        counts.append((kind, n))
    catalog.drop_view(spark, permanent_view)
    if spark.catalog.tableExists(permanent_view):
        raise RuntimeError(f"view {permanent_view} is still in the catalog after DROP VIEW")
    spark.catalog.dropGlobalTempView(global_view)
    return spark.createDataFrame(counts, "view_kind STRING, rows BIGINT")


SHARED_VIEW_ACROSS_SESSIONS_SQL = RACE_RESULTS_ROWS_SQL + """
SELECT 'global' AS view_kind, COUNT(*) AS rows FROM race_results WHERE race_year = 2020
UNION ALL
SELECT 'permanent', COUNT(*) FROM race_results WHERE race_year = 2020
"""

# Rows without the run-time column (created_date), for checking race_results_for_year.
RACE_RESULTS_FOR_YEAR_ROWS_SQL = RACE_RESULTS_ROWS_SQL + """
SELECT * FROM race_results WHERE race_year = 2020
"""
