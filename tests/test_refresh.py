"""Incremental jobs against independent replays of their delivery-by-delivery rules."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pitlane.jobs import refresh
from tests.compare import assert_same_rows, duckdb_rows, normalized


def test_refresh_race_results(spark, sf001):
    df = refresh.refresh_race_results(spark, sf001)
    assert_same_rows(df, refresh.REFRESH_RACE_RESULTS_ROWS_SQL, sf001, drop=("created_date",))


def test_refresh_calculated_results(spark, sf001):
    df = refresh.refresh_calculated_results(spark, sf001)
    values = df.select("race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points",
                       "calculated_points", F.col("updated_date").isNull().alias("never_updated"))
    assert_same_rows(values, refresh.REFRESH_CALCULATED_RESULTS_ROWS_SQL, sf001)


def test_refresh_driver_team_standings(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(refresh.refresh_driver_team_standings(spark, folder), refresh.REFRESH_DRIVER_TEAM_STANDINGS_SQL, folder)


def _standings(rows: pd.DataFrame) -> pd.DataFrame:
    keys = ["race_year", "driver_name", "driver_nationality"]
    g = rows.assign(win=(rows["position"] == 1).astype(int)).groupby(keys, dropna=False)
    out = g.agg(total_points=("points", lambda s: s.astype(float).sum(min_count=1)), wins=("win", "sum")).reset_index()
    out["rank"] = 0
    for year, part in out.groupby("race_year", dropna=False):
        for i, row in part.iterrows():
            better = part[(part.total_points > row.total_points)
                          | ((part.total_points == row.total_points) & (part.wins > row.wins))]
            out.loc[i, "rank"] = len(better) + 1
    return out


def test_refresh_standings_replays_each_delivery(spark, sf001):
    """Replay in pandas: replace mart key groups, recompute touched seasons, upsert their standings."""
    names, per_delivery = duckdb_rows(refresh._PER_DELIVERY_SQL + "\nSELECT * FROM per_delivery", sf001)
    produced = pd.DataFrame(per_delivery, columns=names)
    mart = produced.iloc[0:0]
    table = None
    for d in sorted(produced.file_date.unique()):
        new = produced[produced.file_date == d]
        keys = set(zip(new.race_id, new.driver_name.fillna("\0")))
        keep = [k not in keys for k in zip(mart.race_id, mart.driver_name.fillna("\0"))]
        mart = pd.concat([mart[keep], new])
        seasons = set(mart[mart.file_date == d].race_year)
        fresh = _standings(mart[mart.race_year.isin(seasons)])
        if table is None:
            table = fresh
        else:
            k = ["race_year", "driver_name", "driver_nationality"]
            fresh_keys = set(map(tuple, fresh[k].fillna("\0").values.tolist()))
            stay = [tuple(x) not in fresh_keys for x in table[k].fillna("\0").values.tolist()]
            table = pd.concat([table[stay], fresh])
    want = normalized(table[["race_year", "driver_name", "driver_nationality", "total_points", "wins", "rank"]]
                      .astype(object).where(table.notna(), None).itertuples(index=False))
    got = normalized(refresh.refresh_standings(spark, sf001).collect())
    assert got == want
