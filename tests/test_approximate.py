"""Approximate reports against exact answers computed by DuckDB."""

from __future__ import annotations

import math
from collections import defaultdict

from pitlane.jobs import laps
from tests.compare import duckdb_rows


def test_lap_time_quantiles_rank_error(spark, sf001):
    _, rows = duckdb_rows(laps.EXACT_LAP_QUANTILE_INPUT_SQL, sf001)
    by_circuit = defaultdict(list)
    for circuit, ms in rows:
        by_circuit[circuit].append(ms)
    got = {r.circuit_id: r for r in laps.lap_time_quantiles(spark, sf001).collect()}
    assert set(got) == set(by_circuit)
    for circuit, values in by_circuit.items():
        values.sort()
        n = len(values)
        assert got[circuit].laps == n
        for q, value in ((0.5, got[circuit].p50_ms), (0.9, got[circuit].p90_ms)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (circuit, q, value)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_distinct_drivers_per_season_relative_error(spark, sf001):
    _, rows = duckdb_rows(laps.EXACT_DRIVERS_PER_SEASON_SQL, sf001)
    exact = dict(rows)
    got = {r.race_year: r.drivers for r in laps.distinct_drivers_per_season(spark, sf001).collect()}
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.05 * n, (year, got[year], n)
