"""The upsert plan agrees with a brute-force MERGE written in plain Python, on random small tables."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pitlane.operators import merge as mg

keys = st.one_of(st.none(), st.integers(0, 4))
rows = st.lists(st.tuples(keys, st.sampled_from(["a", "b", None])), max_size=7)


def brute_force_upsert(target, source):
    matches = {}
    for i, (tk, _) in enumerate(target):
        hits = [s for s in source if tk is not None and s[0] == tk]
        if len(hits) > 1:
            return None  # ambiguous
        matches[i] = hits[0] if hits else None
    out = [matches[i] if matches[i] is not None else t for i, t in enumerate(target)]
    matched_keys = {t[0] for t in target if t[0] is not None}
    out += [s for s in source if s[0] is None or s[0] not in matched_keys]
    return Counter(out)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=rows, source=rows)
def test_upsert_matches_brute_force(spark, target, source):
    schema = "k INT, v STRING"
    t, s = spark.createDataFrame(target, schema), spark.createDataFrame(source, schema)
    expected = brute_force_upsert(target, source)
    if expected is None:
        with pytest.raises(Exception, match="MERGE_AMBIGUOUS"):
            mg.upsert_all(t, s, ["k"]).collect()
    else:
        assert Counter(tuple(r) for r in mg.upsert_all(t, s, ["k"]).collect()) == expected
