"""Corrected values against a comparison of the deliveries record by record."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from pitlane.jobs import corrections


def flat(row: dict) -> dict:
    out = {}
    for name, value in row.items():
        if name == "name" and not isinstance(value, str):
            out |= {f"name.{part}": value and value[part] for part in ("forename", "surname")}
        else:
            out[name] = value.isoformat() if isinstance(value, dt.date) else value
    return out


def one_by_one(spark, folder: str) -> Counter:
    found: Counter = Counter()
    for dataset, keys in corrections.RECORD_KEYS.items():
        table = spark.read.parquet(f"{folder}/{dataset}.parquet")
        people = "struct" in dict(table.dtypes).get("name", "")
        last: dict = {}
        for row in sorted((r.asDict() for r in table.distinct().collect()), key=lambda r: r["file_date"]):
            new = flat(row) if people else {k: v.isoformat() if isinstance(v, dt.date) else v for k, v in row.items()}
            record = "/".join(str(new[k]) for k in keys)
            old = last.get(record)
            for field in new if old else ():
                if field != "file_date" and old[field] != new[field]:
                    found[dataset, record, new["file_date"], old["file_date"], field, str(old[field]), str(new[field])] += 1
            last[record] = new
    return found


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_matches_a_comparison_one_by_one(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = corrections.delivery_corrections(spark, folder).collect()
    plain = lambda text, number: "None" if text is None and number is None else text if text is not None else number
    want = one_by_one(spark, folder)
    got = {r[:5]: (plain(r["old_text"], r["old_number"]), plain(r["new_text"], r["new_number"])) for r in rows}
    assert len(got) == len(rows) == want.total() > 0
    for *where, old, new in want:
        for value, text in zip(got[tuple(where)], (old, new)):
            assert value == text if isinstance(value, str) else value == float(text)
