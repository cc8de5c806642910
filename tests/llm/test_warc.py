"""Archives: exact round trips of odd pages, and captures whose records name each other either way."""

from __future__ import annotations

from pitlane.context import fresh_folder
from pitlane.llm import warc


def test_round_trip(spark):
    html = ["<p>é\r\n\r\nWARC/1.1\r\n</p>", None, "", "same", "same", "long " * 200_000, "\x00 ", "same", "\r\n\r\n", "ends\r\n\r\n"]
    pages = [(i * 7 % 10, f"http://a.b/{i}\r\n" if i else None, h, "clash") for i, h in enumerate(html)] + [(None, "x", "no id", "x")]
    folder = fresh_folder(spark, "test-warc")
    warc.write_captures(spark.createDataFrame(pages, "page_id long, url string, html string, digest string"), folder)
    got = warc.captures(warc.read_records(spark, folder)).collect()
    assert len(got) == len(html)
    payload = {i: (h or "").encode() for i, _, h, _ in pages}
    for r in got:
        page, response = int(r["metadata"]["content"].removeprefix(b"page: ")), r["response"]
        own = payload[page]
        first = min(i for i, p in payload.items() if i is not None and p == own)
        assert (response["payload_digest"], response["payload_bytes"]) == (warc.base32_sha1(own), len(own))
        assert response["type"] == ("response" if page == first else "revisit")
        assert response["refers_to"] == (None if page == first else f"<urn:capture:response:{first}>")
        assert response["content"] == (own if page == first else b"") and r["request"]["content"].startswith(b"GET")


def test_records_are_joined_either_way(spark):
    rows = [("a", None, "response"), ("b", "a", "request"), ("c", "d", "response"), ("d", None, "metadata"), ("e", "gone", "request"), ("f", None, "revisit")]
    records = spark.createDataFrame([(i, c, t, None, None, None, None, None) for i, c, t in rows], warc.RECORD_SCHEMA)
    got = {r["capture"]: (r["request"] and r["request"]["record_id"], r["metadata"] and r["metadata"]["record_id"])
           for r in warc.captures(records).collect()}
    assert got == {"a": ("b", None), "c": (None, "d"), "f": (None, None)}


def test_pages_come_with_their_request_and_metadata(spark, sf0001):
    rows = warc.page_captures(spark, sf0001).collect()
    assert rows and all((r["request_id"], r["metadata_id"]) == tuple(f"<urn:capture:{kind}:{r['page_id']}>" for kind in ("request", "metadata"))
                        for r in rows)


def test_empty_table(spark):
    folder = fresh_folder(spark, "test-warc")
    warc.write_captures(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.captures(warc.read_records(spark, folder)).count() == 0
