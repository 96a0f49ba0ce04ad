import hashlib

import pytest

from quarry.llm import reports, warc

SCHEMA = "page_id long, url string, html string, payload string"


def test_pages_come_back_whole(spark, tmp_path):
    same = "é<html>" * 300
    pages = [
        (1, "http://a/\r\nWARC-Type: x", None), (2, None, ""), (3, "http://b/é", same), (4, "http://c", same), (5, "http://d", same),
        (6, "http://e", "small"), (7, "http://f", "small"), (8, "http://g", "WARC/1.1\r\n\r\n0\r\n\r\n" * 9000), (8, "http://g", "WARC/1.1\r\n\r\n0\r\n\r\n" * 9000),
    ]
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame([(*p, "extra") for p in pages[:-1]], SCHEMA), folder, segment=1000, records_per_file=7)
    found = {r["page_id"]: r for r in warc.read_pages(spark, folder).collect()}
    assert set(found) == set(range(1, 9))
    for page, _, html in pages:
        revisited = 5 if page in (3, 4) else None
        row = found[page]
        assert row["record_type"] == ("revisit" if revisited else "response") and row["refers_to"] == revisited
        assert row["payload_digest"] == hashlib.sha1((html or "").encode()).hexdigest()
        assert (row["payload"] is None) if revisited else (bytes(row["payload"]) == (html or "").encode())


def test_null_and_repeated_page_ids_keep_every_row(spark, tmp_path):
    long, other, short = "<p>long" * 900, "<p>other" * 900, "short"
    pages = [(1, long), (1, other), (2, long), (2, long), (2, short), (2, short), (None, long), (None, short), (None, "<p>alone" * 900)]
    pages += [(3, "<p>twice" * 900)] * 2 + [(None, "<p>nameless" * 900)] * 2
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame([(p, "http://a", html, "") for p, html in pages], SCHEMA), folder, segment=1000)
    revisits = {(1, long), (None, long)}
    expected = [(p, hashlib.sha1(h.encode()).hexdigest(), *((2, None) if (p, h) in revisits else (None, h.encode()))) for p, h in pages]
    rows = warc.read_pages(spark, folder).collect()
    found = [(r["page_id"], r["payload_digest"], r["refers_to"], r["payload"] and bytes(r["payload"])) for r in rows]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    names = {r["record"] for r in warc.read_records(spark, folder).select("record").collect()}
    assert len(names) == len(pages)


def test_a_lost_segment_leaves_no_payload(spark, tmp_path):
    records = warc.page_records(1, "http://a", b"x" * 5000, "0", None, 1000)
    (tmp_path / "lost.warc").write_bytes(b"\r\n".join([*records[:2], *records[3:]]) + b"\r\n")
    (row,) = warc.read_pages(spark, str(tmp_path)).collect()
    assert row["page_id"] == 1 and row["payload"] is None


def test_no_pages(spark, tmp_path):
    folder = str(tmp_path / "none")
    warc.write_archives(spark.createDataFrame([], SCHEMA), folder)
    assert warc.read_pages(spark, folder).count() == 0


@pytest.mark.parametrize("size", [0, 1, 8192, 8193, 50_000])
def test_chunked_framing(size):
    assert warc.unchunked(warc.chunked(b"\r\n0" * size)) == b"\r\n0" * size


def test_the_report_has_one_row_for_each_page_row(spark, tmp_path):
    long, other = "<p>long" * 900, "<p>other" * 900
    pages = [(1, long), (2, long), (2, long), (2, other), (None, long)]
    spark.createDataFrame([(p, "http://a", html, "") for p, html in pages], SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    found = [(r["page_id"], r["payload_bytes"]) for r in reports.archived_pages(spark, str(tmp_path)).collect()]
    assert sorted(found, key=repr) == sorted(((p, len(html)) for p, html in pages), key=repr)
