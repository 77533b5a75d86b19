"""Web archives: what is written comes back, other tools can read it, and damage is reported."""

from __future__ import annotations

import glob
import gzip

from campaignlens.llm import warc

PAGES = [
    (1, "https://a.org/x%20y", "<p>same</p>"),
    (2, None, "<p>same</p>"),
    (3, "https://a.org/\nb", None),
    (4, "", ""),
    (5, "https://b.org", "two\r\n\r\nlines\0 and ünïcode \U0001f600"),
    (6, "https://b.org/long", "long " * 60_000),
]


def test_round_trip(spark, tmp_path):
    path = str(tmp_path / "archives")
    warc.write_warc(spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3), path)
    found = {row["page_id"]: row for row in warc.read_warc(spark, path, with_payload=True).collect()}
    assert sorted(found) == [1, 2, 3, 4, 5, 6]
    largest = {html or "": page_id for page_id, _, html in PAGES}
    for page_id, url, html in PAGES:
        row, payload, same = found[page_id], (html or "").encode(), largest[html or ""]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), warc.digest_of(payload))
        assert (row["record_type"], row["refers_to"]) == (("response", None) if same == page_id else ("revisit", same))
        assert row["payload"] == (payload if same == page_id else b"") and row["problem"] is None
        assert row["url"] == (url.replace("\n", "%0A") if url else None)
    texts = [gzip.open(name).read() for name in glob.glob(f"{path}/part-*")]
    assert sum(text.count(b"WARC/1.1\r\n") for text in texts) == len(PAGES)


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "archives")
    warc.write_warc(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_warc(spark, path).count() == 0


def packed(page_id: int, payload: bytes, digest: str | None = None) -> bytes:
    return warc.member(warc.record(page_id, None, payload, len(payload), digest or warc.digest_of(payload), None))


def test_large_member_ends_with_zero_and_reads_as_one_record():
    archive = packed(1, b"a" * 17_000_000) + packed(2, b"b")
    assert packed(1, b"a" * 17_000_000).endswith(b"\0")
    assert [row[0] for row in warc.read_records(archive, False)] == [1, 2]


def test_damage_is_reported():
    wrong = packed(1, b"text", warc.digest_of(b"other")) + packed(2, b"fine")
    assert [(row[0], row[6]) for row in warc.read_records(wrong, True)] == [
        (1, "payload differs from its digest"), (2, None)
    ]
    cut = packed(1, b"fine") + packed(2, b"text" * 100)[:-60]
    first, second = warc.read_records(cut, True)
    assert first[6] is None and second[6]


def test_ids_beyond_doubles(spark, tmp_path):
    pages = [(2**62 + 1, None, "same"), (2**62 + 3, None, "same"), (5, None, "other")]
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "archives"))
    found = warc.read_warc(spark, str(tmp_path / "archives")).select("page_id", "refers_to").collect()
    assert sorted(map(tuple, found)) == [(5, None), (2**62 + 1, 2**62 + 3), (2**62 + 3, None)]


def test_archives_of_other_writers_and_damage_in_the_middle():
    # Made-up records as other tools write them.
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: 4\r\n\r\na: b\r\n\r\n"
    http = b"HTTP/1.1 200 OK\r\n\r\nhello"
    page = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: https://a.org\r\nWARC-Record-ID: <urn:uuid:2>\r\n"
    page += b"Content-Length: %d\r\n\r\n" % len(http) + http + b"\r\n\r\n"
    broken = bytearray(packed(3, bytes(range(256)) * 2_000))
    broken[200:260] = b"\0" * 60
    archive = gzip.compress(info) + gzip.compress(page) + bytes(broken) + gzip.compress(b"no record") + packed(4, b"fine")
    first, *damaged, last = warc.read_records(archive, True)
    assert first == (None, "https://a.org", "response", None, 5, warc.digest_of(b"hello"), None, b"hello")
    assert damaged and all(row[6] for row in damaged)
    assert (last[0], last[6], last[7]) == (4, None, b"fine")
