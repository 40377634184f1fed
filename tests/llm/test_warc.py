import gzip
import io
import zlib

import pytest

from bookline.llm.warc import base32_sha1, read_archives, read_records, record_bytes, write_archives
from bookline.plans.workspace import write_table

PAGES = [
    (1, "http://a.example/ x\r\nInjected: 1", "<p>é</p>" * 100000), (2, "http://b.example", "same"), (5, None, "same"),
    (3, "http://c.example", "same"), (4, "u", None), (9, "u", ""), (None, "u", "no id"), (None, "u", "same"),
    (6, "u", "WARC/1.1\r\n\r\n"), (7, "u", "twice"), (7, "u", "twice"),
]


@pytest.mark.parametrize("revisit_bytes", [0, 1, 5])
def test_round_trip(spark, scratch, revisit_bytes):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    archives = write_table(write_archives(pages, f"file://{scratch}/archives", revisit_bytes), f"{scratch}/list")
    records = read_archives(archives).collect()
    assert len(records) == len(PAGES) and all(record.digest_ok for record in records)

    expected = []
    for page, _, html in PAGES:
        data = (html or "").encode()
        last = max((p for p, _, h in PAGES if (h or "") == (html or "") and p is not None), default=None)
        revisit = page is not None and page != last and len(data) >= revisit_bytes
        expected.append((page, len(data), base32_sha1(data), f"urn:page:{last}" if revisit else None, None if revisit else data))
    found = [
        (int(r.record_id[9:]) if r.record_id.startswith("urn:page:") else None, r.payload_bytes, r.payload_digest,
         r.refers_to, None if r.payload is None else bytes(r.payload))
        for r in records
    ]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in records)


def test_empty_table(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    archives = write_table(write_archives(pages, f"file://{scratch}/archives"), f"{scratch}/list")
    assert read_archives(archives).count() == 0


def test_damage_is_noticed():
    first, second = record_bytes("urn:page:1", "u", b"one" * 500, None), record_bytes("urn:page:2", "u", b"two", None)
    assert [r["payload"] for r in read_records(io.BytesIO(first + second))] == [b"one" * 500, b"two"]
    assert gzip.decompress(second).startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    with pytest.raises((EOFError, zlib.error)):
        list(read_records(io.BytesIO(first + second[:-30])))
    # A payload that was changed after its digest was taken.
    changed = gzip.compress(gzip.decompress(second).replace(b"\r\n\r\ntwo", b"\r\n\r\ntow"))
    assert [r["digest_ok"] for r in read_records(io.BytesIO(first + changed))] == [True, False]
