"""Hand-made ARC files of both versions, converted and read back."""

from __future__ import annotations

import gzip

import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm.archives import arc_records, archived_payloads, convert_arc, digest, read_warc

# Made-up archives: headers of both versions, then (label, payload) records.
HEAD_1 = b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n"
HEAD_2 = b"2 0 Test\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def arc(version, records):
    head, rest = (HEAD_1, "") if version == 1 else (HEAD_2, " 200 - - 0 x.arc")
    parts = [b"filedesc://x.arc 0.0.0.0 20200101000000 text/plain%s %d\n" % (rest.encode(), len(head)), head, b"\n"]
    for label, payload in records:
        block = b"HTTP/1.0 200 OK\r\nX-Label: %s\r\n\r\n" % label.encode() + payload
        parts += [f"http://h.example/{label} 192.0.2.7 20200102030405 text/html{rest} {len(block)}\n".encode(), block, b"\n"]
    return b"".join(parts)


def test_parses_both_versions_and_cut_files():
    payload = b"line\r\n\r\nWARC/1.1\r\nhttp://x 1.1.1.1 2020 a 5\n\xff\x00"
    for version in (1, 2):
        found = list(arc_records(arc(version, [("a", payload), ("b", b"")]), "f"))
        assert [(r["payload"], r["payload_digest"]) for r in found] == [(payload, digest(payload)), (b"", digest(b""))]
        assert found[0]["date"] == "2020-01-02T03:04:05Z" and dict(found[0]["headers"]) == {"x-label": "a"}
        assert [r["payload"] for r in arc_records(arc(version, [("a", b"0123456789")])[:-5], "f")] == [b"012345"]
    assert list(arc_records(b"", "f")) == [] and list(arc_records(b"no archive\n", "f")) == []


@pytest.mark.parametrize("least", [0, 5])
def test_round_trip_with_revisits(spark, tmp_path, least):
    big = bytes(range(256)) * 5000
    first = [("01", b"same page"), ("02", b""), ("03", big), ("04", b"abc")]
    second = [("05", b"same page"), ("06", b""), ("07", b"\r\n\r\nabc"), ("08", b"abc"), ("09", b"same page")]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "one.arc").write_bytes(arc(1, first))
    (tmp_path / "in" / "two.arc.gz").write_bytes(gzip.compress(arc(2, second)))
    convert_arc(spark, str(tmp_path / "in"), str(tmp_path / "out"), newest=F.col("headers")["x-label"],
                least_revisit_bytes=least)
    rows = first + second
    expected = []
    for label, payload in rows:
        newest = max(x for x, other in rows if other == payload)
        revisit = len(payload) >= least and newest != label
        expected.append((label, len(payload), digest(payload), "revisit" if revisit else "response", newest if revisit else None))
    assert sorted(map(tuple, archived_payloads(spark, str(tmp_path / "out"), "X-Label").collect())) == expected
    whole = {r.headers["x-label"]: bytes(r.payload) for r in read_warc(spark, str(tmp_path / "out")).collect()
             if r.type == "response"}
    assert all(whole[label] == dict(rows)[label] for label in whole) and "03" in whole
