"""The archives here, the damaged and the forging ones too, are made up for the test."""

import gzip
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from sitelink.llm.captures import (
    assemble_captures,
    deduplicate_payloads,
    with_original_records,
)
from sitelink.llm.warc import read_warc, write_warc

RECORD_LINKS_SCHEMA = (
    "record_id string, record_type string, concurrent_to array<string>"
)
RECORDS_SCHEMA = f"{RECORD_LINKS_SCHEMA}, target_uri string, content_type string, http_head string, payload binary"
HTTP_CONTENT_TYPE = "application/http; msgtype=response"
RAW_WARC_RECORD = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <a>\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"


def ids(records):
    return [record.record_id for record in records]


@pytest.mark.parametrize("compress", [True, False])
def test_warc_round_trip(spark, tmp_path, compress):
    payloads = [
        b"",
        bytes(range(256)),
        RAW_WARC_RECORD,
        "é😀".encode() * 500_000,
        b"\r\n\r\n",
    ]
    fields = (
        "response",
        ["<x>", "<y>"],
        "http://é/",
        HTTP_CONTENT_TYPE,
        "HTTP/1.1 200 OK",
    )
    rows = [(f"<{i}>", *fields, payload) for i, payload in enumerate(payloads)]
    injection_row = ("<f>", "metadata", None, "a\r\nWARC-Type: x", None, None, None)
    records = spark.createDataFrame(
        [*rows, rows[0], injection_row], RECORDS_SCHEMA
    ).withColumn("file", lit("clash"))
    write_warc(records, str(tmp_path / "out"), compress, records_per_file=2)
    actual = (
        read_warc(spark, str(tmp_path / "out")).select(records.columns[:-1]).collect()
    )
    assert sorted(actual) == [
        rows[0],
        *rows,
        ("<f>", "metadata", [], "a%0D%0AWARC-Type: x", None, None, b""),
    ]


def test_written_bytes_match_warc_spec(spark, tmp_path):
    record = spark.createDataFrame(
        [("resource", "<a>", b"hi")],
        "record_type string, record_id string, payload binary",
    )
    write_warc(record, str(tmp_path / "out"), compress=False)
    assert (
        b"".join(path.read_bytes() for path in (tmp_path / "out").glob("part-*"))
        == RAW_WARC_RECORD
    )


def test_reads_third_party_archives_and_reports_corrupt_records(spark, tmp_path):
    folded_record = b"WARC/1.0\r\nwarc-record-id: <b>\r\nX-Note: one\r\n two\r\ncontent-length: 0\r\n\r\n\r\n\r\n"
    (tmp_path / "members.warc.gz").write_bytes(
        gzip.compress(RAW_WARC_RECORD) + gzip.compress(folded_record)
    )
    (tmp_path / "cut.warc").write_bytes(RAW_WARC_RECORD + RAW_WARC_RECORD[:-5])
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(RAW_WARC_RECORD)[:30])
    (tmp_path / "page.warc").write_bytes(b"<html>")
    rows = read_warc(spark, str(tmp_path)).collect()
    assert Counter(
        (row.file.rpartition("/")[2], row.offset, row.record_id, bool(row.error))
        for row in rows
    ) == {
        ("members.warc.gz", 0, "<a>", False): 1,
        ("members.warc.gz", len(RAW_WARC_RECORD), "<b>", False): 1,
        ("cut.warc", 0, "<a>", False): 1,
        ("cut.warc", len(RAW_WARC_RECORD), None, True): 1,
        ("cut.warc.gz", 0, None, True): 1,
        ("page.warc", 0, None, True): 1,
    }
    assert [row.other_fields for row in rows if row.record_id == "<b>"] == [
        [("X-Note", "one two")]
    ]


def test_follows_links_in_both_directions_without_dropping_records(spark):
    rows = [
        ("r1", "response", ["q1"]),
        ("r1", "response", ["q1"]),
        ("q1", "request", None),
        ("m1", "metadata", ["q1"]),
        ("m0", "metadata", ["r2", "r1", None]),
        ("r2", "revisit", []),
        ("q2", "request", ["r2"]),
        ("q2", "request", ["r2"]),
        ("c2", None, ["r2"]),
        ("lost", "request", ["missing"]),
        (None, "warcinfo", None),
    ]
    records = spark.createDataFrame(rows, RECORD_LINKS_SCHEMA).withColumns(
        {name: lit("clash") for name in ("id", "kind", "part")}
    )
    actual = [
        (
            row.response and row.response.record_id,
            ids(row.requests),
            ids(row.metadata),
            ids(row.others),
        )
        for row in assemble_captures(records).orderBy("capture_id").collect()
    ]
    assert actual == [
        (None, ["lost"], [], []),
        ("r1", ["q1"], ["m0", "m1"], []),
        ("r2", ["q2"], [], ["c2"]),
        (None, [], [], [None]),
    ]


def test_resolves_long_chains_and_leaves_cycles_without_response_ungrouped(spark):
    chain = [(f"m{i}", "metadata", [f"m{i - 1}" if i else "r"]) for i in range(7)]
    rows = [
        ("r", "response", None),
        *chain,
        ("x", "metadata", ["y"]),
        ("y", "metadata", ["x"]),
    ]
    actual = (
        assemble_captures(spark.createDataFrame(rows, RECORD_LINKS_SCHEMA))
        .orderBy("capture_id")
        .collect()
    )
    assert [(row.capture_id, ids(row.metadata)) for row in actual] == [
        ("r", [f"m{i}" for i in range(7)]),
        ("x", ["x"]),
        ("y", ["y"]),
    ]


def test_splits_oversized_capture_into_parts(spark):
    rows = [
        ("r", "response", None),
        *((f"m{i}", "metadata", ["r"]) for i in range(1_000)),
    ]
    parts = assemble_captures(
        spark.createDataFrame(rows, RECORD_LINKS_SCHEMA), max_companions=100
    ).collect()
    assert [row.part for row in parts if row.response] == [0]
    assert (
        sum(len(row.metadata) for row in parts) == 1_000
        and max(len(row.metadata) for row in parts) < 150
    )


def test_duplicate_payloads_become_revisits_referencing_original(spark):
    payloads = [b"large", b"large", b"large", b"tiny", b"tiny", None, b"other"]
    rows = [
        (f"r{i}", "response", None, payload, i) for i, payload in enumerate(payloads)
    ]
    records = spark.createDataFrame(
        rows, f"{RECORD_LINKS_SCHEMA}, payload binary, digest long"
    )
    captures = with_original_records(
        assemble_captures(deduplicate_payloads(records, "digest", min_bytes=5))
    )
    actual = captures.orderBy("capture_id").collect()
    assert [row.response.refers_to for row in actual] == [
        "r2",
        "r2",
        None,
        None,
        None,
        None,
        None,
    ]
    assert [row.response.record_type for row in actual] == ["revisit"] * 2 + [
        "response"
    ] * 5
    assert [(row.original or row.response).payload for row in actual] == payloads


def test_empty_input_returns_no_captures(spark, tmp_path):
    write_warc(spark.createDataFrame([], RECORDS_SCHEMA), str(tmp_path / "out"))
    assert assemble_captures(read_warc(spark, str(tmp_path / "out"))).collect() == []
