"""All WARC records in this file are synthetic test data."""

import gzip
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from repotide.llm import revisits
from repotide.llm.revisits import canonical_url, resolve_revisits
from repotide.llm.warc import WARC_RECORD_SCHEMA, read_warc, write_warc
from tests.llm.corpora import with_conflicting_columns
from tests.support import parse_timestamp, make_df, sort_rows, collect_rows, rows

START = parse_timestamp("2024-03-10T05:30:00.25")


def response(name, second, headers=None, **others):
    return {
        "record_id": name,
        "warc_type": "response",
        "url": "http://example.com/",
        "date": START + timedelta(seconds=second),
        "status": 200,
        "headers": list((headers or {}).items()),
        "payload": f"page {name}".encode(),
        **others,
    }


def revisit(name, second, headers=None, **others):
    return response(
        name,
        second,
        headers,
        **{"warc_type": "revisit", "status": 304, "payload": b"", **others},
    )


def test_canonicalizes_urls(spark):
    cases = [
        (
            "HTTP://user:x@Example.COM:80?b=2&utm_source=feed&a=1&#top",
            "http://example.com/?a=1&b=2",
        ),
        (" https://example.com:443/Path/?gclid=1 ", "https://example.com/Path/"),
        ("https://example.com:80/a#x?y", "https://example.com:80/a"),
        ("dns:Example.com", "dns:Example.com"),
        ("", None),
        (None, None),
    ]
    urls_df = make_df(spark, "url string, expected string", cases)
    assert collect_rows(urls_df.select("url", canonical_url(F.col("url")))) == cases


def test_revisit_resolves_to_latest_prior_full_response_when_validators_match(spark):
    records = [
        revisit("early", 0),
        response("old", 1, {"ETag": '"1"'}),
        revisit("weak", 2, {"etag": 'W/"1"'}, url="HTTP://EXAMPLE.com#top"),
        revisit("same instant", 3, {"ETag": '"1"'}),
        response("new a", 3, {"ETag": '"0"'}),
        *[response("new b", 3, {"ETag": '"2"', "Last-Modified": "noon"})] * 2,
        response("error", 4, status=500),
        response("cut", 5, truncated="length"),
        response("undated", 5, date=None),
        revisit("stale", 6, {"ETag": '"1"', "Last-Modified": "noon"}),
        *[revisit("by time", 7, {"Last-Modified": "noon"})] * 2,
        revisit("bare", 8, status=None, profile="x/revisit/server-not-modified")
        | {"headers": None},
        revisit(
            "same digest", 9, status=200, profile="x/revisit/identical-payload-digest"
        ),
        revisit("elsewhere", 9, url="http://example.com/other"),
        response("unnamed", 1, url=None),
        revisit("nowhere", 9, url=None),
        revisit("never", 9, date=None),
        {},
    ]
    resolved_df = resolve_revisits(
        with_conflicting_columns(
            make_df(spark, WARC_RECORD_SCHEMA, records)
        ).withColumn("full", F.lit(1))
    )
    assert rows(
        resolved_df, "record_id", "outcome", "original_id", "status", "payload"
    ) == [
        ("bare", "unvalidated", "new b", 200, b"page new b"),
        *[("by time", "resolved", "new b", 200, b"page new b")] * 2,
        *[
            (name, "no_original", None, 304, None)
            for name in ("early", "elsewhere", "never", "nowhere")
        ],
        ("same instant", "resolved", "old", 200, b"page old"),
        ("stale", "validator_mismatch", "new b", 304, None),
        ("weak", "resolved", "old", 200, b"page old"),
    ]


def test_only_permitted_headers_are_merged(spark):
    original_headers = [
        ("Content-Length", "9"),
        ("Set-Cookie", "a"),
        ("Set-Cookie", "b"),
        ("Server", "old"),
        ("X-Hop", "old"),
    ]
    revisit_headers = [
        ("content-length", "0"),
        ("set-cookie", "c"),
        ("Connection", "close, X-Hop"),
        ("X-Hop", "new"),
        ("Age", "1"),
    ]
    records = [
        response("r", 0) | {"headers": original_headers},
        revisit("v", 1) | {"headers": [*revisit_headers, (None, "x"), None]},
    ]
    (merged,) = resolve_revisits(make_df(spark, WARC_RECORD_SCHEMA, records)).collect()
    assert list(map(tuple, merged.headers)) == [
        original_headers[0],
        original_headers[3],
        original_headers[4],
        revisit_headers[1],
        revisit_headers[4],
    ]


def test_skewed_url_split_across_blocks_matches_brute_force(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(revisits, "_BLOCK_BITS", 3)
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    rng = random.Random(1)
    records = [
        (response if rng.random() < 0.08 else revisit)(
            f"{i:04}", rng.randrange(200), url=f"http://h/{max(i % 9, 5)}"
        )
        for i in range(900)
    ]

    def find_original_id(record):
        prior_responses = [
            r
            for r in records
            if r["status"] == 200
            and r["url"] == record["url"]
            and r["date"] < record["date"]
        ]
        return max(
            ((r["date"], r["record_id"]) for r in prior_responses), default=(None, None)
        )[1]

    expected = sort_rows(
        (record["record_id"], find_original_id(record))
        for record in records
        if record["status"] == 304
    )
    assert (
        rows(
            resolve_revisits(make_df(spark, WARC_RECORD_SCHEMA, records)),
            "record_id",
            "original_id",
        )
        == expected
    )


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_records_round_trip_with_arbitrary_payloads(spark, tmp_path, compression):
    payloads = [
        b"",
        bytes(range(256)) * 4000,
        b"a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\nb\r\n\r\n",
        b"\r\n",
    ]
    records = [
        response(str(i), i, {"ETag": '"é"'}, payload=payload)
        for i, payload in enumerate(payloads)
    ]
    records += [
        revisit("4", 4, profile="p", truncated="time"),
        {"record_id": "5", "payload": b"no HTTP"},
    ]
    records_df = make_df(spark, WARC_RECORD_SCHEMA, records)
    write_warc(records_df.coalesce(2), f"{tmp_path}/warc", compression)
    assert rows(read_warc(spark, f"{tmp_path}/warc")) == rows(records_df)


def test_reads_third_party_and_truncated_files(spark, tmp_path):
    block = b"HTTP/1.0 200 OK\nX-Long: a\n\tb\n\nbody"
    record = (
        b"WARC/1.0\r\nwarc-target-uri: <http://h/>\r\ncontent-length: %d\r\n\r\n%b\r\n\r\n"
        % (len(block), block)
    )
    (tmp_path / "members.warc.gz").write_bytes(
        gzip.compress(record) + gzip.compress(record[:-6])
    )
    (tmp_path / "junk.warc").write_bytes(b"junk")
    assert rows(
        read_warc(spark, str(tmp_path)), "payload", "url", "truncated", "headers.value"
    ) == [
        (b"bo", "http://h/", "cut-off", ["a b"]),
        (b"body", "http://h/", None, ["a b"]),
        (b"junk", None, "cut-off", None),
    ]


def test_empty_archive_has_no_revisits(spark, tmp_path):
    write_warc(make_df(spark, WARC_RECORD_SCHEMA, []), f"{tmp_path}/warc")
    assert rows(resolve_revisits(read_warc(spark, f"{tmp_path}/warc"))) == []
