"""Tests for revisit resolution and WARC parsing. All sites and records are synthetic."""

import gzip
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql.functions import col

from kerbwatch.llm.revisits import resolve_revisits
from kerbwatch.llm.urls import canonicalise_url
from kerbwatch.llm.warc import DAMAGED, WARC_RECORD_SCHEMA, read_warc
from kerbwatch.scale.sizing import BROADCAST_LIMIT_SETTING
from tests.llm.corpora import with_conflicting_columns
from tests.support import (
    at,
    collect_as_map,
    configured,
    collect_rows,
    create_df,
    collect_sorted_tuples,
)
from tests.test_recovery import simulate_executor_storage_loss

PAGE_URL = "http://example.org/page"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def response(name, minute, headers=(), uri=PAGE_URL, **changes) -> tuple:
    defaults = {
        "record_id": name,
        "warc_type": "response",
        "target_uri": uri,
        "date": None if minute is None else at("08:00") + timedelta(minutes=minute),
        "profile": None,
        "truncated": None,
        "payload_digest": None,
        "status": 200,
        "headers": (
            None if headers is None else [tuple(line.split(": ")) for line in headers]
        ),
        "payload": f"body of {name}".encode(),
    }
    return tuple((defaults | changes).values())


def revisit(name, minute, headers=(), uri=PAGE_URL, **changes) -> tuple:
    defaults = {
        "warc_type": "revisit",
        "profile": REVISIT_PROFILE,
        "status": 304,
        "payload": None,
    }
    return response(name, minute, headers, uri, **(defaults | changes))


def resolve_records(*records: tuple):
    return resolve_revisits(create_df(WARC_RECORD_SCHEMA, list(records)))


def test_canonicalises_equivalent_urls_and_keeps_different_resources_distinct():
    expected = {
        "HTTP://User:pw@Example.ORG.:80#top": "http://example.org/",
        "<https://example.org:443/A/?b=2&utm_source=x&a=1&>": "https://example.org/A/?a=1&b=2",
        "https://example.org:80/a?utm_medium=x#?y": "https://example.org:80/a",
        "http://[::1]:8080?ref=x": "http://[::1]:8080/?ref=x",
        "dns:Example.org": "dns:Example.org",
        "": "",
        None: None,
    }
    urls = create_df("raw string", [(url,) for url in expected])
    assert (
        collect_as_map(
            urls.withColumn("url", canonicalise_url(col("raw"))), "raw", "url"
        )
        == expected
    )


def test_normalises_percent_encoding_and_dot_segments():
    paths = {
        "/%7ejo/caf%c3%a9?b=%2f&%61=1": "/~jo/caf%C3%A9?a=1&b=%2F",
        "/a%2fb/100%/%zz%2541?x%26y": "/a%2Fb/100%/%zz%2541?x%26y",
        "/a/./b/../../../c/%2e%2E/d?../e": "/d?../e",
        "/a//.b/c../d/..": "/a//.b/c../",
        "/.": "/",
        "?%75tm_source=x": "/",
    }
    expected = {
        f"http://a.org{raw}": f"http://a.org{path}" for raw, path in paths.items()
    }
    urls = create_df("raw string", [(url,) for url in expected])
    assert (
        collect_as_map(
            urls.withColumn("url", canonicalise_url(col("raw"))), "raw", "url"
        )
        == expected
    )


def test_resolves_to_latest_strictly_earlier_full_response():
    result = resolve_records(
        revisit("too early", 0),
        response("old", 1),
        response("current", 2, uri="HTTP://EXAMPLE.org/page#top"),
        response("error", 3, status=404),
        response("cut off", 4, truncated="length"),
        response("elsewhere", 5, uri=f"{PAGE_URL}/"),
        response("same instant", 6),
        revisit("asked", 6),
        revisit("other profile", 7, profile="identical-payload-digest"),
        revisit("by status", 8, profile=None),
    )
    assert collect_sorted_tuples(result, "record_id", "outcome", "payload") == [
        ("asked", "resolved", b"body of current"),
        ("by status", "resolved", b"body of same instant"),
        ("too early", "no_original", None),
    ]


def test_cache_validators_must_match():
    monday = "Last-Modified: Mon"
    tuesday = "Last-Modified: Tue"
    cases = [
        (['ETag: "a"', monday], ['etag: "a"', tuesday], "resolved"),
        (['ETag: "a"'], ['ETag: W/"a"'], "resolved"),
        (['ETag: W/"a"'], ['ETag: "a"'], "validator_mismatch"),
        (['ETag: "a"', monday], ['ETag: "b"', monday], "validator_mismatch"),
        (['ETag: "a"', monday], [monday], "resolved"),
        ([monday], [tuesday], "validator_mismatch"),
        (['ETag: "a"'], [monday], "no_shared_validator"),
        ([], None, "resolved"),
    ]
    records = [
        response("stored", 0, [monday], payload_digest="sha1:A"),
        revisit("by digest", 1, payload_digest="sha1:A"),
    ]
    for n, (original_headers, revisit_headers, _) in enumerate(cases):
        records += [
            response("r", 0, original_headers, f"{PAGE_URL}{n}"),
            revisit(str(n), 1, revisit_headers, f"{PAGE_URL}{n}"),
        ]
    result = collect_rows(resolve_records(*records))
    expected = {str(n): outcome for n, (*_, outcome) in enumerate(cases)}
    assert collect_as_map(result, "record_id", "outcome") == expected | {
        "by digest": "resolved"
    }
    assert all(
        (row["payload"] is not None) == (row["outcome"] == "resolved") for row in result
    )


def test_only_permitted_headers_are_updated():
    original_headers = [
        "Content-Type: text/html",
        "Vary: a",
        "Vary: b",
        "Expires: soon",
        "Content-Length: 9",
    ]
    revisit_headers = [
        "vary: c",
        "Content-Length: 0",
        "Set-Cookie: x",
        "Connection: close",
        "Date: today",
    ]
    (row,) = collect_rows(
        resolve_records(
            response("r", 0, original_headers), revisit("v", 1, revisit_headers)
        )
    )
    assert [": ".join(header.values()) for header in row["headers"]] == [
        "Content-Type: text/html",
        "Expires: soon",
        "Content-Length: 9",
        "vary: c",
        "Date: today",
    ]


@pytest.mark.parametrize("limit", [1 << 20, 0])
def test_skewed_url_spanning_partitions_matches_brute_force(spark, limit):
    rng = Random(0)
    minutes = Random(1).sample(range(5000), 900)
    events = [
        (m, PAGE_URL + rng.choice("000012345"), rng.random() < 0.03) for m in minutes
    ]
    records = [
        (response if is_response else revisit)(str(m), m, uri=uri)
        for m, uri, is_response in events
    ]
    expected = {}
    for minute, uri, is_response in events:
        response_minutes = [
            m
            for m, other_uri, other_is_response in events
            if other_is_response and other_uri == uri
        ]
        latest = max((m for m in response_minutes if m < minute), default=None)
        if not is_response:
            expected[str(minute)] = (
                None if latest is None else f"body of {latest}".encode()
            )
    settings = {
        "spark.sql.shuffle.partitions": 30,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        BROADCAST_LIMIT_SETTING: limit,
    }
    with configured(settings):
        result = resolve_records(*records)
        simulate_executor_storage_loss(spark)
        assert collect_as_map(result, "record_id", "payload") == expected


def test_handles_nulls_ties_duplicates_and_extreme_payload_sizes():
    records = [
        *[response("twin a", 0), response("twin b", 0), revisit("tied", 1)] * 2,
        response(None, 0, None, "http://empty.example", payload=b""),
        revisit("empty", 1, None, "http://empty.example"),
        response("huge", 0, uri="http://huge.example", payload=b"x" * 5_000_000),
        revisit("huge", 1, uri="http://huge.example"),
        response("no url", 0, uri=None),
        revisit("no url", 1, uri=None),
        response("no date", None),
        revisit("no date", None),
        (None,) * 10,
    ]
    input_dfs = (
        with_conflicting_columns(create_df(WARC_RECORD_SCHEMA, rows))
        for rows in (records, records[::-1])
    )
    result, reversed_input_result = (
        collect_sorted_tuples(resolve_revisits(df), "record_id", "payload")
        for df in input_dfs
    )
    assert result == reversed_input_result
    assert result[:2] == [("empty", b""), ("huge", b"x" * 5_000_000)]
    assert result[2:4] == [("no date", None), ("no url", None)]
    assert result[4:] in (
        [("tied", f"body of twin {suffix}".encode())] * 2 for suffix in "ab"
    )
    assert resolve_records().isEmpty()


def make_warc_record(warc_type: str, date: str, block: bytes, *fields: str) -> bytes:
    lines = [
        f"WARC-Type: {warc_type}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {PAGE_URL}",
        *fields,
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_resolves_revisits_across_uncompressed_and_gzip_archives(spark, tmp_path):
    body = b"\xff\x00\r\n\r\nWARC/1.1\r\n"
    full_response = b'HTTP/1.1 200 OK\r\nETag: "a"\r\nLink: one,\r\n two\r\n\r\n' + body
    first_crawl = [
        make_warc_record("warcinfo", "never", b"x: y"),
        make_warc_record("response", "2026-03-01", full_response),
    ]
    (tmp_path / "first crawl.warc.gz").write_bytes(
        b"".join(map(gzip.compress, first_crawl))
    )
    not_modified_response = b'HTTP/1.1 304 Not Modified\r\nETag: "a"\r\n\r\n'
    second_crawl = make_warc_record(
        "revisit",
        "2026-04-01T08:00:00Z",
        not_modified_response,
        f"WARC-Profile: {REVISIT_PROFILE}",
    )
    (tmp_path / "second.warc").write_bytes(second_crawl)

    records = read_warc(spark, str(tmp_path))
    assert collect_sorted_tuples(
        records.filter("status IS NULL"), "date", "payload"
    ) == [(None, b"x: y")]
    (row,) = collect_rows(resolve_revisits(records))
    assert (row["date"], row["payload"]) == (at("08:00"), body)
    assert row["headers"][0] == {"name": "Link", "value": "one, two"}


def test_truncated_archive_raises(spark, tmp_path):
    (tmp_path / "short.warc").write_bytes(
        make_warc_record("resource", "2026-03-01", b"x" * 99)[:-20]
    )
    with pytest.raises(Exception, match="cut short"):
        read_warc(spark, str(tmp_path)).collect()


def test_salvage_keeps_records_before_corruption_and_reports_file(spark, tmp_path):
    good_record, bad_record = (
        make_warc_record("resource", "2026-03-01", block)
        for block in (b"good", b"bad " * 50)
    )
    good_gzip = gzip.compress(good_record)
    bad_gzip = gzip.compress(bad_record, compresslevel=0)
    # These archives are deliberately corrupted.
    corrupt_files = {
        "short.warc": good_record + bad_record[:-20],
        "garbled.warc": good_record + b"no record\r\n",
        "short.warc.gz": good_gzip + bad_gzip[:-40],
        "flipped.warc.gz": good_gzip + bad_gzip.replace(b"bad", b"mad", 1) + good_gzip,
        "garbled.warc.gz": good_gzip + bad_gzip[:10] + b"\xff" * 50,
    }
    for name, content in (corrupt_files | {"sound.warc.gz": good_gzip}).items():
        (tmp_path / name).write_bytes(content)

    rows = collect_rows(read_warc(spark, str(tmp_path), salvage=True))
    reported_files = [
        row["target_uri"].rpartition("/")[2]
        for row in rows
        if row["warc_type"] == DAMAGED
    ]
    assert sorted(reported_files) == sorted(corrupt_files)
    assert [row["payload"] for row in rows if row["warc_type"] != DAMAGED] == [
        b"good"
    ] * 6
