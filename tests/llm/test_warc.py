"""Tests for WARC parsing and revisit record resolution. All captures are synthetic."""

import gzip
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows
from townledger.llm import revisits, warc
from townledger.operators.ordering import create_local_df

URL = "http://example.org/a"
ETAG_HEADER = 'ETag: "1"'
LAST_MODIFIED_HEADER = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"


def make_record(
    kind, name, offset_seconds, status, *headers, url=URL, body=b"", fields=()
) -> bytes:
    block = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + body
    date = (
        "never"
        if offset_seconds is None
        else f"{datetime(2024, 1, 1) + timedelta(seconds=offset_seconds)}Z"
    )
    lines = [
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {name}",
        f"WARC-Target-URI: {url}",
        *fields,
    ]
    lines += [f"WARC-Date: {date.replace(' ', 'T')}", f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def make_response(name, offset_seconds, *headers, status=200, **kwargs) -> bytes:
    return make_record(
        "response",
        name,
        offset_seconds,
        status,
        *headers,
        **{"body": name.encode()} | kwargs,
    )


def make_revisit(name, offset_seconds, *headers, **kwargs) -> bytes:
    return make_record("revisit", name, offset_seconds, 304, *headers, **kwargs)


def parse_test_archives(spark, *archives):
    return warc.parse_archives(
        create_local_df(spark, [(archive,) for archive in archives], "content binary")
    )


def resolve_test_revisits(spark, *archives):
    conflicting_columns = dict.fromkeys(
        ["body", "earlier", "outcome", "response", "canonical_url"], lit(0)
    )
    return revisits.resolve_revisits(
        parse_test_archives(spark, *archives).withColumns(conflicting_columns)
    )


def test_reads_plain_and_multi_member_gzip_files_with_binary_payloads(spark, tmp_path):
    body = bytes(range(256)) * 20_000 + b"\r\n\r\nWARC/1.1\r\n"
    records = [
        make_response("r", 0, "A: b", "\tc", "A:", body=body),
        make_revisit("v", 1),
    ]
    (tmp_path / "plain 100%.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    records_df = warc.read_archives(spark, str(tmp_path))
    assert_same_rows(
        records_df.selectExpr(
            "record_id", "second(date)", "status", "headers.value", "payload"
        ),
        [("r", 0, 200, ["b c", ""], body), ("v", 1, 304, [], b"")] * 2,
    )


def test_reports_malformed_records_and_continues_parsing(spark):
    valid_record = make_response("good", 0)
    missing_length = valid_record.replace(b"Content-Length", b"Length")
    truncated = valid_record[:-6], gzip.compress(valid_record)[:30]
    records_df = parse_test_archives(
        spark,
        None,
        b"",
        b"junk\nmore\n" + valid_record,
        missing_length + valid_record,
        *truncated,
    )
    assert_same_rows(
        records_df.select("record_type", "truncated"),
        [(warc.MALFORMED, True)] * 3 + [("response", False)] * 2 + [("response", True)],
    )


def test_decodes_chunked_body_unless_malformed(spark):
    chunked_header = "Transfer-Encoding: Chunked"
    body = b"4;x=y\r\n0\r\n1\r\nA\r\n0123456789\r\n0\r\n\r\n"
    cases = {"whole": body, "cut": body[:20], "joined": b"<html>"}
    archives = [
        make_response(name, 0, chunked_header, ETAG_HEADER, body=payload)
        for name, payload in cases.items()
    ]
    records_df = parse_test_archives(
        spark, *archives, make_response("plain", 0, ETAG_HEADER, body=body)
    )
    assert_same_rows(
        records_df.selectExpr("record_id", "size(headers)", "payload"),
        [
            ("whole", 1, b"0\r\n10123456789"),
            ("cut", 2, body[:20]),
            ("joined", 2, b"<html>"),
            ("plain", 1, body),
        ],
    )


def test_canonicalises_url_variants(spark):
    cases = {
        "<HTTP://me@Example.ORG:80>": "http://example.org/",
        "https://a.test:443/A/./b/../c/?z=1&utm_id=x&&a=2#top": "https://a.test/A/c/?a=2&z=1",
        "https://example.org:80/../a/b/..?gclid=1": "https://example.org:80/a/",
        "http://a.test:/%7eme/%2e/%c3%a9%2f%41+?%62=%26": "http://a.test/~me/%C3%A9%2FA+?b=%26",
        "http://a.test/100%/%zz%2541%4": "http://a.test/100%/%zz%2541%4",
        "dns:example.org": "dns:example.org",
        None: None,
    }
    urls_df = create_local_df(spark, [(url,) for url in cases], "url string")
    assert dict(urls_df.select("url", revisits.canonical_url("url")).collect()) == cases


def test_revisit_resolves_to_latest_strictly_earlier_full_response(spark):
    archives = [
        *(
            make_response(name, offset_seconds)
            for name, offset_seconds in [("old", 10), ("tie-a", 20), ("tie-b", 20)]
        ),
        make_response("tie-b", 20),
        make_response("partial", 30, status=206),
        make_response("cut", 31, fields=["WARC-Truncated: length"]),
        make_response("elsewhere", 32, url="http://example.org/b"),
        make_response("undated", None),
        make_response("nowhere", 0, url=""),
        *(
            make_revisit(name, offset_seconds)
            for name, offset_seconds in [("early", 10), ("at 20", 20), ("at 20", 20)]
        ),
        make_revisit("late", 40, url="HTTP://EXAMPLE.org/a#x"),
        make_revisit("no date", None),
        make_revisit("no url", 50, url=""),
    ]
    assert_same_rows(
        resolve_test_revisits(spark, *archives).select(
            "record_id", "outcome", "response_id", "payload"
        ),
        [
            ("at 20", revisits.RESOLVED, "old", b"old"),
            ("late", revisits.RESOLVED, "tie-b", b"tie-b"),
            *(
                (name, revisits.NO_RESPONSE, None, None)
                for name in ("early", "no date", "no url")
            ),
        ],
    )


def test_strongest_validator_takes_precedence(spark):
    weak_etag, other_etag = 'etag: W/"1"', 'ETag: "2"'
    cases = [
        ([ETAG_HEADER], [ETAG_HEADER], [], revisits.RESOLVED),
        ([ETAG_HEADER], [weak_etag], [], revisits.RESOLVED),
        ([weak_etag], [weak_etag], [], revisits.RESOLVED),
        ([weak_etag], [ETAG_HEADER], [], revisits.MISMATCH),
        (
            [ETAG_HEADER, LAST_MODIFIED_HEADER],
            [other_etag, LAST_MODIFIED_HEADER],
            [],
            revisits.MISMATCH,
        ),
        (
            [ETAG_HEADER, LAST_MODIFIED_HEADER],
            [LAST_MODIFIED_HEADER],
            [],
            revisits.RESOLVED,
        ),
        ([ETAG_HEADER], [LAST_MODIFIED_HEADER], [], revisits.MISMATCH),
        ([ETAG_HEADER], [], [], revisits.UNVERIFIED),
        ([], [], [], revisits.RESOLVED),
        ([ETAG_HEADER], [], ["WARC-Refers-To: full"], revisits.RESOLVED),
        ([ETAG_HEADER], [ETAG_HEADER], ["WARC-Refers-To: lost"], revisits.MISMATCH),
    ]
    archives = [
        make_response("full", 0, *response_headers, url=f"{URL}{n}")
        + make_revisit(str(n), 1, *revisit_headers, url=f"{URL}{n}", fields=fields)
        for n, (response_headers, revisit_headers, fields, _) in enumerate(cases)
    ]
    assert_same_rows(
        resolve_test_revisits(spark, *archives).selectExpr(
            "int(record_id)", "outcome", "isnotnull(payload)"
        ),
        [(n, case[3], case[3] == revisits.RESOLVED) for n, case in enumerate(cases)],
    )


def test_only_permitted_headers_are_updated(spark):
    response_headers = [
        "Content-Length: 4",
        "Vary: a",
        "Vary: b",
        "Server: old",
        ETAG_HEADER,
    ]
    revisit_headers = [
        "content-length: 0",
        "VARY: c",
        "Connection: close, X-Hop",
        "x-hop: 1",
        "Age: 3",
        ETAG_HEADER,
    ]
    [row] = resolve_test_revisits(
        spark,
        make_response("full", 0, *response_headers),
        make_revisit("v", 1, *revisit_headers),
    ).collect()
    merged_headers = [f"{name}: {value}" for name, value in row.headers]
    assert merged_headers == [
        "Content-Length: 4",
        "Server: old",
        "VARY: c",
        "Age: 3",
        ETAG_HEADER,
    ]


def test_resolves_revisits_for_skewed_url_across_tasks(spark, as_if_large):
    rng = random.Random(0)
    archives = []
    latest_payloads = {}
    expected = []
    for offset_seconds in range(1_500):
        url = rng.choice([URL, URL, f"{URL}{offset_seconds % 40}"])
        name = f"n{offset_seconds}"
        if offset_seconds < 700 and rng.random() < 0.1:
            archives.append(make_response(name, offset_seconds, url=url))
            latest_payloads[url] = name.encode()
        else:
            archives.append(make_revisit(name, offset_seconds, url=url))
            expected.append((name, latest_payloads.get(url)))
    rng.shuffle(archives)
    assert_same_rows(
        resolve_test_revisits(spark, *archives).select("record_id", "payload"), expected
    )


@pytest.mark.parametrize(
    "archives", [[], [make_response("r", 0) + make_revisit("v", 1)]]
)
def test_handles_empty_input_and_null_columns(spark, archives):
    records_df = parse_test_archives(spark, *archives)
    nullable_names = ("record_id", "truncated", "headers", "payload")
    null_columns = {
        name: lit(None).cast(records_df.schema[name].dataType)
        for name in nullable_names
    }
    result_df = revisits.resolve_revisits(records_df.withColumns(null_columns))
    expected = [(revisits.RESOLVED, [], b"")] * len(archives)
    assert_same_rows(result_df.select("outcome", "headers", "payload"), expected)
