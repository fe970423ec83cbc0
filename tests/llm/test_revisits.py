import random
from datetime import UTC, datetime, timedelta

from pyspark.sql.functions import col, lit

from stratafit.llm.revisits import resolve_revisits
from stratafit.llm.warc import canonical_url, parse_records
from tests.llm.corpora import table

REVISIT_PROFILE_PREFIX = "http://netpreserve.org/warc/1.1/revisit"


def make_warc_record(
    record_id, url, minute, headers="", payload=None, status=200, more=""
):
    """Build a synthetic WARC response, or a server-not-modified revisit if `payload` is None."""
    if payload is None:
        status = 304
        more = more + f"WARC-Profile: {REVISIT_PROFILE_PREFIX}/server-not-modified\r\n"
    http_block = f"HTTP/1.1 {status} Text\r\n{headers}\r\n".encode() + (payload or b"")
    warc_header = (
        f"WARC/1.1\r\nWARC-Type: {'revisit' if payload is None else 'response'}\r\n"
        f"WARC-Record-ID: {record_id}\r\nWARC-Target-URI: <{url}>\r\n"
        f"WARC-Date: {datetime(2024, 3, 1, tzinfo=UTC) + timedelta(minutes=minute):%FT%TZ}\r\n"
        f"{more}Content-Length: {len(http_block)}\r\n\r\n"
    )
    return warc_header.encode() + http_block + b"\r\n\r\n"


def parse_and_resolve(spark, records):
    raw_df = table(spark, [(record,) for record in records], "record binary")
    conflicting_columns = {
        name: lit(0) for name in ("capture", "source", "outcome", "canonical_url")
    }
    return resolve_revisits(
        parse_records(raw_df).withColumns(conflicting_columns)
    ).collect()


def test_canonicalizes_urls(spark):
    expected = {
        "HTTP://User@Example.COM:80?b=2&utm_source=x&a=1#top": "http://example.com/?a=1&b=2",
        " https://example.com:443/A/b?gclid=1": "https://example.com/A/b",
        "https://example.com:80/": "https://example.com:80/",
        "no url": None,
        None: None,
    }
    urls_df = table(spark, [(url,) for url in expected], "url string")
    assert dict(urls_df.select("url", canonical_url(col("url"))).collect()) == expected


def test_validators_determine_outcome_and_allowed_headers_are_merged(spark):
    payload = b"\xff\x00\r\n\r\n" * 50_000
    last_modified = "Last-Modified: Monday\r\n"
    stored_headers = f'ETag: "1"\r\n{last_modified}Content-Type: text/html\r\nVary: a\r\nVary: b\r\nAge: 1\r\n'
    revisit_headers = 'etag: W/"1"\r\nContent-Type: no/no\r\nVary: c,\r\n d\r\nConnection: Age\r\nAge: 9\r\n'
    url = "http://a.example/"
    digest_header = "WARC-Payload-Digest: sha1:{}\r\n".format
    records = [
        make_warc_record(
            "page", url, 10, stored_headers, payload, more=digest_header("A")
        ),
        make_warc_record("a tie that loses", url, 10, stored_headers, b"other"),
        make_warc_record(
            "an error page", url, 11, 'ETag: "2"\r\n', b"gone", status=404
        ),
        *[make_warc_record("by tag", "HTTP://A.example:80#x", 500, revisit_headers)]
        * 2,
        make_warc_record("by date", url, 20, last_modified),
        make_warc_record("by digest", url, 20, more=digest_header("A")),
        make_warc_record(
            "by the tag in its own header", url, 20, more='WARC-Etag: "1"\r\n'
        ),
        make_warc_record("other tag", url, 20, f'ETag: "2"\r\n{last_modified}'),
        make_warc_record(
            "other digest", url, 20, revisit_headers, more=digest_header("B")
        ),
        make_warc_record("no validator", url, 20),
        make_warc_record("same instant", url, 10, revisit_headers),
        make_warc_record("other page", url + "b", 20, revisit_headers),
        make_warc_record("bad url", "nowhere", 20, revisit_headers),
        make_warc_record("bad time", url, 20, revisit_headers).replace(
            b"2024", b"soon"
        ),
        make_warc_record(
            "other profile",
            url,
            20,
            more=f"WARC-Profile: {REVISIT_PROFILE_PREFIX}/identical\r\n",
        ),
        # Intentionally malformed records.
        *(
            None,
            b"",
            b"\xff\xfe",
            make_warc_record("cut short", url, 15, stored_headers, payload)[:40],
        ),
    ]
    rows = parse_and_resolve(spark, records)
    assert sorted((row.outcome, row.record_id) for row in rows) == [
        *(
            ("no_original", record_id)
            for record_id in ("bad time", "bad url", "other page", "same instant")
        ),
        *(
            ("resolved", record_id)
            for record_id in ("by date", "by digest", "by tag", "by tag")
        ),
        ("resolved", "by the tag in its own header"),
        ("unvalidated", "no validator"),
        *(
            ("validator_mismatch", record_id)
            for record_id in ("other digest", "other tag")
        ),
    ]
    assert all(
        row.payload == (payload if row.outcome == "resolved" else None) for row in rows
    )
    assert next(row.headers for row in rows if row.record_id == "by tag") == [
        ("last-modified", "Monday"),
        ("content-type", "text/html"),
        ("age", "1"),
        ("etag", 'W/"1"'),
        ("vary", "c, d"),
    ]


def test_revisits_match_latest_prior_response_with_skewed_urls(spark):
    rng = random.Random(0)
    fetches = [
        (
            f"{n:03}",
            f"http://a.example/{rng.choice([0, 0, 1, n % 40])}",
            rng.randrange(900),
        )
        for n in range(600)
    ]
    responses, revisits = fetches[:100], fetches[100:]
    records = [make_warc_record(*x, payload=b"") for x in responses * 2] + [
        make_warc_record(*x) for x in revisits
    ]
    rows = sorted(parse_and_resolve(spark, records))
    for row, (_, url, minute) in zip(rows, revisits, strict=True):
        prior_responses = [
            (fetched_at, record_id)
            for record_id, fetched_url, fetched_at in responses
            if fetched_url == url and fetched_at < minute
        ]
        assert row.original_id == max(prior_responses, default=(0, None))[1]


def test_empty_input_returns_no_revisits(spark):
    assert parse_and_resolve(spark, []) == []
