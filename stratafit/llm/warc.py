"""WARC (ISO 28500) record parsing and URL canonicalization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    get,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    when,
)

from stratafit.llm.spans import bind_once

# Query parameters that only track visitors and do not affect page content.
TRACKING_PARAMS_PATTERN = r"(?i)^(utm_\w+|fbclid|gclid|msclkid)(=|$)"

_URL_PATTERN = (
    r"(?s)^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#@]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
)
_BLANK_LINE = "\r\n\r\n"


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the binary column ``record``, which holds one uncompressed WARC record per row.

    Returns ``record_id``, ``type``, ``url``, ``captured_at``, ``profile``, ``etag`` and ``digest``
    from the WARC header, plus the HTTP ``status``, ``headers`` and ``payload``. ``headers`` is an
    array of structs with a lowercase ``name`` and a ``value``. Missing or malformed fields are
    null.
    """
    # Decode only the WARC and HTTP header blocks, using Latin-1 so that lengths equal byte counts.
    raw_headers = substring_index(col("record").cast("string"), _BLANK_LINE, 2).cast(
        "binary"
    )
    header_blocks = split(decode(raw_headers, "ISO-8859-1"), _BLANK_LINE)
    split_records = records.select("record", header_blocks.alias("heads"))
    warc_block = get("heads", 0)
    http_block = get("heads", 1)
    parsed = split_records.select(
        "record",
        _parse_header_lines(warc_block).alias("warc"),
        _parse_header_lines(http_block).alias("headers"),
        regexp_extract(http_block, r"^HTTP/\S+ +([0-9]{3})", 1)
        .try_cast("int")
        .alias("status"),
        (length(warc_block) + len(_BLANK_LINE)).alias("warc_bytes"),
        (length(http_block) + len(_BLANK_LINE)).alias("http_bytes"),
    )
    warc_headers = col("warc")
    payload_bytes = get_header(warc_headers, "content-length").try_cast("int") - col(
        "http_bytes"
    )
    payload = substr("record", col("warc_bytes") + col("http_bytes") + 1, payload_bytes)
    return parsed.select(
        get_header(warc_headers, "warc-record-id").alias("record_id"),
        lower(get_header(warc_headers, "warc-type")).alias("type"),
        btrim(get_header(warc_headers, "warc-target-uri"), lit("<>")).alias("url"),
        get_header(warc_headers, "warc-date")
        .try_cast("timestamp")
        .alias("captured_at"),
        get_header(warc_headers, "warc-profile").alias("profile"),
        get_header(warc_headers, "warc-etag").alias("etag"),
        get_header(warc_headers, "warc-payload-digest").alias("digest"),
        "status",
        "headers",
        payload.alias("payload"),
    )


def get_header(headers: Column, name: str) -> Column:
    """Return the first value of the named header, or null if it is absent."""
    return get(F.filter(headers, lambda header: header["name"] == name), 0)["value"]


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is not an absolute URL.

    Lowercases the scheme and host, drops the user info, default port, fragment and tracking
    parameters, sorts the remaining parameters, and replaces an empty path with ``/``.
    """
    scheme, host, path, query = (
        regexp_extract(trim(url), _URL_PATTERN, n) for n in range(1, 5)
    )
    origin = lower(concat(scheme, lit("://"), host))
    params = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMS_PATTERN),
    )
    base_url = concat(
        regexp_replace(origin, r"^(http://.*):80$|^(https://.*):443$", "$1$2"),
        coalesce(nullif(path, lit("")), lit("/")),
    )
    sorted_query = nullif(array_join(sort_array(params), "&"), lit(""))
    return when(host != "", concat_ws("?", base_url, sorted_query))


def _parse_header_lines(block: Column) -> Column:
    """Parse a header block into fields, skipping the start line and unfolding continuations."""

    def parse_field(pair: Column) -> Column:
        value = btrim(pair[1], lit(" \t"))
        return struct(lower(trim(pair[0])).alias("name"), value.alias("value"))

    lines = split(regexp_replace(block, r"\r\n[ \t]+", " "), "\r\n")
    field_lines = F.filter(lines, lambda line, i: (i > 0) & line.contains(":"))
    return transform(
        field_lines, lambda line: bind_once(split(line, ":", 2), parse_field)
    )
