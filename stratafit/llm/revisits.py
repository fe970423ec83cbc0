"""Resolve "not modified" WARC revisit records to their original content.

On an HTTP 304 response, a crawler stores a revisit record without a payload. Its content is that
of the latest earlier full response for the same URL, provided their validators match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    date_trunc,
    lit,
    lower,
    regexp_replace,
    split,
    struct,
    when,
    xxhash64,
)

from stratafit.execution import materialize
from stratafit.llm.spans import bind_once
from stratafit.llm.warc import canonical_url, get_header
from stratafit.operators.joins import SaltedJoin

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"

# Headers that a 304 response never updates (RFC 9111, sections 3.1 and 3.2): those that describe
# the stored payload, and hop-by-hop or proxy-specific headers.
NON_UPDATABLE_HEADERS = (
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

_HEADERS_TYPE = "array<struct<name string, value string>>"


def resolve_revisits(captures: DataFrame, period: str = "hour") -> DataFrame:
    """Return one row per not-modified revisit in ``captures``, the output of :func:`parse_records`.

    Each row has ``record_id``, ``url``, ``canonical_url``, ``captured_at`` and ``outcome``, plus the
    ``original_id`` and ``original_at`` of the latest strictly earlier response with status 200:

    - ``resolved``: the first validator present in both records matches. Validators are checked in
      the order payload digest, ETag, Last-Modified.
    - ``validator_mismatch``: that validator differs, so the crawl missed a version.
    - ``unvalidated``: the two records have no validator in common.
    - ``no_original``: there is no such response, or the revisit has no usable URL or timestamp.

    A resolved revisit also gets the original's ``payload``, and its ``headers`` updated from the
    304 response. Timestamp ties between responses go to the greatest record id. Duplicate responses
    are deduplicated, while duplicate revisits each produce a row. Other columns are ignored.

    To handle skew, each URL's captures are partitioned by ``period`` and hot keys are salted in the
    joins. ``captures`` is scanned twice so that payloads are shuffled once and never materialized.
    """
    normalized = captures.select(
        "record_id",
        "url",
        canonical_url(col("url")).alias("canonical_url"),
        "captured_at",
        coalesce("headers", array().cast(_HEADERS_TYPE)).alias("headers"),
        "etag",
        "digest",
        "payload",
        ((col("type") == "response") & (col("status") == 200)).alias("is_full"),
        ((col("type") == "revisit") & _is_not_modified()).alias("is_revisit"),
    )
    hashes = (
        xxhash64("record_id", "url", "captured_at"),
        xxhash64("headers", "payload"),
    )
    keyed = normalized.withColumn("capture", concat_ws("/", *hashes))
    metadata = materialize(keyed.drop("payload"))
    revisits = metadata.filter("is_revisit")
    join_keys = ["canonical_url", "captured_at"]
    salted_join = SaltedJoin.for_key(revisits, "canonical_url")
    with_source = materialize(
        salted_join(revisits, _as_of_join_captures(metadata, period), join_keys, "left")
    )
    original = struct(
        "record_id", "captured_at", "headers", "etag", "digest", "payload"
    )
    originals = (
        keyed.filter("is_full")
        .groupBy(col("capture").alias("source"))
        .agg(F.max(original).alias("original"))
    )
    # Unmatched revisits join on their own capture key, so null does not become a hot key.
    with_source = with_source.withColumn("source", coalesce("source", "capture"))
    with_original = SaltedJoin.for_key(with_source, "source")(
        with_source, originals, ["source"], "left"
    )
    is_resolved = col("outcome") == "resolved"
    return with_original.withColumn("outcome", _classify_outcome()).select(
        "record_id",
        "url",
        *join_keys,
        "outcome",
        col("original.record_id").alias("original_id"),
        col("original.captured_at").alias("original_at"),
        when(
            is_resolved, _merge_headers(col("original.headers"), col("headers"))
        ).alias("headers"),
        when(is_resolved, col("original.payload")).alias("payload"),
    )


def _is_not_modified() -> Column:
    return coalesce(col("profile").endswith(NOT_MODIFIED_PROFILE), col("status") == 304)


def _as_of_join_captures(metadata: DataFrame, period: str) -> DataFrame:
    """Return the latest earlier response as ``source`` for each revisit URL and timestamp.

    Captures are first aggregated to one row per URL and timestamp. One window then looks back within
    each period, and a second, over one row per period, carries forward the latest response from
    earlier periods.
    """
    response = when(col("is_full"), struct("captured_at", "record_id", "capture"))
    by_timestamp = materialize(
        metadata.filter("is_full OR is_revisit")
        .dropna(subset=["canonical_url", "captured_at"])
        .groupBy("canonical_url", "captured_at")
        .agg(
            F.max(response).alias("response"), bool_or("is_revisit").alias("is_revisit")
        )
        .withColumn("period", date_trunc(period, "captured_at"))
    )

    def get_previous_response(order_col: str, *partition_cols: str) -> Column:
        window_spec = Window.partitionBy("canonical_url", *partition_cols).orderBy(
            order_col
        )
        return F.max("response").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )

    carried_forward = (
        by_timestamp.groupBy("canonical_url", "period")
        .agg(F.max("response").alias("response"))
        .select(
            "canonical_url", "period", get_previous_response("period").alias("carried")
        )
    )
    return (
        by_timestamp.withColumn(
            "recent", get_previous_response("captured_at", "period")
        )
        .filter("is_revisit")
        .join(carried_forward, ["canonical_url", "period"])
        .selectExpr(
            "canonical_url",
            "captured_at",
            "coalesce(recent, carried).capture AS source",
        )
    )


def _classify_outcome() -> Column:
    def get_validators(prefix: str) -> list[Column]:
        headers = col(f"{prefix}headers")
        etag = coalesce(get_header(headers, "etag"), col(f"{prefix}etag"))
        normalized_etag = regexp_replace(etag, "^W/", "")
        return [
            col(f"{prefix}digest"),
            normalized_etag,
            get_header(headers, "last-modified"),
        ]

    is_match = coalesce(
        *(
            new == old
            for new, old in zip(get_validators(""), get_validators("original."))
        )
    )
    return (
        when(col("original").isNull(), "no_original")
        .when(is_match, "resolved")
        .when(~is_match, "validator_mismatch")
        .otherwise("unvalidated")
    )


def _merge_headers(stored: Column, received: Column) -> Column:
    """Upsert the updatable ``received`` headers into the ``stored`` headers by name."""
    connection = coalesce(lower(get_header(received, "connection")), lit(""))
    excluded_names = concat(
        lit(list(NON_UPDATABLE_HEADERS)), split(connection, r"\s*,\s*")
    )

    def upsert(updates: Column) -> Column:
        unchanged = F.filter(
            stored, lambda header: ~array_contains(updates["name"], header["name"])
        )
        return concat(unchanged, updates)

    return bind_once(
        F.filter(
            received, lambda header: ~array_contains(excluded_names, header["name"])
        ),
        upsert,
    )
