"""Finding personal data by bootstrapping from its contexts, with built-in functions only.

Identifiers that a rule or the caller vouches for are the seeds. The words around identifiers are
patterns, and patterns and identifiers form a graph. A pattern is as reliable as the identifiers it
occurs with, and an identifier as its best pattern, so confidence spreads over the graph in steps
(Brin, 1998; Agichtein and Gravano, 2000). If "call me at" keeps preceding telephone numbers, it
also reveals those that lack a country code, and these reveal further patterns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    format_string,
    inline_outer,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    transform,
    upper,
)

from stratafit.execution import materialize
from stratafit.functions.columns import round_for_ranking
from stratafit.llm.frames import document_keys, with_facts
from stratafit.llm.pii_rules import RULES, SPANS_TYPE, classify_by_rule, find_rule_spans
from stratafit.llm.spans import bind_once, find_regex_matches, replace_spans
from stratafit.operators.joins import join_lookup

MIN_IDENTIFIER_CHARS = 6

# What may be an identifier: groups of digits, or a word with a digit or an at sign in it.
_DIGIT_GROUPS_PATTERN = r"[+(]?[0-9](?:[ ().-]{0,2}[0-9]){5,}+(?![A-Za-z@])"
_ALPHANUMERIC_ID_PATTERN = r"(?=[A-Za-z_.%+-]*+[0-9@])[\w@](?:[.%+-]*+[\w@])*+"
_IDENTIFIER_PATTERN = (
    rf"(?<![\w@.%+\-À-ɏ])(?:{_DIGIT_GROUPS_PATTERN}|{_ALPHANUMERIC_ID_PATTERN})"
)

_CONTEXT_CHARS = 48


@dataclass(frozen=True)
class BootstrapConfig:
    """How far patterns are trusted.

    A pattern's confidence in a kind is the summed confidence of its distinct identifiers of that
    kind, over the number of all its identifiers plus ``doubt``. It counts from ``min_confidence``
    on, if at least ``min_support`` identifiers back it. Confidence fades with each step away from
    the seeds, of which at most ``max_steps`` are taken.
    """

    min_confidence: float = 0.7
    min_support: int = 5
    doubt: float = 2.0
    max_steps: int = 4


def detect_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add the ``rule_spans`` of each whole ``text``, and the ``learned_spans`` that patterns add.

    Both are arrays of ``kind``, ``start`` and ``end``, in code points and without the end.
    ``seeds`` may list known identifiers of any kind, as ``value`` and ``kind``; they are found
    wherever they occur. If two kinds are equally likely, the later in the alphabet wins.

    A null or empty text has no spans. Repeated rows get the same spans and add no evidence, and ids
    may be null. Other columns pass through, and an empty table gives an empty result.
    """
    mentions = materialize(find_mentions(docs))
    vouched = mentions.filter("rule_kind IS NOT NULL").selectExpr(
        "value", "rule_kind AS kind"
    )
    if seeds is not None:
        vouched = vouched.union(seeds.select("value", "kind").dropna())
    identifiers = propagate_confidence(mentions, vouched, bootstrap)
    learned = (
        join_lookup(mentions.filter("rule_kind IS NULL"), identifiers, ["value"])
        .groupBy(*document_keys())
        .agg(
            sort_array(collect_set(struct("kind", "start", "end"))).alias(
                "learned_spans"
            )
        )
    )
    by_rules = find_rule_spans(coalesce("text", lit("")))
    by_patterns = coalesce("learned_spans", array().cast(SPANS_TYPE))
    marked = with_facts(docs, learned, document_keys())
    return marked.withColumns({"rule_spans": by_rules, "learned_spans": by_patterns})


def combine_spans() -> Column:
    """The distinct spans of both columns: by kind, those of the rules first, and then by start."""
    rule_kinds = lit([rule.kind for rule in RULES])

    def with_rank(span: Column) -> Column:
        rank = nullif(array_position(rule_kinds, span["kind"]), lit(0))
        return struct(coalesce(rank, lit(len(RULES) + 1)), span.alias("span"))

    return sort_array(transform(concat("rule_spans", "learned_spans"), with_rank))[
        "span"
    ]


def redact_text() -> Column:
    """``text`` with a tag such as ``[EMAIL]`` for each span of :func:`find_personal_data`."""
    return bind_once(
        concat("rule_spans", "learned_spans"),
        lambda spans: replace_spans(
            col("text"), spans, lambda span: format_string("[%s]", upper(span["kind"]))
        ),
    )


def find_mentions(docs: DataFrame) -> DataFrame:
    """Each possible identifier: its span and ``value``, its ``patterns`` and its ``rule_kind``."""
    keys = [key.alias(name) for name, key in document_keys().items()]
    texts = docs.filter(col("text").rlike("[0-9@]")).select(*keys, "text")
    matches = find_regex_matches(col("text"), _IDENTIFIER_PATTERN)
    found = texts.select(*document_keys(), inline_outer(matches))
    return found.filter(length("value") >= MIN_IDENTIFIER_CHARS).select(
        *document_keys(),
        "start",
        "end",
        "value",
        _build_context_patterns(col("before"), col("after")).alias("patterns"),
        classify_by_rule(col("value")).alias("rule_kind"),
    )


def propagate_confidence(
    mentions: DataFrame, seeds: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """The seeds and the identifiers they lead to: ``value``, ``kind`` and ``confidence``."""
    graph = materialize(
        mentions.select(explode("patterns").alias("pattern"), "value").distinct()
    )
    sizes = materialize(
        graph.groupBy("pattern").count().filter(f"count >= {bootstrap.min_support}")
    )
    known = materialize(_select_best_kind(seeds.withColumn("confidence", lit(1.0))))
    for _ in range(bootstrap.max_steps):
        patterns = score_patterns(graph, sizes, known, bootstrap)
        reached = join_lookup(graph, patterns, ["pattern"]).select(*known.columns)
        earlier = known
        known = materialize(_select_best_kind(known.union(reached)))
        if known.count() == earlier.count():
            break
    return known


def score_patterns(
    graph: DataFrame, sizes: DataFrame, known: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """The patterns to trust, with their ``kind`` and ``confidence``."""
    evidence = (
        join_lookup(graph, known, ["value"])
        .groupBy("pattern", "kind")
        .agg(F.sum("confidence").alias("weight"), count("*").alias("support"))
        .filter(col("support") >= bootstrap.min_support)
    )
    confidence = round_for_ranking(col("weight") / (col("count") + bootstrap.doubt))
    scored = evidence.join(sizes, "pattern").withColumn("confidence", confidence)
    trusted = scored.filter(col("confidence") >= bootstrap.min_confidence)
    return trusted.select("pattern", "kind", "confidence")


def _select_best_kind(identifiers: DataFrame) -> DataFrame:
    best = F.max(struct("confidence", "kind")).alias("best")
    return (
        identifiers.groupBy("value")
        .agg(best)
        .select("value", "best.kind", "best.confidence")
    )


def _build_context_patterns(before: Column, after: Column) -> Column:
    """The word before a mention, the two words before it, and the words on either side."""
    left = F.right(before, lit(_CONTEXT_CHARS))
    right = F.left(after, lit(_CONTEXT_CHARS))

    def words(side: Column, pattern: str) -> Column:
        return nullif(lower(regexp_extract(side, pattern, 1)), lit(""))

    last = words(left, r"(?<!\S)(\S++)\s*+$")
    gap = lit(" _")
    return array_compact(
        array(
            concat(last, gap),
            concat(words(left, r"(?<!\S)(\S++)\s++\S++\s*+$"), lit(" "), last, gap),
            concat(last, gap, lit(" "), words(right, r"^\s*+(\S++)")),
        )
    )
