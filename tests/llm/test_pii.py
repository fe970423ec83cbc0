"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

from pyspark.sql.functions import col

from stratafit.llm.pii import combine_spans, detect_pii, redact_text
from stratafit.llm.pii_rules import find_rule_spans
from tests.llm.corpora import EDGE_CASE_TEXTS, assert_extra_columns_preserved, table

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@.-+( )😀\n07",
    *(
        "a@b.c",
        "10.0.",
        "255.",
        "256",
        "0000000000001.",
        "4111 1111-1111 1111",
        "+1 (555) 010",
    ),
]


def find_reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            checksum = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 13 <= len(digits) <= 19 and checksum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def test_rule_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(60))) for _ in range(1500)]
    texts += ["é 1.2.3.4," * n for n in (*range(10), 16, 17, 3000)]
    actual = (
        table(spark, enumerate(texts)).select(find_rule_spans(col("text"))).collect()
    )
    assert [spans for (spans,) in actual] == [
        list(find_reference_spans(text)) for text in texts
    ]
    assert {span.kind for (spans,) in actual for span in spans} == set(
        REFERENCE_PATTERNS
    )


def test_patterns_learned_from_seeds_detect_unseen_identifiers(spark):
    expected_redactions = {
        **{
            f"Call me at +1 555 010 {n:04} now": "Call me at [PHONE] now"
            for n in range(200)
        },
        **{
            f"so call me at 555-01{n:02} ok": "so call me at [PHONE] ok"
            for n in range(20)
        },
        **{f"my cell: 555-01{n:02}.": "my cell: [PHONE]." for n in range(21)},
        **{f"😀 badge=AB{n:05}": "😀 badge=[BADGE]" for n in range(12)},
        **{f"order {n:08} sent": f"order {n:08} sent" for n in range(40)},
        **{f"order {n}@shop.example sent": "order [EMAIL] sent" for n in range(6)},
        "10.0.0.1@host.example and 10.0.0.2": "[EMAIL] and [IP]",
        **{
            text: text
            for text in [
                *EDGE_CASE_TEXTS,
                "1 " * 100_000,
                "a." * 50_000 + "@",
                "7" * 100_000,
            ]
        },
    }
    rows = [
        *enumerate(expected_redactions),
        *[(None, "order 0@shop.example sent")] * 300,
    ]
    rows += [(None, "my cell: 555-0120."), (0, "my cell: 555-0120.")] * 2
    seeds = [(f"AB{n:05}", "badge") for n in range(11)] + [(None, "badge")]
    detected_df = detect_pii(
        table(spark, rows), spark.createDataFrame(seeds, ["value", "kind"])
    )
    result_df = detected_df.withColumns(
        {"redacted": redact_text(), "spans": combine_spans()}
    )
    result_rows = result_df.collect()
    assert len(result_rows) == len(rows)
    assert [row.redacted for row in result_rows] == [
        expected_redactions[row.text] for row in result_rows
    ]
    spans_by_text = {row.text: row.spans for row in result_rows}
    assert spans_by_text["my cell: 555-0120."] == [("phone", 9, 17)]
    assert spans_by_text["😀 badge=AB00011"] == [("badge", 8, 15)]
    assert_extra_columns_preserved(result_rows[0])
    assert not re.search(
        "Python|Pandas|Arrow", result_df._jdf.queryExecution().toString()
    )


def test_empty_input_returns_no_spans(spark):
    assert detect_pii(table(spark, [])).collect() == []
