"""Tests for PII detection against a Python regex reference implementation.

All addresses and card, account and phone numbers in this file are synthetic test data.
"""

import random
import re

from pyspark.sql import functions as F

from metricloom.llm import pii
from tests.llm.texts import EDGE_CASE_ROWS, documents


def is_luhn_valid(digits: str) -> bool:
    weighted = [
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    ]
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def reference_spans(text: str | None) -> list[tuple]:
    recognizers = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda *_: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match, _: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 12 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in recognizers.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_results(spark, texts: list[str | None]) -> list:
    df = pii.with_pii_spans(documents(spark, enumerate(texts)))
    df = df.withColumn("redacted", pii.redacted(F.col("text"), F.col("spans")))
    return sorted(df.collect(), key=lambda row: row.doc_id)


def test_high_confidence_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        *"..@@+-( )a1😀é\n",
        "a@b.c",
        "10.0.0",
        ".255",
        ".0256",
        "0000000000007",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
        "version ",
        "99999999999.",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += [text for _, text in EDGE_CASE_ROWS]
    high_confidence_kinds = [
        recognizer.kind for recognizer in pii.HIGH_CONFIDENCE_RECOGNIZERS
    ]
    for text, row in zip(texts, collect_pii_results(spark, texts), strict=True):
        assert [
            span[:3] for span in row.spans if span.kind in high_confidence_kinds
        ] == reference_spans(text)


def test_detection_uses_checksums_and_context_words(spark):
    cases = {
        "Pay GB82 WEST 1234 5698 7654 32 now": "Pay <iban> now",
        "Pay GB83 WEST 1234 5698 7654 32 now": None,
        "Their SSN is 123-45-6789.": "Their SSN is <ssn>.",
        "Their SSN is 000-45-6789.": None,
        "Room 123-45-6789": None,
        "Routing: 123456780": "Routing: <routing_number>",
        "Routing: 123456781": None,
        "Routing order 123456780": None,
        "TÉLÉPHONE 01 99 00 12 34": "TÉLÉPHONE <local_phone>",
        "Scores 01 99 00 12 34": None,
        "Call +1 (555) 010-0199": "Call <phone>",
        "4111111111111111 5500000000000004": "<listed_card> <listed_card>",
        "😀 me@10.0.0.1, you@example.org": "😀 <email>, <email>",
        "host 10.0.0.1": "host <ip>",
        "version 10.0.0.1": "version <ip>",
    }
    rows = collect_pii_results(spark, list(cases))
    assert [row.redacted for row in rows] == [
        redacted or text for text, redacted in cases.items()
    ]
    assert [span.kind for span in rows[10].spans] == ["phone"]
    assert [row.spans[0].score for row in rows[-2:]] == [100, 50]


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "7" * 10**6,
        "a" * 10**6 + "@",
        "a@b" + ".c" * 200_000,
        "me@a.b 1.2.3.4; " * 20_000,
    ]
    rows = collect_pii_results(spark, texts)
    assert [len(row.spans) for row in rows] == [0, 0, 1, 40_000]
    assert rows[3].redacted == "<email> <ip>; " * 20_000
