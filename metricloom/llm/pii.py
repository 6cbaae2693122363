"""PII detection using only built-in SQL functions, in a single scan with no shuffle.

A regex finds candidate spans, a validator such as a checksum confirms them, and context words raise
or lower their score. Spark returns a pattern's matches and the gaps between them but not their
offsets, so offsets are computed as cumulative lengths. Patterns use possessive quantifiers and
match only at the start of a run, so a megabyte of digits or letters takes linear time and does not
overflow the stack.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.llm.corpus import text_or_empty
from metricloom.llm.expressions import let, previous, prefix_scan, slice_array

# Confidence scores are out of 100.
MIN_SCORE = 50
CONTEXT_BONUS = 35
CONTEXT_PENALTY = 30
CHARS_BEFORE, CHARS_AFTER = 40, 20

# Context words that indicate a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "version|build|release|order|invoice|isbn|sku|serial|tracking|part"
)
# Context words for card and phone numbers, in English, German, French and Spanish.
CARD_CONTEXT_WORDS = (
    "cards?|credit|debit|visa|mastercard|amex|kreditkarte|karte|carte|tarjeta"
)
PHONE_CONTEXT_WORDS = "phone|telephone|tel|call|mobile|fax|telefon|téléphone|teléfono"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _digit_sum(digits: Column, term: Callable[[Column, Column], Column]) -> Column:
    """Sum ``term(digit, position)`` over the digits, with position 0 at the right."""
    terms = F.transform(
        F.split(F.reverse(digits), ""), lambda d, i: term(d.cast("int"), i)
    )
    return F.aggregate(terms, F.lit(0), add)


def is_card_number(match: Column) -> Column:
    """Check that the match has 12 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, position: Column) -> Column:
        return F.when((position % 2 == 0) | (digit == 9), digit).otherwise(
            digit * 2 % 9
        )

    digits = _extract_digits(match)
    passes_luhn = _digit_sum(digits, luhn_term) % 10 == 0
    return F.when(F.length(digits).between(12, 19), passes_luhn).otherwise(False)


def is_iban(match: Column) -> Column:
    """Check that the match has 15 to 34 characters and a valid IBAN mod-97 checksum."""

    def update_remainder(acc: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (acc * F.when(value > 9, 100).otherwise(10) + value) % 97

    code = F.replace(match, F.lit(" "))
    rotated = F.concat(F.substr(code, F.lit(5)), F.left(code, F.lit(4)))
    remainder = F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)
    return F.length(code).between(15, 34) & (remainder == 1)


def is_routing_number(match: Column) -> Column:
    """Check the US routing number checksum: digits weighted 3, 7, 1 sum to a multiple of 10."""
    return (
        _digit_sum(
            match, lambda digit, position: digit * F.lit([1, 7, 3])[position % 3]
        )
        % 10
        == 0
    )


def is_ip_address(match: Column) -> Column:
    """Check that every octet is at most 255."""
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def is_phone_number(match: Column) -> Column:
    """Check that the match has 9 to 15 digits."""
    return F.length(_extract_digits(match)).between(9, 15)


def is_social_security_number(match: Column) -> Column:
    """Check that the match has no all-zero group and no never-issued area number."""
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``score`` is the base score of a validated match, and ``context`` is a regex of words that boost
    it. A ``fallback`` match is suppressed when contained in another span. ``needs`` is a prefilter
    regex that every match must contain, so texts without it are skipped.
    """

    kind: str
    pattern: str
    score: int
    context: str
    validator: Callable[[Column], Column] | None = None
    fallback: bool = False
    needs: str = "[0-9]"


# These base scores meet the default threshold even after the context penalty.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        90,
        "e-?mail|contact|write|courriel|correo",
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        80,
        "ip|address|host|client",
        is_ip_address,
    ),
    Recognizer(
        "card", r"[0-9](?:[ -]?[0-9])++", 80, CARD_CONTEXT_WORDS, is_card_number
    ),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", 80, PHONE_CONTEXT_WORDS, is_phone_number
    ),
)
CONTEXTUAL_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        75,
        "iban|account|bank|konto|compte|cuenta",
        is_iban,
    ),
    # Catches card numbers next to other digits, where the combined run is too long for ``card``.
    Recognizer(
        "listed_card",
        r"[2-6](?<!\w.)[0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b",
        55,
        CARD_CONTEXT_WORDS,
        is_card_number,
        fallback=True,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        40,
        "ssn|social security",
        is_social_security_number,
        fallback=True,
    ),
    Recognizer(
        "routing_number",
        r"[0-9](?<!\w.)[0-9]{8}\b",
        25,
        "routing|aba",
        is_routing_number,
        fallback=True,
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+(].)[ ()./0-9-]{7,18}[0-9]\b",
        25,
        PHONE_CONTEXT_WORDS,
        is_phone_number,
        fallback=True,
    ),
)


def _find_validated_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return a recognizer's leftmost matches that pass validation, with offsets and scores."""

    def compute_score(context: Column) -> Column:
        def contains_any(words: str) -> Column:
            return context.rlike(rf"(?iU)\b(?:{words})\b").cast("int")

        adjustment = CONTEXT_BONUS * contains_any(
            recognizer.context
        ) - CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
        return F.least(recognizer.score + adjustment, F.lit(100))

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            before = F.right(gaps[i], F.lit(CHARS_BEFORE))
            after = F.left(gaps[i + 1], F.lit(CHARS_AFTER))
            return F.when(
                (
                    recognizer.validator(matches[i])
                    if recognizer.validator
                    else F.lit(True)
                ),
                F.struct(
                    (end - F.length(matches[i])).alias("start"),
                    F.lit(rank).alias("rank"),
                    end.alias("end"),
                    let(F.concat_ws(" ", before, after), compute_score).alias("score"),
                ),
            )

        strides = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(
            let(strides, lambda lengths: prefix_scan(lengths, add)), build_span
        )

    def build_valid_spans(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern),
            lambda gaps: locate_matches(matches, gaps),
        )
        return F.when(F.size(matches) > 0, F.array_compact(spans)).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_valid_spans
    )


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = HIGH_CONFIDENCE_RECOGNIZERS
    + CONTEXTUAL_RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> Column:
    """Return the PII spans (kind, start, end, score), sorted by start and then recognizer order.

    Offsets are zero-based code point positions, and the end is exclusive. Matches of the same kind
    never overlap, and a match that fails validation is not retried with a shorter span. The context
    window stops at the adjacent match of the same pattern.
    """
    kinds = F.lit([recognizer.kind for recognizer in recognizers])
    is_fallback = F.lit([recognizer.fallback for recognizer in recognizers])

    def drop_contained_fallbacks(spans: Column) -> Column:
        return let(
            prefix_scan(spans["end"], F.greatest),
            lambda max_ends: F.filter(
                spans,
                lambda span, i: ~is_fallback[span.rank]
                | (span.end > previous(max_ends, i)),
            ),
        )

    def label_span(span: Column) -> Column:
        fields = [span[name].alias(name) for name in ("start", "end", "score")]
        return F.struct(kinds[span.rank].alias("kind"), *fields)

    def find_with_prefilter(pattern: str) -> Column:
        ranked = [
            (rec, rank) for rank, rec in enumerate(recognizers) if rec.needs == pattern
        ]
        spans = F.concat(
            *[_find_validated_spans(text, rec, rank) for rec, rank in ranked]
        )
        return F.when(text.rlike(pattern), spans).otherwise(F.array())

    candidates = F.concat(
        *map(
            find_with_prefilter,
            sorted({recognizer.needs for recognizer in recognizers}),
        )
    )
    accepted = F.sort_array(F.filter(candidates, lambda span: span.score >= min_score))
    return F.transform(let(accepted, drop_contained_fallbacks), label_span)


def with_pii_spans(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = HIGH_CONFIDENCE_RECOGNIZERS
    + CONTEXTUAL_RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Add a ``spans`` column with the PII found in each text. Null or empty text has no spans."""
    return docs.withColumn(
        "spans", find_pii_spans(text_or_empty(), recognizers, min_score)
    )


def redacted(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a placeholder for its kind, such as ``<email>``.

    Overlapping spans are merged and use the kind of the first span.
    """

    def replace_spans(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(slice_array(characters, start, end - start), "")

        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = previous(max_ends, i)
            placeholder = F.format_string("<%s>", span.kind)
            return F.when(
                span.start >= prev_end,
                F.concat(slice_text(prev_end, span.start), placeholder),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, redact_segment), ""), suffix)

    redacted_text = let(
        F.split(text, ""),
        lambda characters: let(
            prefix_scan(spans["end"], F.greatest),
            lambda max_ends: replace_spans(characters, max_ends),
        ),
    )
    return F.when(F.size(spans) > 0, redacted_text).otherwise(text)
