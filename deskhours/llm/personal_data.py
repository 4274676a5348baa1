"""Finding and masking personal data, with Spark's own functions and without a shuffle.

A regular expression proposes spans of each kind, a validator such as a checksum confirms them, and
words nearby raise or lower their score. Kinds that look like any other number start below the
threshold, so that they count only with the right words beside them.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskhours.llm.documents import (
    alias_passthrough_columns,
    restore_passthrough_columns,
)

_CONTEXT_CHARACTERS = 40
_SUPPORT, _DOUBT = 0.35, 0.2
# Context words suggesting that a number is not personal data.
_NEGATIVE_CONTEXT_WORDS = "version|isbn|serial|order|invoice|tracking|sku|dummy"
_SPANS_TYPE = (
    "array<struct<start: int, rank: int, end: int, kind: string, score: double>>"
)
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` references it inside array functions."""
    return F.transform(F.array(value), body)[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's running sums or maxima, doubling strides to avoid per-element appends."""

    def scan_step(totals: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")

        def combine_at_stride(value: Column, i: Column) -> Column:
            return F.when(i < stride, value).otherwise(
                combine(value, totals[i - stride])
            )

        return F.transform(totals, combine_at_stride)

    def scan(items: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int"))
        return F.aggregate(levels, items, scan_step)

    return _let(values, scan)


def _extract_digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _weighted_digit_sum(
    digits: Column, weight_fn: Callable[[Column, Column], Column]
) -> Column:
    weighted = F.transform(
        F.split(digits, ""), lambda digit, i: weight_fn(F.ascii(digit) - 48, i)
    )
    return F.aggregate(weighted, F.lit(0), lambda total, value: total + value)


def passes_luhn(digits: Column) -> Column:
    """Validate the Luhn checksum of a payment card number (ISO/IEC 7812)."""

    def apply_weight(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return _weighted_digit_sum(F.reverse(digits), apply_weight) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Validate the check digits of an IBAN (ISO 7064, MOD 97-10)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _is_card(found: Column) -> Column:
    return _let(
        _extract_digits(found),
        lambda digits: F.length(digits).between(12, 19) & passes_luhn(digits),
    )


def _is_ip(found: Column) -> Column:
    return F.forall(
        F.split(found, r"\."),
        lambda octet: octet.rlike(r"^0*+(?:25[0-5]|2[0-4]\d|1?\d?\d)?$"),
    )


def _is_phone(found: Column) -> Column:
    return F.length(_extract_digits(found)).between(9, 15)


def _is_iban(found: Column) -> Column:
    account = F.replace(found, F.lit(" "))
    return F.length(account).between(15, 34) & passes_mod_97(account)


def _is_routing_number(found: Column) -> Column:
    weights = F.lit([3, 7, 1])
    return _weighted_digit_sum(found, lambda digit, i: digit * weights[i % 3]) % 10 == 0


def _is_social_security_number(found: Column) -> Column:
    return ~found.rlike("^(?:000|666|9)|-00-|-0000")


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    ``pattern`` is a Java regular expression that matches no empty string, and ``context`` lists
    supporting words in lower case, separated by ``|``. Texts in which the cheaper expression
    ``needs`` finds nothing are not searched.
    """

    kind: str
    pattern: str
    score: float
    context: str
    validate: Callable[[Column], Column] | None = None
    needs: str = "[0-9]"


_PHONE_CONTEXT_WORDS = "phone|tel|telephone|telefon|téléphone|teléfono|mobile|call|fax"
_CARD_CONTEXT_WORDS = "card|visa|mastercard|amex|credit|debit|kreditkarte|carte|tarjeta"

# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflow on long runs.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "email|mail|contact|courriel|correo",
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        "ip|address|host|server",
        _is_ip,
    ),
    Recognizer("card", r"[0-9](?:[ -]?[0-9])++", 0.75, _CARD_CONTEXT_WORDS, _is_card),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.75, _PHONE_CONTEXT_WORDS, _is_phone
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        0.8,
        "iban|account|bank|konto|compte|cuenta",
        _is_iban,
    ),
    # A card number adjacent to another number, such as its expiry date or a second card.
    Recognizer(
        "adjoined_card",
        r"(?<=[0-9][ -])[0-9]{15,16}(?![0-9])|(?<![0-9])[0-9]{15,16}(?=[ -][0-9])",
        0.55,
        _CARD_CONTEXT_WORDS,
        passes_luhn,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.4,
        "ssn|social security|taxpayer",
        _is_social_security_number,
    ),
    Recognizer(
        "routing_number", r"\b[0-9]{9}\b", 0.3, "routing|aba|bank", _is_routing_number
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+(-])(?<![0-9][ .])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        0.35,
        _PHONE_CONTEXT_WORDS,
    ),
)


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context_size = F.lit(_CONTEXT_CHARACTERS)
    context = F.lower(
        F.concat_ws(" ", F.right(before, context_size), F.left(after, context_size))
    )

    def has_any(words: str) -> Column:
        return context.rlike(rf"(?<!\p{{L}})(?:{words})(?!\p{{L}})").cast("int")

    score = (
        recognizer.score
        + _SUPPORT * has_any(recognizer.context)
        - _DOUBT * has_any(_NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(F.least(score, F.lit(1.0)), 2)


def _find_spans(recognizer: Recognizer, rank: int) -> Column:
    """Return one recognizer's validated spans, with offsets derived from match and gap lengths."""

    def locate_matches(parts: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            found = parts.found[i]
            span = F.struct(
                (end - F.length(found)).alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                _score_match(recognizer, parts.gaps[i], parts.gaps[i + 1]).alias(
                    "score"
                ),
            )
            return (
                F.when(recognizer.validate(found), span)
                if recognizer.validate
                else span
            )

        deltas = F.transform(
            parts.found, lambda found, i: F.length(parts.gaps[i]) + F.length(found)
        )
        return F.array_compact(
            F.transform(_prefix_scan(deltas, operator.add), build_span)
        )

    parts = F.struct(
        F.regexp_extract_all("text", F.lit(recognizer.pattern), 0).alias("found"),
        F.split("text", recognizer.pattern).alias("gaps"),
    )
    return _let(parts, locate_matches)


def _find_all_spans(recognizers: Sequence[Recognizer]) -> Column:
    text = F.col("text")
    no_spans = F.array().cast(_SPANS_TYPE)
    by_prefilter: dict[str, list[Column]] = {}
    for rank, recognizer in enumerate(recognizers):
        spans = F.when(text.rlike(recognizer.pattern), _find_spans(recognizer, rank))
        by_prefilter.setdefault(recognizer.needs, []).append(spans.otherwise(no_spans))
    filtered = [
        F.when(text.rlike(regex), F.concat(*cols))
        for regex, cols in by_prefilter.items()
    ]
    return F.sort_array(
        F.concat(no_spans, *(spans.otherwise(no_spans) for spans in filtered))
    )


def _mask_spans(spans: Column) -> Column:
    """Replace each span in the text with ``<kind>``; overlapping spans share one placeholder."""

    def build_masked_text(state: Column) -> Column:
        # A fixed-width encoding allows slicing by offset without scanning from the start.
        def slice_text(start: Column, end: Column) -> Column:
            utf32_bytes = F.substring(state.wide, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), utf32_bytes), "UTF-32")

        def mask_segment(span: Column, i: Column) -> Column:
            segment = F.concat(
                slice_text(state.reach[i], span.start),
                F.lit("<"),
                span.kind,
                F.lit(">"),
            )
            return F.when(span.start >= state.reach[i], segment)

        tail = slice_text(F.element_at(state.reach, -1), F.length("text"))
        return F.concat(F.array_join(F.transform(spans, mask_segment), ""), tail)

    running_max_end = _prefix_scan(F.array_prepend(spans.end, 0), F.greatest)
    state = F.struct(
        F.encode("text", "UTF-32").alias("wide"), running_max_end.alias("reach")
    )
    return F.when(F.size(spans) > 0, _let(state, build_masked_text)).otherwise(
        F.col("text")
    )


def find_personal_data(
    docs: DataFrame,
    *,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``spans``, the personal data in ``text``, and ``masked_text``, with marks in its place.

    A span has ``kind``, ``start`` and ``end`` in code points (end exclusive) and a ``score`` of at
    least ``min_score``. Spans are ordered by start, then as their recognizers are. Within a kind
    the matches are leftmost and do not overlap, and one that fails its validator is dropped without
    trying a part of it. Spans of different kinds may overlap. At the default threshold no context
    can remove a valid ``email``, ``ip``, ``card``, ``phone`` or ``iban``.

    A null or empty text has no spans and stays as it is. Each row is searched on its own.
    """
    accepted = F.filter(
        _find_all_spans(recognizers), lambda span: span.score >= min_score
    )
    fields = ("kind", "start", "end", "score")
    spans = F.transform(
        accepted, lambda span: F.struct(*(span[f].alias(f) for f in fields))
    )
    # A generator is evaluated once per row; filters on a plain column would repeat the search.
    rows = alias_passthrough_columns(docs).select(
        "*", F.explode(F.array(spans)).alias("spans")
    )
    rows = rows.withColumn("masked_text", _mask_spans(F.col("spans")))
    return restore_passthrough_columns(rows, docs, ("spans", "masked_text"))
