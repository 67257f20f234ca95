"""Personal data (PII) detection with Spark expressions: regex matching, validation and context-based scoring.

The patterns use possessive quantifiers and match only at the start of a run of their leading characters. They match
the same text as their greedy forms, but in linear time and without recursion on long runs of letters or digits.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.columns import named
from nightledger.llm.documents import text_or_empty
from nightledger.llm.expressions import bind, running_totals, with_slicer

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"

_CONTEXT_CHARACTERS = 40
_CONTEXT_BOOST = 0.3
_NEGATIVE_CONTEXT_PENALTY = 0.2
# Context words suggesting that a nearby number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = (
    "version",
    "release",
    "build",
    "isbn",
    "order",
    "invoice",
    "serial",
    "tracking",
    "commit",
    "checksum",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    A match that passes the `confirm` validator gets the base `score`, boosted if a context word in `cues` is nearby.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    cues: tuple[str, ...]


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_valid_ipv4(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _passes_luhn(match: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(match)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda total, value: total + value)
    return F.when(
        F.length(_extract_digits(match)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


def _passes_mod_97(match: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(F.translate(match, " ", ""), "^(.{4})(.*)$", "$2$1")
    return F.length(rotated).between(15, 34) & (
        F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
    )


# These four are recognisable by format alone, so negative context never drops them below the default threshold.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        0.9,
        ("email", "mail", "contact", "correo", "courriel"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_valid_ipv4,
        0.7,
        ("ip", "address", "host", "client"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _passes_luhn,
        0.7,
        (
            "card",
            "visa",
            "mastercard",
            "amex",
            "credit",
            "debit",
            "carte",
            "karte",
            "tarjeta",
        ),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(9, 15),
        0.7,
        ("phone", "tel", "call", "mobile", "fax", "telefon", "teléfono", "téléphone"),
    ),
)

RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)(?![A-Za-z0-9])",
        _passes_mod_97,
        0.8,
        ("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
        0.5,
        ("ssn", "social security", "taxpayer"),
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+]|[0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        lambda match: ~_extract_digits(match).startswith("1"),
        0.3,
        ("phone", "tel", "call", "mobile", "fax"),
    ),
    Recognizer(
        "secret",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
        lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
        0.3,
        ("token", "secret", "key", "apikey", "password", "bearer"),
    ),
)


def _contains_keyword(context: Column, keywords: Sequence[str]) -> Column:
    return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}})").cast(
        "int"
    )


def _find_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return the spans of validated matches. Offsets are running totals of the lengths of all matches and gaps."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            match = F.get(matches, index)
            context_chars = F.lit(_CONTEXT_CHARACTERS)
            context = F.concat_ws(
                " ",
                F.right(F.get(gaps, index), context_chars),
                F.left(F.get(gaps, index + 1), context_chars),
            )
            adjustment = _CONTEXT_BOOST * _contains_keyword(
                context, recognizer.cues
            ) - _NEGATIVE_CONTEXT_PENALTY * _contains_keyword(
                context, _NEGATIVE_CONTEXT_WORDS
            )
            score = F.round(F.least(recognizer.score + adjustment, F.lit(1.0)), 2)
            span = F.struct(F.lit(recognizer.kind), end - F.length(match), end, score)
            return F.when(recognizer.confirm(match), span)

        segment_lengths = F.transform(
            matches, lambda match, index: F.length(F.get(gaps, index)) + F.length(match)
        )
        return F.array_compact(
            F.transform(running_totals(segment_lengths), build_span)
        ).cast(_SPANS_TYPE)

    def matches_to_spans(matches: Column) -> Column:
        spans = bind(
            F.split(text, recognizer.pattern),
            lambda gaps: locate_matches(matches, gaps),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array().cast(_SPANS_TYPE))

    return bind(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), matches_to_spans
    )


def find_personal_data(
    docs: DataFrame,
    text_col: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
    prefilter_pattern: str = "[0-9@]",
) -> DataFrame:
    """Add `spans`: the `kind`, `start`, `end` and `score` of each match that scores at least `min_score`.

    Offsets are zero-based code point positions with an exclusive end. Spans are ordered by recognizer, then by start.
    The spans of one kind are its leftmost non-overlapping matches, minus those that fail validation; different kinds
    may overlap. Only texts that match `prefilter_pattern` are searched, so every valid match must contain it.

    A null or empty text has no spans. Each text is searched in full and independently, so duplicate rows get the same
    results and empty input gives empty output. An existing `spans` column is overwritten.
    """
    text = text_or_empty(text_col)
    all_spans = F.concat(*[_find_spans(text, recognizer) for recognizer in recognizers])
    accepted_spans = F.filter(all_spans, lambda span: span["score"] >= min_score)
    return docs.withColumn(
        "spans",
        F.when(text.rlike(prefilter_pattern), accepted_spans).otherwise(
            F.array().cast(_SPANS_TYPE)
        ),
    )


def mask_spans(
    docs: DataFrame, text_col: str = "text", spans_col: str = "spans"
) -> DataFrame:
    """Add `masked_text`, replacing each span from `find_personal_data` with a placeholder such as `<email>`.

    Overlapping spans are merged and take the kind of the earliest span, with ties going to the longest. Null text and
    null spans are treated as empty. An existing `masked_text` column is overwritten.
    """
    text = text_or_empty(text_col)

    def build_masked_text(
        spans: Column, max_ends: Column, slice_text: Callable[[Column, Column], Column]
    ) -> Column:
        def previous_end(index: Column) -> Column:
            return F.coalesce(F.get(max_ends, index - 1), F.lit(0))

        def build_segment(span: Column, index: Column) -> Column:
            segment = F.concat(
                slice_text(previous_end(index), span["start"]),
                F.lit("<"),
                span["kind"],
                F.lit(">"),
            )
            return F.when(span["start"] >= previous_end(index), segment)

        suffix = slice_text(previous_end(F.size(spans)), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    def mask_sorted_spans(spans: Column) -> Column:
        running_max_ends = running_totals(spans["end"], F.greatest)
        return bind(
            running_max_ends,
            lambda max_ends: with_slicer(
                text, lambda slice_text: build_masked_text(spans, max_ends, slice_text)
            ),
        )

    def to_sortable_struct(span: Column) -> Column:
        fields = {
            "start": span["start"],
            "longest_first": -span["end"],
            "kind": span["kind"],
            "end": span["end"],
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    masked_text = bind(
        F.sort_array(F.transform(named(spans_col), to_sortable_struct)),
        mask_sorted_spans,
    )
    return docs.withColumn(
        "masked_text", F.when(F.size(named(spans_col)) > 0, masked_text).otherwise(text)
    )
