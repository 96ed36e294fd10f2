"""Candidate span generation and feature extraction for PII detection.

All patterns use possessive quantifiers and match only from the start of a character run, so
matching takes linear time and constant stack space on texts of any length.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.rows import document_key

KINDS = ("email", "ip", "card", "phone")

_CONTEXT_CHARS = 32
# Context keywords suggesting that the value after them is, or is not, PII.
_PII_KEYWORDS = (
    "address amex call card cell client contact credit email fax host ip mail mastercard mobile "
    "phone reach tel telephone visa whatsapp write"
).split()
_NON_PII_KEYWORDS = (
    "available barcode build checksum code date hash id invoice isbn item order part price ref "
    "release section serial sku ticket time timestamp total tracking version"
).split()


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0))
    return (
        F.aggregate(F.transform(digits, weight_digit), F.lit(0), lambda a, b: a + b)
        % 10
        == 0
    )


def _is_card(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(14, 19) & _passes_luhn(value)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


def _is_ipv4(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}+$")


class CandidateGenerator(NamedTuple):
    """A regex rule that generates candidate spans of one kind.

    ``sign`` names a cheap prefilter column; ``pattern`` is only evaluated where it is true. Matches
    that pass the ``proof`` validator are base spans, treated as PII regardless of the model score.
    """

    kind: str
    pattern: str
    sign: str
    proof: Callable[[Column], Column] = lambda value: F.lit(False)


_MAILBOX = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]++"
_OBFUSCATED_AT_PATTERN = r"(?: ?[\[({]at[\])}] ?| at | @ )"
_OBFUSCATED_DOT_PATTERN = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@{_LABEL}(?:\.{_LABEL})++",
        "has_at",
        lambda value: F.lit(True),
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "has_digit", _is_ipv4
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", "has_digit", _is_card),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", "has_digit", _is_phone),
    # Email addresses obfuscated to evade scrapers.
    CandidateGenerator(
        "email",
        rf"(?i)(?<!{_MAILBOX}){_MAILBOX}++{_OBFUSCATED_AT_PATTERN}{_LABEL}(?:{_OBFUSCATED_DOT_PATTERN}{_LABEL})++",
        "has_spelled_host",
    ),
    # IPv6.
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])",
        "has_colon",
    ),
    # Card numbers in groups of four digits, even if followed by an expiry date or another number.
    CandidateGenerator(
        "card", r"(?<!\d)\d{4}([ .-]?)\d{4}\1\d{4}\1\d{4}(?!\d)", "has_digit"
    ),
    # Phone numbers with or without a country code.
    CandidateGenerator(
        "phone",
        r"(?<!\w)(?:\+\d{1,3} ?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,5}[ .-]?\d{4}(?!\w)",
        "has_digit",
    ),
)


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return all generator matches in ``text``, including overlaps, partitioned by ``document``.

    Columns: ``generator``, ``kind``, ``start`` and ``end`` in code points, the matched ``value``,
    the context ``before`` and ``after`` it, and ``is_base``.
    """
    text = F.col("text")
    prefilters = {
        "has_at": text.contains("@"),
        "has_colon": text.contains(":"),
        "has_digit": text.rlike("[0-9]"),
        "has_spelled_host": text.rlike(
            rf"(?i)(?:at[\])}} ]|@ ) ?{_LABEL}{_OBFUSCATED_DOT_PATTERN}{_LABEL}"
        ),
    }
    matches = F.concat(
        *(_find_matches(i, gen) for i, gen in enumerate(CANDIDATE_GENERATORS))
    )
    matches_df = (
        docs.select(document_key(), "text")
        .withColumns(prefilters)
        .select("document", F.inline(matches))
        .repartition("document")
        .distinct()
    )
    # Derive offsets from the running total of gap and match lengths for each generator.
    window = Window.partitionBy("document", "generator").orderBy("match_no")
    end = F.sum(F.col("gap") + F.length("value")).over(window)
    validation_exprs = (
        F.when(F.col("generator") == i, gen.proof(F.col("value")))
        for i, gen in enumerate(CANDIDATE_GENERATORS)
    )
    return matches_df.withColumns(
        {
            "start": end - F.length("value"),
            "end": end,
            "is_base": F.coalesce(*validation_exprs),
        }
    ).drop("match_no", "gap")


def span_features() -> dict[str, Column]:
    """Return integer format and context features for the rows of ``find_candidate_spans``."""
    value = F.col("value")
    before = F.col("before")
    after = F.col("after")

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    def is_preceded_by(keywords: list[str]) -> Column:
        return before.rlike(rf"(?i)\b(?:{'|'.join(keywords)})\b")

    features = {
        "generator": F.col("generator"),
        "length": F.length(value),
        "digits": F.length(_extract_digits(value)),
        "letters": count_matches("[A-Za-z]"),
        "groups": count_matches("[0-9A-Za-z]+"),
        "groups_of_four": count_matches(r"\b[0-9]{4}\b"),
        "spaces": count_matches(" "),
        "dots": count_matches(r"\."),
        "dashes": count_matches("-"),
        "brackets": count_matches(r"[\[({]"),
        "has_plus": value.startswith("+"),
        "has_at": value.contains("@"),
        "has_double_colon": value.contains("::"),
        "spells_dot": value.rlike(r"(?i)\bdot\b"),
        "inside_word": before.rlike(r"\w\z") | after.rlike(r"^\w"),
        "follows_number": before.rlike(r"[0-9][ .,/-]\z"),
        "precedes_number": after.rlike(r"^[ .,/-][0-9]"),
        "precedes_slash": after.startswith("/"),
        "personal_cue": is_preceded_by(_PII_KEYWORDS),
        "impersonal_cue": is_preceded_by(_NON_PII_KEYWORDS),
    }
    return {name: feature.cast("int") for name, feature in features.items()}


def _find_matches(generator_id: int, generator: CandidateGenerator) -> Column:
    """Return an array of a generator's matches, each with its context and preceding gap length."""

    def extract_with_context(gaps: Column) -> Column:
        return F.transform(
            F.regexp_extract_all("text", F.lit(generator.pattern), 0),
            lambda value, index: F.struct(
                F.lit(generator_id).alias("generator"),
                F.lit(generator.kind).alias("kind"),
                index.alias("match_no"),
                value.alias("value"),
                F.length(F.get(gaps, index)).alias("gap"),
                F.right(F.get(gaps, index), F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(F.get(gaps, index + 1), F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    # Bind the split to a lambda variable so it is evaluated once rather than for every match.
    matches = F.transform(
        F.array(F.split("text", generator.pattern)), extract_with_context
    )[0]
    return F.when(F.col(generator.sign), matches).otherwise(F.array())
