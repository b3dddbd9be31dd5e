"""Regex patterns that generate candidate PII spans, and the features used to classify them.

Quantifiers are possessive and matches start only at the boundary of a character run, so very long runs of
digits or letters are matched in linear time without overflowing the stack.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.llm.frames import let, prefix_scan

_CONTEXT_CHARS = 32

# Context cues: preceding keywords that make a span more or less likely to be PII, and units that follow a quantity.
_CONTACT_CUES = r"\b(call|phone|tel|telefon|teléfono|téléphone|mobile|cell|fax|dial|reach|contact|write|e?mail)\b"
_IDENTITY_CUES = r"\b(ssn|social security|taxpayer|tax id|passport|card|visa|iban|account|konto|compte|cuenta|ip)\b"
_SECRET_CUES = (
    r"(password|passwd|pwd|passphrase|secret|token|key|bearer|credential)s?\W*(is\W+)?$"
)
_NON_PII_CUES = (
    r"\b(order|invoice|isbn|issn|doi|sku|part|serial|tracking|ticket|version|build|commit|sha\d*|md5|checksum|"
    r"total|population|pages?|years?|size|width|class|name)\b"
)
_UNITS = r"^ ?(%(?!%)|(km|kg|ms|bytes|people|views|units|usd|eur|dollars|euros)\b)"


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex for one kind of PII. Every match contains one of the `marks` substrings, used as a cheap prefilter.

    A match that passes `check` is treated as certain PII. Without a check, matches are classified by the model.
    """

    kind: str
    pattern: str
    marks: Iterable[str]
    check: Callable[[Column], Column] | None = None


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_card(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(
        F.length(_extract_digits(value)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


# Access key prefixes of widely used services.
_KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "eyJ",
    "gho_",
    "ghp_",
    "ghs_",
    "sk-",
    "sk_",
    "xoxb-",
    "xoxp-",
)
_KEY_PREFIX = f"(?:{'|'.join(_KEY_PREFIXES)})"
_DIGITS = "0123456789"
_AT = r"(?: ?[\[({] ?(?i:at) ?[\])}] ?| @ | AT )"
_DOT = r"(?: ?[\[({] ?(?i:dot) ?[\])}] ?| (?i:dot) |\.)"

CERTAIN_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: F.lit(True),
    ),
    CandidateGenerator(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _DIGITS, _is_ip
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", _DIGITS, _is_card),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "+",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
)

AMBIGUOUS_GENERATORS = (
    CandidateGenerator(
        "account",
        r"\b(?:[A-Z]{2}[0-9]{2} ?(?:[A-Z]{4} ?)?)?[0-9](?:[ .-]?[0-9]){9,25}\b",
        _DIGITS,
    ),
    CandidateGenerator(
        "ipv6", r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+(?!\w)", ":"
    ),
    CandidateGenerator(
        "local_phone",
        r"(?<![\w+])(?:\([0-9]{2,5}\) ?)?[0-9](?:[ ./-]?[0-9]){6,11}\b",
        _DIGITS,
    ),
    CandidateGenerator(
        "national_id",
        r"\b[0-9]{3}[ .-]?[0-9]{2,3}[ .-]?[0-9]{3,4}(?:-[0-9]{2})?\b",
        _DIGITS,
    ),
    CandidateGenerator(
        "secret", r"""(?<=[=:] ?["']?)\w(?:[!#$%&*+./@^~-]*+\w){5,}+=*+""", "=:"
    ),
    CandidateGenerator(
        "secret", r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+", _DIGITS
    ),
    CandidateGenerator(
        "secret", rf"(?<![\w-]){_KEY_PREFIX}[\w-]{{16,}}+", _KEY_PREFIXES
    ),
    CandidateGenerator(
        "spelled_email",
        rf"(?<![\w.+-])[\w.+-]++{_AT}[\w-]++(?:{_DOT}[A-Za-z][\w-]*+)++",
        ("[", "(", "{", " @ ", " AT "),
    ),
)

KINDS = tuple(
    dict.fromkeys(
        generator.kind for generator in (*CERTAIN_GENERATORS, *AMBIGUOUS_GENERATORS)
    )
)


def find_candidates(text: Column, generator: CandidateGenerator) -> Column:
    """Return an array with the `kind`, `start`, `end`, `value`, `before` and `after` of each match, in text order.

    Spark does not expose match offsets, so they are computed from the cumulative lengths of matches and gaps.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_candidate(value: Column, i: Column, ends: Column) -> Column:
            return F.struct(
                F.lit(generator.kind).alias("kind"),
                (ends[i + 1] - F.length(value)).alias("start"),
                ends[i + 1].alias("end"),
                value.alias("value"),
                F.lower(F.right(gaps[i], F.lit(_CONTEXT_CHARS))).alias("before"),
                F.lower(F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS))).alias("after"),
            )

        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return let(
            prefix_scan(lengths, operator.add),
            lambda ends: F.transform(values, lambda x, i: build_candidate(x, i, ends)),
        )

    def to_candidates(values: Column) -> Column:
        return F.when(
            F.size(values) > 0,
            let(
                F.split(text, generator.pattern),
                lambda gaps: locate_matches(values, gaps),
            ),
        )

    passes_prefilter = F.exists(
        F.lit(list(generator.marks)), lambda marker: text.contains(marker)
    )
    candidates = let(
        F.regexp_extract_all(text, F.lit(generator.pattern), 0), to_candidates
    )
    return F.coalesce(F.when(passes_prefilter, candidates), F.array())


def features(candidate: Column) -> Column:
    """Build a numeric feature array from a candidate's format and context."""
    value = candidate["value"]
    left_context = candidate["before"]
    length = F.length(value)

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    feature_columns = [
        *(candidate["kind"] == kind for kind in KINDS[len(CERTAIN_GENERATORS) :]),
        length,
        count_matches("[0-9]"),
        count_matches("[A-Za-z]") / length,
        count_matches("[A-Z]") / length,
        count_matches("[A-Za-z0-9]++"),
        count_matches("[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z]") / length,
        _is_card(value),
        value.rlike(
            r"^((19|20)\d\d[-/.]\d\d|\d\d?[-/.]\d\d?[-/.](19|20)\d\d|\d\d?:\d\d:\d\d$)"
        ),
        value.rlike(r"^(\d{1,3}([ .]\d{3})++|\d++\.\d++)$"),
        value.rlike(r"^(\(\d+\)|\d{3}[ .-]\d{3}[ .-]\d{4}$|0\d{1,4}[ /-]\d\d)"),
        value.rlike(
            r"^(\d{3}-\d\d-\d{4}|\d{3}\.\d{3}\.\d{3}-\d\d|[A-Z]{2}\d\d[A-Z0-9 ]{11,}+)$"
        ),
        value.rlike(f"^{_KEY_PREFIX}"),
        left_context.rlike(_CONTACT_CUES),
        left_context.rlike(_IDENTITY_CUES),
        left_context.rlike(_SECRET_CUES),
        left_context.rlike(_NON_PII_CUES),
        candidate["after"].rlike(_UNITS),
    ]
    return F.array(*(column.cast("double") for column in feature_columns))
