"""Regular expressions and column expressions for detecting personal identifiers (PII)."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substr,
    when,
)


class IdentifierFormat(NamedTuple):
    """Regexes for an identifier type, its non-identifying prefix and its formatting characters."""

    pattern: str
    head: str = ""
    layout: str = "(?!)"


_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"
_NOT_YEAR_SEQUENCE = r"(?!(?:(?:19|20)\d\d[ -]){3})"
_MAILBOX = r"[\p{L}\p{N}._%+-]"
_LABEL = r"[\p{L}\p{N}-]++"
_SECRET_LABEL = r"(?i:password|passwd|secret|token|api_?key)[\"']? ?[=:] ?[\"']?"
IDENTIFIER_FORMATS = {
    "email": IdentifierFormat(
        rf"(?<![._%+-]){_MAILBOX}++@{_LABEL}(?:\.{_LABEL})++", head="[._%+-]*"
    ),
    "card": IdentifierFormat(
        _NOT_YEAR_SEQUENCE + r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
        layout=r"\D",
    ),
    "iban": IdentifierFormat(
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?", layout=" "
    ),
    "national_id": IdentifierFormat(r"\d{3}-\d\d-\d{4}", layout=r"\D"),
    "ip_address": IdentifierFormat(rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    "ipv6_address": IdentifierFormat(
        rf"(?=[a-fA-F:]{{0,38}}+\d){_HEXTET}"
        rf"(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,6}}::{_HEXTET}(?::{_HEXTET}){{0,5}})"
    ),
    "phone": IdentifierFormat(
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){7,12}",
        head=r"\+\d{1,3}(?=\D)|\+\d",
        layout=r"\D",
    ),
    "secret": IdentifierFormat(
        rf"AKIA[0-9A-Z]{{16}}|gh[pousr]_\w{{30,}}|{_SECRET_LABEL}(?=[\w/+-]*\d)[\w/+-]{{8,}}",
        head=rf"AKIA|gh[pousr]_|{_SECRET_LABEL}",
    ),
}
IDENTIFIER_PATTERN = "|".join(fmt.pattern for fmt in IDENTIFIER_FORMATS.values())


def with_word_boundaries(pattern: str) -> str:
    """Wrap a pattern so that it matches only when not adjacent to a letter or digit."""
    return rf"(?<![\p{{L}}\p{{N}}])(?:{pattern})(?![\p{{L}}\p{{N}}])"


def extract_identifiers(text: Column) -> Column:
    """Extract the distinct identifiers in a text. A cheap prefilter rules out most texts."""
    matches = array_distinct(
        regexp_extract_all(text, lit(with_word_boundaries(IDENTIFIER_PATTERN)), 0)
    )
    return when(text.rlike("[0-9@_]") | text.contains("AKIA"), matches).otherwise(
        array()
    )


def classify_identifiers(mentions: DataFrame) -> DataFrame:
    """Add ``kind``, ``head`` and ``identity`` columns for each ``mention``.

    ``head`` is the prefix to preserve, such as a country code or ``password=``. ``identity`` is the
    remainder, normalized so that all spellings of the same identifier are equal.
    """
    mention, kind = col("mention"), col("kind")
    body = substr(mention, length("head") + 1)
    kinds = []
    prefixes = []
    identities = [when(kind.isin("email", "ipv6_address"), lower(body))]
    for name, fmt in IDENTIFIER_FORMATS.items():
        kinds.append(when(mention.rlike(f"^(?:{fmt.pattern})$"), name))
        prefixes.append(
            when(kind == name, regexp_extract(mention, f"^(?:{fmt.head})", 0))
        )
        identities.append(when(kind == name, regexp_replace(body, fmt.layout, "")))
    return (
        mentions.withColumn("kind", coalesce(*kinds))
        .withColumn("head", coalesce(*prefixes))
        .withColumn("identity", coalesce(*identities))
    )
