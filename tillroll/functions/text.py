"""Normalization of free-text fields in orders and accounts."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Requires exactly one '@', a non-empty local part, a '.' strictly inside the domain, and no
# whitespace. The lookahead keeps matching time linear in the length of the address.
_EMAIL_PATTERN = r"\A[^@\s]++@(?=[^@\s]++\z)[^@][^.]*+\.[^@]"


def normalize_code(column: str) -> Column:
    """Trim and uppercase a code such as a state or payment method."""
    return F.upper(F.trim(column))


def is_blank(column: str) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.trim(column) == ""


def is_valid_email(column: str) -> Column:
    """Check whether an email address is well formed without normalizing it; false for null."""
    return F.coalesce(F.col(column).rlike(_EMAIL_PATTERN), F.lit(False))


def email_key(column: str) -> Column:
    """Normalize an email for account matching; null unless one '@' separates non-empty parts."""
    address = F.lower(F.trim(column))
    return F.when(address.rlike(r"\A[^@]++@[^@]++\z"), address)


def tax_id_key(column: str) -> Column:
    """Extract the digits of a tax ID; null unless there are exactly 11 and they aren't all zero."""
    digits = F.regexp_replace(column, "[^0-9]", "")
    return F.when(digits.rlike(r"\A(?!0{11})[0-9]{11}\z"), digits)


def normalize_text(text: Column | str) -> Column:
    """Lowercase text and remove Latin accents, whitespace and punctuation."""
    return F.regexp_replace(_strip_accents(text), r"[^\p{L}\p{N}]", "")


def normalize_words(text: Column | str) -> Column:
    """Split text into words, each normalized as in ``normalize_text``."""
    cleaned = F.regexp_replace(_strip_accents(text), r"[^\p{L}\p{N}\s]", "")
    return F.regexp_extract_all(cleaned, F.lit(r"\S+"), 0)


def _strip_accents(text: Column | str) -> Column:
    accented = "".join(
        letter
        for letter in map(chr, range(0xC0, 0x250))
        if letter.islower() and unicodedata.normalize("NFD", letter)[0].isascii()
    )
    unaccented = "".join(unicodedata.normalize("NFD", letter)[0] for letter in accented)
    return F.translate(F.lower(text), accented, unaccented)
