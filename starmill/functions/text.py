"""Blank handling and text normalization. Only U+0020 is treated as whitespace when trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, lower, nullif, rtrim, translate, trim, when

# Maps each base letter to its lowercase accented variants.
ACCENTS = {
    "a": "àáâãäå",
    "c": "ç",
    "e": "èéêë",
    "i": "ìíîï",
    "n": "ñ",
    "o": "òóôõö",
    "u": "ùúûü",
    "y": "ýÿ",
}
_ACCENTED = "".join(ACCENTS.values())
_PLAIN = "".join(base * len(accented) for base, accented in ACCENTS.items())


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def is_not_blank(text: Column | str) -> Column:
    """Return true if the text contains a non-space character; null input returns null."""
    return trim(text) != ""


def is_blank(text: Column | str) -> Column:
    """Return true if the text is null, empty or only spaces; the result is never null."""
    return ~is_not_blank(text).eqNullSafe(True)


def blank_to_null(text: Column | str) -> Column:
    """Replace blank text with null, leaving other values unchanged."""
    return when(is_not_blank(text), as_column(text))


def trim_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def folded(text: Column | str) -> Column:
    """Lowercase the text and strip accents and trailing spaces; blank text becomes null.

    Grouping on the normalized text gives case- and accent-insensitive matching with a canonical
    value per group, and keeps joins and aggregations on the default binary collation.
    """
    return translate(lower(nullif(rtrim(text), lit(""))), _ACCENTED, _PLAIN)
