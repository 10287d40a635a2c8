"""Strict string parsing and escaping. Malformed input returns null instead of raising an error."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.functions import ColumnOrName, as_column

EPOCH_PATTERN = "[0-9]{1,10}"
INTEGER_PATTERN = "-?[0-9]+"
TIME_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_FRACTION_PATTERN = r"(\.[0-9]{1,6})?"


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def to_epoch(text: ColumnOrName) -> Column:
    """Parse epoch seconds from 1 to 10 ASCII digits."""
    return F.when(is_full_match(text, EPOCH_PATTERN), as_column(text).try_cast("long"))


def to_integer(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer from ASCII digits with an optional minus sign."""
    return F.when(
        is_full_match(text, INTEGER_PATTERN), as_column(text).try_cast("long")
    )


def to_utc_time(text: ColumnOrName, fractions: bool = False) -> Column:
    """Parse a UTC ``YYYY-MM-DD HH:MM:SS`` timestamp. ``fractions`` allows up to six decimals."""
    timestamp = F.concat(text, F.lit("Z")).try_cast("timestamp_ltz")
    return F.when(
        is_full_match(text, TIME_PATTERN + (_FRACTION_PATTERN if fractions else "")),
        timestamp,
    )


def to_boolean(text: ColumnOrName) -> Column:
    """Parse a boolean from the exact string ``true`` or ``false``."""
    return F.when(as_column(text) == "true", True).when(
        as_column(text) == "false", False
    )


def escape(text: ColumnOrName, escapes: Mapping[str, str]) -> Column:
    """Escape backslashes and replace each character in ``escapes`` with its escape sequence."""
    replacements = [
        ("\\", "\\\\"),
        *((char, "\\" + letter) for letter, char in escapes.items()),
    ]
    return _replace_each(as_column(text), replacements)


def unescape(field: ColumnOrName, escapes: Mapping[str, str]) -> Column:
    """Reverse ``escape`` from left to right in a TSV field, preserving unrecognized sequences.

    A field split on tabs cannot contain one, so a tab is a safe temporary marker for each escape.
    This prevents a decoded backslash from forming a new escape sequence with the next letter.
    """
    field = as_column(field)
    marker_pairs = [
        ("\\\\", "\t/"),
        *(("\\" + letter, "\t" + letter) for letter in escapes),
    ]
    escapes_tab_last = sorted(escapes.items(), key=lambda item: item[1] == "\t")
    decode_pairs = [
        ("\t/", "\\"),
        *(("\t" + letter, char) for letter, char in escapes_tab_last),
    ]
    return F.when(
        field.contains("\\"), _replace_each(field, marker_pairs + decode_pairs)
    ).otherwise(field)


def _replace_each(text: Column, replacements: list[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
