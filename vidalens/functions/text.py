"""Column functions for parsing numbers and dates and normalizing labels in manually entered text."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    regexp_replace,
    substring_index,
    translate,
    trim,
    upper,
    when,
)

UNKNOWN_STATE = "XX"

# Maps each uppercase precomposed accented Latin letter to its base letter.
_UNACCENTED_LETTERS = {
    letter: parts[0]
    for letter in map(chr, [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)])
    if letter.isupper() and len(parts := unicodedata.normalize("NFD", letter)) > 1
}


def to_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse a string column as an integer, returning null for invalid values.

    Accepts ASCII digits with an optional sign and surrounding spaces. The regex check also
    avoids the cost of an internal ``try_cast`` exception for every non-numeric value.
    """
    return when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast(data_type))


def truncate_to_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse like ``to_integer``, but accept and truncate a fractional part."""
    is_number = text.rlike(r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z")
    return when(is_number, substring_index(text, ".", 1).try_cast(data_type))


def to_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string column as a date, returning null for invalid values."""
    return when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def to_type(text: Column, data_type: str) -> Column:
    """Cast a string column to the given SQL type, returning null for empty or invalid values."""
    if data_type == "string":
        return when(text != "", text)
    if data_type in ("int", "bigint"):
        return to_integer(text, data_type)
    if data_type == "date":
        return to_date(trim(text))
    return text.try_cast(data_type)


def folded(text: Column) -> Column:
    """Trim and uppercase text, and strip both precomposed and combining accents."""
    without_marks = regexp_replace(upper(trim(text)), r"\p{M}", "")
    return translate(
        without_marks,
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )


def state_code(text: Column) -> Column:
    """Trim and uppercase a state code, defaulting to ``XX`` if it is null or blank."""
    return when(trim(text) != "", upper(trim(text))).otherwise(UNKNOWN_STATE)


def sex_code(text: Column) -> Column:
    """Normalize to ``F`` or ``M``, ignoring case and padding; default to ``I`` (not reported)."""
    trimmed = trim(text)
    return (
        when(trimmed.isin("F", "f"), "F")
        .when(trimmed.isin("M", "m"), "M")
        .otherwise("I")
    )
