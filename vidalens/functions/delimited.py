"""Parse semicolon-delimited lines, for checks that need both the raw line and its fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    octet_length,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)

SEPARATOR = ";"

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_FIELD_FRAGMENT_PATTERN = r'(?:[^;"]++|"[^"]*+"|")'
_FIELD_PATTERN = rf';(?:"((?:[^"]++|"")*+)"(?![^;])|({_FIELD_FRAGMENT_PATTERN}*+))'
_SIMPLE_QUOTING_PATTERN = r'\A(?:[^"]*+(?<![^;])"[^";]*+"(?![^;]))*+[^"]*+\z'


def is_blank(line: Column) -> Column:
    """Check for empty or whitespace-only lines. The comparison lets most lines skip the regex."""
    return (line < "!") & ~line.rlike(r"[^\x00-\x20]")


def _remove_char(text: Column, character: str) -> Column:
    return replace(text, lit(character), lit(""))


def split_fields(line: Column) -> Column:
    """Split a line on semicolons outside double quotes.

    Enclosing quotes are stripped and doubled quotes are unescaped. Only the few lines with a
    semicolon or quote inside a field use the slower regex, which delimits the fields with newlines
    because a line cannot contain one.
    """
    newline_prefixed = regexp_replace(
        concat(lit(SEPARATOR), line), _FIELD_PATTERN, "\n$1$2"
    )
    newline_delimited = replace(substr(newline_prefixed, lit(2)), lit('""'), lit('"'))
    return (
        when(~line.contains('"'), split(line, SEPARATOR))
        .when(
            line.rlike(_SIMPLE_QUOTING_PATTERN),
            split(_remove_char(line, '"'), SEPARATOR),
        )
        .otherwise(split(newline_delimited, "\n"))
    )


def count_fields(line: Column) -> Column:
    """Count the fields ``split_fields`` would return, without building the array."""
    separator_count = octet_length(line) - octet_length(_remove_char(line, SEPARATOR))
    unquoted_count = octet_length(
        regexp_replace(line, f"{_FIELD_FRAGMENT_PATTERN}++", "")
    )
    return when(line.contains('"'), unquoted_count).otherwise(separator_count) + 1


def column_names(header: Column) -> Column:
    """Return the column names in a header line, or an empty array if the header is null."""
    return coalesce(split_fields(header), array().cast("array<string>"))
