"""Supported character encodings for delivered files.

Files are split across tasks at line breaks, so a newline must be encoded as the same single byte
as in ASCII. This rules out UTF-16 and UTF-32.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql.functions import translate

WINDOWS_1252 = "windows-1252"
LATIN_1 = "ISO-8859-1"

# Supported encodings, keyed by Python codec name.
_CANONICAL_NAMES = {
    "ascii": "US-ASCII",
    "cp1252": WINDOWS_1252,
    "iso8859-1": LATIN_1,
    "utf-8": "UTF-8",
    "utf-8-sig": "UTF-8",
}

# Bytes that are control characters in Latin-1 but mostly letters and symbols in Windows-1252.
_CP1252_REMAPPED_BYTES = bytes(range(0x80, 0xA0))


def normalize_encoding(encoding: str) -> str:
    """Return the canonical name for an encoding alias; raise ValueError if it is unsupported."""
    try:
        return _CANONICAL_NAMES[codecs.lookup(encoding).name]
    except LookupError:
        supported = ", ".join(sorted(set(_CANONICAL_NAMES.values())))
        raise ValueError(
            f"cannot read {encoding}; convert it to one of {supported}"
        ) from None


def get_scan_encoding(encoding: str) -> str:
    """Return the encoding to pass to Spark's reader.

    Spark lacks Windows-1252, so it is read as Latin-1 and corrected by ``restore_characters``.
    """
    return LATIN_1 if encoding == WINDOWS_1252 else encoding


def restore_characters(text: Column, encoding: str) -> Column:
    """Restore Windows-1252 characters in text decoded as Latin-1 (see ``get_scan_encoding``)."""
    if encoding != WINDOWS_1252:
        return text
    return translate(
        text,
        _CP1252_REMAPPED_BYTES.decode(LATIN_1),
        _CP1252_REMAPPED_BYTES.decode(encoding, "replace"),
    )
