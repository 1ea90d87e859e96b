"""Indexed web archives (WARC 1.1, ISO 28500) that support random access without a full scan.

Each record is a separate gzip member, and the writer indexes its file, offset, length, URL and
digest. To read records, filter the index like any other table. The matching byte ranges are sorted
and nearby ranges are coalesced into single reads; the rest of the archive data is skipped.
"""

from vidalens.llm.warc.reading import read_index, read_records
from vidalens.llm.warc.writing import write_archives

__all__ = ["read_index", "read_records", "write_archives"]
