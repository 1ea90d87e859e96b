"""Round-trip tests for WARC archives, using both indexed reads and sequential scans."""

import gzip
import zlib
from hashlib import sha1

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import sort_rows, rows
from vidalens.llm.warc import read_index, read_records, records, write_archives
from vidalens.llm.warc.reading import MAX_GAP_BYTES, READ_BYTES, coalesce_ranges

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
LARGE, SMALL = "é" * 500, "a" * 999

# Synthetic pages. One URL and one payload deliberately mimic WARC header lines.
URLS = [
    None,
    "",
    "about:blank",
    "http://a.test/é b",
    "http://a.test/\r\nWARC-Type: x",
    "a%20b",
]
EXPECTED = [
    *(
        (n, f"http://a.test/{n}", "response", None, text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *((10 + n, url, "response", None, SMALL) for n, url in enumerate(URLS)),
    (20, "http://a.test/", "response", None, "\r\n\r\nWARC/1.1\r\n" * 300_000),
    *((n, "http://b.test/", "revisit", 33, LARGE) for n in (None, 30, 31, 31)),
    *[(33, "http://c.test/", "response", None, LARGE)] * 2,
]


def make_pages_df(spark, expected):
    pages = [(page_id, url, html) for page_id, url, *_, html in expected]
    return with_conflicting_columns(table(spark, PAGES_SCHEMA, pages))


def to_expected_records(expected):
    return sort_rows((*metadata, (html or "").encode()) for *metadata, html in expected)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("crawl") / "50% of [it]"
    write_archives(
        make_pages_df(spark, EXPECTED).coalesce(2), str(path), file_bytes=2000
    )
    return path


def test_round_trips_edge_case_duplicate_and_large_pages(spark, folder):
    assert rows(read_records(spark, str(folder))) == to_expected_records(EXPECTED)


def test_revisit_resolves_payload_from_filtered_out_response(spark, folder):
    selected_df = read_records(spark, str(folder), "page_id in (3, 30)")
    assert rows(selected_df) == to_expected_records(
        page for page in EXPECTED if page[0] in (3, 30)
    )


def test_archives_are_well_formed_and_fully_indexed(spark, folder):
    entries = {
        (row.file, row.offset): row for row in read_index(spark, str(folder)).collect()
    }
    record_ids, referenced_ids = set(), set()
    for path in (folder / "archives").iterdir():
        data = remaining = path.read_bytes()
        while remaining:
            entry = entries.pop((path.name, len(data) - len(remaining)))
            decompressor = zlib.decompressobj(31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            fields = dict(
                line.split(": ", 1) for line in header.decode().split("\r\n")[1:]
            )
            assert entry.length == len(remaining) - len(decompressor.unused_data)
            assert len(block) == int(fields["Content-Length"]) + 4
            assert fields["WARC-Type"] == entry.record_type
            payload = block[:-4].partition(b"\r\n\r\n")[2]
            if entry.record_type == "response":
                assert sha1(payload).hexdigest() == entry.payload_digest
                record_ids.add(fields["WARC-Record-ID"])
            else:
                assert not payload
                referenced_ids.add(fields["WARC-Refers-To"])
            remaining = decompressor.unused_data
    assert not entries and referenced_ids and referenced_ids <= record_ids


def test_completed_archives_are_not_overwritten(spark, folder):
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, []), str(folder))


def test_filtered_read_ignores_orphan_files_and_unselected_corrupt_records(
    spark, tmp_path
):
    write_archives(make_pages_df(spark, EXPECTED[3:5]).coalesce(1), str(tmp_path))
    (path,) = (tmp_path / "archives").iterdir()
    # Deliberately corrupt the first record and simulate a partial file left by a failed task.
    path.write_bytes(b"\0" * 20 + path.read_bytes()[20:])
    path.with_name("lost.warc.gz").write_bytes(b"half a record")
    assert rows(
        read_records(spark, str(tmp_path), "page_id = 4")
    ) == to_expected_records(EXPECTED[4:5])
    with pytest.raises(PythonException, match="gzip"):
        read_records(spark, str(tmp_path)).collect()


def test_rejects_payload_with_digest_mismatch():
    gzip_member = records.encode(
        1, None, b"one", sha1(b"one").digest(), None, "2024-01-01T00:00:00Z", 1
    )
    with pytest.raises(ValueError, match="digest"):
        records.decode(
            gzip.compress(gzip.decompress(gzip_member).replace(b"\none", b"\ntwo"))
        )


def test_handles_empty_input(spark, tmp_path):
    assert write_archives(make_pages_df(spark, []), str(tmp_path)).isEmpty()
    assert read_records(spark, str(tmp_path)).isEmpty()


def test_coalesces_nearby_ranges_up_to_read_size_limit():
    distant_offset = 100 + MAX_GAP_BYTES
    ranges = [
        (0, 10),
        (0, 10),
        (50, 10),
        (distant_offset, 10),
        (distant_offset + 10, READ_BYTES),
    ]
    assert list(coalesce_ranges(ranges)) == [ranges[:3], ranges[3:4], ranges[4:]]
