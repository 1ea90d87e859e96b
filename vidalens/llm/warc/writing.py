"""Write pages to WARC archives, deduplicating identical payloads."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import closing
from datetime import datetime, timezone
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    sha1,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from vidalens.files import Files, escape_glob, task_file_system
from vidalens.llm.warc import records
from vidalens.llm.warc.reading import read_index
from vidalens.operators.lookups import lookup_join
from vidalens.scratch import materialize_as_parquet

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


class _RollingArchiveWriter:
    """Archive writer for one task attempt. Rolls over to a new file on reaching ``file_bytes``."""

    def __init__(self, folder: str, file_bytes: int) -> None:
        self._file_system, self._folder = task_file_system(folder)
        self._file_bytes = file_bytes
        self._name, self._stream, self._size = "", None, 0

    def append(self, member: bytes) -> tuple[str, int, int]:
        """Write a record and return its file name, offset and length."""
        if self._stream is None or self._size >= self._file_bytes:
            self.close()
            self._name, self._size = f"{uuid4().hex}.warc.gz", 0
            path = f"{self._folder}/{self._name}"
            self._stream = self._file_system.open_output_stream(
                path, None, buffer_size=1 << 20
            )
        self._stream.write(member)
        self._size += len(member)
        return self._name, self._size - len(member), len(member)

    def close(self) -> None:
        if self._stream is not None:
            self._stream.close()


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Compute each page's payload and digest, and point revisits' ``refers_to`` at the original."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    payloads = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        payload.alias("payload"),
        unhex(sha1(payload)).alias("digest"),
    )
    originals = (
        payloads.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    refers_to = when(~col("original").eqNullSafe(col("page_id")), col("original"))
    joined = lookup_join(
        payloads, materialize_as_parquet(originals), ["digest"], "left"
    )
    return joined.select(*payloads.columns, refers_to.alias("refers_to"))


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    level: int = 3,
    date: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) and return the saved index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes the response and the rest become revisits. ``folder`` must be on shared storage and
    must not contain a committed index.

    Each task attempt writes its own files, which readers see only through the committed index. A
    lost executor or failed run can therefore leave orphan files, but never an incorrect record.

    Null html becomes an empty payload, and null or malformed URLs round-trip unchanged. Null ids
    sort lowest, and rows tied for the largest id all become responses. Empty input produces an
    empty index, and extra columns are ignored.
    """
    spark = pages.sparkSession
    files = Files(spark, folder)
    if files.glob(f"{escape_glob(folder)}/{records.INDEX}/part-*"):
        raise FileExistsError(f"{folder} already holds archives")
    archives_path = files.qualified(f"{folder}/{records.ARCHIVES}")
    files.make_folder(archives_path)
    timestamp = (
        (date or datetime.now()).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(_RollingArchiveWriter(archives_path, file_bytes)) as writer:
            for batch in batches:
                entries = []
                for page_id, url, payload, digest, refers_to in zip(
                    *batch.to_pydict().values()
                ):
                    member = records.encode(
                        page_id, url, payload, digest, refers_to, timestamp, level
                    )
                    record_type = (
                        records.RESPONSE if refers_to is None else records.REVISIT
                    )
                    metadata = (
                        page_id,
                        url,
                        record_type,
                        refers_to,
                        digest.hex(),
                        len(payload),
                    )
                    entries.append(
                        dict(
                            zip(
                                _INDEX_SCHEMA.names, (*metadata, *writer.append(member))
                            )
                        )
                    )
                yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)

    index = _with_revisit_references(pages, min_revisit_bytes).mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    )
    index.write.parquet(f"{folder}/{records.INDEX}", mode="append")
    return read_index(spark, folder)
