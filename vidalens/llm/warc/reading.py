"""Read selected WARC records by byte range."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from math import ceil
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from vidalens.files import Files, escape_glob, task_file_system
from vidalens.llm.warc import records
from vidalens.operators.lookups import lookup_join
from vidalens.scratch import materialize_as_parquet

# Reading through a gap of up to this size is cheaper than another object store request.
MAX_GAP_BYTES = 256 << 10

# Maximum compressed bytes per read (unless a single record is larger), and target bytes per task.
READ_BYTES = 2 << 20
TASK_BYTES = 32 << 20

_RANGE_COLUMNS = ("file", "offset", "length")
_HEADER_FIELDS = ("page_id", "url", "record_type", "refers_to")
_RECORD_STRUCT = pa.struct(
    zip(
        (*_HEADER_FIELDS, "payload"),
        (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()),
    )
)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of each record's page id, URL, type, payload digest, size and byte range."""
    return spark.read.parquet(f"{escape_glob(folder)}/{records.INDEX}")


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group one file's sorted (offset, length) ranges so each group can be fetched in one read."""
    group, requested_bytes = [], 0
    for offset, length in ranges:
        if group:
            exceeds_max_gap = offset - sum(group[-1]) > MAX_GAP_BYTES
            if (
                exceeds_max_gap
                or max(requested_bytes, offset - group[0][0]) + length > READ_BYTES
            ):
                yield group
                group, requested_bytes = [], 0
        group.append((offset, length))
        requested_bytes += length
    if group:
        yield group


def _fetch_records(wanted: DataFrame, archives: str) -> DataFrame:
    """Add a ``record`` column to ``wanted`` by reading and decoding each row's byte range.

    Rows are range-partitioned by file and offset, plus page id to avoid skew on hot byte ranges.
    """

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, folder = task_file_system(archives)
        for batch in batches:
            locations = zip(*batch.select(_RANGE_COLUMNS).to_pydict().values())
            for file_name, file_locations in groupby(locations, itemgetter(0)):
                with file_system.open_input_file(f"{folder}/{file_name}") as archive:
                    for group in coalesce_ranges(
                        location[1:] for location in file_locations
                    ):
                        start = group[0][0]
                        data = memoryview(
                            archive.read_at(sum(group[-1]) - start, start)
                        )
                        decoded = [
                            vars(records.decode(data[offset - start :][:length]))
                            for offset, length in group
                        ]
                        yield batch[: len(group)].append_column(
                            "record", pa.array(decoded, _RECORD_STRUCT)
                        )
                        batch = batch[len(group) :]

    n_bytes = wanted.agg(F.sum("length")).first()[0] or 0
    parallelism = wanted.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        ceil(n_bytes / TASK_BYTES), min(ceil(n_bytes / READ_BYTES), parallelism), 1
    )
    partitioned = wanted.repartitionByRange(n_partitions, "file", "offset", "page_id")
    schema = wanted.withColumn(
        "record", lit(None).cast(from_arrow_schema(_RECORD_STRUCT))
    ).schema
    return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
        fetch_partition, schema
    )


def read_records(
    spark: SparkSession, folder: str, where: Column | str | None = None
) -> DataFrame:
    """Read the records whose index rows match the ``where`` predicate, or all records by default.

    Returns page_id, url, record_type, refers_to and payload, all read from the archives. A revisit
    gets the payload of its original response, even if that response is filtered out. Duplicate
    pages are preserved, and a corrupt record raises an error.
    """
    archives_path = Files(spark, folder).qualified(f"{folder}/{records.ARCHIVES}")
    index = read_index(spark, folder)
    selected = index if where is None else index.where(where)
    is_response = col("record_type") == records.RESPONSE
    fetch = partial(_fetch_records, archives=archives_path)
    responses = fetch(
        selected.where(is_response).select("page_id", *_RANGE_COLUMNS)
    ).select("record.*")
    revisits = selected.where(~is_response).select(
        "page_id", "payload_digest", *_RANGE_COLUMNS
    )
    revisit_headers = materialize_as_parquet(
        fetch(revisits).select("record.*", "payload_digest").drop("payload")
    )

    join_keys = ["refers_to", "payload_digest"]
    response_index = index.where(is_response).withColumn("refers_to", col("page_id"))
    originals = (
        lookup_join(
            response_index,
            materialize_as_parquet(revisit_headers.select(*join_keys).distinct()),
            join_keys,
            "left_semi",
        )
        .groupBy(*join_keys)
        .agg(F.min(struct(*_RANGE_COLUMNS)).alias("range"))
        .select(*join_keys, "range.*")
    )
    resolved = fetch(
        lookup_join(revisit_headers, materialize_as_parquet(originals), join_keys)
    ).select(*_HEADER_FIELDS, "record.payload")
    return responses.unionByName(resolved)
