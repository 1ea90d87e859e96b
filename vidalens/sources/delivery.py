"""Read a delivery: a folder of semicolon-delimited files, each with its own header.

Spark's CSV reader matches columns across files by position, which silently misaligns values when
two states use different column orders. To avoid this, files are grouped by header layout, each
group is scanned separately, and the results are unioned by name. The data is read once, large
files are split across tasks, and column pruning still applies.
"""

from __future__ import annotations

import csv
import logging
from codecs import BOM_UTF8
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, reduce
from io import TextIOWrapper
from math import ceil
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, lit, replace, url_decode, when

from vidalens.files import Files, escape_glob, is_hidden, task_file_system
from vidalens.functions.delimited import SEPARATOR
from vidalens.functions.text import to_type
from vidalens.sources.encodings import LATIN_1, restore_characters, get_scan_encoding
from vidalens.sources.schemas import Source, to_ddl

logger = logging.getLogger(__name__)

DATA_SUFFIX = ".csv"

# Task overhead far exceeds the cost of opening a file, so header reads are batched per task.
HEADERS_PER_TASK = 64


def _normalize_path(uri: str) -> str:
    """Normalize a URI, since Spark lists ``file:///a%20b`` but scans it as ``file:/a%20b``."""
    return unquote(uri).replace(":///", ":/", 1)


def list_hidden_files(
    spark: SparkSession, folder: str, suffix: str = DATA_SUFFIX
) -> list[str]:
    """List files with the given suffix that Spark skips because their names start with _ or a dot.

    Hidden folders hold incomplete output, so they are skipped with a warning.
    """
    hidden_files, hidden_folders = Files(spark, folder).hidden(folder)
    if hidden_folders:
        logger.warning(
            "%d hidden folder(s) not read, such as %s",
            len(hidden_folders),
            hidden_folders[0],
        )
    return [path for path in hidden_files if path.endswith(suffix)]


def check_no_hidden_files(paths: Iterable[str]) -> None:
    """Raise ValueError if any data file is hidden, since Spark would silently skip it."""
    if hidden_paths := ", ".join(filter(is_hidden, paths)):
        raise ValueError(
            f"cannot read files whose names begin with _ or a dot; rename {hidden_paths}"
        )


def list_files(
    spark: SparkSession, folder: str, suffix: str = DATA_SUFFIX
) -> list[str]:
    """Recursively list files with the given suffix in a folder or glob, including hidden files."""
    paths = set()
    if Files(spark, folder).glob(folder):
        listing_df = spark.read.text(
            folder, pathGlobFilter=f"*{suffix}", recursiveFileLookup=True
        )
        paths = {
            *map(_normalize_path, listing_df.inputFiles()),
            *list_hidden_files(spark, folder, suffix),
        }
    if not paths:
        raise FileNotFoundError(f"no *{suffix} files in {folder}")
    return sorted(paths)


def _read_first_line(stream: pa.NativeFile, encoding: str) -> str | None:
    with TextIOWrapper(stream, LATIN_1) as lines:
        for line in lines:
            if (raw_line := line.rstrip("\n").encode(LATIN_1)).strip():
                return raw_line.removeprefix(BOM_UTF8).decode(
                    encoding, errors="replace"
                )
    return None


def read_headers(spark: SparkSession, paths: Sequence[str], encoding: str) -> DataFrame:
    """Return each ``path`` with its ``header`` (first non-blank line), read on the executors.

    The header is null for empty files and for non-data files, which are never opened.
    """

    def append_headers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_file_system = cache(task_file_system)

        def read_header(path: str) -> str | None:
            if not path.endswith(DATA_SUFFIX):
                return None
            folder, _, name = path.rpartition("/")
            file_system, folder = get_file_system(f"{folder}/")
            stream = file_system.open_input_stream(f"{folder.rstrip('/')}/{name}")
            return _read_first_line(stream, encoding)

        for batch in batches:
            headers = map(read_header, batch["path"].to_pylist())
            yield batch.append_column("header", pa.array(headers, pa.string()))

    paths_df = spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))
    n_tasks = max(ceil(len(paths) / HEADERS_PER_TASK), 1)
    return paths_df.coalesce(n_tasks).mapInArrow(
        append_headers, "path string, header string"
    )


def decode_path(encoded: Column) -> Column:
    """URL-decode a path or file name from Spark's file metadata."""
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return when(encoded.contains("%"), decoded).otherwise(encoded)


def _map_header_to_columns(header: str | None, source: Source) -> tuple[str, ...]:
    """Map each header field to its declared column name, or to a placeholder if it has none."""
    column_by_header = {source.header_of(column): column for column in source.columns}
    header_names = next(csv.reader([header or SEPARATOR], delimiter=SEPARATOR))
    return tuple(
        column_by_header.pop(name, f"_unused{position}")
        for position, name in enumerate(header_names)
    )


def _warn_of_missing_columns(
    paths: Sequence[str], layout: Sequence[str], source: Source
) -> None:
    present = set(map(source.header_of, layout))
    if missing := ", ".join(name for name in source.required if name not in present):
        logger.warning(
            "%s read as null in %d file(s), such as %s", missing, len(paths), paths[0]
        )


def _scan(
    spark: SparkSession, paths: Sequence[str], layout: Sequence[str], source: Source
) -> DataFrame:
    """Read the declared columns as strings from files that share a layout."""
    _warn_of_missing_columns(paths, layout, source)
    raw_df = spark.read.csv(
        [escape_glob(path) for path in paths],
        schema=to_ddl(dict.fromkeys(layout, "string")),
        sep=SEPARATOR,
        escape='"',
        header=True,
        encoding=get_scan_encoding(source.encoding),
    )
    return raw_df.selectExpr(
        "_metadata.file_name",
        *(
            f"`{name}`" if name in layout else f"string(null) `{name}`"
            for name in source.columns
        ),
    )


def read_files(spark: SparkSession, paths: Sequence[str], source: Source) -> DataFrame:
    """Read files into one typed row per data line, with ``file_name`` and the source's columns.

    A value is null if its field is empty, cut off, absent from the file or not castable to the
    column's type. Unknown columns, extra fields and blank lines are ignored. Hidden files raise
    ValueError, since Spark would skip them.
    """
    check_no_hidden_files(paths)
    headers_df = read_headers(spark, paths, source.encoding)
    paths_by_layout = defaultdict(list)
    for header, files in (
        headers_df.groupBy("header").agg(collect_list("path")).collect()
    ):
        paths_by_layout[_map_header_to_columns(header, source)] += files
    layout_dfs = [
        _scan(spark, sorted(files), layout, source)
        for layout, files in paths_by_layout.items()
    ]
    decoded_cols = {
        name: restore_characters(col(name), source.encoding) for name in source.columns
    }
    return reduce(DataFrame.unionByName, layout_dfs).select(
        decode_path(col("file_name")).alias("file_name"),
        *(
            to_type(decoded_cols[name], dtype).alias(name)
            for name, dtype in source.columns.items()
        ),
    )


def read_delivery(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    """Read a folder's ``.csv`` files with ``read_files``; raise FileNotFoundError if none exist."""
    return read_files(spark, list_files(spark, folder), source)
