"""Read a delivery as raw lines, so quality checks can detect issues that parsing would hide."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, decode
from pyspark.sql.types import BinaryType

from vidalens.files import is_hidden
from vidalens.functions.delimited import column_names, is_blank
from vidalens.scratch import checkpointed
from vidalens.sources.delivery import DATA_SUFFIX, decode_path, list_files, read_headers
from vidalens.sources.encodings import restore_characters, get_scan_encoding
from vidalens.sources.schemas import Source

# A control character sequence that never occurs in text, so each line is parsed as a single field.
_NO_SEPARATOR = "\x1c\x1d\x1e\x1f"


def is_data_file() -> Column:
    """Match ``.csv`` files, excluding other delivered files such as notes and failed downloads."""
    return col("file_name").endswith(DATA_SUFFIX)


@dataclass(frozen=True)
class RawDelivery:
    """The files of one source, split into headers and data lines.

    Attributes:
        source: the source definition that the files should conform to.
        files: ``file_name`` and header ``columns`` of every file, including non-data files.
        lines: ``file_name`` and ``line_text`` of the non-blank data lines in the ``.csv`` files.
        hidden: hidden ``.csv`` files, which Spark skips and which are thus missing from ``lines``.
    """

    source: Source
    files: DataFrame
    lines: DataFrame
    hidden: tuple[str, ...] = ()

    @classmethod
    def from_table(cls, archive_df: DataFrame, source: Source) -> RawDelivery:
        """Build a delivery from rows of ``file_name``, ``line_no`` and ``raw_line``.

        Line 0 is the header. Binary lines are decoded with the source's encoding.
        """
        text = col("raw_line")
        if isinstance(archive_df.schema["raw_line"].dataType, BinaryType):
            text = restore_characters(
                decode(text, get_scan_encoding(source.encoding)), source.encoding
            )
        headers_df = archive_df.filter(col("line_no") == 0).select(
            "file_name", text.alias("header")
        )
        files_df = (
            archive_df.select("file_name")
            .distinct()
            .join(headers_df, "file_name", "left")
        )
        lines_df = _repartition_if_small(archive_df).filter(
            is_data_file() & (col("line_no") > 0) & ~is_blank(text)
        )
        return cls(
            source,
            _parse_header_columns(files_df),
            lines_df.select("file_name", text.alias("line_text")),
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, source: Source
    ) -> RawDelivery:
        """Build a delivery by reading a folder recursively, using full paths as file names.

        Non-data files are listed but not opened.
        """
        paths = list_files(spark, folder, suffix="")
        hidden_paths = tuple(
            path for path in paths if path.endswith(DATA_SUFFIX) and is_hidden(path)
        )
        headers_df = read_headers(spark, paths, source.encoding)
        files_df = checkpointed(headers_df.toDF("file_name", "header"))
        text = restore_characters(col("line_text"), source.encoding).alias("line_text")
        lines_df = spark.read.csv(
            folder,
            schema="line_text string",
            sep=_NO_SEPARATOR,
            quote="",
            header=True,
            encoding=get_scan_encoding(source.encoding),
            pathGlobFilter=f"*{DATA_SUFFIX}",
            recursiveFileLookup=True,
        ).select(decode_path(col("_metadata.file_path")).alias("file_name"), text)
        return cls(source, _parse_header_columns(files_df), lines_df, hidden_paths)


def _repartition_if_small(archive_df: DataFrame) -> DataFrame:
    """Repartition a small archive across all cores, since its few row groups limit parallelism.

    An archive with more partitions than cores is returned unchanged to avoid a shuffle.
    """
    n_cores = archive_df.sparkSession.sparkContext.defaultParallelism
    if archive_df.rdd.getNumPartitions() > n_cores:
        return archive_df
    return archive_df.repartition(n_cores, "file_name", "line_no")


def _parse_header_columns(files_df: DataFrame) -> DataFrame:
    return files_df.select("file_name", column_names(col("header")).alias("columns"))
