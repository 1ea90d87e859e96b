"""Ingestion jobs: load, audit, diff and validate deliveries."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, substring_index, when

from vidalens.operators.delivery_checks import (
    audit_files,
    validate_lines,
    infer_types,
    infer_source_schema,
)
from vidalens.operators.inferred_tables import unpivot_to_cells, with_header_metadata
from vidalens.operators.link_changes import diff_links
from vidalens.sinks.versions import VersionedTable, publish
from vidalens.sources.delivery import read_delivery
from vidalens.sources.lines import RawDelivery
from vidalens.sources.schemas import PLAN_FILES, SOURCES, Source, to_ddl

PASSED, QUARANTINED = "passed", "quarantined"


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def read_inferred(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    """Read all delivered columns, inferring the narrowest type of each from a full initial scan."""
    inferred_source = infer_source_schema(
        RawDelivery.from_folder(spark, folder, source)
    )
    return with_header_metadata(
        read_delivery(spark, folder, inferred_source), inferred_source
    )


def ingest(
    spark: SparkSession, folder: str, source: Source, output: str, infer: bool = False
) -> DataFrame:
    """Load a folder of delivered files into a typed table, replacing any previous output.

    Uses the source's declared schema by default. With ``infer``, loads all delivered columns and
    infers their types, which costs a second pass over the files.
    """
    reader = read_inferred if infer else read_delivery
    return publish(reader(spark, folder, source), output)


def ingest_inferred(
    spark: SparkSession, folders: Iterable[tuple[str, Source]], registry_root: str
) -> DataFrame:
    """Load each source's folder into its table under ``registry_root``, with an inferred schema.

    Reports can then run on that registry. Returns the written tables unpivoted to cells.
    """
    return _union_by_name(
        unpivot_to_cells(
            ingest(
                spark, folder, source, f"{registry_root}/{source.table}", infer=True
            ),
            source,
        )
        for folder, source in folders
    )


def compare_plans(
    stored_df: DataFrame, folder: str, output: str, source: Source = PLAN_FILES
) -> DataFrame:
    """Publish and return the link diff between the stored table and a folder of plan files."""
    return publish(
        diff_links(stored_df, read_delivery(stored_df.sparkSession, folder, source)),
        output,
    )


def audit_deliveries(deliveries: Sequence[RawDelivery], output: str) -> DataFrame:
    """Publish and return the per-file audit report for the deliveries."""
    return publish(_union_by_name(map(audit_files, deliveries)), output)


def infer_column_types(deliveries: Sequence[RawDelivery]) -> DataFrame:
    """Infer the narrowest type that fits each column of the deliveries."""
    return _union_by_name(map(infer_types, deliveries))


class ValidationOutput:
    """Reader for a validation output folder, where each data line has passed or is quarantined.

    Each source has one table partitioned by ``outcome``, so every line is parsed once and written
    to exactly one of the two partitions. Line counts are stored in the ``report`` table.
    """

    def __init__(
        self, spark: SparkSession, root: str, sources: Sequence[Source] = SOURCES
    ) -> None:
        self._spark = spark
        self._root = root
        self._sources = sources

    def _lines(self, source: Source) -> DataFrame:
        metadata_columns = dict.fromkeys(
            ("file_name", "line_text", "reason", "outcome"), "string"
        )
        schema = to_ddl({**source.columns, **metadata_columns})
        return VersionedTable(
            self._spark, f"{self._root}/{source.name}", schema
        ).read_latest()

    def passed(self, source: Source) -> DataFrame:
        """Return a source's valid lines, typed as ``ingest`` would load them."""
        base_name = substring_index("file_name", "/", -1).alias("file_name")
        valid_df = self._lines(source).filter(col("outcome") == PASSED)
        return valid_df.select(base_name, *source.columns)

    def quarantined(self) -> DataFrame:
        """Return ``source``, ``file_name``, ``line_text`` and ``reason`` for each invalid line."""
        return _union_by_name(
            self._lines(source)
            .filter(col("outcome") == QUARANTINED)
            .select(
                lit(source.name).alias("source"), "file_name", "line_text", "reason"
            )
            for source in self._sources
        )

    def report(self) -> DataFrame:
        """Return ``lines_read``, ``lines_passed`` and ``lines_quarantined`` per ``source``."""
        return _union_by_name(
            self._lines(source).agg(
                lit(source.name).alias("source"),
                count("*").alias("lines_read"),
                count_if(col("outcome") == PASSED).alias("lines_passed"),
                count_if(col("outcome") == QUARANTINED).alias("lines_quarantined"),
            )
            for source in self._sources
        )


def validate_deliveries(
    deliveries: Sequence[RawDelivery], output: str
) -> ValidationOutput:
    """Validate every data line and publish the ``ValidationOutput``, replacing any previous one."""
    is_invalid = col("reason").isNotNull()
    routing_columns = {
        "line_text": when(is_invalid, col("line_text")),
        "outcome": when(is_invalid, QUARANTINED).otherwise(PASSED),
    }
    for delivery in deliveries:
        lines_df = validate_lines(delivery).withColumns(routing_columns)
        publish(lines_df, f"{output}/{delivery.source.name}", partition_by=["outcome"])
    spark = deliveries[0].lines.sparkSession
    result = ValidationOutput(
        spark, output, [delivery.source for delivery in deliveries]
    )
    publish(result.report(), f"{output}/report")
    return result
