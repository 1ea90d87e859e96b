"""Streaming ingestion of beneficiary files from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidalens.functions.measures import BAND_COUNTS, has_operator, sum_counts
from vidalens.operators.demographics import aggregate_ages
from vidalens.rules import Rules
from vidalens.sinks.pinned_rules import pin_rules
from vidalens.sinks.versions import VersionedTable
from vidalens.sources.delivery import (
    DATA_SUFFIX,
    list_hidden_files,
    read_files,
    check_no_hidden_files,
)
from vidalens.sources.schemas import BENEFICIARY_FILES, Source, to_ddl
from vidalens.streaming.base import StreamJob, landing_reader

_KEY_SCHEMA = {"file_name": "string", "cd_operadora": "bigint"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


class FileIngest(StreamJob):
    """Appends each new file's typed rows to the ``rows`` table and age band counts to ``counts``.

    The stream carries only the paths of new files. Their contents are loaded by the batch reader,
    which respects each file's header and splits large files across tasks. A hidden data file,
    which the stream would skip, fails the job at startup or on the next batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        root: str,
        rules: Rules,
        source: Source = BENEFICIARY_FILES,
        files_per_batch: int = 1000,
    ) -> None:
        super().__init__(spark, root)
        pin_rules(spark, self.root, rules)
        self._landing = landing
        self._files_per_batch = files_per_batch
        self._rules, self._source = rules, source
        self._rows = VersionedTable(
            spark,
            f"{self.root}/rows",
            to_ddl({"file_name": "string", **source.columns}),
        )
        self._counts = VersionedTable(
            spark,
            f"{self.root}/counts",
            to_ddl({**_KEY_SCHEMA, **dict.fromkeys(BAND_COUNTS, "bigint")}),
        )

    def _refuse_hidden(self) -> None:
        check_no_hidden_files(list_hidden_files(self.spark, self._landing))

    def stream(self) -> DataFrame:
        self._refuse_hidden()
        reader = landing_reader(self.spark, self._files_per_batch).schema(
            _BINARY_FILE_SCHEMA
        )
        files_df = reader.load(
            self._landing, "binaryFile", pathGlobFilter=f"*{DATA_SUFFIX}"
        )
        return files_df.select("path")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._refuse_hidden()
        paths = [row.path for row in batch_df.collect()]
        if not paths:
            return
        self._rows.write(read_files(self.spark, paths, self._source), batch_id)
        ingested_df = self._rows.read([batch_id]).filter(has_operator())
        age_counts_df = aggregate_ages(ingested_df, self._rules, list(_KEY_SCHEMA))
        self._counts.write(age_counts_df.select(*_KEY_SCHEMA, *BAND_COUNTS), batch_id)

    def rows(self) -> DataFrame:
        """Return all rows ingested so far."""
        return self._rows.read_all()

    def read(self) -> DataFrame:
        """Return age band counts per file name and operator."""
        return (
            self._counts.read_all().groupBy(*_KEY_SCHEMA).agg(*sum_counts(*BAND_COUNTS))
        )
