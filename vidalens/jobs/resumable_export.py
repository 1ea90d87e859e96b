"""A work list export that can resume after an interrupted run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, md5, struct, to_json

from vidalens.files import Files, escape_glob
from vidalens.functions.measures import BAND_COUNTS, CONTRACT_COUNTS
from vidalens.operators.indicators import aggregate_by_operator
from vidalens.rules import Rules
from vidalens.scratch import checkpointed
from vidalens.sinks.named_files import write_record_files
from vidalens.sinks.pinned_rules import pin_rules
from vidalens.sources.schemas import OPERATOR_LIST_SCHEMA, to_ddl

_COUNT_COLUMNS = (*BAND_COUNTS, *CONTRACT_COUNTS)
_ENTRY_SCHEMA = {
    **OPERATOR_LIST_SCHEMA,
    "saved_by_run": "int",
    **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
}
_ENTRY_FILE_PREFIX = "entry_"


def _checksum() -> Column:
    return md5(to_json(struct(*_ENTRY_SCHEMA)))


class ResumableExport:
    """Exports counts to one ``entry_<pos>.csv`` file per work list entry.

    Progress is tracked only by the output files. Each ends with a checksum of its values, so a
    truncated or corrupt file is treated as incomplete.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.folder = folder.rstrip("/")
        Files(spark, folder).make_folder(folder)

    def path(self, position: int) -> str:
        """Return the file path for the entry at ``position``."""
        return f"{self.folder}/{_ENTRY_FILE_PREFIX}{position}.csv"

    def read(self) -> DataFrame:
        """Read the completed records, each with the number of the run that wrote it."""
        records_df = self._spark.read.option("ignoreCorruptFiles", "true").csv(
            escape_glob(self.folder),
            schema=to_ddl({**_ENTRY_SCHEMA, "checksum": "string"}),
            header=True,
            pathGlobFilter=f"{_ENTRY_FILE_PREFIX}*.csv",
        )
        return records_df.filter(col("checksum") == _checksum()).drop("checksum")

    def run(
        self,
        beneficiaries: DataFrame,
        plans: DataFrame,
        operators: DataFrame,
        rules: Rules | None = None,
        run_number: int | None = None,
    ) -> int:
        """Export the entries that have no completed record and return how many were written.

        The registry is not read if nothing is pending. Runs are numbered from 1 by default and
        must all use the same rules.
        """
        rules = rules or Rules()
        pin_rules(self._spark, self.folder, rules)
        completed_df = self.read()
        entries_df = operators.select(*OPERATOR_LIST_SCHEMA)
        pending_df = checkpointed(
            entries_df.join(completed_df, list(OPERATOR_LIST_SCHEMA), "left_anti")
        )
        n_pending = pending_df.count()
        if not n_pending:
            return 0
        if run_number is None:
            run_number = (completed_df.agg(F.max("saved_by_run")).first()[0] or 0) + 1
        counts_df = aggregate_by_operator(beneficiaries, plans, rules)
        records_df = (
            pending_df.join(counts_df, "cd_operadora", "left")
            .fillna(0, _COUNT_COLUMNS)
            .withColumn("saved_by_run", lit(run_number))
        )
        write_record_files(
            records_df,
            self.folder,
            concat(lit(_ENTRY_FILE_PREFIX), col("pos").cast("string")),
            *map(col, _ENTRY_SCHEMA),
            _checksum().alias("checksum"),
        )
        return n_pending
