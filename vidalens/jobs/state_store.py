"""A registry partitioned by state, where each delivery overwrites the partitions it contains."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, md5, struct, to_json, when, xxhash64

from vidalens.functions.measures import BAND_COUNTS, has_operator
from vidalens.operators.demographics import aggregate_ages
from vidalens.rules import Rules
from vidalens.sinks.versions import VersionedTable
from vidalens.sources.delivery import read_delivery
from vidalens.sources.schemas import BENEFICIARY_FILES, ENROLMENT_SCHEMA, Source, to_ddl

# The version that holds the initial extract. Deliveries are numbered from 1.
_EXTRACT_VERSION = 0

_QUARANTINE_PARTITION = "set-aside"


def _partition_key() -> Column:
    """Return the partition key for a row's exact ``sg_uf`` value.

    Non-standard values are hashed to avoid directory name collisions: an empty string would
    collide with null and, on case-insensitive file systems, ``sp`` with ``SP``.
    """
    state = col("sg_uf")
    return (
        when(state.isNull(), "none")
        .when(state.rlike(r"\A[A-Z]{2}\z"), state)
        .otherwise(concat(lit("odd-"), md5(state)))
    )


def _is_quarantined() -> Column:
    return col("reloaded") & col("sg_uf").isNull()


class StateStore:
    """The registry with one partition per ``sg_uf`` value, from the latest load containing it.

    Extracts and deliveries arrive grouped by state, so rows are written without a shuffle. For
    input with interleaved states, ``regroup`` adds a rebalance shuffle to avoid many small files;
    a large state is still split across multiple tasks.
    """

    def __init__(self, spark: SparkSession, root: str, regroup: bool = False) -> None:
        self._spark, self._regroup = spark, regroup
        self._table = VersionedTable(
            spark, root, to_ddl({**ENROLMENT_SCHEMA, "reloaded": "boolean"})
        )

    def _write(self, df: DataFrame, version: int) -> None:
        output_df = df.select(
            *(
                col(name).cast(data_type)
                for name, data_type in ENROLMENT_SCHEMA.items()
            ),
            lit(version != _EXTRACT_VERSION).alias("reloaded"),
        ).withColumn(
            "state",
            when(_is_quarantined(), _QUARANTINE_PARTITION).otherwise(_partition_key()),
        )
        if self._regroup:
            output_df = output_df.hint("rebalance", "state")
        self._table.write(output_df, version, partition_by=["state"])

    def create(self, beneficiaries: DataFrame) -> None:
        """Write the initial extract, unless it already exists."""
        self._write(beneficiaries, _EXTRACT_VERSION)

    def reload(self, folder: str, source: Source = BENEFICIARY_FILES) -> None:
        """Atomically overwrite the partition of every state in the delivered files.

        Other partitions are not read. Rows with a null state are quarantined and overwrite nothing.
        """
        version = (self._table.latest() or _EXTRACT_VERSION) + 1
        self._write(read_delivery(self._spark, folder, source), version)

    def read(self) -> DataFrame:
        """Read the registry. ``reloaded`` is true for rows that came from a delivery."""
        return self._table.read_latest_partitions().filter(~_is_quarantined())

    def set_aside(self) -> DataFrame:
        """Return the quarantined (null state) rows from all deliveries.

        Deliveries with the same states and the same quarantined rows are deduplicated.
        """
        content_hash = F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38)"))
        unique_deliveries = {
            (*states, df.agg(content_hash).first()): df
            for states, df in self._table.read_partition_history(
                f"state={_QUARANTINE_PARTITION}"
            )
        }
        return reduce(
            DataFrame.union, unique_deliveries.values(), self.read().limit(0)
        ).select(*ENROLMENT_SCHEMA)

    def band_counts(self, rules: Rules) -> DataFrame:
        """Return age band counts per state and operator."""
        group_keys = ("sg_uf", "cd_operadora", "reloaded")
        valid_df = self.read().filter(has_operator() & col("sg_uf").isNotNull())
        return aggregate_ages(valid_df, rules, group_keys).select(
            *group_keys, *BAND_COUNTS
        )
