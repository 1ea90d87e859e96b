"""Incrementally update indicators from streams of rows or movements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from vidalens.functions.measures import (
    beneficiary_measures,
    contract_measures,
    contract_type,
    alias_columns,
)
from vidalens.jobs.registry_updates import DemographicsView, materialize_extract
from vidalens.operators.contracts import with_numeric_operator_code
from vidalens.operators.indicators import combine_aggregates, build_indicator_records
from vidalens.rules import Rules
from vidalens.sinks.pinned_rules import pin_rules
from vidalens.sinks.versions import VersionedTable, empty_dataframe
from vidalens.streaming.base import RETAINED_SNAPSHOTS, StreamJob

# Each state store partition writes files every batch, and a few suffice for per-operator sums.
STATE_PARTITIONS = 8


def build_streaming_session(spark: SparkSession) -> SparkSession:
    """Create a session with the caller's config and few state partitions, leaving theirs intact."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", STATE_PARTITIONS)
    return session


class IndicatorStream(StreamJob):
    """Maintains the ``indicators`` table, aggregated over all rows received so far.

    State is one row of sums per operator, regardless of input volume. It uses the session's
    shuffle partition count, so read the streams in a session from ``build_streaming_session``.
    """

    output_mode = "complete"

    def __init__(
        self, beneficiaries: DataFrame, plans: DataFrame, root: str, rules: Rules
    ) -> None:
        if rules.distinct_plans:
            raise ValueError(
                "distinct plans do not add up over batches; use the batch job"
            )
        super().__init__(beneficiaries.sparkSession, root)
        pin_rules(self.spark, self.root, rules)
        self._beneficiaries = beneficiaries
        self._plans = plans
        self._rules = rules
        self._tallies = VersionedTable(self.spark, f"{self.root}/tallies")
        self._table = VersionedTable(self.spark, f"{self.root}/indicators")

    def stream(self) -> DataFrame:
        beneficiaries_df = self._beneficiaries.select(
            "cd_operadora", *alias_columns(beneficiary_measures(self._rules))
        )
        measures = {"plan_rows": lit(1), **contract_measures(col("kind"))}
        contracts_df = (
            with_numeric_operator_code(self._plans)
            .withColumn("kind", contract_type(self._rules))
            .select("cd_operadora", *alias_columns(measures))
        )
        return combine_aggregates(beneficiaries_df, contracts_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._tallies.has(batch_id):
            # Spark commits state only once the batch is fully consumed, even on a replay.
            batch_df.count()
        self._tallies.write(batch_df.hint("rebalance"), batch_id)
        self._table.write(
            build_indicator_records(self._tallies.read([batch_id]), self._rules),
            batch_id,
        )
        self._tallies.retire(keep=1)
        self._table.retire(RETAINED_SNAPSHOTS)

    def read(self) -> DataFrame:
        if self._table.latest() is None:
            return build_indicator_records(
                empty_dataframe(self.spark, self.stream().schema), self._rules
            )
        return self._table.read_latest()


class ActiveDemographicsStream(StreamJob):
    """Maintains active member demographics per operator from a stream of movements.

    Each enrolment's latest movement is looked up in the stored log, so data can arrive arbitrarily
    late and the executors hold no state. The log and extract are partitioned by ID range, and a
    batch reads only the partitions it affects.
    """

    def __init__(
        self, extract: DataFrame, movements: DataFrame, root: str, rules: Rules
    ) -> None:
        super().__init__(extract.sparkSession, root)
        self._movements = movements
        extract = materialize_extract(extract, f"{self.root}/extract")
        self._view = DemographicsView(
            extract, self.root, rules.corrected("active_only")
        )
        self._view.create()

    def stream(self) -> DataFrame:
        return self._movements

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._view.refresh(batch_df, RETAINED_SNAPSHOTS)

    def read(self) -> DataFrame:
        return self._view.read()
