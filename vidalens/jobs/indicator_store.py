"""Stored demographic indicators that can be recomputed for a subset of operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from vidalens.functions.measures import BAND_COUNTS, has_operator
from vidalens.operators.demographics import aggregate_ages, with_ratios
from vidalens.rules import Rules
from vidalens.sinks.versions import VersionedTable


def _build_indicator_records(counts: DataFrame, rules: Rules) -> DataFrame:
    counts_with_year = counts.withColumn("data_ano", lit(rules.year))
    return with_ratios(counts_with_year, "cd_operadora", "data_ano")


class IndicatorStore:
    """Table with one record per operator; ``data_ano`` is the reference year last computed.

    Each update writes a new snapshot, so readers see the previous one until the write completes.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = VersionedTable(spark, root)

    def read(self) -> DataFrame:
        return self._table.read_latest()

    def rebuild(self, beneficiaries: DataFrame, rules: Rules) -> None:
        """Overwrite the store with records for all operators that have beneficiaries."""
        self._table.write(
            _build_indicator_records(
                aggregate_ages(beneficiaries.filter(has_operator()), rules), rules
            )
        )

    def upsert(
        self, beneficiaries: DataFrame, operators: DataFrame, rules: Rules
    ) -> None:
        """Upsert records for the listed operators, leaving all others unchanged.

        The codes are bounded by the number of operators, so they are safe to collect and push down
        as a scan filter.
        """
        codes = operators.select("cd_operadora").distinct()
        is_listed = col("cd_operadora").isin(
            [code for (code,) in codes.dropna().collect()]
        )
        filtered_beneficiaries = beneficiaries.filter(is_listed)
        counts = codes.join(
            aggregate_ages(filtered_beneficiaries, rules), "cd_operadora", "left"
        )
        records = _build_indicator_records(counts.fillna(0, BAND_COUNTS), rules)
        if self._table.latest() is not None:
            records = (
                self.read()
                .join(codes, "cd_operadora", "left_anti")
                .unionByName(records)
            )
        self._table.write(records)
