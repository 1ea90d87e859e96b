"""Count and validate each movement exactly once, even if it is redelivered or arrives late.

A watermark would evict old IDs, and deduplicating without one would grow executor state without
bound. Instead, IDs are deduplicated against the tables already written.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from vidalens.functions.measures import sum_counts
from vidalens.operators.lookups import lookup_join
from vidalens.operators.movements import (
    ACCEPTED_VERDICT,
    DAILY_COUNTS,
    DAILY_KEYS,
    count_daily_movements,
    with_verdict,
)
from vidalens.sinks.versions import VersionedTable
from vidalens.streaming.base import RETAINED_SNAPSHOTS, StreamJob


def find_redelivered_ids(
    batch_df: DataFrame, tables: Sequence[VersionedTable]
) -> DataFrame:
    """Return the batch's movement IDs that already exist in any of the tables.

    IDs are assigned in arrival order, so filtering on the batch's ID range lets Parquet skip old
    files. The remaining stored IDs are semi-joined with the batch's IDs without being shuffled.
    """
    movement_id = col("id_movimento")
    incoming_ids_df = batch_df.select(movement_id)
    stored_id_dfs = [
        table.read_all().select(movement_id) for table in tables if table.versions()
    ]
    if not stored_id_dfs:
        return incoming_ids_df.limit(0)
    in_range = movement_id.between(
        *incoming_ids_df.agg(F.min(movement_id), F.max(movement_id)).first()
    )
    candidate_ids_df = reduce(DataFrame.union, stored_id_dfs).filter(in_range)
    return lookup_join(
        candidate_ids_df, incoming_ids_df.distinct(), ["id_movimento"], "left_semi"
    )


def _deduplicate_movements(
    movements: DataFrame, excluded_ids_df: DataFrame
) -> DataFrame:
    new_movements_df = movements.distinct().join(
        excluded_ids_df, "id_movimento", "left_anti"
    )
    return new_movements_df.select(*movements.columns)


class DailyMovementsStream(StreamJob):
    """Maintains daily movement counts in ``days``; late movements count toward their event date."""

    def __init__(self, movements: DataFrame, root: str) -> None:
        super().__init__(movements.sparkSession, root)
        self._movements = movements.select(
            "id_movimento", "tp_movimento", "dt_movimento", "cd_operadora", "dt_carga"
        )
        self._counted = VersionedTable(
            self.spark, f"{self.root}/counted", self._movements.schema
        )
        self._days = VersionedTable(
            self.spark, f"{self.root}/days", count_daily_movements(movements).schema
        )

    def stream(self) -> DataFrame:
        return self._movements

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counted.write(
            _deduplicate_movements(
                batch_df, find_redelivered_ids(batch_df, [self._counted])
            ),
            batch_id,
        )
        daily_counts_df = self.read().unionByName(
            count_daily_movements(self._counted.read([batch_id]))
        )
        self._days.write(
            daily_counts_df.groupBy(*DAILY_KEYS).agg(*sum_counts(*DAILY_COUNTS)),
            batch_id,
        )
        self._days.retire(RETAINED_SNAPSHOTS)

    def read(self) -> DataFrame:
        return self._days.read_latest()


class MovementValidationStream(StreamJob):
    """Appends each movement and its verdict to the ``accepted`` or ``quarantine`` table."""

    def __init__(self, movements: DataFrame, register: DataFrame, root: str) -> None:
        super().__init__(movements.sparkSession, root)
        self._movements = movements
        self._register = register
        schema = with_verdict(movements, register).schema
        self._accepted = VersionedTable(self.spark, f"{self.root}/accepted", schema)
        self._quarantine = VersionedTable(self.spark, f"{self.root}/quarantine", schema)

    def stream(self) -> DataFrame:
        return self._movements

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Quarantine invalid movements, then accept the new ones not in the written quarantine.

        This keeps each movement in exactly one table even if the register changes before a restart.
        """
        seen_ids_df = find_redelivered_ids(batch_df, [self._accepted, self._quarantine])
        invalid_df = with_verdict(batch_df, self._register).filter(
            col("verdict") != ACCEPTED_VERDICT
        )
        self._quarantine.write(
            _deduplicate_movements(invalid_df, seen_ids_df), batch_id
        )
        quarantined_ids_df = self._quarantine.read([batch_id]).select("id_movimento")
        accepted_df = _deduplicate_movements(
            batch_df, seen_ids_df.union(quarantined_ids_df)
        )
        self._accepted.write(
            accepted_df.withColumn("verdict", lit(ACCEPTED_VERDICT)), batch_id
        )

    def accepted(self) -> DataFrame:
        """Return the movements that passed all validation rules."""
        return self._accepted.read_all()

    def quarantined(self) -> DataFrame:
        """Return the invalid movements, each with its first failed rule as ``verdict``."""
        return self._quarantine.read_all()

    def read(self) -> DataFrame:
        """Return the union of accepted and quarantined movements."""
        return self.accepted().unionByName(self.quarantined())
