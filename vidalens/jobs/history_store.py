"""Versioned history of all enrolments, used to recompute indicators as of any past date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vidalens.jobs.registry_updates import EXTRACT_VERSION
from vidalens.operators.history import (
    as_of,
    get_latest_daily_movements,
    rebuild_history,
    build_initial_versions,
)
from vidalens.scratch import materialize_as_parquet
from vidalens.sinks.versions import VersionedTable


class HistoryStore:
    """Enrolment history table, with a log of the latest movement per enrolment and day.

    Each snapshot is versioned by the last log batch it includes, so a merge interrupted between
    the log and snapshot writes is completed by the next merge. A new extract needs a new ``root``.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._snapshots = VersionedTable(spark, f"{root}/history")
        self._log = VersionedTable(spark, f"{root}/movements")

    def create(self, extract: DataFrame) -> None:
        """Write the initial version of each enrolment in the extract, unless already written."""
        self._snapshots.write(build_initial_versions(extract), EXTRACT_VERSION)

    def merge(self, movements: DataFrame) -> None:
        """Merge a full or partial movement feed, handling late and replayed movements."""
        new_movements = get_latest_daily_movements(movements)
        if (last_batch_id := self._log.latest()) is not None:
            new_movements = new_movements.join(
                self._log.read_all(), "id_movimento", "left_anti"
            )
        batch_id = self._log.write(
            new_movements, (last_batch_id or EXTRACT_VERSION) + 1
        )
        history = self.read()
        snapshot_version = self._snapshots.latest()
        pending = self._log.read(range(snapshot_version + 1, batch_id + 1))
        if not pending.isEmpty():
            affected_ids = materialize_as_parquet(
                pending.select("id_beneficiario").distinct()
            )
            self._snapshots.write(
                rebuild_history(history, self._log.read_all(), affected_ids), batch_id
            )

    def read(self) -> DataFrame:
        """Read all enrolment versions as of the last completed merge, using a plain table scan."""
        return self._snapshots.read_latest()

    def as_of(self, day: date) -> DataFrame:
        """Return the registry at the end of ``day``, with the columns the age indicators need."""
        return as_of(self.read(), day)
