"""Incrementally update a stored registry and its aggregates from a change feed of movements.

Each batch appends to a log only the movements that supersede those already applied. The merged
registry and the aggregate deltas are derived from that log.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, stack, to_date, trunc, try_divide

from vidalens.functions.measures import (
    BAND_COUNTS,
    beneficiary_measures,
    has_operator,
    is_active,
    alias_columns,
    percent,
    sum_counts,
)
from vidalens.operators.beneficiaries import filter_by_rules
from vidalens.operators.demographics import aggregate_ages, with_ratios
from vidalens.operators.id_blocks import (
    SMALL_ROW_GROUPS,
    cluster_by_id_block,
    build_block_filter,
    with_id_block,
)
from vidalens.operators.lookups import lookup_join
from vidalens.operators.movements import (
    MOVEMENT_ORDER,
    apply_movements,
    is_deletion,
    get_latest_movements,
    get_superseding_movements,
)
from vidalens.rules import Rules
from vidalens.scratch import materialize_as_parquet
from vidalens.sinks.pinned_rules import pin_rules
from vidalens.sinks.versions import VersionedTable

# The registry version before any batch is applied. Batches are numbered from 1.
EXTRACT_VERSION = 0

# Minimum number of batches in a compacted segment; a power of two. Compaction shuffles the rows
# twice, which costs more than reading a few batches directly.
COMPACTION_BATCHES = 8

# Columns that determine an enrolment's contribution to the demographic measures.
_MEASURE_INPUT_COLUMNS = ("cd_operadora", "dt_nascimento", "cd_bene_motiv_cancelamento")


def monthly_batches(movements: DataFrame) -> Iterator[DataFrame]:
    """Yield one batch of movements per arrival month, oldest first. The feed is scanned once."""
    with_month_df = movements.withColumn(
        "arrival_month", trunc(to_date("dt_carga"), "month")
    )
    partitioned_df = materialize_as_parquet(
        with_month_df, partition_by=["arrival_month"]
    )
    for (month,) in sorted(partitioned_df.select("arrival_month").distinct().collect()):
        yield partitioned_df.filter(col("arrival_month") == month).drop("arrival_month")


class MovementLog:
    """Change log of the movements in each batch that became the latest for their enrolment.

    Each row's ``previous`` struct holds the ``tracked_columns`` of the movement it superseded.
    Deletions remain as tombstones, so a late-arriving older movement cannot restore a deleted id.

    To avoid scanning every earlier batch, the log is compacted into segments that follow the bits
    of a binary counter: segment 24 holds each enrolment's latest movement from batches 17 to 24,
    and segment 16 from batches 1 to 16. A new batch reads only its own id blocks from these few
    segments and the batches after them.
    """

    def __init__(
        self, spark: SparkSession, root: str, tracked_columns: Sequence[str] = ()
    ) -> None:
        self._table = VersionedTable(spark, root)
        self._summaries = VersionedTable(spark, f"{root}_summaries")
        self._remembered = tracked_columns

    def version(self) -> int:
        """Return the latest batch number."""
        return self._table.latest() or EXTRACT_VERSION

    def since(self, version: int) -> DataFrame | None:
        """Return the movements logged after ``version``, or None if there are no newer batches."""
        newer_versions = [v for v in self._table.versions() if v > version]
        return self._table.read(newer_versions) if newer_versions else None

    def merge(self, movements: DataFrame) -> None:
        """Append a batch to the log. Duplicates, stale movements and replays add no rows."""
        version = self.version()
        applied_df = None
        n_movements = None
        if version > EXTRACT_VERSION:
            block_filter, n_movements = build_block_filter(movements)
            applied_df = reduce(
                DataFrame.union, self._covering(EXTRACT_VERSION, version)
            ).filter(block_filter)
        superseding_df = get_superseding_movements(
            movements, applied_df, self._remembered, n_movements
        )
        self._table.write(
            cluster_by_id_block(superseding_df), version + 1, **SMALL_ROW_GROUPS
        )

    def _covering(self, start: int, end: int) -> Iterator[DataFrame]:
        """Yield the segments covering batches ``start`` (exclusive) to ``end`` (inclusive)."""
        while end > start:
            yield self._summary(end)
            end &= end - 1

    def _summary(self, end: int) -> DataFrame:
        """Read the segment ending at batch ``end``, compacting it on first use if long enough."""
        columns = ("id_beneficiario", *MOVEMENT_ORDER, *self._remembered, "id_block")
        start = end & end - 1
        if end - start < COMPACTION_BATCHES:
            return self._table.read(range(start + 1, end + 1)).select(*columns)
        if not self._summaries.has(end):
            batch_df = self._table.read([end]).select(*columns)
            segment_df = reduce(
                DataFrame.union, self._covering(start, end - 1), batch_df
            )
            self._summaries.write(
                cluster_by_id_block(get_latest_movements(segment_df)),
                end,
                **SMALL_ROW_GROUPS,
            )
        return self._summaries.read([end])


class RegistryStore:
    """The stored registry table and the log of movements merged into it.

    ``id_movimento`` identifies the movement that produced each row, and is null for extract rows.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._snapshots = VersionedTable(spark, f"{root}/registry")
        self._log = MovementLog(spark, f"{root}/movements")

    def create(self, extract: DataFrame) -> None:
        """Write the extract as the initial snapshot, unless it already exists."""
        initial_df = extract.withColumn("id_movimento", lit(None).cast("bigint"))
        self._snapshots.write(initial_df, EXTRACT_VERSION)

    def merge(self, *batches: DataFrame) -> None:
        """Apply the batches in order and write a single merged snapshot.

        Also applies any batches that an interrupted run logged but did not merge.
        """
        for batch in batches:
            self._log.merge(batch)
        if (
            pending_df := self._log.since(self._snapshots.latest() or EXTRACT_VERSION)
        ) is not None:
            self._snapshots.write(
                apply_movements(self.read(), pending_df), self._log.version()
            )

    def merge_by_month(self, movements: DataFrame) -> None:
        """Apply a feed as one batch per arrival month."""
        self.merge(*monthly_batches(movements))

    def read(self) -> DataFrame:
        """Read the snapshot from the last completed merge with a plain table scan."""
        return self._snapshots.read_latest()


def materialize_extract(extract: DataFrame, root: str) -> DataFrame:
    """Write the extract columns that ``DemographicsView`` needs once, clustered for data skipping.

    Cancelled rows are clustered separately so that a view of active members can skip them.
    """
    table = VersionedTable(extract.sparkSession, root)
    clustered_df = cluster_by_id_block(
        extract.select("id_beneficiario", *_MEASURE_INPUT_COLUMNS), last=~is_active()
    )
    return table.read([table.write(clustered_df, EXTRACT_VERSION, **SMALL_ROW_GROUPS)])


class DemographicsView:
    """Materialized view of an extract's per-operator demographics, refreshed from movements.

    A refresh subtracts the old contributions of the changed enrolments and adds their new ones.
    Each snapshot carries the log version it includes, so a refresh interrupted after logging its
    batch is completed by the next one. A new extract needs a new ``root``.
    """

    def __init__(self, extract: DataFrame, root: str, rules: Rules) -> None:
        members_df = with_id_block(filter_by_rules(extract, rules))
        self._extract = members_df.select(
            "id_beneficiario", *_MEASURE_INPUT_COLUMNS, "id_block"
        )
        self._rules = rules
        spark = extract.sparkSession
        pin_rules(spark, root, rules)
        self._initial = VersionedTable(spark, f"{root}/extract_figures")
        self._current = VersionedTable(spark, f"{root}/figures")
        self._log = MovementLog(
            spark, f"{root}/movements", ("tp_movimento", *_MEASURE_INPUT_COLUMNS)
        )

    def create(self) -> None:
        """Aggregate the extract into the initial snapshot, unless it already exists."""
        if not self._initial.has(EXTRACT_VERSION):
            self._initial.write(
                self._figures(aggregate_ages(self._extract, self._rules)),
                EXTRACT_VERSION,
            )

    def refresh(self, movements: DataFrame, keep_snapshots: int = 10) -> None:
        """Incrementally apply a batch of movements to the stored aggregates."""
        snapshot_version = self._current.latest() or EXTRACT_VERSION
        snapshot_df = self.read()
        self._log.merge(
            movements.select(
                "id_beneficiario",
                *_MEASURE_INPUT_COLUMNS,
                *MOVEMENT_ORDER,
                "tp_movimento",
            )
        )
        measures = beneficiary_measures(self._rules, weight=col("sign"))
        changes_df = self._signed_changes(self._log.since(snapshot_version))
        deltas_df = changes_df.select("cd_operadora", *alias_columns(measures))
        counts_df = (
            snapshot_df.unionByName(deltas_df, allowMissingColumns=True)
            .groupBy("cd_operadora")
            .agg(*sum_counts(*BAND_COUNTS))
        )
        self._current.write(self._figures(counts_df), self._log.version())
        self._current.retire(keep_snapshots)

    def read(self) -> DataFrame:
        """Return band counts and demographic indicators for each operator with a positive total."""
        return (
            self._initial if self._current.latest() is None else self._current
        ).read_latest()

    def drift(self) -> DataFrame:
        """Return each operator's current counts and change in elderly share since the extract."""
        baseline_df = self._initial.read_latest().select(
            "cd_operadora",
            col("total").alias("total_before"),
            col("idosos").alias("idosos_before"),
        )
        count_columns = ["total_before", *BAND_COUNTS]
        elderly_share = percent("p60", "total")
        return (
            baseline_df.join(self.read(), "cd_operadora", "full")
            .fillna(0, count_columns)
            .select(
                "cd_operadora",
                *count_columns,
                "idosos_before",
                elderly_share.alias("idosos"),
                try_divide(elderly_share - col("idosos_before"), "idosos_before").alias(
                    "delta_rel"
                ),
            )
        )

    @staticmethod
    def _figures(counts_df: DataFrame) -> DataFrame:
        return with_ratios(
            counts_df.filter(has_operator() & (col("total") > 0)), "cd_operadora"
        )

    def _signed_changes(self, log_df: DataFrame) -> DataFrame:
        """Return the registry rows retracted (``sign`` -1) or inserted (1) by logged movements.

        An enrolment's first movement retracts its extract rows. Each later movement retracts the
        previous one.
        """
        first_change_ids = log_df.filter(col("previous").isNull()).select(
            "id_beneficiario"
        )
        block_filter, n_ids = build_block_filter(first_change_ids)
        pruned_df = self._extract.filter(block_filter)
        retracted_df = lookup_join(
            pruned_df,
            first_change_ids,
            ["id_beneficiario"],
            "left_semi",
            n_keys=n_ids,
            few_match=True,
        )
        columns = ("tp_movimento", *_MEASURE_INPUT_COLUMNS)
        preimage = (lit(-1), *(f"previous.{name}" for name in columns))
        postimage = (lit(1), *columns)
        changes_df = log_df.select(
            stack(lit(2), *preimage, *postimage).alias("sign", *columns)
        )
        return retracted_df.select(
            *_MEASURE_INPUT_COLUMNS, lit(-1).alias("sign")
        ).union(
            changes_df.filter(~is_deletion()).select(*_MEASURE_INPUT_COLUMNS, "sign")
        )
