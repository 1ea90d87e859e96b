"""Enrolment history as a type 2 slowly changing dimension (SCD2) with daily granularity.

``valid_from`` is inclusive and null for an initial version from the extract; ``valid_to`` is
exclusive and null for a current version.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, row_number, struct, to_date, when

from vidalens.operators.lookups import lookup_join
from vidalens.operators.movements import MOVEMENT_ORDER, is_deletion

# Columns used by the age indicators. A movement that changes none of them creates no new version.
TRACKED_COLUMNS = (
    "cd_operadora",
    "tp_sexo",
    "dt_nascimento",
    "cd_bene_motiv_cancelamento",
)


def build_initial_versions(extract: DataFrame) -> DataFrame:
    """Build one current version per enrolment from its most recently loaded row.

    Ties are broken by the greatest ``TRACKED_COLUMNS`` values.
    """
    null_date = lit(None).cast("date")
    return (
        extract.groupBy("id_beneficiario")
        .agg(F.max(struct("dt_carga", *TRACKED_COLUMNS)).alias("latest"))
        .select(
            "id_beneficiario",
            lit(1).alias("version_no"),
            null_date.alias("valid_from"),
            null_date.alias("valid_to"),
            *(f"latest.{name}" for name in TRACKED_COLUMNS),
        )
    )


def get_latest_daily_movements(movements: DataFrame) -> DataFrame:
    """Return the latest movement per enrolment and day.

    Partial aggregation reduces enrolments with many movements before the shuffle.
    """
    return (
        movements.groupBy("id_beneficiario", to_date("dt_movimento"))
        .agg(
            F.max(struct(*MOVEMENT_ORDER, "tp_movimento", *TRACKED_COLUMNS)).alias(
                "last"
            )
        )
        .select("id_beneficiario", "last.*")
    )


def _build_versions(states: DataFrame) -> DataFrame:
    """Build versions from each enrolment's ``state`` changes, ordered by ``valid_from``.

    A null ``state`` marks a deletion. There is at most one state per day, so window partitions
    are bounded by the number of days rather than the number of movements.
    """
    window = Window.partitionBy("id_beneficiario").orderBy("valid_from")
    return (
        states.withColumn(
            "changed", ~col("state").eqNullSafe(lag("state").over(window))
        )
        .filter("changed")
        .withColumn("valid_to", lead("valid_from").over(window))
        .filter(col("state").isNotNull())
        .withColumn("version_no", row_number().over(window))
        .select("id_beneficiario", "version_no", "valid_from", "valid_to", "state.*")
    )


def rebuild_history(
    history: DataFrame, movements: DataFrame, affected_ids: DataFrame
) -> DataFrame:
    """Return the history with the versions of ``affected_ids`` rebuilt from all their movements.

    A late-arriving movement can split or merge earlier versions, so these enrolments are replayed
    from their initial version in the extract. The others are copied without being sorted.
    """
    keys = ["id_beneficiario"]
    state = struct(*TRACKED_COLUMNS)
    initial_versions = lookup_join(
        history.filter(col("valid_from").isNull()), affected_ids, keys, "left_semi"
    )
    daily_movements = get_latest_daily_movements(
        lookup_join(movements, affected_ids, keys, "left_semi")
    )
    states = initial_versions.select(*keys, "valid_from", state.alias("state")).union(
        daily_movements.select(
            *keys, to_date("dt_movimento"), when(~is_deletion(), state)
        )
    )
    return lookup_join(history, affected_ids, keys, "left_anti").unionByName(
        _build_versions(states)
    )


def as_of(history: DataFrame, day: date) -> DataFrame:
    """Return a point-in-time snapshot with one row per enrolment existing at the end of ``day``."""
    has_started = col("valid_from").isNull() | (col("valid_from") <= day)
    not_ended = col("valid_to").isNull() | (col("valid_to") > day)
    return history.filter(has_started & not_ended).select(
        "id_beneficiario", *TRACKED_COLUMNS
    )
