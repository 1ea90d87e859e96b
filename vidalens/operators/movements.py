"""Movements: enrolment change events that may arrive late, duplicated or out of order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    make_dt_interval,
    struct,
    to_date,
    when,
    year,
)

from vidalens.functions.measures import age_in, is_active
from vidalens.operators.beneficiaries import get_latest_enrolments
from vidalens.operators.lookups import lookup_join
from vidalens.rules import MAX_PLAUSIBLE_AGE, Rules
from vidalens.scratch import materialize_as_parquet

DELETION = "EXCLUSAO"
CANCELLATION = "CANCELAMENTO"
ACCEPTED_VERDICT = "ok"

# Sort key for an enrolment's movements: the highest value is the latest.
MOVEMENT_ORDER = ("dt_movimento", "id_movimento")

DAILY_KEYS = ("movement_day", "cd_operadora", "tp_movimento")
DAILY_COUNTS = ("movements", "late")


def is_deletion() -> Column:
    """Return a predicate matching movements that delete an enrolment from the registry."""
    return col("tp_movimento") == DELETION


def get_latest_movements(movements: DataFrame) -> DataFrame:
    """Return the latest movement per enrolment, reducing hot keys before the shuffle."""
    payload_cols = [
        name
        for name in movements.columns
        if name not in ("id_beneficiario", *MOVEMENT_ORDER)
    ]
    return (
        movements.groupBy("id_beneficiario")
        .agg(F.max(struct(*MOVEMENT_ORDER, *payload_cols)).alias("newest"))
        .select("id_beneficiario", "newest.*")
        .select(*movements.columns)
    )


def get_superseding_movements(
    movements: DataFrame,
    applied: DataFrame | None,
    previous_cols: Sequence[str] = (),
    n_movements: int | None = None,
) -> DataFrame:
    """Return each enrolment's latest movement if it is newer than all its ``applied`` movements.

    The ``previous`` struct holds the sort key and ``previous_cols`` of the superseded movement,
    and is null for an enrolment's first movement. ``applied`` is filtered to the enrolments in the
    batch before aggregation, so a small batch does not shuffle the full history. ``applied`` is
    None for the first batch. Pass ``n_movements`` to avoid counting the batch.
    """
    candidates = get_latest_movements(movements)
    previous_struct = struct(*MOVEMENT_ORDER, *previous_cols)
    if applied is None:
        previous_type = movements.select(previous_struct).schema[0].dataType
        return candidates.withColumn("previous", lit(None).cast(previous_type))
    changed_ids = movements.select("id_beneficiario")
    previous = (
        lookup_join(
            applied, changed_ids, ["id_beneficiario"], "left_semi", n_keys=n_movements
        )
        .groupBy("id_beneficiario")
        .agg(F.max(previous_struct).alias("previous"))
    )
    is_newer = struct(*MOVEMENT_ORDER) > struct(
        *(f"previous.{name}" for name in MOVEMENT_ORDER)
    )
    return candidates.join(previous, "id_beneficiario", "left").filter(
        col("previous").isNull() | is_newer
    )


def apply_movements(registry: DataFrame, movements: DataFrame) -> DataFrame:
    """Apply movements to the registry as upserts and deletes, keeping the registry's columns.

    All rows of a changed enrolment are replaced by its latest movement, or dropped if that is a
    deletion. Other rows are left unchanged, including duplicates.
    """
    changed_ids = movements.select("id_beneficiario")
    unchanged = lookup_join(
        registry, changed_ids, ["id_beneficiario"], "left_anti", few_match=True
    )
    required_cols = dict.fromkeys([*registry.columns, *MOVEMENT_ORDER, "tp_movimento"])
    upserts = get_latest_movements(movements.select(*required_cols)).filter(
        ~is_deletion()
    )
    return unchanged.select(*registry.columns).unionByName(
        upserts.select(*registry.columns)
    )


def count_transfers(
    extract: DataFrame, movements: DataFrame, rules: Rules
) -> DataFrame:
    """Count total and elderly enrolment transfers per ``from_operator`` and ``to_operator``.

    Each enrolment's latest row in the extract is compared with its latest movement, which also
    supplies the age. The extract is filtered to changed enrolments before deduplication.
    """
    required_cols = (
        "id_beneficiario",
        *MOVEMENT_ORDER,
        "tp_movimento",
        "cd_operadora",
        "dt_nascimento",
    )
    latest_movements = materialize_as_parquet(
        get_latest_movements(movements.select(*required_cols))
        .filter(~is_deletion())
        .select(
            "id_beneficiario", col("cd_operadora").alias("to_operator"), "dt_nascimento"
        )
    )
    changed_enrolments = lookup_join(
        extract, latest_movements, ["id_beneficiario"], "left_semi"
    )
    is_elderly = age_in(rules.year) >= rules.applied_bands.elderly_min
    return (
        get_latest_enrolments(changed_enrolments)
        .select("id_beneficiario", col("cd_operadora").alias("from_operator"))
        .join(latest_movements, "id_beneficiario")
        .filter(col("from_operator") != col("to_operator"))
        .groupBy("from_operator", "to_operator")
        .agg(count("*").alias("enrolments"), count_if(is_elderly).alias("p60"))
    )


def with_verdict(movements: DataFrame, operator_register: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with ``ok`` or the first validation rule the movement fails.

    Deletions carry only an id and are always accepted.
    """
    registered_operators = operator_register.select(
        "cd_operadora", lit(True).alias("registered")
    )
    age = age_in(year("dt_movimento"))
    verdict = (
        when(is_deletion(), ACCEPTED_VERDICT)
        .when(col("registered").isNull(), "unknown_operator")
        .when(age.isNull() | ~age.between(0, MAX_PLAUSIBLE_AGE), "birth_year")
        .when((col("tp_movimento") == CANCELLATION) & is_active(), "missing_reason")
        .otherwise(ACCEPTED_VERDICT)
    )
    return movements.join(registered_operators, "cd_operadora", "left").select(
        *movements.columns, verdict.alias("verdict")
    )


def count_daily_movements(
    movements: DataFrame, late_after_hours: int = 24
) -> DataFrame:
    """Count total and late-arriving movements per event date, operator and movement type."""
    deadline = col("dt_movimento") + make_dt_interval(hours=lit(late_after_hours))
    is_late = col("dt_carga") > deadline
    return (
        movements.withColumn("movement_day", to_date("dt_movimento"))
        .groupBy(*DAILY_KEYS)
        .agg(count("*").alias("movements"), count_if(is_late).alias("late"))
    )
