"""Registry measures and the ratios derived from them.

Every measure is an additive per-row value, so one definition serves batch aggregations, rollups,
streams and signed deltas. This also avoids key skew: partial aggregation reduces each task's rows
to one per group before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    lit,
    try_divide,
    when,
)

from vidalens.functions.text import folded
from vidalens.rules import AgeBands, ContractLabels, Rules

BAND_COUNTS = ("total", "p15", "p60", "p1559")
AGE_SUMS = ("known_ages", "age_sum")
CONTRACT_COUNTS = tuple(ContractLabels().by_column())
DEMOGRAPHIC_RATIOS = ("idosos", "razao_dependencia", "indice_envelhecimento")


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null on division by zero.

    Dividing before multiplying gives equal fractions identical floating-point results.
    """
    return try_divide(numerator, denominator) * 100


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in a ``select``."""
    return [column.alias(name) for name, column in columns.items()]


def sum_measures(measures: Mapping[str, Column]) -> list[Column]:
    """Build a sum aggregate for each per-row measure."""
    return [F.sum(measure).alias(name) for name, measure in measures.items()]


def conditional_counts(
    conditions: Mapping[str, Column], weight: Column
) -> list[Column]:
    """Build aggregates that sum ``weight`` over the rows matching each condition."""
    return sum_measures(
        {name: when(cond, weight).otherwise(0) for name, cond in conditions.items()}
    )


def sum_counts(*names: str) -> list[Column]:
    """Build sum aggregates for existing count columns, replacing null sums with 0."""
    zero = lit(0)
    return [coalesce(F.sum(name), zero).alias(name) for name in names]


def is_active() -> Column:
    """Check that the cancellation reason is null. A blank reason still counts as cancelled."""
    return col("cd_bene_motiv_cancelamento").isNull()


def has_operator() -> Column:
    """Check that the operator code is not null."""
    return col("cd_operadora").isNotNull()


def age_in(year: int | Column) -> Column:
    """Return the age in ``year``, negative for later births. Uses bigint to avoid overflow."""
    return lit(year).cast("bigint") - col("dt_nascimento")


def age_measures(
    age: Column, bands: AgeBands, weight: Column | int = 1
) -> dict[str, Column]:
    """Build the ``BAND_COUNTS`` and ``AGE_SUMS`` measures, counting each row ``weight`` times."""
    weight_col, zero = lit(weight), lit(0)
    conditions = {
        "p15": age <= bands.young_max,
        "p60": age >= bands.elderly_min,
        "p1559": age.between(bands.working_min, bands.working_max),
        "known_ages": age.isNotNull(),
    }
    return {
        "total": weight_col,
        **{
            name: when(cond, weight_col).otherwise(zero)
            for name, cond in conditions.items()
        },
        "age_sum": coalesce(age * weight_col, zero),
    }


def beneficiary_measures(rules: Rules, weight: Column | int = 1) -> dict[str, Column]:
    """Build the ``age_measures`` for a beneficiary row under the given rules."""
    effective_weight = (
        when(is_active(), weight).otherwise(0) if rules.active_only else weight
    )
    return age_measures(age_in(rules.year), rules.applied_bands, effective_weight)


def mean_age() -> Column:
    """Compute the mean of the non-null ages from ``AGE_SUMS``, or null if there are none."""
    return try_divide("age_sum", "known_ages")


def demographic_ratios() -> dict[str, Column]:
    """Compute the elderly share, dependency ratio and ageing index from ``BAND_COUNTS``."""
    return {
        "idosos": percent("p60", "total"),
        "razao_dependencia": percent(col("p15") + col("p60"), "p1559"),
        "indice_envelhecimento": percent("p60", "p15"),
    }


def contract_type(rules: Rules) -> Column:
    """Return the 1-based index of a row's contract type in ``CONTRACT_COUNTS``, or 0 if absent."""
    raw_label = col("de_tipo_contratacao")
    labels = [lit(label) for label in rules.labels.by_column().values()]
    position = array_position(array(*labels), raw_label)
    if rules.fold_labels:
        normalized_position = array_position(
            array(*map(folded, labels)), folded(raw_label)
        )
        position = when(position > 0, position).otherwise(normalized_position)
    return coalesce(position, lit(0)).cast("int")


def contract_measures(
    type_index: Column, weight: Column | int = 1
) -> dict[str, Column]:
    """Build the per-row ``CONTRACT_COUNTS`` measures from a ``contract_type`` index."""
    return {
        name: when(type_index == position, weight).otherwise(0)
        for position, name in enumerate(CONTRACT_COUNTS, start=1)
    }


def contract_ratios() -> dict[str, Column]:
    """Compute the collective count, total count and collective share from ``CONTRACT_COUNTS``."""
    collective_count = col("coletivo_empresarial") + col("coletivo_adesao")
    total_count = collective_count + col("individual_familiar")
    return {
        "coletivo": collective_count,
        "total_contratos": total_count,
        "pct_coletivo": percent(collective_count, total_count),
    }


def collective_share() -> Column:
    """Compute only the ``pct_coletivo`` column from ``CONTRACT_COUNTS``."""
    return contract_ratios()["pct_coletivo"].alias("pct_coletivo")
