"""Demographic and contract indicators for every operator, computed in a single pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, struct

from vidalens.functions.measures import (
    AGE_SUMS,
    BAND_COUNTS,
    CONTRACT_COUNTS,
    beneficiary_measures,
    contract_ratios,
    demographic_ratios,
    has_operator,
    is_active,
    mean_age,
    alias_columns,
    sum_measures,
    sum_counts,
)
from vidalens.operators.beneficiaries import with_birth_year
from vidalens.operators.contracts import partial_contract_counts
from vidalens.operators.demographics import aggregate_ages
from vidalens.rules import Rules
from vidalens.scratch import checkpointed

AGGREGATE_COLUMNS = (*BAND_COUNTS, *AGE_SUMS, "plan_rows", *CONTRACT_COUNTS)


def combine_aggregates(
    beneficiary_counts: DataFrame, contract_counts: DataFrame
) -> DataFrame:
    """Sum beneficiary and plan measures into one row of ``AGGREGATE_COLUMNS`` per operator.

    Uses a union and an aggregation instead of a full outer join so that it also works on streams.
    """
    combined = beneficiary_counts.unionByName(contract_counts, allowMissingColumns=True)
    return combined.groupBy("cd_operadora").agg(*sum_counts(*AGGREGATE_COLUMNS))


def aggregate_by_operator(
    beneficiaries: DataFrame, plans: DataFrame, rules: Rules
) -> DataFrame:
    """Compute the per-operator aggregates for the indicators, scanning each table once.

    Rows with a null operator form their own group because they count towards registry-wide totals.
    """
    return combine_aggregates(
        aggregate_ages(with_birth_year(beneficiaries), rules),
        partial_contract_counts(plans, rules),
    )


def build_indicator_records(
    aggregates: DataFrame, rules: Rules, operators: DataFrame | None = None
) -> DataFrame:
    """Build indicator records from the materialized output of ``aggregate_by_operator``.

    If ``operators`` is given, return one record for each of its rows, with its columns first.
    Operators without data get zero counts and null ratios. ``total_plans`` and, by default,
    ``media_anos`` cover the whole registry regardless of ``operators``.
    """
    registry_stats = aggregates.agg(*sum_counts("plan_rows", *AGE_SUMS)).select(
        struct(col("plan_rows").alias("total_plans"), mean_age().alias("media_anos"))
    )
    if operators is None:
        keys = ["cd_operadora"]
        selected = aggregates.filter(has_operator())
    else:
        keys = operators.columns
        selected = operators.join(aggregates, "cd_operadora", "left").fillna(
            0, AGGREGATE_COLUMNS
        )
    return selected.withColumn("registry", registry_stats.scalar()).select(
        *keys,
        "total",
        "registry.total_plans",
        "p15",
        "p60",
        "p1559",
        *CONTRACT_COUNTS,
        *alias_columns(contract_ratios()),
        *alias_columns(demographic_ratios()),
        mean_age().alias("media_anos") if rules.own_mean_age else "registry.media_anos",
    )


def indicator_table(
    beneficiaries: DataFrame,
    plans: DataFrame,
    rules: Rules | None = None,
    operators: DataFrame | None = None,
) -> DataFrame:
    """Return indicators for every operator in either table, or for ``operators`` if given."""
    rules = rules or Rules()
    aggregates = checkpointed(aggregate_by_operator(beneficiaries, plans, rules))
    return build_indicator_records(aggregates, rules, operators)


def registry_totals(
    beneficiaries: DataFrame, plans: DataFrame, rules: Rules
) -> DataFrame:
    """Return a single row of registry-wide summary metrics, even if the inputs are empty."""
    return (
        beneficiaries.groupBy("cd_operadora")
        .agg(
            count("*").alias("total_beneficiaries"),
            count_if(is_active()).alias("total_active"),
            *sum_measures(beneficiary_measures(rules)),
        )
        .agg(
            count("cd_operadora").alias("n_operators"),
            *sum_counts("total_beneficiaries", "total_active", *AGE_SUMS),
        )
        .select(
            "total_beneficiaries",
            "total_active",
            "n_operators",
            "known_ages",
            plans.agg(count("*")).scalar().alias("total_plans"),
            mean_age().alias("media_anos"),
        )
    )
