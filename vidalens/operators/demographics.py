"""Age bands and demographic indicators by operator, location, sex and year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping_id,
    lit,
    sequence,
    when,
)

from vidalens.functions.measures import (
    AGE_SUMS,
    BAND_COUNTS,
    age_in,
    age_measures,
    beneficiary_measures,
    demographic_ratios,
    has_operator,
    is_active,
    mean_age,
    alias_columns,
    sum_measures,
    sum_counts,
)
from vidalens.rules import Rules
from vidalens.scratch import checkpointed


def aggregate_ages(
    beneficiaries: DataFrame, rules: Rules, keys: Sequence[str] = ("cd_operadora",)
) -> DataFrame:
    """Aggregate ``BAND_COUNTS`` and ``AGE_SUMS`` by ``keys``, keeping groups with null keys."""
    return beneficiaries.groupBy(*keys).agg(*sum_measures(beneficiary_measures(rules)))


def with_ratios(aggregates: DataFrame, *keys: str) -> DataFrame:
    """Select the keys and band counts, and add the three demographic indicators."""
    return aggregates.select(*keys, *BAND_COUNTS, *alias_columns(demographic_ratios()))


def operator_demographics(beneficiaries: DataFrame, rules: Rules) -> DataFrame:
    """Compute band counts and the three demographic indicators per operator."""
    return with_ratios(
        aggregate_ages(beneficiaries.filter(has_operator()), rules), "cd_operadora"
    )


def active_demographics(beneficiaries: DataFrame, rules: Rules) -> DataFrame:
    """Compute ``operator_demographics`` for active rows, plus a count of ``cancelled`` rows."""
    aggregates = (
        beneficiaries.filter(has_operator())
        .groupBy("cd_operadora")
        .agg(
            count_if(~is_active()).alias("cancelled"),
            *sum_measures(beneficiary_measures(rules.corrected("active_only"))),
        )
    )
    return with_ratios(aggregates, "cd_operadora", "cancelled")


def disjoint_demographics(beneficiaries: DataFrame, rules: Rules) -> DataFrame:
    """Compute ``operator_demographics`` with non-overlapping age bands.

    The bands and ``unknown_age`` sum to the total. ``aged_15`` counts members at the minimum
    working age, who are double-counted by the standard bands.
    """
    measures = beneficiary_measures(rules.corrected("disjoint_bands"))
    is_boundary_age = age_in(rules.year) == rules.bands.working_min
    measures["aged_15"] = when(is_boundary_age, measures["total"]).otherwise(0)
    return (
        beneficiaries.filter(has_operator())
        .groupBy("cd_operadora")
        .agg(*sum_measures(measures))
        .select(
            "cd_operadora",
            *BAND_COUNTS,
            (col("total") - col("known_ages")).alias("unknown_age"),
            "aged_15",
            *alias_columns(demographic_ratios()),
        )
    )


def mean_ages(beneficiaries: DataFrame, rules: Rules) -> DataFrame:
    """Compute each operator's mean age, the registry-wide mean and their difference (``gap``)."""
    age_sums = checkpointed(
        aggregate_ages(beneficiaries, rules).select("cd_operadora", *AGE_SUMS)
    )
    overall_mean = age_sums.agg(*sum_counts(*AGE_SUMS)).select(mean_age())
    return (
        age_sums.filter(has_operator())
        .select(
            "cd_operadora",
            "known_ages",
            mean_age().alias("media_operadora"),
            overall_mean.scalar().alias("media_anos"),
        )
        .withColumn("gap", col("media_operadora") - col("media_anos"))
    )


def demographics_cube(
    beneficiaries: DataFrame,
    rules: Rules,
    dimensions: Sequence[str] = ("cd_operadora", "sg_uf", "tp_sexo"),
) -> DataFrame:
    """Compute indicators for every subset of the dimensions.

    ``rolled_up`` is the grouping id: a bit is set for each rolled-up dimension, with the first
    dimension most significant. Pre-aggregating keeps the cube from fanning out beneficiary rows.
    """
    return (
        aggregate_ages(beneficiaries, rules, dimensions)
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *sum_counts(*BAND_COUNTS, *AGE_SUMS),
        )
        .select(
            "rolled_up",
            *dimensions,
            *BAND_COUNTS,
            *alias_columns(demographic_ratios()),
            mean_age().alias("media_anos"),
        )
    )


def geographic_rollup(
    beneficiaries: DataFrame, municipalities: DataFrame, rules: Rules
) -> DataFrame:
    """Compute indicators and operator counts by municipality, state, region and country.

    State and region come from the municipality lookup. Rows with an unknown municipality are
    included only in the country total.
    """
    geo_lookup = municipalities.select(
        "cd_municipio",
        col("cd_municipio").cast("string").alias("municipio"),
        col("sg_uf").alias("uf"),
        col("nm_regiao").alias("regiao"),
    )
    aggregates = (
        aggregate_ages(beneficiaries, rules, ("cd_municipio", "cd_operadora"))
        .join(geo_lookup, "cd_municipio", "left")
        .withColumn("pais", lit("TOTAL"))
        .unpivot(
            ["cd_operadora", *BAND_COUNTS],
            ["municipio", "uf", "regiao", "pais"],
            "area_level",
            "area",
        )
        .filter(col("area").isNotNull())
        .groupBy("area_level", "area")
        .agg(
            count_distinct("cd_operadora").alias("n_operators"),
            *sum_counts(*BAND_COUNTS),
        )
    )
    return with_ratios(aggregates, "area_level", "area", "n_operators")


def count_by_birth_year(beneficiaries: DataFrame, rules: Rules) -> DataFrame:
    """Count members (``people``) by operator and birth year, including null birth years.

    Any metric that depends only on age can be derived from this small aggregate.
    """
    member_count = count_if(is_active()) if rules.active_only else count("*")
    return (
        beneficiaries.filter(has_operator())
        .groupBy("cd_operadora", "dt_nascimento")
        .agg(member_count.alias("people"))
    )


def ageing_projection(
    beneficiaries: DataFrame, rules: Rules, years_ahead: int = 10
) -> DataFrame:
    """Project each operator's yearly indicators from ``rules.year``, assuming fixed membership."""
    years = sequence(lit(rules.year), lit(rules.year + years_ahead))
    measures = age_measures(age_in(col("data_ano")), rules.applied_bands, col("people"))
    aggregates = (
        count_by_birth_year(beneficiaries, rules)
        .withColumn("data_ano", explode(years))
        .groupBy("cd_operadora", "data_ano")
        .agg(*sum_measures(measures))
    )
    return with_ratios(aggregates, "cd_operadora", "data_ano")
