"""Reports on operator indicators, KPI cards and registry totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidalens.jobs.indicators import save_indicator_table
from vidalens.operators import cards, indicators
from vidalens.plans.extract import EXTRACT_RULES
from vidalens.plans.sql_parts import (
    IS_ACTIVE_SQL,
    AGE_SQL,
    ALL_OPERATORS_SQL,
    BAND_COUNTS_SQL,
    COLLECTIVE_SHARE_SQL,
    PLANS_SQL,
    RATIOS_SQL,
    contract_counts_sql,
    records_sql,
)
from vidalens.rules import Rules
from vidalens.scratch import new_scratch_path
from vidalens.sources.tables import Registry


def indicator_table(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = EXTRACT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Save and return the indicator record of every operator in either source table."""
    registry = Registry(spark, data_dir)
    output = output or new_scratch_path(spark, "indicators")
    return save_indicator_table(
        registry.beneficiaries, registry.plan_hospitals, output, rules
    )


INDICATOR_TABLE_SQL = records_sql("beneficiaries", PLANS_SQL, ALL_OPERATORS_SQL)


def selected_indicators(
    spark: SparkSession, data_dir: str, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Compute an indicator record for each ``selected_operators`` entry from the parsed tables."""
    registry = Registry(spark, data_dir)
    return indicators.indicator_table(
        registry.beneficiaries,
        registry.plan_hospitals,
        rules,
        registry.selected_operators,
    )


SELECTED_INDICATORS_SQL = records_sql("beneficiaries", PLANS_SQL, "selected_operators")


def indicator_table_corrected(
    spark: SparkSession, data_dir: str, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Compute each operator's indicator record with all five corrections enabled."""
    registry = Registry(spark, data_dir)
    records = indicators.indicator_table(
        registry.beneficiaries, registry.plan_hospitals, rules.corrected()
    )
    return records.drop("total_plans", "coletivo", "total_contratos")


INDICATOR_TABLE_CORRECTED_SQL = f"""
WITH bands AS (
    SELECT cd_operadora, count(*) AS total, count(*) FILTER ({AGE_SQL} < 15) AS p15,
           count(*) FILTER ({AGE_SQL} >= 60) AS p60, count(*) FILTER ({AGE_SQL} BETWEEN 15 AND 59) AS p1559,
           avg({AGE_SQL}) AS media_anos
    FROM beneficiaries WHERE {IS_ACTIVE_SQL} GROUP BY ALL),
mix AS (
    SELECT cd_operadora, {contract_counts_sql("DISTINCT id_plano", folded=True)}
    FROM {PLANS_SQL} GROUP BY ALL)
SELECT cd_operadora, coalesce(COLUMNS(* EXCLUDE (cd_operadora, media_anos)), 0),
       {COLLECTIVE_SHARE_SQL} AS pct_coletivo, {RATIOS_SQL}, media_anos
FROM (FROM {ALL_OPERATORS_SQL} LEFT JOIN bands USING (cd_operadora) LEFT JOIN mix USING (cd_operadora))
"""


def indicator_cards(
    spark: SparkSession, data_dir: str, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Build five KPI cards per operator, each with its relative difference from the market."""
    registry = Registry(spark, data_dir)
    return cards.build_market_comparison_cards(
        registry.beneficiaries, registry.plan_hospitals, rules
    )


INDICATOR_CARDS_SQL = f"""
WITH bands AS (
    SELECT grouping(cd_operadora) AS market, cd_operadora, {BAND_COUNTS_SQL}, avg({AGE_SQL}) AS media_anos
    FROM beneficiaries GROUP BY ROLLUP (cd_operadora)),
mix AS (
    SELECT grouping(cd_operadora) AS market, cd_operadora, {contract_counts_sql()}
    FROM {PLANS_SQL} GROUP BY ROLLUP (cd_operadora)),
figures AS (
    FROM (SELECT market, cd_operadora, {RATIOS_SQL}, media_anos FROM bands)
    UNPIVOT (value FOR metric IN (idosos, razao_dependencia, indice_envelhecimento, media_anos))
    UNION ALL SELECT market, cd_operadora, 'pct_coletivo', {COLLECTIVE_SHARE_SQL} FROM mix),
shown AS (
    SELECT cd_operadora, unnest(['idosos', 'razao_dependencia', 'indice_envelhecimento',
                                 'media_anos', 'pct_coletivo']) AS metric
    FROM {ALL_OPERATORS_SQL})
SELECT cd_operadora, metric, value, if(metric = 'media_anos', ' Anos', '%') AS suffix, reference,
       (value - reference) / nullif(reference, 0) AS delta_rel
FROM shown LEFT JOIN figures USING (cd_operadora, metric)
LEFT JOIN (SELECT metric, value AS reference FROM figures WHERE market = 1) USING (metric)
"""


def registry_totals(
    spark: SparkSession, data_dir: str, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Return one row of source row counts, active beneficiary and operator counts, and mean age."""
    registry = Registry(spark, data_dir)
    return indicators.registry_totals(
        registry.beneficiaries, registry.plan_hospitals, rules
    )


REGISTRY_TOTALS_SQL = f"""
SELECT count(*) AS total_beneficiaries, count(*) FILTER ({IS_ACTIVE_SQL}) AS total_active,
       count(DISTINCT cd_operadora) AS n_operators, count(dt_nascimento) AS known_ages,
       (SELECT count(*) FROM plan_hospitals) AS total_plans, avg({AGE_SQL}) AS media_anos
FROM beneficiaries
"""
