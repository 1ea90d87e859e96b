"""Reports on contract types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidalens.operators import contracts
from vidalens.plans.extract import EXTRACT_RULES
from vidalens.plans.sql_parts import (
    COLLECTIVE_SHARE_SQL,
    CONTRACT_LABELS_SQL,
    PLANS_SQL,
    STATE_SQL,
    contract_counts_sql,
)
from vidalens.rules import Rules
from vidalens.sources.tables import Registry


def plan_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the five working columns of the plan table, with numeric operator codes."""
    return contracts.select_working_columns(Registry(spark, data_dir).plan_hospitals)


PLAN_PROJECTION_SQL = f"""
SELECT id_plano, cd_operadora, contratacao, de_tipo_contratacao, sg_uf FROM {PLANS_SQL}
"""


def contract_mix(
    spark: SparkSession, data_dir: str, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Compute contract counts and the collective share per operator."""
    return contracts.contract_mix(Registry(spark, data_dir).plan_hospitals, rules)


CONTRACT_MIX_SQL = f"""
SELECT cd_operadora, {contract_counts_sql()}, coletivo_empresarial + coletivo_adesao AS coletivo,
       coletivo + individual_familiar AS total_contratos, {COLLECTIVE_SHARE_SQL} AS pct_coletivo
FROM {PLANS_SQL} WHERE cd_operadora IS NOT NULL GROUP BY cd_operadora
"""


def contract_distribution(
    spark: SparkSession, data_dir: str, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Compute the count and share of each of the three contract types per operator."""
    return contracts.contract_distribution(
        Registry(spark, data_dir).plan_hospitals, rules
    )


CONTRACT_DISTRIBUTION_SQL = f"""
SELECT *, value / nullif(sum(value) OVER (PARTITION BY cd_operadora), 0) * 100 AS share
FROM (
    SELECT cd_operadora, label, count(*) FILTER (de_tipo_contratacao = label) AS value
    FROM (SELECT *, unnest({CONTRACT_LABELS_SQL}) AS label FROM {PLANS_SQL} WHERE cd_operadora IS NOT NULL)
    GROUP BY cd_operadora, label)
"""


def contract_mix_folded_labels(
    spark: SparkSession, data_dir: str, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Compute the contract mix after normalizing case, accents and padding in the type labels."""
    return contracts.normalized_contract_mix(
        Registry(spark, data_dir).plan_hospitals, rules
    )


CONTRACT_MIX_FOLDED_LABELS_SQL = f"""
SELECT cd_operadora, {contract_counts_sql(folded=True)},
       count(*) - coletivo_empresarial - individual_familiar - coletivo_adesao AS unmatched,
       count(*) - unmatched - count(*) FILTER (de_tipo_contratacao IN {CONTRACT_LABELS_SQL}) AS recovered,
       {COLLECTIVE_SHARE_SQL} AS pct_coletivo
FROM {PLANS_SQL} WHERE cd_operadora IS NOT NULL GROUP BY cd_operadora
"""


def contract_mix_distinct_plans(
    spark: SparkSession, data_dir: str, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Compute the contract mix over distinct plans, so it is not weighted by network size."""
    return contracts.distinct_plan_mix(Registry(spark, data_dir).plan_hospitals, rules)


CONTRACT_MIX_DISTINCT_PLANS_SQL = f"""
SELECT cd_operadora, count(DISTINCT id_plano) AS n_plans,
       {contract_counts_sql("DISTINCT id_plano")}, {COLLECTIVE_SHARE_SQL} AS pct_coletivo
FROM {PLANS_SQL} WHERE cd_operadora IS NOT NULL GROUP BY cd_operadora
"""


def contract_mix_by_state(
    spark: SparkSession, data_dir: str, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Compute the contract mix per operator and state, with the statewide collective share."""
    return contracts.contract_mix_by_state(
        Registry(spark, data_dir).plan_hospitals, rules
    )


CONTRACT_MIX_BY_STATE_SQL = f"""
WITH placed AS (SELECT * REPLACE ({STATE_SQL} AS sg_uf) FROM {PLANS_SQL}),
own AS (
    SELECT cd_operadora, sg_uf, {contract_counts_sql()}, {COLLECTIVE_SHARE_SQL} AS pct_coletivo
    FROM placed WHERE cd_operadora IS NOT NULL GROUP BY cd_operadora, sg_uf),
states AS (
    SELECT sg_uf, {contract_counts_sql()}, {COLLECTIVE_SHARE_SQL} AS pct_coletivo_uf
    FROM placed GROUP BY sg_uf)
SELECT own.*, pct_coletivo_uf FROM own JOIN states USING (sg_uf)
"""


def contract_label_crosstab(
    spark: SparkSession, data_dir: str, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """List each raw contract type label, its frequency, and whether the indicators count it."""
    return contracts.label_crosstab(Registry(spark, data_dir).plan_hospitals, rules)


CONTRACT_LABEL_CROSSTAB_SQL = f"""
SELECT contratacao, de_tipo_contratacao, count(*) AS n_rows,
       count(*) / (SELECT count(*) FROM plan_hospitals) * 100 AS pct_rows,
       count(DISTINCT cd_operadora) AS n_operators,
       coalesce(de_tipo_contratacao IN {CONTRACT_LABELS_SQL}, false) AS counted
FROM {PLANS_SQL} GROUP BY contratacao, de_tipo_contratacao
"""


def members_by_contract_type(
    spark: SparkSession, data_dir: str, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Compute each operator's contract mix by counting beneficiaries instead of plan rows."""
    registry = Registry(spark, data_dir)
    return contracts.members_by_contract_type(
        registry.beneficiaries, registry.plan_hospitals, rules
    )


MEMBERS_BY_CONTRACT_TYPE_SQL = f"""
WITH types AS (
    SELECT id_plano, de_tipo_contratacao FROM plan_hospitals
    WHERE de_tipo_contratacao IN {CONTRACT_LABELS_SQL} GROUP BY id_plano, de_tipo_contratacao
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id_plano ORDER BY count(*) DESC, list_position({CONTRACT_LABELS_SQL}, de_tipo_contratacao)))
SELECT cd_operadora, count(*) AS total, {contract_counts_sql()},
       count(*) - count(de_tipo_contratacao) AS untyped, {COLLECTIVE_SHARE_SQL} AS pct_coletivo
FROM beneficiaries LEFT JOIN types USING (id_plano)
WHERE cd_operadora IS NOT NULL GROUP BY cd_operadora
"""
