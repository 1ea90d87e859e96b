"""Reports on hospital networks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vidalens.operators import families, networks
from vidalens.plans.extract import EXTRACT_DATE, EXTRACT_RULES
from vidalens.plans.sql_parts import IS_ACTIVE_SQL, AGE_SQL, PLANS_SQL, STATE_SQL
from vidalens.rules import Rules
from vidalens.sources.tables import Registry

_CURRENT_LINKS = f"(FROM {PLANS_SQL} WHERE dt_vinculo_fim IS NULL AND id_estabelecimento IS NOT NULL)"


def members_per_hospital(
    spark: SparkSession, data_dir: str, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Compute the ratio of active members to in-network hospitals per operator and state."""
    registry = Registry(spark, data_dir)
    return networks.members_per_hospital(
        registry.beneficiaries, registry.plan_hospitals, rules
    )


MEMBERS_PER_HOSPITAL_SQL = f"""
WITH people AS (
    SELECT cd_operadora, {STATE_SQL} AS uf, count(*) AS n, count(*) FILTER ({AGE_SQL} >= 60) AS old
    FROM beneficiaries WHERE {IS_ACTIVE_SQL} GROUP BY ALL),
offered AS (
    SELECT cd_operadora, {STATE_SQL} AS uf, count(DISTINCT id_estabelecimento) AS hospitals
    FROM {_CURRENT_LINKS} GROUP BY ALL)
SELECT cd_operadora, uf AS sg_uf, coalesce(n, 0) AS members, coalesce(old, 0) AS p60,
       coalesce(hospitals, 0) AS n_hospitals, members / hospitals AS members_per_hospital
FROM people FULL JOIN offered USING (cd_operadora, uf) WHERE cd_operadora IS NOT NULL
"""


def network_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each operator's active members by the location of their plan's nearest hospital.

    The categories are same municipality, same state, elsewhere and no hospital.
    """
    registry = Registry(spark, data_dir)
    return networks.network_gaps(registry.beneficiaries, registry.plan_hospitals)


NETWORK_GAPS_SQL = f"""
WITH links AS (FROM {_CURRENT_LINKS}),
classed AS (
    SELECT cd_operadora, CASE
        WHEN EXISTS (FROM links WHERE id_plano = b.id_plano AND cd_municipio = b.cd_municipio)
            THEN 1
        WHEN EXISTS (FROM links WHERE id_plano = b.id_plano AND sg_uf = b.sg_uf) THEN 2
        WHEN EXISTS (FROM links WHERE id_plano = b.id_plano) THEN 3 ELSE 4 END AS nearest
    FROM beneficiaries AS b WHERE {IS_ACTIVE_SQL} AND cd_operadora IS NOT NULL)
SELECT cd_operadora, count(*) AS members, count(*) FILTER (nearest = 1) AS in_town,
       count(*) FILTER (nearest = 2) AS in_state, count(*) FILTER (nearest = 3) AS elsewhere,
       count(*) FILTER (nearest = 4) AS no_hospital
FROM classed GROUP BY cd_operadora
"""


def hospital_reach(
    spark: SparkSession, data_dir: str, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Count the active members, total and elderly, whose plan covers each hospital."""
    registry = Registry(spark, data_dir)
    return networks.hospital_reach(
        registry.beneficiaries, registry.plan_hospitals, rules
    )


HOSPITAL_REACH_SQL = f"""
SELECT id_estabelecimento, count(DISTINCT id_plano) AS n_plans, count(id_beneficiario) AS members,
       count(*) FILTER ({AGE_SQL} >= 60) AS p60, p60 / nullif(members, 0) * 100 AS idosos
FROM (SELECT DISTINCT id_estabelecimento, id_plano FROM {_CURRENT_LINKS})
LEFT JOIN (FROM beneficiaries WHERE {IS_ACTIVE_SQL}) USING (id_plano)
GROUP BY id_estabelecimento
"""


def operator_network_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise Jaccard similarity of operators' current hospital networks."""
    return networks.operator_overlap(Registry(spark, data_dir).plan_hospitals)


OPERATOR_NETWORK_OVERLAP_SQL = f"""
WITH network AS (
    SELECT cd_operadora, id_estabelecimento, count(*) OVER (PARTITION BY cd_operadora) AS size
    FROM {_CURRENT_LINKS} GROUP BY cd_operadora, id_estabelecimento)
SELECT a.cd_operadora AS operator_a, b.cd_operadora AS operator_b, a.size AS n_a, b.size AS n_b,
       count(*) AS n_shared, n_shared / (n_a + n_b - n_shared) AS jaccard
FROM network AS a JOIN network AS b USING (id_estabelecimento)
WHERE a.cd_operadora < b.cd_operadora GROUP BY operator_a, operator_b, n_a, n_b
"""


def approx_network_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct plans and hospitals per operator and state, per operator, and overall."""
    return networks.approx_network_size(Registry(spark, data_dir).plan_hospitals)


def plan_network_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster plans with near-identical hospital networks into families."""
    return families.network_families(Registry(spark, data_dir).plan_hospitals)


PLAN_NETWORK_FAMILIES_SQL = """
WITH RECURSIVE network AS (
    SELECT id_plano, id_estabelecimento, count(*) OVER (PARTITION BY id_plano) AS size
    FROM plan_hospitals WHERE id_plano IS NOT NULL AND id_estabelecimento IS NOT NULL
    GROUP BY id_plano, id_estabelecimento),
linked AS MATERIALIZED (
    SELECT a.id_plano AS here, b.id_plano AS there
    FROM network AS a JOIN network AS b USING (id_estabelecimento)
    GROUP BY here, there, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))),
reached(id_plano, size, relative) AS (
    SELECT id_plano, size, id_plano FROM network
    UNION SELECT id_plano, size, there FROM reached JOIN linked ON here = relative)
SELECT id_plano, size AS n_hospitals, min(relative) AS family_id, count(*) AS family_size
FROM reached GROUP BY id_plano, size
"""


def network_history(
    spark: SparkSession, data_dir: str, until: date = EXTRACT_DATE, years: int = 10
) -> DataFrame:
    """Compute yearly changes in each operator's hospital network over the last complete years."""
    return networks.network_history(
        Registry(spark, data_dir).plan_hospitals, until.year - 1, years
    )


NETWORK_HISTORY_SQL = f"""
WITH held AS (
    SELECT cd_operadora, id_estabelecimento, year::INT AS data_ano,
           bool_or(coalesce(dt_vinculo_inicio <= make_date(year, 12, 31), true)
                   AND coalesce(dt_vinculo_fim > make_date(year, 12, 31), true)) AS linked
    FROM {PLANS_SQL}, range(2013, 2024) AS years(year)
    WHERE cd_operadora IS NOT NULL AND id_estabelecimento IS NOT NULL GROUP BY ALL)
SELECT cd_operadora, data_ano, count(*) FILTER (linked) AS n_hospitals,
       count(*) FILTER (linked AND NOT was) AS added,
       count(*) FILTER (was AND NOT linked) AS dropped
FROM (
    SELECT *, lag(linked) OVER (PARTITION BY cd_operadora, id_estabelecimento ORDER BY data_ano) was
    FROM held)
WHERE data_ano > 2013 GROUP BY cd_operadora, data_ano
"""
