"""Reports that list beneficiaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidalens.operators import beneficiaries, sampling
from vidalens.plans.extract import EXTRACT_RULES
from vidalens.plans.sql_parts import IS_ACTIVE_SQL, AGE_SQL
from vidalens.rules import Rules
from vidalens.sources.operator_list import filter_by_position
from vidalens.sources.tables import Registry

PERSON = ("id_beneficiario", "cd_operadora", "tp_sexo", "dt_nascimento")


def active_beneficiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the beneficiaries that have no cancellation reason."""
    return beneficiaries.filter_active(Registry(spark, data_dir).beneficiaries).select(
        *PERSON
    )


ACTIVE_BENEFICIARIES_SQL = f"""
SELECT id_beneficiario, cd_operadora, tp_sexo, dt_nascimento FROM beneficiaries WHERE {IS_ACTIVE_SQL}
"""


def beneficiary_ages(
    spark: SparkSession, data_dir: str, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Return each beneficiary's age in whole years."""
    enrolments = beneficiaries.filter_by_rules(
        Registry(spark, data_dir).beneficiaries, rules
    )
    ages = beneficiaries.with_ages(enrolments, rules.year)
    return ages.select("cd_operadora", "tp_sexo", "data_ano", "dt_nascimento", "anos")


BENEFICIARY_AGES_SQL = f"""
SELECT cd_operadora, tp_sexo, 2024 AS data_ano, dt_nascimento, try_cast({AGE_SQL} AS INT) AS anos
FROM beneficiaries
"""


def operator_members(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = EXTRACT_RULES,
    position: int = 14,
    min_age: int = 15,
    max_age: int = 59,
) -> DataFrame:
    """List the beneficiaries in an age band for the selected operator at ``position``."""
    registry = Registry(spark, data_dir)
    operator = filter_by_position(registry.selected_operators, position)
    enrolments = beneficiaries.filter_by_rules(registry.beneficiaries, rules)
    members = beneficiaries.filter_members_by_age(
        enrolments, operator, rules.year, min_age, max_age
    )
    return members.select(*PERSON, "anos")


OPERATOR_MEMBERS_SQL = f"""
SELECT id_beneficiario, cd_operadora, tp_sexo, dt_nascimento, {AGE_SQL}::INT AS anos
FROM beneficiaries JOIN selected_operators USING (cd_operadora)
WHERE pos = 14 AND {AGE_SQL} BETWEEN 15 AND 59
"""


def beneficiary_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate enrolments, returning the latest record and original row count for each."""
    return beneficiaries.get_latest_enrolments(
        Registry(spark, data_dir).beneficiaries, stored=True
    )


BENEFICIARY_DEDUP_SQL = """
SELECT id_beneficiario, cd_operadora, tp_sexo, dt_nascimento, cd_bene_motiv_cancelamento, id_plano,
       sg_uf, count(*) OVER (PARTITION BY id_beneficiario) AS n_rows
FROM beneficiaries
QUALIFY 1 = row_number() OVER (
    PARTITION BY id_beneficiario
    ORDER BY dt_carga DESC, cd_operadora DESC NULLS LAST, tp_sexo DESC NULLS LAST,
             dt_nascimento DESC NULLS LAST, cd_bene_motiv_cancelamento DESC NULLS LAST,
             id_plano DESC NULLS LAST, sg_uf DESC NULLS LAST)
"""


def beneficiary_sample(
    spark: SparkSession, data_dir: str, size: int = 1000, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of beneficiaries per operator, with sampling weights."""
    enrolments = Registry(spark, data_dir).beneficiaries.select(*PERSON)
    return sampling.sample_per_operator(enrolments, size, seed)
