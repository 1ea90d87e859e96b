"""Reports that update a stored table and return its new state."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from vidalens.jobs.history_store import HistoryStore
from vidalens.jobs.indicator_store import IndicatorStore
from vidalens.jobs.registry_updates import DemographicsView, RegistryStore
from vidalens.operators.beneficiaries import REPORTED_COLUMNS
from vidalens.plans.extract import EXTRACT_RULES
from vidalens.plans.sql_parts import BAND_COUNTS_SQL, RATIOS_SQL, UPDATED_REGISTRY_SQL
from vidalens.rules import Rules
from vidalens.scratch import new_scratch_path
from vidalens.sources.tables import Registry


def indicator_store_upsert(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = EXTRACT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Store prior-year records for all operators, then upsert the selected operators."""
    registry = Registry(spark, data_dir)
    store = IndicatorStore(spark, output or new_scratch_path(spark, "indicator-store"))
    store.rebuild(registry.beneficiaries, replace(rules, year=rules.year - 1))
    store.upsert(registry.beneficiaries, registry.selected_operators, rules)
    return store.read()


INDICATOR_STORE_UPSERT_SQL = f"""
WITH years AS (
    SELECT cd_operadora, max(year) AS data_ano
    FROM (SELECT cd_operadora, 2023 AS year FROM beneficiaries WHERE cd_operadora IS NOT NULL
          UNION SELECT cd_operadora, 2024 FROM selected_operators)
    GROUP BY cd_operadora)
SELECT cd_operadora, data_ano, count(id_beneficiario) AS total, count(*) FILTER (anos <= 15) AS p15,
       count(*) FILTER (anos >= 60) AS p60, count(*) FILTER (anos BETWEEN 15 AND 59) AS p1559,
       {RATIOS_SQL}
FROM (SELECT *, data_ano - dt_nascimento::BIGINT AS anos
      FROM years LEFT JOIN beneficiaries USING (cd_operadora))
GROUP BY cd_operadora, data_ano
"""


def beneficiary_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the registry, merge each month's movements into it, and return the result."""
    registry = Registry(spark, data_dir)
    store = RegistryStore(spark, output or new_scratch_path(spark, "registry"))
    store.create(registry.beneficiaries)
    store.merge_by_month(registry.movements)
    return store.read().select("id_beneficiario", *REPORTED_COLUMNS, "id_movimento")


BENEFICIARY_UPSERT_SQL = f"SELECT * FROM {UPDATED_REGISTRY_SQL}"


def demographics_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = EXTRACT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Incrementally refresh stored counts from the movements and report elderly share drift."""
    registry = Registry(spark, data_dir)
    view = DemographicsView(
        registry.beneficiaries, output or new_scratch_path(spark, "counts"), rules
    )
    view.create()
    view.refresh(registry.movements)
    return view.drift()


DEMOGRAPHICS_INCREMENTAL_REFRESH_SQL = f"""
WITH old AS (SELECT cd_operadora, {BAND_COUNTS_SQL}, {RATIOS_SQL} FROM beneficiaries GROUP BY cd_operadora),
new AS (SELECT cd_operadora, {BAND_COUNTS_SQL}, {RATIOS_SQL} FROM {UPDATED_REGISTRY_SQL} GROUP BY cd_operadora)
SELECT cd_operadora, coalesce(old.total, 0) AS total_before, coalesce(new.total, 0) AS total,
       coalesce(new.p15, 0) AS p15, coalesce(new.p60, 0) AS p60, coalesce(new.p1559, 0) AS p1559,
       old.idosos AS idosos_before, new.idosos,
       (new.idosos - old.idosos) / nullif(old.idosos, 0) AS delta_rel
FROM old FULL JOIN new USING (cd_operadora) WHERE cd_operadora IS NOT NULL
"""


def enrolment_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store and return every version of each enrolment with its validity dates (SCD Type 2)."""
    registry = Registry(spark, data_dir)
    store = HistoryStore(spark, output or new_scratch_path(spark, "history"))
    store.create(registry.beneficiaries)
    store.merge(registry.movements)
    return store.read()


ENROLMENT_HISTORY_SQL = """
WITH events AS (
    (SELECT *, true AS present FROM beneficiaries
     QUALIFY row_number() OVER (
         PARTITION BY id_beneficiario
         ORDER BY dt_carga DESC, cd_operadora DESC NULLS LAST, tp_sexo DESC NULLS LAST,
                  dt_nascimento DESC NULLS LAST, cd_bene_motiv_cancelamento DESC NULLS LAST) = 1)
    UNION ALL BY NAME
    (SELECT *, dt_movimento::DATE AS valid_from, tp_movimento <> 'EXCLUSAO' AS present
     FROM beneficiary_updates
     QUALIFY row_number() OVER (
         PARTITION BY id_beneficiario, valid_from
         ORDER BY dt_movimento DESC, id_movimento DESC) = 1)
), states AS (
    SELECT *, if(present, json_array(cd_operadora, tp_sexo, dt_nascimento,
                                     cd_bene_motiv_cancelamento)::VARCHAR, 'absent') AS state
    FROM events
), changes AS (
    FROM states
    QUALIFY state <> lag(state, 1, 'absent') OVER (
        PARTITION BY id_beneficiario ORDER BY valid_from NULLS FIRST)
)
SELECT id_beneficiario, (count(*) FILTER (present) OVER in_order)::INT AS version_no, valid_from,
       lead(valid_from) OVER in_order AS valid_to, cd_operadora, tp_sexo, dt_nascimento,
       cd_bene_motiv_cancelamento
FROM changes
WINDOW in_order AS (PARTITION BY id_beneficiario ORDER BY valid_from NULLS FIRST)
QUALIFY present
"""
