"""Reports on enrolments, cancellations, retention and transfers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vidalens.operators import membership, movements
from vidalens.plans.extract import EXTRACT_DATE, EXTRACT_RULES
from vidalens.plans.sql_parts import AGE_SQL, UPDATED_REGISTRY_SQL
from vidalens.rules import Rules
from vidalens.sources.tables import Registry


def monthly_membership(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = EXTRACT_RULES,
    until: date = EXTRACT_DATE,
) -> DataFrame:
    """Compute monthly entries, exits, member counts and elderly share per operator."""
    return membership.monthly_membership(
        Registry(spark, data_dir).beneficiaries, rules, until
    )


MONTHLY_MEMBERSHIP_SQL = """
WITH followed AS (
    SELECT *, last_day(unnest(generate_series(
        date_trunc('month', dt_contratacao), DATE '2024-06-01', INTERVAL 1 MONTH))) AS month_end
    FROM beneficiaries
    WHERE cd_operadora IS NOT NULL AND NOT coalesce(dt_cancelamento < dt_contratacao, false))
SELECT cd_operadora, month_end, count(*) FILTER (last_day(dt_contratacao) = month_end) AS joined,
       count(*) FILTER (last_day(dt_cancelamento) = month_end) AS exited,
       count(*) FILTER (stays) AS members,
       count(*) FILTER (stays AND year(month_end) - dt_nascimento >= 60) AS p60,
       p60 / nullif(members, 0) * 100 AS idosos
FROM (SELECT *, coalesce(dt_cancelamento > month_end, true) AS stays FROM followed)
GROUP BY cd_operadora, month_end
"""


def cancellation_reasons(
    spark: SparkSession, data_dir: str, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Compute cancellation counts, mean age and median tenure per operator and reason."""
    return membership.cancellation_reasons(
        Registry(spark, data_dir).beneficiaries, rules.year
    )


CANCELLATION_REASONS_SQL = f"""
SELECT cd_operadora, cd_bene_motiv_cancelamento, count(*) AS cancelled,
       count(*) / sum(count(*)) OVER (PARTITION BY cd_operadora) * 100 AS pct_cancelled,
       avg({AGE_SQL}) AS media_anos,
       median(dt_cancelamento - dt_contratacao) FILTER (dt_cancelamento >= dt_contratacao)
           AS median_days
FROM beneficiaries WHERE cd_operadora IS NOT NULL AND cd_bene_motiv_cancelamento IS NOT NULL
GROUP BY cd_operadora, cd_bene_motiv_cancelamento
"""


def membership_turnover(
    spark: SparkSession, data_dir: str, until: date = EXTRACT_DATE
) -> DataFrame:
    """Compute each operator's yearly entry, exit and loss rates and opening and closing counts."""
    return membership.yearly_turnover(Registry(spark, data_dir).beneficiaries, until)


_SPELLS = """(
    SELECT cd_operadora, dt_contratacao AS began,
           if(dt_cancelamento <= DATE '2024-06-30', dt_cancelamento, DATE '9999-12-31') AS ended
    FROM beneficiaries
    WHERE cd_operadora IS NOT NULL AND began <= DATE '2024-06-30' AND ended >= began)"""

MEMBERSHIP_TURNOVER_SQL = f"""
SELECT cd_operadora, year::INT AS data_ano, count(*) FILTER (year(began) < year) AS opening,
       count(*) FILTER (year(began) = year) AS joined,
       count(*) FILTER (year(ended) = year) AS exited, opening + joined - exited AS closing,
       count(*) FILTER (year(began) < year AND year(ended) = year) AS lost,
       joined / nullif(opening, 0) * 100 AS pct_joined,
       exited / nullif(opening, 0) * 100 AS pct_exited, lost / nullif(opening, 0) * 100 AS pct_lost
FROM (SELECT *, unnest(range(year(began), least(year(ended), 2024) + 1)) AS year FROM {_SPELLS})
GROUP BY cd_operadora, year
"""


def member_retention(
    spark: SparkSession, data_dir: str, until: date = EXTRACT_DATE
) -> DataFrame:
    """Compute each operator's retention curve: the share of members retained beyond N months."""
    return membership.compute_retention_curves(
        Registry(spark, data_dir).beneficiaries, until
    )


MEMBER_RETENTION_SQL = f"""
WITH stays AS (
    SELECT cd_operadora, date_diff('month', began, least(ended, DATE '2024-06-30')) AS stay,
           year(ended) < 9999 AS gone
    FROM {_SPELLS}),
steps AS (
    SELECT cd_operadora, months, count(*) FILTER (stay >= months) AS at_risk,
           count(*) FILTER (gone AND stay = months) AS exited
    FROM (SELECT DISTINCT cd_operadora, stay::INT AS months FROM stays WHERE gone)
    JOIN stays USING (cd_operadora) GROUP BY cd_operadora, months)
SELECT *, product(1 - exited / at_risk) OVER (PARTITION BY cd_operadora ORDER BY months) * 100
          AS pct_retained
FROM steps
"""


def operator_transfers(
    spark: SparkSession, data_dir: str, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Count total and elderly enrolments transferred between operators since the extract."""
    registry = Registry(spark, data_dir)
    return movements.count_transfers(registry.beneficiaries, registry.movements, rules)


OPERATOR_TRANSFERS_SQL = f"""
WITH extracted AS (
    SELECT id_beneficiario,
           first(cd_operadora ORDER BY dt_carga DESC, cd_operadora DESC NULLS LAST) AS from_operator
    FROM beneficiaries GROUP BY id_beneficiario)
SELECT from_operator, cd_operadora AS to_operator, count(*) AS enrolments,
       count(*) FILTER ({AGE_SQL} >= 60) AS p60
FROM extracted JOIN {UPDATED_REGISTRY_SQL} USING (id_beneficiario)
WHERE id_movimento IS NOT NULL AND from_operator <> cd_operadora GROUP BY ALL
"""
