"""Reports on the age distribution of beneficiaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidalens.operators import age_structure, demographics
from vidalens.plans.extract import EXTRACT_RULES
from vidalens.plans.sql_parts import IS_ACTIVE_SQL, AGE_SQL, BAND_COUNTS_SQL, RATIOS_SQL
from vidalens.rules import Rules
from vidalens.sources.tables import Registry


def operator_demographics(
    spark: SparkSession, data_dir: str, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Compute age band counts, elderly share, dependency ratio and ageing index per operator."""
    return demographics.operator_demographics(
        Registry(spark, data_dir).beneficiaries, rules
    )


OPERATOR_DEMOGRAPHICS_SQL = f"""
SELECT cd_operadora, {BAND_COUNTS_SQL}, {RATIOS_SQL}
FROM beneficiaries WHERE cd_operadora IS NOT NULL GROUP BY cd_operadora
"""


def demographics_active_only(
    spark: SparkSession, data_dir: str, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Compute demographic indicators per operator, excluding cancelled enrolments."""
    return demographics.active_demographics(
        Registry(spark, data_dir).beneficiaries, rules
    )


DEMOGRAPHICS_ACTIVE_ONLY_SQL = f"""
SELECT cd_operadora, count(cd_bene_motiv_cancelamento) AS cancelled,
       count(*) FILTER ({IS_ACTIVE_SQL}) AS total, count(*) FILTER ({IS_ACTIVE_SQL} AND {AGE_SQL} <= 15) AS p15,
       count(*) FILTER ({IS_ACTIVE_SQL} AND {AGE_SQL} >= 60) AS p60,
       count(*) FILTER ({IS_ACTIVE_SQL} AND {AGE_SQL} BETWEEN 15 AND 59) AS p1559, {RATIOS_SQL}
FROM beneficiaries WHERE cd_operadora IS NOT NULL GROUP BY cd_operadora
"""


def demographics_disjoint_bands(
    spark: SparkSession, data_dir: str, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Compute demographic indicators per operator, counting 15-year-olds in only one age band."""
    return demographics.disjoint_demographics(
        Registry(spark, data_dir).beneficiaries, rules
    )


DEMOGRAPHICS_DISJOINT_BANDS_SQL = f"""
SELECT cd_operadora, count(*) AS total, count(*) FILTER ({AGE_SQL} < 15) AS p15,
       count(*) FILTER ({AGE_SQL} >= 60) AS p60, count(*) FILTER ({AGE_SQL} BETWEEN 15 AND 59) AS p1559,
       count(*) FILTER ({AGE_SQL} IS NULL) AS unknown_age, count(*) FILTER ({AGE_SQL} = 15) AS aged_15,
       {RATIOS_SQL}
FROM beneficiaries WHERE cd_operadora IS NOT NULL GROUP BY cd_operadora
"""


def mean_age_by_operator(
    spark: SparkSession, data_dir: str, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Compare each operator's mean beneficiary age with the registry-wide mean."""
    return demographics.mean_ages(Registry(spark, data_dir).beneficiaries, rules)


MEAN_AGE_BY_OPERATOR_SQL = f"""
SELECT cd_operadora, count({AGE_SQL}) AS known_ages, avg({AGE_SQL}) AS media_operadora,
       (SELECT avg({AGE_SQL}) FROM beneficiaries) AS media_anos,
       avg({AGE_SQL}) - (SELECT avg({AGE_SQL}) FROM beneficiaries) AS gap
FROM beneficiaries WHERE cd_operadora IS NOT NULL GROUP BY cd_operadora
"""


def demographics_cube(
    spark: SparkSession, data_dir: str, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Compute demographic indicators by operator, state and sex, including all subtotals."""
    return demographics.demographics_cube(
        Registry(spark, data_dir).beneficiaries, rules
    )


DEMOGRAPHICS_CUBE_SQL = f"""
SELECT grouping(cd_operadora, sg_uf, tp_sexo)::INT AS rolled_up, cd_operadora, sg_uf, tp_sexo,
       {BAND_COUNTS_SQL}, {RATIOS_SQL}, avg({AGE_SQL}) AS media_anos
FROM beneficiaries GROUP BY CUBE (cd_operadora, sg_uf, tp_sexo) HAVING count(*) > 0
"""


def geographic_rollup(
    spark: SparkSession, data_dir: str, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Roll up demographics and operator counts by municipality, state, region and country."""
    registry = Registry(spark, data_dir)
    return demographics.geographic_rollup(
        registry.beneficiaries, registry.municipalities, rules
    )


GEOGRAPHIC_ROLLUP_SQL = f"""
SELECT area_level, area, count(DISTINCT cd_operadora) AS n_operators, {BAND_COUNTS_SQL}, {RATIOS_SQL}
FROM (
    SELECT cd_operadora, dt_nascimento, unnest(['municipio', 'uf', 'regiao', 'pais']) AS area_level,
           unnest([m.cd_municipio::VARCHAR, m.sg_uf, m.nm_regiao, 'TOTAL']) AS area
    FROM beneficiaries AS b LEFT JOIN municipalities AS m ON b.cd_municipio = m.cd_municipio)
WHERE area IS NOT NULL GROUP BY area_level, area
"""


def ageing_projection(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = EXTRACT_RULES,
    years_ahead: int = 10,
) -> DataFrame:
    """Project each operator's indicators over the coming years, assuming fixed membership."""
    beneficiaries = Registry(spark, data_dir).beneficiaries
    return demographics.ageing_projection(beneficiaries, rules, years_ahead)


AGEING_PROJECTION_SQL = f"""
SELECT cd_operadora, (2024 + ahead)::INT AS data_ano, {BAND_COUNTS_SQL}, {RATIOS_SQL}
FROM (
    SELECT cd_operadora, ahead, dt_nascimento - ahead AS dt_nascimento
    FROM (SELECT cd_operadora, dt_nascimento, unnest(range(11)) AS ahead FROM beneficiaries))
WHERE cd_operadora IS NOT NULL GROUP BY cd_operadora, ahead
"""


def age_bracket_counts(
    spark: SparkSession, data_dir: str, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Count beneficiaries per operator in each configured age bracket."""
    registry = Registry(spark, data_dir)
    return age_structure.count_by_age_bracket(
        registry.beneficiaries, registry.age_brackets, rules
    )


AGE_BRACKET_COUNTS_SQL = f"""
SELECT cd_operadora, bracket_id, scheme, label,
       count({AGE_SQL}) FILTER ((min_age IS NULL OR {AGE_SQL} >= min_age)
                            AND (max_age IS NULL OR {AGE_SQL} <= max_age)) AS members,
       members / count(*) * 100 AS pct
FROM (SELECT cd_operadora, dt_nascimento,
             unnest((SELECT list(age_brackets) FROM age_brackets), recursive := true)
      FROM beneficiaries WHERE cd_operadora IS NOT NULL)
GROUP BY cd_operadora, bracket_id, scheme, label
"""


def age_pyramid(
    spark: SparkSession, data_dir: str, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Build each operator's population pyramid by sex and five-year age group."""
    return age_structure.age_pyramid(Registry(spark, data_dir).beneficiaries, rules)


AGE_PYRAMID_SQL = f"""
SELECT *, members / sum(members) OVER (PARTITION BY cd_operadora) * 100 AS pct
FROM (
    SELECT cd_operadora,
           if(upper(trim(tp_sexo, ' ')) IN ('F', 'M'), upper(trim(tp_sexo, ' ')), 'I') AS sexo,
           least({AGE_SQL} // 5 * 5, 80)::INT AS age_from, count(*) AS members
    FROM beneficiaries WHERE cd_operadora IS NOT NULL AND {AGE_SQL} >= 0 GROUP BY ALL)
"""


def age_summary(
    spark: SparkSession, data_dir: str, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Compute the mean, standard deviation, min, max and quartiles of age per operator."""
    return age_structure.summarize_ages(Registry(spark, data_dir).beneficiaries, rules)


AGE_SUMMARY_SQL = f"""
SELECT cd_operadora, count(*) AS n, avg(anos) AS mean_age, stddev_samp(anos) AS stddev_age,
       min(anos) AS min_age, quantile_disc(anos, 0.25) AS q25, quantile_disc(anos, 0.5) AS q50,
       quantile_disc(anos, 0.75) AS q75, max(anos) AS max_age
FROM (SELECT cd_operadora, try_cast({AGE_SQL} AS INT) AS anos FROM beneficiaries)
WHERE cd_operadora IS NOT NULL AND anos IS NOT NULL GROUP BY cd_operadora
"""
