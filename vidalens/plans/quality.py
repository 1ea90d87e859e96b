"""Data quality reports for raw deliveries and parsed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidalens.jobs import ingest
from vidalens.operators import quality
from vidalens.plans.extract import EXTRACT_RULES
from vidalens.plans.sql_parts import (
    DATA_LINES_SQL,
    DELIVERED_LINES_SQL,
    PLANS_SQL,
    field_sql,
    integer_sql,
)
from vidalens.rules import Rules
from vidalens.scratch import new_scratch_path
from vidalens.sources.lines import RawDelivery
from vidalens.sources.schemas import BENEFICIARY_FILES, PLAN_FILES
from vidalens.sources.tables import Registry


def _read_archived_deliveries(spark: SparkSession, data_dir: str) -> list[RawDelivery]:
    registry = Registry(spark, data_dir)
    return [
        RawDelivery.from_table(registry.beneficiary_lines, BENEFICIARY_FILES),
        RawDelivery.from_table(registry.plan_lines, PLAN_FILES),
    ]


def source_file_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and return an audit of each source file: ignored, missing columns, empty or ok."""
    output = output or new_scratch_path(spark, "audit")
    return ingest.audit_deliveries(_read_archived_deliveries(spark, data_dir), output)


SOURCE_FILE_AUDIT_SQL = f"""
WITH files AS (
    SELECT source, file_name, coalesce(any_value(fields) FILTER (line_no = 0), []) AS header
    FROM {DELIVERED_LINES_SQL} GROUP BY source, file_name),
counts AS (
    SELECT source, file_name, count(*) AS n, count(*) FILTER (len(fields) <> len(header)) AS ragged
    FROM {DATA_LINES_SQL} GROUP BY source, file_name),
measures AS (
    SELECT source, file_name, len(header)::INT AS n_columns,
           coalesce(array_to_string([name FOR name IN if(source = 'plans',
               ['ID_PLANO', 'CD_OPERADORA', 'CONTRATACAO', 'DE_TIPO_CONTRATACAO', 'SG_UF'],
               ['CD_OPERADORA', 'TP_SEXO', 'DT_NASCIMENTO', 'CD_BENE_MOTIV_CANCELAMENTO'])
               IF NOT list_contains(header, name)], ','), '') AS missing_columns,
           coalesce(n, 0) AS data_lines, coalesce(ragged, 0) AS ragged_lines
    FROM files LEFT JOIN counts USING (source, file_name) WHERE ends_with(file_name, '.csv'))
SELECT source, file_name,
       CASE WHEN n_columns IS NULL THEN 'ignored' WHEN missing_columns <> '' THEN 'missing_columns'
            WHEN data_lines = 0 THEN 'empty' ELSE 'ok' END AS status,
       n_columns, missing_columns, data_lines, ragged_lines
FROM files LEFT JOIN measures USING (source, file_name)
"""


def source_line_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the delivery into typed tables and a quarantine, and return the quarantined lines."""
    output = output or new_scratch_path(spark, "screening")
    return ingest.validate_deliveries(
        _read_archived_deliveries(spark, data_dir), output
    ).quarantined()


SOURCE_LINE_QUARANTINE_SQL = f"""
SELECT source, file_name, line_text,
       CASE WHEN len(fields) <> len(header) THEN 'field_count'
            WHEN {integer_sql(field_sql("CD_OPERADORA"))} IS NULL THEN 'operator_code'
            WHEN source = 'beneficiaries' AND {field_sql("DT_NASCIMENTO")} IS NOT NULL
                 AND {integer_sql(field_sql("DT_NASCIMENTO"), "INT")} IS NULL THEN 'birth_year'
       END AS reason
FROM {DATA_LINES_SQL} WHERE reason IS NOT NULL
"""


def source_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type of each source column, for comparison with the declared schema."""
    return ingest.infer_column_types(_read_archived_deliveries(spark, data_dir))


SOURCE_TYPE_INFERENCE_SQL = f"""
WITH cells AS (
    SELECT source, file_name, unnest(fields) AS column_name, NULL AS value
    FROM {DELIVERED_LINES_SQL} WHERE line_no = 0 AND ends_with(file_name, '.csv')
    UNION ALL
    SELECT source, file_name, unnest(header), nullif(unnest(fields[:len(header)]), '')
    FROM {DATA_LINES_SQL}),
tested AS (SELECT *, regexp_full_match(value, '-?[0-9]+') AS whole FROM cells)
SELECT source, column_name, count(DISTINCT file_name) AS n_files, count(value) AS n_values,
       CASE count(value)
           WHEN 0 THEN 'string'
           WHEN count(try_cast(value AS INT)) FILTER (whole) THEN 'int'
           WHEN count(try_cast(value AS BIGINT)) FILTER (whole) THEN 'bigint'
           WHEN count(*) FILTER (regexp_full_match(value, '-?[0-9]+([.][0-9]+)?')) THEN 'double'
           WHEN count(try_cast(value AS DATE))
               FILTER (regexp_full_match(value, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')) THEN 'date'
           ELSE 'string' END AS inferred_type
FROM tested GROUP BY source, column_name
"""


def beneficiary_quality(
    spark: SparkSession, data_dir: str, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Count the invalid beneficiary rows that bias each operator's indicators."""
    registry = Registry(spark, data_dir)
    return quality.count_beneficiary_faults(
        registry.beneficiaries, registry.municipalities, rules.year
    )


BENEFICIARY_QUALITY_SQL = """
SELECT cd_operadora, count(*) AS total, count(*) FILTER (faults[1]) AS birth_missing,
       count(*) FILTER (faults[2]) AS birth_future, count(*) FILTER (faults[3]) AS birth_too_old,
       count(*) FILTER (faults[4]) AS sex_invalid, count(*) FILTER (faults[5]) AS cancel_mismatch,
       count(*) FILTER (faults[6]) AS dates_reversed, count(*) FILTER (faults[7]) AS place_invalid,
       count(*) FILTER (NOT list_bool_or(faults)) AS clean
FROM (
    SELECT cd_operadora,
           [dt_nascimento IS NULL, dt_nascimento > 2024, dt_nascimento < 1914,
            coalesce(tp_sexo, '') NOT IN ('F', 'M'),
            (cd_bene_motiv_cancelamento IS NULL) <> (dt_cancelamento IS NULL),
            dt_cancelamento < dt_contratacao, nm_municipio IS NULL] AS faults
    FROM beneficiaries LEFT JOIN municipalities USING (cd_municipio, sg_uf))
GROUP BY cd_operadora
"""


def operator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sources contain each operator code, to explain partially empty records."""
    registry = Registry(spark, data_dir)
    return quality.operator_coverage(
        registry.beneficiaries, registry.plan_hospitals, registry.operators
    )


OPERATOR_COVERAGE_SQL = f"""
SELECT cd_operadora, nm_operadora, coalesce(people, 0) AS beneficiary_rows,
       coalesce(links, 0) AS plan_rows,
       CASE WHEN people > 0 AND links > 0 THEN 'both' WHEN people > 0 THEN 'beneficiaries_only'
            WHEN links > 0 THEN 'plans_only' ELSE 'neither' END AS status
FROM operators
FULL JOIN (SELECT cd_operadora, count(*) AS people FROM beneficiaries GROUP BY ALL)
    USING (cd_operadora)
FULL JOIN (SELECT cd_operadora, count(*) AS links FROM {PLANS_SQL} GROUP BY ALL) USING (cd_operadora)
WHERE cd_operadora IS NOT NULL
"""


def plan_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per plan and flag plans with conflicting operators or contract types."""
    return quality.plan_key_check(Registry(spark, data_dir).plan_hospitals)


PLAN_KEY_CHECK_SQL = f"""
SELECT id_plano, count(*) AS n_rows, count(DISTINCT id_estabelecimento) AS n_hospitals,
       count(DISTINCT cd_operadora) AS n_operators, count(DISTINCT de_tipo_contratacao) AS n_types,
       n_operators > 1 OR n_types > 1 AS conflicting
FROM {PLANS_SQL} WHERE id_plano IS NOT NULL GROUP BY id_plano
"""
