"""DuckDB SQL fragments shared by the report queries."""


def integer_sql(expr: str, data_type: str = "BIGINT") -> str:
    """Build SQL that casts a string expression to an integer, or NULL if it is invalid."""
    return (
        f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') "
        f"THEN try_cast({expr} AS {data_type}) END"
    )


def contract_counts_sql(count_expr: str = "*", folded: bool = False) -> str:
    """Build a ``count(count_expr)`` aggregate for each of the three contract types."""
    template = "upper(strip_accents(trim({}, ' ')))" if folded else "{}"
    return ", ".join(
        f"count({count_expr}) FILTER ({template.format('de_tipo_contratacao')} = {template.format(label)})"
        f" AS {alias}"
        for alias, label in (
            ("coletivo_empresarial", "'COLETIVO EMPRESARIAL'"),
            ("individual_familiar", "'INDIVIDUAL OU FAMILIAR'"),
            ("coletivo_adesao", "'COLETIVO POR ADESÃO'"),
        )
    )


def records_sql(beneficiaries: str, plans: str, operators: str) -> str:
    """Build the indicator query for a table of operators from typed beneficiary and plan rows."""
    return f"""
    WITH people AS (FROM {beneficiaries}), plans AS (FROM {plans}),
    bands AS (SELECT cd_operadora, {BAND_COUNTS_SQL} FROM people GROUP BY ALL),
    mix AS (SELECT cd_operadora, {contract_counts_sql()} FROM plans GROUP BY ALL),
    counts AS (
        SELECT listed.*, coalesce(total, 0) AS total, (SELECT count(*) FROM plans) AS total_plans,
               coalesce(p15, 0) AS p15, coalesce(p60, 0) AS p60, coalesce(p1559, 0) AS p1559,
               coalesce(coletivo_empresarial, 0) AS coletivo_empresarial,
               coalesce(individual_familiar, 0) AS individual_familiar,
               coalesce(coletivo_adesao, 0) AS coletivo_adesao
        FROM {operators} AS listed
        LEFT JOIN bands USING (cd_operadora) LEFT JOIN mix USING (cd_operadora))
    SELECT *, coletivo_empresarial + coletivo_adesao AS coletivo,
           coletivo_empresarial + individual_familiar + coletivo_adesao AS total_contratos,
           {COLLECTIVE_SHARE_SQL} AS pct_coletivo, {RATIOS_SQL},
           (SELECT avg({AGE_SQL}) FROM people) AS media_anos
    FROM counts"""


AGE_SQL = "(2024 - dt_nascimento::BIGINT)"
IS_ACTIVE_SQL = "cd_bene_motiv_cancelamento IS NULL"
STATE_SQL = "coalesce(nullif(upper(trim(sg_uf, ' ')), ''), 'XX')"
CONTRACT_LABELS_SQL = (
    "['COLETIVO EMPRESARIAL', 'INDIVIDUAL OU FAMILIAR', 'COLETIVO POR ADESÃO']"
)

BAND_COUNTS_SQL = f"""count(*) AS total, count(*) FILTER ({AGE_SQL} <= 15) AS p15,
    count(*) FILTER ({AGE_SQL} >= 60) AS p60, count(*) FILTER ({AGE_SQL} BETWEEN 15 AND 59) AS p1559"""

RATIOS_SQL = """p60 / nullif(total, 0) * 100 AS idosos,
    (p15 + p60) / nullif(p1559, 0) * 100 AS razao_dependencia,
    p60 / nullif(p15, 0) * 100 AS indice_envelhecimento"""

COLLECTIVE_SHARE_SQL = """(coletivo_empresarial + coletivo_adesao)
    / nullif(coletivo_empresarial + individual_familiar + coletivo_adesao, 0) * 100"""

PLANS_SQL = f"(SELECT * REPLACE ({integer_sql('cd_operadora')} AS cd_operadora) FROM plan_hospitals)"

ALL_OPERATORS_SQL = f"""(
    FROM (SELECT cd_operadora FROM beneficiaries UNION SELECT cd_operadora FROM {PLANS_SQL})
    WHERE cd_operadora IS NOT NULL)"""

UPDATED_REGISTRY_SQL = """(
    SELECT id_beneficiario, cd_operadora, tp_sexo, dt_nascimento, cd_bene_motiv_cancelamento,
           id_plano, sg_uf, id_movimento
    FROM (
        FROM beneficiaries ANTI JOIN beneficiary_updates USING (id_beneficiario)
        UNION ALL BY NAME
        FROM beneficiary_updates
        QUALIFY row_number() OVER (
            PARTITION BY id_beneficiario ORDER BY dt_movimento DESC, id_movimento DESC) = 1
            AND tp_movimento <> 'EXCLUSAO'))"""

# All lines of both archived deliveries, decoded and split into fields.
# Latin-1 bytes map directly to Unicode code points.
DELIVERED_LINES_SQL = """(
    SELECT *, [regexp_replace(field, '^"(.*)"$', '\\1')
               FOR field IN regexp_extract_all(line_text || ';', '((?:"[^"]*"|[^;])*);', 1)]
              AS fields
    FROM (
        SELECT 'beneficiaries' AS source, file_name, line_no, raw_line AS line_text
        FROM beneficiary_lines
        UNION ALL
        SELECT 'plans', file_name, line_no, coalesce(array_to_string(
            [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(raw_line), '..')], ''), '')
        FROM plan_lines))"""

DATA_LINES_SQL = f"""(
    WITH lines AS MATERIALIZED (FROM {DELIVERED_LINES_SQL})
    SELECT line.*, coalesce(head.fields, []) AS header
    FROM lines AS line LEFT JOIN (FROM lines WHERE line_no = 0) AS head USING (source, file_name)
    WHERE ends_with(file_name, '.csv') AND line.line_no > 0 AND trim(line.line_text, ' ') <> '')"""


def field_sql(column_name: str) -> str:
    """Build SQL that looks up a field by header name in a ``DATA_LINES_SQL`` row."""
    return f"nullif(fields[list_position(header, '{column_name}')], '')"
