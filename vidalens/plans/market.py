"""Reports that list, rank and group operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidalens.jobs.operator_list import save_operator_list
from vidalens.operators import market
from vidalens.operators.beneficiaries import filter_by_rules
from vidalens.plans.extract import EXTRACT_RULES
from vidalens.plans.sql_parts import IS_ACTIVE_SQL, AGE_SQL
from vidalens.rules import Rules
from vidalens.scratch import new_scratch_path
from vidalens.sources.operator_list import read_operator_list
from vidalens.sources.tables import Registry


def operator_list_file(
    spark: SparkSession, data_dir: str, first: int = 16, output: str | None = None
) -> DataFrame:
    """Write all operator codes to a file and read back the first entries as a work list."""
    output = output or new_scratch_path(spark, "operator-list")
    path = save_operator_list(Registry(spark, data_dir).beneficiaries, output)
    return read_operator_list(spark, path, first)


OPERATOR_LIST_FILE_SQL = """
SELECT row_number() OVER (ORDER BY cd_operadora) - 1 AS pos, cd_operadora
FROM beneficiaries WHERE cd_operadora IS NOT NULL GROUP BY cd_operadora QUALIFY pos < 16
"""


def largest_operators(
    spark: SparkSession, data_dir: str, rules: Rules = EXTRACT_RULES, top: int = 15
) -> DataFrame:
    """Return the top operators by beneficiary count, nationwide and per state."""
    registry = Registry(spark, data_dir)
    return market.largest_operators(
        filter_by_rules(registry.beneficiaries, rules), registry.operators, top
    )


LARGEST_OPERATORS_SQL = """
WITH sizes AS (
    SELECT sg_uf, cd_operadora, count(*) AS total
    FROM (SELECT sg_uf, cd_operadora FROM beneficiaries WHERE sg_uf IS NOT NULL
          UNION ALL SELECT NULL, cd_operadora FROM beneficiaries)
    WHERE cd_operadora IS NOT NULL GROUP BY ALL)
SELECT sizes.sg_uf,
       row_number() OVER (PARTITION BY sizes.sg_uf ORDER BY total DESC, cd_operadora)::INT AS place,
       cd_operadora, nm_operadora, total,
       total / sum(total) OVER (PARTITION BY sizes.sg_uf) * 100 AS pct_market
FROM sizes LEFT JOIN operators USING (cd_operadora) QUALIFY place <= 15
"""


def operator_peer_rank(
    spark: SparkSession, data_dir: str, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Rank operators by elderly share within each operator type."""
    registry = Registry(spark, data_dir)
    return market.rank_among_peers(registry.beneficiaries, registry.operators, rules)


OPERATOR_PEER_RANK_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY ds_modalidade) AS n_peers,
       rank() OVER (PARTITION BY ds_modalidade ORDER BY idosos DESC) AS peer_rank,
       median(idosos) OVER (PARTITION BY ds_modalidade) AS peer_median
FROM (SELECT cd_operadora, ds_modalidade, count(*) FILTER ({AGE_SQL} >= 60) / count(*) * 100 AS idosos
      FROM beneficiaries JOIN operators USING (cd_operadora) GROUP BY cd_operadora, ds_modalidade)
"""


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each municipality's concentration (HHI) and leading operator by active members."""
    return market.compute_market_concentration(Registry(spark, data_dir).beneficiaries)


MARKET_CONCENTRATION_SQL = f"""
SELECT cd_municipio, sum(n)::BIGINT AS members, count(*) AS n_operators,
       first(cd_operadora ORDER BY n DESC, cd_operadora) AS leader, max(share) AS leader_pct,
       sum(share * share) AS hhi
FROM (
    SELECT cd_municipio, cd_operadora, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY cd_municipio) * 100 AS share
    FROM beneficiaries WHERE {IS_ACTIVE_SQL} AND cd_operadora IS NOT NULL AND cd_municipio IS NOT NULL
    GROUP BY cd_municipio, cd_operadora)
GROUP BY cd_municipio
"""
