"""Operator market analysis: size rankings, peer comparisons and concentration.

All rankings run on pre-aggregated counts, with one row per operator in each window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    grouping,
    min_by,
    percentile,
    rank,
    row_number,
    struct,
)

from vidalens.functions.measures import has_operator, is_active, percent
from vidalens.operators.demographics import operator_demographics
from vidalens.rules import Rules


def distinct_operator_codes(beneficiaries: DataFrame) -> DataFrame:
    """Return the distinct codes of operators that have beneficiaries."""
    return beneficiaries.filter(has_operator()).select("cd_operadora").distinct()


def largest_operators(
    beneficiaries: DataFrame, operator_register: DataFrame, top: int = 15
) -> DataFrame:
    """Return the ``top`` largest operators per state and nationwide (with a null ``sg_uf``)."""
    market_window = Window.partitionBy("sg_uf")
    return (
        beneficiaries.filter(has_operator())
        .groupBy("cd_operadora", "sg_uf")
        .agg(count("*").alias("people"))
        .groupingSets(
            [["cd_operadora", "sg_uf"], ["cd_operadora"]], "cd_operadora", "sg_uf"
        )
        .agg(F.sum("people").alias("total"), grouping("sg_uf").alias("national"))
        .filter((col("national") == 1) | col("sg_uf").isNotNull())
        .withColumns(
            {
                "place": row_number().over(
                    market_window.orderBy(desc("total"), "cd_operadora")
                ),
                "pct_market": percent("total", F.sum("total").over(market_window)),
            }
        )
        .filter(col("place") <= top)
        .join(
            operator_register.select("cd_operadora", "nm_operadora"),
            "cd_operadora",
            "left",
        )
        .select("sg_uf", "place", "cd_operadora", "nm_operadora", "total", "pct_market")
    )


def rank_among_peers(
    beneficiaries: DataFrame, operator_register: DataFrame, rules: Rules
) -> DataFrame:
    """Rank registered operators by elderly share within each operator type (``ds_modalidade``)."""
    rank_window = Window.partitionBy("ds_modalidade").orderBy(desc("idosos"))
    peer_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        operator_demographics(beneficiaries, rules)
        .join(operator_register.select("cd_operadora", "ds_modalidade"), "cd_operadora")
        .select(
            "cd_operadora",
            "ds_modalidade",
            "idosos",
            count("*").over(peer_window).alias("n_peers"),
            rank().over(rank_window).cast("bigint").alias("peer_rank"),
            percentile("idosos", 0.5).over(peer_window).alias("peer_median"),
        )
    )


def compute_market_concentration(beneficiaries: DataFrame) -> DataFrame:
    """Compute active members, the leading operator and the Herfindahl index per municipality.

    For ``hhi``, the sum of squared shares equals the sum of squared counts divided by the squared
    total, which avoids a second pass to join the total back to each operator.
    """
    operator_members = col("people")
    total_members = col("members")
    return (
        beneficiaries.filter(
            is_active() & has_operator() & col("cd_municipio").isNotNull()
        )
        .groupBy("cd_municipio", "cd_operadora")
        .agg(count("*").alias("people"))
        .groupBy("cd_municipio")
        .agg(
            F.sum(operator_members).alias("members"),
            count("*").alias("n_operators"),
            min_by("cd_operadora", struct(-operator_members, "cd_operadora")).alias(
                "leader"
            ),
            F.max(operator_members).alias("most"),
            F.sum(operator_members**2).alias("squares"),
        )
        .select(
            "cd_municipio",
            "members",
            "n_operators",
            "leader",
            percent("most", total_members).alias("leader_pct"),
            (col("squares") / total_members**2 * 10_000).alias("hhi"),
        )
    )
