"""Change detection between the stored plan-hospital links and a new delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit, when

from vidalens.functions.measures import sum_counts
from vidalens.operators.contracts import with_numeric_operator_code
from vidalens.operators.lookups import lookup_join
from vidalens.scratch import materialize_as_parquet

LINK_KEYS = ("id_plano", "id_estabelecimento")

# Link attributes used by the indicators. Differences in other columns are ignored.
COMPARED_COLUMNS = ("cd_operadora", "de_tipo_contratacao")

_ROW_COUNT_COLUMNS = ("stored_rows", "delivered_rows")


def _with_side_counts(plans: DataFrame, count_col: str) -> DataFrame:
    counts = (lit(int(name == count_col)).alias(name) for name in _ROW_COUNT_COLUMNS)
    return (
        with_numeric_operator_code(plans)
        .dropna(subset=list(LINK_KEYS))
        .select(*LINK_KEYS, *COMPARED_COLUMNS, *counts)
    )


def diff_links(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return the plan-hospital links that differ, with their row counts on each side.

    ``change_type`` is ``added``, ``removed``, ``changed`` (a different set of ``COMPARED_COLUMNS``
    values) or ``plan_absent`` (the delivery has no links for the plan, which more often means a
    missing file than a closed plan). Rows with a null plan or hospital are dropped.

    Uses a union and two aggregations instead of an outer join, so heavily duplicated links are
    reduced before the shuffle and each side is read once.
    """
    only_delivered, only_stored = (col(name) == 0 for name in _ROW_COUNT_COLUMNS)
    links = materialize_as_parquet(
        _with_side_counts(stored, "stored_rows")
        .union(_with_side_counts(delivered, "delivered_rows"))
        .groupBy(*LINK_KEYS, *COMPARED_COLUMNS)
        .agg(*sum_counts(*_ROW_COUNT_COLUMNS))
        .withColumn("differs", only_delivered | only_stored)
        .groupBy(*LINK_KEYS)
        .agg(*sum_counts(*_ROW_COUNT_COLUMNS), bool_or("differs").alias("differs"))
    )
    delivered_plans = materialize_as_parquet(
        links.filter(~only_stored)
        .select("id_plano", lit(True).alias("plan_came"))
        .distinct()
    )
    change_type = (
        when(only_delivered, "added")
        .when(~only_stored, "changed")
        .when(col("plan_came"), "removed")
        .otherwise("plan_absent")
    )
    return lookup_join(
        links.filter("differs"), delivered_plans, ["id_plano"], "left"
    ).select(*LINK_KEYS, change_type.alias("change_type"), *_ROW_COUNT_COLUMNS)
