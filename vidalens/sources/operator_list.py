"""Operator lists: operator codes with their zero-based positions."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vidalens.functions.delimited import SEPARATOR
from vidalens.sources.schemas import OPERATOR_LIST_SCHEMA, to_ddl

# Registration codes of the fifteen large operators that are exported when no list is given.
STANDARD_OPERATORS = (
    368253,
    359017,
    5711,
    326305,
    6246,
    339679,
    343889,
    701,
    393321,
    352501,
    304701,
    346659,
    348520,
    302147,
    335690,
)


def create_operator_list(
    spark: SparkSession, codes: Sequence[int] = STANDARD_OPERATORS
) -> DataFrame:
    """Create an operator list from the given codes, preserving their order."""
    entries = pa.table({"pos": range(len(codes)), "cd_operadora": codes})
    return spark.createDataFrame(entries, to_ddl(OPERATOR_LIST_SCHEMA))


def read_operator_list(
    spark: SparkSession, path: str, first: int | None = None
) -> DataFrame:
    """Read an operator list from a semicolon-delimited file with a header, an index and a code.

    A malformed entry fails the read, as skipping it would silently drop an operator's record.
    """
    operators_df = spark.read.csv(
        path,
        schema=to_ddl(OPERATOR_LIST_SCHEMA),
        sep=SEPARATOR,
        header=True,
        mode="FAILFAST",
    )
    return operators_df if first is None else operators_df.orderBy("pos").limit(first)


def filter_by_position(operators_df: DataFrame, position: int) -> DataFrame:
    """Return the entry at the given position, or an empty DataFrame if there is none."""
    return operators_df.filter(col("pos") == position)
