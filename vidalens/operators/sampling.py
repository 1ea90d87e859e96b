"""Stratified random sampling with a fixed sample size per operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from vidalens.functions.measures import has_operator
from vidalens.operators.lookups import lookup_join
from vidalens.scratch import materialize_as_parquet, checkpointed

# Duplicates of a row are numbered in ranges of this size so the work can be split across tasks.
COPIES_PER_RANGE = 1 << 20


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Return each input row as a ``row`` struct with its ``copy`` index among identical rows."""
    n_copies = col("count")
    range_start = col("first")
    row_counts = df.groupBy(*df.columns).count()
    ranges = materialize_as_parquet(
        row_counts.select(
            struct(*df.columns).alias("row"),
            "count",
            explode(sequence(lit(1), n_copies, lit(COPIES_PER_RANGE))).alias("first"),
        )
    )
    overflow_ranges = ranges.filter(range_start > 1).repartition(
        df.sparkSession.sparkContext.defaultParallelism
    )
    copy_indices = sequence(
        range_start, least(range_start + COPIES_PER_RANGE - 1, n_copies)
    )
    return (
        ranges.filter(range_start == 1)
        .union(overflow_ranges)
        .select("row", explode(copy_indices).alias("copy"))
    )


def sample_per_operator(
    df: DataFrame, size: int = 1000, seed: int = 0, margin: float = 1.25
) -> DataFrame:
    """Sample ``min(n, size)`` of each operator's ``n`` rows without replacement, adding ``weight``.

    Each row is scored by hashing the seed, its values and its duplicate index, and the lowest
    scores are selected, so the sample depends only on the data and the seed. Rows are pre-filtered
    to about ``margin`` times the sample size before ranking, so large operators do not skew the
    window. If too few rows remain for any operator, sampling is retried with a larger margin,
    which does not affect the final selection.
    """
    if size < 1:
        raise ValueError("the sample size must be at least 1")
    df = df.filter(has_operator())
    population_sizes = checkpointed(
        df.groupBy("cd_operadora").agg(count("*").alias("population"))
    )
    sample_size = least("population", lit(size))
    expected_count = population_sizes.agg(F.sum(sample_size)).first()[0] or 0

    # xxhash64 skips nulls, so also hash a null flag for each column.
    null_flags = (col("row")[name].isNull() for name in df.columns)
    score = xxhash64(lit(seed), "row", "copy", *null_flags) / 2.0**64 + 0.5
    scored_rows = _number_duplicates(df).select("row.*", score.alias("ticket"))
    scored_rows = lookup_join(scored_rows, population_sizes, ["cd_operadora"])
    rank = row_number().over(Window.partitionBy("cd_operadora").orderBy("ticket"))
    while True:
        sample = checkpointed(
            scored_rows.filter(col("ticket") * col("population") <= margin * size)
            .withColumn("place", rank)
            .filter(col("place") <= size)
            .select(*df.columns, (col("population") / sample_size).alias("weight"))
        )
        if sample.count() >= expected_count:
            return sample
        margin *= 4
