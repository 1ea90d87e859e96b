"""Mix sources to target weights using hash-based sampling.

Each document gets a sampling key (the ``ticket`` column), a hash of its id and text. A source's
target is met by a number of full epochs, plus one extra copy of each document whose key is below a
threshold. Sizes are aggregated by source and the key's leading bits; only the bucket containing the
target is split by further bits, until it holds a single key. No document is sorted or shuffled.

Budgets are nested: the sample for a smaller budget is a subset of the sample for any larger one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from vidalens.llm.words import WORD_PATTERN
from vidalens.scratch import materialize_as_parquet

TICKET_BITS = 60
BUCKET_BITS = 12

# Weights are assigned per source. Inputs with more sources than this are rejected.
MAX_SOURCES = 1_000_000

Weights = Mapping[str | None, float]


@dataclass(frozen=True)
class Quota:
    """Sampling quota for a budget and source: full ``epochs`` plus the keys below ``threshold``.

    ``missing`` is the remaining shortfall from ``target``.
    """

    budget: float
    source: str | None
    source_size: int
    target: float
    epochs: int
    threshold: int
    missing: float


_QUOTA = pa.schema(
    {
        "budget": pa.float64(),
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "epochs": pa.int64(),
        "threshold": pa.int64(),
        "missing": pa.float64(),
    }
)


def round_robin_weights(*weights: float) -> Callable[[Sequence[str | None]], Weights]:
    """Return a function that assigns ``weights`` to sources in round-robin order."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def compute_capped_targets(
    sizes: Mapping[str | None, int],
    weights: Weights,
    total: Fraction,
    max_epochs: float,
) -> dict[str | None, Fraction]:
    """Split ``total`` by weight, cap each source at ``max_epochs`` and redistribute the excess."""
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        share = total * active_weights[source] / remaining_weight
        targets[source] = min(share, Fraction(max_epochs) * sizes[source])
        total -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


def _with_sampling_key(docs: DataFrame, seed: int, *columns: Column) -> DataFrame:
    sampling_key = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - TICKET_BITS
    )
    return docs.select(
        col("source").cast("string"), sampling_key.alias("ticket"), *columns
    )


def _with_quotas(df: DataFrame, quotas: Sequence[Quota]) -> DataFrame:
    quotas_df = _quotas_to_df(df.sparkSession, quotas).withColumnRenamed(
        "source", "quota_source"
    )
    same_source = col("source").eqNullSafe(col("quota_source"))
    return df.join(broadcast(quotas_df), same_source).drop("quota_source")


def _quotas_to_df(spark: SparkSession, quotas: Sequence[Quota]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist([vars(quota) for quota in quotas], _QUOTA)
    )


def _find_boundary_buckets(
    sizes: DataFrame, quotas: Sequence[Quota], low_bits: int
) -> list[Row]:
    """Find the first bucket from each threshold whose cumulative size exceeds the shortfall."""
    sampling_key = col("ticket")
    width = 1 << low_bits + BUCKET_BITS
    cumulative_size = F.sum("size").over(
        Window.partitionBy("budget", "source").orderBy("bucket")
    )
    return (
        _with_quotas(sizes, quotas)
        .filter((sampling_key - col("threshold")).between(0, width - 1))
        .groupBy(
            "budget",
            "source",
            "missing",
            shiftright(sampling_key, low_bits).alias("bucket"),
        )
        .agg(
            F.sum("size").alias("size"),
            F.min(sampling_key).alias("first"),
            F.max(sampling_key).alias("last"),
        )
        .withColumn("missing", col("missing") - (cumulative_size - col("size")))
        .filter((col("missing") >= 0) & (col("missing") < col("size")))
        .collect()
    )


def _refine_thresholds(sizes: DataFrame, quotas: Sequence[Quota]) -> list[Quota]:
    """Return the quotas with the thresholds that bring them closest to their targets."""
    by_key = {(quota.budget, quota.source): quota for quota in quotas}
    pending = [quota for quota in quotas if quota.missing]
    low_bits = TICKET_BITS
    while pending:
        low_bits -= BUCKET_BITS
        boundaries = _find_boundary_buckets(sizes, pending, low_bits)
        pending = []
        for bucket in boundaries:
            key = bucket.budget, bucket.source
            if bucket.first == bucket.last:
                include = 2 * bucket.missing >= bucket.size
                threshold = bucket.first + include
                missing = bucket.missing - include * bucket.size
                by_key[key] = replace(by_key[key], threshold=threshold, missing=missing)
            else:
                threshold = bucket.bucket << low_bits
                by_key[key] = replace(
                    by_key[key], threshold=threshold, missing=bucket.missing
                )
                pending.append(by_key[key])
    return list(by_key.values())


@dataclass(frozen=True)
class Mixture:
    """Sampling plan for a corpus: its quotas and the materialized ``sizes`` of its documents."""

    sizes: DataFrame
    quotas: Sequence[Quota]
    budgets: Sequence[float]
    seed: int

    def _with_copies(self, df: DataFrame, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(f"the mixture was planned for the budgets {self.budgets}")
        extra_copy = (col("ticket") < col("threshold")).cast("int")
        quotas = [quota for quota in self.quotas if quota.budget == budget]
        return _with_quotas(df, quotas).withColumn("copies", col("epochs") + extra_copy)

    def report(self, budget: float = 1.0) -> DataFrame:
        """Return each document's size and sampled amount, with its source's size and target."""
        sampled_size = (col("copies") * col("size")).alias("taken")
        return self._with_copies(self.sizes, budget).select(
            "doc_id", "size", "source_size", "target", sampled_size, "copies", "source"
        )

    def draw(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """Sample the ``docs`` this plan was built for, emitting one unchanged row per copy."""
        df = self._with_copies(
            _with_sampling_key(docs, self.seed, struct("*").alias("row")), budget
        )
        return df.select(inline(array_repeat("row", col("copies").cast("int"))))


def plan_mixture(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[str | None]], Weights],
    budgets: Sequence[float] = (1.0,),
    max_epochs: float = 3,
    size: Column | None = None,
    seed: int = 0,
) -> Mixture:
    """Plan mixtures of ``docs`` (doc_id, text, source) for budgets given as fractions of its size.

    ``weights`` may be a function that receives the sources sorted by code point, nulls last. A
    document's ``size`` defaults to its word count. Each source deviates from its target by at
    most half the total size of the rows sharing one sampling key.

    A null source is treated like any other, and sources with no weight or size are excluded. Null
    and empty texts have size 0. Rows with the same id and text share a sampling key, so they are
    sampled equally often. Empty input gives an empty mixture; other columns are ignored.
    """
    size = regexp_count("text", lit(WORD_PATTERN)) if size is None else size
    size = coalesce(size.cast("bigint"), lit(0)).alias("size")
    sizes = materialize_as_parquet(_with_sampling_key(docs, seed, col("doc_id"), size))
    totals = dict(sizes.groupBy("source").agg(F.sum("size")).head(MAX_SOURCES + 1))
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources: group them before weighting them"
        )
    if callable(weights):
        weights = weights(sorted(totals, key=lambda source: (source is None, source)))
    if min([max_epochs, *budgets, *weights.values()]) < 0:
        raise ValueError("weights, budgets and max_epochs must not be negative")

    quotas = []
    for budget in set(budgets):
        total = Fraction(budget) * sum(totals.values())
        for source, target in compute_capped_targets(
            totals, weights, total, max_epochs
        ).items():
            epochs, remainder = divmod(target, totals[source] or 1)
            quota = Quota(
                budget,
                source,
                totals[source],
                float(target),
                epochs,
                0,
                float(remainder),
            )
            quotas.append(quota)
    return Mixture(sizes, _refine_thresholds(sizes, quotas), tuple(budgets), seed)
