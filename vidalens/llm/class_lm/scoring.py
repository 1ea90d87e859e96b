"""Score texts in two stages: partial scores from broadcast tables, then a join for rare words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, monotonically_increasing_id

from vidalens.llm.arrays import lengths_to_offsets, row_sums
from vidalens.llm.class_lm.counts import HashedTokens
from vidalens.llm.class_lm.model import DISCOUNT, ClassTables, LanguageModel
from vidalens.llm.words import rebatch_by_bytes, sanitize_text
from vidalens.operators.lookups import lookup_join
from vidalens.scratch import materialize_as_parquet

# Pseudocount for additive smoothing of the unigram baseline.
BASE_PRIOR = 0.5

_SUM_COLUMNS = ("n_known", "base_score", "score")
_PARTIAL_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double, "
    "rare array<struct<token: bigint, home: int>>"
)


def _compute_partial_scores(
    batch: pa.RecordBatch, tables: ClassTables
) -> pa.RecordBatch:
    """Score each text with its rare tokens treated as unseen, and list those tokens in ``rare``."""
    tokens = HashedTokens.of(batch["text"])
    class_ids = tables.classes[tables.units.of(tokens.hashes, tokens.pools())]
    counts = np.r_[tables.head.to_numpy(), 0][
        tables.head.index.get_indexer(tokens.hashes)
    ]
    is_rare = counts == 0
    seen_emissions = (
        np.log10(np.maximum(counts, 1) - DISCOUNT) + tables.scale[class_ids]
    )
    emissions = np.where(is_rare, tables.unseen[class_ids], seen_emissions)
    transitions = tables.transitions[np.roll(class_ids, 1), class_ids]
    rare_fields = [tokens.hashes[is_rare], class_ids[is_rare].astype(np.int32)]
    rare_offsets = lengths_to_offsets(row_sums(is_rare, tokens.bounds)).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(tokens.bounds),
            "n_known": row_sums(~is_rare, tokens.bounds),
            "base_score": row_sums(np.log10(counts + BASE_PRIOR), tokens.bounds),
            "score": row_sums(transitions + emissions, tokens.bounds),
            "rare": pa.ListArray.from_arrays(
                rare_offsets, pa.StructArray.from_arrays(rare_fields, ["token", "home"])
            ),
        }
    )


def _compute_rare_token_corrections(
    partial_df: DataFrame, model: LanguageModel
) -> DataFrame:
    """Return corrections to each row's partial scores for rare tokens seen in training."""
    count = col("count")
    emission_adjustment = lit(model.tables.scale - model.tables.unseen)[col("home")]
    return lookup_join(
        partial_df.select("row", inline("rare")), model.counts, ["token"]
    ).select(
        "row",
        lit(1).alias("n_known"),
        F.log10(count / BASE_PRIOR + 1).alias("base_score"),
        (F.log10(count - DISCOUNT) + emission_adjustment).alias("score"),
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the likelihood of the full text of each row in ``docs`` (doc_id, text).

    Returns doc_id, n_tokens (words plus the end-of-text token), n_known (tokens seen in training),
    score (log10 probability), perplexity (per token) and base_score (log10 probability under a
    unigram model with add-0.5 smoothing).

    A null or empty text is scored as just the end-of-text token. Rows with duplicate or null ids
    are scored separately, empty input returns no rows, and other columns are ignored.
    """
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(model.tables)

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            yield _compute_partial_scores(batch, broadcast_tables.value)

    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text())
    scored_df = texts.mapInArrow(score_partition, _PARTIAL_SCORES_SCHEMA)
    partial_df = materialize_as_parquet(
        scored_df.withColumn("row", monotonically_increasing_id())
    )
    combined_df = partial_df.drop("rare").unionByName(
        _compute_rare_token_corrections(partial_df, model), allowMissingColumns=True
    )
    totals_df = combined_df.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        *(F.sum(name).alias(name) for name in ("n_tokens", *_SUM_COLUMNS)),
    )
    base_log_normalizer = log10(model.n_tokens + BASE_PRIOR * (model.n_types + 1))
    return totals_df.drop("row").withColumns(
        {
            "base_score": col("base_score") - col("n_tokens") * base_log_normalizer,
            "perplexity": F.pow(10.0, -col("score") / col("n_tokens")),
        }
    )
