"""Train a quality classifier from labeller votes on a corpus and score documents with it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, struct

from vidalens.llm.quality.label_model import LabelModel
from vidalens.llm.quality.labellers import LABELLERS, Labeller, apply_labellers
from vidalens.llm.quality.scorer import LinearScorer
from vidalens.llm.training import sample_texts, score_column, sampling_hash
from vidalens.llm.words import iter_text_slices, sanitize_text
from vidalens.scratch import materialize_as_parquet

# Each labeller has three possible votes, so at most 531,441 patterns are collected to the driver.
MAX_LABELLERS = 12


@dataclass(frozen=True)
class QualityModel:
    """A trained scorer and the estimated accuracy of each labeller."""

    scorer: LinearScorer
    accuracies: dict[str, float]


def _votes_column(labellers: Sequence[Labeller]) -> Column:
    @arrow_udf("array<tinyint>")
    def compute_votes(texts: pa.Array) -> pa.Array:
        votes = np.vstack(
            [
                apply_labellers(texts[rows], labellers)
                for rows in iter_text_slices(texts)
            ]
        )
        return pa.array(list(votes), pa.list_(pa.int8()))

    return compute_votes(sanitize_text()).alias("votes")


def train_quality(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    max_rows: int = 12_000,
    max_bytes: int = 48 << 20,
    seed: int = 0,
) -> QualityModel:
    """Train a weakly supervised quality model using only the ``text`` column of ``docs``.

    Labeller accuracies are estimated from the votes on all distinct texts, so duplicates count
    once. The scorer is fitted on a sample of untruncated texts, capped at ``max_rows`` and
    ``max_bytes``. A model trained on no documents scores 0.5 for any text that contains words.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"there must be from 1 to {MAX_LABELLERS} labellers")
    n_bytes = octet_length(sanitize_text()).alias("n_bytes")
    votes_df = materialize_as_parquet(
        docs.select(sampling_hash(), n_bytes, _votes_column(labellers)).distinct()
    )
    pattern_counts = votes_df.groupBy("votes").count().orderBy("votes").toArrow()
    patterns = np.array(pattern_counts["votes"].to_pylist(), np.int64).reshape(
        -1, len(labellers)
    )
    label_model = LabelModel.fit(patterns, pattern_counts["count"].to_numpy())

    posteriors = pattern_counts.append_column(
        "target", pa.array(label_model.posterior(patterns))
    )
    labelled_df = votes_df.join(
        broadcast(docs.sparkSession.createDataFrame(posteriors)), "votes"
    )
    sample = sample_texts(docs, [labelled_df], max_rows, max_bytes)
    scorer = LinearScorer.fit(sample["text"], sample["target"].to_numpy(), seed)
    names = [labeller.name for labeller in labellers]
    return QualityModel(scorer, dict(zip(names, label_model.accuracies.tolist())))


def _score_and_flag(
    docs: DataFrame, model: QualityModel, threshold: float, passthrough_col: Column
) -> DataFrame:
    score = score_column(docs.sparkSession, model.scorer).alias("score")
    return docs.select(passthrough_col, score).withColumn(
        "kept", col("score") >= threshold
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1, higher is better) and a ``kept`` flag for each row.

    The score depends only on the full text, and is 0 if the text is null or has no words. The
    threshold is inclusive. Duplicate rows are scored individually, empty input returns no rows,
    and other columns are ignored.
    """
    return _score_and_flag(docs, model, threshold, col("doc_id"))


def drop_poor(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` flags as kept, preserving all input columns."""
    return (
        _score_and_flag(docs, model, threshold, struct("*").alias("row"))
        .filter("kept")
        .select("row.*")
    )
