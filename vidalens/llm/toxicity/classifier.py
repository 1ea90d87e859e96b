"""Train a toxicity classifier, calibrate per-language thresholds and score documents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from vidalens.llm.toxicity.network import ConvolutionalNetwork
from vidalens.llm.training import sample_texts, score_column, sampling_hash
from vidalens.llm.words import sanitize_text
from vidalens.operators.lookups import lookup_join
from vidalens.scratch import materialize_as_parquet

# Used for a language unless its calibration data supports a different threshold.
DEFAULT_THRESHOLD = 0.3

# One of this many folds of labelled texts is held out from training for threshold calibration.
CALIBRATION_FOLDS = 5

# Thresholds are multiples of 0.01. Deviation from the default is penalised: a shift of 0.1 must
# correct more than one misclassified document.
_N_SCORE_BINS = 100
_ERRORS_PER_LEVEL = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A trained scoring network and its materialized per-language thresholds."""

    network: ConvolutionalNetwork
    thresholds: DataFrame


def _join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return labelled documents with text, language and ``target`` (1 if any label is toxic)."""
    labels_by_doc = labels.filter(col("toxic").isNotNull()).groupBy("doc_id")
    targets_df = labels_by_doc.agg(
        F.max(col("toxic").cast("boolean")).cast("int").alias("target")
    )
    return lookup_join(
        docs.select("doc_id", "text", "lang"),
        materialize_as_parquet(targets_df),
        ["doc_id"],
    )


def _in_calibration_fold() -> Column:
    return pmod(sampling_hash(), lit(CALIBRATION_FOLDS)) == 0


def _language_key() -> Column:
    """Hash ``lang`` to a fixed-size join key, treating null as a separate language."""
    return xxhash64(col("lang").isNull(), "lang").alias("language")


def _fit_classifier(
    labelled_df: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> ConvolutionalNetwork:
    n_bytes = octet_length(sanitize_text()).alias("n_bytes")
    candidates_df = materialize_as_parquet(
        labelled_df.filter(~_in_calibration_fold())
        .select(sampling_hash(), n_bytes, "target")
        .distinct()
    )
    strata = [candidates_df.filter(col("target") == target) for target in (0, 1)]
    sample = sample_texts(labelled_df, strata, max_rows, max_bytes)
    texts = sample["text"]
    targets = sample["target"].to_numpy()
    n_clean, n_toxic = (stratum.count() for stratum in strata)
    return ConvolutionalNetwork.fit(texts, targets, n_toxic, n_clean, seed)


def calibrate_thresholds(scored_df: DataFrame) -> DataFrame:
    """Select a ``threshold`` for each ``language`` from its (score, target) rows.

    The threshold minimises classification errors plus a penalty for deviating from the default.
    """
    level = col("level")
    default_level = round(DEFAULT_THRESHOLD * _N_SCORE_BINS)
    min_passing_level = (floor(col("score") * _N_SCORE_BINS) + 1).alias("level")
    error_deltas_df = scored_df.groupBy("language", min_passing_level).agg(
        F.sum(2 * col("target") - 1).alias("n")
    )
    candidate_levels = explode(sequence(lit(1), lit(_N_SCORE_BINS - 1))).alias("level")
    cumulative_delta = F.sum("n").over(Window.partitionBy("language").orderBy("level"))
    cost = coalesce(cumulative_delta, lit(0)) + _ERRORS_PER_LEVEL * F.abs(
        level - default_level
    )
    error_deltas_df = materialize_as_parquet(error_deltas_df)
    return (
        error_deltas_df.select("language")
        .distinct()
        .select("language", candidate_levels)
        .join(error_deltas_df, ["language", "level"], "left")
        .withColumn("cost", cost)
        .groupBy("language")
        .agg((min_by(level, struct("cost", level)) / _N_SCORE_BINS).alias("threshold"))
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 6000,
    max_bytes: int = 24 << 20,
    seed: int = 0,
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` (doc_id, text, lang) and ``labels`` (doc_id, toxic).

    The network is fitted on untruncated texts, capped at ``max_rows`` and ``max_bytes`` per class.
    Thresholds are calibrated on all labelled documents in the held-out calibration fold.

    Null labels and labels with no matching document are ignored. A document is toxic if any of its
    labels is toxic, and training texts are deduplicated. A model trained without labels flags
    nothing as toxic.
    """
    labelled_df = _join_labels(docs, labels)
    network = _fit_classifier(labelled_df, max_rows, max_bytes, seed)
    score = score_column(docs.sparkSession, network).alias("score")
    calibration_df = labelled_df.filter(_in_calibration_fold()).select(
        _language_key(), score, "target"
    )
    return ToxicityModel(
        network, materialize_as_parquet(calibrate_thresholds(calibration_df))
    )


def _classify_documents(
    docs: DataFrame, model: ToxicityModel, passthrough_col: Column
) -> DataFrame:
    score = score_column(docs.sparkSession, model.network).alias("score")
    scored_df = docs.select(passthrough_col, score, _language_key())
    scored_df = lookup_join(scored_df, model.thresholds, ["language"], "left")
    scored_df = scored_df.fillna(DEFAULT_THRESHOLD, "threshold").drop("language")
    return scored_df.withColumn("rejected", col("score") >= col("threshold"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, the language's ``threshold`` and a ``rejected`` flag per row.

    The score ranges from 0 to 1 and depends only on the full text; null text is treated as empty.
    A null language has its own threshold, and languages without labels use the default. Duplicate
    rows are scored individually, empty input returns no rows, and other columns are ignored.
    """
    return _classify_documents(docs, model, col("doc_id"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that ``score_toxicity`` does not reject, preserving all input columns."""
    return (
        _classify_documents(docs, model, struct("*").alias("row"))
        .filter("not rejected")
        .select("row.*")
    )
