"""Preprocessing pipeline that turns a raw corpus into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus directory containing the ``documents`` and ``labels`` tables. Every stage
except the last returns rows of ``docs`` unmodified, including any extra columns. Handling of nulls,
empty texts and duplicate rows is defined by each stage's operator. All stages accept empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidalens.llm.jaccard import drop_near_duplicates
from vidalens.llm.mixing import plan_mixture
from vidalens.llm.quality import drop_poor, train_quality
from vidalens.llm.queries import SOURCE_WEIGHTS, pack_with_checksums, read_table
from vidalens.llm.toxicity import drop_toxic, train_toxicity
from vidalens.scratch import materialize_as_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a toxicity model trained on ``labels``. Null text is scored as empty text."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a weakly supervised quality model. Null and empty texts are always dropped."""
    return drop_poor(docs, train_quality(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight to the input word count, with up to three copies per document."""
    return plan_mixture(docs, SOURCE_WEIGHTS).draw(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece a sequence and offset. Duplicate rows are packed separately."""
    return pack_with_checksums(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_poor),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to shared scratch storage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
