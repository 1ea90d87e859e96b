"""Test the production queries and pipeline on sample datasets and hand-built corpora."""

from collections import Counter
from random import Random
from zlib import crc32

import pytest

import corpus_pipeline
from tests.llm.corpus import TOXIC_WORDS, make_documents_df, generate_text, words
from tests.support import assert_matches_sql, get_data_dir, make_df, rows
from vidalens.llm import queries
from vidalens.scratch import materialize_as_parquet

LABELS_SCHEMA = {"doc_id": "bigint", "toxic": "int"}


@pytest.mark.parametrize(
    "name", ["embedding_duplicates", "shingle_duplicates", "archived_pages"]
)
def test_query_matches_reference_sql(spark, name):
    sf_dir = get_data_dir("sf0.01")
    sql = getattr(queries, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(queries, name)(spark, sf_dir), sql, sf_dir)


def test_folds_are_assigned_by_crc32_of_id_string(spark):
    docs = make_documents_df(spark, [(i,) for i in (None, *range(-20, 20))])
    expected = [(i,) for i in range(-20, 20) if crc32(str(i).encode()) % 5 == 1]
    assert rows(docs.filter(queries.in_fold(1, 5)), "doc_id") == expected
    assert docs.filter(~queries.in_fold(1, 5)).count() == 41 - len(expected)


def test_classifiers_agree_with_held_out_labels(spark):
    sf_dir = get_data_dir("sf0.1")
    labels_df = queries.read_table(spark, sf_dir, "labels")
    toxicity_df = (
        queries.toxicity_scores(spark, sf_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    quality_df = queries.quality_scores(spark, sf_dir).join(labels_df, "doc_id")
    for pairs in (
        rows(toxicity_df, "toxic", "predicted"),
        rows(quality_df, "quality", "kept"),
    ):
        confusion = Counter(pairs)
        assert (
            confusion[1, 1] > 7 * confusion[1, 0]
            and confusion[0, 0] > 30 * confusion[0, 1]
        )


def write_corpus(spark, path, records, labels):
    make_documents_df(spark, records).write.parquet(f"{path}/documents.parquet")
    make_df(spark, LABELS_SCHEMA, labels).write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_filters_only_its_target_documents(spark, tmp_path):
    rng = Random(0)
    clean = {i: generate_text(rng, 150) for i in range(300)} | {
        300: generate_text(rng, 30_000)
    }
    toxic = {
        i: f"{generate_text(rng, 80)} {rng.choice(TOXIC_WORDS)}"
        for i in range(1000, 1080)
    }
    low_quality = {i: "!! ".join(words(rng, 60)).upper() for i in range(2000, 2050)} | {
        1: None,
        2: "",
    }
    duplicates = {3000 + i: clean[i] + " Thanks." * (i % 2) for i in range(10, 40)}
    texts = clean | toxic | low_quality | duplicates
    records = [(i, text, None, ["a", "b", None][i % 3]) for i, text in texts.items()]
    labels = [{"doc_id": i, "toxic": int(i in toxic)} for i in texts if i % 4]
    sf_dir = write_corpus(spark, tmp_path, [*records, records[5]], labels)

    docs, stage_counts = queries.read_table(spark, sf_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == make_documents_df(spark, []).dtypes
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
        stage_counts.append(
            Counter(
                row.doc_id for row in docs.collect() if not row.asDict().get("piece")
            )
        )
    assert stage_counts[0].keys() == texts.keys() - toxic.keys()
    assert stage_counts[1].keys() == stage_counts[0].keys() - low_quality.keys()
    assert stage_counts[2] == Counter(stage_counts[1].keys() - duplicates.keys())
    assert (
        stage_counts[3].keys() < stage_counts[2].keys()
        and 1 < max(stage_counts[3].values()) <= 3
    )
    assert stage_counts[4] == stage_counts[3]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
