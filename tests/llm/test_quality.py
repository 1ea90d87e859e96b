"""Test the weak-supervision label model on simulated votes and the scorer on held-out texts."""

from random import Random

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text, words
from tests.support import rows
from vidalens.llm.quality import drop_poor, score_quality, train_quality
from vidalens.llm.quality.label_model import LabelModel
from vidalens.llm.quality.labellers import LABELLERS
from vidalens.llm.training import sample_texts, sampling_hash

# Transforms that turn a list of words into synthetic low-quality text.
JUNK_TRANSFORMS = [
    lambda tokens: "!! ".join(tokens).upper(),
    lambda tokens: " | ".join(tokens),
    lambda tokens: "$$$ ".join(tokens),
    lambda tokens: " ".join(token for token in tokens[:12] for _ in range(9)),
]


def make_corpus(doc_ids):
    """Generate ``(doc_id, text)`` records, with low-quality text for IDs divisible by six."""
    rng = Random(doc_ids[0])

    def make_text(doc_id):
        if doc_id % 6:
            return generate_text(rng, rng.randint(30, 300))
        return JUNK_TRANSFORMS[doc_id // 6 % 4](words(rng, 70))

    return [(doc_id, make_text(doc_id)) for doc_id in doc_ids]


@pytest.fixture(scope="module")
def model(spark):
    duplicates = [(doc_id, make_corpus([0])[0][1]) for doc_id in range(2000, 3000)]
    docs = make_documents_df(
        spark, [*make_corpus(range(600)), *enumerate(EDGE_CASE_TEXTS), *duplicates]
    )
    return train_quality(docs, max_rows=400)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.7, 0.6, 0.55])
    true_labels = np.where(rng.random((40_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((40_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert label_model.good_share == pytest.approx(0.7, abs=0.02)
    is_good = true_labels[:, 0] > 0
    majority_vote_accuracy = np.mean((votes.sum(1) >= 0) == is_good)
    assert (
        np.mean((label_model.posterior(votes) >= 0.5) == is_good)
        > majority_vote_accuracy + 0.02
    )


def test_drops_held_out_low_quality_rows_and_preserves_columns(spark, model):
    docs = make_documents_df(spark, make_corpus(range(1000, 1400)))
    assert rows(drop_poor(docs, model)) == rows(docs.filter("doc_id % 6 != 0"))
    assert list(model.accuracies) == [labeller.name for labeller in LABELLERS]


def test_scores_edge_case_duplicate_and_long_texts(spark, model):
    rng = Random(0)
    junk_with_clean_prefix = generate_text(rng, 2000) + JUNK_TRANSFORMS[0](
        words(rng, 100_000)
    )
    records = [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_text(rng, 100_000), junk_with_clean_prefix]
        )
    ]
    scored_rows = rows(
        score_quality(make_documents_df(spark, [*records, *records[:4]]), model)
    )
    assert scored_rows[:6] == [(i // 2, 0.0, False) for i in range(6)]
    assert [is_kept for *_, is_kept in scored_rows[-2:]] == [True, False]
    assert (
        all(0 <= score <= 1 for _, score, _ in scored_rows)
        and scored_rows[6] == scored_rows[7]
    )


def test_model_trained_on_empty_input_scores_at_threshold_and_keeps_rows(spark):
    untrained_model = train_quality(make_documents_df(spark, []))
    assert score_quality(make_documents_df(spark, []), untrained_model).isEmpty()
    assert rows(
        score_quality(make_documents_df(spark, [(None, "a")]), untrained_model)
    ) == [(None, 0.5, True)]


@pytest.mark.parametrize(
    ("max_rows", "max_bytes", "n_drawn"), [(7, 1000, 7), (90, 45, 4)]
)
def test_training_sample_respects_row_and_byte_limits(
    spark, max_rows, max_bytes, n_drawn
):
    docs = make_documents_df(
        spark, [(i, f"{i % 50:10}") for i in range(200)] + [(0, "long " * 500)]
    )
    candidates_df = docs.select(sampling_hash(), "text").selectExpr(
        "*", "length(text) n_bytes", "1 target"
    )
    texts = sample_texts(docs, [candidates_df], max_rows, max_bytes)["text"].to_pylist()
    assert len(texts) == len(set(texts)) == n_drawn
