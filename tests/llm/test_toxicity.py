"""Tests for the toxicity classifier on held-out texts with synthetic toxic words."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    TOXIC_WORDS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    words,
)
from tests.support import make_df, rows
from vidalens.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from vidalens.llm.toxicity.classifier import DEFAULT_THRESHOLD, calibrate_thresholds
from vidalens.llm.toxicity.network import ConvolutionalNetwork

LABELS_SCHEMA = {"doc_id": "bigint", "toxic": "int", "text": "string"}


def make_text_with_phrase(rng, phrase, n_words):
    tokens = words(rng, n_words)
    tokens.insert(rng.randrange(n_words + 1), phrase)
    return " ".join(tokens)


def make_corpus(ids):
    """Generate a corpus in which every seventh document is toxic."""
    rng = Random(ids[0])
    languages = ["en", "de", None]
    phrases = {n: rng.choice(TOXIC_WORDS) if n % 7 == 0 else "fine" for n in ids}
    return [
        (n, make_text_with_phrase(rng, phrases[n], 80), rng.choice(languages))
        for n in ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [{"doc_id": n, "toxic": int(n % 7 == 0)} for n in range(600)]
    labels += [
        {"doc_id": 7, "toxic": 0},
        {"doc_id": 8},
        {"toxic": 1},
        {"doc_id": -1, "toxic": 1},
    ]
    docs_df = make_documents_df(
        spark, [*make_corpus(range(600)), *make_corpus(range(20)), (1, None)]
    )
    return train_toxicity(docs_df, make_df(spark, LABELS_SCHEMA, labels), max_rows=250)


def test_drops_toxic_held_out_texts_and_preserves_columns(spark, model):
    docs_df = make_documents_df(spark, make_corpus(range(1000, 1400)))
    assert rows(drop_toxic(docs_df, model)) == rows(docs_df.filter("doc_id % 7 != 0"))


def test_filtering_scores_each_text_once(spark, model, capsys):
    drop_toxic(make_documents_df(spark, make_corpus(range(3))), model).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_accepts_edge_case_texts_and_detects_trailing_toxic_word(spark, model):
    long_text = generate_text(Random(0), 100_000)
    texts = [*EDGE_CASE_TEXTS, long_text, f"{long_text} {TOXIC_WORDS[0].upper()}!!"]
    records = [(n, text, "new") for n, text in enumerate(texts)] + [
        (None, "a"),
        (None, "a", "de"),
    ]
    scored = rows(score_toxicity(make_documents_df(spark, records), model))
    assert [rejected for *_, rejected in scored] == [False] * (len(records) - 1) + [
        True
    ]
    assert scored[0][1] == scored[1][1] and scored[2][1:] == scored[3][1:]
    assert all(0 <= score <= 1 for _, score, *_ in scored)
    assert scored[-1][2] == DEFAULT_THRESHOLD


def test_untrained_model_keeps_all_rows_and_handles_empty_input(spark):
    untrained_model = train_toxicity(
        make_documents_df(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert (
        drop_toxic(
            make_documents_df(spark, [(1, TOXIC_WORDS[0]), (2, None)]), untrained_model
        ).count()
        == 2
    )
    assert score_toxicity(make_documents_df(spark, []), untrained_model).isEmpty()


def test_calibrates_threshold_per_language(spark):
    scored = [
        (1, 0.455, 0),
        (1, 0.9, 1),
        (2, 0.01, 0),
        (2, 0.125, 1),
        (3, 0.0, 0),
        (3, 1.0, 1),
    ] * 9
    scored += [(3, 0.7, 0)]
    thresholds_df = calibrate_thresholds(
        spark.createDataFrame(scored, "language long, score double, target int")
    )
    assert rows(thresholds_df) == [(1, 0.46), (2, 0.12), (3, DEFAULT_THRESHOLD)]


@pytest.fixture(scope="module")
def word_order():
    """Return a trained network and held-out data whose labels depend only on bigram word order."""
    rng, targets = Random(0), np.arange(8000) % 2
    phrases = ["off buzz", "buzz off"]
    texts = pa.array(
        [make_text_with_phrase(rng, phrases[toxic], 20) for toxic in targets]
    )
    network = ConvolutionalNetwork.fit(texts[200:], targets[200:], n_toxic=1, n_clean=1)
    return network, texts[:200], targets[:200]


def test_wider_filters_learn_toxic_phrase_of_benign_words(word_order):
    network, texts, targets = word_order
    assert np.mean((network.predict(texts) >= 0.5) == targets) > 0.95


def test_gradients_match_finite_differences():
    rng, targets = Random(0), np.arange(60) % 2
    texts = pa.array(
        [make_text_with_phrase(rng, ["fine", "zogwit"][toxic], 9) for toxic in targets]
    )
    network = ConvolutionalNetwork.fit(texts, targets, n_toxic=1, n_clean=1)
    # Add float64 noise to the filters to avoid the non-differentiable points of pooling and ReLU.
    noise = np.random.default_rng(0).normal
    network.filters = [bank + noise(0, 0.1, bank.shape) for bank in network.filters]
    network.filter_biases = network.filter_biases + noise(
        0, 0.1, network.filter_biases.shape
    )
    dense_grads, (row_grads, row_indices) = network.gradients(
        *network.embedding_rows(texts), 1 - targets
    )
    embedding_grads = np.zeros_like(network.embeddings)
    embedding_grads[row_indices] = row_grads

    def compute_loss():
        return -np.log(np.abs(targets - network.predict(texts))).sum()

    dense_params = [
        *network.filters,
        network.filter_biases,
        network.weights,
        network.bias,
    ]
    for params, gradient in zip(
        [*dense_params, network.embeddings], [*dense_grads, embedding_grads]
    ):
        max_index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        params.flat[max_index] += 1e-4
        assert (compute_loss() - base_loss) / 1e-4 == pytest.approx(
            gradient.flat[max_index], rel=0.02
        )
        params.flat[max_index] -= 1e-4
