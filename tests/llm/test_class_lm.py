"""Test the class-based language model against reference counts and a grammar with known classes."""

from collections import Counter
from math import log10
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, VOCABULARY, make_documents_df
from tests.support import assert_same_rows, rows
from vidalens.llm.class_lm import score_texts, train_language_model
from vidalens.llm.class_lm.counts import HashedTokens
from vidalens.llm.class_lm.exchange import UnitContextCounts, log_likelihood
from vidalens.llm.class_lm.model import DISCOUNT

PARTS_OF_SPEECH = [VOCABULARY[:5], VOCABULARY[100:130], VOCABULARY[200:220]]


def generate_sentences(rng, n_sentences):
    return " ".join(
        rng.choice(part) for _ in range(n_sentences) for part in PARTS_OF_SPEECH
    )


TRAINING_TEXTS = [
    *(generate_sentences(Random(seed), 20) for seed in range(150)),
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS[3:5],
]


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents_df(spark, list(enumerate(TRAINING_TEXTS)))
    return train_language_model(
        docs, n_classes=6, n_clustered=55, sweeps=4, n_broadcast=20
    )


def reference_tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def get_token_classes(model, text):
    tokens = HashedTokens.of(pa.array([text or ""]))
    return model.tables.classes[
        model.tables.units.of(tokens.hashes, tokens.pools())
    ].tolist()


def test_scores_match_reference_including_edge_cases_and_duplicate_rows(spark, model):
    counts = Counter(
        token for text in TRAINING_TEXTS for token in reference_tokenize(text)
    )
    class_by_token = {
        t: c
        for text in TRAINING_TEXTS
        for t, c in zip(reference_tokenize(text), get_token_classes(model, text))
    }
    sequence = [
        class_by_token[token]
        for text in TRAINING_TEXTS
        for token in reference_tokenize(text)
    ]
    class_counts, type_counts, bigrams = map(
        Counter, (sequence, class_by_token.values(), zip([0, *sequence], sequence))
    )
    successor_counts = Counter(prev_class for prev_class, _ in bigrams)
    n_smoothed = len(sequence) + len(set(model.tables.classes))

    def token_probability(prev_class, token_class, token):
        backoff_weight = max(successor_counts[prev_class], 1)
        transition = (
            bigrams[prev_class, token_class]
            + backoff_weight * (class_counts[token_class] + 1) / n_smoothed
        )
        emission = (
            counts[token] - DISCOUNT
            if counts[token]
            else DISCOUNT * type_counts[token_class] + 1
        )
        return (
            transition
            / (class_counts[prev_class] + backoff_weight)
            * (emission / (class_counts[token_class] + 1) if token else 1)
        )

    def build_expected_row(doc_id, text):
        tokens = reference_tokenize(text)
        classes = get_token_classes(model, text)
        total = counts.total() + 0.5 * (len(counts) + 1)
        base_score = sum(log10((counts[token] + 0.5) / total) for token in tokens)
        score = sum(map(log10, map(token_probability, [0, *classes], classes, tokens)))
        n_known = sum(token in counts for token in tokens)
        return (
            doc_id,
            len(tokens),
            n_known,
            base_score,
            score,
            10 ** (-score / len(tokens)),
        )

    records = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_sentences(Random(-1), 50_000), "never Seen ONE"]
        )
    )
    records += [(None, "one two"), (3, "One"), (3, "another text")]
    scored_df = score_texts(make_documents_df(spark, records), model)
    assert (model.n_tokens, model.n_types) == (counts.total(), len(counts))
    assert_same_rows(
        scored_df.collect(), [build_expected_row(*record) for record in records]
    )


def test_classes_separate_parts_of_speech_and_outperform_unigrams_on_unseen_text(
    spark, model
):
    class_sets = [
        set(get_token_classes(model, " ".join(part))[:-1]) for part in PARTS_OF_SPEECH
    ]
    assert sum(map(len, class_sets)) == len(set.union(*class_sets))
    text = generate_sentences(Random(1000), 20)
    docs = make_documents_df(spark, [(0, text), (1, " ".join(reversed(text.split())))])
    (_, base_score, grammatical_score), (_, _, reversed_score) = rows(
        score_texts(docs, model), "doc_id", "base_score", "score"
    )
    assert reversed_score < base_score < grammatical_score - 20
    assert (10**model.tables.transitions).sum(1) == pytest.approx(1)


def test_reassignment_gain_equals_log_likelihood_delta():
    sequence = np.random.default_rng(0).integers(0, 9, 500)
    bigrams = np.zeros((9, 9), np.int64)
    np.add.at(bigrams, (np.roll(sequence, 1), sequence), 1)
    classes = np.arange(9) % 3
    counts = np.r_[bigrams[4], bigrams[:, 4]]
    context = UnitContextCounts(
        4, np.arange(18, dtype=np.int32).tobytes(), counts.tobytes(), classes, 3
    )

    def count_class_bigrams(class_id):
        membership = np.eye(3)[np.where(np.arange(9) == 4, class_id, classes)]
        return membership.T @ bigrams @ membership

    bigrams_without_unit = count_class_bigrams(1)
    context.enter(bigrams_without_unit, 1, sign=-1)
    likelihoods = [
        log_likelihood(count_class_bigrams(class_id)) for class_id in range(3)
    ]
    assert np.diff(context.gains(bigrams_without_unit)) == pytest.approx(
        np.diff(likelihoods)
    )


def test_empty_input(spark):
    untrained_model = train_language_model(make_documents_df(spark, []), sweeps=1)
    assert score_texts(make_documents_df(spark, []), untrained_model).isEmpty()
    (row,) = score_texts(
        make_documents_df(spark, [(1, "a b")]), untrained_model
    ).collect()
    assert (row.n_known, row.base_score, row.perplexity) == pytest.approx((0, 0, 64))
