"""Test source mixing against hand-computed targets and a reference sorted by sampling key."""

from collections import Counter
from fractions import Fraction
from random import Random

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tests.support import sort_rows, rows
from vidalens.llm import mixing
from vidalens.llm.mixing import (
    compute_capped_targets,
    plan_mixture,
    round_robin_weights,
)


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 100, "c": 890, "d": 0}
    weights = {"a": 5, "b": 2, "c": 1, "d": 5}
    targets = compute_capped_targets(sizes, weights, Fraction(1000), 3)
    assert targets == {"a": 30, "b": 300, "c": 670, "d": 0}


def test_oversized_budget_is_capped_and_excludes_unweighted_sources():
    assert compute_capped_targets({"a": 1, "b": 9}, {"a": 1}, Fraction(10), 2.5) == {
        "a": 2.5,
        "b": 0,
    }


def test_threshold_sampling_matches_sorted_reference_and_samples_are_nested(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "BUCKET_BITS", 4)
    rng = Random(1)
    sources = ["hot", "hot", "hot", "B", "a", "é", None]
    texts = ["w " * rng.randint(1, 40) for _ in range(3000)]
    docs = make_documents_df(
        spark, [(*record, None, rng.choice(sources)) for record in enumerate(texts)]
    )
    mixture = plan_mixture(docs, round_robin_weights(5, 2, 1), budgets=(0.3, 1.0))
    sampling_keys = dict(rows(mixture.sizes, "doc_id", "ticket"))
    small_report, large_report = (
        sorted(
            mixture.report(budget).collect(), key=lambda row: sampling_keys[row.doc_id]
        )
        for budget in (0.3, 1.0)
    )
    total_words = sum(row.size for row in large_report)
    weights = {"B": 5, "a": 2, "hot": 1, "é": 5, None: 2}
    for budget, report in ((0.3, small_report), (1.0, large_report)):
        running_totals = Counter()
        for row in report:
            assert row.target == pytest.approx(
                budget * total_words * weights[row.source] / 15
            )
            epochs, remainder = divmod(row.target, row.source_size)
            assert row.taken == row.size * (
                epochs + (running_totals[row.source] + row.size / 2 <= remainder)
            )
            running_totals[row.source] += row.size
    assert all(
        small.copies <= large.copies <= 3
        for small, large in zip(small_report, large_report)
    )
    repartitioned_mixture = plan_mixture(
        docs.repartition(5), round_robin_weights(5, 2, 1)
    )
    assert rows(repartitioned_mixture.report()) == sort_rows(large_report)


def test_edge_case_and_duplicate_rows_are_sampled_unchanged_with_reported_counts(spark):
    records = [(i, text, "en", "few") for i, text in enumerate(EDGE_CASE_TEXTS)]
    records += [(50, "w " * 20, None, "many")] * 3 + [
        (None, "w " * 200_000, None, "many")
    ]
    docs = make_documents_df(spark, [*records, (60, None, None, "wordless")])
    mixture = plan_mixture(docs, {"few": 1, "many": 1, "wordless": 1})
    report = mixture.report().collect()
    assert [row.size for row in sorted(report, key=str) if row.source == "few"] == [
        len((text or "").encode().split()) for text in EDGE_CASE_TEXTS
    ]
    assert {row.copies for row in report if row.source == "few"} == {3}
    assert [row.copies for row in report if row.source == "wordless"] == [0]
    copies_by_id = {row.doc_id: row.copies for row in report}
    sampled_df = mixture.draw(docs)
    assert sampled_df.dtypes == docs.dtypes
    assert rows(sampled_df) == sort_rows(
        row for row in docs.collect() for _ in range(copies_by_id[row.doc_id])
    )


def test_empty_input_returns_empty_mixture_and_invalid_arguments_raise(spark):
    docs = make_documents_df(spark, [])
    mixture = plan_mixture(docs, round_robin_weights(1))
    assert mixture.report().isEmpty() and mixture.draw(docs).isEmpty()
    with pytest.raises(ValueError, match="planned for"):
        mixture.report(0.5)
    with pytest.raises(ValueError, match="negative"):
        plan_mixture(docs, {"a": -1})
