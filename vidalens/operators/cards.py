"""Reshape indicator records into long format for dashboard cards."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, try_divide

from vidalens.functions.measures import (
    collective_share,
    demographic_ratios,
    has_operator,
    mean_age,
    alias_columns,
    sum_counts,
)
from vidalens.operators.indicators import AGGREGATE_COLUMNS, aggregate_by_operator
from vidalens.rules import ContractLabels, Rules
from vidalens.scratch import checkpointed


class Card(NamedTuple):
    number: int
    metric: str
    suffix: str | None


# The dashboard's five number cards and the position of the contract pie chart.
NUMBER_CARDS = (
    Card(1, "idosos", "%"),
    Card(2, "razao_dependencia", "%"),
    Card(3, "indice_envelhecimento", "%"),
    Card(4, "media_anos", " Anos"),
    Card(6, "pct_coletivo", "%"),
)
PIE_CARD = 5


def _metric_columns(card: Card, column: str) -> list[Column]:
    return [
        lit(card.metric).alias("metric"),
        col(column).cast("double").alias("value"),
        lit(card.suffix).cast("string").alias("suffix"),
    ]


def build_dashboard_metrics(
    records: DataFrame, labels: ContractLabels = ContractLabels()
) -> DataFrame:
    """Unpivot each indicator record into eight rows: five number cards and three pie slices."""
    cards = {card.metric: card for card in NUMBER_CARDS}
    cards |= {
        column: Card(PIE_CARD, label, None)
        for column, label in labels.by_column().items()
    }
    metric_structs = [
        struct(lit(card.number).alias("card"), *_metric_columns(card, column))
        for column, card in sorted(cards.items(), key=lambda entry: entry[1].number)
    ]
    return records.select("cd_operadora", inline(array(*metric_structs)))


def build_number_cards(
    records: DataFrame, baseline: DataFrame | Mapping[str, float] | None = None
) -> DataFrame:
    """Unpivot each record into five rows, each with a ``reference`` value and relative difference.

    ``baseline`` supplies reference values by metric, such as targets, as a single-row DataFrame or
    a mapping. A metric missing from the baseline uses its own value as the reference.
    """
    if isinstance(baseline, DataFrame):
        records = records.withColumn("baseline", baseline.select(struct("*")).scalar())
        references = {metric: col("baseline")[metric] for metric in baseline.columns}
    else:
        references = {metric: lit(value) for metric, value in (baseline or {}).items()}
    metric_structs = [
        struct(
            *_metric_columns(card, card.metric),
            references.get(card.metric, col(card.metric))
            .cast("double")
            .alias("reference"),
        )
        for card in NUMBER_CARDS
    ]
    return records.select("cd_operadora", inline(array(*metric_structs))).withColumn(
        "delta_rel", try_divide(col("value") - col("reference"), "reference")
    )


def build_market_comparison_cards(
    beneficiaries: DataFrame, plans: DataFrame, rules: Rules
) -> DataFrame:
    """Build each operator's number cards, using its own mean age, against a market baseline."""
    metrics = [
        *alias_columns(demographic_ratios()),
        mean_age().alias("media_anos"),
        collective_share(),
    ]
    aggregates = checkpointed(aggregate_by_operator(beneficiaries, plans, rules))
    return build_number_cards(
        aggregates.filter(has_operator()).select("cd_operadora", *metrics),
        baseline=aggregates.agg(*sum_counts(*AGGREGATE_COLUMNS)).select(*metrics),
    )
