"""Forecast membership with a stock-and-flow model of enrolments and exits."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from vidalens.functions.measures import sum_measures
from vidalens.functions.months import month_end, month_index, month_index_from_date
from vidalens.operators.membership import monthly_membership
from vidalens.rules import Rules
from vidalens.scratch import checkpointed

# Pseudocount added to both years' enrolments to avoid extreme growth on short or sparse history.
PRIOR_ENTRIES = 50

# Prior weight, in member-months, for shrinking an operator's exit rate towards the market rate.
PRIOR_MEMBER_MONTHS = 600


def forecast_members(history: DataFrame, origin: date, months: int = 12) -> DataFrame:
    """Return a ``forecast`` per future ``month_end`` for each operator with members at ``origin``.

    ``history`` is a materialized ``monthly_membership``; months after the origin are ignored. New
    enrolments start from the operator's trailing 12-month average and grow at the market rate.
    Members leave at the operator's monthly exit rate, so forecasts are never negative.
    """
    months_ago = month_index_from_date(origin) - month_index(col("month_end"))
    in_last_year = months_ago < 12
    flows = (
        history.filter(months_ago.between(0, 23))
        .groupBy("cd_operadora")
        .agg(
            *sum_measures(
                {
                    "stock": when(months_ago == 0, col("members")).otherwise(0),
                    "entries": when(in_last_year, col("joined")).otherwise(0),
                    "earlier_entries": when(in_last_year, 0).otherwise(col("joined")),
                    "exits": when(in_last_year, col("exited")).otherwise(0),
                    "exposure": when(
                        in_last_year, col("members") + col("exited")
                    ).otherwise(0),
                }
            )
        )
    )
    annual_growth = (F.sum("entries") + PRIOR_ENTRIES) / (
        F.sum("earlier_entries") + PRIOR_ENTRIES
    )
    market_rates = flows.agg(
        struct(
            (annual_growth ** (1 / 12)).alias("growth"),
            try_divide(F.sum("exits"), F.sum("exposure")).alias("exit_rate"),
        )
    )
    growth = col("market.growth")
    horizon = col("ahead")
    retention_rate = 1 - (
        col("exits") + PRIOR_MEMBER_MONTHS * col("market.exit_rate")
    ) / (col("exposure") + PRIOR_MEMBER_MONTHS)
    # The trailing 12-month average lags the origin by 5.5 months, so project it forward.
    entries_at_origin = col("entries") / 12 * growth**5.5
    expected_members = aggregate(
        sequence(lit(1), horizon),
        col("stock").cast("double"),
        lambda members, month: members * retention_rate
        + entries_at_origin * growth**month,
    )
    return (
        flows.filter(col("stock") > 0)
        .withColumn("market", market_rates.scalar())
        .withColumn("ahead", explode(sequence(lit(1), lit(months), lit(1))))
        .select(
            "cd_operadora",
            month_end(horizon + month_index_from_date(origin)).alias("month_end"),
            expected_members.alias("forecast"),
        )
    )


def _build_membership_history(beneficiaries: DataFrame, end_date: date) -> DataFrame:
    return checkpointed(
        monthly_membership(beneficiaries, Rules(end_date.year), end_date)
    )


def forecast_upcoming_months(
    beneficiaries: DataFrame, end_date: date, months: int = 12
) -> DataFrame:
    """Forecast the months following the last complete month as of ``end_date``."""
    origin = (end_date + timedelta(days=1)).replace(day=1) - timedelta(days=1)
    return forecast_members(
        _build_membership_history(beneficiaries, origin), origin, months
    )


def backtest(beneficiaries: DataFrame, end_date: date) -> DataFrame:
    """Forecast the year up to ``end_date`` from earlier history and join the ``actual`` counts."""
    history = _build_membership_history(beneficiaries, end_date)
    forecasts = forecast_members(
        history, origin=date(end_date.year - 1, end_date.month, 1)
    )
    return forecasts.join(history, ["cd_operadora", "month_end"]).select(
        "cd_operadora", "month_end", col("members").alias("actual"), "forecast"
    )
