"""Reports based on fitted models. Their tests measure accuracy on held-out rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vidalens.models import cancellation, forecast, imputation, segments
from vidalens.plans.extract import EXTRACT_DATE, EXTRACT_RULES
from vidalens.rules import Rules
from vidalens.sources.tables import Registry


def operator_segments(
    spark: SparkSession, data_dir: str, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Cluster operators into four segments by their shares of young and elderly members."""
    return segments.segment_operators(Registry(spark, data_dir).beneficiaries, rules)


def cancellation_model(
    spark: SparkSession, data_dir: str, until: date = EXTRACT_DATE
) -> DataFrame:
    """Return predicted cancellation probabilities and actual outcomes for held-out enrolments."""
    registry = Registry(spark, data_dir)
    return cancellation.predict_holdout_risk(
        registry.beneficiaries, registry.plan_hospitals, until
    )


def age_imputation(
    spark: SparkSession, data_dir: str, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Impute ages for rows with a missing or implausible birth year, and for held-out rows."""
    return imputation.impute_ages(Registry(spark, data_dir).beneficiaries, rules.year)


def membership_forecast(
    spark: SparkSession, data_dir: str, until: date = EXTRACT_DATE
) -> DataFrame:
    """Backtest each operator's membership forecast on the last twelve months."""
    return forecast.backtest(Registry(spark, data_dir).beneficiaries, until)


def membership_outlook(
    spark: SparkSession, data_dir: str, until: date = EXTRACT_DATE, months: int = 12
) -> DataFrame:
    """Forecast each operator's member count for the months after the extract date."""
    return forecast.forecast_upcoming_months(
        Registry(spark, data_dir).beneficiaries, until, months
    )
