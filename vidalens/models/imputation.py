"""Impute ages for beneficiaries whose birth year is missing or implausible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, sqrt, when

from vidalens.functions.measures import is_active
from vidalens.functions.text import sex_code
from vidalens.models import regression
from vidalens.operators.beneficiaries import with_ages
from vidalens.rules import MAX_PLAUSIBLE_AGE


def _build_feature_spec(year: int) -> regression.FeatureSpec:
    """Build the features: age varies by operator, rises with tenure and is lower for churners."""
    tenure_years = year - F.year("dt_contratacao")
    tenure = col("tenure")
    operator_effect = col("operator_effect")
    inputs = {
        "tenure": when(tenure_years.between(0, MAX_PLAUSIBLE_AGE), tenure_years),
        "cancelled": ~is_active(),
        "sex": sex_code(col("tp_sexo")),
    }
    features = [
        operator_effect,
        operator_effect * tenure,
        tenure,
        sqrt(tenure),
        tenure.isNull(),
        col("cancelled"),
        when(col("cancelled"), tenure),
        col("sex") == "F",
        col("sex") == "M",
    ]
    return regression.FeatureSpec(inputs, features, "gaussian")


def impute_ages(beneficiaries: DataFrame, year: int) -> DataFrame:
    """Return an ``estimated_age`` for rows without a plausible age (``row_role`` is ``impute``).

    Of the rows with a plausible age, 20% are held out from training and also returned
    (``row_role`` is ``check``) so that the imputation error can be measured.
    """
    df = with_ages(beneficiaries, year)
    has_plausible_age = coalesce(col("anos").between(0, MAX_PLAUSIBLE_AGE), lit(False))
    is_training_row = has_plausible_age & ~regression.is_held_out()
    model = regression.fit(
        df.filter(is_training_row),
        col("anos"),
        _build_feature_spec(year),
        default=MAX_PLAUSIBLE_AGE / 2,
    )
    clipped_age = greatest(lit(0.0), least("estimate", lit(float(MAX_PLAUSIBLE_AGE))))
    return model.predict(df.filter(~is_training_row), "estimate").select(
        "id_beneficiario",
        when(has_plausible_age, "check").otherwise("impute").alias("row_role"),
        "anos",
        clipped_age.alias("estimated_age"),
    )
