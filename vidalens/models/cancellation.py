"""Predict the probability that an enrolment has been cancelled."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, floor, least, lit, log1p, when

from vidalens.functions.measures import CONTRACT_COUNTS, age_in, is_active
from vidalens.models import regression
from vidalens.operators.contracts import most_frequent_plan_types
from vidalens.operators.lookups import lookup_join
from vidalens.rules import MAX_PLAUSIBLE_AGE, Rules
from vidalens.scratch import materialize_as_parquet

MAX_AGE_DECADE = 8


def _build_feature_spec(as_of: date) -> regression.FeatureSpec:
    """Build the features: risk grows with tenure and varies by age, contract type and operator."""
    age = age_in(as_of.year)
    exposure = col("exposure")
    tenure_days = datediff(lit(as_of), "dt_contratacao")
    tenure_months = when(tenure_days < 0, 0).otherwise(tenure_days) / 30
    inputs = {
        "exposure": floor(log1p(tenure_months) * 4) / 4,
        "decade": when(
            age.between(0, MAX_PLAUSIBLE_AGE),
            least(floor(age / 10), lit(MAX_AGE_DECADE)),
        ),
        "kind": col("kind"),
    }
    features = [
        col("operator_effect"),
        exposure,
        exposure**2,
        exposure.isNull(),
        *(col("decade") == decade for decade in range(MAX_AGE_DECADE + 1)),
        *(
            col("kind") == contract_type
            for contract_type in range(1, len(CONTRACT_COUNTS) + 1)
        ),
    ]
    return regression.FeatureSpec(inputs, features, "binomial")


def predict_cancellation_risk(
    train_df: DataFrame, scoring_df: DataFrame, plans: DataFrame, as_of: date
) -> DataFrame:
    """Fit on ``train_df`` and add the ``probability`` of cancellation by ``as_of`` to ``scoring_df``.

    Scoring uses only the operator, birth year, start date and plan columns.
    """
    plan_types = materialize_as_parquet(
        most_frequent_plan_types(plans, Rules(fold_labels=True))
    )
    model = regression.fit(
        lookup_join(train_df, plan_types, ["id_plano"], "left"),
        target=(~is_active()).cast("int"),
        design=_build_feature_spec(as_of),
        default=0.5,
    )
    predictions = model.predict(
        lookup_join(scoring_df, plan_types, ["id_plano"], "left"), "probability"
    )
    return predictions.select(*scoring_df.columns, "probability")


def predict_holdout_risk(
    beneficiaries: DataFrame, plans: DataFrame, as_of: date
) -> DataFrame:
    """Train on 80% of enrolments and return holdout predictions with the ``cancelled`` label."""
    is_holdout = regression.is_held_out()
    predictions = predict_cancellation_risk(
        beneficiaries.filter(~is_holdout),
        beneficiaries.filter(is_holdout),
        plans,
        as_of,
    )
    return predictions.select(
        "id_beneficiario", (~is_active()).alias("cancelled"), "probability"
    )
