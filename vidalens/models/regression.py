"""A generalised linear model over enrolments, with a target-encoded effect per operator.

The inputs have low cardinality, so training rows are aggregated into weighted groups in one pass
and the solver iterates only over those groups. The fitted model is a plain column expression.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, exp, lit

from vidalens.functions.measures import alias_columns, sum_counts
from vidalens.operators.lookups import lookup_join
from vidalens.scratch import checkpointed

# Prior weight, in rows, for shrinking operator means to the global mean; stabilises small operators.
PRIOR_ROWS = 25

# Ridge penalty, in rows. It only matters for coefficients that the data leaves underdetermined.
RIDGE_ROWS = 1.0

# Nondeterministic task order adds floating-point noise to the coefficients. Rounding them to this
# many decimals makes predictions reproducible across runs.
DECIMALS = 6


def is_held_out(folds: int = 5) -> Column:
    """Hold out one in ``folds`` enrolments by id, so duplicates never leak across the split."""
    return col("id_beneficiario") % folds == 0


@dataclass(frozen=True)
class FeatureSpec:
    """The inputs, features and distribution family of a model.

    Attributes:
        inputs: low-cardinality column expressions, keyed by name.
        features: numeric or boolean expressions over the inputs and ``operator_effect``, the
            operator's smoothed target mean minus the global mean. Nulls are treated as 0.
        family: ``gaussian`` for a continuous target, ``binomial`` for a binary (0/1) target.
    """

    inputs: Mapping[str, Column]
    features: Sequence[Column]
    family: Literal["gaussian", "binomial"]

    def numeric_features(self) -> list[Column]:
        """Cast the features to double and fill nulls with 0."""
        return [coalesce(feature.cast("double"), lit(0.0)) for feature in self.features]


@dataclass(frozen=True)
class RegressionModel:
    """A fitted model, as returned by ``fit``."""

    design: FeatureSpec
    operator_effects: DataFrame
    estimate: Column

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Return ``df`` with a non-null prediction in ``output_col``."""
        with_effects = lookup_join(df, self.operator_effects, ["cd_operadora"], "left")
        with_inputs = with_effects.withColumns(dict(self.design.inputs))
        return with_inputs.select(*df.columns, self.estimate.alias(output_col))


def _fit_glm(
    aggregates: DataFrame, features: Sequence[Column], family: str, n_rows: int
) -> GeneralizedLinearRegressionModel:
    """Fit a GLM on the aggregates, repartitioned across cores and cached for solver iterations."""
    parallelism = aggregates.sparkSession.sparkContext.defaultParallelism
    train_df = aggregates.repartition(parallelism, *aggregates.columns).select(
        "label", "n", array_to_vector(array(*features)).alias("features")
    )
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="n", regParam=RIDGE_ROWS / n_rows, tol=1e-4
    )
    try:
        return estimator.fit(train_df.persist())
    finally:
        train_df.unpersist()


def fit(
    df: DataFrame, target: Column, design: FeatureSpec, default: float
) -> RegressionModel:
    """Fit a model for ``target``. If ``df`` is empty, the model always predicts ``default``."""
    aggregates = checkpointed(
        df.groupBy("cd_operadora", *alias_columns(design.inputs)).agg(
            count("*").alias("n"), F.sum(target).alias("target_sum")
        )
    ).withColumn("label", col("target_sum") / col("n"))
    n_rows, target_sum, label_varies = aggregates.agg(
        *sum_counts("n", "target_sum"), F.min("label") < F.max("label")
    ).first()
    global_mean = target_sum / n_rows if n_rows else default
    residual_sum = F.sum("target_sum") - F.sum("n") * global_mean
    operator_effects = checkpointed(
        aggregates.groupBy("cd_operadora").agg(
            (residual_sum / (F.sum("n") + PRIOR_ROWS)).alias("operator_effect")
        )
    )
    if not label_varies:
        return RegressionModel(design, operator_effects, lit(float(global_mean)))

    features = design.numeric_features()
    model = _fit_glm(
        lookup_join(aggregates, operator_effects, ["cd_operadora"], "left"),
        features,
        design.family,
        n_rows,
    )
    intercept = lit(round(model.intercept, DECIMALS))
    weights = model.coefficients.toArray().round(DECIMALS).tolist()
    score = sum(
        (feature * weight for feature, weight in zip(features, weights)), intercept
    )
    prediction = 1 / (1 + exp(-score)) if design.family == "binomial" else score
    return RegressionModel(design, operator_effects, prediction)
