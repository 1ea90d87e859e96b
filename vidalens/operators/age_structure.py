"""Age distribution per operator: brackets, population pyramid and summary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    try_divide,
    when,
)

from vidalens.functions.measures import age_in, has_operator, percent
from vidalens.functions.text import sex_code
from vidalens.operators.beneficiaries import filter_by_rules
from vidalens.operators.demographics import count_by_birth_year
from vidalens.rules import Rules


def count_by_age_bracket(
    beneficiaries: DataFrame, brackets: DataFrame, rules: Rules
) -> DataFrame:
    """Count ``members`` per operator and age bracket, with their ``pct`` of the operator's total.

    Brackets may overlap, and a null bound is open-ended. They are joined to birth-year counts
    rather than beneficiary rows to avoid fanning out the large table. Hashing them into as many
    buckets as there are brackets provides an equi-join key, so Spark can also use a shuffle join.
    """
    n_buckets = max(brackets.count(), 1)
    bucketed_brackets = brackets.withColumn(
        "slot", pmod(F.hash("bracket_id"), lit(n_buckets))
    )
    age = age_in(rules.year)
    in_bracket = age.between(coalesce("min_age", age), coalesce("max_age", age))
    member_count = F.sum(when(in_bracket, col("people")).otherwise(0))
    return (
        count_by_birth_year(beneficiaries, rules)
        .withColumn("slot", explode(sequence(lit(0), lit(n_buckets - 1))))
        .join(bucketed_brackets, "slot")
        .groupBy("cd_operadora", "bracket_id", "scheme", "label")
        .agg(
            member_count.alias("members"),
            percent(member_count, F.sum("people")).alias("pct"),
        )
    )


def age_pyramid(
    beneficiaries: DataFrame, rules: Rules, bin_width: int = 5, last_bin_start: int = 80
) -> DataFrame:
    """Count members per operator, sex and age bin, excluding unknown and negative ages."""
    age = age_in(rules.year)
    operator_total = F.sum("members").over(Window.partitionBy("cd_operadora"))
    return (
        filter_by_rules(beneficiaries, rules)
        .filter(has_operator() & (col("dt_nascimento") <= rules.year))
        .groupBy(
            "cd_operadora",
            sex_code(col("tp_sexo")).alias("sexo"),
            least(age - age % bin_width, lit(last_bin_start))
            .cast("int")
            .alias("age_from"),
        )
        .agg(count("*").alias("members"))
        .withColumn("pct", percent("members", operator_total))
    )


def summarize_ages(beneficiaries: DataFrame, rules: Rules) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and quartiles of known ages per operator.

    Ages are integers, so cumulative cohort counts give exact quartiles more cheaply than a quantile
    sketch. Each quartile is the lowest age whose cumulative share reaches that percentile.
    """
    age, cohort_size = col("age"), col("people")
    window = Window.partitionBy("cd_operadora")
    cohorts = (
        count_by_birth_year(beneficiaries, rules)
        .select(
            "cd_operadora", age_in(rules.year).try_cast("int").alias("age"), "people"
        )
        .filter(age.isNotNull() & (cohort_size > 0))
        .withColumns(
            {
                "n": F.sum(cohort_size).over(window),
                "mean_age": F.sum(age * cohort_size).over(window)
                / F.sum(cohort_size).over(window),
                "reached": F.sum(cohort_size).over(window.orderBy(age)),
            }
        )
    )
    sum_of_squares = F.sum(cohort_size * (age - col("mean_age")) ** 2)
    quartiles = [
        F.min(when(col("reached") * 100 >= col("n") * pct, age)).alias(f"q{pct}")
        for pct in (25, 50, 75)
    ]
    return cohorts.groupBy("cd_operadora", "n", "mean_age").agg(
        sqrt(try_divide(sum_of_squares, col("n") - 1)).alias("stddev_age"),
        F.min(age).alias("min_age"),
        *quartiles,
        F.max(age).alias("max_age"),
    )
