"""Data quality checks on the parsed tables that help explain anomalous indicator records."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    grouping,
    lit,
    when,
)

from vidalens.functions.measures import has_operator, sum_measures, sum_counts
from vidalens.operators.contracts import (
    count_by_raw_operator_code,
    with_numeric_operator_code,
)
from vidalens.rules import MAX_PLAUSIBLE_AGE


def count_beneficiary_faults(
    beneficiaries: DataFrame, municipalities: DataFrame, year: int
) -> DataFrame:
    """Count the rows that fail each check, and the ``clean`` rows, per operator.

    Rows are pre-aggregated by location, so locations are validated per group instead of per row.
    """
    birth_year = col("dt_nascimento")
    cancellation_date = col("dt_cancelamento")
    fault_conditions = {
        "birth_missing": birth_year.isNull(),
        "birth_future": birth_year > year,
        "birth_too_old": birth_year < year - MAX_PLAUSIBLE_AGE,
        "sex_invalid": col("tp_sexo").isNull() | ~col("tp_sexo").isin("F", "M"),
        "cancel_mismatch": col("cd_bene_motiv_cancelamento").isNull()
        != cancellation_date.isNull(),
        "dates_reversed": cancellation_date < col("dt_contratacao"),
    }
    counts_by_location = beneficiaries.groupBy(
        "cd_operadora", "cd_municipio", "sg_uf"
    ).agg(
        count("*").alias("total"),
        count_if(reduce(or_, fault_conditions.values())).alias("faulty"),
        *(
            count_if(condition).alias(name)
            for name, condition in fault_conditions.items()
        ),
    )
    valid_locations = municipalities.select(
        "cd_municipio", "sg_uf", lit(True).alias("exists")
    )
    location_measures = {
        "place_invalid": when(col("exists"), 0).otherwise(col("total")),
        "clean": when(col("exists"), col("total") - col("faulty")).otherwise(0),
    }
    return (
        counts_by_location.join(valid_locations, ["cd_municipio", "sg_uf"], "left")
        .groupBy("cd_operadora")
        .agg(*sum_counts("total", *fault_conditions), *sum_measures(location_measures))
    )


def operator_coverage(
    beneficiaries: DataFrame, plans: DataFrame, operator_register: DataFrame
) -> DataFrame:
    """Return source row counts and coverage status for each operator in any of the three tables."""
    beneficiary_counts = beneficiaries.groupBy("cd_operadora").agg(
        count("*").alias("beneficiary_rows")
    )
    has_beneficiaries = col("beneficiary_rows") > 0
    has_plans = col("plan_rows") > 0
    status = (
        when(has_beneficiaries & has_plans, "both")
        .when(has_beneficiaries, "beneficiaries_only")
        .when(has_plans, "plans_only")
        .otherwise("neither")
    )
    return (
        beneficiary_counts.unionByName(
            count_by_raw_operator_code(plans), allowMissingColumns=True
        )
        .unionByName(
            operator_register.select("cd_operadora", "nm_operadora"),
            allowMissingColumns=True,
        )
        .groupBy("cd_operadora")
        .agg(
            F.max("nm_operadora").alias("nm_operadora"),
            *sum_counts("beneficiary_rows", "plan_rows"),
        )
        .filter(has_operator())
        .withColumn("status", status)
    )


def plan_key_check(plans: DataFrame) -> DataFrame:
    """Count rows and distinct hospitals, operators and contract types per plan.

    A single scan feeds two grouping sets: by hospital, and by operator and contract type, which
    rarely vary within a plan. This avoids shuffling strings with the hospital ids, and leaves only
    a few rows per plan for the distinct counts, which expand their input.
    """
    plan_cols = ("id_plano", "cd_operadora", "de_tipo_contratacao")
    hospital_col = "id_estabelecimento"
    grouped_counts = (
        plans.filter(col("id_plano").isNotNull())
        .groupingSets([("id_plano", hospital_col), plan_cols], *plan_cols, hospital_col)
        .agg((count("*") * grouping(hospital_col)).alias("n_rows"))
    )
    return (
        with_numeric_operator_code(grouped_counts)
        .groupBy(*plan_cols)
        .agg(*sum_counts("n_rows"), count(hospital_col).alias("n_hospitals"))
        .groupBy("id_plano")
        .agg(
            *sum_counts("n_rows", "n_hospitals"),
            count_distinct("cd_operadora").alias("n_operators"),
            count_distinct("de_tipo_contratacao").alias("n_types"),
        )
        .withColumn("conflicting", greatest("n_operators", "n_types") > 1)
    )
