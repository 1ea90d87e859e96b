"""Contract mix: the breakdown of an operator's plans into corporate, individual and affinity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType

from vidalens.functions.measures import (
    CONTRACT_COUNTS,
    collective_share,
    contract_measures,
    contract_ratios,
    contract_type,
    has_operator,
    alias_columns,
    percent,
    sum_measures,
    sum_counts,
)
from vidalens.functions.text import state_code, to_integer
from vidalens.operators.beneficiaries import filter_by_rules
from vidalens.rules import Rules

WORKING_COLUMNS = (
    "id_plano",
    "cd_operadora",
    "contratacao",
    "de_tipo_contratacao",
    "sg_uf",
)


def with_numeric_operator_code(plans: DataFrame) -> DataFrame:
    """Cast a zero-padded ``cd_operadora`` to an integer; invalid strings become null."""
    if isinstance(plans.schema["cd_operadora"].dataType, StringType):
        return plans.withColumn("cd_operadora", to_integer(col("cd_operadora")))
    return plans


def select_working_columns(plans: DataFrame) -> DataFrame:
    """Select the five plan columns used by the indicators, with a numeric operator code."""
    return with_numeric_operator_code(plans).select(*WORKING_COLUMNS)


def count_by_raw_operator_code(plans: DataFrame, *keys: str) -> DataFrame:
    """Count ``plan_rows`` by raw operator code and ``keys``, then cast the code to an integer.

    Aggregating first means codes and labels are normalized once per raw value instead of once per
    row. An operator gets a row for each variant of its code, so callers must re-aggregate.
    """
    counts = plans.groupBy("cd_operadora", *keys).agg(count("*").alias("plan_rows"))
    return with_numeric_operator_code(counts)


def partial_contract_counts(plans: DataFrame, rules: Rules, *keys: str) -> DataFrame:
    """Return partial ``plan_rows`` and ``CONTRACT_COUNTS`` to be summed by operator and ``keys``.

    With ``rules.distinct_plans``, each group has one row per ``id_plano``.
    """
    if not rules.distinct_plans:
        measures = contract_measures(col("kind"), col("plan_rows"))
        return (
            count_by_raw_operator_code(plans, *keys, "de_tipo_contratacao")
            .withColumn("kind", contract_type(rules))
            .select("cd_operadora", *keys, "plan_rows", *alias_columns(measures))
        )
    measures = contract_measures(
        col("kind"), col("id_plano").isNotNull().cast("bigint")
    )
    return (
        with_numeric_operator_code(plans)
        .withColumn("kind", contract_type(rules))
        .groupBy("cd_operadora", *keys, "id_plano")
        .agg(
            count("*").alias("plan_rows"),
            *(F.max(measure).alias(name) for name, measure in measures.items()),
        )
    )


def contract_mix(plans: DataFrame, rules: Rules) -> DataFrame:
    """Compute the three contract counts, their totals and the collective share per operator."""
    return (
        partial_contract_counts(plans, rules)
        .groupBy("cd_operadora")
        .agg(*sum_counts(*CONTRACT_COUNTS))
        .filter(has_operator())
        .withColumns(contract_ratios())
    )


def contract_distribution(plans: DataFrame, rules: Rules) -> DataFrame:
    """Unpivot the contract mix into pie chart rows: ``label``, ``value`` and percent ``share``."""
    slices = [
        struct(lit(label).alias("label"), col(column).alias("value"))
        for column, label in rules.labels.by_column().items()
    ]
    return (
        contract_mix(plans, rules)
        .select("cd_operadora", "total_contratos", inline(array(*slices)))
        .withColumn("share", percent("value", "total_contratos"))
        .drop("total_contratos")
    )


def normalized_contract_mix(plans: DataFrame, rules: Rules) -> DataFrame:
    """Compute the contract mix using normalized labels.

    ``recovered`` counts rows that match only after normalization, and ``unmatched`` counts rows
    that still match no label.
    """
    type_code = col("kind")
    row_count = col("plan_rows")
    is_exact_match = col("de_tipo_contratacao").isin(*rules.labels.by_column().values())
    measures = {
        **contract_measures(type_code, row_count),
        "unmatched": when(type_code == 0, row_count).otherwise(0),
        "recovered": when((type_code > 0) & ~is_exact_match, row_count).otherwise(0),
    }
    return (
        count_by_raw_operator_code(plans, "de_tipo_contratacao")
        .withColumn("kind", contract_type(rules.corrected("fold_labels")))
        .groupBy("cd_operadora")
        .agg(*sum_measures(measures))
        .filter(has_operator())
        .select("*", collective_share())
    )


def distinct_plan_mix(plans: DataFrame, rules: Rules) -> DataFrame:
    """Compute the contract mix over distinct plans, counting a plan once per listed type."""
    return (
        partial_contract_counts(plans, rules.corrected("distinct_plans"))
        .groupBy("cd_operadora")
        .agg(count("id_plano").alias("n_plans"), *sum_counts(*CONTRACT_COUNTS))
        .filter(has_operator())
        .select("*", collective_share())
    )


def contract_mix_by_state(plans: DataFrame, rules: Rules) -> DataFrame:
    """Compute the contract mix by operator and hospital state, plus the statewide collective share.

    Rows without an operator are included in the state totals.
    """
    window = Window.partitionBy("sg_uf")
    ratios = contract_ratios()
    state_share = percent(
        F.sum(ratios["coletivo"]).over(window),
        F.sum(ratios["total_contratos"]).over(window),
    )
    normalized_state = state_code(col("sg_uf")).alias("sg_uf")
    if rules.distinct_plans:
        # Normalize first so that a plan is not counted once per variant of a state code.
        plans = plans.withColumn("sg_uf", normalized_state)
    return (
        partial_contract_counts(plans, rules, "sg_uf")
        .groupBy("cd_operadora", normalized_state)
        .agg(*sum_counts(*CONTRACT_COUNTS))
        .select("*", collective_share(), state_share.alias("pct_coletivo_uf"))
        .filter(has_operator())
    )


def label_crosstab(plans: DataFrame, rules: Rules) -> DataFrame:
    """Cross-tabulate short and long contract labels, flagging recognized types as ``counted``."""
    return (
        count_by_raw_operator_code(plans, "contratacao", "de_tipo_contratacao")
        .groupBy("contratacao", "de_tipo_contratacao")
        .agg(
            F.sum("plan_rows").alias("n_rows"),
            count_distinct("cd_operadora").alias("n_operators"),
        )
        .select(
            "contratacao",
            "de_tipo_contratacao",
            "n_rows",
            percent("n_rows", plans.agg(count("*")).scalar()).alias("pct_rows"),
            "n_operators",
            (contract_type(rules) > 0).alias("counted"),
        )
    )


def most_frequent_plan_types(plans: DataFrame, rules: Rules) -> DataFrame:
    """Return each plan's most frequent recognized type as ``kind``; ties use the lowest code."""
    counts = array(*CONTRACT_COUNTS)
    return (
        plans.select("id_plano", contract_type(rules).alias("kind"))
        .filter(col("id_plano").isNotNull())
        .groupBy("id_plano")
        .agg(*sum_measures(contract_measures(col("kind"))))
        .filter(array_max(counts) > 0)
        .select(
            "id_plano",
            array_position(counts, array_max(counts)).cast("int").alias("kind"),
        )
    )


def members_by_contract_type(
    beneficiaries: DataFrame, plans: DataFrame, rules: Rules
) -> DataFrame:
    """Count each operator's beneficiaries by the contract type of their plan.

    Aggregating before the join reduces a popular plan to one row per operator, avoiding skew.
    """
    member_count = col("people")
    measures = {
        "total": member_count,
        **contract_measures(col("kind"), member_count),
        "untyped": when(col("kind").isNull(), member_count).otherwise(0),
    }
    return (
        filter_by_rules(beneficiaries, rules)
        .filter(has_operator())
        .groupBy("cd_operadora", "id_plano")
        .agg(count("*").alias("people"))
        .join(most_frequent_plan_types(plans, rules), "id_plano", "left")
        .groupBy("cd_operadora")
        .agg(*sum_measures(measures))
        .select("*", collective_share())
    )
