"""Hospital network metrics: size, overlap and member coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    getbit,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    year,
)

from vidalens.functions.bitmaps import bitmap_bit_mask, bitmap_block_index
from vidalens.functions.measures import (
    age_in,
    conditional_counts,
    has_operator,
    is_active,
    percent,
    sum_counts,
)
from vidalens.functions.text import state_code
from vidalens.operators.contracts import with_numeric_operator_code
from vidalens.operators.lookups import lookup_join
from vidalens.rules import Rules
from vidalens.scratch import materialize_as_parquet

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
SKETCH_BITS = 14


def filter_current_links(plans: DataFrame) -> DataFrame:
    """Return the plan-hospital links that have a hospital id and no end date."""
    return plans.filter(
        col("dt_vinculo_fim").isNull() & col("id_estabelecimento").isNotNull()
    )


def _member_counts(rules: Rules) -> list[Column]:
    is_elderly = age_in(rules.year) >= rules.applied_bands.elderly_min
    return [count("*").alias("members"), count_if(is_elderly).alias("p60")]


def members_per_hospital(
    beneficiaries: DataFrame, plans: DataFrame, rules: Rules
) -> DataFrame:
    """Count active members (total and elderly) and current hospitals per operator and state."""
    state = state_code(col("sg_uf"))
    members = (
        beneficiaries.filter(is_active())
        .groupBy("cd_operadora", "sg_uf")
        .agg(*_member_counts(rules))
        .withColumn("sg_uf", state)
    )
    hospitals = (
        with_numeric_operator_code(filter_current_links(plans))
        .select("cd_operadora", state.alias("sg_uf"), "id_estabelecimento")
        .distinct()
    )
    return (
        members.unionByName(hospitals, allowMissingColumns=True)
        .groupBy("cd_operadora", "sg_uf")
        .agg(
            *sum_counts("members", "p60"),
            count("id_estabelecimento").alias("n_hospitals"),
        )
        .filter(has_operator())
        .withColumn("members_per_hospital", try_divide("members", "n_hospitals"))
    )


def network_gaps(beneficiaries: DataFrame, plans: DataFrame) -> DataFrame:
    """Count each operator's active members by proximity to their plan's nearest current hospital.

    Members are matched by municipality, then by state, then by plan alone. Before each join they
    are pre-aggregated to the columns still needed, so popular plans do not skew the join keys.
    The plan table is scanned once to get each plan's distinct locations.
    """
    plan_locations = materialize_as_parquet(
        filter_current_links(plans)
        .select("id_plano", "sg_uf", "cd_municipio")
        .distinct()
    )

    def join_coverage(members: DataFrame, *keys: str) -> DataFrame:
        coverage = (
            plan_locations.select(*keys).distinct().withColumn("served", lit(True))
        )
        return members.join(coverage, list(keys), "left")

    def sum_served(member_count: Column) -> Column:
        return F.sum(when(col("served"), member_count).otherwise(0))

    members = col("members")
    in_town = col("in_town")
    in_state = col("in_state")
    by_municipality = (
        beneficiaries.filter(is_active() & has_operator())
        .groupBy("cd_operadora", "id_plano", "sg_uf", "cd_municipio")
        .agg(count("*").alias("members"))
    )
    by_state = (
        join_coverage(by_municipality, "id_plano", "cd_municipio")
        .groupBy("cd_operadora", "id_plano", "sg_uf")
        .agg(*sum_counts("members"), sum_served(members).alias("in_town"))
    )
    by_plan = (
        join_coverage(by_state, "id_plano", "sg_uf")
        .groupBy("cd_operadora", "id_plano")
        .agg(
            *sum_counts("members", "in_town"),
            sum_served(members - in_town).alias("in_state"),
        )
    )
    remaining_members = members - in_town - in_state
    return (
        join_coverage(by_plan, "id_plano")
        .groupBy("cd_operadora")
        .agg(
            *sum_counts("members", "in_town", "in_state"),
            sum_served(remaining_members).alias("elsewhere"),
        )
        .withColumn("no_hospital", remaining_members - col("elsewhere"))
    )


def hospital_reach(
    beneficiaries: DataFrame, plans: DataFrame, rules: Rules
) -> DataFrame:
    """Return each hospital's current plan count, active members of those plans and elderly share.

    Members are pre-aggregated per plan to avoid a member-to-hospital join fan-out.
    """
    members_per_plan = (
        beneficiaries.filter(is_active() & col("id_plano").isNotNull())
        .groupBy("id_plano")
        .agg(*_member_counts(rules))
    )
    links = (
        filter_current_links(plans).select("id_estabelecimento", "id_plano").distinct()
    )
    return (
        lookup_join(
            links, materialize_as_parquet(members_per_plan), ["id_plano"], "left"
        )
        .groupBy("id_estabelecimento")
        .agg(count("id_plano").alias("n_plans"), *sum_counts("members", "p60"))
        .withColumn("idosos", percent("p60", "members"))
    )


def operator_overlap(plans: DataFrame) -> DataFrame:
    """Compute the shared hospital count and Jaccard index for each overlapping operator pair.

    Each network is a sparse bitmap, stored as one 64-bit word per block of hospital ids. The
    bitmaps are self-joined on block, and a bitwise AND gives the shared hospitals. A block has
    at most one row per operator, regardless of how many plans list its hospitals, and the counts
    are partially aggregated before the shuffle.
    """
    hospital_id = col("id_estabelecimento")
    bitmaps = materialize_as_parquet(
        with_numeric_operator_code(filter_current_links(plans))
        .groupBy("cd_operadora", bitmap_block_index(hospital_id).alias("block"))
        .agg(bit_or(bitmap_bit_mask(hospital_id)).alias("word"))
    ).filter(has_operator())
    network_sizes = bitmaps.groupBy("cd_operadora").agg(F.sum(bit_count("word")))
    shared_bits = col("word_a").bitwiseAND(col("word_b"))
    n_shared = col("n_shared")
    return (
        bitmaps.toDF("operator_a", "block", "word_a")
        .join(bitmaps.toDF("operator_b", "block", "word_b"), "block")
        .filter((col("operator_a") < col("operator_b")) & (shared_bits != 0))
        .groupBy("operator_a", "operator_b")
        .agg(F.sum(bit_count(shared_bits)).alias("n_shared"))
        .join(network_sizes.toDF("operator_a", "n_a"), "operator_a")
        .join(network_sizes.toDF("operator_b", "n_b"), "operator_b")
        .select(
            "operator_a",
            "operator_b",
            "n_a",
            "n_b",
            n_shared,
            (n_shared / (col("n_a") + col("n_b") - n_shared)).alias("jaccard"),
        )
    )


def network_history(plans: DataFrame, last_year: int, years: int = 10) -> DataFrame:
    """Count each operator's total, added and dropped hospitals per year end up to ``last_year``.

    A link is valid from its start date (inclusive) to its end date (exclusive); a null start is
    unbounded. The year ends it covers are encoded as a bitmask, so a hospital's overlapping links
    merge with a bitwise OR before the shuffle and are never sorted or exploded per year.
    """
    if not 1 <= years <= 60:
        raise ValueError("the history must be from 1 to 60 years long")
    base_year = last_year - years

    def to_year_bit(date_col: str, default_offset: int) -> Column:
        offset = coalesce(year(date_col) - base_year, lit(default_offset))
        return bitmap_bit_mask(greatest(lit(0), least(offset, lit(years + 1))))

    coverage_mask = to_year_bit("dt_vinculo_fim", years + 1) - to_year_bit(
        "dt_vinculo_inicio", 0
    )
    year_offset = col("data_ano") - base_year
    is_linked, was_linked = (
        getbit("held", bit) == 1 for bit in (year_offset, year_offset - 1)
    )
    conditions = {
        "n_hospitals": is_linked,
        "added": is_linked & ~was_linked,
        "dropped": was_linked & ~is_linked,
    }
    return (
        with_numeric_operator_code(plans.filter(col("id_estabelecimento").isNotNull()))
        .groupBy("cd_operadora", "id_estabelecimento")
        .agg(bit_or(greatest(coverage_mask, lit(0))).alias("held"))
        .filter(has_operator())
        .groupBy("cd_operadora", "held")
        .agg(count("*").alias("hospitals"))
        .withColumn("data_ano", explode(sequence(lit(base_year + 1), lit(last_year))))
        .groupBy("cd_operadora", "data_ano")
        .agg(*conditional_counts(conditions, col("hospitals")))
    )


def approx_network_size(plans: DataFrame) -> DataFrame:
    """Estimate distinct plans and hospitals per operator and state, per operator, and overall.

    HyperLogLog sketches are built once at the finest grain and merged for the coarser levels, so
    ids are never shuffled.
    """
    sketch_cols = {"approx_plans": "id_plano", "approx_hospitals": "id_estabelecimento"}
    sketches = plans.groupBy("cd_operadora", "sg_uf").agg(
        count("*").alias("n_rows"),
        *(
            hll_sketch_agg(id_col, SKETCH_BITS).alias(name)
            for name, id_col in sketch_cols.items()
        ),
    )
    # A zero-count placeholder ensures the grand total row exists even when the input is empty.
    placeholder = plans.sparkSession.range(1, numPartitions=1).select(
        col("id").alias("n_rows")
    )
    operator = col("cd_operadora")
    state = col("sg_uf")
    null = lit(None)

    def build_group_key(level: str, code: Column, uf: Column) -> Column:
        return struct(
            lit(level).alias("area_level"),
            code.alias("cd_operadora"),
            uf.alias("sg_uf"),
        )

    group_keys = array(
        when(
            has_operator() & state.isNotNull(),
            build_group_key("operator_state", operator, state),
        ),
        when(has_operator(), build_group_key("operator", operator, null)),
        build_group_key("all", null, null),
    )
    return (
        with_numeric_operator_code(sketches)
        .unionByName(placeholder, allowMissingColumns=True)
        .select(inline(array_compact(group_keys)), "n_rows", *sketch_cols)
        .groupBy("area_level", "cd_operadora", "sg_uf")
        .agg(
            *sum_counts("n_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_cols
            ),
        )
    )
