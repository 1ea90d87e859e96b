"""Tests that reports over the same beneficiaries or plans are consistent under any rules."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, year

from tests.support import make_df, rows
from vidalens import AgeBands, ContractLabels, Rules
from vidalens.functions.measures import BAND_COUNTS, CONTRACT_COUNTS
from vidalens.operators.contracts import contract_mix_by_state
from vidalens.plans.catalog import REPORTS
from vidalens.sources.schemas import PLAN_HOSPITALS_SCHEMA


@pytest.fixture(
    scope="module",
    params=[Rules(2024).corrected(), Rules(2030, AgeBands(17, 18, 64, 65))],
    ids=["corrected", "other year and bands"],
)
def rules(request):
    return request.param


@pytest.fixture(scope="module")
def report(spark, odd_tables, rules):
    return lambda name, **settings: REPORTS[name](
        spark, odd_tables, rules=rules, **settings
    )


@pytest.fixture(scope="module")
def records(report):
    return report("indicator_table")


@pytest.mark.parametrize(
    ("name", "condition", "counts"),
    [
        ("operator_demographics", "true", BAND_COUNTS),
        (
            "demographics_cube",
            "rolled_up = 3 and cd_operadora is not null",
            BAND_COUNTS,
        ),
        ("ageing_projection", "data_ano = {year}", BAND_COUNTS),
        ("members_by_contract_type", "true", ["total"]),
        ("contract_mix", "true", ["total_contratos", *CONTRACT_COUNTS]),
    ],
)
def test_counts_match_indicator_table(report, records, rules, name, condition, counts):
    has_positive_count = col(counts[0]) > 0
    columns = ("cd_operadora", *counts)
    report_df = report(name).filter(condition.format(year=rules.year))
    assert rows(report_df.filter(has_positive_count), *columns) == rows(
        records.filter(has_positive_count), *columns
    )


def test_largest_operator_total_matches_indicator_table(report, records):
    largest_df = report("largest_operators", top=1).filter("sg_uf is null")
    assert rows(largest_df, "total") == [max(rows(records, "total"))]


def test_drill_down_member_count_matches_age_band_count(report, records, rules):
    age_range = {"min_age": rules.bands.working_min, "max_age": rules.bands.working_max}
    (count_row,) = rows(
        report("operator_members", **age_range).groupBy("cd_operadora").count()
    )
    assert count_row in rows(records, "cd_operadora", "p1559")


def test_yearly_turnover_reconciles_with_monthly_membership(spark, odd_tables):
    monthly_df = REPORTS["monthly_membership"](spark, odd_tables)
    by_operator_year = monthly_df.groupBy("cd_operadora", year("month_end"))
    expected = rows(
        by_operator_year.agg(F.sum("joined"), max_by("members", "month_end"))
    )
    turnover_df = REPORTS["membership_turnover"](spark, odd_tables)
    actual = rows(turnover_df, "cd_operadora", "data_ano", "joined", "closing")
    assert actual and set(actual) <= set(expected)


def test_distinct_plan_is_counted_once_per_normalized_state(spark):
    label = ContractLabels().individual_familiar
    base_record = {"id_plano": 1, "cd_operadora": "7", "de_tipo_contratacao": label}
    plans_df = make_df(
        spark,
        PLAN_HOSPITALS_SCHEMA,
        [{**base_record, "sg_uf": uf} for uf in ("SP", " sp", "RJ")],
    )
    mix_df = contract_mix_by_state(plans_df, Rules(distinct_plans=True))
    assert rows(mix_df, "sg_uf", "individual_familiar") == [("RJ", 1), ("SP", 1)]
