"""Test reports against hand-computed results, covering ties, nulls and boundary dates."""

from datetime import date, datetime
from math import sqrt

import pytest

from tests.support import assert_same_rows, make_df
from vidalens import Rules
from vidalens.operators import (
    age_structure,
    market,
    membership,
    movements,
    networks,
    quality,
)
from vidalens.operators.beneficiaries import get_latest_enrolments
from vidalens.sources.schemas import (
    BENEFICIARIES_SCHEMA,
    MOVEMENTS_SCHEMA,
    PLAN_HOSPITALS_SCHEMA,
)

RULES, UNTIL = Rules(year=2024), date(2024, 6, 30)
OPERATOR_REGISTER_SCHEMA = {
    "cd_operadora": "bigint",
    "nm_operadora": "string",
    "ds_modalidade": "string",
}
PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}
COVERAGE_PERIOD_COLUMNS = "cd_operadora dt_contratacao dt_cancelamento"


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from column names and tuples, parsing ISO dates."""

    def build_df(schema, column_names, *records):
        def parse_field(name, value):
            return name, value and PARSERS.get(schema[name], lambda x: x)(value)

        return make_df(
            spark,
            schema,
            [
                dict(map(parse_field, column_names.split(), record))
                for record in records
            ],
        )

    return build_df


def assert_result_rows(result_df, *expected_rows):
    assert_same_rows(result_df.collect(), expected_rows)


def test_retention_curves_right_censor_active_members(table):
    enrolments_df = table(
        BENEFICIARIES_SCHEMA,
        COVERAGE_PERIOD_COLUMNS,
        (1, "2024-01-31", "2024-02-01"),
        (1, "2024-05-01", "2024-06-30"),
        (1, "2024-05-15", "2024-07-01"),
        (1, "2024-01-01", "2024-04-30"),
        (1, "2023-06-30", None),
        (1, "2024-07-01", None),
        (1, "2024-03-02", "2024-03-01"),
        (1, None, "2024-03-01"),
        (2, "2024-06-30", "2024-06-30"),
        (3, "2020-01-01", None),
        (None, "2024-01-01", "2024-02-01"),
    )
    curves_df = membership.compute_retention_curves(enrolments_df, UNTIL)
    assert_result_rows(
        curves_df, (1, 1, 5, 2, 60.0), (1, 3, 2, 1, 30.0), (2, 0, 1, 1, 0.0)
    )


def test_turnover_separates_opening_member_churn_from_same_year_churn(table):
    enrolments_df = table(
        BENEFICIARIES_SCHEMA,
        COVERAGE_PERIOD_COLUMNS,
        (1, "2023-12-31", "2024-01-01"),
        (1, "2023-01-01", "2024-07-01"),
        (1, "2024-01-01", "2024-06-30"),
        (1, "2024-07-01", None),
    )
    assert_result_rows(
        membership.yearly_turnover(enrolments_df, UNTIL),
        (1, 2023, 0, 2, 0, 2, 0, None, None, None),
        (1, 2024, 2, 1, 2, 1, 1, 50.0, 100.0, 50.0),
    )


def test_monthly_membership_fills_gaps_and_increments_ages_in_january(table):
    enrolments_df = table(
        BENEFICIARIES_SCHEMA,
        f"{COVERAGE_PERIOD_COLUMNS} dt_nascimento",
        (1, "2023-11-30", None, 1964),
        (1, "2023-11-01", "2024-02-29", None),
    )
    assert_result_rows(
        membership.monthly_membership(enrolments_df, RULES, date(2024, 2, 29)),
        (1, date(2023, 11, 30), 2, 0, 2, 0, 0.0),
        (1, date(2023, 12, 31), 0, 0, 2, 0, 0.0),
        (1, date(2024, 1, 31), 0, 0, 2, 1, 50.0),
        (1, date(2024, 2, 29), 0, 1, 1, 1, 100.0),
    )


def test_cancellation_reason_averages_ignore_invalid_durations_and_null_ages(table):
    enrolments_df = table(
        BENEFICIARIES_SCHEMA,
        f"{COVERAGE_PERIOD_COLUMNS} dt_nascimento cd_bene_motiv_cancelamento",
        (1, "2024-02-28", "2024-03-02", 1994, "41"),
        (1, "2024-01-01", "2024-01-01", 1974, "41"),
        (1, "2024-01-02", "2024-01-01", None, "41"),
        (1, "2024-01-01", None, None, " "),
        (1, "2024-01-01", "2024-01-05", 2000, None),
    )
    assert_result_rows(
        membership.cancellation_reasons(enrolments_df, 2024),
        (1, "41", 3, 75.0, 40.0, 1.5),
        (1, " ", 1, 25.0, None, None),
    )


def test_transfers_compare_latest_extract_record_with_latest_movement(table):
    extract_df = table(
        BENEFICIARIES_SCHEMA,
        "id_beneficiario cd_operadora dt_carga",
        (1, 9, "2024-01-01"),
        *((enrolment_id, 1, "2024-02-01") for enrolment_id in (1, 2, 2, 3, 4)),
        (5, None, "2024-02-01"),
    )
    movements_df = table(
        MOVEMENTS_SCHEMA,
        "id_movimento id_beneficiario dt_movimento tp_movimento cd_operadora dt_nascimento",
        (1, 1, "2024-07-01", "MUDANCA", 3, 1950),
        *[(2, 1, "2024-07-01", "MUDANCA", 2, 1964)] * 2,
        (3, 2, "2024-07-02", "MUDANCA", 2, 1965),
        (4, 2, "2024-07-01", "EXCLUSAO"),
        (5, 3, "2024-07-01", "MUDANCA", 2, 1950),
        (6, 3, "2024-07-02", "MUDANCA", 1, 1950),
        (7, 4, "2024-07-01", "MUDANCA", 2, 1950),
        (8, 4, "2024-07-01", "EXCLUSAO"),
        (9, 5, "2024-07-01", "MUDANCA", 2, 1950),
        (10, 6, "2024-07-01", "INCLUSAO", 2, 1950),
    )
    assert_result_rows(
        movements.count_transfers(extract_df, movements_df, RULES), (1, 2, 2, 1)
    )


def test_latest_enrolments_break_load_time_ties_by_greatest_value_with_nulls_last(
    table,
):
    records = [(1, 9, "2024-01-01"), (1, None, "2024-01-02"), (1, 3, "2024-01-02")]
    latest_df = get_latest_enrolments(
        table(BENEFICIARIES_SCHEMA, "id_beneficiario cd_operadora dt_carga", *records)
    )
    assert_result_rows(
        latest_df.select("id_beneficiario", "cd_operadora", "n_rows"), (1, 3, 3)
    )


def test_network_history_includes_link_start_date_and_excludes_end_date(table):
    links_df = table(
        PLAN_HOSPITALS_SCHEMA,
        "cd_operadora id_estabelecimento dt_vinculo_inicio dt_vinculo_fim",
        ("001", 1, None, "2022-12-31"),
        ("1", 2, "2021-12-31", "2022-01-01"),
        ("1", 2, "2023-01-01", None),
        ("1", 3, "2021-01-01", "2022-06-01"),
        (" 1", 3, "2022-05-01", None),
        ("1", 4, "2023-05-01", "2021-05-01"),
        ("1", None, "2020-01-01", None),
        ("N/D", 5, "2020-01-01", None),
    )
    history_df = networks.network_history(links_df, last_year=2023, years=3)
    assert_result_rows(
        history_df, (1, 2021, 3, 2, 0), (1, 2022, 1, 0, 2), (1, 2023, 2, 1, 0)
    )


@pytest.fixture
def members(table):
    return table(
        BENEFICIARIES_SCHEMA,
        "cd_operadora id_plano sg_uf cd_municipio dt_nascimento cd_bene_motiv_cancelamento",
        *[(1, 10, "RJ", 100, 1964)] * 2,
        (1, 10, "SP", 101, 1965),
        (1, 10, None, None),
        (1, 11, "SP", 100),
        (1, None, "sp ", 100),
        (1, 10, "SP", 100, 1900, "41"),
    )


@pytest.fixture
def hospitals(table):
    return table(
        PLAN_HOSPITALS_SCHEMA,
        "cd_operadora id_plano id_estabelecimento sg_uf cd_municipio dt_vinculo_fim",
        ("01", 10, 7, "SP", 100),
        ("1", 10, 7, "SP", 100),
        ("2", 10, 8, None, None),
        ("1", 11, 9, "SP", 100, "2024-01-01"),
    )


def test_network_gaps_classify_active_members_by_nearest_current_hospital(
    members, hospitals
):
    assert_result_rows(networks.network_gaps(members, hospitals), (1, 6, 2, 1, 1, 2))


def test_members_per_hospital_keeps_states_with_only_members_or_only_hospitals(
    members, hospitals
):
    assert_result_rows(
        networks.members_per_hospital(members, hospitals, RULES),
        (1, "RJ", 2, 2, 0, None),
        (1, "SP", 3, 0, 1, 3.0),
        (1, "XX", 1, 0, 0, None),
        (2, "XX", 0, 0, 1, 0.0),
    )


def test_plan_key_check_detects_conflicts_on_normalized_operator_codes(hospitals):
    assert_result_rows(
        quality.plan_key_check(hospitals),
        (10, 3, 2, 2, 0, True),
        (11, 1, 1, 1, 0, False),
    )


def test_age_quartiles_use_nearest_rank_method(table):
    records = [
        (1, 2014),
        (1, 2004),
        (1, 2004),
        (1, 1974),
        (1, None),
        (2, 2025),
        (3, None),
    ]
    assert_result_rows(
        age_structure.summarize_ages(
            table(BENEFICIARIES_SCHEMA, "cd_operadora dt_nascimento", *records), RULES
        ),
        (1, 4, 25.0, sqrt(300), 10, 10, 20, 20, 50),
        (2, 1, -1.0, None, -1, -1, -1, -1, -1),
    )


def test_operator_size_ties_are_broken_by_lowest_code(table):
    beneficiaries = [
        *[(1, 5, "SP"), (1, 3, "RJ")] * 2,
        (1, 9),
        (1, None),
        (None, 9),
        (2, 8, None, "41"),
    ]
    column_names = "cd_municipio cd_operadora sg_uf cd_bene_motiv_cancelamento"
    beneficiaries = table(BENEFICIARIES_SCHEMA, column_names, *beneficiaries)
    operators_df = table(OPERATOR_REGISTER_SCHEMA, "cd_operadora")
    assert_result_rows(
        market.compute_market_concentration(beneficiaries), (1, 5, 3, 3, 40.0, 3600.0)
    )
    assert_result_rows(
        market.largest_operators(beneficiaries, operators_df, top=1),
        (None, 1, 3, None, 2, 200 / 7),
        ("RJ", 1, 3, None, 2, 100.0),
        ("SP", 1, 5, None, 2, 100.0),
    )


def test_peer_ranking_gives_ties_equal_rank_and_treats_null_modality_as_a_group(table):
    records = [
        (1, 1964),
        (2, 1950),
        (3, 1964),
        (3, None),
        (4, 1965),
        (5, 1965),
        (6, 1900),
    ]
    modalities = [*((code, "dental") for code in (1, 2, 3, 4, 7)), (5, None)]
    beneficiaries_df = table(
        BENEFICIARIES_SCHEMA, "cd_operadora dt_nascimento", *records
    )
    assert_result_rows(
        market.rank_among_peers(
            beneficiaries_df,
            table(OPERATOR_REGISTER_SCHEMA, "cd_operadora ds_modalidade", *modalities),
            RULES,
        ),
        (1, "dental", 100.0, 4, 1, 75.0),
        (2, "dental", 100.0, 4, 1, 75.0),
        (3, "dental", 50.0, 4, 3, 75.0),
        (4, "dental", 0.0, 4, 4, 75.0),
        (5, None, 0.0, 1, 1, 0.0),
    )
