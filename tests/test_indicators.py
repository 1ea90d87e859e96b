from datetime import date

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import make_df, rows
from vidalens import AgeBands, ContractLabels, Rules
from vidalens.functions.measures import contract_ratios, demographic_ratios
from vidalens.operators.beneficiaries import filter_members_by_age, with_ages
from vidalens.operators.cards import build_dashboard_metrics, build_number_cards
from vidalens.operators.indicators import indicator_table
from vidalens.sources.operator_list import filter_by_position, create_operator_list
from vidalens.sources.schemas import ENROLMENT_SCHEMA, PLAN_HOSPITALS_SCHEMA
from vidalens.sources.tables import Registry

RULES = Rules(year=2024)
CORPORATE, INDIVIDUAL, AFFINITY = ContractLabels().by_column().values()

COUNT_COLUMNS = ("total", "p15", "p60", "p1559", *ContractLabels().by_column())
RATIO_COLUMNS = ("pct_coletivo", "idosos", "razao_dependencia", "indice_envelhecimento")

# Reference records for 15 large operators: COUNT_COLUMNS values, then the expected RATIO_COLUMNS.
KNOWN_RECORDS = """
4913288 817565 473387 3678513 832231 184860 0
    81.82463516047237 9.634831094778079 35.09439819840245 57.90206283292459
3312526 702840 285620 2361728 916006 79582 0
    92.00653282281425 8.622422888152425 41.85325321120806 40.637983040236755
589418 87826 179066 328520 13833 0 0
    100.0 30.380137695150133 81.24071593814685 203.88723157151642
7515926 1709144 638455 5250064 73150 36372 0
    66.79023392560399 8.494695131378355 44.71562632379339 37.35524917736598
6585088 1194472 686774 4775673 202556 27680 0
    87.97755346687747 10.429230406639972 39.39226994813087 57.49603171945429
614216 119393 55237 446705 10518 1404 0
    88.22345244086563 8.993090378629017 39.09291366785686 46.26485639861633
567768 10702 443177 114632 2719 5412 0
    33.439921288894354 78.05600174719251 395.9444134273153 4141.067090263502
3734492 649884 340588 2784024 481782 138624 0
    77.65592208972834 9.120062380639723 35.57699215236651 52.40750657040333
1931430 352246 275465 1324072 51668 23045 0
    69.15530095164162 14.262230575273243 47.40761831682869 78.2024494245499
553595 105184 85372 368949 85111 19377 0
    81.4552867314907 15.421382057280141 51.64833079910773 81.16443565561302
607906 121354 83570 409724 141947 188695 0
    42.93072265471416 13.747191177583376 50.01513213773174 68.86464393427492
2048048 456242 132307 1483612 1146729 152862 0
    88.2376840098154 6.460151324578329 39.67000806140689 28.999303001477283
732534 132864 117485 489107 112988 183665 0
    38.08759729380792 16.038163416305594 51.184914548350356 88.4250060211946
632883 99687 176290 362793 181490 992598 0
    15.457955451380133 27.855069578421286 76.07010058077196 176.84352021828323
750474 160578 44899 553643 392049 10440 0
    97.40614029203283 5.982752233921495 37.113627373596344 27.960866370237518
""".strip().splitlines()
EXPECTED_RATIOS_BY_COUNTS = {
    tuple(map(int, counts.split())): tuple(map(float, ratios.split()))
    for counts, ratios in zip(KNOWN_RECORDS[::2], KNOWN_RECORDS[1::2])
}


def make_beneficiaries_df(spark, *records):
    columns = ("cd_operadora", "dt_nascimento", "cd_bene_motiv_cancelamento")
    return make_df(
        spark, ENROLMENT_SCHEMA, [dict(zip(columns, row)) for row in records]
    )


def plans(spark, *records):
    columns = ("cd_operadora", "de_tipo_contratacao", "id_plano")
    return make_df(
        spark, PLAN_HOSPITALS_SCHEMA, [dict(zip(columns, row)) for row in records]
    )


def test_ratios_match_reference_records_exactly(spark):
    counts = make_df(
        spark,
        dict.fromkeys(COUNT_COLUMNS, "bigint"),
        [dict(zip(COUNT_COLUMNS, c)) for c in EXPECTED_RATIOS_BY_COUNTS],
    )
    result = counts.withColumns({**contract_ratios(), **demographic_ratios()})
    assert {
        row[:7]: row[7:] for row in rows(result, *COUNT_COLUMNS, *RATIO_COLUMNS)
    } == EXPECTED_RATIOS_BY_COUNTS


def test_reproduces_reference_record_from_full_scale_input(spark):
    counts = min(EXPECTED_RATIOS_BY_COUNTS)
    total, young, old, working, corporate, individual, _ = counts
    aged_15 = young + old + working - total
    row_id = col("id")
    age = (
        when(row_id < aged_15, 15)
        .when(row_id < young, 10)
        .when(row_id < young + old, 70)
        .otherwise(30)
    )
    record = indicator_table(
        spark.range(total).select(
            lit(7).alias("cd_operadora"), (2024 - age).alias("dt_nascimento")
        ),
        spark.range(corporate + individual).select(
            lit("000007").alias("cd_operadora"),
            when(row_id < corporate, CORPORATE)
            .otherwise(INDIVIDUAL)
            .alias("de_tipo_contratacao"),
        ),
        RULES,
    )
    assert rows(record, *COUNT_COLUMNS, *RATIO_COLUMNS) == [
        counts + EXPECTED_RATIOS_BY_COUNTS[counts]
    ]


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (RULES, (8, 3, 2, 3)),
        (RULES.corrected("disjoint_bands"), (8, 2, 2, 3)),
        (Rules(2024, AgeBands(17, 18, 64, 65)), (8, 4, 1, 2)),
        (Rules(2025), (8, 2, 3, 3)),
    ],
)
def test_age_band_boundaries_with_null_future_and_extreme_birth_years(
    spark, rules, expected
):
    birth_years = [2010, 2009, 2008, 1965, 1964, None, 2030, -(2**31)]
    record = indicator_table(
        make_beneficiaries_df(spark, *((1, year) for year in birth_years)),
        plans(spark),
        rules,
    )
    assert rows(record, "total", "p15", "p60", "p1559") == [expected]


@pytest.mark.parametrize(
    ("correction", "changes"),
    [
        ("active_only", {"total": 2, "p60": 0, "media_anos": 20.0}),
        ("disjoint_bands", {"p15": 0}),
        ("own_mean_age", {"media_anos": 40.0}),
        ("fold_labels", {"coletivo_adesao": 1}),
        ("distinct_plans", {"coletivo_empresarial": 1}),
    ],
)
def test_each_correction_changes_only_its_own_metrics(spark, correction, changes):
    tables = (
        make_beneficiaries_df(
            spark, (1, 2009), (1, 1989), (1, 1954, " "), (None, 2014)
        ),
        plans(
            spark,
            ("1", CORPORATE, 8),
            ("01", CORPORATE, 8),
            ("1", "Coletivo por adesao", 9),
        ),
    )
    baseline = dict(
        zip(COUNT_COLUMNS, (3, 1, 1, 2, 2, 0, 0)), total_plans=3, media_anos=32.5
    )
    assert rows(indicator_table(*tables, RULES), *baseline) == [
        tuple(baseline.values())
    ]
    corrected = indicator_table(*tables, RULES.corrected(correction))
    assert rows(corrected, *baseline) == [tuple((baseline | changes).values())]


def test_unknown_contract_types_count_as_plan_rows_but_not_as_contracts(spark):
    unknown_types = [("1", "OUTRO"), ("1", None), ("x", None)]
    plans_df = plans(spark, ("1", AFFINITY), ("1", INDIVIDUAL), *unknown_types)
    record = indicator_table(make_beneficiaries_df(spark), plans_df, RULES)
    columns = (
        "total_plans",
        "coletivo",
        "total_contratos",
        "pct_coletivo",
        "media_anos",
    )
    assert rows(record, *columns) == [(5, 1, 2, 50.0, None)]


def test_contract_labels_are_configurable(spark):
    unaccented = "COLETIVO POR ADESAO"
    rules = Rules(2024, labels=ContractLabels(coletivo_adesao=unaccented))
    plans_df = plans(spark, ("1", AFFINITY), ("1", unaccented), ("1", unaccented))
    assert rows(
        indicator_table(make_beneficiaries_df(spark), plans_df, rules),
        "coletivo_adesao",
    ) == [(2,)]


def test_operator_list_preserves_unknown_codes_duplicates_and_global_metrics(spark):
    records = indicator_table(
        make_beneficiaries_df(spark, (1, 1954), (2, 2014)),
        plans(spark, ("2", CORPORATE)),
        RULES,
        create_operator_list(spark, [1, 99, 1]),
    )
    assert rows(
        records, "pos", "cd_operadora", "total", "total_plans", "idosos", "media_anos"
    ) == [
        (0, 1, 1, 1, 100.0, 40.0),
        (1, 99, 0, 1, None, 40.0),
        (2, 1, 1, 1, 100.0, 40.0),
    ]


def test_records_do_not_depend_on_partitioning(spark, odd_tables):
    registry = Registry(spark, odd_tables)
    tables = (registry.beneficiaries, registry.plan_hospitals)
    repartitioned = [df.repartition(13) for df in tables]
    assert rows(indicator_table(*repartitioned, RULES)) == rows(
        indicator_table(*tables, RULES)
    )


def test_with_ages_defaults_to_current_year_and_extracts_birth_year(spark):
    df = make_df(
        spark, {"dt_nascimento": "date"}, [{"dt_nascimento": date(2000, 12, 31)}, {}]
    )
    year = date.today().year
    assert rows(with_ages(df)) == [(None, year, None), (2000, year, year - 2000)]


def test_missing_list_position_returns_no_members(spark):
    no_operators = filter_by_position(create_operator_list(spark, [1]), 3)
    assert filter_members_by_age(
        make_beneficiaries_df(spark, (1, 1990), (None, 1990)),
        no_operators,
        2024,
        15,
        59,
    ).isEmpty()


def test_rejects_reversed_age_band():
    with pytest.raises(ValueError, match="reversed"):
        AgeBands(working_min=60, working_max=15)


@pytest.fixture(scope="module")
def record(spark):
    members = make_beneficiaries_df(spark, (1, 2014), (1, 1994), (1, 1994), (1, 1954))
    return indicator_table(members, plans(spark, ("1", INDIVIDUAL)), RULES)


def test_dashboard_metrics(record):
    assert rows(
        build_dashboard_metrics(record), "card", "metric", "suffix", "value"
    ) == [
        (1, "idosos", "%", 25.0),
        (2, "razao_dependencia", "%", 100.0),
        (3, "indice_envelhecimento", "%", 100.0),
        (4, "media_anos", " Anos", 35.0),
        (5, CORPORATE, None, 0.0),
        (5, AFFINITY, None, 0.0),
        (5, INDIVIDUAL, None, 1.0),
        (6, "pct_coletivo", "%", 0.0),
    ]


def test_card_reference_uses_target_or_defaults_to_card_value(record):
    cards = build_number_cards(record, {"idosos": 20, "media_anos": 0})
    assert rows(cards, "metric", "reference", "delta_rel") == [
        ("idosos", 20.0, 0.25),
        ("indice_envelhecimento", 100.0, 0.0),
        ("media_anos", 0.0, None),
        ("pct_coletivo", 0.0, None),
        ("razao_dependencia", 100.0, 0.0),
    ]
    assert all(
        card.value == card.reference for card in build_number_cards(record).collect()
    )
