"""End-to-end tests for every CLI command, from argument parsing to saved output."""

import json
import shutil
from pathlib import Path

import pytest

from tests.support import assert_matches_sql, rows, write_files
from vidalens import Rules
from vidalens.cli import main
from vidalens.cli.commands import COMMANDS
from vidalens.jobs.indicator_store import IndicatorStore
from vidalens.jobs.indicators import read_records
from vidalens.jobs.registry_updates import DemographicsView, RegistryStore
from vidalens.jobs.resumable_export import ResumableExport
from vidalens.jobs.state_store import StateStore
from vidalens.operators.beneficiaries import REPORTED_COLUMNS
from vidalens.plans.catalog import REPORTS
from vidalens.plans.indicators import INDICATOR_TABLE_SQL
from vidalens.plans.updates import (
    BENEFICIARY_UPSERT_SQL,
    DEMOGRAPHICS_INCREMENTAL_REFRESH_SQL,
)
from vidalens.sinks.versions import read_published
from vidalens.sources.operator_list import STANDARD_OPERATORS
from vidalens.sources.tables import Registry


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def run(spark, output):
    def run_command(*args, status=0):
        assert main([*map(str, args), "--output", output], spark) == status

    return run_command


@pytest.fixture
def people(tmp_path):
    header = "CD_OPERADORA;TP_SEXO;DT_NASCIMENTO;CD_BENE_MOTIV_CANCELAMENTO;SG_UF"
    lines = [header, "005711;F;2009;;SP", "5711;M;1950;41;SP", "N/D;F;2000;;SP"]
    return write_files(tmp_path / "people", {"a.csv": lines})


@pytest.fixture
def delivery(tmp_path, people):
    lines = ["CD_OPERADORA;DE_TIPO_CONTRATACAO", "005711;COLETIVO POR ADESÃO"]
    plans_dir = write_files(tmp_path / "plans", {"a.csv": lines}, "latin-1")
    return ["--beneficiaries", people, "--plans", plans_dir]


@pytest.fixture
def landing(tmp_path, odd_tables):
    def copy_to_landing_dir(table):
        (tmp_path / table).mkdir()
        shutil.copy(f"{odd_tables}/{table}.parquet", tmp_path / table)
        return tmp_path / table

    return copy_to_landing_dir


@pytest.mark.parametrize("name", [command.name for command in COMMANDS])
def test_every_command_prints_help(capsys, name):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    help_text = capsys.readouterr().out
    assert "--output" in help_text
    assert name != "report" or all(report in help_text for report in REPORTS)


def test_export_defaults_to_standard_operators(spark, run, output, delivery):
    run("export", *delivery, "--year", 2024)
    p15_by_operator = dict(rows(read_records(spark, output), "cd_operadora", "p15"))
    assert p15_by_operator == dict.fromkeys(STANDARD_OPERATORS, 0) | {5711: 1}


def test_dashboard_applies_custom_age_bands_and_corrections(run, output, delivery):
    rule_args = ["--year", 2024, "--bands", 9, 10, 14, 15, "--correct", "active_only"]
    run("dashboard", *delivery, "--operator", 5711, *rule_args)
    cards = map(
        json.loads, Path(output, "cards.jsonl").read_text(encoding="utf-8").splitlines()
    )
    metrics = {card["metric"]: card["value"] for card in cards}
    assert (metrics["idosos"], metrics["media_anos"], metrics["pct_coletivo"]) == (
        100,
        19.5,
        100,
    )


def test_missing_folder_prints_single_line_error(run, capsys, tmp_path, people):
    run("export", "--beneficiaries", people, "--plans", tmp_path / "nowhere", status=1)
    assert (
        capsys.readouterr().err == f"vidalens: no *.csv files in {tmp_path}/nowhere\n"
    )


def test_indicators(spark, run, output, odd_tables, capsys):
    run("indicators", "--tables", odd_tables, "--year", 2024, "--show", 1)
    assert "razao_dependencia" in capsys.readouterr().out
    assert_matches_sql(read_published(spark, output), INDICATOR_TABLE_SQL, odd_tables)


def test_resume_export_uses_saved_operator_list(spark, run, output, odd_tables):
    run("list-operators", "--tables", odd_tables)
    for limit in (1, 2):
        operator_args = [
            "--operator-file",
            f"{output}/operadoras.csv",
            "--first",
            limit,
        ]
        run("resume-export", "--tables", odd_tables, *operator_args)
    saved_df = ResumableExport(spark, output).read()
    assert rows(saved_df, "pos", "cd_operadora", "saved_by_run") == [
        (0, -4, 1),
        (1, 0, 2),
    ]


def test_update_store(spark, run, output, odd_tables):
    run("update-store", "--tables", odd_tables, "--year", 2023)
    run("update-store", "--tables", odd_tables, "--year", 2024, "--operators", 1)
    year_by_operator = dict(
        rows(IndicatorStore(spark, output).read(), "cd_operadora", "data_ano")
    )
    assert (year_by_operator[1], year_by_operator[2]) == (2024, 2023)


def test_merge_movements(spark, run, output, odd_tables):
    run("merge-movements", "--tables", odd_tables)
    stored_df = RegistryStore(spark, output).read()
    result_df = stored_df.select("id_beneficiario", *REPORTED_COLUMNS, "id_movimento")
    assert_matches_sql(result_df, BENEFICIARY_UPSERT_SQL, odd_tables)


def test_refresh_counts(spark, run, output, odd_tables, landing):
    movements_dir = landing("beneficiary_updates")
    run(
        "refresh-counts",
        "--tables",
        odd_tables,
        "--movements",
        movements_dir,
        "--year",
        2024,
    )
    view = DemographicsView(
        Registry(spark, odd_tables).beneficiaries, output, Rules(2024)
    )
    assert_matches_sql(view.drift(), DEMOGRAPHICS_INCREMENTAL_REFRESH_SQL, odd_tables)


@pytest.mark.parametrize(
    ("options", "codes"),
    [([], [None, 5711, 5711]), (["--infer-types"], ["005711", "5711", "N/D"])],
)
def test_ingest(spark, run, output, people, options, codes):
    run("ingest", "--source", "beneficiaries", "--folder", people, *options)
    assert [
        code for (code,) in rows(read_published(spark, output), "cd_operadora")
    ] == codes


def test_ingested_tables_are_usable_as_registry(
    spark, run, output, tmp_path, delivery, landing
):
    registry_dir, (_, beneficiaries_dir, _, plans_dir) = (
        str(tmp_path / "registry"),
        delivery,
    )
    for source, folder, table in (
        ("beneficiaries", beneficiaries_dir, "beneficiaries"),
        ("plans", plans_dir, "plan_hospitals"),
    ):
        args = [
            "--source",
            source,
            "--folder",
            folder,
            "--output",
            f"{registry_dir}/{table}",
        ]
        assert main(["ingest", *args], spark) == 0

    run("report", "indicator_table", "--tables", registry_dir)
    indicators_df = read_published(spark, f"{output}/result")
    assert rows(indicators_df, "cd_operadora", "total", "coletivo_adesao") == [
        (5711, 2, 1)
    ]
    run("report", "beneficiary_dedup", "--tables", registry_dir)
    run("report", "beneficiary_sample", "--tables", registry_dir)
    run(
        "merge-movements",
        "--tables",
        registry_dir,
        "--movements",
        landing("beneficiary_updates"),
    )
    run("report", "operator_coverage", "--tables", registry_dir, status=1)


@pytest.mark.parametrize(
    ("name", "table", "columns", "finding"),
    [
        ("audit", "", ("source", "status"), ("plans", "missing_columns")),
        ("screen", "/report", ("source", "lines_quarantined"), ("beneficiaries", 1)),
        ("infer-types", "", ("column_name", "inferred_type"), ("DT_NASCIMENTO", "int")),
    ],
)
def test_delivery_checks(spark, run, output, delivery, name, table, columns, finding):
    run(name, *delivery)
    assert finding in rows(read_published(spark, output + table), *columns)


def test_reload_states(spark, run, output, odd_tables, people):
    run("reload-states", "--tables", odd_tables, "--folder", people)
    stored_df = StateStore(spark, output).read()
    assert (
        stored_df.filter("sg_uf = 'SP'").count()
        == 3
        < stored_df.filter("sg_uf = 'RJ'").count()
    )


def test_report_accepts_known_settings_and_rejects_unknown(
    spark, run, output, odd_tables, capsys
):
    run("report", "largest_operators", "--tables", odd_tables, "--set", "top=2")
    assert set(rows(read_published(spark, f"{output}/result"), "place")) == {(1,), (2,)}
    run(
        "report",
        "largest_operators",
        "--tables",
        odd_tables,
        "--set",
        "size=2",
        status=1,
    )
    assert "no setting size" in capsys.readouterr().err


def test_stream_files(spark, run, output, people):
    run("stream-files", "--landing", people)
    assert rows(read_published(spark, f"{output}/counts"), "cd_operadora", "total") == [
        (5711, 2)
    ]


def test_stream_indicators(spark, run, output, odd_tables, landing):
    landing_args = [
        "--landing",
        landing("beneficiaries"),
        "--plan-landing",
        landing("plan_hospitals"),
    ]
    run("stream-indicators", *landing_args, "--year", 2024)
    saved_df = read_published(spark, f"{output}/indicators")
    assert_matches_sql(saved_df, INDICATOR_TABLE_SQL, odd_tables)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream-demographics", "figures"),
        ("stream-daily", "days"),
        ("stream-validation", "accepted"),
    ],
)
def test_movement_streams(spark, run, output, odd_tables, landing, name, table):
    table_args = [] if name == "stream-daily" else ["--tables", odd_tables]
    run(name, "--landing", landing("beneficiary_updates"), *table_args)
    assert not read_published(spark, f"{output}/{table}").isEmpty()
