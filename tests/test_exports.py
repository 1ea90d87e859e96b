"""Tests for the jobs that export records to files or tables."""

import csv
import json
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.support import Stopped, get_file_stats, sort_rows, rows, write_files
from vidalens import Rules
from vidalens.jobs.indicators import (
    MANIFEST_FILE,
    DeliveryFolders,
    export_indicators,
    export_dashboard_cards,
    read_records,
    save_indicator_table,
)
from vidalens.jobs.operator_list import save_operator_list
from vidalens.jobs.resumable_export import ResumableExport
from vidalens.operators.indicators import indicator_table
from vidalens.sinks.versions import read_published
from vidalens.sources.operator_list import create_operator_list, read_operator_list
from vidalens.sources.tables import Registry

RULES = Rules(year=2024)


@pytest.fixture
def delivery(tmp_path):
    member_lines = [
        "CD_OPERADORA;DT_NASCIMENTO",
        "005711;2009",
        "5711;1965",
        "5711;1950",
        "8;2000",
    ]
    plan_lines = [
        "CD_OPERADORA;DE_TIPO_CONTRATACAO",
        "005711;COLETIVO POR ADESÃO",
        "8;OUTRO",
    ]
    return DeliveryFolders(
        write_files(tmp_path / "people", {"a.csv": member_lines}),
        write_files(tmp_path / "plans", {"a.csv": plan_lines}, "latin-1"),
    )


def test_export_writes_one_labelled_file_per_operator(spark, tmp_path, delivery):
    output = tmp_path / "out"
    operators = create_operator_list(spark, [5711, 99, 5711])
    exported = export_indicators(spark, delivery, operators, str(output), RULES)
    file_names = {path.name for path in output.glob("*.csv")}
    assert file_names == {"operadora_5711.csv", "operadora_99.csv"}
    with (output / "operadora_5711.csv").open(encoding="utf-8") as file:
        (record,) = csv.DictReader(file)
    assert list(record.items()) == [
        ("Beneficiários Totais", "3"),
        ("Tamanho da PP_HOSPITALARES", "2"),
        ("P15", "1"),
        ("P60", "1"),
        ("P1559", "2"),
        ("COLETIVO EMPRESARIAL", "0"),
        ("INDIVIDUAL OU FAMILIAR", "0"),
        ("COLETIVO ADESÃO", "1"),
        ("TOTAL EM COLETIVO", "1"),
        ("TOTAL", "1"),
        ("PERCENTUAL EM COLETIVO", "100.0"),
        ("IDOSOS", "33.33333333333333"),
        ("RAZÃO DE DEPENDÊNCIA", "100.0"),
        ("ÍNDICE DE ENVELHECIMENTO", "100.0"),
        ("IDADE MÉDIA", "43.0"),
    ]
    assert rows(exported) == rows(
        indicator_table(*delivery.read(spark), RULES, operators)
    )


def test_second_export_overwrites_only_its_own_records(spark, tmp_path, delivery):
    output = write_files(tmp_path / "out", {"notes.csv": ["keep me"]})
    export_indicators(
        spark, delivery, create_operator_list(spark, [5711, 8]), output, RULES
    )
    exported = export_indicators(
        spark, delivery, create_operator_list(spark, [5711]), output, Rules(2025)
    )
    assert rows(exported, "cd_operadora", "p15", "p60") == [(5711, 0, 2)]
    file_names = sorted(path.name for path in Path(output).glob("[!.]*"))
    assert file_names == [
        MANIFEST_FILE,
        "notes.csv",
        "operadora_5711.csv",
        "operadora_8.csv",
    ]
    assert rows(read_records(spark, output), "cd_operadora", "p60") == [(5711, 2)]
    assert export_indicators(
        spark, delivery, create_operator_list(spark, []), output, RULES
    ).isEmpty()


def test_read_records_raises_after_interrupted_export(spark, tmp_path, delivery):
    args = (
        spark,
        delivery,
        create_operator_list(spark, [5711, 8]),
        str(tmp_path / "out"),
    )
    export_indicators(*args, RULES)
    failing_write = patch(
        "vidalens.jobs.indicators.write_record_files", side_effect=Stopped
    )
    with failing_write, pytest.raises(Stopped):
        export_indicators(*args, Rules(2025))
    with pytest.raises(FileNotFoundError, match="did not finish"):
        read_records(spark, str(tmp_path / "out"))


def test_export_can_prepend_unnamed_index_column(spark, tmp_path, delivery):
    args = (
        spark,
        delivery,
        create_operator_list(spark, [5711]),
        str(tmp_path / "out"),
        RULES,
    )
    without_index = rows(export_indicators(*args))
    assert rows(export_indicators(*args, index_column=True)) == without_index
    header, record = (
        (tmp_path / "out/operadora_5711.csv").read_text("utf-8").splitlines()
    )
    assert header.startswith(",Beneficiários Totais,") and record.startswith("0,3,")


def test_dashboard_accepts_operator_code_or_list_position(spark, tmp_path, delivery):
    output = str(tmp_path / "out")
    operators = create_operator_list(spark, [8, 5711])
    by_code = rows(export_dashboard_cards(spark, delivery, output, RULES, code=5711))
    by_position = export_dashboard_cards(
        spark, delivery, output, RULES, position=1, operators=operators
    )
    assert len(by_code) == 8
    assert rows(by_position) == by_code
    json_lines = Path(output, "cards.jsonl").read_text(encoding="utf-8").splitlines()
    assert sort_rows(json.loads(line).values() for line in json_lines) == by_code
    assert export_dashboard_cards(
        spark, delivery, output, RULES, position=7, operators=operators
    ).isEmpty()
    with pytest.raises(ValueError, match="either"):
        export_dashboard_cards(spark, delivery, output, RULES)


def test_dashboard_returns_zeros_and_nulls_for_unknown_operator(
    spark, tmp_path, delivery
):
    metrics = export_dashboard_cards(
        spark, delivery, str(tmp_path / "out"), RULES, code=99
    )
    values = [value for _, value in rows(metrics, "card", "value")]
    assert values == [None, None, None, 43.0, 0.0, 0.0, 0.0, None]


def test_indicator_table_is_fully_overwritten(spark, tmp_path, delivery):
    output = str(tmp_path / "out")
    save_indicator_table(*delivery.read(spark), output, RULES)
    save_indicator_table(
        *delivery.read(spark), output, RULES, create_operator_list(spark, [8])
    )
    assert rows(read_published(spark, output), "cd_operadora") == [(8,)]


def test_operator_file_contains_all_codes_in_sorted_order(spark, tmp_path, odd_tables):
    beneficiaries = Registry(spark, odd_tables).beneficiaries
    codes = sorted({code for (code,) in rows(beneficiaries, "cd_operadora")} - {None})
    path = save_operator_list(beneficiaries, str(tmp_path))
    expected_lines = [f"{position};{code}" for position, code in enumerate(codes)]
    assert Path(path).read_text().splitlines() == [";cd_operadora", *expected_lines]
    assert rows(read_operator_list(spark, path, first=3)) == list(enumerate(codes[:3]))


@pytest.mark.parametrize("kept_bytes", [0, 20, -40, -5])
def test_interrupted_export_resumes_without_rewriting_completed_files(
    spark, tmp_path, odd_tables, kept_bytes
):
    registry = Registry(spark, odd_tables)
    tables = (registry.beneficiaries, registry.plan_hospitals)
    operators = registry.selected_operators
    export = ResumableExport(spark, str(tmp_path))
    assert export.run(*tables, operators.filter("pos <= 2"), RULES) == 3
    truncated_file = Path(export.path(2))
    truncated_file.write_bytes(truncated_file.read_bytes()[:kept_bytes])
    initial_stats = get_file_stats(tmp_path)
    intact_stats = {
        path: stats for path, stats in initial_stats.items() if "_2" not in path.name
    }

    assert ResumableExport(spark, str(tmp_path)).run(*tables, operators, RULES) == 5
    assert intact_stats.items() <= get_file_stats(tmp_path).items()
    exported = export.read()
    assert {pos for pos, run in rows(exported, "pos", "saved_by_run") if run == 2} == {
        2,
        5,
        8,
        9,
        14,
    }
    counts = exported.drop("saved_by_run")
    assert rows(counts) == rows(
        indicator_table(*tables, RULES, operators), *counts.columns
    )

    final_stats = get_file_stats(tmp_path)
    assert export.run(*tables, operators, RULES) == 0
    assert get_file_stats(tmp_path) == final_stats
