"""Tests for indicators and unpivoted cells of deliveries read with schema inference."""

from datetime import date

import pytest

from tests.support import rows, write_files
from vidalens.cli import main
from vidalens.jobs.indicators import DeliveryFolders, export_indicators, read_records
from vidalens.jobs.ingest import ingest_inferred
from vidalens.operators.inferred_tables import unpivot_to_cells
from vidalens.plans.catalog import REPORTS
from vidalens.sinks.versions import read_published
from vidalens.sources.schemas import BENEFICIARY_FILES

HEADER = "CD_OPERADORA;DT_NASCIMENTO"
PLAN_LINES = [
    "CD_OPERADORA;DE_TIPO_CONTRATACAO",
    "7.0;COLETIVO POR ADESÃO",
    "N/D;",
    "8;",
]

# Each case has a child and an elderly member of operator 7, plus a row with no valid code or age.
BENEFICIARY_LINES_BY_TYPE = {
    "int": ["007;2010", "7;1964", ";"],
    "double": ["7.9;2010.5", "7;1964.99", ";"],
    "date": ["7;2010-12-31", "7;1964-02-29", ";"],
    "string": [" 7.9 ;2010.5", "7; 1964", "N/D;1990-01-01"],
}
RESULT_COLUMNS = (
    "cd_operadora",
    "total",
    "p15",
    "p60",
    "coletivo_adesao",
    "total_plans",
    "media_anos",
)
EXPECTED_RECORDS = [(7, 2, 1, 1, 1, 3, 37.0), (8, 0, 0, 0, 0, 3, 37.0)]


def write_delivery(folder, member_lines, plan_lines=PLAN_LINES):
    return DeliveryFolders(
        write_files(folder / "people", {"a.csv": member_lines}),
        write_files(folder / "plans", {"a.csv": plan_lines}, "latin-1"),
    )


@pytest.mark.parametrize("birth_type", BENEFICIARY_LINES_BY_TYPE)
def test_reports_run_on_tables_with_inferred_schema(spark, tmp_path, birth_type):
    registry = str(tmp_path / "registry")
    ingest_inferred(
        spark,
        write_delivery(
            tmp_path, [HEADER, *BENEFICIARY_LINES_BY_TYPE[birth_type]]
        ).sources(),
        registry,
    )
    stored_df = read_published(spark, f"{registry}/beneficiaries")
    assert dict(stored_df.dtypes)["dt_nascimento"] == birth_type
    assert (
        rows(REPORTS["indicator_table"](spark, registry), *RESULT_COLUMNS)
        == EXPECTED_RECORDS
    )
    assert rows(
        REPORTS["demographics_active_only"](spark, registry), *RESULT_COLUMNS[:4]
    ) == [(7, 2, 1, 1)]
    assert set(rows(REPORTS["age_pyramid"](spark, registry), "cd_operadora")) == {(7,)}


def test_exports_all_operators_with_index_column(spark, tmp_path):
    delivery = write_delivery(tmp_path, [HEADER, *BENEFICIARY_LINES_BY_TYPE["string"]])
    output = tmp_path / "out"
    input_args = ["--beneficiaries", delivery.beneficiaries, "--plans", delivery.plans]
    options = ["--infer-types", "--all-operators", "--index-column", "--year", "2024"]
    assert main(["export", *input_args, *options, "--output", str(output)], spark) == 0
    assert rows(read_records(spark, str(output)), *RESULT_COLUMNS) == EXPECTED_RECORDS
    header, record = (
        (output / "operadora_7.csv").read_text(encoding="utf-8").splitlines()
    )
    assert header.startswith(",Beneficiários Totais,") and record.startswith("0,2,3,")


def test_header_only_files_produce_no_records(spark, tmp_path):
    delivery = write_delivery(tmp_path, [HEADER], ["OTHER"])
    assert export_indicators(
        spark, delivery, None, str(tmp_path / "out"), infer=True
    ).isEmpty()


def test_unpivot_preserves_exact_headers_and_ingest_is_idempotent(spark, tmp_path):
    lines = ["CD OPERADORA;CD_OPERADORA;Day;EMPTY", "3000000000;7.5;2020-02-29"]
    for _ in range(2):
        ingest_inferred(
            spark, write_delivery(tmp_path, lines).sources(), str(tmp_path / "registry")
        )
    stored_df = read_published(spark, f"{tmp_path}/registry/beneficiaries")
    row_prefix = ("beneficiaries", "a.csv", 7)
    assert rows(unpivot_to_cells(stored_df, BENEFICIARY_FILES)) == [
        (*row_prefix, "CD OPERADORA", "bigint", 3_000_000_000, None, None, None),
        (*row_prefix, "CD_OPERADORA", "double", None, 7.5, None, None),
        (*row_prefix, "Day", "date", None, None, date(2020, 2, 29), None),
        (*row_prefix, "EMPTY", "string", None, None, None, None),
    ]


def test_missing_data_files_error_includes_folder_path(spark, tmp_path):
    folder = write_files(tmp_path / "notes", {"readme.txt": ["nothing yet"]})
    with pytest.raises(FileNotFoundError, match=folder):
        ingest_inferred(
            spark, [(folder, BENEFICIARY_FILES)], str(tmp_path / "registry")
        )
