"""Tests for reading and validating folders of delivered files."""

import csv
from collections import defaultdict
from datetime import date
from random import Random

import pytest
from pyspark.sql.functions import substring_index

from tests import odd_registry
from tests.support import get_data_dir, make_df, sort_rows, rows, write_files
from vidalens.jobs.ingest import (
    audit_deliveries,
    infer_column_types,
    ingest,
    validate_deliveries,
)
from vidalens.plans.indicators import indicator_table
from vidalens.sinks.versions import read_published
from vidalens.sources import delivery
from vidalens.sources.delivery import read_delivery
from vidalens.sources.lines import RawDelivery
from vidalens.sources.schemas import BENEFICIARY_FILES, PLAN_FILES
from vidalens.sources.tables import Registry

EDGE_CASE_FILES = {
    name: lines for name, lines in odd_registry.BENEFICIARY_FILES.items() if lines[0]
}


@pytest.fixture(params=[1, 100], ids=["a task for each header", "one task for all"])
def header_reading(request, monkeypatch):
    monkeypatch.setattr(delivery, "HEADERS_PER_TASK", request.param)


@pytest.mark.usefixtures("header_reading")
def test_maps_columns_by_per_file_header(spark, tmp_path):
    folder = write_files(
        tmp_path / "a delivery",
        {
            "a.csv": ["CD_OPERADORA;DT_NASCIMENTO;SG_UF", "005711;1950;SP"],
            "b [1] 50%+.csv": [
                '"DT_NASCIMENTO";"A;B";"CD_OPERADORA"',
                '"1960";"x;y";"701"',
            ],
            "later/c.csv": ["", "SG_UF;SG_UF;DT_CONTRATACAO", "rj ;MG;2020-01-31"],
            "d.csv": ["\ufeffCD_OPERADORA;SG_UF\r", "3;BA\r"],
            "empty.csv": [],
            "a.csv.tmp": ["CD_OPERADORA", "9"],
        },
    )
    df = read_delivery(spark, folder, BENEFICIARY_FILES)
    assert rows(
        df, "file_name", "cd_operadora", "dt_nascimento", "sg_uf", "dt_contratacao"
    ) == [
        ("a.csv", 5711, 1950, "SP", None),
        ("b [1] 50%+.csv", 701, 1960, None, None),
        ("c.csv", None, None, "rj ", date(2020, 1, 31)),
        ("d.csv", 3, None, "BA", None),
    ]


def test_keeps_malformed_and_duplicate_lines_and_drops_blank_lines(spark, tmp_path):
    header = "CD_OPERADORA;TP_SEXO;DT_NASCIMENTO"
    lines = [
        header,
        "1",
        "2;F;1990;;S",
        "",
        " ",
        '3;"";N/I',
        "4; f;1990-01-01",
        "1",
        header,
    ]
    df = read_delivery(
        spark, write_files(tmp_path, {"a.csv": lines}), BENEFICIARY_FILES
    )
    assert rows(df, "cd_operadora", "tp_sexo", "dt_nascimento") == [
        (None, "TP_SEXO", None),
        (1, None, None),
        (1, None, None),
        (2, "F", 1990),
        (3, None, None),
        (4, " f", None),
    ]


@pytest.mark.usefixtures("header_reading")
def test_splits_large_file_into_partitions_and_drops_only_header(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "1000")
    folder = write_files(
        tmp_path, {"a.csv": ["ID_BENEFICIARIO", *map(str, range(3000))]}
    )
    df = read_delivery(spark, folder, BENEFICIARY_FILES)
    assert df.rdd.getNumPartitions() > 10
    assert rows(df, "id_beneficiario") == [(n,) for n in range(3000)]


@pytest.mark.parametrize(
    "encoding", ["ISO-8859-1", "latin1", "UTF-8", "utf_8_sig", "cp1252"]
)
def test_preserves_accents_in_declared_encoding(spark, tmp_path, encoding):
    folder = write_files(
        tmp_path, {"a.csv": ["RAZÃO;CONTRATACAO", "x;Adesão"]}, encoding
    )
    df = read_delivery(spark, folder, PLAN_FILES.encoded_as(encoding))
    assert rows(df, "contratacao") == [("Adesão",)]


def test_preserves_windows_1252_specific_characters(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": ["CONTRATACAO", "“Adesão” – €"]}, "cp1252")
    source = PLAN_FILES.encoded_as("windows-1252")
    assert rows(read_delivery(spark, folder, source), "contratacao") == [
        ("“Adesão” – €",)
    ]
    lines_df = RawDelivery.from_folder(spark, folder, source).lines
    assert rows(lines_df, "line_text") == [("“Adesão” – €",)]


@pytest.mark.parametrize("encoding", ["UTF-16", "UTF-16LE", "UTF-32", "no such set"])
def test_unsupported_encoding_raises_error_with_name(encoding):
    with pytest.raises(ValueError, match=f"cannot read {encoding};"):
        PLAN_FILES.encoded_as(encoding)


@pytest.mark.parametrize("name", ["_b.csv", "deep/down/.b.csv"])
def test_hidden_data_file_is_audited_and_raises_on_load(spark, tmp_path, name):
    lines = [";".join(BENEFICIARY_FILES.required), "1;F;1990;"]
    folder = write_files(tmp_path / "in", {"a.csv": lines, name: lines, "_SUCCESS": []})
    raw = RawDelivery.from_folder(spark, folder, BENEFICIARY_FILES)
    file_by_status = dict(
        rows(audit_deliveries([raw], f"{tmp_path}/audit"), "status", "file_name")
    )
    assert file_by_status.keys() == {"ok", "ignored", "hidden"} and file_by_status[
        "hidden"
    ].endswith(name)
    for load in (
        lambda: read_delivery(spark, folder, BENEFICIARY_FILES),
        lambda: read_delivery(spark, f"{folder}/{name}", BENEFICIARY_FILES),
        lambda: validate_deliveries([raw], f"{tmp_path}/screened"),
        lambda: infer_column_types([raw]),
    ):
        with pytest.raises(ValueError, match=name):
            load()


def test_skips_hidden_folder_with_warning(spark, tmp_path, caplog):
    folder = write_files(
        tmp_path, {"a.csv": ["SG_UF", "SP"], "_upload/b.csv": ["SG_UF", "RJ"]}
    )
    assert rows(read_delivery(spark, folder, BENEFICIARY_FILES), "sg_uf") == [("SP",)]
    assert caplog.messages[0].endswith("/_upload")


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_round_trips_csv_writer_output(spark, tmp_path, quoting):
    rng = Random(0)
    columns = ("tp_sexo", "sg_uf", "cd_bene_motiv_cancelamento")
    # Generate random fields from characters that commonly break CSV parsers.
    records = [
        [
            "".join(rng.choices(" ;\"\\#\t,'aÃ\x85\u2028", k=rng.randrange(4)))
            for _ in columns
        ]
        for _ in range(5000)
    ]
    with (tmp_path / "a.csv").open("w", encoding="utf-8", newline="") as file:
        header = [name.upper() for name in columns]
        csv.writer(file, delimiter=";", quoting=quoting).writerows([header, *records])
    df = read_delivery(spark, str(tmp_path), BENEFICIARY_FILES)
    assert rows(df, *columns) == sort_rows(
        [field or None for field in record] for record in records
    )


def test_audits_folder_with_only_non_data_files(spark, tmp_path):
    folder = write_files(tmp_path / "in", {"a.zip": ["PK"]})
    report_df = audit_deliveries(
        [RawDelivery.from_folder(spark, folder, PLAN_FILES)], str(tmp_path / "out")
    )
    assert rows(report_df, "status", "data_lines") == [("ignored", None)]


def test_missing_required_column_logs_warning_with_file_name(spark, tmp_path, caplog):
    full_header = ";".join(BENEFICIARY_FILES.required)
    files = {
        "a.csv": [full_header],
        "b.csv": [full_header.replace("DT_NASCIMENTO", "NASCIMENTO")],
    }
    read_delivery(spark, write_files(tmp_path, files), BENEFICIARY_FILES)
    (warning,) = caplog.messages
    assert warning.startswith("DT_NASCIMENTO read as null") and warning.endswith(
        "/b.csv"
    )


def test_glob_pattern_selects_matching_files(spark, tmp_path):
    write_files(tmp_path, {"x_SP.csv": ["SG_UF", "SP"], "x_RJ.csv": ["SG_UF", "RJ"]})
    assert rows(
        read_delivery(spark, f"{tmp_path}/*_SP*", BENEFICIARY_FILES), "sg_uf"
    ) == [("SP",)]


@pytest.mark.parametrize("name", ["missing", "only_notes"])
def test_folder_without_data_files_raises_error_with_path(spark, tmp_path, name):
    write_files(tmp_path, {"only_notes/readme.txt": ["nothing"]})
    with pytest.raises(FileNotFoundError, match=str(tmp_path / name)):
        read_delivery(spark, str(tmp_path / name), BENEFICIARY_FILES)


def test_ingest_is_idempotent(spark, tmp_path):
    folder = write_files(tmp_path / "in", {"a.csv": ["CD_OPERADORA", "1", "1"]})
    for _ in range(2):
        ingest(spark, folder, BENEFICIARY_FILES, str(tmp_path / "out"))
    assert rows(read_published(spark, str(tmp_path / "out")), "cd_operadora") == [
        (1,),
        (1,),
    ]


def test_schema_inference_preserves_all_columns_and_values(spark, tmp_path):
    files = {
        "a.csv": ["CD_OPERADORA;VL.FEE;DT_NASCIMENTO;FILE_NAME", "005711;10.5;1950;x"],
        "b.csv": ["DT_NASCIMENTO;Start;vl fee;VL.FEE", "N/I;2020-02-29;9876543210;3"],
    }
    folder = write_files(tmp_path / "in", files)
    df = ingest(spark, folder, BENEFICIARY_FILES, str(tmp_path / "out"), infer=True)
    assert df.dtypes == [
        ("file_name", "string"),
        ("cd_operadora", "int"),
        ("dt_nascimento", "string"),
        ("file_name_", "string"),
        ("start", "date"),
        ("vl_fee", "double"),
        ("vl_fee_", "bigint"),
    ]
    assert rows(df) == [
        ("a.csv", 5711, "1950", "x", None, 10.5, None),
        ("b.csv", None, "N/I", None, date(2020, 2, 29), 3.0, 9876543210),
    ]


def test_inferred_and_declared_schemas_produce_same_indicators(spark, tmp_path):
    registry = Registry(spark, get_data_dir("sf0.01"))
    for name, archive_df, source in (
        ("beneficiaries", registry.beneficiary_lines, BENEFICIARY_FILES),
        ("plan_hospitals", registry.plan_lines, PLAN_FILES),
    ):
        files = defaultdict(list)
        for file_name, _, line in rows(archive_df):
            files[file_name].append(
                line if isinstance(line, str) else line.decode(source.encoding)
            )
        folder = write_files(tmp_path / name, files, source.encoding)
        for schema_mode in ("declared", "inferred"):
            ingest(
                spark,
                folder,
                source,
                f"{tmp_path}/{schema_mode}/{name}",
                infer=schema_mode == "inferred",
            )
    expected = rows(indicator_table(spark, f"{tmp_path}/declared"))
    assert expected and rows(indicator_table(spark, f"{tmp_path}/inferred")) == expected


def test_folder_and_archive_produce_same_check_results(spark, tmp_path):
    folder = write_files(tmp_path / "in", EDGE_CASE_FILES)
    archive_df = make_df(
        spark,
        odd_registry.ARCHIVE_SCHEMA,
        odd_registry.make_archive_records(EDGE_CASE_FILES),
    )

    def run_checks(raw, output):
        base_name = substring_index("file_name", "/", -1)
        reports = (
            audit_deliveries([raw], f"{output}/audit"),
            validate_deliveries([raw], output).quarantined(),
        )
        report_rows = [
            rows(report_df.withColumn("file_name", base_name)) for report_df in reports
        ]
        return report_rows, rows(infer_column_types([raw]))

    assert run_checks(
        RawDelivery.from_folder(spark, folder, BENEFICIARY_FILES), str(tmp_path / "a")
    ) == run_checks(
        RawDelivery.from_table(archive_df, BENEFICIARY_FILES), str(tmp_path / "b")
    )


def test_validation_quarantines_invalid_lines_and_parses_valid_lines_like_reader(
    spark, tmp_path
):
    header = "CD_OPERADORA;DT_NASCIMENTO;SG_UF"
    valid_lines = [' 01 ;;"S;""P"', "2;1990;", "2;1990;"]
    invalid_lines = {
        "x;y": "field_count",
        ";N/I;SP": "operator_code",
        "3;N/I;SP": "birth_year",
    }
    mixed_dir = write_files(
        tmp_path / "mixed", {"a.csv": [header, *valid_lines, "", *invalid_lines]}
    )
    clean_dir = write_files(tmp_path / "clean", {"a.csv": [header, *valid_lines]})
    result = validate_deliveries(
        [RawDelivery.from_folder(spark, mixed_dir, BENEFICIARY_FILES)],
        f"{tmp_path}/out",
    )
    assert dict(rows(result.quarantined(), "line_text", "reason")) == invalid_lines
    expected_df = read_delivery(spark, clean_dir, BENEFICIARY_FILES)
    assert rows(result.passed(BENEFICIARY_FILES)) == rows(expected_df)
    assert rows(read_published(spark, f"{tmp_path}/out/report")) == [
        ("beneficiaries", 6, 3, 3)
    ]
