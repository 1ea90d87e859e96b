"""Test the diff between delivered plan links and the stored table against hand-computed results."""

import pyarrow.parquet as pq

from tests.support import make_arrow_table, get_file_stats, rows, write_files
from vidalens.cli import main
from vidalens.operators.link_changes import LINK_KEYS, COMPARED_COLUMNS
from vidalens.sinks.versions import read_published
from vidalens.sources.schemas import PLAN_HOSPITALS_SCHEMA

STORED_LINKS = [
    (1, 1, "005711", "ADESÃO"),
    (1, 1, "5711", "ADESÃO"),
    (1, 2, "5711", "ADESÃO"),
    (2, 1, "N/D", None),
    (2, 2, "7", "A"),
    (2, 2, "7", "B"),
    (2, 3, "7", "A"),
    (3, 1, "7", "A"),
    (None, 1, "7", "A"),
]
DELIVERED_LINES = [
    "ID_PLANO;ID_ESTABELECIMENTO;CD_OPERADORA;DE_TIPO_CONTRATACAO;SG_UF",
    "01; 1 ;5711;ADESÃO;RJ",
    "2;1;;",
    "2;2;7;A",
    "2;3;7;a",
    "3;;7;A",
    "4;1;7;A",
    "4;1;7;A",
]


def test_compare_plans_reports_each_change_type_without_modifying_stored_table(
    spark, tmp_path
):
    registry_dir = tmp_path / "registry"
    output_dir = str(tmp_path / "out")
    registry_dir.mkdir()
    stored_table = make_arrow_table(
        PLAN_HOSPITALS_SCHEMA,
        (dict(zip((*LINK_KEYS, *COMPARED_COLUMNS), row)) for row in STORED_LINKS),
    )
    pq.write_table(stored_table, registry_dir / "plan_hospitals.parquet")
    input_dir = write_files(tmp_path / "in", {"a.csv": DELIVERED_LINES}, "latin-1")
    stats_before = get_file_stats(registry_dir)

    args = [
        "--tables",
        str(registry_dir),
        "--folder",
        input_dir,
        "--output",
        output_dir,
    ]
    assert main(["compare-plans", *args], spark) == 0

    assert rows(read_published(spark, output_dir)) == [
        (1, 2, "removed", 1, 0),
        (2, 2, "changed", 2, 1),
        (2, 3, "changed", 1, 1),
        (3, 1, "plan_absent", 1, 0),
        (4, 1, "added", 0, 2),
    ]
    assert get_file_stats(registry_dir) == stats_before
