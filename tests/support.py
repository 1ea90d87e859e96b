"""Test helpers for building small tables and files and comparing results."""

from __future__ import annotations

import inspect
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vidalens.plans.catalog import REPORTS
from vidalens.sinks.versions import VersionedTable

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

DUCKDB_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}

# Reference SQL from each report's module, where defined, keyed by report name.
REPORT_SQL = {
    name: statement
    for name, report in REPORTS.items()
    if (statement := getattr(inspect.getmodule(report), f"{name.upper()}_SQL", None))
}


def get_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(
    columns: Mapping[str, str], records: Iterable[Mapping]
) -> pa.Table:
    """Build an Arrow table from records, filling missing fields with null."""
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    return pa.Table.from_pylist(list(records), schema)


def make_df(
    spark: SparkSession, columns: Mapping[str, str], records: Iterable[Mapping]
) -> DataFrame:
    schema = ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
    return spark.createDataFrame(make_arrow_table(columns, records), schema)


def write_files(
    folder: Path, files: Mapping[str, Sequence[str]], encoding: str = "utf-8"
) -> str:
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            "".join(f"{line}\n" for line in lines).encode(encoding)
        )
    return str(folder)


def get_file_stats(folder: Path) -> dict[Path, tuple[int, int]]:
    """Return the inode and modification time of every file under a folder."""
    files = (path for path in folder.rglob("*") if path.is_file())
    return {path: (path.stat().st_ino, path.stat().st_mtime_ns) for path in files}


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def fail_before_write(
    table_name: str, version: int | None = None
) -> AbstractContextManager:
    """Return a patch that raises ``Stopped`` before writing the table (only ``version``, if given)."""
    original_write = VersionedTable.write

    def write_or_fail(table, content, number=None, **options):
        if table.root.endswith(f"/{table_name}") and version in (None, number):
            raise Stopped(table.root)
        return original_write(table, content, number, **options)

    return patch.object(VersionedTable, "write", write_or_fail)


def sort_rows(records: Iterable[Sequence]) -> list[tuple]:
    """Sort records by non-float columns first, so rounding errors cannot change the order."""
    records = [tuple(record) for record in records]
    float_indices = {
        i for row in records for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(record: tuple) -> list[tuple]:
        column_order = sorted(range(len(record)), key=float_indices.__contains__)
        return [(record[i] is not None, record[i]) for i in column_order]

    return sorted(records, key=sort_key)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} instead of {expected_row}"
        assert len(row) == len(expected_row)


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-10)
    return a == b


def run_sql(sql: str, folder: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over a folder of Parquet tables and return its schema and rows."""
    with duckdb.connect() as conn:
        for table_path in Path(folder).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.read_parquet(str(files)).create_view(table_path.stem)
        result = conn.sql(sql)
        types = [
            DUCKDB_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    expected_dtypes, expected_rows = run_sql(sql, folder)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"
    assert_same_rows(df.collect(), expected_rows)
