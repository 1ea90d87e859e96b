"""Compare each named report with its reference SQL on sample, edge-case and empty tables."""

import re
from pathlib import Path

import pytest

from tests.support import REPORT_SQL, assert_matches_sql, get_data_dir
from vidalens.plans.catalog import REPORTS

APPROXIMATE_REPORTS = sorted(REPORTS.keys() - REPORT_SQL.keys())
REPORTS_DOC = (Path(__file__).parents[1] / "docs" / "reports.md").read_text(
    encoding="utf-8"
)


def get_documented_columns(name):
    columns_text = re.search(
        rf"### `{name}`.*?Columns: ([^#]*)", REPORTS_DOC, re.DOTALL
    )[1]
    return re.findall(r"\w+", columns_text)


@pytest.mark.parametrize("name", REPORT_SQL)
def test_report_matches_sql_on_sample_tables(spark, name):
    data_dir = get_data_dir("sf0.01")
    assert_matches_sql(REPORTS[name](spark, data_dir), REPORT_SQL[name], data_dir)


@pytest.mark.parametrize("name", REPORT_SQL)
def test_report_matches_sql_on_edge_case_tables(spark, odd_tables, name):
    assert_matches_sql(REPORTS[name](spark, odd_tables), REPORT_SQL[name], odd_tables)


@pytest.mark.parametrize("name", REPORT_SQL)
def test_report_matches_sql_on_empty_tables(spark, empty_tables, name):
    result_df = REPORTS[name](spark, empty_tables)
    assert_matches_sql(result_df, REPORT_SQL[name], empty_tables)
    assert result_df.columns == get_documented_columns(name)


@pytest.mark.parametrize("name", APPROXIMATE_REPORTS)
def test_approximate_report_keeps_schema_on_edge_case_and_empty_tables(
    spark, odd_tables, empty_tables, name
):
    edge_case_df = REPORTS[name](spark, odd_tables)
    empty_df = REPORTS[name](spark, empty_tables)
    assert edge_case_df.dtypes == empty_df.dtypes
    assert edge_case_df.columns == get_documented_columns(name)
    assert len(edge_case_df.collect()) > len(empty_df.collect())
