import csv
import io
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import make_df
from vidalens.functions import delimited, months, text


def evaluate(spark, function, values, data_type="string"):
    df = make_df(spark, {"value": data_type}, [{"value": value} for value in values])
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_maps(spark, function, expected, data_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, function, expected, data_type))) == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integer_parsing(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid = {"005711": 5711, " 42 ": 42, "+7": 7, "-0": 0, "0" * 30 + "1": 1}
    bigint_limits = {
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        str(2**63): None,
    }
    invalid = [
        "abc",
        "",
        " ",
        "-",
        "1.0",
        "1e3",
        "1 2",
        "064398-1",
        "\t1",
        "1\n",
        "١٢",
        None,
    ]
    assert_maps(spark, text.to_integer, valid | bigint_limits | dict.fromkeys(invalid))
    int_limits = {"2147483647": 2**31 - 1, "2147483648": None}
    assert_maps(spark, lambda value: text.to_integer(value, "int"), int_limits)


def test_date_parsing(spark):
    invalid = [
        "2023-02-29",
        "2024-13-01",
        "2024-1-1",
        "2024",
        "2024-01-01 10:00",
        "",
        None,
    ]
    assert_maps(
        spark, text.to_date, {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid)
    )


def test_folding_normalises_only_case_accents_and_surrounding_spaces(spark):
    # The misencoded value is synthetic test data.
    expected = {
        " adesão ": "ADESAO",
        "adesão": "ADESAO",
        "a  ç": "A  C",
        "S\ufffdO": "S\ufffdO",
    }
    assert_maps(spark, text.folded, expected)


def test_state_and_sex_codes(spark):
    assert_maps(
        spark, text.state_code, {" sp ": "SP", "RJ": "RJ", " ": "XX", None: "XX"}
    )
    assert_maps(spark, text.sex_code, {"f ": "F", "M": "M", "1": "I", None: "I"})


def test_month_index_converts_to_month_end(spark):
    expected = {
        date(2024, 2, 1): date(2024, 2, 29),
        date(1899, 12, 31): date(1899, 12, 31),
    }
    assert_maps(
        spark, lambda day: months.month_end(months.month_index(day)), expected, "date"
    )


def to_csv_line(fields, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";", quoting=quoting, lineterminator="").writerow(
        fields
    )
    return buffer.getvalue()


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a;" \\ã', max_size=4), min_size=1, max_size=5), min_size=40
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_fields_round_trips_csv_writer_output(spark, records, quoting):
    lines = [to_csv_line(fields, quoting) for fields in records]
    assert evaluate(spark, delimited.split_fields, lines) == records
    assert evaluate(spark, delimited.count_fields, lines) == [
        len(fields) for fields in records
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text('a;"', max_size=9), min_size=40))
def test_count_fields_matches_split_fields_with_malformed_quotes(spark, lines):
    field_counts = [
        len(fields) for fields in evaluate(spark, delimited.split_fields, lines)
    ]
    assert evaluate(spark, delimited.count_fields, lines) == field_counts


def test_very_long_lines_do_not_overflow_the_stack(spark):
    records = [["a;" * 50_000, 'b"' * 50_000], ["c"] * 50_000]
    lines = [to_csv_line(fields, csv.QUOTE_ALL) for fields in records]
    assert evaluate(spark, delimited.split_fields, lines) == records
    assert evaluate(spark, delimited.count_fields, lines) == [2, 50_000]


def test_blank_lines(spark):
    assert_maps(
        spark, delimited.is_blank, {"": True, " \t": True, " ;": False, "é": False}
    )
