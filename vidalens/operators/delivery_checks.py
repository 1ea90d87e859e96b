"""File-, line- and column-level data quality checks for a raw delivery."""

from __future__ import annotations

import re
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    bit_and,
    coalesce,
    col,
    count,
    count_distinct,
    get,
    instr,
    lit,
    posexplode,
    size,
    struct,
    when,
    zeroifnull,
)

from vidalens.functions.delimited import count_fields, split_fields
from vidalens.functions.measures import conditional_counts, sum_counts
from vidalens.functions.text import to_date, to_type
from vidalens.operators.lookups import lookup_join
from vidalens.scratch import checkpointed
from vidalens.sources.delivery import check_no_hidden_files
from vidalens.sources.lines import RawDelivery, is_data_file
from vidalens.sources.schemas import Source

# Bit flag for each inferable type, narrowest first. String is the fallback and needs no flag.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8}


def audit_files(delivery: RawDelivery) -> DataFrame:
    """Report each file's ``status``, columns, and counts of data lines and ragged lines.

    Lines are aggregated by field count before being joined to the headers, so even a large file
    contributes only a few rows. A ``hidden`` file must be renamed before it can be loaded.
    """
    field_counts = delivery.lines.groupBy(
        "file_name", count_fields(col("line_text")).alias("n_fields")
    ).agg(count("*").alias("data_lines"))
    missing_columns = array_except(lit(list(delivery.source.required)), "columns")
    headers = delivery.files.select(
        "file_name",
        size("columns").alias("n_columns"),
        array_join(missing_columns, ",").alias("missing_columns"),
    )
    is_ragged = col("n_fields") != col("n_columns")
    is_hidden = col("file_name").isin(*delivery.hidden)
    status = (
        when(~is_data_file(), "ignored")
        .when(is_hidden, "hidden")
        .when(col("missing_columns") != "", "missing_columns")
        .when(col("data_lines") == 0, "empty")
        .otherwise("ok")
    )
    measures = ("n_columns", "missing_columns", "data_lines", "ragged_lines")
    return (
        headers.join(field_counts, "file_name", "left")
        .groupBy(*headers.columns)
        .agg(
            *sum_counts("data_lines"),
            *conditional_counts({"ragged_lines": is_ragged}, col("data_lines")),
        )
        .select(
            lit(delivery.source.name).alias("source"),
            "file_name",
            status.alias("status"),
            *(
                when(is_data_file() & ~is_hidden, col(name)).alias(name)
                for name in measures
            ),
        )
    )


def validate_lines(delivery: RawDelivery) -> DataFrame:
    """Parse each data line into typed columns and add a rejection ``reason``, null if valid.

    The reason is the first failed check: ``field_count`` (differs from the header),
    ``operator_code`` (missing or not an integer) or ``birth_year`` (present but not an integer).
    """
    check_no_hidden_files(delivery.hidden)
    schema = delivery.source.columns
    header_of = delivery.source.header_of
    positions = {
        name: array_position("columns", header_of(name)) - 1 for name in schema
    }
    layouts = delivery.files.filter(is_data_file()).select(
        "file_name",
        size("columns").alias("n_columns"),
        struct(*(pos.cast("int").alias(name) for name, pos in positions.items())).alias(
            "at"
        ),
    )
    parsed_lines = (
        lookup_join(delivery.lines, checkpointed(layouts), ["file_name"], "left")
        .withColumn("fields", split_fields(col("line_text")))
        .withColumns({name: get("fields", col("at")[name]) for name in schema})
    )
    typed_columns = {
        name: to_type(col(name), data_type) for name, data_type in schema.items()
    }
    reason = when(size("fields") != col("n_columns"), "field_count").when(
        typed_columns["cd_operadora"].isNull(), "operator_code"
    )
    if "dt_nascimento" in schema:
        is_invalid_year = (col("dt_nascimento") != "") & typed_columns[
            "dt_nascimento"
        ].isNull()
        reason = reason.when(is_invalid_year, "birth_year")
    return parsed_lines.select(
        "file_name",
        "line_text",
        reason.alias("reason"),
        *(value.alias(name) for name, value in typed_columns.items()),
    )


def _compatible_type_mask(value: Column) -> Column:
    """Return a ``_TYPE_BITS`` bitmask of the types that a raw value can be parsed as.

    Cheap comparisons run first, so each value is tested against at most one pattern.
    """
    bits = _TYPE_BITS
    as_bigint = value.try_cast("bigint")
    integer_mask = (
        when(
            as_bigint.between(-(2**31), 2**31 - 1),
            bits["int"] | bits["bigint"] | bits["double"],
        )
        .when(as_bigint.isNotNull(), bits["bigint"] | bits["double"])
        .otherwise(bits["double"])
    )
    return zeroifnull(
        when(~value.between("-", ":"), 0)
        .when(instr(value, "-") > 1, when(to_date(value).isNotNull(), bits["date"]))
        .when(
            value.contains("."),
            when(value.rlike(r"\A-?[0-9]++\.[0-9]++\z"), bits["double"]),
        )
        .when(value.rlike(r"\A-?[0-9]++\z"), integer_mask)
    )


def infer_types(delivery: RawDelivery) -> DataFrame:
    """Infer each column's narrowest compatible type, and count its files and non-empty values."""
    check_no_hidden_files(delivery.hidden)
    position_stats = (
        delivery.lines.select(
            "file_name",
            posexplode(split_fields(col("line_text"))).alias("position", "value"),
        )
        .filter(col("value") != "")
        .groupBy("file_name", "position")
        .agg(
            count("value").alias("n_values"),
            bit_and(_compatible_type_mask(col("value"))).alias("fitting"),
        )
    )
    headers = delivery.files.filter(is_data_file()).select(
        "file_name", posexplode("columns").alias("position", "column_name")
    )
    type_mask = bit_and("fitting")
    candidates = [
        when(type_mask.bitwiseAND(bit) != 0, name) for name, bit in _TYPE_BITS.items()
    ]
    return (
        headers.join(position_stats, ["file_name", "position"], "left")
        .groupBy("column_name")
        .agg(
            count_distinct("file_name").alias("n_files"),
            *sum_counts("n_values"),
            coalesce(*candidates, lit("string")).alias("inferred_type"),
        )
        .select(lit(delivery.source.name).alias("source"), "*")
    )


def infer_source_schema(delivery: RawDelivery) -> Source:
    """Return a copy of the source with the columns from all file headers, typed by ``infer_types``.

    Column names are lowercased headers with non-word characters replaced by underscores.
    Underscores are appended on collision. Declared column names are reserved for exact headers.
    """
    declared_names = {
        delivery.source.header_of(name): name for name in delivery.source.columns
    }
    reserved_names = {"", "file_name", "_metadata", *declared_names.values()}
    columns, headers = {}, {}
    inferred_types = (
        infer_types(delivery).select("column_name", "inferred_type").collect()
    )
    for header, data_type in sorted(inferred_types):
        name = re.sub(r"\W", "_", header.lower())
        while name in reserved_names or name in columns:
            name += "_"
        name = declared_names.get(header, name)
        columns[name], headers[name] = data_type, header
    return replace(delivery.source, columns=columns, headers=headers)
