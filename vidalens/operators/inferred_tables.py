"""Transformations for tables whose schema is inferred from the input files rather than declared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, year
from pyspark.sql.types import StructField

from vidalens.functions.text import to_type, truncate_to_integer
from vidalens.sources.schemas import Source, to_ddl

# Column metadata key for the original header name in the input files. Parquet preserves it.
HEADER_METADATA_KEY = "header"

# The unpivoted value column for each inferred type, followed by the types of those columns.
_VALUE_COLUMN_BY_TYPE = {
    "int": "integer_value",
    "bigint": "integer_value",
    "double": "double_value",
    "date": "date_value",
    "string": "text_value",
}
_VALUE_SCHEMA = {
    "integer_value": "bigint",
    "double_value": "double",
    "date_value": "date",
    "text_value": "string",
}
_CELL_SCHEMA = {"column_name": "string", "stored_type": "string", **_VALUE_SCHEMA}


def with_header_metadata(df: DataFrame, source: Source) -> DataFrame:
    """Attach the original header name to each source column as metadata."""
    metadata_by_column = {
        name: {HEADER_METADATA_KEY: source.header_of(name)} for name in source.columns
    }
    columns = (
        col(name).alias(name, metadata=metadata_by_column.get(name))
        for name in df.columns
    )
    return df.select(*columns)


def _cast_to_declared_type(
    name: str, inferred_type: str | None, declared_type: str
) -> Column:
    value = lit(None) if inferred_type is None else col(name)
    if declared_type not in ("int", "bigint"):
        return to_type(value.cast("string"), declared_type)
    if inferred_type == "date":
        return (year(value) if name == "dt_nascimento" else lit(None)).cast(
            declared_type
        )
    return (
        truncate_to_integer(value, declared_type)
        if inferred_type == "string"
        else value.try_cast(declared_type)
    )


def cast_to_declared_schema(df: DataFrame, source: Source) -> DataFrame:
    """Cast the source's columns to the declared types that the reports expect.

    Codes and years are truncated to integers, whether inferred as numbers or strings, and birth
    dates are converted to years. Values that cannot be cast become null, and missing columns are
    added as nulls. Extra columns are left unchanged.
    """
    inferred_types = dict(df.dtypes)
    return df.withColumns(
        {
            name: _cast_to_declared_type(name, inferred_types.get(name), declared_type)
            for name, declared_type in source.columns.items()
            if inferred_types.get(name) != declared_type
        }
    )


def _cell_struct(field: StructField) -> Column:
    stored_type = field.dataType.simpleString()
    values = dict.fromkeys(_VALUE_SCHEMA, lit(None)) | {
        _VALUE_COLUMN_BY_TYPE[stored_type]: col(field.name)
    }
    cell_fields = (
        lit(field.metadata[HEADER_METADATA_KEY]),
        lit(stored_type),
        *values.values(),
    )
    return struct(*cell_fields).cast(f"struct<{to_ddl(_CELL_SCHEMA)}>")


def unpivot_to_cells(df: DataFrame, source: Source) -> DataFrame:
    """Unpivot the columns that have header metadata into one row per value, including nulls.

    The output schema is fixed, so results can be compared across sources and deliveries:
    ``source``, ``file_name``, the input row's ``cd_operadora``, ``column_name``, ``stored_type``,
    and four value columns, of which only the one matching the value's type is populated.
    """
    cells = array(
        *(
            _cell_struct(field)
            for field in df.schema
            if field.metadata.get(HEADER_METADATA_KEY)
        )
    )
    operator_code = _cast_to_declared_type(
        "cd_operadora", dict(df.dtypes).get("cd_operadora"), "bigint"
    )
    return df.select(
        lit(source.name).alias("source"),
        "file_name",
        operator_code.alias("cd_operadora"),
        cells.cast(f"array<struct<{to_ddl(_CELL_SCHEMA)}>>").alias("cells"),
    ).select("source", "file_name", "cd_operadora", inline("cells"))
