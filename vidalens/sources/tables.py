"""Read the registry from a folder of Parquet tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from vidalens.files import Files, escape_glob
from vidalens.operators.beneficiaries import with_birth_year
from vidalens.operators.inferred_tables import cast_to_declared_schema
from vidalens.sinks.versions import read_published
from vidalens.sources.schemas import BENEFICIARIES_SCHEMA, SOURCES

_SOURCE_BY_TABLE = {source.table: source for source in SOURCES}


class Registry:
    """The tables in a registry folder, each loaded lazily on first access.

    A table is either plain Parquet at ``<name>.parquet`` or the output of ``ingest`` at ``<name>``.
    Ingested tables saved with inferred types are cast to the declared schema on read.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = str(folder).rstrip("/")

    def _table(self, name: str) -> DataFrame:
        published_path = f"{self._folder}/{name}"
        parquet_path = f"{self._folder}/{name}.parquet"
        files = Files(self._spark, self._folder)
        if files.exists(parquet_path):
            return self._spark.read.parquet(escape_glob(parquet_path))
        if files.exists(published_path):
            df = read_published(self._spark, published_path)
            return (
                cast_to_declared_schema(df, _SOURCE_BY_TABLE[name])
                if name in _SOURCE_BY_TABLE
                else df
            )
        raise FileNotFoundError(f"no table {name} in {self._folder}")

    @cached_property
    def beneficiaries(self) -> DataFrame:
        """One row per reported enrolment, including cancelled enrolments.

        Delivered files have no load timestamp, so their ``dt_carga`` is null.
        """
        df = with_birth_year(self._table("beneficiaries")).drop("file_name")
        if "dt_carga" in df.columns:
            return df
        return df.withColumn(
            "dt_carga", lit(None).cast(BENEFICIARIES_SCHEMA["dt_carga"])
        )

    @cached_property
    def movements(self) -> DataFrame:
        """Change records since the extract, each with the enrolment's full post-change state."""
        return with_birth_year(self._table("beneficiary_updates"))

    @cached_property
    def plan_hospitals(self) -> DataFrame:
        """One row per plan and in-network hospital; the operator code is a string."""
        return self._table("plan_hospitals")

    @cached_property
    def beneficiary_lines(self) -> DataFrame:
        """An archived delivery of beneficiary files, one row per line."""
        return self._table("beneficiary_lines")

    @cached_property
    def plan_lines(self) -> DataFrame:
        """An archived delivery of plan files, one row per line."""
        return self._table("plan_lines")

    @cached_property
    def selected_operators(self) -> DataFrame:
        """The analyst's operator list, with columns ``pos`` and ``cd_operadora``."""
        return self._table("selected_operators")

    @cached_property
    def operators(self) -> DataFrame:
        """The operator reference table, one row per code."""
        return self._table("operators")

    @cached_property
    def municipalities(self) -> DataFrame:
        """One row per municipality, with its state and region."""
        return self._table("municipalities")

    @cached_property
    def age_brackets(self) -> DataFrame:
        """Configured age bands with inclusive bounds; a band may be open-ended."""
        return self._table("age_brackets")
