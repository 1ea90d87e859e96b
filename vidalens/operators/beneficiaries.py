"""Row-level transformations of the beneficiary table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from vidalens.functions.measures import age_in, is_active
from vidalens.functions.text import to_integer
from vidalens.operators.lookups import split_by_bloom_filter
from vidalens.rules import Rules
from vidalens.scratch import checkpointed

# Columns that identify an enrolment record, in tie-breaking order for deduplication.
REPORTED_COLUMNS = (
    "cd_operadora",
    "tp_sexo",
    "dt_nascimento",
    "cd_bene_motiv_cancelamento",
    "id_plano",
    "sg_uf",
)


def with_birth_year(beneficiaries: DataFrame) -> DataFrame:
    """Make ``dt_nascimento`` a year if it is a date or text; text that is no integer is null."""
    birth_type = beneficiaries.schema["dt_nascimento"].dataType
    if isinstance(birth_type, (DateType, TimestampType, TimestampNTZType)):
        return beneficiaries.withColumn("dt_nascimento", F.year("dt_nascimento"))
    if isinstance(birth_type, StringType):
        return beneficiaries.withColumn(
            "dt_nascimento", to_integer(col("dt_nascimento"), "int")
        )
    return beneficiaries


def with_ages(beneficiaries: DataFrame, year: int | None = None) -> DataFrame:
    """Add ``data_ano`` (reference year, current by default) and ``anos`` (age in that year)."""
    year = Rules().year if year is None else year
    return with_birth_year(beneficiaries).withColumns(
        {"data_ano": lit(year), "anos": age_in(year).try_cast("int")}
    )


def filter_active(beneficiaries: DataFrame) -> DataFrame:
    """Return the rows without a cancellation reason."""
    return beneficiaries.filter(is_active())


def filter_by_rules(beneficiaries: DataFrame, rules: Rules) -> DataFrame:
    """Return only active rows if ``rules.active_only`` is set, otherwise all rows."""
    return filter_active(beneficiaries) if rules.active_only else beneficiaries


def filter_members_by_age(
    beneficiaries: DataFrame, operator: DataFrame, year: int, min_age: int, max_age: int
) -> DataFrame:
    """Return an operator's members within an inclusive age range, with age columns added.

    ``operator`` is a single-row DataFrame. The age bounds are converted to birth years so that
    they are pushed down to the scan along with the operator code.
    """
    members = with_birth_year(beneficiaries).filter(
        (col("cd_operadora") == operator.select("cd_operadora").scalar())
        & col("dt_nascimento").between(year - max_age, year - min_age)
    )
    return with_ages(members, year)


def get_latest_enrolments(beneficiaries: DataFrame, stored: bool = False) -> DataFrame:
    """Return the most recently loaded row per enrolment, with its record count as ``n_rows``.

    Ties within a load are broken by ``REPORTED_COLUMNS``, so the result is deterministic. Partial
    aggregation reduces heavily duplicated enrolments before the shuffle.

    Set ``stored`` if the input is materialized and cheap to rescan. Duplicate ids are then found
    first with a single-column scan, so that unique enrolments can skip the full-row shuffle.
    """
    if not stored:
        return _latest_of_each(beneficiaries)
    possible_duplicates, unique = split_by_bloom_filter(
        beneficiaries, _find_duplicate_ids(beneficiaries), ["id_beneficiario"]
    )
    return _latest_of_each(possible_duplicates).unionByName(
        unique.select(
            "id_beneficiario", *REPORTED_COLUMNS, lit(1).cast("bigint").alias("n_rows")
        )
    )


def _find_duplicate_ids(beneficiaries: DataFrame) -> DataFrame:
    """Return the ids that occur more than once, checkpointed to avoid recomputation.

    Ids compress so well that Spark would coalesce the partitions into tasks with large hash tables.
    Repartitioning to match the aggregation's partitioning prevents that without an extra shuffle.
    """
    n_partitions = int(
        beneficiaries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    duplicate_ids = (
        beneficiaries.groupBy("id_beneficiario").count().filter(col("count") > 1)
    )
    return checkpointed(
        duplicate_ids.drop("count").repartition(n_partitions, "id_beneficiario")
    )


def _latest_of_each(beneficiaries: DataFrame) -> DataFrame:
    return (
        beneficiaries.groupBy("id_beneficiario")
        .agg(
            F.max(struct("dt_carga", *REPORTED_COLUMNS)).alias("latest"),
            count("*").alias("n_rows"),
        )
        .select(
            "id_beneficiario",
            *(f"latest.{name}" for name in REPORTED_COLUMNS),
            "n_rows",
        )
    )
