"""The main export and dashboard jobs, plus a job that builds indicators from parsed tables."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_substr

from vidalens.files import Files, escape_glob
from vidalens.jobs.ingest import read_inferred
from vidalens.operators.cards import build_dashboard_metrics
from vidalens.operators.indicators import indicator_table
from vidalens.operators.inferred_tables import cast_to_declared_schema
from vidalens.rules import Rules
from vidalens.sinks.named_files import write_single_file, write_record_files
from vidalens.sinks.versions import publish
from vidalens.sources.delivery import read_delivery
from vidalens.sources.lines import RawDelivery
from vidalens.sources.operator_list import filter_by_position, create_operator_list
from vidalens.sources.schemas import BENEFICIARY_FILES, PLAN_FILES, Source, to_ddl

# Export schema in output order: (column name, CSV header, data type).
RECORD_COLUMNS = (
    ("total", "Beneficiários Totais", "bigint"),
    ("total_plans", "Tamanho da PP_HOSPITALARES", "bigint"),
    ("p15", "P15", "bigint"),
    ("p60", "P60", "bigint"),
    ("p1559", "P1559", "bigint"),
    ("coletivo_empresarial", "COLETIVO EMPRESARIAL", "bigint"),
    ("individual_familiar", "INDIVIDUAL OU FAMILIAR", "bigint"),
    ("coletivo_adesao", "COLETIVO ADESÃO", "bigint"),
    ("coletivo", "TOTAL EM COLETIVO", "bigint"),
    ("total_contratos", "TOTAL", "bigint"),
    ("pct_coletivo", "PERCENTUAL EM COLETIVO", "double"),
    ("idosos", "IDOSOS", "double"),
    ("razao_dependencia", "RAZÃO DE DEPENDÊNCIA", "double"),
    ("indice_envelhecimento", "ÍNDICE DE ENVELHECIMENTO", "double"),
    ("media_anos", "IDADE MÉDIA", "double"),
)
RECORD_PREFIX = "operadora_"
MANIFEST_FILE = "_last_export.json"
DASHBOARD_FILE = "cards.jsonl"


@dataclass(frozen=True)
class DeliveryFolders:
    """Input folders and file encodings for the beneficiary and plan sources."""

    beneficiaries: str
    plans: str
    beneficiary_encoding: str = BENEFICIARY_FILES.encoding
    plan_encoding: str = PLAN_FILES.encoding

    def sources(self) -> list[tuple[str, Source]]:
        """Return each input folder paired with its source definition."""
        return [
            (
                self.beneficiaries,
                BENEFICIARY_FILES.encoded_as(self.beneficiary_encoding),
            ),
            (self.plans, PLAN_FILES.encoded_as(self.plan_encoding)),
        ]

    def read(self, spark: SparkSession, infer: bool = False) -> list[DataFrame]:
        """Read the beneficiary and plan files as typed DataFrames.

        With ``infer``, types are inferred before casting to the declared schema. This takes a
        second pass, but also handles codes with fractional parts and a column of full birth dates.
        """
        if infer:
            return [
                cast_to_declared_schema(read_inferred(spark, folder, source), source)
                for folder, source in self.sources()
            ]
        return [read_delivery(spark, *source_args) for source_args in self.sources()]

    def read_raw(self, spark: SparkSession) -> list[RawDelivery]:
        """Read the unparsed lines of both sources."""
        return [
            RawDelivery.from_folder(spark, *source_args)
            for source_args in self.sources()
        ]


def write_records(records: DataFrame, folder: str, index_column: bool = False) -> None:
    """Write each operator's record to ``operadora_<code>.csv``, overwriting any existing file.

    A manifest lists this run's files, since files for other operators may remain from earlier runs.
    It is invalidated while files are being replaced. With ``index_column``, each record starts with
    an unnamed column set to 0, for readers that treat the first column as the row index.
    """
    files = Files(records.sparkSession, folder)
    manifest_path = f"{folder}/{MANIFEST_FILE}"
    if files.exists(manifest_path):
        files.write_line(manifest_path, json.dumps(None))
    file_names = write_record_files(
        records.dropDuplicates(["cd_operadora"]),
        folder,
        concat(lit(RECORD_PREFIX), col("cd_operadora").cast("string")),
        *([lit(0).alias("")] if index_column else []),
        *(col(name).alias(label) for name, label, _ in RECORD_COLUMNS),
    )
    files.write_line(
        manifest_path, json.dumps({"files": file_names, "index_column": index_column})
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest ``write_records`` output, parsing operator codes from the file names."""
    manifest = json.loads(Files(spark, folder).read_line(f"{folder}/{MANIFEST_FILE}"))
    if manifest is None:
        raise FileNotFoundError(
            f"the last export to {folder} did not finish; run it again"
        )
    index_field = {"index": "int"} if manifest["index_column"] else {}
    df = spark.read.csv(
        [escape_glob(f"{folder}/{name}") for name in manifest["files"]],
        schema=to_ddl(
            index_field | {label: data_type for _, label, data_type in RECORD_COLUMNS}
        ),
        header=True,
        enforceSchema=bool(index_field),
        mode="FAILFAST",
    )
    code = regexp_substr(col("_metadata.file_name"), lit("-?[0-9]+")).try_cast("bigint")
    return df.select(
        code.alias("cd_operadora"),
        *(df[label].alias(name) for name, label, _ in RECORD_COLUMNS),
    )


def export_indicators(
    spark: SparkSession,
    delivery: DeliveryFolders,
    operators: DataFrame | None,
    output: str,
    rules: Rules | None = None,
    index_column: bool = False,
    infer: bool = False,
) -> DataFrame:
    """Compute indicators from the delivered files and export one record per listed operator.

    If ``operators`` is None, every operator in either source is exported. Each source is read once,
    or twice with ``infer``. Returns the records read back from the output files.
    """
    records = indicator_table(*delivery.read(spark, infer), rules, operators)
    write_records(records, output, index_column)
    exported_records = read_records(spark, output)
    if operators is None:
        return exported_records
    return operators.join(exported_records, "cd_operadora").select(*records.columns)


def export_dashboard_cards(
    spark: SparkSession,
    delivery: DeliveryFolders,
    output: str,
    rules: Rules | None = None,
    *,
    code: int | None = None,
    position: int | None = None,
    operators: DataFrame | None = None,
) -> DataFrame:
    """Export the metrics for one operator's six dashboard cards from the delivered files.

    Select the operator by ``code`` or by its ``position`` in ``operators``.
    Overwrites ``cards.jsonl``, a JSON Lines file that a dashboard can load without Spark.
    Returns the metrics read back from that file.
    """
    if code is not None and position is None:
        operator = create_operator_list(spark, [code])
    elif code is None and position is not None and operators is not None:
        operator = filter_by_position(operators, position)
    else:
        raise ValueError(
            "give either an operator code, or a position and an operator list"
        )
    rules = rules or Rules()
    record = indicator_table(*delivery.read(spark), rules, operator)
    metrics = build_dashboard_metrics(record, rules.labels)
    path = f"{output}/{DASHBOARD_FILE}"
    write_single_file(metrics, path, "json", ignoreNullFields=False)
    return spark.read.json(escape_glob(path), metrics.schema, mode="FAILFAST")


def save_indicator_table(
    beneficiaries: DataFrame,
    plans: DataFrame,
    output: str,
    rules: Rules | None = None,
    operators: DataFrame | None = None,
) -> DataFrame:
    """Publish one indicator table for all or only the listed operators, replacing the last one."""
    return publish(indicator_table(beneficiaries, plans, rules, operators), output)
