"""The commands. Each runs one job and returns what it saved; its docstring is its help."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from vidalens.cli.options import (
    OptionGroup,
    delivery_from_args,
    delivery_options,
    encoding_option,
    load_work_list,
    load_work_list_or_default,
    list_options,
    load_movements,
    movements_option,
    option,
    report_options,
    get_report_kwargs,
    rule_options,
    rules_from_args,
    stream_options,
    tables_option,
)
from vidalens.jobs import ingest as intake
from vidalens.jobs.history_store import HistoryStore
from vidalens.jobs.indicator_store import IndicatorStore
from vidalens.jobs.indicators import (
    export_indicators,
    export_dashboard_cards,
    save_indicator_table,
)
from vidalens.jobs.operator_list import save_operator_list
from vidalens.jobs.registry_updates import DemographicsView, RegistryStore
from vidalens.jobs.resumable_export import ResumableExport
from vidalens.jobs.state_store import StateStore
from vidalens.plans.catalog import REPORTS
from vidalens.sinks.versions import publish
from vidalens.sources import schemas
from vidalens.sources.operator_list import read_operator_list
from vidalens.sources.tables import Registry
from vidalens.streaming.base import StreamJob, read_landing_stream
from vidalens.streaming.file_ingest import FileIngest
from vidalens.streaming.indicators import (
    ActiveDemographicsStream,
    IndicatorStream,
    build_streaming_session,
)
from vidalens.streaming.movements import DailyMovementsStream, MovementValidationStream

CommandHandler = Callable[[SparkSession, Namespace], DataFrame]

SOURCES = {source.name: source for source in schemas.SOURCES}


class Command(NamedTuple):
    """A subcommand: its name, the function that runs it, and its groups of options."""

    name: str
    run: CommandHandler
    options: tuple[OptionGroup, ...]


COMMANDS: list[Command] = []


def register_command(
    *options: OptionGroup,
) -> Callable[[CommandHandler], CommandHandler]:
    """Offer the decorated function as a subcommand of its name, with these options."""

    def register(run: CommandHandler) -> CommandHandler:
        COMMANDS.append(Command(run.__name__.replace("_", "-"), run, options))
        return run

    return register


@register_command(
    option(
        "--index-column",
        action="store_true",
        help="start each record with an unnamed 0",
    ),
    option(
        "--infer-types", action="store_true", help="type the columns as they are found"
    ),
    option(
        "--all-operators",
        action="store_true",
        help="all of them, if no work list is given",
    ),
    delivery_options,
    list_options,
    rule_options,
)
def export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save one indicator record per listed operator, from the delivered files."""
    return export_indicators(
        spark,
        delivery_from_args(args),
        (
            load_work_list(spark, args)
            if args.all_operators
            else load_work_list_or_default(spark, args)
        ),
        args.output,
        rules_from_args(args),
        index_column=args.index_column,
        infer=args.infer_types,
    )


@register_command(
    option("--operator", type=int, metavar="CODE", help="the operator to show"),
    option("--position", type=int, help="or its position on the work list, from 0"),
    delivery_options,
    list_options,
    rule_options,
)
def dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save the figures of one operator's six dashboard cards, from the delivered files."""
    return export_dashboard_cards(
        spark,
        delivery_from_args(args),
        args.output,
        rules_from_args(args),
        code=args.operator,
        position=args.position,
        operators=load_work_list_or_default(spark, args),
    )


@register_command(tables_option, list_options, rule_options)
def indicators(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save the records of all, or of the listed, operators as one table, from parsed tables."""
    registry = Registry(spark, args.tables)
    tables = (registry.beneficiaries, registry.plan_hospitals)
    return save_indicator_table(
        *tables, args.output, rules_from_args(args), load_work_list(spark, args)
    )


@register_command(tables_option, list_options, rule_options)
def resume_export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save the counts of those listed operators that have no finished record yet."""
    registry = Registry(spark, args.tables)
    job = ResumableExport(spark, args.output)
    tables = (registry.beneficiaries, registry.plan_hospitals)
    job.run(*tables, load_work_list_or_default(spark, args), rules_from_args(args))
    return job.read()


@register_command(tables_option, list_options, rule_options)
def update_store(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recompute the stored records of the listed operators, or of all if none is listed."""
    beneficiaries = Registry(spark, args.tables).beneficiaries
    store = IndicatorStore(spark, args.output)
    operators = load_work_list(spark, args)
    if operators is None:
        store.rebuild(beneficiaries, rules_from_args(args))
    else:
        store.upsert(beneficiaries, operators, rules_from_args(args))
    return store.read()


@register_command(tables_option)
def list_operators(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save all operator codes as the file operadoras.csv, which --operator-file takes."""
    path = save_operator_list(Registry(spark, args.tables).beneficiaries, args.output)
    return read_operator_list(spark, path)


@register_command(tables_option, movements_option)
def merge_movements(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge movements into the stored registry, which the first run creates from the extract."""
    store = RegistryStore(spark, args.output)
    store.create(Registry(spark, args.tables).beneficiaries)
    store.merge_by_month(load_movements(spark, args))
    return store.read()


@register_command(tables_option, movements_option)
def record_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge movements into the stored history of versions, which the first run creates."""
    store = HistoryStore(spark, args.output)
    store.create(Registry(spark, args.tables).beneficiaries)
    store.merge(load_movements(spark, args))
    return store.read()


@register_command(
    option("--history", required=True, help="folder that record-history has saved"),
    option("--day", required=True, type=date.fromisoformat, help="as yyyy-mm-dd"),
)
def registry_as_of(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save the enrolments as they stood at the end of a day, for the age reports to run on."""
    return publish(HistoryStore(spark, args.history).as_of(args.day), args.output)


@register_command(tables_option, movements_option, rule_options)
def refresh_counts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply movements to the saved counts per operator, without recounting the extract."""
    extract = Registry(spark, args.tables).beneficiaries
    view = DemographicsView(extract, args.output, rules_from_args(args))
    view.create()
    view.refresh(load_movements(spark, args))
    return view.drift()


@register_command(
    option("--source", required=True, choices=SOURCES),
    option("--folder", required=True, help="folder of the delivered files"),
    option(
        "--infer-types",
        action="store_true",
        help="load all columns, typed as they are found",
    ),
    encoding_option,
)
def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load one source's delivered files as a typed table."""
    source = SOURCES[args.source].encoded_as(args.encoding)
    return intake.ingest(spark, args.folder, source, args.output, args.infer_types)


@register_command(delivery_options)
def audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report stray files, missing columns, empty files and ragged lines of a delivery."""
    return intake.audit_deliveries(
        delivery_from_args(args).read_raw(spark), args.output
    )


@register_command(delivery_options)
def screen(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split a delivery into typed tables and a quarantine of faulty lines."""
    return intake.validate_deliveries(
        delivery_from_args(args).read_raw(spark), args.output
    ).report()


@register_command(delivery_options)
def infer_types(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the type that each delivered column really has."""
    return publish(
        intake.infer_column_types(delivery_from_args(args).read_raw(spark)), args.output
    )


@register_command(
    option(
        "--folder",
        required=True,
        help="folder of the delivered plan and hospital files",
    ),
    tables_option,
    encoding_option,
)
def compare_plans(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the links of plan and hospital that a delivery would add, remove or change."""
    stored = Registry(spark, args.tables).plan_hospitals
    source = schemas.PLAN_FILES.encoded_as(args.encoding)
    return intake.compare_plans(stored, args.folder, args.output, source)


@register_command(
    option("--folder", required=True, help="folder of the delivered beneficiary files"),
    option(
        "--tables", help="folder of Parquet tables from which to create the store first"
    ),
    option(
        "--regroup", action="store_true", help="shuffle input whose states are mixed"
    ),
    encoding_option,
    rule_options,
)
def reload_states(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace the delivered states in the stored registry."""
    store = StateStore(spark, args.output, args.regroup)
    if args.tables:
        store.create(Registry(spark, args.tables).beneficiaries)
    store.reload(args.folder, schemas.BENEFICIARY_FILES.encoded_as(args.encoding))
    return store.band_counts(rules_from_args(args))


@register_command(report_options, tables_option, rule_options)
def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save a named report on the parsed tables as the table <output>/result."""
    result = REPORTS[args.name](spark, args.tables, **get_report_kwargs(args))
    return publish(result, f"{args.output}/result")


def _run_streaming_job(job: StreamJob, args: Namespace) -> DataFrame:
    job.start(args.every).awaitTermination()
    return job.read()


def _movements(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_landing_stream(
        spark, args.landing, schemas.MOVEMENTS_SCHEMA, args.files_per_batch
    )


@register_command(stream_options, encoding_option, rule_options)
def stream_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load beneficiary files as they land, each exactly once, with running counts."""
    source = schemas.BENEFICIARY_FILES.encoded_as(args.encoding)
    rules = rules_from_args(args)
    job = FileIngest(
        spark, args.landing, args.output, rules, source, args.files_per_batch
    )
    return _run_streaming_job(job, args)


@register_command(
    stream_options,
    option("--plan-landing", required=True, help="folder in which plan rows arrive"),
    rule_options,
)
def stream_indicators(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep the indicator table current while beneficiary and plan rows land as Parquet files."""
    spark = build_streaming_session(spark)
    people = read_landing_stream(
        spark, args.landing, schemas.BENEFICIARIES_SCHEMA, args.files_per_batch
    )
    plans = read_landing_stream(
        spark, args.plan_landing, schemas.PLAN_HOSPITALS_SCHEMA, args.files_per_batch
    )
    return _run_streaming_job(
        IndicatorStream(people, plans, args.output, rules_from_args(args)), args
    )


@register_command(stream_options, tables_option, rule_options)
def stream_demographics(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep the figures of active members current while movements land."""
    extract = Registry(spark, args.tables).beneficiaries
    movements = _movements(spark, args)
    job = ActiveDemographicsStream(
        extract, movements, args.output, rules_from_args(args)
    )
    return _run_streaming_job(job, args)


@register_command(stream_options)
def stream_daily(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count landing movements per day, operator and kind."""
    return _run_streaming_job(
        DailyMovementsStream(_movements(spark, args), args.output), args
    )


@register_command(stream_options, tables_option)
def stream_validation(spark: SparkSession, args: Namespace) -> DataFrame:
    """Route landing movements to an accepted table or a quarantine."""
    register = Registry(spark, args.tables).operators
    return _run_streaming_job(
        MovementValidationStream(_movements(spark, args), register, args.output), args
    )
