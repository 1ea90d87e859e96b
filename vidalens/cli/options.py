"""Command-line option groups and the helpers that read their parsed values."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable
from dataclasses import astuple
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vidalens.jobs.indicators import DeliveryFolders
from vidalens.operators.beneficiaries import with_birth_year
from vidalens.plans.catalog import REPORTS
from vidalens.rules import CORRECTIONS, AgeBands, ContractLabels, Rules
from vidalens.sources.operator_list import (
    STANDARD_OPERATORS,
    create_operator_list,
    read_operator_list,
)
from vidalens.sources.schemas import BENEFICIARY_FILES, PLAN_FILES
from vidalens.sources.tables import Registry

OptionGroup = Callable[[ArgumentParser], object]


def option(flag: str, **kwargs: object) -> OptionGroup:
    """Define a single option, forwarding the arguments to ``add_argument``."""
    return lambda parser: parser.add_argument(flag, **kwargs)


tables_option = option(
    "--tables", required=True, help="folder of the registry's Parquet tables"
)
encoding_option = option(
    "--encoding", help="character set of the files, if not the usual one"
)
movements_option = option(
    "--movements", help="Parquet movements, if not those among the tables"
)


def load_movements(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load movements from ``--movements``, falling back to the registry table."""
    if args.movements:
        return with_birth_year(spark.read.parquet(args.movements))
    return Registry(spark, args.tables).movements


def rule_options(parser: ArgumentParser) -> None:
    """Add options for the reference year, age bands, contract labels and corrections."""
    group = parser.add_argument_group("rules")
    group.add_argument(
        "--year", type=int, help="year in which ages are taken (default: this year)"
    )
    group.add_argument(
        "--bands",
        type=int,
        nargs=4,
        default=astuple(AgeBands()),
        metavar=("YOUNG_MAX", "WORKING_MIN", "WORKING_MAX", "ELDERLY_MIN"),
        help="inclusive limits of the age bands (default: %(default)s)",
    )
    group.add_argument(
        "--labels",
        nargs=3,
        default=astuple(ContractLabels()),
        metavar=("CORPORATE", "INDIVIDUAL", "AFFINITY"),
        help="spellings of the contract types (default: %(default)s)",
    )
    group.add_argument(
        "--correct",
        nargs="+",
        choices=CORRECTIONS,
        default=(),
        help="corrections to switch on",
    )


def rules_from_args(args: Namespace) -> Rules:
    """Build ``Rules`` from the parsed arguments."""
    return Rules(
        year=Rules().year if args.year is None else args.year,
        bands=AgeBands(*args.bands),
        labels=ContractLabels(*args.labels),
        **dict.fromkeys(args.correct, True),
    )


def delivery_options(parser: ArgumentParser) -> None:
    """Add options for the input folder and encoding of each source."""
    group = parser.add_argument_group("delivery")
    group.add_argument(
        "--beneficiaries", required=True, help="folder of beneficiary files"
    )
    group.add_argument(
        "--plans", required=True, help="folder of plan and hospital files"
    )
    for prefix, source in (("beneficiary", BENEFICIARY_FILES), ("plan", PLAN_FILES)):
        group.add_argument(
            f"--{prefix}-encoding", default=source.encoding, help="default: %(default)s"
        )


def delivery_from_args(args: Namespace) -> DeliveryFolders:
    """Build ``DeliveryFolders`` from the parsed arguments."""
    return DeliveryFolders(
        args.beneficiaries, args.plans, args.beneficiary_encoding, args.plan_encoding
    )


def list_options(parser: ArgumentParser) -> None:
    """Add options for passing a work list as operator codes or as a file."""
    group = parser.add_argument_group("work list")
    exclusive_group = group.add_mutually_exclusive_group()
    exclusive_group.add_argument(
        "--operators", type=int, nargs="+", metavar="CODE", help="operator codes"
    )
    exclusive_group.add_argument(
        "--operator-file", help="semicolon file of index and operator code"
    )
    group.add_argument(
        "--first", type=int, metavar="N", help="use only the first N entries"
    )


def load_work_list(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Load the work list given in the arguments, or return None if there is none."""
    if args.operator_file:
        return read_operator_list(spark, args.operator_file, args.first)
    return (
        create_operator_list(spark, args.operators[: args.first])
        if args.operators
        else None
    )


def load_work_list_or_default(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the work list given in the arguments, defaulting to ``STANDARD_OPERATORS``."""
    work_list = load_work_list(spark, args)
    return (
        create_operator_list(spark, STANDARD_OPERATORS[: args.first])
        if work_list is None
        else work_list
    )


def stream_options(parser: ArgumentParser) -> None:
    """Add options for the landing folder, micro-batch size and trigger interval."""
    group = parser.add_argument_group("stream")
    group.add_argument(
        "--landing", required=True, help="folder in which new files arrive"
    )
    group.add_argument(
        "--files-per-batch", type=int, default=1000, help="default: %(default)s"
    )
    group.add_argument(
        "--every", help="keep running, e.g. '1 minute' (default: until caught up)"
    )


def setting(text: str) -> tuple[str, int]:
    """Parse a ``name=value`` pair with an integer value."""
    name, _, value = text.partition("=")
    return name, int(value)


def _get_numeric_defaults(name: str) -> dict[str, int]:
    parameters = inspect.signature(REPORTS[name]).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if isinstance(param.default, int)
    }


def _format_report_help(name: str) -> str:
    defaults = "".join(
        f" [{key}={value}]" for key, value in _get_numeric_defaults(name).items()
    )
    return f"  {name}{defaults}\n      {inspect.getdoc(REPORTS[name]).splitlines()[0]}"


def report_options(parser: ArgumentParser) -> None:
    """Add options for the report name and settings, and list all reports in the help text."""
    parser.add_argument(
        "name", choices=REPORTS, metavar="NAME", help="one of the reports below"
    )
    parser.add_argument(
        "--until", type=date.fromisoformat, help="extract date (default: today)"
    )
    parser.add_argument(
        "--set",
        type=setting,
        nargs="+",
        default=(),
        metavar="KEY=N",
        help="the report's settings",
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        ["reports, with their settings:", *map(_format_report_help, REPORTS)]
    )


def get_report_kwargs(args: Namespace) -> dict[str, object]:
    """Build and validate the keyword arguments for the selected report."""
    overrides = dict(args.set)
    if unknown_keys := overrides.keys() - _get_numeric_defaults(args.name).keys():
        raise ValueError(
            f"{args.name} has no setting {', '.join(sorted(unknown_keys))}"
        )
    common_kwargs = {
        "rules": rules_from_args(args),
        "until": args.until or date.today(),
        "output": f"{args.output}/store",
    }
    report_params = inspect.signature(REPORTS[args.name]).parameters
    if args.correct and "rules" not in report_params:
        raise ValueError(f"{args.name} takes no corrections")
    return overrides | {
        name: value for name, value in common_kwargs.items() if name in report_params
    }
