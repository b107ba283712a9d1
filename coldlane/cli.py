"""Command-line interface to build the warehouse, query it or its inputs, or run streaming jobs."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coldlane.catalog import QUERIES
from coldlane.plans.phases import LAYERS, Phase
from coldlane.plans.run import RunFailed, WarehouseRun
from coldlane.pricing.dated_warehouse import DatedPricingWarehouse
from coldlane.session import build_session
from coldlane.sources.raw_layer import CsvExports, MasterFiles, RawSource
from coldlane.sources.store import TableStore
from coldlane.streaming import monitors
from coldlane.streaming.arrivals import stream_input
from coldlane.streaming.ingest import LineIngest
from coldlane.streaming.jobs import StreamJob
from coldlane.warehouse.model import Warehouse
from coldlane.warehouse.policy import Policy

log = logging.getLogger("coldlane")

_STREAM_NAMES = (
    "line_ingest",
    "daily_sales",
    "duplicate_lines",
    "variance_alerts",
    "freight_status",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        print(
            "\n".join(
                f"{name:32}{inspect.getdoc(query)}" for name, query in QUERIES.items()
            )
        )
        return 0
    if (
        options.command == "follow"
        and options.name == "variance_alerts"
        and not options.masters
    ):
        parser.error("variance_alerts needs --masters")
    if options.command == "run" and options.dated_pricing and not options.masters:
        parser.error("--dated-pricing needs --masters")
    if options.command == "query" and options.as_of:
        if "as_of" not in inspect.signature(QUERIES[options.name]).parameters:
            parser.error(f"{options.name} takes no --as-of")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    return options.action(build_session(dict(options.conf)), options)


def _handle_run(spark: SparkSession, options: argparse.Namespace) -> int:
    policy = Policy(
        fiscal_start_month=options.fiscal_start_month,
        accept_spaced_open_market=options.accept_spaced_open_market,
        recent_months_cross_year=options.recent_months_cross_year,
    )
    warehouse_cls = DatedPricingWarehouse if options.dated_pricing else Warehouse
    store = TableStore(spark, options.output)
    run = WarehouseRun(_create_raw_source(spark, options), store, policy, warehouse_cls)
    try:
        for phase in (
            run.unfinished_phases()
            if options.resume
            else sorted(options.phase or Phase)
        ):
            run.run([phase])
            if options.show_gates and phase in LAYERS:
                run.gate(phase).show(truncate=False)
    except RunFailed as exc:
        log.error("%s: %s", exc, exc.__cause__)
        return 1
    return 0


def _create_raw_source(spark: SparkSession, options: argparse.Namespace) -> RawSource:
    if options.masters:
        return MasterFiles(
            spark, options.masters, with_dated_contracts=options.dated_pricing
        )
    return CsvExports(
        spark,
        options.exports,
        translations=(
            spark.read.parquet(options.translations) if options.translations else None
        ),
        batch_id=options.batch_id,
        multiline=not options.single_line_records,
    )


def _handle_query(spark: SparkSession, options: argparse.Namespace) -> int:
    query_kwargs = {"as_of": options.as_of} if options.as_of else {}
    _write_or_show(
        QUERIES[options.name](spark, options.data, **query_kwargs), options.output
    )
    return 0


def _handle_sql(spark: SparkSession, options: argparse.Namespace) -> int:
    TableStore(spark, options.warehouse).register_views()
    _write_or_show(spark.sql(options.statement), options.output)
    return 0


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _handle_follow(spark: SparkSession, options: argparse.Namespace) -> int:
    job = _create_stream_job(spark, options)
    if options.every:
        job.start(options.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up()
    return 0


def _create_stream_job(spark: SparkSession, options: argparse.Namespace) -> StreamJob:
    def read_stream(table: str):
        return stream_input(spark, f"{options.arrivals}/{table}", table, options.format)

    lines = read_stream("order_lines")
    output_dir = options.output
    match options.name:
        case "line_ingest":
            return LineIngest(lines, output_dir)
        case "daily_sales":
            return monitors.daily_sales(lines, output_dir)
        case "duplicate_lines":
            return monitors.duplicate_lines(lines, output_dir)
        case "variance_alerts":
            return monitors.variance_alerts(
                lines, Warehouse.over(spark, options.masters), output_dir
            )
        case _:
            return monitors.freight_status(
                read_stream("freight_loads"), lines, output_dir
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="coldlane", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")
    for name, help_text, handler, add_options in (
        ("run", "build and store the warehouse", _handle_run, _add_run_options),
        (
            "query",
            "compute one query from the input tables",
            _handle_query,
            _add_query_options,
        ),
        (
            "sql",
            "ask a stored warehouse a question in SQL",
            _handle_sql,
            _add_sql_options,
        ),
        (
            "follow",
            "keep a table current from arriving files",
            _handle_follow,
            _add_follow_options,
        ),
    ):
        command = subparsers.add_parser(name, help=help_text)
        command.set_defaults(action=handler)
        add_options(command)
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_parse_setting,
            help="Spark setting, NAME=VALUE",
        )
    return parser


def _add_run_options(command: argparse.ArgumentParser) -> None:
    add = command.add_argument
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--masters", help="folder of Parquet transactions and masters"
    )
    source_group.add_argument("--exports", help="folder of the five CSV exports")
    add("--output", required=True, help="folder of the warehouse")

    phase_group = command.add_mutually_exclusive_group()
    phase_group.add_argument(
        "--phase", action="append", type=_parse_phase, help="only this name or number"
    )
    phase_group.add_argument(
        "--resume", action="store_true", help="run the phases that are not current"
    )

    add(
        "--show-gates",
        action="store_true",
        help="show each layer's check figures once stored",
    )
    add(
        "--translations",
        help="Parquet table of HQ codes and commodity spellings for the exports",
    )
    add("--batch-id", help="stamp for exports that have no BatchID column")
    add(
        "--single-line-records",
        action="store_true",
        help="no CSV field has a line break",
    )
    add(
        "--dated-pricing",
        action="store_true",
        help="price sales by dated rules, not the sheet",
    )
    add(
        "--fiscal-start-month",
        type=int,
        choices=range(1, 13),
        default=Policy.fiscal_start_month,
    )
    add(
        "--accept-spaced-open-market",
        action="store_true",
        help="count 'Open Market' as valid",
    )
    add(
        "--recent-months-cross-year",
        action="store_true",
        help="scorecards look back past January",
    )


def _add_query_options(command: argparse.ArgumentParser) -> None:
    add = command.add_argument
    add("name", choices=QUERIES, metavar="NAME", help="one of those shown by 'list'")
    add("--data", required=True, help="folder of the Parquet input tables")
    add(
        "--as-of",
        type=date.fromisoformat,
        help="day on which to judge, for queries that take one",
    )
    add(
        "--output",
        help="new folder for the result; without one its first rows are shown",
    )


def _add_sql_options(command: argparse.ArgumentParser) -> None:
    add = command.add_argument
    add("statement", help="Spark SQL over the stored tables")
    add("--warehouse", required=True, help="output folder of a run")
    add(
        "--output",
        help="new folder for the result; without one its first rows are shown",
    )


def _add_follow_options(command: argparse.ArgumentParser) -> None:
    add = command.add_argument
    add("name", choices=_STREAM_NAMES)
    add(
        "--arrivals",
        required=True,
        help="folder whose order_lines and freight_loads get files",
    )
    add("--format", choices=("parquet", "csv"), default="parquet")
    add("--masters", help="folder of the Parquet masters that price the lines")
    add("--output", required=True, help="folder for the table and the saved progress")
    add(
        "--every",
        help="keep running at an interval like '5 minutes'; else catch up and stop",
    )


def _parse_phase(text: str) -> Phase:
    for phase in Phase:
        if text.upper() in (phase.name, str(phase.value)):
            return phase
    names = ", ".join(phase.name.lower() for phase in Phase)
    raise argparse.ArgumentTypeError(f"choose 1 to {len(Phase)} or one of {names}")


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("write it as NAME=VALUE")
    return name, value
