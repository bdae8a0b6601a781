"""Command-line interface. Run ``python -m forecourt <command>``, or pass ``__main__.py`` to spark-submit."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date, timedelta
from inspect import Parameter, getdoc, signature

from pyspark.sql import SparkSession

from forecourt.functions.dates import Period, utc_now
from forecourt.ingest.key_sync import KeySyncLoader
from forecourt.ingest.load_log import LoadLog, raise_on_failures
from forecourt.operations.reports import LogFilter
from forecourt.plans.desk import take_in_submissions
from forecourt.plans.model import build_warehouse_model
from forecourt.plans.refresh import MIRRORED, refresh, refresh_billing, repair_charges
from forecourt.plans.registry import discover_queries
from forecourt.plans.updates import change_log
from forecourt.selection import SELECT_ALL, Selection
from forecourt.session import start_session
from forecourt.settings import DEFAULT_SETTINGS, Settings
from forecourt.sources.csv_export import export_csv
from forecourt.sources.folders import Folder, staged
from forecourt.sources.readers import ParquetExtracts
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.charge_detail import ChargeDetailStream
from forecourt.streaming.contract_billing import ContractBillingStream
from forecourt.streaming.invoice_matching import InvoiceMatchingStream
from forecourt.streaming.rental_mirror import RentalMirrorStream
from forecourt.streaming.reservation_demand import ReservationDemandStream
from forecourt.streaming.runner import TriggerConfig

STREAM_FACTORIES = {
    "rental-mirror": lambda model: RentalMirrorStream(
        model.output, model.settings.tenant_code
    ),
    "contract-billing": lambda model: ContractBillingStream(model.output),
    "charge-detail": lambda model: ChargeDetailStream(model.output, model.settings),
    "reservation-demand": lambda model: ReservationDemandStream(model.output),
    "invoice-matching": lambda model: InvoiceMatchingStream(
        model.output, staged(model.daily_fx_rates), model.settings
    ),
}

# Parsers for --set values, keyed by the type of the query parameter.
OPTION_PARSERS = {
    str: str,
    int: int,
    bool: lambda text: text == "true",
    date: date.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    arguments.run(arguments)


def _cmd_list(arguments: Namespace) -> None:
    """List the reports and jobs available to 'run'."""
    for name, query in discover_queries().items():
        print(f"{name:30} {getdoc(query).splitlines()[0]}")


def _cmd_run(arguments: Namespace) -> None:
    """Run one report or job on a folder of extracts or on a refreshed warehouse."""
    query = discover_queries()[arguments.name]
    query_params = signature(query).parameters
    common_options = {
        "settings": _build_settings(arguments),
        "warehouse_dir": arguments.warehouse,
    }
    options = {
        name: value for name, value in common_options.items() if name in query_params
    }
    options |= _build_filter_kwargs(arguments, query_params) | _parse_query_options(
        arguments, query_params
    )
    spark = _get_spark_session()
    result = query(spark, arguments.data, **options)
    if arguments.csv:
        print(export_csv(result, Folder(spark, arguments.csv)))
    elif arguments.parquet:
        result.write.parquet(arguments.parquet)
    else:
        result.show(arguments.rows, truncate=40)


def _cmd_refresh(arguments: Namespace) -> None:
    """Load the source tables and exchange rates, and refresh the marts."""
    flags = {
        name: getattr(arguments, name)
        for name in ("full", "by_arrival", "skip_rates", "skip_marts")
    }
    refresh(
        _open_source(arguments),
        _open_warehouse(arguments),
        _build_settings(arguments),
        **flags,
    )


def _cmd_refresh_billing(arguments: Namespace) -> None:
    """Ingest landed contracts and charges, and recompute billing for the affected contracts."""
    refresh_billing(
        _open_source(arguments), _open_warehouse(arguments), _build_settings(arguments)
    )


def _cmd_sync(arguments: Namespace) -> None:
    """Reconcile each mirror's keys with the source, and repair missing, stale and deleted rows."""
    loader = KeySyncLoader(_open_warehouse(arguments), _build_settings(arguments))
    results = loader.load(_open_source(arguments), MIRRORED)
    loader.log.last_run().show(truncate=40)
    raise_on_failures(results)


def _cmd_desk(arguments: Namespace) -> None:
    """Apply new invoice forms, vehicle status forms and log entries, and show rejection counts."""
    rejected = take_in_submissions(
        _open_source(arguments), _open_warehouse(arguments), _build_settings(arguments)
    )
    rejected.orderBy("journal", "verdict").show(100, truncate=False)


def _cmd_repair(arguments: Namespace) -> None:
    """Fully reload the charge mirrors, rebuild the downstream marts and write an audit report."""
    warehouse = _open_warehouse(arguments)
    audit = repair_charges(
        _open_source(arguments), warehouse, _build_settings(arguments)
    )
    warehouse.table("reports/charge_repair").replace(audit).groupBy(
        "category", "was_lost"
    ).count().show()


def _cmd_stream(arguments: Namespace) -> None:
    """Process the available landed files and stop, or run continuously with --interval."""
    stream = STREAM_FACTORIES[arguments.name](
        build_warehouse_model(_open_warehouse(arguments), _build_settings(arguments))
    )
    stream.run(arguments.landing, TriggerConfig(interval=arguments.interval))


def _cmd_status(arguments: Namespace) -> None:
    """Show each table's load health, the latest loads, and what the last update changed in each mart."""
    log = LoadLog(_open_warehouse(arguments))
    log.store_health().orderBy("table_name").show(100, truncate=False)
    log.latest().show(truncate=40)
    if last_run := (changes := change_log(log.warehouse)).version():
        changes.read().filter(f"run_no = {last_run}").orderBy("table_name").show(
            100, truncate=False
        )


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or start_session()


def _open_source(arguments: Namespace) -> ParquetExtracts:
    return ParquetExtracts(_get_spark_session(), arguments.source)


def _open_warehouse(arguments: Namespace) -> Warehouse:
    return Warehouse(_get_spark_session(), arguments.warehouse)


def _build_settings(arguments: Namespace) -> Settings:
    today = (
        arguments.today
        or (utc_now() + timedelta(hours=DEFAULT_SETTINGS.utc_offset_hours)).date()
    )
    return replace(
        DEFAULT_SETTINGS,
        today=today,
        tenant_code=None if arguments.all_tenants else arguments.tenant,
    )


def _build_filter_kwargs(
    arguments: Namespace, query_params: Mapping[str, Parameter]
) -> dict[str, object]:
    """Convert the filter flags to the query's filter argument. Exit with an error if a flag is unsupported."""
    period = Period(arguments.since, arguments.until)
    filter_values = map(
        tuple, (arguments.branches, arguments.classes, arguments.channels)
    )
    selection = Selection(period, *filter_values, arguments.allowed_branches)
    if selection == SELECT_ALL:
        return {}
    if "selection" in query_params:
        return {"selection": selection}
    if (
        "log_filter" in query_params
        and not selection.classes
        and not selection.channels
    ):
        if selection.allowed_branches is None:
            return {"log_filter": LogFilter(period, selection.branches or None)}
        visible_branches = [
            branch
            for branch in selection.allowed_branches
            if not selection.branches or branch in selection.branches
        ]
        return {"log_filter": LogFilter(period, visible_branches)}
    if "years" in query_params and selection == Selection(period):
        return {"years": period}
    raise SystemExit(f"{arguments.name} does not take these filters")


def _parse_query_options(
    arguments: Namespace, query_params: Mapping[str, Parameter]
) -> dict[str, object]:
    parsers = {
        name: parse
        for name, parameter in query_params.items()
        for param_type, parse in OPTION_PARSERS.items()
        if parameter.annotation in (param_type, param_type | None)
        and not name.endswith("_dir")
    }
    raw_options = dict(option.partition("=")[::2] for option in arguments.set)
    if raw_options.keys() - parsers.keys():
        raise SystemExit(
            f"The options of {arguments.name} are: {', '.join(parsers) or 'none'}"
        )
    return {name: parsers[name](text) for name, text in raw_options.items()}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="forecourt",
        description="Warehouse jobs and reports for a vehicle-rental business.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    folder_help = {
        "source": "folder with one <table>.parquet for each source table",
        "warehouse": "folder of the warehouse",
        "landing": "folder under which files land, in one subfolder for each table",
        "data": "folder of extracts, or a refreshed warehouse",
    }

    def add_command(
        name: str, handler: Callable[[Namespace], None], *required_folders: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=getdoc(handler), description=getdoc(handler)
        )
        subparser.set_defaults(run=handler)
        for folder in required_folders:
            subparser.add_argument(
                f"--{folder}", required=True, help=folder_help[folder]
            )
        subparser.add_argument(
            "--today",
            type=date.fromisoformat,
            help="business date (default: the local date)",
        )
        subparser.add_argument(
            "--tenant",
            type=int,
            default=DEFAULT_SETTINGS.tenant_code,
            help="franchise to mirror",
        )
        subparser.add_argument(
            "--all-tenants", action="store_true", help="mirror every franchise"
        )
        return subparser

    add_command("list", _cmd_list)
    run_parser = add_command("run", _cmd_run, "data")
    run_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see 'list'"
    )
    run_parser.add_argument(
        "--warehouse",
        help="where a job on extracts stores its tables (default: scratch space)",
    )
    run_parser.add_argument(
        "--since", type=date.fromisoformat, help="first day covered"
    )
    run_parser.add_argument("--until", type=date.fromisoformat, help="last day covered")
    run_parser.add_argument("--branches", type=int, nargs="+", default=())
    run_parser.add_argument(
        "--allowed-branches",
        type=int,
        nargs="*",
        help="the reader's rights; without ids, none",
    )
    run_parser.add_argument("--classes", nargs="+", default=())
    run_parser.add_argument("--channels", nargs="+", default=())
    run_parser.add_argument(
        "--set",
        nargs="+",
        default=(),
        metavar="NAME=VALUE",
        help="own options, such as limit=10",
    )
    output_group = run_parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--csv", help="export the result as a new edition in this folder"
    )
    output_group.add_argument("--parquet", help="write the result to this new folder")
    output_group.add_argument("--rows", type=int, default=20, help="rows to print")

    refresh_parser = add_command("refresh", _cmd_refresh, "source", "warehouse")
    refresh_parser.add_argument(
        "--full",
        action="store_true",
        help="reload the mirrors instead of advancing them",
    )
    refresh_parser.add_argument(
        "--by-arrival",
        action="store_true",
        help="advance by landing time, to miss no late row",
    )
    refresh_parser.add_argument("--skip-rates", action="store_true")
    refresh_parser.add_argument("--skip-marts", action="store_true")
    add_command("refresh-billing", _cmd_refresh_billing, "source", "warehouse")
    add_command("sync", _cmd_sync, "source", "warehouse")
    add_command("desk", _cmd_desk, "source", "warehouse")
    add_command("repair-charges", _cmd_repair, "source", "warehouse")
    stream_parser = add_command("stream", _cmd_stream, "landing", "warehouse")
    stream_parser.add_argument("name", choices=STREAM_FACTORIES)
    stream_parser.add_argument(
        "--interval", help="time between batches, such as '5 minutes'"
    )
    add_command("status", _cmd_status, "warehouse")
    return parser
