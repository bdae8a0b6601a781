"""Operational log jobs and reports that read from a directory of extracts or a built warehouse."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.dimensions.lookups import filter_airport_branches
from forecourt.functions.dates import Period
from forecourt.operations import followup, reports
from forecourt.operations.kinds import is_kind
from forecourt.operations.logbook import MISSING_DOCUMENT, Logbook
from forecourt.operations.reports import ALL_ENTRIES, LogFilter
from forecourt.plans.model import open_model
from forecourt.selection import SELECT_ALL, Selection
from forecourt.settings import DEFAULT_SETTINGS, Settings


def ops_log_load(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load prior years' entries and then the current year's into the six logs, and return every entry's receipt."""
    model = open_model(spark, data_dir, settings, warehouse_dir)
    logbook = Logbook(model.output)
    is_historical = F.col("entry_date") < date(settings.today.year, 1, 1)
    logbook.load(model.ops_logs.filter(is_historical))
    logbook.load(model.ops_logs.filter(~is_historical))
    return logbook.receipts.read()


def open_alerts(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    settings: Settings = DEFAULT_SETTINGS,
    lookback_days: int = 30,
) -> DataFrame:
    """Count open incidents, unresolved issues, missing documents and ticket SLA breaches per branch."""
    entries = selection.by_branch_only(open_model(spark, data_dir).ops_logs)
    return reports.open_alerts(
        entries, Period.looking_back(settings.today, lookback_days)
    )


def ops_log_breakdown(
    spark: SparkSession, data_dir: str, log_filter: LogFilter = ALL_ENTRIES
) -> DataFrame:
    """Report volume, backlog, severity, SLA breaches and cost per log, overall and by five dimensions."""
    return reports.log_breakdown(log_filter.apply(open_model(spark, data_dir).ops_logs))


def checklist_compliance(
    spark: SparkSession, data_dir: str, log_filter: LogFilter = ALL_ENTRIES
) -> DataFrame:
    """Report checklist scores and each item's pass rate, per branch and overall."""
    return reports.checklist_compliance(
        log_filter.apply(open_model(spark, data_dir).ops_logs)
    )


def transfer_flows(
    spark: SparkSession, data_dir: str, log_filter: LogFilter = ALL_ENTRIES
) -> DataFrame:
    """Report the count, cost, duration and distance of transfers between each pair of branches."""
    model = open_model(spark, data_dir)
    return reports.transfer_flows(log_filter.apply(model.ops_logs), model.branches)


def transfer_reasons(
    spark: SparkSession, data_dir: str, log_filter: LogFilter = ALL_ENTRIES
) -> DataFrame:
    """Report the count, progress, cost, duration and distance of transfers overall, by reason and by priority."""
    return reports.transfer_reasons(
        log_filter.apply(open_model(spark, data_dir).ops_logs)
    )


def missing_document_aging(
    spark: SparkSession, data_dir: str, log_filter: LogFilter = ALL_ENTRIES
) -> DataFrame:
    """Count missing documents by branch and age band."""
    return reports.document_aging(
        log_filter.apply(open_model(spark, data_dir).ops_logs)
    )


def missing_document_followup(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse_dir: str | None = None,
    earlier_runs: Sequence[date] = (date(2026, 7, 1),),
) -> DataFrame:
    """Age and escalate the stored missing-document cases, and return the unresolved ones with their contacts.

    For a new log, the follow-up is first backfilled for each past date in `earlier_runs`. It then runs for today.
    """
    model = open_model(spark, data_dir, settings, warehouse_dir)
    logbook = Logbook(model.output)
    backfill_dates = (
        []
        if logbook.receipts.table.exists()
        else [run_date for run_date in earlier_runs if run_date < settings.today]
    )
    for run_date in (*backfill_dates, settings.today):
        logbook.load(
            model.ops_logs.filter(
                is_kind(MISSING_DOCUMENT) & (F.col("entry_date") <= run_date)
            )
        )
        followup.run_follow_up(logbook, run_date, settings.document_age_limit)
    cases = selection.by_branch_only(
        logbook.logs[MISSING_DOCUMENT].read(followup.is_unresolved())
    )
    return followup.with_contacts(
        cases, model.rentals_among(cases), model.parties, model.branches
    )


def latest_log_entries(
    spark: SparkSession,
    data_dir: str,
    log_filter: LogFilter | None = None,
    limit: int = 500,
) -> DataFrame:
    """Return each log's most urgent entries with names joined in. The default filter selects airport branches."""
    model = open_model(spark, data_dir)
    entries = (
        log_filter or LogFilter(branches=filter_airport_branches(model.branches))
    ).apply(model.ops_logs)
    return reports.top_entries_per_log(
        entries, model.branches, model.vehicles, model.parties, limit
    )
