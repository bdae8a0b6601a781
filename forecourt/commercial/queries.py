"""Entry points for the commercial reports. Each reads a folder of extracts or a built warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from forecourt.billing.summary import (
    contract_totals,
    is_usd,
    is_billable,
    peso_aggregates,
)
from forecourt.commercial import closing, ledger, performance, revenue, vehicles
from forecourt.dimensions.lookups import filter_airport_branches, join_vehicle
from forecourt.functions.columns import alias_columns
from forecourt.functions.dates import Period
from forecourt.functions.text import is_not_blank
from forecourt.plans.model import Model, open_model
from forecourt.selection import SELECT_ALL, Selection
from forecourt.settings import DEFAULT_SETTINGS, Settings
from forecourt.sources.csv_export import export_csv, read_latest_export
from forecourt.sources.folders import staged


def contract_report_export(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Export billable contracts to CSV in pesos at the official rate, then read back and return the export."""
    model = open_model(spark, data_dir, settings, warehouse_dir)
    billable = selection.apply(model.contract_summary.filter(is_usd() & is_billable()))
    report = closing.contract_report(
        billable, model.branches, model.parties, model.daily_fx_rates, settings.vat_pct
    )
    export_folder = model.output.folder / "exports/contract_report"
    export_csv(report, export_folder)
    return read_latest_export(export_folder, report.schema)


def closing_totals(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Aggregate billable contracts by branch and handover date, in USD and in pesos at the official rate."""
    model = open_model(spark, data_dir, settings)
    return closing.closing_totals(
        model.billable_contracts(selection), model.daily_fx_rates
    )


def contract_search(
    spark: SparkSession,
    data_dir: str,
    digits: str = "17",
    selection: Selection | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    limit: int = 25,
) -> DataFrame:
    """Return the most recent billable contracts whose ID contains the given digits.

    Without a selection, defaults to web and broker contracts at airport branches in the last 365 days.
    """
    model = open_model(spark, data_dir, settings)
    selection = selection or Selection(
        period=Period.looking_back(settings.today, 365),
        channels=("WEB", "BRK"),
        allowed_branches=filter_airport_branches(model.branches),
    )
    return closing.search_contracts(model.billable_contracts(selection), digits, limit)


def filter_domains(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """List the branches, classes, channels and years available as report filters, with their date ranges."""
    return closing.get_filter_domains(
        selection.by_branch_only(open_model(spark, data_dir).contracts())
    )


def charge_ledger(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Store, export to CSV and return positive USD lines with peso amounts, ledger group and commission flag."""
    model = open_model(spark, data_dir, settings, warehouse_dir)
    stored_ledger = model.store_report("charge_ledger", _build_ledger(model, selection))
    export_csv(stored_ledger, model.output.folder / "exports/charge_ledger")
    return stored_ledger


def charges_by_bucket(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Aggregate counter, prepaid and total revenue by ledger group, with subtotal, discount and net rows."""
    model = open_model(spark, data_dir, settings)
    contracts, lines = model.contracts_with_lines(
        selection, *ledger.HEADER_COLUMNS, "plate"
    )
    rates = staged(model.daily_fx_rates)
    totals = closing.closing_totals(contracts.filter(is_usd() & is_billable()), rates)
    return ledger.aggregate_by_ledger_group(
        ledger.charge_ledger(lines.filter(is_not_blank("plate")), rates), totals
    )


def charges_by_code(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute contract and line counts and counter and prepaid revenue for each charge code in the ledger."""
    return ledger.aggregate_by_charge_code(
        _build_ledger(open_model(spark, data_dir, settings), selection)
    )


def advisor_commissions(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compute each advisor's monthly commission base and store the underlying lines as ``commission_lines``."""
    model = open_model(spark, data_dir, settings, warehouse_dir)
    lines = staged(_build_ledger(model, selection).select(*ledger.COMMISSION_COLUMNS))
    model.store_report(
        "commission_lines", ledger.get_commissionable_lines(lines, settings.vat_pct)
    )
    return ledger.advisor_commissions(lines, model.parties, settings.vat_pct)


def advisor_revenue(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Rank advisors by net revenue, with their extras share and cumulative revenue share."""
    return performance.rank_advisors_by_revenue(
        open_model(spark, data_dir).dollar_contracts(selection)
    )


def advisor_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return occupied vehicle-days and prorated net revenue by month and advisor."""
    return open_model(spark, data_dir, settings).advisor_days


def branch_target_attainment(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    settings: Settings = DEFAULT_SETTINGS,
    own_targets: Mapping[int, int] | None = None,
) -> DataFrame:
    """Compute occupied days, 24-hour blocks and target attainment by month and branch.

    The selection's period limits which rental days are counted, regardless of the contract's handover date.
    """
    model = open_model(spark, data_dir, settings)
    contracts = model.dollar_contracts(selection.at_any_time(), plates=True)
    period = Period(
        selection.period.start,
        min(selection.period.end or settings.today, settings.today),
    )
    branches = selection.in_branches(model.branches)
    targets = performance.build_monthly_targets(
        branches, settings.monthly_target, own_targets or {}
    )
    return performance.compute_target_attainment(contracts, targets, period)


def revenue_mix_by_branch(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute rentals, days, net revenue, average ticket and the base/extras mix, per branch and overall."""
    model = open_model(spark, data_dir)
    return revenue.compute_revenue_mix_by_branch(
        model.dollar_contracts(selection), model.branches
    )


def peso_revenue_report(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Summarize peso revenue overall and by branch, class and advisor, at the official and source exchange rates."""
    model = open_model(spark, data_dir, settings)
    contracts = contract_totals(
        model.rental_charges, model.headers, *alias_columns(**peso_aggregates())
    )
    return revenue.summarize_peso_revenue(
        selection.apply(contracts.filter(is_usd())),
        model.branches,
        model.daily_fx_rates,
    )


def revenue_by_category(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Aggregate lines, contracts and revenue by charge category, in USD and in pesos at the official rate."""
    model = open_model(spark, data_dir, settings)
    return revenue.aggregate_by_category(
        _get_selected_lines(model, selection), model.daily_fx_rates
    )


def top_charge_codes(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    limit: int = 20,
) -> DataFrame:
    """Return the top charge codes by USD revenue, with each code's share of their combined revenue."""
    return revenue.get_top_charge_codes(
        _get_selected_lines(open_model(spark, data_dir), selection), limit
    )


def category_share_by_branch(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute each charge category's share of peso revenue and the extras share, per branch and overall."""
    model = open_model(spark, data_dir)
    lines = model.rental_charges.live_lines_of(
        model.headers.select("contract_id", "branch_id"), "left"
    )
    return revenue.compute_category_shares(
        selection.by_branch_only(lines), model.branches
    )


def daily_rate_by_category(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute base revenue per rental day for each vehicle size."""
    return revenue.compute_daily_rate_by_size(
        selection.apply(open_model(spark, data_dir).headers)
    )


def revenue_composition(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute daily peso revenue from the contract headers, split into a base row and an extras row."""
    return revenue.compute_daily_composition(
        selection.apply(open_model(spark, data_dir).headers)
    )


def class_distribution(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Aggregate rentals, revenue, class changes and walk-ins by delivered vehicle class."""
    model = open_model(spark, data_dir)
    return vehicles.compute_class_distribution(
        model.dollar_contracts(selection), model.fact_reservations
    )


def class_transitions(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Aggregate rental counts and revenue for each change from a reserved class to a different delivered class."""
    model = open_model(spark, data_dir)
    return vehicles.compute_class_transitions(
        model.dollar_contracts(selection), model.fact_reservations
    )


def class_changes(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """List rentals whose class differs from the reservation (upgrade, downgrade or lateral), describing both classes."""
    model = open_model(spark, data_dir)
    return vehicles.class_changes(
        selection.apply(model.headers), model.fact_reservations
    )


def top_models(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    limit: int = 20,
) -> DataFrame:
    """Return the most rented vehicle models, with their revenue, rental days and plate count."""
    model = open_model(spark, data_dir)
    return vehicles.top_models(model.dollar_contracts(selection), model.vehicles, limit)


def _build_ledger(model: Model, selection: Selection) -> DataFrame:
    headers_with_plate = join_vehicle(
        selection.apply(model.headers),
        model.vehicles.filter(is_not_blank("plate")),
        how="left_semi",
    )
    lines = model.split_lines(selection, headers_with_plate, *ledger.HEADER_COLUMNS)
    return ledger.charge_ledger(lines, model.daily_fx_rates)


def _get_selected_lines(model: Model, selection: Selection) -> DataFrame:
    return model.rental_charges.live_lines_of(
        selection.apply(model.headers).select("contract_id", "handover_date")
    )
