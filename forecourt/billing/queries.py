"""Billing tables and statements, from a directory of extracts or a built warehouse."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.billing import headers, lines, statements, summary
from forecourt.billing.peso_detail import build_peso_detail
from forecourt.plans.model import open_model
from forecourt.selection import SELECT_ALL, Selection
from forecourt.settings import DEFAULT_SETTINGS, Settings
from forecourt.sources.folders import staged


def live_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of each rental's and reservation's latest revision, with decoded charge codes."""
    return open_model(spark, data_dir).live_charges


def charge_detail(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Store and return each contract's live rental and reservation lines, split into prepaid and counter amounts."""
    return (
        open_model(spark, data_dir, settings, warehouse_dir)
        .store("charge_detail")
        .select(*lines.DETAIL_COLUMNS)
    )


def charge_detail_local(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Store and return every live line in pesos, with quantity, unit price, split, VAT, payment and third party."""
    model = open_model(spark, data_dir, settings, warehouse_dir)
    detail_df = build_peso_detail(
        model.rental_charges,
        model.reservation_charges,
        model.headers,
        model.parties,
        settings.vat_pct,
    )
    return model.store_report("charge_detail_local", detail_df)


def contract_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store and return one row per contract with its USD totals and its prepaid and counter amounts."""
    stored_df = open_model(spark, data_dir, warehouse_dir=warehouse_dir).store(
        "contract_summary"
    )
    return stored_df.select(*summary.SUMMARY_COLUMNS)


def contract_summary_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's totals and payer splits in pesos at the source system's exchange rate."""
    model = open_model(spark, data_dir)
    return summary.build_local_currency_summary(
        model.rental_charges, model.reservation_charges, model.headers
    )


def contract_360(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store and return each rental with its reservation, branches, vehicle, partner, channel and class change."""
    stored_df = open_model(spark, data_dir, warehouse_dir=warehouse_dir).store(
        "contract_360"
    )
    return stored_df.select(*headers.DESCRIPTION_COLUMNS)


def contract_sheet(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return one row per rental with its descriptive attributes, planned and actual dates, revenue and extras."""
    model = open_model(spark, data_dir)
    selected_headers = selection.apply(model.headers)
    extras = lines.contract_extras(
        model.rental_charges, model.reservation_charges, selected_headers
    )
    return headers.build_contract_sheets(model.described(selected_headers), extras)


def contract_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rental's extras sold at the counter alongside all charges on its reservation."""
    model = open_model(spark, data_dir)
    extras = lines.contract_extras(
        model.rental_charges, model.reservation_charges, model.headers
    )
    return extras.drop("counter_descriptions", "reserved_descriptions")


def rentals_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rental headers with branch names, a class label, and revenue and daily rate in pesos and USD."""
    return open_model(spark, data_dir).rentals_enriched


def contract_statement(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return each USD contract's numbered lines followed by gross, discount, net, VAT and total."""
    contracts, split_lines = open_model(spark, data_dir).contracts_with_lines(selection)
    usd_contracts = staged(
        contracts.filter(summary.is_usd()).select(
            "contract_id", *statements.STATEMENT_AMOUNT_COLUMNS
        )
    )
    return statements.contract_statement(usd_contracts, split_lines)


def split_statement(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return each billable USD contract's lines and totals, split into prepaid and counter amounts."""
    contracts, split_lines = open_model(spark, data_dir).contracts_with_lines(
        selection, *statements.PAYMENT_COLUMNS
    )
    billable_contracts = contracts.filter(summary.is_usd() & summary.is_billable())
    return statements.split_statement(
        staged(
            billable_contracts.select("contract_id", *statements.SPLIT_AMOUNT_COLUMNS)
        ),
        split_lines,
    )


def third_party_collection(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each split statement's header: collection channel, and third-party and counter amounts including VAT."""
    model = open_model(spark, data_dir, settings)
    billable_contracts = selection.apply(
        model.contract_summary.filter(summary.is_usd() & summary.is_billable())
    )
    return statements.build_statement_headers(
        billable_contracts, model.contract_360, settings.vat_pct
    )
