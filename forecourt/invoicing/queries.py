"""Invoice jobs and reports that read a directory of extracts or an existing warehouse."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.dates import Period, timestamp_ntz_literal
from forecourt.invoicing import reconciliation
from forecourt.invoicing.book import InvoiceBook
from forecourt.plans.model import Model, WarehouseSource, open_model
from forecourt.selection import SELECT_ALL, Selection
from forecourt.settings import DEFAULT_SETTINGS, Settings


def invoice_intake(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Validate and insert newly posted invoices, and return each post's amounts and verdict."""
    model = open_model(spark, data_dir, settings, warehouse_dir)
    store = _open_invoice_store(model)
    store.admit(model.form_posts)
    return store.intake.read().select(
        "post_id",
        "contract_id",
        "invoice_no",
        "total",
        "base",
        "vat",
        "prepaid",
        "verdict",
    )


def invoice_change_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the posted changes into the stored invoices in timestamp order, and return the non-deleted invoices."""
    model = open_model(spark, data_dir, warehouse_dir=warehouse_dir)
    store = _open_invoice_store(model)
    store.apply_changes(model.form_posts)
    return store.with_change_counts().select(
        "invoice_id",
        "contract_id",
        "total",
        "prepaid_amount",
        "counter_amount",
        "finalized",
        "finalized_at",
        "reviewed",
        "applied",
        "refused",
    )


def invoice_book(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run the invoicing pipeline end to end, and return every non-deleted invoice with its base and VAT.

    Imports prior years' invoices and then the full set, and applies all form posts in timestamp order. A final
    reimport of the full set leaves the table unchanged, because imports are idempotent.
    """
    model = open_model(spark, data_dir, settings, warehouse_dir)
    store = InvoiceBook(model.output, settings)
    _deliver_invoices(
        model,
        store,
        F.col("captured_at")
        < timestamp_ntz_literal(datetime(settings.today.year, 1, 1)),
    )
    _deliver_invoices(model, store)
    store.apply_posts(model.form_posts)
    _deliver_invoices(model, store)
    amount_columns = ("total", "base", "vat", "prepaid_amount", "counter_amount")
    flag_columns = ("prepaid", "finalized", "reviewed")
    return store.table.read().select(
        "origin",
        "source_id",
        "invoice_id",
        "contract_id",
        *amount_columns,
        *flag_columns
    )


def reconcile_open_invoices(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """The queue of open invoices checked against their contracts; its counts are stored as ``open_invoice_counts``."""
    model = open_model(spark, data_dir, settings, warehouse_dir)
    invoices_df = selection.by_branch_only(model.invoices).filter("NOT finalized")
    queue_df = reconciliation.build_open_invoice_queue(
        invoices_df, model.contracts_among(invoices_df), model.daily_fx_rates, settings
    )
    model.store_report("open_invoice_counts", reconciliation.count_by_verdict(queue_df))
    return queue_df


def invoice_history(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each invoice with its implied exchange rate and the difference from the official rate."""
    model = open_model(spark, data_dir, settings)
    return reconciliation.invoice_history(
        model.invoices, model.contracts(), model.daily_fx_rates, selection
    )


def uninvoiced_contracts(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the billable contracts handed over since the invoicing start date that still have no invoice."""
    model = open_model(spark, data_dir, settings)
    contracts_df = selection.apply(model.contracts(plates=True))
    invoicing_period = Period(settings.invoicing_from, settings.today)
    return reconciliation.find_uninvoiced_contracts(
        contracts_df, model.invoices, model.daily_fx_rates, invoicing_period
    )


def duplicate_invoices(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return each invoice whose contract was invoiced more than once, with the ids of the contract's other invoices."""
    return reconciliation.find_duplicate_invoices(
        selection.by_branch_only(open_model(spark, data_dir).invoices)
    )


def repeatedly_invoiced_contracts(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return each contract that was invoiced more than once, with the amount billed beyond its first invoice."""
    return reconciliation.find_repeatedly_invoiced_contracts(
        selection.by_branch_only(open_model(spark, data_dir).invoices)
    )


def _open_invoice_store(model: Model) -> InvoiceBook:
    store = InvoiceBook(model.output, model.settings)
    _deliver_invoices(model, store)
    return store


def _deliver_invoices(
    model: Model, store: InvoiceBook, condition: Column | str = "true"
) -> None:
    """Import matching invoices from extracts. Skip a warehouse source, whose invoices are already in its store."""
    if not isinstance(model.source, WarehouseSource):
        store.take_over(model.invoices.filter(condition))
