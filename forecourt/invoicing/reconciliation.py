"""Reconcile invoices against contract totals converted at the official exchange rate on the handover date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.billing.summary import is_billable
from forecourt.exchange.rates import join_rate
from forecourt.functions.columns import is_true, alias_columns
from forecourt.functions.dates import Period
from forecourt.functions.money import (
    sum_cent_columns,
    round_to_cents,
    to_pesos,
    full_precision_pesos,
)
from forecourt.functions.numbers import rounded_ratio
from forecourt.operators.joins import salted_join
from forecourt.operators.ordering import with_row_numbers
from forecourt.selection import Selection
from forecourt.settings import Settings


def reconciliation_columns(
    expected_cop: Column, contract_found: Column, settings: Settings
) -> dict[str, Column]:
    """Return the columns that compare an invoice's ``total`` with its contract's expected amount in pesos."""
    difference = round_to_cents(F.col("total") - expected_cop)
    verdict = (
        F.when(~is_true(contract_found), "UNKNOWN_CONTRACT")
        .when(difference.isNull(), "NO_DATA")
        .when(F.abs(difference) <= settings.match_tolerance, "MATCH")
        .when(F.abs(difference) <= settings.severe_difference, "OVER_TOLERANCE")
        .otherwise("SEVERE")
    )
    return {"expected_cop": expected_cop, "difference": difference, "verdict": verdict}


def build_open_invoice_queue(
    invoices_df: DataFrame,
    contracts_df: DataFrame,
    daily_rates_df: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Reconcile the open invoices and number them as a work queue, latest handover first."""
    reconciled_df = _join_contracts_and_rates(
        invoices_df.filter(~F.col("finalized")), contracts_df, daily_rates_df
    ).select(
        "invoice_id",
        "contract_id",
        *alias_columns(
            **reconciliation_columns(
                to_pesos("total_usd"), F.col("contract_found"), settings
            )
        ),
        is_true(F.col("return_date") < settings.today).alias("overdue"),
        "handover_date",
        "captured_at",
    )
    sort_order = [
        F.desc_nulls_last("handover_date"),
        F.desc("captured_at"),
        "invoice_id",
    ]
    return with_row_numbers(reconciled_df, sort_order).drop(
        "handover_date", "captured_at"
    )


def count_by_verdict(queue_df: DataFrame) -> DataFrame:
    return queue_df.groupBy("verdict").agg(
        *alias_columns(invoices=F.count("*"), overdue=F.count_if("overdue")),
        *sum_cent_columns("difference"),
    )


def invoice_history(
    invoices_df: DataFrame,
    contracts_df: DataFrame,
    daily_rates_df: DataFrame,
    selection: Selection,
) -> DataFrame:
    """Return invoices with their implied exchange rates, numbered with finalized ones first, then by latest action."""
    enriched_df = _join_contracts_and_rates(
        invoices_df, contracts_df, daily_rates_df
    ).withColumn("report_date", F.coalesce("handover_date", "issue_date"))
    implied_rate = F.when(F.col("total_usd") > 0, rounded_ratio("total", "total_usd"))
    history_df = selection.apply(enriched_df, "report_date").select(
        "invoice_id",
        "report_date",
        "finalized",
        *alias_columns(
            reviewed=is_true("reviewed"),
            official_rate="rate",
            difference=round_to_cents(F.col("total") - to_pesos("total_usd")),
            implied_rate=implied_rate,
            rate_gap=full_precision_pesos(implied_rate - F.col("rate")),
            last_action=F.coalesce("finalized_at", "captured_at"),
        ),
    )
    return with_row_numbers(
        history_df, [F.desc("finalized"), F.desc("last_action"), "invoice_id"]
    ).drop("last_action")


def find_uninvoiced_contracts(
    contracts_df: DataFrame,
    invoices_df: DataFrame,
    daily_rates_df: DataFrame,
    period: Period,
) -> DataFrame:
    """Return the billable contracts handed over in the period that have no invoice in any branch."""
    billable_df = contracts_df.filter(period.contains("handover_date") & is_billable())
    uninvoiced_df = billable_df.join(
        invoices_df.select("contract_id").distinct(), "contract_id", "left_anti"
    )
    return join_rate(uninvoiced_df, daily_rates_df).select(
        "contract_id",
        "branch_id",
        "advisor_id",
        "handover_date",
        "return_date",
        "plate",
        to_pesos("total_usd").alias("total_cop"),
    )


def find_repeatedly_invoiced_contracts(invoices_df: DataFrame) -> DataFrame:
    """Return one row per contract with multiple invoices, including the amount billed beyond the first invoice."""
    contract_totals_df = (
        invoices_df.filter(F.isnotnull("contract_id"))
        .groupBy("contract_id")
        .agg(
            *alias_columns(
                invoice_count=F.count("*"),
                first_invoice_id=F.min("invoice_id"),
                last_invoice_id=F.max("invoice_id"),
                billed=round_to_cents(F.sum("total")),
                billed_again=round_to_cents(
                    F.sum("total") - F.min_by("total", "invoice_id")
                ),
            )
        )
    )
    return contract_totals_df.filter(F.col("invoice_count") > 1)


def find_duplicate_invoices(invoices_df: DataFrame) -> DataFrame:
    """Return each invoice that shares its contract with other invoices, along with their ids.

    Each row lists its whole group, so a contract's invoice ids must fit in one row and the output size is
    quadratic in their number. If a contract may have very many invoices, use
    `find_repeatedly_invoiced_contracts`, which scales linearly.
    """
    with_contract_df = invoices_df.dropna(subset="contract_id")
    invoice_totals_df = with_contract_df.select(
        "invoice_id", "contract_id", F.col("total").cast("decimal(18,2)")
    )
    ids_by_contract_df = invoice_totals_df.groupBy("contract_id").agg(
        *alias_columns(
            ids=F.sort_array(F.collect_list("invoice_id")), invoice_count=F.count("*")
        )
    )
    duplicates_df = salted_join(
        invoice_totals_df,
        ids_by_contract_df.filter("invoice_count > 1"),
        "contract_id",
        "inner",
        spread_by="invoice_id",
    )
    sibling_ids = F.array_remove("ids", F.col("invoice_id"))
    return duplicates_df.select(
        *invoice_totals_df.columns, "invoice_count", sibling_ids.alias("sibling_ids")
    )


def _join_contracts_and_rates(
    invoices_df: DataFrame, contracts_df: DataFrame, daily_rates_df: DataFrame
) -> DataFrame:
    contract_details_df = contracts_df.select(
        "contract_id",
        "handover_date",
        "return_date",
        "total_usd",
        "vehicle_class",
        "channel",
        F.lit(True).alias("contract_found"),
    )
    return join_rate(
        salted_join(
            invoices_df, contract_details_df, "contract_id", spread_by="invoice_id"
        ),
        daily_rates_df,
    )
