"""Accounting ledger of charge lines, and the totals and commissions derived from it."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.billing.lines import LINE_KEY
from forecourt.dimensions.lookups import join_party
from forecourt.exchange.rates import join_rate
from forecourt.functions.charge_codes import (
    LEDGER_GROUPS,
    earns_commission,
    ledger_group,
)
from forecourt.functions.columns import alias_columns
from forecourt.functions.dates import month_label, month_start
from forecourt.functions.money import (
    sum_cent_columns,
    sum_peso_columns,
    to_pesos,
    add_vat,
)
from forecourt.functions.numbers import zero_if_null, percent, total
from forecourt.operators.reshape import explode_rows, union_all
from forecourt.sources.readers import create_literal_df

ONE_CENT = Decimal("0.01")
UNMAPPED_ADVISOR = "(sin mapear)"

# Header columns required by the ledger, and ledger columns required by the commission reports.
HEADER_COLUMNS = ("handover_date", "branch_id", "advisor_id")
COMMISSION_COLUMNS = (
    "contract_id",
    *LINE_KEY,
    *HEADER_COLUMNS,
    "charge_code",
    "counter_usd",
    "counter_cop",
    "commissionable",
)


def charge_ledger(lines: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Convert each positive USD line to pesos. A line is commissionable only if none of it was prepaid."""
    sold_at_counter = (F.col("counter_usd") > ONE_CENT) & (
        F.col("prepaid_usd") < ONE_CENT
    )
    measures = ("amount", "prepaid", "counter")
    return join_rate(lines.filter(F.col("amount_usd") > 0), daily_rates).select(
        "contract_id",
        *LINE_KEY,
        *HEADER_COLUMNS,
        "charge_code",
        ledger_group().alias("ledger_group"),
        *[f"{measure}_usd" for measure in measures],
        *[
            zero_if_null(to_pesos(f"{measure}_usd")).alias(f"{measure}_cop")
            for measure in measures
        ],
        (earns_commission() & sold_at_counter).alias("commissionable"),
    )


def aggregate_by_charge_code(ledger: DataFrame) -> DataFrame:
    return (
        _rename_amounts_to_totals(ledger)
        .groupBy("charge_code", "ledger_group")
        .agg(
            *alias_columns(
                contracts=F.count_distinct("contract_id"), lines=F.count("*")
            ),
            *_amount_aggregates(),
        )
        .withColumn("earns_commission", earns_commission())
    )


def aggregate_by_ledger_group(
    ledger: DataFrame, closing_totals: DataFrame
) -> DataFrame:
    """Aggregate by ledger group, adding a subtotal row and discount and net rows from the closing totals.

    The ledger is filtered by line and the closing totals by contract, so the rows may not reconcile.
    """
    labels = [*LEDGER_GROUPS, "SUBTOTAL", "DISCOUNT", "NET"]
    group_totals = (
        _rename_amounts_to_totals(ledger)
        .groupBy("ledger_group")
        .agg(*_amount_aggregates())
        .withColumn("row_label", F.explode(F.array("ledger_group", F.lit("SUBTOTAL"))))
    )
    footer = closing_totals.select(
        explode_rows(
            {
                "row_label": F.lit("DISCOUNT"),
                "total_usd": -F.col("discount_usd"),
                "total_cop": -F.col("discount_cop"),
            },
            {"row_label": F.lit("NET"), "total_usd": "net_usd", "total_cop": "net_cop"},
        )
    )
    label_spine = create_literal_df(
        ledger.sparkSession,
        [{"row_label": label} for label in labels],
        "row_label string",
    )
    row_no = F.array_position(F.lit(labels), F.col("row_label")).cast("int")
    return (
        union_all([group_totals, footer, label_spine])
        .groupBy(row_no.alias("row_no"), "row_label")
        .agg(*_amount_aggregates())
    )


def get_commissionable_lines(ledger: DataFrame, vat_pct: Decimal) -> DataFrame:
    """Return the lines that make up each advisor's commission base, with VAT-inclusive amounts."""
    return ledger.filter("commissionable").select(
        month_label("handover_date").alias("month"),
        "advisor_id",
        "contract_id",
        *LINE_KEY,
        "handover_date",
        "branch_id",
        "charge_code",
        "counter_usd",
        "counter_cop",
        *alias_columns(
            with_vat_usd=add_vat("counter_usd", vat_pct),
            with_vat_cop=add_vat("counter_cop", vat_pct),
        ),
    )


def advisor_commissions(
    ledger: DataFrame, parties: DataFrame, vat_pct: Decimal
) -> DataFrame:
    """Compute each advisor's monthly commission base including VAT, and its pre-VAT share of their counter sales."""
    is_commissionable = F.col("commissionable")
    monthly = ledger.groupBy(
        month_start("handover_date").alias("month"), "advisor_id"
    ).agg(
        *alias_columns(
            contracts=F.count_distinct("contract_id"),
            counter_lines=F.count_if(F.col("counter_usd") > 0),
            sold_usd=total("counter_usd"),
            earning_usd=total(F.when(is_commissionable, F.col("counter_usd"))),
            earning_cop=total(F.when(is_commissionable, F.col("counter_cop"))),
        )
    )
    return join_party(
        monthly, parties, "advisor", "advisor_id", "month", advisor_name="party_name"
    ).select(
        month_label("month").alias("month"),
        "advisor_id",
        F.coalesce("advisor_name", F.lit(UNMAPPED_ADVISOR)).alias("advisor_name"),
        "contracts",
        "counter_lines",
        *alias_columns(
            base_usd=add_vat("earning_usd", vat_pct),
            base_cop=add_vat("earning_cop", vat_pct),
            commissionable_pct=percent("earning_usd", "sold_usd"),
        ),
    )


def _rename_amounts_to_totals(ledger: DataFrame) -> DataFrame:
    return ledger.withColumnsRenamed(
        {"amount_usd": "total_usd", "amount_cop": "total_cop"}
    )


def _amount_aggregates() -> list[Column]:
    return [
        *sum_cent_columns("counter_usd", "prepaid_usd", "total_usd"),
        *sum_peso_columns("counter_cop", "prepaid_cop", "total_cop"),
    ]
