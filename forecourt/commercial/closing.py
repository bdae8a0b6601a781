"""Billable contract report, closing totals, contract search and report filter values."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.dimensions.lookups import join_branch, join_party
from forecourt.exchange.rates import join_rate, join_rate_or_latest
from forecourt.functions.columns import alias_columns
from forecourt.functions.money import (
    sum_cent_columns,
    round_to_pesos,
    to_pesos,
    add_vat,
)
from forecourt.functions.numbers import zero_if_null, safe_divide, total
from forecourt.functions.text import empty_to_null
from forecourt.operators.ordering import top_n_per_group
from forecourt.operators.reshape import explode_rows


def contract_report(
    billable_contracts: DataFrame,
    branches: DataFrame,
    parties: DataFrame,
    daily_rates: DataFrame,
    vat_pct: Decimal,
) -> DataFrame:
    """List billable contracts in pesos at the official exchange rate for their handover date, newest first."""
    enriched = join_party(
        billable_contracts,
        parties,
        "partner",
        "customer_id",
        "contract_id",
        partner_name="party_name",
    )
    enriched = join_rate_or_latest(
        join_branch(enriched, branches, branch_name="branch_name"), daily_rates
    )
    measures = ("base", "extras", "discount", "net", "vat", "total")
    return enriched.select(
        "contract_id",
        "handover_date",
        empty_to_null("branch_name").alias("branch_name"),
        "plate",
        empty_to_null("partner_name").alias("partner_name"),
        "extra_codes",
        "rate",
        *[
            to_pesos(zero_if_null(f"{measure}_usd")).alias(f"{measure}_cop")
            for measure in measures
        ],
        add_vat(to_pesos("prepaid_usd"), vat_pct).alias("prepaid_with_vat_cop"),
        add_vat(to_pesos("counter_usd"), vat_pct).alias("counter_with_vat_cop"),
    ).orderBy(F.desc("handover_date"), "contract_id")


def closing_totals(billable_contracts: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Aggregate totals by branch and handover date. Peso totals are zero for dates without an official rate."""
    measures = ("gross", "discount", "net", "vat", "total")
    return (
        join_rate(billable_contracts, daily_rates)
        .groupBy("branch_id", "handover_date")
        .agg(
            F.count("*").alias("contracts"),
            *sum_cent_columns(*[f"{measure}_usd" for measure in measures]),
            *[
                round_to_pesos(total(to_pesos(f"{measure}_usd"))).alias(
                    f"{measure}_cop"
                )
                for measure in measures
            ],
        )
        .withColumn("ticket_usd", safe_divide("net_usd", "contracts"))
    )


def search_contracts(
    billable_contracts: DataFrame, digits: str, limit: int
) -> DataFrame:
    """Return the most recent contracts whose ID contains ``digits``."""
    matches = billable_contracts.filter(
        F.col("contract_id").cast("string").contains(digits)
    )
    return top_n_per_group(
        matches, [F.desc("handover_date"), "contract_id"], limit
    ).select(
        "contract_id", "place", "branch_id", "handover_date", "channel", "total_usd"
    )


def get_filter_domains(contracts: DataFrame) -> DataFrame:
    """Return the distinct values of each report filter, with contract counts and handover date ranges."""
    dimensions = {
        "branch": F.col("branch_id").cast("string"),
        "class": F.col("vehicle_class"),
        "channel": F.col("channel"),
        "year": F.lpad(F.year("handover_date").cast("string"), 4, "0"),
    }
    dimension_values = explode_rows(
        *[
            {"dimension": F.lit(name), "value": value}
            for name, value in dimensions.items()
        ]
    )
    return (
        contracts.select("handover_date", dimension_values)
        .filter(F.isnotnull("value"))
        .groupBy("dimension", "value")
        .agg(
            *alias_columns(
                contracts=F.count("*"),
                first_day=F.min("handover_date"),
                last_day=F.max("handover_date"),
            )
        )
    )
