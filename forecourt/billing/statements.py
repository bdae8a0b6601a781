"""Statements: a contract's USD line items followed by its totals, as rows of one table."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.billing.documents import MAIN
from forecourt.billing.lines import LINE_KEY
from forecourt.billing.summary import is_usd
from forecourt.functions.columns import alias_columns
from forecourt.functions.money import round_to_cents
from forecourt.functions.numbers import zero_if_null, totals
from forecourt.functions.text import empty_to_null
from forecourt.operators.joins import join_copartitioned, salted_join
from forecourt.operators.ordering import with_row_numbers
from forecourt.operators.reshape import explode_rows, union_all
from forecourt.operators.reuse import shared

# Contract summary columns required by each statement type.
STATEMENT_AMOUNT_COLUMNS = (
    "gross_usd",
    "discount_usd",
    "net_usd",
    "vat_usd",
    "total_usd",
)
SPLIT_AMOUNT_COLUMNS = (
    "discount_main",
    "discount_secondary",
    "net_usd",
    "vat_usd",
    "total_usd",
)
PAYMENT_COLUMNS = ("main_payment", "secondary_payment")


def line_payment_method() -> Column:
    """Return the contract's main payment method for main-bucket lines, otherwise its secondary payment method."""
    return F.when(F.col("bucket") == MAIN, F.col("main_payment")).otherwise(
        F.col("secondary_payment")
    )


def build_statement_headers(
    billable_contracts: DataFrame, enriched_contracts: DataFrame, vat_pct: Decimal
) -> DataFrame:
    """Build one statement header per contract, with its collection channel.

    The third party and both VAT-inclusive shares are null when the counter collects the full amount.
    """

    def null_if_counter(value: Column) -> Column:
        return F.when(F.col("collection_channel") != "COUNTER", value)

    def with_standard_vat(amount_col: str) -> Column:
        return null_if_counter(
            (F.col(amount_col) * (1 + vat_pct / 100)).cast("decimal(30,4)")
        )

    third_party = F.coalesce(
        empty_to_null("partner_name"), empty_to_null("agency_name")
    )
    parties = enriched_contracts.select(
        "contract_id",
        "branch_name",
        "collection_channel",
        third_party.alias("third_party"),
    )
    return join_copartitioned(billable_contracts, parties, "contract_id").select(
        "contract_id",
        "handover_date",
        "branch_name",
        "plate",
        "collection_channel",
        *alias_columns(
            third_party=null_if_counter(F.col("third_party")),
            third_party_with_vat_usd=with_standard_vat("prepaid_usd"),
            counter_with_vat_usd=with_standard_vat("counter_usd"),
        ),
        "total_usd",
    )


def contract_statement(contracts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each contract's line items, numbered from 1, followed by gross, discount, net, VAT and total rows."""
    origin = F.when(F.col("matches_reservation") == 1, "RESERVA").otherwise("COUNTER")
    line_items = _filter_usd_lines(lines, contracts).select(
        "contract_id", *LINE_KEY, "charge_code", origin.alias("origin"), "amount_usd"
    )
    numbered_lines = with_row_numbers(
        line_items, LINE_KEY, by=["contract_id"], name="line_no"
    ).select(
        "contract_id",
        F.lit(1).alias("section"),
        "line_no",
        F.lit("LINE").alias("row_kind"),
        "charge_code",
        "origin",
        round_to_cents("amount_usd").alias("amount_usd"),
    )
    footer_amounts = {
        "GROSS": F.col("gross_usd"),
        "DISCOUNT": -F.col("discount_usd"),
        "NET": F.col("net_usd"),
        "VAT": F.col("vat_usd"),
        "TOTAL": F.col("total_usd"),
    }
    footer_rows = [
        {
            "section": F.lit(section),
            "line_no": F.lit(0),
            "row_kind": F.lit(kind),
            "amount_usd": amount,
        }
        for section, (kind, amount) in enumerate(footer_amounts.items(), start=2)
    ]
    return union_all(
        [numbered_lines, contracts.select("contract_id", explode_rows(*footer_rows))]
    )


def split_statement(contracts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each contract's line items labeled by payment split, followed by prepaid, counter and overall totals."""
    has_prepaid = F.col("prepaid_usd") > 0
    has_counter = F.col("counter_usd") > 0
    split_label = (
        F.when(has_prepaid & has_counter, "MIXTO")
        .when(has_prepaid, "PREPAGO")
        .when(has_counter, "COUNTER")
        .otherwise("-")
    )
    line_items = shared(
        _filter_usd_lines(lines, contracts).select(
            "contract_id",
            F.lit("LINE").alias("row_kind"),
            *LINE_KEY,
            "charge_code",
            *alias_columns(
                split_label=split_label,
                payment=F.coalesce(line_payment_method(), F.lit("-")),
                amount_usd=round_to_cents(zero_if_null("amount_usd")),
            ),
            "prepaid_usd",
            "counter_usd",
        )
    )
    footer_amounts = {
        "PREPAID": F.col("prepaid_usd"),
        "COUNTER": F.col("counter_usd"),
        "PREPAID_DISCOUNT": F.when(F.col("discount_main") > 0, -F.col("discount_main")),
        "COUNTER_DISCOUNT": F.when(
            F.col("discount_secondary") > 0, -F.col("discount_secondary")
        ),
        "NET": zero_if_null("net_usd"),
        "VAT": zero_if_null("vat_usd"),
        "TOTAL": zero_if_null("total_usd"),
    }
    footer_rows = [
        {"row_kind": F.lit(kind), "amount_usd": round_to_cents(amount)}
        for kind, amount in footer_amounts.items()
    ]
    footer_df = (
        line_items.groupBy("contract_id")
        .agg(*totals("prepaid_usd", "counter_usd"))
        .join(contracts.select("contract_id", *SPLIT_AMOUNT_COLUMNS), "contract_id")
        .select("contract_id", explode_rows(*footer_rows))
        .filter(F.isnotnull("amount_usd"))
    )
    return union_all([line_items.drop("prepaid_usd", "counter_usd"), footer_df])


def _filter_usd_lines(lines: DataFrame, contracts: DataFrame) -> DataFrame:
    contract_ids = contracts.select("contract_id")
    return salted_join(
        lines.filter(is_usd()),
        contract_ids,
        "contract_id",
        "left_semi",
        spread_by="serial_no",
    )
