"""Billing summary with one row per contract that has active charge lines.

Base, extras and gross are aggregated from the lines. Discount, net and VAT come from the contract header
rather than the lines, so the two can disagree; the billing audit reports those mismatches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.billing.documents import MAIN, SECONDARY_BUCKET, ChargeDocuments
from forecourt.billing.headers import header_amount_usd
from forecourt.billing.lines import join_reservation_charges
from forecourt.dimensions.lookups import join_vehicle
from forecourt.functions.charge_codes import collect_extra_codes, if_base, if_extra
from forecourt.functions.columns import ColumnOrName, as_column, alias_columns
from forecourt.functions.money import USD, round_to_cents, round_to_pesos, to_pesos
from forecourt.functions.numbers import zero_if_null, total
from forecourt.functions.text import is_not_blank
from forecourt.operators.joins import join_copartitioned

SUMMARY_COLUMNS = (
    "contract_id",
    "currency",
    "branch_id",
    "advisor_id",
    "handover_date",
    "return_date",
    "rental_days",
    "vehicle_class",
    "plate",
    "base_usd",
    "extras_usd",
    "extra_codes",
    "gross_usd",
    "gross_main_usd",
    "gross_secondary_usd",
    "discount_usd",
    "net_usd",
    "vat_usd",
    "total_usd",
    "prepaid_usd",
    "counter_usd",
)
# Header columns denormalized into the stored mart so that reports don't have to join the rentals again.
PASSTHROUGH_COLUMNS = (
    "reservation_id",
    "vehicle_id",
    "customer_id",
    "channel",
    "handover_at",
    "return_at",
    "main_payment",
    "secondary_payment",
    "discount_main",
    "discount_secondary",
    "net_local",
)
# All header columns required to build the summary.
HEADER_COLUMNS = (
    "contract_id",
    "branch_id",
    "advisor_id",
    "handover_date",
    "return_date",
    "rental_days",
    "vehicle_class",
    "rental_currency",
    "discount",
    "net",
    "vat",
    *PASSTHROUGH_COLUMNS,
)


def is_usd() -> Column:
    return F.col("currency") == USD


def is_billable() -> Column:
    """Match contracts with a non-blank plate and a positive total, which excludes no-shows and placeholders."""
    return is_not_blank("plate") & (F.col("total_usd") > 0)


def contract_totals(
    rental_charges: ChargeDocuments, headers: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Build the summary without the plate or prepaid split. Avoids line-level joins and is enough for most reports."""
    return _join_headers(
        rental_charges.live_totals(*_line_aggregates(), *extra_aggregates), headers
    )


def aggregate_contract_totals(active_lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute `contract_totals` from an existing DataFrame of active rental lines."""
    return _join_headers(
        active_lines.groupBy("contract_id").agg(*_line_aggregates()), headers
    )


def peso_aggregates() -> dict[str, Column]:
    """Return base and extras aggregates at the source exchange rate, rounding each line to whole pesos first."""
    amount = round_to_pesos("amount_local")
    return {
        "base_cop": round_to_pesos(F.sum(if_base(amount))),
        "extras_cop": round_to_pesos(F.sum(if_extra(amount))),
    }


def contract_summary(
    split_lines: DataFrame, headers: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Build the full summary from active rental lines split into prepaid and counter amounts.

    The main payer's discount is subtracted from the prepaid amount, the secondary payer's from the counter amount.
    """
    line_totals = split_lines.groupBy("contract_id").agg(
        *_line_aggregates(),
        *alias_columns(
            prepaid_usd=total("prepaid_usd"), counter_usd=total("counter_usd")
        ),
    )
    discounted = _join_headers(line_totals, headers).withColumns(
        {
            "prepaid_usd": round_to_cents(
                F.col("prepaid_usd") - zero_if_null(header_amount_usd("discount_main"))
            ),
            "counter_usd": round_to_cents(
                F.col("counter_usd")
                - zero_if_null(header_amount_usd("discount_secondary"))
            ),
        }
    )
    return join_vehicle(discounted, vehicles, "plate").select(
        *SUMMARY_COLUMNS, *PASSTHROUGH_COLUMNS
    )


def build_local_currency_summary(
    rental_charges: ChargeDocuments,
    reservation_charges: ChargeDocuments,
    headers: DataFrame,
) -> DataFrame:
    """Compute totals and payer splits in pesos at the source exchange rate, for contracts in any currency.

    Each line is rounded to whole pesos before aggregation.
    """
    join_keys = headers.select("contract_id", "reservation_id")
    lines = join_reservation_charges(
        rental_charges, reservation_charges, join_keys, "left", "amount_local"
    )
    amount = round_to_pesos("amount_local")
    line_totals = lines.groupBy("contract_id").agg(
        *alias_columns(
            **peso_aggregates(),
            gross_cop=round_to_pesos(F.sum(amount)),
            prepaid=total(round_to_pesos("reserved")),
            counter=total(round_to_pesos(F.col("amount_local") - F.col("reserved"))),
            main=total(_amount_if_bucket(MAIN, amount)),
            secondary=total(_amount_if_bucket(SECONDARY_BUCKET, amount)),
        )
    )
    net = round_to_pesos("net_local")
    vat = to_pesos("vat", "fx_rate")
    main_discount = zero_if_null(to_pesos("discount_main", "fx_rate"))
    secondary_discount = zero_if_null(to_pesos("discount_secondary", "fx_rate"))
    headers = headers.withColumn(
        "discount_cop", round_to_pesos(zero_if_null("discount_local"))
    )
    return join_copartitioned(line_totals, headers, "contract_id").select(
        "contract_id",
        "base_cop",
        "extras_cop",
        "gross_cop",
        "discount_cop",
        *alias_columns(
            net_cop=net,
            vat_cop=vat,
            total_cop=round_to_pesos(net + vat),
            prepaid_cop=round_to_pesos(F.col("prepaid") - main_discount),
            counter_cop=round_to_pesos(F.col("counter") - secondary_discount),
            paid_main_cop=round_to_pesos(F.col("main") - main_discount),
            paid_secondary_cop=round_to_pesos(F.col("secondary") - secondary_discount),
        ),
    )


def _amount_if_bucket(bucket: str, amount: ColumnOrName) -> Column:
    return F.when(F.col("bucket") == bucket, as_column(amount))


def _line_aggregates() -> list[Column]:
    return alias_columns(
        currency=F.max("currency"),
        base_usd=F.sum(if_base("amount_usd")),
        extras_usd=F.sum(if_extra("amount_usd")),
        extra_codes=collect_extra_codes(),
        gross_usd=F.sum("amount_usd"),
        gross_main_usd=F.sum(_amount_if_bucket(MAIN, "amount_usd")),
        gross_secondary_usd=F.sum(_amount_if_bucket(SECONDARY_BUCKET, "amount_usd")),
    )


def _join_headers(line_totals: DataFrame, headers: DataFrame) -> DataFrame:
    amounts = {
        "discount_usd": zero_if_null("discount"),
        "net_usd": F.col("net"),
        "vat_usd": F.col("vat"),
        "total_usd": F.col("net") + F.col("vat"),
    }
    headers_usd = headers.withColumns(
        {
            name: round_to_cents(header_amount_usd(amount))
            for name, amount in amounts.items()
        }
    )
    return join_copartitioned(line_totals, headers_usd, "contract_id")
