"""Contract header preparation and enrichment with dimension attributes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.dimensions.lookups import (
    vehicle_name,
    join_handover_and_return_branches,
    join_party,
    join_reservation,
    join_vehicle,
)
from forecourt.functions.columns import is_true, alias_columns
from forecourt.functions.money import round_to_pesos, to_pesos, amount_if_usd
from forecourt.functions.numbers import rounded_ratio
from forecourt.functions.vehicle_class import class_change, class_label
from forecourt.operators.heavy_hitters import HeavyHitters
from forecourt.operators.joins import join_copartitioned

WHOLESALER = "Wholesaler"

DESCRIPTION_COLUMNS = (
    "contract_id",
    "reservation_id",
    "reservation_state",
    "branch_name",
    "return_branch_name",
    "plate",
    "vehicle",
    "reserved_class",
    "class_change",
    "campaign",
    "is_b2b",
    "partner_name",
    "agency_name",
    "channel",
    "subchannel",
    "channel_detail",
    "collection_channel",
)
RENTAL_PERIOD_COLUMNS = (
    "status",
    "branch_id",
    "advisor_id",
    "planned_handover_date",
    "planned_return_date",
    "handover_date",
    "return_date",
    "rental_days",
    "vehicle_class",
    "class_label",
    "partner_group",
    "partner_country",
    "main_payment",
    "secondary_payment",
    "rental_currency",
)


def prepare_contract_headers(rentals: DataFrame) -> DataFrame:
    """Prepare current rentals for joining to charge lines.

    The source uses 0 as the reservation id for walk-ins and as the customer id for anonymous customers. Both are
    set to null so they never match in a join. ``currency`` is renamed to avoid colliding with the line-level column.
    """
    foreign_keys = {
        name: F.when(F.col(name) > 0, F.col(name))
        for name in ("reservation_id", "customer_id")
    }
    return (
        rentals.withColumns({**foreign_keys, "channel": _max_channel_level(0)})
        .withColumnRenamed("currency", "rental_currency")
        .drop("tenant_code", "updated_at", "landed_at")
    )


def header_amount_usd(amount: Column | str) -> Column:
    """Return the header amount if the contract is in USD, otherwise null."""
    return amount_if_usd(amount, "rental_currency")


def revenue_columns() -> dict[str, Column]:
    """Return header-level revenue and daily rate expressions, in pesos at the source exchange rate and in USD."""
    return {
        "base_cop": round_to_pesos("main_local"),
        "extras_cop": round_to_pesos("secondary_local"),
        "net_cop": round_to_pesos("net_local"),
        "vat_cop": to_pesos("vat", "fx_rate"),
        "daily_rate_cop": rounded_ratio("main_local", "rental_days", places=0),
        "base_usd": header_amount_usd("net_main"),
        "net_usd": header_amount_usd("net"),
        "daily_rate_usd": header_amount_usd(
            rounded_ratio("net_main", "rental_days")
        ).cast("decimal(18,2)"),
    }


def enrich_rentals(
    headers: DataFrame, branches: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Return each rental's branch names, plate, class label and `revenue_columns`."""
    return join_handover_and_return_branches(
        join_vehicle(headers, vehicles, "plate"), branches
    ).select(
        "contract_id",
        "branch_name",
        "return_branch_name",
        "plate",
        *alias_columns(class_label=class_label("vehicle_class"), **revenue_columns()),
    )


def enrich_contracts(
    headers: DataFrame,
    reservations: DataFrame,
    vehicles: DataFrame,
    branches: DataFrame,
    parties: DataFrame,
    get_heavy_hitters: Callable[[str], HeavyHitters],
) -> DataFrame:
    """Enrich headers with reservation, vehicle, partner, agency, branch and collection channel attributes.

    `get_heavy_hitters` summarizes a rentals column and is used to identify skewed partner and agency join keys.
    """
    df = join_reservation(
        headers,
        reservations,
        reservation_state=F.concat("status", F.lit(" - "), "outcome"),
        planned_handover_date="handover_date",
        planned_return_date="return_date",
        reserved_class="vehicle_class",
        campaign="campaign",
        prepaid="prepaid",
    )
    df = join_vehicle(df, vehicles, "plate", "brand", "model_name")
    partner_columns = {
        "partner_name": "party_name",
        "partner_group": "parent_name",
        "partner_country": "country",
    }
    df = join_party(
        df,
        parties,
        "partner",
        "customer_id",
        "contract_id",
        get_heavy_hitters,
        **partner_columns,
        is_b2b=F.lit(True),
    )
    df = join_party(
        df,
        parties,
        "agency",
        "agency_id",
        "contract_id",
        get_heavy_hitters,
        agency_name="party_name",
    )
    collection_channel = (
        F.when(F.col("prepaid") == 1, "CENTRAL_PREPAY")
        .when(F.col("agency_type") == WHOLESALER, "WHOLESALER")
        .otherwise("COUNTER")
    )
    return join_handover_and_return_branches(df, branches).withColumns(
        {
            "vehicle": vehicle_name(),
            "class_label": class_label("vehicle_class"),
            "class_change": class_change("reserved_class", "vehicle_class"),
            "is_b2b": is_true("is_b2b"),
            "subchannel": _max_channel_level(1),
            "channel_detail": _max_channel_level(2),
            "collection_channel": collection_channel,
        }
    )


def build_contract_sheets(
    enriched_contracts: DataFrame, extras: DataFrame
) -> DataFrame:
    """Build one row per rental with its descriptive attributes, rental period, revenue and extras."""
    sheets = enriched_contracts.select(
        *DESCRIPTION_COLUMNS,
        *RENTAL_PERIOD_COLUMNS,
        *alias_columns(**revenue_columns()),
    )
    return join_copartitioned(sheets, extras, "contract_id")


def _max_channel_level(level: int) -> Column:
    """Return the maximum value at one level of a contract's channels. Each level is reduced independently."""
    return F.array_max(f"channels.level{level}")
