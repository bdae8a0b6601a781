"""Charge lines in pesos at the source system's exchange rate, for contracts in any currency."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.billing.documents import ChargeDocuments
from forecourt.billing.lines import (
    COUNTER_LINE_SOURCE,
    LINE_KEY,
    RESERVATION_LINE_SOURCE,
    join_reservation_charges,
)
from forecourt.billing.statements import PAYMENT_COLUMNS, line_payment_method
from forecourt.dimensions.lookups import join_party
from forecourt.functions.charge_codes import description
from forecourt.functions.columns import alias_columns
from forecourt.functions.money import round_to_pesos
from forecourt.functions.numbers import rounded_ratio
from forecourt.operators.joins import salted_join
from forecourt.operators.reshape import union_all
from forecourt.operators.reuse import shared


def build_peso_detail(
    rental_charges: ChargeDocuments,
    reservation_charges: ChargeDocuments,
    headers: DataFrame,
    parties: DataFrame,
    vat_pct: Decimal,
) -> DataFrame:
    """Build the charge detail in pesos, with quantity, unit price, payment split, VAT, payment method and agency.

    Each amount is rounded once, at the end, so prepaid plus counter can differ from the line amount by one peso.
    """
    headers = headers.select(
        "contract_id", "reservation_id", "agency_id", "vat_pct", *PAYMENT_COLUMNS
    )
    headers = shared(
        join_party(
            headers,
            parties,
            "agency",
            "agency_id",
            "contract_id",
            third_party="party_name",
        )
    )
    live_reservation_charges = reservation_charges.live_once(
        "quantity", "amount", "amount_local"
    )
    amount_local = F.col("amount_local")

    counter_lines = join_reservation_charges(
        rental_charges, live_reservation_charges, headers, "left", "amount_local"
    ).withColumns(
        {
            "line_source": F.lit(COUNTER_LINE_SOURCE),
            "prepaid": round_to_pesos("reserved"),
            "counter": round_to_pesos(amount_local - F.col("reserved")),
        }
    )
    joined_reservations = salted_join(
        headers,
        live_reservation_charges.live_lines(),
        "reservation_id",
        "inner",
        spread_by="contract_id",
    )
    reservation_lines = joined_reservations.withColumns(
        {
            "line_source": F.lit(RESERVATION_LINE_SOURCE),
            "prepaid": round_to_pesos(amount_local),
            "counter": F.lit(0),
        }
    )
    fallback_description = F.when(
        F.isnotnull("category"), F.concat(F.lit("Unconfirmed charge "), "charge_code")
    )
    return union_all([counter_lines, reservation_lines]).select(
        "contract_id",
        "line_source",
        *LINE_KEY,
        "charge_code",
        F.coalesce(description(), fallback_description).alias("description"),
        "quantity",
        "currency",
        "amount",
        *alias_columns(
            unit_cop=rounded_ratio(amount_local, "quantity", places=0),
            amount_cop=round_to_pesos(amount_local),
            prepaid_cop="prepaid",
            counter_cop="counter",
            with_vat_cop=round_to_pesos(
                amount_local
                * (F.coalesce("vat_pct", F.lit(vat_pct)) * Decimal("0.01") + 1)
            ),
            payment=line_payment_method(),
        ),
        "third_party",
    )
