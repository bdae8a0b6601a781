"""Live charge lines and their split into amounts prepaid at booking and amounts due at the counter."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.billing.documents import (
    MAIN,
    SECONDARY_BUCKET,
    ChargeDocuments,
    bucket_code_key,
)
from forecourt.billing.headers import WHOLESALER
from forecourt.functions.charge_codes import OTHER, UNCONFIRMED_CODES, description
from forecourt.functions.columns import is_true, alias_columns
from forecourt.functions.money import (
    round_to_cents,
    round_to_pesos,
    amount_if_usd,
    add_vat,
)
from forecourt.functions.numbers import zero_if_null
from forecourt.functions.text import concat_distinct
from forecourt.operators.joins import join_copartitioned, salted_join
from forecourt.operators.reshape import union_all
from forecourt.operators.reuse import shared

COUNTER_LINE_SOURCE = "RENTAL_COUNTER"
RESERVATION_LINE_SOURCE = "RESERVA_ONLINE"
LINE_KEY = ("bucket", "line_pos", "serial_no")
DETAIL_COLUMNS = (
    "contract_id",
    "line_source",
    *LINE_KEY,
    "charge_code",
    "category",
    "currency",
    "amount_usd",
    "prepaid_usd",
    "counter_usd",
    "with_vat_usd",
    "matches_reservation",
    "origin",
    "payer",
)
# Header columns denormalized into the stored charge detail, so reports scan only the lines in their period.
FILTER_COLUMNS = ("handover_date", "branch_id")
# Header columns required by the charge detail, and split-line columns required by statements and the ledger.
HEADER_COLUMNS = (
    "contract_id",
    "reservation_id",
    "agency_type",
    "vat_pct",
    *FILTER_COLUMNS,
)
SPLIT_COLUMNS = tuple(
    name
    for name in DETAIL_COLUMNS
    if name not in ("line_source", "with_vat_usd", "origin", "payer")
)


def live_charges(
    rental_charges: ChargeDocuments, reservation_charges: ChargeDocuments
) -> DataFrame:
    """Union the live rental and reservation lines, with decoded charge codes."""

    def select_live_lines(document_kind: str, charges: ChargeDocuments) -> DataFrame:
        is_confirmed = F.when(
            F.isnotnull("category"), ~F.col("charge_code").isin(*UNCONFIRMED_CODES)
        )
        return charges.live_lines().select(
            *alias_columns(
                document_kind=F.lit(document_kind), document_id=charges.document
            ),
            *LINE_KEY,
            "revision",
            "charge_code",
            "category",
            is_confirmed.alias("confirmed"),
            "quantity",
            "currency",
            "amount",
            "amount_usd",
            round_to_pesos("amount_local").alias("amount_cop"),
        )

    return select_live_lines("RENTAL", rental_charges).unionByName(
        select_live_lines("RESERVATION", reservation_charges)
    )


def join_reservation_charges(
    rental_charges: ChargeDocuments,
    reservation_charges: ChargeDocuments,
    headers: DataFrame,
    how: str,
    amount_col: str = "amount",
) -> DataFrame:
    """Join live rental lines to their headers and to the matching reservation amounts.

    ``reserved`` is the reservation's total `amount_col` for the line's bucket and charge code. Every matching line
    gets the full total, so the remaining counter amount can be negative. ``matches_reservation`` is 1 if the code
    was reserved in any bucket, 0 if not, and null without a reservation. A left join keeps lines that
    have no header.

    Reservation totals are attached to each header as one small map column, so the lines are joined
    once instead of three times.
    """
    # Force a sort-merge join to prevent a broadcast: the maps are far larger in memory than their file sizes suggest.
    reservation_totals = reservation_charges.live_sums_by_code(
        amount_col, "booked"
    ).hint("merge")
    lines = rental_charges.live_lines_of(
        salted_join(
            headers, reservation_totals, "reservation_id", spread_by="contract_id"
        ),
        how,
    )
    is_code_reserved = is_true(
        F.array_contains(F.map_keys("booked")["charge_code"], F.col("charge_code"))
    )
    return lines.withColumns(
        {
            "reserved": zero_if_null(F.try_element_at("booked", bucket_code_key())),
            "matches_reservation": F.when(
                F.isnotnull("reservation_id"), is_code_reserved.cast("int")
            ),
        }
    ).drop("booked")


def add_usd_payment_split(joined_lines: DataFrame) -> DataFrame:
    """Add ``prepaid_usd`` and ``counter_usd`` to the result of `join_reservation_charges`."""
    return joined_lines.withColumns(
        {
            "prepaid_usd": round_to_cents(amount_if_usd("reserved")),
            "counter_usd": round_to_cents(F.col("amount_usd") - F.col("reserved")),
        }
    )


def charge_detail(
    rental_charges: ChargeDocuments,
    reservation_charges: ChargeDocuments,
    headers: DataFrame,
    vat_pct: Decimal,
) -> DataFrame:
    """Return each contract's live rental and reservation lines with their payment split, origin and payer."""
    headers = shared(headers.select(*HEADER_COLUMNS))
    reservation_charges = reservation_charges.live_once("amount")
    is_main = F.col("bucket") == MAIN
    joined_lines = join_reservation_charges(
        rental_charges, reservation_charges, headers, "left"
    )
    counter_lines = add_usd_payment_split(joined_lines).withColumns(
        {
            "line_source": F.lit(COUNTER_LINE_SOURCE),
            "origin": F.when(
                F.col("matches_reservation") == 1, "COUNTER_CON_RESERVA"
            ).otherwise("COUNTER_AGREGADO"),
            "payer": F.when(is_main & (F.col("agency_type") == WHOLESALER), "TERCERO")
            .when(is_main, "MAIN")
            .otherwise("COUNTER"),
        }
    )
    joined_reservations = salted_join(
        headers,
        reservation_charges.live_lines(),
        "reservation_id",
        "inner",
        spread_by="contract_id",
    )
    reservation_lines = joined_reservations.withColumns(
        {
            "line_source": F.lit(RESERVATION_LINE_SOURCE),
            "prepaid_usd": round_to_cents("amount_usd"),
            "counter_usd": round_to_cents(amount_if_usd(F.lit(0))),
            "matches_reservation": F.lit(1),
            "origin": F.lit("RESERVA"),
            "payer": F.lit("RESERVA"),
        }
    )
    vat_columns = {
        "with_vat_usd": add_vat("amount_usd", F.coalesce("vat_pct", F.lit(vat_pct)))
    }
    return union_all(
        df.withColumns(vat_columns).select(*DETAIL_COLUMNS, *FILTER_COLUMNS)
        for df in (counter_lines, reservation_lines)
    )


def contract_extras(
    rental_charges: ChargeDocuments,
    reservation_charges: ChargeDocuments,
    headers: DataFrame,
) -> DataFrame:
    """Summarize each rental's live secondary-payer lines and its reservation's charges across all revisions."""
    counter_totals = rental_charges.live_totals(
        *_extras_aggregates("counter", F.col("bucket") == SECONDARY_BUCKET)
    )
    all_revision_lines = reservation_charges.current_lines()
    reservation_totals = all_revision_lines.groupBy("reservation_id").agg(
        *_extras_aggregates("reserved", F.lit(True))
    )
    contracts = join_copartitioned(
        headers.select("contract_id", "reservation_id"), counter_totals, "contract_id"
    )
    extras = salted_join(
        contracts, reservation_totals, "reservation_id", spread_by="contract_id"
    )
    return extras.drop("reservation_id").fillna(0, ["counter_lines", "reserved_lines"])


def _extras_aggregates(prefix: str, condition: Column) -> list[Column]:
    return [
        F.count_if(condition).alias(f"{prefix}_lines"),
        concat_distinct(F.when(condition, F.col("charge_code")), ", ").alias(
            f"{prefix}_codes"
        ),
        concat_distinct(F.when(condition, description()), "; ").alias(
            f"{prefix}_descriptions"
        ),
        concat_distinct(
            F.when(condition, F.coalesce("category", F.lit(OTHER))), ","
        ).alias(f"{prefix}_categories"),
        round_to_pesos(F.sum(F.when(condition, F.col("amount_local")))).alias(
            f"{prefix}_cop"
        ),
    ]
