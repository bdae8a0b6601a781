"""Check report output against hand-calculated values for a small sample dataset.

Contract 1 is in USD. Its base charge is 300, of which 200 was reserved in advance. It also has a child seat
of 40 added at the counter and a discount of 20. Contract 2 is in COP. The official exchange rate is 4,000
and the source system's rate is 4,100.
"""

from datetime import date, datetime

import pytest
from pytest import approx

from forecourt.billing import queries as billing
from forecourt.commercial import queries as commercial
from forecourt.fleet import queries as fleet
from forecourt.functions.dates import Period
from forecourt.invoicing.queries import invoice_history
from forecourt.quality import queries as quality
from forecourt.scorecard import queries as scorecard
from forecourt.selection import Selection
from tests.support.compare import to_decimals, get_single_row, values
from tests.support.tables import make_fx_record, write_extracts

AUGUST_SELECTION = Selection(Period(date(2026, 8, 1), date(2026, 8, 10)))


def line(position: int, code: str, amount: str, amount_local: str, **overrides) -> dict:
    return {
        "line_pos": position,
        "charge_code": code,
        "amount": amount,
        "amount_local": amount_local,
        "quantity": 1,
    } | overrides


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    booking = {
        "branch_id": 5,
        "return_branch_id": 5,
        "handover_date": "2026-08-03",
        "vehicle_class": "CFAR",
    }
    payments = {
        "main_payment": "VOUCHER",
        "secondary_payment": "CARD",
        "agency_id": 7,
        "agency_type": "Wholesaler",
    }
    usd_totals = {
        "net": "320",
        "vat": "60.80",
        "discount": "20",
        "discount_main": "20",
        "net_local": "1312000",
    }
    usd_rental = {
        "contract_id": 1,
        "reservation_id": 8,
        "vehicle_id": 3,
        "return_date": "2026-08-05",
        "rental_days": 2,
    }
    cop_rental = {
        "contract_id": 2,
        "reservation_id": 9,
        "vehicle_id": 4,
        "return_date": "2026-08-03",
        "rental_days": 1,
    }
    vehicle = {"branch_id": 5, "in_date": "2026-08-01", "on_rent": 0}
    incident = {"log_kind": "incident", "status": "ABIERTO"}
    return write_extracts(
        tmp_path_factory.mktemp("worked"),
        branches=[
            {"branch_id": 5, "branch_name": "Port", "branch_kind": "Airport"},
            {"branch_id": 6},
        ],
        parties=[{"party_id": 7, "party_kind": "agency", "party_name": "Sun Tours"}],
        fx_feed=[make_fx_record(1, "4000", "2026-08-03")],
        vehicles=[
            vehicle | {"vehicle_id": 3, "plate": "AB1", "category": "SUV", "ready": 1},
            vehicle | {"vehicle_id": 4, "plate": "AB2"},
        ],
        rentals=[
            booking | usd_rental | payments | usd_totals | {"fx_rate": "4100"},
            booking
            | cop_rental
            | payments
            | {"currency": "COP", "vat_pct": "5", "net_local": "100001"},
        ],
        rental_charges=[
            line(1, "T", "300", "1230000", contract_id=1),
            line(2, "CS", "40", "164000", contract_id=1, bucket="S"),
            line(
                1,
                "T",
                "100000.50",
                "100000.5",
                contract_id=2,
                currency="COP",
                quantity=3,
            ),
        ],
        reservations=[
            booking | {"reservation_id": 8, "status": "Processed", "outcome": "served"},
            booking
            | {
                "reservation_id": 10,
                "status": "Cancelled",
                "outcome": "operator_cancel",
                "cancelled": 1,
            },
            booking
            | {"reservation_id": 11, "outcome": "served", "vehicle_class": "cfar"},
            booking
            | {"reservation_id": 12, "outcome": "no_show", "vehicle_class": "FVAD"},
        ],
        reservation_charges=[
            line(1, "T", "200", "820000", reservation_id=8),
            line(
                1,
                "T",
                "60000.40",
                "60000.4",
                reservation_id=9,
                currency="COP",
                quantity=0,
            ),
        ],
        invoices=[
            {
                "invoice_id": 1,
                "contract_id": 1,
                "total": "1561280",
                "prepaid_amount": "0",
            }
        ],
        ops_logs=[
            incident
            | {"entry_id": 1, "branch_id": 5, "vehicle_id": 3, "cost_local": "1000"},
            {
                "entry_id": 2,
                "log_kind": "transfer",
                "vehicle_id": 3,
                "cost_local": "500",
            },
            incident | {"entry_id": 3, "branch_id": 99},
        ],
    )


def test_split_statement(spark, folder):
    assert values(
        billing.split_statement(spark, folder),
        "row_kind",
        "split_label",
        "payment",
        "amount_usd",
    ) == [
        ("COUNTER", None, None, 140),
        ("LINE", "COUNTER", "CARD", 40),
        ("LINE", "MIXTO", "VOUCHER", 300),
        ("NET", None, None, 320),
        ("PREPAID", None, None, 200),
        ("PREPAID_DISCOUNT", None, None, -20),
        ("TOTAL", None, None, *to_decimals("380.80")),
        ("VAT", None, None, *to_decimals("60.80")),
    ]


def test_wholesaler_collects_prepaid_amount_net_of_discount(spark, folder):
    ((*_, channel, party, party_amount, counter_amount, total),) = values(
        billing.third_party_collection(spark, folder)
    )
    assert (channel, party, party_amount, counter_amount, total) == (
        "WHOLESALER",
        "Sun Tours",
        *to_decimals("214.2", "166.6", "380.8"),
    )


def test_cop_contract_charge_detail_and_summary(spark, folder):
    detail_df = billing.charge_detail_local(spark, folder).filter("contract_id = 2")
    assert values(
        detail_df,
        "line_source",
        "unit_cop",
        "amount_cop",
        "prepaid_cop",
        "counter_cop",
        "with_vat_cop",
    ) == [
        ("RENTAL_COUNTER", 33_334, 100_001, 60_000, 40_000, 105_001),
        ("RESERVA_ONLINE", None, 60_000, 60_000, 0, 63_000),
    ]
    assert (
        values(detail_df, "description", "payment", "third_party")
        == [("Time and mileage", "VOUCHER", "Sun Tours")] * 2
    )
    summary_df = billing.contract_summary_local(spark, folder)
    summary_rows = values(
        summary_df, "gross_cop", "prepaid_cop", "counter_cop", "vat_cop"
    )
    assert summary_rows == [
        (100_001, 60_000, 40_000, None),
        (1_394_000, 738_000, 574_000, 249_280),
    ]


def test_contract_extras(spark, folder):
    extras = get_single_row(
        billing.contract_extras(spark, folder).filter("contract_id = 1")
    )
    assert (
        extras["counter_codes"],
        extras["counter_categories"],
        extras["counter_cop"],
    ) == ("CS", "EXTRA", 164_000)
    assert (
        extras["reserved_codes"],
        extras["reserved_lines"],
        extras["reserved_cop"],
    ) == ("T", 1, 820_000)


def test_charges_by_bucket(spark, folder):
    rows = values(
        commercial.charges_by_bucket(spark, folder),
        "row_no",
        "counter_usd",
        "total_usd",
        "total_cop",
    )
    assert [row[1:] for row in rows] == [
        (100, 300, 1_200_000),
        (0, 0, 0),
        (40, 40, 160_000),
        (0, 0, 0),
        (140, 340, 1_360_000),
        (0, -20, -80_000),
        (0, 320, 1_280_000),
    ]


def test_peso_revenue_at_official_and_source_rates(spark, folder):
    metrics = (
        1,
        1_200_000,
        160_000,
        1_280_000,
        approx(100 * 40 / 340),
        1_360_000,
        1_230_000,
        164_000,
        1_312_000,
    )
    expected = [
        ("all", None, *metrics),
        ("branch", "5", *metrics),
        ("class", "CFAR", *metrics),
    ]
    assert values(commercial.peso_revenue_report(spark, folder)) == expected


def test_invoice_history_reports_gap_between_source_and_official_rates(spark, folder):
    assert values(
        invoice_history(spark, folder), "difference", "implied_rate", "rate_gap"
    ) == [(38_080, 4100, 100)]


def test_scorecard_for_selected_period(spark, folder):
    """Both vehicles are on rent on the 3rd, and one on the 4th and 5th. Ten days count as a third of a month."""
    scorecard_df = scorecard.balanced_scorecard(spark, folder, AUGUST_SELECTION).filter(
        "branch_id = 5"
    )
    assert {
        kpi: tuple(result)
        for kpi, *result in values(scorecard_df, "kpi", "value", "light")
    } == {
        "served_pct": (25, "red"),
        "lost_pct": (25, "red"),
        "cancel_pct": (50, "red"),
        "utilization_pct": (approx(400 / 6), "red"),
        "sold_out_days": (3, "green"),
        "underused_days": (6, "green"),
        "ticket": (747_000.25, None),
        "yield_local": (approx(1_494_000.5 / 6), None),
        "growth_pct": (None, "gray"),
    }
    capacity_df = scorecard.scorecard_capacity(spark, folder, AUGUST_SELECTION)
    assert values(capacity_df, "days_back", "data_days") == [(9, 0), (9, 3), (9, 3)]
    next_year_selection = Selection(
        Period(date(2027, 8, 1), date(2027, 8, 10)), branches=[5]
    )
    value_df = scorecard.scorecard_value(spark, folder, next_year_selection)
    assert values(value_df, "prior_yield") == [(approx(1_494_000.5 / 6),)] * 2


def test_home_overview_counts_unknown_branch_for_admin_only(spark, folder):
    rows = values(
        scorecard.home_overview(spark, folder),
        "viewer",
        "branch_id",
        "occupancy_pct",
        "open_incidents",
    )
    expected_occupancy = approx((100 + 50 + 50) / 3)
    assert rows[:3] == [
        ("ADMIN", None, expected_occupancy, 2),
        ("ADMIN", 5, expected_occupancy, 1),
        ("ADMIN", 6, 0, 0),
    ]
    assert rows[3:] == [
        ("AIRPORT", None, expected_occupancy, 1),
        ("AIRPORT", 5, expected_occupancy, 1),
    ]
    assert scorecard.home_overview(
        spark, folder, Selection(allowed_branches=[])
    ).isEmpty()


def test_segments_include_all_vehicles_but_only_usd_revenue(spark, folder):
    kpis = get_single_row(fleet.segment_kpis(spark, folder))
    assert [
        kpis[name] for name in ("fleet", "rentals", "base_per_day", "net_per_vehicle")
    ] == [2, 1, 150, 160]
    assert kpis["lost_reservations"] == 1
    assert values(
        fleet.segment_yield(spark, folder), "fleet_days", "occupancy_pct"
    ) == [(306, approx(200 / 306))]


def test_heatmaps_keep_all_vehicle_classes_including_case_variants(spark, folder):
    served_df = fleet.segment_heatmaps(spark, folder).filter("figure = 'served_pct'")
    assert values(served_df, "vehicle_class", "value") == [
        ("CFAR", 50),
        ("FVAD", 0),
        ("cfar", 100),
    ]
    assert values(fleet.fleet_matrices(spark, folder)) == [
        ("CLASS_BY_YEAR", "CFAR", "2026", 2),
        ("FREE_BY_BRANCH", "Port", "(sin grupo)", 0),
        ("FREE_BY_BRANCH", "Port", "SUV", 1),
    ]


def test_vehicle_lifetime_costs(spark, folder):
    lifetime_row = values(fleet.vehicle_lifetime_costs(spark, folder))[0]
    assert lifetime_row == (
        3,
        "AB1",
        15,
        1,
        3,
        1_312_000,
        1000,
        500,
        1_310_500,
        100,
        20,
    )


def test_billing_audit_has_one_cent_tolerance(spark, extracts):
    totals = {
        1: ("99.99", "19.01"),
        2: ("99.98", "19"),
        3: ("100", "19.02"),
        4: ("100", None),
        6: ("1", "0.19"),
    }
    folder = extracts(
        rentals=[
            {"contract_id": contract_id, "net": net, "vat": vat}
            for contract_id, (net, vat) in totals.items()
        ],
        rental_charges=[
            line(1, "T", "100", "1", contract_id=contract_id)
            for contract_id in range(1, 6)
        ],
    )
    assert values(
        quality.billing_integrity_audit(spark, folder),
        "contract_id",
        "finding",
        "net_gap",
        "vat_gap",
    ) == [
        (2, "NET_MISMATCH", *to_decimals("0.02", "0")),
        (3, "VAT_MISMATCH", *to_decimals("0", "0.02")),
        (4, "NO_TOTAL", 0, None),
        (5, "NO_HEADER", None, None),
        (6, "NO_LINES", -1, 0),
    ]


def test_late_rows_behind_watermark_leave_contract_stale_or_absent(spark, extracts):
    def noon_on(day: int) -> datetime:
        return datetime(2026, 8, day, 12)

    versions = [(1, 1, 1), (2, 5, 5), (1, 3, 7), (3, 5, 7), (4, 6, 7)]
    rentals = [
        {
            "contract_id": id_,
            "updated_at": noon_on(updated),
            "landed_at": noon_on(landed),
        }
        for id_, updated, landed in versions
    ]
    audit_df = quality.late_row_audit(spark, extracts(rentals=rentals))
    assert values(audit_df, "contract_id", "mark", "damage", "mirrored_updated_at") == [
        (1, noon_on(5), "STALE", noon_on(1)),
        (3, noon_on(5), "ABSENT", None),
    ]
