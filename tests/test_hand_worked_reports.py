"""Test reports and jobs on small datasets against manually calculated results."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pytest import approx

from forecourt.commercial import queries as commercial
from forecourt.demand.queries import annual_demand
from forecourt.dimensions.queries import rate_plan_at_booking
from forecourt.exchange.queries import fx_as_of_capture
from forecourt.fleet import queries as fleet
from forecourt.operations.queries import missing_document_followup, ops_log_breakdown
from forecourt.scorecard.queries import period_branch_kpis
from forecourt.settings import DEFAULT_SETTINGS
from tests.support.compare import to_decimals, values
from tests.support.tables import list_data_files, make_fx_record, write_extracts


def august(day: int) -> date:
    return date(2026, 8, day)


def rows(columns: str, *records: tuple, **common_fields) -> list[dict]:
    return [dict(zip(columns.split(), row)) | common_fields for row in records]


@pytest.fixture(scope="module")
def business(spark, tmp_path_factory) -> str:
    """Write extracts with three USD contracts at branch 1 (the first one revised) and one COP contract at branch 2."""
    return write_extracts(
        tmp_path_factory.mktemp("business"),
        branches=rows("branch_id branch_name", (1, "North"), (2, "South"), (3, "Idle")),
        vehicles=rows(
            "vehicle_id branch_id on_rent vehicle_class in_date",
            (1, 1, 1, "EDMR", august(6)),
            (2, 1, 0, "EDMR", date(2026, 1, 1)),
        ),
        rentals=rows(
            "contract_id branch_id vehicle_id advisor_id reservation_id vehicle_class handover_date return_date "
            "rental_days net discount currency",
            (1, 1, 1, 8, 1, "EDMR", august(10), august(11), 2, "90", "10", "USD"),
            (2, 1, 2, 8, 0, "EDMR", august(11), august(11), 1, "30", None, "USD"),
            (3, 1, 9, 9, 3, "CFAR", august(1), august(2), 4, "40", None, "USD"),
            (4, 2, 9, 9, 0, "EDMR", august(12), august(12), 5, "9000", None, "COP"),
        ),
        rental_charges=rows(
            "contract_id revision line_pos charge_code amount amount_local currency",
            (1, 0, 1, "T", "500", "50", "USD"),
            (1, 1, 1, "T", "80", "8", "USD"),
            (1, 1, 2, "BF", "20", "2", "USD"),
            (2, 0, 1, "T", "25", "3", "USD"),
            (2, 0, 2, "ZZ", "5", None, "USD"),
            (3, 0, 1, "LD", "20", "4", "USD"),
            (3, 0, 2, "T", "15", None, "USD"),
            (4, 0, 1, "T", "9000", "9000", "COP"),
        ),
        reservations=rows("reservation_id vehicle_class", (1, "MBMN"), (3, "CFAR")),
        fx_feed=[
            make_fx_record(1, "10", "2026-08-10"),
            make_fx_record(2, "2.5", "2026-08-13"),
        ],
    )


def test_advisor_revenue_ranks_by_net_usd(spark, business):
    assert values(commercial.advisor_revenue(spark, business)) == [
        (8, 1, 2, 120, 60, 105, 20, 10, 3, 16, 75),
        (9, 2, 1, 40, 40, 15, 20, 0, 4, approx(100 * 20 / 35), 100),
    ]


def test_revenue_by_category_falls_back_to_latest_fx_rate_and_rounds_per_line(
    spark, business
):
    assert values(commercial.revenue_by_category(spark, business)) == [
        ("COBERTURA", 2, 2, 40, 200 + 50),
        ("TARIFA", 3, 3, 120, 800 + 63 + 38),
    ]


def test_top_charge_codes_breaks_ties_alphabetically_and_excludes_unknown_codes(
    spark, business
):
    assert values(
        commercial.top_charge_codes(spark, business),
        "place",
        "charge_code",
        "amount_usd",
        "share_pct",
    ) == [
        (1, "T", 120, 75),
        (2, "BF", 20, 12.5),
        (3, "LD", 20, 12.5),
    ]


def test_class_distribution_excludes_walk_ins_from_class_change_rate(spark, business):
    assert values(commercial.class_distribution(spark, business)) == [
        ("CFAR", 1, 40, 40, 4, 0, 0, 0),
        ("EDMR", 2, 120, 60, 1.5, 1, 1, 100),
    ]


def test_branch_ranking_reports_revenue_for_all_revisions_and_live_lines(
    spark, business
):
    assert values(fleet.branch_ranking(spark, business)) == [
        (1, "North", 3, 67, 17, 2, 1, 50),
        (2, "South", 1, 9000, 9000, 0, 0, 0),
        (3, "Idle", 0, 0, 0, 0, 0, 0),
    ]


def test_monthly_utilization_divides_by_fleet_wide_class_days_to_date(spark, business):
    assert values(fleet.monthly_utilization(spark, business)) == [
        ("2026-08", 1, "CFAR", 1, 4, None, None, None),
        ("2026-08", 1, "EDMR", 2, 3, 2, 10 + 15, 12),
        ("2026-08", 2, "EDMR", 1, 5, 2, 10 + 15, 20),
    ]


def test_weekly_kpis_average_over_active_days(spark, business):
    assert values(period_branch_kpis(spark, business).filter("days_back = 7")) == [
        (7, 1, 2, 2, 2, 0, 63, 31.5, 75, 0.5, 0.5, 0),
        (7, 2, 1, 1, 1, 0, 9000, 9000, 0, 0, 0, 0),
        (7, 3, 3, 0, 0, 0, 0, None, 0, None, None, None),
    ]


def test_invoice_captured_before_5am_utc_uses_previous_day_fx_rate(spark, extracts):
    capture_times = [
        datetime(2026, 8, 10, 4, 59),
        datetime(2026, 8, 13, 4, 59),
        datetime(2026, 8, 13, 5),
    ]
    feed = [
        make_fx_record(1, "10", "2026-08-10"),
        make_fx_record(2, "20", "2026-08-13"),
    ]
    source_dir = extracts(
        invoices=rows("invoice_id captured_at", *enumerate(capture_times)), fx_feed=feed
    )
    assert values(fx_as_of_capture(spark, source_dir)) == [
        (0, august(9), None, None),
        (1, august(12), august(10), 10),
        (2, august(13), august(13), 20),
    ]


def test_rate_plan_at_booking_matches_new_version_at_boundary_and_none_in_gap(
    spark, extracts
):
    january, march, may, june, july = (
        datetime(2026, month, 1) for month in (1, 3, 5, 6, 7)
    )
    versions = (
        (january, march, "winter"),
        (march, may, "spring"),
        (june, None, "summer"),
        (july, None, "sale"),
    )
    source_dir = extracts(
        rate_plans=rows("valid_from next_from plan_name", *versions, rate_plan="STD"),
        reservations=rows(
            "reservation_id booked_at", (1, march), (2, may), (3, july), rate_plan="STD"
        ),
    )
    actual = values(
        rate_plan_at_booking(spark, source_dir), "reservation_id", "plan_name"
    )
    assert actual == [(1, "spring"), (3, "sale"), (3, "summer")]


def test_annual_demand_counts_only_finished_reservations(spark, extracts):
    outcomes = enumerate(["served", "served", "no_show", "Served", "open"])
    source_dir = extracts(
        reservations=rows("reservation_id outcome", *outcomes, handover_date=august(1))
    )
    assert values(annual_demand(spark, source_dir)) == [
        (2026, 3, 2, 0, 1, 0, *to_decimals("66.67", "0", "33.33", "0", "33.33"))
    ]


def test_ops_log_breakdown_classifies_status_and_severity_per_log_kind(spark, extracts):
    entries = rows(
        "entry_id log_kind status severity breached cost_local",
        (1, "incident", "ESCALADO", "ALTA", None, "7"),
        (2, "incident", None, "CRITICA", None, None),
        (3, "ticket", "RESUELTO", "URGENTE", 1, None),
        (4, "ticket", "ABIERTO", "CRITICA", 0, None),
        (5, "checklist", None, None, None, None),
    )
    assert values(
        ops_log_breakdown(spark, extracts(ops_logs=entries)).filter("dimension = 'all'")
    ) == [
        ("incident", "all", None, 2, 1, 1, 1, 0, 0, 7),
        ("ticket", "all", None, 2, 1, 1, 0, 1, 50, None),
    ]


def test_document_followup_escalates_once_skips_resolved_cases_and_is_idempotent(
    spark, extracts, warehouse
):
    cases = rows(
        "entry_id entry_date status",
        (1, august(1), None),
        (2, august(11), "EN_GESTION"),
        (3, august(12), None),
        (4, august(1), "SUBSANADO"),
        (5, august(1), "ESCALADO"),
        (6, august(16), None),
        log_kind="missing_document",
        age_days=0,
    )
    options = {
        "settings": replace(DEFAULT_SETTINGS, document_age_limit=3),
        "warehouse_dir": warehouse.folder.path,
    }
    source_dir = extracts(ops_logs=cases)
    log_table = warehouse.table("desk/missing_document_log")
    followup_df = missing_document_followup(
        spark, source_dir, earlier_runs=[august(11)], **options
    )
    assert values(followup_df, "entry_id", "status", "age_days", "escalated_on") == [
        (1, "ESCALADO", 14, august(11)),
        (2, "ESCALADO", 4, august(15)),
        (3, "PENDIENTE", 3, None),
        (5, "ESCALADO", 14, None),
    ]
    files_before = list_data_files(log_table)
    missing_document_followup(spark, source_dir, earlier_runs=[august(11)], **options)
    assert list_data_files(log_table) == files_before and values(
        log_table.read().filter("entry_id = 4"), "age_days"
    ) == [(0,)]
