"""Example-based tests for the commercial, fleet and scorecard reports and their parameters."""

import csv
from datetime import date
from pathlib import Path

import pytest
from pytest import approx

from forecourt.commercial import queries as commercial
from forecourt.definitions import load_definitions
from forecourt.dimensions.queries import charge_code_usage
from forecourt.exchange.queries import daily_fx_rates
from forecourt.fleet import queries as fleet
from forecourt.functions.dates import Period
from forecourt.scorecard import queries as scorecard
from forecourt.selection import Selection
from tests.support.compare import to_decimals, get_single_row, query_as_dicts, values
from tests.support.tables import make_fx_record

CAR = {"vehicle_id": 3, "plate": "AB1", "branch_id": 5, "fleet_class": "EDMR"}


def make_rental(
    contract_id: int, handover_at: str, return_at: str | None, **overrides
) -> dict:
    dates = {
        "handover_date": handover_at[:10],
        "return_date": return_at and return_at[:10],
    }
    timestamps = {"handover_at": handover_at, "return_at": return_at}
    foreign_keys = {"vehicle_id": 3, "branch_id": 5, "return_branch_id": 5}
    return (
        {"contract_id": contract_id, "net": "400", "vat": "0"}
        | foreign_keys
        | dates
        | timestamps
        | overrides
    )


@pytest.fixture
def business(extracts):
    """Return a factory that writes extracts, by default with one charge line per rental, one vehicle and one branch."""

    def write(*rentals: dict, **tables) -> str:
        charges = [
            {"contract_id": row["contract_id"], "charge_code": "AD", "amount": "10"}
            for row in rentals
        ]
        defaults = {
            "rental_charges": charges,
            "vehicles": [CAR],
            "branches": [{"branch_id": 5, "branch_name": "Port"}],
        }
        return extracts(rentals=rentals, **defaults | tables)

    return write


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (Selection(), [21, 12]),
        (Selection(branches=[6]), [21]),
        (Selection(classes=["EDMR"], channels=["WEB"]), [12]),
        (Selection(period=Period(date(2026, 8, 1), date(2026, 8, 1))), [12]),
        (Selection(branches=[6], allowed_branches=[5]), []),
        (Selection(allowed_branches=[]), []),
    ],
)
def test_empty_filter_matches_all_but_empty_allowed_branches_matches_none(
    spark, business, selection, expected
):
    source_dir = business(
        make_rental(
            12,
            "2026-08-01",
            None,
            vehicle_class="EDMR",
            channels=[{"level0": "BRK"}, {"level0": "WEB"}],
        ),
        make_rental(21, "2026-08-02", None, branch_id=6),
        make_rental(33, "2026-08-03", None),
    )
    result_df = commercial.contract_search(spark, source_dir, "2", selection)
    assert [
        contract_id for _, contract_id in values(result_df, "place", "contract_id")
    ] == expected


def test_revenue_is_prorated_across_rental_months(spark, business):
    source_dir = business(
        make_rental(1, "2026-01-30", "2026-02-02"),
        make_rental(2, "2026-02-02", "2026-02-02", net="7"),
    )
    rows = values(
        commercial.advisor_days(spark, source_dir),
        "month",
        "car_days",
        "occupied_days",
        "net_usd",
    )
    assert rows == [("2026-01", 2, 2, 200), ("2026-02", 3, 2, 207)]


def test_target_attainment_counts_started_blocks_within_period(spark, business):
    source_dir = business(make_rental(1, "2026-07-01 10:00:00", "2026-07-02 11:00:00"))
    assert values(
        commercial.branch_target_attainment(spark, source_dir),
        "blocks",
        "attainment_pct",
    ) == [(2, 0.4)]
    from_second_day = Selection(Period(start=date(2026, 7, 2)))
    assert values(
        commercial.branch_target_attainment(spark, source_dir, from_second_day),
        "blocks",
        "occupied_days",
    ) == [(1, 1)]


def test_overall_target_includes_only_selected_branches(spark, business):
    source_dir = business(
        make_rental(1, "2026-07-01", "2026-07-06"),
        branches=[{"branch_id": 5}, {"branch_id": 6}],
    )
    overall_pcts = [
        values(
            commercial.branch_target_attainment(spark, source_dir, selection),
            "overall_pct",
        )
        for selection in (Selection(), Selection(branches=[5]))
    ]
    assert overall_pcts == [[(0.5,)], [(1.0,)]]
    custom_target_df = commercial.branch_target_attainment(
        spark, source_dir, own_targets={5: 125}
    )
    assert values(custom_target_df, "target", "attainment_pct", "overall_pct") == [
        (125, 4.0, 0.8)
    ]


def test_advisor_commissions_writes_detail_lines(spark, business, warehouse):
    source_dir = business(
        make_rental(1, "2026-08-03", None),
        fx_feed=[make_fx_record(1, "4000", "2026-08-03")],
    )
    commissions_df = commercial.advisor_commissions(
        spark, source_dir, warehouse_dir=warehouse.folder.path
    )
    detail_df = warehouse.table("reports/commission_lines").read()
    assert values(commissions_df, "base_usd", "base_cop") == [
        to_decimals("11.90", "47600")
    ]
    assert values(detail_df, "with_vat_usd", "with_vat_cop") == [
        to_decimals("11.90", "47600")
    ]


def test_csv_exports_have_header_and_contract_report_is_sorted_newest_first(
    spark, business, warehouse
):
    def read_exported_ids(name: str) -> list[str]:
        files = sorted(
            Path(warehouse.folder.path, "exports", name, "edition-1").glob("*.csv")
        )
        return [
            row["contract_id"]
            for file in files
            for row in csv.DictReader(file.read_text().splitlines())
        ]

    source_dir = business(
        make_rental(1, "2026-08-01", None),
        make_rental(3, "2026-08-02", None),
        make_rental(2, "2026-08-02", None),
    )
    commercial.contract_report_export(
        spark, source_dir, warehouse_dir=warehouse.folder.path
    )
    commercial.charge_ledger(spark, source_dir, warehouse_dir=warehouse.folder.path)
    assert read_exported_ids("contract_report") == ["2", "3", "1"]
    assert sorted(read_exported_ids("charge_ledger")) == ["1", "2", "3"]


def test_daily_fx_rates_expands_date_ranges_and_reports_overlaps(
    spark, extracts, warehouse
):
    feed = [
        make_fx_record(1, "4000", "2026-08-07", "2026-08-09"),
        make_fx_record(2, "4100", "2026-08-09"),
    ]
    rates_df = daily_fx_rates(
        spark, extracts(fx_feed=feed), warehouse_dir=warehouse.folder.path
    )
    assert [row[1:] for row in values(rates_df, "day", "rate", "first_day")] == [
        (4000, True),
        (4000, False),
        (4100, True),
    ]
    assert values(
        warehouse.table("reports/contested_rate_days").read(), "day", "ranges"
    ) == [(date(2026, 8, 9), 2)]


def test_charge_code_usage_includes_unused_and_unknown_codes(spark, extracts):
    code_amounts = [("T", "1.5"), ("T", "1.5"), ("ZZ", None), (None, "9")]
    charges = [
        {"contract_id": i, "charge_code": code, "amount_local": amount}
        for i, (code, amount) in enumerate(code_amounts)
    ]
    usage_df = charge_code_usage(spark, extracts(rental_charges=charges))
    assert usage_df.count() == 31
    assert values(usage_df.filter("charge_code IN ('T', 'X', 'ZZ')")) == [
        ("T", "Time and mileage", "TARIFA", True, 2, 4),
        ("X", None, "OTROS", False, 0, 0),
        ("ZZ", None, None, None, 1, 0),
    ]


def test_daily_close_sums_all_revisions_and_counts_no_rented_days_for_inverted_dates(
    spark, business
):
    charges = [
        {"contract_id": 1, "revision": i, "amount_local": amount}
        for i, amount in enumerate(["100", "120"])
    ]
    close_df = fleet.daily_close(
        spark,
        business(make_rental(1, "2026-08-05", "2026-08-03"), rental_charges=charges),
    )
    assert values(
        close_df, "day", "revenue_local", "live_revenue_local", "returns", "rented"
    ) == [
        (date(2026, 8, 3), 0, 0, 1, 0),
        (date(2026, 8, 5), 220, 120, 0, 0),
    ]


def test_status_precedence_is_manual_then_rental_then_reservation(spark, business):
    reservation = {
        "reservation_id": 8,
        "status": "Open",
        "branch_id": 5,
        "vehicle_class": "EDMR",
    }
    form_post = {
        "post_id": 1,
        "form_action": "set_status",
        "vehicle_id": 3,
        "manual_status": "TALLER",
    }
    source_dir = business(
        make_rental(1, "2026-07-01", "2026-07-02"),
        reservations=[
            reservation | {"handover_date": "2026-07-01", "return_date": "2026-07-03"}
        ],
        form_posts=[form_post | {"from_day": "2026-06-01", "to_day": "2026-07-01"}],
    )
    statuses = [
        status
        for _, status in values(
            fleet.availability_grid(spark, source_dir), "day", "status"
        )
    ]
    assert statuses == ["TALLER", "RENTADO", "RESERVADO"] + ["DISPONIBLE"] * 89


def test_annual_kpis_filters_by_year_range(spark, business):
    rentals = [
        make_rental(year, f"{year}-03-01", None, rental_days=73)
        for year in (2023, 2025, 2026)
    ]
    source_dir = business(*rentals, vehicles=[CAR | {"in_date": "2020-01-01"}])
    kpis = values(
        fleet.annual_kpis(spark, source_dir, Period.years(2025, 2026)),
        "period",
        "fleet_days",
        "occupancy_pct",
    )
    assert kpis == [("2025", 365, 20), ("2026", 365, 20), ("ALL", 730, 20)]


def test_demand_scorecard_matches_worked_example(spark, extracts):
    outcome_counts = [
        (246, {"status": "Processed", "outcome": "served"}),
        (12, {"status": "Cancelled", "outcome": "operator_cancel", "cancelled": 1}),
        (134, {"status": "Cancelled", "outcome": "customer_cancel", "cancelled": 1}),
        (11, {"status": "Cancelled", "no_show": 1, "cancelled": 1}),
        (23, {"status": "Open", "no_show": 1}),
        (16, {"status": "Offer"}),
    ]
    rows = [
        fields | {"handover_date": "2026-08-15"}
        for count, fields in outcome_counts
        for _ in range(count)
    ]
    source_dir = extracts(
        reservations=[row | {"reservation_id": i} for i, row in enumerate(rows)]
    )
    metrics = get_single_row(
        scorecard.scorecard_demand(spark, source_dir).filter("days_back = 30")
    )
    assert [metrics[f"{name}_pct"] for name in ("served", "lost", "cancel")] == approx(
        [55.7, 10.4, 36.9], abs=0.05
    )
    assert {metrics[f"{name}_light"] for name in ("served", "lost", "cancel")} == {
        "red"
    }


def test_heatmap_pivots_net_availability_from_daily_close(spark, awkward_dir):
    date_filter = "day BETWEEN DATE '2026-07-16' AND DATE '2026-08-15'"
    expected = {}
    for row in query_as_dicts(
        awkward_dir,
        f"SELECT * FROM ({load_definitions()['daily_close']}) WHERE {date_filter}",
    ):
        daily_values = expected.setdefault(row["branch_id"], [row["fleet"]] * 31)
        daily_values[(row["day"] - date(2026, 7, 16)).days] = row["available_net"]
    heatmap_df = scorecard.availability_heatmap(spark, awkward_dir)
    assert {
        branch: daily_values for branch, *daily_values in values(heatmap_df)
    } == expected
    assert (heatmap_df.columns[1], heatmap_df.columns[-1]) == (
        "day_2026_07_16",
        "day_2026_08_15",
    )
