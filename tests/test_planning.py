"""Test the forecast and loss risk models on holdout data, and the transfer plan against exhaustive search."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta
from itertools import product
from statistics import fmean

import pandas as pd
import pytest
from pytest import approx

from forecourt.definitions import load_definitions
from forecourt.demand.queries import demand_forecast, reservation_loss_risk
from forecourt.fleet.queries import fleet_rebalancing
from forecourt.fleet.transport import load_lanes
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import get_single_row, query_as_dicts, values

DEFINITIONS = load_definitions()
LAST_TRAINING_WEEK = date(2026, 7, 12)
NEW_YEAR = date(2026, 1, 1)


def area_under_roc(predictions: list[tuple[float, bool]]) -> float:
    negative_scores = sorted(score for score, lost in predictions if not lost)
    positive_ranks = [
        (bisect_left(negative_scores, score) + bisect_right(negative_scores, score)) / 2
        for score, lost in predictions
        if lost
    ]
    return fmean(positive_ranks) / len(negative_scores)


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_dir, warehouse):
    bookings = query_as_dicts(sample_dir, DEFINITIONS["current_reservations"])
    demand = Counter((row["branch_id"], row["handover_date"]) for row in bookings)
    rows = demand_forecast(
        spark, sample_dir, warehouse_dir=warehouse.folder.path
    ).collect()

    def predict_naive(row) -> int:
        return demand[
            row.branch_id,
            LAST_TRAINING_WEEK + timedelta((row.day - LAST_TRAINING_WEEK).days % 7),
        ]

    branch_count = len(query_as_dicts(sample_dir, "SELECT * FROM branches"))
    assert (
        len(rows) == branch_count * 28
        and warehouse.table("reports/forecast_error").read().count() == branch_count
    )
    assert all(
        row.actual == demand[row.branch_id, row.day] and row.forecast >= 0
        for row in rows
    )
    naive_error = sum((predict_naive(row) - row.actual) ** 2 for row in rows)
    assert sum((row.forecast - row.actual) ** 2 for row in rows) < naive_error


def test_forecast_learns_weekly_seasonality_without_data_leakage(spark, extracts):
    mondays = [
        date(2026, 7, 13) - timedelta(weeks=week)
        for week in range(52)
        for _ in range(3)
    ]
    days = [*mondays, *[date(2026, 7, 19)] * 50, None]
    bookings = [
        {"reservation_id": i, "branch_id": 1, "handover_date": day}
        for i, day in enumerate(days)
    ]
    forecast_df = demand_forecast(
        spark,
        extracts(reservations=bookings, branches=[{"branch_id": 1}, {"branch_id": 2}]),
    )
    for branch, day, forecast in values(forecast_df, "branch_id", "day", "forecast"):
        assert forecast == approx(3 if (branch, day.weekday()) == (1, 0) else 0)


def test_forecast_includes_history_older_than_a_year_with_decayed_weight(
    spark, extracts
):
    old_saturdays = [date(2026, 7, 11) - timedelta(weeks=60)] * 10
    days = [*old_saturdays, *[date(2026, 7, 13)] * 10]
    bookings = [
        {"reservation_id": i, "branch_id": 1, "handover_date": day}
        for i, day in enumerate(days)
    ]
    source_dir = extracts(reservations=bookings, branches=[{"branch_id": 1}])
    by_weekday = {
        day.weekday(): value
        for day, value in values(demand_forecast(spark, source_dir), "day", "forecast")
    }
    assert by_weekday[5] / by_weekday[0] == approx(0.5 ** (61 / 26))


def test_loss_risk_outperforms_lead_time_and_base_rate_on_holdout(
    spark, sample_dir, warehouse
):
    finished_bookings = query_as_dicts(sample_dir, DEFINITIONS["finished_reservations"])
    base_rate = fmean(
        row["outcome"] != "served"
        for row in finished_bookings
        if row["handover_date"] < NEW_YEAR
    )
    lead_days = {
        row["reservation_id"]: (
            (row["handover_date"] - row["booked_at"].date()).days
            if row["booked_at"]
            else 0
        )
        for row in finished_bookings
        if row["handover_date"] >= NEW_YEAR
    }
    scores_df = reservation_loss_risk(
        spark, sample_dir, warehouse_dir=warehouse.folder.path
    )
    holdout = scores_df.where("lost IS NOT NULL").collect()
    auc = area_under_roc([(row.risk, row.lost) for row in holdout])

    assert sorted(row.reservation_id for row in holdout) == sorted(lead_days)
    assert auc > area_under_roc(
        [(lead_days[row.reservation_id], row.lost) for row in holdout]
    )
    assert sum((row.risk - row.lost) ** 2 for row in holdout) < sum(
        (base_rate - row.lost) ** 2 for row in holdout
    )
    assert get_single_row(warehouse.table("reports/loss_risk_quality").read())[
        "auc"
    ] == approx(auc, abs=1e-3)


def test_loss_risk_is_deterministic_and_has_no_label_leakage(spark, extracts):
    bookings = generate_edge_case_tables(seed=2)["reservations"]
    flipped_outcomes = {"served": "no_show", "no_show": "served"}
    relabeled_bookings = [
        (
            row
            | {
                "outcome": flipped_outcomes.get(row["outcome"], row["outcome"]),
                "status": None,
            }
            if row["handover_date"] and row["handover_date"] >= NEW_YEAR
            else row
        )
        for row in reversed(bookings)
    ]
    original_scores, relabeled_scores = (
        values(
            reservation_loss_risk(spark, extracts(reservations=rows)),
            "reservation_id",
            "risk",
        )
        for rows in (bookings, relabeled_bookings)
    )
    assert original_scores == relabeled_scores and all(
        0 < risk < 1 for _, risk in original_scores
    )


def test_loss_risk_defaults_to_50_percent_without_training_data(spark, extracts):
    source_dir = extracts(
        reservations=[
            {"reservation_id": 1, "outcome": "open", "handover_date": "2026-09-01"}
        ]
    )
    assert values(reservation_loss_risk(spark, source_dir)) == [(1, None, 0.5)]


@pytest.mark.parametrize("seed", range(25))
def test_lane_allocation_matches_exhaustive_search(seed):
    rng = random.Random(seed)
    capacity = {branch: rng.randint(1, 3) for branch in range(6)}
    lanes = [
        (*lane, rng.randint(0, 9))
        for lane in rng.sample(list(product(range(3), range(3, 6))), 6)
    ]

    def score_allocation(units) -> tuple[int, int] | None:
        used = Counter()
        for (origin, destination, _), count in zip(lanes, units):
            used.update({origin: count, destination: count})
        cost = sum(price * count for (*_, price), count in zip(lanes, units))
        return (
            (sum(units), -cost)
            if all(used[branch] <= capacity[branch] for branch in capacity)
            else None
        )

    lanes_pdf = pd.DataFrame(lanes, columns=["origin_id", "destination_id", "price"])
    solution = load_lanes(
        lanes_pdf.assign(
            spare=lanes_pdf.origin_id.map(capacity),
            need=lanes_pdf.destination_id.map(capacity),
        )
    )
    assert score_allocation(list(solution.sort_index().units)) == max(
        filter(None, map(score_allocation, product(range(4), repeat=6)))
    )


def test_rebalancing_transfers_lowest_cost_surplus_vehicles(spark, extracts, warehouse):
    vehicle_branches = {1: 1, 2: 1, 3: 1, 4: 2, 5: 2, 6: 4}
    vehicles = [
        {"vehicle_id": vehicle, "branch_id": branch, "fleet_class": "EDMR"}
        for vehicle, branch in vehicle_branches.items()
    ]
    booking = {
        "status": "Open",
        "vehicle_class": "EDMR",
        "handover_date": "2026-08-18",
        "return_date": "2026-08-19",
    }
    fields = ("branch_id", "to_branch_id", "cost_local", "status")
    trips = [
        (3, 1, "90", None),
        (1, 3, "110", "COMPLETADO"),
        (2, 3, "500", None),
        (4, 3, "1", "CANCELADO"),
    ]
    source_dir = extracts(
        branches=[{"branch_id": branch} for branch in (1, 2, 3, 4)],
        vehicles=[
            *vehicles,
            {"vehicle_id": 7, "branch_id": 1, "fleet_class": "CFAR"},
            {"vehicle_id": 8},
        ],
        rentals=[{"contract_id": 1, "vehicle_id": 1, "handover_date": "2026-08-01"}],
        reservations=[
            booking | {"reservation_id": i, "branch_id": branch}
            for i, branch in enumerate([3, 3, 1, 9, None])
        ],
        ops_logs=[
            {"entry_id": i, "log_kind": "transfer"} | dict(zip(fields, trip))
            for i, trip in enumerate(trips)
        ],
    )
    transfers_df = fleet_rebalancing(
        spark, source_dir, warehouse_dir=warehouse.folder.path
    )
    plan = values(
        transfers_df, "vehicle_id", "destination_id", "needed_by", "expected_cost_local"
    )
    assert plan == [(2, 3, date(2026, 8, 18), 100), (4, 3, date(2026, 8, 18), 500)]
    coverage_df = warehouse.table("reports/shortfall_coverage").read()
    assert values(
        coverage_df, "branch_id", "need", "uncovered", "expected_cost_local"
    ) == [(3, 2, 0, 600), (9, 1, 1, 0)]


def test_rebalancing_covers_next_month_shortfall_using_lane_without_history(
    spark, extracts
):
    booking = {
        "status": "Open",
        "vehicle_class": "EDMR",
        "handover_date": "2026-09-14",
        "return_date": "2026-09-14",
    }
    source_dir = extracts(
        branches=[{"branch_id": branch} for branch in (1, 2, 3)],
        vehicles=[{"vehicle_id": 7, "branch_id": 1, "fleet_class": "EDMR"}],
        reservations=[booking | {"reservation_id": 1, "branch_id": 3}],
        ops_logs=[
            {
                "entry_id": 1,
                "log_kind": "transfer",
                "branch_id": 1,
                "to_branch_id": 2,
                "cost_local": "100",
            }
        ],
    )
    plan = values(
        fleet_rebalancing(spark, source_dir),
        "vehicle_id",
        "needed_by",
        "expected_cost_local",
        "lane_logged",
    )
    assert plan == [(7, date(2026, 9, 14), 200, False)]


def test_rebalancing_moves_only_available_vehicles_without_creating_shortfalls(
    spark, data_dir
):
    horizon_filter = "day BETWEEN DATE '2026-08-16' AND DATE '2026-09-30'"
    availability_rows = query_as_dicts(
        data_dir,
        f"SELECT * FROM ({DEFINITIONS['availability_grid']}) WHERE {horizon_filter}",
    )
    shortfall_rows = query_as_dicts(
        data_dir,
        f"SELECT * FROM ({DEFINITIONS['upcoming_fleet_shortfall']}) WHERE {horizon_filter}",
    )
    plan = fleet_rebalancing(spark, data_dir).collect()
    moved_ids = {row.vehicle_id for row in plan}
    outbound = Counter((row.origin_id, row.vehicle_class) for row in plan)
    inbound = Counter((row.destination_id, row.vehicle_class) for row in plan)

    assert len(moved_ids) == len(plan)
    assert all(
        row["status"] in ("DISPONIBLE", "RESERVADO")
        for row in availability_rows
        if row["vehicle_id"] in moved_ids
    )
    peak_shortfall = Counter()
    for row in shortfall_rows:
        pool = row["branch_id"], row["vehicle_class"]
        peak_shortfall[pool] = max(peak_shortfall[pool], row["shortfall"])
        assert (
            not outbound[pool]
            or row["free_vehicles"] - outbound[pool] >= row["reserved"]
        )
    assert inbound <= peak_shortfall
