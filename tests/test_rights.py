"""Row-level security tests: reports must not leak data from unauthorized branches, even in their total rows."""

from concurrent.futures import ThreadPoolExecutor
from inspect import signature

import pytest

from forecourt.plans.registry import discover_queries
from forecourt.selection import Selection
from tests.support.compare import assert_same_rows, values
from tests.support.tables import make_fx_record, write_extracts

REPORTS = {
    name: query
    for name, query in discover_queries().items()
    if "selection" in signature(query).parameters
}
OPTIONS = {
    "contract_search": {"digits": "0"},
    "worst_served_segments": {"min_reservations": 1},
}


def make_branch_data(branch_id: int, vehicle_class: str) -> dict[str, list[dict]]:
    """Build sample rows per table for one branch, with branch-specific IDs and the given vehicle class."""
    branch_key = {"branch_id": branch_id}
    contract_key = {"contract_id": 10 * branch_id}
    reservation_key = {"reservation_id": 10 * branch_id}
    vehicle_key = {"vehicle_id": branch_id}
    rental_period = branch_key | {
        "handover_date": "2026-08-03",
        "return_date": "2026-08-05",
    }
    times = {
        "handover_at": "2026-08-03 10:00:00",
        "return_at": "2026-08-05 10:00:00",
        "rental_days": 2,
    }
    amounts = {"net": "100", "vat": "19", "net_local": "400", "main_local": "300"}
    rental = (
        rental_period
        | vehicle_key
        | times
        | amounts
        | {
            "vehicle_class": vehicle_class,
            "advisor_id": 1,
            "return_branch_id": branch_id,
        }
    )
    open_reservation = {
        "reservation_id": branch_id,
        "status": "Open",
        "handover_date": "2026-08-20",
        "vehicle_class": vehicle_class,
    }
    form_post = {
        "post_id": branch_id,
        "form_action": "set_status",
        "manual_status": "TALLER",
    }
    vehicle = {
        "plate": f"P{branch_id}",
        "vehicle_class": vehicle_class,
        "fleet_class": vehicle_class,
        "in_date": "2026-01-01",
    }
    contract_keys = [contract_key, {"contract_id": 100 * branch_id}]
    return {
        "branches": [branch_key | {"branch_name": f"Branch {branch_id}"}],
        "vehicles": [
            branch_key
            | vehicle_key
            | vehicle
            | {"brand": "Make", "model_name": "Model", "ready": 1, "on_rent": 0}
        ],
        "rentals": [rental | reservation_key | key for key in contract_keys],
        "rental_charges": [
            key | {"charge_code": "AD", "amount": "100", "amount_local": "400"}
            for key in contract_keys
        ],
        "reservations": [
            rental_period
            | reservation_key
            | {"vehicle_class": "MBMN", "outcome": "served"},
            branch_key | open_reservation,
        ],
        "invoices": [
            branch_key
            | contract_key
            | {"invoice_id": n * branch_id, "total": "5", "prepaid_amount": "0"}
            for n in (1, 7)
        ],
        "form_posts": [
            branch_key
            | vehicle_key
            | form_post
            | {"from_day": "2026-08-10", "to_day": "2026-08-10"}
        ],
        "ops_logs": [
            branch_key
            | {"entry_id": branch_id, "log_kind": "incident", "status": "ABIERTO"},
            branch_key
            | contract_key
            | {"entry_id": 10 * branch_id, "log_kind": "missing_document"},
        ],
    }


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected reports in a thread pool, with access limited to branch 5, on data with and without branch 6."""
    allowed = make_branch_data(5, "EDMR")
    forbidden = make_branch_data(6, "CFAR")
    source_dirs = [
        write_extracts(
            tmp_path_factory.mktemp("rights"),
            **tables,
            fx_feed=[make_fx_record(1, "4000", "2026-08-03")],
        )
        for tables in (
            {name: rows + forbidden[name] for name, rows in allowed.items()},
            allowed,
        )
    ]

    def run_report(name: str, source_dir: str) -> list[tuple]:
        return values(
            REPORTS[name](
                spark,
                source_dir,
                selection=Selection(allowed_branches=[5]),
                **OPTIONS.get(name, {}),
            )
        )

    report_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        name: [pool.submit(run_report, name, source_dir) for source_dir in source_dirs]
        for name in report_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPORTS)
def test_forbidden_branch_does_not_affect_report(results, name):
    with_forbidden, without_forbidden = (future.result() for future in results[name])
    assert with_forbidden
    assert_same_rows(with_forbidden, without_forbidden)
