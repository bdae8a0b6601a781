"""Tests for manually entered invoices, vehicle status overrides and log entries."""

import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from forecourt.definitions import load_definitions
from forecourt.fleet.overrides import MANUAL_STATUSES, StatusOverrideStore
from forecourt.functions.dates import Period, timestamp_ntz_literal
from forecourt.invoicing import queries
from forecourt.invoicing.book import InvoiceBook
from forecourt.operations.logbook import Logbook
from forecourt.operations.queries import latest_log_entries
from forecourt.operations.reports import LogFilter
from forecourt.plans.model import open_model
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    to_decimals,
    run_sql,
    values,
)
from tests.support.faults import stopping_at
from tests.support.plans import LARGE_DATA_CONFIG, configured
from tests.support.tables import make_fx_record


def earlier(posts_df):
    return posts_df.filter(
        F.col("posted_at") < timestamp_ntz_literal(datetime(2026, 8, 1))
    )


def make_invoice(invoice_id: int, total: str = "1", **overrides) -> dict:
    return {
        "invoice_id": invoice_id,
        "contract_id": invoice_id,
        "total": total,
        "prepaid_amount": "0",
    } | overrides


def test_incremental_invoice_changes_match_full_replay_after_crash(
    spark, awkward_dir, warehouse
):
    model = open_model(spark, awkward_dir)
    store = InvoiceBook(warehouse)
    store.take_over(model.invoices)
    with configured(spark, LARGE_DATA_CONFIG):
        store.apply_changes(earlier(model.form_posts))
        with stopping_at(store.changes, "record"):
            store.apply_changes(model.form_posts)
        store.apply_changes(model.form_posts)
    rerun_df = queries.invoice_change_merge(spark, awkward_dir, warehouse.folder.path)
    assert_matches_sql(
        rerun_df, awkward_dir, load_definitions()["invoice_change_merge"]
    )
    reasons = {reason for (reason,) in values(store.changes.rejected(), "verdict")}
    assert reasons >= {
        "ALREADY_FINALIZED",
        "NOT_FINALIZED",
        "BAD_CONTRACT",
        "UNKNOWN_INVOICE",
    }


def test_invoice_creation_assigns_unused_ids_and_is_idempotent(
    spark, extracts, warehouse
):
    drafts = [
        (1, " 0042 ", "119"),
        (2, "42", "5"),
        (3, "7", "5"),
        (4, "43", "0"),
        (5, "4x", "5"),
        (6, "44", "5"),
    ]
    posts = [
        {
            "post_id": post_id,
            "form_action": "create",
            "contract_text": text,
            "counter_amount": amount,
        }
        for post_id, text, amount in drafts
    ]
    posts.append({"post_id": 9, "form_action": "delete", "invoice_id": 8})
    model = open_model(
        spark, extracts(invoices=[make_invoice(7), make_invoice(8)], form_posts=posts)
    )
    store = InvoiceBook(warehouse)
    store.take_over(model.invoices)
    store.apply_changes(model.form_posts)
    with stopping_at(store.intake, "record"):
        store.admit(model.form_posts)
    for _ in range(2):
        store.admit(model.form_posts)

    stored_rows = values(store.table.read(), "invoice_id", "contract_id", "finalized")
    assert stored_rows == [(-2, 44, False), (-1, 42, False), (7, 7, False)]
    assert values(store.intake.read().filter("post_id = 1"), "base", "vat") == [
        to_decimals("100", "19")
    ]
    expected_rejections = [
        (2, "ALREADY_INVOICED"),
        (3, "ALREADY_INVOICED"),
        (4, "BAD_TOTAL"),
        (5, "BAD_CONTRACT"),
    ]
    assert values(store.intake.rejected(), "post_id", "verdict") == expected_rejections


def test_later_import_adds_new_invoices_and_preserves_manual_changes(
    spark, extracts, warehouse
):
    posts = [
        {"post_id": 1, "form_action": "delete", "invoice_id": 1},
        {
            "post_id": 2,
            "form_action": "edit",
            "invoice_id": 2,
            "contract_text": "2",
            "counter_amount": "238",
        },
        {
            "post_id": 3,
            "form_action": "create",
            "contract_text": "1",
            "prepaid_amount": "119",
        },
        {"post_id": 4, "form_action": "finalize", "invoice_id": -1},
    ]
    first_model = open_model(
        spark, extracts(invoices=[make_invoice(1), make_invoice(2)], form_posts=posts)
    )
    second_model = open_model(
        spark,
        extracts(
            invoices=[make_invoice(invoice_id, "1.19") for invoice_id in (1, 2, 3)]
        ),
    )
    store = InvoiceBook(warehouse)
    store.take_over(first_model.invoices)
    store.apply_posts(first_model.form_posts)
    with stopping_at(store.deliveries, "record"):
        store.take_over(second_model.invoices)
    store.take_over(second_model.invoices)
    assert values(
        store.table.read(),
        "invoice_id",
        "origin",
        "source_id",
        "contract_id",
        "base",
        "vat",
        "prepaid",
    ) == [
        (-2, "CREATED", 3, 1, 100, 19, True),
        (2, "DELIVERED", 2, 2, 200, 38, False),
        (3, "DELIVERED", 3, 3, *to_decimals("1", "0.19"), False),
    ]


def test_invoice_store_matches_sequential_replay_of_form_posts(
    spark, extracts, warehouse
):
    rng = random.Random(3)
    actions = ["create"] * 3 + ["edit"] * 5 + ["finalize", "reopen", "reopen", "delete"]
    invoices = [
        make_invoice(invoice_id, "5", contract_id=rng.randrange(30))
        for invoice_id in range(70)
    ]
    posts = [
        {
            "post_id": post_id,
            "posted_at": datetime(2026, 7, 25) + timedelta(rng.randrange(14)),
            "form_action": rng.choice(actions),
            "invoice_id": rng.randrange(75),
            "contract_text": str(rng.randrange(30)),
            "counter_amount": str(rng.randrange(9)),
        }
        for post_id in range(400)
    ]
    expected = {
        ("DELIVERED", row["invoice_id"]): [row["contract_id"], Decimal(5), False]
        for row in invoices
    }
    for post in sorted(posts, key=lambda row: (row["posted_at"], row["post_id"])):
        action, contract, total = (
            post["form_action"],
            int(post["contract_text"]),
            Decimal(post["counter_amount"]),
        )
        state = expected.get(("DELIVERED", post["invoice_id"]))
        if (
            action == "create"
            and total
            and all(other[0] != contract for other in expected.values())
        ):
            expected["CREATED", post["post_id"]] = [contract, total, False]
        elif state and action == "edit" and total and not state[2]:
            state[:2] = contract, total
        elif state and action in ("finalize", "reopen"):
            state[2] = action == "finalize"
        elif state and action == "delete":
            del expected["DELIVERED", post["invoice_id"]]

    data_dir = extracts(invoices=invoices, form_posts=posts + posts[:20])
    store = InvoiceBook(warehouse)
    model = open_model(spark, data_dir)
    store.take_over(model.invoices)
    store.apply_posts(earlier(model.form_posts))
    with stopping_at(store.changes, "record"):
        store.apply_posts(model.form_posts)
    stored_df = queries.invoice_book(
        spark, data_dir, warehouse_dir=warehouse.folder.path
    )
    assert values(
        stored_df, "origin", "source_id", "contract_id", "total", "finalized", "base"
    ) == sorted(
        (
            *key,
            *state,
            (state[1] / Decimal("1.19")).quantize(Decimal("0.01"), ROUND_HALF_UP),
        )
        for key, state in expected.items()
    )
    assert len(set(values(stored_df, "invoice_id"))) == len(expected)
    assert store.intake.read().count() + store.changes.read().count() == len(posts)


def test_reconciliation_uses_inclusive_thresholds_and_counts_verdicts(
    spark, extracts, warehouse
):
    totals = ["400500", "399499", "405000", "405000.01"]
    rental_dates = {"handover_date": "2026-08-03", "return_date": "2026-08-14"}
    data_dir = extracts(
        rentals=[{"contract_id": 1, "net": "100", "vat": "0"} | rental_dates],
        rental_charges=[{"contract_id": 1}],
        fx_feed=[make_fx_record(1, "4000", "2026-08-03")],
        invoices=[
            make_invoice(i, total, contract_id=1) for i, total in enumerate(totals)
        ]
        + [make_invoice(9)],
    )
    reconciled_df = queries.reconcile_open_invoices(
        spark, data_dir, warehouse_dir=warehouse.folder.path
    )
    verdicts = [
        "MATCH",
        "OVER_TOLERANCE",
        "OVER_TOLERANCE",
        "SEVERE",
        "UNKNOWN_CONTRACT",
    ]
    assert values(reconciled_df, "place", "verdict") == list(
        enumerate(verdicts, start=1)
    )
    counts = values(
        warehouse.table("reports/open_invoice_counts").read(),
        "verdict",
        "invoices",
        "overdue",
    )
    assert counts == [
        ("MATCH", 1, 1),
        ("OVER_TOLERANCE", 2, 2),
        ("SEVERE", 1, 1),
        ("UNKNOWN_CONTRACT", 1, 0),
    ]


def test_incremental_status_merge_matches_sequential_replay(
    spark, awkward_dir, warehouse
):
    tables = generate_edge_case_tables(seed=1)
    expected = {}
    vehicle_ids = {row["vehicle_id"] for row in tables["vehicles"]}
    for post in sorted(
        tables["form_posts"], key=lambda row: (row["posted_at"], row["post_id"])
    ):
        if post["vehicle_id"] not in vehicle_ids or None in (
            post["from_day"],
            post["to_day"],
        ):
            continue
        for offset in range((post["to_day"] - post["from_day"]).days + 1):
            vehicle_day = post["vehicle_id"], post["from_day"] + timedelta(offset)
            if post["form_action"] == "clear_status":
                expected.pop(vehicle_day, None)
            elif (
                post["form_action"] == "set_status"
                and post["manual_status"] in MANUAL_STATUSES
            ):
                expected[vehicle_day] = (
                    expected.get(vehicle_day, [post["branch_id"]])[0],
                    post["manual_status"],
                )

    model = open_model(spark, awkward_dir, warehouse_dir=warehouse.folder.path)
    store = StatusOverrideStore(warehouse)
    store.merge(earlier(model.form_posts), model.vehicles)
    assert_matches_sql(
        model.availability_grid, awkward_dir, load_definitions()["availability_grid"]
    )
    with stopping_at(store.journal, "record"):
        store.merge(model.form_posts, model.vehicles)
    for _ in range(2):
        store.merge(model.form_posts, model.vehicles)
    stored_rows = values(
        store.table.read(), "vehicle_id", "day", "branch_id", "manual_status"
    )
    assert_same_rows(
        stored_rows,
        [(*vehicle_day, *override) for vehicle_day, override in expected.items()],
    )
    reasons = {reason for (reason,) in values(store.journal.rejected(), "verdict")}
    assert reasons == {
        "UNKNOWN_VEHICLE",
        "MISSING_DAY",
        "REVERSED_RANGE",
        "UNKNOWN_STATUS",
    }


def test_each_log_entry_is_stored_or_quarantined_exactly_once(
    spark, awkward_dir, warehouse
):
    entries_df = open_model(spark, awkward_dir).ops_logs
    logbook = Logbook(warehouse)
    logbook.load(entries_df.filter("entry_id < 100"))
    with stopping_at(logbook.receipts, "record"):
        logbook.load(entries_df)
    logbook.load(entries_df)

    load_sql = f"({load_definitions()['ops_log_load']})"
    _, stored = run_sql(
        awkward_dir,
        f"SELECT entry_id, log_kind, status FROM {load_sql} WHERE verdict = 'STORED'",
    )
    _, rejected = run_sql(
        awkward_dir,
        f"SELECT entry_id, verdict FROM {load_sql} WHERE verdict <> 'STORED'",
    )
    assert_same_rows(
        values(logbook.entries(), "entry_id", "log_kind", "status"), stored
    )
    assert_same_rows(values(logbook.quarantine.read(), "entry_id", "verdict"), rejected)
    tickets_df = logbook.logs["ticket"].read()
    assert (
        "score" not in tickets_df.columns
        and not tickets_df.filter(F.col("other_fields").contains("score")).isEmpty()
    )


@pytest.mark.parametrize(
    ("log_filter", "expected"),
    [
        (LogFilter(), [1, 2, 3]),
        (LogFilter(branches=[2]), [2]),
        (LogFilter(branches=[]), []),
        (LogFilter(severities=["ALTA"], statuses=["ABIERTA"], topics=["tyre"]), [1]),
        (LogFilter(statuses=[]), []),
        (LogFilter(period=Period(end=date(2026, 7, 1))), [3]),
    ],
)
def test_log_filters(spark, extracts, log_filter, expected):
    entries = [
        {
            "entry_id": 1,
            "log_kind": "issue",
            "severity": "ALTA",
            "status": "ABIERTA",
            "topic": "tyre",
        },
        {"entry_id": 2, "log_kind": "transfer"},
        {"entry_id": 3, "log_kind": "ticket", "entry_date": "2026-07-01"},
    ]
    data_dir = extracts(
        ops_logs=[entry | {"branch_id": 1, "to_branch_id": 2} for entry in entries],
        branches=[{"branch_id": 1}, {"branch_id": 2}],
    )
    assert [
        entry_id
        for (entry_id,) in values(
            latest_log_entries(spark, data_dir, log_filter), "entry_id"
        )
    ] == expected
