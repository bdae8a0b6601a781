"""Check that each stream matches its batch result regardless of batch boundaries, row order, duplicates or restarts."""

import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pytest

from forecourt.definitions import load_definitions
from forecourt.functions.charge_codes import CHARGE_CODES
from forecourt.ingest.mirrors import MirrorLoader
from forecourt.plans.model import open_model
from forecourt.sources.catalog import (
    INVOICES,
    RENTAL_CHARGES,
    RENTALS,
    RESERVATIONS,
    TableSpec,
)
from forecourt.sources.readers import ParquetExtracts
from forecourt.sources.unit_of_work import PendingWrite
from forecourt.streaming.charge_detail import INPUT_SPECS, ChargeDetailStream
from forecourt.streaming.contract_billing import ContractBillingStream
from forecourt.streaming.invoice_matching import InvoiceMatchingStream
from forecourt.streaming.rental_mirror import RentalMirrorStream
from forecourt.streaming.reservation_demand import ReservationDemandStream
from forecourt.streaming.runner import TriggerConfig, read_file_stream, run_stream
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_sql, assert_same_rows, values
from tests.support.faults import stopping_at
from tests.support.plans import physical_plan
from tests.support.tables import make_fx_record, write_file

# Scale the IDs so that they span many ID range partitions.
TABLES = {
    name: [
        row
        | {
            key: row[key] * 99_991
            for key in ("contract_id", "reservation_id")
            if row.get(key)
        }
        for row in rows
    ]
    for name, rows in generate_edge_case_tables(seed=5).items()
}


def get_latest_records(spec: TableSpec) -> list[dict]:
    sorted_rows = sorted(TABLES[spec.name], key=lambda row: row["updated_at"])
    return list(
        {tuple(row[name] for name in spec.key): row for row in sorted_rows}.values()
    )


def deliver_with_interruption(
    stream, landing_dir: Path, specs: list[TableSpec], fail_at: tuple[object, str]
) -> None:
    """Stream shuffled rows in three parts, injecting a failure just before the second batch's final write."""
    shuffled = {
        spec: random.Random(1).sample(TABLES[spec.name], len(TABLES[spec.name]))
        for spec in specs
    }
    for part in range(3):
        for spec, rows in shuffled.items():
            write_file(
                landing_dir / spec.name / f"part-{part}.parquet", spec, rows[part::3]
            )
        if part == 1:
            with stopping_at(*fail_at):
                stream.run(str(landing_dir))
        else:
            stream.run(str(landing_dir))


def process(stream, batch_df) -> None:
    with stream.warehouse.unit_of_work("by-hand") as unit_of_work:
        stream.process(batch_df, unit_of_work)


def test_batch_interrupted_during_publish_is_recovered_without_reprocessing(
    warehouse, tmp_path
):
    write_file(tmp_path / "rentals/one.parquet", RENTALS, [{"contract_id": 1}])
    stream = RentalMirrorStream(warehouse)
    with stopping_at(PendingWrite, "publish"):
        stream.run(str(tmp_path))
    stream.run(str(tmp_path))
    assert (
        values(stream.result(), "contract_id"),
        values(stream.log.read(), "rows_loaded"),
    ) == ([(1,)], [(1,)])


def test_mirror_keeps_latest_version_of_each_contract(warehouse, tmp_path):
    stream = RentalMirrorStream(warehouse)
    deliver_with_interruption(stream, tmp_path, [RENTALS], (stream.log, "record"))
    columns = ("contract_id", "updated_at", "net", "return_date", "tenant_code")
    expected = [
        tuple(row[name] for name in columns) for row in get_latest_records(RENTALS)
    ]
    assert_same_rows(values(stream.result(), *columns), expected)
    log_rows = values(stream.log.read(), "rows_loaded")
    assert len(log_rows) == 3 and sum(row_count for (row_count,) in log_rows) == len(
        TABLES["rentals"]
    )


def test_stream_upserts_into_batch_loaded_mirror_and_logs_failure(
    spark, extracts, warehouse, tmp_path
):
    initial_rows = [
        {"contract_id": contract_id, "status": "loaded"} for contract_id in (1, 2)
    ]
    MirrorLoader(warehouse).load(
        ParquetExtracts(spark, extracts(rentals=initial_rows)), [RENTALS], full=True
    )
    versions = [(1, "older", "2026-07-01"), (2, "newer", "2026-08-02")]
    updates = [
        {"contract_id": contract_id, "status": status, "updated_at": day}
        for contract_id, status, day in versions
    ]
    write_file(tmp_path / "rentals/one.parquet", RENTALS, updates)
    stream = RentalMirrorStream(warehouse)
    with stopping_at(stream.mirror, "upsert"):
        stream.run(str(tmp_path))
    stream.run(str(tmp_path))
    assert values(stream.result(), "contract_id", "status") == [
        (1, "loaded"),
        (2, "newer"),
    ]
    assert [status for _, status in values(stream.log.read(), "run_no", "status")] == [
        "SUCCESS",
        "FAILED",
        "SUCCESS",
    ]


def test_billing_totals_match_aggregates_of_current_charge_lines(warehouse, tmp_path):
    stream = ContractBillingStream(warehouse)
    deliver_with_interruption(
        stream, tmp_path, [RENTAL_CHARGES], (stream.totals, "upsert")
    )
    extra_codes = {code for codes in CHARGE_CODES.values() for code in codes} - {"T"}
    charges_by_contract = defaultdict(list)
    expected = []
    for row in get_latest_records(RENTAL_CHARGES):
        charges_by_contract[row["contract_id"]].append(row)
    for contract_id, rows in charges_by_contract.items():
        revision = max(row["revision"] for row in rows)
        current_lines = [
            row
            for row in rows
            if row["revision"] == revision
            and None not in (row["bucket"], row["line_pos"])
        ]
        gross_total = sum(row["amount"] or 0 for row in current_lines)
        base_total = sum(
            row["amount"] or 0 for row in current_lines if row["charge_code"] == "T"
        )
        extras_total = sum(
            row["amount"] or 0
            for row in current_lines
            if row["charge_code"] in extra_codes
        )
        local_total = sum(row["amount_local"] or 0 for row in current_lines)
        expected.append(
            (
                contract_id,
                revision,
                len(current_lines),
                gross_total,
                base_total,
                extras_total,
                local_total,
            )
        )
    assert_same_rows(values(stream.result()), expected)


def test_streamed_charge_detail_matches_batch_query(extracts, warehouse, tmp_path):
    stream = ChargeDetailStream(warehouse)
    deliver_with_interruption(stream, tmp_path, INPUT_SPECS, (stream.detail, "upsert"))
    source_dir = extracts(**{spec.name: TABLES[spec.name] for spec in INPUT_SPECS})
    assert_matches_sql(stream.result(), source_dir, load_definitions()["charge_detail"])


def test_batch_reads_only_affected_id_range_partitions(spark, extracts, warehouse):
    def make_batch(amount: str, updated_at: str, *contract_ids: int):
        charges = [
            {"contract_id": contract_id, "amount": amount, "updated_at": updated_at}
            for contract_id in contract_ids
        ]
        return ParquetExtracts(spark, extracts(rental_charges=charges)).read(
            RENTAL_CHARGES
        )

    stream = ContractBillingStream(warehouse)
    for amount, updated_at in (("1", "2026-08-01"), ("2", "2026-08-02")):
        process(stream, make_batch(amount, updated_at, 5, 5 + 2**28, 5 + 2**40))
    other_files = [
        file
        for file in Path(warehouse.folder.path).rglob("*.parquet")
        if file.parent.name != "_id_range=0"
    ]
    # Deliberately corrupt the other partitions' files so that reading any of them fails the batch.
    for file in other_files:
        file.write_bytes(b"not Parquet")
    process(stream, make_batch("3", "2026-08-03", 5))
    assert len(other_files) >= 4 and values(
        stream.totals.read(ranges=[0]), "gross"
    ) == [(3,)]


def test_demand_counts_match_aggregates_of_latest_reservations(warehouse, tmp_path):
    stream = ReservationDemandStream(warehouse)
    deliver_with_interruption(
        stream, tmp_path, [RESERVATIONS], (stream.counts, "upsert")
    )
    outcome_counts = defaultdict(Counter)
    for row in get_latest_records(RESERVATIONS):
        if row["handover_date"]:
            outcome_counts[row["branch_id"], f"{row['handover_date']:%Y-%m}"][
                row["outcome"]
            ] += 1
    expected = [
        (
            *group_key,
            n.total(),
            n["served"],
            n["customer_cancel"] + n["operator_cancel"] + n["no_show"],
            n["open"],
        )
        for group_key, n in outcome_counts.items()
    ]
    assert_same_rows(values(stream.result()), expected)


def test_rescheduled_reservation_removes_empty_group_and_replay_is_idempotent(
    spark, extracts, warehouse
):
    def make_batch(handover_date: str, updated_at: str):
        source_dir = extracts(
            reservations=[
                {
                    "reservation_id": 1,
                    "handover_date": handover_date,
                    "updated_at": updated_at,
                }
            ]
        )
        return ParquetExtracts(spark, source_dir).read(RESERVATIONS)

    stream = ReservationDemandStream(warehouse)
    process(stream, make_batch("2026-08-30", "2026-08-01"))
    for _ in range(2):
        process(stream, make_batch("2026-09-02", "2026-08-02"))
        assert values(stream.result(), "month", "reservations") == [("2026-09", 1)]


def test_invoice_matching_uses_latest_contract_version(
    spark, extracts, warehouse, tmp_path
):
    feed = [make_fx_record(1, "2.5", "2025-01-01", "2026-08-15")]
    rates_df = open_model(spark, extracts(fx_feed=feed)).store("daily_fx_rates")
    stream = InvoiceMatchingStream(warehouse, rates_df)
    deliver_with_interruption(
        stream, tmp_path, [INVOICES, RENTALS], (stream.verdicts, "upsert")
    )
    contracts_by_id = {row["contract_id"]: row for row in get_latest_records(RENTALS)}
    rates_by_day = dict(values(rates_df, "day", "rate"))

    def reconcile_invoice(invoice: dict) -> tuple:
        contract = contracts_by_id.get(invoice["contract_id"])
        if not contract:
            return None, None, "UNKNOWN_CONTRACT"
        operands = net, vat, rate = (
            contract["net"],
            contract["vat"],
            rates_by_day.get(contract["handover_date"]),
        )
        if contract["currency"] != "USD" or None in operands:
            return None, None, "NO_DATA"
        expected_total = ((net + vat) * rate).quantize(Decimal(1), ROUND_HALF_UP)
        diff = invoice["total"] - expected_total
        return (
            expected_total,
            diff,
            (
                "MATCH"
                if abs(diff) <= 500
                else "OVER_TOLERANCE" if abs(diff) <= 5000 else "SEVERE"
            ),
        )

    expected = [
        (row["invoice_id"], row["contract_id"], *reconcile_invoice(row))
        for row in TABLES["invoices"]
    ]
    assert len({row[-1] for row in expected}) == 5
    assert_same_rows(values(stream.result()), expected)


def test_micro_batches_use_adaptive_execution_to_handle_skew(
    spark, warehouse, tmp_path
):
    write_file(tmp_path / "rentals/one.parquet", RENTALS, [{"contract_id": 1}])
    plans = []

    def capture_plan(batch_df, unit_of_work) -> None:
        plans.append(physical_plan(batch_df.groupBy("contract_id").count()))

    run_stream(
        read_file_stream(spark, str(tmp_path), RENTALS),
        warehouse,
        "plans",
        capture_plan,
    )
    assert [plan.startswith("AdaptiveSparkPlan") for plan in plans] == [True]


@pytest.mark.parametrize("files_per_batch", [1, 10])
def test_single_run_processes_all_available_files(warehouse, tmp_path, files_per_batch):
    for revision in (2, 0, 1):
        charge = {"contract_id": 1, "revision": revision, "amount": str(10 + revision)}
        write_file(
            tmp_path / f"rental_charges/{revision}/lines.parquet",
            RENTAL_CHARGES,
            [charge],
        )
    stream = ContractBillingStream(warehouse)
    stream.run(str(tmp_path), TriggerConfig(files_per_batch=files_per_batch))
    assert values(stream.result(), "revision", "lines", "gross") == [(2, 1, 12)]
