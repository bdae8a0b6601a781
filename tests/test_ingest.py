from dataclasses import replace
from datetime import date, datetime
from types import SimpleNamespace

import pytest

from forecourt.definitions import load_definitions
from forecourt.ingest import queries
from forecourt.ingest.key_sync import KeySyncLoader, read_repaired_keys
from forecourt.ingest.load_log import (
    LOAD_LOG_TABLE,
    LoadFailedError,
    LoadLog,
    LoadResult,
    raise_on_failures,
)
from forecourt.ingest.mirrors import LOADED_AT, LINEAGE_COLUMNS, Mirror, MirrorLoader
from forecourt.ingest.rate_feed import RateLoader
from forecourt.sources.catalog import (
    EXTRACTS,
    FX_FEED,
    RENTAL_CHARGES,
    RENTALS,
    RESERVATIONS,
    VEHICLES,
)
from forecourt.sources.readers import ParquetExtracts
from tests.support.compare import assert_matches_sql, query_as_dicts, values
from tests.support.faults import FailingSource, fail_first_task_attempt, stopping_at
from tests.support.tables import list_data_files, make_fx_record


def on(day: int) -> datetime:
    return datetime(2026, 8, day)


def change(day: int, landed: int | None = None, **columns) -> dict:
    return {
        "contract_id": 1,
        "updated_at": on(day),
        "landed_at": on(landed or day),
    } | columns


def test_full_load_mirrors_current_rows_for_one_tenant_and_is_idempotent(
    spark, awkward_dir, warehouse
):
    for _ in range(2):
        log_df = queries.bronze_full_load(
            spark, awkward_dir, warehouse_dir=warehouse.folder.path
        )
    load_stats = {
        row.table_name: (row.rows_loaded, row.watermark) for row in log_df.collect()
    }
    assert log_df.count() == 8 and LoadLog(warehouse).read().count() == 16
    assert (
        load_stats["branches"],
        load_stats["vehicles"],
        load_stats["rate_plans"][0],
    ) == ((4, None), (40, None), 120)
    for spec in EXTRACTS:
        tenant_sql = (
            f"({load_definitions()[f'current_{spec.name}']}) WHERE tenant_code = 71"
        )
        mirror_df = Mirror(warehouse, spec).read()
        data_columns = [
            name
            for name in mirror_df.columns
            if name not in ("channels", *LINEAGE_COLUMNS)
        ]
        assert_matches_sql(
            mirror_df.select(*data_columns),
            awkward_dir,
            f"SELECT {', '.join(data_columns)} FROM {tenant_sql}",
        )
        (expected,) = query_as_dicts(
            awkward_dir, f"SELECT count(*), max(updated_at) FROM {tenant_sql}"
        )
        assert load_stats[spec.name] == tuple(expected.values())
        assert values(mirror_df.select("_source_table").distinct()) == [(spec.name,)]


def test_full_load_of_empty_source_preserves_schema(spark, empty_dir, warehouse):
    log_df = queries.bronze_full_load(
        spark, empty_dir, warehouse_dir=warehouse.folder.path
    )
    assert set(values(log_df, "load_mode", "status", "rows_loaded", "watermark")) == {
        ("FULL", "EMPTY", 0, None)
    }
    assert ("net", "decimal(18,2)") in Mirror(warehouse, RENTALS).read().dtypes


def test_incremental_load_reads_strictly_after_watermark_and_preserves_other_rows(
    spark, extracts, warehouse
):
    charges = [
        change(1, line_pos=1, quantity=1),
        change(1, line_pos=2, quantity=1),
        change(3, line_pos=2, quantity=2),
        change(1, landed=3, line_pos=3, quantity=1),
    ]
    source = ParquetExtracts(spark, extracts(rental_charges=charges))
    loader = MirrorLoader(warehouse)
    log_df = loader.replay([(on(day), source) for day in (2, 4, 5)], [RENTAL_CHARGES])
    assert values(Mirror(warehouse, RENTAL_CHARGES).read(), "line_pos", "quantity") == [
        (1, 1),
        (2, 2),
    ]
    assert values(log_df, "run_no", "rows_loaded", "watermark") == [
        (1, 2, on(1)),
        (2, 1, on(3)),
        (3, 0, on(3)),
    ]


@pytest.mark.parametrize(
    "spec",
    [RENTAL_CHARGES, replace(RENTAL_CHARGES, key=(), versioned=False)],
    ids=["upserted", "appended"],
)
def test_rerun_after_crash_before_logging_creates_no_duplicates(
    spark, extracts, warehouse, spec
):
    charges = [change(day, bucket=None, line_pos=day) for day in (1, 3, 5, 7)]
    source = ParquetExtracts(spark, extracts(rental_charges=charges))
    loader = MirrorLoader(warehouse)
    for day in (2, 6):
        with stopping_at(loader.log, "record"):
            loader.load(source, [spec], as_of=on(day))
        loader.load(source, [spec], as_of=on(day + 2))
    assert values(Mirror(warehouse, spec).read(), "line_pos") == [
        (1,),
        (3,),
        (5,),
        (7,),
    ]


def test_table_failure_is_logged_isolated_and_recovered_on_next_run(
    spark, extracts, warehouse
):
    bookings = [
        {"reservation_id": day, "updated_at": on(day), "landed_at": on(day)}
        for day in (1, 3, 5)
    ]
    source_dir = extracts(
        rentals=[change(day, contract_id=day) for day in (1, 3, 5)],
        reservations=bookings,
    )
    healthy_source = ParquetExtracts(spark, source_dir)
    failing_source = FailingSource(spark, source_dir, RESERVATIONS)
    loader = MirrorLoader(warehouse, count_mirrors=True)
    log_df = loader.replay(
        [(on(2), healthy_source), (on(4), failing_source), (on(6), healthy_source)],
        [RENTALS, RESERVATIONS],
    )

    assert values(
        log_df,
        "run_no",
        "table_name",
        "status",
        "rows_loaded",
        "mirror_rows",
        "marts_allowed",
    )[2:] == [
        (2, "rentals", "SUCCESS", 1, 2, False),
        (2, "reservations", "FAILED", 0, 1, False),
        (3, "rentals", "SUCCESS", 1, 3, True),
        (3, "reservations", "SUCCESS", 2, 3, True),
    ]
    assert "connection lost" in log_df.filter("status = 'FAILED'").first().error
    health_df = warehouse.table("control/load_health").read()
    assert values(health_df) == [
        ("rentals", on(6), "SUCCESS", 3, 3, 0),
        ("reservations", on(6), "SUCCESS", 3, 3, 1),
    ]


@pytest.mark.parametrize("full", [True, False], ids=["full", "incremental"])
def test_load_scans_batch_once_and_counts_correctly_after_task_retries(
    spark, extracts, warehouse, full
):
    spec = replace(RENTALS, versioned=False)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    rentals = [change(1 + i % 3, contract_id=i, customer_id=i % 2) for i in range(50)]
    df = ParquetExtracts(spark, extracts(rentals=rentals)).read(spec)
    source = SimpleNamespace(
        read=lambda _: fail_first_task_attempt(df.mapInArrow(count_rows, df.schema))
    )
    (result,) = MirrorLoader(warehouse).load(source, [spec], full, as_of=on(9))
    assert (result.rows_loaded, result.watermark, rows_scanned.value) == (50, on(3), 50)
    assert Mirror(warehouse, spec).frequent("customer_id").counts == {0: 25, 1: 25}


def test_key_sync_repairs_only_missing_stale_and_deleted_rows(
    spark, extracts, warehouse
):
    unchanged, stale, deleted = (
        change(1, line_pos=position, quantity=1) for position in (1, None, 3)
    )
    vehicles = [{"vehicle_id": vehicle_id, "plate": "OLD"} for vehicle_id in (1, 2)]
    drifted_dir = extracts(
        rental_charges=[unchanged, stale, deleted], vehicles=vehicles
    )
    upstream_dir = extracts(
        rentals=[change(1)],
        rental_charges=[
            unchanged,
            stale,
            change(2, line_pos=None, quantity=2),
            change(1, line_pos=4, quantity=4),
        ],
        vehicles=[vehicles[0], vehicles[1] | {"plate": "NEW"}],
    )
    specs = [RENTALS, RENTAL_CHARGES, VEHICLES]
    charges_mirror = Mirror(warehouse, RENTAL_CHARGES)
    loader = KeySyncLoader(warehouse)
    source = FailingSource(spark, upstream_dir, RENTALS)
    loader.load(ParquetExtracts(spark, drifted_dir), specs, as_of=on(5))
    with stopping_at(loader.log, "record"):
        loader.load(source, specs[1:2], as_of=on(6))
    assert [result.status for result in loader.load(source, specs, as_of=on(7))] == [
        "FAILED",
        "SUCCESS",
        "SUCCESS",
    ]

    files_before = list_data_files(charges_mirror)
    loader.load(source, specs[1:], as_of=on(8))
    assert list_data_files(charges_mirror) == files_before
    assert values(charges_mirror.read(), "line_pos", "quantity", LOADED_AT) == [
        (None, 2, on(7)),
        (1, 1, on(5)),
        (4, 4, on(7)),
    ]
    assert values(Mirror(warehouse, VEHICLES).read(), "plate", LOADED_AT) == [
        ("NEW", on(7)),
        ("OLD", on(5)),
    ]
    assert values(
        read_repaired_keys(warehouse, specs[1:]),
        "table_name",
        "line_pos",
        "action",
        "new_updated_at",
    ) == [
        ("rental_charges", None, "UPDATE", on(2)),
        ("rental_charges", 3, "DELETE", None),
        ("rental_charges", 4, "INSERT", on(1)),
        ("vehicles", None, "UPDATE", None),
    ]


def test_load_log_returns_last_successful_watermark_instead_of_maximum(warehouse):
    log = LoadLog(warehouse)
    results = [
        LoadResult("t", "FULL", "SUCCESS", 1, on(9)),
        LoadResult("t", "FULL", "SUCCESS", 1, on(3)),
    ]
    results.append(LoadResult("t", "FULL", "FAILED", error="no route"))
    for day, result in enumerate(results, start=1):
        with warehouse.unit_of_work(LOAD_LOG_TABLE) as unit_of_work:
            log.record([result], on(day), unit_of_work)
    assert log.marks() == {"t": on(3)}
    with pytest.raises(LoadFailedError, match="no route"):
        raise_on_failures(results)


def test_load_health_starts_with_full_load_and_sums_replayed_runs(spark, extracts):
    old_rental = {
        "contract_id": 99,
        "updated_at": "2020-01-01",
        "landed_at": "2020-01-01",
    }
    health_df = queries.load_health(
        spark, extracts(rentals=[change(1), old_rental], vehicles=[{"vehicle_id": 1}])
    )
    by_table = {
        name: tuple(rest)
        for name, *rest in values(health_df, "table_name", "last_status", "total_rows")
    }
    assert (by_table["rentals"], by_table["vehicles"], by_table["parties"]) == (
        ("SUCCESS", 2),
        ("SUCCESS", 2),
        ("EMPTY", 0),
    )


def test_rate_loader_falls_back_to_full_load_and_quarantines_invalid_records(
    spark, extracts, warehouse
):
    # The truncated and malformed records are synthetic.
    format_unquoted_rate = (
        '{{"valor": {0}, "vigenciadesde": "{1}", "vigenciahasta": "{1}"}}'.format
    )
    feed = [
        make_fx_record(1, "4000.5", "2024-01-05", "2024-01-07"),
        make_fx_record(2, "4001.5", "2024-01-05", "2024-01-07"),
        make_fx_record(3, "n/d", "2024-01-08"),
        make_fx_record(4, "4002", "2024-02-30"),
        {"record_no": 5, "body": '{"valor": "40'},
        {"record_no": 6, "body": format_unquoted_rate("1234567890.50", "2024-01-09")},
        {"record_no": 7, "body": format_unquoted_rate("4e3", "2024-01-10")},
    ]
    loader = RateLoader(warehouse)
    landing_path = loader.land(
        ParquetExtracts(spark, extracts(fx_feed=feed)).read(FX_FEED)
    )
    results = [
        loader.load(landing_path),
        loader.load(landing_path),
        loader.load(f"{landing_path}-missing"),
    ]

    expected_outcomes = [
        ("FULL", "SUCCESS"),
        ("INCREMENTAL", "EMPTY"),
        ("INCREMENTAL", "FAILED"),
    ]
    assert [
        (result.load_mode, result.status) for result in results
    ] == expected_outcomes
    assert values(LoadLog(warehouse).read(), "load_mode", "status") == expected_outcomes
    rates = values(loader.rates(), "valid_from", "rate")
    assert rates == [(date(2024, 1, 5), 4001.5), (date(2024, 1, 9), 1234567890.5)]
    expected_errors = [
        (3, "BAD_RATE"),
        (4, "BAD_DATE"),
        (5, "NOT_AN_OBJECT"),
        (7, "BAD_RATE"),
    ]
    assert values(loader.quarantine.read(), "record_no", "fault") == expected_errors


def test_conform_reservations_casts_valid_rows_and_quarantines_invalid_with_raw_text(
    spark, extracts, warehouse
):
    staged = [
        {"reservation_id": 1, "prepaid_local_text": "12.5"},
        {"reservation_id": 2, "prepaid_local_text": "12,5"},
    ]
    queries.conform_reservations(
        spark, extracts(reservations=staged), warehouse.folder.path
    )
    assert values(
        warehouse.table("typed/reservations").read(), "reservation_id", "prepaid_local"
    ) == [(1, 12.5)]
    quarantined_df = warehouse.table("quarantine/reservations").read()
    assert values(quarantined_df, "reservation_id", "prepaid_local_text") == [
        (2, "12,5")
    ]
