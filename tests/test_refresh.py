"""Tests for the scheduled jobs, run through the CLI where a command exists."""

import re
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from forecourt.cli import main
from forecourt.commercial.queries import charges_by_code, closing_totals
from forecourt.exchange.rates import require_one_rate_per_day
from forecourt.fleet.overrides import StatusOverrideStore
from forecourt.fleet.queries import availability_grid
from forecourt.functions.dates import Period
from forecourt.invoicing.queries import uninvoiced_contracts
from forecourt.plans.build import ALL_MARTS
from forecourt.plans.model import Model, open_model, list_stored_marts
from forecourt.selection import Selection
from forecourt.settings import DEFAULT_SETTINGS
from forecourt.sources.catalog import RENTAL_CHARGES, RENTALS
from forecourt.sources.readers import ParquetExtracts, create_literal_df
from forecourt.sources.warehouse import Warehouse
from tests.support.compare import values
from tests.support.faults import FailingSource
from tests.support.plans import configured, physical_plan
from tests.support.tables import make_fx_record, write_extracts, write_file

HEADER = {
    "contract_id": 1,
    "branch_id": 5,
    "vehicle_id": 3,
    "handover_date": "2026-08-03",
    "net": "100",
    "vat": "19",
}
BASE = {"contract_id": 1, "charge_code": "T", "amount": "80", "amount_local": "800"}
COVERAGE = {
    "contract_id": 1,
    "line_pos": 2,
    "charge_code": "BF",
    "amount": "20",
    "amount_local": "200",
}
TABLES = {
    "rentals": [HEADER],
    "rental_charges": [BASE],
    "vehicles": [{"vehicle_id": 3, "plate": "AB1", "branch_id": 5}],
    "branches": [{"branch_id": 5}],
    "fx_feed": [make_fx_record(1, "4000", "2026-08-03")],
    "form_posts": [
        {
            "post_id": 1,
            "form_action": "create",
            "contract_text": "1",
            "counter_amount": "476000",
        }
    ],
    "ops_logs": [{"entry_id": 1, "log_kind": "incident", "branch_id": 5}],
}


def run(command: str, *args: object, **paths: object) -> None:
    flags = [
        token for name, path in paths.items() for token in (f"--{name}", str(path))
    ]
    main([command, *map(str, args), *flags, "--today", "2026-08-15"])


@pytest.fixture(scope="module")
def source_dir(spark, tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("source"), **TABLES)


@pytest.fixture(scope="module")
def refreshed(spark, source_dir, tmp_path_factory):
    """Return a fully refreshed warehouse, shared by tests that do not modify its marts."""
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("refreshed"))
    run("desk", source=source_dir, warehouse=warehouse.folder.path)
    run("refresh", "--full", source=source_dir, warehouse=warehouse.folder.path)
    return warehouse


def test_refresh_builds_all_marts_and_preserves_manual_entries(refreshed):
    assert list_stored_marts(refreshed) == set(ALL_MARTS)
    assert values(
        refreshed.table("desk/invoices").read(), "invoice_id", "contract_id"
    ) == [(-1, 1)]
    assert values(
        refreshed.table("desk/incident_log").read(), "entry_id", "status"
    ) == [(1, "ABIERTO")]
    steps = values(refreshed.table("control/refresh_steps").read(), "name", "status")
    assert steps == [("marts", "SUCCESS"), ("mirrors", "SUCCESS"), ("rates", "SUCCESS")]


def test_reports_run_on_warehouse_with_filters_and_exports(refreshed, tmp_path, capsys):
    run("run", "reconcile_open_invoices", data=refreshed.folder.path)
    assert "MATCH" in capsys.readouterr().out
    for branch, expected_count in ((5, 1), (6, 0)):
        run(
            "run",
            "closing_totals",
            "--branches",
            branch,
            data=refreshed.folder.path,
            csv=tmp_path,
        )
        (file,) = Path(capsys.readouterr().out.strip()).glob("*.csv")
        assert file.read_text().count("476000") == expected_count


@pytest.mark.parametrize("report", ["open_alerts", "latest_log_entries"])
def test_cli_branch_filter_cannot_bypass_allowed_branches(
    spark, refreshed, tmp_path, report
):
    for allowed, expected_count in (([5, 6], 1), ([6], 0), ([], 0)):
        output = tmp_path / str(len(allowed))
        run(
            "run",
            report,
            "--branches",
            5,
            "--allowed-branches",
            *allowed,
            data=refreshed.folder.path,
            parquet=output,
        )
        assert spark.read.parquet(str(output)).count() == expected_count


def test_report_filters_are_pushed_down_to_mart_scans(spark, refreshed):
    def get_scan_node(report, mart: str) -> str:
        with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            result_df = report(
                spark,
                refreshed.folder.path,
                Selection(Period(date(2026, 8, 1)), branches=[5]),
            )
            (line,) = [
                line
                for line in physical_plan(result_df).splitlines()
                if f"marts/{mart}]" in line
            ]
        assert result_df.count() == 1
        return line

    summary_scan = get_scan_node(closing_totals, "contract_summary")
    detail_scan = get_scan_node(charges_by_code, "charge_detail")
    assert (
        re.search(r"PartitionFilters: \[[^]]*branch_id#\d+L = 5", summary_scan)
        and "extra_codes" not in summary_scan
    )
    assert all(
        "GreaterThanOrEqual(handover_date,2026-08-01)" in line
        for line in (summary_scan, detail_scan)
    )


def test_report_accepts_only_declared_options(refreshed, capsys):
    run(
        "run",
        "contract_search",
        "--branches",
        5,
        "--set",
        "digits=1",
        "limit=3",
        data=refreshed.folder.path,
    )
    assert "119.00" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="digits, limit"):
        run("run", "contract_search", "--set", "text=1", data=refreshed.folder.path)


def test_report_rejects_unsupported_filter(refreshed):
    with pytest.raises(SystemExit, match="does not take"):
        run("run", "calendar_days", "--branches", 5, data=refreshed.folder.path)
    with pytest.raises(ValueError, match="by branch only"):
        run("run", "vehicle_state", "--since", "2026-01-01", data=refreshed.folder.path)


def test_stream_sync_status_and_list_commands(source_dir, refreshed, tmp_path, capsys):
    write_file(tmp_path / "rental_charges/one.parquet", RENTAL_CHARGES, [BASE])
    run("stream", "contract-billing", landing=tmp_path, warehouse=refreshed.folder.path)
    run("sync", source=source_dir, warehouse=refreshed.folder.path)
    run("status", warehouse=refreshed.folder.path)
    run("list")
    stdout = capsys.readouterr().out
    assert "fx_rates" in stdout and "advisor_commissions" in stdout
    assert values(refreshed.table("streams/contract_totals").read(), "gross") == [(80,)]


def test_incremental_refresh_loads_updates_and_repair_backfills_late_charges(
    source_dir, extracts, warehouse
):
    updated_rental = HEADER | {"net": "200", "updated_at": datetime(2026, 8, 9)}
    updated_dir = extracts(
        **TABLES
        | {"rentals": [HEADER, updated_rental], "rental_charges": [BASE, COVERAGE]}
    )
    summary = warehouse.table("marts/contract_summary")
    daily_close = warehouse.table("marts/daily_close")

    run(
        "refresh",
        "--full",
        "--skip-marts",
        source=source_dir,
        warehouse=warehouse.folder.path,
    )
    assert not list_stored_marts(warehouse)
    run("refresh", "--skip-rates", source=updated_dir, warehouse=warehouse.folder.path)
    assert values(summary.read(), "net_usd", "gross_usd") == [(200, 80)]

    run("repair-charges", source=updated_dir, warehouse=warehouse.folder.path)
    assert values(summary.read(), "net_usd", "gross_usd") == [(200, 100)]
    assert values(daily_close.read().filter("handovers > 0"), "revenue_local") == [
        (1000,)
    ]
    assert values(
        warehouse.table("reports/charge_repair").read(), "charge_code", "was_lost"
    ) == [("BF", True)]
    assert warehouse.table("marts/contract_360").version() == 1


def test_initial_refresh_loads_full_history_and_incremental_refresh_matches_source(
    spark, extracts, warehouse
):
    historical = {"contract_id": 2, "updated_at": datetime(2020, 1, 1)}
    invoices = [
        {"invoice_id": i, "contract_id": i, "total": "1", "prepaid_amount": "0"}
        for i in (1, 2)
    ]
    tables = TABLES | {
        "rentals": [HEADER, HEADER | historical],
        "rental_charges": [BASE, BASE | historical],
        "invoices": invoices[:1],
    }
    tables["rate_plans"] = [{"rate_plan": "STD", "valid_from": datetime(2019, 1, 1)}]
    warehouse_dir = warehouse.folder.path
    run("refresh", source=extracts(**tables), warehouse=warehouse_dir)
    assert values(uninvoiced_contracts(spark, warehouse_dir), "contract_id") == [(2,)]
    assert open_model(spark, warehouse_dir).rate_plans.count() == 1

    late_charge = COVERAGE | historical | {"landed_at": datetime(2026, 8, 9)}
    updated_dir = extracts(
        **tables
        | {
            "invoices": invoices,
            "rental_charges": [BASE, BASE | historical, late_charge],
        }
    )
    run("refresh", "--by-arrival", source=updated_dir, warehouse=warehouse_dir)
    assert uninvoiced_contracts(spark, warehouse_dir).isEmpty()
    assert values(closing_totals(spark, warehouse_dir)) == values(
        closing_totals(spark, updated_dir)
    )
    assert values(
        warehouse.table("marts/contract_summary").read(), "contract_id", "changed_run"
    ) == [(1, 1), (2, 2)]


def test_source_failure_during_build_leaves_all_marts_unchanged(
    spark, source_dir, warehouse
):
    mart_names = [
        "contract_summary",
        "charge_detail",
        "fact_rental_charges",
        "fact_rentals",
    ]
    Model(spark, ParquetExtracts(spark, source_dir), warehouse=warehouse).build(
        mart_names
    )
    with pytest.raises(SparkRuntimeException, match="connection lost"):
        Model(
            spark, FailingSource(spark, source_dir, RENTAL_CHARGES), warehouse=warehouse
        ).build(mart_names)
    assert [warehouse.table(f"marts/{name}").version() for name in mart_names] == [
        1,
        1,
        1,
        1,
    ]
    assert values(warehouse.table("marts/contract_summary").read(), "gross_usd") == [
        (80,)
    ]


def test_duplicate_rate_day_is_rejected(spark):
    with pytest.raises(ValueError, match="2 rows for 2026-08-03"):
        require_one_rate_per_day(
            create_literal_df(spark, [{"day": date(2026, 8, 3)}] * 2, "day date")
        )
