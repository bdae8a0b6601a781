from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrameWriter

from forecourt.billing import queries
from forecourt.billing.documents import ChargeDocuments
from forecourt.billing.lines import DETAIL_COLUMNS, FILTER_COLUMNS
from forecourt.billing.summary import SUMMARY_COLUMNS
from forecourt.commercial.queries import charges_by_bucket
from forecourt.definitions import load_definitions
from forecourt.exchange.queries import fx_variance
from forecourt.plans.build import ALL_MARTS
from forecourt.plans.model import open_model
from forecourt.settings import DEFAULT_SETTINGS
from forecourt.sources.catalog import RENTAL_CHARGES
from forecourt.sources.readers import ParquetExtracts
from tests.support.compare import (
    assert_matches_sql,
    to_decimals,
    get_single_row,
    values,
)
from tests.support.plans import (
    LARGE_DATA_CONFIG,
    assert_scalable,
    configured,
    largest_task_share,
    physical_plan,
    count_executed_scans,
)
from tests.support.tables import make_fx_record


def lines(document_key: dict, *charges: tuple[str, str], **overrides) -> list[dict]:
    return [
        document_key
        | {"line_pos": position, "charge_code": code, "amount": amount}
        | overrides
        for position, (code, amount) in enumerate(charges, start=1)
    ]


CONTRACT = {"contract_id": 1}
RESERVATION = {"reservation_id": 9}


@pytest.fixture
def worked_example(extracts):
    header = {
        "discount": "33.61",
        "net": "694.92",
        "vat": "132.03",
        "net_local": "2520941",
    }
    charges = [
        ("T", "475.20"),
        ("Y", "83.33"),
        ("BF", "100"),
        ("SL", "50"),
        ("AD", "20"),
    ]
    return extracts(
        rentals=[CONTRACT | header | {"handover_date": "2026-04-29"}],
        rental_charges=lines(CONTRACT, *charges),
        fx_feed=[make_fx_record(1, "3593.17", "2026-04-29")],
    )


def test_contract_summary_matches_worked_example(spark, worked_example):
    summary_df = queries.contract_summary(spark, worked_example)
    amounts = values(summary_df, "base_usd", "extras_usd", "gross_usd", "total_usd")
    assert amounts == [to_decimals("475.20", "253.33", "728.53", "826.95")]
    assert get_single_row(summary_df)["extra_codes"] == "AD, BF, SL, Y"


def test_contract_statement_matches_worked_example(spark, worked_example):
    rows = values(
        queries.contract_statement(spark, worked_example),
        "section",
        "line_no",
        "amount_usd",
    )
    assert [row[:2] for row in rows] == [(1, n) for n in range(1, 6)] + [
        (section, 0) for section in range(2, 7)
    ]
    assert tuple(row[2] for row in rows[5:]) == to_decimals(
        "728.53", "-33.61", "694.92", "132.03", "826.95"
    )


def test_fx_variance_matches_worked_example(spark, worked_example):
    assert values(
        fx_variance(spark, worked_example), "official_cop", "variance_cop"
    ) == [(2_496_966, -23_975)]


def test_live_charges_exclude_lines_missing_from_latest_revision(spark, extracts):
    original = lines(CONTRACT, ("T", "1"), ("Y", "2"), ("BF", "3"))
    corrected = lines(CONTRACT, ("T", "4"), ("Y", "5"), revision=1)
    extension = lines(CONTRACT, ("T", "6"), revision=1, serial_no=1)
    emptied = lines({"contract_id": 2}, ("T", "7")) + lines(
        {"contract_id": 2}, ("T", "8"), revision=1, bucket=None
    )
    live_df = queries.live_charges(
        spark, extracts(rental_charges=original + corrected + extension + emptied)
    )
    assert values(live_df, "amount") == [(4,), (5,), (6,)]


def test_prepaid_amount_per_line_is_reservation_total_for_bucket_and_code(
    spark, extracts
):
    secondary_lines = lines(CONTRACT, ("BF", "50"), bucket="S")
    data_dir = extracts(
        rentals=[CONTRACT | RESERVATION],
        reservation_charges=lines(
            RESERVATION, ("T", "200"), ("T", "100"), ("BF", "50")
        ),
        rental_charges=lines(CONTRACT, ("T", "400"), ("T", "100"), ("OW", "9"))
        + secondary_lines,
    )
    detail_df = queries.charge_detail(spark, data_dir).filter(
        "line_source = 'RENTAL_COUNTER'"
    )
    assert values(detail_df, "charge_code", "prepaid_usd", "counter_usd", "origin") == [
        ("BF", 0, 50, "COUNTER_CON_RESERVA"),
        ("OW", 0, 9, "COUNTER_AGREGADO"),
        ("T", 300, -200, "COUNTER_CON_RESERVA"),
        ("T", 300, 100, "COUNTER_CON_RESERVA"),
    ]


def test_unknown_charge_code_counts_toward_gross_but_not_base_or_extras(
    spark, extracts
):
    summary_df = queries.contract_summary(
        spark, extracts(rental_charges=lines(CONTRACT, ("T", "100"), ("ZZ", "10")))
    )
    assert values(summary_df, "base_usd", "extras_usd", "gross_usd", "net_usd") == [
        (100, None, 110, None)
    ]


@pytest.mark.parametrize(
    "name", ["live_charges", "charge_detail", "contract_summary", "daily_close"]
)
def test_salting_does_not_change_results(spark, awkward_dir, name):
    with configured(spark, LARGE_DATA_CONFIG):
        mart_df = getattr(
            open_model(spark, awkward_dir, replace(DEFAULT_SETTINGS, crowded_above=6)),
            name,
        )
        columns = {
            "contract_summary": SUMMARY_COLUMNS,
            "charge_detail": DETAIL_COLUMNS,
        }.get(name, mart_df.columns)
        assert_matches_sql(
            mart_df.select(*columns), awkward_dir, load_definitions()[name]
        )


def test_charge_detail_includes_contract_handover_date_and_branch(spark, awkward_dir):
    definitions = load_definitions()
    expected_sql = f"""SELECT contract_id, handover_date, branch_id
        FROM ({definitions["charge_detail"]}) LEFT JOIN ({definitions["current_rentals"]}) USING (contract_id)"""
    detail_df = open_model(spark, awkward_dir).charge_detail
    assert_matches_sql(
        detail_df.select("contract_id", *FILTER_COLUMNS), awkward_dir, expected_sql
    )


def test_salting_distributes_skewed_contract_across_partitions(spark, extracts):
    skewed = [CONTRACT | {"serial_no": i} for i in range(1000)]
    updates = [
        CONTRACT | {"updated_at": datetime(2026, 1, 1) + timedelta(minutes=i)}
        for i in range(500)
    ]
    unskewed = [{"contract_id": 2 + i // 4, "line_pos": i % 4} for i in range(2000)]
    df = ParquetExtracts(
        spark, extracts(rental_charges=skewed + updates + unskewed)
    ).read(RENTAL_CHARGES)
    with configured(spark, LARGE_DATA_CONFIG):
        unsalted_df, salted_df = (
            ChargeDocuments(df, RENTAL_CHARGES, limit).live_lines()
            for limit in (10_000, 20)
        )
        assert salted_df.count() == 3000
        assert (
            largest_task_share(unsalted_df) > 0.33
            and largest_task_share(salted_df) < 0.2
        )


def test_salting_handles_many_skewed_documents(spark, extracts):
    rows = [
        {"contract_id": contract, "revision": revision}
        for contract in range(1500)
        for revision in range(3)
    ]
    source_df = ParquetExtracts(spark, extracts(rental_charges=rows)).read(
        RENTAL_CHARGES
    )
    charges = ChargeDocuments(source_df, RENTAL_CHARGES, crowded_above=2)
    assert charges._crowded.count() == 1500
    assert values(charges.live_lines(), "contract_id", "revision") == [
        (contract, 2) for contract in range(1500)
    ]


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("contract_summary", "rentals"),
        ("charge_detail", "rentals"),
        ("charge_detail", "reservation_charges"),
        ("daily_close", "rentals"),
        ("annual_kpis", "rentals"),
    ],
)
def test_mart_scans_reused_source_table_once(spark, sample_dir, name, table):
    with configured(spark, LARGE_DATA_CONFIG):
        assert (
            count_executed_scans(getattr(open_model(spark, sample_dir), name), table)
            == 1
        )


@pytest.mark.parametrize(
    "report", [queries.contract_statement, queries.split_statement, charges_by_bucket]
)
def test_report_reads_charges_once_for_lines_and_totals(
    spark, worked_example, monkeypatch, report
):
    written, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: written.append(self._df) or write(self, path),
    )
    result_df = report(spark, worked_example)
    assert (
        sum(
            any("rental_charges" in file for file in df.inputFiles())
            for df in (*written, result_df)
        )
        == 1
    )


def test_contract_totals_shuffle_unskewed_documents_once(spark, sample_dir):
    with configured(spark, LARGE_DATA_CONFIG):
        plan = physical_plan(open_model(spark, sample_dir).contracts())
    assert (
        plan.count("Exchange hashpartitioning") == 2
    ), "one shuffle for the lines and one for the headers"


@pytest.mark.parametrize("name", ALL_MARTS)
def test_mart_avoids_nested_loop_joins_and_python_udfs(spark, empty_dir, name):
    assert_scalable(getattr(open_model(spark, empty_dir), name))
