"""Check data profiles and approximate aggregates against exact reference values."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from forecourt.definitions import load_definitions
from forecourt.fleet.queries import approx_occupancy
from forecourt.operators.conform import SchemaMismatchError
from forecourt.quality import profiles, queries
from forecourt.sources import catalog
from tests.support.compare import assert_same_rows, run_sql, values


def read_column_values(
    data_dir: str, *specs: catalog.TableSpec
) -> dict[tuple[str, str], list]:
    tables = {
        spec.name: pq.read_table(Path(data_dir, f"{spec.name}.parquet")).to_pydict()
        for spec in specs
    }
    return {
        (table, name): col_values
        for table, columns in tables.items()
        for name, col_values in columns.items()
        if name not in ("channels", "landed_at")
    }


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2 if exact else 0)


def test_data_dictionary_matches_python_reference(spark, data_dir):
    expected = []
    for (table, name), col_values in read_column_values(
        data_dir, *catalog.EXTRACTS, catalog.VEHICLES, catalog.BRANCHES
    ).items():
        distinct = set(col_values) - {None}
        row_count = len(col_values)
        null_count = col_values.count(None)
        distinct_count = len(distinct)
        numbers = [float(value) for value in distinct if type(value) in (int, Decimal)]
        timestamps = [
            datetime.fromisoformat(value.isoformat())
            for value in distinct
            if isinstance(value, date)
        ]
        min_max = [
            agg(typed_values, default=None)
            for typed_values in (numbers, timestamps)
            for agg in (min, max)
        ]
        role_flags = (
            0 < row_count == distinct_count,
            2 <= distinct_count <= 20 and row_count > 5 * distinct_count,
            bool(timestamps)
            and distinct_count > row_count / 2
            and ("_date" in name or "upd" in name),
        )
        expected.append(
            (
                table,
                name,
                row_count,
                null_count,
                100 * null_count / max(row_count, 1),
                distinct_count,
                *min_max,
                *role_flags,
            )
        )
    assert_same_rows(values(queries.data_dictionary(spark, data_dir)), expected)
    assert_same_rows(
        values(queries.data_dictionary(spark, data_dir, quick=True)),
        [row[:5] for row in expected],
    )


def test_data_dictionary_handles_arbitrary_schema(spark):
    df = spark.sql(
        "SELECT id AS `a.b`, id / 4 AS share, map(1, 2) AS nested, 1 AS _lineage FROM range(3)"
    )
    profile_df = profiles.data_dictionary({"t": df})
    assert values(profile_df, "column_name", "max_number", "is_key") == [
        ("a.b", 2, True),
        ("share", 0.5, True),
    ]


def test_approx_column_profile_is_within_error_bounds(spark, data_dir):
    columns = read_column_values(
        data_dir, catalog.RENTAL_CHARGES, catalog.RESERVATION_CHARGES, catalog.RENTALS
    )
    estimates = queries.approx_column_profile(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(columns)
    for table, name, row_count, null_count, distinct_count, median in estimates:
        col_values = columns[table, name]
        numbers = [
            float(value) for value in col_values if type(value) in (int, Decimal)
        ]
        assert (row_count, null_count) == (len(col_values), col_values.count(None))
        assert is_close(distinct_count, len(set(col_values) - {None}))
        if numbers:
            assert median in numbers
            assert max(
                sum(n < median for n in numbers), sum(n > median for n in numbers)
            ) <= 0.51 * len(numbers)
        else:
            assert median is None


def test_approx_occupancy_is_within_error_bounds(spark, data_dir):
    _, exact_rows = run_sql(data_dir, load_definitions()["exact_occupancy"])
    estimates = {
        row[:3]: row[3:] for row in approx_occupancy(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_rows)
    for *group_key, car_days, occupied, vehicles in exact_rows:
        estimate = estimates[tuple(group_key)]
        assert (
            estimate[0] == car_days
            and is_close(estimate[1], occupied)
            and is_close(estimate[2], vehicles)
        )


def test_source_catalog_matches_stored_tables(spark, data_dir):
    expected = []
    for spec in catalog.UPSTREAM:
        table = pq.read_table(Path(data_dir, f"{spec.name}.parquet"))
        columns = table.to_pydict()
        time_cols = [
            field.name
            for field in table.schema
            if str(field.type).startswith(("date", "timestamp"))
        ]
        key_cols = [name for name in columns if name.endswith(("_id", "_code"))]
        tenant_row_count = (
            columns["tenant_code"].count(71) if "tenant_code" in columns else len(table)
        )
        updated_at_range = [
            agg(columns.get("updated_at", []), default=None) for agg in (min, max)
        ]
        expected.append(
            (
                spec.name,
                len(columns),
                time_cols,
                key_cols,
                len(table),
                tenant_row_count,
                *updated_at_range,
            )
        )
    assert_same_rows(values(queries.source_catalog(spark, data_dir)), expected)


@pytest.mark.parametrize(
    "mistake", [{"key": ("contract_no",)}, {"watermark": "contract_no"}]
)
def test_key_check_raises_on_missing_column(spark, empty_dir, mistake):
    with pytest.raises(
        SchemaMismatchError, match="rentals lacks the columns contract_no"
    ):
        queries.key_check(spark, empty_dir, [replace(catalog.RENTALS, **mistake)])
