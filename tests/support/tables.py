"""Helpers for writing small source tables from Python rows and inspecting warehouse data files."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.sources.catalog import ALL_TABLES, TableSpec
from forecourt.sources.warehouse import Table

Rows = Sequence[Mapping[str, Any]]

# Defaults for columns that a test row omits. Columns not listed here default to null.
DEFAULT_VALUES = {
    "tenant_code": 71,
    "updated_at": datetime(2026, 8, 1),
    "landed_at": datetime(2026, 8, 1),
    "revision": 0,
    "bucket": "M",
    "line_pos": 1,
    "serial_no": 0,
    "currency": "USD",
    "in_fleet": True,
    "finalized": False,
    "issue_date": "2026-08-01",
    "entry_date": "2026-08-01",
    "captured_at": datetime(2026, 8, 1),
    "posted_at": datetime(2026, 8, 1),
}


def to_arrow_table(spec: TableSpec, rows: Rows) -> pa.Table:
    """Build an Arrow table with the declared schema. Dates, timestamps and decimals may be passed as strings."""
    schema = to_arrow_schema(StructType.fromDDL(spec.schema))
    unknown_columns = {name for row in rows for name in row} - set(schema.names)
    assert not unknown_columns, f"{spec.name} has no columns {unknown_columns}"

    def get_value(row: Mapping[str, Any], field: pa.Field) -> Any:
        raw_value = row.get(field.name, DEFAULT_VALUES.get(field.name))
        return (
            pa.scalar(raw_value).cast(field.type).as_py()
            if isinstance(raw_value, str)
            else raw_value
        )

    return pa.Table.from_pylist(
        [{field.name: get_value(row, field) for field in schema} for row in rows],
        schema,
    )


def write_file(path: Path, spec: TableSpec, rows: Rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(spec, rows), path)


def write_extracts(folder: Path, **tables: Rows) -> str:
    """Write a Parquet extract for every source table. Omitted tables are written empty."""
    for spec in ALL_TABLES:
        write_file(folder / f"{spec.name}.parquet", spec, tables.pop(spec.name, []))
    assert not tables, f"Unknown tables {list(tables)}"
    return str(folder)


def make_fx_record(
    record_no: int, rate: str, valid_from: str, valid_to: str | None = None
) -> dict[str, Any]:
    dates = f'"vigenciadesde": "{valid_from}T00:00:00.000", "vigenciahasta": "{valid_to or valid_from}T00:00:00.000"'
    return {"record_no": record_no, "body": f'{{"valor": "{rate}", {dates}}}'}


def list_data_files(table: Table) -> set[Path]:
    """Return the table's Parquet files. Spark names each file uniquely, so a rewrite changes this set."""
    return set(Path(table.folder.path).rglob("*.parquet"))


def rewritten_partitions(table: Table, files_before: set[Path]) -> set[str]:
    return {
        str(file.parent.relative_to(table.folder.path))
        for file in files_before ^ list_data_files(table)
    }
