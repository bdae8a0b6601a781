"""Table-level profiles for choosing a source's load strategy and verifying the loaded data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import alias_columns
from forecourt.operators.reshape import union_all
from forecourt.quality.profiles import TablesByName, is_temporal
from forecourt.sources.catalog import TENANT, UPDATED_AT

KEY_SUFFIXES = ("_id", "_code")


def describe_tables(tables: TablesByName, tenant_code: int | None) -> DataFrame:
    """Return each table's candidate watermark and key columns, total and tenant row counts, and update time range."""

    def describe_table(name: str, df: DataFrame) -> DataFrame:
        filter_by_tenant = TENANT in df.columns and tenant_code is not None
        updated_at = (
            F.col(UPDATED_AT) if UPDATED_AT in df.columns else F.lit(None)
        ).cast("timestamp_ntz")
        return df.agg(
            *alias_columns(
                table_name=F.lit(name),
                column_count=F.lit(len(df.columns)),
                temporal_columns=_string_array_literal(
                    [field.name for field in df.schema if is_temporal(field)]
                ),
                key_candidates=_string_array_literal(
                    [column for column in df.columns if column.endswith(KEY_SUFFIXES)]
                ),
                total_rows=F.count("*"),
                tenant_rows=(
                    F.count_if(F.col(TENANT) == tenant_code)
                    if filter_by_tenant
                    else F.count("*")
                ),
                first_update=F.min(updated_at),
                last_update=F.max(updated_at),
            )
        )

    return union_all(describe_table(name, df) for name, df in tables.items())


def summarize_table_coverage(
    tables: TablesByName, date_columns: Mapping[str, str]
) -> DataFrame:
    """Return each table's row count, plus the range and non-null count of its business date column if it has one."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        date_column = date_columns.get(name)
        business_date = (F.col(date_column) if date_column else F.lit(None)).cast(
            "date"
        )
        return df.agg(
            *alias_columns(
                table_name=F.lit(name),
                row_count=F.count("*"),
                date_column=F.lit(date_column).cast("string"),
                dated_rows=F.count(business_date),
                first_day=F.min(business_date),
                last_day=F.max(business_date),
            )
        )

    return union_all(summarize_table(name, df) for name, df in tables.items())


def _string_array_literal(names: list[str]) -> Column:
    return F.lit(names).cast("array<string>")
