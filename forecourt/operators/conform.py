"""Conform staged rows to the schema of a target table."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from forecourt.functions.dates import DATE_PATTERN, TIME_PATTERN
from forecourt.functions.text import cast_if_matches

# Placeholders that staging tools write for a missing number or timestamp.
NULL_MARKERS = ("", "NaT")


class SchemaMismatchError(ValueError):
    """Raised when the input is missing a column that a job was configured to use."""


def require_columns(
    df: DataFrame, required_cols: Iterable[str], label: str = "The input"
) -> None:
    existing_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in required_cols if name.lower() not in existing_cols]
    if missing_cols:
        raise SchemaMismatchError(
            f"{label} lacks the columns {', '.join(missing_cols)}"
        )


def clean_staged_value(col_name: str) -> Column:
    """Replace `NULL_MARKERS` in a staged string column with null."""
    return F.when(~F.col(col_name).isin(*NULL_MARKERS), F.col(col_name))


def cast_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Cast a DataFrame to the target schema. In ANSI mode, a value that cannot be cast fails the job."""
    if df.schema.simpleString() == target_schema.simpleString():
        return df
    require_columns(df, target_schema.names)
    string_cols = {
        field.name.lower()
        for field in df.schema
        if isinstance(field.dataType, StringType)
    }
    columns = []
    for field in target_schema:
        is_staged = field.name.lower() in string_cols and not isinstance(
            field.dataType, StringType
        )
        value = clean_staged_value(field.name) if is_staged else F.col(field.name)
        columns.append(value.cast(field.dataType).alias(field.name))
    return df.select(*columns)


def convert_staged(
    df: DataFrame, target_schema: StructType, suffix: str = "_text"
) -> DataFrame:
    """Select the target columns, parsing those staged as ``<name><suffix>`` without failing on malformed text.

    Invalid values become null. The staged columns are kept, and ``bad_column`` names each row's first invalid one.
    """
    staged_fields = {
        field.name + suffix: field
        for field in target_schema
        if field.name not in df.columns
    }
    require_columns(df, staged_fields)
    converted_df = df.withColumns(
        {
            field.name: _strict_cast(staged_col, field.dataType)
            for staged_col, field in staged_fields.items()
        }
    )
    cast_errors = [
        F.when(
            clean_staged_value(staged_col).isNotNull() & F.isnull(field.name),
            staged_col,
        )
        for staged_col, field in staged_fields.items()
    ]
    return converted_df.select(
        *[F.col(field.name).cast(field.dataType) for field in target_schema],
        *staged_fields,
        F.coalesce(*cast_errors, F.lit(None).cast("string")).alias("bad_column"),
    )


def _strict_cast(col_name: str, data_type: DataType) -> Column:
    if isinstance(data_type, DecimalType):
        fraction = rf"(?:\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
        pattern = (
            rf"-?[0-9]{{1,{max(data_type.precision - data_type.scale, 1)}}}{fraction}"
        )
    elif isinstance(data_type, IntegralType):
        pattern = "-?[0-9]+"
    elif isinstance(data_type, DateType):
        pattern = DATE_PATTERN
    elif isinstance(data_type, TimestampNTZType):
        pattern = f"{DATE_PATTERN} {TIME_PATTERN}"
    else:
        return F.col(col_name).try_cast(data_type)
    return cast_if_matches(col_name, pattern, data_type.simpleString())
