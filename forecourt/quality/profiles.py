"""Schema-driven column profiling for arbitrary tables.

Each table is scanned once regardless of its column count: columns are unpivoted and counted per value, and
partial aggregation collapses high-frequency values before the shuffle.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from forecourt.functions.columns import alias_columns
from forecourt.functions.numbers import zero_if_null, percent, total
from forecourt.operators.ordering import top_n_per_group
from forecourt.operators.reshape import explode_rows, union_all
from forecourt.sources.catalog import LANDED_AT
from forecourt.sources.folders import staged
from forecourt.sources.readers import create_literal_df

TablesByName = Mapping[str, DataFrame]
COLUMN_KEY = ["table_name", "column_name"]

# Substrings of a date or timestamp column name that suggest it records when a row was modified.
WATERMARK_HINTS = ("_datm", "_date", "upd", "modified", "changed")

# 2^14 HLL registers give distinct counts a standard error of 0.8%; medians have a rank error of at most 1/1000.
_SKETCH_BITS = 14
_MEDIAN_ACCURACY = 1000


def is_temporal(field: StructField) -> bool:
    return isinstance(field.dataType, DateType | TimestampNTZType | TimestampType)


def is_numeric(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType)


def get_profiled_fields(df: DataFrame) -> list[StructField]:
    """Return the fields to profile, excluding nested types and ingestion metadata columns."""
    return [
        field
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and field.name != LANDED_AT
        and not field.name.startswith("_")
    ]


def null_counts(tables: TablesByName) -> DataFrame:
    """Return row and null counts per column, without shuffling column values."""
    return _aggregate_per_column(tables, lambda field: {}).withColumn(
        "null_pct", _null_pct()
    )


def build_approx_profile(tables: TablesByName) -> DataFrame:
    """Return row and null counts per column, with approximate distinct counts and medians from fixed-size sketches."""

    def approx_aggregates(field: StructField) -> dict[str, Column]:
        value = _field_column(field)
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS
        )
        median = F.percentile_approx(value.cast("double"), 0.5, _MEDIAN_ACCURACY)
        return {
            "distinct_estimate": F.hll_sketch_estimate(sketch),
            "median_estimate": (
                median if is_numeric(field) else F.lit(None).cast("double")
            ),
        }

    return _aggregate_per_column(tables, approx_aggregates)


def data_dictionary(tables: TablesByName) -> DataFrame:
    """Return exact counts and min/max values per column, flagging likely key, categorical and watermark columns."""
    table_fields = [
        (name, field)
        for name, df in tables.items()
        for field in get_profiled_fields(df)
    ]
    metadata_df = create_literal_df(
        next(iter(tables.values())).sparkSession,
        (
            {
                "column_no": index,
                "table_name": name,
                "column_name": field.name,
                "hinted": _is_watermark_candidate(field),
            }
            for index, (name, field) in enumerate(table_fields)
        ),
        "column_no int, table_name string, column_name string, hinted boolean",
    )
    unpivoted_df = union_all(
        df.select(
            explode_rows(
                *[
                    _to_typed_slots(index, field)
                    for index, (field_table, field) in enumerate(table_fields)
                    if field_table == name
                ]
            )
        )
        for name, df in tables.items()
    )
    is_null = F.isnull("whole") & F.isnull("time") & F.isnull("text")
    numeric_value = F.when(
        F.col("numeric"),
        F.coalesce(F.col("whole").cast("double"), F.col("text").cast("double")),
    )
    stats_df = (
        unpivoted_df.groupBy(*unpivoted_df.columns)
        .count()
        .groupBy("column_no")
        .agg(
            *alias_columns(
                row_count=F.sum("count"),
                null_count=total(F.when(is_null, F.col("count"))),
                distinct_count=F.count_if(~is_null),
                min_number=F.min(numeric_value),
                max_number=F.max(numeric_value),
                min_time=F.min("time"),
                max_time=F.max("time"),
            )
        )
    )
    row_count = F.col("row_count")
    distinct_count = F.col("distinct_count")
    profile_df = metadata_df.join(stats_df, "column_no", "left").fillna(
        0, ["row_count", "null_count", "distinct_count"]
    )
    return profile_df.select(
        *COLUMN_KEY,
        "row_count",
        "null_count",
        _null_pct().alias("null_pct"),
        "distinct_count",
        "min_number",
        "max_number",
        "min_time",
        "max_time",
        *alias_columns(
            is_key=(row_count > 0) & (distinct_count == row_count),
            is_categorical=distinct_count.between(2, 20)
            & (row_count > 5 * distinct_count),
            is_watermark=F.col("hinted") & (2 * distinct_count > row_count),
        ),
    )


def frequent_values(
    tables: TablesByName,
    top_n: int = 5,
    num_examples: int = 3,
    max_cardinality: int = 100,
) -> DataFrame:
    """Return the most frequent values of low-cardinality string columns, and the smallest values of the others."""

    def unpivot_string_columns(name: str, df: DataFrame) -> DataFrame:
        string_columns = [
            _field_column(field)
            for field in df.schema
            if isinstance(field.dataType, StringType)
        ]
        return df.unpivot(
            [F.lit(name).alias("table_name")], string_columns, "column_name", "value"
        )

    tables_with_strings = {
        name: df for name, df in tables.items() if "string" in dict(df.dtypes).values()
    }
    unpivoted_df = union_all(
        unpivot_string_columns(name, df) for name, df in tables_with_strings.items()
    ).filter(F.isnotnull("value"))
    value_counts_df = staged(
        unpivoted_df.groupBy(*COLUMN_KEY, "value").agg(
            F.count("*").alias("occurrences")
        )
    )
    most_frequent_df = top_n_per_group(
        value_counts_df, [F.desc("occurrences"), "value"], top_n, by=COLUMN_KEY
    )
    examples_df = top_n_per_group(
        value_counts_df.drop("occurrences"), ["value"], num_examples, by=COLUMN_KEY
    )
    cardinality_df = value_counts_df.groupBy(*COLUMN_KEY).agg(
        F.count("*").alias("distinct_count")
    )
    return (
        union_all([most_frequent_df, examples_df])
        .join(cardinality_df, COLUMN_KEY)
        .filter(
            (F.col("distinct_count") <= max_cardinality) == F.isnotnull("occurrences")
        )
        .select(*COLUMN_KEY, "place", "value", "occurrences", "distinct_count")
    )


def _field_column(field: StructField) -> Column:
    return F.col(f"`{field.name}`")


def _null_pct() -> Column:
    return zero_if_null(percent("null_count", "row_count"))


def _is_watermark_candidate(field: StructField) -> bool:
    return is_temporal(field) and any(hint in field.name for hint in WATERMARK_HINTS)


def _to_typed_slots(column_no: int, field: StructField) -> dict[str, Column]:
    """Map a field to whichever of three typed columns holds it losslessly, leaving the other two null."""
    slot_types = {"whole": "bigint", "time": "timestamp_ntz", "text": "string"}
    target_slot = (
        "whole"
        if isinstance(field.dataType, IntegralType)
        else "time" if is_temporal(field) else "text"
    )
    values = {
        slot: (_field_column(field) if slot == target_slot else F.lit(None)).cast(dtype)
        for slot, dtype in slot_types.items()
    }
    return {
        "column_no": F.lit(column_no),
        "numeric": F.lit(is_numeric(field)),
        **values,
    }


def _aggregate_per_column(
    tables: TablesByName, extra_aggregates: Callable[[StructField], dict[str, Column]]
) -> DataFrame:
    """Compute row counts, null counts and extra aggregates per column, in one wide aggregation per table."""

    def build_stats_struct(field: StructField) -> Column:
        counts = {
            "row_count": F.count("*"),
            "null_count": F.count("*") - F.count(_field_column(field)),
        }
        return F.struct(
            *alias_columns(
                column_name=F.lit(field.name), **counts, **extra_aggregates(field)
            )
        )

    return union_all(
        df.agg(
            F.array(*map(build_stats_struct, get_profiled_fields(df))).alias("columns")
        ).select(F.lit(name).alias("table_name"), F.inline("columns"))
        for name, df in tables.items()
    )
