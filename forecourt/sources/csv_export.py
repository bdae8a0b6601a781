"""CSV exports for spreadsheets and accounting.

An export folder holds numbered versions, and readers use the latest complete one. A new version
therefore supersedes the previous one only once it is fully written. Nothing in the folder is ever deleted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DoubleType,
    FloatType,
    MapType,
    StructField,
    StructType,
    TimestampType,
)

from forecourt.sources.folders import Folder

EXPORT_VERSION_PREFIX = "edition-"

# RFC 4180 quoting, preserving leading and trailing whitespace, line breaks and microseconds.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def flatten_cells(df: DataFrame) -> DataFrame:
    """Make columns spreadsheet-safe: serialize complex types, null out NaN and infinity, and drop time zones."""
    return df.select(*[_to_csv_cell(field).alias(field.name) for field in df.schema])


def _to_csv_cell(field: StructField) -> Column:
    column = F.col(field.name)
    data_type = field.dataType
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, AtomicType
    ):
        return F.array_join(column.cast("array<string>"), ", ")
    if isinstance(data_type, ArrayType | MapType | StructType):
        return F.to_json(column)
    if isinstance(data_type, DoubleType | FloatType):
        return F.when(F.abs(column) < float("inf"), column)
    if isinstance(data_type, TimestampType):
        return column.cast("timestamp_ntz")
    return column


def export_csv(df: DataFrame, folder: Folder) -> str:
    """Write a new export version in parallel and return its path. Sort order is preserved in file name order."""
    path = (
        folder / f"{EXPORT_VERSION_PREFIX}{folder.next_number(EXPORT_VERSION_PREFIX)}"
    ).path
    flatten_cells(df).write.options(**CSV_OPTIONS).csv(path)
    return path


def read_latest_export(folder: Folder, schema: str | StructType) -> DataFrame:
    """Read the latest complete export version, failing on any row that does not match the schema."""
    for version in reversed(folder.numbers(EXPORT_VERSION_PREFIX)):
        version_dir = folder / f"{EXPORT_VERSION_PREFIX}{version}"
        if (version_dir / "_SUCCESS").exists():
            return (
                folder.spark.read.schema(schema)
                .options(**CSV_OPTIONS, mode="FAILFAST")
                .csv(version_dir.path)
            )
    raise FileNotFoundError(f"No complete export in {folder.path}")
