"""Source table readers for Parquet extracts and JDBC databases."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from numbers import Number
from typing import Any, Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.functions.columns import collection_literal
from forecourt.operators.conform import cast_to_schema
from forecourt.sources.catalog import TableSpec
from forecourt.sources.key_ranges import (
    SplitPoint,
    build_partition_predicates,
    compute_split_points,
)


class Source(Protocol):
    """Interface through which loads and marts read source tables."""

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table with its declared schema."""

    def discover(self, spec: TableSpec) -> DataFrame:
        """Read the table with the schema inferred from the source."""


@dataclass(frozen=True)
class ParquetExtracts:
    """Reads each table from a Parquet file or directory named ``<table>.parquet`` in a folder."""

    spark: SparkSession
    folder: str

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.schema).parquet(self._path(spec))

    def discover(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.parquet(self._path(spec))

    def _path(self, spec: TableSpec) -> str:
        return f"{self.folder}/{spec.name}.parquet"


@dataclass(frozen=True)
class JdbcSource:
    """Reads database tables over parallel JDBC connections, in equal-sized key range partitions.

    Attributes:
        url: JDBC connection URL.
        options: Additional Spark JDBC reader options, such as credentials.
        tables: Table name overrides for tables that are named differently in the database.
        connections: Maximum number of connections per table.
        nth_row: SQL clause template that selects the single row at a given offset. Defaults to standard SQL.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    tables: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16
    nth_row: str = "OFFSET {} ROWS FETCH FIRST 1 ROWS ONLY"

    def read(self, spec: TableSpec) -> DataFrame:
        return cast_to_schema(self.discover(spec), StructType.fromDDL(spec.schema))

    def discover(self, spec: TableSpec) -> DataFrame:
        table = self.tables.get(spec.name, spec.name)
        return self.spark.read.jdbc(
            self.url, table, predicates=self.parts(spec), properties=self._options
        )

    def parts(self, spec: TableSpec) -> list[str]:
        """Return one partition predicate per connection. A table without a key is read as a single partition."""
        if not spec.key:
            return build_partition_predicates((), ())
        table = self.tables.get(spec.name, spec.name)
        key_sql = ", ".join(spec.key)

        def fetch_key(predicate: str, offset: int) -> SplitPoint | None:
            query = (
                f"SELECT {key_sql} FROM {table} WHERE {predicate} ORDER BY {key_sql}"
            )
            row = self._row(f"{query} {self.nth_row.format(offset)}")
            return row and list(map(self._literal, row))

        (row_count,) = self._row(f"SELECT COUNT(*) AS n FROM {table}")
        return build_partition_predicates(
            spec.key,
            compute_split_points(spec.key, int(row_count), self.connections, fetch_key),
        )

    @property
    def _options(self) -> dict[str, str]:
        return {"fetchsize": "50000", "preferTimestampNTZ": "true", **self.options}

    def _row(self, query: str) -> Row | None:
        return next(
            iter(
                self.spark.read.jdbc(
                    self.url, f"({query}) q", properties=self._options
                ).collect()
            ),
            None,
        )

    def _literal(self, value: Any) -> str | None:
        """Format a value as a SQL literal, using Spark's JDBC dialect to quote and escape strings and timestamps."""
        if value is None or isinstance(value, Number):
            return None if value is None else str(value)
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).compileValue(str(value))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few control rows, such as log entries, without a Python worker."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(collection_literal(list(rows), f"array<struct<{schema}>>"))
    )
