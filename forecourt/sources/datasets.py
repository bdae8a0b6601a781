"""Partitioned Parquet datasets that any engine can read, with metastore-style metadata stored alongside."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from hashlib import sha256
from threading import Lock
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from forecourt.sources.folders import COMPRESSION_OPTIONS, Folder
from forecourt.sources.layout import Layout

METADATA_FILE = "_table.json"

_CATALOG_LOCK = Lock()


@dataclass(frozen=True)
class Dataset:
    """A folder of Parquet files and its table metadata.

    Attributes:
        schema: Stored schema, recorded because it cannot be inferred from an empty folder.
        version: Counter incremented on every data change.
        properties: Custom table properties set by the job that writes the table.
    """

    folder: Folder
    schema: StructType
    layout: Layout
    version: int = 0
    properties: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def from_json(cls, folder: Folder, metadata: Mapping[str, Any]) -> Self:
        schema = StructType.fromJson(metadata["schema"])
        layout = Layout(**metadata["layout"])
        return cls(folder, schema, layout, metadata["version"], metadata["properties"])

    def to_json(self) -> dict[str, Any]:
        schema = self.schema.jsonValue()
        layout = asdict(self.layout)
        return {
            "schema": schema,
            "layout": layout,
            "version": self.version,
            "properties": self.properties,
        }

    def describe(self) -> None:
        self.folder.write_json(METADATA_FILE, self.to_json())

    @property
    def visible(self) -> StructType:
        return StructType(
            [column for column in self.schema if column.name not in self.layout.hidden]
        )

    def scan(self, by_bucket: bool = False) -> DataFrame:
        """Read the files in size-based splits or, with `by_bucket`, via the session catalog to enable bucketing."""
        spark = self.folder.spark
        if not (by_bucket and self.layout.buckets):
            return spark.read.schema(self.schema).parquet(self.folder.path)
        with _CATALOG_LOCK:
            self._declare(self._catalog_name)
            spark.catalog.recoverPartitions(self._catalog_name)
            return spark.table(self._catalog_name)

    def undeclare(self) -> None:
        """Drop the catalog table that `scan` may have registered. The data files are not deleted."""
        if self.layout.buckets:
            self.folder.spark.sql(f"DROP TABLE IF EXISTS {self._catalog_name}")

    def overwrite(self, df: DataFrame, whole: bool = True) -> None:
        """Overwrite the entire dataset or, if `whole` is false, only the partitions present in `df`."""
        layout = self.layout
        options = {
            "partitionOverwriteMode": "static" if whole else "dynamic",
            **COMPRESSION_OPTIONS,
        }
        if not layout.buckets:
            sorted_df = (
                df.sortWithinPartitions(*layout.folders, *layout.sort_by)
                if layout.sort_by
                else df
            )
            sorted_df.write.options(**options).parquet(
                self.folder.path, "overwrite", layout.folders
            )
            return
        temp_table = f"forecourt_{uuid4().hex}"
        options_sql = ", ".join(
            f"'{option}' '{value}'" for option, value in options.items()
        )
        self._declare(temp_table, f"OPTIONS ({options_sql})")
        try:
            data_columns = [
                column for column in self.schema.names if column not in layout.folders
            ]
            df.selectExpr(*data_columns, *layout.folders).write.insertInto(
                temp_table, overwrite=True
            )
        finally:
            self.folder.spark.sql(f"DROP TABLE {temp_table}")

    def overwrite_with_nothing(self, partition: str) -> None:
        """Truncate a partition, leaving no data files. Dynamic overwrite skips partitions with no incoming rows."""
        empty_df = self.folder.spark.range(0).selectExpr("id", "id AS part")
        empty_df.write.option("partitionOverwriteMode", "static").parquet(
            (self.folder / partition).path, "overwrite", "part"
        )

    @property
    def _catalog_name(self) -> str:
        signature = f"{self.folder.path} {self.schema.simpleString()} {self.layout.folders} {self.layout.buckets}"
        return f"forecourt_{sha256(signature.encode()).hexdigest()[:32]}"

    def _declare(self, table_name: str, options_clause: str = "") -> None:
        layout = self.layout
        location = self.folder.path.replace("\\", "\\\\").replace("'", "\\'")
        self.folder.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({self.schema.toDDL()}) USING parquet {options_clause} "
            f"PARTITIONED BY ({', '.join(layout.folders)}) CLUSTERED BY ({layout.range_of}) "
            f"SORTED BY ({layout.range_of}) INTO {layout.buckets} BUCKETS LOCATION '{location}'"
        )
