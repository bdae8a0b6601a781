"""Helpers for running NumPy code on the executors over size-bounded slices of text batches."""

from collections.abc import Callable, Iterator
from io import BytesIO
from pathlib import Path
from zipfile import ZIP_DEFLATED, ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.functions.columns import ColumnOrName
from forecourt.llm.shuffles import get_shuffle_partitions
from forecourt.sources.folders import create_scratch_folder

SLICE_BYTES = 1 << 19
SLICE_ROWS = 1 << 12

ColumnBatch = dict[str, np.ndarray | pa.Array | list]

_ARCHIVE_NAME = "forecourt-workers.zip"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application, whether or not it is installed there."""
    sc = spark.sparkContext
    if any(path.endswith(_ARCHIVE_NAME) for path in sc.listFiles):
        return
    package_dir = Path(__file__).parents[1]
    buffer = BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    folder = create_scratch_folder(spark, "package")
    folder.publish_bytes(_ARCHIVE_NAME, buffer.getvalue())
    sc.addPyFile(f"{folder.path}/{_ARCHIVE_NAME}")


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most `limit` bytes. An oversized value gets its own slice."""
    byte_offsets = np.concatenate(
        [[0], np.cumsum(pc.binary_length(values).fill_null(0).to_numpy())]
    )
    start = 0
    while start < len(values):
        max_stop = (
            int(
                np.searchsorted(byte_offsets, byte_offsets[start] + limit, side="right")
            )
            - 1
        )
        stop = min(max(max_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def apply_text_udf(
    func: Callable[[pa.Array], ColumnBatch], text_col: ColumnOrName, schema: str
) -> Column:
    """Apply `func` to one slice of texts at a time and return the results as a struct column matching `schema`."""
    ship_package(SparkSession.active())
    output_schema = arrow_schema(schema)

    def apply(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.record_batch(func(texts[row_slice]), output_schema).to_struct_array()
            for row_slice in iter_slices(texts)
        ]
        return pa.chunked_array(chunks, pa.struct(output_schema)).combine_chunks()

    return F.arrow_udf(apply, StructType.fromDDL(schema))(text_col)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], ColumnBatch],
    schema: str,
    sized_by: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each slice of rows, where a slice holds about `limit` bytes of the `sized_by` column."""
    ship_package(df.sparkSession)
    output_schema = arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[sized_by], limit):
                yield pa.record_batch(func(batch[row_slice]), output_schema)

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame,
    group_cols: list[str],
    func: Callable[[pa.Table], ColumnBatch],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group. The caller is responsible for bounding the group size.

    The partition count is explicit so that adaptive query execution (AQE), which coalesces by byte size,
    does not put groups that are small but expensive into a single task.
    """
    ship_package(df.sparkSession)
    output_schema = arrow_schema(schema)

    def apply(group: pa.Table) -> pa.Table:
        return pa.table(func(group), output_schema)

    return (
        df.repartition(get_shuffle_partitions(df), *group_cols)
        .groupBy(*group_cols)
        .applyInArrow(apply, schema)
    )
