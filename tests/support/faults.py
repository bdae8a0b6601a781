"""Fault injection helpers that make jobs fail at specific points."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.sources.catalog import TableSpec
from forecourt.sources.folders import Folder
from forecourt.sources.readers import ParquetExtracts


@contextmanager
def stopping_at(owner: object, method: str) -> Iterator[None]:
    """Simulate a process crash when the block calls `method`. The test fails if the method is never called."""
    with patch.object(
        owner, method, side_effect=RuntimeError("stopped")
    ), pytest.raises(Exception, match="stopped"):
        yield


@contextmanager
def stopping_within_write(number: int, kept_bytes: int) -> Iterator[None]:
    """Simulate a crash during the small-file write at zero-based index `number`, after writing `kept_bytes` bytes."""
    original_write = Folder._write
    write_counter = count()

    def failing_write(file: Folder, content: bytes) -> None:
        should_fail = next(write_counter) == number
        original_write(file, content[:kept_bytes] if should_fail else content)
        if should_fail:
            raise RuntimeError("stopped")

    with patch.object(Folder, "_write", failing_write), pytest.raises(
        RuntimeError, match="stopped"
    ):
        yield


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but make each task's first attempt fail after emitting all of its output."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(yield_then_fail_once, df.schema)


@dataclass(frozen=True)
class FailingSource(ParquetExtracts):
    """Parquet source in which reading the `broken` table fails during Spark job execution."""

    broken: TableSpec

    def read(self, spec: TableSpec) -> DataFrame:
        df = super().read(spec)
        if spec is not self.broken:
            return df
        return df.withColumn(
            "tenant_code", F.raise_error(F.lit("connection lost")).cast("int")
        )
