"""Crash-safe multi-table writes that neither lose nor duplicate data.

Every output is first written to a staging folder, leaving the tables unchanged. The list of pending writes is then
saved as the commit point, and only then are the tables overwritten from the staged data. A job that fails before the
commit point changes nothing. If it fails afterwards, its next run replays the pending writes before reading anything.
"""

from collections.abc import Collection
from dataclasses import dataclass, replace
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.parallel import run_concurrently
from forecourt.operators.tally import ObservedMetrics
from forecourt.sources.datasets import Dataset
from forecourt.sources.folders import COMPRESSION_OPTIONS, Folder, RunScopedFolder

_PROGRESS_FILE = "progress.json"


@dataclass(frozen=True)
class PendingWrite:
    """An unpublished change to one table.

    Attributes:
        target: The target table, with the metadata it will have after the write.
        staging: Path of the staged data, or None for a metadata-only change.
        partitions: Partitions to overwrite, or None for the whole table.
        is_new: Whether the table does not exist yet, in which case the staged folder is simply moved into place.
    """

    target: Dataset
    staging: str | None = None
    partitions: Collection[str] | None = None
    is_new: bool = False

    @classmethod
    def from_json(cls, spark: SparkSession, payload: dict[str, Any]) -> Self:
        return cls(
            Dataset.from_json(Folder(spark, payload["path"]), payload),
            *payload["change"],
        )

    def to_json(self) -> dict[str, Any]:
        change = [self.staging, self.partitions, self.is_new]
        return {
            "path": self.target.folder.path,
            "change": change,
            **self.target.to_json(),
        }

    @property
    def staged(self) -> Dataset:
        return replace(
            self.target, folder=Folder(self.target.folder.spark, self.staging)
        )

    def scan(self, by_bucket: bool = False) -> DataFrame:
        """Read the table as it will be once this write is published."""
        if not self.staging:
            return self.target.scan(by_bucket)
        if self.partitions is None:
            return self.staged.scan(by_bucket)
        unchanged_df = self.target.scan().filter(
            ~self.target.layout.in_partitions(self.partitions)
        )
        return unchanged_df.unionByName(self.staged.scan())

    def publish(self) -> None:
        """Apply the write to the target table. Idempotent, so it is safe to retry after a partial attempt."""
        if self.is_new:
            if self.staged.folder.exists():
                self.staged.describe()
                self.staged.folder.move_to(self.target.folder)
            return
        if self.staging:
            staged_df = self.staged.scan()
            self.target.overwrite(staged_df, whole=self.partitions is None)
            written_partitions = set(
                map(self.target.layout.partition_of, staged_df.inputFiles())
            )
            for partition in set(self.partitions or ()) - written_partitions:
                self.target.overwrite_with_nothing(partition)
        self.target.describe()


class UnitOfWork:
    """Context manager that commits its writes on exit and discards them if the block raises.

    Args:
        folder: The job's working folder. All jobs that write the same table must share it and must not run concurrently.
        label: Idempotency key for jobs that may receive the same work twice. See `is_done`.
    """

    def __init__(self, folder: Folder, label: str | None = None):
        self.folder = folder
        self.label = label
        self._staging = RunScopedFolder(folder)
        self._outputs: dict[str, PendingWrite] = {}
        self._last_label = None

    def __enter__(self) -> Self:
        progress = self.folder.read_json(_PROGRESS_FILE) or {
            "label": None,
            "outputs": [],
        }
        self._last_label = progress["label"]
        if progress["outputs"]:
            self._publish(
                [
                    PendingWrite.from_json(self.folder.spark, entry)
                    for entry in progress["outputs"]
                ],
                progress["label"],
            )
        return self

    def __exit__(
        self, exc_type: type[BaseException] | None, *exc_details: object
    ) -> None:
        outputs = list(self._outputs.values())
        if outputs and not exc_type:
            self.folder.write_json(
                _PROGRESS_FILE,
                {
                    "label": self.label,
                    "outputs": [output.to_json() for output in outputs],
                },
            )
            self._publish(outputs, self.label)
        for output in outputs:
            if output.staging:
                output.staged.undeclare()
        self._outputs.clear()
        self._staging.remove()

    @property
    def is_done(self) -> bool:
        """Whether the job's last committed unit of work had the same label."""
        return self.label is not None and self.label == self._last_label

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame to the staging folder and read it back. The result is valid until the unit ends."""
        path = (self._staging / uuid4().hex).path
        df.write.options(**COMPRESSION_OPTIONS).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def stage(
        self,
        output: PendingWrite,
        df: DataFrame,
        metrics: ObservedMetrics | None = None,
    ) -> None:
        """Write an output's rows to staging. Metrics are observed after the last shuffle, where counts are exact."""
        folder = output.target.folder
        if folder.path in self._outputs:
            raise ValueError(
                f"{folder.path} has already been changed in this unit of work"
            )
        if output.is_new and folder.exists():
            raise FileExistsError(
                f"{folder.path} holds something that is not one of this warehouse's tables"
            )
        output = replace(output, staging=(self._staging / uuid4().hex).path)
        output.staged.overwrite(metrics.on(df) if metrics else df)
        self.amend(output)

    def output_for(self, folder: Folder) -> PendingWrite | None:
        return self._outputs.get(folder.path)

    def amend(self, output: PendingWrite) -> None:
        self._outputs[output.target.folder.path] = output

    def withdraw(self, folder: Folder) -> None:
        """Discard the pending write for a table, if any."""
        self._outputs.pop(folder.path, None)

    def _publish(self, outputs: list[PendingWrite], label: str | None) -> None:
        """Publish the final output after all others, as it is usually a log that must not refer to unpublished rows."""
        run_concurrently(self.folder.spark, PendingWrite.publish, outputs[:-1])
        outputs[-1].publish()
        self.folder.write_json(_PROGRESS_FILE, {"label": label, "outputs": []})
