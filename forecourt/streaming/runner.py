"""Read landed files as a stream and run a job on each micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.catalog import TableSpec
from forecourt.sources.unit_of_work import UnitOfWork
from forecourt.sources.warehouse import Warehouse


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and batch size limit for a stream.

    Attributes:
        interval: Processing-time trigger interval, such as '5 minutes'. If unset, the stream processes
            all available files and stops.
        files_per_batch: Maximum number of files per micro-batch.
    """

    interval: str | None = None
    files_per_batch: int = 1000


AVAILABLE_NOW = TriggerConfig()


def read_file_stream(
    spark: SparkSession,
    landing_dir: str,
    spec: TableSpec,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream Parquet files recursively from ``<landing_dir>/<table>`` using the declared schema."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=trigger_config.files_per_batch
    )
    return reader.schema(spec.schema).parquet(f"{landing_dir}/{spec.name}")


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, UnitOfWork], None],
    trigger_config: TriggerConfig = AVAILABLE_NOW,
    job: str | None = None,
) -> None:
    """Call `process_batch` with each micro-batch and a unit of work, resuming from the checkpoint in the warehouse.

    Spark replays any batch missing from its commit log. A replayed batch is skipped if its unit of work already
    committed, which gives exactly-once semantics. The unit's label includes the checkpoint's query id, so a stream
    with a new checkpoint skips nothing. Set `job` to a shared unit-of-work name when other jobs write the same tables.
    """
    spark_context = warehouse.spark.sparkContext

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"{spark_context.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
        with warehouse.unit_of_work(job or f"streams/{name}", label) as uow:
            if not uow.is_done:
                process_batch(batch_df, uow)

    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", (warehouse.folder / f"checkpoints/{name}").path)
        .trigger(**trigger_options)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
