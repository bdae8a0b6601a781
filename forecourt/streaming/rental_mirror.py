"""Update the rentals mirror from landed extract files instead of a high-water mark, so late rows are not missed."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import utc_now
from forecourt.ingest.load_log import (
    EMPTY,
    LOAD_LOG_TABLE,
    STREAM,
    SUCCESS,
    LoadLog,
    LoadResult,
    try_load,
    raise_on_failures,
)
from forecourt.ingest.mirrors import TableLoad, Mirror, filter_by_tenant, with_lineage
from forecourt.operators.tally import ObservedMetrics
from forecourt.sources.catalog import RENTALS, UPDATED_AT
from forecourt.sources.layout import id_range
from forecourt.sources.unit_of_work import UnitOfWork
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_file_stream,
    run_stream,
)
from forecourt.streaming.state import REPLACED_COLUMN, get_updates_with_previous


class RentalMirrorStream:
    """Upserts the latest version of each contract into the rentals mirror, for one tenant or (by default) all."""

    def __init__(self, warehouse: Warehouse, tenant_code: int | None = None):
        self.warehouse = warehouse
        self.tenant_code = tenant_code
        self.mirror = Mirror(warehouse, RENTALS)
        self.log = LoadLog(warehouse)

    def run(
        self, landing_dir: str, trigger_config: TriggerConfig = AVAILABLE_NOW
    ) -> None:
        stream = filter_by_tenant(
            read_file_stream(
                self.warehouse.spark, landing_dir, RENTALS, trigger_config
            ),
            self.tenant_code,
        )
        run_stream(
            stream,
            self.warehouse,
            "rental_mirror",
            self.process,
            trigger_config,
            job=LOAD_LOG_TABLE,
        )

    def process(self, batch_df: DataFrame, uow: UnitOfWork) -> None:
        """Upsert and log a micro-batch. Failures are logged and raised so the checkpoint does not advance."""
        load = TableLoad(
            self.mirror, utc_now(), uow, self.mirror.code_tally(self.tenant_code)
        )
        result = try_load(RENTALS.name, STREAM, lambda: self._upsert(batch_df, load))
        if result.error:
            with self.warehouse.unit_of_work(LOAD_LOG_TABLE) as log_uow:
                self.log.record([result], load.run_at, log_uow)
        raise_on_failures([result])
        self.log.record([result], load.run_at, uow)

    def result(self) -> DataFrame:
        return self.mirror.read()

    def _upsert(self, batch_df: DataFrame, load: TableLoad) -> LoadResult:
        """Upsert newer versions. The reported count covers all input rows, including duplicates and stale versions."""
        metrics = ObservedMetrics(
            rows=F.count("*"),
            mark=F.max(UPDATED_AT),
            ranges=F.collect_set(id_range("contract_id")),
        )
        incoming_df = load.work.keep(metrics.on(load.delivered.on(batch_df)))
        self.mirror.ensure(
            with_lineage(incoming_df, RENTALS.name, load.run_at).schema.toNullable()
        )
        updates_df = get_updates_with_previous(
            incoming_df, self.mirror.read(ranges=metrics.get("ranges", ())), RENTALS.key
        )
        result = load.store(updates_df.drop(REPLACED_COLUMN), STREAM)
        row_count = metrics.get("rows", 0)
        return replace(
            result,
            status=SUCCESS if row_count else EMPTY,
            rows_loaded=row_count,
            watermark=metrics.get("mark"),
        )
