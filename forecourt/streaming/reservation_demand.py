"""Incrementally maintain demand per branch and month as reservations are created, moved, cancelled and served."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.demand.outcomes import LOST_OUTCOMES, SERVED, OPEN
from forecourt.functions.columns import alias_columns
from forecourt.functions.dates import month_label
from forecourt.functions.numbers import totals
from forecourt.operators.differences import DELETE_FLAG
from forecourt.operators.id_sets import collect_id_ranges
from forecourt.operators.reshape import union_all
from forecourt.sources.catalog import RESERVATIONS, UPDATED_AT
from forecourt.sources.layout import Layout, ranged
from forecourt.sources.unit_of_work import UnitOfWork
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_file_stream,
    run_stream,
)
from forecourt.streaming.state import upsert_state, net_count

GROUP_KEY = ("branch_id", "month")
COUNTS_SCHEMA = "branch_id bigint, month string, reservations bigint, served bigint, lost bigint, still_open bigint"


class ReservationDemandStream:
    """Counts each reservation's latest version in its group and retracts the previous version from its old group."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.bookings = warehouse.table("streams/bookings", ranged(RESERVATIONS.key))
        self.counts = warehouse.table(
            "streams/demand_counts", Layout(GROUP_KEY)
        ).ensure(COUNTS_SCHEMA)

    def run(
        self, landing_dir: str, trigger_config: TriggerConfig = AVAILABLE_NOW
    ) -> None:
        source_df = read_file_stream(
            self.warehouse.spark, landing_dir, RESERVATIONS, trigger_config
        )
        stream = source_df.select(
            "reservation_id", UPDATED_AT, "branch_id", "handover_date", "outcome"
        )
        run_stream(
            stream, self.warehouse, "reservation_demand", self.process, trigger_config
        )

    def process(self, batch_df: DataFrame, uow: UnitOfWork) -> None:
        changelog_df = upsert_state(
            self.bookings, batch_df, collect_id_ranges(batch_df, "reservation_id"), uow
        )
        outcome = F.col("outcome")
        measures = {
            "reservations": net_count(F.lit(True)),
            "served": net_count(outcome == SERVED),
            "lost": net_count(outcome.isin(*LOST_OUTCOMES)),
            "still_open": net_count(outcome == OPEN),
        }
        deltas_df = (
            changelog_df.filter(F.isnotnull("handover_date"))
            .groupBy("branch_id", month_label("handover_date").alias("month"))
            .agg(*alias_columns(**measures, touched=F.lit(True)))
        )
        updated_counts_df = (
            union_all([self.counts.read(), deltas_df])
            .groupBy(*GROUP_KEY)
            .agg(*totals(*measures), F.bool_or("touched").alias("touched"))
        )
        self.counts.upsert(
            updated_counts_df.filter("touched").withColumn(
                DELETE_FLAG, F.col("reservations") == 0
            ),
            uow,
        )

    def result(self) -> DataFrame:
        return self.counts.read()
