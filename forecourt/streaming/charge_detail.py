"""Incrementally maintain each charge line's prepaid/counter split as lines and headers arrive in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.billing.lines import DETAIL_COLUMNS
from forecourt.billing.subset import ContractSubset
from forecourt.operators.differences import build_replacement_batch
from forecourt.operators.id_sets import IdSet, collect_id_ranges
from forecourt.operators.joins import salted_join
from forecourt.operators.parallel import run_concurrently
from forecourt.operators.reshape import union_all
from forecourt.settings import DEFAULT_SETTINGS, Settings
from forecourt.sources.catalog import (
    RENTAL_CHARGES,
    RENTALS,
    RESERVATION_CHARGES,
    TableSpec,
)
from forecourt.sources.layout import ranged
from forecourt.sources.unit_of_work import UnitOfWork
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_file_stream,
    run_stream,
)
from forecourt.streaming.state import get_updates

INPUT_SPECS = (RENTALS, RENTAL_CHARGES, RESERVATION_CHARGES)
BOOKING_KEY = ("reservation_id", "contract_id")
DETAIL_SCHEMA = """contract_id bigint, line_source string, bucket string, line_pos int, serial_no bigint,
    charge_code string, category string, currency string, amount_usd decimal(18,2), prepaid_usd decimal(28,2),
    counter_usd decimal(28,2), with_vat_usd decimal(28,2), matches_reservation int, origin string, payer string"""


class ChargeDetailStream:
    """Stores the latest version of each header and line, and recomputes charge detail for affected contracts.

    ``bookings`` maps each reservation to every contract that has ever referenced it, so new reservation lines
    can be matched to contracts without scanning all headers. A stale entry only causes an extra recomputation.
    """

    def __init__(self, warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS):
        self.warehouse = warehouse
        self.settings = settings
        self.versions = {
            spec: warehouse.table(f"streams/detail_{spec.name}", ranged(spec.key))
            for spec in INPUT_SPECS
        }
        for spec, table in self.versions.items():
            table.ensure(spec.schema)
        self.bookings = warehouse.table("streams/detail_bookings", ranged(BOOKING_KEY))
        self.bookings.ensure("reservation_id bigint, contract_id bigint")
        self.detail = warehouse.table(
            "streams/charge_detail", ranged(RENTALS.key)
        ).ensure(DETAIL_SCHEMA)

    def run(
        self, landing_dir: str, trigger_config: TriggerConfig = AVAILABLE_NOW
    ) -> None:
        """Union the three input directories into one stream so that their batches are applied sequentially."""
        stream = union_all(
            read_file_stream(
                self.warehouse.spark, landing_dir, spec, trigger_config
            ).select(F.struct("*").alias(spec.name))
            for spec in INPUT_SPECS
        )
        run_stream(
            stream, self.warehouse, "charge_detail", self.process, trigger_config
        )

    def process(self, batch_df: DataFrame, uow: UnitOfWork) -> None:
        """Process a micro-batch in which each row populates the struct column named after its source table."""

        def upsert_updates(spec: TableSpec) -> DataFrame:
            incoming_df = batch_df.filter(F.isnotnull(spec.name)).select(
                f"{spec.name}.*"
            )
            stored_df = self.versions[spec].read(
                ranges=collect_id_ranges(incoming_df, spec.key[0])
            )
            return self.versions[spec].upsert(
                get_updates(incoming_df, stored_df, spec.key), uow
            )

        def read_id_ranges(spec: TableSpec, ids: IdSet) -> DataFrame:
            return self.versions[spec].read(ranges=ids.ranges, after=uow)

        headers_df, rental_lines_df, reservation_lines_df = run_concurrently(
            self.warehouse.spark, upsert_updates, INPUT_SPECS
        )
        self.bookings.upsert(headers_df.filter(F.col("reservation_id") > 0), uow)
        reservation_ids_df = reservation_lines_df.select("reservation_id").distinct()
        bookings_df = self.bookings.read(
            ranges=collect_id_ranges(reservation_ids_df, "reservation_id"), after=uow
        )
        affected_bookings_df = salted_join(
            bookings_df,
            reservation_ids_df,
            "reservation_id",
            "left_semi",
            spread_by="contract_id",
        )

        affected_ids_df = union_all(
            df.select("contract_id")
            for df in (headers_df, rental_lines_df, affected_bookings_df)
        ).distinct()
        detail_df = ContractSubset(
            IdSet.of(affected_ids_df, "contract_id"), read_id_ranges, self.settings
        ).charge_detail()
        self.detail.upsert(build_replacement_batch(affected_ids_df, detail_df), uow)

    def result(self) -> DataFrame:
        return self.detail.read().select(*DETAIL_COLUMNS)
