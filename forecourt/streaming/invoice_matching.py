"""Reconcile streaming invoices against their contracts, regardless of which arrives first."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.exchange.rates import join_rate
from forecourt.functions.money import to_pesos, amount_if_usd
from forecourt.invoicing.reconciliation import reconciliation_columns
from forecourt.operators.id_sets import collect_id_ranges
from forecourt.operators.joins import salted_join
from forecourt.operators.reshape import union_all
from forecourt.operators.versions import newest
from forecourt.settings import DEFAULT_SETTINGS, Settings
from forecourt.sources.catalog import INVOICES, RENTALS, UPDATED_AT
from forecourt.sources.layout import ranged
from forecourt.sources.unit_of_work import UnitOfWork
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_file_stream,
    run_stream,
)
from forecourt.streaming.state import get_updates_with_previous

CONTRACT_SCHEMA = (
    "contract_id bigint, updated_at timestamp_ntz, expected_cop decimal(28,0)"
)
VERDICT_SCHEMA = """invoice_id bigint, contract_id bigint, total decimal(18,2), expected_cop decimal(28,0),
    difference decimal(28,2), verdict string"""
VERDICT_KEY = ("contract_id", "invoice_id")


class InvoiceMatchingStream:
    """Maintains a reconciliation verdict for every invoice.

    An invoice whose contract has not arrived is marked 'UNKNOWN_CONTRACT'. Whenever a newer version of a
    contract arrives, its invoices are reconciled again. An invoice may be redelivered, but its contract must
    not change, because ``contract_id`` is part of the storage key.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        daily_rates: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        self.warehouse = warehouse
        self.daily_rates = daily_rates
        self.settings = settings
        self.contracts = warehouse.table("streams/contract_values", ranged(RENTALS.key))
        self.verdicts = warehouse.table("streams/invoice_verdicts", ranged(VERDICT_KEY))
        self.contracts.ensure(CONTRACT_SCHEMA)
        self.verdicts.ensure(VERDICT_SCHEMA)

    def run(
        self, landing_dir: str, trigger_config: TriggerConfig = AVAILABLE_NOW
    ) -> None:
        """Union both input directories into one stream so that their batches are applied sequentially."""
        invoices_df, rentals_df = (
            read_file_stream(self.warehouse.spark, landing_dir, spec, trigger_config)
            for spec in (INVOICES, RENTALS)
        )
        stream = union_all(
            [
                invoices_df.select("invoice_id", "contract_id", "total", "captured_at"),
                rentals_df.select(
                    "contract_id", UPDATED_AT, "handover_date", "currency", "net", "vat"
                ),
            ]
        )
        run_stream(
            stream, self.warehouse, "invoice_matching", self.process, trigger_config
        )

    def process(self, batch_df: DataFrame, uow: UnitOfWork) -> None:
        """Process a micro-batch of rentals and invoices. Rows with a non-null ``invoice_id`` are invoices."""
        id_ranges = collect_id_ranges(batch_df, "contract_id")
        updated_contracts_df = self._update_contracts(
            batch_df.filter(F.isnull("invoice_id")), uow, id_ranges
        )
        affected_invoices_df = salted_join(
            self.verdicts.read(ranges=id_ranges).select(
                "invoice_id", "contract_id", "total"
            ),
            updated_contracts_df.select("contract_id"),
            "contract_id",
            "left_semi",
            spread_by="invoice_id",
        )
        incoming_invoices_df = batch_df.filter(F.isnotnull("invoice_id")).select(
            *affected_invoices_df.columns, "captured_at"
        )
        pending_invoices_df = newest(
            union_all([affected_invoices_df, incoming_invoices_df]),
            VERDICT_KEY,
            "captured_at",
        )
        contracts_df = self.contracts.read(ranges=id_ranges, after=uow)
        joined_df = salted_join(
            pending_invoices_df, contracts_df, "contract_id", spread_by="invoice_id"
        )
        verdict_columns = reconciliation_columns(
            F.col("expected_cop"), F.isnotnull(UPDATED_AT), self.settings
        )
        self.verdicts.upsert(joined_df.withColumns(verdict_columns), uow)

    def result(self) -> DataFrame:
        return self.verdicts.read().drop("total")

    def _update_contracts(
        self, rentals_df: DataFrame, uow: UnitOfWork, id_ranges: list[int]
    ) -> DataFrame:
        expected_cop = to_pesos(amount_if_usd(F.col("net") + F.col("vat")))
        contract_values_df = join_rate(rentals_df, self.daily_rates).select(
            "contract_id", UPDATED_AT, expected_cop.alias("expected_cop")
        )
        updates_df = get_updates_with_previous(
            contract_values_df, self.contracts.read(ranges=id_ranges), RENTALS.key
        )
        return self.contracts.upsert(updates_df, uow)
