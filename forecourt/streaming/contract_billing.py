"""Incrementally maintain billed totals per contract as charge lines, edits and corrections arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.billing.documents import has_bucket_and_position
from forecourt.functions.charge_codes import category, if_base, if_extra
from forecourt.functions.numbers import totals
from forecourt.operators.id_sets import collect_id_ranges
from forecourt.operators.versions import newest
from forecourt.sources.catalog import RENTAL_CHARGES, UPDATED_AT
from forecourt.sources.layout import ranged
from forecourt.sources.unit_of_work import UnitOfWork
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_file_stream,
    run_stream,
)
from forecourt.streaming.state import upsert_state, net_change, net_count

TOTALS_SCHEMA = """contract_id bigint, revision int, lines bigint, gross decimal(28,2), base decimal(28,2),
    extras decimal(28,2), gross_local decimal(30,5)"""


class ContractBillingStream:
    """Applies each micro-batch's deltas to the stored totals.

    Totals are never recomputed from a contract's lines. This avoids skew: a standing account with a third
    of all lines is never shuffled into a single partition.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.lines = warehouse.table("streams/charge_lines", ranged(RENTAL_CHARGES.key))
        self.totals = warehouse.table(
            "streams/contract_totals", ranged(("contract_id",))
        ).ensure(TOTALS_SCHEMA)

    def run(
        self, landing_dir: str, trigger_config: TriggerConfig = AVAILABLE_NOW
    ) -> None:
        source_df = read_file_stream(
            self.warehouse.spark, landing_dir, RENTAL_CHARGES, trigger_config
        )
        stream = source_df.select(
            *RENTAL_CHARGES.key, UPDATED_AT, "charge_code", "amount", "amount_local"
        )
        run_stream(
            stream, self.warehouse, "contract_billing", self.process, trigger_config
        )

    def process(self, batch_df: DataFrame, uow: UnitOfWork) -> None:
        id_ranges = collect_id_ranges(batch_df, "contract_id")
        deltas_df = _net_changes_by_revision(
            upsert_state(self.lines, batch_df, id_ranges, uow)
        )
        stored_totals_df = self.totals.read(ranges=id_ranges).join(
            deltas_df.select("contract_id"), "contract_id", "left_semi"
        )
        # A revision higher than the stored one has no earlier lines, so its deltas equal its totals.
        revision_totals_df = (
            stored_totals_df.unionByName(deltas_df)
            .groupBy("contract_id", "revision")
            .agg(*totals("lines", "gross", "base", "extras", "gross_local"))
        )
        self.totals.upsert(newest(revision_totals_df, ["contract_id"], "revision"), uow)

    def result(self) -> DataFrame:
        return self.totals.read()


def _net_changes_by_revision(changelog_df: DataFrame) -> DataFrame:
    amounts = {
        "gross": F.col("amount"),
        "base": if_base("amount"),
        "extras": if_extra("amount"),
        "gross_local": F.col("amount_local"),
    }
    return (
        changelog_df.withColumn("category", category())
        .groupBy("contract_id", "revision")
        .agg(
            net_count(has_bucket_and_position()).alias("lines"),
            *[
                net_change(F.when(has_bucket_and_position(), amount)).alias(name)
                for name, amount in amounts.items()
            ],
        )
    )
