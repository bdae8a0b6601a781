"""The invoice table and the operations that update it."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.exchange.rates import local_day
from forecourt.functions.columns import is_true, alias_columns
from forecourt.invoicing.forms import (
    POST_ORDER_COLUMNS,
    UNKNOWN_INVOICE,
    apply_invoice_changes,
    validate_change_posts,
    validate_new_invoices,
    vat_columns,
)
from forecourt.operators.ordering import with_row_numbers
from forecourt.operators.reshape import union_all
from forecourt.settings import DEFAULT_SETTINGS, Settings
from forecourt.sources.journal import ACCEPTED, Journal
from forecourt.sources.layout import ranged
from forecourt.sources.unit_of_work import UnitOfWork
from forecourt.sources.warehouse import Warehouse

DELIVERED, CREATED = "DELIVERED", "CREATED"

INVOICE_SCHEMA = """invoice_id bigint, contract_id bigint, branch_id bigint, issue_date date, invoice_no string,
    total decimal(18,2), base decimal(18,2), vat decimal(18,2), prepaid_amount decimal(18,2),
    counter_amount decimal(18,2), prepaid boolean, finalized boolean, finalized_at timestamp_ntz, reviewed boolean,
    note string, captured_by string, captured_at timestamp_ntz, origin string, source_id bigint"""


class InvoiceBook:
    """The invoice table, with journals that make source imports and form posts idempotent.

    ``origin`` records whether an invoice came from the source or a 'create' post, and ``source_id`` is its id there.
    Source ids count up, so locally created invoices get descending negative ids to avoid collisions.
    """

    def __init__(self, warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS):
        self.table = warehouse.table("desk/invoices", ranged(("invoice_id",)))
        self.deliveries = Journal(warehouse, "invoice_deliveries", "invoice_id")
        self.intake = Journal(warehouse, "invoice_intake", "post_id")
        self.changes = Journal(warehouse, "invoice_changes", "post_id")
        self.settings = settings

    def create(self) -> None:
        self.table.ensure(INVOICE_SCHEMA)

    def take_over(self, invoices_df: DataFrame) -> None:
        """Insert source invoices that have not been imported before. A null ``reviewed`` on legacy rows becomes false.

        Previously imported invoices are skipped, so a redelivery cannot undo a change or restore a deleted invoice.
        """
        with self._changing() as work:
            new_invoices_df = self.deliveries.unseen(invoices_df).withColumns(
                {
                    "reviewed": is_true("reviewed"),
                    "origin": F.lit(DELIVERED),
                    "source_id": F.col("invoice_id"),
                }
            )
            written_df = self._store(new_invoices_df, work)
            self.deliveries.record(
                written_df.select("invoice_id", F.lit(ACCEPTED).alias("verdict")), work
            )

    def apply_posts(self, posts_df: DataFrame) -> None:
        """Apply all unprocessed invoice posts in timestamp order, so a delete can free a contract for a new invoice."""
        with self._changing() as work:
            invoices_df = self.table.read()
            changes_df = work.keep(
                validate_change_posts(self.changes.unseen(posts_df), invoices_df)
            )
            drafts_df = work.keep(
                validate_new_invoices(
                    self.intake.unseen(posts_df),
                    invoices_df,
                    self.settings.vat_pct,
                    changes_df,
                )
            )
            self._store(
                union_all(
                    [
                        apply_invoice_changes(changes_df, invoices_df),
                        self._issued(drafts_df, posts_df, invoices_df),
                    ]
                ),
                work,
            )
            self.intake.record(drafts_df, work)
            self.changes.record(changes_df, work)

    def admit(self, posts_df: DataFrame) -> None:
        """Create open invoices from the unprocessed 'create' posts that pass validation, ignoring other actions."""
        with self._changing() as work:
            invoices_df = self.table.read()
            drafts_df = work.keep(
                validate_new_invoices(
                    self.intake.unseen(posts_df), invoices_df, self.settings.vat_pct
                )
            )
            self._store(self._issued(drafts_df, posts_df, invoices_df), work)
            self.intake.record(drafts_df, work)

    def apply_changes(self, posts_df: DataFrame) -> None:
        """Merge the unprocessed edit, finalize, review, reopen and delete posts into the invoices they reference."""
        with self._changing() as work:
            invoices_df = self.table.read()
            changes_df = work.keep(
                validate_change_posts(self.changes.unseen(posts_df), invoices_df)
            )
            self._store(apply_invoice_changes(changes_df, invoices_df), work)
            self.changes.record(changes_df, work)

    def with_change_counts(self) -> DataFrame:
        """Return the invoices with their counts of ``applied`` and ``refused`` change posts."""
        is_accepted = F.col("verdict") == ACCEPTED
        counts_df = (
            self.changes.read()
            .filter(F.col("verdict") != UNKNOWN_INVOICE)
            .groupBy("invoice_id")
            .agg(
                *alias_columns(
                    applied=F.count_if(is_accepted), refused=F.count_if(~is_accepted)
                )
            )
        )
        return (
            self.table.read()
            .join(counts_df, "invoice_id", "left")
            .fillna(0, ["applied", "refused"])
        )

    @contextmanager
    def _changing(self) -> Iterator[UnitOfWork]:
        with self.table.warehouse.unit_of_work("invoices") as work:
            self.create()
            yield work

    def _store(self, invoices_df: DataFrame, work: UnitOfWork) -> DataFrame:
        return self.table.upsert(
            invoices_df.withColumns(vat_columns(self.settings.vat_pct)), work
        )

    def _issued(
        self, drafts_df: DataFrame, posts_df: DataFrame, invoices_df: DataFrame
    ) -> DataFrame:
        """Convert accepted drafts to open invoices, with ids below any used by an invoice or referenced by a post."""
        id_source_dfs = [
            invoices_df,
            posts_df,
            *([self.changes.read()] if self.changes.table.exists() else []),
        ]
        min_invoice_id = (
            union_all(df.select("invoice_id") for df in id_source_dfs)
            .agg(F.min("invoice_id"))
            .first()[0]
        )
        return with_row_numbers(
            drafts_df.filter(F.col("verdict") == ACCEPTED), POST_ORDER_COLUMNS
        ).withColumns(
            {
                "invoice_id": min(min_invoice_id or 0, 0) - F.col("place"),
                "issue_date": local_day("posted_at", self.settings.utc_offset_hours),
                "finalized": F.lit(False),
                "finalized_at": F.lit(None),
                "reviewed": F.lit(False),
                "captured_by": F.col("posted_by"),
                "captured_at": F.col("posted_at"),
                "origin": F.lit(CREATED),
                "source_id": F.col("post_id"),
            }
        )
