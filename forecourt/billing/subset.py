"""Billing for a subset of contracts, computed from only their rows.

The id is part of every header and line key, so filtering by id before resolving versions and revisions gives
the same result as filtering afterwards. The filter is applied at scan time, so shuffle volume scales with the
number of selected contracts rather than the size of the tables.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from forecourt.billing import lines, summary
from forecourt.billing.documents import ChargeDocuments
from forecourt.billing.headers import prepare_contract_headers
from forecourt.operators.id_sets import IdSet
from forecourt.operators.versions import newest
from forecourt.settings import Settings
from forecourt.sources.catalog import (
    RENTAL_CHARGES,
    RENTALS,
    RESERVATION_CHARGES,
    TableSpec,
)
from forecourt.sources.folders import staged

LINE_COLUMNS = ("updated_at", "charge_code", "currency", "amount")


@dataclass
class ContractSubset:
    """A subset of contracts to bill.

    Attributes:
        ids: The ``contract_id`` values to include. The set's few false positives are also billed in full.
        read_near: Reads a table given ids for its first key column. Returns all matching rows and possibly others.
        settings: The business parameters.
    """

    ids: IdSet
    read_near: Callable[[TableSpec, IdSet], DataFrame]
    settings: Settings

    @cached_property
    def headers(self) -> DataFrame:
        current_headers = prepare_contract_headers(
            newest(self._rows_of(RENTALS, self.ids), RENTALS.key)
        )
        return staged(
            current_headers.select(
                *dict.fromkeys((*summary.HEADER_COLUMNS, *lines.HEADER_COLUMNS))
            )
        )

    def totals(self) -> DataFrame:
        return summary.contract_totals(
            self._documents(RENTAL_CHARGES, self.ids), self.headers
        )

    def charge_detail(self) -> DataFrame:
        reservation_charges = self._documents(
            RESERVATION_CHARGES, IdSet.of(self.headers, "reservation_id")
        )
        rental_charges = self._documents(RENTAL_CHARGES, self.ids)
        return lines.charge_detail(
            rental_charges, reservation_charges, self.headers, self.settings.vat_pct
        )

    def _documents(self, spec: TableSpec, ids: IdSet) -> ChargeDocuments:
        df = staged(self._rows_of(spec, ids).select(*spec.key, *LINE_COLUMNS))
        return ChargeDocuments(df, spec, self.settings.crowded_above)

    def _rows_of(self, spec: TableSpec, ids: IdSet) -> DataFrame:
        return self.read_near(spec, ids).filter(ids.may_hold(spec.key[0]))
