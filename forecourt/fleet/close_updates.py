"""Incremental daily close: find the branches and months affected by changed rows and recompute only those."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.dimensions.lookups import join_vehicle
from forecourt.fleet.close import RENTAL_COLUMNS, daily_close
from forecourt.functions.columns import ColumnOrName, is_true, map_lookup, alias_columns
from forecourt.operators.id_sets import IdSet
from forecourt.operators.intervals import clip
from forecourt.operators.reshape import union_all
from forecourt.operators.spans import (
    UNBOUNDED_SPAN,
    Months,
    Span,
    merged,
    month_index,
    collect_month_spans,
)
from forecourt.settings import Settings
from forecourt.sources.folders import staged

# Reservation and vehicle columns that the daily close depends on.
RESERVATION_COLUMNS = (
    "reservation_id",
    "branch_id",
    "status",
    "handover_date",
    "return_date",
)
VEHICLE_COLUMNS = ("vehicle_id", "branch_id", "in_fleet")


@dataclass(frozen=True)
class BranchMonths:
    """Month spans keyed by branch ID. This stays small because the branch count does not grow with data volume."""

    spans: Mapping[int, Sequence[Span]]

    @classmethod
    def of(cls, spans: Iterable[tuple[int, int, int]]) -> Self:
        spans_by_branch = defaultdict(list)
        for branch_id, first_month, last_month in spans:
            spans_by_branch[branch_id].append((first_month, last_month))
        return cls(
            {
                branch_id: merged(branch_spans)
                for branch_id, branch_spans in spans_by_branch.items()
            }
        )

    def __bool__(self) -> bool:
        return bool(self.spans)

    @property
    def months(self) -> Months:
        return Months.around(
            span for branch_spans in self.spans.values() for span in branch_spans
        )

    def contains(self, branch_col: str, day: ColumnOrName) -> Column:
        return self.overlaps(branch_col, day, day)

    def overlaps(
        self, branch_col: str, first_day: ColumnOrName, last_day: ColumnOrName
    ) -> Column:
        branch_spans = map_lookup(
            F.col(branch_col).cast("string"), self.spans, "array<array<int>>"
        )
        first_month = month_index(first_day)
        last_month = month_index(last_day)
        return is_true(
            F.exists(
                branch_spans,
                lambda span: (first_month <= span[1]) & (last_month >= span[0]),
            )
        )


class CloseChanges(NamedTuple):
    """Changes since the daily close was last written, with both the old and new version of each changed row.

    Attributes:
        recharged: The current headers of contracts whose charges changed.
        previous_day: The business date that the stored close was computed for.
    """

    rentals: DataFrame
    recharged: DataFrame
    reservations: DataFrame
    vehicles: DataFrame
    previous_day: date


def find_affected_months(
    changes: CloseChanges, vehicles: DataFrame, settings: Settings
) -> BranchMonths:
    """Return the branches and months that any version of a changed row contributes to.

    Every daily row reports the current fleet size, so adding or removing a vehicle affects all of a branch's months.
    """

    def select_range(
        df: DataFrame, branch_col: str, first_day: ColumnOrName, last_day: ColumnOrName
    ) -> DataFrame:
        return df.select(
            *alias_columns(branch_id=branch_col, first_day=first_day, last_day=last_day)
        )

    rental_periods = _with_home_branch(
        clip(changes.rentals, settings.calendar, open_until=settings.today), vehicles
    )
    open_reservations = clip(
        changes.reservations.filter(F.col("status") == "Open"), settings.calendar
    )
    ranges = [
        select_range(changes.rentals, "branch_id", "handover_date", "handover_date"),
        select_range(changes.rentals, "return_branch_id", "return_date", "return_date"),
        select_range(changes.recharged, "branch_id", "handover_date", "handover_date"),
        select_range(rental_periods, "home_id", "first_day", "last_day"),
        select_range(open_reservations, "branch_id", "first_day", "last_day"),
    ]
    if changes.previous_day != settings.today:
        # Rentals with no return date extend to today, so the days between the two business dates are affected.
        elapsed_range = map(F.lit, sorted((changes.previous_day, settings.today)))
        ranges.append(
            select_range(vehicles.filter("in_fleet"), "branch_id", *elapsed_range)
        )
    resized_branches = (
        changes.vehicles.filter("in_fleet")
        .select("branch_id")
        .dropna()
        .distinct()
        .collect()
    )
    return BranchMonths.of(
        [
            *collect_month_spans(union_all(ranges), "branch_id"),
            *((branch_id, *UNBOUNDED_SPAN) for (branch_id,) in resized_branches),
        ]
    )


def recompute_daily_close(
    affected: BranchMonths,
    rentals: DataFrame,
    reservations: DataFrame,
    vehicles: DataFrame,
    load_revenue: Callable[[IdSet], DataFrame],
    settings: Settings,
) -> DataFrame:
    """Recompute `daily_close` for the affected months from only the relevant rentals, reservations and charges.

    Inputs are filtered first by simple date predicates, which are pushed down to the scan, then by branch and month.
    """
    months = affected.months
    is_handover_affected = affected.contains("branch_id", "handover_date")
    candidates = rentals.filter(
        months.contains("handover_date")
        | months.contains("return_date")
        | months.overlaps()
    )
    relevant_rentals = staged(
        _with_home_branch(candidates.select(*RENTAL_COLUMNS), vehicles).filter(
            is_handover_affected
            | affected.contains("return_branch_id", "return_date")
            | affected.overlaps(
                "home_id",
                "handover_date",
                F.coalesce("return_date", F.lit(settings.today)),
            )
        )
    )
    reserved_until = F.coalesce("return_date", F.lit(settings.calendar.end))
    relevant_reservations = reservations.filter(
        months.overlaps()
        & affected.overlaps("branch_id", "handover_date", reserved_until)
    )
    revenue = load_revenue(
        IdSet.of(relevant_rentals.filter(is_handover_affected), "contract_id")
    )
    close = daily_close(
        relevant_rentals,
        relevant_reservations,
        vehicles,
        settings.today,
        settings.calendar,
        revenue,
    )
    return close.filter(affected.contains("branch_id", "day"))


def _with_home_branch(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    return join_vehicle(
        rentals, vehicles.filter("in_fleet"), F.col("branch_id").alias("home_id")
    )
