"""Report filters and branch-level access control."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import ALL_TIME, Period
from forecourt.operators.conform import require_columns
from forecourt.operators.joins import broadcast_if_small


@dataclass(frozen=True)
class Selection:
    """Row filters and branch permissions applied to a report.

    Attributes:
        period: Date range to include. Rows with a null date are always excluded.
        branches: Branch IDs. An empty list disables the filter, as it does for classes and channels.
        classes: Vehicle classes.
        channels: Top-level sales channels.
        allowed_branches: Branches the user may access, as IDs or a DataFrame with ``branch_id``. None allows
            all branches. An empty list allows none, so that missing permissions never widen access.
    """

    period: Period = ALL_TIME
    branches: Sequence[int] = ()
    classes: Sequence[str] = ()
    channels: Sequence[str] = ()
    allowed_branches: Sequence[int] | DataFrame | None = None

    def apply(self, df: DataFrame, date_col: str = "handover_date") -> DataFrame:
        df = self.in_branches(df.filter(self.period.contains(date_col)))
        for name, values in (
            ("vehicle_class", self.classes),
            ("channel", self.channels),
        ):
            if values:
                require_columns(df, [name], "The table behind this report")
                df = df.filter(F.col(name).isin(*values))
        return df

    def by_branch_only(self, df: DataFrame) -> DataFrame:
        """Filter by branch, for reports that support no other filter. Raise ValueError if another filter is set."""
        if self.period != ALL_TIME or self.classes or self.channels:
            raise ValueError("This report can be filtered by branch only")
        return self.in_branches(df)

    def by_branch_and_year(self, df: DataFrame) -> DataFrame:
        """Filter a yearly mart by branch and ``year``. Any year that overlaps the period is included in full."""
        return self.at_any_time().by_branch_only(
            df.filter(self.period.touches_year("year"))
        )

    def at_any_time(self) -> Self:
        return replace(self, period=ALL_TIME)

    def unless_locked_out(
        self, report_df: DataFrame, branches_df: DataFrame
    ) -> DataFrame:
        """Drop all report rows, including totals, if the user's permissions match no branch in ``branches_df``."""
        if self.allowed_branches is None:
            return report_df
        allowed_branches_df = Selection(
            allowed_branches=self.allowed_branches
        ).in_branches(branches_df)
        return report_df.filter(allowed_branches_df.agg(F.count("*") > 0).scalar())

    def in_branches(self, df: DataFrame) -> DataFrame:
        """Filter to the branches that the user selected and is allowed to access."""
        if self.branches:
            df = df.filter(F.col("branch_id").isin(*self.branches))
        allowed = self.allowed_branches
        if allowed is None:
            return df
        if isinstance(allowed, DataFrame):
            return df.join(
                broadcast_if_small(allowed.select("branch_id")),
                "branch_id",
                "left_semi",
            )
        return df.filter(F.col("branch_id").isin(list(allowed)))


SELECT_ALL = Selection()
