"""Dimension lookups for fact tables. Lookups never add rows, and unmatched keys yield nulls.

The branch table is small and is broadcast after a size check. Vehicles, parties and reservations grow
with the business, so they use salted joins.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import ColumnOrName, alias_columns
from forecourt.operators.heavy_hitters import HeavyHitters
from forecourt.operators.joins import broadcast_if_small, salted_join, skew_join
from forecourt.sources.catalog import PLACEHOLDER_VEHICLE_ID

# Sentinel party ID for contracts with no agency or an anonymous customer.
NO_PARTY_ID = 0

# Grouping sets for reports with per-branch rows and a grand total.
BRANCH_ROLLUP_GRAINS = {"BRANCH": ["branch_id"], "ALL": []}


def filter_airport_branches(branches: DataFrame) -> DataFrame:
    return branches.filter(F.col("branch_kind") == "Airport")


def join_branch(
    rows: DataFrame,
    branches: DataFrame,
    on: str = "branch_id",
    how: str = "left",
    **columns: ColumnOrName,
) -> DataFrame:
    """Add branch columns using `on` as the join key. Pass each column as ``alias=branch_column``."""
    return rows.join(
        broadcast_if_small(
            branches.select(*alias_columns(**{on: "branch_id"}, **columns))
        ),
        on,
        how,
    )


def join_handover_and_return_branches(
    rows: DataFrame, branches: DataFrame
) -> DataFrame:
    """Add the handover branch's name and city and the return branch's name to rentals or reservations."""
    with_handover_branch = join_branch(
        rows, branches, branch_name="branch_name", city="city"
    )
    return join_branch(
        with_handover_branch,
        branches,
        on="return_branch_id",
        return_branch_name="branch_name",
    )


def join_vehicle(
    rows: DataFrame,
    vehicles: DataFrame,
    *columns: ColumnOrName,
    how: str = "left",
    spread_by: str = "contract_id",
) -> DataFrame:
    lookup_df = vehicles.select("vehicle_id", *columns)
    return salted_join(
        rows,
        lookup_df,
        "vehicle_id",
        how,
        spread_by=spread_by,
        crowded=[PLACEHOLDER_VEHICLE_ID],
    )


def vehicle_name() -> Column:
    """Concatenate brand and model, returning an empty string if both are missing."""
    return F.trim(F.concat_ws(" ", "brand", "model_name"))


def join_party(
    rows: DataFrame,
    parties: DataFrame,
    kind: str,
    on: str,
    spread_by: str,
    frequent: Callable[[str], HeavyHitters] | None = None,
    **columns: ColumnOrName,
) -> DataFrame:
    """Add columns from parties of the given `kind`, joining on `on`. Hot keys are broadcast if `frequent` is given."""
    lookup_df = parties.filter(F.col("party_kind") == kind).select(
        *alias_columns(**{on: "party_id"}, **columns)
    )
    if frequent:
        return skew_join(rows, lookup_df, on, spread_by=spread_by, frequent=frequent)
    return salted_join(rows, lookup_df, on, spread_by=spread_by, crowded=[NO_PARTY_ID])


def join_reservation(
    contracts: DataFrame, reservations: DataFrame, **columns: ColumnOrName
) -> DataFrame:
    lookup_df = reservations.select("reservation_id", *alias_columns(**columns))
    return salted_join(contracts, lookup_df, "reservation_id", spread_by="contract_id")
