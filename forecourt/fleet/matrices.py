"""Dense fleet heat maps in long format, with row and column labels derived from the data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.dimensions.lookups import join_branch
from forecourt.functions.columns import is_true, alias_columns
from forecourt.functions.numbers import totals
from forecourt.sources.folders import staged

CELL_KEY = ["matrix", "row_label", "column_label"]
UNKNOWN_CATEGORY_LABEL = "(sin grupo)"


def build_fleet_matrices(
    dominant_segments: DataFrame, vehicles: DataFrame, branches: DataFrame
) -> DataFrame:
    """Count vehicles by dominant class and year, and currently available vehicles by branch name and category.

    Empty cells are filled with 0.
    """
    class_by_year = dominant_segments.select(
        *alias_columns(
            matrix=F.lit("CLASS_BY_YEAR"),
            row_label="vehicle_class",
            column_label=F.col("year").cast("string"),
            vehicles=F.lit(1),
        )
    )
    fleet = join_branch(
        vehicles.filter("in_fleet"), branches, branch_name="branch_name"
    ).dropna(subset="branch_name")
    available_by_branch = fleet.select(
        *alias_columns(
            matrix=F.lit("FREE_BY_BRANCH"),
            row_label="branch_name",
            column_label=F.coalesce("category", F.lit(UNKNOWN_CATEGORY_LABEL)),
            vehicles=is_true((F.col("ready") == 1) & (F.col("on_rent") == 0)).cast(
                "int"
            ),
        )
    )
    cell_counts = staged(
        class_by_year.unionByName(available_by_branch)
        .groupBy(*CELL_KEY)
        .agg(*totals("vehicles"))
    )
    row_labels, column_labels = (
        cell_counts.select("matrix", label_col).distinct() for label_col in CELL_KEY[1:]
    )
    return (
        row_labels.join(column_labels, "matrix")
        .join(cell_counts, CELL_KEY, "left")
        .fillna(0, ["vehicles"])
    )
