"""Home page overview: activity and open alerts for a period, restricted to the user's branches."""

from pyspark.sql import DataFrame

from forecourt.dimensions.lookups import BRANCH_ROLLUP_GRAINS
from forecourt.functions.columns import alias_columns
from forecourt.functions.money import full_precision_pesos
from forecourt.functions.numbers import mean, zero_if_null, percent, totals
from forecourt.operators.joins import join_null_safe
from forecourt.operators.reshape import aggregate_grouping_sets, union_all
from forecourt.scorecard.periods import build_scopes
from forecourt.selection import Selection


def build_overview(
    daily_close_df: DataFrame,
    alerts_df: DataFrame,
    branches_df: DataFrame,
    selection: Selection,
) -> DataFrame:
    """Return one row per visible branch in ``branches_df``, even without activity, plus a total over all visible data.

    Occupancy is the unweighted mean over branch-days that have a fleet. Metrics with no input rows default to 0.
    """
    alert_cols = alerts_df.drop("branch_id").columns
    visible_df = union_all(
        [selection.apply(daily_close_df, "day"), selection.in_branches(alerts_df)]
    )
    metrics_df = aggregate_grouping_sets(
        visible_df,
        BRANCH_ROLLUP_GRAINS,
        *totals("revenue_local", "handovers", "returns", *alert_cols),
        mean(percent("rented", "fleet")).alias("occupancy_pct"),
    )
    overview_df = join_null_safe(
        build_scopes(selection.in_branches(branches_df)),
        metrics_df,
        ["grain", "branch_id"],
    ).select(
        "grain",
        "branch_id",
        *alias_columns(
            revenue_local=full_precision_pesos(zero_if_null("revenue_local"))
        ),
        *[
            zero_if_null(name).alias(name)
            for name in ("handovers", "returns", "occupancy_pct", *alert_cols)
        ],
    )
    return selection.unless_locked_out(overview_df, branches_df)
