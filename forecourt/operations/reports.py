"""Backlog, severity, compliance and cost metrics for the operational logs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.dimensions.lookups import (
    BRANCH_ROLLUP_GRAINS,
    join_branch,
    join_party,
    join_vehicle,
)
from forecourt.functions.columns import alias_columns
from forecourt.functions.dates import ALL_TIME, Period, month_label
from forecourt.functions.money import round_to_cents
from forecourt.functions.numbers import mean, percent
from forecourt.operations.kinds import (
    ESCALATED,
    LOG_KINDS,
    LogKind,
    match_by_kind,
    is_kind,
)
from forecourt.operators.ordering import top_n_per_group
from forecourt.operators.reshape import aggregate_grouping_sets, explode_rows

# Checklist items, in the same order as the ``checks`` array.
CHECKLIST_ITEMS = (
    "cash",
    "office",
    "inventory",
    "documents",
    "system",
    "security",
    "fuel",
)
LOW_SCORE_THRESHOLD = 5

# Missing-document age bands, keyed by inclusive upper bound in days. Older and null ages fall into '30+'.
AGE_BANDS = {1: "0-1", 3: "2-3", 7: "4-7", 14: "8-14", 30: "15-30"}
OVERDUE_AFTER_DAYS = 7


@dataclass(frozen=True)
class LogFilter:
    """Filter criteria for log reports. None disables a criterion, while an empty list matches nothing.

    `branches` is a sequence of ids or a DataFrame with a ``branch_id`` column. A transfer matches on either its
    origin or its destination branch.
    """

    period: Period = ALL_TIME
    branches: Sequence[int] | DataFrame | None = None
    severities: Sequence[str] | None = None
    statuses: Sequence[str] | None = None
    topics: Sequence[str] | None = None

    def apply(self, entries: DataFrame) -> DataFrame:
        entries = entries.filter(self.period.contains("entry_date"))
        for col_name, values in (
            ("severity", self.severities),
            ("status", self.statuses),
            ("topic", self.topics),
        ):
            if values is not None:
                entries = entries.filter(F.col(col_name).isin(list(values)))
        if self.branches is None:
            return entries
        if isinstance(self.branches, DataFrame):
            branch_ids_df = self.branches.select("branch_id").distinct()
            flagged_df = join_branch(entries, branch_ids_df, at_chosen=F.lit(True))
            flagged_df = join_branch(
                flagged_df, branch_ids_df, on="to_branch_id", to_chosen=F.lit(True)
            )
        else:
            branch_ids = list(self.branches)
            flagged_df = entries.withColumns(
                {
                    "at_chosen": F.col("branch_id").isin(branch_ids),
                    "to_chosen": F.col("to_branch_id").isin(branch_ids),
                }
            )
        return flagged_df.filter(
            F.col("at_chosen") | (is_kind("transfer") & F.col("to_chosen"))
        ).select(*entries.columns)


ALL_ENTRIES = LogFilter()


def open_alerts(entries: DataFrame, lookback_period: Period) -> DataFrame:
    """Count open alerts per branch. Missing documents are counted regardless of `lookback_period`."""
    is_recent = lookback_period.contains("entry_date")
    status = F.col("status")
    return entries.groupBy("branch_id").agg(
        *alias_columns(
            open_incidents=F.count_if(
                is_kind("incident") & is_recent & (status != "CERRADO")
            ),
            open_issues=F.count_if(
                is_kind("issue") & is_recent & (status != "RESUELTA")
            ),
            missing_documents=F.count_if(
                is_kind("missing_document") & (status != "SUBSANADO")
            ),
            sla_breaches=F.count_if(
                is_kind("ticket") & is_recent & (F.col("breached") == 1)
            ),
        )
    )


def log_breakdown(entries: DataFrame) -> DataFrame:
    """Aggregate volume, backlog, severity and cost of the five case logs by each dimension in a single pass."""
    dimensions = {
        "all": F.lit(None),
        "topic": F.col("topic"),
        "severity": F.col("severity"),
        "status": F.col("status"),
        "branch": F.col("branch_id"),
        "month": month_label("entry_date"),
    }
    dimension_rows = [
        {"dimension": F.lit(name), "value": value.cast("string")}
        for name, value in dimensions.items()
    ]
    cases = entries.filter(F.col("log_kind").isin(*LOG_KINDS) & ~is_kind("checklist"))
    breach_count = F.count_if(F.col("breached") == 1)
    return (
        cases.select("*", explode_rows(*dimension_rows))
        .groupBy("log_kind", "dimension", "value")
        .agg(
            *alias_columns(
                entries=F.count("*"),
                open_entries=F.count_if(match_by_kind(LogKind.is_open)),
                severe=F.count_if(match_by_kind(LogKind.is_severe)),
                escalated=F.count_if(F.col("status").isin(*ESCALATED)),
                breaches=breach_count,
                breach_pct=percent(breach_count, F.count("*")),
                cost_local=round_to_cents(F.sum("cost_local")),
            )
        )
    )


def checklist_compliance(entries: DataFrame) -> DataFrame:
    """Aggregate checklist scores and item pass rates per branch and overall. Pass rates exclude unanswered items."""
    answers = [F.get("checks", i) for i in range(len(CHECKLIST_ITEMS))]
    item_metrics = [
        F.struct(
            *alias_columns(
                item=F.lit(item),
                answered=F.count(answer),
                pass_pct=percent(F.sum(answer), F.count(answer)),
            )
        )
        for item, answer in zip(CHECKLIST_ITEMS, answers)
    ]
    score_metrics = {
        "checklists": F.count("*"),
        "mean_score": mean("score"),
        "low_scores": F.count_if(F.col("score") < LOW_SCORE_THRESHOLD),
        "perfect_scores": F.count_if(F.col("score") == len(CHECKLIST_ITEMS)),
    }
    rollup_df = aggregate_grouping_sets(
        entries.filter(is_kind("checklist")),
        BRANCH_ROLLUP_GRAINS,
        *alias_columns(items=F.array(*item_metrics), **score_metrics)
    )
    return rollup_df.select("grain", "branch_id", F.inline("items"), *score_metrics)


def transfer_flows(entries: DataFrame, branches: DataFrame) -> DataFrame:
    """Aggregate transfers by origin and destination, keeping only pairs where both are in `branches`."""
    measures = _transfer_measures()
    flows = (
        entries.filter(is_kind("transfer"))
        .groupBy(*alias_columns(origin_id="branch_id", destination_id="to_branch_id"))
        .agg(*alias_columns(**measures))
    )
    flows = join_branch(
        flows, branches, "origin_id", "inner", origin_name="branch_name"
    )
    flows = join_branch(
        flows, branches, "destination_id", "inner", destination_name="branch_name"
    )
    return flows.select(
        "origin_id", "destination_id", "origin_name", "destination_name", *measures
    )


def transfer_reasons(entries: DataFrame) -> DataFrame:
    """Aggregate transfers overall, by reason and by priority."""
    grains = {"ALL": [], "REASON": ["topic"], "PRIORITY": ["severity"]}
    open_count = F.count_if(LOG_KINDS["transfer"].is_open())
    return aggregate_grouping_sets(
        entries.filter(is_kind("transfer")),
        grains,
        *alias_columns(**_transfer_measures(), under_way=open_count)
    )


def document_aging(entries: DataFrame) -> DataFrame:
    """Count missing documents by branch and age band, using the recorded ``age_days``."""
    age = F.col("age_days")
    age_band = F.coalesce(
        *[F.when(age <= max_days, label) for max_days, label in AGE_BANDS.items()],
        F.lit("30+")
    )
    return (
        entries.filter(is_kind("missing_document"))
        .groupBy("branch_id", age_band.alias("age_band"))
        .agg(
            *alias_columns(
                entries=F.count("*"),
                severe=F.count_if(LOG_KINDS["missing_document"].is_severe()),
                escalated=F.count_if(F.col("status") == "ESCALADO"),
                overdue=F.count_if(age > OVERDUE_AFTER_DAYS),
            )
        )
    )


def top_entries_per_log(
    entries: DataFrame,
    branches: DataFrame,
    vehicles: DataFrame,
    parties: DataFrame,
    limit: int,
) -> DataFrame:
    """Return each log's newest entries (oldest for missing documents) at known branches, with names joined in."""
    enriched_df = join_branch(entries, branches, how="inner", branch_name="branch_name")
    enriched_df = join_branch(
        enriched_df,
        branches,
        on="to_branch_id",
        to_branch_name="branch_name",
        to_listed=F.lit(True),
    )
    urgency = F.when(is_kind("missing_document"), F.col("age_days")).otherwise(
        F.unix_date("entry_date")
    )
    order_by = [urgency.desc_nulls_last(), F.desc("entry_id")]
    top_df = top_n_per_group(
        enriched_df.filter(~is_kind("transfer") | F.col("to_listed")),
        order_by,
        limit,
        by=["log_kind"],
    )
    top_df = join_vehicle(top_df, vehicles, "plate", spread_by="entry_id")
    return join_party(
        top_df, parties, "advisor", "staff_id", "entry_id", staff_name="party_name"
    ).select(
        "entry_id",
        "log_kind",
        "place",
        "entry_date",
        "branch_name",
        F.when(is_kind("transfer"), F.col("to_branch_name")).alias("to_branch_name"),
        "plate",
        "staff_name",
        "topic",
        "severity",
        "status",
        "note",
    )


def _transfer_measures() -> dict[str, Column]:
    return {
        "transfers": F.count("*"),
        "completed": F.count_if(F.col("status") == "COMPLETADO"),
        "cost_local": round_to_cents(F.sum("cost_local")),
        "mean_hours": mean("duration_hours"),
        "mean_km": mean("distance_km"),
    }
