"""Daily follow-up of contracts with missing documents."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.dimensions.lookups import join_branch, join_party
from forecourt.operations.kinds import LOG_KINDS
from forecourt.operations.logbook import (
    ESCALATED_ON,
    LOGBOOK,
    MISSING_DOCUMENT,
    Logbook,
)
from forecourt.operators.joins import skew_join

ESCALATED = "ESCALADO"


def is_unresolved() -> Column:
    return LOG_KINDS[MISSING_DOCUMENT].is_open()


def age_cases(cases: DataFrame, run_date: date, max_age_days: int) -> DataFrame:
    """Return the unresolved cases that change on `run_date`, with their updated age and status.

    Cases older than `max_age_days` are escalated only once.
    """
    age = F.datediff(F.lit(run_date), "entry_date")
    needs_escalation = (age > max_age_days) & (F.col("status") != ESCALATED)
    changed_df = cases.filter(
        is_unresolved()
        & (age >= 0)
        & (needs_escalation | ~age.eqNullSafe(F.col("age_days")))
    )
    return changed_df.withColumns(
        {
            "age_days": age,
            "status": F.when(needs_escalation, ESCALATED).otherwise(F.col("status")),
            ESCALATED_ON: F.when(needs_escalation, run_date).otherwise(
                F.col(ESCALATED_ON)
            ),
        }
    )


def run_follow_up(logbook: Logbook, run_date: date, max_age_days: int) -> None:
    """Age and escalate the stored cases.

    Only id ranges containing an unresolved case are rewritten, and a rerun for the same date writes nothing.
    """
    cases_table = logbook.logs[MISSING_DOCUMENT]
    with logbook.warehouse.unit_of_work(LOGBOOK) as uow:
        cases_table.upsert(age_cases(cases_table.read(), run_date, max_age_days), uow)


def with_contacts(
    cases: DataFrame, rentals: DataFrame, parties: DataFrame, branches: DataFrame
) -> DataFrame:
    """Enrich cases with their branch, contract customer and responsible advisor. Unmatched lookups yield null."""
    enriched_df = skew_join(
        cases,
        rentals.select("contract_id", "customer_id"),
        "contract_id",
        spread_by="entry_id",
    )
    partners = parties.filter(F.col("party_id") > 0)
    enriched_df = join_party(
        enriched_df,
        partners,
        "partner",
        "customer_id",
        "entry_id",
        customer_name="party_name",
    )
    enriched_df = join_party(
        enriched_df, parties, "advisor", "staff_id", "entry_id", staff_name="party_name"
    )
    return join_branch(enriched_df, branches, branch_name="branch_name").select(
        "entry_id",
        "entry_date",
        "contract_id",
        "topic",
        "status",
        "age_days",
        ESCALATED_ON,
        "branch_name",
        "customer_id",
        "customer_name",
        "staff_name",
    )
