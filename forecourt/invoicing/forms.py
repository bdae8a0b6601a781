"""Validate invoice form posts and apply the accepted changes."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import is_true, alias_columns
from forecourt.functions.numbers import zero_if_null, rounded_ratio
from forecourt.functions.text import cast_if_matches, trim_to_null
from forecourt.operators.differences import DELETE_FLAG
from forecourt.operators.joins import salted_join
from forecourt.operators.ordering import with_running_aggregates, max_of, sum_of
from forecourt.operators.reshape import explode_rows, union_all
from forecourt.operators.versions import first_per_key
from forecourt.sources.journal import ACCEPTED

CHANGE_ACTIONS = ("edit", "finalize", "review", "unreview", "reopen", "delete")
POST_ORDER_COLUMNS = ("posted_at", "post_id")
UNKNOWN_INVOICE = "UNKNOWN_INVOICE"

_AMOUNT_TYPE = "decimal(18,2)"
_EDITABLE_COLUMNS = ("contract_id", "prepaid_amount", "counter_amount", "total")


def vat_columns(vat_pct: Decimal) -> dict[str, Column]:
    """Return the columns that split an invoice's total into base and VAT and flag whether any of it was prepaid."""
    base = rounded_ratio("total", F.lit(1 + vat_pct / 100)).cast(_AMOUNT_TYPE)
    return {
        "base": base,
        "vat": (F.col("total") - base).cast(_AMOUNT_TYPE),
        "prepaid": F.col("prepaid_amount") > 0,
    }


def validate_new_invoices(
    posts_df: DataFrame,
    invoices_df: DataFrame,
    vat_pct: Decimal,
    changes_df: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate the 'create' posts and add their `vat_columns` and a ``verdict``.

    Each contract gets one invoice: the earliest valid post made while it has no invoice in any branch is accepted.
    `changes_df` holds validated change posts from the same batch, which can unlink or link a contract's invoices.
    """
    drafts_df = _parse_posts(posts_df, ["create"]).drop("invoice_id")
    valid_df = drafts_df.filter(_form_validation_error().isNull()).select(
        "contract_id", *POST_ORDER_COLUMNS
    )
    if changes_df is None:
        eligible_df = valid_df.join(
            invoices_df.select("contract_id").distinct(), "contract_id", "left_anti"
        )
    else:
        eligible_df = _filter_drafts_without_invoice(valid_df, invoices_df, changes_df)
    accepted_df = first_per_key(
        eligible_df, ["contract_id"], *POST_ORDER_COLUMNS
    ).select("post_id", F.lit(ACCEPTED).alias("verdict"))
    verdict = F.coalesce(_form_validation_error(), "verdict", F.lit("ALREADY_INVOICED"))
    return drafts_df.join(accepted_df, "post_id", "left").withColumns(
        {**vat_columns(vat_pct), "verdict": verdict}
    )


def validate_change_posts(posts_df: DataFrame, invoices_df: DataFrame) -> DataFrame:
    """Deduplicate the change posts and add a ``verdict``: accepted, or a rejection reason given the invoice's state.

    The posts do not need sequential replay. Whether or not it is accepted, a 'finalize' leaves the invoice
    finalized and a 'reopen' leaves it open, so the latest preceding one determines a post's starting state.
    That is a running maximum, which is computed in chunks so it scales to any number of posts per invoice.
    """
    action = F.col("form_action")
    history_df = with_running_aggregates(
        _parse_posts(posts_df, CHANGE_ACTIONS),
        POST_ORDER_COLUMNS,
        by=["invoice_id"],
        switch=max_of(
            _ordered_struct_if(
                action.isin("finalize", "reopen"), finalized=action == "finalize"
            )
        ),
        deleted=max_of(action == "delete"),
    )
    joined_df = salted_join(
        history_df,
        invoices_df.select("invoice_id", "finalized"),
        "invoice_id",
        spread_by="post_id",
    )
    is_finalized = F.coalesce("switch.finalized", "finalized")
    rejection_reason = (
        F.when(F.isnull("finalized"), UNKNOWN_INVOICE)
        .when(F.col("deleted"), "DELETED")
        .when(action.isin("edit", "finalize") & is_finalized, "ALREADY_FINALIZED")
        .when(
            action.isin("review", "unreview", "reopen") & ~is_finalized, "NOT_FINALIZED"
        )
        .when(action == "edit", _form_validation_error())
    )
    return joined_df.select(
        *POST_ORDER_COLUMNS,
        "posted_by",
        "form_action",
        "invoice_id",
        "contract_text",
        *_EDITABLE_COLUMNS,
        F.coalesce(rejection_reason, F.lit(ACCEPTED)).alias("verdict"),
    )


def apply_invoice_changes(changes_df: DataFrame, invoices_df: DataFrame) -> DataFrame:
    """Return the new state of each invoice with an accepted change post. `DELETE_FLAG` marks deleted invoices."""
    action = F.col("form_action")
    is_finalize = action == "finalize"
    latest_changes_df = (
        changes_df.filter(F.col("verdict") == ACCEPTED)
        .groupBy("invoice_id")
        .agg(
            F.max(
                _ordered_struct_if(
                    action == "edit", **{name: name for name in _EDITABLE_COLUMNS}
                )
            ).alias("edit"),
            F.max(
                _ordered_struct_if(
                    action.isin("finalize", "reopen"), finalized=is_finalize
                )
            ).alias("switch"),
            F.max(
                _ordered_struct_if(
                    action.isin("review", "unreview"), reviewed=action == "review"
                )
            ).alias("review"),
            F.bool_or(action == "delete").alias(DELETE_FLAG),
        )
    )
    finalized_at = F.when(F.isnull("switch"), F.col("finalized_at")).when(
        F.col("switch.finalized"), F.col("switch.posted_at")
    )
    updated_df = invoices_df.join(latest_changes_df, "invoice_id").withColumns(
        {
            **{name: F.coalesce(f"edit.{name}", name) for name in _EDITABLE_COLUMNS},
            "finalized": F.coalesce("switch.finalized", "finalized"),
            "finalized_at": finalized_at,
            "reviewed": is_true(F.coalesce("review.reviewed", "reviewed")),
        }
    )
    return updated_df.select(*invoices_df.columns, DELETE_FLAG)


def _filter_drafts_without_invoice(
    drafts_df: DataFrame, invoices_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Return the drafts whose contract had no invoice at the time they were posted.

    An accepted edit or delete unlinks an invoice from its previous contract, and an edit links it to the new one.
    A contract's invoice count is therefore a running sum, computed in chunks like the other running aggregates here.
    """
    is_edit = F.col("form_action") == "edit"
    link_changes_df = changes_df.filter(
        (F.col("verdict") == ACCEPTED) & (is_edit | (F.col("form_action") == "delete"))
    )
    history_df = with_running_aggregates(
        link_changes_df,
        POST_ORDER_COLUMNS,
        by=["invoice_id"],
        edit=max_of(_ordered_struct_if(is_edit, to="contract_id")),
    )
    initial_contracts_df = invoices_df.select(
        "invoice_id", F.col("contract_id").alias("first_contract")
    )
    deltas_df = salted_join(
        history_df, initial_contracts_df, "invoice_id", spread_by="post_id"
    ).select(
        *POST_ORDER_COLUMNS,
        explode_rows(
            {"contract_id": F.coalesce("edit.to", "first_contract"), "step": F.lit(-1)},
            {"contract_id": F.when(is_edit, F.col("contract_id")), "step": F.lit(1)},
        ),
    )
    draft_contracts_df = drafts_df.select("contract_id").distinct()
    initial_counts_df = (
        invoices_df.groupBy("contract_id")
        .agg(F.count("*").alias("step"))
        .join(draft_contracts_df, "contract_id", "left_semi")
    )
    events_df = union_all(
        [initial_counts_df, deltas_df.dropna(subset="contract_id"), drafts_df]
    )
    running_counts_df = with_running_aggregates(
        events_df, POST_ORDER_COLUMNS, by=["contract_id"], holders=sum_of("step")
    )
    return running_counts_df.filter(F.isnull("step") & (F.col("holders") == 0)).select(
        *drafts_df.columns
    )


def _parse_posts(posts_df: DataFrame, actions: Sequence[str]) -> DataFrame:
    deduplicated_df = first_per_key(
        posts_df.filter(F.col("form_action").isin(*actions)), ["post_id"], "posted_at"
    )
    prepaid_amount = zero_if_null("prepaid_amount")
    counter_amount = zero_if_null("counter_amount")
    return deduplicated_df.select(
        *POST_ORDER_COLUMNS,
        "posted_by",
        "form_action",
        "branch_id",
        "invoice_id",
        "contract_text",
        *alias_columns(
            contract_id=cast_if_matches(
                F.trim("contract_text"), "[0-9]{1,18}", "bigint"
            ),
            invoice_no=trim_to_null("invoice_no"),
            note=trim_to_null("note"),
            prepaid_amount=prepaid_amount.cast(_AMOUNT_TYPE),
            counter_amount=counter_amount.cast(_AMOUNT_TYPE),
            total=(prepaid_amount + counter_amount).cast(_AMOUNT_TYPE),
        ),
    )


def _form_validation_error() -> Column:
    return F.when(F.col("total") <= 0, "BAD_TOTAL").when(
        F.isnull("contract_id"), "BAD_CONTRACT"
    )


def _ordered_struct_if(condition: Column, **values: Column | str) -> Column:
    """Build a struct of the post's sort key followed by `values`, so that ``max`` picks the latest matching post."""
    return F.when(condition, F.struct(*POST_ORDER_COLUMNS, *alias_columns(**values)))
