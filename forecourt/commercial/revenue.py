"""Revenue breakdowns by branch, charge category, charge code, vehicle size and day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.billing.summary import is_usd
from forecourt.dimensions.lookups import BRANCH_ROLLUP_GRAINS, join_branch
from forecourt.exchange.rates import join_rate_or_latest
from forecourt.functions.charge_codes import if_extra
from forecourt.functions.columns import alias_columns
from forecourt.functions.money import (
    sum_cent_columns,
    round_to_cents,
    sum_peso_columns,
    round_to_pesos,
    to_pesos,
)
from forecourt.functions.numbers import (
    zero_if_null,
    percent,
    safe_divide,
    total,
    totals,
)
from forecourt.functions.vehicle_class import class_size
from forecourt.operators.ordering import top_n_per_group
from forecourt.operators.reshape import aggregate_grouping_sets, explode_rows

UNKNOWN_SIZE_LABEL = "(sin grupo)"


def extras_share_pct() -> Column:
    """Return extras as a percentage of base plus extras, or 0 when there is neither."""
    return zero_if_null(percent("extras_usd", F.col("base_usd") + F.col("extras_usd")))


def compute_revenue_mix_by_branch(
    contracts: DataFrame, branches: DataFrame
) -> DataFrame:
    """Compute revenue KPIs for each named branch, plus a grand total over all contracts regardless of branch."""
    rollup = aggregate_grouping_sets(
        contracts,
        BRANCH_ROLLUP_GRAINS,
        *alias_columns(rentals=F.count("*"), rented_days=total("rental_days")),
        *sum_cent_columns("base_usd", "extras_usd", "net_usd"),
    )
    return _filter_rollup_by_branches(
        rollup, branches.filter(F.isnotnull("branch_name"))
    ).withColumns(
        {
            "ticket_usd": safe_divide("net_usd", "rentals"),
            "extras_pct": extras_share_pct(),
            "gross_per_rental": safe_divide(
                F.col("base_usd") + F.col("extras_usd"), "rentals"
            ),
        }
    )


def summarize_peso_revenue(
    contracts: DataFrame, branches: DataFrame, daily_rates: DataFrame
) -> DataFrame:
    """Aggregate COP revenue overall and by named branch, class and advisor, at the official and source system rates.

    `contracts` must be USD contracts with ``base_cop`` and ``extras_cop`` at the source system's rate.
    """
    named_branches = branches.filter(F.isnotnull("branch_name"))
    dimensions = {
        "all": F.lit(None),
        "branch": F.col("named_branch"),
        "class": F.col("vehicle_class"),
        "advisor": F.col("advisor_id"),
    }
    dimension_rows = explode_rows(
        *[
            {"dimension": F.lit(name), "value": value.cast("string")}
            for name, value in dimensions.items()
        ]
    )
    official_aggs = {
        f"{component}_cop": round_to_pesos(
            F.sum(to_pesos(zero_if_null(f"{component}_usd")))
        )
        for component in ("base", "extras", "net")
    }
    source_amounts = {
        "source_base_cop": "base_cop",
        "source_extras_cop": "extras_cop",
        "source_net_cop": round_to_pesos("net_local"),
    }
    aggregated = (
        join_branch(
            join_rate_or_latest(contracts, daily_rates),
            named_branches,
            named_branch="branch_id",
        )
        .select("*", dimension_rows)
        .filter((F.col("dimension") == "all") | F.isnotnull("value"))
        .groupBy("dimension", "value")
        .agg(
            *alias_columns(
                rentals=F.count("*"),
                **official_aggs,
                **{
                    name: round_to_pesos(total(value))
                    for name, value in source_amounts.items()
                },
            )
        )
    )
    gross = F.col("base_cop") + F.col("extras_cop")
    extras_pct = F.when(gross.isNotNull(), zero_if_null(percent("extras_cop", gross)))
    ratio_columns = alias_columns(
        extras_pct=extras_pct, gross_per_rental=safe_divide(gross, "rentals")
    )
    return aggregated.select(
        "dimension", "value", "rentals", *official_aggs, *ratio_columns, *source_amounts
    )


def aggregate_by_category(lines: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Aggregate USD charge lines by known category, with COP amounts at the official rate on the handover date."""
    lines_with_rates = join_rate_or_latest(
        _filter_categorised_usd_lines(lines), daily_rates
    )
    return lines_with_rates.groupBy("category").agg(
        *_line_aggregates(),
        round_to_pesos(F.sum(to_pesos(zero_if_null("amount_usd")))).alias("amount_cop"),
    )


def get_top_charge_codes(lines: DataFrame, limit: int) -> DataFrame:
    """Return the top known charge codes by USD revenue. Shares are relative to the returned codes only."""
    by_code = (
        _filter_categorised_usd_lines(lines)
        .groupBy("charge_code", "category")
        .agg(*_line_aggregates())
    )
    top_codes = top_n_per_group(by_code, [F.desc("amount_usd"), "charge_code"], limit)
    top_codes_total = F.sum("amount_usd").over(Window.partitionBy())
    share = F.when(
        top_codes_total > 0, percent("amount_usd", top_codes_total)
    ).otherwise(0.0)
    return top_codes.select(
        "charge_code",
        "place",
        "category",
        "lines",
        "contracts",
        "amount_usd",
        share.alias("share_pct"),
    )


def compute_category_shares(lines: DataFrame, branches: DataFrame) -> DataFrame:
    """Compute category and extras shares of COP revenue for each of the given branches and overall."""
    by_branch = lines.groupBy("branch_id", "category").agg(
        *alias_columns(
            lines=F.count("*"), amount_cop=F.sum(round_to_pesos("amount_local"))
        )
    )
    rollup = aggregate_grouping_sets(
        by_branch,
        BRANCH_ROLLUP_GRAINS,
        *totals("lines"),
        *sum_peso_columns("amount_cop"),
        within=["category"],
    )
    branch_window = Window.partitionBy("grain", "branch_id")
    categorised_total = F.sum(
        F.when(F.isnotnull("category"), F.col("amount_cop"))
    ).over(branch_window)
    return _filter_rollup_by_branches(rollup, branches).select(
        "grain",
        "branch_id",
        "category",
        "lines",
        "amount_cop",
        percent("amount_cop", F.sum("amount_cop").over(branch_window)).alias(
            "share_pct"
        ),
        percent(
            zero_if_null(F.sum(if_extra("amount_cop")).over(branch_window)),
            categorised_total,
        ).alias("extras_pct"),
    )


def compute_daily_rate_by_size(rentals: DataFrame) -> DataFrame:
    """Compute header-level revenue per rented day by vehicle size, excluding sizes with no rented days."""
    size = F.coalesce(class_size("vehicle_class"), F.lit(UNKNOWN_SIZE_LABEL))
    by_size = rentals.groupBy(size.alias("category")).agg(
        *alias_columns(
            rentals=F.count("*"),
            rented_days=total("rental_days"),
            base_local=round_to_cents(total("main_local")),
            extras_local=round_to_cents(total("secondary_local")),
            net_local=round_to_cents(total("net_local")),
        )
    )
    return by_size.filter(F.col("rented_days") > 0).withColumn(
        "daily_rate", safe_divide("base_local", "rented_days")
    )


def compute_daily_composition(rentals: DataFrame) -> DataFrame:
    """Return base and extras revenue per handover date, unpivoted to long format for charting."""
    measures = {"BASE": "main_local", "EXTRAS": "secondary_local"}
    daily_totals = rentals.groupBy(F.col("handover_date").alias("day")).agg(
        *sum_cent_columns(*measures.values())
    )
    gross = F.col("main_local") + F.col("secondary_local")
    measure_rows = [
        {
            "measure": F.lit(measure),
            "amount_local": amount,
            "share_pct": zero_if_null(percent(amount, gross)),
        }
        for measure, amount in measures.items()
    ]
    return daily_totals.select("day", explode_rows(*measure_rows))


def _filter_categorised_usd_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(is_usd() & F.isnotnull("category"))


def _line_aggregates() -> list[Column]:
    return [
        *alias_columns(lines=F.count("*"), contracts=F.count_distinct("contract_id")),
        *sum_cent_columns("amount_usd"),
    ]


def _filter_rollup_by_branches(rollup: DataFrame, branches: DataFrame) -> DataFrame:
    """Filter a rollup to its grand total rows and the rows for the given branches."""
    flagged = join_branch(rollup, branches, listed=F.lit(True))
    return flagged.filter((F.col("grain") == "ALL") | F.col("listed")).select(
        *rollup.columns
    )
