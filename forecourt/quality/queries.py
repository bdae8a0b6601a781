"""Profiling and audit queries over a directory of extracts or the mirror tables of a built warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.model import Model, open_model
from forecourt.quality import audits, catalogue, profiles
from forecourt.settings import DEFAULT_SETTINGS, Settings
from forecourt.sources import catalog
from forecourt.sources.catalog import BRANCHES, EXTRACTS, RENTALS, VEHICLES, TableSpec

# The business date column of each table that has one.
BUSINESS_DATE_COLUMNS = {
    "rentals": "handover_date",
    "reservations": "handover_date",
    "vehicles": "in_date",
    "rate_plans": "valid_from",
    "invoices": "issue_date",
    "form_posts": "posted_at",
    "ops_logs": "entry_date",
}


def data_dictionary(
    spark: SparkSession,
    data_dir: str,
    specs: Sequence[TableSpec] = (*EXTRACTS, VEHICLES, BRANCHES),
    quick: bool = False,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Store and return an exact profile of every column with its inferred role; `quick` counts only rows and nulls."""
    model = open_model(spark, data_dir, warehouse_dir=warehouse_dir)
    if quick:
        return model.store_report(
            "null_counts", profiles.null_counts(_discover_tables(model, specs))
        )
    return model.store_report(
        "data_dictionary", profiles.data_dictionary(_discover_tables(model, specs))
    )


def frequent_values(
    spark: SparkSession,
    data_dir: str,
    specs: Sequence[TableSpec] = (*EXTRACTS, VEHICLES),
) -> DataFrame:
    """Return the most frequent values of low-cardinality string columns, and example values of the others."""
    return profiles.frequent_values(
        _discover_tables(open_model(spark, data_dir), specs)
    )


def approx_column_profile(
    spark: SparkSession,
    data_dir: str,
    specs: Sequence[TableSpec] = (
        catalog.RENTAL_CHARGES,
        catalog.RESERVATION_CHARGES,
        RENTALS,
    ),
) -> DataFrame:
    """Profile the largest extracts cheaply, using approximate distinct counts and medians."""
    return profiles.build_approx_profile(
        _discover_tables(open_model(spark, data_dir), specs)
    )


def source_catalog(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Store and return each source table's watermark and key candidates, row counts and update times."""
    model = open_model(spark, data_dir, settings, warehouse_dir)
    catalog_df = catalogue.describe_tables(
        _discover_tables(model, catalog.UPSTREAM), settings.tenant_code
    )
    return model.store_report("source_catalog", catalog_df)


def table_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and business date range of every source and manually entered table."""
    source = open_model(spark, data_dir).source
    specs = (*catalog.UPSTREAM, catalog.INVOICES, catalog.FORM_POSTS, catalog.OPS_LOGS)
    return catalogue.summarize_table_coverage(
        {spec.name: source.read(spec) for spec in specs}, BUSINESS_DATE_COLUMNS
    )


def key_check(
    spark: SparkSession, data_dir: str, specs: Sequence[TableSpec] = EXTRACTS
) -> DataFrame:
    """Check each extract for duplicates, superseded versions, null keys, orphans and collisions on a coarser key."""
    return audits.check_keys(open_model(spark, data_dir).source, specs)


def late_row_audit(
    spark: SparkSession, data_dir: str, spec: TableSpec = RENTALS
) -> DataFrame:
    """Find contracts that a nightly high-water-mark load would leave stale or miss entirely."""
    return audits.find_late_arriving_rows(
        open_model(spark, data_dir).source.read(spec), spec.key
    )


def billing_integrity_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find contracts whose charge lines, discount, net amount and VAT do not reconcile, with the reason."""
    model = open_model(spark, data_dir, settings)
    return audits.find_billing_discrepancies(
        model.fact_rentals, model.rental_charges, settings.vat_pct
    )


def _discover_tables(model: Model, specs: Sequence[TableSpec]) -> dict[str, DataFrame]:
    return {spec.name: model.source.discover(spec) for spec in specs}
