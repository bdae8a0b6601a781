"""Audits for data issues that drop or distort revenue: invalid keys, late-arriving rows and unreconciled totals."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.billing.documents import ChargeDocuments
from forecourt.functions.columns import any_null, is_true, alias_columns
from forecourt.functions.money import round_to_cents
from forecourt.functions.numbers import zero_if_null, total, totals
from forecourt.operators.conform import require_columns
from forecourt.operators.reshape import union_all
from forecourt.sources.catalog import LANDED_AT, UPDATED_AT, TableSpec
from forecourt.sources.readers import Source

ROUNDING_TOLERANCE = Decimal("0.01")


def check_keys(source: Source, specs: Sequence[TableSpec]) -> DataFrame:
    """Count each table's duplicate, superseded, current, null-key and orphan rows under its upsert key.

    Raises if a key or watermark column is missing. ``coarse_clashes`` is the number of lines that an upsert
    keyed only on document and revision would merge.
    """
    return union_all(_check_table_key(source, spec) for spec in specs)


def find_late_arriving_rows(extract: DataFrame, key: Sequence[str]) -> DataFrame:
    """Find the keys whose latest row a nightly watermark-based load misses because it arrived after newer rows.

    There is one watermark row per night with a delivery, so the unpartitioned window and the broadcast stay small.
    """
    just_before_landing = F.col(LANDED_AT) - F.expr("INTERVAL 1 MICROSECOND")
    df = extract.withColumn("night", F.date_add(just_before_landing.cast("date"), 1))
    prior_nights_window = Window.orderBy("night").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = (
        df.groupBy("night")
        .agg(F.max(UPDATED_AT).alias("newest"))
        .select("night", F.max("newest").over(prior_nights_window).alias("mark"))
    )
    is_late = is_true(F.col(UPDATED_AT) <= F.col("mark"))
    latest_per_key = (
        df.join(F.broadcast(watermarks), "night")
        .groupBy(*key)
        .agg(
            *alias_columns(
                updated_at=F.max(UPDATED_AT),
                landed_at=F.max_by(LANDED_AT, UPDATED_AT),
                mark=F.max_by("mark", UPDATED_AT),
                mirrored_updated_at=F.max(F.when(~is_late, F.col(UPDATED_AT))),
            )
        )
    )
    mirror_status = F.when(F.isnull("mirrored_updated_at"), "ABSENT").otherwise("STALE")
    return latest_per_key.filter(is_late).select(
        *key,
        UPDATED_AT,
        LANDED_AT,
        "mark",
        mirror_status.alias("damage"),
        "mirrored_updated_at",
    )


def find_billing_discrepancies(
    rentals: DataFrame, charges: ChargeDocuments, default_vat_pct: Decimal
) -> DataFrame:
    """Find the contracts whose charge lines, discount, net and VAT do not reconcile in the contract currency."""
    line_totals = charges.live_totals(
        *alias_columns(lines=F.count("*"), gross=total("amount"))
    )
    contracts = rentals.withColumn("has_header", F.lit(True)).join(
        line_totals, "contract_id", "full"
    )
    expected_vat = round_to_cents(
        F.col("net") * F.coalesce("vat_pct", F.lit(default_vat_pct)) * Decimal("0.01")
    )
    net_diff = round_to_cents(
        zero_if_null("gross") - zero_if_null("discount") - F.col("net")
    )
    vat_diff = round_to_cents(F.col("vat") - expected_vat)
    finding = (
        F.when(F.isnull("has_header"), "NO_HEADER")
        .when(F.isnull("lines"), "NO_LINES")
        .when(F.isnull("net") | F.isnull("vat"), "NO_TOTAL")
        .when(F.abs(net_diff) > ROUNDING_TOLERANCE, "NET_MISMATCH")
        .when(F.abs(vat_diff) > ROUNDING_TOLERANCE, "VAT_MISMATCH")
    )
    return contracts.select(
        "contract_id",
        *alias_columns(
            finding=finding,
            lines=zero_if_null("lines"),
            gross=zero_if_null("gross"),
            net_gap=net_diff,
            vat_gap=vat_diff,
        ),
    ).filter(F.isnotnull("finding"))


def _check_table_key(source: Source, spec: TableSpec) -> DataFrame:
    """Compute one table's key metrics.

    Aggregates by version, then key, then parent, so no step processes a parent's rows individually.
    """
    df = source.discover(spec)
    join_key = spec.parent.key[0] if spec.parent else spec.key[0]
    require_columns(df, [*spec.key, spec.watermark, join_key], spec.name)

    version_counts = df.groupBy(*spec.key, F.col(spec.watermark).alias("version")).agg(
        *alias_columns(copies=F.count("*"), link=F.max(join_key))
    )
    key_counts = version_counts.groupBy(*spec.key).agg(
        *alias_columns(
            rows=F.sum("copies"),
            versions=F.count("*"),
            keys=F.lit(1),
            null_keys=any_null(spec.key).cast("int"),
            coarse_keys=F.lit(1),
            link=F.max_by("link", "version"),
        )
    )
    is_orphan = F.lit(False)
    if spec.parent:
        coarse_key = ["link", "revision"] if spec.document else ["link"]
        key_counts = key_counts.groupBy(*coarse_key).agg(
            *totals("rows", "versions", "keys", "null_keys"),
            (F.lit(1) if spec.document else F.count("*")).alias("coarse_keys"),
        )
        parent_keys = (
            source.read(spec.parent)
            .select(*alias_columns(link=join_key, has_parent=F.lit(True)))
            .distinct()
        )
        key_counts = key_counts.join(parent_keys, "link", "left")
        # A charge line always requires its parent document. A header requires a parent only if its foreign key is set.
        is_orphan = F.isnull("has_parent") & (
            F.lit(True) if spec.document else F.col("link") > 0
        )
    return key_counts.agg(
        *alias_columns(
            table_name=F.lit(spec.name),
            row_count=total("rows"),
            repeated_rows=total("rows") - total("versions"),
            superseded_rows=total("versions") - total("keys"),
            current_rows=total("keys"),
            null_key_rows=total("null_keys"),
            coarse_clashes=total("keys") - total("coarse_keys"),
            orphan_rows=total(F.when(is_orphan, F.col("keys"))),
        )
    )
