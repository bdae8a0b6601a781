"""Rental metrics by delivered vehicle class, class change and model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.dimensions.lookups import vehicle_name, join_reservation
from forecourt.functions.columns import alias_columns
from forecourt.functions.money import sum_cent_columns, round_to_cents
from forecourt.functions.numbers import (
    clip_lower,
    mean,
    zero_if_null,
    percent,
    safe_divide,
)
from forecourt.functions.vehicle_class import class_change, class_label
from forecourt.operators.ordering import top_n_per_group


def compute_class_distribution(
    contracts: DataFrame, reservations: DataFrame
) -> DataFrame:
    """Compute metrics per delivered class. Walk-ins have no reserved class, so the change rate excludes them."""
    return (
        _with_reserved_class(
            contracts.filter(F.isnotnull("vehicle_class")), reservations
        )
        .groupBy("vehicle_class")
        .agg(
            F.count("*").alias("rentals"),
            *sum_cent_columns("net_usd"),
            *alias_columns(
                ticket_usd=zero_if_null(mean("net_usd")),
                mean_days=zero_if_null(mean("rental_days")),
                class_changes=F.count_if(
                    F.col("reserved_class") != F.col("vehicle_class")
                ),
                walk_ins=F.count_if(F.isnull("reserved_class")),
            ),
        )
        .withColumn(
            "change_pct",
            percent(
                "class_changes", clip_lower(F.col("rentals") - F.col("walk_ins"), 1)
            ),
        )
    )


def compute_class_transitions(
    contracts: DataFrame, reservations: DataFrame
) -> DataFrame:
    """Aggregate rentals and revenue by reserved and delivered class, where the two differ."""
    return (
        _filter_class_changes(contracts, reservations)
        .groupBy("reserved_class", F.col("vehicle_class").alias("delivered_class"))
        .agg(F.count("*").alias("rentals"), *sum_cent_columns("net_usd"))
    )


def class_changes(contracts: DataFrame, reservations: DataFrame) -> DataFrame:
    """Return contracts whose delivered class differs from the reserved class, with labels for both."""
    return _filter_class_changes(contracts, reservations).select(
        "contract_id",
        "branch_id",
        "handover_date",
        "reserved_class",
        *alias_columns(
            delivered_class="vehicle_class",
            class_change=class_change("reserved_class", "vehicle_class"),
            reserved_label=class_label("reserved_class"),
            delivered_label=class_label("vehicle_class"),
        ),
    )


def top_models(contracts: DataFrame, vehicles: DataFrame, limit: int) -> DataFrame:
    """Return the most rented models. Contracts are pre-aggregated so the join has one row per vehicle."""
    per_vehicle = contracts.groupBy("vehicle_id").agg(
        *alias_columns(
            rentals=F.count("*"),
            priced=F.count("net_usd"),
            net=F.sum("net_usd"),
            days=F.sum("rental_days"),
        )
    )
    models = vehicles.select(
        "vehicle_id", "plate", vehicle_name().alias("vehicle")
    ).filter(F.col("vehicle") != "")
    per_model = (
        per_vehicle.join(models, "vehicle_id")
        .groupBy("vehicle")
        .agg(
            *alias_columns(
                rentals=F.sum("rentals"),
                net_usd=round_to_cents(F.sum("net")),
                ticket_usd=safe_divide(F.sum("net"), F.sum("priced")),
                rented_days=F.sum("days"),
                plates=F.count_distinct("plate"),
            )
        )
    )
    return top_n_per_group(per_model, [F.desc("rentals"), "vehicle"], limit).select(
        "vehicle", "place", "rentals", "net_usd", "ticket_usd", "rented_days", "plates"
    )


def _with_reserved_class(contracts: DataFrame, reservations: DataFrame) -> DataFrame:
    return join_reservation(contracts, reservations, reserved_class="vehicle_class")


def _filter_class_changes(contracts: DataFrame, reservations: DataFrame) -> DataFrame:
    return _with_reserved_class(contracts, reservations).filter(
        F.col("reserved_class") != F.col("vehicle_class")
    )
