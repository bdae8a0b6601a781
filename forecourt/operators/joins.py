"""Joins that handle data skew from hot keys and null keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import all_of, any_null
from forecourt.operators.heavy_hitters import HeavyHitters
from forecourt.operators.salting import SALT_COLUMN, Salting, hashed_salt

JOIN_SALTS = 4096
BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024
MAX_HOT_KEYS = 256


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: str,
    crowded: Sequence[int] = (),
) -> DataFrame:
    """Join facts to a lookup table of unbounded size, salting hot keys to spread them across tasks.

    Facts with a null key, or with one of the `crowded` values in their first key column, are salted by
    `spread_by`. The lookup rows for the `crowded` values are replicated to every salt.

    Skew that only appears at run time is handled by adaptive query execution (AQE). AQE can only split a
    partition when both sides are shuffled for the join and nothing downstream relies on that partitioning,
    which is not the case for a plain join to a deduplicated table. Adding the salt to the join key guarantees both.
    No broadcast is forced: Spark chooses one only if it finds the lookup table small enough.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the table's copied rows")
    keys = [on] if isinstance(on, str) else list(on)
    salting = Salting(keys[0], dict.fromkeys(crowded, JOIN_SALTS))
    salt = F.when(any_null(keys), hashed_salt(JOIN_SALTS, spread_by)).otherwise(
        salting.salt(spread_by)
    )
    return (
        facts.withColumn(SALT_COLUMN, salt)
        .join(salting.copies(lookup), [*keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str,
    *,
    spread_by: str,
    frequent: Callable[[str], HeavyHitters] | None = None,
) -> DataFrame:
    """Left join facts to a lookup table with one row per key, without relying on AQE to split hot keys.

    The lookup rows for the facts' most frequent keys, up to `MAX_HOT_KEYS`, are broadcast and the rest are shuffled.
    Facts with a hot key also pass through that shuffle, distributed evenly by `spread_by`, so the join reads the
    facts only once. If the whole lookup table passes `fits_broadcast`, it is broadcast without being split.

    Args:
        frequent: Returns precomputed heavy hitters for a fact column. If omitted, the facts are scanned to find them.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), on, "left").select(
            *facts.columns, *lookup.drop(on).columns
        )
    is_hot = F.col(on).isin(
        (frequent(on) if frequent else HeavyHitters.of(facts, on)).top(MAX_HOT_KEYS)
    )
    values = F.struct(*lookup.drop(on).columns)
    hot_lookup = lookup.filter(is_hot).select(on, values.alias("_hot"))
    cold_lookup = lookup.filter(~is_hot).select(
        F.col(on).alias("_cold_key"), values.alias("_cold")
    )
    hot_joined = facts.join(F.broadcast(hot_lookup), on, "left").withColumn(
        "_cold_key", F.when(~is_hot, F.col(on))
    )
    joined = salted_join(hot_joined, cold_lookup, "_cold_key", spread_by=spread_by)
    return joined.withColumn("_found", F.coalesce("_hot", "_cold")).select(
        *facts.columns, "_found.*"
    )


def join_copartitioned(
    left: DataFrame, right: DataFrame, on: str, how: str = "left"
) -> DataFrame:
    """Join two DataFrames that each have one row per key, and so are usually already partitioned by it.

    A sort-merge join then needs no shuffle. The hint is needed because Spark estimates size from compressed
    files, and would otherwise broadcast a side that is many times larger in memory.
    """
    return left.join(right.hint("merge"), on, how)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Add a broadcast hint only if the estimated on-disk size is at most `limit` bytes."""
    return F.broadcast(df) if _estimate_size_bytes(df) <= limit else df


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated on-disk size is within both the library's and the session's broadcast limits."""
    session_threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(df) <= min(session_threshold, BROADCAST_LIMIT_BYTES)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join using null-safe equality on the key columns. Supports inner, left, semi and anti joins."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = all_of(
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
