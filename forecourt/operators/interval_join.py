"""Point-in-interval range join that avoids a cross product per join key.

Time is binned at several levels, each with wider bins than the one below. An interval is assigned to the lowest
level whose bin width is at least its length, so it spans at most two bins, and few non-overlapping intervals can
share a bin. Each point probes one bin at every level in use.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import fits_broadcast
from forecourt.operators.salting import SALT_COLUMN, replicate_for_salts, hashed_salt

# A level is the number of bits by which seconds are right-shifted to get the bin index.
_LEVEL_STEP = 3
# A single bin at this level covers all timestamps. Open-ended intervals are assigned to it.
_MAX_LEVEL = 45
# A bin gets roughly one salt per day that it spans.
_SALT_LEVEL = 16
_MAX_SALT_BITS = 10


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    on: str,
    at: str,
    start: str,
    end: str,
    *,
    spread_by: str
) -> DataFrame:
    """Inner join each point to every interval with the same key where ``start <= at < end``.

    A null `end` means the interval is open-ended. Overlapping intervals each produce a row. Nulls in `on`, `at` or
    `start` never match, nor do empty or reversed intervals. The time columns must be dates or timezone-naive timestamps.
    """
    in_interval = (F.col(start) <= F.col(at)) & (
        F.isnull(end) | (F.col(at) < F.col(end))
    )
    return join_on_bins(
        points, intervals, on, at, start, end, spread_by=spread_by
    ).filter(in_interval)


def join_on_bins(
    points: DataFrame,
    intervals: DataFrame,
    on: str,
    at: str,
    start: str,
    end: str,
    *,
    spread_by: str
) -> DataFrame:
    """Return the candidate pairs for `interval_join`: each point and interval sharing a key and bin, exactly once.

    The intervals are broadcast if they are small enough. Otherwise the points in wide bins are salted by
    `spread_by`, so that a long or open-ended interval does not send all of its key's points to one task.
    """
    start_secs = _to_nonnegative_seconds(start)
    end_secs = _to_nonnegative_seconds(end)
    interval_level = (
        F.ceil(F.log2(end_secs - start_secs + 1) / _LEVEL_STEP) * _LEVEL_STEP
    )
    valid_intervals = intervals.filter(
        F.isnotnull(start) & (F.isnull(end) | (F.col(start) < F.col(end)))
    )
    with_level = valid_intervals.withColumn(
        "_level", F.coalesce(interval_level, F.lit(_MAX_LEVEL)).cast("int")
    )
    binned = with_level.withColumn(
        "_bin",
        F.explode(F.sequence(_bin(start_secs), _bin(F.coalesce(end_secs, start_secs)))),
    )

    levels = F.lit(
        [level for (level,) in with_level.select("_level").distinct().collect()]
    ).cast("array<int>")
    probes = points.withColumn("_level", F.explode(levels)).withColumn(
        "_bin", _bin(_to_nonnegative_seconds(at))
    )
    join_keys = [on, "_level", "_bin"]
    if fits_broadcast(intervals):
        return probes.join(F.broadcast(binned), join_keys).drop(*join_keys[1:])
    salt_bits = F.least(
        F.greatest(F.col("_level") - _SALT_LEVEL, F.lit(0)), F.lit(_MAX_SALT_BITS)
    )
    num_salts = F.call_function("shiftleft", F.lit(1), salt_bits)
    salted = probes.withColumn(SALT_COLUMN, hashed_salt(num_salts, spread_by))
    return salted.join(
        replicate_for_salts(binned, num_salts), [*join_keys, SALT_COLUMN]
    ).drop(*join_keys[1:], SALT_COLUMN)


def _to_nonnegative_seconds(time_col: str) -> Column:
    """Convert to whole seconds since the Unix epoch, offset so that the result is never negative."""
    since_epoch = F.col(time_col).cast("timestamp_ntz") - F.expr(
        "timestamp_ntz'1970-01-01'"
    )
    return since_epoch.cast("bigint") + (1 << _MAX_LEVEL - 1)


def _bin(seconds: Column) -> Column:
    return F.call_function("shiftright", seconds, F.col("_level"))
