"""Sessionization and per-key counts that expire after a period of inactivity.

The TTL is a per-key idle timeout, not a sliding window: an active key's count grows without limit,
and a gap of at least the TTL resets it. The events between two such gaps form a *session*,
described by ``first_seen``, ``last_seen`` and ``total``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordwake.functions.times import MICROS_PER_SECOND, add_seconds, ceil_time
from wordwake.operators.joins import Lookup

# How long a count is retained after its last write.
COUNT_TTL_SECONDS = 1200


def is_expired(
    last_seen: Column | str, now: Column, ttl: int = COUNT_TTL_SECONDS
) -> Column:
    """Return whether a key last written at `last_seen` has expired by `now`."""
    return add_seconds(last_seen, ttl) <= now


def partial_sessions(
    events: DataFrame, keys: Sequence[str], ttl: int, time: str = "arrived_at"
) -> DataFrame:
    """Pre-aggregate events by key and time bucket of `ttl` seconds.

    No gap within a bucket is long enough to end a session. Partial aggregation runs before the
    shuffle, so even the hottest key reaches downstream window functions as one row per bucket.
    """
    return (
        events.groupBy(*keys, ceil_time(time, ttl).alias("_slot"))
        .agg(
            F.min(time).alias("first_seen"),
            F.max(time).alias("last_seen"),
            F.count("*").alias("total"),
        )
        .drop("_slot")
    )


def merge_sessions(partials: DataFrame, keys: Sequence[str], ttl: int) -> DataFrame:
    """Merge partial sessions that overlap or are less than `ttl` apart, regardless of arrival order."""
    return (
        _assign_session_ids(partials, keys, ttl)
        .groupBy(*keys, "_run")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("total").alias("total"),
        )
        .drop("_run")
    )


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    ttl: int = COUNT_TTL_SECONDS,
    time: str = "arrived_at",
) -> DataFrame:
    """Return all sessions for each key, including expired ones."""
    return merge_sessions(partial_sessions(events, keys, ttl, time), keys, ttl)


def live_counts(
    events: DataFrame, keys: Sequence[str], now: Column, ttl: int = COUNT_TTL_SECONDS
) -> DataFrame:
    """Return the active sessions and their counts as of `now`.

    Few keys are active at once, so they are identified first and only their events are sessionized.
    """
    past_events = events.filter(F.col("arrived_at") <= now)
    live_keys = Lookup.stored(
        past_events.filter(~is_expired("arrived_at", now, ttl)).select(*keys).distinct()
    )
    return sessionize(live_keys.join(past_events, keys, "left_semi"), keys, ttl).filter(
        ~is_expired("last_seen", now, ttl)
    )


def snapshots(
    events: DataFrame, keys: Sequence[str], every: int, ttl: int = COUNT_TTL_SECONDS
) -> DataFrame:
    """Compute the unexpired counts at each multiple of `every` seconds (``as_of``) in a single pass."""
    bucketed = events.withColumn("_next_snapshot", ceil_time("arrived_at", every))
    partials = _assign_session_ids(
        partial_sessions(bucketed, [*keys, "_next_snapshot"], ttl), keys, ttl
    )
    session_window = Window.partitionBy(*keys, "_run").orderBy("first_seen")
    valid_until = F.coalesce(
        F.lead("first_seen").over(session_window), add_seconds("last_seen", ttl)
    )
    running_totals = partials.select(
        *keys,
        F.sum("total").over(session_window).alias("total"),
        "last_seen",
        F.unix_micros("_next_snapshot").alias("_from"),
        F.unix_micros(valid_until).alias("_until"),
    )
    snapshot_times = F.sequence(
        "_from", F.col("_until") - 1, F.lit(every * MICROS_PER_SECOND)
    )
    return (
        running_totals.filter(F.col("_from") < F.col("_until"))
        .withColumn("_instant", F.explode(snapshot_times))
        .select(
            F.timestamp_micros("_instant").alias("as_of"), *keys, "total", "last_seen"
        )
    )


def drop_expired(
    stored: DataFrame, now: Column, ttl: int = COUNT_TTL_SECONDS
) -> DataFrame:
    """Drop stored rows that have expired by `now`, based on ``written_at``."""
    return stored.filter(~is_expired("written_at", now, ttl))


def merge_expiring(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    now: Column,
    ttl: int = COUNT_TTL_SECONDS,
) -> DataFrame:
    """Add a batch of totals, written at `now`, to the stored rows that have not expired by then."""
    combined = drop_expired(stored, now, ttl).unionByName(
        batch.withColumn("_rewritten_at", now), allowMissingColumns=True
    )
    return combined.groupBy(*keys).agg(
        F.zeroifnull(F.sum("total")).alias("total"),
        F.coalesce(F.max("_rewritten_at"), F.max("written_at")).alias("written_at"),
    )


def _assign_session_ids(
    partials: DataFrame, keys: Sequence[str], ttl: int
) -> DataFrame:
    key_window = Window.partitionBy(*keys).orderBy("first_seen")
    prev_last_seen = F.max("last_seen").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = partials.withColumn(
        "_restarts", is_expired(prev_last_seen, F.col("first_seen"), ttl)
    )
    return flagged.withColumn("_run", F.count_if("_restarts").over(key_window)).drop(
        "_restarts"
    )
