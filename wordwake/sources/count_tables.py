"""The two tables that every counting job writes: connection and place counts per keyword."""

from collections.abc import Sequence
from contextlib import ExitStack
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwake.functions.times import MICROS_PER_SECOND
from wordwake.operators.counts import union_count_tables
from wordwake.operators.expiry import (
    COUNT_TTL_SECONDS,
    is_expired,
    merge_sessions,
    partial_sessions,
)
from wordwake.operators.joins import Lookup
from wordwake.operators.ranking import TOP, ranked_view
from wordwake.operators.reports import filter_by_keywords
from wordwake.sources import schemas
from wordwake.sources.files import Folder
from wordwake.sources.tables import TransactionId, Manifest, Table
from wordwake.workspace import cached


def totals_table(
    spark: SparkSession, path: str, schema: str, totals: Sequence[str] = ("total",)
) -> Table:
    """Return a table that sums the `totals` columns when an existing key is upserted."""
    return Table(spark, path, schema, merge=dict.fromkeys(totals, F.sum))


class RankedView:
    """A materialized ranking of increasing totals, so that a top-k lookup reads only the rows it returns.

    The entry at a given rank can only increase, so the maximum of two rows for that rank is always the latest.
    This lets an incremental refresh upsert only the words that have changed.
    """

    def __init__(self, counts: Table, item_col: str, path: str):
        self._counts, self._item = counts, item_col
        schema = (
            f"word string, rank bigint, entry struct<total: bigint, {item_col}: string>"
        )
        self._ranks = Table(counts.spark, path, schema, merge={"entry": F.max})

    def refresh(self, changed_df: DataFrame | None = None) -> None:
        """Refresh the view. If it is one upsert behind, `changed_df` (if given) must cover all upserted words."""
        version = self._counts.manifest().version
        view_version = self._shown_version()
        if view_version == version:
            return
        counts = self._counts.read(version)
        write = self._ranks.replace
        if changed_df is not None and view_version == version - 1:
            counts = filter_by_keywords(counts, changed_df.select("word").distinct())
            write = self._ranks.upsert
        ranked = ranked_view(counts, self._item).withColumn(
            "entry", F.struct("total", self._item)
        )
        write(ranked.sortWithinPartitions("word", "rank"), counts_version=version)

    def read(self) -> DataFrame:
        """Return ``word, rank, <item>, total`` as of the last refresh."""
        return self._ranks.read().select(
            "word", "rank", f"entry.{self._item}", "entry.total"
        )

    def contenders(self, k: int = TOP) -> DataFrame:
        """Return each word's top `k` counts, falling back to all counts if the view is stale."""
        if self._shown_version() != self._counts.manifest().version:
            return self._counts.read()
        return self.read().filter(F.col("rank") <= k).drop("rank")

    def _shown_version(self) -> int | None:
        return self._ranks.manifest().notes.get("counts_version")


class CountTables:
    """Non-expiring count tables. `period` is the DDL of a leading key column, for time series tables."""

    def __init__(self, spark: SparkSession, path: str, period: str | None = None):
        if _holds_expiring_counts(spark, path):
            raise ValueError(
                f"{path} holds expiring counts; lasting ones need a folder of their own"
            )
        schema_prefix = f"{period}, " if period else ""
        self.connections = totals_table(
            spark, f"{path}/connections", schema_prefix + schemas.CONNECTIONS
        )
        self.places = totals_table(
            spark, f"{path}/places", schema_prefix + schemas.PLACES
        )
        self.ranked_connections = RankedView(
            self.connections, "term", f"{path}/ranked_connections"
        )
        self.ranked_places = RankedView(self.places, "place", f"{path}/ranked_places")

    def read(self) -> DataFrame:
        """Return the union of both tables as ``kind, word, item, total``."""
        return union_count_tables(self.connections.read(), self.places.read())

    def contenders(
        self, k: int = TOP, as_of: datetime | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return connections and places that include each word's top `k`. Nothing expires, so `as_of` is ignored."""
        return self.ranked_connections.contenders(k), self.ranked_places.contenders(k)

    def refresh_views(self, changed_df: DataFrame | None = None) -> None:
        """Refresh both ranked views. See `RankedView.refresh`."""
        self.ranked_connections.refresh(changed_df)
        self.ranked_places.refresh(changed_df)

    def recreate(self) -> None:
        """Drop both tables if they exist and recreate them empty."""
        self.connections.recreate()
        self.places.recreate()


class ExpiringTable:
    """Totals per word and item that expire once the key has been idle for `ttl` seconds.

    The table's clock is the latest arrival time it has seen, not the wall clock, so a replay gives the same
    counts as the live run. Each batch appends only its partial sessions, which are merged on read. Once per
    `ttl`, a cleanup moves expired sessions to `removals`; with `prompt`, they are evicted as soon as they expire.

    A late post reopens the sessions it extends or overlaps in `removals`, however late it is. Counts are
    therefore independent of delivery order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        item: str,
        ttl: int = COUNT_TTL_SECONDS,
        prompt: bool = False,
    ):
        schema = f"word string, {item} string, first_seen timestamp, last_seen timestamp, total bigint"
        self._keys = ["word", item]
        self._ttl = ttl
        self._prompt = prompt
        self._pieces = Table(
            spark, f"{path}/live", schema, merge={"total": F.sum}, cancels="total"
        )
        self.removals = Table(
            spark, f"{path}/removals", schema, merge={"total": F.sum}, cancels="total"
        )

    def manifest(self) -> Manifest:
        """Return the latest manifest of the live totals."""
        return self._pieces.manifest()

    def upsert(
        self,
        events: DataFrame,
        arrival_range: tuple[int, int],
        txn_id: TransactionId,
        **notes,
    ) -> None:
        """Count events by ``arrived_at``. `arrival_range` is the batch's min and max, in epoch microseconds."""
        current = self.manifest()
        if current.holds(txn_id):
            return
        earliest, latest = arrival_range
        notes = (
            dict.fromkeys(["clock", "swept_at", "logged_at"], earliest)
            | current.notes
            | notes
        )
        clock = max(latest, notes["clock"])
        cleanup_due = clock >= notes["swept_at"] + self._ttl * MICROS_PER_SECOND
        expired = is_expired("last_seen", _timestamp_literal(clock), self._ttl)

        with ExitStack() as caches:
            live, removed = [partial_sessions(events, self._keys, self._ttl)], []
            if earliest < notes["logged_at"]:
                reopened = caches.enter_context(
                    cached(
                        self._touched_removals(live[0], earliest, notes["log_version"])
                    )
                )
                live, removed = [*live, reopened], [_negate_totals(reopened)]
            if cleanup_due or self._prompt:
                partials = reduce(DataFrame.unionByName, live, self._pieces.read())
                if not cleanup_due:
                    partials = Lookup(
                        partials.filter(expired).select(*self._keys)
                    ).join(partials, self._keys, "left_semi")
                merged = caches.enter_context(
                    cached(merge_sessions(partials, self._keys, self._ttl))
                )
                live = (
                    [merged.filter(~expired)]
                    if cleanup_due
                    else [*live, _negate_totals(partials), merged.filter(~expired)]
                )
                removed.append(merged.filter(expired))
                notes |= {
                    "logged_at": clock,
                    "swept_at": clock if cleanup_due else notes["swept_at"],
                }

            # Commit the removals first: a retry can only recompute them while the old partial sessions exist.
            if removed:
                self.removals.upsert(self._net(removed), txn_id)
            notes |= {
                "clock": clock,
                "ttl": self._ttl,
                "log_version": self.removals.manifest().version,
            }
            write = self._pieces.replace if cleanup_due else self._pieces.upsert
            write(self._net(live), txn_id, **notes)

    def read(self, now: datetime | None = None) -> DataFrame:
        """Return the live totals as ``word, <item>, total, last_seen``.

        The table's clock only advances when posts arrive. Pass `now` to also expire keys during idle periods.
        """
        current = self.manifest()
        sessions = self._runs(self._pieces.read(current.version), current, now)
        return sessions.filter(~F.col("expired")).select(
            *self._keys, "total", "last_seen"
        )

    def history(self) -> DataFrame:
        """Return all live and removed sessions with an ``expired`` flag."""
        current = self.manifest()
        removed = self.removals.read(current.notes.get("log_version", 0)).withColumn(
            "expired", F.lit(True)
        )
        return self._runs(self._pieces.read(current.version), current).unionByName(
            removed
        )

    def recreate(self) -> None:
        """Clear the totals and removals, and reset the clock."""
        self.removals.recreate()
        self._pieces.recreate()

    def _touched_removals(
        self, partials: DataFrame, earliest: int, version: int
    ) -> DataFrame:
        recent = self.removals.read(version).filter(
            ~is_expired("last_seen", _timestamp_literal(earliest), self._ttl)
        )
        spans = partials.groupBy(*self._keys).agg(
            F.min("first_seen").alias("_from"), F.max("last_seen").alias("_to")
        )
        has_gap = is_expired("last_seen", F.col("_from"), self._ttl) | is_expired(
            "_to", F.col("first_seen"), self._ttl
        )
        return (
            Lookup(spans).join(recent, self._keys).filter(~has_gap).drop("_from", "_to")
        )

    def _net(self, deltas: list[DataFrame]) -> DataFrame:
        return (
            self._pieces.merged(reduce(DataFrame.unionByName, deltas))
            if len(deltas) > 1
            else deltas[0]
        )

    def _runs(
        self, partials: DataFrame, manifest: Manifest, now: datetime | None = None
    ) -> DataFrame:
        """Merge sessions using the writer's TTL, flagging ``expired`` as of the later of its clock and `now`."""
        ttl = manifest.notes.get("ttl", self._ttl)
        clock = F.greatest(
            _timestamp_literal(manifest.notes.get("clock", 0)), F.lit(now)
        )
        return merge_sessions(partials, self._keys, ttl).withColumn(
            "expired", is_expired("last_seen", clock, ttl)
        )


class ExpiringCountTables:
    """A pair of `ExpiringTable` instances, for connection counts and place counts."""

    def __init__(self, spark: SparkSession, path: str, ttl: int = COUNT_TTL_SECONDS):
        self.connections = ExpiringTable(spark, f"{path}/connections", "term", ttl)
        self.places = ExpiringTable(spark, f"{path}/places", "place", ttl)

    def read(self) -> DataFrame:
        """Return both tables' live rows at the latest arrival time, as ``kind, word, item, total, last_seen``."""
        return union_count_tables(self.connections.read(), self.places.read())

    def contenders(
        self, k: int = TOP, as_of: datetime | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return candidates for each word's top `k`: all connections and places live at `as_of` (default: now)."""
        as_of = as_of or datetime.now(timezone.utc)
        return self.connections.read(as_of), self.places.read(as_of)

    def recreate(self) -> None:
        """Drop both tables if they exist and recreate them empty."""
        self.connections.recreate()
        self.places.recreate()


def open_counts(spark: SparkSession, path: str) -> CountTables | ExpiringCountTables:
    """Open the existing count tables at `path`, detecting whether they are expiring or non-expiring."""
    if not Folder(spark, path).has("connections"):
        raise FileNotFoundError(f"no job has written count tables to {path}")
    return (
        ExpiringCountTables(spark, path)
        if _holds_expiring_counts(spark, path)
        else CountTables(spark, path)
    )


def _holds_expiring_counts(spark: SparkSession, path: str) -> bool:
    return Folder(spark, path).has("connections/live")


def _timestamp_literal(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def _negate_totals(df: DataFrame) -> DataFrame:
    return df.withColumn("total", -F.col("total"))
