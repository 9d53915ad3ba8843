"""Persistent registry of keywords and their tracking periods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwake.operators.keywords import (
    distinct_words,
    active_entries,
    explode_requests,
    tracking_periods,
    with_ending_reset,
)
from wordwake.sources import schemas
from wordwake.sources.tables import TransactionId, Table

_ENTRIES_SCHEMA = """
    request_id bigint, sent_at timestamp, typed boolean, position int, word string,
    ended struct<reset_at: timestamp, reset_id: bigint>
"""


class KeywordRegistry:
    """Keyword entries and the resets that end them.

    An entry is ended by the earliest reset at or after it, regardless of which is recorded first.
    Recording entries and resets is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._entries = Table(
            spark, f"{path}/entries", _ENTRIES_SCHEMA, merge={"ended": F.min}
        )
        self._resets = Table(
            spark, f"{path}/resets", schemas.KEYWORD_RESETS, merge={"reset_at": F.min}
        )

    def register(
        self, requests: DataFrame, txn_id: TransactionId | None = None
    ) -> None:
        """Upsert an entry for each requested word. Null and blank requests are ignored."""
        resets_version = self._resets.manifest().version
        self._entries.upsert(
            with_ending_reset(
                explode_requests(requests), self._resets.read(resets_version)
            ),
            txn_id,
        )
        # Another process may have committed a reset concurrently, before these entries were visible to it.
        if self._resets.manifest().version != resets_version:
            self._close_periods()

    def reset(self, resets: DataFrame) -> None:
        """Record resets and close the periods that were open at each reset time."""
        self._resets.upsert(resets)
        if self.version():
            self._close_periods()

    def withdraw(self, entries: DataFrame) -> None:
        """End the given entries at their start time, as if they had never been requested."""
        immediate_reset = F.struct(
            F.col("sent_at").alias("reset_at"),
            F.lit(None).cast("long").alias("reset_id"),
        )
        self._entries.upsert(entries.withColumn("ended", immediate_reset))

    def version(self) -> int:
        """Return the current version, which can be used to read the same snapshot later."""
        return self._entries.manifest().version

    def entries(self, version: int | None = None) -> DataFrame:
        """Return one row per word of each request, with the reset that ``ended`` it."""
        return self._entries.read(version)

    def resets(self) -> DataFrame:
        """Return all recorded resets."""
        return self._resets.read()

    def periods(self, version: int | None = None) -> DataFrame:
        """Return ``word, valid_from, valid_to, degree`` for every period in which a word was tracked."""
        return tracking_periods(self.entries(version))

    def tracked_words(self) -> DataFrame:
        """Return the currently tracked words."""
        return distinct_words(active_entries(self.entries()))

    def typed_words(self) -> DataFrame:
        """Return the distinct words entered by users since the last reset."""
        return distinct_words(active_entries(self.entries()).filter("typed"))

    def _close_periods(self) -> None:
        entries = with_ending_reset(
            self.entries().withColumnRenamed("ended", "ended_before"), self.resets()
        )
        self._entries.upsert(
            entries.filter(~F.col("ended").eqNullSafe(F.col("ended_before")))
        )
