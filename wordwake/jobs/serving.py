"""Serve queries from the count tables, while a job is writing to them or after it has stopped.

Non-expiring counts are read from their ranked views when those are up to date. Expiring counts are read
at the `as_of` time (default: now), so they expire on schedule even when the feed is idle.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from wordwake.jobs import exports, keywords
from wordwake.operators.counts import union_count_tables
from wordwake.operators.ranking import TOP, top_items
from wordwake.operators.reports import filter_by_keyword
from wordwake.sources.count_tables import CountTables, ExpiringCountTables
from wordwake.sources.registry import KeywordRegistry
from wordwake.sources.tables import Table
from wordwake.sources.topics import Topic

Counts = CountTables | ExpiringCountTables


def lookup_keyword(
    counts: Counts, word: str, k: int = TOP, as_of: datetime | None = None
) -> DataFrame:
    """Return a keyword's top connections and places: ``kind, word, rank, item, total``."""
    connections, places = (
        filter_by_keyword(df, word) for df in counts.contenders(k, as_of)
    )
    return union_count_tables(
        top_items(connections, "term", k), top_items(places, "place", k)
    )


def report(
    counts: Counts,
    registry: KeywordRegistry,
    output: str,
    k: int = TOP,
    as_of: datetime | None = None,
) -> Table:
    """Export the results page JSON for the user-entered keywords."""
    return exports.export_report(
        *counts.contenders(k, as_of), registry.typed_words(), output, k
    )


def expand_tracked_keywords(
    counts: Counts,
    registry: KeywordRegistry,
    requests: Topic,
    hops: int = 0,
    k: int = TOP,
    as_of: datetime | None = None,
) -> None:
    """Request tracking for the top connections of the user-entered keywords.

    If `hops` is nonzero, expand that many hops from all tracked keywords instead.
    """
    connections, _ = counts.contenders(k, as_of)
    if hops:
        keywords.expand_frontier(
            connections, registry.tracked_words(), requests, hops, k
        )
    else:
        keywords.expand(
            connections,
            registry.typed_words(),
            requests,
            f"{registry.path}/added_words",
            k,
        )
