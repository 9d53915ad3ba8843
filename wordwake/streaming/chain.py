"""End-to-end pipeline from the raw feed to each keyword's top terms and places."""

from dataclasses import replace

from pyspark.sql import DataFrame

from wordwake.operators.counts import (
    StopList,
    place_counts,
    union_count_tables,
    term_counts,
)
from wordwake.operators.matching import Matcher
from wordwake.operators.ranking import TOP, top_items
from wordwake.sources import schemas
from wordwake.sources.count_tables import CountTables
from wordwake.sources.tables import TransactionId, Table
from wordwake.sources.topics import FolderTopic, Topic
from wordwake.streaming.feed import (
    QUARANTINED_MESSAGES,
    archive,
    start_clean_stream,
    collect,
)
from wordwake.streaming.intake import consume_topic
from wordwake.streaming.runner import StreamOptions, await_queries
from wordwake.workspace import cached


class ReportChain:
    """A pipeline of collect, archive, clean, count and report stages that write under one output folder.

    Each stage has its own checkpoint, so a run processes only new data and a restart resumes
    from the stage that was interrupted.
    """

    def __init__(self, keywords: DataFrame, stop: StopList, output: str, k: int = TOP):
        self._spark = spark = keywords.sparkSession
        self._matcher = Matcher.of(keywords)
        self._stop = stop
        self._k = k
        self.posts = FolderTopic(f"{output}/posts", schemas.MESSAGES, "parquet")
        self.set_aside = FolderTopic(f"{output}/set_aside", QUARANTINED_MESSAGES)
        self.archive_folder = f"{output}/archive"
        self.cleaned = FolderTopic(f"{output}/cleaned", schemas.FLAT_POSTS, "parquet")
        self.counts = CountTables(spark, f"{output}/counts")
        self.report = Table(
            spark,
            f"{output}/report",
            "kind string, word string, rank int, item string, total bigint",
        )

    def run(self, feed: Topic, options: StreamOptions) -> None:
        """Run the stages sequentially over all new feed messages, then overwrite the report."""
        spark = self._spark
        options = replace(options, interval=None)
        await_queries(
            collect(
                spark,
                feed,
                options.stage("collect"),
                posts=self.posts,
                set_aside=self.set_aside,
            )
        )
        await_queries(
            archive(
                spark, self.posts, options.stage("archive"), folder=self.archive_folder
            )
        )
        await_queries(
            start_clean_stream(
                spark, self.archive_folder, options.stage("clean"), cleaned=self.cleaned
            )
        )
        await_queries(
            consume_topic(spark, self.cleaned, self._count, options.stage("count"))
        )
        top_terms = top_items(self.counts.connections.read(), "term", self._k)
        self.report.replace(
            union_count_tables(
                top_terms, top_items(self.counts.places.read(), "place", self._k)
            )
        )

    def _count(self, batch_df: DataFrame, txn_id: TransactionId) -> None:
        with cached(self._matcher.matches(batch_df.select("text", "place"))) as matches:
            self.counts.connections.upsert(term_counts(matches, self._stop), txn_id)
            self.counts.places.upsert(place_counts(matches), txn_id)
