"""Replay stored messages through a streaming job, to backfill its tables or to try out new keywords."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordwake.sources.files import Folder
from wordwake.sources.topics import FolderTopic, Topic
from wordwake.streaming.runner import Queries, StreamOptions, await_queries
from wordwake.workspace import new_folder

StreamingJob = Callable[[Topic, StreamOptions], Queries | None]

_MAX_ROWS_PER_CORE = 2_000_000
_FILES_PER_CORE = 2
_MIN_ROWS_PER_FILE = 6000


def replay(
    messages: DataFrame,
    job: StreamingJob,
    runs: int = 2,
    time: str = "arrived_at",
    intake_cap: int | None = None,
) -> None:
    """Replay the messages unchanged through a job, in at least `runs` consecutive time ranges of similar row count.

    The ranges are written as partitions in one pass, then moved one at a time into a temporary topic. For each,
    the job starts, catches up and stops, so every run after the first resumes from the checkpoint. Large inputs
    are split into more ranges. With an `intake_cap`, a range may take several batches.
    """
    cores = messages.sparkSession.sparkContext.defaultParallelism
    row_count = messages.count()
    runs = max(runs, math.ceil(row_count / (cores * _MAX_ROWS_PER_CORE)))
    micros = F.unix_micros(time)
    bounds = messages.agg(
        F.percentile_approx(micros, [(run + 1) / runs for run in range(runs)])
    ).first()[0] or [0]
    binned = messages.withColumn(
        "span", F.size(F.filter(F.lit(bounds), lambda bound: bound < micros))
    )
    # A range may fall in only a few input splits; evenly sized files spread its batch across all cores.
    rows_per_file = max(
        row_count // (runs * cores * _FILES_PER_CORE), _MIN_ROWS_PER_FILE
    )

    with _temporary_topic(messages) as (topic, checkpoint):
        folder = Folder(messages.sparkSession, topic.path)
        # Readers skip names that start with an underscore.
        binned.write.option("maxRecordsPerFile", rows_per_file).parquet(
            folder / "_waiting", partitionBy="span"
        )
        for run in range(runs):
            if folder.has(staged_path := f"_waiting/span={run}"):
                folder.rename(staged_path, f"span-{run}")
            else:
                topic.publish(messages.limit(0))
            await_queries(job(topic, StreamOptions(checkpoint, intake_cap)) or [])


def replay_paced(
    messages: DataFrame,
    job: Callable[[Topic, StreamOptions], StreamingQuery],
    rate: int,
    seconds: int,
) -> None:
    """Replay the messages through a job at `rate` per second, with a processing-time trigger every `seconds`."""
    with _temporary_topic(messages) as (topic, checkpoint):
        topic.publish(messages)
        query = job(
            topic, StreamOptions(checkpoint, rate * seconds, f"{seconds} seconds")
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()


@contextmanager
def _temporary_topic(messages: DataFrame) -> Iterator[tuple[FolderTopic, str]]:
    """Yield a new topic and checkpoint path in the shared folder. Delete the topic, a full copy of the input, on exit."""
    folder = Folder(messages.sparkSession, new_folder(messages.sparkSession, "replay"))
    try:
        yield FolderTopic(
            folder / "topic", messages.schema.toDDL(), "parquet"
        ), folder / "checkpoint"
    finally:
        folder.remove("topic")
