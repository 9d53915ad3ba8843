"""Helpers for starting streaming queries and awaiting their termination."""

import json
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass, replace
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wordwake.sources.files import Folder
from wordwake.sources.tables import TransactionId, Table
from wordwake.workspace import temporary_steps

BatchHandler = Callable[[DataFrame, TransactionId], None]
Queries = StreamingQuery | Sequence[StreamingQuery]


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    `checkpoint` is the checkpoint location. `intake_cap` is the maximum number of messages per batch, and
    `files_per_batch` the maximum number of files read from a folder per trigger. With a trigger `interval` such as
    ``"5 seconds"`` the job runs until it is stopped; without one it stops when it has caught up.
    """

    checkpoint: str
    intake_cap: int | None = None
    interval: str | None = None
    files_per_batch: int | None = None

    def stage(self, name: str) -> "StreamOptions":
        """Return options for one query of a multi-query job, with its own checkpoint subfolder."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


def start(writer: DataStreamWriter, options: StreamOptions) -> StreamingQuery:
    """Start a query, or resume it from its checkpoint."""
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", options.checkpoint)
        .trigger(**trigger)
        .start()
    )


def start_batches(
    stream: DataFrame,
    handle: BatchHandler,
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handle` with each batch and its `TransactionId`.

    A retried batch has the same transaction id, which makes writes to tables and folder topics idempotent.
    """

    @cache
    def get_query_id() -> str:
        return json.loads(
            Folder(stream.sparkSession, options.checkpoint).read_text("metadata")
        )["id"]

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_steps(stream.sparkSession):
            handle(batch, TransactionId(get_query_id(), batch_id))

    return start(
        stream.writeStream.outputMode(output_mode).foreachBatch(handle_batch), options
    )


def start_upserts(
    totals: DataFrame, table: Table, options: StreamOptions
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation after each batch.

    A retried batch is not skipped, because Spark commits its state only as the rows are read. The
    table's merge must therefore be idempotent.
    """
    return start(
        totals.writeStream.outputMode("update").foreachBatch(
            lambda batch, _: table.upsert(batch)
        ),
        options,
    )


def run_writes_concurrently(spark: SparkSession, *writes: Callable[[], None]) -> None:
    """Run a batch's independent writes concurrently, since planning and file I/O dominate in small batches."""
    # The threads inherit the query's job group, so that stopping the query cancels their jobs too.
    targets = [inheritable_thread_target(spark)(write) for write in writes]
    with ThreadPoolExecutor(len(writes)) as pool:
        for future in [pool.submit(copy_context().run, target) for target in targets]:
            future.result()


def arrival_time_range(batch: DataFrame) -> tuple[int, int] | None:
    """Return the minimum and maximum ``arrived_at`` in epoch microseconds, or None if the batch is empty."""
    earliest, latest = batch.agg(
        F.unix_micros(F.min("arrived_at")), F.unix_micros(F.max("arrived_at"))
    ).first()
    return None if latest is None else (earliest, latest)


def await_queries(queries: Queries) -> None:
    """Wait for all queries of a job to terminate. If one fails, stop the others and raise its error."""
    running = [queries] if isinstance(queries, StreamingQuery) else list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
