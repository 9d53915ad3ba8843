"""Consume a topic in batches of bounded size, regardless of its file sizes or backlog."""

import json
import math
import time
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordwake.operators.ranking import rank_all
from wordwake.sources.files import Folder
from wordwake.sources.tables import TransactionId
from wordwake.sources.topics import FolderTopic, Topic
from wordwake.streaming.runner import (
    BatchHandler,
    Queries,
    StreamOptions,
    start_batches,
    await_queries,
)
from wordwake.workspace import materialize, temporary_steps

# A sub-batch's transaction number stores its index in this many low bits and the micro-batch id in the high bits.
_PLACE_BITS = 32
_MOST_BATCHES_UNDER_WAY = 12

BatchStager = Callable[[DataFrame, TransactionId], Callable[[], None]]


def consume_topic(
    spark: SparkSession, topic: Topic, handle: BatchHandler, options: StreamOptions
) -> StreamingQuery:
    """Run `start_batches` on a topic, with at most ``options.intake_cap`` messages per batch.

    Kafka enforces the cap itself. A folder topic reads whole files, so each micro-batch is ordered by time and id
    and split into sub-batches, which are processed one per trigger interval.
    """
    if not topic.whole_files:
        return start_batches(topic.stream(spark, options.intake_cap), handle, options)
    capped_handler = partial(_Intake(spark, options).take, handle)
    return start_batches(
        topic.stream(spark, options.files_per_batch), capped_handler, options
    )


def consume_topic_staged(
    spark: SparkSession, topic: Topic, stage: BatchStager, options: StreamOptions
) -> StreamingQuery:
    """Like `consume_topic`, but for independent batches. `stage` writes a batch and returns its commit callback.

    A capped batch is too small to saturate a cluster, so a job catching up on a folder topic stages several
    concurrently. They are still committed one at a time, in order.
    """
    if options.interval or not topic.whole_files:
        return consume_topic(
            spark, topic, lambda batch, txn_id: stage(batch, txn_id)(), options
        )
    catch_up = partial(_Intake(spark, options).catch_up, stage)
    return start_batches(
        topic.stream(spark, options.files_per_batch), catch_up, options
    )


def start_topic_stream(
    spark: SparkSession,
    topic: Topic,
    begin: Callable[[DataFrame], StreamingQuery],
    options: StreamOptions,
) -> Queries:
    """Like `consume_topic`, but for jobs that need the streaming DataFrame to use Spark's state store or file sink.

    To cap a folder topic, a relay query rewrites its messages as one file per batch, and the job reads one file
    per trigger.
    """
    if not topic.whole_files:
        return begin(topic.stream(spark, options.intake_cap))
    checkpoint_dir = Folder(spark, options.checkpoint)
    if not checkpoint_dir.has("relay"):
        if not options.intake_cap:
            return begin(topic.stream(spark, options.files_per_batch))
        if checkpoint_dir.has("offsets"):
            raise ValueError(
                "this job began without an intake cap, so only its files per batch can be limited now"
            )

    queue = FolderTopic(checkpoint_dir / "queue", topic.schema, "parquet")
    relay = consume_topic(
        spark,
        topic,
        lambda batch, txn_id: queue.publish(batch.coalesce(1), txn_id),
        options.stage("relay"),
    )
    if not options.interval:
        await_queries(relay)
    return [relay, begin(queue.stream(spark, 1))]


class _Intake:
    def __init__(self, spark: SparkSession, options: StreamOptions):
        self._spark, self._options = spark, options
        self._caps = Folder(spark, f"{options.checkpoint}/caps")
        self._own_note: str | None = None
        self._due_millis = 0

    def take(
        self, handle: BatchHandler, micro_batch: DataFrame, txn_id: TransactionId
    ) -> None:
        for sub_batch, sub_txn_id in self._cut(micro_batch, txn_id):
            with temporary_steps(self._spark):
                handle(sub_batch, sub_txn_id)

    def catch_up(
        self, stage: BatchStager, micro_batch: DataFrame, txn_id: TransactionId
    ) -> None:
        def stage_batch(
            sub_batch: DataFrame, sub_txn_id: TransactionId
        ) -> Callable[[], None]:
            with temporary_steps(self._spark):
                return stage(sub_batch, sub_txn_id)

        pending = deque()
        with ThreadPoolExecutor(_MOST_BATCHES_UNDER_WAY) as pool:
            for sub_batch, sub_txn_id in self._cut(micro_batch, txn_id):
                # The threads inherit the query's job group, so that stopping the query cancels their jobs too.
                pending.append(
                    pool.submit(
                        inheritable_thread_target(self._spark)(stage_batch),
                        sub_batch,
                        sub_txn_id,
                    )
                )
                if len(pending) == _MOST_BATCHES_UNDER_WAY:
                    pending.popleft().result()()
            for future in pending:
                future.result()()

    def _cut(
        self, micro_batch: DataFrame, txn_id: TransactionId
    ) -> Iterator[tuple[DataFrame, TransactionId]]:
        cap = self._cap_of(str(txn_id.number))
        for index, sub_batch in enumerate(
            _split_batches(micro_batch, cap) if cap else [micro_batch]
        ):
            if cap and self._options.interval:
                self._await_turn()
            yield sub_batch, txn_id._replace(
                number=txn_id.number << _PLACE_BITS | index
            )

    def _cap_of(self, batch_id: str) -> int | None:
        """Return a micro-batch's cap, persisted so that a retry splits identically even if the configured cap changes."""
        if self._caps.has(batch_id):
            return json.loads(self._caps.read_text(batch_id))
        self._caps.write_text(batch_id, json.dumps(self._options.intake_cap))
        if self._own_note:
            self._caps.remove(self._own_note)
        self._own_note = batch_id
        return self._options.intake_cap

    def _await_turn(self) -> None:
        # Parsing the interval runs a Spark job, so it must not happen between reading the clock and starting the batch.
        interval = self._interval_millis
        # Sleep on the query's JVM thread, so that stopping the query interrupts the wait.
        self._spark._jvm.Thread.sleep(
            max(0, self._due_millis - time.time_ns() // 10**6)
        )
        self._due_millis = (time.time_ns() // 10**6 // interval + 1) * interval

    @cached_property
    def _interval_millis(self) -> int:
        after_epoch = F.timestamp_seconds(F.lit(0)) + F.lit(
            self._options.interval
        ).cast("interval")
        return max(
            1, self._spark.range(1).select(F.unix_millis(after_epoch)).first()[0]
        )


def _split_batches(micro_batch: DataFrame, cap: int) -> Iterator[DataFrame]:
    if (row_count := micro_batch.count()) <= cap:
        yield micro_batch
        return
    id_col, arrival_col, *_ = columns = micro_batch.columns
    sort_keys = [F.col(arrival_col), F.col(id_col), F.xxhash64(*columns)]
    ranked = rank_all(micro_batch.withColumn("_queue", F.lit(0)), "_queue", sort_keys)
    batches = materialize(
        ranked.select(*columns, F.floor((F.col("rank") - 1) / cap).alias("_place")),
        ["_place"],
    )
    for index in range(math.ceil(row_count / cap)):
        yield batches.filter(F.col("_place") == index).drop("_place")
