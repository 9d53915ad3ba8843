"""Topics that jobs read from and publish to, backed by a folder of files or by Kafka."""

import uuid
from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wordwake.sources import schemas
from wordwake.sources.files import Folder
from wordwake.sources.payloads import LOSSLESS_JSON, from_messages, to_messages
from wordwake.sources.tables import TransactionId


class Topic(Protocol):
    """An append-only log of messages with a declared schema."""

    schema: str
    # Whether a stream reads whole files, so micro-batches cannot be limited by message count.
    whole_files: ClassVar[bool]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all available messages as a batch."""

    def stream(self, spark: SparkSession, limit: int | None = None) -> DataFrame:
        """Read the topic as a stream. `limit` caps files per micro-batch if `whole_files`, otherwise messages."""

    def publish(self, df: DataFrame, txn_id: TransactionId | None = None) -> None:
        """Append one message per row."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that appends one message per row."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as JSON Lines or another file format.

    Write to a folder with either `publish` or a single `writer`: once a stream writes to it, readers
    see only the files committed by that stream.
    """

    path: str
    schema: str = schemas.MESSAGES
    file_format: str = "json"
    whole_files: ClassVar[bool] = True

    def read(self, spark: SparkSession) -> DataFrame:
        return self._checked(
            spark.read.load(
                self.path, self.file_format, self.schema, recursiveFileLookup=True
            )
        )

    def stream(self, spark: SparkSession, limit: int | None = None) -> DataFrame:
        Folder(spark, self.path).create()
        options = {"recursiveFileLookup": True} | (
            {"maxFilesPerTrigger": limit} if limit else {}
        )
        return self._checked(
            spark.readStream.load(self.path, self.file_format, self.schema, **options)
        )

    def publish(
        self, df: DataFrame, txn_id: TransactionId | None = None, rows_per_file: int = 0
    ) -> None:
        """Append the rows atomically. The write is idempotent when `txn_id` is given."""
        folder = Folder(df.sparkSession, self.path)
        name = f"{txn_id.source}-{txn_id.number}" if txn_id else uuid.uuid4().hex
        if not folder.has(name):
            # Readers skip names that start with an underscore.
            temp_name = f"_draft-{uuid.uuid4().hex}"
            df.write.save(
                folder / temp_name,
                self.file_format,
                maxRecordsPerFile=rows_per_file,
                **LOSSLESS_JSON,
            )
            folder.rename(temp_name, name)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.format(self.file_format).options(
            path=self.path, **LOSSLESS_JSON
        )

    def _checked(self, df: DataFrame) -> DataFrame:
        """Fail on a null ``arrived_at``. Raw payloads parse as JSON rows without one and would never be counted."""
        if self.file_format != "json" or "arrived_at" not in df.columns:
            return df
        error_message = f"a row in {self.path} has no arrived_at; open a folder of bare payloads as lines:FOLDER"
        return df.withColumn(
            "arrived_at", F.coalesce("arrived_at", F.raise_error(error_message))
        )


@dataclass(frozen=True)
class LinesTopic:
    """A folder of text files with one raw payload per line, as written by external tools.

    A message's timestamp is its file's modification time, and its id is a hash of the file path and the line.
    """

    path: str
    schema: str = schemas.MESSAGES
    whole_files: ClassVar[bool] = True

    def read(self, spark: SparkSession) -> DataFrame:
        return self._decode(self._lines.read(spark))

    def stream(self, spark: SparkSession, limit: int | None = None) -> DataFrame:
        return self._decode(self._lines.stream(spark, limit))

    def publish(self, df: DataFrame, txn_id: TransactionId | None = None) -> None:
        self._lines.publish(self._encode(df), txn_id)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self._lines.writer(self._encode(stream_df))

    @property
    def _lines(self) -> FolderTopic:
        return FolderTopic(self.path, "value string", "text")

    def _decode(self, lines: DataFrame) -> DataFrame:
        messages = lines.select(
            F.xxhash64("_metadata.file_path", "value").alias("message_id"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
            F.col("value").alias("payload"),
        )
        return from_messages(messages, self.schema)

    def _encode(self, df: DataFrame) -> DataFrame:
        return to_messages(df, self.schema).select(
            F.translate("payload", "\r\n", "  ").alias("value")
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires the ``spark-sql-kafka`` package."""

    servers: str
    name: str
    schema: str = schemas.MESSAGES
    whole_files: ClassVar[bool] = False

    # Number of low bits in a message id that hold the partition. The high bits hold the record's offset.
    PARTITION_BITS = 16

    def read(self, spark: SparkSession) -> DataFrame:
        return self.decode(
            spark.read.format("kafka")
            .options(**self._connection, subscribe=self.name)
            .load()
        )

    def stream(self, spark: SparkSession, limit: int | None = None) -> DataFrame:
        rate_limit_options = {"maxOffsetsPerTrigger": limit} if limit else {}
        reader = spark.readStream.format("kafka").options(
            **self._connection, **rate_limit_options
        )
        return self.decode(
            reader.options(subscribe=self.name, startingOffsets="earliest").load()
        )

    def publish(self, df: DataFrame, txn_id: TransactionId | None = None) -> None:
        self.encode(df).write.format("kafka").options(
            **self._connection, topic=self.name
        ).save()

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.encode(stream_df)
            .writeStream.format("kafka")
            .options(**self._connection, topic=self.name)
        )

    def decode(self, records: DataFrame) -> DataFrame:
        """Deserialize Kafka records into rows of the topic's schema."""
        messages = records.select(
            (F.shiftleft("offset", self.PARTITION_BITS) + F.col("partition")).alias(
                "message_id"
            ),
            F.col("timestamp").alias("arrived_at"),
            F.col("value").cast("string").alias("payload"),
        )
        return from_messages(messages, self.schema)

    def encode(self, df: DataFrame) -> DataFrame:
        """Serialize rows of the topic's schema into Kafka records keyed by message id."""
        return (
            to_messages(df, self.schema)
            .select(F.col("message_id").cast("string"), "payload")
            .toDF("key", "value")
        )

    @property
    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers}


def open_topic(address: str, schema: str = schemas.MESSAGES) -> Topic:
    """Open the topic at ``kafka://host:port/name``, ``lines:FOLDER``, ``parquet:FOLDER`` or ``FOLDER`` (JSON)."""
    scheme, _, location = address.partition(":")
    if scheme == "kafka":
        servers, _, name = location.removeprefix("//").partition("/")
        return KafkaTopic(servers, name, schema)
    if scheme == "lines":
        return LinesTopic(location, schema)
    if scheme == "parquet":
        return FolderTopic(location, schema, "parquet")
    return FolderTopic(address, schema)


def holds_json_lines(topic: Topic) -> bool:
    """Return whether a topic is a folder of files with one JSON document per line."""
    return (
        isinstance(topic, LinesTopic)
        or isinstance(topic, FolderTopic)
        and topic.file_format == "json"
    )
