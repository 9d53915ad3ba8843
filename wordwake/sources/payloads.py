"""Text serialization of topic rows, for transports that supply the message id and timestamp themselves.

The first two columns of a topic's schema are the id and timestamp. The rest form the payload: a single
``payload`` column is passed through unchanged, and anything else is encoded as a JSON object.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# By default, the JSON writer omits null fields and truncates timestamps to milliseconds.
LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}

# Columns whose JSON key differs from their name.
_JSON_KEYS = {"time_ms": "time"}


def to_messages(df: DataFrame, schema: str) -> DataFrame:
    """Serialize rows of a topic's schema to ``message_id, arrived_at, payload``."""
    id_col, timestamp_col, *body_cols = StructType.fromDDL(schema).names
    document = F.struct(
        *[F.col(name).alias(_JSON_KEYS.get(name, name)) for name in body_cols]
    )
    payload = (
        F.col("payload")
        if body_cols == ["payload"]
        else F.to_json(document, LOSSLESS_JSON)
    )
    return df.select(id_col, timestamp_col, payload).toDF(
        "message_id", "arrived_at", "payload"
    )


def from_messages(messages: DataFrame, schema: str) -> DataFrame:
    """Deserialize messages, reversing `to_messages`. Malformed payloads yield nulls instead of raising.

    On a keyword topic, a plain-text payload is treated as a user-entered request.
    """
    row_schema = StructType.fromDDL(schema)
    body_cols = row_schema.names[2:]
    json_schema = StructType(
        [
            StructField(_JSON_KEYS.get(name, name), row_schema[name].dataType)
            for name in body_cols
        ]
    )
    body = (
        F.struct("payload")
        if body_cols == ["payload"]
        else F.from_json("payload", json_schema)
    )
    if body_cols == ["typed", "words"]:
        plain_text_request = F.struct(
            F.lit(True).alias("typed"), F.col("payload").alias("words")
        )
        body = F.when(body["typed"].isNull(), plain_text_request).otherwise(body)
    return (
        messages.withColumn("body", body)
        .select("message_id", "arrived_at", "body.*")
        .toDF(*row_schema.names)
    )
