"""Parse delete notices and filter deleted posts out of the feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwake.functions.documents import (
    parse_json_with_checksum,
    json_string,
    evaluate_once,
    get_unvalidated_fields,
    get_validated_fields,
)
from wordwake.functions.text import trim_space
from wordwake.operators.joins import Lookup

_ID_FIELDS = "id_str variant, delete struct<status: struct<id_str: variant>>"


def with_post_ids(messages: DataFrame) -> DataFrame:
    """Add ``deletes``, the post ID that a delete notice targets, and ``id_str``, the ID of any other message.

    Each is null unless its value is a JSON string and the payload is a single valid JSON object.
    For duplicate keys, the last value is used.
    """
    payload = F.col("_trimmed")
    decoded = F.col("_decoded")
    # Valid JSON can fail typed parsing, e.g. if ``delete`` is a number. Only payloads that fail are parsed again.
    untyped = F.when(
        ~F.col("_typed"),
        get_validated_fields(
            parse_json_with_checksum(payload, "id_str string, delete string"), payload
        ),
    )
    status = F.from_json(
        F.from_json("_untyped.delete", "status string")["status"], "id_str string"
    )

    def get_valid_id(value: Column, untyped_value: Column) -> Column:
        return F.when(
            F.col("_typed") | (json_string(value) == untyped_value), json_string(value)
        )

    post_id = get_valid_id(
        get_unvalidated_fields(decoded)["id_str"], F.col("_untyped.id_str")
    )
    return (
        messages.withColumn("_trimmed", trim_space("payload"))
        .withColumn(
            "_decoded", evaluate_once(parse_json_with_checksum(payload, _ID_FIELDS))
        )
        .withColumn(
            "_typed", evaluate_once(get_validated_fields(decoded, payload).isNotNull())
        )
        .withColumn("_untyped", evaluate_once(untyped))
        .withColumn(
            "deletes",
            evaluate_once(
                get_valid_id(
                    get_unvalidated_fields(decoded)["delete"]["status"]["id_str"],
                    status["id_str"],
                )
            ),
        )
        .withColumn("id_str", F.when(F.col("deletes").isNull(), post_id))
        .drop("_trimmed", "_decoded", "_typed", "_untyped")
    )


def drop_deleted_posts(messages: DataFrame, deleted_ids: Lookup) -> DataFrame:
    """Drop every delivery of the posts whose ``id_str`` is in `deleted_ids`, leaving other messages unchanged."""
    return deleted_ids.join(with_post_ids(messages), "id_str", "left_anti").select(
        *messages.columns
    )
