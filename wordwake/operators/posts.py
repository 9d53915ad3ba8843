"""Validate, parse, clean and filter posts.

Posts come in three formats: *feed messages* with a JSON ``payload``, *archived posts* with the same
document in typed, nested columns, and *flat posts* with only text, hashtags, place and time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordwake.functions.documents import (
    get_raw_json_value,
    parse_json_with_checksum,
    json_string,
    evaluate_once,
    get_unvalidated_fields,
    get_validated_fields,
)
from wordwake.functions.text import (
    strip_non_ascii,
    has_dangling_hash,
    hashtags,
    place_label,
    trim_space,
)
from wordwake.functions.times import (
    from_epoch_millis,
    from_feed_time,
    hour_label,
    utc_day,
)

# Read schema for feed documents. A variant preserves a value's JSON type and distinguishes a null
# value from a missing key. It rejects duplicate keys, so only leaf fields are variants.
FEED_FIELDS = """
    created_at variant, id_str string, text variant, timestamp_ms variant,
    place struct<name: variant, country_code: variant>, delete struct<status: struct<id_str: string>>
"""
FLAT_FIELDS = "text string, hashtags array<string>, place string, time string"

USABLE = "usable"


def decode_feed(messages: DataFrame) -> DataFrame:
    """Parse each payload into ``document`` using `FEED_FIELDS`; null unless it is a single valid JSON object."""
    payload = F.col("_trimmed")
    decoded = F.col("_decoded")
    # Valid JSON can fail typed parsing, e.g. if its place is a string. Only failed payloads are reparsed.
    untyped = F.when(
        F.col("_typed").isNull(),
        get_validated_fields(
            parse_json_with_checksum(payload, "place string"), payload
        ),
    )
    place = F.when(
        F.col("_untyped.place").startswith("{"),
        get_unvalidated_fields(decoded)["place"],
    )
    fallback = F.when(
        F.col("_untyped").isNotNull(),
        get_unvalidated_fields(decoded).withField("place", place),
    )
    return (
        messages.withColumn("_trimmed", trim_space("payload"))
        .withColumn(
            "_decoded", evaluate_once(parse_json_with_checksum(payload, FEED_FIELDS))
        )
        .withColumn("_typed", evaluate_once(get_validated_fields(decoded, payload)))
        .withColumn("_untyped", evaluate_once(untyped))
        .withColumn("document", evaluate_once(F.coalesce("_typed", fallback)))
        .drop("_trimmed", "_decoded", "_typed", "_untyped")
    )


def classify_feed(messages: DataFrame) -> DataFrame:
    """Add ``document`` and ``kind``: ``post`` if it has a ``created_at`` key, else ``notice`` or ``broken``."""
    kind = (
        F.when(F.col("document").isNull(), "broken")
        .when(F.col("document.created_at").isNull(), "notice")
        .otherwise("post")
    )
    return decode_feed(messages).withColumn("kind", kind)


def document_field(name: str) -> Column:
    """Extract a top-level field of a decoded message as a string column with the same name."""
    return F.col("document")[name].try_cast("string").alias(name)


def parse_raw(messages: DataFrame) -> DataFrame:
    """Replace each payload with the fields the counting jobs need. Never fails on a malformed payload.

    ``reject_reason`` is ``not_json``, ``no_text``, ``no_place``, or null for a usable message. Only
    usable messages have a lower-cased ``text`` and ``place`` and a ``posted_at``. ``id_str`` is the
    post id, and ``deletes`` is the id of the post that a delete notice removes.
    """
    fields = _feed_fields(messages)
    reason = (
        F.when(F.col("document").isNull(), "not_json")
        .when(F.col("text").isNull(), "no_text")
        .when(F.col("place_name").isNull() | F.col("country_code").isNull(), "no_place")
    )
    is_usable = F.col("reject_reason").isNull()
    return fields.withColumn("reject_reason", reason).select(
        *messages.drop("payload").columns,
        "reject_reason",
        F.when(is_usable, F.lower("text")).alias("text"),
        F.when(is_usable, F.lower(place_label("place_name", "country_code"))).alias(
            "place"
        ),
        F.when(is_usable, from_epoch_millis(F.col("timestamp_ms"))).alias("posted_at"),
        document_field("id_str"),
        F.col("document.delete.status.id_str").alias("deletes"),
    )


def usable_posts(parsed: DataFrame) -> DataFrame:
    """Return the parsed messages that passed validation."""
    return parsed.filter(F.col("reject_reason").isNull())


def reject_counts(parsed: DataFrame) -> DataFrame:
    """Count ``messages`` per ``arrival_day`` and ``reason``, reporting valid messages as `USABLE`."""
    reason = F.coalesce("reject_reason", F.lit(USABLE)).alias("reason")
    return parsed.groupBy(utc_day("arrived_at").alias("arrival_day"), reason).agg(
        F.count("*").alias("messages")
    )


def with_daily_share(counts: DataFrame) -> DataFrame:
    """Add each reason's ``share`` of the daily message total."""
    day_total = F.sum("messages").over(Window.partitionBy("arrival_day"))
    return counts.withColumn("share", F.col("messages") / day_total)


def clean_messages(messages: DataFrame) -> DataFrame:
    """Convert feed payloads to flat ASCII posts, dropping incomplete ones. Other columns are preserved."""
    timestamped = _feed_fields(messages).filter(
        F.col("document.timestamp_ms").isNotNull()
    )
    return _clean(timestamped, keep=messages.drop("payload").columns)


def clean_archived(posts: DataFrame) -> DataFrame:
    """Convert archived posts to flat ASCII posts, using the same rules as `clean_messages`."""
    fields = posts.select(
        "text",
        "timestamp_ms",
        F.col("place.name").alias("place_name"),
        "place.country_code",
    )
    return _clean(fields, keep=[])


def placed_posts(posts: DataFrame) -> DataFrame:
    """Return the archived posts whose place has a name and a country code."""
    return posts.filter(
        F.col("place.name").isNotNull() & F.col("place.country_code").isNotNull()
    )


def parse_flat(messages: DataFrame) -> DataFrame:
    """Replace each flat JSON payload with lower-cased ``text`` and ``place``, ``hashtags`` and ``posted_at``."""
    return messages.withColumn("post", F.from_json("payload", FLAT_FIELDS)).select(
        *messages.drop("payload").columns,
        F.lower("post.text").alias("text"),
        F.lower("post.place").alias("place"),
        "post.hashtags",
        from_epoch_millis(F.col("post.time")).alias("posted_at"),
    )


def filter_posts_containing(posts: DataFrame, substrings: Sequence[str]) -> DataFrame:
    """Return posts whose text contains any of the substrings (case-sensitive, ignoring word boundaries)."""
    conditions = [F.col("text").contains(substring) for substring in substrings]
    return posts.filter(F.array_contains(F.array(F.lit(False), *conditions), True))


def filter_messages_containing(
    messages: DataFrame, substrings: Sequence[str]
) -> DataFrame:
    """Apply `filter_posts_containing` to messages whose payload is any JSON object with a ``text`` string."""
    with_text = decode_feed(messages).withColumn(
        "text", evaluate_once(json_string(F.col("document.text")))
    )
    return filter_posts_containing(with_text, substrings).select(messages.columns)


def posting_times(posts: DataFrame) -> DataFrame:
    """Parse each archived post's two time fields as timestamps and derive its hour label."""
    timestamps = posts.select(
        "post_id",
        from_epoch_millis(F.col("timestamp_ms")).alias("posted_at"),
        from_feed_time(F.col("created_at")).alias("created_ts"),
    )
    return timestamps.distinct().withColumn(
        "hour_label", hour_label(F.coalesce("posted_at", "created_ts"))
    )


def hashtag_audit(posts: DataFrame) -> DataFrame:
    """Extract hashtags from each archived post with a ``#`` and count those missing from its ``entities``."""
    tagged = posts.filter(F.col("text").contains("#")).select(
        "post_id",
        hashtags("text").alias("tags"),
        has_dangling_hash("text").alias("dangling"),
        F.col("entities.hashtags.text").alias("listed"),
    )
    unlisted_tags = F.filter(
        "tags", lambda tag: ~F.array_contains("listed", tag).eqNullSafe(True)
    )
    return tagged.select(
        "post_id",
        F.array_join("tags", " ").alias("tags"),
        F.size("tags").alias("tag_count"),
        "dangling",
        F.size(unlisted_tags).alias("unlisted"),
    ).distinct()


def _feed_fields(messages: DataFrame) -> DataFrame:
    fields = F.struct(
        json_string(F.col("document.text")).alias("text"),
        json_string(F.col("document.place.name")).alias("place_name"),
        json_string(F.col("document.place.country_code")).alias("country_code"),
        get_raw_json_value(
            F.col("document.timestamp_ms"), "timestamp_ms", F.col("payload")
        ).alias("timestamp_ms"),
    )
    return (
        decode_feed(messages)
        .withColumn("_fields", evaluate_once(fields))
        .select("*", "_fields.*")
        .drop("_fields")
    )


def _clean(fields: DataFrame, keep: Sequence[str]) -> DataFrame:
    # Stripping non-ASCII characters can leave a dangling "#", so check for that afterwards.
    complete = fields.dropna(subset=["text", "place_name", "country_code"])
    stripped = complete.withColumn("text", evaluate_once(strip_non_ascii("text")))
    return stripped.filter(~has_dangling_hash("text")).select(
        *keep,
        "text",
        hashtags("text").alias("hashtags"),
        place_label("place_name", "country_code").alias("place"),
        F.col("timestamp_ms").alias("time"),
    )
