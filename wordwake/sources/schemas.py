"""Explicit schemas, so that no job needs an extra pass over its input for schema inference."""

MESSAGES = "message_id bigint, arrived_at timestamp, payload string"

FLAT_POSTS = "message_id bigint, arrived_at timestamp, text string, hashtags array<string>, place string, time_ms string"

ARCHIVED_POSTS = """
    post_id bigint, created_at string, timestamp_ms string, text string, lang string,
    user_id bigint, reply_to_id bigint,
    coordinates struct<type: string, coordinates: array<double>>,
    place struct<
        id: string, place_type: string, name: string, full_name: string, country_code: string,
        bounding_box: struct<type: string, coordinates: array<array<array<double>>>>>,
    entities struct<hashtags: array<struct<text: string, indices: array<int>>>>
"""

KEYWORD_REQUESTS = "request_id bigint, sent_at timestamp, typed boolean, words string"
KEYWORD_RESETS = "reset_id bigint, reset_at timestamp"
STOP_LINES = "line_no bigint, line string"
FEED_BOXES = "box_id bigint, west double, south double, east double, north double"
STORED_QUERIES = "query_id bigint, word string"
MULTILINGUAL_POSTS = "post_id bigint, text string"
MULTILINGUAL_KEYWORDS = "request_id bigint, words string"

# Totals are read as 64-bit integers even if stored as 32-bit, to avoid overflow when adding to them.
CONNECTIONS = "word string, term string, total bigint"
PLACES = "word string, place string, total bigint"
STORED_CONNECTIONS = f"{CONNECTIONS}, written_at timestamp"
STORED_PLACES = f"{PLACES}, written_at timestamp"
