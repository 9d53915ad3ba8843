"""SQL fragments and CTEs shared by the DuckDB reference queries.

They favour clarity over scalability and share no code with the Spark operators.
Prefix a statement with `WITH_DEFINITIONS` to use the CTEs; DuckDB ignores any that are unreferenced.
"""

SPACE = r"\x09-\x0D\x1C-\x1F\x85\pZ"
TOKEN = r"(?:\pL+(?:[''’.:]\pL+)*|\pN+(?:[''’.,;]\pN+)*|_+)+"


def words(text: str) -> str:
    """Build an expression that splits text on whitespace."""
    return f"regexp_extract_all({text}, '[^{SPACE}]+')"


def tokens(text: str) -> str:
    """Build an expression that extracts distinct lowercase tokens from text."""
    return f"list_distinct(regexp_extract_all(lower({text}), '{TOKEN}'))"


def hashtags(text: str) -> str:
    """Build an expression that extracts hashtags from text."""
    return f"regexp_extract_all({text}, '#[{SPACE}]*([^#{SPACE}]+)', 1)"


def has_dangling_hash(text: str) -> str:
    """Build a predicate that checks for a ``#`` with no tag after it."""
    return f"regexp_matches({text}, '#[{SPACE}]*(#|$)')"


def counted_tags(text: str) -> str:
    """Build an expression for the hashtags to count, or ``nohashtags`` if the text has a dangling ``#``."""
    return f"CASE WHEN {has_dangling_hash(text)} THEN ['nohashtags'] ELSE {hashtags(text)} END"


def ascii_only(text: str) -> str:
    """Build an expression that strips non-ASCII characters."""
    return rf"regexp_replace({text}, '[^\x00-\x7F]', '', 'g')"


def trimmed(text: str) -> str:
    """Build an expression that trims leading and trailing whitespace."""
    return f"regexp_replace({text}, '^[{SPACE}]+|[{SPACE}]+$', '', 'g')"


def posting_time(time_ms: str) -> str:
    """Build an expression that parses a string of epoch milliseconds as a timestamp."""
    return f"CASE WHEN regexp_full_match({time_ms}, '[0-9]{{1,13}}') THEN epoch_ms({time_ms}::BIGINT) END"


def utc(timestamp: str) -> str:
    """Build an expression that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def matches(posts: str, keywords: str = "keywords") -> str:
    """Build a subquery that joins posts to keywords on shared tokens, with one row per post and ``word``."""
    return f"""(
        WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {posts})
        SELECT numbered.*, word FROM numbered JOIN (
            SELECT DISTINCT row_no, word
            FROM (SELECT row_no, unnest({tokens("text")}) AS token FROM numbered)
            JOIN (SELECT word, unnest({tokens("word")}) AS token FROM {keywords}) USING (token)
        ) USING (row_no))"""


def with_terms(posts: str) -> str:
    """Build a subquery that explodes each post into one row per distinct ``term``, excluding stop words."""
    return f"""(
        FROM (SELECT *, unnest(list_distinct({words("lower(text)")})) AS term FROM {posts})
        WHERE term NOT IN (SELECT {trimmed("line")} FROM stop_lines))"""


def ranked(counts: str, item_col: str) -> str:
    """Build a subquery that ranks a count table's rows within each word, excluding null totals."""
    return f"""(
        SELECT word, row_number() OVER (PARTITION BY word ORDER BY total DESC, {item_col} DESC)::INT AS rank,
               {item_col}, total::BIGINT AS total
        FROM {counts} WHERE total IS NOT NULL)"""


def top_ten(counts: str, item_col: str) -> str:
    """Build a subquery that selects the top ten `ranked` rows for each word."""
    return f"(FROM {ranked(counts, item_col)} WHERE rank <= 10)"


def sessionize(
    events: str, partition_keys: str, gap_seconds: int = 1200, time: str = "arrived_at"
) -> str:
    """Build a subquery that adds a session number, ``run``, incremented after each gap of at least ``gap_seconds``."""
    window = f"OVER (PARTITION BY {partition_keys} ORDER BY {time})"
    return f"""(
        SELECT *, count(*) FILTER (restarts) {window} AS run
        FROM (SELECT *, {time} >= lag({time}) {window} + INTERVAL {gap_seconds} SECOND AS restarts FROM {events}))"""


def json_string_at(path: str) -> str:
    """Build an expression that extracts the value at a JSON path in ``doc``, or null if it is not a string."""
    return f"CASE WHEN json_type(doc, '{path}') = 'VARCHAR' THEN doc ->> '{path}' END"


def documents(messages: str) -> str:
    """Build a subquery that parses the fields jobs use; ``doc`` holds the payload if it is a JSON object."""
    return f"""(
        SELECT *, {json_string_at("$.text")} AS text, doc ->> '$.id_str' AS id_str,
               {ascii_only(f"{json_string_at('$.place.name')} || ', ' || {json_string_at('$.place.country_code')}")} AS label,
               doc ->> '$.timestamp_ms' AS time_ms, list_contains(json_keys(doc), 'created_at') AS is_post
        FROM (
            SELECT message_id, {utc("arrived_at")} AS arrived_at,
                   CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*[{{]') THEN payload END AS doc
            FROM {messages}))"""


def cleaned(feed: str) -> str:
    """Build a subquery that converts `documents` rows to flat posts using the cleaner's rules."""
    return f"""(
        FROM (
            SELECT {ascii_only("text")} AS text, label AS place, time_ms FROM {feed}
            WHERE list_contains(json_keys(doc), 'timestamp_ms'))
        WHERE place IS NOT NULL AND NOT {has_dangling_hash("text")})"""


def tracked_matches(keyword_matches: str) -> str:
    """Build a subquery that keeps matches that arrived within one of their keyword's tracking periods."""
    return f"""(
        FROM {keyword_matches} JOIN periods USING (word)
        WHERE arrived_at >= valid_from AND (valid_to IS NULL OR arrived_at < valid_to))"""


WITH_DEFINITIONS = f"""
WITH RECURSIVE
resets AS (SELECT reset_id, {utc("reset_at")} AS reset_at FROM keyword_resets),
entries AS (
    SELECT *, (SELECT min(reset_at) FROM resets WHERE reset_at >= sent_at) AS valid_to
    FROM (
        SELECT request_id, {utc("sent_at")} AS sent_at, typed, unnest(pieces) AS word,
               generate_subscripts(pieces, 1) AS position
        FROM (SELECT *, {words("words")} AS pieces FROM keyword_requests))),
keywords AS (SELECT DISTINCT word FROM entries),
typed_keywords AS (SELECT DISTINCT word FROM entries WHERE typed),
seeds AS (SELECT DISTINCT word FROM entries WHERE typed AND valid_to IS NULL),
periods AS (
    SELECT word, min(sent_at) AS valid_from, valid_to, min((NOT typed)::INT) AS degree
    FROM entries GROUP BY word, valid_to),
flat AS (SELECT * REPLACE ({utc("arrived_at")} AS arrived_at) FROM flat_posts),
flat_matches AS {matches("flat")},
flat_places AS (SELECT * REPLACE (lower(place) AS place) FROM flat_matches WHERE place IS NOT NULL),
flat_pairs AS {with_terms("flat_matches")},
term_totals AS (SELECT word, term, count(*) AS total FROM flat_pairs GROUP BY ALL),
place_totals AS (SELECT word, place, count(*) AS total FROM flat_places GROUP BY ALL),
unique_posts AS (SELECT DISTINCT ON (post_id) * FROM archived_posts),
placed_posts AS (FROM archived_posts WHERE place.name IS NOT NULL AND place.country_code IS NOT NULL),
feed AS {documents("feed_messages")},
usable AS (SELECT *, lower(label) AS place FROM feed WHERE text IS NOT NULL AND label IS NOT NULL),
top_stored AS {top_ten("stored_connections", "term")}
"""
