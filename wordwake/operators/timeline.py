"""Time-series analysis of keyword mentions.

Matches are first aggregated to one row per hour or day, so a window partition never has more rows
than there are hours in the data, regardless of how many posts mention a keyword.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordwake.functions.times import HOUR, floor_time, periods_since_epoch, utc_day
from wordwake.operators.counts import (
    StopList,
    mention_counts,
    place_counts,
    term_counts,
)
from wordwake.operators.matching import match_keywords
from wordwake.operators.ranking import TOP, leaderboard_order, top_k

BASELINE_HOURS = 6
BURST_FACTOR = 3
BURST_MIN_POSTS = 3


def hourly_mentions(matches: DataFrame) -> DataFrame:
    """Count mentions per word and UTC arrival hour, omitting empty hours: ``word, hour_start, posts``."""
    return mention_counts(_with_hour(matches), by=["hour_start"])


def trending_connections(
    posts: DataFrame, keywords: DataFrame, stop: StopList, k: int = TOP
) -> DataFrame:
    """Return each keyword's top `k` terms by day-over-day increase, for every day except the first."""
    dated_posts = posts.select("text", utc_day("arrived_at").alias("arrival_day"))
    daily_counts = term_counts(
        match_keywords(dated_posts, keywords), stop, by=["arrival_day"]
    )
    day_window = Window.partitionBy("word", "term").orderBy("arrival_day")
    is_consecutive_day = F.lag("arrival_day").over(day_window) == F.date_sub(
        "arrival_day", 1
    )
    growing_terms = (
        daily_counts.withColumn(
            "previous",
            F.when(is_consecutive_day, F.lag("total").over(day_window)).otherwise(0),
        )
        .filter(F.col("total") > F.col("previous"))
        .filter(F.col("arrival_day") > dated_posts.agg(F.min("arrival_day")).scalar())
    )
    order = leaderboard_order("term", F.col("total") - F.col("previous"))
    return top_k(growing_terms, ["word", "arrival_day"], order, k).select(
        "word", "arrival_day", "rank", "term", "total", "previous"
    )


def reaction_peaks(hourly_counts: DataFrame) -> DataFrame:
    """Return each word's peak hour, the preceding hour's post count, and the hours taken to fall to half the peak."""
    hour, posts = F.col("hour"), F.col("posts")
    peak_window = Window.partitionBy("word").orderBy(F.desc("posts"), "hour")
    with_peaks = hourly_counts.withColumn(
        "hour", periods_since_epoch("hour_start", HOUR)
    ).withColumns(
        {
            "peak": F.first("hour").over(peak_window),
            "peak_posts": F.first("posts").over(peak_window),
            "next_hour": F.lead("hour").over(
                Window.partitionBy("word").orderBy("hour")
            ),
        }
    )
    # Find hours at or below half the peak. Empty hours have no row, so a gap after a row also qualifies.
    half_peak_hour = F.when(2 * posts <= F.col("peak_posts"), hour).when(
        ~F.col("next_hour").eqNullSafe(hour + 1), hour + 1
    )
    return with_peaks.groupBy("word").agg(
        F.sum("posts").alias("posts"),
        F.timestamp_seconds(F.max("peak") * HOUR).alias("peak_hour"),
        F.max("peak_posts").alias("peak_posts"),
        F.sum(F.when(hour == F.col("peak") - 1, posts).otherwise(0)).alias(
            "before_posts"
        ),
        F.min(F.when(hour >= F.col("peak"), half_peak_hour - F.col("peak")))
        .cast("int")
        .alias("hours_to_half"),
    )


def keyword_spread(matches: DataFrame) -> DataFrame:
    """Count posts, places, first-seen places and cumulative places per word and hour."""
    hourly_places = place_counts(_with_hour(matches), by=["hour_start"])
    is_first_seen = F.col("hour_start") == F.min("hour_start").over(
        Window.partitionBy("word", "place")
    )
    return (
        hourly_places.withColumn("is_new", is_first_seen)
        .groupBy("word", "hour_start")
        .agg(
            F.sum("total").alias("posts"),
            F.count("*").alias("places"),
            F.count_if("is_new").alias("new_places"),
        )
        .withColumn(
            "places_so_far",
            F.sum("new_places").over(Window.partitionBy("word").orderBy("hour_start")),
        )
    )


def detect_bursts(hourly_counts: DataFrame, observation_start: Column) -> DataFrame:
    """Return the hours in which a word's post count exceeds `BURST_FACTOR` times its ``baseline``.

    The baseline is the mean of the preceding `BASELINE_HOURS`, including empty hours. An hour is only
    evaluated if it starts at least that many hours after the hour containing `observation_start`.
    """
    hour = periods_since_epoch("hour_start", HOUR)
    baseline_window = (
        Window.partitionBy("word").orderBy(hour).rangeBetween(-BASELINE_HOURS, -1)
    )
    return (
        hourly_counts.withColumn(
            "recent", F.zeroifnull(F.sum("posts").over(baseline_window))
        )
        .filter(hour >= periods_since_epoch(observation_start, HOUR) + BASELINE_HOURS)
        .filter(F.col("posts") >= BURST_MIN_POSTS)
        .filter(F.col("posts") * BASELINE_HOURS > F.col("recent") * BURST_FACTOR)
        .select(
            "word",
            "hour_start",
            "posts",
            (F.col("recent") / BASELINE_HOURS).alias("baseline"),
        )
    )


def _with_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("hour_start", floor_time("arrived_at", HOUR))
