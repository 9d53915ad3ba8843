"""Forecast each keyword's mentions one hour ahead, as a baseline for detecting spikes.

A single linear model is shared by all keywords. Counts are square-root transformed, which stabilizes the
variance across high- and low-volume keywords and keeps a few bursts from dominating the fit.
"""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordwake.functions.times import HOUR, periods_since_epoch
from wordwake.learning.artifacts import report, save_model
from wordwake.operators.counts import mention_counts
from wordwake.operators.matching import match_keywords
from wordwake.workspace import materialize

_FEATURES = ["level", "last_hour", "last_hours", "same_time_of_day", "pace", "rhythm"]
_RECENT_HOURS = 4
# Just enough regularization to keep the fit solvable when a short history makes the features collinear.
_RIDGE_PENALTY = 1e-4


def forecast_volume(
    posts: DataFrame,
    keywords: DataFrame,
    cutoff: datetime,
    output: str,
    hours: int = 24,
) -> DataFrame:
    """Train on the hours before `cutoff` and forecast the next `hours`: ``word, hour_start, actual, forecast``.

    Each forecast uses only posts from before its hour. Keywords absent from the training data are skipped.
    The model and its mean absolute error are saved under `output`.
    """
    cutoff_hour = int(cutoff.timestamp()) // HOUR
    history = materialize(
        _with_features(_build_hourly_grid(posts, keywords, cutoff_hour, hours))
    )
    training = history.filter(F.col("hour") < cutoff_hour)
    held_out = history.filter(F.col("hour") >= cutoff_hour)
    if training.isEmpty():
        predictions = held_out.withColumn("prediction", F.lit(0.0))
    else:
        stages = [
            VectorAssembler(inputCols=_FEATURES, outputCol="features"),
            LinearRegression(regParam=_RIDGE_PENALTY),
        ]
        model = Pipeline(stages=stages).fit(training)
        save_model(posts.sparkSession, model, output)
        predictions = model.transform(held_out)

    forecasts = predictions.select(
        "word",
        F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"),
        F.col("posts").alias("actual"),
        (F.greatest("prediction", F.lit(0.0)) ** 2).alias("forecast"),
    )
    mae = F.avg(F.abs(F.col("forecast") - F.col("actual")))
    report(
        forecasts.agg(
            F.count("*").alias("forecasts"), mae.alias("mean_absolute_error")
        ),
        output,
    )
    return forecasts


def _build_hourly_grid(
    posts: DataFrame, keywords: DataFrame, cutoff_hour: int, hours: int
) -> DataFrame:
    """Return each word's ``posts`` and the total feed ``traffic`` per ``hour``, zero-filling missing hours."""
    posts_with_hour = posts.select(
        "text", periods_since_epoch("arrived_at", HOUR).alias("hour")
    )
    mentions = materialize(
        mention_counts(match_keywords(posts_with_hour, keywords), by=["hour"])
    )
    traffic = posts_with_hour.groupBy("hour").agg(F.count("*").alias("traffic"))
    return (
        mentions.filter(F.col("hour") < cutoff_hour)
        .select("word")
        .distinct()
        .withColumn("first_hour", posts_with_hour.agg(F.min("hour")).scalar())
        .select(
            "word",
            F.explode(F.sequence("first_hour", F.lit(cutoff_hour + hours - 1))).alias(
                "hour"
            ),
        )
        .join(mentions, ["word", "hour"], "left")
        .join(traffic, "hour", "left")
        .fillna(0)
    )


def _with_features(grid: DataFrame) -> DataFrame:
    word_window = Window.partitionBy("word").orderBy("hour")
    history_window = word_window.rowsBetween(Window.unboundedPreceding, -1)
    same_hour_window = history_window.partitionBy("word", F.pmod("hour", F.lit(24)))
    level = F.avg("label").over(history_window)

    def scale_level(traffic: Column) -> Column:
        """Scale the word's historical mean by the ratio of `traffic` to the feed's historical mean traffic."""
        return F.coalesce(
            level * F.try_divide(traffic, F.avg("traffic").over(history_window)), level
        )

    features = {
        "level": level,
        "last_hour": F.lag("label").over(word_window),
        "last_hours": F.avg("label").over(word_window.rowsBetween(-_RECENT_HOURS, -1)),
        "same_time_of_day": F.coalesce(F.avg("label").over(same_hour_window), level),
        "pace": scale_level(F.lag("traffic").over(word_window)),
        "rhythm": scale_level(F.avg("traffic").over(same_hour_window)),
    }
    sqrt_counts = grid.withColumns(
        {"label": F.sqrt("posts"), "traffic": F.sqrt("traffic")}
    )
    return sqrt_counts.withColumns(features).fillna(0.0, _FEATURES)
