"""Queries that train a model, save it in the shared folder and return its predictions."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from wordwake.learning import classifiers, forecast, topics, vectors
from wordwake.sources.dataset import Dataset
from wordwake.workspace import new_folder

# By default, the last day of the sample datasets is held out.
TRAINING_CUTOFF = datetime(2024, 3, 1, tzinfo=timezone.utc)


def learn_related_words(spark: SparkSession, folder: str) -> DataFrame:
    """Train word vectors on all flat posts and suggest ten related words to track for each keyword."""
    data = Dataset(spark, folder)
    output_dir = new_folder(spark, "related-words")
    return vectors.learn_related_words(
        data["flat_posts"], data.keywords(), data.stop_list(), output_dir
    )


def learn_post_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a twenty-topic model and return the dominant topic of each flat post."""
    data = Dataset(spark, folder)
    return topics.learn_topics(
        data["flat_posts"], data.stop_list(), new_folder(spark, "topics")
    )


def learn_post_country(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the country of each archived post outside the training set from its text."""
    posts_df = Dataset(spark, folder)["archived_posts"]
    return classifiers.predict_countries(
        posts_df, cutoff, new_folder(spark, "countries")
    )


def learn_hashtag_suggestions(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Suggest three hashtags for each flat post that arrived after the training period."""
    posts_df = Dataset(spark, folder)["flat_posts"]
    return classifiers.suggest_hashtags(posts_df, cutoff, new_folder(spark, "hashtags"))


def forecast_keyword_volume(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each keyword's mention count one hour ahead for the day after the training period."""
    data = Dataset(spark, folder)
    return forecast.forecast_volume(
        data["flat_posts"], data.keywords(), cutoff, new_folder(spark, "forecast")
    )
