"""Text classifiers that predict a post's country and suggest hashtags.

Both jobs train naive Bayes on the posts before a cutoff, save the model, score the remaining posts and
evaluate the predictions on those with known labels. Feature hashing keeps the model size independent
of the vocabulary, and inference needs no shuffle.
"""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordwake.functions.text import distinct_tags, terms, tokens
from wordwake.functions.times import from_epoch_millis
from wordwake.learning.artifacts import report, save_model
from wordwake.operators.joins import Lookup
from wordwake.operators.ranking import leaderboard_order
from wordwake.workspace import materialize

_NUM_HASH_FEATURES = 2**16
# Most hash buckets are empty for most labels, so add-one smoothing would overwhelm the observed counts.
_SMOOTHING = 0.1


def predict_countries(posts: DataFrame, cutoff: datetime, output: str) -> DataFrame:
    """Predict the country of each archived post outside the training set.

    Returns columns ``post_id, country_code, predicted, confidence``.
    """
    country = F.nullif(F.col("place.country_code"), F.lit(""))
    is_training = (
        country.isNotNull() & (from_epoch_millis(F.col("timestamp_ms")) < cutoff)
    ).eqNullSafe(True)
    distinct_posts = materialize(
        posts.filter(F.col("text").isNotNull())
        .select(
            "post_id",
            tokens("text").alias("words"),
            country.alias("answer"),
            is_training.alias("training"),
        )
        .distinct()
    )
    model = _train(distinct_posts.filter("training"), output)

    top_prediction = F.get("guesses", 0)
    predictions = materialize(
        predict_top_k(model, distinct_posts.filter(~F.col("training")), 1).select(
            "post_id",
            F.col("answer").alias("country_code"),
            top_prediction["answer"].alias("predicted"),
            top_prediction["probability"].alias("confidence"),
        )
    )
    is_correct = (F.col("predicted") == F.col("country_code")).cast("int")
    report(
        predictions.agg(
            F.count(is_correct).alias("labelled_posts"),
            F.avg(is_correct).alias("accuracy"),
        ),
        output,
    )
    return predictions


def suggest_hashtags(
    posts: DataFrame,
    cutoff: datetime,
    output: str,
    num_labels: int = 50,
    num_suggestions: int = 3,
) -> DataFrame:
    """Suggest hashtags for flattened posts that arrived at or after `cutoff`: ``message_id, rank, tag, score``.

    Suggestions come from the `num_labels` most frequent tags. Terms containing ``#`` are excluded from
    the features.
    """
    feature_terms = F.filter(terms("text"), lambda term: ~term.contains("#"))
    texts = posts.filter(F.col("text").isNotNull())
    training = texts.filter(F.col("arrived_at") < cutoff)
    held_out = texts.filter(F.col("arrived_at") >= cutoff)

    def explode_tags(df: DataFrame) -> DataFrame:
        return df.withColumn("answer", F.explode(distinct_tags("hashtags")))

    tag_counts = (
        explode_tags(training)
        .groupBy("answer")
        .count()
        .orderBy(*leaderboard_order("answer", "count"))
    )
    top_tags = Lookup.stored(tag_counts.limit(num_labels).select("answer"))
    model = _train(
        top_tags.join(explode_tags(training), "answer").withColumn(
            "words", feature_terms
        ),
        output,
    )

    suggestions = materialize(
        predict_top_k(
            model, held_out.withColumn("words", feature_terms), num_suggestions
        )
        .select("message_id", F.posexplode_outer("guesses").alias("position", "guess"))
        .dropna()
        .select(
            "message_id",
            (F.col("position") + 1).alias("rank"),
            "guess.answer",
            "guess.probability",
        )
    )
    hits = (
        top_tags.join(explode_tags(held_out), "answer")
        .join(suggestions, ["message_id", "answer"], "left")
        .groupBy("message_id")
        .agg((F.count("rank") > 0).cast("int").alias("hit"))
    )
    report(
        hits.agg(F.count("*").alias("labelled_posts"), F.avg("hit").alias("hit_rate")),
        output,
    )
    return suggestions.toDF("message_id", "rank", "tag", "score")


def predict_top_k(model: PipelineModel | None, df: DataFrame, k: int) -> DataFrame:
    """Add ``guesses``: the top `k` labels (``answer``) predicted from ``words``, each with its ``probability``.

    If `model` is None because the training set was empty, the arrays are empty.
    """
    if model is None:
        return df.withColumn(
            "guesses",
            F.array().cast("array<struct<probability: double, answer: string>>"),
        )
    indexer, hashing_tf, classifier = model.stages
    scored = F.arrays_zip(
        vector_to_array("probability").alias("probability"),
        F.lit(indexer.labels).alias("answer"),
    )
    top_predictions = F.slice(F.sort_array(scored, asc=False), 1, k)
    return classifier.transform(hashing_tf.transform(df)).select(
        *df.columns, top_predictions.alias("guesses")
    )


def _train(examples: DataFrame, output: str) -> PipelineModel | None:
    if examples.isEmpty():
        return None
    stages = [
        StringIndexer(inputCol="answer", outputCol="label"),
        HashingTF(
            inputCol="words", outputCol="features", numFeatures=_NUM_HASH_FEATURES
        ),
        NaiveBayes(smoothing=_SMOOTHING),
    ]
    model = Pipeline(stages=stages).fit(examples.select("answer", "words"))
    save_model(examples.sparkSession, model, output)
    return model
