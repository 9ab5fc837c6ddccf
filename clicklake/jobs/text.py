"""Review-text jobs: fitting a sentiment model and scoring texts with it."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.functions.columns import split_flag
from clicklake.jobs.common import REVIEWS
from clicklake.plans import text
from clicklake.session import new_run_dir
from clicklake.sources.tables import read_table


def _fit_and_save(reviews: DataFrame, model_dir: str) -> PipelineModel:
    """Fits on the rated reviews outside the test set; returns the model as read back."""
    text.fit_sentiment(text.rated_texts(reviews).where(~split_flag("review_id"))).write().save(model_dir)
    return PipelineModel.load(model_dir)


def fit_review_sentiment(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Learns sentiment from star ratings and scores the held-out fifth of the rated reviews.

    The model is saved in ``model_dir`` (a new run folder by default), with its balanced
    accuracy on the held-out reviews beside it in ``metrics``.
    """
    model_dir = model_dir or new_run_dir(spark, "review_sentiment_model")
    reviews = read_table(spark, data_dir, REVIEWS)
    model = _fit_and_save(reviews, model_dir)
    scored = text.score_sentiment(text.rated_texts(reviews).where(split_flag("review_id")), model)
    metrics = spark.createDataFrame([(text.balanced_accuracy(scored),)], "balanced_accuracy double")
    metrics.write.parquet(f"{model_dir}/metrics")
    return scored.select("review_id", "actual", "label", "score")


def _model(spark: SparkSession, reviews: DataFrame, model_dir: str | None) -> PipelineModel:
    return PipelineModel.load(model_dir) if model_dir else _fit_and_save(reviews, new_run_dir(spark, "review_sentiment_model"))


def score_review_sentiment(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every review with a text, plus a sentiment ``label`` and ``score``.

    Uses the model saved in ``model_dir``; without one, a model is fitted and saved first.
    """
    reviews = read_table(spark, data_dir, REVIEWS)
    return text.score_sentiment(reviews, _model(spark, reviews, model_dir))


def export_sentiment_predictions(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """One JSON record per distinct review text, with the pre-dedup text count."""
    reviews = read_table(spark, data_dir, REVIEWS)
    num_text_samples = reviews.where(F.col("review_text").isNotNull()).count()
    scored = text.score_sentiment(reviews.select("review_text").distinct(), _model(spark, reviews, model_dir))
    scored = scored.withColumnRenamed("review_text", "text")
    return text.export_predictions(scored, new_run_dir(spark, "sentiment_predictions"), num_text_samples)
