"""Who buys next: learned from what users did before a date and whether they bought after it."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.functions.columns import is_type, split_flag, utc_date, valid_event
from clicklake.plans.models import assemble_features

COUNTS = ("events", "views", "carts", "purchases", "sessions", "days", "spent", "last_week")
FEATURES = (*COUNTS, "days_since", "days_known")


def buyer_features(events: DataFrame, cutoff: str) -> DataFrame:
    """One row per user with a valid event before ``cutoff`` (a UTC time): habits up to then, ``bought`` and ``is_test``.

    A user's events are first totalled per session and day, so a user with very many of them stays small. Counts are
    given as logarithms, since the step from 1 to 2 tells more than that from 101 to 102.
    """
    at = F.lit(f"{cutoff}+00:00").cast("timestamp")
    before = F.col("event_time") < at
    valid = events.where(valid_event())
    early = valid.where(before).groupBy("user_id", utc_date().alias("day"), "user_session")
    early = early.agg(
        F.count("*").alias("events"),
        *(F.count_if(is_type(t)).alias(f"{t}s") for t in ("view", "cart", "purchase")),
        F.sum(F.when(is_type("purchase"), F.col("price").cast("double"))).alias("spent"),
    )
    until = F.date_diff(at.cast("date"), "day")
    daily = early.groupBy("user_id", "day").agg(
        *(F.sum(c).alias(c) for c in ("events", "views", "carts", "purchases", "spent")), F.count("*").alias("sessions")
    )
    users = daily.groupBy("user_id").agg(
        *(F.sum(c).alias(c) for c in ("events", "views", "carts", "purchases", "spent", "sessions")),
        F.count("*").alias("days"),
        F.sum(F.when(until <= 7, F.col("events"))).alias("last_week"),
        F.min(until).cast("double").alias("days_since"),
        F.max(until).cast("double").alias("days_known"),
    )
    buyers = valid.where(~before & is_type("purchase")).select("user_id").distinct().withColumn("bought", F.lit(True))
    logs = {c: F.log1p(F.coalesce(F.col(c).cast("double"), F.lit(0.0))) for c in COUNTS}
    known = users.withColumns(logs).join(buyers, "user_id", "left")
    return known.select("user_id", split_flag("user_id").alias("is_test"), F.coalesce("bought", F.lit(False)).alias("bought"), *FEATURES)


def fit_buyers(users: DataFrame) -> PipelineModel:
    """A logistic regression of ``bought``, learned from users outside the test set only."""
    model = LogisticRegression(labelCol="label", regParam=0.001)
    train = users.where("NOT is_test").withColumn("label", F.col("bought").cast("double"))
    return Pipeline(stages=[assemble_features(FEATURES), model]).fit(train)


def score_buyers(model: PipelineModel, users: DataFrame) -> DataFrame:
    """``score``: the estimated probability that a user buys."""
    score = vector_to_array("probability")[1].alias("score")
    return model.transform(users).select("user_id", "is_test", "bought", score)


def buyer_measures(scored: DataFrame) -> DataFrame:
    """How good the scores of test users are.

    ``ranked_right`` is the share of pairs of a buyer and another user in which the buyer scores higher, ties
    counting half (NULL without both kinds); ``mean_score`` should come near ``buyer_share``.
    """
    test = scored.where("is_test")
    label = F.col("bought").cast("double")
    sums = test.agg(F.count("*").alias("users"), F.avg(label).alias("buyer_share"), F.avg("score").alias("mean_score"))
    share = sums.first()["buyer_share"]
    pairs = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
    right = pairs.evaluate(test.withColumn("label", label)) if share and share < 1 else None
    return sums.withColumn("ranked_right", F.lit(right).cast("double"))
