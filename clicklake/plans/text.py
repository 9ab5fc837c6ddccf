"""Sentiment of review texts, learned from star ratings.

A naive Bayes model on words and word pairs is fitted with Spark ML in one pass,
saved, and scores rows in place, inside the JVM. Scores have one shape: ``label``
(``POSITIVE`` or ``NEGATIVE``) and ``score``, the confidence in it from 0.5 to 1.
:func:`score_with_model` gives the same shape for any classifier the caller can load
(an ONNX export, for instance): it is built once per task and scores batches of texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTIMENT_SCHEMA = "label string, score double"
#: Columns into which words, and word pairs, are hashed.
HASHED = 1 << 16


def rated_texts(reviews: DataFrame) -> DataFrame:
    """Reviews with a text and a clear rating, and ``actual``: above 3 stars ``POSITIVE``, below ``NEGATIVE``."""
    actual = F.when(F.col("rating") > 3, "POSITIVE").otherwise("NEGATIVE")
    return reviews.where("review_text is not null and rating <> 3").withColumn("actual", actual)


def fit_sentiment(rated: DataFrame) -> PipelineModel:
    """Fits ``actual`` on ``review_text``; both kinds weigh the same in total.

    One empty text of each kind is added, so that a table without rows, or with
    one kind only, gives a model as well.
    """
    added = rated.sparkSession.sql("VALUES ('', 'POSITIVE'), ('', 'NEGATIVE') AS t(review_text, actual)")
    rows = rated.select("review_text", "actual").union(added)
    rows = rows.select("review_text", (F.col("actual") == "POSITIVE").cast("double").alias("_positive"))
    share = rows.agg(F.avg("_positive")).first()[0]
    weighted = rows.withColumn("_weight", F.when(F.col("_positive") == 1, 0.5 / share).otherwise(0.5 / (1 - share)))
    stages = [
        RegexTokenizer(inputCol="review_text", outputCol="_words", pattern=r"[^\p{L}\p{N}']+"),
        NGram(n=2, inputCol="_words", outputCol="_pairs"),
        HashingTF(inputCol="_words", outputCol="_word_counts", numFeatures=HASHED, binary=True),
        HashingTF(inputCol="_pairs", outputCol="_pair_counts", numFeatures=HASHED, binary=True),
        VectorAssembler(inputCols=["_word_counts", "_pair_counts"], outputCol="_features"),
        NaiveBayes(
            featuresCol="_features", labelCol="_positive", weightCol="_weight", predictionCol="_predicted",
            probabilityCol="_probability", rawPredictionCol="_margin",
        ),
    ]
    return Pipeline(stages=stages).fit(weighted)


def score_sentiment(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Adds ``label`` and ``score`` to every row whose ``review_text`` is not NULL; a tie is positive."""
    scored = model.transform(df.where("review_text is not null"))
    positive = vector_to_array("_probability")[1]
    label = F.when(positive >= 0.5, "POSITIVE").otherwise("NEGATIVE")
    return scored.select(*df.columns, label.alias("label"), F.greatest(positive, 1 - positive).alias("score"))


def balanced_accuracy(scored: DataFrame) -> float | None:
    """Mean over the values of ``actual`` of the share whose ``label`` agrees; None without rows."""
    shares = scored.groupBy("actual").agg(F.avg((F.col("label") == F.col("actual")).cast("double")).alias("share"))
    return shares.agg(F.avg("share")).first()[0]


Scorer = Callable[[Sequence[str]], Sequence[tuple[str, float]]]


def score_with_model(
    df: DataFrame,
    scorer_factory: Callable[[], Scorer],
    text_col: str = "text",
    batch_size: int = 256,
) -> DataFrame:
    """Scores ``text_col`` with a caller-supplied classifier on the executors.

    ``scorer_factory`` is called once per task (it may load model weights);
    the scorer it returns maps a list of texts to ``(label, score)`` pairs.
    """
    out_schema = f"{', '.join(f'`{c}` {df.schema[c].dataType.simpleString()}' for c in df.columns)}, {SENTIMENT_SCHEMA}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = scorer_factory()
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                chunk = pdf.iloc[start : start + batch_size].copy()
                results = list(scorer(chunk[text_col].tolist()))
                chunk["label"] = [r[0] for r in results]
                chunk["score"] = [float(r[1]) for r in results]
                yield chunk

    return df.mapInPandas(run, out_schema)


def export_predictions(scored_texts: DataFrame, path: str, num_text_samples: int) -> DataFrame:
    """Writes one JSON record ``{text, label, score}`` per distinct text.

    ``num_text_samples`` (texts before dedup) is stored beside the records in
    ``<path>/_run`` and returned on every record.
    """
    spark = scored_texts.sparkSession
    scored_texts.select("text", "label", "score").write.mode("overwrite").json(f"{path}/predictions")
    spark.createDataFrame([(num_text_samples,)], "num_text_samples long").write.mode("overwrite").json(
        f"{path}/_run"
    )
    records = spark.read.schema("text string, label string, score double").json(f"{path}/predictions")
    return records.withColumn("num_text_samples", F.lit(num_text_samples).cast("long"))
