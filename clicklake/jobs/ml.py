"""Feature-table and model jobs: purchase regressions over product features.

Fitted models are saved below the shared output folder; the prediction job
loads the saved linear model back.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.jobs.common import APRIL, both_months, events
from clicklake.plans import buyers, features, models
from clicklake.session import materialize, new_run_dir
from clicklake.sources import sinks

FEATURES = ["views", "cart_adds"]
LABEL = "purchases"


def event_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-column event feature table of April into ``gold.ml_features_events``."""
    return sinks.overwrite_table(features.event_features(events(spark, data_dir, APRIL)), "gold.ml_features_events")


EVENT_FEATURES_TABLE_SQL = """
WITH kept AS (SELECT * FROM shop_events_apr WHERE brand IS NOT NULL),
b AS (SELECT brand, count(*) AS brand_event_count FROM kept GROUP BY brand),
p AS (SELECT product_id, count(*) AS product_event_count,
             CAST(sum(price) AS DOUBLE) / NULLIF(count(price), 0) AS product_avg_price
      FROM kept GROUP BY product_id)
SELECT k.product_id, k.event_type, k.price,
       CAST(hour(timezone('UTC', k.event_time)) AS INTEGER) AS hour_of_day,
       CAST(dayofweek(timezone('UTC', k.event_time)) + 1 AS INTEGER) AS day_of_week,
       CASE WHEN dayofweek(timezone('UTC', k.event_time)) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
       b.brand_event_count, p.product_event_count, p.product_avg_price,
       CASE WHEN b.brand_event_count < 5 THEN 'low' WHEN b.brand_event_count < 20 THEN 'medium' ELSE 'high' END
         AS user_activity_bucket
FROM kept k JOIN b ON k.brand = b.brand JOIN p ON k.product_id = p.product_id
"""


def product_ml_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product typed events, cart adds and purchases over both months, into ``gold.product_ml_features``.

    The returned rows are this run's own copy: another run may replace the table while they are still read.
    """
    rows = materialize(features.product_ml_features(both_months(spark, data_dir)))
    sinks.overwrite_table(rows, "gold.product_ml_features")
    return rows


PRODUCT_ML_FEATURES_SQL = """
SELECT product_id, count(event_type) AS views,
       CASE WHEN count(event_type) > 0 THEN count(*) FILTER (WHERE event_type = 'cart') END AS cart_adds,
       CASE WHEN count(event_type) > 0 THEN count(*) FILTER (WHERE event_type = 'purchase') END AS purchases
FROM (SELECT * FROM shop_events_mar UNION ALL SELECT * FROM shop_events_apr)
GROUP BY product_id
"""


def train_test_split_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product feature table with a repeatable 80/20 ``is_test`` flag."""
    return features.split_train_test(product_ml_features(spark, data_dir))


TRAIN_TEST_SPLIT_PRODUCTS_SQL = f"""
SELECT *, CAST(concat('0x', substr(md5(concat('42:', CAST(product_id AS VARCHAR))), 1, 8)) AS BIGINT) % 100 < 20
          AS is_test
FROM ({PRODUCT_ML_FEATURES_SQL})
"""


def _recorded(metrics: DataFrame, run_dir: str) -> DataFrame:
    """Keeps the metrics of a run beside its saved models, in ``metrics``."""
    metrics.write.parquet(f"{run_dir}/metrics")
    return metrics


def _fit_and_save_linear(split: DataFrame, model_dir: str) -> DataFrame:
    data = models.complete_rows(split, [*FEATURES, LABEL])
    model = models.fit_linear(data.where(~F.col("is_test")), FEATURES, LABEL)
    model.write().save(model_dir)
    intercept, coefs = models.linear_coefficients(model)
    r2 = models.evaluate_r2(model, data.where(F.col("is_test")), LABEL)
    result = split.sparkSession.createDataFrame(
        [("linear_regression", intercept, coefs[0], coefs[1], r2)],
        "model_type string, intercept double, coef_views double, coef_cart_adds double, r2 double",
    )
    return _recorded(result, model_dir)


def fit_and_save_linear(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Fits the linear purchase model, saves it to ``model_dir`` and reports it."""
    return _fit_and_save_linear(train_test_split_products(spark, data_dir), model_dir)


def purchase_regression_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of purchases on typed events and cart adds; held-out R squared."""
    return fit_and_save_linear(spark, data_dir, new_run_dir(spark, "purchase_linear_model"))


def purchase_regression_forest(spark: SparkSession, data_dir: str, trees: int = 100) -> DataFrame:
    """A 100-tree random forest of purchases; held-out R squared."""
    data = models.complete_rows(train_test_split_products(spark, data_dir), [*FEATURES, LABEL])
    model = models.fit_forest(data.where(~F.col("is_test")), FEATURES, LABEL, trees=trees, seed=42)
    model_dir = new_run_dir(spark, "purchase_forest_model")
    model.write().save(model_dir)
    r2 = models.evaluate_r2(model, data.where(F.col("is_test")), LABEL)
    result = spark.createDataFrame([("random_forest", trees, r2)], "model_type string, num_trees int, r2 double")
    return _recorded(result, model_dir)


def compare_purchase_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear, tree and forest models of purchases on typed events alone, on one split."""
    split = train_test_split_products(spark, data_dir)
    run_dir = new_run_dir(spark, "purchase_model_comparison")
    rows = models.compare_models(split, ["views"], LABEL, save_to=run_dir)
    return _recorded(spark.createDataFrame(rows, "run_name string, model_type string, params string, r2_score double"), run_dir)


def purchase_linear_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the saved linear model for every product, into ``gold.purchase_predictions``."""
    model_dir = new_run_dir(spark, "purchase_linear_model")
    split = train_test_split_products(spark, data_dir)
    _fit_and_save_linear(split, model_dir)
    model = PipelineModel.load(model_dir)
    scored = model.transform(models.complete_rows(split, FEATURES)).select("product_id", "is_test", "purchases", "prediction")
    return sinks.overwrite_table(scored, "gold.purchase_predictions")


def predict_next_buyers(spark: SparkSession, data_dir: str, cutoff: str = "2025-04-01 00:00:00") -> DataFrame:
    """Scores every user seen before ``cutoff`` (UTC) by how likely a purchase after it is.

    The model and its measures on test users are saved; the scores come from the model as read back.
    """
    users = materialize(buyers.buyer_features(both_months(spark, data_dir), cutoff))
    model_dir = new_run_dir(spark, "next_buyers_model")
    buyers.fit_buyers(users).write().save(model_dir)
    scored = buyers.score_buyers(PipelineModel.load(model_dir), users)
    _recorded(buyers.buyer_measures(scored), model_dir)
    return scored


#: Who is scored, and who bought; the scores depend on the model.
KNOWN_BUYERS_SQL = """
SELECT user_id,
       CAST(concat('0x', substr(md5(concat('42:', CAST(user_id AS VARCHAR))), 1, 8)) AS BIGINT) % 100 < 20 AS is_test,
       coalesce(bool_or(event_type = 'purchase' AND event_time >= TIMESTAMPTZ '2025-04-01 00:00:00+00'), false) AS bought
FROM (SELECT * FROM shop_events_mar UNION ALL SELECT * FROM shop_events_apr)
WHERE user_id IS NOT NULL AND price > 0
GROUP BY user_id HAVING min(event_time) < TIMESTAMPTZ '2025-04-01 00:00:00+00'
"""
