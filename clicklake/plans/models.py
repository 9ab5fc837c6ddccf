"""Regression models of a product's purchases, trained with Spark ML.

Training reads the feature table on the executors; only model parameters
come back to the driver. Held-out R squared is computed by a Spark
aggregate over the scored test rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel


def assemble_features(cols: Sequence[str], out: str = "features") -> VectorAssembler:
    """Packs the feature columns into one vector column."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error")


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every named column is present."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def fit_linear(train: DataFrame, cols: Sequence[str], label: str = "purchases") -> PipelineModel:
    """Ordinary least squares with an intercept and no regularisation.

    The normal-equation solver aggregates the small Gram matrix across the
    executors and solves it on the driver, giving the exact least-squares fit.
    """
    lr = LinearRegression(
        featuresCol="features",
        labelCol=label,
        solver="normal",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=False,
    )
    return Pipeline(stages=[assemble_features(cols), lr]).fit(train.withColumn(label, F.col(label).cast("double")))


def fit_tree(train: DataFrame, cols: Sequence[str], label: str = "purchases", depth: int = 5) -> PipelineModel:
    """A regression tree of depth at most ``depth``."""
    tree = DecisionTreeRegressor(featuresCol="features", labelCol=label, maxDepth=depth, maxBins=64, seed=42)
    return Pipeline(stages=[assemble_features(cols), tree]).fit(train.withColumn(label, F.col(label).cast("double")))


def fit_forest(
    train: DataFrame,
    cols: Sequence[str],
    label: str = "purchases",
    trees: int = 100,
    seed: int = 42,
    depth: int = 8,
) -> PipelineModel:
    """A random forest of ``trees`` regression trees, every feature considered."""
    forest = RandomForestRegressor(
        featuresCol="features",
        labelCol=label,
        numTrees=trees,
        maxDepth=depth,
        maxBins=64,
        featureSubsetStrategy="all",
        seed=seed,
    )
    return Pipeline(stages=[assemble_features(cols), forest]).fit(train.withColumn(label, F.col(label).cast("double")))


def r2_score(scored: DataFrame, label: str = "purchases", prediction: str = "prediction") -> float:
    """1 - residual / total sum of squares around the scored rows' mean label."""
    y = F.col(label).cast("double")
    stats = scored.agg(
        F.avg(y).alias("mean"),
        F.count(F.lit(1)).alias("n"),
    ).collect()[0]
    if not stats["n"]:
        return float("nan")
    sums = scored.agg(
        F.sum((y - F.col(prediction)) ** 2).alias("rss"),
        F.sum((y - F.lit(stats["mean"])) ** 2).alias("tss"),
    ).collect()[0]
    if not sums["tss"]:
        return float("nan")
    return 1.0 - sums["rss"] / sums["tss"]


def evaluate_r2(model: PipelineModel, test: DataFrame, label: str = "purchases") -> float:
    """Held-out R squared of ``model`` on ``test``."""
    return r2_score(model.transform(test), label)


def mean_baseline_r2(train: DataFrame, test: DataFrame, label: str = "purchases") -> float:
    """R squared on ``test`` of always predicting the training mean."""
    mean = train.agg(F.avg(F.col(label).cast("double"))).collect()[0][0]
    return r2_score(test.withColumn("prediction", F.lit(mean)), label)


def linear_coefficients(model: PipelineModel) -> tuple[float, list[float]]:
    """``(intercept, coefficients)`` of a fitted :func:`fit_linear` pipeline."""
    lr = model.stages[-1]
    return float(lr.intercept), [float(c) for c in lr.coefficients]


@dataclass(frozen=True)
class ModelSpec:
    """One model of a comparison: how to fit it and how to describe it."""

    model_type: str
    params: str
    fit: object


DEFAULT_SPECS = (
    ModelSpec("linear_regression", "", lambda tr, cols: fit_linear(tr, cols)),
    ModelSpec("decision_tree", "max_depth=5", lambda tr, cols: fit_tree(tr, cols, depth=5)),
    ModelSpec("random_forest", "n_estimators=100", lambda tr, cols: fit_forest(tr, cols, trees=100)),
)


def compare_models(
    split: DataFrame,
    cols: Sequence[str],
    label: str = "purchases",
    specs: Sequence[ModelSpec] = DEFAULT_SPECS,
    save_to: str | None = None,
) -> list[tuple[str, str, str, float]]:
    """Fits each model on one shared split; returns ``(run_name, model_type, params, r2)``.

    The split is persisted once (memory, spilling to disk) and reused by
    every model; each fitted model is saved under ``save_to/<run_name>``.
    """
    data = complete_rows(split, [*cols, label]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = data.where(~F.col("is_test"))
        test = data.where(F.col("is_test"))
        results = []
        for spec in specs:
            model = spec.fit(train, cols)
            run_name = f"{spec.model_type}_model"
            if save_to:
                model.write().overwrite().save(f"{save_to}/{run_name}")
            results.append((run_name, spec.model_type, spec.params, evaluate_r2(model, test, label)))
        return results
    finally:
        data.unpersist()
