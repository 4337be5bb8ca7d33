"""Learned models over clean history readings (Spark ML)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.schema import MEASURES

FAULT_FEATURES = [*MEASURES, "hour_of_day"]
ROWS_PER_TASK = 400_000  # training keeps about 500 bytes of each row in memory, and a task reads them once for each level of a tree


def fault_features(readings: DataFrame) -> DataFrame:
    """Label (status is fault) and feature columns: the six measures and the UTC hour."""
    return readings.select(
        "device_id",
        "event_time",
        *MEASURES,
        F.hour("event_time").cast("double").alias("hour_of_day"),
        (F.col("status") == "fault").cast("double").alias("label"),
    )


def in_small_parts(rows: DataFrame, rows_per_part: int = ROWS_PER_TASK) -> DataFrame:
    """The rows in parts of about ``rows_per_part`` at most; they stay as they are if their parts are that small on average."""
    parts = -(-rows.count() // rows_per_part)
    return rows.repartition(parts) if rows.rdd.getNumPartitions() < parts else rows


@dataclass
class FaultModelResult:
    """Scores of the held-out readings, the fitted model and its ROC AUC."""

    scores: DataFrame
    model: PipelineModel
    auc: float


def train_fault_model(
    readings: DataFrame,
    split_time: str,
    model_path: str | None = None,
    seed: int = 7,
    max_iter: int = 30,
    max_depth: int = 4,
) -> FaultModelResult:
    """Fit gradient-boosted trees on readings before ``split_time`` and score the rest.

    Returns per-reading ``fault_probability`` for readings at or after the
    split, the fitted pipeline (saved to ``model_path`` when given) and the
    area under the ROC curve on the scored readings.
    """
    data = fault_features(readings)
    split = F.lit(split_time).cast("timestamp")
    train = data.filter(F.col("event_time") < split)
    test = data.filter(F.col("event_time") >= split)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FAULT_FEATURES, outputCol="features"),
            GBTClassifier(
                labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=max_depth, seed=seed
            ),
        ]
    )
    model = pipeline.fit(in_small_parts(train))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(test).withColumn(
        "fault_probability", vector_to_array("probability")[1]
    )
    auc = BinaryClassificationEvaluator(
        labelCol="label", rawPredictionCol="fault_probability", metricName="areaUnderROC"
    ).evaluate(scored)
    return FaultModelResult(scored.select("device_id", "event_time", "fault_probability"), model, auc)


def device_means(readings: DataFrame) -> DataFrame:
    """Number of readings and mean measures of every device."""
    return readings.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"), *[F.avg(m).alias(f"avg_{m}") for m in MEASURES]
    )


def device_profiles(means: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster devices into ``k`` operating profiles by their standardised :func:`device_means`.

    ``means`` is read several times, so it should be stored, not computed from readings each time.
    """
    cols = [f"avg_{m}" for m in MEASURES]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="profile"),
        ]
    )
    model = pipeline.fit(means)
    return model.transform(means).select("device_id", "profile", "readings", *cols)
