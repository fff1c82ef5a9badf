"""Predict which reports the sender will flag not predictable.

Training uses reports before a cut-off time; scoring applies to a later span.
Features are computed with DataFrame expressions and joins: smoothed
historical not-predictable rates per route and per vehicle (learned on the
training span only), the route's mode from the catalogue, the fleet prefix of
the vehicle id, the report's age and flags for unknown heading or negative
age. A gradient-boosted tree classifier from Spark ML is fitted on the
training span and saved for reuse.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewise.operators.reports import distinct_reports

PRIOR_WEIGHT = 20.0
TASK_ROWS = 250_000  # of the training span, at most about
NUMERIC = ["route_rate", "vehicle_rate", "age", "stale", "negative_age", "heading_unknown", "run_missing"]
CATEGORICAL = ["mode", "fleet_prefix"]


def _label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.when(~F.col("predictable"), 1.0).otherwise(0.0))


def _rates(train: DataFrame, key: str, overall: float, out: str) -> DataFrame:
    """Not-predictable rate per ``key``, shrunk toward the overall rate."""
    agg = train.groupBy(key).agg(F.sum("label").alias("_pos"), F.count(F.lit(1)).alias("_n"))
    smoothed = (F.col("_pos") + F.lit(PRIOR_WEIGHT * overall)) / (F.col("_n") + F.lit(PRIOR_WEIGHT))
    return agg.select(key, smoothed.alias(out))


def features(reports: DataFrame, routes: DataFrame, route_rates: DataFrame, vehicle_rates: DataFrame,
             overall: float) -> DataFrame:
    """Feature columns for each report (rates default to the overall rate)."""
    modes = routes.select("route_id", "mode")
    df = (reports.join(modes, "route_id", "left")
          .join(route_rates, "route_id", "left")
          .join(vehicle_rates, "id", "left"))
    age = F.col("seconds_since_report").cast("double")
    prefix = F.upper(F.regexp_extract("id", "^\\s*([A-Za-z]+)", 1))
    return df.withColumns({
        "route_rate": F.coalesce("route_rate", F.lit(overall)),
        "vehicle_rate": F.coalesce("vehicle_rate", F.lit(overall)),
        "age": F.coalesce(age, F.lit(0.0)),
        "stale": F.when(age > 60, 1.0).otherwise(0.0),
        "negative_age": F.when(age < 0, 1.0).otherwise(0.0),
        "heading_unknown": F.when(F.col("heading").isNull() | F.isnan("heading") | (F.col("heading") < 0), 1.0).otherwise(0.0),
        "run_missing": F.when(F.col("run_id").isNull(), 1.0).otherwise(0.0),
        "mode": F.when(F.coalesce(F.trim("mode"), F.lit("")) == "", F.lit("unknown")).otherwise(F.col("mode")),
        "fleet_prefix": F.when(F.coalesce(prefix, F.lit("")) == "", F.lit("none")).otherwise(prefix),
    })


def _pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=30, maxDepth=4, seed=7)
    return Pipeline(stages=[*indexers, encoder, assembler, gbt])


def train_and_score(reports: DataFrame, routes: DataFrame, train_until, score_from, score_until,
                    model_path: str | None = None) -> DataFrame:
    """Fit on labelled reports before ``train_until``; score reports in ``[score_from, score_until)``.

    Returns ``report_id, p_unpredictable``. The fitted pipeline is saved to
    ``model_path`` when given; it can be reloaded with :func:`load`.
    """
    r = distinct_reports(reports)
    t = F.col("arrival_time")
    train = _label(r.filter((t < F.lit(train_until).cast("timestamp")) & F.col("predictable").isNotNull()))
    overall, rows = train.agg(F.avg("label"), F.count("*")).first()
    overall = overall or 0.0
    route_rates = _rates(train, "route_id", overall, "route_rate")
    vehicle_rates = _rates(train, "id", overall, "vehicle_rate")
    # Each tree reads all rows again, as vectors that are much larger than the shuffled columns.
    partitions = max(int(reports.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows // TASK_ROWS + 1)
    train_x = features(train, routes, route_rates, vehicle_rates, overall).repartition(partitions, "report_id")
    train_x = train_x.select("label", *NUMERIC, *CATEGORICAL).persist()
    try:
        model = _pipeline().fit(train_x)
    finally:
        train_x.unpersist()
    if model_path:
        model.write().save(model_path)
    to_score = r.filter((t >= F.lit(score_from).cast("timestamp")) & (t < F.lit(score_until).cast("timestamp")))
    scored = model.transform(features(to_score, routes, route_rates, vehicle_rates, overall))
    return scored.select("report_id", vector_to_array("probability")[1].alias("p_unpredictable"))


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def roc_auc(scored: DataFrame, reports: DataFrame) -> float:
    """Area under the ROC curve with not-predictable as the positive class."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    labelled = _label(distinct_reports(reports.select("report_id", "predictable").filter(F.col("predictable").isNotNull())))
    joined = scored.join(labelled, "report_id").select("label", F.col("p_unpredictable").alias("rawPrediction"))
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(joined)
