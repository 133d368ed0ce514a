"""Predictive views over the cleaned table, trained and applied with Spark.

* Fail-rate forecast: per borough, a least-squares line through its monthly fail rates, each
  month weighted by its inspections, extended to the month after the latest of all boroughs.
  The fit needs only a few sums per borough, so it is one aggregation over the monthly trends.
* Failure classifier: logistic regression (Spark ML) on one-hot inspection type, borough,
  zip code and calendar month, predicting the failed outcome class.  Rows are split into
  training and held-out sets by a hash of the source id, so the split is stable across runs.
  Equal examples are counted first; the model is fitted on the weighted counts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burrow.functions.outcomes import is_class
from burrow.session import checkpoint_root

FEATURES = ["inspection_type", "borough", "zip_code", "month"]


def fail_rate_forecast(monthly: DataFrame) -> DataFrame:
    """The next month's fail rate per borough from its dated monthly trend rows."""
    m = (monthly.where(F.col("year").isNotNull() & F.col("month").isNotNull())
         .select("borough", (F.col("year").cast("long") * 12 + F.col("month") - 1).alias("t"),
                 F.col("total_inspections").cast("double").alias("w"),
                 (F.col("failed") * 100.0 / F.col("total_inspections")).alias("y")))
    s = m.groupBy("borough").agg(
        F.count(F.lit(1)).alias("n"), F.sum("w").alias("w"), F.max("t").alias("t_last"),
        F.max_by("y", "t").alias("y_last"), F.sum(F.col("w") * F.col("y")).alias("wy"),
        *[F.sum(F.col("w") * F.col("t") ** k * (F.col("y") if y else 1)).alias(name)
          for name, k, y in (("wt", 1, False), ("wtt", 2, False), ("wty", 1, True))])
    w, wt, wy = F.col("w"), F.col("wt"), F.col("wy")
    spread = F.col("wtt") - wt * wt / w
    slope = F.when(F.col("n") > 1, (F.col("wty") - wt * wy / w) / spread).otherwise(F.lit(0.0))
    target = m.agg(F.max("t")).scalar() + 1
    return (s.withColumns({"slope": slope, "target": target}).select(
        "borough", F.col("n").alias("history_months"),
        (F.floor(F.col("t_last") / 12)).cast("int").alias("last_year"),
        (F.col("t_last") % 12 + 1).cast("int").alias("last_month"),
        F.col("y_last").alias("last_fail_rate"),
        (F.floor(F.col("target") / 12)).cast("int").alias("forecast_year"),
        (F.col("target") % 12 + 1).cast("int").alias("forecast_month"),
        F.col("slope").alias("trend_per_month"),
        F.least(F.greatest(wy / w + F.col("slope") * (F.col("target") - wt / w), F.lit(0.0)), F.lit(100.0))
        .alias("forecast_fail_rate")))


def failure_examples(silver: DataFrame) -> DataFrame:
    """Distinct examples: the four features, ``label`` (failed class), a stable ``holdout`` flag,
    and as ``weight`` the number of inspections that are alike in all of these."""
    checkpoint_root(silver.sparkSession)
    return silver.select(
        # categories are prefixed so that '' and null stay distinct, non-empty values
        *[F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("null")).alias(c) for c in FEATURES[:3]],
        F.coalesce(F.concat(F.lit("="), F.month("inspection_date").cast("string")), F.lit("null")).alias("month"),
        is_class(F.col("result"), "failed").cast("double").alias("label"),
        (F.pmod(F.xxhash64("socrata_id"), F.lit(10)) < 2).alias("holdout"),
    ).groupBy(*FEATURES, "label", "holdout").agg(F.count(F.lit(1)).cast("double").alias("weight")).checkpoint()


def train_failure_classifier(examples: DataFrame, reg: float = 0.01):
    """Fit the feature pipeline and logistic regression on the training rows."""
    stages = [StringIndexer(inputCols=FEATURES, outputCols=[f"{c}_ix" for c in FEATURES], handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{c}_ix" for c in FEATURES], outputCols=[f"{c}_oh" for c in FEATURES],
                            handleInvalid="keep"),
              VectorAssembler(inputCols=[f"{c}_oh" for c in FEATURES], outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=reg, elasticNetParam=0.0,
                                 maxIter=50)]
    return Pipeline(stages=stages).fit(examples.where(~F.col("holdout")))


def score(model, examples: DataFrame) -> DataFrame:
    """Examples with ``p_failed``, the predicted chance of the failed class."""
    out = model.transform(examples)
    return out.withColumn("p_failed", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction",
        *[f"{c}_ix" for c in FEATURES], *[f"{c}_oh" for c in FEATURES])


def holdout_auc(scored: DataFrame) -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol="p_failed", labelCol="label", weightCol="weight",
                                       metricName="areaUnderROC")
    return ev.evaluate(scored.where("holdout"))
