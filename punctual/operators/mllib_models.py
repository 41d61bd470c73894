"""Classifiers and regressors from Spark MLlib, for comparison with the quantile models."""

from __future__ import annotations

from pyspark.ml.classification import (GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.operators.boosting import predict_frame
from punctual.operators.forest import fit_forest
from punctual.operators.metrics import best_f1_threshold, confusion_at, regression_metrics


def assemble(df: DataFrame, features: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep").transform(df)


def class_balance_weight(df: DataFrame, label: str = "label") -> DataFrame:
    """Weight n / (2 n_class) per row, so both classes weigh the same in total."""
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    n = sum(counts.values())
    expr = F.lit(1.0)
    for cls, c in counts.items():
        expr = F.when(F.col(label) == cls, F.lit(n / (2.0 * c))).otherwise(expr)
    return df.withColumn("weight", expr)


# Default depth of the forests' trees. Every level is a pass over the rows: 100 trees of depth 30, the most that MLlib
# allows, took over 200 s for 10,000 rows.
FOREST_DEPTH = 8


def _kept(result: DataFrame, *cached: DataFrame) -> DataFrame:
    """Compute a small result now, and release the tables that were cached for it."""
    rows = result.collect()
    for table in cached:
        table.unpersist()
    return result.sparkSession.createDataFrame(rows, result.schema)


def classifiers(seed: int = 42, forest_depth: int = FOREST_DEPTH) -> dict:
    return {
        "logistic": LogisticRegression(maxIter=1000, weightCol="weight", labelCol="label"),
        "forest": RandomForestClassifier(numTrees=100, maxDepth=forest_depth, seed=seed, labelCol="label"),
        "boosted": GBTClassifier(seed=seed, labelCol="label"),
    }


def classifier_eval(train: DataFrame, test: DataFrame, features: list[str], seed: int = 42,
                    forest_depth: int = FOREST_DEPTH) -> DataFrame:
    """Fit each classifier, pick its F1-best cut-off on the test scores, report the confusion."""
    tr = class_balance_weight(assemble(train, features)).cache()
    te = assemble(test, features).cache()
    scored = None
    for name, est in classifiers(seed, forest_depth).items():
        model = est.fit(tr)
        s = model.transform(te).select(F.lit(name).alias("model"), "label",
                                       vector_to_array("probability")[1].alias("score"))
        scored = s if scored is None else scored.unionByName(s)
    scored = scored.cache()
    best = best_f1_threshold(scored, ["model"])
    out = confusion_at(scored.join(best, "model"), ["model", "threshold"])
    return _kept(out.select("model", "threshold", "n_test", "tp", "fp", "tn", "fn", "precision", "recall", "f1"), tr, te, scored)


def regressors(n_train: int, label_deviation: float, seed: int = 42, forest_depth: int = FOREST_DEPTH) -> dict:
    """The compared regressors. The ridge penalty is 1 on the summed squared errors, which the library states per row
    and in units of the label's deviation."""
    return {
        "ridge": LinearRegression(regParam=label_deviation / max(n_train, 1), elasticNetParam=0.0, standardization=False,
                                  labelCol="label", weightCol="weight"),
        "forest": RandomForestRegressor(numTrees=500, minInstancesPerNode=5, maxDepth=forest_depth, seed=seed,
                                        labelCol="label"),
        "boosted": GBTRegressor(maxIter=300, maxDepth=3, stepSize=0.05, seed=seed, labelCol="label", weightCol="weight"),
    }


# Distinct vectors of features in each task of the boosted trees. Every level of a tree is a job of its own, and small tasks
# take longer to start than to run.
VECTORS_PER_TASK = 20_000


def regressor_eval(train: DataFrame, test: DataFrame, features: list[str], seed: int = 42,
                   forest_depth: int = FOREST_DEPTH) -> DataFrame:
    """Fit each regressor and report its errors on the test rows.

    Ridge and boosted trees of the squared error depend only on the number of rows and the mean label of each distinct
    vector of features, so they are fitted to these. Test rows with the same features share their predictions.
    """
    alike = assemble(train.groupBy(*features).agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("weight")),
                     features).select("features", "label", "weight").cache()
    n_vectors, n_train, total = alike.agg(F.count(F.lit(1)), F.coalesce(F.sum("weight"), F.lit(0.0)).cast("bigint"),
                                          F.coalesce(F.sum(F.col("weight") * F.col("label")), F.lit(0.0))).first()
    off = F.col("label") - F.lit(total / max(n_train, 1))
    squares = alike.agg(F.coalesce(F.sum(F.col("weight") * off * off), F.lit(0.0))).first()[0]
    n_test = test.count()
    models = regressors(n_train, (squares / max(n_train - 1, 1)) ** 0.5, seed, forest_depth)
    forest = fit_forest(train, features, "label", models["forest"])
    ridge = models["ridge"].fit(alike)
    boosted = models["boosted"].fit(alike.coalesce(-(-n_vectors // VECTORS_PER_TASK)))

    vector = F.struct(*features).alias("vector")
    told = predict_frame(test.select(*features).distinct(), forest, ["forest"], features)
    told = assemble(told.withColumnRenamed("prediction_forest", "forest"), features)
    for name, model in (("ridge", ridge), ("boosted", boosted)):
        told = model.transform(told, {model.predictionCol: name})
    predicted = test.select("label", vector).join(told.select(vector, *models), "vector").unpivot(
        ["label"], list(models), "model", "prediction")
    out = regression_metrics(predicted, ["model"], "label", "prediction")
    return _kept(out.select("model", F.lit(n_train).cast("bigint").alias("n_train"),
                            F.lit(n_test).cast("bigint").alias("n_test"), "mae", "rmse", "r2"), alike)


def logistic_coefficients(train: DataFrame, features: list[str], top: int = 15) -> DataFrame:
    """Signed coefficients of the class-balanced logistic model, largest magnitude first."""
    tr = class_balance_weight(assemble(train, features))
    model = LogisticRegression(maxIter=1000, weightCol="weight", labelCol="label").fit(tr)
    coefs = [float(c) for c in model.coefficients.toArray()]
    spark = train.sparkSession
    rows = spark.createDataFrame(list(zip(features, coefs)), "feature string, coefficient double")
    ranked = rows.orderBy(F.abs("coefficient").desc(), F.col("feature").asc()).limit(top)
    from pyspark.sql import Window
    return ranked.withColumn("rank", F.row_number().over(
        Window.orderBy(F.abs("coefficient").desc(), F.col("feature").asc()))).select(
        F.col("rank").cast("int"), "feature", "coefficient")
