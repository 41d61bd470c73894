"""Splits, features and baseline metrics over one line's delay rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.config import DEFAULT_LINE, QUANTILE_MODELS
from punctual.operators import features as FE
from punctual.operators import splits as S
from punctual.operators.metrics import quantile_metrics
from punctual.operators.mllib_models import FOREST_DEPTH, classifier_eval, logistic_coefficients, regressor_eval
from punctual.operators.observations import ROW_KEY
from punctual.operators.sampling import exact_sample_per_group as _exact_sample
from punctual.operators.sampling import sample_rows as _sample_rows
from punctual.plans.frames import observations, observations_full
from punctual.session import dataset_dir


def _departures(spark, base_dir, line, full=False) -> DataFrame:
    obs = (observations_full if full else observations)(spark, base_dir, line)
    return obs.where(F.col("departure_delay").isNotNull())


def chronological_split(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE) -> DataFrame:
    """Train/test by time: the last fifth of the line's delay rows is the test set."""
    rows = _departures(spark, base_dir, line).select(*ROW_KEY, "timestamp_rounded")
    return S.chronological_split(rows).select(*ROW_KEY, "timestamp_rounded", "split")


def split_audit(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE) -> DataFrame:
    """Sizes, ratio and time order of the chronological split."""
    return S.split_audit(chronological_split(spark, base_dir, line))


def random_split(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE,
                 seed: int = 42) -> DataFrame:
    """Seeded 80/20 split stratified by lateness (delay above 0.1 s)."""
    rows = _departures(spark, base_dir, line).select(
        *ROW_KEY, (F.col("departure_delay") > 0.1).cast("int").alias("is_delayed"))
    return S.stratified_random_split(rows, "is_delayed", seed).select(*ROW_KEY, "is_delayed", "split")


def exact_sample_per_group(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE,
                           n: int = 2, seed: int = 42, with_small_groups: bool = False):
    """Exactly n rows per (hour, direction, stop); the sizes of groups smaller than n go to a table."""
    rows = _departures(spark, base_dir, line).where(F.col("hour").isNotNull()).select(
        *ROW_KEY, "hour", "direction_id", "stop_sequence", "departure_delay")
    sample, small = _exact_sample(rows, ["hour", "direction_id", "stop_sequence"], ROW_KEY, n, seed)
    small_path = dataset_dir(spark, base_dir, "groups_too_small_to_sample", line)
    small.write.mode("overwrite").parquet(small_path)
    return (sample, spark.read.parquet(small_path)) if with_small_groups else sample


def sample_rows(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE, n: int = 20,
                seed: int = 42) -> DataFrame:
    """n rows of the line's frame chosen by seed, for inspection."""
    rows = observations(spark, base_dir, line).select(*ROW_KEY, "departure_delay",
                                                      "timestamp_rounded", "weather_code")
    return _sample_rows(rows, ROW_KEY, n, seed)


def split_frame(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE) -> DataFrame:
    """Departures with every weather column and their chronological split."""
    rows = _departures(spark, base_dir, line, full=True)
    return S.chronological_split(rows)


def feature_frame(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE,
                  save_manifest: bool = True):
    """Wide features and clipped label per row; levels learnt on the train split."""
    rows = split_frame(spark, base_dir, line).checkpoint()
    manifest = FE.FeatureManifest(FE.weather_code_levels(rows.where(F.col("split") == "train")))
    if save_manifest:
        path = dataset_dir(spark, base_dir, "feature_manifest", line)
        spark.createDataFrame([(manifest.to_json(),)], "value string").coalesce(1).write.mode(
            "overwrite").text(path)
    wide = rows.select(*ROW_KEY, "split", "timestamp_rounded", FE.label_column().alias("label"),
                       *manifest.columns())
    return wide, manifest


def feature_matrix(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE) -> DataFrame:
    """Model features and clipped target in long form (one row per row and feature)."""
    wide, manifest = feature_frame(spark, base_dir, line)
    return FE.to_long(wide, ROW_KEY + ["split"], manifest.names, ["label"]).select(
        *ROW_KEY, "split", "feature", "value", "label")


def impute_scale_encode(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE,
                        seed: int = 42) -> DataFrame:
    """Imputed, standardised and one-hot features fitted on the random split's train rows."""
    split = random_split(spark, base_dir, line, seed).select(*ROW_KEY, "split")
    rows = observations(spark, base_dir, line).join(split, ROW_KEY)
    wide = FE.impute_scale_encode(rows, ROW_KEY)
    feats = [c for c in wide.columns if c.startswith(("num_", "cat_"))]
    return FE.to_long(wide, ROW_KEY + ["split"], feats)


def hourly_quantile_baseline_metrics(spark: SparkSession, base_dir: str,
                                     line: str = DEFAULT_LINE) -> DataFrame:
    """Score an hour-of-day quantile baseline on the time split (the yardstick for models)."""
    rows = split_frame(spark, base_dir, line).select(
        *ROW_KEY, "split", F.col("hour").alias("raw_hour"), FE.label_column().alias("y")).checkpoint()
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    alphas = list(QUANTILE_MODELS.values())
    qs = F.percentile("y", F.array(*[F.lit(a) for a in alphas]))
    per_hour = train.where(F.col("raw_hour").isNotNull()).groupBy("raw_hour").agg(qs.alias("qh"))
    overall = train.agg(qs.alias("qa"))
    models = spark.createDataFrame([(i, m, a) for i, (m, a) in enumerate(QUANTILE_MODELS.items())],
                                   "i int, model string, alpha double")
    pred = (test.join(per_hour, "raw_hour", "left")
            .withColumn("qa", overall.select("qa").scalar())
            .select("y", F.explode(F.arrays_zip(F.coalesce("qh", "qa").alias("q"),
                                                F.sequence(F.lit(0), F.lit(len(alphas) - 1))
                                                .alias("i"))).alias("z"))
            .select("y", F.col("z.q").alias("p"), F.col("z.i").alias("i"))
            .join(models, "i"))
    return quantile_metrics(pred, ["model", "alpha"]).select(
        "model", "alpha", "n_test", "mae", "mae_min", "rmse", "r2", "reliability", "mean_prediction",
        "mean_actual", "pinball")


def _encoded(spark, base_dir, line, split_rows: DataFrame, label: F.Column) -> tuple[DataFrame, list]:
    rows = observations(spark, base_dir, line).join(split_rows, ROW_KEY)
    wide = FE.impute_scale_encode(rows.withColumn("label", label), ROW_KEY + ["label"])
    feats = [c for c in wide.columns if c.startswith(("num_", "cat_"))]
    return wide, feats


def delay_classifier_eval(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE,
                          seed: int = 42, forest_depth: int = FOREST_DEPTH) -> DataFrame:
    """Late-or-not classifiers at their F1-best cut-off: confusion counts, precision, recall, F1."""
    split = random_split(spark, base_dir, line, seed).select(*ROW_KEY, "split")
    wide, feats = _encoded(spark, base_dir, line, split,
                           (F.col("departure_delay") > 0.1).cast("double"))
    train = wide.where(F.col("split") == "train")
    test = wide.where(F.col("split") == "test")
    return classifier_eval(train, test, feats, seed, forest_depth)


def _regressors(spark, base_dir, line, seed, forest_depth: int, late_only: bool) -> DataFrame:
    rows = _departures(spark, base_dir, line)
    if late_only:
        rows = rows.where(F.col("departure_delay") > 0)
    # Kept, as the split passes them more than once and reading the feed takes longest.
    rows = rows.select(*ROW_KEY, F.col("departure_delay").cast("double").alias("label"), *FE.IMPUTE_NUMERIC,
                       *FE.IMPUTE_CATEGORICAL).cache()
    split = S.seeded_random_split(rows, seed).dropna(subset=ROW_KEY)
    wide = FE.impute_scale_encode(split, ["label"])
    rows.unpersist()
    feats = [c for c in wide.columns if c.startswith(("num_", "cat_"))]
    return regressor_eval(wide.where(F.col("split") == "train"), wide.where(F.col("split") == "test"),
                          feats, seed, forest_depth)


def fit_late_only_regressors(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE,
                             seed: int = 42, forest_depth: int = FOREST_DEPTH) -> DataFrame:
    """Second stage: ridge, forest and boosted regressors of delay size on late departures only."""
    return _regressors(spark, base_dir, line, seed, forest_depth, late_only=True)


def fit_mean_regressors(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE,
                        seed: int = 42, forest_depth: int = FOREST_DEPTH) -> DataFrame:
    """The same regressors on all departures with the unclipped delay."""
    return _regressors(spark, base_dir, line, seed, forest_depth, late_only=False)


def delay_classifier_coefficients(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE,
                                  seed: int = 42, top: int = 15) -> DataFrame:
    """The late-or-not logistic model's strongest signed coefficients, on the random split's train rows."""
    split = random_split(spark, base_dir, line, seed).select(*ROW_KEY, "split")
    wide, feats = _encoded(spark, base_dir, line, split,
                           (F.col("departure_delay") > 0.1).cast("double"))
    return logistic_coefficients(wide.where(F.col("split") == "train"), feats, top)
