"""Monitoring jobs: baseline profile, drift tests, drift gate, data quality, error report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.config import DEFAULT_LINE
from punctual.operators import drift as D
from punctual.plans.frames import observations
from punctual.session import dataset_dir
from punctual.versions import last_commit, read_version, write_version

SPLIT_DATE = "2024-03-21"


def monitored_frame(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE,
                    split_date: str = SPLIT_DATE) -> DataFrame:
    """The line's monitored columns, tagged 'baseline' before ``split_date``, else 'current'."""
    obs = observations(spark, base_dir, line)
    ds = F.when(F.col("service_date") < F.to_date(F.lit(split_date)), F.lit("baseline")).otherwise(
        F.lit("current"))
    return obs.select(ds.alias("dataset"), *D.MONITORED_COLUMNS)


def baseline_table(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE) -> str:
    return dataset_dir(spark, base_dir, "drift_baseline", line)


def baseline_profile(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE,
                     split_date: str = SPLIT_DATE) -> DataFrame:
    """Store the baseline period as a (column, value, count) profile and return it."""
    frame = monitored_frame(spark, base_dir, line, split_date)
    write_version(D.baseline_profile(frame, D.MONITORED_COLUMNS), baseline_table(spark, base_dir, line))
    return load_baseline(spark, base_dir, line)


def baseline_summary(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE) -> DataFrame:
    """Rows and columns of the stored baseline; fails when none is stored."""
    prof = load_baseline(spark, base_dir, line)
    return prof.groupBy("column_name").agg(F.sum("n_ref").alias("n_rows")).agg(
        F.max("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_columns"))


def load_baseline(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE) -> DataFrame:
    """The stored baseline profile. Drift checks read it and never change it."""
    return read_version(spark, baseline_table(spark, base_dir, line))


def _inputs(spark, base_dir, line, split_date):
    """Value counts of the stored baseline beside those of the current period, and the baseline's number of rows."""
    stored = load_baseline(spark, base_dir, line)
    current = monitored_frame(spark, base_dir, line, split_date).where(F.col("dataset") == "current")
    now = D.value_counts(current, D.MONITORED_COLUMNS).select("column_name", "value", "n_cur")
    counts = (stored.join(now, ["column_name", "value"], "full")
              .select("column_name", "value", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_ref", "n_cur"))))
    rows = stored.groupBy("column_name").agg(F.sum("n_ref").alias("n")).agg(F.max("n")).first()[0] or 0
    return counts, rows


def drift_ks(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE, split_date: str = SPLIT_DATE) -> DataFrame:
    return D.drift_ks(_inputs(spark, base_dir, line, split_date)[0])


def drift_chi2_z(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE, split_date: str = SPLIT_DATE) -> DataFrame:
    return D.drift_chi2_z(_inputs(spark, base_dir, line, split_date)[0])


def drift_wasserstein(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE, split_date: str = SPLIT_DATE) -> DataFrame:
    return D.drift_wasserstein(_inputs(spark, base_dir, line, split_date)[0])


def drift_jensen_shannon(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE, split_date: str = SPLIT_DATE) -> DataFrame:
    return D.drift_jensen_shannon(_inputs(spark, base_dir, line, split_date)[0])


def column_drift(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE, split_date: str = SPLIT_DATE) -> DataFrame:
    """Per column: the chosen test, its score and whether it drifted."""
    return D.column_drift(*_inputs(spark, base_dir, line, split_date))


def dataset_drift(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE, split_date: str = SPLIT_DATE) -> DataFrame:
    return D.dataset_drift(column_drift(spark, base_dir, line, split_date))


def drift_gate(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE,
               split_date: str = SPLIT_DATE, threshold: float = 0.1) -> DataFrame:
    return D.drift_gate(column_drift(spark, base_dir, line, split_date), threshold)


def _from_first_run(check):
    """The check as a job of its own: its first run stores the baseline period, later ones keep to that."""
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        if last_commit(spark, baseline_table(spark, base_dir)) is None:
            baseline_profile(spark, base_dir)
        return check(spark, base_dir)
    return run


first_baseline_summary, first_column_drift, first_dataset_drift, first_drift_gate = map(
    _from_first_run, (baseline_summary, column_drift, dataset_drift, drift_gate))
first_drift_ks, first_drift_chi2_z, first_drift_wasserstein, first_drift_jensen_shannon = map(
    _from_first_run, (drift_ks, drift_chi2_z, drift_wasserstein, drift_jensen_shannon))


def data_quality(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE,
                 split_date: str = SPLIT_DATE) -> DataFrame:
    frame = monitored_frame(spark, base_dir, line, split_date).checkpoint()
    return D.data_quality(frame, D.MONITORED_COLUMNS)


def regression_report(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE,
                      split_date: str = SPLIT_DATE) -> DataFrame:
    return D.regression_report(monitored_frame(spark, base_dir, line, split_date))
