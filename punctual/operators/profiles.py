"""Delay profiles of an observation frame.

Quantiles use Spark's exact ``percentile`` (linear interpolation). Its
buffer is a map of distinct value -> count that merges partially, so its
memory is bounded by the number of distinct delays, not by the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.functions.weather import weather_class

# Short weekday labels, Monday first.
DAY_NAMES = ["Lun", "Mar", "Mer", "Jeu", "Ven", "Sam", "Dim"]

# Right-closed delay bands in seconds: (order, label, lower, upper).
DELAY_BANDS = [(1, "early", -500, 0), (2, "0-1 min", 0, 60), (3, "1-2 min", 60, 120),
               (4, "2-5 min", 120, 300), (5, "5-10 min", 300, 600), (6, "over 10 min", 600, 3000)]


def _late_stats(d: str = "departure_delay") -> list[Column]:
    return [F.count(F.lit(1)).alias("n_rows"),
            F.avg((F.col(d) > 0).cast("double")).alias("delay_probability"),
            F.avg(F.col(d).cast("double")).alias("mean_delay_s")]


def delay_by_weather(obs: DataFrame) -> DataFrame:
    rows = obs.where(F.col("departure_delay").isNotNull() & F.col("weather_code").isNotNull())
    return rows.groupBy(weather_class("weather_code").alias("weather_class")).agg(*_late_stats())


def delay_by_hour(obs: DataFrame) -> DataFrame:
    rows = obs.where(F.col("departure_delay").isNotNull() & F.col("hour").isNotNull())
    return rows.groupBy("hour").agg(*_late_stats())


def delay_by_weekday(obs: DataFrame) -> DataFrame:
    rows = obs.where(F.col("departure_delay").isNotNull() & F.col("day_of_week").isNotNull())
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return (rows.groupBy("day_of_week").agg(*_late_stats())
            .select("day_of_week", F.element_at(names, F.col("day_of_week") + 1).alias("day_name"),
                    "n_rows", "delay_probability", "mean_delay_s"))


def delay_bands(obs: DataFrame) -> DataFrame:
    """Counts and shares per band; every band is present, unbanded values leave the denominator."""
    d = F.col("departure_delay")
    band = None
    for order, _, lo, hi in DELAY_BANDS:
        cond = (d > lo) & (d <= hi)
        band = F.when(cond, order) if band is None else band.when(cond, order)
    counts = (obs.where(d.isNotNull()).select(band.alias("band_order"))
              .where(F.col("band_order").isNotNull()).groupBy("band_order").count())
    spark = obs.sparkSession
    bands = spark.createDataFrame([(o, label) for o, label, _, _ in DELAY_BANDS],
                                  "band_order int, band string")
    joined = bands.join(counts, "band_order", "left").withColumn(
        "n_rows", F.coalesce(F.col("count"), F.lit(0)).cast("bigint"))
    total = counts.agg(F.sum("count")).scalar()
    return joined.select("band_order", "band", "n_rows",
                         F.coalesce(F.try_divide(F.col("n_rows") * 100.0, total), F.lit(0.0))
                         .alias("share_pct"))


def delay_histogram(obs: DataFrame, bins_all: int = 50, bins_small: int = 30,
                    small_range: tuple[float, float] = (0.0, 5.0)) -> DataFrame:
    """Equal-width histograms of delay minutes; the last bin includes its upper edge."""
    m = (F.col("departure_delay") / 60.0).alias("m")
    rows = obs.where(F.col("departure_delay").isNotNull()).select(m)
    stats = rows.agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()
    spark = obs.sparkSession

    def one(name: str, frame: DataFrame, lo_c: Column, hi_c: Column, nbins: int) -> DataFrame:
        width = (hi_c - lo_c) / nbins
        single = hi_c == lo_c
        b = F.when(single, F.lit(1)).otherwise(
            F.least(F.floor((F.col("m") - lo_c) / width).cast("int") + 1, F.lit(nbins)))
        counts = frame.select(b.alias("bin")).groupBy("bin").count()
        grid = spark.range(1, nbins + 1).select(F.col("id").cast("int").alias("bin"))
        grid = grid.where(~single | (F.col("bin") == 1)) if name == "all" else grid
        lower = F.when(single, lo_c).otherwise(lo_c + (F.col("bin") - 1) * width)
        upper = F.when(single, hi_c).otherwise(lo_c + F.col("bin") * width)
        return (grid.join(counts, "bin", "left")
                .select(F.lit(name).alias("histogram"), "bin", lower.alias("lower"),
                        upper.alias("upper"),
                        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("n_rows")))

    lo_s, hi_s = small_range
    small = rows.where(F.col("m").between(lo_s, hi_s))
    out_all = one("all", rows, lo, hi, bins_all).where(lo.isNotNull())
    out_small = one("small", small, F.lit(lo_s), F.lit(hi_s), bins_small)
    return out_all.unionByName(out_small)


def delay_box_stats(obs: DataFrame) -> DataFrame:
    m = F.col("departure_delay") / 60.0
    rows = (obs.where(F.col("departure_delay").isNotNull()).select(m.alias("m"))
            .where(F.col("m") <= 20)
            .withColumn("grp", F.when(F.col("m") < 2, F.lit("< 2 min")).otherwise(F.lit(">= 2 min"))))
    q = rows.groupBy("grp").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile("m", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("qs"))
    q = q.select("grp", "n_rows", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("median"),
                 F.col("qs")[2].alias("q3")).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - F.col("iqr") * 1.5
    hi_fence = F.col("q3") + F.col("iqr") * 1.5
    w = (rows.join(q, "grp").groupBy("grp").agg(
        F.min(F.when(F.col("m") >= lo_fence, F.col("m"))).alias("whisker_low"),
        F.max(F.when(F.col("m") <= hi_fence, F.col("m"))).alias("whisker_high")))
    outl = (rows.join(w, "grp").groupBy("grp").agg(
        F.count_if((F.col("m") < F.col("whisker_low")) | (F.col("m") > F.col("whisker_high")))
        .alias("n_outliers")))
    return (q.join(w, "grp").join(outl, "grp")
            .select("grp", "n_rows", "q1", "median", "q3", "whisker_low", "whisker_high",
                    "n_outliers"))


def delay_overview(obs: DataFrame) -> DataFrame:
    d = F.col("departure_delay")
    rows = obs.where(d.isNotNull())
    mins = d / 60.0
    late = d > 0
    return rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.try_divide(F.count_if(late) * 100.0, F.count(F.lit(1))).alias("late_pct"),
        F.avg(mins).alias("mean_min"),
        F.stddev_samp(mins).alias("std_min"),
        F.avg(F.when(late, mins)).alias("mean_late_min"),
        F.stddev_samp(F.when(late, mins)).alias("std_late_min"),
    )


def delay_median_mode(obs: DataFrame) -> DataFrame:
    """Median over a value-count table (exact, weighted) and the smallest most frequent value."""
    d = F.col("departure_delay")
    vc = obs.where(d.isNotNull()).groupBy("departure_delay").count()
    return vc.agg(
        F.percentile("departure_delay", F.lit(0.5), F.col("count")).alias("median_s"),
        F.max_by(F.struct(F.col("departure_delay").alias("v"), F.col("count").alias("c")),
                 F.struct(F.col("count"), -F.col("departure_delay"))).alias("w"),
    ).select("median_s", F.col("w.v").cast("int").alias("mode_s"),
             F.col("w.c").cast("bigint").alias("mode_count"))


def coverage_summary(obs: DataFrame) -> DataFrame:
    ts = F.col("timestamp_rounded")
    rows = obs.where(F.col("departure_delay").isNotNull())
    return rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(ts).alias("first_hour"),
        F.max(ts).alias("last_hour"),
        F.count_distinct(F.to_date(ts)).alias("n_days"),
        F.count_if(ts.isNull()).alias("n_null_time"),
    )


def pearson(a: str, b: str, where: Column | None = None) -> Column:
    """Pearson r over rows where both are non-NULL; NULL below two rows or at zero variance."""
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    if where is not None:
        both = both & where
    x = F.when(both, F.col(a).cast("double"))
    y = F.when(both, F.col(b).cast("double"))
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


CORRELATION_FEATURES = ["temperature_2m", "precipitation", "wind_speed_10m", "cloud_cover",
                        "stop_sequence", "hour", "snowfall"]


def conditional_correlation(obs: DataFrame, features: list[str] = CORRELATION_FEATURES) -> DataFrame:
    d = F.col("departure_delay")
    rows = obs.where(d.isNotNull())
    late, not_late = d > 0, d <= 0
    aggs = []
    for f in features:
        aggs.append(pearson(f, "departure_delay", not_late).alias(f"{f}__not_late"))
        aggs.append(pearson(f, "departure_delay", late).alias(f"{f}__late"))
    wide = rows.agg(*aggs)
    stack = F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"{f}__not_late").alias("corr_not_late"),
                 F.col(f"{f}__late").alias("corr_late")) for f in features]))
    return wide.select(stack).withColumn("difference", F.col("corr_late") - F.col("corr_not_late"))


def correlation_matrix_diff(obs: DataFrame, features: list[str] = CORRELATION_FEATURES) -> DataFrame:
    """Pairwise-complete Pearson matrices for late and not-late rows and their difference.

    Rows are expanded to one row per column pair (the upper triangle) and aggregated per
    (group, pair); the partial aggregate runs in the same stage as the expansion.
    """
    cols = ["departure_delay", *features]
    d = F.col("departure_delay")
    rows = obs.where(d.isNotNull()).select(
        F.when(d > 0, F.lit("late")).otherwise(F.lit("not_late")).alias("matrix"),
        *[F.col(c).cast("double").alias(c) for c in cols])
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    long = rows.select("matrix", F.inline(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(a).alias("x"),
                 F.col(b).alias("y")) for a, b in pairs])))
    r = long.groupBy("matrix", "col_a", "col_b").agg(pearson("x", "y").alias("r"))
    spark = obs.sparkSession
    grid = spark.createDataFrame(
        [(m, a, b, a if cols.index(a) <= cols.index(b) else b, b if cols.index(a) <= cols.index(b) else a)
         for m in ("not_late", "late") for a in cols for b in cols],
        "matrix string, col_a string, col_b string, ka string, kb string")
    full = grid.join(r.withColumnRenamed("col_a", "ka").withColumnRenamed("col_b", "kb"),
                     ["matrix", "ka", "kb"], "left").select("matrix", "col_a", "col_b", "r")
    late = full.where(F.col("matrix") == "late").select("col_a", "col_b", F.col("r").alias("rl"))
    diff = (full.where(F.col("matrix") == "not_late").join(late, ["col_a", "col_b"])
            .select(F.lit("difference").alias("matrix"), "col_a", "col_b",
                    (F.col("rl") - F.col("r")).alias("r")))
    return full.unionByName(diff)


DESCRIBE_NUMERIC = ["departure_delay", "arrival_delay", "stop_sequence", "hour", "temperature_2m",
                    "precipitation", "wind_speed_10m", "cloud_cover", "weather_code"]


def describe_columns(obs: DataFrame, numeric: list[str] = DESCRIBE_NUMERIC,
                     text: list[str] = ("trip_id",)) -> DataFrame:
    rows = obs.where(F.col("departure_delay").isNotNull())
    long = rows.select(*[F.col(c).cast("double").alias(c) for c in numeric]).unpivot(
        [], list(numeric), "column_name", "v")
    num = long.groupBy("column_name").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("qs"),
        F.max("v").alias("max"))
    num = num.select("column_name", "n", "mean", "std", "min", F.col("qs")[0].alias("q25"),
                     F.col("qs")[1].alias("q50"), F.col("qs")[2].alias("q75"), "max",
                     F.lit(None).cast("bigint").alias("n_unique"),
                     F.lit(None).cast("string").alias("top"),
                     F.lit(None).cast("bigint").alias("top_freq"))
    out = num
    for c in text:
        vc = rows.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("t")).count()
        t = vc.agg(
            F.sum("count").alias("n"), F.count(F.lit(1)).alias("n_unique"),
            F.min_by(F.struct(F.col("t"), F.col("count")),
                     F.struct(-F.col("count"), F.col("t"))).alias("w"))
        t = t.select(F.lit(c).alias("column_name"), F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
                     .alias("n"),
                     *[F.lit(None).cast("double").alias(k) for k in
                       ["mean", "std", "min", "q25", "q50", "q75", "max"]],
                     F.col("n_unique").cast("bigint").alias("n_unique"), F.col("w.t").alias("top"),
                     F.col("w.count").cast("bigint").alias("top_freq"))
        out = out.unionByName(t)
    return out


def null_and_cardinality_audit(frame: DataFrame) -> DataFrame:
    cols = frame.columns
    aggs = [F.count(F.lit(1)).alias("__n")]
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"{c}__distinct"))
    wide = frame.agg(*aggs)
    stack = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("__n").alias("n_rows"),
                 F.col(f"{c}__null").alias("n_null"), F.col(f"{c}__distinct").alias("n_distinct"))
        for c in cols]))
    return wide.select(stack)
