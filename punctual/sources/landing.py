"""Landing raw records as UTF-8 JSON by dataset and service date, and replaying them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Explicit schema of a landed stop record; partition columns come from the folder names.
RECORD_SCHEMA = T.StructType([
    T.StructField("snapshot_file", T.StringType()),
    T.StructField("entity_pos", T.IntegerType()),
    T.StructField("stop_index", T.IntegerType()),
    T.StructField("route_short_name", T.StringType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("direction_id", T.IntegerType()),
    T.StructField("stop_sequence", T.IntegerType()),
    T.StructField("arrival_delay", T.IntegerType()),
    T.StructField("departure_delay", T.IntegerType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("service_date", T.DateType()),
])


def land_records(candidates: DataFrame, target: str, dataset: str) -> None:
    """Write raw records (trip-update timestamp kept, 0 included) as JSON lines."""
    rec = candidates.select(
        *[F.col(f.name) for f in RECORD_SCHEMA.fields if f.name not in ("timestamp", "dataset")
          and f.name != "service_date"],
        F.col("trip_timestamp").alias("timestamp"), F.lit(dataset).alias("dataset"), "service_date")
    (rec.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("encoding", "UTF-8").option("ignoreNullFields", "false")
     .partitionBy("dataset", "service_date").json(target))


def read_landed(spark: SparkSession, target: str, dataset: str) -> DataFrame:
    """Read landed records back with the explicit schema."""
    return (spark.read.schema(RECORD_SCHEMA).option("encoding", "UTF-8").json(target)
            .where(F.col("dataset") == dataset))
