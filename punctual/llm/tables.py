"""Reading the corpus tables, and the folds that keep some rows from training."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punctual.llm.textbytes import squeeze
from punctual.session import ship_package


# Texts can be long: small batches keep the memory of Python workers low.
BATCH_ROWS = 1000


def ready(spark: SparkSession) -> SparkSession:
    """Let Python workers import this package, and hand them texts in small batches."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark


def squeezed(table: DataFrame, keep: tuple[str, ...], data: str) -> DataFrame:
    """The columns ``keep`` and, compressed, the text or binary column ``data``: fewer bytes to shuffle."""
    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), squeeze(batch.column(data))], [*keep, data])

    return table.select(*keep, data).mapInArrow(run, with_columns_of(table, keep, f"`{data}` binary"))


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one corpus table ``<base_dir>/<name>.parquet``."""
    return ready(spark).read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def with_columns_of(table: DataFrame, keep: tuple[str, ...], added: str) -> T.StructType:
    """A schema of the columns ``keep`` of a table, then those of the DDL text ``added``."""
    return T.StructType([*(T.StructField(c, table.schema[c].dataType) for c in keep), *T.StructType.fromDDL(added).fields])


def fold(key: str | Column, folds: int = 5) -> Column:
    """A repeatable fold number of a row, from the checksum of its key as text."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(key.cast("string").cast("binary")) % folds


def bounded_sample(labels: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` of the labelled keys, chosen by hash; all of them if there are fewer."""
    total = labels.count()
    if total <= rows:
        return labels
    span = 1 << 30
    return labels.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(span)) < int(span * rows / total))
