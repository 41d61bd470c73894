"""Static GTFS tables (routes, trips, stops, shapes) from CSV folders or zip files.

Every column is read as text, as the feed publishes it; casts happen in the
operators. Each row gets ``service_date`` and a ``row_key`` that grows with
the line number within its file, so "the later line wins" rules keep working.
Spark splits the CSV files of a folder; a zip is read in one task, record by record.
"""

from __future__ import annotations

import csv
import io
import itertools
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.session import ship_package

STATIC_TABLES = ("routes", "trips", "stops", "shapes")
REQUIRED_TABLES = ("routes", "trips")
# Fields of the four tables that are read.
STATIC_FIELDS = ["route_id", "agency_id", "route_short_name", "route_long_name", "route_type", "route_desc",
                 "service_id", "trip_id", "trip_headsign", "direction_id", "shape_id",
                 "stop_id", "stop_name", "stop_lat", "stop_lon", "location_type", "parent_station", "platform_code",
                 "shape_pt_lat", "shape_pt_lon", "shape_pt_sequence", "shape_dist_traveled"]
BATCH_RECORDS = 5000


def read_static_folder(spark: SparkSession, folder: str, table: str, service_date: str) -> DataFrame:
    """One static table of a day from ``<folder>/<table>.txt`` (UTF-8 CSV with a header)."""
    df = (spark.read.option("header", True).option("escape", '"').option("encoding", "UTF-8")
          .option("inferSchema", False).csv(f"{folder.rstrip('/')}/{table}.txt"))
    return _keyed(df, service_date)


def _keyed(df: DataFrame, service_date) -> DataFrame:
    date_col = F.to_date(F.lit(service_date)) if isinstance(service_date, str) else service_date
    return df.select(date_col.alias("service_date"),
                     F.monotonically_increasing_id().alias("row_key"), *df.columns)


def _records(archive: zipfile.ZipFile, table: str) -> Iterator[dict]:
    """Records of one CSV member by field name; blank lines are none, and fields that a record lacks are absent."""
    with io.TextIOWrapper(archive.open(f"{table}.txt"), "utf-8-sig", newline="") as text:
        lines = csv.reader(text)
        header = next(lines, [])
        for position, fields in enumerate(line for line in lines if line):
            yield {"table_name": table, "row_pos": position} | dict(zip(header, fields))


def _archive_records(content: bytes) -> Iterator[dict]:
    """Records of all tables of a zip, or one row with its error."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        tables = [t for t in STATIC_TABLES if f"{t}.txt" in archive.namelist()]
        for table in tables:  # read once without keeping anything: a faulty archive gives no records
            for _ in _records(archive, table):
                pass
    except Exception:
        yield {"error": "unreadable"}
        return
    for table in REQUIRED_TABLES:
        if table not in tables:
            yield {"error": f"missing:{table}.txt"}
            return
    for table in tables:
        yield from _records(archive, table)


def _zip_batches(batches):
    csv.field_size_limit(2**31 - 1)
    schema = pa.schema([("path", pa.string()), ("table_name", pa.string()), ("row_pos", pa.int32()), ("error", pa.string())]
                       + [(f, pa.string()) for f in STATIC_FIELDS])
    rows = ({"path": path.as_py()} | record for b in batches for path, content in zip(*b.columns)
            for record in _archive_records(content.as_py() or b""))
    while chunk := list(itertools.islice(rows, BATCH_RECORDS)):
        yield pa.RecordBatch.from_pylist(chunk, schema=schema)


def read_static_zips(zips: DataFrame) -> DataFrame:
    """Records of the routes, trips, stops and shapes in static zips given as (path, content) rows.

    Each record holds its table's name, its position there and its fields as written. A zip that cannot be read,
    or lacks its routes or trips, gives one row with an ``error`` instead, never a failed job.
    """
    ship_package(zips.sparkSession)
    schema = "path string, table_name string, row_pos int, error string, " + ", ".join(f"{f} string" for f in STATIC_FIELDS)
    return zips.select("path", "content").mapInArrow(_zip_batches, schema)
