"""Streaming transit jobs over landed feed entities and raw archives.

An entity that is delivered again changes nothing, however late it comes: every batch is compared with what the
stored table holds for the batch's own service dates. The streams keep no state in memory, so they can run for
years, and files may be read in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.config import DEFAULT_LINE
from punctual.functions.keys import nonempty, trim_key
from punctual.functions.timecols import round_to_hour
from punctual.operators import transit_etl as T
from punctual.operators.feed import ENTITY_KEY, event_delay, stop_delay_rows, trip_updates
from punctual.operators.observations import candidate_stop_rows
from punctual.operators.static_lookup import line_trips
from punctual.plans.frames import static_trips
from punctual.session import dataset_dir
from punctual.sources.archives import archive_date, decode_members, scan_archive_members
from punctual.streaming.common import run_until_caught_up, stream_table
from punctual.versions import add_to_version, last_commit, read_version, write_version

STREAM_COLUMNS = ["snapshot_file", "entity_pos", "stop_index", "service_date", "trip_id",
                  "direction_id", "stop_sequence", "arrival_delay", "departure_delay",
                  "timestamp_rounded", "hour"]


def _new_entities(entities: DataFrame, trips: DataFrame, table: str) -> DataFrame:
    """The batch's trip updates of ``trips``, each once, without those that the table has from earlier batches."""
    spark = entities.sparkSession
    fresh = trip_updates(entities).join(trips, ["service_date", "trip_id"], "inner").dropDuplicates(ENTITY_KEY)
    if last_commit(spark, table) is None:
        return fresh
    dates = [r[0] for r in fresh.select("service_date").distinct().collect()]
    known = read_version(spark, table).where(F.col("service_date").isin(dates)).select(*ENTITY_KEY).distinct()
    return fresh.join(known, ENTITY_KEY, "left_anti")


def _line_trips(spark: SparkSession, base_dir: str, lines: list[str] | None) -> DataFrame:
    trips = static_trips(spark, base_dir)
    trips = trips if lines is None else line_trips(trips, lines)
    return trips.where(F.col("route_short_name").isNotNull()).select("service_date", "trip_id", "direction_id", "route_short_name")


def _run_batches(spark, base_dir, max_files_per_trigger, checkpoint, write_batch) -> None:
    entities = stream_table(spark, base_dir, "feed_entities", max_files_per_trigger)
    run_until_caught_up(entities.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint))


def stream_line_delays(spark: SparkSession, base_dir: str, lines=None,
                       max_files_per_trigger: int | None = None, target: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Stage the lines' stop rows as snapshots land; each stop row is written exactly once."""
    lines = [DEFAULT_LINE] if lines is None else list(lines)
    root = dataset_dir(spark, base_dir, "streams", "line_delays", "_".join(lines))
    target = target or f"{root}/table"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        kept = _new_entities(batch, _line_trips(spark, base_dir, lines), target)
        rows = stop_delay_rows(kept, ENTITY_KEY + ["service_date", "trip_id", "direction_id"])
        add_to_version(rows.select(*STREAM_COLUMNS), target, "service_date")

    _run_batches(spark, base_dir, max_files_per_trigger, checkpoint or f"{root}/checkpoint", write_batch)
    return read_version(spark, target)


def stream_hourly_line_delays(spark: SparkSession, base_dir: str,
                              max_files_per_trigger: int | None = None, target: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """Per line and rounded hour: departures, late departures and mean delay, kept up to date.

    One narrow row per entity is stored by service date. The totals of the dates that a batch touches are then
    counted anew, so a batch that stopped half-way is made good by its next attempt.
    """
    root = target or dataset_dir(spark, base_dir, "streams", "hourly_line_delays")
    parts, totals = f"{root}/entities", f"{root}/hours"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        trips = _line_trips(spark, base_dir, None)
        rows = stop_delay_rows(_new_entities(batch, trips, parts), [*ENTITY_KEY, "service_date", "route_short_name"])
        rows = rows.where("departure_delay is not null and timestamp_rounded is not null")
        add_to_version(rows.groupBy(*ENTITY_KEY, "service_date", "route_short_name", "timestamp_rounded").agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("departure_delay") > 0).alias("n_late"),
            F.sum(F.col("departure_delay").cast("long")).alias("sum_delay")), parts, "service_date")
        dates = trip_updates(batch).select("service_date").distinct()
        touched = read_version(spark, parts).where(F.col("service_date").isin([r[0] for r in dates.collect()]))
        write_version(_hour_sums(touched, "service_date"), totals, "service_date", processed=dates)

    _run_batches(spark, base_dir, max_files_per_trigger, checkpoint or f"{root}/checkpoint", write_batch)
    sums = _hour_sums(read_version(spark, totals))
    return sums.select("route_short_name", "timestamp_rounded", "n_rows", "n_late", (F.col("sum_delay") / F.col("n_rows")).alias("mean_delay_s"))


def _hour_sums(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys, "route_short_name", "timestamp_rounded").agg(*(F.sum(c).alias(c) for c in ("n_rows", "n_late", "sum_delay")))


def transit_live_snapshot(spark: SparkSession, base_dir: str, lines=None, k: int = 3, seed: int = 42,
                          max_files_per_trigger: int | None = None, target: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Live table of the newest snapshot's staged stop delays, replaced as newer snapshots land.

    The newest snapshot's entities and the table made from them are two versioned tables. A batch first commits
    the entities, if they are new, then the table; stopped anywhere, it leaves the previous table in place, and
    its next attempt goes on from what is committed. Late snapshots with older headers change nothing.
    """
    lines = [DEFAULT_LINE] if lines is None else list(lines)
    root = target or dataset_dir(spark, base_dir, "streams", "live_snapshot", "_".join(lines))
    checkpoint = checkpoint or dataset_dir(spark, base_dir, "streams", "live_snapshot_checkpoint",
                                           "_".join(lines))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        newest = batch.agg(F.max("header_timestamp")).first()[0]
        held = last_commit(spark, f"{root}/entities")
        if newest is not None and (held is None or newest >= held.note["header_timestamp"]):
            snap = batch.where(F.col("header_timestamp") == newest)
            if held is not None and newest == held.note["header_timestamp"]:
                snap = read_version(spark, f"{root}/entities").unionByName(snap)
            held = write_version(snap.dropDuplicates(ENTITY_KEY), f"{root}/entities", note={"header_timestamp": newest})
        made = last_commit(spark, f"{root}/table")
        if held is None or (made is not None and made.note["entities"] == held.number):
            return
        rows = candidate_stop_rows(read_version(spark, f"{root}/entities"), static_trips(spark, base_dir), lines)
        write_version(T.cap_stop_rows(rows, k, seed).select(*T.STAGED_COLUMNS), f"{root}/table", note={"entities": held.number})

    _run_batches(spark, base_dir, max_files_per_trigger, checkpoint, write_batch)
    return live_table(spark, root)


def live_table(spark: SparkSession, root: str) -> DataFrame:
    """The live table as last committed; empty before the first snapshot."""
    if last_commit(spark, f"{root}/table") is None:
        schema = ("service_date date, route_short_name string, trip_id string, direction_id int, "
                  "stop_sequence int, arrival_delay int, departure_delay int, "
                  "timestamp_rounded timestamp, hour int")
        return spark.createDataFrame([], schema)
    return read_version(spark, f"{root}/table")


SNAPSHOT_COLUMNS = ["path", "member", "entity_pos", "stop_index", "service_date", "trip_id", "route_short_name", "direction_id",
                    "stop_sequence", "arrival_delay", "departure_delay", "timestamp_rounded", "error_kind"]


def archived_stop_updates(archives: DataFrame, trips: DataFrame) -> DataFrame:
    """Stop updates of raw archives with their public line, and one row with ``error_kind`` for each unreadable part.

    Works on a table or a stream of archives. ``trips`` are the current trips by service date.
    """
    decoded = decode_members(scan_archive_members(archives))
    tu = F.col("trip_update")
    # An error row has no stop updates; the outer explode keeps it, and the filter drops trips and members without any.
    rows = decoded.select("path", "member", "entity_pos", "error_kind", F.when(F.col("error_kind").isNull(), archive_date()).alias("service_date"),
                          nonempty(trim_key(tu["trip"]["trip_id"])).alias("trip_id"),
                          round_to_hour(tu["timestamp"]).alias("timestamp_rounded"),
                          F.posexplode_outer(tu["stop_time_update"]).alias("stop_index", "stu"))
    rows = rows.where("stop_index is not null or error_kind is not null")
    lines = trips.select("service_date", "trip_id", "route_short_name", "direction_id")
    return rows.join(lines, ["service_date", "trip_id"], "left").select(
        *SNAPSHOT_COLUMNS[:8], F.col("stu.stop_sequence").alias("stop_sequence"), event_delay("stu.arrival").alias("arrival_delay"),
        event_delay("stu.departure").alias("departure_delay"), "timestamp_rounded", "error_kind")


def stream_raw_snapshots(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None,
                         target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Decode raw feed archives as they land; every stop update gets its public line.

    Damaged archives and members become rows with their error class, so they can be fetched again, and never stop
    the stream. The sink writes each landed file's rows exactly once, also after a restart.
    """
    root = dataset_dir(spark, base_dir, "streams", "raw_snapshots")
    target, checkpoint = target or f"{root}/table", checkpoint or f"{root}/checkpoint"
    archives = stream_table(spark, base_dir, "feed_archives", max_files_per_trigger)
    rows = archived_stop_updates(archives, static_trips(spark, base_dir))
    run_until_caught_up(rows.writeStream.format("parquet").outputMode("append").option("path", target)
                        .option("checkpointLocation", checkpoint))
    return spark.read.schema(rows.schema).parquet(target)
