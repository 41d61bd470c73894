"""Trip-update feed entities: de-duplication, service dates and flattening."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.functions.keys import nonempty, trim_key
from punctual.functions.timecols import (floor_to_hour, local_date_of_epoch, round_to_hour,
                                         valid_epoch, yyyymmdd_date)

ENTITY_KEY = ["snapshot_file", "entity_pos"]


def distinct_entities(entities: DataFrame) -> DataFrame:
    """Landed rows repeated in (snapshot_file, entity_pos) are copies; keep one."""
    return entities.dropDuplicates(ENTITY_KEY)


def trip_updates(entities: DataFrame, service_date: F.Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Entities that carry a trip update, with the trip fields lifted to the top.

    service_date is the trip's start_date when set, else the local date of the
    snapshot header (or the given column, such as an archive's date); trip_id
    is trimmed for the static joins. ``keep`` names further columns to carry along.
    """
    tu = entities.where(F.col("trip_update").isNotNull())
    if service_date is None:
        service_date = F.coalesce(yyyymmdd_date("trip_update.trip.start_date"),
                                  local_date_of_epoch("header_timestamp"))
    return tu.select(
        *ENTITY_KEY, *keep, "header_timestamp", "entity_id",
        service_date.alias("service_date"),
        trim_key("trip_update.trip.trip_id").alias("trip_id"),
        F.col("trip_update.trip.trip_id").alias("feed_trip_id"),
        F.col("trip_update.trip.route_id").alias("feed_route_id"),
        F.col("trip_update.trip.schedule_relationship").alias("trip_relationship"),
        F.col("trip_update.trip.direction_id").alias("feed_direction_id"),
        nonempty("trip_update.trip.start_date").alias("start_date"),
        F.col("trip_update.trip.start_date").alias("raw_start_date"),
        F.col("trip_update.vehicle.id").alias("vehicle_id"),
        F.col("trip_update.timestamp").alias("trip_timestamp"),
        F.col("trip_update.stop_time_update").alias("stop_time_update"),
        F.greatest(F.size("trip_update.stop_time_update"), F.lit(0)).alias("n_stop_updates"),
    )


def event_delay(event: str) -> F.Column:
    """The event's delay, 0 when the event is present without one, NULL when absent."""
    return F.when(F.col(event).isNotNull(), F.coalesce(F.col(f"{event}.delay"), F.lit(0)))


def explode_stops(tu: DataFrame, keep: list[str]) -> DataFrame:
    """One row per stop update with its 0-based position ``stop_index``."""
    return tu.select(*keep, F.posexplode("stop_time_update").alias("stop_index", "stu"))


def stop_delay_rows(tu: DataFrame, keep: list[str]) -> DataFrame:
    """Stop rows with delays and the rounded hour, as staged for analysis."""
    rows = explode_stops(tu, keep + ["trip_timestamp"])
    return rows.select(
        *keep, "stop_index",
        F.col("stu.stop_sequence").alias("stop_sequence"),
        event_delay("stu.arrival").alias("arrival_delay"),
        event_delay("stu.departure").alias("departure_delay"),
        F.col("stu.departure").isNotNull().alias("has_departure"),
        "trip_timestamp",
        round_to_hour("trip_timestamp").alias("timestamp_rounded"),
    ).withColumn("hour", F.hour("timestamp_rounded"))


def last_reports(updates: DataFrame) -> DataFrame:
    """One row per visit (service_date, trip_id, stop_sequence) of archived trip updates, as last reported.

    The largest header timestamp wins, then the largest path, member and position. ``n_snapshots`` counts the
    members that report the visit. Stop updates without a trip id or a stop sequence name no visit and are left out.
    """
    stops = explode_stops(updates.where(F.col("trip_id") != ""),
                          ["service_date", "trip_id", "header_timestamp", "path", *ENTITY_KEY])
    rows = stops.where(F.col("stu.stop_sequence").isNotNull()).select(
        "service_date", "trip_id", F.col("stu.stop_sequence").alias("stop_sequence"), "path", "snapshot_file",
        F.struct("header_timestamp", "path", *ENTITY_KEY, "stop_index").alias("report"),
        F.struct(F.col("stu.stop_id").alias("stop_id"), event_delay("stu.arrival").alias("arrival_delay"),
                 event_delay("stu.departure").alias("departure_delay"),
                 F.timestamp_seconds("header_timestamp").alias("last_reported_at")).alias("value"))
    # First within each member, so that the counted members need no distinct pass of their own.
    visit = ["service_date", "trip_id", "stop_sequence"]
    last = F.max_by("value", "report").alias("value")
    return (rows.groupBy(*visit, "path", "snapshot_file").agg(last, F.max("report").alias("report"))
            .groupBy(*visit).agg(last, F.count(F.lit(1)).alias("n_snapshots"))
            .select(*visit, "value.*", "n_snapshots"))


def backfill_route(tu: DataFrame, static_trips: DataFrame) -> DataFrame:
    """Add ``route_id``: the feed's trimmed one, or the current trip's where that is NULL or empty."""
    st = static_trips.select("service_date", "trip_id", F.col("route_id").alias("static_route_id"))
    return tu.join(st, ["service_date", "trip_id"], "left").withColumn(
        "route_id", F.coalesce(nonempty(trim_key("feed_route_id")), F.col("static_route_id")))


def wide_stop_rows(routed: DataFrame) -> DataFrame:
    """Wide stop-update rows of trip updates that carry their route, line name and route type."""
    rows = explode_stops(routed, ENTITY_KEY + ["service_date", "entity_id", "trip_id", "route_id", "route_short_name",
                                              "route_type", "raw_start_date", "vehicle_id", "trip_timestamp"])
    return rows.select(
        *ENTITY_KEY, "stop_index", "service_date", "entity_id", "trip_id", "route_id", "route_short_name", "route_type",
        F.col("raw_start_date").alias("start_date"), "vehicle_id",
        F.col("stu.stop_sequence").alias("stop_sequence"),
        F.col("stu.stop_id").alias("stop_id"),
        event_delay("stu.arrival").alias("arrival_delay"),
        F.col("stu.arrival.time").alias("arrival_time"),
        F.col("stu.arrival.uncertainty").alias("arrival_uncertainty"),
        event_delay("stu.departure").alias("departure_delay"),
        F.col("stu.departure.time").alias("departure_time"),
        F.col("stu.departure.uncertainty").alias("departure_uncertainty"),
        F.col("stu.schedule_relationship").alias("schedule_relationship"),
        valid_epoch("trip_timestamp").alias("feed_timestamp"),
        floor_to_hour("trip_timestamp").alias("hour_start"),
    )


def union_batches(batches: dict[str, DataFrame]) -> DataFrame:
    """Concatenate landed batches (duplicates kept), tagging each row with its batch name;
    columns missing from a batch become NULL."""
    out = None
    for name, df in batches.items():
        tagged = df.withColumn("source", F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out
