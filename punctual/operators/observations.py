"""Stop delays of chosen lines, joined to the weather of their rounded hour.

Plan shape: the current trips of the lines are tiny after the line filter, so
AQE broadcasts them into the feed scan; the entity de-duplication shuffles
only the entities that survive that semi-join; the hourly weather table is
bounded by the time span covered and joins on ``timestamp_rounded``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.operators.feed import ENTITY_KEY, distinct_entities, stop_delay_rows, trip_updates
from punctual.operators.static_lookup import line_trips

ROW_KEY = ["snapshot_file", "entity_pos", "stop_index"]

OBSERVATION_COLUMNS = [
    "snapshot_file", "entity_pos", "stop_index", "service_date", "trip_id", "direction_id",
    "stop_sequence", "arrival_delay", "departure_delay", "timestamp_rounded", "hour",
    "weather_code", "temperature_2m", "precipitation", "snowfall", "wind_speed_10m",
    "cloud_cover", "soleil_leve", "day_of_week", "est_weekend", "est_jour_ferie",
    "vacances_scolaires",
]


def line_entities(entities: DataFrame, static_trips: DataFrame, lines: list[str] | None,
                  service_date: F.Column | None = None) -> DataFrame:
    """Trip updates of current trips of ``lines`` (all matched trips when ``lines`` is None)."""
    tu = trip_updates(entities, service_date)
    trips = static_trips if lines is None else line_trips(static_trips, lines)
    trips = trips.select("service_date", "trip_id", "direction_id", "route_short_name")
    return distinct_entities(tu.join(trips, ["service_date", "trip_id"], "inner"))


def candidate_stop_rows(entities: DataFrame, static_trips: DataFrame,
                        lines: list[str] | None, service_date: F.Column | None = None) -> DataFrame:
    """One row per stop update of the lines' entities, before any sampling."""
    kept = line_entities(entities, static_trips, lines, service_date)
    return stop_delay_rows(kept, ENTITY_KEY + ["header_timestamp", "service_date",
                                              "route_short_name", "trip_id", "direction_id"])


def departures_with_weather(entities: DataFrame, static_trips: DataFrame, weather: DataFrame,
                            lines: list[str] | None) -> DataFrame:
    """Stop rows whose departure event is present, with the weather row of their hour."""
    rows = candidate_stop_rows(entities, static_trips, lines).where("has_departure")
    return rows.join(weather, "timestamp_rounded", "left")
