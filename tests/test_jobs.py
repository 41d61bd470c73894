"""Jobs on the landed test tables, compared with brute-force Python versions."""

import datetime as dt
import json
import os
import re
import zoneinfo

import pyarrow.parquet as pq
import pytest

from punctual.plans import analysis, transit, weather

TZ = zoneinfo.ZoneInfo("Europe/Stockholm")


def _rows(path, name):
    return pq.read_table(os.path.join(path, f"{name}.parquet")).to_pylist()


def _trim(s):
    return None if s is None else re.sub(r"^\s+|\s+$", "", s)


def brute_current_trips(path):
    trips, routes = {}, {}
    for r in _rows(path, "gtfs_trips"):
        k = _trim(r["trip_id"])
        if not k:
            continue
        key = (r["service_date"], k)
        if key not in trips or trips[key]["row_key"] < r["row_key"]:
            trips[key] = r
    for r in _rows(path, "gtfs_routes"):
        k = _trim(r["route_id"])
        if not k:
            continue
        key = (r["service_date"], k)
        if key not in routes or routes[key]["row_key"] < r["row_key"]:
            routes[key] = r
    out = {}
    for (d, tid), r in trips.items():
        route = routes.get((d, _trim(r["route_id"])))
        out[(d, tid)] = (r["direction_id"], route["route_short_name"] if route else None)
    return out


def brute_line_departures(path, line="541"):
    trips = brute_current_trips(path)
    seen, out = set(), {}
    for e in _rows(path, "feed_entities"):
        key = (e["snapshot_file"], e["entity_pos"])
        if key in seen or e["trip_update"] is None:
            continue
        seen.add(key)
        tu = e["trip_update"]
        sd = tu["trip"]["start_date"]
        if sd:
            d = dt.datetime.strptime(sd, "%Y%m%d").date()
        else:
            d = dt.datetime.fromtimestamp(e["header_timestamp"], TZ).date()
        t = trips.get((d, _trim(tu["trip"]["trip_id"])))
        if t is None or t[1] != line:
            continue
        ts = tu["timestamp"]
        rounded = None if not ts else (ts + 1800) - (ts + 1800) % 3600
        for i, s in enumerate(tu["stop_time_update"] or []):
            if s["departure"] is None:
                continue
            dep = s["departure"]["delay"] if s["departure"]["delay"] is not None else 0
            arr = None if s["arrival"] is None else (s["arrival"]["delay"] or 0)
            out[key + (i,)] = (d, s["stop_sequence"], arr, dep, rounded)
    return out


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_line_delay_observations_match_brute_force(spark, data_root, which):
    path = os.path.join(data_root, which)
    want = brute_line_departures(path)
    got = analysis.line_delay_observations(spark, path).collect()
    got_map = {(r.snapshot_file, r.entity_pos, r.stop_index):
               (r.service_date, r.stop_sequence, r.arrival_delay, r.departure_delay,
                None if r.timestamp_rounded is None
                else int(r.timestamp_rounded.replace(tzinfo=dt.timezone.utc).timestamp()))
               for r in got}
    assert len(got) == len(got_map)
    assert got_map == want


def test_flagship_consistent_with_observations(spark, small_dir):
    obs = analysis.line_delay_observations(spark, small_dir).where(
        "departure_delay is not null and weather_code is not null").collect()
    flag = {r.weather_class: r for r in analysis.line_delay_by_weather(spark, small_dir).collect()}
    assert sum(r.n_rows for r in flag.values()) == len(obs)
    snow = [r.departure_delay for r in obs if r.weather_code in (71, 73, 75)]
    if snow:
        assert abs(flag["snow"].mean_delay_s - sum(snow) / len(snow)) < 1e-9


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_current_static_trips_match_brute_force(spark, data_root, which):
    path = os.path.join(data_root, which)
    want = brute_current_trips(path)
    got = {(r.service_date, r.trip_id): r for r in transit.current_static_trips(spark, path).collect()}
    assert set(got) == set(want)
    for k, (direction, line) in want.items():
        assert got[k].route_short_name == line
        d = (direction or "").strip()
        assert got[k].direction_id == (int(d) if re.fullmatch(r"[+-]?\d+", d) else None)


def brute_validate(body):
    try:
        v = json.loads(body)
    except Exception:
        return "malformed", None
    if not isinstance(v, dict):
        return "malformed", None
    vals = {}
    for f in ["direction_id", "month", "day", "hour", "day_of_week"]:
        x = v.get(f)
        if x is None:
            return f"missing:{f}", None
        if isinstance(x, bool):
            return f"invalid:{f}", None
        if isinstance(x, int) or (isinstance(x, float) and x == int(x)):
            vals[f] = int(x)
        elif isinstance(x, str) and re.fullmatch(r"[+-]?[0-9]+", x):
            vals[f] = int(x)
        else:
            return f"invalid:{f}", None
        if not -2**31 <= vals[f] < 2**31:
            return f"invalid:{f}", None
    bus = v.get("bus_nbr")
    if bus is not None and not isinstance(bus, str):
        return "invalid:bus_nbr", None
    vals["bus_nbr"] = "541" if bus is None else bus
    st = v.get("stop_sequence")
    if st is None:
        vals["stop_sequence"] = 1
    elif not isinstance(st, bool) and (isinstance(st, int) or (isinstance(st, float) and st == int(st))):
        vals["stop_sequence"] = int(st)
    elif isinstance(st, str) and re.fullmatch(r"[+-]?[0-9]+", st):
        vals["stop_sequence"] = int(st)
    else:
        return "invalid:stop_sequence", None
    return None, vals


def test_weather_archive_etl_ids_flags_and_rerun(spark, small_dir, scratch):
    target = os.path.join(scratch, "wx")
    a = weather.weather_archive_etl(spark, small_dir, target=target)
    rows = a.collect()
    assert a.columns[1] == "observation_uuid"
    assert len({r.timestamp_rounded for r in rows}) == len(rows)
    assert len({r.observation_uuid for r in rows}) == len(rows)
    assert all(len(r.observation_uuid) == 36 for r in rows)
    again = {r.timestamp_rounded: r.observation_uuid
             for r in weather.weather_archive_etl(spark, small_dir, target=target).collect()}
    assert all(again[r.timestamp_rounded] == r.observation_uuid for r in rows)
    for r in rows[:500]:
        local = r.timestamp_rounded.replace(tzinfo=dt.timezone.utc).astimezone(TZ)
        assert r.day_of_week == local.weekday()
        assert r.est_weekend == int(local.weekday() >= 5)
        t, c = r.temperature_2m, r.weather_code
        assert r.risque_gel_neige == int(t is not None and c in (71, 73, 75) and t <= 0)


def test_weather_rejects_unequal_documents(spark, small_dir):
    rej = weather.weather_document_rejects(spark, small_dir).collect()
    assert all(r.reject_reason.endswith("lengths_differ") for r in rej)


def test_drift_without_baseline_fails(spark, scratch):
    from punctual.plans.monitoring import load_baseline
    with pytest.raises(FileNotFoundError):
        load_baseline(spark, os.path.join(scratch, "nowhere"))
