"""Request enrichment and weather coverage against brute-force Python versions."""

import datetime as dt
import os
import zoneinfo

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from punctual.plans import weather
from punctual.sources.weather_docs import conform_documents

TZ = zoneinfo.ZoneInfo("Europe/Stockholm")
MEASURES = ["temperature_2m", "precipitation", "rain", "snowfall", "weather_code", "cloud_cover",
            "wind_speed_10m", "wind_gusts_10m", "wind_direction_10m", "dew_point_2m",
            "shortwave_radiation", "uv_index"]


def _easter(y):
    a, b, c = y % 19, y // 100, y % 100
    d, e = divmod(b, 4)
    g = (8 * b + 13) // 25
    h = (19 * a + b - d - g + 15) % 30
    i, k = divmod(c, 4)
    l_ = (2 * e + 2 * i - h - k + 32) % 7
    m = (a + 11 * h + 19 * l_) // 433
    month = (h + l_ - 7 * m + 90) // 25
    day = (h + l_ - 7 * m + 33 * month + 19) % 32
    return dt.date(y, month, day)


def _holiday(d):
    off = (d - _easter(d.year)).days
    md = (d.month, d.day)
    return int(md in {(1, 1), (1, 6), (5, 1), (12, 24), (12, 25), (12, 26), (12, 31)}
               or (md == (6, 6) and d.year >= 2005) or off in (-2, 0, 1, 39, 49)
               or (d.month == 6 and 19 <= d.day <= 25 and d.weekday() == 4)
               or (d.month == 6 and 20 <= d.day <= 26 and d.weekday() == 5)
               or ((md == (10, 31) or (d.month == 11 and d.day <= 6)) and d.weekday() == 5)
               or d.weekday() == 6)


def _school(d):
    w = d.isocalendar()[1]
    return int(w in (9, 15, 44) or 24 <= w <= 33 or (d.month == 12 and d.day >= 21)
               or (d.month == 1 and d.day <= 8))


def _docs(path):
    seen, out = set(), []
    for r in pq.read_table(os.path.join(path, "weather_payloads.parquet")).to_pylist():
        if r["payload_id"] in seen:
            continue
        seen.add(r["payload_id"])
        h, d = r["hourly"], r["daily"]
        n = len(h["time"] or [])
        if any(len(h[c] or []) != n for c in MEASURES) or any(
                len(d[c] or []) != len(d["time"] or []) for c in ("sunrise", "sunset")):
            continue
        out.append(r)
    return out


def brute_enrich(path, validated):
    docs = _docs(path)
    out = {}
    for v in validated:
        if v.status != "accepted":
            out[v.request_id] = (v.reason, None)
            continue
        as_of = v.received_at.replace(tzinfo=dt.timezone.utc).astimezone(TZ).replace(tzinfo=None)
        try:
            target = dt.datetime(as_of.year, v.month, v.day, v.hour)
        except ValueError:
            out[v.request_id] = ("bad_date", None)
            continue
        source = "archive" if target < as_of - dt.timedelta(days=2) else "forecast"
        label = target.strftime("%Y-%m-%dT%H:%M")
        best = None
        for doc in docs:
            if doc["endpoint"] != source or doc["fetched_at"] > v.received_at.replace(tzinfo=dt.timezone.utc):
                continue
            if label in doc["hourly"]["time"]:
                key = (doc["fetched_at"], doc["payload_id"])
                if best is None or key > best[0]:
                    best = (key, doc)
        if best is None:
            out[v.request_id] = ("weather_missing", None)
            continue
        doc = best[1]
        i = doc["hourly"]["time"].index(label)
        vals = {c: doc["hourly"][c][i] for c in MEASURES}
        if vals["temperature_2m"] is None or vals["weather_code"] is None:
            out[v.request_id] = ("weather_missing", None)
            continue
        days = doc["daily"]["time"]
        sun = 0
        if target.date().isoformat() in days:
            j = days.index(target.date().isoformat())
            rise, set_ = doc["daily"]["sunrise"][j], doc["daily"]["sunset"][j]
            if rise and set_:
                fmt = "%Y-%m-%dT%H:%M"
                sun = int(dt.datetime.strptime(rise, fmt) <= target <= dt.datetime.strptime(set_, fmt))
        t, c = vals["temperature_2m"], vals["weather_code"]
        feats = dict(vals, weather_source=source, soleil_leve=sun,
                     est_weekend=int(v.day_of_week in (5, 6)), est_jour_ferie=_holiday(target.date()),
                     vacances_scolaires=_school(target.date()),
                     risque_gel_pluie=int(t <= 0 and c in (61, 63, 65)),
                     risque_gel_neige=int(t <= 0 and c in (71, 73, 75)),
                     neige_fondue=int(t > 0 and c in (71, 73, 75)))
        out[v.request_id] = (None, feats)
    return out


def test_weather_window_coverage_brute_force(spark, small_dir):
    got = {r.payload_id: r for r in weather.weather_window_coverage(spark, small_dir).collect()}
    seen = set()
    for doc in pq.read_table(os.path.join(small_dir, "weather_payloads.parquet")).to_pylist():
        if doc["payload_id"] in seen:
            continue
        seen.add(doc["payload_id"])
        fetch = doc["fetched_at"].astimezone(TZ).date()
        if doc["endpoint"] == "archive":
            start, end = dt.date(2024, 1, 1), fetch - dt.timedelta(days=1)
        else:
            start, end = fetch, fetch + dt.timedelta(days=7)
        days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
        expected = {f"{d.isoformat()}T{h:02d}:00" for d in days for h in range(24)}
        times = doc["hourly"]["time"] or []
        temps = doc["hourly"]["temperature_2m"] or []

        def inside(label):
            try:
                return start <= dt.datetime.strptime(label, "%Y-%m-%dT%H:%M").date() <= end
            except (TypeError, ValueError):
                return False
        r = got[doc["payload_id"]]
        assert r.n_expected == len(expected)
        assert r.n_missing == len(expected - set(times))
        assert r.n_outside == sum(1 for t in times if not inside(t))
        assert r.n_null_temperature == sum(1 for i, t in enumerate(times) if inside(t)
                                           and (i >= len(temps) or temps[i] is None))
        assert r.lengths_equal == all(len(doc["hourly"][c] or []) == len(times) for c in MEASURES)
    assert len(got) == len(seen)


def test_forecast_freshest_document_wins(spark, small_dir):
    rows = {r.timestamp_rounded: r for r in weather.weather_hours_frame(spark, small_dir, "forecast").collect()}
    docs = [d for d in _docs(small_dir) if d["endpoint"] == "forecast"]
    best = {}
    for doc in docs:
        for i, label in enumerate(doc["hourly"]["time"]):
            local = dt.datetime.strptime(label, "%Y-%m-%dT%H:%M")
            utc = local.replace(tzinfo=TZ).astimezone(dt.timezone.utc).replace(tzinfo=None)
            key = (doc["fetched_at"], local, doc["payload_id"])
            if utc not in best or key > best[utc][0]:
                best[utc] = (key, doc["hourly"]["temperature_2m"][i])
    assert set(rows) == set(best)
    assert all(rows[k].temperature_2m == v[1] for k, v in best.items())


def test_measures_are_found_by_name(spark, small_dir):
    """Documents whose measures come in another order, or lack one, keep every value in its place."""
    docs = spark.read.parquet(f"{small_dir}/weather_payloads.parquet")
    names = [f.name for f in docs.schema["hourly"].dataType if f.name != "uv_index"]
    turned = docs.withColumn("hourly", F.struct(*(F.col(f"hourly.{n}").alias(n) for n in reversed(names))))
    got, want = (conform_documents(d).select("payload_id", *(f"hourly.{n}" for n in names)).orderBy("payload_id", "fetched_at").collect() for d in (turned, docs))
    assert got == want
    assert conform_documents(turned).where("hourly.uv_index is not null").count() == 0
