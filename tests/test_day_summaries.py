"""Running sums by ranges and mergeable summaries of dates, against plain Python. All rows are made up for the tests."""

import datetime as dt
import math
import random

import pytest
from punctual.operators.ranges import running_sums
from punctual.operators.splits import chronological_split
from punctual.plans.transit import all_line_departures

DAY = dt.date(2024, 3, 1)
DAYS = [DAY + dt.timedelta(n) for n in range(10)]


@pytest.mark.parametrize("parts", [None, 7])
def test_running_sums_match_plain_sums(spark, parts):
    rng = random.Random(4)
    rows = [(rng.choice(["a", "b", None]), i, rng.randint(-5, 5)) for i in rng.sample(range(1000), 400)]
    table = spark.createDataFrame(rows, "g string, at int, n int").repartition(5)
    if parts is None:
        table = table.where("g is not null")
    got = {r["at"]: tuple(r)[3:] for r in running_sums(table, ["g"], ["at"], {"s": "n"}, {"after": "at"}, parts).collect()}
    for g in "ab":
        held = sorted((at, n) for h, at, n in rows if h == g)
        for i, (at, _) in enumerate(held):
            assert got[at] == (sum(n for _, n in held), sum(n for _, n in held[:i + 1]), held[i + 1][0] if i + 1 < len(held) else None)


def test_last_fifth_in_time_with_ties_and_nulls(spark):
    rng = random.Random(2)
    times = [None, dt.datetime(2024, 3, 1, 5), dt.datetime(2024, 3, 1, 6)]
    rows = [(f"s{rng.randint(0, 3)}", i, 0, rng.choice(times)) for i in range(203)]
    got = chronological_split(spark.createDataFrame(rows, "snapshot_file string, entity_pos int, stop_index int, timestamp_rounded timestamp").repartition(6))
    order = sorted(rows, key=lambda r: (r[3] is not None, r[3] or DAY, r[:3]))
    assert {r["entity_pos"] for r in got.where("split = 'test'").collect()} == {r[1] for r in order[-math.ceil(203 * 0.2):]}
    assert got.count() == 203
