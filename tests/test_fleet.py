"""Vehicles, trip chains and period summaries against plain counts over small rows made up for the tests."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

from fleetlens.operators import fleet, summaries
from fleetlens.plans.fleet_job import run_fleet

TRIP = "vehicle_id bigint, pickup_datetime timestamp, dropoff_datetime timestamp, pickup_zone string, dropoff_zone string"


def at(minute: int) -> dt.datetime:
    return dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)


def logs(seed: int, vehicles: int, days: int) -> list[tuple]:
    draw, rows = random.Random(seed), []
    for v in range(vehicles):
        for day in range(days):
            for _ in range(draw.randint(1, 7)):
                start = day * 1440 + draw.randint(0, 1380)
                rows.append((v, at(start), at(start + draw.randint(-3, 90)), draw.choice("ABCD"), "A"))
    return rows + rows[:9] + [(None, at(1), at(2), "A", "A"), (1, None, at(2), "A", "A"), (1, at(1), None, "A", None)]


def test_vehicles_under_way_at_every_minute(spark):
    rows = logs(1, 12, 4)
    found = sorted(tuple(r) for r in fleet.vehicles_under_way(spark.createDataFrame(rows, TRIP)).collect())
    under_way = [len({v for v, s, e, *_ in rows if v is not None and s and e and s <= at(m) < e}) for m in range(4 * 1440 + 100)]
    changes = [(at(m).replace(tzinfo=None), n) for m, n in enumerate(under_way) if n != (under_way[m - 1] if m else 0)]
    assert [(m.replace(tzinfo=None) if m.tzinfo else m, n) for m, n in found] == changes and found[-1][1] == 0


def test_shifts_equal_a_minute_by_minute_count(spark, tmp_path):
    # Pickups every few hours: pauses just under, at and over the limit all occur.
    rows = logs(4, 15, 5) + [(99, at(0), at(0), "A", "A"), (98, at(0), at(10), "A", "A"), (98, at(190), at(200), "A", "A"), (98, at(379), at(379), "A", "A")]
    usable, want = [r for r in rows if None not in r[:3] and r[2] >= r[1]], {}
    for vehicle in {r[0] for r in usable}:
        own, shifts = [r[1:3] for r in usable if r[0] == vehicle], []
        for start in sorted({s for s, _ in own}):
            if all(start >= e + dt.timedelta(hours=3) for s, e in own if s < start):
                shifts.append([])
            shifts[-1].append(start)
        for starts in shifts:
            held = [(s, e) for s, e in own if s in starts]
            end = max(e for _, e in held)
            minutes = {s + dt.timedelta(minutes=m) for s, e in held for m in range(int((e - s).total_seconds()) // 60)}
            length = (end - starts[0]).total_seconds() / 60
            want[vehicle, starts[0]] = (end, len(starts), len(minutes), len(minutes) / length if length else None)
    trips, path = spark.createDataFrame(rows, TRIP), str(tmp_path / "out")
    for _ in range(2):  # the second run replaces the first one's output
        found = run_fleet(trips, path).collect()
    assert {(r.vehicle_id, r.shift_start.astimezone(dt.timezone.utc)): (r.shift_end.astimezone(dt.timezone.utc), *r[3:]) for r in found} == want
    assert len(found) == len(want) and want[98, at(190)][1] == 2
    aside = spark.read.parquet(f"{path}/set_aside")
    assert aside.count() == len(rows) - len(usable)
    assert {r.reason for r in aside.collect()} == {"no vehicle_id", "no pickup_datetime", "no dropoff_datetime", "drop-off before pickup"}


def test_no_trips_no_moments(spark):
    assert fleet.vehicles_under_way(spark.createDataFrame([], TRIP)).count() == 0
    assert fleet.trip_chains(spark.createDataFrame([], TRIP)).count() == 0
    assert fleet.working_shifts(spark.createDataFrame([], TRIP)).count() == 0


def test_chains_equal_a_full_count(spark):
    rows, days = logs(2, 20, 3), defaultdict(set)
    for v, start, _, zone, _ in rows:
        if v is not None and start and zone:
            days[v, start.date()].add((start, zone.lower()))
    held = Counter(c for pickups in days.values()
                   for c in {c for n in range(2, 8) for c in combinations([z for _, z in sorted(pickups)], n)})
    want = {c: n for c, n in held.items() if n * 20 >= len(days) and n >= 2}
    found = {tuple(r.chain): (r.vehicle_days, r.share) for r in fleet.trip_chains(spark.createDataFrame(rows, TRIP)).collect()}
    assert found == {c: (n, n / len(days)) for c, n in want.items()}


def test_weeks_come_from_daily_summaries(spark):
    draw = random.Random(3)
    fares = [(at(draw.randint(0, 20 * 1440)), draw.choice(["A", "a ", "B"]), draw.randint(100, 9000) / 100) for _ in range(20_000)]
    meters = [(draw.randint(0, 3000), at(draw.randint(0, 20 * 1440)), None, draw.choice(["A", "C"]), None) for _ in range(9000)]
    daily = summaries.daily_summaries(spark.createDataFrame(fares + [(None, "A", 1.0), (at(1), None, 1.0)], "pickup_datetime timestamp, pickup_zone string, fare_amount double"),
                                      spark.createDataFrame(meters * 2 + [(None, at(0), None, "D", None)], TRIP))
    paid, seen = defaultdict(list), defaultdict(set)
    for t, zone, fare in fares:
        paid[t.date() - dt.timedelta(t.weekday()), zone.strip().lower()].append(fare)
    for v, t, _, zone, _ in meters:
        seen[t.date() - dt.timedelta(t.weekday()), zone.lower()].add(v)
    rows = summaries.weekly_figures(daily).collect()
    assert {(r.week_start, r.pickup_zone) for r in rows} == set(paid) | set(seen) | {(dt.date(2025, 9, 1), "d")}
    for r in rows:
        own, week = sorted(paid[r.week_start, r.pickup_zone]), seen[r.week_start, r.pickup_zone]
        before = seen[r.week_start - dt.timedelta(7), r.pickup_zone]
        assert r.trips == len(own)
        for p, q in ((0.5, r.approx_median_fare), (0.9, r.approx_p90_fare)):
            assert (q is None) if not own else abs(own.index(q) - p * len(own)) <= 0.02 * len(own) + 1 + own.count(q)
        slack = max(2, 0.05 * len(week | before))
        assert abs(r.approx_vehicles - len(week)) <= slack and abs(r.approx_returning_vehicles - len(week & before)) <= slack
