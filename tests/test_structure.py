"""Matching without ids, demand levels, and keys and dependencies, on rows made up for the tests."""

import datetime as dt
import random
import time
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from fleetlens.operators import levels

RECORD = ("trip_id bigint, pickup_datetime timestamp, pickup_zone string, dropoff_zone string, passenger_count int, payment_type string, "
          "tip_amount double, trip_distance double, fare_amount double")


def brute_change_days(trips, penalty):
    n, best = len(trips), None
    for k in range(n):
        for days in combinations(range(1, n), k):
            runs = [trips[a:b] for a, b in zip((0, *days), (*days, n))]
            cost = sum(sum((x - sum(r) / len(r)) ** 2 for x in r) for r in runs) + k * penalty * (1 + sum(trips) / n)
            best = min(best or (float("inf"),), (round(cost, 6), k, days))
    return list(best[2])


def test_change_days_are_the_cheapest_split(spark):
    draw = random.Random(5)
    for _ in range(60):
        trips = [draw.randint(0, 3) + draw.choice([0, 9]) * (d > 4) for d in range(draw.randint(1, 9))]
        assert levels.change_days(trips, 2) == brute_change_days(trips, 2), trips
    rows = [("up", [5] * 10 + [60] * 20), ("still", [7, 8] * 15)]
    found = levels.level_changes(spark.createDataFrame(rows, "pickup_zone string, trips array<bigint>"), "2025-09-01").collect()
    assert [tuple(r) for r in found] == [("up", dt.date(2025, 9, 11), 5.0, 60.0)]


def brute_dependencies(rows, names, share):
    rows, out, keys, known = list(set(rows)), set(), [], defaultdict(list)
    for size in range(len(names) + 1 if rows else 0):
        new = []
        for s in (s for s in combinations(range(len(names)), size) if not any(set(k) <= set(s) for k in keys)):
            groups = defaultdict(list)
            for r in rows:
                groups[tuple(r[c] for c in s)].append(r)
            found = {None: len(rows) - len(groups)} if len(rows) - len(groups) <= share * len(rows) else {
                c: len(rows) - sum(max(Counter(r[c] for r in g).values()) for g in groups.values())
                for c in range(len(names)) if c not in s and not any(set(d) <= set(s) for d in known[c])}
            new += [s] if None in found else []
            for c, exceptions in found.items():
                if exceptions <= share * len(rows):
                    known[c].append(s)
                    out.add((",".join(names[i] for i in s), None if c is None else names[c], exceptions))
        keys += new
    return out
