"""Zone communities: planted groups are found, and no move or merger is left that helps (trips made up for the tests)."""

from itertools import combinations

from fleetlens.operators.communities import exchanged_trips, zone_communities


def modularity(trips, community):
    m = len(trips)
    groups = set(community.values())
    return sum(sum(community[a] == community[b] == g for a, b in trips) / m
               - (sum((community[a] == g) + (community[b] == g) for a, b in trips) / (2 * m)) ** 2 for g in groups)


def test_planted_communities_are_found_and_final(spark):
    areas = ["abcd", "efg", "hijkl"]
    trips = [(x, y) for area in areas for x in area for y in area if x != y for _ in range(6)]
    trips += [(x, y) for p, q in combinations(areas, 2) for x in p for y in q] + [("h", "a")] * 5
    rows = [(a.upper() if n % 2 else a, f" {b}") for n, (a, b) in enumerate(trips)] + [("a", "A"), (None, "a"), ("a", None)]
    found = {}
    for order in (rows, rows[::-1]):
        df = spark.createDataFrame(order, "pickup_zone string, dropoff_zone string")
        found[len(found)] = {r.zone: r.community for r in zone_communities(exchanged_trips(df)).collect()}
    assert found[0] == found[1] == {z: area[0] for area in areas for z in area}
    best = modularity(trips, found[0])
    assert best > 0
    for zone in found[0]:
        assert all(modularity(trips, {**found[0], zone: g}) <= best + 1e-9 for g in ["new", *found[0].values()])


def test_no_trips_no_communities(spark):
    assert zone_communities(exchanged_trips(spark.createDataFrame([("a", "a")], "pickup_zone string, dropoff_zone string"))).count() == 0


def test_zones_are_not_broadcast(spark):
    trips = spark.createDataFrame([("a", "b"), ("c", "d")] * 3, "pickup_zone string, dropoff_zone string")
    found = zone_communities(exchanged_trips(trips))
    assert {tuple(r) for r in found.collect()} == {("a", "a"), ("b", "a"), ("c", "c"), ("d", "c")}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
