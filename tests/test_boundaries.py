import math

from fleetlens.operators import cleaning, reports
from tests.fixtures import boundary_trips


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_cleaning_counts_and_drop_missing(spark):
    raw = boundary_trips(spark)
    assert _rows(cleaning.cleaning_summary(raw)) == [(16, 7, 9)]
    assert cleaning.clean_trips(raw).count() == 7
    assert cleaning.drop_missing(raw).count() == 11


def test_derived_columns_by_pickup_time(spark):
    clean = cleaning.clean_trips(boundary_trips(spark)).orderBy("pickup_datetime")
    rows = clean.select("trip_duration_minutes", "fare_per_mile", "tip_percentage").collect()
    assert [r[0] for r in rows] == [10.5, 5.0, 20.0, 30.0, -5.0, 120.0, 6.0]
    assert [r[1] for r in rows] == [5.0, 3.33, 5.0, 3.0, 4.0, 20.0, 1.01]
    assert [r[2] for r in rows] == [20.0, 0.0, 0.0, None, 0.0, 0.0, 0.0]


def test_zone_and_payment_reports_in_order(spark):
    clean = cleaning.clean_trips(boundary_trips(spark))
    assert _rows(reports.zone_summary(clean)) == [
        ("Manhattan", 3, 13.33, 3.0, 0.67, 45.0), ("Queens", 2, 40.0, 11.25, 0.0, 87.0),
        (None, 1, 2.01, 2.0, 0.0, 3.0), ("Bronx", 0, 499.99, 25.0, 0.0, 501.0)]
    assert _rows(reports.payment_summary(clean)) == [
        ("Cash", 3, 10.67, 0.0, 35.0), ("Credit card", 2, 20.0, 2.0, 49.0), ("Dispute", 1, 50.0, 0.0, 51.0),
        ("No charge", 0, 499.99, 0.0, 501.0)]


def test_passenger_route_overall_and_bands(spark):
    clean = cleaning.clean_trips(boundary_trips(spark))
    assert _rows(reports.passenger_summary(clean)) == [(1, 3, 140.5, 10.38), (2, 2, 15.0, 3.5), (6, 1, 30.0, 10.0)]
    assert _rows(reports.route_summary(clean)) == [
        ("Manhattan", "Queens", 2, 10.0), ("Queens", "Bronx", 2, 40.0), (None, "Queens", 1, 2.01),
        ("Manhattan", "Bronx", 1, 20.0), ("Bronx", "Bronx", 0, 499.99)]
    assert _rows(reports.overall_stats(clean)) == [(6, 88.86, 2.01, 499.99, 181.99, 8.36, 636.0)]
    assert _rows(reports.fare_distribution(clean)) == [(7, 2, 1, 1, 1, 2)]


def test_nan_distance_passes_and_poisons_means(spark):
    from tests.fixtures import trips_from
    # Made-up trips: one NaN distance next to a normal trip.
    rows = [(1, "2024-01-01 08:00:00", "2024-01-01 08:10:00", "A", "B", 1, float("nan"), 10.0, 1.0, 0.0, 12.0, "Cash"),
            (2, "2024-01-01 08:00:00", "2024-01-01 08:10:00", "A", "B", 1, 2.0, 10.0, 1.0, 0.0, 12.0, "Cash")]
    clean = cleaning.clean_trips(trips_from(spark, rows))
    assert clean.count() == 2
    zone = reports.zone_summary(clean).first()
    assert math.isnan(zone.avg_distance) and zone.avg_fare == 10.0


def test_ratio_edges(spark):
    from tests.fixtures import trips_from
    # Made-up trips: NaN over zero, zero over NaN, a number over zero, a NULL tip, a negative fare.
    rows = [(1, "2024-01-01 08:00:00", "2024-01-01 08:10:00", "A", "B", 1, 0.0, float("nan"), 1.0, 0.0, 2.0, "Cash"),
            (2, "2024-01-01 08:00:00", "2024-01-01 08:10:00", "A", "B", 1, float("nan"), 0.0, 0.0, 0.0, 2.0, "Cash"),
            (3, "2024-01-01 08:00:00", "2024-01-01 08:10:00", "A", "B", 1, 0.0, 7.0, None, 0.0, 2.0, "Cash"),
            (4, "2024-01-01 08:00:00", "2024-01-01 08:10:00", "A", "B", 1, 2.0, -2.01, 0.01, 0.0, 2.0, "Cash")]
    out = cleaning.enrich(trips_from(spark, rows)).orderBy("trip_id").select("fare_per_mile", "tip_percentage").collect()
    assert math.isnan(out[0][0]) and math.isnan(out[0][1])
    assert math.isnan(out[1][0]) and out[1][1] is None
    assert out[2][0] is None and out[2][1] is None
    assert (out[3][0], out[3][1]) == (-1.01, -0.5)
