"""Hand-written trips, made up for the tests, that sit on every boundary of the cleaning and report rules.

The first eight rows pass the validity rule; they hold an exact repeat, a reused
id, every fare band edge, a negative duration, a rounding tie and a NULL tip, id
and zone.  Each of the last eight fails one clause of the rule.
"""

from __future__ import annotations

import datetime as dt

from fleetlens.schemas import TRIP_SCHEMA


def _t(s: str) -> dt.datetime:
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)


NAN = float("nan")

BOUNDARY_ROWS = [
    (1, "2024-01-01 08:00:00", "2024-01-01 08:10:30", "Manhattan", "Queens", 1, 2.0, 10.0, 2.0, 0.0, 13.0, "Credit card"),
    (1, "2024-01-01 08:00:00", "2024-01-01 08:10:30", "Manhattan", "Queens", 1, 2.0, 10.0, 2.0, 0.0, 13.0, "Credit card"),
    (2, "2024-01-01 09:00:00", "2024-01-01 09:05:00", "Manhattan", "Queens", 2, 3.0, 9.99, 0.0, 0.0, 11.0, "Cash"),
    (2, "2024-01-01 23:50:00", "2024-01-02 00:10:00", "Manhattan", "Bronx", 2, 4.0, 20.0, 0.0, 0.0, 21.0, "Cash"),
    (3, "2024-01-02 10:00:00", "2024-01-02 10:30:00", "Queens", "Bronx", 6, 10.0, 30.0, None, 5.0, 36.0, "Credit card"),
    (4, "2024-01-02 11:00:00", "2024-01-02 10:55:00", "Queens", "Bronx", 1, 12.5, 50.0, 0.0, 0.0, 51.0, "Dispute"),
    (None, "2024-01-02 12:00:00", "2024-01-02 14:00:00", "Bronx", "Bronx", 1, 25.0, 499.99, 0.0, 0.0, 501.0, "No charge"),
    (5, "2024-01-02 13:00:00", "2024-01-02 13:06:00", None, "Queens", 1, 2.0, 2.01, 0.0, 0.0, 3.0, "Cash"),
    (6, "2024-01-03 08:00:00", "2024-01-03 08:10:00", "Brooklyn", "Queens", 0, 2.0, 12.0, 0.0, 0.0, 13.0, "Cash"),
    (7, "2024-01-03 08:00:00", "2024-01-03 08:10:00", "Brooklyn", "Queens", 1, 0.0, 200.0, 0.0, 0.0, 201.0, "Cash"),
    (8, "2024-01-03 08:00:00", "2024-01-03 08:10:00", "Brooklyn", "Queens", 1, 2.0, -5.0, 0.0, 0.0, 13.0, "Cash"),
    (9, "2024-01-03 08:00:00", "2024-01-03 08:10:00", "Brooklyn", "Queens", 1, 2.0, 0.0, 0.0, 0.0, 1.0, "Cash"),
    (10, "2024-01-03 08:00:00", "2024-01-03 08:10:00", "Brooklyn", "Queens", 1, 2.0, 500.0, 0.0, 0.0, 501.0, "Cash"),
    (11, "2024-01-03 08:00:00", "2024-01-03 08:10:00", "Brooklyn", "Queens", 1, 2.0, NAN, 0.0, 0.0, 13.0, "Cash"),
    (12, "2024-01-03 08:00:00", "2024-01-03 08:10:00", "Brooklyn", "Queens", None, 2.0, 12.0, 0.0, 0.0, 13.0, "Cash"),
    (13, "2024-01-03 08:00:00", "2024-01-03 08:10:00", "Brooklyn", "Queens", 1, 2.0, 12.0, 0.0, 0.0, 0.0, "Cash"),
]


def boundary_trips(spark):
    rows = [(r[0], _t(r[1]), _t(r[2]), *r[3:]) for r in BOUNDARY_ROWS]
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def trips_from(spark, rows):
    return spark.createDataFrame([(r[0], _t(r[1]), _t(r[2]), *r[3:]) for r in rows], TRIP_SCHEMA)
