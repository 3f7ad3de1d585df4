"""Deterministic defect injection to exercise the quality rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.schemas import TRIP_COLUMNS

_UNIT = float(1 << 53)


def uniform_draw(seed: int, salt: str, cols: list[str]) -> Column:
    """A draw in [0, 1) from a row's own values: the same under any partitioning."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def inject_defects(df: DataFrame, rate: float = 0.05, seed: int = 42, share: float = 0.3) -> DataFrame:
    """Corrupts a share of rows with zero passengers, zero distance or a fare of -5.

    A row is chosen with probability ``rate``; a chosen row gets zero passengers
    with probability ``share``, else zero distance with probability ``share``,
    else a fare of -5.0 with probability ``share``, else nothing.  At most one
    column changes; the total is not recomputed.  ``defect`` names the change.
    """
    cols = [c for c in TRIP_COLUMNS if c in df.columns]
    pick = uniform_draw(seed, "pick", cols)
    kind = uniform_draw(seed, "kind", cols)
    # One draw decides the kind: [0, s) passengers, [s, s + (1-s)s) distance, then fare.
    s = share
    defect = (
        F.when(pick >= rate, F.lit("none"))
        .when(kind < s, F.lit("zero_passengers"))
        .when(kind < s + (1 - s) * s, F.lit("zero_distance"))
        .when(kind < s + (1 - s) * s + (1 - s) * (1 - s) * s, F.lit("negative_fare"))
        .otherwise(F.lit("none"))
    )
    marked = df.withColumn("defect", defect)
    return marked.withColumns({
        "passenger_count": F.when(F.col("defect") == "zero_passengers", F.lit(0)).otherwise(F.col("passenger_count")),
        "trip_distance": F.when(F.col("defect") == "zero_distance", F.lit(0.0)).otherwise(F.col("trip_distance")),
        "fare_amount": F.when(F.col("defect") == "negative_fare", F.lit(-5.0)).otherwise(F.col("fare_amount")),
    })

