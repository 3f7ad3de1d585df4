"""Keep an expensive per-row computation from being repeated by the optimizer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, columns: list[Column]) -> DataFrame:
    """Computes ``columns`` in one projection and keeps later filters from re-computing them.

    Spark pushes filters below projections by inlining the projected
    expressions; for an expensive parse that means re-running it inside the
    filter (and, in conditional branches, once per reference).  The computed
    columns pass through a one-row generator, below which predicates on them
    are not pushed, so each expression runs exactly once per row.
    """
    projected = df.select(*columns)
    return projected.select(F.inline(F.array(F.struct(*[F.col(c) for c in projected.columns]))))
