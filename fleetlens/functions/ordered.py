"""Positions and running totals inside groups of any size; no task ever holds a whole group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, by: list[str], order: list[str], path: str) -> DataFrame:
    """Adds ``position``, from 0 within the group, and ``size``, the group's number of rows.

    ``by`` must not be null.  Rows are dealt by range, so a large group spreads over many
    tasks; the order is stored below ``path``, where a retried task finds it unchanged.
    Only how many rows of a group each range holds is summed up across tasks.
    """
    # A row's number holds its range in the upper bits and its place there in the lower 33.
    ordered = rows.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    ordered.withColumn("position", F.monotonically_increasing_id()).write.parquet(path)
    stored = rows.sparkSession.read.parquet(path).withColumn("_range", F.shiftright("position", 33))
    group = Window.partitionBy(*by)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (stored.groupBy(*by, "_range").agg(F.min("position").alias("_first"), F.count("*").alias("_rows"))
              .select(*by, "_range", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
                      F.sum("_rows").over(group).alias("size")))
    return (stored.join(ranges, [*by, "_range"]).withColumn("position", F.col("position") + F.col("_shift"))
            .select(*rows.columns, "position", "size"))


def with_earlier(rows: DataFrame, by: str, position: str, names: list[str], total: Callable[[str], Column],
                 combine: Callable[[Column, Column], Column], stretch: int = 4096) -> DataFrame:
    """Adds ``earlier_<name>`` for each name: its total over the group's rows at smaller positions, 0 if there are none.

    ``total`` is an aggregate such as ``F.sum`` and ``combine`` joins two of its results.
    A group is added up in stretches of positions, so that a long one is shared among tasks.
    """
    rows = rows.withColumn("_stretch", F.floor(F.col(position) / stretch))
    within = Window.partitionBy(by, "_stretch").orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(by).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (rows.groupBy(by, "_stretch").agg(*(total(n).alias(n) for n in names))
                 .select(by, "_stretch", *(total(n).over(across).alias(f"_before_{n}") for n in names)))
    inside = rows.select("*", *(total(n).over(within).alias(f"_within_{n}") for n in names))
    sums = [combine(F.coalesce(f"_before_{n}", F.lit(0)), F.coalesce(f"_within_{n}", F.lit(0))).alias(f"earlier_{n}") for n in names]
    return inside.join(stretches, [by, "_stretch"]).select(*(c for c in rows.columns if c != "_stretch"), *sums)
