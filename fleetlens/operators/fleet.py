"""What the vehicles' own trip logs show: working shifts, vehicles under way, and chains of pickup zones."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.labels import normalized_label
from fleetlens.functions.ordered import with_earlier

_DAY_MICROS = 86_400_000_000
_MINUTE_MICROS = 60_000_000


def _fault() -> Column:
    """Why a log row can't be placed in a shift; null for usable rows."""
    missing = [F.when(F.col(c).isNull(), f"no {c}") for c in ("vehicle_id", "pickup_datetime", "dropoff_datetime")]
    return F.coalesce(*missing, F.when(F.col("dropoff_datetime") < F.col("pickup_datetime"), "drop-off before pickup"))


def unusable_trips(trips: DataFrame) -> DataFrame:
    """The log rows that ``working_shifts`` leaves out, with the ``reason``."""
    return trips.withColumn("reason", _fault()).where("reason IS NOT NULL")


def working_shifts(trips: DataFrame, pause_minutes: int = 180) -> DataFrame:
    """Each vehicle's working shifts: start, end, trips, and for how long and what share of it passengers were on board.

    A shift begins at the first pickup, and at each pickup at least ``pause_minutes`` after all
    drop-offs of earlier pickups.  Overlapping trips count once, as do rows with the same
    pickup time.  Rows without vehicle or times, or that end before they start, are left out.

    Uploads of one pickup are folded where they are read, so a vehicle's rows in the
    window are bounded by the different pickup times of its log.
    """
    pickups = (trips.where(_fault().isNull()).groupBy("vehicle_id", F.unix_micros("pickup_datetime").alias("start"))
               .agg(F.unix_micros(F.max("dropoff_datetime")).alias("end")))
    vehicle = Window.partitionBy("vehicle_id").orderBy("start")
    earlier = pickups.withColumn("busy_until", F.max("end").over(vehicle.rowsBetween(Window.unboundedPreceding, -1)))
    begins = F.when(F.col("start") - F.col("busy_until") < pause_minutes * _MINUTE_MICROS, 0).otherwise(1)
    occupied = F.greatest(F.lit(0), F.col("end") - F.greatest("start", "busy_until"))
    shifts = (earlier.withColumn("shift", F.sum(begins).over(vehicle.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("vehicle_id", "shift").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.count("*").alias("trips"),
                                                  F.sum(occupied).alias("occupied")))
    length = F.col("end") - F.col("start")
    return shifts.select("vehicle_id", F.timestamp_micros("start").alias("shift_start"), F.timestamp_micros("end").alias("shift_end"), "trips",
                         (F.col("occupied") / _MINUTE_MICROS).alias("occupied_minutes"),
                         F.when(length > 0, F.col("occupied") / length).alias("occupied_share"))


def vehicles_under_way(trips: DataFrame) -> DataFrame:
    """The moments at which the number of vehicles with passengers changes, and the number from then on.

    A trip lasts up to, not including, its drop-off; a vehicle with overlapping trips counts once.
    Rows without vehicle or times, or that don't end after they start, are left out.

    Each vehicle's trips become the spans it is under way.  Their starts and ends are summed
    per moment and then in order of time, each day in a task of its own.
    """
    known = trips.where("vehicle_id IS NOT NULL AND dropoff_datetime > pickup_datetime").select(
        "vehicle_id", "pickup_datetime", "dropoff_datetime").distinct()
    vehicle = Window.partitionBy("vehicle_id").orderBy("pickup_datetime", "dropoff_datetime")
    busy_until = F.max("dropoff_datetime").over(vehicle.rowsBetween(Window.unboundedPreceding, -1))
    starts = known.withColumn("starts", F.when(F.col("pickup_datetime") <= busy_until, 0).otherwise(1))
    spans = (starts.withColumn("span", F.sum("starts").over(vehicle.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("vehicle_id", "span").agg(F.min("pickup_datetime").alias("start"), F.max("dropoff_datetime").alias("end")))
    ends = F.array(F.struct(F.col("start").alias("moment"), F.lit(1).alias("change")), F.struct(F.col("end").alias("moment"), F.lit(-1).alias("change")))
    changes = (spans.select(F.inline(ends)).groupBy("moment").agg(F.sum("change").alias("change")).where("change <> 0")
               .select(F.lit(0).alias("fleet"), F.unix_micros("moment").alias("at"), "moment", "change"))
    summed = with_earlier(changes, "fleet", "at", ["change"], F.sum, lambda x, y: x + y, stretch=_DAY_MICROS)
    return summed.select("moment", (F.col("earlier_change") + F.col("change")).alias("vehicles"))


def trip_chains(trips: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Sequences of two or more pickup zones that at least ``min_share`` of all vehicle days pass through, and at least two.

    A vehicle day is one vehicle's pickups on one UTC date in order of time.  It holds a chain if its
    pickups include the zones in that order, whatever lies between.  Found by projecting the days on
    ever longer frequent beginnings, which Spark's sequence miner shares among tasks.
    """
    pickups = trips.where("vehicle_id IS NOT NULL AND pickup_datetime IS NOT NULL AND pickup_zone IS NOT NULL").select(
        "vehicle_id", "pickup_datetime", normalized_label("pickup_zone").alias("zone"))
    days = (pickups.groupBy("vehicle_id", F.to_date("pickup_datetime").alias("day"))
            .agg(F.array_sort(F.collect_set(F.struct("pickup_datetime", "zone")))["zone"].alias("zones"))
            .select(F.transform("zones", lambda z: F.array(z)).alias("sequence")).persist())
    n_days = days.count()
    # The miner rounds the share up to a number of days; a hair less keeps rounding errors from adding one.
    miner = PrefixSpan(minSupport=max(min_share, 2 / max(n_days, 2)) * (1 - 1e-9), maxPatternLength=2**31 - 1)
    found = miner.findFrequentSequentialPatterns(days).where("size(sequence) > 1")
    return found.select(F.flatten("sequence").alias("chain"), F.col("freq").alias("vehicle_days"), (F.col("freq") / F.lit(n_days)).alias("share"))
