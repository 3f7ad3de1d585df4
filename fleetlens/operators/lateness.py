"""Late-event detection: how far each event trails the latest event time already seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import shared_root


def late_events(decoded: DataFrame, allowed_delay_s: int = 600, buckets: int | None = None) -> DataFrame:
    """Records whose event time trails the maximum event time seen before them by more than the delay.

    Input: decoded records with ``record_timestamp``, ``partition``, ``offset``
    and ``pickup_datetime``.  Records without event time, or with an event time
    after their own record time, are ignored.  Order is (record timestamp,
    partition, offset).

    A running maximum over one global order would put every row in one task.
    Instead the rows are range-partitioned on the order into balanced buckets
    (ties on the timestamp are split by partition and offset), the bucket
    assignment is fixed by a reliable checkpoint, and each row's prior maximum
    is the larger of the maximum of all earlier buckets (a table of one row per
    bucket, broadcast) and a running maximum inside its own bucket.
    """
    spark = decoded.sparkSession
    shared_root(spark)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["record_timestamp", "partition", "offset"]
    events = decoded.where(F.col("pickup_datetime").isNotNull()
                           & (F.col("pickup_datetime") <= F.col("record_timestamp"))) \
        .select(*order, "pickup_datetime")
    ranged = events.repartitionByRange(n, *order).withColumn("bucket", F.spark_partition_id()).checkpoint()
    per_bucket = ranged.groupBy("bucket").agg(F.max("pickup_datetime").alias("bucket_max"))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select("bucket", F.max("bucket_max").over(earlier).alias("before_bucket"))
    inside = Window.partitionBy("bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    prior = (ranged.withColumn("inside_bucket", F.max("pickup_datetime").over(inside))
             .join(F.broadcast(before), "bucket", "left")
             .withColumn("prior_max_event_time", F.greatest("inside_bucket", "before_bucket")))
    lateness = F.unix_seconds("prior_max_event_time") - F.unix_seconds("pickup_datetime")
    return (prior.withColumn("lateness_seconds", lateness)
            .where(F.col("lateness_seconds") > allowed_delay_s)
            .select("partition", "offset", "pickup_datetime", "prior_max_event_time", "lateness_seconds"))
