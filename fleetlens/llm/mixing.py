"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.groups import group_key
from fleetlens.session import scratch_dir

_BUCKETS = 256
_ADDED = ("size", "source_size", "target", "copies")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """Adds ``target``: how many words of each source the mix takes.

    ``sizes`` has a row per source: ``source`` and ``source_size``.  Sources in order of their names
    (null last) take the weights in turn and share all words by them.  None gets more
    than ``max_repeats`` times its size; what it would get beyond goes to the others by weight.
    """
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    weighed = sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
    most = max_repeats * F.col("source_size")
    # By growing limit per weight: the first sources meet their limits, the rest share what is left.
    by_limit = Window.orderBy(most / F.col("_weight"), F.asc_nulls_last("source"))
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(most).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    share = left * F.col("_weight") / F.sum("_weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = weighed.withColumn("_level", F.when(share <= most, share / F.col("_weight")))
    rate = F.first("_level", ignorenulls=True).over(by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return level.withColumn("_rate", rate).withColumn(
        "target", F.least(most.cast("double"), F.coalesce(F.col("_rate") * F.col("_weight"), most.cast("double")))).drop("_weight", "_level", "_rate")


def _balance(sizes: DataFrame, path: str, max_repeats: int, tolerance: float = 1e-6, max_steps: int = 60) -> DataFrame:
    """Finds each source's ``tilt``, with which documents taken at ``_rate()`` give its target.

    Of all rates that do so, these are nearest to one of each document in relative entropy.
    The tilt solves the convex dual problem: Newton steps for all sources at
    once, each a pass over the table of sizes, or a halving of the interval that holds
    the solution where a step would leave it.
    """
    spark, step = sizes.sparkSession, 0
    x = F.col("size") / F.col("scale")
    start = sizes.where("size > 0").groupBy("key").agg(
        F.first("source_size").alias("source_size"), F.first("target").alias("target"), F.min("size").alias("least"),
        (F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("scale"))
    full = F.log(F.lit(float(max_repeats))) * F.col("scale") / F.col("least")  # every document at its limit
    grows, most = F.col("target") >= F.col("source_size"), F.col("target") >= max_repeats * F.col("source_size") * (1 - 1e-9)
    state = start.select("key", "target", "scale", F.when(grows, 0.0).otherwise(-1e9).alias("low"), F.when(grows, full).otherwise(0.0).alias("high"),
                         F.when(most, full).otherwise(0.0).alias("tilt"), F.lit(1.0).alias("gap"))
    while True:
        state.write.parquet(f"{path}/tilt-{step}")
        state = spark.read.parquet(f"{path}/tilt-{step}")
        gap = state.agg(F.max("gap")).first()[0]
        if gap is None or gap <= tolerance or step == max_steps:
            return state.select("key", "scale", "tilt")
        step += 1
        rate = _rate(max_repeats)
        taken, slope = F.sum(F.col("n") * F.col("size") * rate), F.sum(F.when(rate < max_repeats, F.col("n") * F.col("size") * x * rate).otherwise(0.0))
        now = sizes.where("size > 0").join(state, "key").groupBy("key", sizes["target"], "scale", "low", "high", "tilt").agg(taken.alias("taken"), slope.alias("slope"))
        over = F.col("taken") > F.col("target")
        bounds = now.withColumn("low", F.when(over, F.col("low")).otherwise(F.col("tilt"))).withColumn("high", F.when(over, F.col("tilt")).otherwise(F.col("high")))
        newton = F.col("tilt") + F.try_divide(F.col("target") - F.col("taken"), F.col("slope"))
        found = F.abs(F.col("taken") / F.col("target") - 1)
        state = bounds.select("key", "target", "scale", "low", "high", F.when(found <= tolerance, F.col("tilt")).when(
            (newton >= F.col("low")) & (newton <= F.col("high")), newton).otherwise((F.col("low") + F.col("high")) / 2).alias("tilt"), found.alias("gap"))


def _rate(max_repeats: int):
    return F.least(F.lit(float(max_repeats)), F.exp(F.least(F.lit(50.0), F.col("tilt") * F.col("size") / F.col("scale"))))


def whole_copies(sizes: DataFrame, path: str, max_repeats: int) -> DataFrame:
    """Turns the ``ideal`` copies of each source's documents of a size into a whole number, ``total``.

    From the longest documents to the shortest, the running total of copies is rounded, so
    a source's words miss their target by half its longest document at most.  What is
    missing then is made up by a few copies more or less of one size in each quarter of a
    doubling, again from the longest down.
    """
    spark, longest_first = sizes.sparkSession, Window.partitionBy("key").orderBy(F.desc("size"))
    until = sizes.withColumn("until", F.round(F.sum("ideal").over(longest_first.rowsBetween(Window.unboundedPreceding, 0))).cast("bigint"))
    copies = F.col("until") - F.coalesce(F.lag("until").over(longest_first), F.lit(0))
    (until.withColumn("copies", F.when(F.col("size") == 0, F.col("n")).otherwise(F.greatest(F.lit(0), F.least(max_repeats * F.col("n"), copies))))
     .select("key", "size", "n", "target", "copies").write.parquet(f"{path}/rounded"))
    rounded = spark.read.parquet(f"{path}/rounded")

    some = rounded.where("size > 0").groupBy("key", F.floor(4 * F.log2("size")).alias("step")).agg(
        F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("words"),
        F.max(F.struct("n", "size", "copies")).alias("usual"))
    listed = some.groupBy("key").agg((F.first("target") - F.sum("words")).alias("owed"), F.sort_array(
        F.collect_list(F.struct("usual.size", "usual.n", "usual.copies")), asc=False).alias("usual"))

    def settle(done, row):
        change = F.greatest(-row["copies"], F.least(max_repeats * row["n"] - row["copies"], F.round(done["owed"] / row["size"]).cast("bigint")))
        return F.struct((done["owed"] - change * row["size"]).alias("owed"),
                        F.concat(done["changes"], F.array(F.struct(row["size"].alias("size"), change.alias("change")))).alias("changes"))

    start = F.struct(F.col("owed").cast("double").alias("owed"), F.array().cast("array<struct<size: bigint, change: bigint>>").alias("changes"))
    changes = listed.select("key", F.explode(F.aggregate("usual", start, settle)["changes"]).alias("c")).select("key", "c.*")
    return rounded.join(changes, ["key", "size"], "left").select(
        "key", "size", F.col("n").alias("all"), (F.col("copies") + F.coalesce("change", F.lit(0))).alias("total"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """Decides how many copies of each document a mix takes, so that sources reach their target weights.

    A document's size is its number of words.  See ``source_targets`` for the targets.
    Documents of a source are taken at rates that are exponential in their size, at most
    ``max_repeats`` (see ``_balance``).  Rates become whole copies in such a way that a
    source's words end within about a short document of the target (see ``whole_copies``).
    Among documents of one size, a hash of ``doc_id`` decides which get a copy more.

    Returns the documents with ``size``, ``source_size``, ``target`` (both of the source)
    and ``copies``, which replace columns of these names.  A null text has size 0
    and is taken once.  Reruns agree; repeated rows are separate documents.
    """
    spark, path = docs.sparkSession, scratch_dir(docs.sparkSession, "mix")
    words = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    order = F.xxhash64(F.col("doc_id"))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in _ADDED)).alias("row")
    sized = docs.select(row, "doc_id", "source", words.alias("size"), group_key("source").alias("key"), order.alias("_order"),
                        F.pmod(order, F.lit(_BUCKETS)).alias("bucket"))

    # How many documents each source has of each size, by bucket: all that planning needs.
    sized.groupBy("key", "size", "bucket").agg(F.first("source").alias("source"), F.count("*").alias("n")).write.parquet(f"{path}/buckets")
    buckets = spark.read.parquet(f"{path}/buckets")
    sources = buckets.groupBy("key").agg(F.first("source").alias("source"), F.sum(F.col("size") * F.col("n")).alias("source_size"))
    source_targets(sources, weights, max_repeats).write.parquet(f"{path}/targets")
    targets = spark.read.parquet(f"{path}/targets").drop("source")
    buckets.groupBy("key", "size").agg(F.sum("n").alias("n")).join(targets, "key").write.parquet(f"{path}/sizes")
    sizes = spark.read.parquet(f"{path}/sizes")

    tilted = sizes.join(_balance(sizes, path, max_repeats), "key", "left")
    ideal = F.when(F.col("size") > 0, F.col("n") * _rate(max_repeats)).otherwise(F.col("n").cast("double"))
    whole_copies(tilted.withColumn("ideal", ideal), path, max_repeats).write.parquet(f"{path}/plan")
    plan = spark.read.parquet(f"{path}/plan")

    # Each bucket's part of the documents that get a copy more than the others of their size.
    earlier = F.coalesce(F.sum("n").over(Window.partitionBy("key", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    more = F.col("total") % F.col("all")
    quota = F.expr("(earlier + n) * more div `all`") - F.expr("earlier * more div `all`")
    quotas = (buckets.withColumn("earlier", earlier).join(plan, ["key", "size"]).withColumn("more", more)
              .select("key", "size", "bucket", F.expr("total div `all`").alias("_each"), quota.alias("_more")).join(targets, "key"))
    nth = F.row_number().over(Window.partitionBy("key", "size", "bucket").orderBy("_order", "doc_id"))
    return (sized.join(quotas, ["key", "size", "bucket"]).withColumn("_nth", nth)
            .withColumn("copies", F.col("_each") + (F.col("_nth") <= F.col("_more")).cast("bigint"))
            .select("row.*", *_ADDED))
