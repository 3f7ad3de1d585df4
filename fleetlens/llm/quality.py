"""Quality rules for texts: fixed limits, then outliers among the texts of a language and source."""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.once import computed_once
from fleetlens.llm.groups import group_key
from fleetlens.session import scratch_dir

_BLANK = r"[\x20\x09-\x0D]"
#: Rows per group that may be broadcast; each holds some 20 numbers.
_FEW_GROUPS = 100_000

#: Statistics that outliers are sought in, and the spread that each may have even where most texts are alike.
FEATURES = {"word_length": 0.2, "symbols": 0.5, "repeated_lines": 0.12, "repeated_words": 0.15}


def text_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Counts for each whole text, beside the ``keep`` columns.

    ``n_words`` and ``word_chars``: words between ASCII white space and their code points.
    ``n_symbols``: characters such as # or |.  ``n_lines``: lines with a word;
    ``n_dup_lines``: those equal to an earlier one.  ``n_repeat_words``: words inside
    three-word windows that the text has twice or more.  All are 0 for a null text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = computed_once(docs, [*map(F.col, keep), F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"),
                                 F.filter(F.split(text, f"{_BLANK}+"), lambda w: w != "").alias("_words"),
                                 F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_BLANK[1:]}")).alias("_lines")])
    n = F.size("_words")
    windows = F.arrays_zip(F.slice("_words", 1, F.greatest(n - 2, F.lit(0))).alias("a"), F.slice("_words", 2, F.greatest(n - 2, F.lit(0))).alias("b"),
                           F.slice("_words", 3, F.greatest(n - 2, F.lit(0))).alias("c"))
    hashed = computed_once(split, [
        *map(F.col, keep), "n_symbols", n.alias("n_words"), F.length(F.array_join("_words", "")).alias("word_chars"),
        F.size("_lines").alias("n_lines"), (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        F.transform(windows, lambda w: F.xxhash64(w["a"], w["b"], w["c"])).alias("_windows")])

    # Equal windows are neighbours once sorted; only texts that have some pay for the sorting.
    ordered = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    some = F.size(F.array_distinct("_windows")) < F.size("_windows")
    sorted_windows = computed_once(hashed, [*(F.col(c) for c in hashed.columns if c != "_windows"),
                                            F.when(some, ordered).alias("_sorted")])
    s, count = F.col("_sorted"), F.size("_sorted")
    beside = F.arrays_zip(s.alias("own"), F.concat(F.array(F.lit(None).cast("struct<h: bigint, i: int>")), F.slice(s, 1, count - 1)).alias("last"),
                          F.slice(s, 2, count).alias("next"))
    again = F.filter(beside, lambda w: F.coalesce(w["own"]["h"] == w["last"]["h"], F.lit(False)) | F.coalesce(w["own"]["h"] == w["next"]["h"], F.lit(False)))
    covered = F.flatten(F.transform(again, lambda w: F.array(w["own"]["i"], w["own"]["i"] + 1, w["own"]["i"] + 2)))
    repeats = F.when(s.isNull(), 0).otherwise(F.size(F.array_distinct(covered)))
    counts = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    return sorted_windows.select(*keep, *(F.col(c).cast("bigint") for c in counts), repeats.cast("bigint").alias("n_repeat_words"))


def _features() -> list[Column]:
    """The statistics as rates, the skewed ones on a scale that brings them nearer to a normal shape."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return [F.col("word_chars") / words, F.log1p(100 * F.col("n_symbols") / words), F.col("n_dup_lines") / lines,
            F.col("n_repeat_words") / words]


def _chi_square(x: float, freedom: int) -> float:
    """The share of a chi-square distribution of even ``freedom`` below x."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(freedom // 2))


def _core_scale(core: float) -> float:
    """How much larger the variance of normal data is than that of its ``core`` share nearest to the mean."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi_square(middle, len(FEATURES)) < core else (low, middle)
    return core / _chi_square(low, len(FEATURES) + 2)


def _with_groups(texts: DataFrame, groups: DataFrame, how: str = "inner") -> DataFrame:
    """Joins stored rows per group to the texts; while they are few they go to the texts, so no group gathers in one task."""
    few = groups.limit(_FEW_GROUPS + 1).count() <= _FEW_GROUPS
    return texts.join(F.broadcast(groups) if few else groups, "group", how)


def _spread(rows: DataFrame, scale: float) -> DataFrame:
    """For each group the mean, and the Cholesky factor of the scaled covariance with each feature's least spread added."""
    names, floors = list(FEATURES), list(FEATURES.values())
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    found = rows.groupBy("group", "start").agg(
        *(F.avg(f"x{i}").alias(f"m{i}") for i in range(len(names))),
        *((scale * F.covar_pop(f"x{i}", f"x{j}") + (floors[i] ** 2 if i == j else 0)).alias(f"s{j}{i}") for i, j in pairs))
    for i, j in pairs:  # column i of the factor, from the diagonal down
        rest = reduce(lambda total, k: total - F.col(f"l{i}{k}") * F.col(f"l{j}{k}"), range(i), F.col(f"s{j}{i}"))
        found = found.withColumn(f"l{j}{i}", F.sqrt(rest) if i == j else rest / F.col(f"l{i}{i}"))
    size = reduce(lambda total, i: total + F.log(f"l{i}{i}"), range(len(names)), F.lit(0.0))
    return found.select("group", "start", size.alias("size"), *(f"m{i}" for i in range(len(names))), *(f"l{j}{i}" for i, j in pairs))


def _distance() -> Column:
    """Squared Mahalanobis distance from the group's mean, by forward substitution."""
    total, solved = F.lit(0.0), []
    for j in range(len(FEATURES)):
        rest = reduce(lambda left, i: left - F.col(f"l{j}{i}") * solved[i], range(j), F.col(f"x{j}") - F.col(f"m{j}"))
        solved.append(rest / F.col(f"l{j}{j}"))
        total = total + solved[j] * solved[j]
    return total


def quality_verdicts(docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5, max_distance: float = 33.4,
                     core: float = 0.75, steps: int = 3) -> DataFrame:
    """Judges each text by fixed limits and by its distance from the texts of its language and source.

    ``base_failed``: fewer than ``min_words`` words, or over ``max_repeated`` of them in
    repeated three-word windows.  The other texts of each ``lang`` and ``source`` (null is
    a value too) give a robust mean and covariance of ``FEATURES``: those of the ``core``
    share of texts that are nearest to each other, so outliers don't shape them, with the
    covariance scaled up to what all texts would have if they were normal.  They are
    sought from two starts, the medians and the lower quartiles, by ``steps`` rounds that
    each keep the nearest texts of the last estimate.  The smaller determinant wins.
    ``kept`` is false beyond a squared Mahalanobis distance of ``max_distance``, which one
    text in a million passes by chance if the features are normal.  A group of a
    few texts hardly rejects any, having nothing to compare them with.

    Returns ``doc_id``, ``n_words``, the counts of ``text_statistics``, ``base_failed``,
    ``distance`` (null where the base failed) and ``kept``.  Each input row gives one row.
    """
    spark, path = docs.sparkSession, scratch_dir(docs.sparkSession, "quality")
    labelled = docs.select("doc_id", "text", group_key("lang", "source").alias("group"))
    counted = text_statistics(labelled, ["doc_id", "group"])
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    counted.select("*", failed.alias("base_failed"), *(x.alias(f"x{i}") for i, x in enumerate(_features()))).write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")

    judged = texts.where("NOT base_failed").select("group", *(f"x{i}" for i in range(len(FEATURES))))
    ranges = judged.groupBy("group").agg(*(F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75]).alias(f"q{i}") for i in range(len(FEATURES))))
    pairs = list(combinations_with_replacement(range(len(FEATURES)), 2))
    starts = ranges.withColumn("start", F.explode(F.array(F.lit(0), F.lit(1))))
    estimate = starts.select(
        "group", "start", F.lit(0.0).alias("size"), *(F.col(f"q{i}")[F.col("start")].alias(f"m{i}") for i in range(len(FEATURES))),
        *((F.col(f"q{i}")[2] - F.col(f"q{i}")[0] + floor if i == j else F.lit(0.0)).alias(f"l{j}{i}")
          for (i, j), floor in ((p, list(FEATURES.values())[p[0]]) for p in pairs)))
    for step in range(steps + 1):
        estimate.write.parquet(f"{path}/estimate-{step}")
        estimate = spark.read.parquet(f"{path}/estimate-{step}")
        if step < steps:
            far = _with_groups(judged, estimate).select("group", "start", *(f"x{i}" for i in range(len(FEATURES))), _distance().alias("d"))
            limit = far.groupBy("group", "start").agg(F.percentile_approx("d", core, 1000).alias("limit"))
            estimate.join(limit, ["group", "start"]).write.parquet(f"{path}/limit-{step}")
            near = _with_groups(judged, spark.read.parquet(f"{path}/limit-{step}")).where(_distance() <= F.col("limit"))
            estimate = _spread(near, _core_scale(core))
    best = estimate.groupBy("group").agg(F.min_by(F.struct(*(c for c in estimate.columns if c != "group")), F.struct("size", "start")).alias("best")).select("group", "best.*")
    best.write.parquet(f"{path}/best")
    done = _with_groups(texts, spark.read.parquet(f"{path}/best"), "left").withColumn("distance", F.when(~F.col("base_failed"), _distance()))
    return done.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                       (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= max_distance)).alias("kept"), "distance")
