"""The corpus pipeline: documents to packed training sequences.

Each stage takes the documents that the last one kept and returns documents of the same
columns; only the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import queries
from fleetlens.llm.line_dedup import drop_repeated_lines
from fleetlens.llm.mixing import mix_sources
from fleetlens.llm.packing import pack_documents
from fleetlens.llm.simhash import near_duplicates
from fleetlens.llm.toxicity import TOXIC_FROM, toxicity
from fleetlens.session import scratch_dir
from fleetlens.sources.tables import table_path


def _in_small_batches(spark: SparkSession) -> None:
    """Whole rows travel to Python and back with their texts: 4 MB at a time keeps a task's memory low."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the classifier chain finds toxic; all stay if there was nothing to learn from."""
    _in_small_batches(spark)
    found = toxicity(docs, queries.labelled_categories(spark, sf_dir), queries.CATEGORIES)
    scored = docs.select(F.struct("*").alias("document"), found["toxic"].alias("toxic"))
    return scored.where(F.col("toxic").isNull() | (F.col("toxic") <= TOXIC_FROM)).select("document.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that an earlier document has; a document without any text left goes too."""
    _in_small_batches(spark)
    shortened = drop_repeated_lines(docs).where("n_dropped = 0 OR text RLIKE '[^\\\\x20\\\\x09-\\\\x0D]'")
    return shortened.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group, that with the smallest id.

    Rows are told apart by a number of their own, as ids can repeat or be missing; a
    document without an id is kept if no other of its group has one.
    """
    _in_small_batches(spark)
    path = scratch_dir(spark, "numbered")
    docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("_row")).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("doc_id", F.col("document.doc_id"))
    found = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "document.text"), shingle_words=3, max_distance=2)
    groups = found.select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    first = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select("document.*")


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or drops documents so that sources reach their target weights."""
    mixed = mix_sources(docs).where("copies > 0")
    copies = F.array_repeat(F.struct(*(F.col(f"`{c}`") for c in docs.columns)), F.col("copies").cast("int"))
    return mixed.select(F.inline(copies))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into training sequences of 2,048 tokens."""
    _in_small_batches(spark)
    return pack_documents(docs, queries.tokenizer("word_bpe_49k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("source mix", mix_by_source),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table, storing what each returns in the shared folder."""
    docs, path = spark.read.parquet(table_path(sf_dir, "documents")), scratch_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
