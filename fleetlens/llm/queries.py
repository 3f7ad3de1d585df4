"""Corpus queries over the stored tables; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import quality
from fleetlens.llm.licenses import find_licenses
from fleetlens.llm.line_dedup import drop_repeated_lines
from fleetlens.llm.mixing import mix_sources
from fleetlens.llm.packing import pack_documents
from fleetlens.llm.permutation_index import nearest_neighbours
from fleetlens.llm.secrets import secrets
from fleetlens.llm.simhash import near_duplicates
from fleetlens.llm.token_counts import token_count
from fleetlens.llm.token_files import read_token_files, write_token_files
from fleetlens.llm.tokens import read_tokenizer
from fleetlens.llm.toxicity import TOXIC_FROM, toxicity
from fleetlens.session import scratch_dir
from fleetlens.sources.tables import table_path


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def tokenizer(name: str) -> str:
    """The definition of a tokenizer in the folder that TOKENIZER_DIR names."""
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the corpus as packed token files and reads them back: each document's place, length and checksum."""
    path = scratch_dir(spark, "token-files")
    write_token_files(_documents(spark, data_dir), path, tokenizer("byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


#: Tokens that fit into one training sequence.
SEQUENCE_TOKENS = 2048


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training sequence."""
    counted = _documents(spark, data_dir).select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                                                 token_count(spark, "text", tokenizer("word_bpe_49k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs the corpus into as few training sequences of 2,048 tokens as best-two-fit can."""
    return pack_documents(_documents(spark, data_dir), tokenizer("word_bpe_49k.json"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the pattern kinds, their digest, and all spans."""
    found = _documents(spark, data_dir).select("doc_id", secrets("text").alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"), count("key").alias("n_key"), count("signed").alias("n_signed"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by 64-bit fingerprints of three-word shingles."""
    found = near_duplicates(_documents(spark, data_dir), shingle_words=3, max_distance=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document that an earlier one has too, and the digest of what is left."""
    shortened = drop_repeated_lines(_documents(spark, data_dir).select("doc_id", "text"))
    return shortened.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every text and whether it passes the fixed limits and the outlier test."""
    return quality.quality_verdicts(_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources have target weights."""
    mixed = mix_sources(_documents(spark, data_dir).select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def license_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are a known licence text, or declare one in a line of their own."""
    return find_licenses(_documents(spark, data_dir)).select("doc_id", "license", "notices")


#: Labelled categories in the order of the classifier chain; low quality is learned first.
CATEGORIES = ["low_quality", "toxic"]


def labelled_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels table with a 0/1 column for each of the categories."""
    return spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of each category for every document, and whether it counts as toxic; null if no labels teach it."""
    docs = _documents(spark, data_dir)
    scored = docs.select("doc_id", toxicity(docs, labelled_categories(spark, data_dir), CATEGORIES).alias("p"))
    return scored.select("doc_id", "p.*").select("doc_id", *CATEGORIES, (F.col("toxic") > TOXIC_FROM).alias("is_toxic"))
