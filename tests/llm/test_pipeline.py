"""Stages of the corpus pipeline on tables made up for the tests."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("labelled", [[], [(999, 1, 1), (1000, 0, 0)], [(3, 1, 1)]])
def test_documents_stay_when_labels_teach_nothing(spark, odd_docs, scratch, labelled):
    spark.createDataFrame(labelled, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = corpus_pipeline.remove_toxic(spark, odd_docs, scratch)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in odd_docs.collect())


def test_one_document_of_each_near_duplicate_group_stays(spark):
    rows = [(None, "a text of its own"), (None, "yet other words here"), (None, "said more than once"), (7, "said more than once"),
            (5, "said more than once"), (5, "said more than once"), (5, "one id with two texts"), (None, "no id at all"), (None, "no id at all")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.remove_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted({r for r in rows if r[1] != "said more than once"} | {rows[4]}, key=str)


LABEL = "doc_id bigint, quality int, toxic int"
#: Made-up columns with names that the operators use themselves.
CLASHING = ["key", "bucket", "row", "document", "_row", "_keys", "_owner", "_found", "_copy", "toxic"]


def test_every_stage_returns_foreign_columns_unchanged(spark, odd_docs, no_docs, scratch):
    spark.createDataFrame([], LABEL).write.parquet(f"{scratch}/labels.parquet")
    for docs in (odd_docs, no_docs):
        docs = docs.withColumn("n_chars", F.length("text").cast("bigint")).withColumns({c: F.lit(f"my {c}") for c in CLASHING})
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, scratch)
            rows = kept.collect()
            assert kept.columns == docs.columns and bool(rows) == (not docs.isEmpty()), name
            assert all(r[c] == f"my {c}" for r in rows for c in CLASHING), name
        assert corpus_pipeline.pack(spark, docs, scratch).count() >= docs.count()
