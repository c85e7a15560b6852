"""The corpus pipeline on a folder of tables with nulls and repeated rows."""

from pyspark.sql import functions as F

import corpus_pipeline
from huddle.llm.common import read_documents


def test_stages_keep_clean_documents_and_their_columns(spark, odd_dir):
    docs = before = read_documents(spark, odd_dir)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir)
        assert docs.dtypes == before.dtypes
        docs = docs.checkpoint()
    kept = docs.count()
    assert 0.8 * before.count() < kept < before.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == kept


def test_documents_without_labels_stay(spark, odd_dir):
    docs = read_documents(spark, odd_dir)
    kept = lambda docs: sorted(str(r["doc_id"]) for r in corpus_pipeline.keep_language(spark, docs, odd_dir).collect())
    assert kept(docs.withColumn("lang", F.lit(None).cast("string"))) == kept(docs) != []
