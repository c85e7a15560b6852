"""From raw documents to packed training sequences: the stages of a corpus, in order.

Each stage takes all documents that the one before kept and returns them with
the same columns; the last returns where every piece of every document goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.common import read_documents, stored, tokenizer_file
from huddle.llm.credentials import redact
from huddle.llm.decontamination import drop_contaminated
from huddle.llm.language import UNDETERMINED, identify, train
from huddle.llm.near_duplicates import drop_near_duplicates
from huddle.llm.packing import pack_documents


def keep_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in some language; those without any letters go.

    Without any labelled document no language can be told, and all with letters stay.
    """
    model = train(docs, tokenizer_file("piece_bpe_32k.model"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(identify(F.col("text"), model, spark)["lang"] != UNDETERMINED)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every credential, and ``n_chars`` to match."""
    cleaned = redact(docs.withColumn("__length", F.length("text")))
    changed = F.length("text") != F.col("__length")
    return cleaned.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every piece of every document goes in sequences of at most 4096 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_language),
    ("near-duplicate removal", keep_one_copy),
    ("benchmark decontamination", keep_uncontaminated),
    ("secret removal", hide_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder, storing what each one returns."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
