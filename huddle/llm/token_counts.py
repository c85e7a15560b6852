"""Token counts with a digest cache.

The cache is a table of counts by the digest of a text and the digest of a
tokenizer's file. Counting joins the documents to it, encodes one document of
each distinct text that is missing, appends those counts to the cache, and
joins again. A corpus that is counted anew after it has grown costs only the
new texts, and copies cost nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.common import new_path, read_documents, tokenizer_file
from huddle.llm.tokenizing import token_counter

CACHE_SCHEMA = "content string, tokenizer string, n_tokens long"


def tokenizer_version(path: str) -> str:
    """Digest of a tokenizer file; any change of the file makes a new version."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def text_tokens(text: Column, tokenizer: str) -> Column:
    """Number of tokens of each text."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counted = token_counter(tokenizer)
        for batch in batches:
            yield pa.array([counted(t.as_py()) for t in batch], pa.int64())

    return count(text)


def read_cache(spark: SparkSession, cache: str) -> DataFrame:
    """The stored counts, one row per text and tokenizer even if two runs stored the same one."""
    return spark.read.schema(CACHE_SCHEMA).parquet(cache).dropDuplicates(["content", "tokenizer"])


def count_tokens(documents: DataFrame, tokenizer: str, cache: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``n_bytes`` and ``n_tokens`` for every row, using and extending the cache table at path ``cache``.

    Texts are normalised only in that null counts as empty, so that equal
    digests always mean equal counts. Repeated rows stay repeated.
    """
    spark = documents.sparkSession
    version = tokenizer_version(tokenizer)
    content = F.coalesce(F.col(text), F.lit(""))
    keyed = documents.select(F.col(id).alias("id"), content.alias("text"), F.sha2(content.cast("binary"), 256).alias("content"))
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)  # makes a cache where there is none
    stored = read_cache(spark, cache).where(F.col("tokenizer") == version)
    # One row stands for all copies of a missing text. Only ids and digests are grouped, and texts move by id, so a large group of copies meets nowhere.
    missing = keyed.groupBy("content").agg(F.min("id").alias("id")).join(stored, "content", "left_anti")
    named = keyed.join(missing.hint("shuffle_hash").withColumnRenamed("content", "wanted"), keyed["id"].eqNullSafe(missing["id"]) & (F.col("content") == F.col("wanted")), "left_semi")
    counted = named.select("content", F.lit(version).alias("tokenizer"), text_tokens(F.col("text"), tokenizer).alias("n_tokens"))
    counted.write.mode("append").parquet(cache)
    counts = read_cache(spark, cache).where(F.col("tokenizer") == version).select("content", "n_tokens")
    return keyed.select("id", "content", F.octet_length("text").cast("long").alias("n_bytes")).join(counts, "content").select("id", "n_bytes", "n_tokens")


def token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None, cache: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than ``limit`` tokens.

    Name a lasting ``cache`` to share counts between runs; by default each run starts an empty one.
    """
    counts = count_tokens(read_documents(spark, folder), tokenizer or tokenizer_file("byte_bpe_50k.json"), cache or new_path(spark, "token-counts"))
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
