"""Shuffled shards by a two-pass external shuffle.

The first pass scatters records over buckets by a seeded hash, as many as make
a bucket fit in a task's memory. The second shuffles each bucket with
Fisher-Yates and writes it. Buckets follow one another in one global order,
which is cut into shards whose sizes differ by one record at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from huddle.llm.common import new_path, read_documents

#: Bytes of text in a bucket, on average. A task holds one bucket at a time.
BUCKET_BYTES = 16 << 20


def shuffled(records: DataFrame, shards: int, seed: int = 0, id: str = "doc_id", text: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """All records with ``shard`` (0 to ``shards`` - 1) and ``slot``, their place in it, both uniformly random by ``seed``.

    The same records and seed give the same result in any partitioning. Columns
    of the input named ``shard`` or ``slot`` are replaced. The driver holds one
    number for each bucket.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)) + 8
    total = records.agg(F.sum(size)).first()[0] or 0
    buckets = max(shards, -(-total // bucket_bytes))
    records = records.drop("shard", "slot")
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(id), F.crc32(F.col(text).cast("binary"))), F.lit(buckets)).cast("long")
    counts = np.zeros(buckets, np.int64)
    for row in records.groupBy(bucket.alias("bucket")).count().toLocalIterator():
        counts[row["bucket"]] = row["count"]
    first = records.sparkSession.sparkContext.broadcast(np.cumsum(counts) - counts)
    number = int(counts.sum())

    def shuffle(table: pa.Table) -> pa.Table:
        bucket = table["__bucket"][0].as_py()
        table = table.sort_by([("__order", "ascending"), ("__text", "ascending")]).drop_columns(["__bucket", "__order", "__text"])
        table = table.take(np.random.default_rng((seed, bucket)).permutation(len(table)))
        place = first.value[bucket] + np.arange(len(table))
        # Shard s holds the places from ceil(s * number / shards) on.
        shard = place * shards // number
        return table.append_column("shard", pa.array(shard, pa.int32())).append_column("slot", pa.array(place - -(-shard * number // shards), pa.int64()))

    schema = T.StructType([*records.schema.fields, T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])
    keyed = records.withColumns({"__bucket": bucket, "__order": F.col(id), "__text": F.crc32(F.col(text).cast("binary"))})
    return keyed.groupBy("__bucket").applyInArrow(shuffle, schema)


def write_shards(records: DataFrame, path: str, shards: int, **options) -> DataFrame:
    """Write shuffled records to one folder of Parquet files per shard, and return them as stored."""
    placed = shuffled(records, shards, **options)
    placed.write.partitionBy("shard").parquet(path)
    return records.sparkSession.read.schema(placed.schema).parquet(path)


def document_shards(spark: SparkSession, folder: str, path: str | None = None, shards: int = 24) -> DataFrame:
    """Write all documents to 24 shuffled shards and list where each one is.

    Shards differ by one document at most. ``size`` is the text's bytes and 8 more.
    """
    placed = write_shards(read_documents(spark, folder), path or new_path(spark, "shards"), shards)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return placed.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
