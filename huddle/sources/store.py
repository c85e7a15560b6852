"""Stored tables: season-partitioned Parquet with partition-level replacement.

Writes replace only the season partitions present in the written rows
(dynamic partition overwrite), so a job that rebuilds one season, or reruns
after a stop, leaves every other season untouched and converges to the same
table. Merges read only the affected seasons, combine them with the new rows
in a checkpoint (which cuts the read of the table out of the lineage), and
write those seasons back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from huddle.operators.current import latest_per_key
from huddle.session import checkpointed, work_dir


def source_tag(base_dir: str) -> str:
    """A short stable folder name for the tables derived from one input folder."""
    return hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]


def table_dir(spark: SparkSession, base_dir: str, name: str) -> str:
    """Where the tables derived from ``base_dir`` are stored, below the shared work folder."""
    return work_dir(spark, "tables", source_tag(base_dir), name)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_seasons(df: DataFrame, path: str, partition: str = "season", gathered: bool = False) -> None:
    """Write ``df`` partitioned by season, replacing only the seasons it contains.

    Rows are gathered by season first, large seasons in several tasks, so that
    a table gets few files and not one per task and season. Rows that come
    ``gathered`` are written as they are.
    """
    (
        (df if gathered else df.hint("rebalance", partition))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def read_stored(spark: SparkSession, path: str, schema: T.StructType, columns: list[str]) -> DataFrame:
    """Read a stored table with its declared schema, columns in the given order."""
    return spark.read.schema(schema).parquet(path).select(*columns)


def distinct_values(df: DataFrame, column: str) -> list:
    """Distinct values of a low-cardinality column (seasons), collected to plan a write."""
    return sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)


def merge_latest(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    keys: list[str],
    version: str,
    schema: T.StructType,
    partition: str = "season",
) -> list:
    """Upsert ``batch`` into the table at ``path``: per key the newest version wins.

    Only the partitions the batch touches are read and rewritten; keys are
    assumed to stay in one partition (a game keeps its season). Nothing is
    deleted. Applying the same batch again changes nothing.
    """
    columns = [f.name for f in schema.fields]
    batch = batch.select(*columns)
    seasons = distinct_values(batch, partition)
    if not seasons:
        return []
    if path_exists(spark, path):
        existing = read_stored(spark, path, schema, columns).where(F.col(partition).isin(seasons))
        combined = existing.unionByName(batch)
    else:
        combined = batch
    merged = checkpointed(latest_per_key(combined, keys, version))
    write_seasons(merged, path, partition)
    return seasons
