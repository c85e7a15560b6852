"""Helpers that several operations share: reading documents, storing small intermediates, finding tokenizers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.session import work_dir


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def new_path(spark: SparkSession, name: str) -> str:
    """A path in the shared working folder that no other run uses."""
    return work_dir(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate to the shared working folder and read it back.

    Later steps then don't repeat the work behind it, and a lost executor
    costs only a read.
    """
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def id_fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds
