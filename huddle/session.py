"""Session settings and the shared working folder.

Jobs that cut lineage or store tables write below the folder the cluster names
in ``spark.checkpoint.dir``. A local session without one gets a fresh folder of
its own; a cluster session without one is refused, because a machine-local
folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, app: str = "huddle") -> SparkSession:
    """A local session tuned like the cluster profile, for tests and timing."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only locally."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; a cluster run needs a shared folder"
            )
        configured = tempfile.mkdtemp(prefix="huddle-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, configured)
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the shared checkpoint folder, making sure one is set first."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


#: Rows of a table for models that are worth a task of their own.
ROWS_PER_TASK = 5_000


def checkpointed_evenly(df: DataFrame) -> DataFrame:
    """``checkpointed(df)``, with many rows dealt evenly to the cluster's cores.

    A table for models is small in bytes, and the steps that build it deal it by
    team, so it comes in few partitions of unequal size. Fitting goes over its
    rows hundreds of times and waits for the largest partition each time.
    """
    rows = checkpointed(df)
    parts = min(2 * df.sparkSession.sparkContext.defaultParallelism, rows.count() // ROWS_PER_TASK)
    return checkpointed(rows.repartition(parts)) if parts > rows.rdd.getNumPartitions() else rows


#: Rows of a table for models that a task of one fit takes at most.
ROWS_OF_A_TASK = 500_000


def shared_by_fits(df: DataFrame, fits: int) -> DataFrame:
    """An evenly dealt table for ``fits`` models at a time, in no more partitions than each fit has cores.

    Every step of a fit costs a task as much as tens of thousands of rows do,
    so tasks beyond the cores that a fit gets only make all of them wait.
    """
    parts = max(1, df.sparkSession.sparkContext.defaultParallelism // fits)
    return df.coalesce(max(parts, -(-df.count() // ROWS_OF_A_TASK)))


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared working folder (``<checkpoint dir>/huddle/...``)."""
    base = spark.conf.get("spark.huddle.warehouse", None)
    if not base:
        root = ensure_checkpoint_dir(spark)
        base = root.rstrip("/") + "/huddle"
    return "/".join([base.rstrip("/"), *parts])
