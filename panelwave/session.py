"""Spark session helpers: building a session, the shared work folder, and
cutting lineage safely.

Long analyses reuse the same intermediate tables (the corrected panel, the
person histories, the training split).  They are written once as Parquet
tables into the shared folder the cluster names in ``spark.checkpoint.dir``
and read back, so a lost executor never forces a recomputation from the raw
deliveries, the query plans downstream stay short, and every later query
reads only the columns it needs (with filters pushed into the scan), which
an RDD checkpoint of whole rows cannot offer.  When a session names no
checkpoint folder, stages are persisted (memory and disk) instead; Spark
then recomputes lost blocks from the lineage.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SPLIT_CONF = "spark.sql.files.maxPartitionBytes"
SMALL_SPLIT = 16 << 20


def build_session(
    app_name: str = "panelwave",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or return) a session with the settings the library relies on.

    Adaptive execution is on so that shuffle partitions coalesce and skewed
    joins are split at run time.  The session time zone is UTC so that
    delivery timestamps print the same everywhere.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the cluster, or ``None`` when unset.

    It is read from the session settings; the SparkContext is pointed at it
    on first use.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def work_dir(spark: SparkSession) -> str:
    """Folder for tables the library stores (panel stores, stream state), below the shared checkpoint folder.

    Fails when the session names none: any other folder might be local to one machine.
    """
    if not checkpoint_dir(spark):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
    return f"{spark.conf.get(CHECKPOINT_CONF).rstrip('/')}/panelwave"


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Jobs started inside read files in pieces of at most 16 MB.

    A task that sorts whole rows before a shuffle holds them uncompressed,
    ten times their size in the file or more; pieces of this size fit into
    its memory, larger ones would be spilled to disk.
    """
    before = spark.conf.get(SPLIT_CONF)
    spark.conf.set(SPLIT_CONF, SMALL_SPLIT)
    try:
        yield
    finally:
        spark.conf.set(SPLIT_CONF, before)


def materialize(df: DataFrame, name: str = "stage", partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Compute ``df`` once and return a DataFrame over the stored rows.

    With a checkpoint folder the rows are written there as a Parquet table in
    a fresh folder of this run (reliable, survives executor loss, truncates
    the lineage, keeps column pruning and filter pushdown for the readers);
    without one they are persisted in executor memory and disk.  A table that is
    partitioned by some columns lets readers skip the files of other values.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        path = f"{spark.conf.get(CHECKPOINT_CONF).rstrip('/')}/panelwave-stages/{name}-{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(path)
        return spark.read.schema(df.schema).parquet(path).select(*df.columns)
    stored = df.persist(StorageLevel.MEMORY_AND_DISK)
    stored.count()
    return stored


def ship_by_value(*module_names: str) -> None:
    """Serialise the named modules with the functions that use them.

    Pandas UDFs of this library run in Python workers that may not have the
    package installed; pickling its modules by value makes each task
    self-contained.
    """
    import sys

    from pyspark import cloudpickle

    for name in module_names:
        module = sys.modules.get(name)
        if module is not None:
            cloudpickle.register_pickle_by_value(module)
