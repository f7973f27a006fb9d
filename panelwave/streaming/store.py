"""A versioned, restartable table store on plain Parquet files.

Deliveries and stream micro-batches are merged into a stored table one
*source* at a time.  Data files are never rewritten in place: a merge writes
new files under ``data/part=<p>/v=<version>`` and then appends one small
commit file to ``_log``, naming the source, a sequence number, and the
folders it made current.  Readers read only committed folders, so

* a merge that stops half-way leaves unreferenced files and no commit, and a
  rerun simply merges the same source again;
* a source already in the log is skipped, so reruns and restarts never apply
  a delivery or a batch twice.

A commit either replaces its parts or adds rows to them.  Adding costs the
size of the source alone; the parts that have grown in this way are settled
together later, each into one new version (see :meth:`VersionedStore.grown_parts`).
The log holds one small file per commit: metadata, never data rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwave.session import small_splits

LOG_SCHEMA = T.StructType(
    [
        T.StructField("source_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("part", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("adds", T.BooleanType()),
    ]
)


class VersionedStore:
    """Table stored as committed versions of parts (see the module notes).

    ``part_column`` names the column whose values split the table into
    parts.  A part consists of its last replacing version and of all that
    were added since.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, part_column: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.part_column = part_column
        self._entries: list[tuple] | None = None

    @property
    def _log_path(self) -> str:
        return f"{self.path}/_log"

    @property
    def _data_path(self) -> str:
        return f"{self.path}/data"

    def log(self) -> list[dict]:
        """All commit entries (small metadata rows), read once and then kept
        up to date by :meth:`commit` (one writer per store)."""
        if self._entries is None:
            try:
                rows = self.spark.read.schema(LOG_SCHEMA).parquet(self._log_path).collect()
            except Exception as exc:  # the log folder does not exist before the first commit
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
                rows = []
            self._entries = [r.asDict() for r in rows]
        return self._entries

    def merged_sources(self) -> set[str]:
        return {r["source_id"] for r in self.log()}

    def current_versions(self) -> list[tuple[str, str]]:
        """``(part, version)`` folders that make up the current table."""
        return sorted((p, v) for p, versions in self._versions().items() for v in versions)

    def _versions(self) -> dict[str, list[str]]:
        held: dict[str, list[str]] = {}
        for r in sorted(self.log(), key=lambda r: r["seq"]):
            if r["part"] is not None:
                held[r["part"]] = [*(held.get(r["part"], []) if r["adds"] else []), r["version"]]
        return held

    def grown_parts(self) -> list[str]:
        """Parts that hold added rows."""
        last = {(r["part"], r["version"]) for r in self.log() if r["adds"]}
        return sorted(p for p, versions in self._versions().items() if (p, versions[-1]) in last)

    def _read_folders(self, folders: Sequence[tuple[str, str]]) -> DataFrame:
        read_schema = T.StructType(
            [f for f in self.schema.fields if f.name != self.part_column]
            + [T.StructField("part", T.StringType()), T.StructField("v", T.StringType())]
        )
        if not folders:
            empty = self.spark.createDataFrame([], self.schema)
            return empty
        paths = [f"{self._data_path}/part={p}/v={v}" for p, v in folders]
        raw = self.spark.read.schema(read_schema).option("basePath", self._data_path).parquet(*paths)
        part_type = self.schema[self.part_column].dataType
        return raw.withColumn(self.part_column, F.col("part").cast(part_type)).select(*self.schema.fieldNames())

    def read(self) -> DataFrame:
        """The current table."""
        return self._read_folders(self.current_versions())

    def read_parts(self, parts: Sequence[str]) -> DataFrame:
        """The current rows of the given parts only."""
        wanted = set(parts)
        return self._read_folders([(p, v) for p, v in self.current_versions() if p in wanted])

    def next_sequence(self) -> int:
        """The number that the next commit gets."""
        return max([r["seq"] for r in self.log()], default=0) + 1

    def commit(self, source_id: str, rows: DataFrame, parts: Sequence[str], adds: bool = False) -> None:
        """Write ``rows`` as the new version of ``parts``, or add them, and record the commit; without parts, the source alone."""
        version = uuid.uuid4().hex
        self.write(rows, F.lit(version))
        self.record(source_id, parts, version, adds)

    def write(self, rows: DataFrame, version: Column) -> None:
        """Write ``rows``, each below its ``version``, which counts once it is recorded."""
        out = rows.withColumn("part", F.col(self.part_column).cast("string")).withColumn("v", version)
        with small_splits(rows.sparkSession):
            out.drop(self.part_column).write.mode("append").partitionBy("part", "v").parquet(self._data_path)

    def record(self, source_id: str, parts: Sequence[str], version: str, adds: bool = False) -> None:
        """Commit what was written as ``version`` of ``parts``."""
        seq = self.next_sequence()
        entries = [(source_id, seq, str(p), version, adds) for p in parts] or [(source_id, seq, None, version, adds)]
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._log_path)
        self.log().extend(dict(zip(LOG_SCHEMA.fieldNames(), e)) for e in entries)


def completed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose Spark write job committed (they hold ``_SUCCESS``), sorted."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(marker)
    if found is None:
        return []
    return sorted(str(status.getPath().getParent().toString()) for status in found)
