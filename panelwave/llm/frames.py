"""Helpers shared by the corpus operators."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwave.session import materialize, ship_by_value


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def filled(text_col: str) -> Column:
    """The text column, with null as the empty text."""
    return F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_DEFAULT, SMALL_BATCH = f"{64 << 20}b", f"{8 << 20}b"


def map_arrow(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: T.StructType
) -> DataFrame:
    """``mapInArrow`` whose function needs no copy of this package on the executors.

    Rows with whole texts are large, and a batch is held several times over on
    either side of the border to Python, so from here on the session sends
    batches of at most 8 MB, unless it has a size of its own.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES) == BATCH_DEFAULT:
        conf.set(BATCH_BYTES, SMALL_BATCH)
    ship_by_value(*[name for name in list(sys.modules) if name.startswith(__package__)])
    return df.mapInArrow(function, schema)


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, and the number's column name.

    It serves to carry decisions back to the rows, also where ``doc_id`` is
    null or repeated.  A row of stored files is known by its file and its place
    there, however the files are split when they are read.  Other rows are
    numbered once and stored with their numbers.
    """
    name = free_name(docs, "row_number")
    try:
        place = docs.metadataColumn("_metadata")
        return docs.withColumn(name, F.struct(F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("row"))), name
    except AnalysisException:
        pass
    return materialize(docs.withColumn(name, F.monotonically_increasing_id()), "numbered"), name
