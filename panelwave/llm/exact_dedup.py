"""Exact deduplication by sorting the texts.

Two texts are equal when they are the same after removing ASCII white space.
Sampled splitters range-partition the rows in the order of their normalised
bytes, an external sort brings equal texts next to each other, and every text
is compared in full with its neighbour.  Texts that share their first bytes
are ordered by a digest, so splitters stay short and a common opening line
does not fill one partition; copies of one text are ordered by preference, so
a text that is a third of all rows spreads over many partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwave.llm.frames import filled, map_arrow
from panelwave.session import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"
PREFIX_BYTES = 32
ROWS_AT_ONCE = 50_000


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the groups of equal texts in ``docs``.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the id of the
    row that stays: the longest original text, then the smallest id),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.  Null
    counts as empty, and all empty texts are equal.  Where rows repeat with
    their id, exactly one of them is kept.  Other columns are not read.
    """
    id_type = docs.schema[id_col].dataType
    keys = ["prefix", "text_sha256", "shorter", "doc_id"]
    texts = (
        docs.select(F.col(f"`{id_col}`").alias("doc_id"), filled(text_col).alias("text"))
        .select("doc_id", (-F.length("text")).alias("shorter"), F.regexp_replace("text", WHITE_SPACE, "").alias("body"))
        .select("*", F.sha2("body", 256).alias("text_sha256"))
        .select("*", F.substring(F.col("body").cast("binary"), 1, PREFIX_BYTES).alias("prefix"))
    )
    ordered = texts.repartitionByRange(*keys).sortWithinPartitions(*keys)
    schema = T.StructType(
        [
            T.StructField("doc_id", id_type),
            T.StructField("keep_id", id_type),
            T.StructField("group_size", T.LongType()),
            T.StructField("kept", T.BooleanType()),
            T.StructField("text_sha256", T.StringType()),
            T.StructField("shorter", T.IntegerType()),
            T.StructField("part", T.IntegerType()),
            T.StructField("at_edge", T.BooleanType()),
        ]
    )

    def match_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        slim, starts, last = [], [], None
        for batch in batches:
            if batch.num_rows:
                body = batch.column("body")
                new = np.ones(len(body), bool)
                new[0] = last is None or last != body[0].as_py()
                new[1:] = pc.not_equal(body[1:], body[:-1]).to_numpy(zero_copy_only=False)
                last = body[-1].as_py()
                starts.append(new)
                slim.append(batch.select(["doc_id", "shorter", "text_sha256"]))
        if not slim:
            return
        # only ids, lengths and digests of one partition are held, no texts
        rows = pa.Table.from_batches(slim)
        new = np.concatenate(starts)
        run = np.cumsum(new) - 1
        first, size = np.flatnonzero(new), np.bincount(run)
        for at in range(0, len(new), ROWS_AT_ONCE):
            some, r = rows.slice(at, ROWS_AT_ONCE).combine_chunks(), run[at : at + ROWS_AT_ONCE]
            yield from pa.table(
                {
                    "doc_id": some["doc_id"],
                    "keep_id": rows["doc_id"].take(pa.array(first[r])),
                    "group_size": pa.array(size[r], pa.int64()),
                    "kept": pa.array(new[at : at + ROWS_AT_ONCE]),
                    "text_sha256": some["text_sha256"],
                    "shorter": some["shorter"],
                    "part": pa.array(np.full(len(r), part, np.int32)),
                    "at_edge": pa.array((r == 0) | (r == run[-1])),
                }
            ).combine_chunks().to_batches()

    runs = materialize(map_arrow(ordered, match_neighbours, schema), "equal-texts")
    # A group can only go on in another partition from the first or last run: two rows per partition.
    edges = (
        runs.filter("at_edge and kept")
        .groupBy("text_sha256")
        .agg(
            F.min(F.struct("shorter", "keep_id", "part")).alias("best"),
            F.sum("group_size").alias("total"),
        )
    )
    joined = runs.join(F.broadcast(edges), "text_sha256", "left")
    return joined.select(
        "doc_id",
        F.when(F.col("total").isNull(), F.col("keep_id")).otherwise(F.col("best.keep_id")).alias("keep_id"),
        F.coalesce("total", "group_size").alias("group_size"),
        (F.col("kept") & (F.col("best").isNull() | (F.col("best.part") == F.col("part")))).alias("kept"),
        "text_sha256",
    )
