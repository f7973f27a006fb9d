"""Dealing documents into shards of equal bytes, with built-in functions only.

Documents are ordered by a hash of their text, so copies stay together.  A
sample in which a document's chance grows with its size gives the splitters:
its plain quantiles are quantiles of the bytes.  The ranges between splitters
are what tasks work on; a range with too many bytes is subdivided by text, and
a text whose copies alone fill a range by document.  Running sums then place
every document at its byte position, and shards are equal slices of that line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwave.llm.frames import filled
from panelwave.session import materialize

FRAME_BYTES = 8  # what a record takes besides its text
SAMPLES_PER_RANGE = 40
ROWS_PER_RANGE = 500_000
RANGES_PER_SHARD = 8


def _constants(numbers: list[int]) -> Column:
    """An array of longs; Spark folds the parsing away, however long it is."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<bigint>")


def _range_of(key: Column, splitters: list[int]) -> Column:
    """How many of the sorted ``splitters`` are at most ``key``, by binary search."""
    steps = [2**k for k in reversed(range(len(splitters).bit_length()))]
    table, n = _constants(splitters), F.lit(len(splitters))
    return F.aggregate(
        F.array(*[F.lit(s) for s in steps]),
        F.lit(0),
        lambda at, step: F.when((at + step <= n) & (F.get(table, at + step - 1) <= key), at + step).otherwise(at),
    )


def shard_by_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every row of ``docs`` to one of ``shards`` shards of nearly equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and a frame of 8;
    null has no text), ``text_crc32``, ``shard`` and ``slot``, the place in the
    shard, without gaps.  Copies of a text share a shard unless together they
    are larger than a range.  Repeated rows are dealt like any others, and a
    table with fewer rows than shards leaves shards empty.
    """
    text = filled(text_col)
    rows = materialize(
        docs.select(
            F.col(f"`{id_col}`").alias("doc_id"),
            (F.octet_length(text) + FRAME_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
        ),
        "shard-keys",
    )
    whole = rows.agg(F.count("*").alias("n"), F.sum("size").alias("size")).first()
    total = whole["size"] or 1
    ranges = max(shards * RANGES_PER_SHARD, whole["n"] // ROWS_PER_RANGE)

    # Splitters: the share of a document in the sample is its share of the bytes.
    wanted = ranges * SAMPLES_PER_RANGE
    chance = F.col("size") * F.lit(wanted / total)
    drawn = F.pmod(F.xxhash64("doc_id", "key", F.lit("sample")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    sample = sorted(r["key"] for r in rows.filter(drawn < chance).select("key").collect())
    quantiles = [sample[k * len(sample) // ranges] for k in range(1, ranges)] if sample else []
    # A key that takes several quantiles gets a range of its own, between itself and the next key.
    heavy = {a for a, b in zip(quantiles, quantiles[1:], strict=False) if a == b}
    splitters = sorted({*quantiles, *(k + 1 for k in heavy if k < (1 << 63) - 1)})

    # Fewer texts than ranges can be larger than a range.
    by_text = rows.groupBy("key").agg(F.sum("size").alias("size")).filter(F.col("size") > F.lit(total / ranges))
    large = sorted(r["key"] for r in by_text.select("key").collect())
    found = F.get(_constants(large), _range_of(F.col("key"), large) - 1) if large else F.lit(None)

    placed = rows.withColumn("range", _range_of(F.col("key"), splitters)).withColumn("divided", found.eqNullSafe(F.col("key")))
    sizes = {r["range"]: r["size"] for r in placed.groupBy("range").agg(F.sum("size").alias("size")).collect()}
    pieces = [1 + 2 * sizes.get(k, 0) * ranges // total // 3 for k in range(len(splitters) + 1)]
    first = _running(pieces)
    split = F.get(_constants(pieces), F.col("range"))
    member = F.when(F.col("divided"), F.xxhash64("doc_id")).otherwise(F.xxhash64("key"))
    placed = placed.withColumn("piece", F.get(_constants(first), F.col("range")) + F.pmod(member, split))
    held = {r["piece"]: r["size"] for r in placed.groupBy("piece").agg(F.sum("size").alias("size")).collect()}
    starts = _running([held.get(k, 0) for k in range(sum(pieces))])
    start = F.get(_constants(starts), F.col("piece").cast("int"))

    by_piece = Window.partitionBy("piece").orderBy("key", "doc_id")
    before = F.sum("size").over(by_piece.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    together = F.min("before").over(Window.partitionBy("piece", "key"))
    position = start + F.when(F.col("divided"), F.col("before")).otherwise(together)
    dealt = materialize(
        placed.withColumn("before", before)
        .withColumn("shard", F.floor(position * F.lit(shards) / F.lit(total)).cast("int"))
        .withColumn("place", F.row_number().over(Window.partitionBy("piece", "shard").orderBy("key", "doc_id")) - 1)
        .select("doc_id", "size", "text_crc32", "shard", "piece", "place"),
        "shard-places",
    )
    counts = dealt.groupBy("shard", "piece").agg(F.count("*").alias("n"))
    earlier = counts.select(
        "shard", "piece", (F.sum("n").over(Window.partitionBy("shard").orderBy("piece")) - F.col("n")).alias("earlier")
    )
    # One row per piece, and one more where a shard ends within it.
    return dealt.join(F.broadcast(earlier), ["shard", "piece"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("earlier") + F.col("place")).alias("slot")
    )


def _running(sizes: list[int]) -> list[int]:
    """What lies before each entry."""
    out, before = [], 0
    for size in sizes:
        out.append(before)
        before += size
    return out
