"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 3
HELD_OUT_FOLD = 1


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of them, by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(F.col(f"`{id_col}`").cast("string").cast("binary")), F.lit(0)) % FOLDS == HELD_OUT_FOLD


def labelled_sample(rows: DataFrame, per_label: int) -> tuple[DataFrame, dict]:
    """About ``per_label`` of the ``rows`` of each ``label``, or all where there are fewer, and each label's count.

    ``rows`` has the columns ``doc_id`` and ``label``; rows without a label are
    left out.  The choice depends on the ids alone, not on the partitions.
    """
    known = rows.filter("label is not null")
    counts = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("labelled sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chance = F.lit(0.0)
    for value, n in counts.items():
        chance = F.when(F.col("label") == value, per_label / n).otherwise(chance)
    return known.filter(drawn < chance), counts
