"""Filtering web pages by rules on host and path.

The rules become one sorted array of 64-bit digests beside their full strings,
in a file that every executor fetches once and maps into memory.  A url is
looked up by its host and every parent domain, each with as much of the path
as some rule has; all look-ups of a batch are one vectorised binary search,
and a hit counts only if the stored string is the same.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwave.llm.frames import map_arrow
from panelwave.session import work_dir

URLS_AT_ONCE = 5_000
HEADER_BYTES = 16


def pack_rules(rules: Iterable[tuple[str, str]]) -> bytes:
    """The look-up file for ``(verdict, rule)`` pairs, a rule being host and path, like ``example.com/en/``.

    It holds the number of rules, the length of the strings, the sorted
    digests, the end of each string, and the strings as JSON lines.
    """
    entries = sorted((xxhash.xxh64_intdigest(rule), rule, verdict) for verdict, rule in set(rules))
    lines = [json.dumps([rule, verdict]).encode() for _, rule, verdict in entries]
    ends = np.cumsum([len(x) for x in lines], dtype=np.uint64) if lines else np.empty(0, np.uint64)
    head = np.array([len(lines), sum(map(len, lines))], np.uint64)
    return head.tobytes() + np.array([e[0] for e in entries], np.uint64).tobytes() + ends.tobytes() + b"".join(lines)


class RuleTable:
    """A memory-mapped look-up file."""

    def __init__(self, path: str):
        n = int(np.memmap(path, np.uint64, "r", shape=(2,))[0])
        numbers = np.memmap(path, np.uint64, "r", HEADER_BYTES, (2 * n,)) if n else np.empty(0, np.uint64)
        self.keys, self.ends = numbers[:n], numbers[n:]
        self.strings = np.memmap(path, np.uint8, "r", HEADER_BYTES + 16 * n) if n else np.empty(0, np.uint8)
        self.path_lengths = sorted({len(self.entry(k)[0].partition("/")[2]) + 1 for k in range(n)}, reverse=True)

    def entry(self, k: int) -> tuple[str, str]:
        start = int(self.ends[k - 1]) if k else 0
        rule, verdict = json.loads(self.strings[start : int(self.ends[k])].tobytes())
        return rule, verdict

    def candidates(self, host: str, path: str) -> list[str]:
        """What a rule that fits may look like."""
        names = host.split(".")
        parents = [".".join(names[k:]) for k in range(len(names))]
        return [parent + path[:n] for parent in parents for n in self.path_lengths if n <= len(path)]

    def judge(self, hosts: list[str], paths: list[str]) -> Iterator[tuple[str, str] | None]:
        """The longest rule that fits each url, with its verdict."""
        tries = [self.candidates(h, p) for h, p in zip(hosts, paths, strict=True)]
        flat = [c for t in tries for c in t]
        digests = np.fromiter((xxhash.xxh64_intdigest(c) for c in flat), np.uint64, len(flat))
        at = np.searchsorted(self.keys, digests)
        hit = at < len(self.keys)
        hit[hit] = self.keys[at[hit]] == digests[hit]
        found: dict[int, tuple[str, str]] = {}
        for k in np.flatnonzero(hit).tolist():
            place = int(at[k])
            while place < len(self.keys) and self.keys[place] == digests[k]:  # past other strings with this digest
                rule = self.entry(place)
                if rule[0] == flat[k]:
                    found[k] = rule
                    break
                place += 1
        start = 0
        for t in tries:
            fits = [found[k] for k in range(start, start + len(t)) if k in found]
            start += len(t)
            yield max(fits, key=lambda r: len(r[0]), default=None)


def _share(spark: SparkSession, content: bytes) -> str:
    """Put a file where every executor can fetch it; returns its name there."""
    name = f"url-rules-{hashlib.sha256(content).hexdigest()[:32]}.bin"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{work_dir(spark)}/url-rules/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray(content))
    finally:
        out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def filter_urls(
    pages: DataFrame,
    rules: Iterable[tuple[str, str]],
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = "allow",
) -> DataFrame:
    """Judge every row of ``pages`` by the longest rule that fits its url.

    A rule fits its host and all subdomains if the url's path starts with the
    rule's path.  Returns the id column, ``host`` (A-Z in lower case),
    ``path``, ``rule`` (null if none fits) and ``verdict`` (then ``default``).
    A null url, or one without ``://``, has an empty host and path.  Repeated
    rows are judged alike.
    """
    name = _share(pages.sparkSession, pack_rules(rules))
    url = F.coalesce(F.col(f"`{url_col}`"), F.lit(""))
    parts = pages.select(
        F.col(f"`{id_col}`"),
        F.translate(
            F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
        ).alias("host"),
        F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1).alias("path"),
    )
    schema = T.StructType(
        [
            T.StructField(id_col, pages.schema[id_col].dataType),
            *[T.StructField(c, T.StringType()) for c in ("host", "path", "rule", "verdict")],
        ]
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = RuleTable(SparkFiles.get(name))
        for whole in batches:
            for at in range(0, len(whole), URLS_AT_ONCE):
                batch = whole.slice(at, URLS_AT_ONCE)
                found = list(table.judge(batch.column(1).to_pylist(), batch.column(2).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [
                        *batch.columns,
                        pa.array([r and r[0] for r in found], pa.string()),
                        pa.array([r[1] if r else default for r in found], pa.string()),
                    ],
                    names=schema.names,
                )

    return map_arrow(parts, judge, schema)
