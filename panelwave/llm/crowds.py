"""Links between documents that share enough of their elements, as a blocked sparse matrix product.

Documents are the rows of a matrix with a column per element (an n-gram).  Its
product with itself counts the elements that two documents share; a bound on
that count follows from their sizes.  Only documents that stand together, by
having some key in common, directly or through others, are multiplied.  A large
crowd is cut into tiles: first every tile with itself, then those rows that
didn't join the crowd's main component with all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwave.llm.frames import map_arrow
from panelwave.llm.words import mixed
from panelwave.session import materialize

TILE_ROWS, TILE_ELEMENTS = 1024, 1 << 20
DENSE_COLUMNS = 1024  # multiplied at a time
PAIRS_AT_ONCE = 1 << 22
FILTER_BITS = 1 << 24  # 2 MB, however many documents there are


def node_of(elements: np.ndarray) -> int:
    """One number for a set of elements."""
    return int(mixed(mixed(elements).sum(keepdims=True) + np.uint64(len(elements))).view(np.int64)[0])


def connected(links: DataFrame) -> DataFrame:
    """The smallest member (``root``) of the component of each ``row`` that occurs in the links ``a``, ``b``.

    Every round takes over the smallest root among the neighbours and then
    that root's own root, so chains shorten by more than half.
    """
    both = materialize(
        links.select("a", "b").union(links.select("b", "a")).distinct(), "links"
    )
    roots = materialize(both.groupBy(F.col("a").alias("row")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "roots")
    while True:
        near = (
            both.join(roots.withColumnRenamed("row", "b"), "b")
            .groupBy(F.col("a").alias("row"))
            .agg(F.min("root").alias("near"))
        )
        nearer = roots.join(near, "row").select("row", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        jump = roots.select(F.col("row").alias("root"), F.col("root").alias("next"))
        moved = materialize(
            nearer.join(jump, "root", "left").select("row", "old", F.least("root", F.coalesce("next", "root")).alias("root")),
            "roots",
        )
        roots = moved.select("row", "root")
        if moved.filter("root != old").isEmpty():
            return roots


def overlaps(x: list[np.ndarray], y: list[np.ndarray]) -> np.ndarray:
    """How many elements each set of ``x`` shares with each of ``y``: the product of their incidence matrices."""
    columns, column = np.unique(np.concatenate([*x, *y]), return_inverse=True)
    x_row, y_row = (np.repeat(np.arange(len(s)), [len(own) for own in s]) for s in (x, y))
    x_column, y_column = column[: len(x_row)], column[len(x_row) :]
    x_count, y_count = (np.bincount(c, minlength=len(columns)) for c in (x_column, y_column))
    counts = np.zeros((len(x), len(y)), np.float32)
    often = x_count * y_count * 50 > len(x) * len(y)
    place = np.cumsum(often) - 1
    for first in range(0, int(often.sum()), DENSE_COLUMNS):
        parts = []
        for row, col, n in ((x_row, x_column, len(x)), (y_row, y_column, len(y))):
            here = often[col] & (place[col] >= first) & (place[col] < first + DENSE_COLUMNS)
            part = np.zeros((n, DENSE_COLUMNS), np.float32)
            part[row[here], place[col[here]] - first] = 1
            parts.append(part)
        counts += parts[0] @ parts[1].T
    # a rare column adds 1 for each pair of rows that have it
    order = np.argsort(y_column, kind="stable")
    y_start = np.cumsum(y_count) - y_count
    rare = ~often[x_column] & (y_count[x_column] > 0)
    row, col = x_row[rare], x_column[rare]
    flat, done = counts.ravel(), np.cumsum(y_count[col])
    first = 0
    while first < len(row):
        end = max(first + 1, int(np.searchsorted(done, (done[first - 1] if first else 0) + PAIRS_AT_ONCE)))
        n = y_count[col[first:end]]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        other = y_row[order[np.repeat(y_start[col[first:end]], n) + within]]
        np.add.at(flat, np.repeat(row[first:end], n) * len(y) + other, 1)
        first = end
    return counts


def linked_rows(x: list[np.ndarray], y: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a row of ``x`` and one of ``y`` that join all rows that links connect, a few for each component."""
    common = overlaps(x, y).astype(np.int64)
    sizes = np.array([len(s) for s in x])[:, None] + np.array([len(s) for s in y])[None, :]
    alike = common * (100 + percent) >= percent * sizes
    open_x, open_y, found = np.ones(len(x), bool), np.ones(len(y), bool), []
    for start in range(len(x)):
        edge, hub = [start] if open_x[start] else [], None
        open_x[start] = False
        while edge:
            row = edge.pop()
            new_y = np.flatnonzero(alike[row] & open_y)
            open_y[new_y] = False
            found += [(start, k) for k in new_y.tolist()]
            for k in new_y.tolist():
                new_x = np.flatnonzero(alike[:, k] & open_x)
                open_x[new_x] = False
                hub = k if hub is None else hub
                found += [(j, hub) for j in new_x.tolist()]
                edge += new_x.tolist()
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def _standing_together(keys: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` that connect the nodes with a common key; a frequent key is spread over many ranges."""
    ordered = keys.repartitionByRange("key", "node").sortWithinPartitions("key", "node")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None  # key and smallest node of the first and of the last run
        for batch in batches:
            if not batch.num_rows:
                continue
            key, node = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if last is not None:
                key, node = np.append(last[0], key), np.append(last[1], node)
            begins = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            leader = np.repeat(node[begins], np.diff(np.append(begins, len(key))))
            first, last = first or (key[0], node[0]), (key[-1], leader[-1])
            met = leader != node
            yield pa.RecordBatch.from_arrays([pa.array(leader[met]), pa.array(node[met]), pa.nulls(int(met.sum()), pa.int64())], names=["a", "b", "key"])
        if last is not None:  # a key may go on in the next range
            ends = np.array([first, last], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 1]), pa.array(ends[:, 1]), pa.array(ends[:, 0])], names=["a", "b", "key"])

    found = materialize(map_arrow(ordered, meet, "a long, b long, key long"), "common-keys")
    ends = found.filter("key is not null")
    across = ends.join(ends.groupBy("key").agg(F.min("a").alias("first")), "key").select(F.col("first").alias("a"), "b")
    return found.filter("key is null").select("a", "b").union(across.filter("a != b")).distinct()


def _products(tiles: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` within each ``tile``, between rows marked ``left`` and rows marked ``right``."""

    def multiply(rows: pa.Table) -> pa.Table:
        node, sets = rows["node"].to_numpy(), [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["elements"]]
        left, right = (np.flatnonzero(rows[c].to_numpy()) for c in ("left", "right"))
        if not len(left) or not len(right):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        a, b = linked_rows([sets[k] for k in left], [sets[k] for k in right], percent)
        a, b = node[left[a]], node[right[b]]
        return pa.table({"a": a[a != b], "b": b[a != b]})

    return tiles.groupBy("crowd", "tile").applyInArrow(multiply, "a long, b long")


def link_crowds(
    outlines: DataFrame, texts: DataFrame, sets_of: Callable[[pa.Array], Iterator[np.ndarray]], percent: int
) -> DataFrame:
    """The component (``root``) of each node (``row``) that is linked with another.

    ``outlines`` has a ``node`` and its ``keys``; linked nodes must share a
    key, directly or through others.  ``sets_of`` gives the sorted elements of
    each of the ``texts`` that the nodes come from.
    """
    crowds = connected(_standing_together(outlines.select(F.explode("keys").alias("key"), "node"))).select(
        F.col("row").alias("node"), F.col("root").alias("crowd")
    )

    # Only documents that stand with others are read as sets again.  The filter lets a few more through.
    bit = F.pmod("node", F.lit(FILTER_BITS))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(bit, F.lit(64)).cast("int"))
    marks = crowds.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(mask).alias("bits")).toArrow()
    wanted = np.zeros(FILTER_BITS // 64, np.int64)
    wanted[marks["at"].to_numpy()] = marks["bits"].to_numpy()

    def sets_of_crowds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for elements in sets_of(batch.column(0)):
                node = node_of(elements) if len(elements) else 0
                at = node % FILTER_BITS
                if len(elements) and int(wanted[at >> 6]) >> (at & 63) & 1:
                    found.append((node, len(elements), elements.tobytes()))
            columns = list(zip(*found, strict=True)) or [[], [], []]
            kinds = (pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["node", "n", "elements"])

    sets = map_arrow(texts.select("text"), sets_of_crowds, "node long, n long, elements binary").join(crowds, "node")
    rows = materialize(sets.dropDuplicates(["node"]), "crowd-sets")
    sizes = rows.groupBy("crowd").agg(F.count("*").alias("rows"), F.sum("n").alias("held"))
    tiles = F.ceil(F.greatest(F.col("rows") / TILE_ROWS, F.col("held") / TILE_ELEMENTS)).cast("int")
    tiled = rows.join(sizes.select("crowd", tiles.alias("tiles")), "crowd")
    place = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    yes = F.lit(True)
    within = tiled.select("crowd", F.array(place).alias("tile"), "node", "elements", yes.alias("left"), yes.alias("right"))
    links = materialize(_products(within, percent), "crowd-links")
    roots = connected(links)

    large = tiled.filter("tiles > 1").join(roots.withColumnRenamed("row", "node"), "node", "left").withColumn("root", F.coalesce("root", "node"))
    members = large.groupBy("crowd", "root").agg(F.count("*").alias("n"))
    main = members.groupBy("crowd").agg(F.max(F.struct("n", "root"))["root"].alias("main"), F.sum("n").alias("all"), F.max("n").alias("most"))
    outside = F.ceil((F.col("all") - F.col("most")) * F.col("tiles") / F.col("all")).cast("int")
    apart = large.join(main.filter("all > most"), "crowd").select(
        "crowd", "tiles", "node", "elements", (F.col("root") != F.col("main")).alias("out"), outside.alias("out_tiles")
    )
    own_out = F.pmod(F.xxhash64("node"), F.col("out_tiles")).cast("int")
    columns = ["crowd", "tile", "node", "elements", "left", "right"]
    # every tile of rows outside the main component meets every tile of all rows
    as_left = apart.filter("out").withColumn("to", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "crowd", F.array(own_out, "to").alias("tile"), "node", "elements", yes.alias("left"), F.lit(False).alias("right")
    )
    as_right = apart.withColumn("to", F.explode(F.sequence(F.lit(0), F.col("out_tiles") - 1))).select(
        "crowd", F.array("to", place).alias("tile"), "node", "elements", F.lit(False).alias("left"), yes.alias("right")
    )
    across = materialize(_products(as_left.select(columns).union(as_right.select(columns)), percent), "crowd-links")
    if not across.isEmpty():
        roots = connected(links.union(across))

    return roots
