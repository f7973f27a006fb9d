"""A Merkle manifest: one digest for a dataset, and a short proof for every row.

Rows are the leaves of one tree per group, in the order of their ids; the
groups' roots are the leaves of a last tree, whose root stands for the whole
dataset.  Two neighbours become the digest of both, a last node without a
neighbour the digest of itself.

To prove its rows, a leaf partition needs only the nodes that its own leaves
don't give: it works out the smallest set of such nodes for all its rows
together, fetches them once, derives the inner nodes that its proofs share,
and writes out each row's proof by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwave.llm.frames import map_arrow
from panelwave.session import materialize

LEVELS = 10  # of a tree within a partition: 1024 leaves
TOP = "top"  # the tree over the groups' roots; names of groups begin with a mark


def row_digest(columns: Sequence[Column]) -> Column:
    """The digest of a row: each value as text behind its length in bytes, ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def joined_digest(nodes: Sequence[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def missing_nodes(positions: Sequence[int], count: int) -> list[tuple[int, int]]:
    """The nodes (level, position) of a tree of ``count`` leaves that proofs of these leaves need and don't give."""
    found, level, own = [], 0, set(positions)
    while count > 1:
        found += [(level, p ^ 1) for p in sorted(own) if p ^ 1 not in own and p ^ 1 < count]
        own, level, count = {p >> 1 for p in own}, level + 1, (count + 1) >> 1
    return found


def derive_nodes(known: dict[tuple[int, int], str], positions: Sequence[int], count: int) -> str:
    """Add the inner nodes above these leaves to the known ones; gives the root."""
    level, own = 0, set(positions)
    while count > 1:
        own = {p >> 1 for p in own}
        for p in own:
            pair = [known[level, k] for k in (2 * p, 2 * p + 1) if k < count]
            known[level + 1, p] = joined_digest(pair)
        level, count = level + 1, (count + 1) >> 1
    return known[level, 0]


def proof(known: Mapping[tuple[int, int], str], position: int, count: int) -> list[tuple[str | None, bool]]:
    """Per level the neighbour on the way to the root, if there is one, and whether it stands to the left."""
    path, level = [], 0
    while count > 1:
        other = position ^ 1
        path.append((known[level, other] if other < count else None, other < position))
        position, level, count = position >> 1, level + 1, (count + 1) >> 1
    return path


def fold(leaf: str, path: Sequence[tuple[str | None, bool]]) -> str:
    """The root that follows from a leaf and its proof."""
    for other, left in path:
        leaf = joined_digest([leaf] if other is None else [other, leaf] if left else [leaf, other])
    return leaf


def _placed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with their ``position`` within ``tree`` and the tree's ``count``.

    Ranges of the order are sorted each for itself; where a range begins within
    its tree follows from the sizes of those before it.
    """
    keys = ["tree", *order]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    stored = materialize(ranged.select("*", F.monotonically_increasing_id().alias("at")), "ordered-leaves")
    part = F.shiftright("at", 33)
    sizes = stored.groupBy("tree", part.alias("part")).agg(F.count("*").alias("n"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    begins = sizes.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("count"))
    located = stored.withColumn("part", part).join(begins, ["tree", "part"])
    return located.select(*rows.columns, (F.col("at") + F.col("shift")).alias("position"), "count")


def _nodes(leaves: DataFrame, first_level: int) -> DataFrame:
    """The inner nodes of trees from their nodes of one level: ``tree``, ``level``, ``position``, ``count``, ``digest``.

    A pass climbs ``LEVELS`` levels in every part of a tree; a root has a ``count`` of 1.
    """

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                nodes, at, count = [x["digest"] for x in r["nodes"]], r["block"] << LEVELS, r["count"]
                for level in range(r["level"], r["level"] + LEVELS + 1):
                    rows += [(r["tree"], level, at + k, count, x) for k, x in enumerate(nodes)]
                    if count == 1:
                        break
                    nodes = [joined_digest(nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
                    at, count = at >> 1, (count + 1) >> 1
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], arrow)

    schema = T.StructType(
        [
            T.StructField("tree", T.StringType()), T.StructField("level", T.IntegerType()), T.StructField("position", T.LongType()),
            T.StructField("count", T.LongType()), T.StructField("digest", T.StringType()),
        ]
    )
    arrow = pa.schema([("tree", pa.string()), ("level", pa.int32()), ("position", pa.int64()), ("count", pa.int64()), ("digest", pa.string())])
    level, found, current = first_level, None, leaves
    while True:
        blocks = current.groupBy("tree", "count", F.shiftright("position", LEVELS).alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("position", "digest"))).alias("nodes")
        )
        made = materialize(map_arrow(blocks.withColumn("level", F.lit(level)), climb, schema), "tree-nodes")
        found = made if found is None else found.union(made.filter(F.col("level") > level))
        level += LEVELS
        current = made.filter((F.col("level") == level) & (F.col("count") > 1))
        if current.isEmpty():
            return found


def prove_rows(
    docs: DataFrame,
    columns: Sequence[str],
    group_col: str,
    id_col: str = "doc_id",
    received: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Build the manifest of ``docs`` over ``columns`` and check every row against it.

    ``received`` gives columns as they came back from elsewhere; a row's
    digest over these, folded with the proof of the original row, has to give
    the root.  Returns one row per row of ``docs``: the id column as
    ``doc_id``, ``leaf``, ``subroot`` (of its group), ``root``,
    ``proof_sha256`` (of the neighbours on the way to the root, joined),
    ``folded_root`` and ``verified``.

    Null is a group of its own, before all others, and a value of its own.
    Rows with the same or no id are ordered by their digest, so the root
    doesn't depend on the order of the rows.  Other columns are not read.
    """
    col = {c: F.col(f"`{c}`") for c in columns}
    returned = row_digest([(received or {}).get(c, col[c]) for c in columns])
    leaf = row_digest(list(col.values()))
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group_col}`").cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col(f"`{id_col}`").alias("doc_id"), leaf.alias("leaf"), returned.alias("received"))
    placed = _placed(materialize(leaves, "leaves"), ["doc_id", "leaf", "received"])
    parts = materialize(
        placed.groupBy("tree", "count", F.shiftright("position", LEVELS).alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("position", "leaf", "received", "doc_id"))).alias("rows")
        ),
        "leaf-partitions",
    )

    # the top node of every leaf partition, then the trees above these
    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for leaves, count in zip(batch.column("leaves").to_pylist(), batch.column("count").to_pylist(), strict=True):
                for _ in range(LEVELS):
                    if count > 1:
                        leaves, count = [joined_digest(leaves[k : k + 2]) for k in range(0, len(leaves), 2)], (count + 1) >> 1
                found.append((leaves[0], count))
            yield pa.RecordBatch.from_arrays(
                [batch.column("tree"), batch.column("block"), pa.array([n for _, n in found], pa.int64()), pa.array([x for x, _ in found], pa.string())],
                names=["tree", "position", "count", "digest"],
            )

    tops = map_arrow(parts.select("tree", "count", "block", F.col("rows.leaf").alias("leaves")), close, "tree string, position long, count long, digest string")
    nodes = _nodes(materialize(tops, "partition-tops"), LEVELS)
    groups = _placed(nodes.filter("count = 1").select(F.lit(TOP).alias("tree"), F.col("tree").alias("group"), "digest"), ["group"])
    groups = materialize(groups, "group-roots")
    upper = nodes.union(_nodes(groups.select("tree", "position", "count", "digest"), 0)).select("tree", "level", "position", "digest")

    located = parts.join(groups.select(F.col("group").alias("tree"), F.col("position").alias("top_position"), F.col("count").alias("top_count")), "tree")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = []
            for r in batch.to_pylist():
                own = {"for_tree": r["tree"], "block": r["block"]}
                for name, positions, count in ((r["tree"], r["positions"], r["count"]), (TOP, [r["top_position"]], r["top_count"])):
                    wanted += [own | {"tree": name, "level": k, "position": p} for k, p in missing_nodes(positions, count)]
                wanted.append(own | {"tree": "", "level": -1, "position": 0})  # so that a partition that lacks nothing is answered too
            yield pa.RecordBatch.from_pylist(wanted, asked)

    asked = pa.schema([("for_tree", pa.string()), ("block", pa.int64()), ("tree", pa.string()), ("level", pa.int32()), ("position", pa.int64())])
    places = located.select("tree", "block", "count", "top_position", "top_count", F.col("rows.position").alias("positions"))
    missing = map_arrow(places, ask, "for_tree string, block long, tree string, level int, position long")
    node = F.when(F.col("digest").isNotNull(), F.struct((F.col("tree") == TOP).alias("top"), "level", "position", "digest"))
    fetched = missing.join(upper, ["tree", "level", "position"], "left").groupBy(F.col("for_tree").alias("tree"), "block").agg(F.collect_list(node).alias("nodes"))

    id_type = docs.schema[id_col].dataType
    names = ["leaf", "subroot", "root", "proof_sha256", "folded_root"]
    result = T.StructType([T.StructField("doc_id", id_type), *[T.StructField(c, T.StringType()) for c in names], T.StructField("verified", T.BooleanType())])

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            for k, r in enumerate(batch.drop_columns(["ids"]).to_pylist()):
                known, above = ({(n["level"], n["position"]): n["digest"] for n in r["nodes"] if n["top"] == top} for top in (False, True))
                positions, count = r["positions"], r["count"]
                known |= {(0, p): x for p, x in zip(positions, r["leaves"], strict=True)}
                subroot = derive_nodes(known, positions, count)
                above[0, r["top_position"]] = subroot
                root = derive_nodes(above, [r["top_position"]], r["top_count"])
                last = proof(above, r["top_position"], r["top_count"])
                paths = [proof(known, p, count) + last for p in positions]
                folded = [fold(x, path) for x, path in zip(r["received"], paths, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        ids[k].values, pa.array(r["leaves"]), pa.array([subroot] * len(paths)), pa.array([root] * len(paths)),
                        pa.array([joined_digest([x for x, _ in path if x]) for path in paths]), pa.array(folded), pa.array([x == root for x in folded]),
                    ],
                    names=result.names,
                )

    whole = located.join(fetched, ["tree", "block"]).select(
        "count", "top_position", "top_count", "nodes", F.col("rows.position").alias("positions"), F.col("rows.leaf").alias("leaves"),
        F.col("rows.received").alias("received"), F.col("rows.doc_id").alias("ids"),
    )
    return map_arrow(whole, expand, result)
