"""A Merkle manifest of a dataset, and proofs that copies of its documents are unchanged.

Each document is a leaf: the SHA-256 of its fields. Every 16 consecutive nodes
of a source, in the order of doc_id, have a parent, up to the source's subroot;
the subroots, in the order of the sources, are joined the same way up to the
root. Whoever holds the root can check one document with the nodes beside its
path (its proof) and needs no other document.

Proofs are made for whole blocks of leaves at once (an octopus multiproof). A
block is a run of up to 16^2 leaves below one node. All nodes that its proofs need
lie in the block, where they are derived once from the leaves, or beside the
path from the block to the root. Only the latter are fetched, once per block,
and handed down the tree from the root, so no node is asked for by more than
the blocks below it. Each proof is then put together in the block's own task.

Defined results: a null field counts as `-`, which differs from every value. A
null source comes before ''. Null and equal ids are ordered by the leaf after
the id, so repeated rows give the same root in any order. An empty table has
no leaves and no root.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.text import materialized
from courtline.operators.joins import broadcast_if_small

WIDTH = 16
LEVELS = 2  # levels within a block
BLOCK = WIDTH ** LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_HEX = 64


def leaf_digest(fields: dict[str, Column]) -> Column:
    """The leaf of a document: its `FIELDS` as text, each after its length in bytes, null as `-`."""
    texts = [fields[f].cast("string") for f in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


def _parent(digests: list[bytes]) -> bytes:
    return sha256(b"".join(digests)).hexdigest().encode()


def _levels(leaves: list[bytes], height: int) -> list[list[bytes]]:
    """The nodes of a block from its leaves up, `height` levels above them."""
    levels = [leaves]
    for _ in range(height):
        levels.append([_parent(levels[-1][i:i + WIDTH]) for i in range(0, len(levels[-1]), WIDTH)])
    return levels


def _path(levels: list[list[bytes]], at: int) -> Iterator[tuple[int, list[bytes]]]:
    """For each level above a leaf: its place in the run of nodes, and the others of the run."""
    for nodes in levels[:-1]:
        start = at - at % WIDTH
        run = nodes[start:start + WIDTH]
        yield at - start, run[:at - start] + run[at - start + 1:]
        at //= WIDTH


def _pack(path: list[tuple[int, list[bytes]]]) -> bytes:
    return b"".join(bytes([place, len(others)]) + b"".join(others) for place, others in path)


def _unpack(path: bytes) -> list[tuple[int, list[bytes]]]:
    out, at = [], 0
    while at < len(path):
        place, number = path[at], path[at + 1]
        at += 2
        out.append((place, [path[i:i + _HEX] for i in range(at, at + number * _HEX, _HEX)]))
        at += number * _HEX
    return out


def fold(leaf: bytes, path: list[tuple[int, list[bytes]]]) -> bytes:
    """The root that follows from a leaf and the nodes beside its path."""
    for place, others in path:
        leaf = _parent([*others[:place], leaf, *others[place:]])
    return leaf


def _ranked(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add `at`, the place of a node in its `tree` by `order`, and `size`, the nodes of the tree.

    Nodes are sorted in ranges that tasks hold; a range's part of a tree starts
    after those of earlier ranges. So no tree is ordered in one task.
    """
    keys = [F.asc_nulls_first(c) for c in ["tree", *order]]
    ranges = nodes.withColumn("_any", F.monotonically_increasing_id()).repartitionByRange(*keys, "_any").sortWithinPartitions(*keys)
    rows = materialized(ranges.drop("_any").select("*", F.monotonically_increasing_id().alias("_row"), F.spark_partition_id().alias("_task")), "ordered-nodes")
    key = F.struct("tree", "_task").alias("_key")
    parts = rows.groupBy("tree", "_task").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(key, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_start"), F.sum("_n").over(tree).alias("size"))
    return rows.withColumn("_key", F.struct("tree", "_task")).join(broadcast_if_small(materialized(starts, "node-ranges")), "_key") \
        .withColumn("at", F.col("_row") + F.col("_start")).drop("_key", "_row", "_task", "_start")


def _in_blocks(nodes: DataFrame, work: Callable, schema: str) -> DataFrame:
    """Apply `work` to each block of at most `BLOCK` nodes: `tree` (a struct), `at`, `size`, `digest` and more."""
    return nodes.withColumn("block", F.floor(F.col("at") / BLOCK)).groupBy("tree", "block").applyInArrow(work, schema)


def _height(size: int) -> int:
    """Levels above the leaves within a block of a tree with `size` nodes."""
    height = 0
    while size > 1 and height < LEVELS:
        size, height = -(-size // WIDTH), height + 1
    return height


def _sorted_digests(block: pa.Table) -> tuple[pa.Table, list[list[bytes]]]:
    block = block.sort_by("at")
    return block, _levels([d.encode() for d in block.column("digest").to_pylist()], _height(block.column("size")[0].as_py()))


def _block_root(block: pa.Table) -> pa.Table:
    block, levels = _sorted_digests(block)
    first = block.slice(0, 1)
    size = -(-first.column("size")[0].as_py() // BLOCK)
    return pa.table([first.column("tree"), pa.array([first.column("at")[0].as_py() // BLOCK]), pa.array([size]), pa.array([levels[-1][0].decode()])],
                    ["tree", "at", "size", "digest"])


def _node_paths(block: pa.Table) -> pa.Table:
    """The path from each node to the root: within the block, then that of the block."""
    block, levels = _sorted_digests(block)
    above = block.column("above")[0].as_py()
    paths = [_pack(list(_path(levels, i))) + above for i in range(block.num_rows)]
    return pa.table([block.column("tree"), block.column("at"), pa.array(paths, pa.binary())], ["tree", "at", "path"])


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees: the leaves, the roots of their blocks, the roots of blocks of those, and so on up to one root per tree."""
    schema = f"tree {leaves.schema['tree'].dataType.simpleString()}, at long, size long, digest string"
    steps = [leaves]
    while True:
        steps.append(materialized(_in_blocks(steps[-1].select("tree", "at", "size", "digest"), _block_root, schema), "block-roots"))
        if not steps[-1].where("size > 1").limit(1).count():
            return steps


def _with_paths_above(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Give the nodes of a block the path of the block's root."""
    above = paths.select(F.col("tree").alias("_tree"), F.col("at").alias("_at"), F.col("path").alias("above"))
    return nodes.join(above, (F.col("tree") == F.col("_tree")) & (F.floor(F.col("at") / BLOCK) == F.col("_at"))).drop("_tree", "_at")


def _descend(steps: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Paths of the roots of the lowest blocks, from `roots`: the `path` above each tree."""
    tree, paths = steps[-1].schema["tree"].dataType.simpleString(), roots
    for nodes in reversed(steps[1:-1]):
        paths = materialized(_in_blocks(_with_paths_above(nodes, paths), _node_paths, f"tree {tree}, at long, path binary"), "node-paths")
    return paths


def build_manifest(leaves: DataFrame) -> tuple[list[DataFrame], list[DataFrame]]:
    """The trees of all sources and the tree of their subroots, from `doc_id, source, leaf` and more columns.

    The last table of each holds the subroots and the root as `digest`.
    """
    own = leaves.withColumns({"tree": F.struct(F.col("source").alias("source")), "digest": F.col("leaf")})
    sources = _grow(_ranked(own, ["doc_id", "leaf"]))
    subroots = sources[-1].select(F.struct(F.lit("").alias("source")).alias("tree"), F.col("tree.source").alias("name"), "digest")
    return sources, _grow(_ranked(subroots, ["name"]))


def _proofs(block: pa.Table) -> pa.Table:
    block, levels = _sorted_digests(block)
    above = _unpack(block.column("above")[0].as_py())
    beside = b"".join(d for _, others in above for d in others)
    proofs, folded = [], []
    for at, received in enumerate(block.column("received").to_pylist()):
        path = list(_path(levels, at))
        proofs.append(sha256(b"".join(d for _, others in path for d in others) + beside).hexdigest())
        folded.append(fold(received.encode(), path + above).decode())
    return pa.table([*(block.column(c) for c in ("doc_id", "digest", "subroot", "root")), pa.array(proofs), pa.array(folded)],
                    ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])


def verify_documents(docs: DataFrame, received: Column) -> DataFrame:
    """Check a received text of every document against the manifest of `docs`.

    Returns `doc_id, leaf, subroot, root, proof_sha256, folded_root, verified`.
    `folded_root` follows from the received text and the document's proof;
    `verified` tells whether it is the root. `proof_sha256` is the digest of the
    proof's nodes.
    """
    fields = {f: F.col(f) for f in FIELDS}
    leaves = materialized(docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), leaf_digest(fields).alias("leaf"), leaf_digest(fields | {"text": received}).alias("received")), "leaves")
    sources, top = build_manifest(leaves)
    root = top[-1].first()
    paths = _descend(top, top[-1].select("tree", "at", F.lit(b"").alias("path")))
    paths = _in_blocks(_with_paths_above(top[0], paths), _node_paths, "tree struct<source:string>, at long, path binary")
    trees = materialized(top[0].join(paths.select("at", "path"), "at").select(
        F.struct(F.col("name").alias("source")).alias("tree"), F.lit(0).cast("long").alias("at"), "path",
        F.col("digest").alias("subroot"), F.lit(root and root.digest).cast("string").alias("root")), "subroots")
    blocks = _with_paths_above(sources[0], _descend(sources, trees.select("tree", "at", "path")))
    named_blocks = blocks.join(broadcast_if_small(trees.select("tree", "subroot", "root")), "tree")
    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    return _in_blocks(named_blocks, _proofs, schema).withColumn("verified", F.col("folded_root") == F.col("root"))
