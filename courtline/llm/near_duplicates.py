"""Similarity join of documents by chosen paths.

Two documents are linked if the Jaccard similarity of their sets of
five-word shingles is at least 0.8. All pairs are never compared. Instead the
sets are split again and again:

1. Each set is reduced to `TOKENS` min-hash tokens. Two sets share a token with
   the probability of their similarity.
2. A node of the tree holds some sets. It samples one or two token positions
   and sends each set to the child named by its token there, so only sets that
   share a token stay together. A node with one set ends.
3. Nodes of at most `LEAF` sets are leaves. Their sets are compared directly:
   first by their tokens, then exactly by their shingles. A node that stays
   large at `DEPTH`, which happens only for sets that are all similar, is
   compared in blocks that spread over the cluster.
4. A pair at the threshold is together in a leaf with a known probability, so
   the splitting is repeated in as many runs as the target recall needs.

Documents with equal shingle sets are joined once, by one of them. A pair that
meets in several leaves counts in the first alone, so leaves report numbers
of links and a spanning forest instead of pairs.

Defined results: words are compared without regard to the case of A-Z. A text
of one to four words has one shingle, all of it. Null texts and texts without
words have no links. Repeated rows are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.components import connected_components
from courtline.llm.text import join_groups, materialized, mix, read_documents, slices, sorted_groups, text_bytes, word_hashes
from courtline.operators.joins import broadcast_if_small

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
TOKENS = 128
DEPTH = 6
LEAF = 400
BLOCK = 1600  # sets of a large node; each of its sets moves once for every block
_LEAST_SAME = ceil(TOKENS * (SIMILARITY - 4 * (SIMILARITY * (1 - SIMILARITY) / TOKENS) ** 0.5))  # common tokens of similar sets, less four standard errors
_SECOND = 1 / SIMILARITY - 1  # share of nodes that sample two positions: 1 / SIMILARITY positions on average
_FACTORS = np.random.default_rng(7).integers(1, 2**63, (2, TOKENS), np.uint64) * np.uint64(2) + np.uint64(1)
_MIXERS = _FACTORS[0, :WORDS]


def shingles(text: bytes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct five-word shingles of a text."""
    words = word_hashes(text.lower().split())
    if not len(words):
        return words
    size = max(1, len(words) - WORDS + 1)
    total = np.zeros(size, np.uint64)
    for i in range(min(WORDS, len(words))):
        total += words[i:i + size] * _MIXERS[i]
    return np.unique(mix(total))


def _name(shingles: np.ndarray) -> int | None:
    """A number that equal sets share; None for the empty set."""
    return int(mix(shingles.sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0]) if len(shingles) else None


def missed_by_tokens(similarity: float = SIMILARITY) -> float:
    """Probability that two sets of this similarity have fewer than `_LEAST_SAME` common tokens."""
    return sum(comb(TOKENS, k) * similarity**k * (1 - similarity) ** (TOKENS - k) for k in range(_LEAST_SAME))


def runs_needed(similarity: float = SIMILARITY, recall: float = RECALL, depth: int = DEPTH) -> int:
    """Runs after which a pair at the threshold is found with probability `recall`, if its leaves are `depth` levels down.

    It is found if it has met in a leaf and its tokens seem similar.
    """
    missed = 0.0
    for _ in range(depth):
        apart = 1 - similarity * (1 - missed)
        missed = (1 - _SECOND) * apart + _SECOND * apart * apart
    left = 1 - recall - missed_by_tokens(similarity)
    if left <= 0:
        raise ValueError(f"{TOKENS} tokens do not reach a recall of {recall}")
    return ceil(log(left) / log(missed))


def _children(nodes: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Children of each row's node by the row's tokens, and the rows they come from."""
    first = mix(nodes) % np.uint64(TOKENS)
    second = (first + np.uint64(1) + mix(nodes + np.uint64(1)) % np.uint64(TOKENS - 1)) % np.uint64(TOKENS)
    both = np.flatnonzero(mix(nodes + np.uint64(2)) < np.uint64(int(_SECOND * 2**64)))
    rows = np.concatenate([np.arange(len(nodes)), both])
    place = np.concatenate([first, second[both]]).astype(np.int64)
    return mix(nodes[rows] + mix(tokens[rows, place].astype(np.uint64) << np.uint64(8) | place.astype(np.uint64))), rows


def _tokens(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, TOKENS)


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = [shingles(t) for t in text_bytes(batch)]
        tokens = []
        for own in sets:
            least = np.full(TOKENS, 2**64 - 1, np.uint64)
            for start in range(0, len(own), 2048):
                least = np.minimum(least, (own[start:start + 2048, None] * _FACTORS[0] + _FACTORS[1]).min(axis=0))
            tokens.append((least >> np.uint64(32)).astype(np.uint32).tobytes() if len(own) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("row"), pa.array(map(_name, sets), pa.int64()), pa.array(tokens, pa.binary())], ["doc_id", "row", "name", "tokens"]
        )


def _first_nodes(runs: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, names = _tokens(batch.column("tokens")), batch.column("name").to_numpy()
            for root in range(runs):
                nodes, rows = _children(mix(np.full(len(names), root + 1, np.uint64)), tokens)
                nodes, again = _children(nodes, tokens[rows])
                yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), pa.array(names[rows[again]])], ["node", "name"])
    return run


def _next_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, rows = _children(batch.column("node").to_numpy().view(np.uint64), _tokens(batch.column("tokens")))
        yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), batch.column("name").take(pa.array(rows))], ["node", "name"])


def leaves(sets: DataFrame, runs: int) -> DataFrame:
    """`node, name, block, tile, within`: the sets of each leaf. `sets` has `name` and `tokens`.

    Nodes are counted by their narrow rows alone. A leaf above `BLOCK`
    has several blocks and one tile for each pair of them, or `within` one.
    """
    found, members = None, sets.select("name", "tokens").mapInArrow(_first_nodes(runs), "node long, name long").distinct()
    for depth in range(2, DEPTH + 1):
        members = materialized(members, "tree-nodes")
        sizes = materialized(members.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "tree-counts")
        sized = materialized(join_groups(members, sizes, "node", "size"), "tree-sizes")
        ended = sized if depth == DEPTH else sized.where(F.col("size") <= LEAF)
        found = ended if found is None else found.union(ended)
        large = sized.where(F.col("size") > LEAF)
        if depth == DEPTH or not large.limit(1).count():
            break
        members = large.join(sets.select("name", "tokens"), "name").select("node", "name", "tokens").mapInArrow(_next_nodes, "node long, name long").distinct()
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("name"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    return found.select("node", "name", blocks.alias("blocks"), own.alias("block"), other.alias("_other")).select(
        "node", "name", "block", (F.least("block", "_other") * F.col("blocks") + F.greatest("block", "_other")).alias("tile"),
        (F.col("block") == F.col("_other")).alias("within"),
    )


def _overlaps(lists: list[np.ndarray]) -> np.ndarray:
    """Numbers of common values of each pair of lists."""
    sizes = np.array([len(x) for x in lists])
    owner, (values, place, times) = np.repeat(np.arange(len(lists)), sizes), np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    column = np.cumsum(times > 1) - 1
    shared = times[place] > 1
    owner, place = owner[shared], column[place[shared]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    out = np.zeros((len(lists), len(lists)), np.float32)
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
        i, j = np.searchsorted(place, [start, start + 4096])
        block = np.zeros((len(lists), min(4096, int(place[-1]) + 1 - start)), np.float32)
        block[owner[i:j], place[i:j] - start] = 1
        out += block @ block.T
    return out


def _new_pairs(group: pa.Table) -> np.ndarray:
    """Which pairs of a leaf's sets meet here first: not in a leaf of a smaller number, and in this tile alone."""
    node, block = group.column("node")[0].as_py(), group.column("block").to_numpy()
    earlier = [own[own < node] for own in (np.array(x) for x in group.column("nodes").to_pylist())]
    new = _overlaps(earlier) == 0
    if group.column("within")[0].as_py():
        np.fill_diagonal(new, False)
        return new
    return new & (block[:, None] != block)


def _candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets that seem similar to another set of their leaf by their tokens."""
    for group in sorted_groups(batches, "cell"):
        tokens = _tokens(group.column("tokens"))
        same = np.zeros((len(tokens), len(tokens)), np.int16)
        for column in tokens.T:
            same += column[:, None] == column
        np.fill_diagonal(same, 0)
        if (same >= _LEAST_SAME).any():
            chosen = ((same >= _LEAST_SAME) & _new_pairs(group)).any(axis=1)
            if chosen.any():
                yield from group.filter(pa.array(chosen)).drop_columns(["tokens"]).to_batches()


def _links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per set of a leaf: its new links, counted in documents, and a set it is connected with through them."""
    for group in sorted_groups(batches, "cell"):
        sets = [np.frombuffer(x, np.uint64) for x in group.column("shingles").to_pylist()]
        sizes, common = np.array([len(x) for x in sets]), _overlaps(sets)
        linked = (common >= SIMILARITY * (sizes[:, None] + sizes - common) - 1e-3) & _new_pairs(group)
        if not linked.any():
            continue
        root = np.arange(len(sets))
        while True:  # the least member reachable, by repeated spreading
            nearer = np.minimum(root, np.where(linked, root, len(root)).min(axis=1))
            nearer = nearer[nearer]
            if (nearer == root).all():
                break
            root = nearer
        names, rows = group.column("name").to_numpy(), np.flatnonzero(linked.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(names[rows]), pa.array(names[root[rows]]), pa.array((linked @ group.column("copies").to_numpy())[rows])], ["a", "b", "links"]
        )


def _shingle_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = [shingles(t) for t in text_bytes(batch)]
        yield pa.RecordBatch.from_arrays([pa.array(map(_name, sets), pa.int64()), pa.array([x.tobytes() for x in sets], pa.binary())], ["name", "shingles"])


def near_duplicates(docs: DataFrame, recall: float = RECALL) -> DataFrame:
    """One row per document: `doc_id, class_id, links`.

    `class_id` is the least `doc_id` of the documents connected by links;
    `links` is the number of other documents that are similar.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.lit(None).cast("long").alias("row"))
    return _classified(texts, recall).select("doc_id", "class_id", "links")


def _classified(texts: DataFrame, recall: float = RECALL) -> DataFrame:
    """`doc_id, row, class, class_id, links` for each row of `doc_id, text, row`. `class` is null for texts without words."""
    sketches = materialized(texts.mapInArrow(_sketch, "doc_id long, row long, name long, tokens binary"), "sketches")
    sets = materialized(
        sketches.where("name is not null").groupBy("name")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_id"), F.max("tokens").alias("tokens")), "shingle-sets"
    )
    members = materialized(leaves(sets, runs_needed(recall=recall)), "leaves")
    own = members.groupBy("name").agg(F.collect_set("node").alias("nodes"))  # a few nodes for each run
    cells = members.join(own, "name").withColumn("cell", F.xxhash64("node", "tile"))
    cell = lambda df: df.repartition("cell").sortWithinPartitions("cell")
    kinds = "node long, name long, block int, tile int, nodes array<long>, cell long, within boolean"
    near = materialized(
        cell(cells.join(sets.select("name", "tokens"), "name").select("node", "name", "block", "tile", "nodes", "cell", "within", "tokens")).mapInArrow(_candidates, kinds), "near-sets"
    )
    involved = near.select("name").distinct().join(sets.select("name", "first_id"), "name")
    exact = (
        texts.join(broadcast_if_small(involved.select("first_id").distinct()), F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
        .select("text").mapInArrow(_shingle_sets, "name long, shingles binary").dropDuplicates(["name"])
    )
    links = materialized(cell(near.join(exact, "name").join(sets.select("name", "copies"), "name")).mapInArrow(_links, "a long, b long, links long"), "links")
    numbers = links.groupBy(F.col("a").alias("name")).agg(F.sum("links").alias("_links"))
    classes = connected_components(links).withColumnRenamed("node", "name")
    least = classes.join(sets.select("name", "first_id"), "name").groupBy("component").agg(F.min("first_id").alias("_class"))
    known = sets.select("name", "copies", "first_id").join(classes.join(least, "component").join(numbers, "name", "left"), "name", "left").select(
        "name", F.coalesce("component", "name").alias("class"), F.coalesce("_class", "first_id").alias("class_id"), (F.coalesce("_links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    return sketches.select("doc_id", "row", "name").join(known, "name", "left").select(
        "doc_id", "row", "class", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")
    )


def keep_one_per_class(docs: DataFrame) -> DataFrame:
    """The document of the least id of each class of near duplicates, with all its columns.

    Ids need not be unique: rows are numbered. A null id comes after all others.
    """
    rows = materialized(docs.withColumn("_near_row", F.monotonically_increasing_id()), "numbered-documents")
    texts = rows.select(F.col("doc_id").cast("long"), "text", F.col("_near_row").alias("row"))
    found = materialized(_classified(texts).where("class is not null").select("doc_id", "row", "class"), "near-classes")
    kept = found.groupBy("class").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")).alias("kept")).select("kept.row")
    dropped = found.join(kept, "row", "left_anti").select(F.col("row").alias("_near_row"))
    return rows.join(broadcast_if_small(dropped), "_near_row", "left_anti").select(docs.columns)


def run_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return near_duplicates(read_documents(spark, base_dir))
