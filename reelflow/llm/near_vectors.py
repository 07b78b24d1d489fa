"""Near-duplicate vectors: all pairs above a cosine, found exactly by comparing cover trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.components import connected_components
from reelflow.llm.cover_tree import CoverTree, Level, cover, linked_balls, unit_vectors
from reelflow.llm.shared import cut_lineage
from reelflow.llm.vectors import is_complete, matrix, read_embeddings

SIMILARITY = 0.9
#: Vectors in a block, about; a task holds the tree of one block and compares the vectors of others with it.
BLOCK = 8192
#: Vectors from which the centres of the upper levels are chosen, and how many centres there are at most.
SAMPLE, MOST_CENTRES = 4096, 1024
_ROWS_AT_ONCE = 4096


def _upper_centres(vectors: DataFrame, wanted: int) -> np.ndarray:
    """Centres of the upper levels: the radius halves until a bounded sample has ``wanted`` of them."""
    sample = unit_vectors(np.array([r[0] for r in vectors.orderBy(F.xxhash64("vector"), "vector").limit(SAMPLE).collect()]))
    points, radius = sample.astype(np.float32), 2.0
    while True:
        centres = np.unique(cover(points, radius))
        if len(centres) >= min(wanted, len(np.unique(points, axis=0))) or radius < 1e-3:
            return sample[centres[:wanted]]
        radius /= 2


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * unit_vectors(rows) @ centres.T, 0))


def _cells(vectors: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(vectors, covering radius) of each centre when every vector goes to the nearest one."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, radius = np.zeros(len(centres), np.int64), np.zeros(len(centres))
        for batch in batches:
            if len(batch):
                apart = _distances(matrix(batch.column(0)), centres)
                cell = apart.argmin(1)
                np.add.at(size, cell, 1)
                np.maximum.at(radius, cell, apart.min(1))
        used = np.flatnonzero(size)
        yield pa.record_batch([pa.array(used), pa.array(size[used]), pa.array(radius[used])], ["cell", "size", "radius"])

    size, radius = np.zeros(len(centres), np.int64), np.zeros(len(centres))
    for r in (vectors.mapInArrow(measure, "cell bigint, size bigint, radius double").groupBy("cell")
              .agg(F.sum("size").alias("size"), F.max("radius").alias("radius")).collect()):
        size[r.cell], radius[r.cell] = r["size"], r.radius
    return size, radius


def _dealt(nodes: DataFrame, distance: float, block: int) -> tuple[DataFrame, int]:
    """Each vector in its own block, and as a guest in half of the others that may hold a link to it; and the block count.

    A cell of many vectors has several blocks. For any two blocks one of them
    visits the other, which alternates, so that all have as many guests.
    """
    vectors = nodes.select("vector")
    count = vectors.count()
    centres = _upper_centres(vectors, min(-(-count // (2 * block)), MOST_CENTRES))
    size, radius = _cells(vectors, centres)
    parts = -(-size // block)
    first, blocks = parts.cumsum() - parts, int(parts.sum())
    cell_of = np.repeat(np.arange(len(parts)), parts)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, _ROWS_AT_ONCE) for b in batches for at in range(0, len(b), _ROWS_AT_ONCE)):
            apart = _distances(matrix(batch.column("vector")), centres)
            cell = apart.argmin(1)
            own = first[cell] + batch.column("part").to_numpy() % parts[cell]
            ahead = (np.arange(blocks) - own[:, None]) % blocks
            visits = (2 * ahead < blocks) | (2 * ahead == blocks) & (np.arange(blocks) > own[:, None])
            row, host = np.nonzero(visits & (apart <= radius + distance + 1e-6)[:, cell_of])
            for at in range(0, len(row), _ROWS_AT_ONCE):
                some, place = row[at:at + _ROWS_AT_ONCE], host[at:at + _ROWS_AT_ONCE]
                took = batch.take(pa.array(some))
                yield pa.record_batch([pa.array(place), pa.array(np.where(own[some] == place, -1, own[some])),
                                       *(took.column(c) for c in ("node", "n", "vector"))], _DEALT)

    kinds = {c: nodes.schema[c].dataType.simpleString() for c in ("node", "n", "vector")}
    dealt = (nodes.withColumn("part", F.pmod(F.xxhash64("vector"), F.lit(1 << 30)))
             .mapInArrow(deal, f"host bigint, guest bigint, node {kinds['node']}, n {kinds['n']}, vector {kinds['vector']}"))
    return dealt, blocks


_DEALT = ["host", "guest", "node", "n", "vector"]


def _unite(root: np.ndarray, u: np.ndarray, v: np.ndarray) -> None:
    """Give all members of the sets of ``u[i]`` and ``v[i]`` the same, least root."""
    while len(u):
        low, high = np.minimum(root[u], root[v]), np.maximum(root[u], root[v])
        apart = low < high
        if not apart.any():
            return
        u, v = u[apart], v[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]


class _Tally:
    """Links found so far of the vectors in a tree, from ranges of places."""

    def __init__(self, tree: CoverTree, ids: pa.Array):
        self.tree, self.ids, self.steps = tree, ids, np.zeros(len(ids) + 1, np.int64)

    def add(self, start: np.ndarray, stop: np.ndarray, links: np.ndarray) -> None:
        np.add.at(self.steps, start, links)
        np.subtract.at(self.steps, stop, links)

    def rows(self, partner: pa.Array) -> pa.RecordBatch:
        """(node, links, partner) of the vectors with links; ``partner`` has one vector to join for each place."""
        links = self.steps[:-1].cumsum()
        found = np.flatnonzero(links)
        return pa.record_batch([self.ids.take(pa.array(self.tree.order[found])), pa.array(links[found]),
                                partner.take(pa.array(found))], ["node", "links", "partner"])


def _at_places(tree: CoverTree, per_ball: np.ndarray) -> np.ndarray:
    return np.repeat(per_ball, np.diff(tree.levels[0].start))


def _weights(tree: CoverTree, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    return tree.total[stop] - tree.total[start]


def _compared(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Links of each block with itself and its guests; rows come sorted, a block's own vectors before the guests."""
    distance = np.sqrt(2 - 2 * similarity)

    def planted(rows: pa.Table) -> tuple[_Tally, Level]:
        rows = rows.combine_chunks()
        tree = CoverTree(matrix(rows["vector"].chunk(0)), rows["n"].to_numpy(), distance)
        return _Tally(tree, rows["node"].chunk(0)), tree.levels[0]

    def finished() -> pa.RecordBatch:
        """All vectors of a ball belong together, and so do balls with one root: the first vector of the root stands for them."""
        return own.rows(own.ids.take(pa.array(own.tree.order[_at_places(own.tree, balls.start[root])])))

    own, balls, root, host = None, None, np.zeros(0, np.int64), None
    for (block, visiting), rows in _runs(batches):
        if not visiting:
            if own is not None:
                yield finished()
            (own, balls), host = planted(rows), block
            root = np.arange(len(balls.centre))
            inside = _weights(own.tree, balls.start[:-1], balls.start[1:])
            own.add(balls.start[:-1], balls.start[1:], inside)
            for u, v, a, b, c, d in linked_balls(own.tree, own.tree, similarity):
                own.add(a, b, _weights(own.tree, c, d))
                own.add(c, d, _weights(own.tree, a, b))
                _unite(root, u, v)
        elif block == host:
            guests, theirs = planted(rows)
            met = np.full(len(theirs.centre), len(balls.centre))
            for u, v, a, b, c, d in linked_balls(guests.tree, own.tree, similarity):
                guests.add(a, b, _weights(own.tree, c, d))
                own.add(c, d, _weights(guests.tree, a, b))
                np.minimum.at(met, u, v)
                _unite(root, v, met[u])
            met[met == len(balls.centre)] = 0  # guests without links, which are not reported
            yield guests.rows(own.ids.take(pa.array(own.tree.order[_at_places(guests.tree, balls.start[met])])))
    if own is not None:
        yield finished()


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, bool], pa.Table]]:
    """((block, whether they are guests), rows): all own vectors of a block at once, its guests a few thousand at a time."""
    held: list[pa.RecordBatch] = []
    key, size = None, 0
    for batch in batches:
        host, guest = batch.column("host").to_numpy(), batch.column("guest").to_numpy() >= 0
        edges = [0, *(np.flatnonzero((host[1:] != host[:-1]) | (guest[1:] != guest[:-1])) + 1).tolist(), len(batch)]
        for a, b in zip(edges, edges[1:]):
            if a == b:
                continue
            new = int(host[a]), bool(guest[a])
            if held and (new != key or key[1] and size >= _ROWS_AT_ONCE):
                yield key, pa.Table.from_batches(held)
                held, size = [], 0
            key, size = new, size + b - a
            held.append(batch.slice(a, b - a))
    if held:
        yield key, pa.Table.from_batches(held)


def near_vectors(vectors: DataFrame, id_col: str, vector_col: str, similarity: float = SIMILARITY,
                 block: int = BLOCK) -> DataFrame:
    """``vectors`` with ``n_links`` and ``component_id``: the other vectors within the cosine, and the least id reachable.

    Cosines are exact to double precision. Equal vectors meet before any
    search and balls of vectors that are all linked are counted as a whole,
    so that a large group of copies costs little; pairs are never listed.
    Vectors that are null, zero or incomplete link with nothing, and neither
    do rows without an id. Repeated rows count as vectors of their own; rows
    of different vectors that share an id share their links. An empty table
    gives an empty result. The work grows with the square of the number of
    different vectors, as far as the upper centres do not tell them apart.
    """
    vector = F.col(vector_col)
    usable = is_complete(vector) & F.exists(vector, lambda x: x != 0) & F.col(id_col).isNotNull()
    rows = vectors.withColumn("_vector", F.when(F.coalesce(usable, F.lit(False)), vector))
    nodes = cut_lineage(rows.where("_vector is not null").groupBy(F.col("_vector").alias("vector"))
                        .agg(F.min(id_col).alias("node"), F.count("*").alias("n")))
    if nodes.isEmpty():
        return rows.drop("_vector").select("*", F.lit(0).cast("bigint").alias("n_links"), F.col(id_col).alias("component_id"))
    dealt, blocks = _dealt(nodes, np.sqrt(2 - 2 * similarity), block)
    kind = nodes.schema["node"].dataType.simpleString()
    found = cut_lineage(dealt.repartitionById(blocks, F.col("host").cast("int")).sortWithinPartitions("host", "guest")
                        .mapInArrow(lambda b: _compared(b, similarity), f"node {kind}, links bigint, partner {kind}"))
    named = connected_components(found.select(F.col("node").alias("u"), F.col("partner").alias("v")))
    links = found.groupBy("node").agg((F.sum("links") - 1).alias("links"))
    groups = (nodes.join(links, "node").join(named, "node", "left")
              .select(F.col("vector").alias("_vector"), F.col("links").alias("_links"), F.coalesce("component", "node").alias("_component")))
    return rows.join(groups, "_vector", "left").select(
        *(F.col(f"`{c}`") for c in vectors.columns), F.coalesce("_links", F.lit(0)).alias("n_links"),
        F.coalesce("_component", id_col).alias("component_id"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links, component and whether it is kept, of every vector."""
    found = near_vectors(read_embeddings(spark, folder).select("vec_id", "embedding"), "vec_id", "embedding")
    return found.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
