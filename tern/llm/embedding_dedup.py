"""Near-duplicate embeddings through a robust-pruned neighbour graph.

Vectors are dealt to overlapping shards around pivot vectors, each vector to
those of its nearest pivots.  Every shard gets a flat graph whose edges are pruned so that they
lead in different directions; the edges that a vector has in all its shards are then
united.  A greedy search from the medoids of a shard finds the linked vectors
and spreads over all that are in range.  Cosines are exact,
and a sample compared with all vectors tells which share of the links was found.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tern.llm.components import connected_components
from tern.llm.tables import stored
from tern.llm.whitening import finite

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GraphSettings:
    """How the graph is built and searched."""

    shard_size: int = 8192  # vectors in a shard, at most; a cell with more is cut into several
    cells: int = 2  # pivots whose cells a vector joins
    degree: int = 24  # edges from a vector in a shard
    spread: float = 1.2  # an edge is pruned if another one ends so many times nearer to its end
    beam: int = 8  # nearest vectors kept while searching
    medoids: int = 32  # where searches in a shard start
    least_recall: float = 0.95  # of the links of sampled vectors; with less, vectors join twice as many cells
    audited: int = 512  # sampled vectors


#: Pivots, at most; they are sent to every task.
_MOST_PIVOTS = 4096
#: Tasks of an audit, at most; each sends one count for each sampled vector to the driver.
_MOST_TASKS = 4096
#: Vectors handled at once within a shard, and pairs of vectors compared at once.
_BLOCK, _PAIRS = 256, 1 << 16


def _rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _units(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors scaled to length 1, in double precision."""
    rows = _rows(column).astype(float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def can_link() -> Column:
    """True for rows with an id, a label and a finite vector other than zero."""
    some = F.coalesce(F.exists("embedding", lambda e: e != 0), F.lit(False))
    return finite("embedding") & some & F.col("label").isNotNull() & F.col("vec_id").isNotNull()


def distinct_vectors(embeddings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that can link, and their distinct vectors as ``node, label, copies, embedding``.

    ``node`` is the smallest ``vec_id`` with that vector and label.  Both carry
    ``copy_of``, a digest of 128 bits that equal vectors of a label share.
    """
    digest = F.struct(F.xxhash64("label", "embedding").alias("a"), F.xxhash64("embedding", "label").alias("b"))
    rows = embeddings.where(can_link()).withColumn("copy_of", digest)
    groups = rows.groupBy("copy_of").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    firsts = rows.select(F.col("vec_id").alias("node"), "label", "embedding").dropDuplicates(["node"])
    return rows.select("vec_id", "copy_of"), groups.join(firsts, "node")


def choose_pivots(nodes: DataFrame, count: int, apart: float) -> np.ndarray:
    """Up to ``count`` vectors from a random sample of four times as many, no two with a cosine above ``apart``.

    Pivots that far apart leave a tight group of near-duplicates in the cell of one pivot.
    """
    sample = nodes.select("node", "embedding").orderBy(F.xxhash64("node"), "node").limit(4 * count).collect()
    chosen = []
    for row in sample:
        unit = np.array(row.embedding, float)
        unit /= np.linalg.norm(unit)
        if len(chosen) < count and (not chosen or (np.array(chosen) @ unit).max() <= apart):
            chosen.append(unit)
    return np.array(chosen)


def in_shards(nodes: DataFrame, pivots: np.ndarray, settings: GraphSettings) -> DataFrame:
    """``nodes`` once for each of the ``cells`` of their nearest pivots, with the ``part`` of the cell that they are in.

    A label uses as many of the pivots as its size asks for.
    """
    sizes = nodes.groupBy("label").agg(F.ceil(F.count("*") / settings.shard_size).cast("long").alias("pivots"))
    width, kinds = settings.cells, dict(nodes.dtypes)
    columns = ["node", "label", "copies", "embedding"]

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BLOCK):
                part = batch.slice(start, _BLOCK)
                near = _units(part["embedding"]) @ pivots.T
                unused = np.arange(len(pivots)) >= part["pivots"].to_numpy()[:, None]
                near[unused] = -np.inf
                order = np.argsort(-near, axis=1, kind="stable")[:, :width]
                order[np.take_along_axis(unused, order, 1)] = len(pivots)
                order.sort(axis=1)
                order[order == len(pivots)] = -1
                ends = np.arange(0, order.size + 1, order.shape[1], dtype=np.int32)
                cells = pa.ListArray.from_arrays(ends, order.ravel().astype(np.int32))
                yield pa.RecordBatch.from_arrays([part[c] for c in columns] + [cells], [*columns, "cells"])

    dealt = nodes.select(*columns).join(sizes, "label").mapInArrow(
        nearest, ", ".join(f"{c} {kinds[c]}" for c in columns) + ", cells array<int>"
    )
    placed = dealt.select("*", F.explode("cells").alias("cell")).where("cell >= 0")
    parts = placed.groupBy("label", "cell").agg(F.ceil(F.count("*") / settings.shard_size).cast("int").alias("parts"))
    return placed.join(parts, ["label", "cell"]).withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))


def _pruned(units: np.ndarray, entries: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """For each vector the places of its edges' ends, -1 where there are fewer."""
    count, pool = len(units), min(len(units), 2 * settings.degree)
    edges = np.full((count, settings.degree), -1, np.int64)
    for start in range(0, count, _BLOCK):
        own = np.arange(start, min(start + _BLOCK, count))
        near = units[own] @ units.T
        near[np.arange(len(own)), own] = -np.inf
        close = np.argpartition(-near, pool - 1, axis=1)[:, :pool]
        close = np.hstack([close, np.broadcast_to(entries, (len(own), len(entries)))])
        cosine = np.take_along_axis(near, close, 1)
        order = np.argsort(-cosine, axis=1, kind="stable")
        close, cosine = np.take_along_axis(close, order, 1), np.take_along_axis(cosine, order, 1)
        ends = units[close]
        between = ends @ ends.transpose(0, 2, 1)
        alive, each = cosine > -np.inf, np.arange(len(own))
        for edge in range(settings.degree):
            some = alive.any(axis=1)
            if not some.any():
                break
            best = alive.argmax(axis=1)
            edges[own[some], edge] = close[each, best][some]
            # Squared distances of unit vectors are 2 - 2 * cosine.
            alive &= settings.spread**2 * (1 - between[each, best]) > 1 - cosine
            alive[each, best] = False
    return edges


def _medoids(units: np.ndarray, count: int) -> np.ndarray:
    """The vector nearest to the shard's mean, and those nearest to the means of random halves of it."""
    signs = np.random.default_rng(0).standard_normal((count, units.shape[1]))
    signs[0] = 0
    sides = (units @ signs.T >= 0).astype(float)
    return np.unique((units @ (sides.T @ units).T).argmax(axis=0))


def shard_edges(shards: DataFrame, settings: GraphSettings) -> DataFrame:
    """``node, ends``: the edges of each vector, united over all its shards, and back along each vector's nearest edges."""

    def build(shard: pa.Table) -> pa.Table:
        units, nodes = _units(shard["embedding"]), shard["node"].to_numpy()
        edges = _pruned(units, _medoids(units, settings.medoids), settings)
        start, end = np.repeat(np.arange(len(nodes)), settings.degree), edges.ravel()
        back = edges[:, :2]
        start, end = np.append(start, back.ravel()), np.append(end, np.repeat(np.arange(len(nodes)), 2))
        real = (start >= 0) & (end >= 0)
        start, end = start[real], end[real]
        order = np.argsort(start, kind="stable")
        ends = np.searchsorted(start[order], np.arange(len(nodes) + 1)).astype(np.int32)
        return pa.table({"node": nodes, "ends": pa.ListArray.from_arrays(ends, nodes[end[order]])})

    graphs = shards.groupBy("label", "cell", "part").applyInArrow(build, "node long, ends array<long>")
    return graphs.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("ends"))).alias("ends"))


class _Graph:
    """The vectors of one shard and the united edges between them."""

    def __init__(self, nodes: np.ndarray, units: np.ndarray, ends: pa.ListArray, medoids: int):
        order = np.argsort(nodes, kind="stable")
        target = ends.flatten().to_numpy()
        place = np.minimum(np.searchsorted(nodes[order], target), len(nodes) - 1)
        here = nodes[order][place] == target
        start = np.repeat(np.arange(len(nodes)), np.diff(ends.offsets.to_numpy()))[here]
        self.ends, self.first = order[place[here]], np.searchsorted(start, np.arange(len(nodes) + 1))
        self.units, self.entries = units, _medoids(units, medoids)

    def around(self, query: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (query, neighbour) for pairs of a query and a place in the graph."""
        counts = self.first[place + 1] - self.first[place]
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return np.repeat(query, counts), self.ends[np.repeat(self.first[place], counts) + within]


def _search(graph: _Graph, queries: np.ndarray, own: np.ndarray | None, least: float, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yields pairs (query, place in the graph) with a cosine of at least ``least``, each once.

    Each step follows the edges of the nearest place not yet left, for every query, and
    those of places in range, of which all get their turn.  It ends when the ``beam`` nearest places are all left.
    ``own`` are the places of queries that are in the graph, from which they also start.
    """
    size = len(graph.units)
    seen = np.zeros(len(queries) * size, bool)
    query, place = np.repeat(np.arange(len(queries)), len(graph.entries)), np.tile(graph.entries, len(queries))
    if own is not None:
        query, place = np.append(query, np.arange(len(queries))), np.append(place, own)
    kept = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0, bool)]  # query, place, cosine, left
    waiting = np.zeros(0, np.int64)
    while len(query):
        fresh = query * size + place
        fresh = np.unique(fresh[~seen[fresh]])
        seen[fresh] = True
        query, place = fresh // size, fresh % size
        cosine = np.concatenate([np.zeros(0), *(
            np.einsum("ij,ij->i", queries[query[i : i + _PAIRS]], graph.units[place[i : i + _PAIRS]]) for i in range(0, len(query), _PAIRS)
        )])
        linked = cosine >= least
        yield query[linked], place[linked]
        near = [np.append(a, b) for a, b in zip(kept, (query, place, cosine, linked))]
        order = np.lexsort((-near[2], near[0]))
        near = [a[order] for a in near]
        rank = np.arange(len(order)) - np.searchsorted(near[0], near[0])
        kept = [a[rank < beam] for a in near]
        ahead = np.flatnonzero(~kept[3])
        ahead = ahead[np.unique(kept[0][ahead], return_index=True)[1]]
        kept[3][ahead] = True
        waiting = np.append(waiting, fresh[linked])
        now, waiting = waiting[:_PAIRS], waiting[_PAIRS:]
        query, place = graph.around(np.append(kept[0][ahead], now // size), np.append(kept[1][ahead], now % size))


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest place that each place is connected to, after links between ``a`` and ``b``."""
    a, b = root[a], root[b]
    if (a == b).all():
        return root
    least = np.arange(len(root))
    while (least[a] != least[b]).any():
        smaller = np.minimum(least[a], least[b])
        for ends in (least[a], least[b]):
            np.minimum.at(least, ends, smaller)
        while (least[least] != least).any():
            least = least[least]
    return least[root]


def _count_here(cells: np.ndarray, a: np.ndarray, b: np.ndarray, cell: int) -> np.ndarray:
    """Whether ``cell`` is the first that two vectors share; ``cells`` are sorted and padded with -1."""
    shared = (cells[a][:, :, None] == cells[b][:, None, :]).any(axis=2) & (cells[a] >= 0)
    return cells[a, shared.argmax(axis=1)] == cell


def find_links(shards: DataFrame, edges: DataFrame, least: float, settings: GraphSettings) -> DataFrame:
    """``node, links, root`` for the linked vectors of every cell.

    ``links`` counts linked vectors with their copies.  Two vectors that share several cells
    count in the first of them only.  ``root`` is a vector that links lead to.  Each part of a
    large cell is searched for the vectors of every part before it.
    """

    def search(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("node").combine_chunks()
        cell, first, second = (rows[c][0].as_py() for c in ("cell", "first", "second"))
        nodes, part, copies = (rows[c].to_numpy() for c in ("node", "part", "copies"))
        units, cells = _units(rows["embedding"]), _rows(rows["cells"])
        inside, asking = np.flatnonzero(part == second), np.flatnonzero(part == first)
        links, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        if len(inside) and len(asking):
            graph = _Graph(nodes[inside], units[inside], rows["ends"].combine_chunks().take(pa.array(inside)), settings.medoids)
            for start in range(0, len(asking), _BLOCK):
                block = asking[start : start + _BLOCK]
                own = np.arange(start, start + len(block)) if first == second else None
                for a, b in _search(graph, units[block], own, least, settings.beam):
                    a, b = block[a], inside[b]
                    root = _joined(root, a, b)
                    counted = _count_here(cells, a, b, cell) & (a != b)
                    a, b = a[counted], b[counted]
                    np.add.at(links, a, copies[b])
                    if first != second:
                        np.add.at(links, b, copies[a])
        some = (links > 0) | (root != np.arange(len(nodes)))
        return pa.table({"node": nodes[some], "links": links[some], "root": nodes[root[some]]})

    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    pairs = shards.join(edges, "node").select("*", other).select(
        "label", "cell", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"),
        "node", "part", "copies", "cells", "embedding", "ends",
    )
    return pairs.groupBy("label", "cell", "first", "second").applyInArrow(search, "node long, links long, root long")


def audit(nodes: DataFrame, links: DataFrame, least: float, sampled: int) -> float:
    """The share of the links of ``sampled`` vectors that was found, by comparing them with all vectors."""
    sample = nodes.orderBy(F.xxhash64("node", F.lit("audit")), "node").limit(sampled).collect()
    if not sample:
        return 1.0
    units = np.array([row.embedding for row in sample], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    ids = np.array([row.node for row in sample])
    kinds = {label: i for i, label in enumerate(dict.fromkeys(row.label for row in sample))}
    own = np.array([kinds[row.label] for row in sample])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            if len(batch):
                label = np.array([kinds.get(label, -1) for label in batch["label"].to_pylist()])
                linked = (_units(batch["embedding"]) @ units.T >= least) & (label[:, None] == own)
                linked &= batch["node"].to_numpy()[:, None] != ids
                total += batch["copies"].to_numpy() @ linked
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["total"])

    parts = nodes.select("node", "label", "copies", "embedding").coalesce(_MOST_TASKS).mapInArrow(count, "total array<long>").collect()
    actual = np.sum([row.total for row in parts], axis=0)
    counted = {row.node: row.links for row in links.where(F.col("node").isin(ids.tolist())).collect()}
    found = np.array([counted.get(i, 0) for i in ids.tolist()])
    return float(np.minimum(found, actual).sum() / max(1, actual.sum())) if actual.sum() else 1.0


def near_duplicates(embeddings: DataFrame, least: float = 0.98, settings: GraphSettings = GraphSettings()) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``embeddings``.

    Vectors of the same label are linked if their cosine is at least ``least``.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest ``vec_id`` that links lead to, and that vector is kept.  Vectors that are
    null, zero or not finite, or have no label or id, link with nothing.  Equal vectors,
    repeated rows among them, are linked without being compared.  Vectors must have
    equal lengths.  An empty table gives an empty result; other columns are ignored.
    """
    rows, nodes = distinct_vectors(embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding"))
    nodes = stored(nodes, "distinct-vectors")
    largest = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    pivots = choose_pivots(nodes, min(_MOST_PIVOTS, -(-largest // settings.shard_size)), apart=0.8)
    while True:
        shards = stored(in_shards(nodes, pivots, settings), "shards")
        links = stored(find_links(shards, shard_edges(shards, settings), least, settings), "links")
        counts = links.groupBy("node").agg(F.sum("links").alias("links"))
        recall = audit(nodes, counts, least, settings.audited)
        log.info("found %.3f of the links of sampled vectors", recall)
        if recall >= settings.least_recall or settings.cells >= len(pivots):
            break
        settings = replace(settings, cells=2 * settings.cells)
    joined = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    found = (
        nodes.select("node", "copy_of", "copies").join(counts, "node", "left")
        .join(joined, "node", "left")
        .select("copy_of", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "node").alias("component_id"))
    )
    linking = rows.join(found, "copy_of").select("vec_id", "n_links", "component_id")
    alone = embeddings.where(~can_link()).select(F.col("vec_id").cast("long").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"))
    return linking.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
