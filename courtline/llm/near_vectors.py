"""Near-duplicate vectors within a label: all pairs above a cosine threshold, by cover trees.

Unit vectors at cosine c lie sqrt(2 - 2c) apart, so a threshold is a distance. The top
level is a small set of well-separated centres that every task knows. A vector belongs to
its nearest centre's cell. It also visits another cell only if a partner could lie
there: such a partner sits beyond the plane halfway between the two centres, no further
away than the threshold.

Within a cell, in blocks of bounded size, the vectors form a cover tree: nested levels
whose radius halves each time. Two trees are walked down together. A pair of nodes whose
centres lie further apart than both covering radii plus the threshold is dropped with all
that is below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.blocks import by_group, meeting_blocks
from courtline.llm.components import connected_components
from courtline.llm.staging import read_table, staged

CENTRES = 16
CENTRE_SAMPLE = 512
BLOCK_ROWS = 2048
LEAF = 32
_SLACK = 1e-6  # a distance taken from a cosine near 1 is that far off at most


class Node(NamedTuple):
    """Points of a cover-tree node, its centre among them, and how far they lie from it."""

    centre: int
    radius: float
    points: np.ndarray
    reach: float


def grow(vectors: np.ndarray, points: np.ndarray, reach: float) -> Node:
    """The node of these points, centred on the first, for a level of radius ``reach``."""
    gaps = np.linalg.norm(vectors[points] - vectors[points[0]], axis=1)
    return Node(int(points[0]), float(gaps.max()), points, reach)


def children(vectors: np.ndarray, node: Node) -> list[Node]:
    """The next level: centres more than half the reach apart, each with the points it covers."""
    own = vectors[node.points]
    dots = own @ own.T
    reach, rest, found = node.reach / 2, np.arange(len(own)), []
    while len(rest):
        towards = dots[rest[0], rest]
        near = towards >= 1 - reach * reach / 2
        near[0] = True
        gap = float(np.sqrt(max(0.0, 2 - 2 * towards[near].min())))
        found.append(Node(int(node.points[rest[0]]), gap if near.sum() > 1 else 0.0, node.points[rest[near]], reach))
        rest = rest[~near]
    return found


def close_pairs(vectors: np.ndarray, left: np.ndarray, right: np.ndarray, cosine: float) -> np.ndarray:
    """All (a, b) of two sets of unit vectors with at least this cosine, by dual traversal.

    Nodes that are small, or no wider than the threshold, are compared point by point: most
    of their points are partners if any are, so that further levels would drop little.
    """
    if not len(left) or not len(right):
        return np.empty((0, 2), np.int32)
    limit = np.sqrt(max(0.0, 2 - 2 * cosine))
    known: dict[tuple[int, int, float, int], list[Node]] = {}

    def below(node: Node, side: int) -> list[Node]:
        if len(node.points) == 1 or node.radius == 0:
            return [node]
        key = (node.centre, side, node.reach, len(node.points))
        if key not in known:
            known[key] = children(vectors, node)
        return known[key]

    def last(node: Node) -> bool:
        return len(node.points) <= LEAF or node.radius <= limit

    def keep(ours: np.ndarray, theirs: np.ndarray, hits: np.ndarray) -> None:
        at = np.argwhere(hits)
        found.append(np.stack([ours[at[:, 0]], theirs[at[:, 1]]], 1).astype(np.int32))

    found, waiting = [], [(grow(vectors, left, 2.0), grow(vectors, right, 2.0))]
    while waiting:
        a, b = waiting.pop()
        if last(a) and last(b):
            for k in range(0, len(a.points), 256):
                part = a.points[k : k + 256]
                keep(part, b.points, vectors[part] @ vectors[b.points].T >= cosine)
            continue
        ours, theirs = below(a, 0), below(b, 1)
        radii = np.add.outer([n.radius for n in ours], [n.radius for n in theirs])
        dots = vectors[[n.centre for n in ours]] @ vectors[[n.centre for n in theirs]].T
        near = np.sqrt(np.maximum(0, 2 - 2 * dots)) <= radii + limit + _SLACK
        single = np.logical_and.outer([len(n.points) == 1 for n in ours], [len(n.points) == 1 for n in theirs])
        keep(np.array([n.centre for n in ours]), np.array([n.centre for n in theirs]), near & single & (dots >= cosine))
        waiting += [(ours[i], theirs[j]) for i, j in np.argwhere(near & ~single).tolist()]
    return np.concatenate(found)


def smallest_reached(n: int, pairs: np.ndarray) -> np.ndarray:
    """For n items and their linked pairs, the smallest item that each one reaches.

    Works on whole arrays, as blocks of near copies hold millions of pairs.
    """
    root = np.arange(n)
    while True:
        a, b = root[pairs[:, 0]], root[pairs[:, 1]]
        apart = a != b
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (root[root] != root).any():
            root = root[root]


def top_centres(vectors: np.ndarray) -> np.ndarray:
    """Up to ``CENTRES`` of these unit vectors, all more than a distance of 1 apart."""
    chosen: list[int] = []
    for k in range(len(vectors)):
        if len(chosen) < CENTRES and (not chosen or (vectors[chosen] @ vectors[k]).max() < 0.5):
            chosen.append(k)
    return vectors[chosen]


def cells_of(vectors: np.ndarray, centres: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, cells and home flags: each vector's own cell and those that it visits.

    A pair that spans two cells meets in the later one, so only later cells are visited.
    """
    dots = vectors @ centres.T
    home = dots.argmax(1)
    apart = np.sqrt(np.maximum(1e-12, 2 - 2 * centres @ centres.T))[home]
    beyond = (dots[np.arange(len(dots)), home][:, None] - dots) / apart
    visits = (beyond <= np.sqrt(max(0.0, 2 - 2 * cosine)) + _SLACK) & (np.arange(len(centres)) > home[:, None])
    rows, cells = np.nonzero(visits)
    return np.concatenate([np.arange(len(home)), rows]), np.concatenate([home, cells]), np.repeat([True, False], [len(home), len(rows)])


def _stack(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def vector_components(embeddings: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Per vec_id: n_links, component_id (smallest vec_id reachable), and kept (is it itself).

    Vectors link when their labels are equal and not null and their cosine is at least
    ``cosine``. Vectors that are null, empty, zero, or hold null or non-finite components
    link with nothing; nor do vectors of different lengths. Rows that repeat a vec_id count
    once, with the smallest label and vector. Rows without a vec_id are left out. Other
    columns are ignored. Equal vectors are compared as one and counted as many.
    """
    rows = embeddings.where("vec_id is not null").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("r")).select("vec_id", "r.*")
    rows = staged(rows, "vectors")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = rows.where("label is not null and size(embedding) > 0").where(sound)
    distinct = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    distinct = staged(distinct.withColumn("width", F.size("embedding")), "distinct-vectors")
    sample = distinct.orderBy(F.xxhash64("first"), "first").limit(CENTRE_SAMPLE).select("width", "embedding").toArrow()
    centres = {}
    for width in set(sample.column("width").to_pylist()):
        part = sample.filter(pc.equal(sample.column("width"), width)).column("embedding")
        centres[width] = top_centres(_stack(part))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths).tolist():
                part = batch.filter(pa.array(widths == width))
                known = centres.get(width, np.eye(1, width))
                at, cells, home = cells_of(_stack(part.column("embedding")), known, cosine)
                part = part.take(pa.array(at))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cells), pa.array(home)], [*part.schema.names, "cell", "home"])

    placed = distinct.mapInArrow(place, distinct.withColumn("cell", F.lit(0).cast("long")).withColumn("home", F.lit(True)).schema)
    keys = ["label", "width", "cell"]
    groups = meeting_blocks(placed.withColumn("one", F.lit(1)), keys, "first", "one", BLOCK_ROWS)

    def links(table: pa.Table) -> Iterator[pa.RecordBatch]:
        vectors, block = _stack(table.column("embedding")), table.column("block").to_numpy()
        i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
        home, ids, copies = (table.column(c).to_numpy() for c in ("home", "first", "copies"))
        pairs = close_pairs(vectors, np.flatnonzero(block == i), np.flatnonzero(block == j), cosine)
        pairs = pairs[home[pairs[:, 0]] | home[pairs[:, 1]]]
        if i == j:
            pairs = pairs[pairs[:, 0] < pairs[:, 1]]
        if len(pairs):
            n = np.bincount(pairs[:, 0], copies[pairs[:, 1]], len(ids)) + np.bincount(pairs[:, 1], copies[pairs[:, 0]], len(ids))
            roots = smallest_reached(len(ids), pairs)
            linked = n > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[linked]), pa.array(ids[roots[linked]]), pa.array(n[linked].astype(np.int64))], ["a", "b", "n"]
            )

    columns = [*keys, "i", "j", "block", "home", "first", "copies", "embedding"]
    found = staged(by_group(groups.select(columns), [*keys, "i", "j"], links, "a long, b long, n long"), "vector-links")
    counts = found.groupBy("a").agg(F.sum("n").alias("n"))
    components = connected_components(found.select("a", "b"))
    classes = distinct.join(counts, F.col("first") == F.col("a"), "left").join(components, F.col("first") == F.col("node"), "left").select(
        F.col("label").alias("_label"), F.col("embedding").alias("_embedding"),
        (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n"), F.coalesce("component", "first").alias("component"),
    )
    same = (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding"))
    component = F.coalesce("component", "vec_id")
    return rows.join(classes, same, "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Link counts and components of all embeddings at a cosine of 0.98 within their label."""
    return vector_components(read_table(spark, folder, "embeddings"))
