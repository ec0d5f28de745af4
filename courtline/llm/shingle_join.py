"""Jaccard similarity join of texts on word shingles, by token-combination prefixes.

Two texts link when their sets of distinct word shingles overlap by at least a given
share of the union. The join is exact and finds candidates in this way:

1. Texts with equal sets count as one from here on.
2. Shingles that many texts share are frequent. All others are rare. Every set is put in
   one global order: rare shingles by hash, then frequent ones by hash.
3. At most ``e`` shingles of a set of n can be missing from a partner. So two partners
   share one of their first ``e + 1`` shingles, and a set with that many rare shingles is
   indexed by these alone.
4. A set with fewer rare shingles extends its prefix into the frequent ones. These are
   dealt into classes by hash and indexed by pairs within a class. A prefix whose length
   exceeds its number of classes by what is still missing must share such a pair.
5. Sets that meet under an index entry are gathered in cells, and meet there in blocks of
   bounded size. First only parity sketches of one or two bits per shingle meet. Two
   sketches never differ in more bits than their sets differ in shingles, so most sets
   that merely share a passage are told apart without their texts.
6. The overlaps of what is left are counted from the whole texts.
7. Links turn into connected components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.blocks import by_group, meeting_blocks, smallest_linked
from courtline.llm.components import connected_components
from courtline.llm.shingles import mix, shingle_sets
from courtline.llm.staging import most_frequent, read_table, staged
from courtline.llm.word_cache import free_worker_memory
from courtline.session import limit_batches

FREQUENT = 12
FREQUENT_KEPT = 1 << 20
FILTER_BITS = 1 << 25
BLOCK_BYTES = 4 << 20
TEXT_BYTES = 8 << 10


def _missing(n: int, percent: int) -> int:
    """How many of n shingles a partner may lack."""
    return n - -(-n * percent // 100)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    values = np.concatenate(rows) if rows else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.uint64).view(np.int64)))


def frequent_shingles(documents: DataFrame, words: int, percent: int) -> np.ndarray:
    """Sorted hashes of the shingles that at least ``FREQUENT`` texts hold near their front.

    Counted over all texts by Spark. At most ``FREQUENT_KEPT`` come back (8 MB), because they
    are sent to every task: those above the least number of texts for which that holds.
    Which ones they are changes the order of shingles and so the cost of the join, never its
    result.
    """

    def fronts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker_memory()  # earlier steps may have left word lists here
        for batch in batches:
            heads = [s[: _missing(len(s), percent) * 5 // 4 + 2] for s in shingle_sets(batch.column(0), words)]
            found, n = np.unique(np.concatenate(heads) if heads else np.empty(0, np.uint64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["token", "n"])
        free_worker_memory()

    counts = documents.select("text").mapInArrow(fronts, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    counts = staged(counts.where(F.col("n") >= FREQUENT), "frequent-shingles")
    least = most_frequent(counts, FREQUENT_KEPT)
    tokens = counts.where(F.col("n") >= least).select("token").toArrow().column(0).to_numpy()
    return np.sort(tokens.view(np.uint64))


def prefix_entries(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """Index entries of one set of shingles (sorted hashes), as steps 3 and 4 describe.

    Entries carry a size level. A set has those of its own size and of the smallest partner
    that it can have, so partners share the smaller one's level.
    """
    n = len(shingles)
    missing = _missing(n, percent)
    if len(frequent) and n:
        common = frequent[np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)] == shingles
        rare, often = shingles[~common][: missing + 1], shingles[common]
    else:
        rare, often = shingles[: missing + 1], shingles[:0]
    if n < 2:
        return shingles[:0]
    needed, entries = missing + 1 - len(rare), []
    for level in {n.bit_length(), (n - missing).bit_length()}:
        entries.append(mix(rare + np.uint64(level)))
        if needed <= 0:
            continue
        classes = np.uint64(max(1, (1 << level) // 16))
        own = often % classes
        new = np.zeros(len(often), np.int64)
        new[np.unique(own, return_index=True)[1]] = 1
        spare = np.arange(1, len(often) + 1) - np.cumsum(new)
        length = int(np.searchsorted(spare, needed)) + 1
        order = np.argsort(own[:length], kind="stable")
        tokens, own = often[:length][order], own[:length][order]
        for step in range(1, length):
            same = own[step:] == own[:-step]
            if not same.any():
                break
            first, second = tokens[:-step][same], tokens[step:][same]
            entries.append(mix(mix(first + np.uint64(level)) + second))
    return np.concatenate(entries)


def parity_sketch(shingles: np.ndarray) -> bytes:
    """One bit per hash bucket: whether it holds an odd number of the set's shingles."""
    width = max(64, 1 << (len(shingles) - 1).bit_length()) if len(shingles) else 64
    odd = np.bincount((shingles % np.uint64(width)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def maybe_overlapping(sketches: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may overlap another one enough, by their sketches and sizes alone.

    A wider sketch folds to the width of a narrower one, bucket by bucket. Partners differ
    in size by less than half, so only like and neighbouring widths are compared.
    """
    alive = np.zeros(len(sizes), bool)
    widths = np.array([8 * len(s) for s in sketches])

    def signs(rows: np.ndarray, width: int) -> np.ndarray:
        bits = np.frombuffer(b"".join([sketches[k] for k in rows.tolist()]), np.uint8)
        folded = np.unpackbits(bits).reshape(len(rows), -1, width).sum(1) & 1
        return 1 - 2 * folded.astype(np.float32)

    for width in np.unique(widths).tolist():
        own, wider = np.flatnonzero(widths == width), np.flatnonzero(widths == 2 * width)
        other = np.concatenate([own, wider])
        here = signs(own, width)
        there = np.concatenate([here, signs(wider, width)]) if len(wider) else here
        apart = (width - here @ there.T) / 2
        both = sizes[own][:, None] + sizes[other][None, :]
        near = ((100 + percent) * (both - apart) >= 2 * percent * both) & (own[:, None] != other[None, :])
        alive[own[near.any(1)]] = True
        alive[other[near.any(0)]] = True
    return alive


def _index(documents: DataFrame, words: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """Per row: doc_id, bytes, n_shingles, a 64-bit hash of the whole set, its sketch
    and its index entries.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, sketches, entries = [], [], [], []
            for shingles in shingle_sets(batch.column(2), words):
                sizes.append(len(shingles))
                digest = hashlib.blake2b(shingles.tobytes(), digest_size=8).digest()
                keys.append(int.from_bytes(digest, "little", signed=True))
                sketches.append(parity_sketch(shingles))
                entries.append(prefix_entries(shingles, shared.value, percent))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(sketches, pa.binary()), _lists(entries)],
                ["doc_id", "bytes", "n_shingles", "key", "sketch", "entries"],
            )
        free_worker_memory()

    schema = "doc_id long, bytes int, n_shingles long, key long, sketch binary, entries array<long>"
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.octet_length("text").alias("bytes"), "text")
    return rows.mapInArrow(run, schema)


def _meeting_entries(index: DataFrame) -> DataFrame:
    """entry, key and low (the entry's smallest key) of all entries that several sets have.

    Most entries belong to one set. A bit per hash of the others (4 MB) goes to every task,
    so that hardly any entry of one set is shuffled again. False hits drop out in the join.
    """
    least = index.select("key", F.explode("entries").alias("entry")).groupBy("entry").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    least = staged(least.where("low < high").select("entry", "low"), "shared-entries")
    place = F.pmod("entry", F.lit(FILTER_BITS))
    parts = least.groupBy(F.shiftright(place, 15).alias("part")).agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit(32767))).alias("bits"))
    bits = np.zeros((FILTER_BITS >> 15, 4096), np.uint8)
    for row in parts.collect():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    shared = index.sparkSession.sparkContext.broadcast(bits.reshape(-1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            entries, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
            at = entries % FILTER_BITS
            hit = (shared.value[at >> 3] >> (at & 7)) & 1 == 1
            keys = np.repeat(batch.column(0).to_numpy(), sizes)[hit]
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(entries[hit])], ["key", "entry"])
        free_worker_memory()

    return index.select("key", "entries").mapInArrow(run, "key long, entry long").join(least, "entry")


def _cells(index: DataFrame) -> DataFrame:
    """Distinct (cell, key): any two sets that share an index entry share a cell.

    A set's home is the smallest set that it meets under any entry. Where the sets under
    one entry have different homes, all of them also join the smallest of these homes.
    """
    met = staged(_meeting_entries(index).select("entry", "key", "low").distinct(), "met")
    home = met.groupBy("key").agg(F.min("low").alias("home"))
    homes = met.select("entry", "key").join(home, "key")
    low = homes.groupBy("entry").agg(F.min("home").alias("cell"), F.max("home").alias("far")).where("cell < far")
    visits = homes.select("entry", "key").join(low, "entry").select("cell", "key")
    return home.select(F.col("home").alias("cell"), "key").unionByName(visits).distinct()


def overlapping(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Index pairs (a < b) of the sets whose overlap is at least ``percent`` of their union."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    tokens = np.concatenate(sets)
    order = np.argsort(tokens, kind="stable")
    tokens, owners = tokens[order], np.repeat(np.arange(n), sizes)[order]
    new = np.ones(len(tokens), bool)
    new[1:] = tokens[1:] != tokens[:-1]
    starts = np.flatnonzero(new)
    runs = np.diff(np.append(starts, len(tokens)))
    column = np.repeat(np.cumsum(runs > 1) - 1, runs)
    shared = np.repeat(runs > 1, runs)
    column, owners = column[shared], owners[shared]
    common = np.zeros((n, n), np.float32)
    width = 4096
    edges = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else 0) + width + 1, width))
    for k, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)):
        if b > a:
            part = np.zeros((n, min(width, int(column[b - 1]) - k * width + 1)), np.float32)
            part[owners[a:b], column[a:b] - k * width] = 1
            common += part @ part.T
    union = sizes[:, None] + sizes[None, :] - common.astype(np.int64)
    return np.argwhere(np.triu(100 * common.astype(np.int64) >= percent * union, 1))


def shingle_components(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Near-duplicate classes: doc_id, n_shingles and component_id of each document.

    ``component_id`` is the smallest doc_id reachable over links; texts link when their
    sets of ``words``-word shingles overlap by ``percent`` of the union or more. A-Z count
    as a-z, and words end at ASCII white space only. A text with fewer words is one
    shingle; null, empty and blank texts have none and link with nothing. Rows that repeat
    a doc_id count once, with the largest set; rows without a doc_id are left out. Other
    columns are ignored. Shingles and sets are compared by 64-bit hashes.
    """
    limit_batches(documents.sparkSession)
    documents = documents.where("doc_id is not null")
    frequent = frequent_shingles(documents, words, percent)
    index = staged(_index(documents, words, percent, frequent), "shingle-index")
    chosen = index.groupBy("doc_id").agg(F.max(F.struct("n_shingles", "key", "bytes")).alias("s")).select("doc_id", "s.*")
    firsts = chosen.where("n_shingles > 0").groupBy("key").agg(
        F.min("doc_id").alias("first"), F.max("bytes").alias("bytes"), F.max("n_shingles").alias("size")
    )
    sketches = index.select("doc_id", "key", "sketch")
    members = _cells(index).join(firsts, "key").select(
        "cell", "key", "size", F.col("first").alias("doc_id"), F.expr(f"bytes + {TEXT_BYTES}").alias("weight")
    )
    spot = ["cell", "i", "j"]
    groups = meeting_blocks(members, ["cell"], "doc_id", "weight", BLOCK_BYTES).select(*spot, "doc_id", "key", "size")
    sketched = groups.join(sketches, ["doc_id", "key"]).select(*spot, "doc_id", "size", "sketch")

    def sift(table: pa.Table) -> Iterator[pa.RecordBatch]:
        alive = maybe_overlapping(table.column("sketch").to_pylist(), table.column("size").to_numpy(), percent)
        yield from table.select([*spot, "doc_id"]).filter(pa.array(alive)).to_batches()

    likely = staged(by_group(sketched, spot, sift, "cell long, i int, j int, doc_id long"), "likely-copies")
    texts = likely.join(documents.select("doc_id", "text"), "doc_id")

    def links(table: pa.Table) -> Iterator[pa.RecordBatch]:
        ids = table.column("doc_id").to_numpy()
        pairs = overlapping(list(shingle_sets(table.column("text").combine_chunks(), words)), percent)
        if len(pairs):
            roots = np.array(smallest_linked(len(ids), pairs.tolist()))
            joined = roots != np.arange(len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(ids[roots[joined]])], ["a", "b"])

    edges = by_group(texts, spot, links, "a long, b long")
    found = connected_components(edges)
    classes = chosen.join(firsts.select("key", "first"), "key", "left").join(found, F.col("first") == F.col("node"), "left")
    return classes.select(
        "doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id")
    )


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share 85% of their distinct four-word shingles."""
    return shingle_components(read_table(spark, folder, "documents"), words=4, percent=85)
