"""Joins within cells of any size: rows meet in pairs of bounded blocks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.word_cache import free_worker_memory


def meeting_blocks(members: DataFrame, cell: list[str], item: str, weight: str, limit: int) -> DataFrame:
    """Deal the members of each cell into blocks, and every two blocks into one group.

    A cell of total ``weight`` W gets W / ``limit`` blocks, so no group holds much more
    than two blocks however large the cell is, and any two members meet in a group. Adds
    ``i`` and ``j`` (the group's blocks, i <= j) and ``block`` (the row's own). Groups of
    one block (i = j) exist for every cell; cells with one member are left out.
    """
    sizes = members.groupBy(*cell).agg(
        F.count("*").alias("_n"), F.ceil(F.sum(weight) / limit).cast("int").alias("_blocks")
    ).where("_n > 1").drop("_n")
    own = F.expr(f"cast(pmod(xxhash64(`{item}`), _blocks) as int)")
    return (
        members.join(sizes, cell)
        .withColumn("block", own)
        .withColumn("_other", F.explode(F.expr("sequence(0, _blocks - 1)")))
        .withColumn("i", F.least("block", "_other"))
        .withColumn("j", F.greatest("block", "_other"))
        .drop("_other", "_blocks")
    )


def by_group(groups: DataFrame, keys: list[str], work, schema: str) -> DataFrame:
    """Apply ``work`` to the Arrow table of each group, many small groups per Arrow batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            yield from work(table)
        free_worker_memory()

    return groups.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of one group each from batches that are sorted by the group's keys."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        marks = list(zip(*(batch.column(k).to_pylist() for k in keys), strict=True))
        start = 0
        for row, mark in enumerate(marks):
            if mark != last:
                if row > start:
                    held.append(batch.slice(start, row - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, start, last = [], row, mark
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def smallest_linked(n: int, pairs) -> list[int]:
    """For n items and linked index pairs, the smallest index that each item reaches."""
    root = list(range(n))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        if a != b:
            root[max(a, b)] = min(a, b)
    return [find(x) for x in range(n)]
