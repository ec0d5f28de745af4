"""Mining hard negatives: for each anchor and positive, the most similar vectors of other labels.

Similarity is the inner product of whole-number vectors. Anchors meet all rows in blocks of
bounded size. Within a block, a threshold join finds what an anchor scores at least t with:

1. Columns stand in groups, those of most weight first. The inverted index of a group holds
   the rows whose columns from there on can reach t with the longest anchor by themselves.
   So the last columns of most rows are not indexed.
2. Group by group, the index adds partial scores. A pair is dropped once its score and the
   product of the lengths of what remains of both vectors stay below t. What the index left
   out is added to the scores of pairs that are still open at the end.
3. t starts near the best score possible. It falls until every window of scores is full or
   searched down to its lower end.

Each block gives its own best rows per window, and the best of these are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.blocks import by_group
from courtline.llm.staging import staged
from courtline.session import ship_package

BLOCK_ROWS = 1 << 15
ANCHORS_AT_ONCE = 128
GROUP_COLUMNS = 16
LARGEST = 1 << 22
FALL = (0.7, 0.5, 0.35, 0.2, -np.inf)


class ThresholdIndex:
    """Rows of whole numbers (as doubles, so scores are exact below 2**53) by groups of columns."""

    def __init__(self, rows: np.ndarray):
        order = np.argsort(-(rows**2).sum(0), kind="stable")
        self.rows = rows
        self.groups = [order[k : k + GROUP_COLUMNS] for k in range(0, len(order), GROUP_COLUMNS)]
        self.rests = self.lengths(rows)

    def lengths(self, x: np.ndarray) -> np.ndarray:
        """Lengths of all vectors from each group of columns on; 0 after the last."""
        squares = np.array([(x[:, g] ** 2).sum(1) for g in self.groups] + [np.zeros(len(x))])
        return np.sqrt(squares[::-1].cumsum(0)[::-1])

    def scores(self, anchors: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Scores of anchors (down) with all rows (across) that reach the anchor's ``least``; NaN elsewhere."""
        rests = self.lengths(anchors)
        floor = least - 1e-9 * rests[0] * self.rests[0].max(initial=0)
        scores = np.zeros((len(anchors), len(self.rows)))
        open_ = np.full(scores.shape, not self.groups)
        lists = [np.flatnonzero(own * other.max() >= floor.min()) for own, other in zip(self.rests[:-1], rests, strict=False)]
        for k, (group, rows) in enumerate(zip(self.groups, lists, strict=True)):
            scores[:, rows] += anchors[:, group] @ self.rows[np.ix_(rows, group)].T
            within = scores[:, rows] + np.outer(rests[k + 1], self.rests[k + 1][rows]) >= floor[:, None]
            open_[:, rows] = within if k == 0 else within & open_[:, rows]
        for group, rows in zip(self.groups, lists, strict=True):
            left = np.setdiff1d(np.flatnonzero(open_.any(0)), rows)
            scores[:, left] += anchors[:, group] @ self.rows[np.ix_(left, group)].T
        return np.where(open_ & (scores >= least[:, None]), scores, np.nan)


def best_in_windows(index: ThresholdIndex, ids: np.ndarray, anchors: np.ndarray, fits: np.ndarray,
                    windows: list[tuple[int, float, float]], k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The k best rows (by score, then smaller id) of each window, as window, rows and scores.

    A window is (anchor, lowest score, highest score). ``fits`` says which rows an anchor may take.
    """
    peak = index.lengths(anchors)[0] * index.rests[0].max(initial=0)
    waiting = list(range(len(windows)))
    for share in FALL:
        if not waiting:
            return
        low = np.full(len(anchors), np.inf)
        for w in waiting:
            low[windows[w][0]] = min(low[windows[w][0]], windows[w][1])
        asked = np.flatnonzero(low < np.inf)
        least = np.maximum(low[asked], share * peak[asked]) if share > 0 else low[asked]
        found = np.full((len(anchors), len(ids)), np.nan)
        found[asked] = index.scores(anchors[asked], least)
        reach = dict(zip(asked.tolist(), least.tolist(), strict=True))
        still = []
        for w in waiting:
            a, lowest, highest = windows[w]
            rows = np.flatnonzero((found[a] >= lowest) & (found[a] <= highest) & fits[a])
            if len(rows) < k and reach[a] > lowest:
                still.append(w)
                continue
            if len(rows) > k:
                rows = rows[found[a, rows] >= -np.partition(-found[a, rows], k - 1)[k - 1]]
            rows = rows[np.lexsort((ids[rows], -found[a, rows]))][:k]
            yield w, rows, found[a, rows]
        waiting = still


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Lists of numbers as rows, filled up with zeros."""
    vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _meet(rows: DataFrame, anchors: DataFrame, other_label: bool, k: int) -> DataFrame:
    """Per anchor and window, the k best rows of the same or of another label: anchor_id, mark, vec_id, score.

    ``anchors`` has vec_id, label, vector and windows: an array of (mark, low, high).
    """
    spark = rows.sparkSession
    many = max(spark.sparkContext.defaultParallelism, -(-rows.count() // BLOCK_ROWS))
    few = max(1, -(-anchors.count() // BLOCK_ROWS))
    window = "array<struct<mark:bigint,low:double,high:double>>"

    def dealt(table: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        spot = F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own)
        return table.select("vec_id", "label", "vector", "windows", spot, F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other))

    both = dealt(rows.withColumn("windows", F.lit(None).cast(window)), "j", many, "i", few).unionByName(dealt(anchors, "i", few, "j", many))

    def work(table: pa.Table) -> Iterator[pa.RecordBatch]:
        asks = table.filter(table.column("windows").is_valid())
        table = table.filter(table.column("windows").is_null())
        if not len(asks) or not len(table):
            return
        vectors = _matrix(pa.chunked_array([*table.column("vector").chunks, *asks.column("vector").chunks]))
        index = ThresholdIndex(vectors[: len(table)])
        ids, labels = table.column("vec_id").to_numpy(), table.column("label").to_numpy()
        for start in range(0, len(asks), ANCHORS_AT_ONCE):
            part = asks.slice(start, ANCHORS_AT_ONCE)
            own, kinds = part.column("vec_id").to_numpy(), part.column("label").to_numpy()
            fits = ((labels != kinds[:, None]) == other_label) & (ids != own[:, None])
            asked = [(a, w) for a, windows in enumerate(part.column("windows").to_pylist()) for w in windows]
            spans = [(a, w["low"], w["high"]) for a, w in asked]
            here = vectors[len(table) + start : len(table) + start + len(part)]
            for w, found, scores in best_in_windows(index, ids, here, fits, spans, k):
                a, n = asked[w][0], len(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, own[a])), pa.array(np.full(n, asked[w][1]["mark"])), pa.array(ids[found]), pa.array(scores.astype(np.int64))],
                    ["anchor_id", "mark", "vec_id", "score"],
                )

    found = by_group(both, ["i", "j"], work, "anchor_id bigint, mark bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "mark").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   scale: float = 256) -> DataFrame:
    """Negatives for each anchor and each of its best positives.

    ``vectors`` has vec_id, label, embedding and ``anchor`` (whether a row is one); other
    columns are ignored. A component x counts as floor(scale * x), at most 2**22 either way. An
    anchor's positives are the rows of its label with the highest scores. The negatives of a
    positive are the best rows of other labels that score from ``low`` to ``high`` percent of
    it. Among equal scores, smaller ids come first. Returns anchor_id, positive_id, rank,
    negative_id and both scores.

    Rows without an id, a label or a vector, or with a null or non-finite component, take no
    part. Rows that repeat a vec_id count once, with the greatest label and vector. Vectors
    of unlike length are filled up with zeros.
    """
    ship_package(vectors.sparkSession)
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform("embedding", lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(F.lit(float(scale)) * x.cast("double")))).cast("int"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"), "anchor").alias("r")
    )
    rows = staged(rows.groupBy("vec_id").agg(F.max("r").alias("r")).select("vec_id", "r.*"), "whole-vectors")
    anchors = rows.where("anchor")
    everything = F.array(F.struct(F.lit(0).cast("long").alias("mark"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    best = _meet(rows, anchors.withColumn("windows", everything), False, positives)
    best = staged(best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    window = F.struct(
        F.col("positive_id").alias("mark"), F.ceil(F.col("positive_score") * low / 100).cast("double").alias("low"),
        F.floor(F.col("positive_score") * high / 100).cast("double").alias("high"),
    )
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("windows"))
    found = _meet(rows, anchors.join(windows, "vec_id"), True, negatives).withColumnRenamed("mark", "positive_id")
    return found.join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
