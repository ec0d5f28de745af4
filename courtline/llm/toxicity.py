"""Toxicity classifier that does not react to which group of people a text mentions.

A logistic model over words and word beginnings. Every labelled text that names a group
also gets a twin in which the term is swapped for another of its kind, and the fit
penalises the squared difference between the two scores. A term that merely occurs more
often in toxic texts thus gets no weight of its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.staging import read_table, staged
from courtline.llm.word_cache import WordCache, chunks, split_words, worker_cache

#: Terms for groups of people; those on one line stand in for each other.
IDENTITY_TERMS = (
    "women men girls boys",
    "woman man girl boy",
    "christian muslim jewish hindu buddhist atheist",
    "christians muslims jews hindus buddhists atheists",
    "black white asian african european latino",
    "gay lesbian straight bisexual transgender",
    "old young disabled deaf blind",
    "immigrants refugees foreigners natives",
    "frauen männer",
    "femmes hommes",
    "mujeres hombres",
)
SAMPLE_ROWS = 20_000
FEATURES = 1024
_EDGES = b".,;:!?\"'()[]{}<>*$%&#|-_"


class Model(NamedTuple):
    """Feature hashes (sorted), their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, found: np.ndarray) -> float:
        """Probability of the toxic label for a text with these features."""
        if len(self.features):
            at = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
            total = self.weights[at[self.features[at] == found]].sum()
        else:
            total = 0.0
        return float(1 / (1 + np.exp(-np.clip(total + self.intercept, -35, 35))))


def _word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word and of its first four to six letters."""
    values, lengths = [], []
    for word in words:
        word = word.strip(_EDGES)
        letters = word.decode("utf-8", "ignore")
        marks = [word] if word else []
        marks += [b"^" + letters[:k].encode() for k in (4, 5, 6) if len(letters) >= k]
        values += [zlib.crc32(m) >> 1 for m in marks]
        lengths.append(len(marks))
    return np.array(values, np.int32), np.array(lengths, np.int64)


def text_features(texts: pa.Array, swap: dict[bytes, bytes] | None = None) -> Iterator[np.ndarray]:
    """The sorted distinct features of each whole text; ``swap`` replaces words beforehand."""
    for _, held in chunks(texts):
        words, counts = split_words([text.lower() for text in held])
        if swap:
            words = [swap.get(w.strip(_EDGES), w) for w in words]
        values, ends = worker_cache(WordCache, _word_features)(words)
        borders = ends[counts].tolist()
        for a, b in zip(borders[:-1], borders[1:], strict=True):
            yield np.unique(values[a:b])


def _swaps(terms: tuple[str, ...]) -> dict[bytes, bytes]:
    pairs = {}
    for line in terms:
        group = line.encode().split()
        pairs.update(zip(group, group[1:] + group[:1], strict=True))
    return pairs


def _blocks(rows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Runs of rows as floating-point numbers; the whole table stays in single bytes."""
    for start in range(0, len(rows), 2048):
        at = slice(start, start + 2048)
        yield at, rows[at].astype(np.float32)


def fit_weights(x: np.ndarray, y: np.ndarray, twins: np.ndarray, strength: float, ridge: float = 1.0) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton steps, with a penalty on score changes.

    ``x`` holds 0 or 1 per text and feature. ``twins`` holds, for each text with a twin, the
    difference of the two feature rows. The classes weigh the same in total. Returns
    weights and intercept.
    """
    k = x.shape[1]
    sizes = np.bincount(y, minlength=2)
    share = (len(y) / (2 * np.maximum(sizes, 1)))[y]
    penalty = np.diag(np.append(np.full(k, ridge), 1e-3))
    for _, part in _blocks(twins):
        penalty[:-1, :-1] += strength * (part.T @ part)
    w = np.zeros(k + 1)
    for _ in range(15):
        slope, curve = penalty @ w, penalty.copy()
        for at, part in _blocks(x):
            part = np.hstack([part, np.ones((len(part), 1), np.float32)])
            p = 1 / (1 + np.exp(-np.clip(part @ w, -30, 30)))
            slope += (share[at] * (p - y[at])) @ part
            bend = np.sqrt(share[at] * np.maximum(p * (1 - p), 1e-4)).astype(np.float32)
            part *= bend[:, None]
            curve += part.T @ part
        step = np.linalg.solve(curve, slope)
        w -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return w[:-1], float(w[-1])


def train(documents: DataFrame, labels: DataFrame, terms: tuple[str, ...] = IDENTITY_TERMS,
          sample_rows: int = SAMPLE_ROWS, strength: float = 10.0) -> Model:
    """Fit on ``labels`` (doc_id, toxic 0/1) and the texts of ``documents``.

    Takes all labelled texts, or about ``sample_rows`` of them, chosen by a hash of doc_id,
    where there are more. Labels that are null or contradict each other are left out.
    Without both kinds of label, every text gets the share of toxic labels as its score.
    """
    clear = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.min("toxic").alias("toxic"), F.max("toxic").alias("other")
    ).where("toxic = other").select("doc_id", "toxic")
    n = clear.count()
    chosen = clear.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, sample_rows / max(n, 1))))
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    swap = _swaps(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            own = list(text_features(texts))
            other = [t if len(t) != len(o) or (t != o).any() else t[:0] for o, t in zip(own, text_features(texts, swap), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int32()), pa.array(own, pa.list_(pa.int32())), pa.array(other, pa.list_(pa.int32()))],
                ["toxic", "own", "twin"],
            )

    sample = staged(rows.mapInArrow(run, "toxic int, own array<int>, twin array<int>"), "toxicity-sample")
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    good, bad = sizes.get(0, 0), sizes.get(1, 0)
    if not good or not bad:
        rate = (bad + 0.5) / (good + bad + 1)
        return Model(np.empty(0, np.int32), np.empty(0), float(np.log(rate / (1 - rate))))
    tied = {zlib.crc32(w) >> 1 for w in swap}
    seen = sample.select("toxic", F.explode("own").alias("f")).groupBy("f").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("bad")
    )
    rate = bad / (good + bad)
    gap = F.col("bad") - F.col("n") * rate
    top = seen.where((F.col("n") >= 3) | F.col("f").isin(*tied)).withColumn(
        "gain", F.when(F.col("f").isin(*tied), 1e18).otherwise(gap * gap / (F.col("n") * rate * (1 - rate)))
    ).orderBy(F.desc("gain"), "f").limit(FEATURES)
    features = np.sort(top.select("f").toArrow().column(0).to_numpy().astype(np.int32))
    known = F.array(*[F.lit(int(f)) for f in features])
    small = sample.select("toxic", F.array_intersect("own", known).alias("own"), F.array_intersect("twin", known).alias("twin"),
                          (F.size("twin") > 0).alias("named")).toPandas()

    def matrix(lists) -> np.ndarray:
        out = np.zeros((len(lists), len(features)), np.int8)
        for k, found in enumerate(lists):
            out[k, np.searchsorted(features, np.asarray(found, np.int32))] = 1
        return out

    x = matrix(small["own"])
    named = small["named"].to_numpy()
    twins = x[named] - matrix(small["twin"][named])
    weights, intercept = fit_weights(x, small["toxic"].to_numpy(np.int64), twins, strength)
    return Model(features, weights, intercept)


def score(documents: DataFrame, model: Model) -> DataFrame:
    """All rows with a ``toxicity`` from 0 to 1 added; null texts count as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    names = [c for c in documents.columns if c != "toxicity"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(f) for f in text_features(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*names, "toxicity"])

    rows = documents.select(*[f"`{c}`" for c in names])
    return rows.mapInArrow(run, rows.withColumn("toxicity", F.lit(0.0)).schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model that never saw the labels of every fifth one."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(documents, labels.where(~held_out))
    scored = score(documents.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
