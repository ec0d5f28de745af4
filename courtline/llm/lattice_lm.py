"""Language-model score of texts from subword lattices.

The model is a unigram model over an existing vocabulary of pieces, to which every word of
the training texts is added as a piece of its own. A text's probability sums over all ways
to cut it into pieces, so no single segmentation is preferred. As no piece crosses white
space, a word's probability does not depend on its neighbours. It is worked out once per
distinct word of the corpus and summed over each text.

A training word's own piece gets its count less a discount, and what all words give up
goes to words spelt from smaller pieces. Those pieces start from the vocabulary's own scores
and follow the distinct training words by expectation maximisation: a word that is new to
the model resembles the many that occur once, not the few that occur often.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.lattice import load_pieces, log_sums
from courtline.llm.shingles import word_hashes
from courtline.llm.staging import most_frequent, read_table, staged

ROUNDS = 2
COMMON_WORDS = 1 << 17
_BATCH = 20_000


def _hashes(words: pa.Array) -> np.ndarray:
    return np.concatenate([h for _, h, _ in word_hashes(words)] or [np.empty(0, np.uint64)]).view(np.int64)


def word_counts(documents: DataFrame) -> DataFrame:
    """Each distinct word (A-Z as a-z) with its 64-bit hash and its count in training rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learnt, others = Counter(), set()
            for text, training in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = (text or "").encode().lower().split()
                if training:
                    learnt.update(words)
                else:
                    others.update(words)
            learnt.update(dict.fromkeys(others - learnt.keys(), 0))
            words = pa.array([w.decode() for w in learnt], pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(_hashes(words)), words, pa.array(list(learnt.values()), pa.int64())], ["hash", "word", "n"])

    rows = documents.select("text", "training").mapInArrow(run, "hash long, word string, n long")
    return rows.groupBy("hash").agg(F.min("word").alias("word"), F.sum("n").alias("n"))


def _pieces_used(words: DataFrame, scores: np.ndarray, model_file: str | None) -> np.ndarray:
    """Expected uses of every piece in the distinct training words, under the present scores."""
    shared = words.sparkSession.sparkContext.broadcast(scores)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, total = load_pieces(model_file), np.zeros(len(shared.value))
        for batch in batches:
            listed = [b" " + w.encode() for w in batch.column(0).to_pylist()]
            for k in range(0, len(listed), _BATCH):
                part = listed[k : k + _BATCH]
                total += log_sums(pieces, shared.value, part, np.ones(len(part)))[1]
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "uses"])

    found = words.where("n > 0").select("word").mapInArrow(run, "id long, uses double").groupBy("id").agg(F.sum("uses").alias("uses"))
    out = np.zeros(len(scores))
    for row in found.collect():
        out[row["id"]] = row["uses"]
    return out


def learn(words: DataFrame, rounds: int = ROUNDS, model_file: str | None = None) -> tuple[np.ndarray, float]:
    """Log probability of each piece, and of a spelt word's end, from the distinct training words.

    Pieces that begin a word share one distribution; those that go on and the end share another.
    """
    pieces = load_pieces(model_file)
    scores, end = pieces.scores, -math.log(2)
    begins = np.array([b.startswith(b" ") for b in pieces.bytes_of])
    for _ in range(rounds):
        uses = _pieces_used(words, scores, model_file) + 0.01
        spelt = uses[begins].sum()
        going = uses[~begins].sum() + spelt
        scores, end = np.log(uses / np.where(begins, spelt, going)), math.log(spelt / going)
    return scores, end


def score_texts(documents: DataFrame, rounds: int = ROUNDS, model_file: str | None = None) -> DataFrame:
    """Score every row's whole text with a model learnt from rows whose ``training`` is true.

    Returns doc_id, training, n_tokens (words and one end), n_known (tokens met in
    training), train_tokens, base_score (log10 probability under smoothed word counts) and
    score (log10 probability under the lattice model). Null and empty texts hold the end
    alone; rows that repeat count and score as often. Other columns are ignored.

    The most frequent words, ``COMMON_WORDS`` at most (2 MB), are known to every task. All rarer ones
    are joined by their hash.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("training", F.lit(False)).alias("training"), "text")
    words = staged(word_counts(rows), "words")
    texts = rows.where("training").count()
    pieces, word_end = learn(words, rounds, model_file)
    shared = spark.sparkContext.broadcast(pieces)
    held = words.where("n > 0").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v"), F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")
    ).first()
    discount = (held["once"] + 0.5) / (held["once"] + 2 * held["twice"] + 1)
    spelt, all_units = discount * held["v"] + 1, held["n"] + texts + 2
    train_tokens, distinct = held["n"] + texts, held["v"] + (texts > 0)
    below = math.log10(train_tokens + 0.5 * (distinct + 1))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_pieces(model_file)
        for batch in batches:
            listed = [b" " + w.encode() for w in batch.column(1).to_pylist()]
            logs = [log_sums(vocabulary, shared.value, listed[k : k + _BATCH]) for k in range(0, len(listed), _BATCH)]
            n = batch.column(2).to_numpy()
            whole = np.log(np.maximum(n - discount, 1e-300))
            log = np.logaddexp(whole, np.concatenate([np.empty(0), *logs]) + word_end + math.log(spelt)) - math.log(all_units)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array((n > 0).astype(np.int64)), pa.array(np.log10(n + 0.5) - below), pa.array(log / math.log(10)), batch.column(2)],
                ["hash", "known", "base", "log", "n"],
            )

    weighed = staged(words.select("hash", "word", "n").mapInArrow(weigh, "hash long, known long, base double, log double, n long"), "word-scores")
    top = weighed.where(F.col("n") >= most_frequent(weighed.where("n > 0"), COMMON_WORDS)).toPandas().sort_values("hash")
    common = spark.sparkContext.broadcast(top[["hash", "known", "base", "log"]].to_records(index=False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = common.value
        keys = np.ascontiguousarray(table["hash"])
        facts = np.stack([table["known"], table["base"], table["log"]]).astype(float)
        for batch in batches:
            sums, rare, sizes, counts = [], [], [], []
            for _, hashes, firsts in word_hashes(batch.column(2)):
                hashes = hashes.view(np.int64)
                n = len(firsts) - 1
                owner = np.repeat(np.arange(n), np.diff(firsts))
                at = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
                hit = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
                sums.append(np.stack([np.bincount(owner[hit], f[at[hit]], n) for f in facts]) if len(keys) else np.zeros((3, n)))
                rare.append(hashes[~hit])
                sizes.append(np.bincount(owner[~hit], minlength=n))
                counts.append(np.diff(firsts))
            known, base, log = np.concatenate(sums, 1).astype(float) if sums else np.zeros((3, 0))
            ends = np.cumsum(np.concatenate([[0], *sizes]), dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *rare])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.concatenate([np.empty(0, np.int64), *counts])),
                 pa.array(known.astype(np.int64)), pa.array(base), pa.array(log), lists],
                ["doc_id", "training", "n", "known", "base", "log", "rare"],
            )

    schema = "doc_id long, training boolean, n long, known long, base double, log double, rare array<long>"
    partial = staged(rows.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rest = partial.select("row", F.explode("rare").alias("hash")).join(weighed.drop("n"), "hash").groupBy("row").agg(
        F.sum("known").alias("more_known"), F.sum("base").alias("more_base"), F.sum("log").alias("more_log")
    )

    def plus(column: str) -> Column:
        return F.coalesce(F.col(f"more_{column}"), F.lit(0)) + F.col(column)

    return partial.drop("rare").join(rest, "row", "left").select(
        "doc_id", "training", (F.col("n") + 1).alias("n_tokens"), (plus("known") + F.lit(int(texts > 0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (plus("base") + F.lit(math.log10(texts + 0.5) - below)).alias("base_score"),
        (plus("log") + F.lit(math.log10((texts + 1) / all_units))).alias("score"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents, learning from four fifths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    documents = read_table(spark, folder, "documents").withColumn("training", ~held_out)
    return score_texts(documents).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
