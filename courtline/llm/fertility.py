"""Quality rules on how a public subword vocabulary cuts a text.

Ordinary text of a language needs a typical number of characters per piece, falls back to
single bytes at a typical rate, and spreads over its pieces in a typical way. Encoded
data, symbol noise and text in a wrong language do not. The typical bands come from all
texts of the language, so they follow the corpus.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.shingles import word_hashes
from courtline.llm.staging import read_table, staged
from courtline.llm.word_cache import WordCache, chunks, split_words, worker_cache

BANDS = ["chars_per_piece", "byte_share", "evenness"]
#: The least spread that a band assumes, as a share of its median: among all texts of a
#: language, which differ by their length too, and among those of like length.
LANGUAGE_BANDS = {"chars_per_piece": 0.15, "byte_share": 0.5}
LENGTH_BANDS = {"chars_per_piece": 0.01, "evenness": 0.01}
FENCE = 3.0
WINDOW = 8

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_FIELDS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_pieces"]


def _piece_cache(model_file: str | None) -> tuple[WordCache, np.ndarray]:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        coded = [ids for k in range(0, len(words), 20_000) for ids in model.encode([w.decode() for w in words[k : k + 20_000]], num_threads=1)]
        return np.array([i for ids in coded for i in ids], np.int32), np.fromiter(map(len, coded), np.int64, len(coded))

    return WordCache(encode), np.array([model.is_byte(i) for i in range(model.get_piece_size())])


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.split(None, 1)]
    return len(lines) - len(set(lines))


def _repeated_words(words: np.ndarray) -> int:
    """Words inside windows of ``WINDOW`` words that the text holds twice or more."""
    if len(words) <= WINDOW:
        return 0
    spans = np.zeros(len(words) - WINDOW + 1, np.uint64)
    for k in range(WINDOW):
        spans = spans * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(spans)]
    order = np.argsort(spans)
    same = spans[order][1:] == spans[order][:-1]
    if not same.any():
        return 0
    change = np.zeros(len(words) + 1, np.int64)
    twice = np.zeros(len(spans), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    at = np.flatnonzero(twice)
    np.add.at(change, at, 1)
    np.add.at(change, at + WINDOW, -1)
    return int((np.cumsum(change) > 0).sum())


def measure(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """All rows with word, line and piece measures of their whole text added.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with a word
    that equal an earlier line), n_repeat_words, n_pieces, chars_per_piece, byte_share
    (pieces that are single bytes), and evenness (entropy of the pieces over its greatest
    value at that length). Without words the counts are 0 and the three ratios null.
    """
    names = [c for c in documents.columns if c not in {*_FIELDS, *BANDS}]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, is_byte = worker_cache(_piece_cache, model_file)
        for batch in batches:
            texts = batch.column("text")
            repeats = [
                _repeated_words(words[a:b])
                for _, words, firsts in word_hashes(texts, fold=False)
                for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True)
            ]
            rows = []
            for _, held in chunks(texts):
                words, counts = split_words(held)
                ids, ends = cache(words)
                borders = ends[counts]
                owner = np.repeat(np.arange(len(held)), np.diff(borders))
                pairs, times = np.unique(owner * len(is_byte) + ids, return_counts=True)
                spread = np.bincount(pairs // len(is_byte), times * np.log(times), len(held))
                fallback = np.bincount(owner, is_byte[ids], len(held))
                for k, text in enumerate(held):
                    raw = np.frombuffer(text, np.uint8)
                    n = int(borders[k + 1] - borders[k])
                    chars = int((((raw & 0xC0) != 0x80) & ~_BLANK[raw]).sum())
                    even = (np.log(n) - spread[k] / n) / np.log(n) if n > 1 else 1.0
                    rows.append((counts[k + 1] - counts[k], chars, int(_SYMBOL[raw].sum()), _repeated_lines(text), n,
                                 chars / n if n else None, fallback[k] / n if n else None, even if n else None))
            columns = list(zip(*rows, strict=True))
            counted = [*columns[:4], repeats, columns[4]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(c, pa.int64()) for c in counted), *(pa.array(c, pa.float64()) for c in columns[5:])],
                [*names, *_FIELDS, *BANDS],
            )

    rows = documents.select(*[f"`{c}`" for c in names])
    schema = rows.select("*", *(F.lit(0).cast("long").alias(c) for c in _FIELDS), *(F.lit(None).cast("double").alias(c) for c in BANDS)).schema
    return rows.mapInArrow(run, schema)


def judge(measured: DataFrame, group: str = "lang") -> DataFrame:
    """Add base_failed and kept to measured rows.

    ``base_failed``: fewer than 20 words, or more than 30% of the words in repeated windows.
    Of the others, a text is kept if each measure lies within its bands: at most ``FENCE``
    spreads (the middle half of the texts) outside the quartiles. One set of bands comes
    from the whole language. A narrower one comes from its texts of like length, by
    doubling, since short texts vary more and longer ones repeat more pieces.
    Null languages form a group of their own.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = measured.withColumn("base_failed", failed).withColumn("_size", F.floor(F.log2(F.greatest("n_pieces", F.lit(1)))))
    sound, inside = rows.where("not base_failed"), F.lit(True)
    for keys, bands in (([group], LANGUAGE_BANDS), ([group, "_size"], LENGTH_BANDS)):
        quartiles = sound.groupBy(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]).agg(
            *[F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(f"_{name}") for name in bands]
        )
        same = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
        # Once written, the quartiles have a known size: while small, they go to the texts.
        rows = rows.join(staged(quartiles, "typical-texts"), same, "left")
        for name, least in bands.items():
            low, middle, high = (F.col(f"_{name}")[k] for k in range(3))
            room = FENCE * F.greatest(high - low, least * middle, F.lit(0.01))
            inside = inside & F.col(name).between(low - room, high + room)
        rows = rows.withColumn("_inside", inside).drop("_key0", "_key1", *[f"_{name}" for name in bands])
        inside = F.col("_inside")
    kept = F.when(F.col("base_failed"), False).otherwise(F.coalesce(inside, F.lit(False)))
    return rows.withColumn("kept", kept).drop("_size", "_inside")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    measured = staged(measure(documents).drop("text"), "fertility")
    return judge(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *BANDS
    )
