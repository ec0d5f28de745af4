"""SentencePiece encoding and decoding with a unigram model: likeliest cut, exact text back.

A text is cut before every run of spaces and every line feed, because no piece crosses
these places, and each part is cut into pieces by Viterbi over the lattice of
``lattice.py``. A run of spaces stays whole, since some pieces stand for several. Parts
repeat a lot, so each task keeps the cuts of those it has met. Characters without a piece
become their UTF-8 bytes, and so does the marker's own character; decoding therefore gives
every text back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.lattice import best_cuts, load_pieces
from courtline.llm.staging import read_table
from courtline.llm.word_cache import WordCache, chunks, worker_cache

_PART = re.compile(rb"(?: +|\n)[^ \n]*")


def encode_texts(texts: list[bytes], model_file: str | None = None) -> list[np.ndarray]:
    """The ids of each text, with the leading marker that stands for a word's start."""
    parts, counts = [], [0]
    for text in texts:
        parts += _PART.findall(b" " + text)
        counts.append(len(parts))
    ids, ends = worker_cache(_cuts, model_file)(parts)
    return np.split(ids, ends[counts[1:-1]]) if texts else []


def _cuts(model_file: str | None) -> WordCache:
    """Likeliest cuts of text parts, kept for all tasks of a Python worker."""
    pieces = load_pieces(model_file)

    def cuts(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        done = [best_cuts(pieces, parts[k : k + 20_000]) for k in range(0, len(parts), 20_000)]
        return np.concatenate([d[0] for d in done]), np.concatenate([d[1] for d in done])

    return WordCache(cuts)


def decode_ids(ids: np.ndarray, model_file: str | None = None) -> bytes:
    """The UTF-8 text of a list of ids: bytes of all pieces, markers as spaces, less the first one."""
    return b"".join(map(load_pieces(model_file).bytes_of.__getitem__, ids.tolist()))[1:]


def encode_documents(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """Per row: doc_id, pieces (ids), n_pieces, and decoded_equal after decoding them.

    Whole texts; null counts as empty, which is one id for the leading marker. Rows that
    repeat are encoded each. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in chunks(batch.column(1)):
                coded = encode_texts(texts, model_file)
                same = [decode_ids(ids, model_file) == text for text, ids in zip(texts, coded, strict=True)]
                ends = np.cumsum([0, *map(len, coded)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(coded), pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), lists, pa.array(np.diff(ends).astype(np.int64)), pa.array(same)],
                    ["doc_id", "pieces", "n_pieces", "decoded_equal"],
                )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, pieces array<int>, n_pieces long, decoded_equal boolean"
    return rows.mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of all documents, with the check that they decode to the same text."""
    return encode_documents(read_table(spark, folder, "documents"))
