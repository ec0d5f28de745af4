"""Token ids of a corpus in compact files: frequent ids take one byte, rare ones up to four.

Ids are replaced by their rank in the corpus, the most frequent first. Each rank takes as
many bytes as it needs. Its length (two bits) stands in a separate stream of control
bytes, four lengths to a byte, so a reader finds all borders by one table lookup per
control byte and no branch per value.

A written corpus is a folder with ``ranks`` (rank, token) and ``blocks``: one row per
block of consecutive documents with bucket and block (its place), doc_ids, lengths,
n_tokens, control and data.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtline.llm.staging import read_table, staged
from courtline.llm.word_cache import WordCache, chunks, distinct_words, free_worker_memory, gather, worker_cache
from courtline.session import new_run_dir

BLOCK_TOKENS = 1 << 18
BUCKET_ROWS = 1 << 12
WORDS_HELD = 250_000
CHUNK_BYTES = 8 << 20

_CODES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3
_LENGTHS = (_CODES + 1).astype(np.uint8)


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit values."""
    values = values.astype("<u4")
    sizes = 1 + (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[: len(values)] = sizes - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) < sizes[:, None]]
    return control.tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The n values behind control and data bytes."""
    sizes = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < sizes[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


def _tokenizer(file: str | None) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _plain(unit: bytes) -> bool:
    """Whether a unit holds Latin letters alone, in lower case too."""
    if unit.isascii():
        return unit.isalpha()
    text = unit.decode()
    return text.isalpha() and max(text) < "\u0250" and text.lower().isalpha()


def _word_ids(file: str | None) -> tuple[bool, WordCache]:
    """Whether case is ignored, and the ids of words (runs without ASCII white space), which this kind of tokenizer never joins.

    Nor does it join a letter or digit with the marks after it, so "word," takes the ids of
    "word" and ",". Where it ignores case, so does the list of known units. Units of Latin letters alone are encoded many to a call: each ends with
    the one id that carries the end-of-word mark.
    """
    tokenizer = _tokenizer(file)
    closes = np.zeros(tokenizer.get_vocab_size(), bool)
    for token, i in tokenizer.get_vocab().items():
        closes[i] = token.endswith("</w>")

    def encode(units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        plain = np.fromiter(map(_plain, units), bool, len(units))
        order = np.argsort(~plain, kind="stable")
        many = int(plain.sum())
        found, sizes = [], []
        for k in range(0, many, 1000):
            part = b" ".join([units[j] for j in order[k : min(many, k + 1000)].tolist()]).decode()
            found.append(np.array(tokenizer.encode_batch_fast([part], add_special_tokens=False)[0].ids))
            sizes.append(np.diff(np.flatnonzero(closes[found[-1]]), prepend=-1))
        for k in range(many, len(units), 1000):
            coded = tokenizer.encode_batch_fast([units[j].decode() for j in order[k : k + 1000].tolist()], add_special_tokens=False)
            lists = [own.ids for own in coded]
            found.append(np.array([i for own in lists for i in own], np.int64))
            sizes.append(np.fromiter(map(len, lists), np.int64, len(lists)))
        starts = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        ids, ends = gather(np.concatenate(found), starts, np.argsort(order, kind="stable"))
        return ids, np.diff(ends)

    units = WordCache(encode, WORDS_HELD)
    folds = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str("A") == "a"

    def cut(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        parts, counts = [], [0]
        for word in words:
            if folds and b"|" not in word:  # special tokens, such as <|endoftext|>, keep their case
                word = word.lower()
            stem = word.rstrip(b".,:;!?")
            parts += (stem, word[len(stem) :]) if len(stem) < len(word) and stem[-1:].isalnum() else (word,)
            counts.append(len(parts))
        ids, ends = units(parts)
        return ids, np.diff(ends[counts])

    return folds, WordCache(cut, WORDS_HELD)


def tokenize(documents: DataFrame, end_id: int, tokenizer_file: str | None = None) -> DataFrame:
    """Per row bucket, doc_id and ids: 16-bit ids of the whole text, then ``end_id``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folds, cache = worker_cache(_word_ids, tokenizer_file)
        for batch in batches:
            for row, texts in chunks(batch.column("text"), CHUNK_BYTES):
                if folds:  # a bar may belong to a special token, so words of such texts are looked at one by one
                    texts = [t if b"|" in t else t.lower() for t in texts]
                words, index, counts = distinct_words(texts)
                ids, ends = gather(*cache(words), index)
                coded = np.insert(ids, ends[counts[1:]], end_id).astype("<u2")
                borders = 2 * (ends[counts] + np.arange(len(counts)))
                buffers = [None, pa.py_buffer(borders.astype(np.int32)), pa.py_buffer(coded)]
                column = pa.Array.from_buffers(pa.binary(), len(texts), buffers)
                keys = [batch.column(c).slice(row, len(texts)) for c in ("bucket", "doc_id")]
                yield pa.RecordBatch.from_arrays([*keys, column], ["bucket", "doc_id", "ids"])

    return documents.select("bucket", "doc_id", "text").mapInArrow(run, "bucket int, doc_id long, ids binary")


def write_tokens(documents: DataFrame, path: str, end_id: int = 1, tokenizer_file: str | None = None) -> None:
    """Tokenize all documents and write them to ``path`` in ascending doc_id order.

    Null texts count as empty; rows without a doc_id come first; rows that repeat a doc_id
    are all written. Other columns are ignored. The vocabulary must hold at most 65,536 ids,
    so that the ids on their way take two bytes each. The order comes from buckets of doc_id
    ranges with about as many rows each, so no task sorts more than a few of them.
    """
    if _tokenizer(tokenizer_file).get_vocab_size() > 1 << 16:
        raise ValueError("the tokenizer has more than 65,536 ids")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = max(1, -(-rows.count() // BUCKET_ROWS))
    ranges = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id").withColumn("bucket", F.spark_partition_id())
    ordered = staged(tokenize(ranges, end_id, tokenizer_file), "tokens")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker_memory()
        totals = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for k in range(0, len(batch), 256):
                ids = b"".join(batch.column(0).slice(k, 256).to_pylist())
                totals += np.bincount(np.frombuffer(ids, "<u2"), minlength=1 << 16)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["token", "n"])

    counts = ordered.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    table = counts.toPandas().sort_values(["n", "token"], ascending=[False, True])
    spark = documents.sparkSession
    tokens = table["token"].to_numpy(np.int64)
    rank_of = np.zeros(int(tokens.max(initial=0)) + 1, np.uint32)
    rank_of[tokens] = np.arange(len(tokens))
    ranks = spark.sparkContext.broadcast(rank_of)
    spark.createDataFrame(
        pa.table({"rank": pa.array(np.arange(len(tokens))), "token": pa.array(tokens)})
    ).coalesce(1).write.parquet(f"{path}/ranks")

    def block(bucket: int, docs: list, held: list[np.ndarray]) -> pa.RecordBatch:
        ids = np.concatenate(held)
        control, data = pack(ranks.value[ids])
        lengths = [len(h) for h in held]
        return pa.RecordBatch.from_pylist(
            [{"bucket": bucket, "doc_ids": docs, "lengths": lengths, "n_tokens": len(ids), "control": control, "data": data}],
            pa.schema([("bucket", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())),
                       ("n_tokens", pa.int64()), ("control", pa.binary()), ("data", pa.binary())]),
        )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, docs, held, total = None, [], [], 0
        for batch in batches:
            for bucket, doc, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and (bucket != last or total >= BLOCK_TOKENS):
                    yield block(last, docs, held)
                    docs, held, total = [], [], 0
                last = bucket
                docs.append(doc)
                held.append(np.frombuffer(ids, "<u2"))
                total += len(held[-1])
        if held:
            yield block(last, docs, held)

    schema = "bucket int, doc_ids array<long>, lengths array<int>, n_tokens long, control binary, data binary"
    ordered.mapInArrow(write, schema).withColumn("block", F.monotonically_increasing_id()).write.parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a written corpus: doc_id, start (ids before it), n_tokens and ids.

    ``ids`` holds the document's little-endian unsigned 32-bit ids.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    ranks = spark.read.parquet(f"{path}/ranks").toPandas().sort_values("rank")
    tokens = spark.sparkContext.broadcast(ranks["token"].to_numpy().astype("<u4"))
    sizes = blocks.select("bucket", "block", "n_tokens", F.col("doc_ids")[0].alias("first"), F.array_max("doc_ids").alias("last"))
    buckets = sizes.groupBy("bucket").agg(F.sum("n_tokens").alias("all")).select(
        "bucket", (F.sum("all").over(Window.orderBy("bucket")) - F.col("all")).alias("before")
    )
    within = Window.partitionBy("bucket").orderBy("first", "last", "block")
    starts = staged(sizes.withColumn("start", F.sum("n_tokens").over(within) - F.col("n_tokens")).join(buckets, "bucket").select(
        "block", (F.col("start") + F.col("before")).alias("start")
    ), "token-starts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(k, 1).to_pylist()[0] for k in range(len(batch))):
                ids = tokens.value[unpack(row["control"], row["data"], row["n_tokens"])]
                ends = np.concatenate([[0], np.cumsum(row["lengths"])])
                texts = [ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends[:-1]), pa.array(np.diff(ends)), pa.array(texts, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    placed = blocks.select("block", "doc_ids", "lengths", "n_tokens", "control", "data").join(starts, "block")
    return placed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and give each one's place and checksum."""
    path = new_run_dir(spark, "token-files")
    write_tokens(read_table(spark, folder, "documents"), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
