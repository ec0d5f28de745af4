"""Finding passages of test items in documents by winnowed fingerprints.

Every window of ``words`` words has one fingerprint: the least hash among its short runs of
``RUN`` words. Neighbouring windows mostly share it, so a text keeps few of them, and two
texts that share a window always share its fingerprint. So documents and test items meet by
fingerprints first. Only documents with a hit are read again, where each window around a hit
is compared with the test windows word by word. Everything runs as Spark expressions.

Test items shorter than a window count as one window of their own length, whose fingerprint
is the hash of all its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.staging import read_table, staged

RUN = 5
BROADCAST_ROWS = 1 << 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, with A-Z as a-z; none in a null text."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _ahead(array: str, n: int, combine) -> Column:
    """``combine`` of each element and the n - 1 after it, without the incomplete ones at the end."""
    runs = F.transform(array, lambda x, i: combine(x, *[F.get(F.col(array), i + k) for k in range(1, n)]))
    return F.slice(runs, 1, F.greatest(F.size(array) - (n - 1), F.lit(0)))


def _with_prints(rows: DataFrame, words: int, short: list[int]) -> DataFrame:
    """Adds ``prints``: the fingerprints of all windows of ``words`` words in order, then of each short length."""
    rows = rows.withColumn("_runs", _ahead("_words", RUN, F.xxhash64))
    lists = [_ahead("_runs", words - RUN + 1, F.least), *[_ahead("_words", n, F.xxhash64) for n in short]]
    return rows.withColumn("prints", F.array(*lists)).drop("_runs")


def _windows(rows: DataFrame, words: int, short: list[int]) -> DataFrame:
    """One row per window: start, length, print and window (its words, parted by spaces)."""
    lengths = F.arrays_zip("prints", F.array(*map(F.lit, [words, *short])).alias("length"))
    spans = F.flatten(F.transform(lengths, lambda p: F.transform(
        p["prints"], lambda x, i: F.struct(i.alias("start"), p["length"].alias("length"), x.alias("print"))
    )))
    rows = rows.withColumn("_s", F.explode(spans))
    window = F.array_join(F.slice("_words", F.col("_s.start") + 1, F.col("_s.length")), " ")
    return rows.select("*", "_s.*", window.alias("window")).drop("_s", "_words", "prints")


def _bounded(table: DataFrame) -> DataFrame:
    """A written table of short rows, with a broadcast hint if it has at most ``BROADCAST_ROWS`` of them."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def shared_passages(documents: DataFrame, tests: DataFrame, words: int = 10) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Every window of ``words`` words (6 or more) of test items that occurs in documents.

    ``documents`` has doc_id and text, ``tests`` has item_id and text; other columns are
    ignored. Null texts have no words, and items without an id are left out. Returns three
    tables:

    * sizes: doc_id, text_key (a hash of the text) and n_words of every row;
    * matches: doc_id, text_key, start and length (in words) and set_id;
    * sets: set_id and item_id. Windows that occur in the same items share a set, so a
      passage of very many items is not paired with each of them in every document.

    Rows with equal doc_id and text share their matches, which are listed once.
    """
    items = staged(tests.where("item_id is not null").select(
        F.col("item_id").cast("string").alias("item_id"), letter_words(F.col("text")).alias("_words")
    ).withColumn("n", F.least(F.size("_words"), F.lit(words))).where("n > 0"), "test-words")
    short = sorted(r["n"] for r in items.select("n").distinct().collect() if r["n"] < words)
    held = staged(_windows(_with_prints(items, words, short), words, short).where("length = n").select(
        "item_id", "print", "window").distinct(), "test-windows")
    mark = F.xxhash64("item_id")
    known = staged(held.groupBy("window").agg(
        F.min("print").alias("print"), F.count("*").alias("a"), F.bit_xor(mark).alias("b"), F.sum(F.shiftright(mark, 20)).alias("c")
    ).select("window", "print", F.struct("a", "b", "c").alias("set_id")), "known-windows")
    sets = known.groupBy("set_id").agg(F.min("window").alias("window")).join(held, "window").select("set_id", "item_id")

    rows = documents.select("doc_id", F.xxhash64("text").alias("text_key"), letter_words(F.col("text")).alias("_words"))
    prints = F.array_distinct(F.flatten("prints"))
    scanned = staged(_with_prints(rows, words, short).select(
        "doc_id", "text_key", F.size("_words").cast("long").alias("n_words"), prints.alias("prints")), "document-prints")
    tested = _bounded(staged(known.select("print").distinct(), "test-prints"))
    hit = scanned.select("doc_id", "text_key", F.explode("prints").alias("print")).join(tested, "print")
    hit = staged(hit.groupBy("doc_id", "text_key").agg(F.count("*").alias("_hits")), "documents-with-hits")
    again = documents.select(F.col("doc_id").alias("_doc"), F.xxhash64("text").alias("_key"), "text").join(
        _bounded(hit), F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key"))
    ).select("doc_id", "text_key", letter_words(F.col("text")).alias("_words"))
    matches = _windows(_with_prints(again, words, short), words, short).join(_bounded(known), ["print", "window"]).select(
        "doc_id", "text_key", "start", "length", "set_id"
    ).distinct()
    return scanned.select("doc_id", "text_key", "n_words"), staged(matches, "test-matches"), sets


def contamination(documents: DataFrame, tests: DataFrame, words: int = 10) -> DataFrame:
    """How much of each document stands in test items: n_words, n_hit, n_items, items_sha256 and contaminated.

    Every row of ``documents`` gives one, by the rules of ``shared_passages``. ``n_hit`` counts
    the words inside any matched window, and the digest is that of the ids of the matched
    items, sorted as text and joined by commas.
    """
    sizes, matches, sets = shared_passages(documents, tests, words)
    spans = F.array_sort(F.collect_list(F.struct("start", (F.col("start") + F.col("length")).alias("stop"))))
    nothing = F.struct(F.lit(0).alias("n"), F.lit(0).alias("stop"))

    def cover(done: Column, span: Column) -> Column:
        fresh = F.greatest(span["stop"] - F.greatest(span["start"], done["stop"]), F.lit(0))
        return F.struct((done["n"] + fresh).alias("n"), F.greatest(done["stop"], span["stop"]).alias("stop"))

    found = staged(matches.groupBy("doc_id", "text_key").agg(
        F.aggregate(spans, nothing, cover)["n"].cast("long").alias("n_hit"), F.array_sort(F.collect_set("set_id")).alias("sets")
    ), "document-matches")
    mixes = found.select("sets").distinct().withColumn("set_id", F.explode("sets")).join(sets, "set_id")
    ids = F.array_sort(F.collect_set("item_id"))
    mixes = mixes.groupBy("sets").agg(F.size(ids).cast("long").alias("n_items"), F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"))
    found = found.join(mixes, "sets").select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), "n_hit", "n_items", "items_sha256")
    return sizes.join(found, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key")), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"),
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words or more in all documents."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
