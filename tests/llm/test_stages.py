"""Pipeline stages keep users' columns; helpers that number rows and choose frequent ones."""

import random

import pytest

import corpus_pipeline
from courtline.llm import staging
from courtline.session import new_run_dir

EXTRA = ["row", "left", "members", "extra", "full", "cut", "last", "passed", "size", "n_words", "toxicity", "kept", "uses", "_others", "_row", "_file", "a.b"]


@pytest.fixture(scope="module")
def folder(spark):
    """Made-up documents of four sources, and labels of some."""
    draw = random.Random(7)
    words = [f"w{i}" for i in range(500)]
    texts = [" ".join(draw.choices(words, k=draw.choice([30, 60, 90]))) + "." for _ in range(120)]
    texts += texts[:10]
    rows = [(i, t, "en", draw.choice(["a", "b", "c", None]), *[f"{c}{i}" for c in EXTRA]) for i, t in enumerate(texts)]
    out = new_run_dir(spark, "test-stages")
    columns = ", ".join(f"`{c}` string" for c in EXTRA)
    spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, {columns}").repartition(3).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(i, int(i % 9 == 0)) for i in range(60)], "doc_id long, toxic int").write.parquet(f"{out}/labels.parquet")
    return out


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[:-1]])
def test_stages_return_rows_as_they_were(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = {tuple(r) for r in docs.collect()}
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    found = [tuple(r) for r in kept.collect()]
    assert set(found) <= rows and len(found) > 60
    if stage is corpus_pipeline.keep_one_copy:
        assert {r[0] for r in found} == set(range(120)) and len(found) == 120


def test_rows_of_files_keep_their_numbers(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id")
    numbers = {r["doc_id"]: r["_row"] for r in staging.numbered(docs).collect()}
    assert len(set(numbers.values())) == 130
    assert {r["doc_id"]: r["_row"] for r in staging.numbered(docs).where("doc_id % 7 = 0").select("doc_id", "_row").repartition(5).collect()}.items() <= numbers.items()


def test_most_frequent_keeps_to_its_bound(spark):
    draw = random.Random(1)
    counts = [int(2 ** draw.uniform(0, 30)) for _ in range(3000)]
    table = spark.createDataFrame([(n,) for n in counts], "n long")
    for most in (0, 1, 50, 2999, 3000):
        least = staging.most_frequent(table, most)
        assert 0.8 * most - 1 <= sum(n >= least for n in counts) <= most
