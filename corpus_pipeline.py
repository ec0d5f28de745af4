"""A training corpus from raw documents: five stages, each written before the next begins.

Toxic documents go first, then those that fail the quality rules, then all but one of each
group of near-duplicates. What is left is mixed to source weights and cut into subwords.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import fertility, mixing, pieces, shingle_join, toxicity
from courtline.llm.staging import numbered, read_table, staged
from courtline.session import limit_batches

USED = ("doc_id", "text", "lang", "source")


def pack(docs: DataFrame) -> DataFrame:
    """Documents whose further columns stand in one struct, out of the way of added measures.

    Whole texts go to Python workers from here on, so the batches that these get are limited.
    """
    limit_batches(docs.sparkSession)
    others = [F.col(f"`{c}`") for c in docs.columns if c not in USED]
    return docs.select(*[c for c in docs.columns if c in USED], F.struct(F.lit(0).alias("_"), *others).alias("_others"))


def unpack(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows of packed documents with the columns of ``docs`` as they were, and no others."""
    return rows.select(*[F.col(c) if c in USED else F.col(f"_others.`{c}`").alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier learnt from the labels does not find toxic."""
    packed = pack(docs)
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return unpack(toxicity.score(packed, model).where("toxicity < 0.5"), docs)


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the rules on length, repetition and subword measures."""
    measured = staged(fertility.measure(pack(docs)), "quality-measures")
    return unpack(fertility.judge(measured).where("kept"), docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles.

    That with the smallest doc_id stays. Rows are told apart by their place in the files, so
    a doc_id may be missing or repeat.
    """
    rows = numbered(pack(docs))
    classes = shingle_join.shingle_components(rows.select(F.col("_row").alias("doc_id"), "text"), words=5, percent=80)
    classes = classes.select(F.col("doc_id").alias("_row"), "component_id")
    several = classes.groupBy("component_id").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    members = staged(classes.join(several, "component_id").join(rows.select("_row", "doc_id"), "_row"), "copies")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "_row")).alias("first"))
    copies = members.join(first.select("first._row"), "_row", "left_anti").select("_row")
    return unpack(rows.join(staged(copies, "surplus-copies"), "_row", "left_anti"), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mixing.mix_by_source(pack(docs)).where("uses > 0")
    return unpack(mixed.withColumn("_use", F.explode(F.sequence(F.lit(1), F.col("uses")))), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Subword ids of each document, checked to decode to the same text."""
    return pieces.encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", keep_quality),
    ("near duplicates", keep_one_copy),
    ("source mix", mix_sources),
    ("subword encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
