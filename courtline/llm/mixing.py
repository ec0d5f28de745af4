"""Mixing overlapping sources to target weights by a min-cost flow.

Documents with the same set of sources are interchangeable to the mix, so they are summed
up to one supply each. Words flow from supplies to source quotas. The first use of a text
is free, and each repetition costs more than the one before, so the flow repeats as
little as it can and spreads what it must repeat. Documents are then drawn in seeded
order until each supply's flow is met.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.staging import read_table, staged

MOST_USES = 3
SLICES = 4096
FILL_ROWS = 4096


def shared_targets(sizes: dict, weights: dict, total: float, most: float = MOST_USES) -> dict:
    """Split ``total`` by weight; no source gets over ``most`` times its size, the excess is shared anew."""
    targets, open_ = dict.fromkeys(sizes, 0.0), {s for s in sizes if weights[s] > 0 and sizes[s] > 0}
    left = total
    while open_:
        scale = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if scale * weights[s] > most * sizes[s]}
        if not full:
            return targets | {s: scale * weights[s] for s in open_}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return targets


def route(supplies: list[tuple[tuple, int]], quotas: dict, most: int = MOST_USES) -> dict[tuple[int, object], int]:
    """Words from each supply (its sources, its size) to each quota, at least total cost.

    Use k of a supply costs k a word. The cheapest augmenting path is taken until quotas
    are full or nothing can flow. Returns amounts by (supply index, source).
    """
    flow: dict[tuple[int, object], int] = {}
    used, filled = [0] * len(supplies), dict.fromkeys(quotas, 0)
    need = {s: round(q) for s, q in quotas.items()}
    while True:
        cost: dict[tuple, tuple[int, tuple | None]] = {}
        for p, (_, size) in enumerate(supplies):
            if size and used[p] < most * size:
                cost["p", p] = (used[p] // size, None)
        changed = True
        while changed:
            changed = False
            for p, (sources, _) in enumerate(supplies):
                for s in sources:
                    here, there = ("p", p), ("s", s)
                    if s not in need:
                        continue
                    if here in cost and cost[here][0] < cost.get(there, (1 << 60,))[0]:
                        cost[there], changed = (cost[here][0], here), True
                    if flow.get((p, s), 0) and there in cost and cost[there][0] < cost.get(here, (1 << 60,))[0]:
                        cost[here], changed = (cost[there][0], there), True
        ends = [("s", s) for s in need if filled[s] < need[s] and ("s", s) in cost]
        if not ends:
            return flow
        end = min(ends, key=lambda e: (cost[e][0], str(e[1])))
        path = [end]
        while cost[path[-1]][1]:
            path.append(cost[path[-1]][1])
        path.reverse()
        p = path[0][1]
        size = supplies[p][1]
        amount = min(need[end[1]] - filled[end[1]], (used[p] // size + 1) * size - used[p])
        steps = list(zip(path[:-1], path[1:], strict=True))
        amount = min([amount, *(flow[b[1], a[1]] for a, b in steps if a[0] == "s")])
        for a, b in steps:
            if a[0] == "p":
                flow[a[1], b[1]] = flow.get((a[1], b[1]), 0) + amount
            else:
                flow[b[1], a[1]] -= amount
        used[p] += amount
        filled[end[1]] += amount


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """In seeded order, take one more use of each text that fits into what is left.

    Where that leaves a gap, a text that overshoots by less than the gap is taken as well.
    """
    rows = rows.sort_values(["draw", "doc_id", "size"], na_position="first")
    left, extra = int(rows["left"].iloc[0]), []
    for size in rows["size"].tolist():
        extra.append(int(0 < size <= left))
        left -= size * extra[-1]
    over = [(abs(size - left), k) for k, size in enumerate(rows["size"].tolist()) if size and not extra[k]]
    if over and min(over)[0] < left:
        extra[min(over)[1]] = 1
    return rows.assign(extra=extra)[["row", "extra"]]


def mix(documents: DataFrame, weights: dict, share: float = 1.0, seed: int = 0, most: int = MOST_USES) -> DataFrame:
    """All rows with ``uses`` added: how often the mix takes the text.

    ``documents`` has doc_id, size (words) and members, an array of sources. ``weights``
    gives each source's share; the mix holds ``share`` times all words. Every supply's
    total comes within one of its smaller texts of its flow. Texts are taken whole, at
    most ``most`` times. Texts without words or sources are not used. Equal rows in equal
    tables get the same number of uses, in whatever order the rows come.

    The driver sees one row per distinct set of sources, which a corpus has few of.
    """
    members = F.array_sort(F.array_distinct(F.coalesce("members", F.array())))
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(1 << 40))
    given = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_given")
    rows = documents.select(given, "doc_id", "size", members.alias("_members"), draw.alias("_draw"), F.monotonically_increasing_id().alias("row"))
    rows = staged(rows, "mix")
    slices = rows.withColumn("slice", F.floor(F.col("_draw") * SLICES / (1 << 40))).groupBy("_members", "slice").agg(
        F.sum("size").alias("words"), F.count("*").alias("n")
    )
    slices = staged(slices, "mix-slices")
    totals = slices.groupBy("_members").agg(F.sum("words").alias("words")).collect()
    supplies = sorted(((tuple(r["_members"]), int(r["words"] or 0)) for r in totals), key=str)
    sizes: dict = {}
    for sources, size in supplies:
        for source in sources:
            sizes[source] = sizes.get(source, 0) + size
    total = share * sum(size for _, size in supplies)
    flow = route(supplies, shared_targets(sizes, {s: weights.get(s, 0) for s in sizes}, total, most), most)
    plans = []
    for p, (sources, size) in enumerate(supplies):
        taken = sum(amount for (q, _), amount in flow.items() if q == p)
        plans.append((list(sources), taken // size if size else 0, taken % size if size else 0))
    spark = documents.sparkSession
    plan = spark.createDataFrame(plans, "_of array<string>, full long, left long")
    before = "sum(words) over (partition by _members order by slice) - words"
    seen = "sum(n) over (partition by _members order by slice)"
    cuts = slices.join(F.broadcast(plan), F.col("_members") == F.col("_of")).selectExpr(
        "_members", "slice", "full", "left", "words", "n", f"{before} as before", f"{seen} as seen"
    )
    cut = F.col("before") + F.col("words") > F.col("left")
    edge = cuts.groupBy("_members").agg(
        F.min(F.when(cut, F.struct("slice", "before", (F.col("seen") - F.col("n")).alias("passed")))).alias("e"),
        F.first("full").alias("full"), F.first("left").alias("left"),
    ).select(F.col("_members").alias("_of"), "full", F.coalesce("e.slice", F.lit(SLICES)).alias("cut"),
             (F.col("left") - F.col("e.before")).alias("left"), F.col("e.passed").alias("passed"))
    last = cuts.join(edge.select("_of", "cut", "passed"), F.col("_members") == F.col("_of")).where(
        (F.col("slice") >= F.col("cut")) & (F.col("seen") - F.col("passed") - F.col("n") < FILL_ROWS)
    ).groupBy("_of").agg(F.max("slice").alias("last"))
    edge = F.broadcast(edge.join(last, "_of", "left"))
    slice_ = F.floor(F.col("_draw") * SLICES / (1 << 40))
    drawn = rows.join(edge, F.col("_members") == F.col("_of"), "left").withColumn("_slice", slice_)
    open_ = drawn.where("_slice between cut and last").select("_members", "row", "doc_id", "size", F.col("_draw").alias("draw"), "left")
    filled = open_.groupBy("_members").applyInPandas(_fill, "row long, extra int")
    uses = F.col("full") + F.when(F.col("_slice") < F.col("cut"), 1).otherwise(F.coalesce("extra", F.lit(0)))
    return drawn.join(filled, "row", "left").select("_given.*", F.when(F.col("size") > 0, uses).otherwise(0).cast("long").alias("uses"))


def mix_by_source(documents: DataFrame) -> DataFrame:
    """All rows with size, source_size, target and uses added, mixed by the column ``source``.

    Size is the number of words. In code-point order of their names, null last, sources
    weigh 5, 2, 1 and so on again. Null texts have no words and are not used.
    """
    added = ["size", "source_size", "target", "uses"]
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit("none"))
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = documents.drop(*added).withColumn("size", words).withColumn("members", F.array(name))
    sizes = {r["name"]: r["size"] for r in rows.groupBy(F.col("members")[0].alias("name")).agg(F.sum("size").alias("size")).collect()}
    weights = {name: (5, 2, 1)[k % 3] for k, name in enumerate(sorted(sizes, key=lambda n: (n == "none", n)))}
    targets = shared_targets(sizes, weights, sum(sizes.values()))
    facts = documents.sparkSession.createDataFrame(
        [(n, sizes[n], float(targets[n])) for n in sizes], "_name string, source_size long, target double"
    )
    mixed = mix(rows, weights)
    return mixed.join(facts, F.col("members")[0] == F.col("_name")).drop("_name", "members")


def weighted_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, with its source's size and target."""
    documents = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_by_source(documents).select("doc_id", "size", "source_size", "target", (F.col("uses") * F.col("size")).alias("taken"))
