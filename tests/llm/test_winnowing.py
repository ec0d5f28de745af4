"""Test passages in documents against a plain search, on made-up texts."""

import hashlib
import random
import re

from courtline.llm import winnowing

WORDS = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")


def words_of(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(texts, items):
    found = []
    for text in texts:
        words, hit, ids = words_of(text), set(), set()
        for item, body in items:
            own = words_of(body)
            n = min(10, len(own))
            windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if own else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    ids.add(str(item))
        found.append((len(words), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit)))
    return found


def test_all_shared_windows(spark, monkeypatch):
    draw = random.Random(8)
    line = "so says the common line that very many items of this test share with each other"
    items = [(i, " ".join(draw.choices("abcdefgh", k=draw.choice([3, 7, 9, 10, 11, 40]))) + draw.choice(["", ". " + line])) for i in range(60)]
    items += [(100, None), (101, " .,- "), (102, "Über-Maß 7!"), (103, "a a a a a a a a a a a a"), (3, "twice there"), (104, "x" * 9000)]
    texts = [None, "", "a", "ÜBER maß über\nMAß 7 8", "a " * 40, "x" * 9000 + " b", f"{line.upper()}!", "It is twice; there.", " ".join(draw.choices("abcdefgh", k=30_000))]
    for _ in range(80):
        parts = [draw.choice(items)[1] or "" for _ in range(3)]
        cut = [" ".join(p.split()[draw.randrange(4) :][: draw.choice([5, 9, 10, 12, 90])]) for p in parts]
        texts.append(" zz ".join(cut))
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, print string, n_words int")
    tests = spark.createDataFrame([(*i, "y") for i in items], "item_id long, text string, length string")
    want = [(i, *row) for i, row in enumerate(plain_search(texts, items))]
    for rows in (1 << 20, 0):
        monkeypatch.setattr(winnowing, "BROADCAST_ROWS", rows)
        assert sorted(tuple(r) for r in winnowing.contamination(documents, tests).collect()) == want
    assert sum(w[-1] for w in want) > 50


def test_odd_ids_and_empty_tables(spark):
    documents = spark.createDataFrame([(None, "one two"), (None, "three"), (1, "one two"), (1, "one two"), (1, "no")], "doc_id long, text string")
    tests = spark.createDataFrame([("a", "One two"), (None, "three")], "item_id string, text string")
    found = sorted((r["doc_id"] or 0, r["n_words"], r["n_hit"], r["n_items"]) for r in winnowing.contamination(documents, tests).collect())
    assert found == [(0, 1, 0, 0), (0, 2, 2, 1), (1, 1, 0, 0), (1, 2, 2, 1), (1, 2, 2, 1)]
    assert winnowing.contamination(documents.limit(0), tests).count() == 0
    assert winnowing.contamination(documents, tests.limit(0)).where("contaminated").count() == 0
