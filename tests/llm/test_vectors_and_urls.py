"""Vector near-duplicates against all pairs, and URL verdicts on a small made-up web."""

import numpy as np
import pytest

from courtline.llm import near_vectors, url_filter
from courtline.llm.url_filter import Rule


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 40)
    draw = np.random.default_rng(2)
    base = draw.normal(size=(60, 8))
    near = np.repeat(base[:20], 8, 0) + draw.normal(size=(160, 8)) * draw.choice([0, 0.05, 0.12], (160, 1))
    vectors = np.concatenate([base, near]).astype(np.float32)
    labels = draw.integers(0, 2, len(vectors)).tolist()
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [float("inf")] * 8, [None] * 8, [1.0, 2.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), rows[0]]
    found = near_vectors.vector_components(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98) & np.equal.outer(labels, labels)
    np.fill_diagonal(links, False)
    root = np.arange(len(unit))
    for _ in range(len(unit)):
        root = np.minimum(root, np.where(links, root, len(unit)).min(1))
    want = {(i, int(links[i].sum()), int(root[i]), bool(root[i] == i)) for i in range(len(unit))}
    want |= {(i, 0, i, True) for i in [*range(1000, 1007), 2000]}
    assert {tuple(r) for r in found} == want and links.sum() > 100


def test_smallest_reached_items():
    draw = np.random.default_rng(3)
    for n, links in [(1, 0), (30, 12), (30, 25), (200, 180)]:
        pairs = draw.integers(0, n, (links, 2))
        want = list(range(n))
        for _ in range(n):
            for a, b in pairs.tolist():
                want[a] = want[b] = min(want[a], want[b])
        assert near_vectors.smallest_reached(n, pairs).tolist() == want


@pytest.mark.parametrize("url, host, path", [
    ("https://A.Example.com/x?q#f", "a.example.com", "/x"), ("http://h#x", "h", ""), ("http://h?x/y", "h", ""),
    ("no scheme/x", "", ""), (None, "", ""), ("a://b://c/d", "b:", "//c/d"),
])
def test_url_parts(spark, url, host, path):
    row = spark.createDataFrame([(url,)], "url string")
    assert tuple(row.select(*url_filter.url_parts(row["url"])).first()) == (host, path)


def test_distrust_runs_against_links_and_trust_with_them(spark):
    rules = [Rule("block", "spam.example", "/"), Rule("allow", "good.example", "/"), Rule("allow", "spam.example", "/help/")]
    link = '<a href="https://{}/">x</a>'
    pages = [
        (1, "https://spam.example/x", None), (2, "https://www.spam.example/help/a", ""), (3, "https://good.example/", link.format("friend.example")),
        (4, "https://farm.example/", link.format("SPAM.example")), (5, "https://friend.example/", '<a href="/own">x</a><a href="#a">x</a>'), (6, None, None),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r["page_id"]: r for r in url_filter.judge_pages(table, rules).collect()}
    assert [found[i]["verdict"] for i in range(1, 7)] == ["block", "allow", "allow", "block", "allow", "allow"]
    assert [found[i]["rule"] for i in range(1, 5)] == ["spam.example/", "spam.example/help/", "good.example/", None]
    assert found[5]["trust"] > 0 and found[4]["distrust"] >= 0.5
