"""Hard negatives against all pairs, on made-up vectors."""

import math

import numpy as np
import pytest

from courtline.llm import hard_negatives


def all_pairs(rows, positives=5, negatives=10):
    """Plain search over (vec_id, label, vector, anchor) rows with clean vectors."""
    whole = {i: [math.floor(256 * float(x)) for x in v] for i, _, v, _ in rows}
    labels = {i: label for i, label, _, _ in rows}
    found = set()
    for a, label, _, anchor in rows:
        if not anchor:
            continue
        score = {i: sum(x * y for x, y in zip(whole[a], v)) for i, v in whole.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if labels[i] == label][:positives]:
            fit = [i for i in order if labels[i] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            found |= {(a, p, r, i, score[p], score[i]) for r, i in enumerate(fit[:negatives], 1)}
    return found


@pytest.mark.parametrize("block, columns", [(1 << 15, 16), (60, 3)])
def test_negatives_match_all_pairs(spark, monkeypatch, block, columns):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "GROUP_COLUMNS", columns)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 7)
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(5, 12)) * np.linspace(2, 0.1, 12)
    vectors = (centres[draw.integers(0, 5, 300)] + draw.normal(size=(300, 12)) * 0.4).astype(np.float32)
    vectors[40:60] = vectors[40]
    vectors[60] = 0
    vectors[61] *= -50
    rows = [(i, int(label), v.tolist(), i % 9 == 0) for i, (label, v) in enumerate(zip(draw.choice([0, 0, 1, 2], 300), vectors, strict=True))]
    odd = [(None, 0, [1.0], True), (900, None, [1.0], True), (901, 0, None, True), (902, 0, [1.0, None], True), (903, 1, [float("nan")], True), (904, 1, [float("-inf")], False)]
    clash = "vec_id long, label int, embedding array<float>, anchor boolean"
    table = spark.createDataFrame([*rows, *odd, *rows[:30]], clash).selectExpr("*", "1 as rank", "2 as score", "'x' as windows", "0 as i")
    want = all_pairs(rows)
    assert {tuple(r) for r in hard_negatives.hard_negatives(table).collect()} == want and len(want) > 500


def test_few_and_no_rows(spark):
    table = spark.createDataFrame([(0, 1, [1.0, 1.0], True), (1, 1, [1.0], False), (2, 2, [0.5], False), (3, 3, [], True)], "vec_id long, label int, embedding array<double>, anchor boolean")
    found = hard_negatives.hard_negatives(table)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 65536, 32768)]
    assert hard_negatives.hard_negatives(table.limit(0)).count() == 0


def test_index_leaves_out_short_ends_and_finds_all():
    draw = np.random.default_rng(3)
    rows = np.floor(draw.normal(size=(200, 40)) * np.geomspace(200, 1, 40))
    anchors = np.floor(draw.normal(size=(9, 40)) * np.geomspace(200, 1, 40))
    scores = anchors @ rows.T
    least = np.quantile(scores, 0.97, 1)
    found = hard_negatives.ThresholdIndex(rows).scores(anchors, least)
    assert np.array_equal(found, np.where(scores >= least[:, None], scores, np.nan), equal_nan=True)
