"""Hard negatives against a comparison of every anchor with every row."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from choicelab.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, positive_id string"


def plain(rows, step):
    """Anchors, positives and negatives by the definition."""
    rows = sorted({(i, tuple(math.floor(256 * float(np.float32(x))) for x in v), lab) for i, v, lab, *_ in rows
                   if lab is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)})
    out = []
    for a, va, la in rows:
        if a % step:
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, lab) for i, v, lab in rows if i != a)
        for p, i, _ in [s for s in scored if s[2] == la][:5]:
            fits = [(n, j) for n, j, lab in scored if lab != la and 50 * -p <= 100 * -n <= 95 * -p]
            out += [(a, i, k, j, -p, -n) for k, (n, j) in enumerate(fits[:3], 1)]
    return sorted(out)


def made_up(n, width=6, seed=2, labels=4):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(8, width))
    return [(i, [float(np.float32(x)) for x in centres[i % 8] + rng.normal(size=width) * rng.choice([0.02, 0.5])],
             int(rng.integers(labels)), 9, "x") for i in range(n)]


@pytest.mark.parametrize("block_rows, anchors", [(hn.BLOCK_ROWS, hn.ANCHORS_AT_ONCE), (60, 25)])
def test_negatives_equal_the_definition(spark, monkeypatch, block_rows, anchors):
    monkeypatch.setattr(hn, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hn, "ANCHORS_AT_ONCE", anchors)
    rows = made_up(500)
    # A third of the rows hold one vector; some are unusable, some repeat others exactly.
    rows += [(1000 + i, rows[0][1], i % 2, 9, "x") for i in range(200)] + rows[:40]
    rows += [(5000, None, 1, 9, "x"), (5010, [0.1] * 6, None, 9, "x"), (5020, [0.1] * 5 + [None], 1, 9, "x"),
             (5030, [0.1] * 5 + [math.nan], 1, 9, "x"), (5040, [0.0] * 6, 2, 9, "x")]
    got = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == plain(rows, 10)


def test_no_rows_one_label_and_lonely_anchors(spark):
    def run(rows):
        return hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()

    assert run([]) == []
    assert run([(0, [1.0, 0.0], 1, 0, "")]) == []
    assert run([(i, [1.0, 0.0], 1, 0, "") for i in range(12)]) == []
    assert run([(i, [1.0, 0.0], i, 0, "") for i in range(12)]) == []


def test_tree_covers_and_separates():
    rng = np.random.default_rng(4)
    points = np.concatenate([rng.normal(size=(300, 3)) * s for s in (1.0, 0.01)] + [np.zeros((50, 3))])
    order, nodes = hn.cover_tree(points)
    assert sorted(order) == list(range(len(points)))
    for first, end, parent, radius in nodes:
        inside = points[order[int(first):int(end)]]
        assert np.linalg.norm(inside - inside[0], axis=1).max() <= radius + 1e-12
        if parent >= 0:
            assert radius <= nodes[int(parent)][3] / 2 + 1e-9
    for number in range(len(nodes)):
        heads = points[order[nodes[nodes[:, 2] == number, 0].astype(int)]]
        if len(heads) > 1:
            gaps = np.linalg.norm(heads[:, None] - heads[None], axis=2)[np.triu_indices(len(heads), 1)]
            assert gaps.min() > nodes[number, 3] / 2 - 1e-9


def test_search_skips_nodes_that_cannot_matter():
    import pandas as pd

    rng = np.random.default_rng(6)
    points = np.concatenate([rng.normal(size=(400, 4)) * 2 + c * 100 for c in np.eye(4)]).round()
    norms = (points ** 2).sum(axis=1)
    order, nodes = hn.cover_tree(np.column_stack([points, np.sqrt(norms.max() - norms)]))
    block = hn._Block(pd.Series({"ids": order, "points": points[order].astype(np.int32).tobytes(),
                                 "nodes": nodes.tobytes(), "norm": norms.max()}))
    best, seen = hn._Best(1, 3), []

    def keep(rows, ids, scores):
        seen.extend(ids)
        best.add(rows, ids, scores.astype(np.int64))

    anchor = np.array([[100.0, 0, 0, 0]])
    block.search(anchor, lambda rows, low, high: high >= best.least(rows), keep)
    scores = points @ anchor[0]
    assert best.scores[0].tolist() == sorted(scores, reverse=True)[:3]
    assert len(seen) == len(set(seen)) < len(points) / 2
