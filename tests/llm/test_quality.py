"""Quality scores: held-out accuracy, the gradient, and odd rows."""

import numpy as np
import pytest

from choicelab.llm import quality as q

LABELS = "doc_id long, quality int, text string"


def made_up(n, seed=3):
    """Plain sentences, and texts in which one passage is shouted, cluttered or repeated; all made up."""
    rng = np.random.default_rng(seed)
    words = ["river", "stone", "under", "bright", "a", "of", "market", "slowly", "turned", "seven", "the", "garden"]
    rows = []
    for i in range(n):
        sentences = [" ".join(rng.choice(words, 9)).capitalize() + "." for _ in range(int(rng.integers(10, 60)))]
        bad = i % 4 == 0
        if bad:
            at, kind = int(rng.integers(len(sentences))), i // 4 % 3
            spoilt = " ".join(rng.choice(words, 80))
            sentences[at] = [spoilt.upper().replace(" ", "!! "), spoilt.replace(" ", "### "), "stone " * 80][kind]
        rows.append((i, " ".join(sentences), int(not bad)))
    return rows


def test_held_out_accuracy_and_short_report(spark, documents):
    rows = made_up(900)
    docs = documents([(i, t) for i, t, _ in rows] + [(-1, None), (-2, ""), (3, rows[3][1])])
    labels = spark.createDataFrame([(i, y, "x") for i, _, y in rows] + [(None, 1, "x"), (5, None, "x")], LABELS)
    got = q.quality_report(docs, labels).collect()
    assert len(got) == len(rows) + 3 and all(0 <= r["score"] <= 1 for r in got)
    assert all(r["predicted"] == int(r["score"] >= 0.3) for r in got)
    truth = {i: y for i, _, y in rows}
    held = [r for r in got if r["held_out"] and r["doc_id"] >= 0]
    assert 120 < len(held) < 250
    assert np.mean([r["predicted"] == truth[r["doc_id"]] for r in held]) > 0.95
    assert len({r["score"] for r in got if r["doc_id"] == 3}) == 1


def test_labels_of_held_out_rows_do_not_matter(spark, documents):
    rows = made_up(200)
    docs = documents([(i, t) for i, t, _ in rows])
    labels = spark.createDataFrame([(i, y, "") for i, _, y in rows], LABELS)
    turned = labels.selectExpr("doc_id", "if(crc32(cast(string(doc_id) as binary)) % 5 = 0, 1 - quality, quality) as quality")
    a, b = (sorted(map(tuple, q.quality_report(docs, x).collect())) for x in (labels, turned))
    assert a == b


def test_nothing_to_learn_from(spark, documents):
    got = q.quality_report(documents([(1, "some text"), (None, "x")]), spark.createDataFrame([], LABELS)).collect()
    assert [r["score"] for r in got] == [0.5, 0.5]
    assert q.quality_report(documents([]), spark.createDataFrame([], LABELS)).collect() == []


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    p = q._start(rng)
    x, starts, labels = rng.normal(size=(9, q.FEATURES)), np.array([0, 4, 5]), np.array([1.0, 0.0, 1.0])

    def loss(p):
        odds = q._forward(p, x, starts)[0]
        return np.mean(np.log1p(np.exp(odds)) - labels * odds)

    for name, g in q._gradient(p, x, starts, labels).items():
        at = tuple(rng.integers(s) for s in g.shape)
        up, down = ({k: v.copy() for k, v in p.items()} for _ in range(2))
        up[name][at] += 1e-5
        down[name][at] -= 1e-5
        assert (loss(up) - loss(down)) / 2e-5 == pytest.approx(g[at], abs=1e-7)


def test_long_texts_are_weighed_as_a_whole(monkeypatch):
    texts = [np.concatenate(list(q.passages(t))) for _, t, _ in made_up(60)]
    p = q.learn(texts, np.array([y for *_, y in made_up(60)], float), epochs=2)
    text = " ".join(t for _, t, _ in made_up(20))
    whole = q.score_text(p, text)
    monkeypatch.setattr(q, "PIECE", 2)
    assert q.score_text(p, text) == pytest.approx(whole, abs=1e-3)
    # Only what lies at the end differs.
    assert q.score_text(p, "fine words here. " * 5000 + "BAD!! " * 200) != pytest.approx(
        q.score_text(p, "fine words here. " * 5000 + "fine. " * 200), abs=1e-9)
    assert 0 <= q.score_text(p, "\ud800 \U0001f600") <= 1
