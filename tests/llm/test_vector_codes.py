"""Vector codes against Lloyd's rounds written out over all rows at once."""

import hashlib
import math

import numpy as np
import pytest

from choicelab.llm import vector_codes as vc

SCHEMA = "vec_id long, embedding array<float>, label int, code int, position string"


def plain(rows):
    """Codes, errors and digest by the definition, vector by vector."""
    rows = [(i, [math.floor(4096 * float(np.float32(x))) for x in v], lab) for i, v, lab, *_ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    rows.sort()
    width = len(rows[0][1]) // 8
    cut = lambda v, p: v[p * width:(p + 1) * width]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [[cut(v, p) for _, v, _ in rows[:16]] for p in range(8)]
    for last in [False] * 6 + [True]:
        found = {}
        for n, (_, v, _) in enumerate(rows):
            for p in range(8):
                found[n, p] = min((far(cut(v, p), e), k) for k, e in enumerate(books[p]))
        if not last:
            for p in range(8):
                for k in range(len(books[p])):
                    own = [cut(v, p) for n, (_, v, _) in enumerate(rows) if found[n, p][1] == k]
                    if own:
                        books[p][k] = [sum(c) // len(own) for c in zip(*own)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    errors = [sum(found[n, p][0] for p in range(8)) for n in range(len(rows))]
    labels = {}
    for (_, _, lab), e in zip(rows, errors):
        labels[lab] = labels.get(lab, 0) + e
    return sorted((i, "".join(f"{found[n, p][1]:02x}" for p in range(8)), errors[n], labels[lab], digest)
                  for n, (i, _, lab) in enumerate(rows))


def made_up(n, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, 16))
    return [(i, [float(np.float32(x)) for x in centres[i % 5] * 0.2 + rng.normal(size=16) * 0.1], i % 3, 7, "x")
            for i in range(n)]


@pytest.mark.parametrize("members", [vc.MEMBERS, 1])
def test_codes_equal_the_definition(spark, monkeypatch, members):
    monkeypatch.setattr(vc, "MEMBERS", members)
    rows = made_up(300)
    # A third of all rows hold one vector; others are unusable or have no label.
    rows += [(1000 + i, rows[4][1], None, 7, "x") for i in range(150)]
    rows += [(-1, None, 1, 7, "x"), (-2, [0.1] * 15 + [None], 1, 7, "x"), (-3, [0.1] * 15 + [math.nan], 1, 7, "x"),
             (-4, [0.1] * 15 + [math.inf], 1, 7, "x"), (2000, [0.0] * 16, None, 7, "x")]
    got = vc.compression_report(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, got.collect())) == plain(rows)


def test_few_equal_and_no_rows(spark):
    rows = made_up(3) + made_up(3)  # repeated ids and rows
    assert sorted(map(tuple, vc.compression_report(spark.createDataFrame(rows, SCHEMA)).collect())) == plain(rows)
    assert vc.compression_report(spark.createDataFrame([], SCHEMA)).collect() == []
    assert vc.compression_report(spark.createDataFrame([(1, None, 1, 1, "")], SCHEMA)).collect() == []


def test_only_parts_that_change_their_entry_move(spark, monkeypatch):
    moved = []

    def watched(df, path):
        from choicelab.session import write_table
        table = write_table(df, path)
        if "part" in table.columns:
            moved.append(table.where("part is not null").count())
        return table

    monkeypatch.setattr(vc, "write_table", watched)
    vc.fit_codebooks(spark.createDataFrame(made_up(400), SCHEMA))
    assert moved[0] == 400 * 8 and sum(moved[1:]) < moved[0]
