"""Markets of schools: planted groups are found, and no single change improves the result."""

import os
from collections import defaultdict

import numpy as np
import pytest

from choicelab.operators.markets import competing_groups
from choicelab.plans import competition

PAIRS = "school_a long, school_b long, n_both long, n_prefer_a long, n_prefer_b long"


def check(rows, pairs):
    """Modularity is positive and not raised by any move or join."""
    at = {r["school_code"]: i for i, r in enumerate(rows)}
    links = np.zeros((len(at), len(at)))
    for p in pairs:
        a, b = at[p["school_a"]], at[p["school_b"]]
        links[a, b] = links[b, a] = p["n_both"]
    groups = defaultdict(list)
    for r in rows:
        groups[r["group_code"]].append(at[r["school_code"]])
        assert r["n_links"] == links[at[r["school_code"]]].sum()
    member = np.zeros((len(at), len(groups) + 1))
    for k, (code, schools) in enumerate(groups.items()):
        assert code == min(rows[i]["school_code"] for i in schools)
        member[schools, k] = 1
    m, degree = links.sum() / 2, links.sum(axis=1)
    size, to = degree @ member, links @ member
    own = member.argmax(axis=1)
    inside = to[np.arange(len(own)), own]
    assert inside.tolist() == [r["n_inside"] for r in rows]
    value = inside.sum() / 2 / m - ((size / 2 / m) ** 2).sum()
    moves = (to - inside[:, None]) / m - degree[:, None] * (size - size[own][:, None] + degree[:, None]) / (2 * m * m)
    moves[np.arange(len(own)), own] = 0
    joins = member.T @ to / m - np.outer(size, size) / (2 * m * m)
    np.fill_diagonal(joins, 0)
    assert moves.max() <= 1e-9 and joins.max() <= 1e-9
    return value


def test_planted_groups_are_found_in_any_row_order(spark):
    rng, rows = np.random.default_rng(3), []
    for a in range(30):
        for b in range(a + 1, 30):
            n = int(rng.integers(20, 40) if a % 3 == b % 3 else rng.integers(0, 8))
            if n:
                rows.append((100 + a, 100 + b, n, n, 0))
    results = []
    for order in (rows, [rows[i] for i in rng.permutation(len(rows))]):
        pairs = spark.createDataFrame(order, PAIRS).repartition(3)
        results.append(sorted(map(tuple, competing_groups(pairs).collect())))
    assert results[0] == results[1]
    assert {(code, group) for code, group, *_ in results[0]} == {(100 + a, 100 + a % 3) for a in range(30)}


def test_no_pairs(spark):
    assert competing_groups(spark.createDataFrame([], PAIRS)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_no_change_improves_stored_markets(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    rows = competition.competing_school_groups(spark, sf_dir).collect()
    assert check(rows, competition._pairs(spark, sf_dir).collect()) > 0
