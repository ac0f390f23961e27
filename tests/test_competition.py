"""Cutoff jumps against least squares in SQL; school strengths against their defining equations."""

import os
from collections import defaultdict

import numpy as np
import pytest

from choicelab.operators import rivalry
from choicelab.plans import competition
from tests.sql_compare import compare, duck

PAIRS = "school_a long, school_b long, n_both long, n_prefer_a long, n_prefer_b long"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cutoff_jumps_match_reference_sql(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    jumps = competition.cutoff_jump_report(spark, sf_dir)
    # The difference of two nearly equal lines has fewer certain digits, so it is compared by itself.
    compare(jumps.drop("jump"), duck(sf_dir), f"SELECT * EXCLUDE jump FROM ({competition.CUTOFF_JUMP_SQL})")
    for r in jumps.collect():
        missing = r["quality_above"] is None or r["quality_below"] is None
        assert r["jump"] is None if missing else r["jump"] == r["quality_above"] - r["quality_below"]


def table(spark, wins):
    """Pairs from {(winner, loser): comparisons won}."""
    both = {tuple(sorted(k)) for k in wins}
    return spark.createDataFrame([(a, b, wins.get((a, b), 0) + wins.get((b, a), 0), wins.get((a, b), 0), wins.get((b, a), 0))
                                  for a, b in both], PAIRS)


def test_groups_are_joined_by_chains_both_ways(spark):
    # 5 > 3 > 9 > 5 is a ring; 4 and 7 beat each other; 1 only wins, 8 only loses; 6 > 2 never meet again.
    wins = {(5, 3): 1, (3, 9): 2, (9, 5): 1, (4, 7): 1, (7, 4): 3, (1, 5): 4, (1, 4): 1, (9, 4): 5, (7, 8): 1, (6, 2): 1}
    got = {r["school_code"]: r["group_code"] for r in rivalry.comparable_groups(table(spark, wins)).collect()}
    assert got == {5: 3, 3: 3, 9: 3, 4: 4, 7: 4, 1: 1, 8: 8, 6: 6, 2: 2}


def check_equations(rows, pairs):
    at = {r["school_code"]: r for r in rows}
    expected, compared, won = defaultdict(float), defaultdict(int), defaultdict(int)
    for p in pairs:
        a, b = at[p["school_a"]], at[p["school_b"]]
        if a["group_code"] == b["group_code"]:
            share = a["strength"] / (a["strength"] + b["strength"])
            for s, e, w in ((p["school_a"], share, p["n_prefer_a"]), (p["school_b"], 1 - share, p["n_prefer_b"])):
                expected[s] += p["n_both"] * e
                compared[s] += p["n_both"]
                won[s] += w
    groups = defaultdict(list)
    for code, r in at.items():
        assert (r["n_compared"], r["n_won"]) == (compared[code], won[code])
        assert expected[code] == pytest.approx(won[code], rel=1e-8)
        groups[r["group_code"]].append(r)
    for code, members in groups.items():
        assert code == min(r["school_code"] for r in members)
        assert np.mean(np.log([r["strength"] for r in members])) == pytest.approx(0, abs=1e-9)
        by_rank = [r["strength"] for r in sorted(members, key=lambda r: r["rank"])]
        assert by_rank == sorted(by_rank, reverse=True)
        assert sorted(r["rank"] for r in members) == list(range(1, len(members) + 1))


def test_strengths_by_hand_and_for_lonely_schools(spark):
    pairs = table(spark, {(1, 2): 3, (2, 1): 1, (3, 1): 2})
    rows = {r["school_code"]: r for r in rivalry.school_strengths(pairs).collect()}
    assert rows[1]["strength"] / rows[2]["strength"] == pytest.approx(3)
    assert tuple(rows[3]) == (3, 3, 0, 0, 1.0, 1)
    check_equations(list(rows.values()), pairs.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_expected_wins_equal_wins(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    pairs = competition._pairs(spark, sf_dir).collect()
    check_equations(competition.school_strength_ranking(spark, sf_dir).collect(), pairs)
