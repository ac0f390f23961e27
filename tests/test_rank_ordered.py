"""Rank-ordered logit against a likelihood written out choice by choice."""

import numpy as np
import pytest

from choicelab.operators import admissions as adm
from choicelab.operators.rank_ordered import RankedLists, _class_terms, fit_latent_classes, fit_rank_ordered
from tests.edge_tables import frames

# Two districts with four alternatives each: (quality, miles). Made up for the test.
SETS = {"North": [(3.0, 1.0), (2.0, 4.0), (1.0, 2.0), (2.5, 6.0)],
        "South": [(3.0, 5.0), (2.0, 1.0), (1.0, 3.0), (2.5, 2.0)]}
LISTS = [("North", [0, 1]), ("North", [2, 0, 1]), ("North", [3]), ("North", [0, 3, 2, 1]), ("South", [1, 3]),
         ("South", [0]), ("South", [3, 1, 0]), ("South", [2, 1]), ("South", [])]


def log_likelihood(point):
    total = 0.0
    for home, ranked in LISTS:
        left = dict(enumerate(np.array(SETS[home]) @ point))
        for choice in ranked:
            total += left[choice] - np.log(np.sum(np.exp(list(left.values()))))
            del left[choice]
    return total


def test_fit_is_the_maximum_of_the_likelihood(spark):
    sets = spark.createDataFrame([(d, q, m) for d, alts in SETS.items() for q, m in alts],
                                 "home string, quality double, miles double")
    lists = spark.createDataFrame([(d, [SETS[d][i] for i in ranked]) for d, ranked in LISTS],
                                  "home string, ranked array<struct<quality:double,miles:double>>")
    fit = fit_rank_ordered(sets, lists, "home", ["quality", "miles"])
    assert fit.converged
    assert fit.terms.value == pytest.approx(log_likelihood(fit.point), abs=1e-9)
    h = 1e-4
    for step in (np.array([h, 0]), np.array([0, h])):
        up, down = log_likelihood(fit.point + step), log_likelihood(fit.point - step)
        assert (up - down) / (2 * h) == pytest.approx(0, abs=1e-5)
        i = int(np.argmax(step))
        assert (2 * fit.terms.value - up - down) / h ** 2 == pytest.approx(fit.terms.information[i, i], rel=1e-4)


def test_no_lists_give_no_information(spark):
    sets = spark.createDataFrame([("North", 1.0)], "home string, quality double")
    lists = spark.createDataFrame([], "home string, ranked array<struct<quality:double>>")
    fit = fit_rank_ordered(sets, lists, "home", ["quality"])
    assert fit.point.tolist() == [0.0] and fit.terms.value == 0


def test_an_alternative_counts_at_its_first_slot(spark):
    apps, _, _ = frames(spark, repeat_rows=(2,))
    rows = adm.ranked_alternatives(apps).where("student_id in (2, 4)").orderBy("student_id", "place").collect()
    # Student 2 lists two schools of group 101 for the same kind of program.
    assert [(r["student_id"], r["alt"]) for r in rows] == [(2, "101 Arts"), (4, "202 Economics"), (4, "101 Others")]


def test_utilities_far_apart(spark):
    # The first choice outweighs all others by far; what is left after it still counts.
    worth = [0.0, -40.0, -41.0, -42.0, -43.0, -90.0, -91.0, -92.0, -93.0, -94.0]
    sets = spark.createDataFrame([("North", w) for w in worth], "home string, quality double")
    lists = spark.createDataFrame([("North", [(worth[i],) for i in (0, 2, 1, 8, 3)]), ("North", [(worth[9],)])],
                                  "home string, ranked array<struct<quality:double>>")
    data = RankedLists(sets, lists, "home", ["quality"])
    got = data.add_up([np.array([1.0])], lambda t: np.array([t[0].sum()]))
    want = 0.0
    for ranked in ((0, 2, 1, 8, 3), (9,)):
        left = dict(enumerate(worth))
        for i in ranked:
            top = max(left.values())
            want += left[i] - top - np.log(sum(np.exp(v - top) for v in left.values()))
            del left[i]
    assert got[0] == pytest.approx(want, rel=1e-12)


def test_equal_alternatives_are_taken_out_one_by_one(spark):
    sets = spark.createDataFrame([("North", q) for q in (1.0, 1.0, 1.0, 0.0)], "home string, quality double")
    lists = spark.createDataFrame([("North", [(1.0,), (1.0,), (0.0,), (1.0,)])],
                                  "home string, ranked array<struct<quality:double>>")
    got = RankedLists(sets, lists, "home", ["quality"]).add_up([np.zeros(1)], lambda t: np.array([t[0].sum()]))
    assert got[0] == pytest.approx(-np.log(4 * 3 * 2))


@pytest.fixture(scope="module")
def two_kinds(spark):
    """Made-up students: 70 % care for quality, 30 % stay near home; lists drawn from the model."""
    rng, alts = np.random.default_rng(5), {}
    for home in ("North", "South", "West"):
        alts[home] = np.column_stack([np.arange(12) / 4, rng.uniform(0, 10, 12)])
    rows = []
    for _ in range(6000):
        home = str(rng.choice(list(alts)))
        point = np.array([2.0, -0.1]) if rng.random() < 0.7 else np.array([-0.5, -1.2])
        order = np.argsort(-(alts[home] @ point + rng.gumbel(size=12)))[:5]
        rows.append((home, [tuple(map(float, alts[home][i])) for i in order]))
    sets = spark.createDataFrame([(h, float(q), float(m)) for h, x in alts.items() for q, m in x],
                                 "home string, quality double, miles double")
    return sets, spark.createDataFrame(rows, "home string, ranked array<struct<quality:double,miles:double>>")


def test_two_classes_are_recovered(two_kinds):
    features = ["quality", "miles"]
    single = fit_rank_ordered(*two_kinds, "home", features)
    fit = fit_latent_classes(*two_kinds, "home", features, single)
    assert fit.converged and fit.log_likelihood > single.terms.value + 1000
    assert fit.shares[0] == pytest.approx(0.7, abs=0.03)
    assert fit.points[0] == pytest.approx([2.0, -0.1], abs=0.1)
    assert fit.points[1] == pytest.approx([-0.5, -1.2], abs=0.1)


def test_mixture_terms_match_finite_differences():
    rng = np.random.default_rng(1)
    x, n = rng.normal(size=(2, 40, 2)), 40

    def parts(c, point):  # a smooth stand-in for the log-probability of a list
        u = x[c] @ point
        return -np.log1p(np.exp(u)), -x[c] / (1 + np.exp(-u))[:, None], \
            (np.exp(-u) / (1 + np.exp(-u)) ** 2)[:, None, None] * x[c][:, :, None] * x[c][:, None, :]

    def at(p):
        t = _class_terms(p[4], parts(0, p[:2]), parts(1, p[2:4]))
        return t[0], t[1:6], t[6:31].reshape(5, 5)

    p, h = np.array([0.3, -0.2, 0.5, 0.1, 0.4]), 1e-5
    value, gradient, information = at(p)
    for i, step in enumerate(np.eye(5) * h):
        assert (at(p + step)[0] - at(p - step)[0]) / (2 * h) == pytest.approx(gradient[i], abs=1e-6)
        assert (at(p + step)[1] - at(p - step)[1]) / (-2 * h) == pytest.approx(information[i], abs=1e-6)


def test_one_kind_of_student_gives_no_worse_fit(spark):
    sets = spark.createDataFrame([("North", 1.0), ("North", 0.0)], "home string, quality double")
    lists = spark.createDataFrame([("North", [(1.0,)])] * 3 + [("North", [(0.0,)])],
                                  "home string, ranked array<struct<quality:double>>")
    single = fit_rank_ordered(sets, lists, "home", ["quality"])
    fit = fit_latent_classes(sets, lists, "home", ["quality"], single)
    assert fit.log_likelihood == pytest.approx(single.terms.value, rel=1e-9)
    assert fit.shares.sum() == pytest.approx(1)
