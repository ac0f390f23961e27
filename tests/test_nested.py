"""Nested logit and shared distance coefficient against likelihoods written out in full."""

import os

import numpy as np
import pytest
from choicelab.operators.nested import fit_nested
from choicelab.plans import models

# Made-up market: two or three programs in each of four nests, three places.
QUALITY = {"A x": 1.0, "A y": 3.0, "B x": 2.0, "B y": 2.5, "B z": 0.5, "C x": 1.5, "D x": 4.0, "D y": 0.0}
MILES = {"North": {"A": 1.0, "B": 5.0, "C": 9.0, "D": 3.0}, "South": {"A": 8.0, "B": 2.0, "C": 1.0, "D": 6.0},
         "West": {"A": 4.0, "B": 4.0, "C": 2.0, "D": 7.0}}


def choices(seed=3):
    rng = np.random.default_rng(seed)
    return {(p, a): int(rng.integers(1, 40)) for p in MILES for a in QUALITY}


def log_likelihood(counts, u, d, t):
    s = {b: sum(np.exp(u * q) for a, q in QUALITY.items() if a[0] == b) for b in "ABCD"}
    total = 0.0
    for (place, alt), n in counts.items():
        v = {b: d * MILES[place][b] + t * np.log(s[b]) for b in s}
        total += n * (v[alt[0]] - np.log(sum(map(np.exp, v.values()))) + u * QUALITY[alt] - np.log(s[alt[0]]))
    return total


@pytest.fixture(scope="module")
def market(spark):
    counts = choices()
    rows = spark.createDataFrame([(p, a[0], a, QUALITY[a], n) for (p, a), n in counts.items()],
                                 "home_district string, nest string, alt string, quality double, n long")
    sets = spark.createDataFrame([(p, b, m) for p, by in MILES.items() for b, m in by.items()],
                                 "home_district string, nest string, miles double")
    return counts, rows, sets


def test_fit_is_the_highest_maximum(market):
    counts, rows, sets = market
    fit = fit_nested(rows, sets)
    assert fit.converged
    assert fit.terms.value == pytest.approx(log_likelihood(counts, *fit.point), rel=1e-10)
    h = 1e-4
    for i, step in enumerate(np.eye(3) * h):
        up, down = log_likelihood(counts, *fit.point + step), log_likelihood(counts, *fit.point - step)
        assert (up - down) / (2 * h) == pytest.approx(0, abs=1e-3)
        assert (2 * fit.terms.value - up - down) / h ** 2 == pytest.approx(fit.terms.information[i, i], rel=1e-3)
    rng = np.random.default_rng(0)
    others = rng.normal(size=(3000, 3)) * [1, 0.3, 3]
    assert max(log_likelihood(counts, *p) for p in others) <= fit.terms.value


def test_alternatives_without_nests_in_common_are_a_plain_choice(spark):
    # One alternative per nest: what a nest offers is its quality, so only t * u counts.
    rows = spark.createDataFrame([("North", b, b + " x", q, n) for b, q, n in (("A", 1.0, 5), ("B", 2.0, 9), ("C", 4.0, 7))],
                                 "home_district string, nest string, alt string, quality double, n long")
    sets = spark.createDataFrame([("North", b, m) for b, m in (("A", 1.0), ("B", 3.0), ("C", 9.0))],
                                 "home_district string, nest string, miles double")
    fit = fit_nested(rows, sets)
    n = np.array([5, 9, 7])
    # Two free coefficients for two independent shares: the fit is perfect.
    assert fit.terms.value == pytest.approx((n * np.log(n / 21)).sum(), rel=1e-8)


def test_wider_models_fit_stored_choices_no_worse(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plain, nested, single, classes = (job(spark, folder).collect() for job in (
        models.clogit_quality_distance_fit, models.nested_logit_fit, models.rank_ordered_logit_fit,
        models.latent_class_choice_fit))
    assert (nested[0]["n_students"], nested[0]["n_alts"]) == (plain[0]["n_students"], plain[0]["n_alts"])
    assert nested[0]["neg_log_likelihood"] <= plain[0]["neg_log_likelihood"] + 1e-6
    assert classes[0]["n_students"] == single[0]["n_students"]
    assert classes[0]["neg_log_likelihood"] <= single[0]["neg_log_likelihood"]
    assert classes[0]["share"] >= classes[1]["share"]
    assert classes[0]["share"] + classes[1]["share"] == pytest.approx(1)
