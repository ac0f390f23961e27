import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from choicelab.operators import conditional as cl
from choicelab.operators.tables import exclude_matching, expand_choice_sets


@pytest.fixture(scope="module")
def mnl_sample(spark):
    """Thirteen choosers with a binary attribute: counts 2,2,2 at 0 and 1,2,4 at 1."""
    rows, sid = [], 0
    for x, counts in ((0, (2, 2, 2)), (1, (1, 2, 4))):
        for alt, n in zip("ABC", counts):
            for _ in range(n):
                sid += 1
                rows.append((sid, alt, x))
    return spark.createDataFrame(rows, "student_id long, alt string, score int")


@pytest.fixture(scope="module")
def cl_sample(spark):
    """Seven choosers; qualities 0, 1, 2 for A, B, C chosen 1, 2 and 4 times."""
    quality = {"A": 0.0, "B": 1.0, "C": 2.0}
    rows, sid = [], 0
    for alt, n in (("A", 1), ("B", 2), ("C", 4)):
        for _ in range(n):
            sid += 1
            rows.append((sid, alt, quality[alt], 300))
    return spark.createDataFrame(rows, "student_id long, alt string, quality double, score int")


def coef_map(df):
    return {r["alt"]: (r["intercept"], r["score_coef"]) for r in df.collect()}


def test_conditional_fit_on_shared_quality(cl_sample):
    alts = cl.alternative_table(cl_sample)
    fit = cl.fit_conditional_shared(alts)
    assert fit.gamma == pytest.approx(math.log(2), abs=1e-10) and fit.converged
    consts = {r["alt"]: r["constant"] for r in cl.clogit_constants(alts, fit.gamma).collect()}
    assert all(v == pytest.approx(0.0, abs=1e-9) for v in consts.values())
    probs = cl.clogit_probabilities(cl.clogit_constants(alts, fit.gamma), fit.gamma)
    p = {r["alt"]: r["prob"] for r in probs.collect()}
    assert [p[a] for a in "ABC"] == pytest.approx([1 / 7, 2 / 7, 4 / 7])
    nll = cl.clogit_neg_log_likelihood(cl_sample, probs).first()
    assert nll["neg_log_likelihood"] == pytest.approx(6.689899, abs=1e-6)
    assert nll["null_neg_log_likelihood"] == pytest.approx(7 * math.log(3))
    assert fit.neg_log_likelihood == pytest.approx(6.689899, abs=1e-6)


def test_conditional_marginal_effect_matrix(cl_sample):
    alts = cl.alternative_table(cl_sample)
    gamma = math.log(2)
    probs = cl.clogit_probabilities(cl.clogit_constants(alts, gamma), gamma)
    m = {(r["alt"], r["wrt_alt"]): r["effect"] for r in cl.clogit_marginal_effects(probs, gamma).collect()}
    expected = {"A": (0.084875, -0.028292, -0.056583), "B": (-0.028292, 0.141459, -0.113167),
                "C": (-0.056583, -0.113167, 0.169750)}
    for j, row in expected.items():
        for k, v in zip("ABC", row):
            assert m[(j, k)] == pytest.approx(v, abs=1e-6)
    for k in "ABC":
        assert sum(m[(j, k)] for j in "ABC") == pytest.approx(0.0, abs=1e-12)


def test_general_conditional_fit_agrees_with_shared_fit(cl_sample):
    alts = cl_sample.select("alt", "quality").distinct()
    long = expand_choice_sets(cl_sample.select("student_id", F.col("alt").alias("own")), alts,
                              chooser_alt="own")
    assert long.count() == 21 and long.where("chosen").count() == 7
    fit = cl.fit_conditional(long, "student_id", "chosen", ["quality"])
    assert fit.converged and fit.point[0] == pytest.approx(math.log(2), abs=1e-8)
    assert -fit.terms.value == pytest.approx(6.689899, abs=1e-6)
    shared = long.groupBy("_alt", "quality").agg(F.sum(F.col("chosen").cast("int")).alias("n")).withColumn("who", F.lit(1))
    counted = cl.fit_conditional(shared, "who", "n", ["quality"])
    assert counted.point[0] == pytest.approx(fit.point[0], abs=1e-8)
    assert counted.terms.value == pytest.approx(fit.terms.value, abs=1e-8)


def test_restricted_choice_set_refit(cl_sample):
    restricted = exclude_matching(cl_sample, "alt", "C")
    assert restricted.count() == 3
    fit = cl.fit_conditional_shared(cl.alternative_table(restricted))
    assert fit.gamma == pytest.approx(math.log(2), abs=1e-10)


def test_no_finite_gamma_when_all_choices_share_one_quality(spark):
    sample = spark.createDataFrame([(1, "A", 1.0), (2, "B", 1.0)], "student_id long, alt string, quality double")
    fit = cl.fit_conditional_shared(cl.alternative_table(sample))
    assert fit.gamma is None and fit.std_error is None


def test_clamped_conditional_shares(spark):
    alts = spark.createDataFrame([("A", 0.0, 50.0), ("B", 0.0, 0.0), ("C", 0.0, -40.0)],
                                 "alt string, quality double, constant double")
    got = {r["alt"]: r["prob"] for r in cl.clogit_probabilities_clamped(alts, 1.0).collect()}
    assert got == {"A": pytest.approx(0.5), "B": pytest.approx(0.5), "C": 0.000001}
    assert cl.clogit_probabilities_clamped(alts.where("alt = 'A'"), 1.0).first()["prob"] == 0.999999
