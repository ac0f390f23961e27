"""Where choosers go when an alternative closes, against the formula written out."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from choicelab.operators.conditional import closure_diversion
from choicelab.plans import models

SETS = "home_district string, alt string, n bigint, utility double"


def written_out(sets):
    """n_diverted and share by closed alternative and other one, from rows of ``SETS``."""
    diverted, choosers = {}, {}
    for home in {s[0] for s in sets}:
        rows = [s for s in sets if s[0] == home]
        e = np.exp([s[3] for s in rows])
        for j, (_, closed, n, _) in enumerate(rows):
            choosers[closed] = choosers.get(closed, 0) + n * e[j] / e.sum()
            for k, other in enumerate(rows):
                if k != j:
                    key = closed, other[1]
                    diverted[key] = diverted.get(key, 0) + n * e[j] / e.sum() * e[k] / np.delete(e, j).sum()
    return {key: (n, n / choosers[key[0]]) for key, n in diverted.items()}


def test_districts_add_up(spark):
    sets = [("North", "a", 30, 1.0), ("North", "b", 30, 0.0), ("North", "c", 30, 0.0), ("South", "a", 5, -2.0),
            ("South", "b", 5, 0.5), ("South", "c", 5, 40.0), ("Alone", "a", 9, 1.0)]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in closure_diversion(spark.createDataFrame(sets, SETS), "home_district").collect()}
    expected = written_out(sets)
    assert got.keys() == expected.keys()
    for key, pair in got.items():
        assert pair == pytest.approx(expected[key], rel=1e-9)


def test_shares_beside_an_alternative_that_all_take(spark):
    sets = [("North", "a", 10, 60.0), ("North", "b", 10, 1.0), ("North", "c", 10, 0.0)]
    got = {tuple(r)[:2]: r["share"] for r in closure_diversion(spark.createDataFrame(sets, SETS), "home_district").collect()}
    assert got["a", "b"] == pytest.approx(np.e / (1 + np.e), rel=1e-12)
    assert got["a", "b"] + got["a", "c"] == pytest.approx(1, rel=1e-12)


def test_stored_students(spark, data_root):
    diverted = models.closure_diversion_report(spark, os.path.join(data_root, "sf0.001")).persist()
    per_alt = diverted.groupBy("closed_alt").agg(F.sum("share").alias("share"), F.count(F.lit(1)).alias("n")).collect()
    assert {r["n"] for r in per_alt} == {len(per_alt) - 1}
    assert [r["share"] for r in per_alt] == pytest.approx([1.0] * len(per_alt), rel=1e-9)
