"""Expected flows between districts reproduce what was counted."""

import os
from collections import defaultdict

import pytest

from choicelab.plans import models


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_expected_flows_keep_all_totals(spark, data_root, folder):
    rows = models.district_flow_model(spark, os.path.join(data_root, folder)).collect()
    assert rows and len({r["decay"] for r in rows}) == 1
    homes, ends = {r["home_district"] for r in rows}, {r["school_district"] for r in rows}
    assert len(rows) == len(homes) * len(ends)
    counted, expected = defaultdict(float), defaultdict(float)
    for r in rows:
        for key in (("home", r["home_district"]), ("school", r["school_district"])):
            counted[key] += r["n_admitted"]
            expected[key] += r["expected"]
        counted["miles"] += r["n_admitted"] * r["miles"]
        expected["miles"] += r["expected"] * r["miles"]
    for key, n in counted.items():
        assert n > 0 and expected[key] == pytest.approx(n, rel=1e-8)
