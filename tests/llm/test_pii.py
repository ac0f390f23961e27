import os
import random
import re

import numpy as np

from choicelab.llm.pii import BoostedTrees, find_personal_data, luhn, personal_data_report, redact
from tests.llm.conftest import sha256

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def base(text):
    spans = []
    for k, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")) if kind == "ip" else 0,
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
            if good:
                spans.append((m.start(), k, m.end(), kind))
    return [f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans)]


# All addresses and numbers below are made up for the tests.
TEXTS = [
    "\U0001f600 write a.b+c@mail.example.com. or x@y@z.example.org, not @home or me@here",
    "hosts 10.0.0.1 300.1.1.1 1.2.3.4.5.6.7.8 01.002.3.4", "card 4111 1111 1111 1111, 4111-1111-1111-1112",
    "call +1 (555) 010-9999 or +49 30 1234567890123456 or +12", None, "", "9" * 4000 + " " + "a" * 50_000 + "@", "0" * 5000 + "1.2.3.4 and write to jo (AT) example (dot) org",
    "4111111111111111+1 555 010 9999 5 a@b.c@d.e",
]


def check(rows, df):
    found = {r["doc_id"]: r for r in personal_data_report(df).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        want = base(text)
        assert found[i]["base_sha256"] == sha256(",".join(want)), (i, want, found[i]["spans"])
        assert set(want) <= set(found[i]["spans"].split(",")) | {""}
        for kind in PATTERNS:
            assert found[i][f"n_{kind}"] == sum(s.startswith(kind) for s in want)


def test_fixed_formats(documents):
    rows = list(enumerate(TEXTS))
    check(rows, documents(rows))
    assert personal_data_report(documents([])).count() == 0


def test_stored_documents(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet")).dropDuplicates(["doc_id"])
    check([(r.doc_id, r.text) for r in df.collect()], df)


def test_redaction(documents):
    df = find_personal_data(documents([(1, "to a@b.example and 10.0.0.1."), (2, None)]))
    assert [r[0] for r in df.orderBy("doc_id").select(redact(df["text"], df["pii_spans"])).collect()] == [
        "to [email] and [ip].", None]


def test_boosted_trees_learn_an_interaction():
    x = np.random.default_rng(1).random((4000, 4))
    y = ((x[:, 0] > 0.5) & (x[:, 1] > 0.3)).astype(float)
    model = BoostedTrees(x[:3000], y[:3000])
    assert ((model.predict(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97


def test_local_numbers_and_spelled_out_addresses_are_found(documents):
    # All numbers and addresses are made up for the test.
    pick = random.Random(3)

    def number(*sizes):
        return ["".join(pick.choices("123456789", k=n)) for n in sizes]

    rows, planted, others = [], {}, {}
    for i in range(0, 1200, 6):
        a, b, c = number(3, 3, 4)
        rows += [(i, f"so +1 {a}-{b}-{c} it is"), (i + 1, f"please call {b}-{a}-{c} now"),
                 (i + 2, f"and mail jo{a}@site{b}.example today from 10.1.2.{i % 250}"),
                 (i + 3, f"then {a}-{b}-{c} again"), (i + 4, f"then jo{a} (at) site{b} (dot) example again"),
                 (i + 5, f"then 20{i % 90 + 10}-10-{i % 18 + 10} again")]
        planted |= {i + 3: f"phone:5:{5 + 12}", i + 4: f"email:5:{len(rows[-2][1]) - 6}"}
        others[i + 5] = ""
    found = {r["doc_id"]: r["spans"] for r in personal_data_report(documents(rows)).collect()}
    assert {i: found[i] for i in planted} == planted
    assert {i: found[i] for i in others} == others


def test_words_before_a_number_count(documents):
    # All numbers are made up for the test.
    pick = random.Random(4)

    def number():
        return "-".join("".join(pick.choices("123456789", k=n)) for n in (3, 3, 4))

    rows = [(i, f"{'please call' if i % 31 else 'about order'} {number()} now") for i in range(930)]
    rows += [(1000, "call 312-555-0123"), (1001, "order 312-555-0123"), (1002, "so 312-555-0123 it is")]
    found = {r["doc_id"]: r["spans"] for r in personal_data_report(documents(rows)).collect()}
    assert (found[1000], found[1001], found[1002]) == ("phone:5:17", "", "phone:3:15")


def test_few_examples_repeated_rows_and_clashing_columns(documents):
    df = documents([(1, "call 312-555-0123"), (1, "call 312-555-0123")]).selectExpr("*", "1 AS n_ip", "2 AS pii_spans")
    assert [tuple(r)[:5] for r in personal_data_report(df).collect()] == [(1, 0, 0, 0, 0)] * 2
    assert find_personal_data(df).columns == df.columns
