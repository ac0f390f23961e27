import base64
import hashlib
import math
import os
import re
from collections import Counter

from pyspark.sql import functions as F

from choicelab.llm.credentials import peak_entropy, secret_report
from tests.llm.conftest import sha256

ASSIGN = re.compile(r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def base_spans(text):
    text = text or ""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    names = ["assign", "access", "hex"]
    return [f"{names[k]}:{a}:{b}" for a, k, b in sorted(spans)]


# All credentials below are made up for the tests.
TEXTS = [
    "password = hunter2hunter2 and TOKEN:'abc' then secret:token:abcdefghij",
    "\U0001f600 api_key=\"Zx81kQw09LmNb7Vc\" AKIAABCDEFGHIJKL AKIAABC",
    "hash 0123456789abcdef0123456789abcdef0 end", "token=secret=abcdefgh", None, "", "deadbeef " * 3000,
    "apikey : " + "q" * 20000, "passwd=short passwd=longenough1",
]


def check(rows, df):
    found = {r["doc_id"]: r for r in secret_report(df).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        want = base_spans(text)
        assert found[i]["base_sha256"] == sha256(",".join(want)), (i, want, found[i]["spans"])
        assert found[i]["n_assign"] == sum(s.startswith("assign") for s in want)
        assert set(want) <= set(found[i]["spans"].split(",")) | set()


def test_known_formats(documents):
    rows = list(enumerate(TEXTS))
    check(rows, documents(rows))


def test_stored_documents(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet")).dropDuplicates(["doc_id"])
    check([(r.doc_id, r.text) for r in df.collect()], df)


def test_sliding_entropy_matches_full_count(spark):
    strings = ["abcdefghijklmnopqrstuvwxyz0123", "a" * 25, "abab" * 10, "0f1e2d3c4b5a69788796a5b4c3d2e1f0aaaa",
               "x" * 19, "Zx81kQw09LmNb7VcZx81kQw0"]

    def entropy(s):
        return -sum(c / 20 * math.log2(c / 20) for c in Counter(s).values())

    df = spark.createDataFrame([(s,) for s in strings], "s string").select("s", peak_entropy(F.col("s")).alias("e"))
    for s, e in df.collect():
        if len(s) < 20:
            assert e is None
        else:
            assert abs(e - max(entropy(s[k:k + 20]) for k in range(len(s) - 19))) < 1e-9


def test_random_strings_are_found_and_allowed_ones_are_not(documents):
    rows = [(1, "key is Zx81kQw09LmNb7VcR4tY2uPq here"), (2, "key is exampleZx81kQw09LmNb7VcR4tY2uPq"),
            (3, "ordinary words and 1111111111111111111111111111")]
    found = {r["doc_id"]: r["n_entropy"] for r in secret_report(documents(rows)).collect()}
    assert found == {1: 1, 2: 0, 3: 0}
    assert secret_report(documents([])).count() == 0


def test_long_strings_are_judged_over_their_whole_length(documents):
    # The keys are made up for the test.
    key = "Zx81kQw09LmNb7VcR4tY2uPq"
    long_key = base64.b64encode(b"".join(hashlib.sha256(bytes([k])).digest() for k in range(30))).decode()
    strings = ["=" * 300 + key, "-" * 245 + key, long_key, "QwErTyUiOpAsDfGhJkLzXcVbNmqWeRtYuIoPaSdFgHjKl" + key,
               "www" + "=" * 300 + key, "=" * 100_000 + key]
    plain = ["=" * 300 + "1" + "=" * 300, "ab1" * 200, "=" * 300 + "example" + key]
    rows = [(k, f"see {s} here") for k, s in enumerate(strings + plain)]
    found = {r["doc_id"]: [s for s in r["spans"].split(",") if s.startswith("entropy")]
             for r in secret_report(documents(rows)).collect()}
    assert found == {k: [f"entropy:4:{4 + len(s)}"] if s in strings else [] for k, s in enumerate(strings + plain)}
