import os
from collections import defaultdict

from choicelab.llm.exact_dedup import exact_duplicates
from tests.llm.conftest import sha256


def brute(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[(t or "").translate({c: None for c in (32, 9, 10, 11, 12, 13)})].append((i, t or ""))
    out = []
    for body, members in groups.items():
        keep = min(members, key=lambda m: (-len(m[1]), m[0] is None, m[0] or 0))[0]
        out += [(i, keep, len(members), i == keep, sha256(body)) for i, _ in members]
    return sorted(out, key=str)


def got(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_small_and_odd_rows(documents):
    rows = [(5, "a b"), (3, "ab"), (4, "a\tb\n"), (9, None), (8, ""), (7, " \r\n"), (None, "ab"),
            (1, "x" * 50_000), (2, "x" * 50_000 + " "), (6, "a b"), (6, "a b"), (10, "ä")]
    assert got(exact_duplicates(documents(rows))) == brute(rows)


def test_many_copies_are_grouped_over_pieces(documents):
    rows = [(i, "same  text" if i % 3 else f"text {i}") for i in range(600)]
    assert got(exact_duplicates(documents(rows))) == brute(rows)


def test_empty_table_and_clashing_columns(documents):
    assert exact_duplicates(documents([])).count() == 0
    df = documents([(1, "a"), (2, "a")]).selectExpr("doc_id", "text", "1 AS keep_id", "2 AS digest", "3 AS n")
    assert [r["keep_id"] for r in exact_duplicates(df).collect()] == [1, 1]


def test_stored_documents(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    assert got(exact_duplicates(df)) == brute([(r.doc_id, r.text) for r in df.collect()])
