import os
import random

import numpy as np
import xxhash

from choicelab.llm.components import connected_components
from choicelab.llm.simhash import link_cell, near_duplicates, one_of_each_group


def slow_print(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        text = text.replace(c, " ")
    words = [w for w in text.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))]
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def groups(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def check(rows, df):
    prints = {i: slow_print(t) for i, t in rows}
    want = groups(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in near_duplicates(df).collect()}
    assert got == {i: (prints[i], want[i]) for i in prints}


def test_odd_rows(documents):
    base = " ".join(f"word{k}" for k in range(400))
    rows = [(9, None), (3, " \t"), (4, "one two"), (5, "One  TWO"), (6, base), (7, base + " more"),
            (8, base.replace("word7 ", "other ")), (2, "Ä b c d"), (1, "\xa0 b c")]
    check(rows, documents(rows))
    assert near_duplicates(documents([])).count() == 0
    kept = one_of_each_group(documents(rows))
    assert kept.columns == documents(rows).columns
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in near_duplicates(documents(rows)).collect()}


def test_one_row_of_each_group_stays_where_ids_repeat(documents):
    one, two, three = (" ".join(f"{w}{k}" for k in range(400)) for w in ("red", "blue", "green"))
    rows = [(1, one), (1, one), (0, two), (1, two + " more"), (None, three), (None, three), (None, one), (5, one)]
    kept = [(r.doc_id, r.text) for r in one_of_each_group(documents(rows)).collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (0, two), (None, three)], key=str)


def test_stored_documents(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet")).dropDuplicates(["doc_id"])
    check([(r.doc_id, r.text) for r in df.collect()], df)


def test_dense_cell_matches_all_pairs():
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    values = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for _ in range(300)}
    want = groups(sorted(values), lambda a, b: (a ^ b).bit_count() <= 3)
    links = {(int(a), int(b)) for a, b in link_cell(np.array(list(values), np.uint64))}
    got = groups(sorted(values), lambda a, b: (a, b) in links or (b, a) in links)
    assert got == want


def test_components_of_long_paths(spark):
    rows = [(k, k + 1) for k in range(60)] + [(100, 101), (102, 101), (7, 7), (200, 200)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(rows, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(61)} | {100: 100, 101: 100, 102: 100}
