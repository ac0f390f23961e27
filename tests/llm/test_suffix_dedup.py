import hashlib
import os
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from choicelab.llm import suffix_dedup
from choicelab.llm.suffix_dedup import LENGTH, removal_report, same_prefixes


def brute(rows):
    datas = [(i, (t or "").encode()) for i, t in rows]
    count = Counter(d[k:k + LENGTH] for _, d in datas for k in range(len(d) - LENGTH + 1))
    out = []
    for i, d in datas:
        gone = np.zeros(len(d) + 1, bool)
        for k in range(len(d) - LENGTH + 1):
            if count[d[k:k + LENGTH]] > 1:
                gone[k:k + LENGTH] = True
        kept = bytes(b for b, g in zip(d, gone[:-1], strict=True) if not g)
        starts = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        out.append((i, len(d), int(gone.sum()), starts, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def got(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def some_text(seed, n):
    return "".join(random.Random(seed).choice("abcdefghij klmnop\n") for _ in range(n))


def edge_rows():
    a, b, c = some_text(1, 900), some_text(2, 900), some_text(3, 900)
    return [(1, a), (2, b[:400] + a[100:500] + b[400:]), (3, c[:300] + a[250:450] + c[300:]),
            (4, c[:299] + a[251:450]), (5, None), (6, ""), (7, "x" * 1000), (8, "xy" * 99), (9, b[:199]),
            (10, some_text(4, 300) * 2), (11, "ä" * 150 + some_text(5, 50)), (11, some_text(6, 250)),
            (None, some_text(6, 250)), (12, a), (13, a[:260] + "!" + a[260:])]


def test_small_rows(documents):
    assert got(removal_report(documents(edge_rows()))) == brute(edge_rows())
    assert removal_report(documents([])).count() == 0


def test_split_anchor_gives_the_same_result(documents, monkeypatch):
    passage = some_text(9, 150)
    rows = [(i, some_text(100 + i, 200) + passage + some_text(100 + i // 2, 120)) for i in range(40)]
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 3000)
    assert got(removal_report(documents(rows))) == brute(rows)


def test_common_anchors_in_pieces_give_the_same_result(documents, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SAMPLE", 1.0)
    monkeypatch.setattr(suffix_dedup, "PIECES", 3)
    rows = edge_rows() + [(20 + i, some_text(1, 900)[:850 + i % 3]) for i in range(12)]
    assert got(removal_report(documents(rows))) == brute(rows)
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 3000)
    assert got(removal_report(documents(rows))) == brute(rows)


def test_ranks_tell_prefixes_apart():
    data = (some_text(7, 500) * 2 + "a" * 300 + some_text(8, 400)).encode()
    ranks = same_prefixes(np.frombuffer(data, np.uint8), 50)
    padded = data + bytes(50)
    prefixes = [padded[k:k + 50] for k in range(len(data))]
    assert len(set(zip(ranks.tolist(), prefixes, strict=True))) == len(set(prefixes)) == len(set(ranks.tolist()))
    assert [p for _, p in sorted(zip(ranks.tolist(), prefixes, strict=True))] == sorted(prefixes)


def test_texts_under_one_id_are_told_apart(spark):
    # Two different texts with equal short hashes: the first repeats a third one, the second is unique.
    tail = "".join(random.Random(1).choices("abcdefgh ", k=400))
    tries = spark.range(400_000).selectExpr("id", f"hash(concat(id, '{tail}')) as h")
    a, b = tries.groupBy("h").agg(F.sort_array(F.collect_list("id")).alias("ids")).where("size(ids) > 1").first()["ids"][:2]
    other = "".join(random.Random(2).choices("ijklmnop ", k=400))
    rows = [(1, f"{a}{tail}"), (1, f"{b}{tail}"), (1, other), (2, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS hash", "2 AS n_bytes")
    assert got(removal_report(docs)) == brute(rows)


def test_stored_documents(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    assert got(removal_report(df)) == brute([(r.doc_id, r.text) for r in df.collect()])
