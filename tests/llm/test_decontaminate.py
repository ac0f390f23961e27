import os
import re

from choicelab.llm.decontaminate import contamination_report, cut_passages, drop_contaminated, find_passages
from tests.llm.conftest import sha256

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items):
    out = {}
    for i, text in docs:
        ws, hit, found = words(text), set(), set()
        for item, t in items:
            iw = words(t)
            n = min(13, len(iw))
            runs = {tuple(iw[k:k + n]) for k in range(len(iw) - n + 1)} if n else set()
            for k in range(len(ws) - n + 1) if n else ():
                if tuple(ws[k:k + n]) in runs:
                    hit |= set(range(k, k + n))
                    found.add(item)
        out[i] = (len(ws), len(hit), len(found), sha256(",".join(sorted(found))),
                  bool(hit) and 20 * len(hit) >= len(ws))
    return out


def got(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


LONG = " ".join(f"w{k}" for k in range(30))
ITEMS = [("a", LONG), ("b", "Short item"), ("c", ""), ("d", None), ("a", LONG), ("e", "Ärger  im-Haus")]
DOCS = [(1, "x " + LONG.upper() + " y"), (2, " ".join(LONG.split()[:12])), (3, "a short, ITEM here"), (4, None),
        (5, ""), (6, "pad " * 5000 + "short item"), (7, "Ärger im haus"), (8, "ärger im haus"),
        (9, "short"), (10, "item short")]


def test_small_rows(spark, documents):
    bench = spark.createDataFrame(ITEMS, "item_id string, text string")
    assert got(contamination_report(documents(DOCS), bench)) == brute(DOCS, ITEMS)
    kept = drop_contaminated(documents(DOCS), bench)
    assert kept.columns == documents(DOCS).columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in brute(DOCS, ITEMS).items() if not r[4]}


def test_blocks_give_the_same_result(spark, documents):
    bench = spark.createDataFrame(ITEMS, "item_id string, text string")
    one = find_passages(documents(DOCS), bench).select("doc_id", "passages.items").collect()
    many = find_passages(documents(DOCS), bench, block_words=20).select("doc_id", "passages.items").collect()
    assert {r[0]: sorted(r[1]) for r in one} == {r[0]: sorted(r[1]) for r in many}


def test_empty_tables(spark, documents):
    bench = spark.createDataFrame([], "item_id string, text string")
    assert contamination_report(documents([]), bench).count() == 0
    assert got(contamination_report(documents(DOCS[:1]), bench))[1][1:3] == (0, 0)


def test_stored_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    bench = spark.read.parquet(os.path.join(data_root, "sf0.001", "benchmark.parquet"))
    want = brute([(r.doc_id, r.text) for r in docs.collect()], [(str(r.item_id), r.text) for r in bench.collect()])
    assert got(contamination_report(docs, bench)) == want


def test_passages_are_cut_and_the_rest_stays(spark, documents):
    item = " ".join(f"Word{k}" for k in range(20))
    rows = [(1, f"Before, ({item.upper()}) after."), (2, None), (3, "nothing here"), (4, f"é {item[:90]}; {item} x {item}!"), (4, "")]
    bench = spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string")
    df = documents(rows).selectExpr("*", "1 AS row", "2 AS clean")
    out = cut_passages(df, bench)
    assert out.columns == df.columns
    # The second text begins with fourteen words of the item and a part of the next one.
    want = [(1, "Before, () after."), (2, None), (3, "nothing here"), (4, "é  Wo;  x !"), (4, "")]
    assert sorted(((r.doc_id, r.text) for r in out.collect()), key=str) == sorted(want, key=str)
