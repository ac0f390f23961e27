import base64
import hashlib
import os

from choicelab.llm.warc_store import describe_records, read_records, record_bytes, write_archive

from pyspark.sql import functions as F

SCHEMA = "page_id long, url string, html string"
PAGES = [(4, "http://a/4", "<p>same</p>"), (2, "http://a/2", "<p>same</p>"), (3, None, "ä\r\n\r\nx"),
         (5, "http://a/5", None), (6, "http://a/6", ""), (7, "http://a/7", "y" * 100_000), (2, "http://a/2", "<p>same</p>")]


def brute(pages):
    first = {}
    for i, _, html in pages:
        first[html or ""] = min(first.get(html or "", i), i)
    out = []
    for i, _, html in pages:
        data, owner = (html or "").encode(), first[html or ""]
        out.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                    "response" if owner == i else "revisit", None if owner == i else owner, True))
    return sorted(out, key=str)


def test_records_come_back(spark, scratch):
    write_archive(spark.createDataFrame(PAGES, SCHEMA), f"{scratch}/archive")
    records = read_records(spark, f"{scratch}/archive")
    assert sorted((tuple(r) for r in describe_records(records).collect()), key=str) == brute(PAGES)
    assert spark.read.parquet(f"{scratch}/archive/payloads").count() == 4
    raw = [bytes(r[0]) for r in records.select(record_bytes(F.col("header"), F.col("payload"))).collect()]
    for record in raw:
        head, _, block = record.partition(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        assert len(block) == int(fields[b"Content-Length"]) + 4
        assert block.endswith(b"\r\n\r\n")


def test_empty_table(spark, scratch):
    write_archive(spark.createDataFrame([], SCHEMA), f"{scratch}/archive")
    assert describe_records(read_records(spark, f"{scratch}/archive")).count() == 0


def test_stored_pages(spark, scratch, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "odd", "pages.parquet"))
    write_archive(pages, f"{scratch}/archive")
    got = describe_records(read_records(spark, f"{scratch}/archive")).collect()
    assert sorted((tuple(r) for r in got), key=str) == brute([(r.page_id, r.url, r.html) for r in pages.collect()])


def test_a_third_of_all_pages_with_one_payload(spark, scratch):
    pages = [(i, f"http://a/{i}", "<p>same</p>" if i % 3 else f"<p>{i}</p>") for i in range(900)]
    df = spark.createDataFrame(pages, SCHEMA).selectExpr("*", "1 AS owner", "2 AS payload", "3 AS sha256")
    write_archive(df, f"{scratch}/archive")
    got = describe_records(read_records(spark, f"{scratch}/archive")).collect()
    assert sorted((tuple(r) for r in got), key=str) == brute(pages)
