"""Exact de-duplication by sorting document contents.

Texts are equal when they are identical after every space, tab and line break
(U+0020, U+0009 to U+000D) is deleted. Sampled splitters cut the normalised
texts into ranges, each range is sorted, equal texts end up side by side, and
comparing neighbours in full forms the groups.

A text that many documents share would make one range large. Texts that hold
more than one row in ``HOT_SHARE`` are therefore dealt over ``PIECES`` pieces;
every piece is sorted and compared like any other range and the few piece
results of each such text are then put together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from choicelab.session import fresh_dir, write_table

BLANKS = "[ \\t-\\r]+"
HEAD_CHARS = 32
HOT_SHARE = 1000
PIECES = 64


def without_blanks(text: Column) -> Column:
    """``text`` with white space deleted; a null text is an empty one."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, "")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group equal texts and choose the row that stays.

    Returns one row per input row: the id column, ``keep_id`` (id of the row
    that stays: most code points in the original text, then the smallest id),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    A null text counts as empty, and all empty texts are one group. A null id
    sorts after all others. Rows that repeat an id as well as the text count
    one by one in ``group_size`` and share the same ``kept``. Other columns are
    ignored, whatever their names. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(id_col).alias("id"),
        without_blanks(F.col(text_col)).alias("body"),
        F.coalesce(F.char_length(F.col(text_col)), F.lit(0)).alias("n_chars"),
    ).withColumn("digest", F.sha2("body", 256))

    # More than one row in HOT_SHARE each, so fewer than HOT_SHARE digests: safe to broadcast.
    least = docs.count() / HOT_SHARE
    hot = (rows.groupBy("digest").agg(F.count("*").alias("n")).filter(F.col("n") > least)
           .select("digest", F.lit(True).alias("hot")))
    dealt = rows.join(F.broadcast(hot), "digest", "left").withColumn(
        "piece", F.when(F.col("hot"), F.pmod(F.xxhash64("id", "n_chars"), F.lit(PIECES)))
        .otherwise(F.lit(-1)))

    # The splitters are sampled from short keys; equal texts share the key and thus the range.
    order = [F.substring("body", 1, HEAD_CHARS).alias("head"), "digest", "piece"]
    ranged = (dealt.select(order[0], "digest", "piece", "body", "id", "n_chars")
              .repartitionByRange("head", "digest", "piece"))
    same_text = Window.partitionBy("head", "digest", "piece", "body")
    rank = F.struct((-F.col("n_chars")).alias("shorter"), F.col("id").isNull().alias("unnamed"),
                    F.col("id").alias("id"))
    compared = ranged.select(
        "id", "digest", "piece",
        F.min(rank).over(same_text).alias("best"),
        F.count("*").over(same_text).alias("n"))
    found = write_table(compared, fresh_dir(spark, "exact_dedup"))

    merged = (found.filter("piece >= 0").groupBy("digest", "piece")
              .agg(F.min("best").alias("best"), F.first("n").alias("n"))
              .groupBy("digest").agg(F.min("best").alias("all_best"), F.sum("n").alias("all_n")))
    out = found.join(F.broadcast(merged), "digest", "left")
    keep = F.coalesce("all_best", "best")["id"]
    return out.select(
        F.col("id").alias(id_col), keep.alias("keep_id"),
        F.coalesce("all_n", "n").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        F.col("digest").alias("text_sha256"))
