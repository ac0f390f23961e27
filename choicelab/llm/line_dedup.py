"""Delete runs of lines that an earlier document, or the same one, already has.

A run counts from ``MIN_WORDS`` words on. Repeated runs are found by winnowing:
of all pieces of ``PIECE_WORDS`` words in a window of ``MIN_WORDS``, the one
with the smallest hash is a fingerprint. Whatever text repeats a whole window
repeats its fingerprint, so text without a repeated fingerprint holds nothing
to delete and is looked at no further.

Around a repeated fingerprint, the match is extended both ways line by line: by
the shortest window that begins with each line before it and the shortest that
ends with each line after it. A line stands in a repeated run exactly if one of
these windows has an earlier place. As windows, not fingerprints, are looked up
by their first place, a short match that comes first cannot hide a longer one.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from choicelab.session import fresh_dir, write_table

MIN_WORDS = 40
PIECE_WORDS = 20

_MIX = 0x9E3779B97F4A7C15F39CC0605CEDC835
_ALL = (1 << 128) - 1


def split_lines(text: str | None) -> list[str]:
    return (text or "").split("\n")


def _shortest_from(upto: list[int], words: int) -> list[int]:
    """For each line, the end of the shortest run from it on with so many words; the list stops where none is left."""
    ends, end, last = [], 0, len(upto) - 1
    for start in range(last):
        if upto[last] - upto[start] < words:
            break
        while upto[end] - upto[start] < words:
            end += 1
        ends.append(end)
    return ends


def line_windows(text: str | None) -> tuple[list[tuple[int, int, bytes, int]], list[int]]:
    """Windows as (start, end, hash, fingerprint), and the fingerprints by place.

    The windows are the shortest runs with enough words from each line on and
    up to each line.
    """
    upto, power, sums = [0], [1], [0]
    for line in split_lines(text):
        line = line.strip()
        h = xxhash.xxh3_128_intdigest(line.encode("utf-8", "surrogatepass"))
        upto.append(upto[-1] + len(line.split()))
        sums.append((sums[-1] * _MIX + h) & _ALL)
        power.append(power[-1] * _MIX & _ALL)
    if upto[-1] < MIN_WORDS:
        return [], []

    def hashed(a: int, b: int) -> int:
        return (sums[b] - sums[a] * power[b - a]) & _ALL

    places, start = set(enumerate(_shortest_from(upto, MIN_WORDS))), 0
    for end in range(1, len(upto)):
        if upto[end] >= MIN_WORDS:
            while upto[end] - upto[start + 1] >= MIN_WORDS:
                start += 1
            places.add((start, end))

    ends = _shortest_from(upto, PIECE_WORDS)
    windows, prints, least, piece = [], {}, deque(), 0
    for a, b in sorted(places):  # neither starts nor ends go back
        while piece < len(ends) and ends[piece] <= b:
            h = hashed(piece, ends[piece]) >> 65
            while least and least[-1][0] > h:
                least.pop()
            least.append((h, piece))
            piece += 1
        while least[0][1] < a:
            least.popleft()
        h, at = least[0]
        prints[at] = h
        windows.append((a, b, hashed(a, b).to_bytes(16, "big"), h))
    return windows, list(prints.values())


def _windows(text: Column) -> Column:
    @F.pandas_udf("windows array<struct<start:int,end:int,key:binary,print:long>>, prints array<long>")
    def windows(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([line_windows(t) for t in texts], columns=["windows", "prints"])

    return windows(text)


def _cut(text: str, runs: str) -> Column:
    """The text without the lines of the runs, and how many lines it had and lost."""
    @F.pandas_udf("text string, n_lines long, n_removed long")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for text, spans in zip(texts, found, strict=True):
            lines = split_lines(text)
            keep = np.ones(len(lines), bool)
            for s in spans if spans is not None else ():
                keep[s["start"]:s["end"]] = False
            kept = text if keep.all() else "\n".join(x for x, k in zip(lines, keep, strict=True) if k)
            out.append((kept, len(lines), int((~keep).sum())))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_removed"])

    return cut(text, runs)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated runs cut from ``text_col``, plus ``n_lines`` and ``n_removed``.

    Earlier means a smaller id, then a smaller hash of the text, then a smaller
    line number; a null id comes first. The first place of a run keeps its lines:
    where a document repeats a run before the first one has ended, only the lines
    after that end go. Each line that is cut still stands at an earlier place.

    Lines are compared without white space at their ends. Null and empty texts
    stay as they are. Rows equal in id and text are one document to each other:
    neither loses lines to the other. Existing columns ``n_lines`` and
    ``n_removed`` are replaced; all others stay.
    """
    spark = docs.sparkSession
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"))
    marked = docs.select(key.alias("doc"), _windows(F.col(text_col)).alias("found")).select("doc", "found.*")
    # Written tables, unlike aggregates, let adaptive execution split what many documents repeat.
    marked = write_table(marked.dropDuplicates(["doc"]), fresh_dir(spark, "line_dedup"))

    repeated = (marked.select(F.explode("prints").alias("print")).groupBy("print").agg(F.count("*").alias("n"))
                .filter("n > 1").select("print"))
    repeated = write_table(repeated, fresh_dir(spark, "line_dedup"))
    spots = (marked.select("doc", F.explode("windows").alias("w")).select("doc", "w.*").join(repeated, "print", "left_semi")
             .select("key", F.struct("doc", "start", "end").alias("place")))
    spots = write_table(spots, fresh_dir(spark, "line_dedup"))
    first = spots.groupBy("key").agg(F.min("place").alias("first"), F.count("*").alias("n")).filter(
        "n > 1").select("key", "first")
    first = write_table(first, fresh_dir(spark, "line_dedup"))
    start = F.when(F.col("place.doc") == F.col("first.doc"), F.greatest("place.start", "first.end")).otherwise(
        F.col("place.start"))
    runs = (spots.join(first, "key").filter("place <> first").select("place.doc", start.alias("start"), "place.end")
            .groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("runs")))
    runs = write_table(runs, fresh_dir(spark, "line_dedup")).select(F.col("doc").alias("cut_doc"), "runs")

    kept = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    joined = docs.select(F.struct(*kept).alias("row"), key.alias("own_doc")).join(
        runs.hint("merge"), F.col("own_doc") == F.col("cut_doc"), "left")
    cut = joined.select("row", _cut(f"row.{text_col}", "runs").alias("cut"))
    return cut.select(*[F.col("cut.text").alias(c) if c == text_col else F.col(f"row.{c}") for c in kept],
                      "cut.n_lines", "cut.n_removed")
