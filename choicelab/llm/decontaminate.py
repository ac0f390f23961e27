"""Remove benchmark passages from training documents.

The word n-grams of all benchmark items form a hash set that is broadcast.
Each document is cut into words, its windows are looked up by a rolling hash,
and every hit is verified word by word before it counts. The result can drop
whole documents or just the spans that were hit.

A benchmark beyond ``BLOCK_WORDS`` words is split into blocks of items that are
scanned one after another, so what a task holds never grows past that size.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from choicelab.session import fresh_dir, write_table

WINDOW = 13
BLOCK_WORDS = 4_000_000
TEXTS_AT_ONCE = 256
# Drop a document when hits make up at least one word in this many.
RARE = 20

# ASCII letters and digits and every byte of a non-ASCII character are parts of words.
_TABLE = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
               for c in range(256))
# The same words in a text that is not encoded.
_WORD = re.compile("[^\\x00-/:-@\\[-`{-\\x7f]+")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of a text, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TABLE).split()


def _hash_rows(runs: np.ndarray) -> np.ndarray:
    """Hash of each row of word codes."""
    out = runs[:, 0]
    for k in range(1, runs.shape[1]):
        out = out * _BASE + runs[:, k]
    return out


class Passages:
    """All windows of a set of benchmark items, ready for look-ups."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.codes: dict[bytes, int] = {}
        self.items: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            codes = [self.codes.setdefault(w, len(self.codes) + 1) for w in words_of(text)]
            n = min(window, len(codes))
            for k in range(len(codes) - n + 1 if n else 0):
                self.items[tuple(codes[k:k + n])].add(item)
        by_size = defaultdict(list)
        for run in self.items:
            by_size[len(run)].append(run)
        self.hashes = {n: np.unique(_hash_rows(np.array(runs, np.uint64)))
                       for n, runs in by_size.items()}

    def scan(self, texts: list[str | None]) -> list[tuple[int, list[tuple[int, int]], list[str]]]:
        """Per text: its number of words, merged (start, end) word spans hit, and items hit."""
        words = [words_of(t) for t in texts]
        get = self.codes.get
        # A code that no item has separates the texts, so that no window spans two of them.
        flat = np.fromiter((get(w, 0) for ws in words for w in (*ws, b"")), np.uint64)
        ends = np.cumsum([len(ws) + 1 for ws in words])
        hits: dict[int, list[tuple[int, int, set[str]]]] = defaultdict(list)
        for n, known in self.hashes.items():
            if len(flat) < n:
                continue
            run = np.cumsum(np.concatenate(([0], flat != 0)))
            starts = np.flatnonzero(run[n:] - run[:-n] == n)
            hashed = flat[starts]
            for k in range(1, n):
                hashed = hashed * _BASE + flat[starts + k]
            place = np.minimum(np.searchsorted(known, hashed), len(known) - 1)
            for s in starts[known[place] == hashed].tolist():
                if found := self.items.get(tuple(flat[s:s + n].tolist())):
                    hits[int(np.searchsorted(ends, s, "right"))].append((s, s + n, found))
        out = []
        for k, ws in enumerate(words):
            first, spans, items = int(ends[k]) - len(ws) - 1, [], set()
            for start, end, found in sorted(hits.get(k, ()), key=lambda h: h[:2]):
                items |= found
                start, end = start - first, end - first
                if spans and start <= spans[-1][1]:
                    spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
                else:
                    spans.append((start, end))
            out.append((len(ws), spans, sorted(items)))
        return out


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, most: int) -> Iterator[DataFrame]:
    """Items in blocks of about ``most`` words; one block for any usual benchmark."""
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
                             F.col(text_col).alias("text"))
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    n = 1 + int(chars) // (2 * most)  # a word and its separator take two characters at least
    for k in range(n):
        yield items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k) if n > 1 else items


def _scanner(held: Broadcast):
    """Column function that looks up texts in a broadcast set of passages."""
    @F.pandas_udf("n_words long, spans array<struct<start:int,end:int>>, items array<string>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            rows += held.value.scan(texts.iloc[at:at + TEXTS_AT_ONCE].tolist())
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return scan


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add the column ``passages`` to ``docs``: n_words, spans (of words) and items.

    A benchmark item of fewer than ``window`` words counts as one window; one
    without words never matches. A null text has no words. Repeated rows and
    repeated items are fine; a null item id reads as an empty one. An existing
    column ``passages`` is replaced. An empty benchmark hits nothing.
    """
    spark = docs.sparkSession
    out = docs.drop("passages")
    for k, block in enumerate(_blocks(benchmark, item_col, item_text_col, block_words)):
        scan = _scanner(spark.sparkContext.broadcast(
            Passages([(r["item"], r["text"]) for r in block.toLocalIterator()], window)))
        if not k:
            out = out.withColumn("passages", scan(F.col(text_col)))
            continue
        # Written between blocks: no task ever holds two sets.
        out = write_table(out, fresh_dir(spark, "passages")).withColumn(
            "passages", F.struct("passages", scan(F.col(text_col)).alias("more")))
        old, more = F.col("passages.passages"), F.col("passages.more")
        out = out.withColumn("passages", F.struct(
            old["n_words"].alias("n_words"), F.concat(old["spans"], more["spans"]).alias("spans"),
            F.array_union(old["items"], more["items"]).alias("items")))
    return out


def hit_words(spans: Column) -> Column:
    """Number of words covered by spans that may overlap."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(F.array_sort(spans), start, lambda a, s: F.struct(
        F.greatest(a["end"], s["end"]).alias("end"),
        (a["n"] + F.greatest(s["end"] - F.greatest(a["end"], s["start"]), F.lit(0))).alias("n")),
        lambda a: a["n"])


def is_contaminated(passages: Column) -> Column:
    """Whether hits make up at least one word in ``RARE``."""
    n = hit_words(passages["spans"])
    return (n > 0) & (n * RARE >= passages["n_words"])


def contamination_report(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Words, hits and items of every document, and whether it counts as contaminated."""
    found = find_passages(docs.select(F.col(id_col), F.col(text_col)), benchmark, text_col)
    p = F.col("passages")
    return found.select(
        F.col(id_col), p["n_words"].alias("n_words"), hit_words(p["spans"]).alias("n_hit"),
        F.size(p["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(p["items"]), ","), 256).alias("items_sha256"),
        is_contaminated(p).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without contaminated documents; the others stay unchanged."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return find_passages(rows, benchmark).filter(~is_contaminated(F.col("passages"))).select("row.*")


def cut_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every benchmark passage cut out of ``text_col``.

    A passage goes from its first word to its last with all that lies between;
    what stands around it stays. Null texts stay null, all rows and other columns stay.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(texts, found, strict=True):
            if text and len(spans):
                words, parts, at = [m.span() for m in _WORD.finditer(text)], [], 0
                for s in sorted(spans, key=lambda s: s["start"]):
                    parts.append(text[at:max(at, words[s["start"]][0])])
                    at = max(at, words[s["end"] - 1][1])
                text = "".join(parts) + text[at:]
            out.append(text)
        return pd.Series(out, dtype=object)

    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    clean = find_passages(rows, benchmark).select("row", cut("text", "passages.spans").alias("clean"))
    return clean.select(*[F.col("clean").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
