"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each set when more than half of the document's word
shingles have that bit in their hash. Documents are linked when their
fingerprints differ in at most three bits.

To find the links without comparing everything, a fingerprint is cut into 32
segments of two bits, and the bits set in each segment are counted. The
Manhattan distance of two such count vectors never exceeds the number of bits
that differ. The segments form six groups; vectors at a distance of three or
less agree in at least three of them, so each fingerprint is entered in a grid
cell for every choice of three groups and only meets others of the same cell.
Within a cell, the range of total counts narrows the candidates and the exact
number of differing bits decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from choicelab.llm.components import connected_components
from choicelab.session import fresh_dir, write_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_GROUP_SEGMENTS = [6, 6, 5, 5, 5, 5]


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """SimHash of the whole text; zero without words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - size + 1)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(words[k:k + size]), SEED) for k in range(n)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for k in range(0, n, 4096):
        ones += np.unpackbits(hashes[k:k + 4096].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text column as a signed 64-bit number."""
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, size) for t in texts], np.uint64).view(np.int64))

    return prints(text)


def _cells(value: Column) -> Column:
    """Grid cells of a fingerprint: a choice of segment groups and the counts in them."""
    low = F.lit(0x5555555555555555)
    a, b = value.bitwiseAND(low), F.shiftrightunsigned(value, 1).bitwiseAND(low)
    counts = a.bitwiseXOR(b).bitwiseOR(F.shiftleft(a.bitwiseAND(b), 1))  # two bits a segment
    masks, at = [], 0
    for n in _GROUP_SEGMENTS:
        masks.append(((1 << 2 * n) - 1) << at)
        at += 2 * n
    keys = [sum(c) for c in combinations(masks, 3)]
    signed = [k - (1 << 64) if k >> 63 else k for k in keys]
    return F.array(*[F.struct(F.lit(k).alias("choice"), counts.bitwiseAND(F.lit(m)).alias("counts"))
                     for k, m in enumerate(signed)])


def link_cell(values: np.ndarray, most: int = MAX_BITS) -> list[tuple[int, int]]:
    """Join fingerprints of one cell: (member, first member) for each linked set.

    Members leave the list as soon as they are reached, so a dense set costs
    little more than its size and yields one row per member, not all pairs.
    """
    values = np.unique(values)
    rest = values[np.argsort(np.bitwise_count(values), kind="stable")]
    total = np.bitwise_count(rest).astype(np.int16)
    out = []
    while len(rest) > 1:
        root, front = rest[0], [rest[0]]
        rest, total = rest[1:], total[1:]
        while front and len(rest):
            value = front.pop()
            n = int(np.bitwise_count(value))
            a, b = np.searchsorted(total, (n - most, n + most + 1))
            near = np.flatnonzero(np.bitwise_count(rest[a:b] ^ value) <= most) + a
            if len(near):
                front.extend(rest[near])
                out.extend((v, root) for v in rest[near])
                rest, total = np.delete(rest, near), np.delete(total, near)
    return out


def _link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links within the cells of sorted rows; a cell may go on in the next batch."""
    def links(cells: list[np.ndarray]) -> pd.DataFrame:
        found = np.array([e for c in cells for e in link_cell(c)], np.uint64).reshape(-1, 2).view(np.int64)
        return pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})

    held, held_key = [], None
    for batch in batches:
        if batch.empty:
            continue
        value = batch["value"].to_numpy(np.int64).view(np.uint64)
        choice, counts = batch["choice"].to_numpy(), batch["counts"].to_numpy()
        cuts = np.flatnonzero((choice[1:] != choice[:-1]) | (counts[1:] != counts[:-1])) + 1
        edges = np.concatenate(([0], cuts, [len(value)]))
        ready = []
        for a, b in zip(edges[:-1][np.diff(edges) > 1], edges[1:][np.diff(edges) > 1], strict=True):
            if 0 < a and b < len(value):
                ready.append(value[a:b])
        # The first and the last cell of a batch may be parts of larger ones.
        first, last = (0, int(edges[1])), (int(edges[-2]), len(value))
        for a, b in ([first, last] if first != last else [first]):
            key = (choice[a], counts[a])
            if key != held_key:
                ready += [np.concatenate(held)] if held else []
                held, held_key = [], key
            held.append(value[a:b])
        yield links(ready)
    if held:
        yield links([np.concatenate(held)])


def _linked(prints: DataFrame) -> DataFrame:
    """Each fingerprint in ``value`` with its smallest id as ``first`` and the ``root`` of its group."""
    distinct = prints.groupBy("value").agg(F.min("id").alias("first"))
    cells = (distinct.select("value", F.explode(_cells(F.col("value"))).alias("cell"))
             .select("cell.choice", "cell.counts", "value"))
    links = (cells.repartition("choice", "counts").sortWithinPartitions("choice", "counts")
             .mapInPandas(_link, "a long, b long").distinct())
    roots = connected_components(links)
    named = distinct.join(roots, distinct["value"] == roots["node"], "left").select(
        "value", "first", F.coalesce("root", "value").alias("root"))
    return write_table(named, fresh_dir(prints.sparkSession, "simhash"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    size: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint and group of every document.

    Returns one row per input row: the id column, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest id that links lead
    to, its own included. Null texts and texts without words have fingerprint
    zero and are linked like any other. A null id is never a component id unless
    the whole group has none. Repeated rows are returned each. Other columns
    are ignored. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    prints = write_table(docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), size).alias("value")),
                         fresh_dir(spark, "simhash"))
    named = _linked(prints)
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = named.join(smallest, "root").select("value", "component_id")
    return prints.join(groups, "value").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only one row of every group of near-duplicates.

    It is the one with the smallest id, then the smallest hash of its text; a
    null id comes last. Of rows equal in id and text one stays.
    """
    spark = docs.sparkSession
    text_hash = F.xxhash64(text_col)
    prints = write_table(docs.select(F.col(id_col).alias("id"), text_hash.alias("hash"),
                                     fingerprints(F.col(text_col), SHINGLE_WORDS).alias("value")),
                         fresh_dir(spark, "simhash"))
    best = prints.join(_linked(prints).select("value", "root"), "value").groupBy("root").agg(
        F.min(F.struct(F.col("id").isNull().alias("last"), "id", "hash")).alias("best"))
    kept = best.select(F.struct("best.id", "best.hash").alias("kept"))
    rows = docs.select(F.struct(*docs.columns).alias("row"),
                       F.struct(F.col(id_col).alias("id"), text_hash.alias("hash")).alias("own"))
    return rows.join(kept, rows["own"] == kept["kept"], "left_semi").dropDuplicates(["own"]).select("row.*")
