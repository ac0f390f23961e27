"""Compress embedding vectors to short codes by product quantisation.

A vector is cut into equal parts. Every part position has a codebook of a few
entries, learned by Lloyd's rounds, and a part is stored as the number of its
nearest entry. All arithmetic is on integers, so results do not depend on the
order of rows or on how they are spread over the cluster.

Each entry has owners: the tasks that hold its members, split by a salt so that
an entry with very many members has several. All parts are dealt to their
owners once. In a round the owners add up their members by the entry that is
nearest now, and only parts that change their entry move to other owners, in the
shuffle that ends the round. Members are stored as tables that are never
rewritten: an owner sees from the codebooks of earlier rounds which of its parts
have left, so a lost executor costs no more than the work of its tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from choicelab.session import fresh_dir, write_table

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
# An owner holds about so many parts.
MEMBERS = 200_000
# Larger components could overflow the sums of squares.
LARGEST = 2 ** 28

_SCHEMA = "position int, entry int, salt int, since int, part array<long>, totals array<long>"
_ARROW = pa.schema([("position", pa.int32()), ("entry", pa.int32()), ("salt", pa.int32()), ("since", pa.int32()),
                    ("part", pa.list_(pa.int64())), ("totals", pa.list_(pa.int64()))])


def usable(vector: str) -> Column:
    """True for vectors without missing, infinite or undefined components."""
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.col(vector).isNotNull() & ~F.coalesce(bad, F.lit(True))


def whole_numbers(vectors: pa.Array | pd.Series, parts: int = PARTS) -> np.ndarray:
    """Vectors as integers, by row, part position and place in the part."""
    rows = np.stack(vectors.to_numpy(zero_copy_only=False) if isinstance(vectors, pa.Array) else vectors.to_numpy())
    rows = np.floor(rows.astype(np.float64) * SCALE)
    if rows.shape[1] % parts or not rows.shape[1]:
        raise ValueError(f"vectors of length {rows.shape[1]} cannot be cut into {parts} equal parts")
    if np.abs(rows).max(initial=0) >= LARGEST:
        raise ValueError(f"components must be smaller than {LARGEST // SCALE}")
    return rows.astype(np.int64).reshape(len(rows), parts, -1)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry, the lowest on a tie, and its squared distance."""
    best, found = np.full(len(parts), np.iinfo(np.int64).max), np.zeros(len(parts), np.int64)
    for k, entry in enumerate(entries):
        gap = parts - entry
        distance = np.einsum("nw,nw->n", gap, gap)
        closer = distance < best
        best[closer], found[closer] = distance[closer], k
    return found, best


class _Totals:
    """Counts and sums of parts by position and entry."""

    def __init__(self, books: np.ndarray):
        self.sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)

    def add(self, position: int, entry: np.ndarray, parts: np.ndarray) -> None:
        for k in np.unique(entry):
            members = parts[entry == k]
            self.sums[position, k] += np.append(len(members), members.sum(axis=0))

    def as_batch(self) -> pa.RecordBatch:
        none = pa.nulls(1, pa.int32())
        return pa.record_batch([none, none, none, none, pa.nulls(1, _ARROW.field("part").type),
                                pa.array([self.sums.ravel()], pa.list_(pa.int64()))], schema=_ARROW)


def _moved(position: np.ndarray, entry: np.ndarray, since: int, parts: np.ndarray, salts: int) -> pa.RecordBatch:
    """Parts on their way to the owners of their new entry."""
    n, width = parts.shape
    part = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * width, pa.int32()), pa.array(parts.ravel()))
    return pa.record_batch([pa.array(a.astype(np.int32)) for a in (position, entry, np.arange(n) % salts, np.full(n, since))]
                           + [part, pa.nulls(n, pa.list_(pa.int64()))], schema=_ARROW)


def _first_deal(vectors: DataFrame, books: np.ndarray, salts: int) -> DataFrame:
    """All parts with their first entry, and the totals of every task."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = _Totals(books)
        for batch in batches:
            if batch.num_rows:
                whole = whole_numbers(batch.column(0), len(books))
                for position, entries in enumerate(books):
                    parts = np.ascontiguousarray(whole[:, position])
                    entry, _ = nearest(parts, entries)
                    totals.add(position, entry, parts)
                    yield _moved(np.full(len(parts), position), entry, 0, parts, salts)
        yield totals.as_batch()

    return vectors.mapInArrow(deal, _SCHEMA)


def _next_deal(members: DataFrame, history: list[np.ndarray], salts: int) -> DataFrame:
    """The parts that change their entry under the newest codebooks, and the totals of every task."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = _Totals(history[-1])
        for batch in batches:
            if not batch.num_rows:
                continue
            at, owner, since = (batch.column(i).to_numpy() for i in (0, 1, 2))
            parts = batch.column(3).flatten().to_numpy().reshape(batch.num_rows, -1)
            for position in np.unique(at):
                mine = np.flatnonzero(at == position)
                for round_, books in enumerate(history[1:-1], 1):  # whoever left earlier lives on elsewhere
                    entry, _ = nearest(parts[mine], books[position])
                    mine = mine[(entry == owner[mine]) | (since[mine] >= round_)]
                entry, _ = nearest(parts[mine], history[-1][position])
                totals.add(position, entry, parts[mine])
                left = entry != owner[mine]
                if left.any():
                    yield _moved(at[mine][left], entry[left], len(history) - 1, parts[mine][left], salts)
        yield totals.as_batch()

    return members.select("position", "entry", "since", "part").mapInArrow(deal, _SCHEMA)


def _means(dealt: DataFrame, books: np.ndarray) -> np.ndarray:
    """New codebooks from the tasks' totals; an entry without members stays as it is."""
    rows = (dealt.where(F.col("totals").isNotNull()).select(F.posexplode("totals").alias("at", "n"))
            .groupBy("at").agg(F.sum("n").alias("n")).collect())
    sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
    sums.ravel()[[r["at"] for r in rows]] = [r["n"] for r in rows]
    count = sums[:, :, :1]
    return np.where(count > 0, sums[:, :, 1:] // np.maximum(count, 1), books)


def fit_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS,
                  entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray | None:
    """Codebooks by part position, entry and place in the part; None without usable vectors.

    They start as the parts of the vectors with the smallest ids, repeated ids
    in the order of their vectors. With fewer vectors than ``entries``, there
    are fewer entries.
    """
    spark = vectors.sparkSession
    kept = vectors.where(usable(vector_col)).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    first = kept.orderBy("id", "vector").limit(entries).toPandas()
    if first.empty:
        return None
    books = np.ascontiguousarray(whole_numbers(first["vector"], parts).transpose(1, 0, 2))
    salts = 1 + kept.count() * parts // (parts * entries * MEMBERS)
    history, members = [books], None
    for _ in range(rounds):
        dealt = _first_deal(kept.select("vector"), books, salts) if members is None else _next_deal(members, history, salts)
        dealt = write_table(dealt.repartition("position", "entry", "salt"), fresh_dir(spark, "vector_parts"))
        arrived = dealt.where(F.col("part").isNotNull())
        members = arrived if members is None else members.unionAll(arrived)
        books = _means(dealt, books)
        history.append(books)
    return books


def encode(vectors: DataFrame, books: np.ndarray, vector_col: str = "embedding") -> DataFrame:
    """Add ``code``, two hex digits per part, and ``error``, the squared distance to what the code stands for.

    Vectors must be usable; existing columns of these names are replaced.
    """
    @F.pandas_udf("code string, error long")
    def codes(column: pd.Series) -> pd.DataFrame:
        if column.empty:
            return pd.DataFrame({"code": [], "error": []}).astype({"code": str, "error": np.int64})
        whole = whole_numbers(column, len(books))
        found = [nearest(np.ascontiguousarray(whole[:, p]), entries) for p, entries in enumerate(books)]
        text = np.stack([f[0] for f in found], axis=1).astype(np.uint8)
        return pd.DataFrame({"code": [row.tobytes().hex() for row in text], "error": sum(f[1] for f in found)})

    kept = [c for c in vectors.columns if c not in ("code", "error")]
    return vectors.select(*kept, codes(vector_col).alias("_c")).select(*kept, "_c.code", "_c.error")


def compression_report(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                       label_col: str = "label") -> DataFrame:
    """Code and error of every usable vector, with the total error of its label and a digest of the codebooks.

    Rows whose vector is null or holds a null, infinite or undefined component
    are left out. Repeated rows are coded each; null labels count as one label.
    Vectors that cannot be cut into equal parts are an error.
    """
    spark = vectors.sparkSession
    books = fit_codebooks(vectors, id_col, vector_col)
    rows = vectors.where(usable(vector_col)).select(F.col(id_col), F.col(label_col).alias("_label"),
                                                    F.col(vector_col).alias("_vector"))
    if books is None:
        return rows.select(id_col, F.lit("").alias("code"), F.lit(0).cast("long").alias("error"),
                           F.lit(0).cast("long").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = write_table(encode(rows, books, "_vector").drop("_vector"), fresh_dir(spark, "vector_codes"))
    labels = write_table(coded.groupBy(F.col("_label").alias("_of")).agg(F.sum("error").alias("label_error")),
                         fresh_dir(spark, "vector_code_errors"))
    return coded.join(labels, F.col("_label").eqNullSafe(F.col("_of")), "left").select(
        id_col, "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
