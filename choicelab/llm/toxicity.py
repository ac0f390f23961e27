"""Toxicity scores from a sparse logistic regression.

Features are hashed words, their stems, word pairs and pairs with one word
skipped, each counted once per text. Stems, the first letters of a word, carry
what is learned over to endings that no labelled text has. The weights are learned by FTRL-proximal: every
coordinate has its own learning rate, and the L1 penalty leaves most weights at
zero, so that the model stays small enough to broadcast whatever the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A fixed number of slots bounds the model: at most this many weights.
BITS = 20
# Learn from this many labelled texts at most, those with the smallest hash of their id.
SAMPLE_ROWS = 16_000
EPOCHS = 2
ALPHA, BETA, L1, L2 = 0.3, 1.0, 6.0, 1.0
THRESHOLD = 0.3
STEM = 4

_WORD = re.compile(r"[^\W\d_]+")
_MIX = [np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


class _Hashes(dict):
    """Hash of each word or stem, kept for the words seen last; few enough to leave tasks their memory."""

    def __missing__(self, word: str) -> int:
        if len(self) > 100_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


_HASHES, _STEMS = _Hashes(), _Hashes()


def features(text: str | None) -> np.ndarray:
    """Slots of all features of a text; 0 is always among them and serves as the intercept."""
    words = _WORD.findall((text or "").lower())
    h = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    stems = np.fromiter([_STEMS[w[:STEM]] for w in words], np.uint64, len(words))
    parts = [h * _MIX[0], (stems + _MIX[1]) * _MIX[2],
             h[:-1] * _MIX[1] + h[1:] * _MIX[2], h[:-2] * _MIX[2] + h[2:] * _MIX[1]]
    slots = np.concatenate(parts) >> np.uint64(64 - BITS)
    return np.append(slots, np.uint64(0)).astype(np.int32)


def learn(texts: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS) -> np.ndarray:
    """FTRL-proximal over the texts in the given order; returns the dense weights."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(slots):
        zs = z[slots]
        w = -(zs - np.sign(zs) * L1) / ((BETA + np.sqrt(n[slots])) / ALPHA + L2)
        return np.where(np.abs(zs) <= L1, 0.0, w)

    for _ in range(epochs):
        for slots, label in zip(texts, labels, strict=True):
            w = weights(slots)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            rate = (np.sqrt(n[slots] + g * g) - np.sqrt(n[slots])) / ALPHA
            z[slots] += g - rate * w
            n[slots] += g * g
    return weights(np.arange(1 << BITS)).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", most: int = SAMPLE_ROWS) -> np.ndarray:
    """Fit the weights on at most ``most`` labelled texts.

    Rows without an id or a label are left out; a null text has no words. With
    no usable row, every score is one half. The texts are turned into feature
    slots where they lie and one task learns from the bounded sample.
    """
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
              .dropna().dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(most))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), "id")

    @F.pandas_udf("array<int>")
    def slots(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(features(t)) for t in texts])

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [(k, s, y) for b in batches for k, s, y in zip(b["place"], b["slots"], b["label"])]
        rows.sort(key=lambda r: r[0])
        w = learn([r[1] for r in rows], np.array([r[2] for r in rows]))
        kept = np.flatnonzero(w)
        yield pd.DataFrame({"slot": kept, "weight": w[kept]})

    ready = rows.select(F.xxhash64("id", "text").alias("place"), "label", slots("text").alias("slots"))
    fitted = ready.repartition(1)
    w = np.zeros(1 << BITS, np.float32)
    for slot, weight in fitted.mapInPandas(fit, "slot int, weight float").collect():
        w[slot] = weight
    return w


def scorer(docs: DataFrame, weights: np.ndarray):
    """A function from a text column to its score between 0 and 1."""
    kept = np.flatnonzero(weights)
    held = docs.sparkSession.sparkContext.broadcast((kept, weights[kept]))
    dense: list[np.ndarray] = []

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not dense:
            dense.append(np.zeros(1 << BITS, np.float32))
            dense[0][held.value[0]] = held.value[1]
        w, out = dense[0], np.empty(len(texts))
        for k, text in enumerate(texts):
            slots = features(text)
            out[k] = w[np.unique(slots[w[slots] != 0])].sum(dtype=np.float64)
        return pd.Series(1 / (1 + np.exp(-np.clip(out, -30, 30))))

    return score


def held_out(doc_id: Column) -> Column:
    """Rows set aside for measuring: CRC-32 of the id as text leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_report(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Score every text by a model that never saw the held-out rows.

    Returns the id, ``held_out``, ``score`` and ``predicted`` for each row.
    """
    weights = train(docs, labels.filter(~held_out(F.col(id_col))), id_col, text_col)
    scored = docs.select(F.col(id_col), scorer(docs, weights)(F.col(text_col)).alias("score"))
    return scored.select(F.col(id_col), held_out(F.col(id_col)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """``docs`` without the texts that the model rejects."""
    weights = train(docs, labels.filter(~held_out(F.col(id_col))), id_col, text_col)
    return docs.filter(scorer(docs, weights)(F.col(text_col)) < THRESHOLD)
