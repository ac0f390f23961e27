"""Quality scores from attention over the passages of a text.

Labels belong to whole documents, but a text is often spoilt in one place only.
Every text is therefore cut into passages, and each passage becomes a small
vector: how often which kinds of characters follow each other, and how much of
the passage is new. A gated attention, learned from the document labels alone,
weighs the passages; the weighted mean of their vectors gives the score.

The features know kinds of characters and no words, so they hold for languages
and subjects that no labelled text has.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Code points in a passage.
PASSAGE = 512
# Learn from this many labelled texts at most, those with the smallest hash of their id ...
SAMPLE_ROWS = 16_000
# ... and only from texts of up to so many code points. Scores always cover whole texts.
SAMPLE_LENGTH = 200_000
EPOCHS = 12
HIDDEN, GATES = 24, 12
RATE, DECAY = 0.004, 1e-4
THRESHOLD = 0.3

# Long texts are encoded in pieces of so many passages.
PIECE = 2048
_KINDS = 14
_PAIRS = _KINDS * _KINDS
_BUCKETS = 1024
FEATURES = _PAIRS + 2


def _kind(char: str) -> int:
    """Kind of a character: white space, letters by case, digits, and groups of signs."""
    special = {"\n": 1, " ": 0, ".": 7, ",": 8, "!": 9, "?": 9, "|": 10, "-": 11, "'": 11, '"': 11}
    if char in special:
        return special[char]
    category = unicodedata.category(char)
    return {"Z": 0, "C": 2, "N": 5, "P": 12, "S": 13}.get(category[0], 3 if category == "Lu" else 4 if char < "\x80" else 6)


class _Kinds:
    """Kinds of all code points below 65,536, looked up once per worker; later ones count as signs."""

    table: np.ndarray | None = None

    @classmethod
    def of(cls, points: np.ndarray) -> np.ndarray:
        if cls.table is None:
            cls.table = np.array([_kind(chr(i)) for i in range(2 ** 16)] + [13], np.int64)
        return cls.table[np.minimum(points, 2 ** 16)]


def passages(text: str | None) -> Iterator[np.ndarray]:
    """Features of all passages of a text, in pieces; an empty text has one passage of nothing.

    A feature is the share of a pair of kinds among all pairs of neighbours,
    as a square root, so that rare signs count. The last two are the share of
    different groups of four characters and the length of the passage.
    """
    text = text or ""
    for start in range(0, max(len(text), 1), PASSAGE * PIECE):
        raw = text[start:start + PASSAGE * PIECE].encode("utf-32-le", "surrogatepass")
        points = np.frombuffer(raw, np.uint32).astype(np.int64)
        n = max(1, -(-len(points) // PASSAGE))
        own = np.arange(len(points)) // PASSAGE
        kinds = _Kinds.of(points)
        pairs = np.bincount(own[1:] * _PAIRS + kinds[:-1] * _KINDS + kinds[1:], minlength=n * _PAIRS)
        out = np.zeros((n, FEATURES), np.float32)
        length = np.bincount(own, minlength=n)
        out[:, :_PAIRS] = np.sqrt(pairs.reshape(n, _PAIRS) / np.maximum(length, 1)[:, None])
        if len(points) > 3:
            groups = (points[:-3] * 31 ** 3 + points[1:-2] * 31 ** 2 + points[2:-1] * 31 + points[3:]) % 1_000_003 % _BUCKETS
            seen = np.zeros(n * _BUCKETS, bool)
            seen[own[:-3] * _BUCKETS + groups] = True
            out[:, -2] = seen.reshape(n, _BUCKETS).sum(axis=1) / np.maximum(length, 1)
        out[:, -1] = length / PASSAGE
        yield out


# ---------------------------------------------------------------- the model

def _start(rng: np.random.Generator) -> dict[str, np.ndarray]:
    draw = lambda *shape: rng.normal(size=shape) / np.sqrt(shape[0])
    return {"encode": draw(FEATURES, HIDDEN), "encode0": np.zeros(HIDDEN), "look": draw(HIDDEN, GATES),
            "gate": draw(HIDDEN, GATES), "weigh": draw(GATES), "out": draw(HIDDEN), "out0": np.zeros(1)}


def _forward(p: dict, x: np.ndarray, starts: np.ndarray) -> tuple:
    """Log-odds of every text; its passages begin at ``starts``. The rest is for the gradient."""
    sizes = np.diff(np.append(starts, len(x)))
    h = np.tanh(x @ p["encode"] + p["encode0"])
    look, gate = np.tanh(h @ p["look"]), 1 / (1 + np.exp(-h @ p["gate"]))
    s = (look * gate) @ p["weigh"]
    e = np.exp(s - np.repeat(np.maximum.reduceat(s, starts), sizes))
    a = e / np.repeat(np.add.reduceat(e, starts), sizes)
    z = np.add.reduceat(a[:, None] * h, starts)
    return z @ p["out"] + p["out0"], (sizes, h, look, gate, a, z)


def _gradient(p: dict, x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean log-loss."""
    odds, (sizes, h, look, gate, a, z) = _forward(p, x, starts)
    d = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels) / len(labels)
    dz = np.repeat(d[:, None] * p["out"], sizes, axis=0)
    da = (h * dz).sum(axis=1)
    ds = a * (da - np.repeat(np.add.reduceat(a * da, starts), sizes))
    dg = ds[:, None] * p["weigh"]
    dlook, dgate = dg * gate * (1 - look ** 2), dg * look * gate * (1 - gate)
    dh = a[:, None] * dz + dlook @ p["look"].T + dgate @ p["gate"].T
    dx = dh * (1 - h ** 2)
    return {"encode": x.T @ dx, "encode0": dx.sum(axis=0), "look": h.T @ dlook, "gate": h.T @ dgate,
            "weigh": (look * gate).T @ ds, "out": z.T @ d, "out0": d.sum(keepdims=True)}


def learn(texts: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS, batch: int = 64) -> dict[str, np.ndarray]:
    """Fit the attention model to texts, each given by the features of its passages, with Adam steps."""
    rng = np.random.default_rng(0)
    p = _start(rng)
    if not texts:
        return p | {"centre": np.zeros(FEATURES), "spread": np.ones(FEATURES), "out": np.zeros(HIDDEN)}
    whole = np.concatenate(texts)
    centre, spread = whole.mean(axis=0), whole.std(axis=0) + 0.02
    texts = [(t - centre) / spread for t in texts]
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    step, steps = 0, max(1, epochs * -(-len(texts) // batch))
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen, step = order[at:at + batch], step + 1
            parts = [texts[i] for i in chosen]
            starts = np.cumsum([0] + [len(t) for t in parts[:-1]])
            g = _gradient(p, np.concatenate(parts), starts, labels[chosen])
            rate = RATE * (1 - (step - 1) / steps)
            for k, v in g.items():
                first[k] = 0.9 * first[k] + 0.1 * v
                second[k] = 0.999 * second[k] + 0.001 * v * v
                move = first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
                p[k] = p[k] - rate * (move + DECAY * p[k])
    return p | {"centre": centre, "spread": spread}


def score_text(p: dict[str, np.ndarray], text: str | None) -> float:
    """Score between 0 and 1; passages are encoded piece by piece and weighed together."""
    top, total, z = -np.inf, 0.0, np.zeros(HIDDEN)
    for x in passages(text):
        h = np.tanh(((x - p["centre"]) / p["spread"]) @ p["encode"] + p["encode0"])
        s = (np.tanh(h @ p["look"]) / (1 + np.exp(-h @ p["gate"]))) @ p["weigh"]
        peak = max(top, s.max())
        e, old = np.exp(s - peak), np.exp(top - peak)
        total, z, top = total * old + e.sum(), z * old + e @ h, peak
    return float(1 / (1 + np.exp(-np.clip(z / total @ p["out"] + p["out0"][0], -30, 30))))


# ---------------------------------------------------------------- on Spark

def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", most: int = SAMPLE_ROWS) -> dict[str, np.ndarray]:
    """Fit the model on at most ``most`` labelled texts.

    Rows without an id or a label are left out; of several labels for one id,
    the lowest counts. Passages are encoded where the texts lie, and one task
    learns from the bounded sample. Without any usable row, every score is one half.
    """
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
              .groupBy("id").agg(F.min("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(most))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .where(F.coalesce(F.length("text"), F.lit(0)) <= SAMPLE_LENGTH).join(F.broadcast(chosen), "id"))

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return pd.Series([np.concatenate(list(passages(t))).astype(np.float16).tobytes() for t in texts])

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = sorted((k, x, y) for b in batches for k, x, y in zip(b["place"], b["x"], b["label"], strict=True))
        # A table can hold more rows than labels: repeated ids must not break the bound.
        rows = rows[:most]
        texts = [np.frombuffer(x, np.float16).reshape(-1, FEATURES).astype(np.float32) for _, x, _ in rows]
        p = learn(texts, np.array([y for *_, y in rows]))
        yield pd.DataFrame({"name": list(p), "value": [v.astype(np.float64).tobytes() for v in p.values()]})

    ready = rows.select(F.xxhash64("id", "text").alias("place"), "label", encoded("text").alias("x"))
    shapes = {k: v.shape for k, v in _start(np.random.default_rng(0)).items()}
    fitted = {r["name"]: np.frombuffer(r["value"]) for r in
              ready.repartition(1).mapInPandas(fit, "name string, value binary").collect()}
    return {k: v.reshape(shapes.get(k, v.shape)) for k, v in fitted.items()}


def scorer(model: dict[str, np.ndarray]):
    """A function from a text column to its score between 0 and 1."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([score_text(model, t) for t in texts], dtype=float)

    return score


def held_out(doc_id: Column) -> Column:
    """Rows set aside for measuring: CRC-32 of the id as text is divisible by 5."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_report(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a model that never saw the held-out rows.

    Returns the id, ``held_out``, ``score`` and ``predicted`` for each row,
    repeated rows included. Null and empty texts get the score of an empty
    passage. Other columns of ``docs`` play no part.
    """
    model = train(docs, labels.where(~held_out(F.col(id_col))), id_col, text_col)
    scored = docs.select(F.col(id_col), scorer(model)(F.col(text_col)).alias("score"))
    return scored.select(F.col(id_col), held_out(F.col(id_col)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
