"""Nested logit: first a nest of alternatives, then one alternative in it.

    S_B = sum over the alternatives k of nest B of exp(u q_k)
    P(B | place) = exp(d miles_B + t ln S_B) / sum over nests C of exp(d miles_C + t ln S_C)
    P(j | B) = exp(u q_j) / S_B

With t = 1 this is the conditional logit on quality and distance. The
likelihood depends on the choosers only through counts per place and nest and
per alternative, so the choosers are counted once. It can have several maxima
in u, but for a given u there is one best (d, t). The fit therefore looks at a
range of u at once, each with its best (d, t), and climbs from the highest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from choicelab.operators.newton import Maximum, Terms, maximise, uphill

# Values of u that are looked at side by side.
GRID = 41


class _Inside:
    """Choice within nests; it depends on one number per alternative, so the driver computes it."""

    def __init__(self, alternatives: pd.DataFrame, nests: list[str]):
        self.nest = alternatives["nest"].map({b: i for i, b in enumerate(nests)}).to_numpy(int)
        self.n, self.size = alternatives["n"].to_numpy(float), len(nests)
        q = alternatives["quality"].to_numpy(float)
        # A common shift of all qualities moves every ln S alike and changes no probability.
        self.unit = float(q.std()) or 1.0
        self.q = (q - q.mean()) / self.unit

    def sums(self, u: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """ln S of every nest and its first two derivatives by u."""
        v = u * self.q
        top = np.full(self.size, -np.inf)
        np.maximum.at(top, self.nest, v)
        e = np.exp(v - top[self.nest])
        s = np.bincount(self.nest, e, self.size)
        mean = np.bincount(self.nest, e * self.q, self.size) / s
        square = np.bincount(self.nest, e * (self.q - mean[self.nest]) ** 2, self.size) / s
        return top + np.log(s), mean, square

    def terms(self, u: float) -> tuple[float, float, float]:
        log_s, mean, square = (a[self.nest] for a in self.sums(u))
        return (float(self.n @ (u * self.q - log_s)), float(self.n @ (self.q - mean)), -float(self.n @ square))

    def range(self, least: float) -> np.ndarray:
        """Every u at which choices within nests alone are not yet less likely than ``least``."""
        ends = []
        for side in (-1.0, 1.0):
            far = side
            while self.terms(far)[0] > least and abs(far) < 2 ** 10:
                far *= 2
            ends.append(far)
        return np.linspace(*ends, GRID)


def _place_terms(miles: np.ndarray, n: np.ndarray, point: np.ndarray, sums: tuple) -> np.ndarray:
    """Choice between nests: value, gradient and second derivatives by (u, d, t), summed over places."""
    log_s, first, second = sums
    _, d, t = point
    v = d * miles + t * log_s
    v -= v.max(axis=1, keepdims=True)
    e = np.exp(v)
    total = e.sum(axis=1, keepdims=True)
    p, choosers = e / total, n.sum(axis=1, keepdims=True)
    gap = n - choosers * p
    by = np.stack([np.broadcast_to(t * first, p.shape), miles, np.broadcast_to(log_s, p.shape)])
    around = by - np.einsum("ib,aib->ai", p, by)[:, :, None]
    curve = -np.einsum("ib,aib,cib->ac", choosers * p, around, around)
    curve[0, 0] += t * (gap @ second).sum()
    curve[0, 2] += (gap @ first).sum()
    curve[2, 0] = curve[0, 2]
    return np.concatenate([[(n * (v - np.log(total))).sum()], np.einsum("ib,aib->a", gap, by), curve.ravel()])


def fit_nested(counts: DataFrame, sets: DataFrame, place: str = "home_district", tol: float = 1e-9) -> Maximum:
    """Fit (u, d, t) from choosers counted by place and alternative.

    ``counts`` has ``place``, ``nest``, ``alt``, ``quality`` and ``n``; ``sets``
    has ``place``, ``nest`` and ``miles`` for every place and nest. Only sums per
    alternative reach the driver, and a few numbers per step and task.
    """
    alternatives = counts.groupBy("nest", "alt", "quality").agg(F.sum("n").alias("n")).orderBy("alt").toPandas()
    nests = sorted(set(alternatives["nest"]))
    inside = _Inside(alternatives, nests)
    chosen = counts.groupBy(place, "nest").agg(F.sum("n").alias("n"))
    per_nest = F.array_sort(F.collect_list(F.struct("nest", "miles", F.coalesce("n", F.lit(0)).alias("n"))))
    rows = (sets.join(chosen, [place, "nest"], "left").groupBy(place).agg(per_nest.alias("nests"))
            .select("nests.miles", "nests.n").persist())
    unit = rows.select(F.explode("miles").alias("m")).agg(F.stddev_pop("m")).first()[0] or 1.0

    def all_terms(points: list[np.ndarray]) -> list[Terms]:
        """Terms at many points from one pass over the places."""
        sums = [inside.sums(p[0]) for p in points]

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                if len(b):
                    miles, n = np.stack(b["miles"].to_numpy()) / unit, np.stack(b["n"].to_numpy()).astype(float)
                    yield pd.DataFrame({"t": [np.stack([_place_terms(miles, n, p, s)
                                                        for p, s in zip(points, sums, strict=True)]).tobytes()]})

        parts = [np.frombuffer(r["t"]).reshape(len(points), 13) for r in rows.mapInPandas(add, "t binary").collect()]
        total, out = np.sum(parts, axis=0), []
        for point, t in zip(points, total, strict=True):
            value, slope, bend = inside.terms(point[0])
            curve = t[4:].reshape(3, 3).copy()
            curve[0, 0] += bend
            out.append(Terms(float(t[0] + value), t[1:4] + np.array([slope, 0, 0]), -curve))
        return out

    def best_of_range() -> np.ndarray:
        """The highest of many u, each with its best d and t."""
        least = all_terms([np.zeros(3)])[0].value
        points = [np.array([u, 0.0, 0.0]) for u in inside.range(least)]
        now, share = all_terms(points), np.ones(GRID)
        for _ in range(50):
            steps = [np.linalg.pinv(t.information[1:, 1:], rcond=1e-12) @ t.gradient[1:] for t in now]
            if max(t.gradient[1:] @ s for t, s in zip(now, steps, strict=True)) < 1e-6 * abs(least):
                break
            tried = [p + np.append(0.0, c * s) for p, c, s in zip(points, share, steps, strict=True)]
            for i, t in enumerate(all_terms(tried)):
                if t.value >= now[i].value:
                    points[i], now[i], share[i] = tried[i], t, 1.0
                else:  # the step went too far
                    share[i] /= 4
        return points[int(np.argmax([t.value for t in now]))]

    def terms(point: np.ndarray) -> Terms:
        t = all_terms([point])[0]
        return t._replace(information=uphill(t.information))

    best = maximise(terms, best_of_range(), lambda t: np.max(np.abs(t.gradient)) <= tol * abs(t.value))
    rows.unpersist()
    scale = np.array([inside.unit, unit, 1.0])
    true = all_terms([best.point])[0]
    return best._replace(point=best.point / scale, terms=Terms(
        true.value, true.gradient * scale, true.information * np.outer(scale, scale)))
