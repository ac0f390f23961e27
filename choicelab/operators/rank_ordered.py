"""Rank-ordered logit: how attributes drive choice, learned from whole ranked lists.

Each listed alternative counts as a choice from all alternatives that were not
listed before it:

    P(list) = product over k of exp(V_k) / (sum of exp(V) over the alternatives not listed earlier)

Students who face the same set share its sums, so a step computes these once
per set and then needs only the listed alternatives of each student. The full
choice sets are never spread out over students. The best alternatives of a set
are kept apart from the sum of all others: taking what is listed out of one
total would lose the small terms that remain.

``fit_latent_classes`` lets two hidden classes of students weigh the attributes
differently, each student belonging to a class with some probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from choicelab.operators.newton import Maximum, Terms, maximise, uphill
from choicelab.sources.tables import N_SLOTS


class _Lists(NamedTuple):
    """A batch of students: their listed alternatives and what their choice set adds up to."""

    x: np.ndarray
    """Attributes by student, place in the list and attribute; zero where nothing is listed."""
    listed: np.ndarray
    sums: np.ndarray
    """What ``_set_sums`` gives, by student."""


def _set_sums(counts: np.ndarray, x: np.ndarray, point: np.ndarray, apart: int) -> np.ndarray:
    """Counts and attributes of the ``apart`` best kinds of alternatives, then the sums over all others.

    The sums of exp(V), exp(V) x and exp(V) x x' are relative to the lowest
    utility among the best, which comes first.
    """
    u = x @ point
    order = np.argsort(-u, kind="stable")
    best, rest = order[:apart], order[apart:]
    e, missing = counts[rest] * np.exp(u[rest] - u[best[-1]]), apart - len(best)
    return np.concatenate([
        u[best[-1:]], np.pad(counts[best], (0, missing)), np.pad(x[best], ((0, missing), (0, 0))).ravel(),
        [e.sum()], e @ x[rest], ((x[rest] * e[:, None]).T @ x[rest]).ravel()])


def _list_terms(lists: _Lists, point: np.ndarray, apart: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-probability of each student's whole list, its gradient and its information matrix."""
    x, listed, sums = lists
    n, k = len(x), len(point)
    cut, counts, best, rest = np.split(sums, np.cumsum([1, apart, apart * k]), axis=1)
    best = best.reshape(n, apart, k)
    same = (x[:, :, None] == best[:, None]).all(axis=3) & listed[:, :, None] & (counts > 0)[:, None]
    u, u_best = x @ point, best @ point

    left = counts[:, None] - (np.cumsum(same, axis=1) - same)  # of each best kind, by place in the list
    top = np.where(left > 0, u_best[:, None], -np.inf).max(axis=2)
    top = np.where(listed, top, 0.0)
    e_best = left * np.exp(np.where(left > 0, u_best[:, None] - top[:, :, None], 0.0))

    e = np.where(listed & ~same.any(axis=2), np.exp(np.minimum(u - cut, 0.0)), 0.0)
    spent = [e, e[..., None] * x, e[..., None, None] * x[..., None] * x[..., None, :]]
    totals = np.split(rest, [1, 1 + k], axis=1)
    scale = np.exp(np.where(listed, cut - top, 0.0))
    others = [(t.reshape(n, 1, *s.shape[2:]) - (np.cumsum(s, axis=1) - s)) * scale.reshape(scale.shape + (1,) * (s.ndim - 2))
              for t, s in zip(totals, spent, strict=True)]

    total = np.where(listed, e_best.sum(axis=2) + np.maximum(others[0], 0.0), 1.0)
    mean = (np.einsum("nma,nak->nmk", e_best, best) + others[1]) / total[..., None]
    square = (np.einsum("nma,nak,naj->nmkj", e_best, best, best) + others[2]) / total[..., None, None]
    spread = square - mean[..., None] * mean[..., None, :]
    return (np.where(listed, u - top - np.log(total), 0.0).sum(axis=1),
            np.where(listed[..., None], x - mean, 0.0).sum(axis=1),
            np.where(listed[..., None, None], spread, 0.0).sum(axis=1))


class RankedLists:
    """Stored choice sets and ranked lists, ready to be added up at any coefficients.

    ``sets`` has a row per choice set ``by`` and alternative with its
    ``features``. ``lists`` has a row per student: the set they choose from and
    ``ranked``, an array of structs with the features of the alternatives they
    listed, best first and ``most`` at most. Both are read once per step, so
    they should be stored tables. Alternatives of one set with equal features
    are interchangeable.
    """

    def __init__(self, sets: DataFrame, lists: DataFrame, by: str, features: Sequence[str], most: int = N_SLOTS):
        self.by, self.features, self.most = by, list(features), most
        # One more than the places of a list: whatever is listed earlier, one of the best is left.
        self.apart = most + 1
        self.sets = (sets.groupBy(by, *features).agg(F.count(F.lit(1)).cast("double").alias("n"))
                     .groupBy(by).agg(F.collect_list(F.array("n", *[F.col(f).cast("double") for f in features]))
                                      .alias("kinds")))
        self.lists = lists.select(by, *[F.get("ranked", i)[f].cast("double").alias(f"{f}_{i}")
                                        for i in range(most) for f in features])

    def add_up(self, points: Sequence[np.ndarray], terms) -> np.ndarray | None:
        """Sum ``terms`` over all students; None without students.

        ``terms`` takes the list terms under each of the ``points`` and returns
        one row of numbers.
        """
        by, apart, k, most = self.by, self.apart, len(self.features), self.most
        columns = [f"{f}_{i}" for i in range(most) for f in self.features]

        def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                sums = []
                for kinds in b["kinds"]:
                    a = np.stack(kinds)
                    sums.append(np.concatenate([_set_sums(a[:, 0], a[:, 1:], p, apart) for p in points]))
                yield pd.DataFrame({by: b[by], "sums": sums})

        def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            result = 0.0
            for b in batches:
                if len(b):
                    x = b[columns].to_numpy(float).reshape(len(b), most, k)
                    listed = ~np.isnan(x[:, :, 0])
                    x, sums = np.where(listed[..., None], x, 0.0), np.stack(b["sums"].to_numpy())
                    result = result + terms(*[
                        _list_terms(_Lists(x, listed, s), p, apart)
                        for p, s in zip(points, np.split(sums, len(points), axis=1), strict=True)])
            if not np.isscalar(result):
                yield pd.DataFrame({"t": [result.tobytes()]})

        kind = self.sets.schema[by].dataType.simpleString()
        sets = self.sets.mapInPandas(summarise, f"{by} {kind}, sums array<double>")
        # Each task sends one row of sums, whatever the number of students.
        rows = self.lists.join(sets, by).mapInPandas(total, "t binary").collect()
        return np.sum([np.frombuffer(r["t"]) for r in rows], axis=0) if rows else None


def fit_rank_ordered(sets: DataFrame, lists: DataFrame, by: str, features: Sequence[str],
                     most: int = N_SLOTS, tol: float = 1e-8) -> Maximum:
    """Fit one coefficient per feature; see :class:`RankedLists` for the tables."""
    data, k = RankedLists(sets, lists, by, features, most), len(features)

    def terms(point: np.ndarray) -> Terms:
        total = data.add_up([point], lambda one: np.concatenate([t.sum(axis=0, keepdims=t.ndim == 1).ravel()
                                                                 for t in one]))
        total = np.zeros(1 + k + k * k) if total is None else total
        return Terms(float(total[0]), total[1:1 + k], total[1 + k:].reshape(k, k))

    return maximise(terms, np.zeros(k), lambda t: np.max(np.abs(t.gradient)) <= tol * max(1.0, abs(t.value)))


# ---------------------------------------------------------------- two hidden classes

def _class_terms(odds: float, first: tuple, second: tuple) -> np.ndarray:
    """Log-likelihood, gradient and two information matrices of the mixture, in one row.

    The first matrix is that of the likelihood itself. The second is what it
    would be if the classes were known; its diagonal gives each coefficient's scale.
    """
    shares = np.array([1 / (1 + np.exp(-odds)), 1 / (1 + np.exp(odds))])
    logs = np.stack([first[0], second[0]], axis=1) + np.log(shares)
    top = logs.max(axis=1, keepdims=True)
    value = top[:, 0] + np.log(np.exp(logs - top).sum(axis=1))
    member = np.exp(logs - value[:, None])

    n, k = first[1].shape
    both = member[:, 0] * member[:, 1]
    score = np.hstack([first[1], -second[1], np.ones((n, 1))])
    gradient = np.hstack([member[:, :1] * first[1], member[:, 1:] * second[1], member[:, :1] - shares[0]])
    known = np.zeros((2 * k + 1, 2 * k + 1))
    for c, terms in enumerate((first, second)):
        known[c * k:(c + 1) * k, c * k:(c + 1) * k] = np.einsum("n,nij->ij", member[:, c], terms[2])
    known[-1, -1] = n * shares[0] * shares[1]
    own = known - np.einsum("n,ni,nj->ij", both, score, score)
    return np.concatenate([[value.sum()], gradient.sum(axis=0), own.ravel(), known.ravel()])


class LatentClasses(NamedTuple):
    """Two classes, the larger first: shares and coefficients by class."""

    shares: np.ndarray
    points: np.ndarray
    log_likelihood: float
    converged: bool
    iterations: int


def fit_latent_classes(sets: DataFrame, lists: DataFrame, by: str, features: Sequence[str], single: Maximum,
                       most: int = N_SLOTS, tol: float = 1e-9) -> LatentClasses:
    """Two classes of students that weigh the features differently.

    ``single`` is the fit of one class for all (``fit_rank_ordered``). The
    search starts on both sides of it. Every step gives each student a
    probability of belonging to either class and moves both classes uphill, so
    the likelihood never falls. Where no two classes fit better
    than one, both get its coefficients and half of the students.
    """
    data, k = RankedLists(sets, lists, by, features, most), len(features)
    size = 2 * k + 1

    def terms(point: np.ndarray) -> Terms:
        total = data.add_up([point[:k], point[k:2 * k]], lambda a, b: _class_terms(float(point[-1]), a, b))
        total = np.zeros(1 + size + 2 * size ** 2) if total is None else total
        own, known = total[1 + size:].reshape(2, size, size)
        return Terms(float(total[0]), total[1:1 + size], uphill(own, np.sqrt(np.maximum(np.diag(known), 1e-300))))

    def enough(t: Terms) -> bool:
        """What a step could still gain is nothing beside the likelihood."""
        return abs(t.gradient @ np.linalg.pinv(t.information) @ t.gradient) <= tol ** 2 * abs(t.value)

    one = single.point
    starts = [np.concatenate([one * a, one * (2 - np.array(a)), [0.0]])
              for a in ([1.5] * k, [0.5] + [1.5] * (k - 1), [0.0] + [1.0] * (k - 1))]
    start = max(starts, key=lambda s: terms(s).value)
    best = maximise(terms, start, enough, max_iter=200)
    if best.terms.value <= single.terms.value:
        return LatentClasses(np.full(2, 0.5), np.stack([one, one]), single.terms.value, single.converged, best.iterations)
    share = 1 / (1 + np.exp(-best.point[-1]))
    shares, points = np.array([share, 1 - share]), best.point[:-1].reshape(2, k)
    order = np.argsort(-shares, kind="stable")
    return LatentClasses(shares[order], points[order], best.terms.value, best.converged, best.iterations)
