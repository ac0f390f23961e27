"""Conditional logit on alternative attributes (school quality).

Model: P(i picks j) = exp(alpha_j + gamma q_j) / sum_k exp(alpha_k + gamma q_k).

When the attribute varies only by alternative (as quality does), every
chooser faces the same probabilities and the likelihood depends on the data
only through n_j, the number of choosers of each alternative. Fitting then
needs one grouped aggregate over the choosers and a one-dimensional Newton
iteration whose steps are single aggregates over the alternative table.
``fit_conditional`` handles the general case - attributes that vary by chooser
and alternative, given as a long choice table - with Newton steps whose
gradient and information matrix are Spark aggregates over the long table.

With a full set of alternative constants, gamma is not identified jointly
with them (the design has rank J-1 for J parameters). Following the usual
two-step practice, gamma is fitted without constants and the constants are
then solved given gamma so that predicted shares equal observed shares:
constant_j = ln(n_j / n_base) - gamma (q_j - q_base).
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from choicelab.functions.columns import clamp
from choicelab.operators.newton import Maximum, Terms, maximise

log = logging.getLogger(__name__)


def alternative_table(sample: DataFrame, choice: str = "alt", attribute: str = "quality") -> DataFrame:
    """(alt, quality, n_chosen) over sample rows with a non-NULL attribute.

    One alternative has one attribute value; should the data disagree, the
    largest value is taken.
    """
    return (sample.where(F.col(attribute).isNotNull() & F.col(choice).isNotNull())
            .groupBy(F.col(choice).alias("alt"))
            .agg(F.max(F.col(attribute)).cast("double").alias("quality"),
                 F.count(F.lit(1)).alias("n_chosen")))


@dataclass
class ConditionalFit:
    gamma: float | None
    std_error: float | None
    neg_log_likelihood: float
    n_students: int
    n_alts: int
    converged: bool
    iterations: int

    def report(self) -> dict:
        return dict(self.__dict__)


def fit_conditional_shared(alts: DataFrame, start: float = 0.0) -> ConditionalFit:
    """Fit gamma (no constants) from an (alt, quality, n_chosen) table.

    Gamma is None when there is no finite maximum: all alternatives share one
    quality, or every chooser picked an extreme one.
    """
    alts = alts.select("quality", "n_chosen").persist()
    q, n = F.col("quality"), F.col("n_chosen")
    s = alts.agg(F.count(F.lit(1)).alias("j"), F.sum(n).alias("n"), F.min(q).alias("lo"), F.max(q).alias("hi"),
                 (F.sum(n * q) / F.sum(n)).alias("mean")).first()
    if not s["j"]:
        return ConditionalFit(None, None, 0.0, 0, 0, False, 0)
    spread = s["hi"] - s["lo"]
    null_value = s["n"] * math.log(s["j"])
    margin = 1e-15 * max(spread, 1.0)
    if not spread or not s["lo"] + margin < s["mean"] < s["hi"] - margin:
        return ConditionalFit(None, None, null_value, s["n"], s["j"], False, 0)
    # Centred on the chosen mean and scaled to a spread of one, so the chosen sum is zero.
    scaled = (q - F.lit(s["mean"])) / F.lit(spread)
    low, high = (s["lo"] - s["mean"]) / spread, (s["hi"] - s["mean"]) / spread

    def terms(point: np.ndarray) -> Terms:
        g = float(point[0])
        top = max(g * low, g * high)
        e = F.exp(F.lit(g) * scaled - F.lit(top))
        s0, s1, s2 = alts.agg(F.sum(e), F.sum(e * scaled), F.sum(e * scaled * scaled)).first()
        mean = s1 / s0
        return Terms(-s["n"] * (top + math.log(s0)), np.array([-s["n"] * mean]),
                     np.array([[s["n"] * (s2 / s0 - mean ** 2)]]))

    best = maximise(terms, np.array([start * spread]), lambda t: abs(t.gradient[0]) <= 1e-12 * s["n"])
    alts.unpersist()
    information = float(best.terms.information[0, 0])
    fit = ConditionalFit(float(best.point[0]) / spread,
                         1.0 / math.sqrt(information) / spread if information > 0 else None,
                         -best.terms.value, s["n"], s["j"], best.converged, best.iterations)
    log.info("conditional fit: %s", fit.report())
    return fit


def fit_conditional(long: DataFrame, chooser: str, chosen: str, features: Sequence[str],
                    start: Sequence[float] | None = None, max_iter: int = 50,
                    tol: float = 1e-10) -> Maximum:
    """General conditional logit on a long table (one row per chooser and alternative).

    ``chosen`` flags the chosen row of each chooser; ``features`` vary by row.
    Choosers who face the same features may share their rows: ``chosen`` then
    counts how many of them took each alternative. The table is partitioned by
    chooser and persisted once, so that a Newton step - a softmax per chooser,
    then global sums - does not shuffle it again. Only K + K^2 + 1 sums reach
    the driver per step.
    """
    k = len(features)
    data = (long.select(F.col(chooser).alias("_i"), F.col(chosen).cast("double").alias("_y"),
                        *[F.col(f).cast("double").alias(f"_x{i}") for i, f in enumerate(features)])
            .repartition("_i").persist())
    xs = [F.col(f"_x{i}") for i in range(k)]
    pairs = [(a, c) for a in range(k) for c in range(a, k)]

    def terms(b: np.ndarray) -> Terms:
        u = sum((F.lit(float(b[i])) * xs[i] for i in range(k)), F.lit(0.0))
        w = Window.partitionBy("_i")
        rows = data.withColumn("_u", u).withColumn("_m", F.max("_u").over(w)).withColumn(
            "_e", F.exp(F.col("_u") - F.col("_m")))
        per = rows.groupBy("_i").agg(
            F.sum("_e").alias("s0"), F.max("_m").alias("m"), F.sum("_y").alias("n"),
            F.sum(F.col("_y") * F.col("_u")).alias("yu"),
            *[F.sum(F.col("_e") * xs[a]).alias(f"s1_{a}") for a in range(k)],
            *[F.sum(F.col("_y") * xs[a]).alias(f"y_{a}") for a in range(k)],
            *[F.sum(F.col("_e") * xs[a] * xs[c]).alias(f"s2_{a}_{c}") for a, c in pairs])
        n, s0 = F.col("n"), F.col("s0")
        r = per.agg(
            F.sum(F.col("yu") - n * (F.col("m") + F.log(s0))).alias("ll"),
            *[F.sum(F.col(f"y_{a}") - n * F.col(f"s1_{a}") / s0).alias(f"g_{a}") for a in range(k)],
            *[F.sum(n * (F.col(f"s2_{a}_{c}") / s0 - F.col(f"s1_{a}") * F.col(f"s1_{c}") / (s0 * s0)))
              .alias(f"h_{a}_{c}") for a, c in pairs]).first()
        info = np.array([[r[f"h_{min(a, c)}_{max(a, c)}"] for c in range(k)] for a in range(k)], float)
        return Terms(float(r["ll"]), np.array([r[f"g_{a}"] for a in range(k)], float), info)

    best = maximise(terms, np.zeros(k) if start is None else np.asarray(start, float),
                    lambda t: np.max(np.abs(t.gradient)) <= tol * max(1.0, abs(t.value)), max_iter)
    data.unpersist()
    return best


# ---------------------------------------------------------------- constants, shares, effects

def conditional_gamma(choice_coefs: DataFrame, model: str = "conditional") -> Column:
    """Scalar subquery: the quality coefficient of a saved conditional model."""
    return (choice_coefs.where((F.col("model") == model) & (F.col("term") == "quality"))
            .agg(F.max("estimate")).scalar())


def conditional_constants(choice_coefs: DataFrame, model: str = "conditional") -> DataFrame:
    """(alt, constant) rows of a saved conditional model."""
    return (choice_coefs.where((F.col("model") == model) & (F.col("term") == "constant")
                               & F.col("alt").isNotNull())
            .groupBy("alt").agg(F.max("estimate").alias("constant")))


def clogit_constants(alts: DataFrame, gamma: Column | float, base: str | None = None) -> DataFrame:
    """Constants given gamma so predicted shares equal observed ones; the base's is 0.

    constant_j = ln(n_j / n_base) - gamma (q_j - q_base); base = first alt in binary order.
    """
    g = gamma if isinstance(gamma, Column) else F.lit(float(gamma))
    base_rows = alts if base is None else alts.where(F.col("alt") == base)
    base_row = base_rows.select(F.min(F.struct("alt", "quality", "n_chosen")).alias("b")).scalar()
    constant = (F.log(F.col("n_chosen") / base_row["n_chosen"])
                - g * (F.col("quality") - base_row["quality"]))
    return alts.select("alt", "quality", "n_chosen",
                       F.when(F.col("alt") == base_row["alt"], F.lit(0.0)).otherwise(constant)
                       .alias("constant"))


def clogit_probabilities(alts: DataFrame, gamma: Column | float) -> DataFrame:
    """Add ``prob`` = softmax over alternatives of constant + gamma * quality.

    The normaliser is a scalar subquery over the (bounded) alternative table.
    """
    g = gamma if isinstance(gamma, Column) else F.lit(float(gamma))
    u = F.col("constant") + g * F.col("quality")
    with_u = alts.withColumn("_u", u)
    m = with_u.agg(F.max("_u")).scalar()
    lse = with_u.agg(F.log(F.sum(F.exp(F.col("_u") - m))) + m).scalar()
    return with_u.withColumn("prob", F.exp(F.col("_u") - lse)).drop("_u")


def clogit_probabilities_clamped(alts: DataFrame, gamma: Column | float) -> DataFrame:
    """Shares under the bounded rule: the base's constant is 0, every share is bounded, none renormalised."""
    base = alts.select(F.min("alt")).scalar()
    from_zero = alts.withColumn("constant", F.when(F.col("alt") == base, F.lit(0.0)).otherwise(F.col("constant")))
    return clogit_probabilities(from_zero, gamma).withColumn("prob", clamp(F.col("prob")))


def clogit_marginal_effects(probs: DataFrame, gamma: Column | float) -> DataFrame:
    """d p_j / d q_k = gamma p_j (1[j = k] - p_k) for every ordered pair (alt, wrt_alt).

    The share vector (one entry per alternative) is attached to each row as
    an array through a scalar subquery and exploded, so the J x J matrix is
    generated map-side without a join.
    """
    g = gamma if isinstance(gamma, Column) else F.lit(float(gamma))
    shares = probs.select(F.collect_list(F.struct(F.col("alt").alias("k"),
                                                  F.col("prob").alias("pk")))).scalar()
    rows = probs.select("alt", F.col("prob").alias("pj"), F.inline(shares))
    effect = g * F.col("pj") * (F.when(F.col("alt") == F.col("k"), F.lit(1.0)).otherwise(0.0)
                                - F.col("pk"))
    return rows.select("alt", F.col("k").alias("wrt_alt"), effect.alias("effect"))


def clogit_neg_log_likelihood(sample: DataFrame, probs: DataFrame, choice: str = "alt") -> DataFrame:
    """Minus the log-likelihood of the observed choices under shares ``probs`` (alt, prob).

    Choosers whose alternative has no share are left out. One row:
    ``n_choosers``, ``neg_log_likelihood`` and ``null_neg_log_likelihood``
    (n_choosers * ln J, the value when every alternative is equally likely).
    """
    n_alts = probs.agg(F.count(F.lit(1))).scalar()
    chosen = sample.select(F.col(choice).alias("alt")).join(probs.select("alt", "prob"), "alt", "inner")
    return chosen.agg(F.count(F.lit(1)).alias("n_choosers"),
                      F.coalesce(-F.sum(F.log("prob")), F.lit(0.0)).alias("neg_log_likelihood"),
                      (F.count(F.lit(1)) * F.log(n_alts.cast("double"))).alias("null_neg_log_likelihood"))


def closure_diversion(sets: DataFrame, by: str) -> DataFrame:
    """Where the choosers of each alternative go when it alone closes.

    ``sets`` has a row per choice set ``by`` and alternative ``alt`` with its
    ``utility`` and ``n``, the choosers who face the set. Of those who would
    choose the closed alternative, each other one takes its share among all
    that stay open. Columns: ``closed_alt, alt, n_diverted`` and ``share``, the
    part of the closed alternative's choosers; NULL where it has none.
    """
    own_set = Window.partitionBy(by)
    order = own_set.orderBy("utility", "alt")
    weights = (sets.select(by, "alt", "n", "utility", F.exp(F.col("utility") - F.max("utility").over(own_set)).alias("w")))
    # All others are added up directly: 1 - P would lose them beside an alternative that nearly everyone takes.
    others = [F.coalesce(F.sum("w").over(rows), F.lit(0.0)) for rows in (
        order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing))]
    closed = (weights.select(by, F.col("alt").alias("closed_alt"),
                             (F.col("n") * F.col("w") / F.sum("w").over(own_set)).alias("leaving"),
                             (others[0] + others[1]).alias("open")))
    moved = (closed.join(weights.select(by, "alt", "w"), by).where(F.col("alt") != F.col("closed_alt"))
             .groupBy("closed_alt", "alt").agg(F.sum(F.col("leaving") * F.col("w") / F.col("open")).alias("n_diverted")))
    choosers = closed.groupBy("closed_alt").agg(F.sum("leaving").alias("total"))
    return (moved.join(choosers, "closed_alt")
            .select("closed_alt", "alt", "n_diverted",
                    F.when(F.col("total") > 0, F.col("n_diverted") / F.col("total")).alias("share")))
