"""Schools compared by the students who list both of them.

The input is the table of pairs from ``admissions.school_head_to_head``: how
many students list two schools together, and how many rank which of them
higher. Its size depends on the schools only. The iterative methods keep one
number per school on the driver and let Spark add up the pairs.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from choicelab.session import fresh_dir, write_table

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- groups with a common scale

def _spread_labels(edges: DataFrame) -> DataFrame:
    """For every school, the smallest code that leads to it and the smallest it leads to."""
    spark = edges.sparkSession
    labels = edges.select(F.explode(F.array("better", "worse")).alias("school")).distinct().select(
        "school", F.col("school").alias("source"), F.col("school").alias("target"))
    labels, before = write_table(labels, fresh_dir(spark, "school_labels")), None
    while True:
        now = labels.agg(F.count(F.lit(1)), F.sum(F.xxhash64("school", "source", "target").cast("decimal(20,0)"))).first()
        if now == before:
            return labels
        down = edges.join(labels, F.col("better") == F.col("school")).select(F.col("worse").alias("school"), "source",
                                                                             F.lit(None).cast("bigint").alias("target"))
        up = edges.join(labels, F.col("worse") == F.col("school")).select(F.col("better").alias("school"),
                                                                          F.lit(None).cast("bigint").alias("source"), "target")
        spread = labels.unionByName(down).unionByName(up).groupBy("school").agg(
            F.min("source").alias("source"), F.min("target").alias("target"))
        before, labels = now, write_table(spread, fresh_dir(spark, "school_labels"))


def comparable_groups(pairs: DataFrame) -> DataFrame:
    """(school_code, group_code): schools that are each preferred to the other, directly or through a chain.

    These are the strongly connected components of the graph in which a school
    leads to all those that some student ranks below it. In each round every
    school learns the smallest code that leads to it and the smallest it leads
    to. Where both are the same, the schools around that code are a group.
    Schools that differ in either cannot share a group, so the links between
    them are dropped and the rest goes into the next round.
    """
    spark = pairs.sparkSession
    edges = write_table(
        pairs.where("n_prefer_a > 0").selectExpr("school_a as better", "school_b as worse")
        .unionAll(pairs.where("n_prefer_b > 0").selectExpr("school_b", "school_a")), fresh_dir(spark, "preferences"))
    schools = edges.select(F.explode(F.array("better", "worse")).alias("school_code")).distinct()
    found = spark.createDataFrame([], "school bigint, group_code bigint")
    while not edges.isEmpty():
        labels = _spread_labels(edges)
        found = found.unionAll(labels.where("source = target").select("school", "source"))
        open_ = labels.where("source <> target")
        ends = [open_.select(F.col("school").alias(end), F.struct("source", "target").alias(f"{end}_of"))
                for end in ("better", "worse")]
        edges = write_table(edges.join(ends[0], "better").join(ends[1], "worse").where("better_of = worse_of")
                            .select("better", "worse"), fresh_dir(spark, "preferences"))
    return schools.join(found, F.col("school_code") == F.col("school"), "left").select(
        "school_code", F.coalesce("group_code", "school_code").alias("group_code"))


# ---------------------------------------------------------------- strengths

def _expected_wins(games: DataFrame, strengths: np.ndarray) -> tuple[np.ndarray, float]:
    """Expected wins of every school at these logarithms of strength, and the log-likelihood."""
    n = len(strengths)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(n + 1)
        for g in batches:
            a, b = g["a"].to_numpy(), g["b"].to_numpy()
            lead = strengths[a] - strengths[b]
            p, both = 1 / (1 + np.exp(-lead)), (g["won_a"] + g["won_b"]).to_numpy(float)
            total[:n] += np.bincount(a, both * p, n) + np.bincount(b, both * (1 - p), n)
            total[n] -= (g["won_a"] * np.logaddexp(0, -lead) + g["won_b"] * np.logaddexp(0, lead)).sum()
        yield pd.DataFrame({"t": [total.tobytes()]})

    total = np.sum([np.frombuffer(r["t"]) for r in games.mapInPandas(add_up, "t binary").collect()], axis=0)
    return total[:n], float(total[n])


def fit_strengths(games: DataFrame, won: np.ndarray, tol: float = 1e-10, memory: int = 10,
                  max_iter: int = 500) -> np.ndarray:
    """Logarithms of strength under which every school is expected to win what it won.

    ``games`` has a row per pair of schools, numbered ``a`` and ``b``, with the
    comparisons each of them won. The plain step raises a school's strength by
    the ratio of its wins to its expected wins; it never lowers the likelihood,
    but it is slow. The steps remembered from before are therefore combined into
    one that would have left the smallest remainder, and the plain step is taken
    whenever that turns out worse.
    """
    def look(x: np.ndarray) -> tuple[np.ndarray, float]:
        expected, value = _expected_wins(games, x)
        return np.log(won / expected), value

    now = np.zeros(len(won))
    gap, value = look(now)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for step in range(max_iter):
        if np.abs(gap).max(initial=0) < tol:
            log.info("strengths of %d schools after %d steps", len(won), step)
            return now
        tried = now + gap
        if past:
            dx, dg = (np.stack([new - old for old, new in zip(a[:-1], a[1:], strict=True)], axis=1)
                      for a in zip(*[*past, (now, gap)], strict=True))
            weights = np.linalg.lstsq(dg, gap, rcond=1e-12)[0]
            tried = tried - (dx + dg) @ weights
        new_gap, new_value = look(tried)
        if past and not (new_value >= value - 1e-12 * abs(value) and np.isfinite(new_gap).all()):
            past = []
            tried = now + gap
            new_gap, new_value = look(tried)
        past = [*past, (now, gap)][-memory:]
        now, gap, value = tried, new_gap, new_value
    log.warning("strengths did not settle: largest gap %g", np.abs(gap).max())
    return now


def school_strengths(pairs: DataFrame) -> DataFrame:
    """Strength and rank of every school within its group of comparable schools.

    A school is preferred to another of its group with probability s / (s + t),
    given their strengths s and t. Strengths have the geometric mean 1 within a
    group; a school alone in its group has strength 1. ``n_compared`` counts the
    comparisons within the group and ``n_won`` those that the school won.
    """
    spark = pairs.sparkSession
    groups = write_table(comparable_groups(pairs), fresh_dir(spark, "comparable_groups"))
    a, b = (groups.select(F.col("school_code").alias(f"school_{x}"), F.col("group_code").alias(f"group_{x}")) for x in "ab")
    inside = write_table(pairs.join(a, "school_a").join(b, "school_b").where("group_a = group_b"),
                         fresh_dir(spark, "comparisons"))
    sides = inside.selectExpr("school_a as school_code", "n_both", "n_prefer_a as n_won").unionAll(
        inside.selectExpr("school_b", "n_both", "n_prefer_b"))
    totals = groups.join(sides.groupBy("school_code").agg(F.sum("n_both").alias("n_compared"), F.sum("n_won").alias("n_won")),
                         "school_code", "left").fillna(0).orderBy("school_code").toPandas()  # one row per school
    playing = totals[totals["n_compared"] > 0].reset_index(drop=True)
    strength = pd.Series(0.0, totals["school_code"])
    if len(playing):
        at = spark.createDataFrame([(int(c), i) for i, c in enumerate(playing["school_code"])], "code bigint, at int")
        games = write_table(
            inside.join(at.withColumnsRenamed({"code": "school_a", "at": "a"}), "school_a")
            .join(at.withColumnsRenamed({"code": "school_b", "at": "b"}), "school_b")
            .selectExpr("a", "b", "n_prefer_a as won_a", "n_prefer_b as won_b"), fresh_dir(spark, "comparisons"))
        fitted = pd.Series(fit_strengths(games, playing["n_won"].to_numpy(float)))
        strength[playing["school_code"]] = (fitted - fitted.groupby(playing["group_code"]).transform("mean")).to_numpy()
    rows = spark.createDataFrame(
        [(int(r.school_code), int(r.group_code), int(r.n_compared), int(r.n_won), float(np.exp(s)))
         for r, s in zip(totals.itertuples(), strength, strict=True)],
        "school_code bigint, group_code bigint, n_compared bigint, n_won bigint, strength double")
    order = Window.partitionBy("group_code").orderBy(F.desc("strength"), "school_code")
    return rows.withColumn("rank", F.row_number().over(order))
