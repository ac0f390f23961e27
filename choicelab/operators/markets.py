"""Markets: groups of schools that compete for the same students.

Schools are linked by the students who list both. A grouping is good when its
schools share more students than their popularity alone explains; its
modularity says how much more. Groups are found in rounds, from every school by
itself: first, single schools change groups while that raises the modularity;
then groups join pairwise. Both go on until no change and no join helps.

In every round, Spark adds up each school's links to all groups and returns its
best change. The driver keeps one group number per school and decides which
changes are made together: those of different groups do not affect each other,
so their gains add up.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from choicelab.session import fresh_dir, write_table

log = logging.getLogger(__name__)

# A change must raise the modularity by more than this.
LEAST_GAIN = 5e-10


def _links_to_groups(rows: pd.DataFrame, group: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Every school with its links to each of ``size`` groups."""
    for school, to, n in zip(rows["school"], rows["to"], rows["n"], strict=True):
        yield school, np.bincount(group[to], n, size)


class _Links:
    """Stored links: a row per school with its neighbours, numbered from 0, and the students in common."""

    def __init__(self, table: DataFrame, degree: np.ndarray):
        self.table, self.degree, self.total = table, degree.astype(float), degree.sum() / 2

    def best_joins(self, group: np.ndarray) -> pd.DataFrame:
        """For each group the other one whose joining raises the modularity most, if any does: group, other, gain."""
        m, sizes = self.total, np.bincount(group, self.degree)

        def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                parts = []
                for school, links in _links_to_groups(batch, group, len(sizes)):
                    others = np.flatnonzero(links)
                    parts.append(np.stack([np.full(len(others), group[school]), others, links[others]]))
                own, other, n = np.concatenate(parts, axis=1) if parts else np.zeros((3, 0))
                out = pd.DataFrame({"group": own.astype(int), "other": other.astype(int), "links": n})
                # Schools of one group are added up before the shuffle.
                out = out[out["group"] != out["other"]].groupby(["group", "other"], as_index=False).sum()
                yield out.assign(chance=sizes[out["group"]] * sizes[out["other"]] / (2 * m * m))

        gain = F.sum("links") / F.lit(m) - F.max("chance")
        best = (self.table.mapInPandas(add_up, "group int, other int, links double, chance double")
                .groupBy("group", "other").agg(gain.alias("gain")).where(F.col("gain") > LEAST_GAIN)
                .groupBy("group").agg(F.max(F.struct("gain", (-F.col("other")).alias("minus"))).alias("best")))
        return best.select("group", (-F.col("best.minus")).alias("other"), "best.gain").toPandas()

    def best_changes(self, group: np.ndarray) -> pd.DataFrame:
        """For every school the group it should go to, the gain, and its links within its own group.

        The number after the last group stands for a new one.
        """
        m, degree, sizes = self.total, self.degree, np.append(np.bincount(group, self.degree), 0.0)

        def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                out = []
                for school, links in _links_to_groups(batch, group, len(sizes)):
                    own, k = group[school], degree[school]
                    gain = (links - links[own]) / m - k * (sizes - sizes[own] + k) / (2 * m * m)
                    gain[own] = 0.0
                    out.append((school, int(gain.argmax()), float(gain.max()), int(links[own])))
                yield pd.DataFrame(out, columns=["school", "target", "gain", "inside"])

        return self.table.mapInPandas(look, "school int, target int, gain double, inside long").toPandas().sort_values("school")

    def modularity(self, group: np.ndarray, inside: np.ndarray) -> float:
        return float(inside.sum() / 2 / self.total - ((np.bincount(group, self.degree) / 2 / self.total) ** 2).sum())


def _numbered(group: np.ndarray) -> np.ndarray:
    """The same groups, numbered without gaps in the order of their first school."""
    _, first, own = np.unique(group, return_index=True, return_inverse=True)
    return np.argsort(np.argsort(first))[own]


def _apart(rows: pd.DataFrame, first: str, second: str) -> list[tuple[int, int, int]]:
    """Changes with the highest gains such that no group takes part in two of them: (row, first, second)."""
    used, out = set(), []
    order = np.lexsort((rows[second], rows[first], -rows["gain"]))
    for at in order:
        a, b = int(rows[first].iloc[at]), int(rows[second].iloc[at])
        if a not in used and b not in used:
            used |= {a, b}
            out.append((int(at), a, b))
    return out


def _join_groups(links: _Links, group: np.ndarray) -> np.ndarray:
    """Join groups pairwise until no join raises the modularity."""
    while len(found := links.best_joins(group)):
        target = np.arange(group.max() + 1)
        for _, a, b in _apart(found, "group", "other"):
            target[a] = b
        group = _numbered(target[group])
    return group


def _change_schools(links: _Links, group: np.ndarray) -> tuple[np.ndarray, pd.DataFrame]:
    """Let single schools change groups until no change raises the modularity; also their last best changes."""
    now = links.best_changes(group)
    value, turn = links.modularity(group, now["inside"].to_numpy()), 0
    while len(better := now[now["gain"] > LEAST_GAIN]):
        # Half of the schools at once; this can go wrong where neighbours change together.
        turn += 1
        some = better[(better["school"] + better["school"] // 2 + turn) % 2 == 0]
        tried = group.copy()
        tried[some["school"]] = some["target"]
        tried = _numbered(tried)
        new = links.best_changes(tried)
        new_value = links.modularity(tried, new["inside"].to_numpy())
        if new_value <= value + LEAST_GAIN / 2:
            tried = group.copy()
            for at, _, target in _apart(better.assign(own=group[better["school"]]), "own", "target"):
                tried[better["school"].iloc[at]] = target
            tried = _numbered(tried)
            new = links.best_changes(tried)
            new_value = links.modularity(tried, new["inside"].to_numpy())
        group, now, value = tried, new, new_value
    log.info("modularity %.6f with %d groups after %d turns", value, group.max() + 1, turn)
    return group, now


def competing_groups(pairs: DataFrame) -> DataFrame:
    """Every school of ``pairs`` with its group, its links and those inside the group.

    ``pairs`` comes from ``admissions.school_head_to_head``. A group goes by its
    smallest code. The order of rows does not matter.
    """
    spark = pairs.sparkSession
    both = pairs.selectExpr("school_a as school_code", "school_b as other", "n_both").unionAll(
        pairs.selectExpr("school_b", "school_a", "n_both"))
    totals = both.groupBy("school_code").agg(F.sum("n_both").alias("n")).orderBy("school_code").toPandas()  # a row per school
    schema = "school_code bigint, group_code bigint, n_links bigint, n_inside bigint"
    if totals.empty:
        return spark.createDataFrame([], schema)
    numbers = spark.createDataFrame([(int(c), i) for i, c in enumerate(totals["school_code"])], "code bigint, number int")
    table = (both.join(numbers.withColumnsRenamed({"code": "school_code", "number": "school"}), "school_code")
             .join(numbers.withColumnsRenamed({"code": "other", "number": "neighbour"}), "other").groupBy("school")
             .agg(F.array_sort(F.collect_list(F.struct("neighbour", "n_both"))).alias("l"))
             .select("school", F.col("l.neighbour").alias("to"), F.col("l.n_both").alias("n")))
    links = _Links(write_table(table, fresh_dir(spark, "school_links")), totals["n"].to_numpy())

    group = np.arange(len(totals))
    while True:
        group, last = _change_schools(links, group)
        joined = _join_groups(links, group)
        if joined.max() == group.max():
            break
        group = joined
    codes = totals["school_code"].to_numpy()
    least = np.full(group.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, group, codes)
    return spark.createDataFrame(
        [(int(c), int(least[g]), int(n), int(i)) for c, g, n, i in zip(codes, group, totals["n"], last["inside"], strict=True)],
        schema)
