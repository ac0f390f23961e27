"""Mine hard negatives: rows of another label that score close below a positive.

Candidates are dealt to blocks of one label. Each block gets a cover tree: a
node stands for a point and everything within its covering radius, and every
level narrows the radii. Points have an extra component that gives all of them
the same norm, so the distance to an anchor tells the inner product, and the
radius of a node bounds the inner products of all points below it.

Anchors are looked up block by block, the most promising node first. A node is
skipped when its bounds show that it holds nothing an anchor still looks for:
neither a better positive nor a row within the score window of a positive. All
scores that count are computed exactly, on integers.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from choicelab.llm.vector_codes import usable
from choicelab.session import fresh_dir, write_table

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
# Negatives score from 50 to 95 hundredths of the positive.
LOWEST, HIGHEST = 50, 95
# A block of candidates holds about so many rows, and so many anchors are sent to the workers at once.
BLOCK_ROWS = 2048
ANCHORS_AT_ONCE = 20_000
# A node of so few points is looked through as a whole.
LEAF = 32
# With smaller components, inner products of vectors of up to 65,536 components are exact.
LARGEST = 2 ** 18

_NONE = -2 ** 62


# ---------------------------------------------------------------- cover trees

def _gaps(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` from all rows of ``b``."""
    return (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the points in the tree, and its nodes as (first, end, parent, radius).

    The points of a node lie between ``first`` and ``end`` in that order, its
    own point first. Children come after their parent. A child's points lie
    within half its parent's radius, and the points of children are farther
    from each other than that, so equal points share a node.
    """
    order, nodes = np.arange(len(points)), []
    waiting = [(0, len(points), -1)] if len(points) else []
    while waiting:
        first, end, parent = waiting.pop()
        members = order[first:end]
        far = np.linalg.norm(points[members] - points[members[0]], axis=1)
        radius, number = float(far.max()), len(nodes)
        nodes.append((first, end, parent, radius))
        if end - first <= LEAF or radius == 0:
            continue
        left, sorted_, at = members, [], first
        while len(left):
            # Take centres that are far enough from each other out of a few points at a time.
            head = points[left[:256]]
            near = _gaps(head, head) <= (radius / 2) ** 2
            taken = np.zeros(len(head), bool)
            for k in range(len(head)):
                taken[k] = not (near[k] & taken).any()
            centres = np.flatnonzero(taken)
            gaps = _gaps(points[left], head[centres])
            own = gaps.argmin(axis=1)
            own[centres] = np.arange(len(centres))
            inside = gaps[np.arange(len(left)), own] <= (radius / 2) ** 2
            inside[centres] = True
            for k, centre in enumerate(centres):
                group = left[inside & (own == k)]
                group = np.concatenate([left[centre:centre + 1], group[group != left[centre]]])
                sorted_.append(group)
                waiting.append((at, at + len(group), number))
                at += len(group)
            left = left[~inside]
        order[first:end] = np.concatenate(sorted_)
    return order, np.array(nodes, np.float64).reshape(-1, 4)


class _Block:
    """Candidates of one label with their tree."""

    def __init__(self, row):
        self.ids = np.asarray(row["ids"], np.int64)
        self.points = np.frombuffer(row["points"], np.int32).reshape(len(self.ids), -1).astype(np.float64)
        nodes = np.frombuffer(row["nodes"]).reshape(-1, 4)
        self.first, self.end = nodes[:, 0].astype(int), nodes[:, 1].astype(int)
        self.radius = nodes[:, 3]
        parents = nodes[:, 2].astype(int)
        by = np.argsort(parents, kind="stable")
        ends = np.searchsorted(parents[by], np.arange(len(nodes) + 1))
        self.children = [by[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        self.norm = float(row["norm"])

    def search(self, anchors: np.ndarray, wanted, keep) -> None:
        """Hand every point that may count to ``keep``.

        ``wanted(rows, low, high)`` says for which anchors a node with such
        bounds can matter. ``keep(rows, ids, scores)`` gets exact scores.
        """
        if not len(anchors) or not len(self.ids):
            return
        size = (anchors ** 2).sum(axis=1) + self.norm

        def bounds(rows: np.ndarray, scores: np.ndarray, radius) -> tuple[np.ndarray, np.ndarray]:
            """Least and greatest inner product within ``radius``; a little wide against rounding."""
            total = size[rows].reshape(-1, *[1] * (scores.ndim - 1))
            gap = np.sqrt(np.maximum(total - 2 * scores, 0.0))
            slack = 1e-9 * total + 1e-6
            return (total - (gap + radius) ** 2) / 2 - slack, (total - np.maximum(gap - radius, 0.0) ** 2) / 2 + slack

        everybody = np.arange(len(anchors))
        top = anchors @ self.points[0]
        keep(everybody, self.ids[:1], top[:, None])
        low, high = bounds(everybody, top, self.radius[0])
        queue = [(-float(high.max()), 0, everybody, low, high)]
        while queue:
            _, node, rows, low, high = heapq.heappop(queue)
            still = wanted(rows, low, high)
            rows = rows[still]
            if not len(rows):
                continue
            children = self.children[node]
            if not len(children):
                at = slice(self.first[node] + 1, self.end[node])
                if at.start < at.stop:
                    keep(rows, self.ids[at], anchors[rows] @ self.points[at].T)
                continue
            # The first point of the node is that of its first child, too, and already known.
            starts = self.first[children]
            scores = anchors[rows] @ self.points[starts].T
            new = starts != self.first[node]
            keep(rows, self.ids[starts[new]], scores[:, new])
            lows, highs = bounds(rows, scores, self.radius[children])
            for k in np.flatnonzero(self.end[children] - starts > 1):
                heapq.heappush(queue, (-float(highs[:, k].max()), int(children[k]), rows, lows[:, k], highs[:, k]))


# ---------------------------------------------------------------- what anchors look for

class _Best:
    """The highest scores of every anchor so far, ties by the smaller id."""

    def __init__(self, n: int, size: int):
        self.scores, self.ids = np.full((n, size), _NONE, np.int64), np.full((n, size), 2 ** 63 - 1)

    def least(self, rows: np.ndarray) -> np.ndarray:
        return self.scores[rows, -1]

    def add(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` by anchor and id; those at ``_NONE`` do not count."""
        size = self.scores.shape[1]
        useful = (scores >= np.maximum(self.least(rows), _NONE + 1)[:, None]).any(axis=1)
        rows, scores = rows[useful], scores[useful]
        if not len(rows):
            return
        if scores.shape[1] > 4 * size:
            # All that reach the size-th highest score stay, so that ties are settled by id.
            edge = -np.partition(-scores, size - 1, axis=1)[:, size - 1]
            most = int((scores >= np.maximum(edge, _NONE + 1)[:, None]).sum(axis=1).max())
            if most < scores.shape[1]:
                at = np.argpartition(-scores, most - 1, axis=1)[:, :most]
                ids, scores = ids[at], np.take_along_axis(scores, at, axis=1)
        ids = np.hstack([self.ids[rows], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[rows], scores])
        order = np.lexsort((ids, -scores), axis=1)[:, :size]
        self.scores[rows], self.ids[rows] = (np.take_along_axis(a, order, axis=1) for a in (scores, ids))

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, id and score of everything found."""
        row, place = np.nonzero(self.scores > _NONE)
        return row, self.ids[row, place], self.scores[row, place]


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, _Block]]:
    for batch in batches:
        for row in batch.to_dict("records"):
            yield row["label"], _Block(row)


def _positives(blocks: DataFrame, held, size: int) -> DataFrame:
    """The best rows of the same label that each task finds for every anchor."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, labels, vectors = held.value
        best = _Best(len(ids), size)
        for label, block in _blocks(batches):
            mine = np.flatnonzero(labels == label)

            def wanted(rows, low, high):
                return high >= best.least(mine[rows])

            def keep(rows, found, scores):
                scores = np.where(found == ids[mine[rows]][:, None], _NONE, scores.astype(np.int64))
                best.add(mine[rows], found, scores)

            block.search(vectors[mine], wanted, keep)
        row, found, score = best.rows()
        yield pd.DataFrame({"anchor_id": ids[row], "found_id": found, "score": score})

    return blocks.mapInPandas(search, "anchor_id long, found_id long, score long")


def _negatives(blocks: DataFrame, held, size: int) -> DataFrame:
    """The best rows of other labels that each task finds in the window of every positive."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, labels, vectors, positives = held.value  # positives: score by anchor and rank, or _NONE
        n, most = positives.shape
        best = [_Best(n, size) for _ in range(most)]
        # The window in whole scores; empty without a positive score of at least zero.
        real = positives >= 0
        low_end = np.where(real, -(-LOWEST * positives // 100), 1)
        high_end = np.where(real, HIGHEST * positives // 100, 0)
        for label, block in _blocks(batches):
            others = np.flatnonzero(labels != label)

            def wanted(rows, low, high):
                at, out = others[rows], np.zeros(len(rows), bool)
                for k in range(most):
                    least = np.maximum(low_end[at, k], best[k].least(at))
                    out |= (high >= least) & (low <= high_end[at, k]) & real[at, k]
                return out

            def keep(rows, found, scores):
                at, scores = others[rows], scores.astype(np.int64)
                for k in range(most):
                    fits = (scores >= low_end[at, k][:, None]) & (scores <= high_end[at, k][:, None])
                    best[k].add(at, found, np.where(fits, scores, _NONE))

            block.search(vectors[others], wanted, keep)
        for k in range(most):
            row, found, score = best[k].rows()
            yield pd.DataFrame({"anchor_id": ids[row], "place": k, "found_id": found, "score": score})

    return blocks.mapInPandas(search, "anchor_id long, place int, found_id long, score long")


# ---------------------------------------------------------------- on Spark

def candidate_blocks(rows: DataFrame) -> DataFrame:
    """Rows (id, label, vector) as blocks of one label with their cover trees.

    Labels are split by row, so that one with very many rows has many blocks.
    """
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    sizes = write_table(rows.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks")),
                        fresh_dir(rows.sparkSession, "label_blocks"))
    dealt = rows.join(sizes, "label").withColumn("block", F.pmod(F.xxhash64("row"), "blocks"))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", kind="stable")
        points = np.stack(group["vector"].to_numpy()).astype(np.float64)
        norms = (points ** 2).sum(axis=1)
        # With the extra component, every point is as long as the longest.
        level = np.column_stack([points, np.sqrt(norms.max() - norms)])
        order, nodes = cover_tree(level)
        return pd.DataFrame({"label": group["label"].iloc[:1], "ids": [group["id"].to_numpy()[order]],
                             "points": [points[order].astype(np.int32).tobytes()], "nodes": [nodes.tobytes()],
                             "norm": [norms.max()]})

    return dealt.select("label", "block", "id", "vector").groupBy("label", "block").applyInPandas(
        build, "label long, ids array<long>, points binary, nodes binary, norm double")


def _whole(vector: str) -> Column:
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    too_large = F.exists(whole, lambda x: F.abs(x) >= LARGEST)
    return F.when(too_large, F.raise_error(F.lit(f"components must be smaller than {LARGEST // SCALE}"))).otherwise(
        F.transform(whole, lambda x: x.cast("int")))


def hard_negatives(vectors: DataFrame, anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """The hardest negatives of every anchor and positive.

    ``anchor`` is true for the rows to look up. A positive is one of the best
    other rows of the anchor's label. Its negatives are the best rows of other
    labels that score from ``LOWEST`` to ``HIGHEST`` hundredths of it; they are
    numbered by ``rank``. Ties go to the smaller id.

    Rows without a label or with an unusable vector take no part. Rows that
    repeat an id with the same vector and label are one row; any other repeated
    id is an error of the data, and its rows count as candidates each. An anchor
    without positives, or a positive of negative score, has no rows. All vectors
    must be of one length.
    """
    spark = vectors.sparkSession
    rows = (vectors.where(usable(vector_col) & F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                    _whole(vector_col).alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor")))
    rows = write_table(rows.distinct(), fresh_dir(spark, "mining_rows"))
    blocks = write_table(candidate_blocks(rows.drop("anchor")), fresh_dir(spark, "cover_trees"))
    # One task for a few blocks: what a task has found for an anchor narrows its further search.
    blocks = blocks.repartition(max(1, min(blocks.count(), 4 * spark.sparkContext.defaultParallelism)))
    anchors = rows.where("anchor").select("id", "label", "vector")
    turns = math.ceil(anchors.count() / ANCHORS_AT_ONCE)
    found = []
    for turn in range(turns):
        part = anchors.where(F.pmod(F.xxhash64("id"), F.lit(turns)) == turn).orderBy("id").toPandas()
        if part.empty:
            continue
        ids, labels = part["id"].to_numpy(), part["label"].to_numpy()
        matrix = np.stack(part["vector"].to_numpy()).astype(np.float64)
        held = spark.sparkContext.broadcast((ids, labels, matrix))
        best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "found_id")
        positives = write_table(
            _positives(blocks, held, POSITIVES).withColumn("place", F.row_number().over(best) - 1)
            .where(F.col("place") < POSITIVES), fresh_dir(spark, "positives"))
        scores = np.full((len(ids), POSITIVES), _NONE, np.int64)
        known = positives.select("anchor_id", "place", "score").toPandas()
        scores[np.searchsorted(ids, known["anchor_id"]), known["place"]] = known["score"]
        held = spark.sparkContext.broadcast((ids, labels, matrix, scores))
        rank = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "found_id")
        negatives = (_negatives(blocks, held, NEGATIVES).withColumn("rank", F.row_number().over(rank))
                     .where(F.col("rank") <= NEGATIVES))
        found.append(write_table(
            positives.select("anchor_id", "place", F.col("found_id").alias("positive_id"),
                             F.col("score").alias("positive_score"))
            .join(negatives.withColumnsRenamed({"found_id": "negative_id", "score": "negative_score"}),
                  ["anchor_id", "place"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"),
            fresh_dir(spark, "hard_negatives")))
    if not found:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    out = found[0]
    for more in found[1:]:
        out = out.unionAll(more)
    return out
