"""General table verbs used by the admissions and model jobs.

Each verb is a thin, declarative composition of DataFrame operations so that
Catalyst can push filters and prune columns through it. Order-sensitive verbs
take an explicit ordering: Spark rows have no physical order to rely on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exclude_matching(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Drop rows whose ``col`` matches the regular expression ``pattern``.

    A NULL label does not match and is kept.
    """
    return df.where(~F.coalesce(F.col(col).rlike(pattern), F.lit(False)))


def kth_largest(df: DataFrame, col: str, k: int) -> DataFrame:
    """One-row table with the k-th largest non-NULL ``col`` (the smallest if fewer than k rows).

    Built from a value histogram: the k-th largest value is among the k largest
    distinct values, so at most k histogram rows reach the final step whatever
    the size of ``df``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    hist = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    top = hist.orderBy(F.col(col).desc()).limit(k)
    running = Window.orderBy(F.col(col).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = top.withColumn("_cum", F.sum("_n").over(running))
    return cum.agg(F.coalesce(F.max(F.when(F.col("_cum") >= k, F.col(col))), F.min(col)).alias("threshold"))


def expand_choice_sets(choosers: DataFrame, alts: DataFrame, chooser_alt: str = "alt",
                       alt_col: str = "alt") -> DataFrame:
    """Every chooser paired with every alternative, with ``chosen`` flagging the chooser's own.

    ``alts`` is the table of alternatives (its columns become attributes of
    each pair); its size is bounded by the number of alternatives, not by the
    data. It is attached to every chooser row as one array value through a
    scalar subquery and exploded map-side: no join and no shuffle.
    """
    fields = [F.col(c).alias("_alt" if c == alt_col else c) for c in alts.columns]
    arr = alts.select(F.sort_array(F.collect_list(F.struct(*fields)))).scalar()
    out = choosers.select("*", F.inline(arr))
    return out.withColumn("chosen", F.coalesce(F.col(chooser_alt) == F.col("_alt"), F.lit(False)))


def combine_rows(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row tables side by side in one row.

    The first table is the base; each other one is evaluated once as a scalar
    subquery, so no join is planned.
    """
    base, rest = frames[0], frames[1:]
    cols = [F.col(c) for c in base.columns]
    for frame in rest:
        packed = frame.select(F.struct(*frame.columns).alias("_r")).scalar()
        cols += [packed[c].alias(c) for c in frame.columns]
    return base.select(*cols)
