"""What reaching a program's cutoff changes for a student.

Students who just reach the cutoff of a program and those who just miss it are
much alike. If the first end up in better programs, the cutoff opens a door. On
each side of a cutoff, a straight line is fitted to the quality of the programs
that applicants got into, by score; the jump is the gap of the two lines at the
cutoff.

Applicants are first counted by program and score, so the lines need only a few
sums per score, however many students apply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from choicelab.functions.columns import agg_mean, agg_min
from choicelab.operators.choices import LIST_COLS, distinct_students, is_complete, placed_entry, slot_entries

# Points on either side of a cutoff that count as near.
WIDTH = 50
PAIR = ["school_code", "program"]


def program_levels(admitted: DataFrame) -> DataFrame:
    """Cutoff and quality of every (school, program); NULL where an admitted student lacks a score."""
    return admitted.groupBy(*PAIR).agg(agg_min(F.col("score")).alias("cutoff"), agg_mean(F.col("score")).alias("quality"))


def placed_applications(applicants: DataFrame, levels: DataFrame) -> DataFrame:
    """Scored applicants of every (school, program) by score, with the total quality of where they got in.

    Students count once for each program they list, if they were admitted to one of known quality.
    """
    entry = placed_entry("complete")
    listed = F.array_distinct(F.transform(F.filter(slot_entries(), is_complete),
                                          lambda e: F.struct(e["school_code"].alias("school_code"), e["program"].alias("program"))))
    # Placements are resolved on the wide row, before copies of a student are dropped. The list stays in its
    # columns until then, as an array of it takes twice the memory.
    students = distinct_students(applicants.where(F.col("score").isNotNull() & F.col("placement").isNotNull()).select(
        "student_id", "score", entry["school_code"].alias("own_school"), entry["program"].alias("own_program"), *LIST_COLS))
    own = levels.where(F.col("quality").isNotNull()).select(
        F.col("school_code").alias("own_school"), F.col("program").alias("own_program"), "quality")
    return (students.join(own, ["own_school", "own_program"]).select("score", "quality", F.inline(listed))
            .groupBy(*PAIR, "score").agg(F.count(F.lit(1)).alias("n"), F.sum("quality").alias("total")))


def _line(side: Column) -> tuple[Column, Column]:
    """Applicants on one side, and the value at the cutoff of the least-squares line through them."""
    x, n = F.when(side, F.col("from_cutoff")), F.when(side, F.col("n"))
    count, sx, sy = F.coalesce(F.sum(n), F.lit(0)), F.sum(n * x), F.sum(F.when(side, F.col("total")))
    sxx, sxy = F.sum(n * x * x), F.sum(x * F.when(side, F.col("total")))
    value = (sxx * sy - sx * sxy) / (count * sxx - sx * sx)
    return count, F.when(F.min(x) < F.max(x), value)


def admission_cutoff_jump(levels: DataFrame, applications: DataFrame) -> DataFrame:
    """The jump at the cutoff of every program that has one.

    ``levels`` comes from :func:`program_levels` and ``applications`` from
    :func:`placed_applications`. A side with fewer than two different scores has
    no line, and the jump is then NULL.
    """
    near = applications.join(levels.select(*PAIR, "cutoff"), PAIR).withColumn(
        "from_cutoff", F.col("score") - F.col("cutoff")).where(F.col("from_cutoff").between(-WIDTH, WIDTH))
    (n_below, below), (n_above, above) = _line(F.col("from_cutoff") < 0), _line(F.col("from_cutoff") >= 0)
    lines = near.groupBy(*PAIR).agg(n_below.alias("n_below"), n_above.alias("n_above"),
                                    below.alias("quality_below"), above.alias("quality_above"))
    return (levels.where(F.col("cutoff").isNotNull()).join(lines, PAIR, "left").fillna(0, ["n_below", "n_above"])
            .select(*PAIR, "cutoff", "n_below", "n_above", "quality_below", "quality_above",
                    (F.col("quality_above") - F.col("quality_below")).alias("jump")))
