"""Jobs on competition: what cutoffs decide, and how schools compare in students' eyes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from choicelab.operators import cutoffs, markets, rivalry, swaps
from choicelab.operators.admissions import school_head_to_head
from choicelab.operators.choices import admitted_choice
from choicelab.plans.reports import STUDENT_SLOTS_SQL
from choicelab.session import fresh_dir, write_table
from choicelab.sources import tables


def cutoff_jump_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each program, whether students who just reach its cutoff end up better than those who just miss it."""
    apps = tables.applicants(spark, source_dir)
    levels = write_table(cutoffs.program_levels(admitted_choice(apps, "complete")), fresh_dir(spark, "program_levels"))
    return cutoffs.admission_cutoff_jump(levels, cutoffs.placed_applications(apps, levels))


def _pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_table(school_head_to_head(tables.applicants(spark, source_dir)), fresh_dir(spark, "school_pairs"))


def school_strength_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schools ranked by the preferences of students who list them together."""
    return rivalry.school_strengths(_pairs(spark, source_dir))


def competing_school_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Markets: groups of schools that share more students than their popularity explains."""
    return markets.competing_groups(_pairs(spark, source_dir))


def seat_swap_rings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rings of placed students who would all get a choice they rank higher by passing their seats round."""
    return swaps.seat_swaps(tables.applicants(spark, source_dir))


# DuckDB statement over the same tables, for the tests.
CUTOFF_JUMP_SQL = STUDENT_SLOTS_SQL + """
, complete AS (SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY slot) AS pos FROM slots
               WHERE school_code IS NOT NULL AND program <> ''),
own AS (SELECT * FROM complete WHERE pos = placement),
levels AS (SELECT school_code, program, CASE WHEN count(score) = count(*) THEN min(score) END AS cutoff,
                  CASE WHEN count(score) = count(*) THEN avg(score) END AS quality FROM own GROUP BY ALL),
apps AS (SELECT DISTINCT c.student_id, c.score, c.school_code, c.program, l.quality FROM complete c
         JOIN own o ON o.student_id = c.student_id
         JOIN levels l ON l.school_code = o.school_code AND l.program = o.program
         WHERE c.score IS NOT NULL AND l.quality IS NOT NULL),
near AS (SELECT l.school_code, l.program, l.cutoff, a.quality, a.score - l.cutoff AS x FROM levels l
         LEFT JOIN apps a ON a.school_code = l.school_code AND a.program = l.program
                         AND a.score BETWEEN l.cutoff - 50 AND l.cutoff + 50
         WHERE l.cutoff IS NOT NULL),
lines AS (SELECT school_code, program, cutoff, count(*) FILTER (WHERE x < 0) AS n_below,
                 count(*) FILTER (WHERE x >= 0) AS n_above,
                 CASE WHEN min(x) FILTER (WHERE x < 0) < max(x) FILTER (WHERE x < 0)
                      THEN regr_intercept(quality, x) FILTER (WHERE x < 0) END AS quality_below,
                 CASE WHEN min(x) FILTER (WHERE x >= 0) < max(x) THEN regr_intercept(quality, x) FILTER (WHERE x >= 0) END
                   AS quality_above
          FROM near GROUP BY ALL)
SELECT *, quality_above - quality_below AS jump FROM lines"""
