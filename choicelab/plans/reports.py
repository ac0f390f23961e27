"""Admissions report jobs: read the tables in a folder, return (and where noted, write) a result.

Every job takes ``(spark, source_dir)``: ``source_dir`` holds the Parquet
tables ``applicants``, ``school_directory`` and ``districts``. Jobs whose
result is a table other jobs build on write it below the shared folder named
by ``spark.checkpoint.dir`` and return the table read back, so downstream
work starts from stored data rather than recomputing the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from choicelab.operators import admissions as adm
from choicelab.operators import choices, directory, placement
from choicelab.session import fresh_dir, write_table
from choicelab.sources import tables


def _app(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.applicants(spark, source_dir)


def _dir(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.school_directory(spark, source_dir)


def _districts(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.districts(spark, source_dir)


# ---- directory

def canonical_school_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per school code: its canonical directory row."""
    return directory.canonical_schools(_dir(spark, source_dir))


def directory_conflict_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """School codes with several directory rows and how those rows disagree."""
    return directory.directory_conflicts(_dir(spark, source_dir))


# ---- ranked lists and placements

def ranked_choice_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide lists reshaped to one row per student and slot; written as a table."""
    students = choices.distinct_students(_app(spark, source_dir),
                                         ["score", "home_district", "placement"] + choices.LIST_COLS)
    long = choices.ranked_choices(students)
    return write_table(long, fresh_dir(spark, "ranked_choices_long"))


def admitted_by_slot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The entry each placed student was admitted to, placement read as the slot number."""
    return choices.admitted_choice(_app(spark, source_dir), "slot")


def admitted_among_complete(spark: SparkSession, source_dir: str) -> DataFrame:
    """The admitted entry with placement counted among complete entries only."""
    return choices.admitted_choice(_app(spark, source_dir), "complete")


def admitted_among_listed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The admitted entry with placement counted among entries naming a school."""
    return choices.admitted_choice(_app(spark, source_dir), "has_school")


# ---- school statistics

def school_stats_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size, cutoff and quality of every school with admits; written as a table."""
    stats = adm.school_stats(_app(spark, source_dir))
    return write_table(stats, fresh_dir(spark, "school_stats"))


def school_stats_skipping_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """School statistics with missing scores skipped rather than propagated."""
    return adm.school_stats(_app(spark, source_dir), nulls="skip")


def school_stats_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lowest cutoff and mean school quality under both missing-score rules."""
    return adm.school_stats_summary(_app(spark, source_dir))


def admitted_beside_school_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admitted students beside the statistics of their school, which are written first."""
    return adm.admitted_with_school_stats(_app(spark, source_dir), school_stats_table(spark, source_dir))


def school_top_scorers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admitted students at or above their school's 10th best score."""
    return adm.top_scorers_by_school(_app(spark, source_dir), k=10)


def school_score_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return adm.school_score_quantiles(_app(spark, source_dir))


def district_score_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return adm.district_score_quantiles(_app(spark, source_dir))


def school_reach_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    return adm.school_applicant_reach(_app(spark, source_dir))


def school_profile_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return adm.school_profile(_app(spark, source_dir), _dir(spark, source_dir))


# ---- market

def market_count_row(spark: SparkSession, source_dir: str) -> DataFrame:
    return adm.market_counts(_app(spark, source_dir), _dir(spark, source_dir))


def home_district_applicant_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return adm.home_district_applicants(_app(spark, source_dir), _dir(spark, source_dir))


def market_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return adm.admissions_overview(_app(spark, source_dir), _dir(spark, source_dir))


def program_profile_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (school, program): size, cutoff, quality and the school's place; written as a table."""
    profile = adm.program_profile(_app(spark, source_dir), _dir(spark, source_dir))
    return write_table(profile, fresh_dir(spark, "program_profile"))


def program_demand_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return adm.program_demand(_app(spark, source_dir))


def school_demand_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return adm.school_demand(_app(spark, source_dir))


def placement_outcome_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return adm.placement_outcomes(_app(spark, source_dir))


def choice_list_length_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return adm.choice_list_lengths(_app(spark, source_dir))


def program_capacity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seats granted to each program of each school against the students admitted to it."""
    return adm.school_program_capacity(_app(spark, source_dir), tables.program_seats(spark, source_dir))


def placement_consistency_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admitted students who scored below a student refused the same program in the same slot."""
    outcomes = write_table(adm.choice_outcomes(_app(spark, source_dir)), fresh_dir(spark, "placement_consistency"))
    return adm.placement_consistency(outcomes, tables.program_seats(spark, source_dir))


def placement_rerun_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every student placed anew by score and seats, beside the placement on record."""
    return placement.place_students(_app(spark, source_dir), tables.program_seats(spark, source_dir))


def extra_seat_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many students would move up, and whether one more gets a place, with one more seat in each program."""
    return placement.extra_seat_effects(_app(spark, source_dir), tables.program_seats(spark, source_dir))


def school_rivalry_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schools that compete for the same students, and which of two those students rank higher."""
    return adm.school_head_to_head(_app(spark, source_dir))


def score_band_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return adm.placement_by_score_band(_app(spark, source_dir))


def district_summary_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return adm.district_summary(_app(spark, source_dir), _dir(spark, source_dir),
                                _districts(spark, source_dir))


def district_flow_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return adm.district_school_flows(_app(spark, source_dir), _dir(spark, source_dir))


# ---- data quality

def unknown_school_code_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return adm.unknown_school_codes(_app(spark, source_dir), _dir(spark, source_dir))


def invalid_placement_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return adm.invalid_placements(_app(spark, source_dir))


def duplicate_row_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return adm.duplicate_applicant_rows(_app(spark, source_dir))


# ---- distances

def application_distance_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Miles from home to the school of every slot; written as a table."""
    dist = adm.application_distance(_app(spark, source_dir), _dir(spark, source_dir),
                                    _districts(spark, source_dir))
    return write_table(dist, fresh_dir(spark, "application_distance"))


def admitted_distance_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return adm.admitted_distance_stats(_app(spark, source_dir), _dir(spark, source_dir),
                                       _districts(spark, source_dir))


def distance_by_rank_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return adm.distance_by_slot(_app(spark, source_dir), _dir(spark, source_dir),
                                _districts(spark, source_dir))


# ---- collapsed alternatives

def collapsed_choice_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return adm.collapse_choices(_app(spark, source_dir))


def collapsed_alternative_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return adm.collapsed_choice_stats(_app(spark, source_dir))


def group_quality_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return adm.group_quality_pivot(_app(spark, source_dir))


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements over the same tables (registered as views under their
# table names) that state each report's result independently of the Spark
# code; the tests compare the two.

# Students (repeated copies collapsed), their six slots in long form, the
# entry at the placement position, canonical directory rows and district points.
STUDENT_SLOTS_SQL = """
WITH students AS (SELECT DISTINCT * FROM applicants),
slots AS (
  SELECT student_id, score, home_district, placement, 1 AS slot, school_code_1 AS school_code, program_1 AS program FROM students
  UNION ALL SELECT student_id, score, home_district, placement, 2, school_code_2, program_2 FROM students
  UNION ALL SELECT student_id, score, home_district, placement, 3, school_code_3, program_3 FROM students
  UNION ALL SELECT student_id, score, home_district, placement, 4, school_code_4, program_4 FROM students
  UNION ALL SELECT student_id, score, home_district, placement, 5, school_code_5, program_5 FROM students
  UNION ALL SELECT student_id, score, home_district, placement, 6, school_code_6, program_6 FROM students),
placed AS (
  SELECT s.*, p.school_code AS code_p, p.program AS program_p,
         s.placement BETWEEN 1 AND 6 AND p.school_code IS NOT NULL AS admitted
  FROM students s LEFT JOIN slots p ON p.student_id = s.student_id AND p.slot = s.placement),
admitted AS (
  SELECT student_id, score, home_district, placement, slot, school_code, program FROM slots
  WHERE placement BETWEEN 1 AND 6 AND slot = placement AND school_code IS NOT NULL),
canon AS (
  SELECT row_id, school_name, school_code, school_district, school_lon, school_lat FROM (
    SELECT *, row_number() OVER (PARTITION BY school_code ORDER BY length(school_name) DESC, row_id) AS rn,
           count(*) FILTER (WHERE school_name IS NULL) OVER (PARTITION BY school_code) AS n_null
    FROM school_directory) WHERE rn = 1 AND n_null = 0),
homes AS (
  SELECT district, home_lon, home_lat FROM (
    SELECT *, row_number() OVER (PARTITION BY district ORDER BY row_id) AS rn FROM districts) WHERE rn = 1),
home_apps AS (
  SELECT DISTINCT s.student_id, s.home_district FROM slots s
  WHERE s.school_code IS NOT NULL AND EXISTS (
    SELECT 1 FROM school_directory d
    WHERE d.school_code = s.school_code AND d.school_district = s.home_district)),
collapsed AS (
  SELECT *, substr(CAST(school_code AS VARCHAR), 1, 3) AS school_group,
         CASE WHEN program IS NULL THEN NULL
              WHEN program IN ('General Arts', 'Visual Arts') THEN 'Arts'
              WHEN program IN ('Home Economics', 'Business') THEN 'Economics'
              WHEN program = 'General Science' THEN 'Science'
              ELSE 'Others' END AS program_group,
         row_number() OVER (PARTITION BY student_id ORDER BY slot) AS pos
  FROM slots WHERE school_code IS NOT NULL),
collapsed_admitted AS (
  SELECT *, school_group || ' ' || coalesce(program_group, 'NA') AS alt FROM collapsed
  WHERE placement BETWEEN 1 AND 6 AND pos = placement),
distances AS (
  SELECT s.*, sqrt(pow(69.172 * (k.school_lon - h.home_lon) * cos(h.home_lat / 57.3), 2)
                   + pow(69.172 * (k.school_lat - h.home_lat), 2)) AS miles
  FROM slots s LEFT JOIN canon k ON k.school_code = s.school_code
  LEFT JOIN homes h ON h.district = s.home_district)
"""

CANONICAL_SCHOOLS_SQL = STUDENT_SLOTS_SQL + "SELECT * FROM canon"

MARKET_COUNTS_SQL = STUDENT_SLOTS_SQL + """
SELECT (SELECT count(*) FROM students) AS n_students,
       (SELECT count(*) FROM canon) AS n_schools,
       (SELECT count(DISTINCT program) FROM slots WHERE program <> '') AS n_programs,
       (SELECT count(*) FROM (SELECT DISTINCT school_code, program FROM slots
                              WHERE school_code IS NOT NULL AND program <> '')) AS n_school_programs
"""

HOME_DISTRICT_APPLICANTS_SQL = STUDENT_SLOTS_SQL + """
SELECT count(DISTINCT student_id) AS n_students FROM home_apps
"""

ADMITTED_CHOICE_SQL = STUDENT_SLOTS_SQL + """
SELECT student_id, placement, slot, school_code, program, score FROM slots
WHERE placement BETWEEN 1 AND 6 AND slot = placement
"""

ADMITTED_CHOICE_COMPLETE_SQL = STUDENT_SLOTS_SQL + """
SELECT student_id, placement, slot, school_code, program, score FROM (
  SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY slot) AS pos FROM slots
  WHERE school_code IS NOT NULL AND program IS NOT NULL AND program <> '')
WHERE placement BETWEEN 1 AND 6 AND pos = placement
"""

ADMITTED_CHOICE_HAS_SCHOOL_SQL = STUDENT_SLOTS_SQL + """
SELECT student_id, placement, slot, school_code, program, score FROM collapsed
WHERE placement BETWEEN 1 AND 6 AND pos = placement
"""

SCHOOL_STATS_SQL = STUDENT_SLOTS_SQL + """
SELECT school_code, count(*) AS size,
       CASE WHEN count(score) = count(*) THEN min(score) END AS cutoff,
       CASE WHEN count(score) = count(*) THEN avg(score) END AS quality
FROM admitted GROUP BY school_code
"""

SCHOOL_STATS_SKIP_NULLS_SQL = STUDENT_SLOTS_SQL + """
SELECT school_code, count(*) AS size, min(score) AS cutoff, avg(score) AS quality
FROM admitted GROUP BY school_code
"""

SCHOOL_STATS_SUMMARY_SQL = STUDENT_SLOTS_SQL + """
, per AS (
  SELECT school_code,
         CASE WHEN count(score) = count(*) THEN min(score) END AS cutoff,
         CASE WHEN count(score) = count(*) THEN avg(score) END AS quality,
         min(score) AS cutoff_skip, avg(score) AS quality_skip
  FROM admitted GROUP BY school_code)
SELECT CASE WHEN count(cutoff) = count(*) THEN min(cutoff) END AS lowest_cutoff,
       CASE WHEN count(quality) = count(*) THEN avg(quality) END AS mean_quality,
       min(cutoff_skip) AS lowest_cutoff_skip, avg(quality_skip) AS mean_quality_skip
FROM per
"""

COLLAPSE_CHOICES_SQL = STUDENT_SLOTS_SQL + """
SELECT student_id, slot, school_code, program, school_group, program_group,
       school_group || ' ' || coalesce(program_group, 'NA') AS alt
FROM collapsed
"""

COLLAPSED_CHOICE_STATS_SQL = STUDENT_SLOTS_SQL + """
SELECT alt, CASE WHEN count(score) = count(*) THEN min(score) END AS cutoff,
       CASE WHEN count(score) = count(*) THEN avg(score) END AS quality
FROM collapsed_admitted GROUP BY alt
"""

TOP_SCORERS_BY_SCHOOL_SQL = STUDENT_SLOTS_SQL + """
SELECT school_code, student_id, score, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY school_code ORDER BY score DESC) AS rnk
  FROM admitted WHERE score IS NOT NULL)
WHERE rnk <= 10
"""

ADMISSIONS_OVERVIEW_SQL = STUDENT_SLOTS_SQL + """
, per AS (
  SELECT CASE WHEN count(score) = count(*) THEN min(score) END AS cutoff,
         CASE WHEN count(score) = count(*) THEN avg(score) END AS quality
  FROM admitted GROUP BY school_code)
SELECT (SELECT count(*) FROM students) AS n_students,
       (SELECT count(*) FROM canon) AS n_schools,
       (SELECT count(DISTINCT program) FROM slots WHERE program <> '') AS n_programs,
       (SELECT count(*) FROM (SELECT DISTINCT school_code, program FROM slots
                              WHERE school_code IS NOT NULL AND program <> '')) AS n_school_programs,
       (SELECT count(DISTINCT student_id) FROM home_apps) AS n_home_applicants,
       (SELECT CASE WHEN count(cutoff) = count(*) THEN min(cutoff) END FROM per) AS lowest_cutoff,
       (SELECT CASE WHEN count(quality) = count(*) THEN avg(quality) END FROM per) AS mean_quality
"""

PROGRAM_PROFILE_SQL = STUDENT_SLOTS_SQL + """
, adm AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY slot) AS pos FROM slots
    WHERE school_code IS NOT NULL AND program IS NOT NULL AND program <> '')
  WHERE placement BETWEEN 1 AND 6 AND pos = placement),
stats AS (
  SELECT school_code, program, count(*) AS size,
         CASE WHEN count(score) = count(*) THEN min(score) END AS cutoff,
         CASE WHEN count(score) = count(*) THEN avg(score) END AS quality
  FROM adm GROUP BY school_code, program)
SELECT CAST(s.school_code AS VARCHAR) || ',' || s.program AS choice, s.school_code, s.program,
       s.size, s.cutoff, s.quality, k.school_district, k.school_lon, k.school_lat
FROM stats s LEFT JOIN canon k ON k.school_code = s.school_code
"""

APPLICATION_DISTANCE_SQL = STUDENT_SLOTS_SQL + """
SELECT student_id, slot, school_code, program, home_district, miles FROM distances
"""

GROUP_QUALITY_PIVOT_SQL = STUDENT_SLOTS_SQL + """
SELECT school_group,
  CASE WHEN count(*) FILTER (WHERE program_group = 'Arts') > 0
        AND count(score) FILTER (WHERE program_group = 'Arts') = count(*) FILTER (WHERE program_group = 'Arts')
       THEN avg(score) FILTER (WHERE program_group = 'Arts') END AS arts_quality,
  CASE WHEN count(*) FILTER (WHERE program_group = 'Economics') > 0
        AND count(score) FILTER (WHERE program_group = 'Economics') = count(*) FILTER (WHERE program_group = 'Economics')
       THEN avg(score) FILTER (WHERE program_group = 'Economics') END AS economics_quality,
  CASE WHEN count(*) FILTER (WHERE program_group = 'Science') > 0
        AND count(score) FILTER (WHERE program_group = 'Science') = count(*) FILTER (WHERE program_group = 'Science')
       THEN avg(score) FILTER (WHERE program_group = 'Science') END AS science_quality,
  CASE WHEN count(*) FILTER (WHERE program_group = 'Others') > 0
        AND count(score) FILTER (WHERE program_group = 'Others') = count(*) FILTER (WHERE program_group = 'Others')
       THEN avg(score) FILTER (WHERE program_group = 'Others') END AS others_quality
FROM collapsed_admitted WHERE program_group IS NOT NULL GROUP BY school_group
"""

ADMITTED_WITH_SCHOOL_STATS_SQL = STUDENT_SLOTS_SQL + """
, stats AS (
  SELECT school_code, count(*) AS size,
         CASE WHEN count(score) = count(*) THEN min(score) END AS cutoff,
         CASE WHEN count(score) = count(*) THEN avg(score) END AS quality
  FROM admitted GROUP BY school_code)
SELECT a.student_id, a.school_code, a.score, s.size, s.cutoff, s.quality, a.score - s.quality AS score_gap
FROM admitted a JOIN stats s ON s.school_code = a.school_code
"""

SCHOOL_PROFILE_SQL = STUDENT_SLOTS_SQL + """
, stats AS (
  SELECT school_code, count(*) AS size,
         CASE WHEN count(score) = count(*) THEN min(score) END AS cutoff,
         CASE WHEN count(score) = count(*) THEN avg(score) END AS quality
  FROM admitted GROUP BY school_code)
SELECT k.school_code, k.school_name, k.school_district, k.school_lon, k.school_lat,
       coalesce(s.size, 0) AS size, s.cutoff, s.quality
FROM canon k LEFT JOIN stats s ON s.school_code = k.school_code
"""

UNKNOWN_SCHOOL_CODES_SQL = STUDENT_SLOTS_SQL + """
SELECT school_code, count(*) AS n_applications, count(DISTINCT student_id) AS n_students
FROM slots WHERE school_code IS NOT NULL
  AND school_code NOT IN (SELECT school_code FROM school_directory)
GROUP BY school_code
"""

DIRECTORY_CONFLICTS_SQL = """
SELECT school_code, count(*) AS n_rows, count(DISTINCT school_name) AS n_names,
       count(DISTINCT school_district) AS n_districts,
       bool_or(school_name IS NULL) AS has_null_name,
       CASE WHEN NOT bool_or(school_name IS NULL)
            THEN first(school_name ORDER BY length(school_name) DESC, row_id) END AS canonical_name
FROM school_directory GROUP BY school_code HAVING count(*) >= 2
"""

INVALID_PLACEMENTS_SQL = STUDENT_SLOTS_SQL + """
SELECT student_id, placement, reason FROM (
  SELECT student_id, placement,
         CASE WHEN placement NOT BETWEEN 1 AND 6 THEN 'out_of_range'
              WHEN code_p IS NULL THEN 'empty_slot'
              WHEN program_p IS NULL OR program_p = '' THEN 'no_program' END AS reason
  FROM placed WHERE placement IS NOT NULL AND placement <> 99)
WHERE reason IS NOT NULL
"""

SCHOOL_DEMAND_SQL = STUDENT_SLOTS_SQL + """
, listed AS (SELECT DISTINCT student_id, school_code FROM slots WHERE school_code IS NOT NULL),
firsts AS (SELECT student_id, coalesce(school_code_1, school_code_2, school_code_3, school_code_4,
                                       school_code_5, school_code_6) AS first_code FROM students)
SELECT l.school_code, count(*) AS n_listing,
       count(*) FILTER (WHERE f.first_code = l.school_code) AS n_first,
       count(*) FILTER (WHERE a.school_code = l.school_code) AS n_admitted
FROM listed l LEFT JOIN firsts f ON f.student_id = l.student_id
LEFT JOIN admitted a ON a.student_id = l.student_id
GROUP BY l.school_code
"""

PLACEMENT_OUTCOMES_SQL = STUDENT_SLOTS_SQL + """
SELECT outcome, count(*) AS n_students, avg(score) AS mean_score FROM (
  SELECT score,
         CASE WHEN placement IS NULL OR placement = 99 THEN 'unplaced'
              WHEN placement NOT BETWEEN 1 AND 6 THEN 'invalid'
              WHEN code_p IS NULL THEN 'empty slot'
              ELSE 'slot ' || CAST(placement AS VARCHAR) END AS outcome
  FROM placed)
GROUP BY outcome
"""

CHOICE_LIST_LENGTHS_SQL = STUDENT_SLOTS_SQL + """
SELECT n_listed, count(*) AS n_students, count(*) FILTER (WHERE admitted) AS n_admitted FROM (
  SELECT CAST((school_code_1 IS NOT NULL)::INT + (school_code_2 IS NOT NULL)::INT
              + (school_code_3 IS NOT NULL)::INT + (school_code_4 IS NOT NULL)::INT
              + (school_code_5 IS NOT NULL)::INT + (school_code_6 IS NOT NULL)::INT AS INTEGER) AS n_listed,
         admitted
  FROM placed)
GROUP BY n_listed
"""

DISTRICT_SUMMARY_SQL = STUDENT_SLOTS_SQL + """
, per AS (
  SELECT home_district, count(*) AS n_students, count(score) AS n_scored, avg(score) AS mean_score,
         count(*) FILTER (WHERE admitted) AS n_admitted
  FROM placed GROUP BY home_district),
home AS (SELECT home_district, count(DISTINCT student_id) AS n FROM home_apps GROUP BY home_district)
SELECT p.home_district,
       EXISTS (SELECT 1 FROM districts d WHERE d.district = p.home_district) AS known,
       p.n_students, p.n_scored, p.mean_score, p.n_admitted, coalesce(h.n, 0) AS n_home_applicants
FROM per p LEFT JOIN home h ON h.home_district IS NOT DISTINCT FROM p.home_district
"""

ADMITTED_DISTANCE_STATS_SQL = STUDENT_SLOTS_SQL + """
SELECT school_code, count(*) AS n_admitted, count(miles) AS n_known, avg(miles) AS mean_miles,
       max(miles) AS max_miles
FROM distances WHERE placement BETWEEN 1 AND 6 AND slot = placement AND school_code IS NOT NULL
GROUP BY school_code
"""

DISTANCE_BY_SLOT_SQL = STUDENT_SLOTS_SQL + """
SELECT slot, count(*) AS n_applications, count(miles) AS n_known, avg(miles) AS mean_miles
FROM distances WHERE school_code IS NOT NULL GROUP BY slot
"""

DUPLICATE_APPLICANT_ROWS_SQL = """
WITH n AS (SELECT student_id, count(*) AS n_rows FROM applicants GROUP BY student_id HAVING count(*) >= 2),
d AS (SELECT student_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM applicants) GROUP BY student_id)
SELECT n.student_id, n.n_rows, d.n_distinct = 1 AS identical FROM n JOIN d ON d.student_id = n.student_id
"""

PROGRAM_DEMAND_SQL = STUDENT_SLOTS_SQL + """
SELECT program, count(*) AS n_applications, count(DISTINCT student_id) AS n_students,
       count(*) FILTER (WHERE slot = placement) AS n_admitted
FROM slots WHERE school_code IS NOT NULL AND program IS NOT NULL AND program <> ''
GROUP BY program
"""

PLACEMENT_BY_SCORE_BAND_SQL = STUDENT_SLOTS_SQL + """
SELECT CAST(50 * floor(score / 50.0) AS INTEGER) AS band, count(*) AS n_students,
       count(*) FILTER (WHERE admitted) AS n_admitted,
       count(*) FILTER (WHERE admitted AND placement = 1) AS n_first,
       count(*) FILTER (WHERE admitted) / count(*) AS admit_rate
FROM placed GROUP BY band
"""

DISTRICT_SCHOOL_FLOWS_SQL = STUDENT_SLOTS_SQL + """
SELECT a.home_district, k.school_district, count(*) AS n_admitted,
       coalesce(a.home_district = k.school_district, false) AS same_district
FROM admitted a LEFT JOIN canon k ON k.school_code = a.school_code
GROUP BY a.home_district, k.school_district
"""

PLACEMENT_CONSISTENCY_SQL = STUDENT_SLOTS_SQL + """
, complete AS (SELECT * FROM slots WHERE school_code IS NOT NULL AND program <> ''),
own AS (SELECT * FROM complete WHERE slot = placement),
refused AS (
  SELECT c.* FROM complete c LEFT JOIN own o ON o.student_id = c.student_id
  WHERE c.placement IS NULL OR c.placement = 99
     OR (o.slot > c.slot AND (o.school_code <> c.school_code OR o.program <> c.program))),
taken AS (SELECT school_code, program, count(*) AS n FROM own GROUP BY ALL),
granted AS (SELECT school_code, program, sum(seats) AS n FROM program_seats GROUP BY ALL)
SELECT o.student_id, o.school_code, o.program, o.slot, o.score, count(*) AS n_refused_above,
       max(r.score) AS top_refused_score, CAST(any_value(g.n - t.n) AS BIGINT) AS free_seats
FROM own o
JOIN refused r ON r.school_code = o.school_code AND r.program = o.program AND r.slot = o.slot AND r.score > o.score
JOIN taken t ON t.school_code = o.school_code AND t.program = o.program
LEFT JOIN granted g ON g.school_code = o.school_code AND g.program = o.program
GROUP BY o.student_id, o.school_code, o.program, o.slot, o.score"""

RANKED_CHOICES_LONG_SQL = STUDENT_SLOTS_SQL + """
SELECT student_id, score, home_district, placement, slot, school_code, program FROM slots
"""
