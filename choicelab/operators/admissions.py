"""Admissions statistics over ranked choice lists.

Inputs are the raw tables: ``applicants`` (wide lists, possibly with repeated
copies of a student's row), ``school_directory`` (several rows per code) and
``districts``. Every function returns a lazy DataFrame.

Plan shape, for a cluster:

* Placements are resolved on the wide row with array expressions
  (``operators.choices``), then students are de-duplicated by a shuffle on
  ``student_id`` that carries only the needed rows and columns.
* Per-school, per-program and per-alternative statistics are grouped
  aggregates: partial aggregation before the shuffle makes them immune to a
  school that holds a large share of all students.
* Directory lookups join against tables of one row per school code or per
  district. Their size does not grow with the applicants; Catalyst's size
  estimate and adaptive execution turn those joins into broadcast joins when
  the lookup is small and keep a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from choicelab.functions.columns import (
    PROGRAM_GROUP_ORDER, agg_mean, agg_min, all_present, choice_alt, flat_miles, label,
    non_blank, program_group, school_group)
from choicelab.operators.choices import (
    CODE_COLS, LIST_COLS, admitted_choice, admitted_students, distinct_students, first_school,
    first_school_entry, is_complete, is_school, n_listed, placed_entry, ranked_choices, slot_entries)
from choicelab.operators.directory import (
    canonical_schools, district_points, school_district_pairs)
from choicelab.operators.tables import combine_rows, expand_choice_sets, kth_largest
from choicelab.sources.tables import N_SLOTS


# ---------------------------------------------------------------- per-school statistics

def school_stats_from(admitted: DataFrame, nulls: str = "propagate") -> DataFrame:
    """Size, cutoff and quality per school from admitted (student, school, score) rows."""
    return (admitted.groupBy("school_code")
            .agg(F.count(F.lit(1)).alias("size"),
                 agg_min(F.col("score"), nulls).alias("cutoff"),
                 agg_mean(F.col("score"), nulls).alias("quality")))


def school_stats(applicants: DataFrame, nulls: str = "propagate") -> DataFrame:
    """Per school with admits: ``size`` (admitted count), ``cutoff`` (lowest score), ``quality`` (mean).

    A student is admitted when placement p is 1..6 and slot p names a school.
    Under ``nulls='propagate'`` a school with any unscored admit has NULL
    cutoff and quality; ``'skip'`` ignores missing scores.
    """
    return school_stats_from(admitted_students(applicants), nulls)


def school_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Size, cutoff and quality of every school in two states of the applicant table.

    A school that admits nobody in one state has size 0 and no cutoff or quality there.
    """
    def state(applicants: DataFrame, name: str) -> DataFrame:
        return school_stats(applicants).withColumnsRenamed(
            {c: f"{c}_{name}" for c in ("size", "cutoff", "quality")})

    return (state(before, "before").join(state(after, "after"), "school_code", "full")
            .fillna(0, ["size_before", "size_after"]))


def school_stats_summary(applicants: DataFrame) -> DataFrame:
    """Lowest cutoff and unweighted mean quality over schools, under both NULL rules."""
    per_school = (admitted_students(applicants).groupBy("school_code")
                  .agg(agg_min(F.col("score")).alias("cutoff"),
                       agg_mean(F.col("score")).alias("quality"),
                       F.min("score").alias("cutoff_skip"),
                       F.avg("score").alias("quality_skip")))
    return per_school.agg(agg_min(F.col("cutoff")).alias("lowest_cutoff"),
                          agg_mean(F.col("quality")).alias("mean_quality"),
                          F.min("cutoff_skip").alias("lowest_cutoff_skip"),
                          F.avg("quality_skip").alias("mean_quality_skip"))


def admitted_with_school_stats(applicants: DataFrame, stats: DataFrame) -> DataFrame:
    """Each admitted student beside the size, cutoff and quality of their school.

    ``stats`` is the result of ``school_stats``. As a stored table its size is
    known, so it is broadcast while it is small and no school's students meet
    in one task.
    """
    admitted = admitted_students(applicants)
    return (admitted.join(stats, "school_code", "inner")
            .select("student_id", "school_code", "score", "size", "cutoff", "quality",
                    (F.col("score") - F.col("quality")).alias("score_gap")))


def top_scorers_by_school(applicants: DataFrame, k: int = 10) -> DataFrame:
    """Admitted students scoring at least their school's k-th best score (ties kept).

    ``rank`` = 1 + number of the school's scored admits with a strictly higher
    score. Works on a (school, score) histogram: only each school's k highest
    distinct scores can qualify, so the window runs on at most k rows per
    school after a map-side group limit, never on the student rows.
    """
    admitted = admitted_students(applicants).where(F.col("score").isNotNull())
    hist = admitted.groupBy("school_code", "score").agg(F.count(F.lit(1)).alias("n"))
    by_score = Window.partitionBy("school_code").orderBy(F.col("score").desc())
    top = hist.withColumn("pos", F.row_number().over(by_score)).where(F.col("pos") <= k)
    higher = top.withColumn(
        "higher", F.coalesce(F.sum("n").over(by_score.rowsBetween(Window.unboundedPreceding, -1)),
                             F.lit(0)))
    ranks = higher.where(F.col("higher") < k).select(
        "school_code", "score", (F.col("higher") + 1).cast("int").alias("rank"))
    # At most k rows per school, so they go to the students.
    return (admitted.join(F.broadcast(ranks), ["school_code", "score"], "inner")
            .select("school_code", "student_id", "score", "rank"))


def school_score_quantiles(applicants: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th, 90th percentile score of each school's scored admits."""
    q = F.percentile_approx("score", [0.1, 0.5, 0.9], accuracy)
    return (admitted_students(applicants).where(F.col("score").isNotNull())
            .groupBy("school_code")
            .agg(F.count(F.lit(1)).alias("n_scored"), q.alias("q"))
            .select("school_code", "n_scored", F.col("q")[0].alias("p10"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")))


def district_score_quantiles(applicants: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate score quartiles of the scored students of each home district."""
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy)
    students = distinct_students(applicants.where(F.col("score").isNotNull()),
                                 ["score", "home_district"])
    return (students.groupBy("home_district")
            .agg(F.count(F.lit(1)).alias("n_scored"), q.alias("q"))
            .select("home_district", "n_scored", F.col("q")[0].alias("q1"),
                    F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")))


def school_applicant_reach(applicants: DataFrame, log2_slots: int = 14) -> DataFrame:
    """Approximate distinct students listing each school in any slot (HyperLogLog sketch).

    The sketch ignores repeats, so neither repeated rows nor a school listed
    twice by one student inflate the estimate, and no de-duplication shuffle
    is needed.
    """
    codes = applicants.select("student_id", F.explode(F.array(*[F.col(f"school_code_{k}")
                                                                for k in range(1, N_SLOTS + 1)]))
                              .alias("school_code"))
    return (codes.where(F.col("school_code").isNotNull()).groupBy("school_code")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("student_id", log2_slots)).alias("approx_students")))


# ---------------------------------------------------------------- market counts

def _slot_rows(applicants: DataFrame) -> DataFrame:
    """(student_id, slot, school_code, program) for every slot of every row, repeats included."""
    return applicants.select("student_id", F.inline(slot_entries()))


def program_counts(applicants: DataFrame) -> DataFrame:
    """One row: distinct students, distinct non-blank programs, distinct (school, program) pairs.

    Programs compare exactly as stored; a pair needs a school and a non-blank program.
    """
    n_students = distinct_students(applicants, ["student_id"]).agg(F.count("student_id").alias("n_students"))
    slots = _slot_rows(applicants).where(non_blank(F.col("program")))
    programs = slots.agg(
        F.count_distinct("program").alias("n_programs"),
        F.count_distinct(F.col("school_code"), F.col("program")).alias("n_school_programs"))
    return combine_rows(n_students, programs)


def market_counts(applicants: DataFrame, schools_raw: DataFrame) -> DataFrame:
    """Students, directory schools, distinct programs and distinct school-program pairs."""
    n_schools = canonical_schools(schools_raw).agg(F.count(F.lit(1)).alias("n_schools"))
    return combine_rows(program_counts(applicants), n_schools).select(
        "n_students", "n_schools", "n_programs", "n_school_programs")


def home_district_applicants(applicants: DataFrame, schools_raw: DataFrame) -> DataFrame:
    """Students listing some school with any directory row in their own home district."""
    return _home_applicant_rows(applicants, schools_raw).agg(
        F.count_distinct("student_id").alias("n_students"))


def _home_applicant_rows(applicants: DataFrame, schools_raw: DataFrame) -> DataFrame:
    """(student_id, home_district) rows of slots whose school has a row in that district.

    Exact text match; '' equals ''; a NULL district matches nothing. Uses the
    raw directory, so any row of a code can match.
    """
    pairs = school_district_pairs(schools_raw)
    slots = (applicants.where(F.col("home_district").isNotNull())
             .select("student_id", "home_district",
                     F.explode(F.array(*[F.col(f"school_code_{k}") for k in range(1, N_SLOTS + 1)]))
                     .alias("school_code"))
             .where(F.col("school_code").isNotNull()))
    cond = ((slots["school_code"] == pairs["school_code"])
            & (slots["home_district"] == pairs["school_district"]))
    return slots.join(pairs, cond, "left_semi")


def admissions_overview(applicants: DataFrame, schools_raw: DataFrame) -> DataFrame:
    """One-row market overview: counts, home-district applicants, lowest cutoff, mean quality."""
    counts = market_counts(applicants, schools_raw)
    home = home_district_applicants(applicants, schools_raw).withColumnRenamed(
        "n_students", "n_home_applicants")
    summary = school_stats_summary(applicants).select("lowest_cutoff", "mean_quality")
    return combine_rows(counts, home, summary).select(
        "n_students", "n_schools", "n_programs", "n_school_programs", "n_home_applicants",
        "lowest_cutoff", "mean_quality")


# ---------------------------------------------------------------- programs and profiles

def program_profile(applicants: DataFrame, schools_raw: DataFrame, nulls: str = "propagate") -> DataFrame:
    """Size, cutoff and quality per (school, program), placement counted among complete entries.

    ``choice`` labels the pair as ``code,program``; district and coordinates
    come from the code's canonical directory row.
    """
    admitted = admitted_choice(applicants, "complete")
    stats = (admitted.groupBy("school_code", "program")
             .agg(F.count(F.lit(1)).alias("size"),
                  agg_min(F.col("score"), nulls).alias("cutoff"),
                  agg_mean(F.col("score"), nulls).alias("quality")))
    canon = canonical_schools(schools_raw).select("school_code", "school_district", "school_lon",
                                                  "school_lat")
    return (stats.join(canon, "school_code", "left")
            .select(F.concat_ws(",", F.col("school_code").cast("string"), F.col("program")).alias("choice"),
                    "school_code", "program", "size", "cutoff", "quality",
                    "school_district", "school_lon", "school_lat"))


def school_profile(applicants: DataFrame, schools_raw: DataFrame) -> DataFrame:
    """Canonical directory row of every school with its admission statistics (size 0 if none)."""
    canon = canonical_schools(schools_raw)
    stats = school_stats(applicants)
    return (canon.join(stats, "school_code", "left")
            .select("school_code", "school_name", "school_district", "school_lon", "school_lat",
                    F.coalesce(F.col("size"), F.lit(0).cast("bigint")).alias("size"),
                    "cutoff", "quality"))


def program_demand(applicants: DataFrame) -> DataFrame:
    """Applications, distinct applicants and admissions per program name as stored."""
    students = distinct_students(applicants, LIST_COLS + ["placement"], by_hash=True)
    apps = students.select("placement", F.filter(slot_entries(), is_complete).alias("entries")).select(
        "placement", F.col("entries.program").alias("programs"), F.posexplode("entries").alias("at", "e")).select(
        "placement", "programs", "at", "e.slot", "e.program")
    # A student counts at the first entry with the program, so students need not be told apart.
    first = F.array_position("programs", F.col("program")) == F.col("at") + 1
    return (apps.groupBy("program")
            .agg(F.count(F.lit(1)).alias("n_applications"),
                 F.count_if(first).alias("n_students"),
                 F.count(F.when(F.col("slot") == F.col("placement"), F.lit(1))).alias("n_admitted")))


def choice_outcomes(applicants: DataFrame) -> DataFrame:
    """Complete choices that admitted or refused their student, one row each.

    A choice refused its student when they were placed nowhere, or at a later
    slot with another school or program. Columns: ``student_id, score, slot,
    school_code, program, admitted``.
    """
    placed, p = placed_entry("slot"), F.col("placement")
    # Placements are resolved before copies are dropped: afterwards every choice would resolve its own again.
    # The list stays in its columns until then, as an array of it takes twice the memory.
    students = distinct_students(applicants.select(
        "student_id", "score", (p.isNull() | (p == 99)).alias("unplaced"), F.when(is_complete(placed), p).alias("own_slot"),
        placed["school_code"].alias("own_school"), placed["program"].alias("own_program"), *LIST_COLS))
    listed = students.select("student_id", "score", "unplaced", "own_slot", "own_school", "own_program",
                             F.inline(F.filter(slot_entries(), is_complete)))
    has_own, own_slot = F.col("own_slot").isNotNull(), F.col("own_slot")
    is_own = has_own & (F.col("slot") == own_slot)
    other = (F.col("school_code") != F.col("own_school")) | (F.col("program") != F.col("own_program"))
    refused = F.col("unplaced") | (has_own & (F.col("slot") < own_slot) & other)
    return listed.filter(is_own | refused).select(
        "student_id", "score", "slot", "school_code", "program", is_own.alias("admitted"))


def placement_consistency(outcomes: DataFrame, program_seats: DataFrame) -> DataFrame:
    """Admitted students who scored below a student refused the same program in the same slot.

    ``outcomes`` comes from :func:`choice_outcomes`; as it is read three times,
    pass a stored table. ``n_refused_above`` counts the refused students with a
    higher score and ``top_refused_score`` is the best of them. ``free_seats``
    are the program's seats less everyone admitted to it, NULL when no seats
    are reported. Missing scores never compare.

    Students are not compared with each other: refusals are counted per score,
    and a running total over the scores of a program answers for all students.
    """
    pair = ["school_code", "program"]
    taken = outcomes.filter("admitted").groupBy(pair).agg(F.count("*").alias("taken"))
    free = program_seats.groupBy(pair).agg(F.sum("seats").alias("seats")).join(taken, pair, "left").select(
        *pair, (F.col("seats") - F.coalesce("taken", F.lit(0))).alias("free_seats"))
    level = [*pair, "slot", "score"]
    above = Window.partitionBy(*pair, "slot").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = (outcomes.filter("score IS NOT NULL").groupBy(level).agg(F.count_if(~F.col("admitted")).alias("refused"))
              .select(*level, F.sum("refused").over(above).alias("n_refused_above"),
                      F.max(F.when(F.col("refused") > 0, F.col("score"))).over(above).alias("top_refused_score"))
              .filter("n_refused_above > 0").join(free, pair, "left"))
    return outcomes.filter("admitted").join(levels, level).select(
        "student_id", *level, "n_refused_above", "top_refused_score", "free_seats")


def school_program_capacity(applicants: DataFrame, program_seats: DataFrame) -> DataFrame:
    """Seats granted to each program of each school against the students admitted to it.

    A pair appears when it has a grant or an admitted student. Programs compare
    exactly as stored. ``free_seats`` is negative where more students were
    admitted than seats granted, and NULL without a known number of seats.
    """
    admitted = (admitted_choice(applicants, "slot")
                .where(F.col("school_code").isNotNull() & non_blank(F.col("program")))
                .groupBy("school_code", "program").agg(F.count(F.lit(1)).alias("n_admitted")))
    seats = program_seats.groupBy("school_code", "program").agg(F.sum("seats").alias("seats"))
    n_admitted = F.coalesce("n_admitted", F.lit(0).cast("bigint"))
    return seats.join(admitted, ["school_code", "program"], "full").select(
        "school_code", "program", "seats", n_admitted.alias("n_admitted"),
        (F.col("seats") - n_admitted).alias("free_seats"))


def school_head_to_head(applicants: DataFrame) -> DataFrame:
    """For every two schools that students list together: how many rank which of them higher.

    A list has at most six schools, so a student adds at most fifteen pairs;
    they are counted before the shuffle.
    """
    students = distinct_students(applicants, [f"school_code_{k}" for k in range(1, N_SLOTS + 1)])
    codes = F.filter(F.array_distinct(F.array(*[F.col(f"school_code_{k}") for k in range(1, N_SLOTS + 1)])),
                     lambda c: c.isNotNull())
    above = (students.select(codes.alias("codes")).select("codes", F.posexplode("codes").alias("at", "higher"))
             .select("higher", F.explode(F.slice("codes", F.col("at") + 2, F.lit(N_SLOTS))).alias("lower")))
    a_first = F.col("higher") < F.col("lower")
    return (above.groupBy(F.least("higher", "lower").alias("school_a"), F.greatest("higher", "lower").alias("school_b"))
            .agg(F.count(F.lit(1)).alias("n_both"), F.count(F.when(a_first, 1)).alias("n_prefer_a"),
                 F.count(F.when(~a_first, 1)).alias("n_prefer_b")))


# ---------------------------------------------------------------- distances

def _school_points(schools_raw: DataFrame) -> DataFrame:
    return canonical_schools(schools_raw).select("school_code", "school_lon", "school_lat")


def with_miles(rows: DataFrame, schools_raw: DataFrame, districts: DataFrame) -> DataFrame:
    """Add ``miles`` from ``home_district`` to ``school_code`` (flat-earth formula)."""
    homes = district_points(districts).withColumnRenamed("district", "home_district")
    joined = rows.join(_school_points(schools_raw), "school_code", "left").join(
        homes, "home_district", "left")
    return joined.withColumn("miles", flat_miles(F.col("school_lon"), F.col("school_lat"),
                                                 F.col("home_lon"), F.col("home_lat")))


def application_distance(applicants: DataFrame, schools_raw: DataFrame, districts: DataFrame) -> DataFrame:
    """Miles from home district to the school of every slot (empty slots included)."""
    students = distinct_students(applicants, LIST_COLS + ["home_district"])
    slots = ranked_choices(students, keep=("home_district",))
    return with_miles(slots, schools_raw, districts).select(
        "student_id", "slot", "school_code", "program", "home_district", "miles")


def group_distances(districts: DataFrame, schools_raw: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``miles`` to ``pairs`` of home district and school group.

    A group's distance is that to its nearest school with known coordinates;
    NULL when the district or every school of the group has none.
    """
    homes = district_points(districts).withColumnRenamed("district", "home_district")
    points = _school_points(schools_raw).select(school_group(F.col("school_code")).alias("school_group"),
                                                "school_lon", "school_lat")
    miles = flat_miles(F.col("school_lon"), F.col("school_lat"), F.col("home_lon"), F.col("home_lat"))
    nearest = (pairs.select("home_district", "school_group").distinct().join(homes, "home_district")
               .join(points, "school_group").groupBy("home_district", "school_group").agg(F.min(miles).alias("miles")))
    return pairs.join(nearest, ["home_district", "school_group"], "left")


def admitted_distance_stats(applicants: DataFrame, schools_raw: DataFrame, districts: DataFrame) -> DataFrame:
    """Per school: admitted count, count with known distance, mean and max miles."""
    admitted = admitted_students(applicants, extra=("home_district",))
    dist = with_miles(admitted, schools_raw, districts)
    return (dist.groupBy("school_code")
            .agg(F.count(F.lit(1)).alias("n_admitted"), F.count("miles").alias("n_known"),
                 F.avg("miles").alias("mean_miles"), F.max("miles").alias("max_miles")))


def distance_by_slot(applicants: DataFrame, schools_raw: DataFrame, districts: DataFrame) -> DataFrame:
    """Per slot: applications, those with known distance and their mean miles."""
    dist = application_distance(applicants, schools_raw, districts).where(
        F.col("school_code").isNotNull())
    return (dist.groupBy("slot")
            .agg(F.count(F.lit(1)).alias("n_applications"), F.count("miles").alias("n_known"),
                 F.avg("miles").alias("mean_miles")))


def district_school_flows(applicants: DataFrame, schools_raw: DataFrame) -> DataFrame:
    """Admitted students by (home district, canonical district of their school)."""
    admitted = admitted_students(applicants, extra=("home_district",))
    canon = canonical_schools(schools_raw).select("school_code", "school_district")
    flows = (admitted.join(canon, "school_code", "left")
             .groupBy("home_district", "school_district")
             .agg(F.count(F.lit(1)).alias("n_admitted")))
    same = F.coalesce(F.col("home_district") == F.col("school_district"), F.lit(False))
    return flows.select("home_district", "school_district", "n_admitted", same.alias("same_district"))


def located_flows(applicants: DataFrame, schools_raw: DataFrame, districts: DataFrame) -> DataFrame:
    """``district_school_flows`` between districts that both have coordinates."""
    points = district_points(districts).dropna()
    flows = district_school_flows(applicants, schools_raw)
    for end in ("home_district", "school_district"):
        flows = flows.join(points.select(F.col("district").alias(end)), end, "left_semi")
    return flows.select("home_district", "school_district", "n_admitted")


def district_miles(flows: DataFrame, districts: DataFrame) -> DataFrame:
    """Miles from every home district to every school district that occur in ``flows``."""
    points = district_points(districts)
    homes = flows.select("home_district").distinct().join(
        points.withColumnRenamed("district", "home_district"), "home_district")
    ends = flows.select("school_district").distinct().join(points.select(
        F.col("district").alias("school_district"), F.col("home_lon").alias("school_lon"),
        F.col("home_lat").alias("school_lat")), "school_district")
    pairs = expand_choice_sets(homes.withColumn("own", F.lit("")), ends, "own", "school_district")
    return pairs.select("home_district", F.col("_alt").alias("school_district"), flat_miles(
        F.col("school_lon"), F.col("school_lat"), F.col("home_lon"), F.col("home_lat")).alias("miles"))


# ---------------------------------------------------------------- per-student reports

def _outcome_columns():
    p = F.col("placement")
    entry = placed_entry("slot")
    admitted = p.between(1, N_SLOTS) & entry["school_code"].isNotNull()
    return p, entry, admitted


def placement_outcomes(applicants: DataFrame) -> DataFrame:
    """How many students got their k-th choice, an empty slot, no place, or an unusable placement."""
    p, entry, admitted = _outcome_columns()
    outcome = (F.when(p.isNull() | (p == 99), F.lit("unplaced"))
               .when(~p.between(1, N_SLOTS), F.lit("invalid"))
               .when(entry["school_code"].isNull(), F.lit("empty slot"))
               .otherwise(F.concat(F.lit("slot "), p.cast("string"))))
    students = distinct_students(applicants.select("student_id", "score", outcome.alias("outcome")))
    return (students.groupBy("outcome")
            .agg(F.count(F.lit(1)).alias("n_students"), F.avg("score").alias("mean_score")))


def invalid_placements(applicants: DataFrame) -> DataFrame:
    """Students whose placement cannot be resolved to a listed school and program."""
    p, entry, _ = _outcome_columns()
    reason = (F.when(~p.between(1, N_SLOTS), F.lit("out_of_range"))
              .when(entry["school_code"].isNull(), F.lit("empty_slot"))
              .when(~non_blank(entry["program"]), F.lit("no_program")))
    rows = (applicants.where(p.isNotNull() & (p != 99))
            .select("student_id", "placement", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
    return distinct_students(rows)


def choice_list_lengths(applicants: DataFrame) -> DataFrame:
    """Students and admissions by number of listed schools."""
    _, _, admitted = _outcome_columns()
    rows = applicants.select("student_id", n_listed().alias("n_listed"),
                             admitted.alias("admitted"))
    return (distinct_students(rows).groupBy("n_listed")
            .agg(F.count(F.lit(1)).alias("n_students"),
                 F.count(F.when(F.col("admitted"), F.lit(1))).alias("n_admitted")))


def placement_by_score_band(applicants: DataFrame, width: int = 50) -> DataFrame:
    """Admission rate and first-choice success by score band of ``width`` points."""
    p, _, admitted = _outcome_columns()
    band = (F.floor(F.col("score") / F.lit(width)) * F.lit(width)).cast("int")
    rows = applicants.select("student_id", band.alias("band"), admitted.alias("admitted"),
                             (admitted & (p == 1)).alias("first"))
    return (distinct_students(rows).groupBy("band")
            .agg(F.count(F.lit(1)).alias("n_students"),
                 F.count(F.when(F.col("admitted"), F.lit(1))).alias("n_admitted"),
                 F.count(F.when(F.col("first"), F.lit(1))).alias("n_first"))
            .withColumn("admit_rate", F.col("n_admitted") / F.col("n_students")))


def school_demand(applicants: DataFrame) -> DataFrame:
    """Per listed school: distinct students listing it, listing it first, and admitted to it.

    Each student contributes one row per distinct listed code, flagged as first
    choice and as admission, so a single grouped aggregate answers all three.
    """
    _, entry, admitted = _outcome_columns()
    codes = F.filter(F.array_distinct(F.array(*[F.col(f"school_code_{k}")
                                                for k in range(1, N_SLOTS + 1)])),
                     lambda c: c.isNotNull())
    rows = applicants.select("student_id", codes.alias("codes"), first_school().alias("first"),
                             F.when(admitted, entry["school_code"]).alias("admitted_code"))
    exploded = distinct_students(rows, by_hash=True).select(
        F.explode("codes").alias("school_code"), "first", "admitted_code")
    return (exploded.groupBy("school_code")
            .agg(F.count(F.lit(1)).alias("n_listing"),
                 F.count(F.when(F.col("school_code") == F.col("first"), F.lit(1))).alias("n_first"),
                 F.count(F.when(F.col("school_code") == F.col("admitted_code"), F.lit(1)))
                 .alias("n_admitted")))


def first_choice_demand(applicants: DataFrame) -> DataFrame:
    """Students naming each school as their first listed choice."""
    rows = applicants.select("student_id", first_school().alias("school_code"))
    return (distinct_students(rows).where(F.col("school_code").isNotNull())
            .groupBy("school_code").agg(F.count(F.lit(1)).alias("n_first")))


def unknown_school_codes(applicants: DataFrame, schools_raw: DataFrame) -> DataFrame:
    """Listed codes with no directory row: applications and distinct students listing each."""
    students = distinct_students(applicants, CODE_COLS)
    # A student counts at the first slot with the code, so students need not be told apart.
    apps = (students.select(F.array(*CODE_COLS).alias("codes")).select("codes", F.posexplode("codes").alias("at", "school_code"))
            .where(F.col("school_code").isNotNull())
            .select("school_code", (F.array_position("codes", F.col("school_code")) == F.col("at") + 1).alias("first")))
    known = schools_raw.select("school_code").distinct()
    return (apps.join(known, "school_code", "left_anti")
            .groupBy("school_code")
            .agg(F.count(F.lit(1)).alias("n_applications"), F.count_if("first").alias("n_students")))


def duplicate_applicant_rows(applicants: DataFrame) -> DataFrame:
    """Student numbers with two or more rows, and whether those rows are identical."""
    # All rows of a student meet in one task, which then counts both versions and rows.
    versions = applicants.repartition("student_id").groupBy(*applicants.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy("student_id")
            .agg(F.sum("_n").alias("n_rows"), (F.count(F.lit(1)) == 1).alias("identical"))
            .where(F.col("n_rows") >= 2)
            .select("student_id", "n_rows", "identical"))


def district_summary(applicants: DataFrame, schools_raw: DataFrame, districts: DataFrame) -> DataFrame:
    """Per home district as stored: known, students, scores, admissions, home-district applicants."""
    _, _, admitted = _outcome_columns()
    rows = applicants.select("student_id", "home_district", "score", admitted.alias("admitted"))
    per_district = (distinct_students(rows).groupBy("home_district")
                    .agg(F.count(F.lit(1)).alias("n_students"), F.count("score").alias("n_scored"),
                         F.avg("score").alias("mean_score"),
                         F.count(F.when(F.col("admitted"), F.lit(1))).alias("n_admitted")))
    home = (_home_applicant_rows(applicants, schools_raw).groupBy("home_district")
            .agg(F.count_distinct("student_id").alias("n_home_applicants"))
            .withColumnRenamed("home_district", "_hd"))
    names = districts.select(F.col("district").alias("_d")).distinct()
    out = (per_district
           .join(home, per_district["home_district"].eqNullSafe(home["_hd"]), "left")
           .join(names, per_district["home_district"] == names["_d"], "left"))
    return out.select("home_district", F.col("_d").isNotNull().alias("known"), "n_students",
                      "n_scored", "mean_score", "n_admitted",
                      F.coalesce(F.col("n_home_applicants"), F.lit(0).cast("bigint"))
                      .alias("n_home_applicants"))


# ---------------------------------------------------------------- collapsed alternatives

def collapse_choices(applicants: DataFrame) -> DataFrame:
    """Every listed choice with its school group, program group and collapsed ``alt``."""
    students = distinct_students(applicants, LIST_COLS)
    apps = students.select("student_id", F.inline(slot_entries())).where(
        F.col("school_code").isNotNull())
    return apps.select("student_id", "slot", "school_code", "program",
                       school_group(F.col("school_code")).alias("school_group"),
                       program_group(F.col("program")).alias("program_group"),
                       choice_alt(F.col("school_code"), F.col("program")).alias("alt"))


def ranked_alternatives(applicants: DataFrame) -> DataFrame:
    """Every alternative a student listed, once, at the ``place`` of its first slot."""
    alts = F.array_distinct(F.transform(F.filter(slot_entries(), is_school),
                                        lambda e: choice_alt(e["school_code"], e["program"])))
    students = distinct_students(applicants.select("student_id", "home_district", alts.alias("alts")))
    return students.select("student_id", "home_district", F.posexplode("alts").alias("place", "alt"))


def collapsed_admitted(applicants: DataFrame) -> DataFrame:
    """Admitted students (placement counted among entries naming a school) with their ``alt``."""
    adm = admitted_choice(applicants, "has_school")
    return adm.select("student_id", "school_code", "program", "score",
                      school_group(F.col("school_code")).alias("school_group"),
                      program_group(F.col("program")).alias("program_group"),
                      choice_alt(F.col("school_code"), F.col("program")).alias("alt"))


def collapsed_choice_stats(applicants: DataFrame, nulls: str = "propagate") -> DataFrame:
    """Cutoff and quality of each collapsed alternative over its admitted students."""
    return (collapsed_admitted(applicants).groupBy("alt")
            .agg(agg_min(F.col("score"), nulls).alias("cutoff"),
                 agg_mean(F.col("score"), nulls).alias("quality")))


def group_quality_pivot(applicants: DataFrame) -> DataFrame:
    """Quality of each school group's four program groups side by side.

    One grouped aggregate with a conditional count and mean per program group
    (a pivot written out), so there is a single shuffle and no extra pass to
    discover pivot values.
    """
    adm = collapsed_admitted(applicants).where(F.col("program_group").isNotNull())
    aggs = []
    for pg in PROGRAM_GROUP_ORDER:
        in_group = F.col("program_group") == F.lit(pg)
        n = F.count(F.when(in_group, F.lit(1)))
        scored = F.count(F.when(in_group, F.col("score")))
        mean = F.avg(F.when(in_group, F.col("score")))
        aggs.append(F.when((n > 0) & (n == scored), mean).alias(f"{pg.lower()}_quality"))
    return adm.groupBy("school_group").agg(*aggs)


def estimation_sample(applicants: DataFrame, k: int = 20000) -> DataFrame:
    """First listed choice, collapsed, with its quality, for the top-k scorers (ties kept).

    Candidates are students with a score and at least one listed school; each
    takes the alternative of their lowest-numbered listed school. The k-th
    highest candidate score is found from a score histogram, so the cut costs
    one small aggregate instead of a global sort. Columns:
    ``student_id, alt, quality, score``.
    """
    quality = collapsed_choice_stats(applicants).select("alt", "quality")
    entry = first_school_entry()
    listed = applicants.where(F.col("score").isNotNull() & first_school().isNotNull())
    cut = kth_largest(distinct_students(listed, ["score"]), "score", k).first()["threshold"]
    # A literal, so that the scan reads only the rows at or above the cut.
    top = distinct_students(listed.where(F.col("score") >= F.lit(cut)).select(
        "student_id", "score", choice_alt(entry["school_code"], entry["program"]).alias("alt")))
    return top.join(quality, "alt", "left").select("student_id", "alt", "quality", "score")

