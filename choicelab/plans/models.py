"""Discrete-choice jobs on the estimation sample.

The estimation sample - each top-scoring student's first listed choice,
collapsed to (school group, program group), with the quality of that
alternative - is computed once per job and written below the shared folder
(``spark.checkpoint.dir``); model steps read it back, so iterative fits work
from stored data with a short lineage.

Jobs named ``*_given_*`` evaluate coefficients saved in ``choice_coefs``;
the others fit their own.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from choicelab.operators import admissions as adm
from choicelab.operators import conditional as cl
from choicelab.operators import multinomial as mnl
from choicelab.operators.choices import distinct_students
from choicelab.operators.nested import fit_nested
from choicelab.operators.newton import Maximum
from choicelab.operators.rank_ordered import fit_latent_classes, fit_rank_ordered
from choicelab.operators.tables import exclude_matching, expand_choice_sets
from choicelab.plans.reports import STUDENT_SLOTS_SQL
from choicelab.session import fresh_dir, write_table
from choicelab.sources import tables
from choicelab.sources.csv_io import read_csv, write_csv

log = logging.getLogger(__name__)

SAMPLE_SIZE = 20000
RESTRICTED_PATTERN = "Others"


def estimation_sample_table(spark: SparkSession, source_dir: str, k: int = SAMPLE_SIZE) -> DataFrame:
    """Top-k scorers' first choices with alternative quality; written as a table."""
    sample = adm.estimation_sample(tables.applicants(spark, source_dir), k)
    return write_table(sample, fresh_dir(spark, "estimation_sample"))


def _sample(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimation_sample_table(spark, source_dir)


def _coefs(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.choice_coefs(spark, source_dir)


# ---------------------------------------------------------------- sample summaries

def sample_choice_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sampled students per alternative and their share of the sample."""
    sample = _sample(spark, source_dir)
    total = sample.agg(F.count(F.lit(1))).scalar()
    return (sample.groupBy("alt").agg(F.count(F.lit(1)).alias("n_students"))
            .withColumn("share", F.col("n_students") / total))


def first_choice_program_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """0/1 indicators of the program group of each sampled first choice."""
    sample = _sample(spark, source_dir)
    group = F.expr("substr(alt, instr(alt, ' ') + 1)")
    return sample.select("student_id", *[
        F.coalesce((group == F.lit(name)).cast("int"), F.lit(0)).alias(name.lower())
        for name in ("Arts", "Economics", "Science", "Others")])


def choice_set_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long choice table: every sampled student with every alternative, own choice flagged.

    Rows with unknown quality are dropped; the alternatives are the distinct
    (alt, quality) of the remaining rows.
    """
    sample = _sample(spark, source_dir).where(F.col("quality").isNotNull())
    alts = sample.select("alt", "quality").distinct()
    rows = expand_choice_sets(sample.select("student_id", F.col("alt").alias("own")), alts,
                              chooser_alt="own")
    return rows.select("student_id", F.col("_alt").alias("alt"), "quality", "chosen")


# ---------------------------------------------------------------- multinomial logit

def _fit_mnl(spark: SparkSession, source_dir: str):
    sample = _sample(spark, source_dir)
    return sample, mnl.fit_multinomial(sample)


def _with_counts(fit: mnl.MultinomialFit) -> DataFrame:
    n = fit.counts.groupBy("alt").agg(F.sum("n").alias("n_chosen"))
    return fit.coefficients.join(n, "alt", "left").select(
        "alt", F.coalesce("n_chosen", F.lit(0).cast("bigint")).alias("n_chosen"),
        "intercept", "score_coef")


def _write_fit_report(spark: SparkSession, name: str, report: dict) -> str:
    """Store the fit's convergence report as a one-row JSON table beside the results."""
    path = fresh_dir(spark, name)
    spark.createDataFrame([(json.dumps(report, default=str),)], "report string").write.text(path)
    return path


def mnl_fit_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fitted intercept and score coefficient per alternative (base 0, 0).

    Whether the fit converged is logged and stored in a report table.
    """
    _, fit = _fit_mnl(spark, source_dir)
    _write_fit_report(spark, "mnl_fit_report", fit.report())
    return _with_counts(fit)


def mnl_fit_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-likelihood at the estimate and at zero, deviance, AIC, pseudo R^2."""
    sample, fit = _fit_mnl(spark, source_dir)
    return fit_summary(sample, fit.coefficients)


def fit_summary(sample: DataFrame, coefs: DataFrame) -> DataFrame:
    """Goodness of fit of given coefficients on the sample they were fitted to."""
    n_alts = coefs.select(F.count_distinct("alt")).scalar()
    nll, null = F.col("neg_log_likelihood"), F.col("null_neg_log_likelihood")
    return mnl.mnl_neg_log_likelihood(sample, coefs).select(
        F.col("n_choosers").alias("n_students"), n_alts.alias("n_alts"), nll, null, (2 * nll).alias("deviance"),
        (2 * nll + 4 * (n_alts - 1)).alias("aic"), F.when(null != 0, 1 - nll / null).alias("pseudo_r2"))


def multinomial_logit_study(spark: SparkSession, source_dir: str, sample: DataFrame | None = None) -> DataFrame:
    """Fit, save the coefficients as CSV, refit from them, and report marginal effects.

    The first fit's coefficients are written as a headered CSV (alt labels,
    NA for missing) and read back as the starting values of the final fit;
    both fits' convergence reports are stored. Returns per alternative:
    n_chosen, intercept, score_coef and the average marginal effect of score.
    """
    sample = sample or _sample(spark, source_dir)
    first = mnl.fit_multinomial(sample)
    csv_path = fresh_dir(spark, "mnl_coefficients_csv")
    write_csv(first.coefficients, csv_path)
    start = read_csv(spark, csv_path, mnl.COEF_SCHEMA)
    final = mnl.fit_multinomial(sample, start=start)
    _write_fit_report(spark, "mnl_study_report", {"first": first.report(), "final": final.report(),
                                                  "coefficients_csv": csv_path})
    effects = mnl.mnl_marginal_effects(sample, final.coefficients).withColumnRenamed(
        "effect", "avg_marginal_effect")
    return _with_counts(final).join(effects, "alt", "left")


def mnl_probabilities_given(spark: SparkSession, source_dir: str) -> DataFrame:
    coefs = mnl.multinomial_coefficients(_coefs(spark, source_dir))
    return mnl.mnl_probabilities(_sample(spark, source_dir), coefs)


def mnl_probabilities_clamped_given(spark: SparkSession, source_dir: str) -> DataFrame:
    coefs = mnl.multinomial_coefficients(_coefs(spark, source_dir))
    return mnl.mnl_probabilities_clamped(_sample(spark, source_dir), coefs)


def mnl_neg_log_likelihood_given(spark: SparkSession, source_dir: str) -> DataFrame:
    coefs = mnl.multinomial_coefficients(_coefs(spark, source_dir))
    return mnl.mnl_neg_log_likelihood(_sample(spark, source_dir), coefs)


def mnl_marginal_effects_given(spark: SparkSession, source_dir: str) -> DataFrame:
    coefs = mnl.multinomial_coefficients(_coefs(spark, source_dir))
    return mnl.mnl_marginal_effects(_sample(spark, source_dir), coefs)


def mnl_predicted_counts_given(spark: SparkSession, source_dir: str) -> DataFrame:
    coefs = mnl.multinomial_coefficients(_coefs(spark, source_dir))
    return mnl.mnl_predicted_counts(_sample(spark, source_dir), coefs)


# ---------------------------------------------------------------- conditional logit

def clogit_fit_row(spark: SparkSession, source_dir: str, sample: DataFrame | None = None) -> DataFrame:
    """Quality coefficient, its standard error and the fitted negative log-likelihood."""
    sample = sample or _sample(spark, source_dir)
    n_dropped = sample.where(F.col("quality").isNull()).count()
    fit = cl.fit_conditional_shared(cl.alternative_table(sample))
    schema = ("gamma double, std_error double, neg_log_likelihood double, n_students bigint, "
              "n_alts bigint, n_dropped bigint")
    return spark.createDataFrame([(fit.gamma, fit.std_error, fit.neg_log_likelihood,
                                   fit.n_students, fit.n_alts, n_dropped)], schema)


def clogit_constants_given_gamma(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alternative constants given the saved quality coefficient."""
    alts = cl.alternative_table(_sample(spark, source_dir))
    return cl.clogit_constants(alts, cl.conditional_gamma(_coefs(spark, source_dir)))


def _given_alternatives(spark: SparkSession, source_dir: str):
    sample = _sample(spark, source_dir)
    coefs = _coefs(spark, source_dir)
    constants = cl.conditional_constants(coefs)
    alts = (sample.where(F.col("quality").isNotNull())
            .select("alt", "quality").distinct()
            .join(constants, "alt", "inner"))
    return sample, alts, cl.conditional_gamma(coefs)


def clogit_probabilities_given(spark: SparkSession, source_dir: str) -> DataFrame:
    _, alts, gamma = _given_alternatives(spark, source_dir)
    return cl.clogit_probabilities(alts, gamma).select("alt", "quality", "constant", "prob")


def clogit_probabilities_clamped_given(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shares under the rule that bounds every alternative, the base included."""
    _, alts, gamma = _given_alternatives(spark, source_dir)
    return cl.clogit_probabilities_clamped(alts, gamma).select("alt", "quality", "prob")


def _choices_with_miles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The estimation sample with each student's home district and the miles to their own alternative.

    An alternative stands for a school group, and its distance is that to the
    group's nearest school. Students without a known distance are left out.
    """
    homes = distinct_students(tables.applicants(spark, source_dir), ["home_district"])
    sample = _sample(spark, source_dir).join(homes, "student_id").withColumn("school_group", F.substring("alt", 1, 3))
    return adm.group_distances(tables.districts(spark, source_dir), tables.school_directory(spark, source_dir),
                               sample).where(F.col("miles").isNotNull())


def _miles_to_all(spark: SparkSession, source_dir: str, choices: DataFrame, *attributes: str) -> DataFrame:
    """Every home district in ``choices`` with every alternative in it, its ``attributes`` and the miles."""
    sets = expand_choice_sets(choices.select("home_district", F.lit("").alias("own")).distinct(),
                              choices.select("alt", *attributes).distinct(), chooser_alt="own")
    pairs = sets.select("home_district", F.col("_alt").alias("alt"), *attributes,
                        F.substring("_alt", 1, 3).alias("school_group"))
    return adm.group_distances(tables.districts(spark, source_dir), tables.school_directory(spark, source_dir), pairs)


def _district_choice_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sampled students by home district and chosen alternative, if its quality and distance are known."""
    return write_table(
        _choices_with_miles(spark, source_dir).where(F.col("quality").isNotNull())
        .groupBy("home_district", "alt", "quality").agg(F.count(F.lit(1)).alias("n")),
        fresh_dir(spark, "district_choices"))


def _coefficient_rows(spark: SparkSession, terms: Sequence[str], fit: Maximum, **same) -> DataFrame:
    """One row per term with its estimate and standard error; ``same`` and the likelihood stand on every row."""
    errors = np.sqrt(np.diag(np.linalg.pinv(fit.terms.information)))
    counts = "".join(f"{name} bigint, " for name in same)
    return spark.createDataFrame(
        [(term, float(b), float(e), *same.values(), -fit.terms.value)
         for term, b, e in zip(terms, fit.point, errors, strict=True)],
        f"term string, estimate double, std_error double, {counts}neg_log_likelihood double")


def clogit_quality_distance_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conditional logit of first choice on the quality of an alternative and its distance from home.

    Students whose own alternative has no known quality or distance are left
    out. Students of one district face the same distances, so the fit works on
    one choice set per district with counts.
    """
    counts = _district_choice_counts(spark, source_dir)
    long = (_miles_to_all(spark, source_dir, counts, "quality")
            .join(counts.drop("quality"), ["home_district", "alt"], "left").fillna(0, ["n"]))
    fit = cl.fit_conditional(long, "home_district", "n", ["quality", "miles"], tol=1e-8)
    total = counts.agg(F.sum("n").alias("n"), F.count_distinct("alt").alias("j")).first()
    return _coefficient_rows(spark, ("quality", "distance"), fit, n_students=total["n"], n_alts=total["j"])


def nested_logit_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two-level choice: first the school group, by distance and what it offers, then a program group in it.

    The sample is that of ``clogit_quality_distance_fit``. The third term,
    ``nest``, says how much of a school group's offer counts when groups are
    compared: at 1 the model is the conditional logit, and below 1 the programs
    of one group compete more closely with each other than with those elsewhere.
    """
    counts = _district_choice_counts(spark, source_dir).withColumn("nest", F.substring_index("alt", " ", 1))
    sets = _miles_to_all(spark, source_dir, counts, "nest").select("home_district", "nest", "miles").distinct()
    fit = fit_nested(counts, sets)
    _write_fit_report(spark, "nested_logit_report", {"converged": fit.converged, "iterations": fit.iterations})
    total = counts.agg(F.sum("n").alias("n"), F.count_distinct("alt").alias("j"),
                       F.count_distinct("nest").alias("b")).first()
    return _coefficient_rows(spark, ("quality", "distance", "nest"), fit,
                             n_students=total["n"], n_alts=total["j"], n_nests=total["b"])


def mnl_fit_with_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Multinomial logit of first choice on the score and the distance from home.

    Each alternative has its own intercept and score coefficient; distance has
    one coefficient for all. Students whose own alternative has no known
    distance are left out. Whether the fit converged is logged and stored in a
    report table.
    """
    choices = write_table(_choices_with_miles(spark, source_dir).select("home_district", "alt", "score"),
                          fresh_dir(spark, "choices_with_district"))
    miles = _miles_to_all(spark, source_dir, choices).select("home_district", "alt", "miles")
    fit = mnl.fit_multinomial(choices, place="home_district", distances=write_table(
        miles, fresh_dir(spark, "district_distances")))
    _write_fit_report(spark, "mnl_district_report", fit.report())
    return _with_counts(fit).withColumn("distance_coef", F.lit(fit.distance_coef))


def district_flow_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected flows of admitted students between districts, beside the counted ones.

    A flow is expected to be a factor of the home district times a factor of
    the school district, falling (or growing) exponentially with the distance.
    The factors and the decay reproduce every district's total and the total
    miles. Given its total, a home district's students choose school districts
    by a multinomial logit with one intercept per school district and one
    distance coefficient, so this is fitted as one. Whether it converged is
    logged and stored in a report table.
    """
    districts = tables.districts(spark, source_dir)
    flows = write_table(adm.located_flows(tables.applicants(spark, source_dir),
                                          tables.school_directory(spark, source_dir), districts),
                        fresh_dir(spark, "district_flows"))
    miles = write_table(adm.district_miles(flows, districts), fresh_dir(spark, "district_miles"))
    if flows.isEmpty():
        return miles.select("home_district", "school_district", F.lit(0).cast("bigint").alias("n_admitted"), "miles",
                            F.lit(0.0).alias("expected"), F.lit(0.0).alias("decay"))
    fit = mnl.fit_multinomial(flows, "school_district", None, place="home_district", distances=miles,
                              count="n_admitted", by_alternative=True, tol=1e-10)
    _write_fit_report(spark, "district_flow_report", fit.report())
    utility = F.col("intercept") + F.lit(fit.distance_coef) * F.col("miles")
    home = Window.partitionBy("home_district")
    weight = F.exp(F.col("utility") - F.max("utility").over(home))
    return (miles.join(fit.coefficients.select(F.col("alt").alias("school_district"), "intercept"), "school_district")
            .join(flows, ["home_district", "school_district"], "left").fillna(0, ["n_admitted"])
            .withColumn("utility", utility).withColumn("weight", weight)
            .select("home_district", "school_district", "n_admitted", "miles",
                    (F.sum("n_admitted").over(home) * F.col("weight") / F.sum("weight").over(home)).alias("expected"),
                    F.lit(-fit.distance_coef).alias("decay")))


def _ranked_lists(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Choice sets by home district, and the alternatives each student ranked.

    Alternatives are those with a known quality and a school with coordinates;
    their distance is that to the nearest school of the group. Students whose
    home district has no coordinates are left out. Students of one district
    choose from the same set.
    """
    apps = tables.applicants(spark, source_dir)
    schools, districts = tables.school_directory(spark, source_dir), tables.districts(spark, source_dir)
    alts = adm.collapsed_choice_stats(apps).where(F.col("quality").isNotNull()).select("alt", "quality")
    pairs = expand_choice_sets(districts.select(F.col("district").alias("home_district"), F.lit("").alias("own"))
                               .distinct(), alts, chooser_alt="own")
    sets = write_table(
        adm.group_distances(districts, schools, pairs.select(
            "home_district", F.col("_alt").alias("alt"), "quality", F.substring("_alt", 1, 3).alias("school_group")))
        .where(F.col("miles").isNotNull()).select("home_district", "alt", "quality", "miles"),
        fresh_dir(spark, "district_choice_sets"))
    lists = write_table(
        adm.ranked_alternatives(apps).join(sets, ["home_district", "alt"]).groupBy("student_id", "home_district")
        .agg(F.array_sort(F.collect_list(F.struct("place", "quality", "miles"))).alias("ranked")),
        fresh_dir(spark, "ranked_lists"))
    return sets, lists


def rank_ordered_logit_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How quality and distance drive choice, from every student's whole ranked list."""
    sets, lists = _ranked_lists(spark, source_dir)
    fit = fit_rank_ordered(sets, lists, "home_district", ["quality", "miles"])
    total = lists.agg(F.count(F.lit(1)).alias("students"),
                      F.coalesce(F.sum(F.size("ranked")), F.lit(0)).alias("choices")).first()
    _write_fit_report(spark, "rank_ordered_report", {"converged": fit.converged, "iterations": fit.iterations})
    return _coefficient_rows(spark, ("quality", "distance"), fit,
                             n_students=total["students"], n_choices=total["choices"])


def closure_diversion_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """To which alternatives the students go who would choose one that closes, given quality and distance."""
    sets, lists = _ranked_lists(spark, source_dir)
    g, d = fit_rank_ordered(sets, lists, "home_district", ["quality", "miles"]).point
    students = lists.groupBy("home_district").agg(F.count(F.lit(1)).alias("n"))
    utility = F.lit(float(g)) * F.col("quality") + F.lit(float(d)) * F.col("miles")
    facing = sets.join(students, "home_district").select("home_district", "alt", "n", utility.alias("utility"))
    return cl.closure_diversion(facing, "home_district")


def latent_class_choice_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two hidden classes of students that weigh quality and distance differently; the larger class first."""
    sets, lists = _ranked_lists(spark, source_dir)
    features = ["quality", "miles"]
    single = fit_rank_ordered(sets, lists, "home_district", features)
    fit = fit_latent_classes(sets, lists, "home_district", features, single)
    _write_fit_report(spark, "latent_class_report", {"converged": fit.converged, "iterations": fit.iterations})
    n = lists.count()
    return spark.createDataFrame(
        [(c, float(share), float(g), float(d), n, -fit.log_likelihood)
         for c, (share, (g, d)) in enumerate(zip(fit.shares, fit.points, strict=True), 1)],
        "class int, share double, quality_coef double, distance_coef double, n_students bigint, "
        "neg_log_likelihood double")


def clogit_neg_log_likelihood_given(spark: SparkSession, source_dir: str) -> DataFrame:
    sample, alts, gamma = _given_alternatives(spark, source_dir)
    return cl.clogit_neg_log_likelihood(sample, cl.clogit_probabilities(alts, gamma))


def clogit_marginal_effects_given(spark: SparkSession, source_dir: str) -> DataFrame:
    _, alts, gamma = _given_alternatives(spark, source_dir)
    return cl.clogit_marginal_effects(cl.clogit_probabilities(alts, gamma), gamma)


def _fitted_conditional(sample: DataFrame):
    alts = cl.alternative_table(sample)
    fit = cl.fit_conditional_shared(alts)
    gamma = 0.0 if fit.gamma is None else fit.gamma
    constants = cl.clogit_constants(alts, gamma)
    return fit, cl.clogit_probabilities(constants, gamma)


def conditional_logit_study(spark: SparkSession, source_dir: str, sample: DataFrame | None = None) -> DataFrame:
    """Gamma, constants, predicted shares and own-quality effects per alternative.

    The full alternative-by-alternative effect matrix is written as a table.
    """
    sample = sample or _sample(spark, source_dir)
    fit, probs = _fitted_conditional(sample)
    gamma = 0.0 if fit.gamma is None else fit.gamma
    probs = write_table(probs, fresh_dir(spark, "clogit_shares"))
    write_table(cl.clogit_marginal_effects(probs, gamma), fresh_dir(spark, "clogit_effect_matrix"))
    g = F.lit(fit.gamma).cast("double")
    return probs.select("alt", "quality", "n_chosen", g.alias("gamma"), "constant",
                        F.col("prob").alias("share"),
                        (g * F.col("prob") * (1 - F.col("prob"))).alias("own_effect"))


def restricted_choice_shares(spark: SparkSession, source_dir: str, sample: DataFrame | None = None,
                             pattern: str = RESTRICTED_PATTERN) -> DataFrame:
    """Shares before and after removing alternatives matching ``pattern`` and their choosers."""
    sample = (sample or _sample(spark, source_dir)).where(F.col("quality").isNotNull())
    _, before = _fitted_conditional(sample)
    restricted = exclude_matching(sample, "alt", pattern)
    fit_after, after = _fitted_conditional(restricted)
    return (before.select("alt", F.col("prob").alias("share_before"))
            .join(after.select("alt", F.col("prob").alias("share_after")), "alt", "left")
            .select("alt", "share_before",
                    F.coalesce("share_after", F.lit(0.0)).alias("share_after"),
                    F.lit(fit_after.gamma).cast("double").alias("gamma_after")))


# ---------------------------------------------------------------- coefficient files

COEF_FILE_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("alt", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("estimate", T.DoubleType()),
])


def coefficient_csv_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the saved coefficients as headered CSV (NA for missing) and read them back."""
    path = fresh_dir(spark, "choice_coefs_csv")
    write_csv(_coefs(spark, source_dir).select(*[f.name for f in COEF_FILE_SCHEMA.fields]), path)
    return read_csv(spark, path, COEF_FILE_SCHEMA)




# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements stating the sample and the closed-form model outputs
# independently of the Spark code; the fits themselves are iterative and are
# checked through their score equations instead.

# The estimation sample with k = 20000 (ties at the cut kept).
SAMPLE_SQL = STUDENT_SLOTS_SQL + """
, alt_quality AS (
  SELECT alt, CASE WHEN count(score) = count(*) THEN avg(score) END AS quality
  FROM collapsed_admitted GROUP BY alt),
candidates AS (
  SELECT student_id, score, school_group || ' ' || coalesce(program_group, 'NA') AS alt
  FROM collapsed WHERE pos = 1 AND score IS NOT NULL),
cut AS (
  SELECT coalesce((SELECT score FROM candidates ORDER BY score DESC LIMIT 1 OFFSET 19999),
                  (SELECT min(score) FROM candidates)) AS t),
sample AS (
  SELECT c.student_id, c.alt, q.quality, c.score
  FROM candidates c LEFT JOIN alt_quality q ON q.alt = c.alt
  WHERE c.score >= (SELECT t FROM cut))
"""

ESTIMATION_SAMPLE_SQL = SAMPLE_SQL + "SELECT * FROM sample"

SAMPLE_CHOICE_FREQUENCIES_SQL = SAMPLE_SQL + """
SELECT alt, count(*) AS n_students, count(*) / (SELECT count(*) FROM sample) AS share
FROM sample GROUP BY alt
"""

FIRST_CHOICE_PROGRAM_INDICATORS_SQL = SAMPLE_SQL + """
SELECT student_id,
       coalesce(CAST(substr(alt, instr(alt, ' ') + 1) = 'Arts' AS INTEGER), 0) AS arts,
       coalesce(CAST(substr(alt, instr(alt, ' ') + 1) = 'Economics' AS INTEGER), 0) AS economics,
       coalesce(CAST(substr(alt, instr(alt, ' ') + 1) = 'Science' AS INTEGER), 0) AS science,
       coalesce(CAST(substr(alt, instr(alt, ' ') + 1) = 'Others' AS INTEGER), 0) AS others
FROM sample
"""

EXPAND_CHOICE_SETS_SQL = SAMPLE_SQL + """
, alts AS (SELECT DISTINCT alt, quality FROM sample WHERE quality IS NOT NULL)
SELECT s.student_id, a.alt, a.quality, a.alt = s.alt AS chosen
FROM sample s CROSS JOIN alts a WHERE s.quality IS NOT NULL
"""

# Multinomial probabilities under the saved coefficients, max-shifted softmax per student.
MNL_GIVEN_SQL = SAMPLE_SQL + """
, coefs AS (
  SELECT alt, coalesce(max(estimate) FILTER (WHERE term = 'intercept'), 0) AS a,
         coalesce(max(estimate) FILTER (WHERE term = 'score'), 0) AS b
  FROM choice_coefs WHERE model = 'multinomial' AND alt IS NOT NULL GROUP BY alt),
util AS (
  SELECT s.student_id, s.alt AS own, s.score, c.alt, c.b, c.a + c.b * s.score AS u
  FROM sample s CROSS JOIN coefs c),
norm AS (SELECT student_id, max(u) AS m FROM util GROUP BY student_id),
lse AS (
  SELECT u.student_id, n.m + ln(sum(exp(u.u - n.m))) AS lse
  FROM util u JOIN norm n ON n.student_id = u.student_id GROUP BY u.student_id, n.m),
probs AS (SELECT u.*, l.lse, exp(u.u - l.lse) AS p FROM util u JOIN lse l ON l.student_id = u.student_id)
"""

MNL_PROBABILITIES_SQL = MNL_GIVEN_SQL + "SELECT student_id, alt, p AS prob FROM probs"

MNL_PROBABILITIES_CLAMPED_SQL = MNL_GIVEN_SQL + """
, base AS (SELECT min(alt) AS alt FROM coefs),
others AS (SELECT * FROM util WHERE alt <> (SELECT alt FROM base)),
onorm AS (SELECT student_id, max(u) AS m FROM others GROUP BY student_id),
olse AS (
  SELECT o.student_id, n.m + ln(sum(exp(o.u - n.m))) AS lse
  FROM others o JOIN onorm n ON n.student_id = o.student_id GROUP BY o.student_id, n.m)
SELECT u.student_id, u.alt,
       CASE WHEN u.alt = (SELECT alt FROM base) THEN 1 / (1 + coalesce(exp(l.lse), 0))
            ELSE least(greatest(exp(u.u) / (1 + exp(l.lse)), 0.000001), 0.999999) END AS prob
FROM util u LEFT JOIN olse l ON l.student_id = u.student_id
"""

MNL_NEG_LOG_LIKELIHOOD_SQL = MNL_GIVEN_SQL + """
SELECT (SELECT count(*) FROM sample WHERE alt IN (SELECT alt FROM coefs)) AS n_choosers,
       (SELECT count(*) FROM sample WHERE alt IS NULL OR alt NOT IN (SELECT alt FROM coefs)) AS n_excluded,
       coalesce(-(SELECT sum(u - lse) FROM probs WHERE alt = own), 0) AS neg_log_likelihood,
       (SELECT count(*) FROM sample WHERE alt IN (SELECT alt FROM coefs))
         * ln((SELECT count(*) FROM coefs)) AS null_neg_log_likelihood
"""

MNL_MARGINAL_EFFECTS_SQL = MNL_GIVEN_SQL + """
, bbar AS (SELECT student_id, sum(p * b) AS bb FROM probs GROUP BY student_id)
SELECT p.alt, avg(p.p * (p.b - bb.bb)) AS effect
FROM probs p JOIN bbar bb ON bb.student_id = p.student_id GROUP BY p.alt
"""

MNL_PREDICTED_COUNTS_SQL = MNL_GIVEN_SQL + """
SELECT c.alt, coalesce(o.n, 0) AS n_chosen, pr.predicted, CAST(coalesce(o.st, 0) AS BIGINT) AS score_total,
       pr.pst AS predicted_score_total
FROM coefs c
JOIN (SELECT alt, sum(p) AS predicted, sum(p * score) AS pst FROM probs GROUP BY alt) pr ON pr.alt = c.alt
LEFT JOIN (SELECT alt, count(*) AS n, sum(score) AS st FROM sample GROUP BY alt) o ON o.alt = c.alt
"""

# Conditional-logit shares under the saved constants and quality coefficient.
CLOGIT_GIVEN_SQL = SAMPLE_SQL + """
, gamma AS (SELECT max(estimate) AS g FROM choice_coefs WHERE model = 'conditional' AND term = 'quality'),
consts AS (
  SELECT alt, max(estimate) AS constant FROM choice_coefs
  WHERE model = 'conditional' AND term = 'constant' AND alt IS NOT NULL GROUP BY alt),
calts AS (
  SELECT DISTINCT s.alt, s.quality, c.constant FROM sample s JOIN consts c ON c.alt = s.alt
  WHERE s.quality IS NOT NULL),
cu AS (SELECT *, constant + (SELECT g FROM gamma) * quality AS u FROM calts),
cprob AS (
  SELECT alt, quality, constant,
         exp(u - (SELECT max(u) FROM cu)) / (SELECT sum(exp(u - (SELECT max(u) FROM cu))) FROM cu) AS prob
  FROM cu)
"""

CLOGIT_PROBABILITIES_SQL = CLOGIT_GIVEN_SQL + "SELECT alt, quality, constant, prob FROM cprob"

CLOGIT_NEG_LOG_LIKELIHOOD_SQL = CLOGIT_GIVEN_SQL + """
SELECT count(*) AS n_choosers, coalesce(-sum(ln(p.prob)), 0) AS neg_log_likelihood,
       count(*) * ln((SELECT count(*) FROM calts)) AS null_neg_log_likelihood
FROM sample s JOIN cprob p ON p.alt = s.alt
"""

CLOGIT_MARGINAL_EFFECTS_SQL = CLOGIT_GIVEN_SQL + """
SELECT a.alt, b.alt AS wrt_alt,
       (SELECT g FROM gamma) * a.prob * (CASE WHEN a.alt = b.alt THEN 1.0 ELSE 0.0 END - b.prob) AS effect
FROM cprob a CROSS JOIN cprob b
"""

CLOGIT_CONSTANTS_FIT_SQL = SAMPLE_SQL + """
, gamma AS (SELECT max(estimate) AS g FROM choice_coefs WHERE model = 'conditional' AND term = 'quality'),
calt AS (SELECT alt, max(quality) AS quality, count(*) AS n_chosen FROM sample
         WHERE quality IS NOT NULL GROUP BY alt),
b AS (SELECT * FROM calt ORDER BY alt LIMIT 1)
SELECT c.alt, c.quality, c.n_chosen,
       CASE WHEN c.alt = b.alt THEN 0.0
            ELSE ln(c.n_chosen / b.n_chosen) - (SELECT g FROM gamma) * (c.quality - b.quality) END AS constant
FROM calt c CROSS JOIN b
"""
