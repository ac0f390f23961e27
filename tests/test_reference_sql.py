"""Each job with a reference SQL statement returns what DuckDB returns for it."""

import os

import pytest

from choicelab.plans import models, reports
from tests.sql_compare import compare, duck

PAIRS = {
    "canonical_schools": (reports.canonical_school_rows, reports.CANONICAL_SCHOOLS_SQL),
    "market_counts": (reports.market_count_row, reports.MARKET_COUNTS_SQL),
    "home_district_applicants": (reports.home_district_applicant_count,
                                 reports.HOME_DISTRICT_APPLICANTS_SQL),
    "admitted_choice": (reports.admitted_by_slot, reports.ADMITTED_CHOICE_SQL),
    "admitted_choice_complete": (reports.admitted_among_complete, reports.ADMITTED_CHOICE_COMPLETE_SQL),
    "admitted_choice_has_school": (reports.admitted_among_listed, reports.ADMITTED_CHOICE_HAS_SCHOOL_SQL),
    "school_stats": (reports.school_stats_table, reports.SCHOOL_STATS_SQL),
    "school_stats_skip_nulls": (reports.school_stats_skipping_missing, reports.SCHOOL_STATS_SKIP_NULLS_SQL),
    "school_stats_summary": (reports.school_stats_overall, reports.SCHOOL_STATS_SUMMARY_SQL),
    "collapse_choices": (reports.collapsed_choice_table, reports.COLLAPSE_CHOICES_SQL),
    "collapsed_choice_stats": (reports.collapsed_alternative_stats, reports.COLLAPSED_CHOICE_STATS_SQL),
    "top_scorers_by_school": (reports.school_top_scorers, reports.TOP_SCORERS_BY_SCHOOL_SQL),
    "admissions_overview": (reports.market_overview, reports.ADMISSIONS_OVERVIEW_SQL),
    "program_profile": (reports.program_profile_table, reports.PROGRAM_PROFILE_SQL),
    "application_distance": (reports.application_distance_table, reports.APPLICATION_DISTANCE_SQL),
    "group_quality_pivot": (reports.group_quality_table, reports.GROUP_QUALITY_PIVOT_SQL),
    "admitted_with_school_stats": (reports.admitted_beside_school_stats,
                                   reports.ADMITTED_WITH_SCHOOL_STATS_SQL),
    "school_profile": (reports.school_profile_table, reports.SCHOOL_PROFILE_SQL),
    "unknown_school_codes": (reports.unknown_school_code_report, reports.UNKNOWN_SCHOOL_CODES_SQL),
    "directory_conflicts": (reports.directory_conflict_report, reports.DIRECTORY_CONFLICTS_SQL),
    "invalid_placements": (reports.invalid_placement_report, reports.INVALID_PLACEMENTS_SQL),
    "school_demand": (reports.school_demand_report, reports.SCHOOL_DEMAND_SQL),
    "placement_outcomes": (reports.placement_outcome_report, reports.PLACEMENT_OUTCOMES_SQL),
    "choice_list_lengths": (reports.choice_list_length_report, reports.CHOICE_LIST_LENGTHS_SQL),
    "district_summary": (reports.district_summary_report, reports.DISTRICT_SUMMARY_SQL),
    "admitted_distance_stats": (reports.admitted_distance_report, reports.ADMITTED_DISTANCE_STATS_SQL),
    "distance_by_slot": (reports.distance_by_rank_report, reports.DISTANCE_BY_SLOT_SQL),
    "duplicate_applicant_rows": (reports.duplicate_row_report, reports.DUPLICATE_APPLICANT_ROWS_SQL),
    "placement_consistency": (reports.placement_consistency_report, reports.PLACEMENT_CONSISTENCY_SQL),
    "program_demand": (reports.program_demand_report, reports.PROGRAM_DEMAND_SQL),
    "placement_by_score_band": (reports.score_band_report, reports.PLACEMENT_BY_SCORE_BAND_SQL),
    "district_school_flows": (reports.district_flow_report, reports.DISTRICT_SCHOOL_FLOWS_SQL),
    "ranked_choices_long": (reports.ranked_choice_table, reports.RANKED_CHOICES_LONG_SQL),
    "estimation_sample": (models.estimation_sample_table, models.ESTIMATION_SAMPLE_SQL),
    "sample_choice_frequencies": (models.sample_choice_frequencies, models.SAMPLE_CHOICE_FREQUENCIES_SQL),
    "first_choice_program_indicators": (models.first_choice_program_indicators,
                                        models.FIRST_CHOICE_PROGRAM_INDICATORS_SQL),
    "mnl_neg_log_likelihood": (models.mnl_neg_log_likelihood_given, models.MNL_NEG_LOG_LIKELIHOOD_SQL),
    "mnl_marginal_effects": (models.mnl_marginal_effects_given, models.MNL_MARGINAL_EFFECTS_SQL),
    "mnl_predicted_counts": (models.mnl_predicted_counts_given, models.MNL_PREDICTED_COUNTS_SQL),
    "clogit_constants_fit": (models.clogit_constants_given_gamma, models.CLOGIT_CONSTANTS_FIT_SQL),
    "clogit_probabilities": (models.clogit_probabilities_given, models.CLOGIT_PROBABILITIES_SQL),
    "clogit_neg_log_likelihood": (models.clogit_neg_log_likelihood_given,
                                  models.CLOGIT_NEG_LOG_LIKELIHOOD_SQL),
    "clogit_marginal_effects": (models.clogit_marginal_effects_given, models.CLOGIT_MARGINAL_EFFECTS_SQL),
}

# Jobs with millions of output rows at the smallest scale; compared on the odd tables' sample only.
LARGE = {
    "mnl_probabilities": (models.mnl_probabilities_given, models.MNL_PROBABILITIES_SQL),
    "mnl_probabilities_clamped": (models.mnl_probabilities_clamped_given,
                                  models.MNL_PROBABILITIES_CLAMPED_SQL),
    "expand_choice_sets": (models.choice_set_table, models.EXPAND_CHOICE_SETS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    job, sql = PAIRS[name]
    sf_dir = os.path.join(data_root, folder)
    compare(job(spark, sf_dir), duck(sf_dir), sql)


@pytest.mark.parametrize("name", sorted(LARGE))
def test_large_job_matches_reference_sql(spark, data_root, name):
    job, sql = LARGE[name]
    sf_dir = os.path.join(data_root, "sf0.001")
    compare(job(spark, sf_dir), duck(sf_dir), sql)
