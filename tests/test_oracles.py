"""Every report with a SQL restatement matches DuckDB over the same tables."""

import pytest

from compare import assert_same, duck
from surveyspark.plans import areas, jobs, longitudinal, person, records
from surveyspark.plans.sql import oracle_queries

ORACLES = oracle_queries()


def _fn(name):
    for mod in (person, records, longitudinal, jobs, areas):
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


@pytest.fixture(scope="module")
def con(sf0001):
    return duck(sf0001)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql(spark, sf0001, con, name):
    assert_same(_fn(name)(spark, sf0001), con, ORACLES[name], check_order=(name == "standard_long_export"))


ODD = ["analysis_frame", "within_between_ratio", "threshold_sweep", "group_profile", "compliance_score",
       "ingest_person_records", "ingest_household_records", "current_estimates", "validate_person_codes",
       "code_frequency", "missingness_profile", "area_places", "trend_analysis", "growth_phases",
       "replicate_weight_estimates", "label_drift", "code_label_drift", "person_household_merge",
       "adjustment_before_after", "selection_strata_ratio", "growth_summary", "highlight_summary",
       "subpopulation_ratio", "stratified_ratio", "degree_field_premium", "sector_adjusted_ratio",
       "commuting_flows", "job_to_job_flows", "establishment_dynamics", "workforce_indicators",
       "weighted_group_rates", "replicate_weight_ratio_se", "industry_wage_premium", "occupation_controlled_ratio",
       "demographic_controls", "multi_year_extract", "housing_affordability", "estimate_change_significance",
       "place_series_export", "jobless_spells", "new_hire_earnings", "similar_place_ranking",
       "area_income_inequality", "industry_specialization", "area_master_dataset", "wage_gap_decomposition"]


@pytest.mark.parametrize("name", ODD)
def test_matches_sql_on_odd_rows(spark, odd, name):
    """The small table copy with nulls, repeated rows and repeated keys."""
    assert_same(_fn(name)(spark, odd), duck(odd), ORACLES[name])


def test_every_restated_report_exists():
    """Each SQL restatement names a report function that the plans define."""
    assert all(callable(_fn(n)) for n in ORACLES)
