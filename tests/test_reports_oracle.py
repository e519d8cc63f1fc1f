import pytest

from studypay.plans import costs, locations, postings, quality, reports, staging
from tests.oracle import assert_same

CASES = [
    (reports.salary_by_category_country_job, reports.SALARY_BY_CATEGORY_COUNTRY_SQL),
    (reports.weekly_postings_by_country_job, reports.WEEKLY_POSTINGS_BY_COUNTRY_SQL),
    (reports.salary_trend_weekly_job, reports.SALARY_TREND_WEEKLY_SQL),
    (reports.contract_mix_by_country_job, reports.CONTRACT_MIX_BY_COUNTRY_SQL),
    (reports.top_companies_by_city_job, reports.TOP_COMPANIES_BY_CITY_SQL),
    (reports.posting_age_by_city_job, reports.POSTING_AGE_BY_CITY_SQL),
    (reports.education_cost_rollup_job, reports.EDUCATION_COST_ROLLUP_SQL),
    (reports.program_tuition_rank_job, reports.PROGRAM_TUITION_RANK_SQL),
    (reports.city_cost_vs_salary_job, reports.CITY_COST_VS_SALARY_SQL),
    (reports.study_roi_by_country_job, reports.STUDY_ROI_BY_COUNTRY_SQL),
    (reports.study_payback_years_job, reports.STUDY_PAYBACK_YEARS_SQL),
    (quality.rate_conflicts_job, quality.RATE_CONFLICTS_SQL),
    (quality.shared_rate_currencies_job, quality.SHARED_RATE_CURRENCIES_SQL),
    (quality.currency_mismatch_job, quality.CURRENCY_MISMATCH_SQL),
    (quality.salary_anomalies_job, quality.SALARY_ANOMALIES_SQL),
    (quality.duplicate_postings_job, quality.DUPLICATE_POSTINGS_SQL),
    (quality.territory_fanout_job, quality.TERRITORY_FANOUT_SQL),
    (quality.unresolved_job_facts_job, quality.UNRESOLVED_JOB_FACTS_SQL),
    (quality.validate_cost_rows_job, quality.VALIDATE_COST_ROWS_SQL),
    (costs.first_rate_per_country_job, costs.FIRST_RATE_PER_COUNTRY_SQL),
    (locations.search_locations_job, locations.SEARCH_LOCATIONS_SQL),
    (locations.ingestion_targets_job, locations.INGESTION_TARGETS_SQL),
    (locations.country_currency_job, locations.COUNTRY_CURRENCY_SQL),
    (staging.stage_education_costs_job, staging.STAGE_EDUCATION_COSTS_SQL),
    (postings.dedupe_postings_job, postings.DEDUPE_POSTINGS_SQL),
    (postings.latest_posting_state_job, postings.LATEST_POSTING_STATE_SQL),
    (postings.posting_history_job, postings.POSTING_HISTORY_SQL),
    (postings.weekly_new_and_gone_job, postings.WEEKLY_NEW_AND_GONE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)
