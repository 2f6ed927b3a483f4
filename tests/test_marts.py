import pytest

from gridlens.plans import marts, refresh, staging
from tests.compare import assert_same_rows

CASES = [
    (staging.clean_series_job, staging.CLEAN_SERIES_SQL),
    (staging.local_calendar_job, staging.LOCAL_CALENDAR_SQL),
    (staging.clean_series_as_of_job, staging.CLEAN_SERIES_AS_OF_SQL),
    (refresh.generation_facts_job, marts.GENERATION_FACTS_SQL),
    (refresh.price_facts_job, marts.PRICE_FACTS_SQL),
    (refresh.generation_mix_job, marts.GENERATION_MIX_SQL),
    (refresh.price_comparison_job, marts.PRICE_COMPARISON_SQL),
    (marts.source_report_job, marts.SOURCE_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_oracle_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_full_refresh_checks_match_oracle_sql(spark, odd_dir):
    assert_same_rows(refresh.full_refresh_job(spark, odd_dir), odd_dir, refresh.FULL_REFRESH_SQL)
