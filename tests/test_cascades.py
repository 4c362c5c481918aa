"""Cascade jobs against their SQL statements on the regular and the odd tables."""

import pytest

from stockwave.plans import cascades as cj

from table_checks import assert_matches_sql, duck, rows_of_duck, rows_of_spark

CASES = [
    (cj.first_wave_job, cj.FIRST_WAVE_SQL),
    (cj.second_wave_job, cj.SECOND_WAVE_SQL),
    (cj.union_waves_job, cj.UNION_WAVES_SQL),
    (cj.tag_first_wave_job, cj.TAG_FIRST_WAVE_SQL),
    (cj.retweet_counts_job, cj.RETWEET_COUNTS_SQL),
    (cj.top_retweeted_job, cj.TOP_RETWEETED_SQL),
    (cj.enrich_counts_job, cj.ENRICH_COUNTS_SQL),
    (cj.retweet_leaderboard_job, cj.RETWEET_LEADERBOARD_SQL),
    (cj.first_wave_leaderboard_job, cj.FIRST_WAVE_LEADERBOARD_SQL),
    (cj.second_wave_leaderboard_job, cj.SECOND_WAVE_LEADERBOARD_SQL),
    (cj.self_retweets_job, cj.SELF_RETWEETS_SQL),
    (cj.third_wave_counts_job, cj.THIRD_WAVE_COUNTS_SQL),
    (cj.top_users_by_wave_job, cj.TOP_USERS_BY_WAVE_SQL),
    (cj.top_messages_per_author_job, cj.TOP_MESSAGES_PER_AUTHOR_SQL),
    (cj.second_wave_author_counts_job, cj.SECOND_WAVE_AUTHOR_COUNTS_SQL),
    (cj.message_retweet_totals_job, cj.MESSAGE_RETWEET_TOTALS_SQL),
    (cj.time_to_kth_retweet_job, cj.TIME_TO_KTH_RETWEET_SQL),
    (cj.author_wave_ratio_job, cj.AUTHOR_WAVE_RATIO_SQL),
    (cj.retweet_hourly_counts_job, cj.RETWEET_HOURLY_COUNTS_SQL),
    (cj.retweet_degree_histogram_job, cj.RETWEET_DEGREE_HISTOGRAM_SQL),
    (cj.retweet_bursts_job, cj.RETWEET_BURSTS_SQL),
    (cj.user_activity_summary_job, cj.USER_ACTIVITY_SUMMARY_SQL),
    (cj.reciprocal_retweeters_job, cj.RECIPROCAL_RETWEETERS_SQL),
    (cj.duplicate_retweets_job, cj.DUPLICATE_RETWEETS_SQL),
    (cj.user_name_conflicts_job, cj.USER_NAME_CONFLICTS_SQL),
    (cj.orphan_retweets_job, cj.ORPHAN_RETWEETS_SQL),
    (cj.published_dataset_checks_job, cj.PUBLISHED_DATASET_CHECKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_leaderboard_is_sorted(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = rows_of_spark(cj.retweet_leaderboard_job(spark, data_dir))
    _, want = rows_of_duck(duck(data_dir), cj.RETWEET_LEADERBOARD_SQL)
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_reach_within_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = dict(rows_of_spark(cj.distinct_reach_approx_job(spark, data_dir)))
    _, exact = rows_of_duck(duck(data_dir), cj.DISTINCT_REACH_EXACT_SQL)
    assert len(got) == len(exact)
    for msg, n in exact:
        if n < 100:
            assert got[msg] == n
        else:
            assert abs(got[msg] - n) <= 0.05 * n
