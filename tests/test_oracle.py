"""Each folder job against its reference SQL, run by DuckDB over the same Parquet files."""

from __future__ import annotations

import pytest

from comparisons import duck_rows, normalize, spark_rows
from linkstats.operators import friends
from linkstats.plans import cleaning, feed, folder, profile_feed, reports
from linkstats.sources import lines

# Jobs that write files or run a stream; compared at one scale to keep the suite quick.
WRITING_CASES = {
    "validate_feed_lines_quarantined": lines.VALIDATE_FEED_LINES_SQL,
    "clean_network_tables": cleaning.CLEAN_NETWORK_TABLES_SQL,
    "apply_profile_feed": profile_feed.APPLY_PROFILE_FEED_SQL,
    "ingest_feed_lines": feed.INGEST_FEED_LINES_SQL,
    "british_users_report": reports.BRITISH_USERS_REPORT_SQL,
    "top_pages_report": reports.TOP_PAGES_REPORT_SQL,
    "top_profiles_report": reports.TOP_PROFILES_REPORT_SQL,
    "country_counts_report": reports.COUNTRY_COUNTS_REPORT_SQL,
    "friend_counts_report": reports.FRIEND_COUNTS_REPORT_SQL,
    "repeat_visitors_report": reports.REPEAT_VISITORS_REPORT_SQL,
    "unvisited_friends_report": reports.UNVISITED_FRIENDS_REPORT_SQL,
    "inactive_users_report": reports.INACTIVE_USERS_REPORT_SQL,
    "above_average_report": reports.ABOVE_AVERAGE_REPORT_SQL,
    "above_average_named_report": reports.ABOVE_AVERAGE_NAMED_REPORT_SQL,
    "above_reciprocal_named_report": reports.ABOVE_RECIPROCAL_NAMED_REPORT_SQL,
    "all_task_reports": reports.ALL_TASK_REPORTS_SQL,
}


def test_text_order_is_bytewise(spark, sf001):
    got = spark_rows(folder.friend_counts_text_order(spark, sf001))
    want = duck_rows(friends.FRIEND_COUNTS_TEXT_ORDER_SQL, sf001)
    assert got == want
    ids = [str(r[0]) for r in got]
    assert ids == sorted(ids)


@pytest.mark.parametrize("name", sorted(WRITING_CASES))
@pytest.mark.parametrize("scale", ["sf001", "odd_dir"])
def test_writing_job_matches_sql(spark, request, name, scale):
    data_dir = request.getfixturevalue(scale)
    got = spark_rows(getattr(folder, name)(spark, data_dir))
    want = duck_rows(WRITING_CASES[name], data_dir)
    assert normalize(got) == normalize(want)
