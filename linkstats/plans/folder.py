"""Every analysis as a job over one folder of Parquet tables.

The folder holds ``profiles.parquet``, ``friendships.parquet``,
``access_log.parquet`` and ``feed_lines.parquet``. Each function here takes
``(spark, data_dir)``, reads the whole tables it needs with their schema (so
the Parquet scan prunes columns and takes pushed filters) and returns the
lazy result DataFrame with default parameters. Nothing is collected.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from linkstats.network import circles, communities, core, groups, reach
from linkstats.operators import activity, earlier_visits, friends, sessions, similar_pages as page_pairs, suggestions, summary
from linkstats.operators import profiles as profile_ops
from linkstats.plans import cleaning, forecast, influence, profile_feed, recommendations, reports
from linkstats.plans import feed as feed_jobs
from linkstats.session import new_folder
from linkstats.sources import lines as line_scans
from linkstats.sources.lines import ACCESS_SOURCE, FRIENDSHIP_SOURCE, KEY_VALUE_SOURCE, PROFILE_SOURCE, lines_of
from linkstats.sources.tables import ACCESS_LOG_SCHEMA, FRIENDSHIPS_SCHEMA, PROFILES_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PROFILES_SCHEMA).parquet(table_path(data_dir, "profiles"))


def read_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(FRIENDSHIPS_SCHEMA).parquet(table_path(data_dir, "friendships"))


def read_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(ACCESS_LOG_SCHEMA).parquet(table_path(data_dir, "access_log"))


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "feed_lines"))


# Profiles


def profiles_by_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_ops.profiles_by_nationality(read_profiles(spark, data_dir))


def profiles_by_nationality_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_ops.profiles_by_nationality_trimmed(read_profiles(spark, data_dir))


def profiles_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_ops.profiles_per_country(read_profiles(spark, data_dir))


# Access log


def page_access_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.page_access_counts(read_access_log(spark, data_dir))


def visit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.visit_stats(read_access_log(spark, data_dir))


def repeat_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.repeat_visitors(read_access_log(spark, data_dir))


def approx_visit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.approx_visit_stats(read_access_log(spark, data_dir))


def last_access(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.last_access(read_access_log(spark, data_dir))


def inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.inactive_users(read_access_log(spark, data_dir))


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.top_pages(read_access_log(spark, data_dir))


def top_pages_with_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.top_pages_with_profile(read_access_log(spark, data_dir), read_profiles(spark, data_dir))


def top_profiles_with_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.top_profiles_with_counts(read_access_log(spark, data_dir), read_profiles(spark, data_dir))


def top_pages_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.top_pages_per_country(read_access_log(spark, data_dir), read_profiles(spark, data_dir))


def page_accesses_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.page_accesses_per_country(read_access_log(spark, data_dir), read_profiles(spark, data_dir))


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.visit_sessions(read_access_log(spark, data_dir))


def similar_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_pairs.similar_pages(read_access_log(spark, data_dir))


def earlier_friend_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return earlier_visits.earlier_friend_visits(read_access_log(spark, data_dir), read_friendships(spark, data_dir))


def lost_interest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.lost_interest_forecast(read_access_log(spark, data_dir))


def page_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommendations.page_recommendations(read_access_log(spark, data_dir), read_friendships(spark, data_dir))


# The whole network


def friend_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    return circles.friend_circles(read_profiles(spark, data_dir), read_friendships(spark, data_dir))


def friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    return communities.friend_communities(read_profiles(spark, data_dir), read_friendships(spark, data_dir))


def mutual_reach_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return groups.mutual_reach_groups(read_profiles(spark, data_dir), read_friendships(spark, data_dir))


def network_core(spark: SparkSession, data_dir: str) -> DataFrame:
    return core.network_core(read_profiles(spark, data_dir), read_friendships(spark, data_dir))


def reach_within_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach.reach_within_steps(read_profiles(spark, data_dir), read_friendships(spark, data_dir))


# Friendships


def in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return friends.in_degree(read_friendships(spark, data_dir))


def out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return friends.out_degree(read_friendships(spark, data_dir))


def mean_friend_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return friends.mean_friend_count(read_friendships(spark, data_dir), read_profiles(spark, data_dir))


def mutual_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    return friends.mutual_friendships(read_friendships(spark, data_dir))


def union_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return friends.union_interactions(read_friendships(spark, data_dir), read_access_log(spark, data_dir))


def pair_visit_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return friends.pair_visit_flags(read_friendships(spark, data_dir), read_access_log(spark, data_dir))


def friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return friends.friend_counts(read_friendships(spark, data_dir), read_profiles(spark, data_dir))


def friend_counts_text_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return friends.friend_counts_text_order(read_friendships(spark, data_dir), read_profiles(spark, data_dir))


def unvisited_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    return friends.unvisited_friends(read_friendships(spark, data_dir), read_access_log(spark, data_dir))


def above_average_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return friends.above_average_people(read_friendships(spark, data_dir), read_profiles(spark, data_dir))


def above_average_named(spark: SparkSession, data_dir: str) -> DataFrame:
    return friends.above_average_named(read_friendships(spark, data_dir), read_profiles(spark, data_dir))


def above_reciprocal_named(spark: SparkSession, data_dir: str) -> DataFrame:
    return friends.above_reciprocal_named(read_friendships(spark, data_dir), read_profiles(spark, data_dir))


def friend_visit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return friends.friend_visit_coverage(read_friendships(spark, data_dir), read_access_log(spark, data_dir))


def person_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.person_activity_summary(
        read_profiles(spark, data_dir), read_friendships(spark, data_dir), read_access_log(spark, data_dir)
    )


# Raw lines. The scans are lenient here (strict=False): the feed holds
# malformed lines on purpose, and a strict scan would stop at the first one.


def scan_profile_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_scans.scan_profile_lines(lines_of(read_feed_lines(spark, data_dir), PROFILE_SOURCE), strict=False)


def scan_friendship_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_scans.scan_friendship_lines(
        lines_of(read_feed_lines(spark, data_dir), FRIENDSHIP_SOURCE), strict=False
    )


def scan_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_scans.scan_access_lines(lines_of(read_feed_lines(spark, data_dir), ACCESS_SOURCE), strict=False)


def scan_key_value_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_scans.scan_key_value_lines(
        lines_of(read_feed_lines(spark, data_dir), KEY_VALUE_SOURCE), strict=False
    )


def classify_lines_by_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    mixed = lines_of(read_feed_lines(spark, data_dir), PROFILE_SOURCE, KEY_VALUE_SOURCE)
    return line_scans.classify_lines_by_delimiter(mixed, strict=False)


def classify_lines_by_int_field(spark: SparkSession, data_dir: str) -> DataFrame:
    mixed = lines_of(read_feed_lines(spark, data_dir), FRIENDSHIP_SOURCE, ACCESS_SOURCE)
    return line_scans.classify_lines_by_int_field(mixed, strict=False)


def validate_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_scans.line_rejections(read_feed_lines(spark, data_dir)).select("line_id", "source", "reason")


def validate_feed_lines_quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected feed lines, written with their text to a new quarantine table and read back."""
    return feed_jobs.quarantine_feed_lines(spark, read_feed_lines(spark, data_dir), new_folder(spark, "quarantine"))


def ingest_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_jobs.ingest_feed_lines(spark, read_feed_lines(spark, data_dir), new_folder(spark, "ingest"))


def country_counts_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_jobs.country_counts_from_lines(read_feed_lines(spark, data_dir), new_folder(spark, "quarantine"))


def inactive_users_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_jobs.inactive_users_from_lines(read_feed_lines(spark, data_dir), new_folder(spark, "quarantine"))


def friend_counts_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_jobs.friend_counts_from_lines(spark, read_feed_lines(spark, data_dir), new_folder(spark, "chain"))


# The whole network


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.visitor_retention(read_access_log(spark, data_dir))


def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    return suggestions.friend_suggestions(read_friendships(spark, data_dir), read_profiles(spark, data_dir))


def influence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return influence.influence_scores(read_friendships(spark, data_dir), read_profiles(spark, data_dir))


def clean_network_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = (read(spark, data_dir) for read in (read_profiles, read_friendships, read_access_log))
    return cleaning.clean_network_tables(*tables, new_folder(spark, "clean"))


# Reports: each writes its key<TAB>value lines to a new folder and returns them as written.


def apply_profile_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_feed.apply_profile_feed(read_profiles(spark, data_dir), read_feed_lines(spark, data_dir), new_folder(spark, "profile-feed"))


def table_inputs(data_dir: str) -> dict[str, str]:
    return {kind: table_path(data_dir, kind) for kind in ("profiles", "friendships", "access_log")}


def _report(spark: SparkSession, data_dir: str, report: str) -> DataFrame:
    return reports.run_report(spark, report, new_folder(spark, report), table_inputs(data_dir))


def british_users_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "british_users")


def top_pages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "top_pages")


def top_profiles_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "top_profiles")


def country_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "country_counts")


def friend_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "friend_counts")


def repeat_visitors_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "repeat_visitors")


def unvisited_friends_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "unvisited_friends")


def inactive_users_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "inactive_users")


def above_average_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "above_average")


def above_average_named_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "above_average_named")


def above_reciprocal_named_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "above_reciprocal_named")


def all_task_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.all_task_reports(spark, new_folder(spark, "all_tasks"), table_inputs(data_dir))
