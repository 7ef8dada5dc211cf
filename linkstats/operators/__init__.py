"""Table operators: DataFrame-to-DataFrame analyses over profiles, friendships and accesses."""

from linkstats.operators.activity import (
    approx_visit_stats,
    inactive_users,
    last_access,
    page_access_counts,
    page_accesses_per_country,
    repeat_visitors,
    top_pages,
    top_pages_per_country,
    top_pages_with_profile,
    top_profiles_with_counts,
    visit_stats,
    visitor_retention,
)
from linkstats.operators.friends import (
    above_average_named,
    above_average_people,
    above_reciprocal_named,
    friend_counts,
    friend_counts_text_order,
    friend_visit_coverage,
    in_degree,
    mean_friend_count,
    mutual_friendships,
    out_degree,
    pair_visit_flags,
    union_interactions,
    unvisited_friends,
)
from linkstats.operators.profiles import (
    profiles_by_nationality,
    profiles_by_nationality_trimmed,
    profiles_per_country,
)
from linkstats.operators.suggestions import friend_suggestions
from linkstats.operators.summary import person_activity_summary

__all__ = [
    "above_average_named",
    "above_average_people",
    "above_reciprocal_named",
    "approx_visit_stats",
    "friend_counts",
    "friend_counts_text_order",
    "friend_suggestions",
    "friend_visit_coverage",
    "in_degree",
    "inactive_users",
    "last_access",
    "mean_friend_count",
    "mutual_friendships",
    "out_degree",
    "page_access_counts",
    "page_accesses_per_country",
    "pair_visit_flags",
    "person_activity_summary",
    "profiles_by_nationality",
    "profiles_by_nationality_trimmed",
    "profiles_per_country",
    "repeat_visitors",
    "top_pages",
    "top_pages_per_country",
    "top_pages_with_profile",
    "top_profiles_with_counts",
    "union_interactions",
    "unvisited_friends",
    "visit_stats",
    "visitor_retention",
]
