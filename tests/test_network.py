"""Analyses that combine the tables, on the hand-made network, against results worked out by hand or solved directly."""

from __future__ import annotations

import re

import numpy as np
import pytest

from comparisons import normalize, spark_rows
from fixtures import ACCESS_LINES, FRIENDSHIP_LINES, PROFILE_LINES, write_lines
from linkstats.operators import activity, friends, suggestions, summary
from linkstats.plans import cleaning, feed, folder, influence
from linkstats.sources import tables


@pytest.fixture(scope="module")
def network(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("network"))
    return (
        tables.scan_profiles(spark, write_lines(root, "profiles", PROFILE_LINES)),
        tables.scan_friendships(spark, write_lines(root, "friendships", FRIENDSHIP_LINES)),
        tables.scan_access_log(spark, write_lines(root, "access_log", ACCESS_LINES)),
    )


def test_person_activity_summary(network):
    assert normalize(spark_rows(summary.person_activity_summary(*network))) == [
        (1, "Ada", 4, 4, 3, 2, 2, 900000),
        (2, "Ben", 2, 3, 2, 2, 2, 568000),
        (3, "Cy", 3, 3, 3, 2, 2, 568001),
        (4, "Dee", 1, 1, 1, 1, 0, 566704),
        (5, "Eli", 0, 0, 2, 2, 1, 0),
        (6, "Ben", 0, 0, 0, 0, 0, None),
    ]


def test_page_accesses_per_country(network):
    profiles, _, access_log = network
    found = activity.page_accesses_per_country(access_log, profiles)
    assert normalize(spark_rows(found)) == [(33, 1, 2), (44, 2, 4), (49, 1, 1)]


def test_mutual_friendships(network):
    found = friends.mutual_friendships(network[1])
    assert normalize(spark_rows(found)) == [(1, 2, 1, 1), (1, 3, 2, 1), (1, 4, 1, 1), (2, 3, 1, 1)]


def test_friend_suggestions(network):
    profiles, friendships, _ = network
    found = suggestions.friend_suggestions(friendships, profiles)
    expected = [(2, 4, "Dee", 1, 1), (3, 4, "Dee", 1, 1), (4, 2, "Ben", 1, 1), (4, 3, "Cy", 1, 2), (8, 3, "Cy", 2, 1), (8, 4, "Dee", 1, 2)]
    assert normalize(spark_rows(found)) == expected
    first = suggestions.friend_suggestions(friendships, profiles, k=1)
    assert normalize(spark_rows(first)) == [row for row in expected if row[4] == 1]


def test_suggestions_are_counted_in_tasks_of_limited_size(spark, monkeypatch, capsys):
    """100 people list person 0, who lists 100 others: 10,000 candidates from 200 listings."""
    monkeypatch.setattr(suggestions, "CANDIDATES_PER_TASK", 500)
    friendships = spark.range(1, 101).selectExpr("id AS person_id", "0L AS friend_id").unionAll(spark.range(101, 201).selectExpr("0L", "id"))
    found = suggestions.friend_suggestions(friendships, spark.range(201).selectExpr("id", "string(id) AS name"))
    found.explain()
    assert re.search(r"hashpartitioning\(person_id#\d+L, suggested_id#\d+L, 20\)", capsys.readouterr().out)
    assert normalize(spark_rows(found)) == [(person, 100 + n, str(100 + n), 1, n) for person in range(1, 101) for n in range(1, 9)]


def test_visitor_retention(network):
    found = activity.visitor_retention(network[2])
    assert normalize(spark_rows(found)) == [(0, 0, 4, 4, 1.0), (0, 6, 2, 4, 0.5), (0, 10, 1, 4, 0.25), (6, 0, 1, 1, 1.0)]


def solved_scores(ids: list[int], links: set[tuple[int, int]]) -> dict[int, float]:
    """The scores as the solution of a system of linear equations."""
    place = {x: i for i, x in enumerate(ids)}
    passed = np.zeros((len(ids), len(ids)))
    for a, b in links:
        passed[place[b], place[a]] = 1
    given = passed.sum(0)
    passed = np.where(given > 0, passed / np.maximum(given, 1), 1 / len(ids))
    return dict(zip(ids, np.linalg.solve(np.eye(len(ids)) - 0.85 * passed, np.full(len(ids), 0.15 / len(ids)))))


@pytest.mark.parametrize("source", ["hand-made", "odd_dir"])
def test_influence_scores_solve_the_equations(spark, request, network, source):
    if source == "hand-made":
        profiles, friendships, _ = network
    else:
        data_dir = request.getfixturevalue(source)
        profiles, friendships = folder.read_profiles(spark, data_dir), folder.read_friendships(spark, data_dir)
    pairs = {(row.person_id, row.friend_id) for row in friendships.collect()}
    ids = sorted({row.id for row in profiles.collect()} | {x for pair in pairs for x in pair})
    expected = solved_scores(ids, {(a, b) for a, b in pairs if a != b})
    found = {row.id: row.score for row in influence.influence_scores(friendships, profiles).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(found[x] / expected[x] - 1) < 1e-3 for x in ids)
    assert abs(sum(found.values()) - 1) < 1e-6


def test_influence_is_passed_on_by_those_who_received_enough(spark):
    links = spark.createDataFrame([(1, 2, 0.5), (1, 3, 0.5), (2, 3, 1.0), (3, 1, 1.0)], "person_id BIGINT, friend_id BIGINT, part DOUBLE")
    received = spark.createDataFrame([(1, 0.5), (2, 0.25), (3, 0.001)], "id BIGINT, received DOUBLE")
    assert spark_rows(influence.passed_along(links, received, 0.01).orderBy("id")) == [(2, 0.25), (3, 0.5)]


def test_influence_scores_of_nobody(network):
    profiles, friendships, _ = network
    assert influence.influence_scores(friendships.limit(0), profiles.limit(0)).count() == 0


def test_clean_tables_need_no_cleaning(spark, network, tmp_path):
    profiles, friendships, access_log = network
    root = str(tmp_path / "clean")
    twice = friendships.unionAll(friendships.where("rel_id = '2'"))
    found = cleaning.clean_network_tables(profiles, twice, access_log, root)
    assert normalize(spark_rows(found)) == [("access_log", 11, 0, 4, 7), ("friendships", 13, 1, 3, 9), ("profiles", 6, 0, 0, 6)]
    assert {row.rel_id for row in feed.ingested_table(spark, root, "friendships_quarantine").collect()} == {"9", "11", "12"}
    clean = [feed.ingested_table(spark, root, table) for table in ("profiles", "friendships", "access_log")]
    again = cleaning.clean_network_tables(*clean, root)
    assert normalize(spark_rows(again)) == [("access_log", 7, 0, 0, 7), ("friendships", 9, 0, 0, 9), ("profiles", 6, 0, 0, 6)]
    assert feed.ingested_table(spark, root, "friendships").count() == 9


def test_cleaning_keeps_repeated_profiles_and_rows_without_an_id(spark, network, tmp_path):
    profiles, friendships, access_log = network
    no_ids = friendships.where("rel_id IN ('1', '2')").selectExpr("CAST(NULL AS STRING) rel_id", "person_id", "friend_id", "detail")
    found = cleaning.clean_network_tables(profiles.unionAll(profiles), friendships.unionAll(no_ids).unionAll(no_ids), access_log, str(tmp_path / "odd"))
    n = 2
    assert normalize(spark_rows(found)) == [("access_log", 11, 0, 4, 7), ("friendships", 12 + 2 * n, 0, 3, 9 + 2 * n), ("profiles", 12, 0, 0, 12)]


def test_cleaning_empty_tables(network, tmp_path):
    found = cleaning.clean_network_tables(*(table.limit(0) for table in network), str(tmp_path / "empty"))
    assert normalize(spark_rows(found)) == [(name, 0, 0, 0, 0) for name in ("access_log", "friendships", "profiles")]


def test_inactive_users_from_lines(spark):
    # Made-up lines: visitor 7 is idle for exactly five days, 8 for a second less; one visitor is no number.
    log = ["1,7,2,1,568000", "2,8,2,1,568001", "3,9,2,1,-5", "4,x7,2,1,5", "", "5,7,2,1,100"]
    rows = [(i, "accessLog.csv", line) for i, line in enumerate(log)] + [(9, "friends.csv", "6,5,2,1,7")]
    lines = spark.createDataFrame(rows, "line_id BIGINT, source STRING, line STRING")
    assert normalize(spark_rows(feed.inactive_users_from_lines(lines))) == [(7, 5.0), (9, 11.57)]


def test_only_suspect_rows_are_looked_up(spark):
    rows = spark.range(20_000).selectExpr("id", "id % 5000 AS a", "if(id = 7, NULL, id % 4999) AS b")
    unknown = spark.range(0, 5000, 100)
    found = cleaning.possibly_naming(rows, ["a", "b"], unknown)
    assert found.count() == 20_000
    naming = "a % 100 = 0 OR b % 100 = 0 OR b IS NULL"
    assert found.where(f"({naming}) AND NOT suspect").isEmpty()
    assert found.where(f"suspect AND NOT ({naming})").count() < 100
