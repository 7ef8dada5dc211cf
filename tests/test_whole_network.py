"""Analyses of the whole network against direct searches, on a small made-up network."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from comparisons import spark_rows
from linkstats.network import circles, core, groups
from linkstats.network.components import components


def made_up_listings() -> list[tuple[int, int]]:
    """Three dense circles, a few listings between them, a hub, chains, a long ring, a pair, and people listing only themselves."""
    rng = random.Random(5)
    found = [(rng.randrange(12) + 20 * c, rng.randrange(12) + 20 * c) for c in range(3) for _ in range(60)]
    found += [(3, 25), (27, 44), (50, 5), (100, 101), (101, 102), (200, 201), (201, 200), (300, 300), (10**12, 7)]
    found += [(i, 1) for i in range(20, 32)] + [(400 + i, 400 + (i + 1) % 9) for i in range(9)] + [(1, 400)]
    return found + found[:40]


@pytest.fixture(scope="module")
def network(spark):
    rows = [(str(i), a, b, None) for i, (a, b) in enumerate(made_up_listings())]
    profiles = spark.createDataFrame([(i,) for i in (0, 1, 2, 500, 501)], "id BIGINT")
    return profiles, spark.createDataFrame(rows, "rel_id STRING, person_id BIGINT, friend_id BIGINT, detail STRING").repartition(3)


def everyone() -> set[int]:
    return {0, 1, 2, 500, 501} | {x for pair in made_up_listings() for x in pair}


def reached(start: int, links: set[tuple[int, int]], steps: int = 10**6) -> set[int]:
    found = edge = {start}
    while edge and steps:
        edge, steps = {b for a, b in links if a in edge} - found, steps - 1
        found = found | edge
    return found


def test_mutual_reach_groups(network):
    links = set(made_up_listings())
    onward = {x: reached(x, links) for x in everyone()}
    expected = set()
    for x in everyone():
        members = {y for y in onward[x] if x in onward[y]}
        expected.add((x, min(members), len(members)))
    profiles, friendships = network
    assert set(spark_rows(groups.mutual_reach_groups(profiles, friendships))) == expected
    turned = friendships.selectExpr("rel_id", "friend_id AS person_id", "person_id AS friend_id")
    assert set(spark_rows(groups.mutual_reach_groups(profiles, turned))) == expected


def test_leaders_change_only_for_people_offered_a_higher_one(spark):
    leader = "id BIGINT, leader STRUCT<rank: BIGINT, id: BIGINT>"
    links = spark.createDataFrame([(1, 2), (1, 3), (2, 3), (3, 4)], "a BIGINT, b BIGINT")
    leaders = spark.createDataFrame([(1, (5, 1)), (2, (4, 2)), (3, (9, 3)), (4, (1, 4))], leader)
    found = groups.better_leaders(links, leaders.where("id < 3"), leaders)
    assert [(row.id, tuple(row.leader)) for row in found.collect()] == [(2, (5, 1))]


def test_network_core(network):
    links = {frozenset(pair) for pair in made_up_listings() if pair[0] != pair[1]}
    expected, k, left = {}, 0, everyone()
    while left:
        weak = {x for x in left if sum(x in pair and pair <= left for pair in links) <= k}
        expected |= {x: k for x in weak}
        left, k = left - weak, k if weak else k + 1
    assert dict(spark_rows(core.network_core(*network))) == expected


def test_core_rounds_hold_only_people_whose_core_falls(spark):
    asked = spark.createDataFrame([(1, 3, 1), (1, 3, 2), (1, 3, 9), (2, 2, 2), (2, 2, 5), (3, 1, 1)], "a BIGINT, a_core BIGINT, core BIGINT")
    assert spark_rows(core._lowered(asked)) == [(1, 3, 2)]


def test_friend_circles(network):
    links = {frozenset(pair) for pair in made_up_listings() if pair[0] != pair[1]}
    found = {row.id: row for row in circles.friend_circles(*network).collect()}
    assert found.keys() == everyone()
    for x, row in found.items():
        known = {y for pair in links if x in pair for y in pair if y != x}
        n_pairs = sum(frozenset(pair) in links for pair in combinations(known, 2))
        assert (row.n_known, row.n_pairs) == (len(known), n_pairs)
        assert row.share == (n_pairs / (len(known) * (len(known) - 1) / 2) if len(known) > 1 else None)


def modularity_of(links: set[frozenset], community: dict[int, int]) -> float:
    ends, inside = dict.fromkeys(community.values(), 0), 0
    for pair in links:
        for x in pair:
            ends[community[x]] += 1
        inside += len({community[x] for x in pair}) == 1
    return inside / len(links) - sum((n / 2 / len(links)) ** 2 for n in ends.values())


def moved_one_by_one(links: set[frozenset]) -> float:
    """The modularity reached by moving single people, then whole communities, as long as that raises it."""
    community = {x: x for pair in links for x in pair}
    blocks, best = [{x} for x in community], modularity_of(links, community)
    while True:
        before = best
        for _ in range(20):
            start = best
            for block in blocks:
                own = community[next(iter(block))]
                for other in {community[y] for pair in links if pair & block for y in pair} | {own}:
                    moved = modularity_of(links, community | dict.fromkeys(block, other))
                    if moved > best + 1e-12:
                        best, own = moved, other
                community |= dict.fromkeys(block, own)
            if best == start:
                break
        if best == before:
            return best
        blocks = [{x for x in community if community[x] == c} for c in set(community.values())]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = dict(components(spark.createDataFrame(links, "a BIGINT, b BIGINT")).collect())
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}
