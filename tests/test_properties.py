"""Operators against brute-force Python on small generated tables with nulls and repeats."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from comparisons import normalize, spark_rows
from linkstats.operators import activity, friends
from linkstats.sources.tables import ACCESS_LOG_SCHEMA, FRIENDSHIPS_SCHEMA, PROFILES_SCHEMA

ids = st.integers(min_value=-2, max_value=12)
times = st.one_of(st.none(), st.integers(min_value=-100_000, max_value=1_200_000))
access_rows = st.lists(st.tuples(ids, ids, times), max_size=25)
edge_rows = st.lists(st.tuples(ids, ids), max_size=25)
profile_ids = st.lists(st.integers(min_value=-2, max_value=12), unique=True, max_size=8)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def access_df(spark, rows):
    data = [(str(i), w, p, "1", t) for i, (w, p, t) in enumerate(rows)]
    return spark.createDataFrame(data, ACCESS_LOG_SCHEMA)


def edge_df(spark, rows):
    return spark.createDataFrame([(str(i), a, b, None) for i, (a, b) in enumerate(rows)], FRIENDSHIPS_SCHEMA)


def profile_df(spark, pids):
    return spark.createDataFrame([(i, f"n{i % 3}", "X", 1, "h") for i in pids], PROFILES_SCHEMA)


@SETTINGS
@given(rows=access_rows)
def test_visitor_statistics(spark, rows):
    log = access_df(spark, rows)
    total, pages, latest = Counter(), defaultdict(set), {}
    for who, page, t in rows:
        total[who] += 1
        pages[who].add(page)
        latest[who] = max(latest.get(who, 0), t if t is not None else 0)
    assert normalize(spark_rows(activity.visit_stats(log))) == normalize(
        [(w, total[w], len(pages[w])) for w in total]
    )
    assert normalize(spark_rows(activity.last_access(log))) == normalize(list(latest.items()))
    idle = []
    for w, last in latest.items():
        if 1_000_000 - last >= 432_000:
            idle.append((w, math.floor((1_000_000 - last) / 60 / 60 / 24 * 100 + 0.5) / 100))
    assert normalize(spark_rows(activity.inactive_users(log))) == normalize(idle)


@SETTINGS
@given(rows=access_rows, pids=profile_ids, k=st.integers(min_value=1, max_value=5))
def test_top_k(spark, rows, pids, k):
    log, people = access_df(spark, rows), profile_df(spark, pids)
    counts = Counter(page for _, page, _ in rows)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    assert spark_rows(activity.top_pages(log, k)) == ranked
    candidates = {p: counts.get(p, 0) for p in set(counts) | set(pids)}
    best = sorted(candidates.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    want = [(p, f"n{p % 3}" if p in pids else None, "X" if p in pids else None, n) for p, n in best]
    assert normalize(spark_rows(activity.top_profiles_with_counts(log, people, k))) == normalize(want)


@SETTINGS
@given(edges=edge_rows, rows=access_rows, pids=profile_ids)
def test_graph_queries(spark, edges, rows, pids):
    e, log, people = edge_df(spark, edges), access_df(spark, rows), profile_df(spark, pids)
    visited = {(w, p) for w, p, _ in rows}
    pairs = set(edges)
    assert normalize(spark_rows(friends.unvisited_friends(e, log))) == normalize(pairs - visited)
    indeg = Counter(b for _, b in edges)
    want = [(i, f"n{i % 3}" if i in pids else None, indeg.get(i, 0)) for i in set(pids) | set(indeg)]
    assert normalize(spark_rows(friends.friend_counts(e, people))) == normalize(want)
    outdeg = Counter(a for a, _ in edges)
    mean = len(edges) / len(pids) if pids else None
    above = [(i, n) for i, n in outdeg.items() if mean is not None and n > mean]
    assert normalize(spark_rows(friends.above_average_people(e, people))) == normalize(above)
    coverage = defaultdict(lambda: [0, 0])
    for a, b in pairs:
        coverage[a][0] += 1
        coverage[a][1] += (a, b) in visited
    want = [(a, n, v, n - v, v / n) for a, (n, v) in coverage.items()]
    assert normalize(spark_rows(friends.friend_visit_coverage(e, log))) == normalize(want)
