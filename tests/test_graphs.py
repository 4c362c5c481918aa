"""Graph jobs against SQL and against plain-Python versions of the same algorithms."""

from collections import defaultdict, deque

import numpy as np
import pytest

from stockwave.operators import graph
from stockwave.plans import graphs as gj

from table_checks import assert_matches_sql, duck, rows_of_spark


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_cascade_reach_matches_sql_and_bfs(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = gj.cascade_reach_job(spark, data_dir)
    assert_matches_sql(got, data_dir, gj.CASCADE_REACH_SQL)
    con = duck(data_dir)
    adj = defaultdict(set)
    for m, u, s in con.sql("SELECT message_id, user_id, subscriber_id FROM retweets "
                           "WHERE subscriber_id IS NOT NULL").fetchall():
        adj[(m, u)].add(s)
    roots = defaultdict(set)
    for a, m in con.sql("SELECT author_id, message_id FROM tweet_authors").fetchall():
        roots[m].add(a)
    want = {}
    for m, rs in roots.items():
        dist = {r: 0 for r in rs}
        q = deque(rs)
        while q:
            u = q.popleft()
            for v in adj.get((m, u), ()):
                if v not in dist:
                    dist[v] = dist[u] + 1
                    q.append(v)
        for u, h in dist.items():
            want[(m, u)] = h
    assert {(r[0], r[1]): r[2] for r in rows_of_spark(got)} == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_cascade_depth_stats_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(gj.cascade_depth_stats_job(spark, data_dir), data_dir, gj.CASCADE_DEPTH_STATS_SQL)


def _edges(con):
    return con.sql("SELECT user_id, subscriber_id FROM retweets").fetchall()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_pagerank_matches_power_iteration(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = _edges(duck(data_dir))
    ids = sorted({u for u, _ in rows} | {s for _, s in rows if s is not None})
    idx = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    src, dst = [], []
    for u, s in rows:
        if s is not None and s != u:
            src.append(idx[s])
            dst.append(idx[u])
    src, dst = np.array(src), np.array(dst)
    outw = np.bincount(src, minlength=n).astype(float)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        share = np.where(outw[src] > 0, r[src] / np.maximum(outw[src], 1), 0.0)
        c = np.bincount(dst, weights=share, minlength=n)
        dm = r[outw == 0].sum()
        new = 0.15 / n + 0.85 * (c + dm / n)
        if np.abs(new - r).sum() < 1e-15:
            r = new
            break
        r = new
    got = dict(rows_of_spark(gj.user_pagerank_job(spark, data_dir)))
    assert len(got) == n
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v, i in idx.items():
        assert got[v] == pytest.approx(r[i], rel=1e-6)


def test_pagerank_joins_single_links_only_to_confirm(spark, monkeypatch):
    # Three users retweet in a circle, 4 retweets 1 twice, 5 only stands alone, and one id is missing.
    rows = [(1, 2), (2, 3), (3, 1), (1, 3), (1, 4), (1, 4), (2, 4), (5, 5), (None, 1)]
    joined = []
    whole = graph.passed_credit
    monkeypatch.setattr(graph, "passed_credit", lambda *tables: joined.append(1) or whole(*tables))
    got = dict(rows_of_spark(graph.user_pagerank(spark.createDataFrame(rows, "user_id bigint, subscriber_id bigint"))))
    assert len(joined) <= 2
    ids = [1, 2, 3, 4, 5, None]
    passed = np.full((6, 6), 1 / 6)  # column: from whom
    for k, shares in {0: {2: 1}, 1: {0: 1}, 2: {0: 1 / 2, 1: 1 / 2}, 3: {0: 2 / 3, 1: 1 / 3}}.items():
        passed[:, k] = [shares.get(i, 0) for i in range(6)]
    want = np.linalg.solve(np.eye(6) - 0.85 * passed, np.full(6, 0.15 / 6))
    assert got == pytest.approx(dict(zip(ids, want)), rel=1e-8)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_components_match_union_find(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = _edges(duck(data_dir))
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, s in rows:
        find(u)
        if s is not None:
            a, b = find(u), find(s)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for v in list(parent):
        members[find(v)].append(v)
    want = {v: min(vs) for vs in members.values() for v in vs}
    got = dict(rows_of_spark(gj.retweet_components_job(spark, data_dir)))
    assert got == want


def test_components_chain_and_isolated(spark):
    # A long chain needs several star rounds; user 100 only has NULL or self rows.
    rows = [(i, i + 1, 1, None, None) for i in range(1, 40)] + [(100, None, 1, None, None), (100, 100, 2, None, None)]
    df = spark.createDataFrame(rows, "user_id bigint, subscriber_id bigint, message_id bigint, "
                                     "retweeted_at timestamp, received_at timestamp")
    from stockwave.operators.graph import retweet_components
    got = dict(rows_of_spark(retweet_components(df)))
    assert got == {**{i: 1 for i in range(1, 41)}, 100: 100}
