"""Properties on generated tables: path counts, tie-keeping latest rows, partition independence."""

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stockwave.operators import cascade
from stockwave.operators.latest import latest_rows

RT = "user_id bigint, subscriber_id bigint, message_id bigint"

small_id = st.integers(min_value=1, max_value=5)
edge = st.tuples(small_id, st.one_of(st.none(), small_id), st.integers(min_value=1, max_value=2))


def _paths(authors, edges, hops):
    """Count wave paths by walking them one by one."""
    out = {}
    frontier = Counter((a, m) for a, m in authors)  # (user, message) -> paths reaching it
    for hop in range(1, hops + 1):
        counts = Counter()
        nxt = Counter()
        groups = set()
        for (u, m), k in frontier.items():
            for (eu, es, em) in edges:
                if eu == u and em == m:
                    groups.add((u, m))
                    if es is not None:
                        counts[(u, m)] += k
                        nxt[(es, m)] += k
        out[hop] = {g: counts[g] for g in groups}
        frontier = nxt
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(edges=st.lists(edge, max_size=25), authors=st.lists(st.tuples(small_id, st.integers(1, 2)), max_size=4))
def test_wave_counts_equal_path_walk(spark, edges, authors):
    au = spark.createDataFrame(authors, "author_id bigint, message_id bigint")
    rt = spark.createDataFrame(edges, RT)
    got = cascade.wave_counts(au, rt, 3)
    want = _paths(authors, edges, 3)
    for hop in (1, 2, 3):
        rows = {(r[0], r[1]): r[2] for r in got[hop].collect()}
        assert rows == want[hop]
    assert cascade.second_wave(au, rt).count() == sum(
        sum(1 for (eu, _, em) in edges if eu == s and em == m) * k
        for (s, m), k in _frontier(authors, edges).items())


def _frontier(authors, edges):
    f = Counter()
    for a, m in authors:
        for (eu, es, em) in edges:
            if eu == a and em == m and es is not None:
                f[(es, m)] += 1
    return f


reading = st.tuples(st.one_of(st.none(), st.integers(1, 3)), st.integers(0, 5),
                    st.one_of(st.none(), st.integers(0, 3)))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(reading, max_size=30), parts=st.integers(1, 4))
def test_latest_rows_equal_max_join(spark, rows, parts):
    df = spark.createDataFrame(rows, "k bigint, v bigint, t bigint").repartition(parts)
    got = Counter(tuple(r) for r in latest_rows(df, "k", "t").collect())
    best = defaultdict(lambda: None)
    for k, _, t in rows:
        if t is not None and (best[k] is None or t > best[k]):
            best[k] = t
    want = Counter((k, v, t) for k, v, t in rows if t == best[k] or (best[k] is None and t is None))
    assert got == want
