"""Nearest neighbours and URL rules against brute force."""

import re

import numpy as np
from pyspark.sql import functions as F

from stockwave.llm import jobs, neighbours, urls
from table_checks import assert_matches_sql


def test_nearest_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CANDIDATE_TILE", 150)
    monkeypatch.setattr(neighbours, "QUERY_TILE", 10)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(700, 16)).astype(np.float32)
    x[300:500] = x[0]  # a large group of equal vectors
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<float>")
    got = {}
    for r in neighbours.nearest(frame, F.col("vec_id") % 20 == 0, 20).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(got) == set(range(0, 700, 20))
    for q, near in got.items():
        scores = (x.astype(float) * x[q]).sum(1)
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:20]
        assert [near[k][0] for k in range(1, 21)] == order
        np.testing.assert_allclose([near[k][1] for k in range(1, 21)], scores[order], rtol=1e-12)


def test_vectors_that_take_no_part(spark):
    rows = [(20, [1.0, 1.0]), (20, [1.0, 1.0]), (40, None), (None, [9.0, 9.0]), (60, [0.0, 0.0]),
            (80, [float("nan"), 1.0]), (1, [1.0, None]), (2, [2.0, 0.0]), (3, [2.0, 0.0]), (4, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = neighbours.nearest(frame, F.col("vec_id") % 20 == 0, 5)
    assert sorted(map(tuple, got.collect())) == [(20, 1, 2, 2.0), (20, 2, 3, 2.0)]
    assert neighbours.nearest(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_masks_equal_plain_patterns():
    rng = np.random.default_rng(8)
    rules = [urls.Rule("block", h, p) for h, p in [("a", "/"), ("b.a", "/x"), ("*b", "/?y"), ("a?b.c", "/x*y/"),
                                                   ("long" * 20 + ".a", "/"), ("c", "")]]

    def plain(rule, host, path):
        glob = lambda text, star, one: "".join({"*": star, "?": one}.get(c, re.escape(c)) for c in text)
        return re.match(r"(?s)([^/]*\.)?" + glob(rule.host, "[^/]*", "[^/]") + "$", host) and re.match(
            "(?s)" + glob(rule.path, ".*", "[^/]"), path)

    hosts = [".".join(rng.choice(["a", "b", "c", "ab", "axb", "bb", "long" * 20], rng.integers(1, 4))) for _ in range(2000)]
    paths = ["".join(["/", *rng.choice(["x", "y", "/", "é"], rng.integers(0, 6))]) for _ in hosts]
    masks = urls.RuleMasks(rules)
    for host, path, found in zip(hosts, paths, masks.match(hosts, paths)):
        want = next((i for i, r in enumerate(masks.rules) if plain(r, host, path)), -1)
        assert found == want, (host, path)


def test_url_verdicts(spark, sf001):
    assert_matches_sql(jobs.url_verdicts_job(spark, sf001), sf001, jobs.URL_VERDICTS_SQL)


def test_odd_urls(spark):
    rows = [(1, None), (2, "no scheme"), (3, "x://COM/"), (4, "x://a.net/b.com/es/"), (5, "x://www.Example.com/en/?q"),
            (None, "x://com?/"), (7, "x://example.com/en/" + "a" * 3000)]
    frame = spark.createDataFrame(rows, "page_id bigint, url string").withColumn("host", F.lit("extra"))
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in urls.judge_urls(frame, jobs.URL_RULES).collect()}
    assert got == {1: ("", None, "allow"), 2: ("", None, "allow"), 3: ("com", "com/", "allow"), 4: ("a.net", None, "allow"),
                   5: ("www.example.com", "www.example.com/en/", "allow"), None: ("com", None, "allow"),
                   7: ("example.com", "example.com/en/", "block")}
