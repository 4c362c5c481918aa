"""Duplicate-text jobs against plain-Python versions over the whole tables."""

from collections import defaultdict
from itertools import combinations

import pytest

from stockwave.functions.text import normalize_text_value
from stockwave.operators.similarity import near_duplicate_texts
from stockwave.plans import texts as tj

from table_checks import duck, rows_of_spark


def _norm_rows(data_dir):
    out = []
    for m, t in duck(data_dir).sql("SELECT message_id, text FROM tweet_texts").fetchall():
        n = normalize_text_value(t)
        if n:
            out.append((m, n))
    return out


def test_normalize_value():
    # Made-up text with a no-break space, a full-width letter and mixed case.
    assert normalize_text_value("  Deal  ＤＥＡＬ!\tNow ") == "deal deal! now"
    assert normalize_text_value(None) is None


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_message_text_duplicates(spark, request, which):
    data_dir = request.getfixturevalue(which)
    groups = defaultdict(set)
    for m, n in _norm_rows(data_dir):
        groups[n].add(m)
    want = {n: (len(ids), tuple(sorted(ids))) for n, ids in groups.items() if len(ids) >= 2}
    got = {r[0]: (r[1], r[2]) for r in rows_of_spark(tj.message_text_duplicates_job(spark, data_dir))}
    assert got == want


def _shingles(text):
    words = text.split(" ")
    if len(words) < 3:
        return frozenset([text])
    return frozenset(" ".join(words[i:i + 3]) for i in range(len(words) - 2))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_near_duplicates_match_all_pairs(spark, request, which):
    data_dir = request.getfixturevalue(which)
    docs = sorted({n for _, n in _norm_rows(data_dir)})
    sh = {d: _shingles(d) for d in docs}
    by_len = defaultdict(list)
    for d in docs:
        by_len[len(sh[d])].append(d)
    want = {}
    for a, b in combinations(docs, 2):
        la, lb = len(sh[a]), len(sh[b])
        if min(la, lb) < 0.9 * max(la, lb):
            continue
        j = len(sh[a] & sh[b]) / len(sh[a] | sh[b])
        if j >= 0.9:
            want[(min(a, b), max(a, b))] = j
    got = {(r[0], r[1]): r[2] for r in rows_of_spark(tj.near_duplicate_texts_job(spark, data_dir))}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-12)


def test_near_duplicates_small_cases(spark):
    # Made-up campaign texts: one added word, punctuation, case and spacing.
    base = ("win a free phone today click the link now please and tell every friend "
            "you know about this amazing offer before it ends")
    rows = [(1, base.capitalize()),
            (2, base + "!"),
            (3, "WIN  " + base[4:]),
            (4, base + " friends"),
            (5, "hello"), (6, "Hello"), (7, None), (8, "")]
    df = spark.createDataFrame(rows, "message_id bigint, text string")
    got = {(r[0], r[1]) for r in near_duplicate_texts(df).collect()}
    assert (base, base + " friends") in got
    assert (base, base + "!") in got
    assert all(a < b for a, b in got)
    assert not any(a == b for a, b in got)
