"""Learned jobs checked on held-out data, the way their users measure them."""

import datetime as dt
import math
import statistics

import pytest
from pyspark.sql import functions as F

from stockwave.operators import models
from stockwave.plans import predictions as pj
from stockwave.sources.tables import read_table

from table_checks import duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_cascade_size_beats_median(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r[0]: (r[1], r[2]) for r in pj.cascade_size_prediction_job(spark, data_dir).collect()}
    rows = duck(data_dir).sql("""
        SELECT message_id, MIN(retweeted_at) AS start, COUNT(*) AS total,
               COUNT(*) FILTER (WHERE retweeted_at < s + INTERVAL 1 HOUR) AS early
        FROM (SELECT *, MIN(retweeted_at) OVER (PARTITION BY message_id) AS s FROM retweets)
        GROUP BY message_id""").fetchall()
    cut = models.TRAIN_BEFORE
    train = [t for _, s, t, _ in rows if s < cut]
    scored = [(m, t, e) for m, s, t, e in rows if s >= cut]
    assert set(got) == {m for m, _, _ in scored}
    med = statistics.median(train)
    model_err = sum(abs(math.log1p(got[m][1]) - math.log1p(t)) for m, t, _ in scored) / len(scored)
    base_err = sum(abs(math.log1p(med) - math.log1p(t)) for _, t, _ in scored) / len(scored)
    assert all(got[m][0] == e for m, _, e in scored)
    assert model_err <= 0.8 * base_err, (model_err, base_err)


def _auc(pairs):
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_spam_scores_auc_on_held_out(spark, request, which):
    data_dir = request.getfixturevalue(which)
    scores = {r[0]: r[1] for r in pj.spam_account_classifier_job(spark, data_dir).collect()}
    users = read_table(spark, data_dir, "tweet_users")
    assert set(scores) == {r[0] for r in users.select("user_id").distinct().collect()}
    assert all(0.0 <= s <= 1.0 for s in scores.values())
    held = [(r["user_id"], r["label"]) for r in models.spam_labels(users).collect() if r["user_id"] % 5 == 0]
    auc = _auc([(scores[u], y == 1.0) for u, y in held])
    assert auc >= 0.85, auc


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_forecast_not_worse_than_repeating(spark, request, which):
    data_dir = request.getfixturevalue(which)
    readings = read_table(spark, data_dir, "stock_readings")
    from stockwave.operators.stock import utc_day
    last = readings.filter(F.col("event_time").isNotNull()).agg(F.max(utc_day("event_time"))).first()[0]
    kept = readings.filter(F.col("event_time").isNull() | (utc_day("event_time") < F.lit(last)))
    fc = {r[0]: r[2] for r in models.stock_level_forecast(kept).collect()}
    closes = models.daily_closing_stock(readings).filter(F.col("closing_amount").isNotNull())
    actual = {r[0]: float(r[1]) for r in closes.filter(F.col("day") == F.lit(last))
              .select("position_id", "closing_amount").collect()}
    prev = {}
    for r in closes.filter(F.col("day") < F.lit(last)).orderBy("day").collect():
        prev[r["position_id"]] = float(r["closing_amount"])
    ids = [p for p in actual if p in prev and p in fc]
    assert ids
    model_err = sum(abs(fc[p] - actual[p]) for p in ids) / len(ids)
    naive_err = sum(abs(prev[p] - actual[p]) for p in ids) / len(ids)
    assert model_err <= naive_err * 1.05 + 1e-9


def test_learned_jobs_survive_degenerate_training(spark):
    # Made-up users: all labelled as not spam, so there is a single class.
    users = spark.createDataFrame([(i, f"N{i}", "L", False) for i in range(1, 9)],
                                  "user_id bigint, first_name string, last_name string, is_spam boolean")
    authors = spark.createDataFrame([(1, 10)], "author_id bigint, message_id bigint")
    retweets = spark.createDataFrame(
        [(1, 2, 10, dt.datetime(2026, 6, 1, 0, 0), dt.datetime(2026, 6, 1, 0, 1))],
        "user_id bigint, subscriber_id bigint, message_id bigint, retweeted_at timestamp, received_at timestamp")
    scores = models.spam_account_scores(users, authors, retweets).collect()
    assert len(scores) == 8 and all(r.spam_score == 0.0 for r in scores)
    pred = models.cascade_size_prediction(retweets).collect()
    assert [(r.message_id, r.early_retweets, r.predicted_retweets) for r in pred] == [(10, 1, 1.0)]
