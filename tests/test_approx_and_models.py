"""Approximate answers stay inside their error bounds; models beat chance on held-out users."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators import marketing, models, product
from tidemark.plans import jobs
from tidemark.plans.store import new_workspace, write_table


def _within(estimate, exact, rel, small_abs=2):
    if exact <= 100:
        return abs(estimate - exact) <= small_abs
    return abs(estimate - exact) <= rel * exact


def test_daily_active_user_estimates(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = {(r.activity_date, r.product): r.active_users for r in jobs.daily_active_users(spark, root).collect()}
    approx = {(r.activity_date, r.product): r.active_users_estimate for r in jobs.approx_daily_active_users(spark, root).collect()}
    assert set(exact) == set(approx)
    assert all(_within(approx[k], v, 0.10) for k, v in exact.items())
    assert sum(_within(approx[k], v, 0.05) for k, v in exact.items()) >= 0.95 * len(exact)


def test_duration_quantiles_hold_a_position_near_the_target(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    usage = jobs.stg_usage_events(spark, root).filter(F.col("duration_seconds").isNotNull())
    groups = {}
    for r in usage.select("product", "event_type", "duration_seconds").collect():
        groups.setdefault((r.product, r.event_type), []).append(r.duration_seconds)
    for r in jobs.approx_duration_quantiles(spark, root).collect():
        values = sorted(groups[(r.product, r.event_type)])
        n = len(values)
        assert r.events == n
        slack = max(1, 0.01 * n)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - q * n) for p in positions) <= slack + 1


def test_campaign_reach_counts(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    m = jobs._models(spark, root)
    got = marketing.approx_campaign_reach(m.user_acquisition_channels, m.stg_usage_events)
    joined = m.stg_usage_events.join(m.user_acquisition_channels.select("user_id", "utm_campaign", "acquisition_channel"), "user_id")
    exact = joined.groupBy("utm_campaign", "acquisition_channel", F.trunc(F.to_date("event_timestamp"), "month").alias("month")).agg(
        F.count_distinct("user_id").alias("u"), F.count(F.lit(1)).alias("e"))
    want = {(r.utm_campaign, r.acquisition_channel, r.month): (r.u, r.e) for r in exact.collect()}
    have = {(r.utm_campaign, r.acquisition_channel, r.month): (r.active_users_estimate, r.events) for r in got.collect()}
    assert set(want) == set(have)
    assert all(_within(have[k][0], u, 0.05) and have[k][1] == e for k, (u, e) in want.items())


def test_churn_model_ranks_held_out_users(spark, data_dir):
    m = jobs._models(spark, f"{data_dir}/sf0.01")
    scores, auc = models.churn_propensity(m.ltv_features, m.stg_users)
    rows = scores.collect()
    assert len({r.user_id for r in rows}) == len(rows)
    assert all(0.0 <= r.churn_score <= 1.0 for r in rows)
    assert all(r.held_out == (r.user_id % 5 == 0) for r in rows)
    assert auc is not None and auc >= 0.75


def test_revenue_model_beats_the_mean_without_later_data(spark, data_dir):
    m = jobs._models(spark, f"{data_dir}/sf0.1")
    cutoff = dt.date(2025, 7, 1)

    def outlook(events, usage):
        return models.revenue_outlook(m.stg_users, usage, events, m.fct_revenue, m.stg_subscriptions, cutoff)

    whole = outlook(m.subscription_events, m.user_engagement_daily)
    early = outlook(m.subscription_events.filter(F.col("event_date") < F.lit(cutoff)), m.user_engagement_daily.filter(F.col("activity_date") < F.lit(cutoff)))
    assert sorted(map(tuple, whole.collect()), key=str) == sorted(map(tuple, early.collect()), key=str)
    _, rmse, mean_rmse = models.revenue_model(write_table(whole, new_workspace(spark, "test-outlook")))
    assert rmse < 0.9 * mean_rmse


def test_every_customer_gets_a_revenue_prediction(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    predicted = jobs.ltv_model(spark, root).collect()
    users = {r.user_id for r in jobs.stg_users(spark, root).select("user_id").collect()}
    assert sorted(r.user_id for r in predicted) == sorted(users)
    assert all(r.predicted_revenue > -1 for r in predicted)
