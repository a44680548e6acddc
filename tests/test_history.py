"""Type-2 history: version rules, replay, batch-split invariance, movements and as-of lookups."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import frame

from tidemark.operators import history
from tidemark.plans import jobs
from tidemark.plans.store import new_workspace
from tidemark.sources import schemas


def _extract(id_, updated, extracted_day, amount=1200, status="active", period="monthly"):
    # A made-up captured subscription row for the test.
    return {"id": id_, "user_id": 1, "product": "cloudsync", "plan_name": "starter", "billing_period": period,
            "amount_cents": amount, "discount_cents": 0, "status": status, "updated_at": updated,
            "extracted_at": dt.datetime(2024, 1, extracted_day)}


def _versions(df):
    return sorted((r.subscription_id, r.valid_from, r.valid_to, r.monthly_amount, r.subscription_status) for r in df.collect())


def test_later_update_closes_and_opens_even_without_change(spark):
    rows = [
        _extract(1, "2024-01-01T00:00:00", 1),
        _extract(1, "2024-01-01T00:00:00", 2, amount=9999),  # equal update time: ignored
        _extract(1, "2024-01-05T00:00:00", 3),  # later, same values: new version
        _extract(1, "2024-01-03T00:00:00", 4, amount=1),  # earlier than latest applied: ignored
        _extract(1, "2024-01-09T00:00:00", 5, amount=2400, status="canceled"),
    ]
    h = history.subscription_pricing_history(None, frame(spark, schemas.SUBSCRIPTION_EXTRACTS, rows))
    t = dt.datetime
    assert _versions(h) == [
        (1, t(2024, 1, 1), t(2024, 1, 5), 12.0, "active"),
        (1, t(2024, 1, 5), t(2024, 1, 9), 12.0, "active"),
        (1, t(2024, 1, 9), None, 24.0, "canceled"),
    ]


def test_any_batch_split_and_replay_give_the_same_history(spark):
    rows = [
        _extract(1, "2024-01-01T00:00:00", 1),
        _extract(2, "2024-01-02T00:00:00", 1, amount=500),
        _extract(1, "2024-01-05T00:00:00", 3, amount=1500),
        _extract(2, "2024-01-02T00:00:00", 4, amount=700),
        _extract(1, "2024-01-03T00:00:00", 5),
        _extract(2, "2024-01-08T00:00:00", 6, status="canceled"),
    ]
    whole = _versions(history.subscription_pricing_history(None, frame(spark, schemas.SUBSCRIPTION_EXTRACTS, rows)))
    for cut in range(1, len(rows)):
        first = history.subscription_pricing_history(None, frame(spark, schemas.SUBSCRIPTION_EXTRACTS, rows[:cut]))
        first = spark.createDataFrame(first.collect(), first.schema)
        second = history.subscription_pricing_history(first, frame(spark, schemas.SUBSCRIPTION_EXTRACTS, rows[cut:]))
        assert _versions(second) == whole
        second = spark.createDataFrame(second.collect(), second.schema)
        replayed = history.subscription_pricing_history(second, frame(spark, schemas.SUBSCRIPTION_EXTRACTS, rows[cut:]))
        assert _versions(replayed) == whole


def test_user_history_replay_and_vanishing_key(spark):
    def users(tier, updated, ids=(1, 2)):
        return spark.createDataFrame(
            [(i, "active", tier, True, updated) for i in ids],
            "user_id long, account_status string, account_tier string, is_active_user boolean, updated_at timestamp",
        )

    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    h1 = history.user_plan_history(None, users("free", t1))
    h2 = history.user_plan_history(spark.createDataFrame(h1.collect(), h1.schema), users("starter", t2, ids=(1,)))
    h2 = spark.createDataFrame(h2.collect(), h2.schema)
    h3 = history.user_plan_history(h2, users("starter", t2, ids=(1,)))
    got = sorted((r.user_id, r.account_tier, r.valid_from, r.valid_to) for r in h3.collect())
    assert got == [(1, "free", t1, t2), (1, "starter", t2, None), (2, "free", t1, None)]


def test_movements_and_as_of(spark):
    rows = [
        _extract(1, "2024-01-01T00:00:00", 1, amount=1000),
        _extract(1, "2024-01-05T00:00:00", 2, amount=2000),
        _extract(1, "2024-01-07T00:00:00", 3, amount=1500),
        _extract(1, "2024-01-09T00:00:00", 4, amount=1500, status="canceled"),
        _extract(1, "2024-01-11T00:00:00", 5, amount=1500, status="active"),
    ]
    h = history.subscription_pricing_history(None, frame(spark, schemas.SUBSCRIPTION_EXTRACTS, rows))
    moves = sorted((r.event_date.day, r.event_type, r.mrr_change) for r in history.subscription_movements(h).collect())
    assert moves == [(5, "upgrade", 10.0), (7, "downgrade", -5.0), (11, "reactivate", 0.0)]
    at = history.subscriptions_as_of(h, dt.datetime(2024, 1, 6, tzinfo=dt.timezone.utc)).collect()
    assert [(r.subscription_id, r.monthly_amount) for r in at] == [(1, 20.0)]
    assert history.subscriptions_as_of(h, dt.datetime(2023, 12, 31)).count() == 0


def test_history_mrr_running_total_equals_paying_versions(spark):
    # Made-up captured versions: a start, an upgrade, a product switch, a cancel and a return.
    rows = [
        _extract(1, "2024-01-01T10:00:00", 1, amount=1000),
        _extract(1, "2024-01-03T10:00:00", 2, amount=2000),
        _extract(1, "2024-01-03T18:00:00", 3, amount=1500),
        _extract(1, "2024-01-05T00:00:00", 4, amount=1500, status="canceled"),
        _extract(1, "2024-01-07T00:00:00", 5, amount=1200, status="active"),
        _extract(2, "2024-01-02T00:00:00", 1, amount=500, status="trial"),
        {**_extract(2, "2024-01-04T00:00:00", 2, amount=700), "product": "teamchat"},
    ]
    h = history.subscription_pricing_history(None, frame(spark, schemas.SUBSCRIPTION_EXTRACTS, rows))
    daily = history.mrr_history_daily(history.mrr_ledger(h), "2024-01-01", "2024-01-09")
    got = {(r.date_day.day, r.product): r.cumulative_mrr for r in daily.collect()}
    versions = h.collect()
    for day in range(1, 9):
        end = dt.datetime(2024, 1, day, 23, 59, 59)
        want = {}
        for sub in {v.subscription_id for v in versions}:
            open_now = [v for v in versions if v.subscription_id == sub and v.valid_from <= end and (v.valid_to is None or v.valid_to > end)]
            for v in open_now:
                paying = v.subscription_status in ("active", "trial", "past_due")
                want[v.product] = want.get(v.product, 0) + (round(v.monthly_amount * 100) if paying else 0)
        for product in ("cloudsync", "teamchat"):
            assert got[(day, product)] == want.get(product, 0) / 100, (day, product)
    kinds = sorted((r.date_day.day, r.product, r.expansion_mrr, r.contraction_mrr, r.reactivation_mrr) for r in daily.collect()
                   if r.expansion_mrr or r.contraction_mrr or r.reactivation_mrr)
    assert kinds == [(3, "cloudsync", 10.0, -5.0, 0.0), (7, "cloudsync", 0.0, 0.0, 12.0)]


def test_net_revenue_retention_by_cohort(spark):
    # Made-up histories: user 1 starts in January and upgrades in March; user 2 starts in January and cancels in
    # February; user 3 starts in February.
    def ex(id_, user, updated, day, amount, status="active"):
        return {**_extract(id_, updated, day, amount=amount, status=status), "user_id": user}

    rows = [
        ex(1, 1, "2024-01-10T00:00:00", 1, 1000),
        ex(1, 1, "2024-03-02T00:00:00", 2, 3000),
        ex(2, 2, "2024-01-20T00:00:00", 1, 1000),
        ex(2, 2, "2024-02-15T00:00:00", 2, 1000, status="canceled"),
        ex(3, 3, "2024-02-01T00:00:00", 1, 500),
    ]
    h = history.subscription_pricing_history(None, frame(spark, schemas.SUBSCRIPTION_EXTRACTS, rows))
    out = history.net_revenue_retention(history.mrr_ledger(h), "2024-04-01")
    got = sorted((r.cohort_month.month, r.month.month, r.cohort_users, r.starting_mrr, r.mrr, r.net_revenue_retention_pct)
                 for r in out.collect())
    assert got == [
        (1, 1, 2, 20.0, 20.0, 100.0),
        (1, 2, 2, 20.0, 10.0, 50.0),
        (1, 3, 2, 20.0, 30.0, 150.0),
        (2, 2, 1, 5.0, 5.0, 100.0),
        (2, 3, 1, 5.0, 5.0, 100.0),
    ]


def test_trial_funnel_outcomes(spark):
    # Made-up trials: one converts after 10 days, one expires, one converts only after being canceled, one is open.
    rows = [
        _extract(1, "2024-01-01T00:00:00", 1, status="trial"),
        _extract(1, "2024-01-11T00:00:00", 2, status="active"),
        _extract(2, "2024-01-05T00:00:00", 1, status="trial"),
        _extract(2, "2024-01-20T00:00:00", 2, status="expired"),
        _extract(3, "2024-01-06T00:00:00", 1, status="trial"),
        _extract(3, "2024-01-08T00:00:00", 2, status="canceled"),
        _extract(3, "2024-01-30T00:00:00", 3, status="active"),
        _extract(4, "2024-02-02T00:00:00", 1, status="trial"),
        _extract(5, "2024-01-02T00:00:00", 1, status="active"),
    ]
    h = history.subscription_pricing_history(None, frame(spark, schemas.SUBSCRIPTION_EXTRACTS, rows))
    got = sorted(tuple(r) for r in history.trial_conversion_funnel(h).collect())
    assert got == [
        ("cloudsync", dt.date(2024, 1, 1), 3, 1, 2, 0, 33.33, 10.0),
        ("cloudsync", dt.date(2024, 2, 1), 1, 0, 0, 1, 0.0, None),
    ]


def test_reports_read_a_stored_history_and_no_extracts(spark, data_dir):
    source, stored = f"{data_dir}/sf0.001", new_workspace(spark, "stored-history") + "/pricing"
    with pytest.raises(ValueError, match="no pricing history"):
        jobs.subscription_movements(spark, source, stored=stored)
    jobs.subscription_pricing_history(spark, source, stored)
    for report in (jobs.subscription_movements, jobs.expansion_by_plan, jobs.mrr_history_daily, jobs.net_revenue_retention,
                   jobs.trial_conversion_funnel, jobs.subscriptions_as_of):
        want = sorted(map(tuple, report(spark, source).collect()), key=str)
        assert sorted(map(tuple, report(spark, "/no/such/folder", stored=stored).collect()), key=str) == want != []
