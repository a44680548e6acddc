"""Finance operators: events, daily MRR, incremental runs, revenue, dimensions."""

from __future__ import annotations

import datetime as dt

from conftest import frame

from tidemark.operators import finance, staging
from tidemark.plans import mrr
from tidemark.plans.store import new_workspace
from tidemark.sources import schemas


def _subs(spark, rows):
    # Made-up subscriptions for the test.
    base = {"billing_period": "monthly", "discount_cents": 0, "status": "active", "product": "cloudsync", "plan_name": "starter"}
    return staging.stg_subscriptions(frame(spark, schemas.SUBSCRIPTIONS, [{**base, **r} for r in rows]))


def test_canceled_and_ended_gives_new_and_cancel_only(spark):
    subs = _subs(spark, [{"id": 1, "user_id": 1, "amount_cents": 1000, "status": "canceled",
                          "created_at": "2024-01-01T00:00:00", "canceled_at": "2024-01-04T00:00:00", "ended_at": "2024-02-01T00:00:00"},
                         {"id": 2, "user_id": 1, "amount_cents": 1000, "status": "expired",
                          "created_at": "2024-01-01T00:00:00", "ended_at": "2024-02-01T00:00:00"}])
    events = {(r.subscription_id, r.event_type): r for r in finance.subscription_events(subs).collect()}
    assert sorted(events) == [(1, "cancel"), (1, "new"), (2, "churn"), (2, "new")]
    assert (events[(1, "cancel")].previous_mrr_amount, events[(1, "cancel")].mrr_change) == (10.0, -10.0)


def _mrr_case(spark):
    # 10.00 starts 1 Jan and cancels 4 Jan; 5.00 starts 3 Jan.
    return _subs(spark, [
        {"id": 1, "user_id": 1, "amount_cents": 1000, "created_at": "2024-01-01T08:00:00", "canceled_at": "2024-01-04T09:00:00"},
        {"id": 2, "user_id": 2, "amount_cents": 500, "created_at": "2024-01-03T10:00:00"},
    ])


def test_running_mrr_hand_computed(spark):
    subs = _mrr_case(spark)
    changes = finance.daily_mrr_changes(finance.subscription_events(subs), subs, "2024-01-01", "2024-01-05")
    rows = finance.mrr_daily(changes, dt.datetime(2024, 1, 5, 6)).orderBy("date_day").collect()
    assert [r.cumulative_mrr for r in rows] == [10.0, 10.0, 15.0, 5.0]
    assert [r.churned_mrr for r in rows] == [0.0, 0.0, 0.0, -10.0]
    assert [r.event_count for r in rows] == [1, 0, 1, 1]


def test_empty_grid_when_start_not_before_end(spark):
    subs = _mrr_case(spark)
    assert finance.daily_mrr_changes(finance.subscription_events(subs), subs, "2024-01-05", "2024-01-05").count() == 0


def _table(spark, name):
    return mrr.mrr_table(spark, f"{new_workspace(spark, name)}/fct_mrr_daily")


def test_incremental_continues_balance_and_replay_changes_nothing(spark):
    subs = _mrr_case(spark)
    events = finance.subscription_events(subs)
    start = dt.date(2024, 1, 1)
    table = _table(spark, "inc")
    mrr.run_incremental(table, events, subs, start, dt.date(2024, 1, 3), dt.datetime(2024, 1, 3, 6))
    after = mrr.run_incremental(table, events, subs, start, dt.date(2024, 1, 5), dt.datetime(2024, 1, 5, 6))
    rows = after.orderBy("date_day").collect()
    assert [r.cumulative_mrr for r in rows] == [10.0, 10.0, 15.0, 5.0]
    assert [r.loaded_at.day for r in rows] == [3, 3, 5, 5]
    parts = table.parts()
    again = mrr.run_incremental(table, events, subs, start, dt.date(2024, 1, 5), dt.datetime(2024, 1, 6, 6))
    assert table.parts() == parts
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_incremental_equals_full_for_every_split_day(spark):
    subs = _mrr_case(spark)
    events = finance.subscription_events(subs)
    start, end = dt.date(2024, 1, 1), dt.date(2024, 1, 6)
    full = mrr.build_mrr_daily(events, subs, start, end, dt.datetime(2024, 1, 6)).drop("loaded_at")
    want = sorted(map(tuple, full.collect()))
    for split in range(1, 5):
        table = _table(spark, f"split{split}")
        mrr.run_incremental(table, events, subs, start, start + dt.timedelta(days=split), dt.datetime(2024, 1, 6))
        got = mrr.run_incremental(table, events, subs, start, end, dt.datetime(2024, 1, 6)).drop("loaded_at")
        assert sorted(map(tuple, got.collect())) == want


def test_empty_stored_table_counts_as_first_run(spark):
    subs = _mrr_case(spark)
    events = finance.subscription_events(subs)
    table = _table(spark, "empty")
    table.write(mrr.build_mrr_daily(events, subs, dt.date(2024, 1, 1), dt.date(2024, 1, 5), dt.datetime(2024, 1, 5)).limit(0))
    got = mrr.run_incremental(table, events, subs, dt.date(2024, 1, 1), dt.date(2024, 1, 5), dt.datetime(2024, 1, 5))
    assert got.count() == 4


def test_upsert_appends_new_columns_after_stored_ones(spark):
    stored = spark.createDataFrame([("a", 1)], "k string, x long")
    batch = spark.createDataFrame([("a", 2, 9), ("b", 3, 8)], "k string, x long, y long")
    merged = mrr.upsert(stored, batch, "k")
    assert merged.columns == ["k", "x", "y"]
    assert sorted(map(tuple, merged.collect())) == [("a", 2, 9), ("b", 3, 8)]
    old = mrr.upsert(spark.createDataFrame([("c", 1)], "k string, x long"), batch, "k")
    assert sorted(map(tuple, old.collect())) == [("a", 2, 9), ("b", 3, 8), ("c", 1, None)]


def test_revenue_from_charges_and_invoices(spark):
    # Made-up billing rows for the test.
    charges = staging.stg_charges(frame(spark, schemas.BILLING_CHARGES, [
        {"id": "ch_1", "amount": 2000, "amount_refunded": 500, "status": "succeeded", "paid": True, "subscription_id": "sub_1", "created": 0, "currency": "usd"},
        {"id": "ch_2", "amount": 2000, "amount_refunded": 2000, "status": "refunded", "paid": True, "subscription_id": "sub_1", "created": 0, "currency": "usd"},
    ]))
    invoices = staging.stg_invoices(frame(spark, schemas.BILLING_INVOICES, [
        {"id": "in_1", "status": "paid", "total": 2000, "amount_paid": 2000, "subscription_id": "sub_2", "created": 0, "currency": "usd",
         "amount_due": 2000, "amount_remaining": 0, "subtotal": 2000, "tax": 0, "period_start": 0, "period_end": 0},
    ]))
    subs = _subs(spark, [{"id": 5, "user_id": 1, "amount_cents": 100, "created_at": "2024-01-01T00:00:00", "stripe_subscription_id": "sub_1"}])
    rows = {r.revenue_id: r for r in finance.fct_revenue(charges, invoices, subs).collect()}
    assert sorted(rows) == ["ch_1", "in_1"]
    assert (rows["ch_1"].net_revenue, rows["ch_1"].product) == (15.0, "cloudsync")
    assert (rows["in_1"].net_revenue, rows["in_1"].refund_amount, rows["in_1"].product) == (20.0, 0.0, None)


def test_derived_status_rules(spark):
    subs = _subs(spark, [
        {"id": 1, "user_id": 1, "amount_cents": 1, "status": "trial", "created_at": "2025-01-01T00:00:00", "trial_end_date": "2026-01-01T00:00:00"},
        {"id": 2, "user_id": 1, "amount_cents": 1, "status": "trial", "created_at": "2025-01-01T00:00:00", "trial_end_date": "2025-12-31T23:59:59"},
        {"id": 3, "user_id": 1, "amount_cents": 1, "status": "trial", "created_at": "2025-01-01T00:00:00"},
        {"id": 4, "user_id": 1, "amount_cents": 1, "status": "canceled", "created_at": "2025-01-01T00:00:00",
         "canceled_at": "2025-02-01T00:00:00", "ended_at": "2027-01-01T00:00:00"},
    ])
    plans = frame(spark, schemas.PLAN_CATALOG, [{"plan_id": 1, "product": "cloudsync", "plan_name": "starter", "billing_period": "monthly",
                                                  "max_users": "3", "storage_gb": "unlimited", "support_tier": "email"}])
    rows = {r.subscription_id: r for r in finance.dim_subscriptions(subs, plans, "2026-01-01").collect()}
    assert [rows[i].derived_status for i in (1, 2, 3, 4)] == ["trial", "expired_trial", "expired_trial", "churned"]
    assert rows[1].plan_storage_gb == "unlimited"


def test_a_run_leaves_files_of_earlier_months_alone(spark):
    subs = _mrr_case(spark)
    events = finance.subscription_events(subs)
    table = _table(spark, "months")
    mrr.run_incremental(table, events, subs, dt.date(2024, 1, 1), dt.date(2024, 3, 10), dt.datetime(2024, 3, 10))
    before = table.parts()
    mrr.run_incremental(table, events, subs, dt.date(2024, 1, 1), dt.date(2024, 4, 2), dt.datetime(2024, 4, 2))
    after = table.parts()
    assert sorted(before) == ["2024-01-01", "2024-02-01", "2024-03-01"] and sorted(after) == [*sorted(before), "2024-04-01"]
    assert {m for m in before if before[m] != after[m]} == {"2024-03-01"}
    mrr.run_restatement(table, events, subs, dt.date(2024, 2, 10), dt.date(2024, 4, 2), dt.datetime(2024, 4, 3))
    restated = table.parts()
    assert {m for m in after if after[m] == restated[m]} == {"2024-01-01"}
    days = {r.date_day: r.loaded_at.day for r in table.read().collect()}
    assert len(days) == 92 and days[dt.date(2024, 2, 9)] == 10 and days[dt.date(2024, 2, 10)] == 3
    # Restated up to an earlier day, the table ends there.
    mrr.run_restatement(table, events, subs, dt.date(2024, 2, 10), dt.date(2024, 2, 20), dt.datetime(2024, 4, 3))
    assert table.read().count() == 50
