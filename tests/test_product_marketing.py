"""Product and marketing operators on small made-up rows."""

from __future__ import annotations

import datetime as dt

from conftest import frame

from tidemark.operators import marketing, product, staging
from tidemark.sources import schemas


def _users(spark, rows):
    # Made-up accounts for the test.
    base = {"account_status": "active", "account_tier": "free", "created_at": "2024-02-15T00:00:00", "updated_at": "2024-02-15T00:00:00",
            "email": "x@example.test"}
    return staging.stg_users(frame(spark, schemas.USERS, [{**base, **r} for r in rows]))


def _usage(spark, rows):
    # Made-up usage events for the test.
    base = {"event_type": "page_view", "product": "cloudsync", "session_id": "s"}
    return staging.stg_usage_events(frame(spark, schemas.USAGE_EVENTS, [{**base, **r} for r in rows]))


def test_cohort_drops_activity_before_signup_month(spark):
    users = _users(spark, [{"id": 1}])
    usage = _usage(spark, [{"id": i, "user_id": 1, "event_timestamp": t} for i, t in
                           enumerate(["2024-01-20T00:00:00", "2024-02-02T00:00:00", "2024-03-01T00:00:00"])])
    rows = product.usage_cohorts(users, product.user_engagement_daily(usage)).orderBy("activity_date").collect()
    assert [(r.activity_date, r.months_since_signup, r.retention_rate) for r in rows] == [
        (dt.date(2024, 2, 2), 0, 100.0), (dt.date(2024, 3, 1), 1, 100.0)]


def test_engagement_counts_copies_and_distinct_sessions(spark):
    usage = _usage(spark, [
        {"id": 1, "user_id": 1, "event_timestamp": "2024-01-01T01:00:00", "session_id": "a", "duration_seconds": 5},
        {"id": 1, "user_id": 1, "event_timestamp": "2024-01-01T01:00:00", "session_id": "a", "duration_seconds": 5},
        {"id": 2, "user_id": 1, "event_timestamp": "2024-01-01 23:59:59.5", "session_id": "b", "event_type": "feature_used"},
    ])
    r = product.user_engagement_daily(usage).collect()
    assert [(x.event_count, x.distinct_event_types, x.session_count, x.total_duration_seconds) for x in r] == [(3, 2, 2, 10)]


def test_engagement_tells_missing_values_from_others_and_types_from_sessions(spark):
    usage = _usage(spark, [
        {"id": 1, "user_id": 1, "event_timestamp": "2024-01-01T01:00:00", "session_id": "page_view", "duration_seconds": 5},
        {"id": 2, "user_id": 1, "event_timestamp": "2024-01-01T02:00:00", "session_id": None, "event_type": None, "duration_seconds": 7},
        {"id": 3, "user_id": None, "product": None, "event_timestamp": None, "session_id": None},
    ])
    rows = {r.user_id: tuple(r)[3:] for r in product.user_engagement_daily(usage).collect()}
    assert rows == {1: (2, 1, 1, 12), None: (1, 1, 0, 0)}


def test_cohorts_count_a_repeated_user_once_and_their_events_per_copy(spark):
    users = _users(spark, [{"id": 1}, {"id": 1}, {"id": 2}, {"id": 1, "created_at": "2024-01-15T00:00:00"}])
    usage = _usage(spark, [{"id": i, "user_id": u, "product": p, "event_timestamp": "2024-03-01T00:00:00"} for i, (u, p) in
                           enumerate([(1, "cloudsync"), (1, "datahub"), (2, "cloudsync")])])
    rows = product.usage_cohorts(users, product.user_engagement_daily(usage)).orderBy("signup_cohort").collect()
    assert [(r.cohort_size, r.active_users, r.total_events) for r in rows] == [(1, 1, 2), (3, 2, 5)]


def test_adoption_rate_not_capped_and_null_without_flagged_users(spark):
    users = _users(spark, [{"id": 1, "uses_cloud_sync": True}, {"id": 2, "uses_cloud_sync": False}])
    usage = _usage(spark, [
        {"id": 1, "user_id": 1, "event_type": "feature_used", "feature_name": "sync", "event_timestamp": "2024-01-01T00:00:00"},
        {"id": 2, "user_id": 9, "event_type": "feature_used", "feature_name": "sync", "event_timestamp": "2024-01-01T00:00:00"},
        {"id": 3, "user_id": 9, "event_type": "feature_used", "feature_name": "chat", "product": "teamchat", "event_timestamp": "2024-01-01T00:00:00"},
    ])
    features = frame(spark, schemas.PRODUCT_FEATURES, [{"product": "cloudsync", "feature_name": "sync", "starter_enabled": True,
                                                        "professional_enabled": True, "enterprise_enabled": True}])
    rows = {r.feature_name: r for r in product.feature_adoption_report(product.user_feature_usage(usage), users, features).collect()}
    assert (rows["sync"].adopters, rows["sync"].product_users, rows["sync"].adoption_rate_pct, rows["sync"].starter_enabled) == (2, 1, 200.0, True)
    assert (rows["chat"].product_users, rows["chat"].adoption_rate_pct, rows["chat"].starter_enabled) == (0, None, None)


def test_event_log_ids_are_text(spark):
    usage = _usage(spark, [{"id": 1, "user_id": 1, "event_timestamp": "2024-01-01T00:00:00"}])
    tracks = staging.stg_tracks(frame(spark, schemas.TRACK_EVENTS, [{"id": "a-b", "anonymous_id": "d", "event": "Logged In",
                                                                     "timestamp": "2024-01-01T00:00:00"}]))
    rows = sorted((r.event_id, r.event_source, r.product) for r in product.fct_events(usage, tracks).collect())
    assert rows == [("1", "app_db", "cloudsync"), ("a-b", "segment", None)]


def test_channel_lookup_null_equals_empty_and_no_wildcard(spark):
    users = _users(spark, [{"id": 1, "utm_source": "direct"}, {"id": 2, "utm_source": "direct", "utm_medium": ""},
                           {"id": 3, "utm_source": "direct", "utm_medium": "cpc"}, {"id": 4, "utm_source": "Google", "utm_medium": "cpc"}])
    channels = frame(spark, schemas.UTM_CHANNELS, [{"utm_source": "direct", "channel": "direct"},
                                                   {"utm_source": "google", "utm_medium": "cpc", "channel": "paid_search"}])
    got = {r.user_id: r.acquisition_channel for r in marketing.user_acquisition_channels(users, channels).collect()}
    assert got == {1: "direct", 2: "direct", 3: "other", 4: "other"}


def test_first_subscription_ties_break_to_lower_id(spark):
    users = _users(spark, [{"id": 1, "created_at": "2024-01-01T12:00:00"}, {"id": 2}])
    subs = staging.stg_subscriptions(frame(spark, schemas.SUBSCRIPTIONS, [
        {"id": 8, "user_id": 1, "product": "teamchat", "plan_name": "pro", "billing_period": "monthly", "amount_cents": 900,
         "discount_cents": 0, "status": "trial", "created_at": "2024-01-03T00:00:00"},
        {"id": 7, "user_id": 1, "product": "datahub", "plan_name": "starter", "billing_period": "monthly", "amount_cents": 500,
         "discount_cents": 0, "status": "active", "created_at": "2024-01-03T00:00:00"},
    ]))
    channels = frame(spark, schemas.UTM_CHANNELS, [{"utm_source": "x", "utm_medium": "y", "channel": "z"}])
    acq = marketing.user_acquisition_channels(users, channels)
    rows = {r.user_id: r for r in marketing.fct_customer_acquisition(acq, subs).collect()}
    assert (rows[1].first_product, rows[1].first_plan, rows[1].first_mrr, rows[1].days_to_conversion) == ("datahub", "starter", 5.0, 2)
    assert (rows[2].has_converted, rows[2].first_mrr, rows[2].days_to_conversion) == (False, 0.0, None)
