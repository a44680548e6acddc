"""Output contracts: the column names and types each published table must have.

``enforce_contract`` (in ``tidemark.operators.quality``) refuses to publish a
relation with a missing, extra or mistyped column; nullability and column
order are ignored, and the published order is the contract's.
"""

from __future__ import annotations

from pyspark.sql import types as T

from tidemark.sources.ddl import flat_schema


def _c(spec: str) -> T.StructType:
    return flat_schema(spec)


FCT_MRR_DAILY = _c(
    "mrr_daily_id string, date_day date, product string, new_mrr double, expansion_mrr double, "
    "contraction_mrr double, churned_mrr double, net_mrr_change double, event_count long, "
    "cumulative_mrr double, loaded_at timestamp"
)

FCT_USER_ENGAGEMENT_DAILY = _c(
    "engagement_id string, user_id long, product string, activity_date date, event_count long, "
    "distinct_event_types long, session_count long, total_duration_seconds long"
)

FCT_SUBSCRIPTION_EVENTS = _c(
    "event_id string, subscription_id long, user_id long, product string, plan_name string, "
    "billing_period string, event_type string, event_date timestamp, mrr_amount double, "
    "previous_mrr_amount double, mrr_change double"
)

FCT_REVENUE = _c(
    "revenue_id string, revenue_source string, customer_id string, stripe_subscription_id string, "
    "product string, plan_name string, revenue_amount double, refund_amount double, net_revenue double, "
    "currency string, status string, is_paid boolean, revenue_date timestamp"
)

DIM_CUSTOMERS = _c(
    "customer_key string, user_id long, email string, first_name string, last_name string, "
    "full_name string, account_status string, account_tier string, company_name string, "
    "company_size string, industry string, country_code string, signup_source string, "
    "utm_source string, utm_medium string, utm_campaign string, stripe_customer_id string, "
    "is_stripe_delinquent boolean, total_subscriptions long, active_subscriptions long, "
    "current_mrr double, first_subscription_at timestamp, last_subscription_at timestamp, "
    "created_at timestamp, last_login_at timestamp, is_active_user boolean"
)

DIM_SUBSCRIPTIONS = _c(
    "subscription_key string, subscription_id long, user_id long, product string, plan_name string, "
    "billing_period string, subscription_amount double, discount_amount double, monthly_amount double, "
    "subscription_status string, derived_status string, quantity long, stripe_subscription_id string, "
    "promo_code string, payment_method string, trial_start_date timestamp, trial_end_date timestamp, "
    "current_period_start timestamp, current_period_end timestamp, canceled_at timestamp, "
    "ended_at timestamp, created_at timestamp, is_active boolean, is_trial boolean, "
    "is_canceled boolean, plan_max_users string, plan_storage_gb string, plan_support_tier string"
)

CONTRACTS: dict[str, T.StructType] = {
    "fct_mrr_daily": FCT_MRR_DAILY,
    "fct_user_engagement_daily": FCT_USER_ENGAGEMENT_DAILY,
    "fct_subscription_events": FCT_SUBSCRIPTION_EVENTS,
    "fct_revenue": FCT_REVENUE,
    "dim_customers": DIM_CUSTOMERS,
    "dim_subscriptions": DIM_SUBSCRIPTIONS,
}
