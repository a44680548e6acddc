"""Declared schemas of the raw sources and lookups.

Each raw table is read with exactly these names and types; a column missing
from the file or stored with another type is schema drift and fails the read.
Time columns of the application, tracking and CRM systems arrive as ISO text
and are typed in staging; billing times are epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import types as T

from tidemark.sources.ddl import flat_schema


def _schema(spec: str) -> T.StructType:
    return flat_schema(spec)


USERS = _schema(
    "id long, email string, first_name string, last_name string, account_tier string, "
    "account_status string, company_name string, company_size string, industry string, "
    "uses_cloud_sync boolean, uses_team_chat boolean, uses_data_hub boolean, country_code string, "
    "timezone string, created_at string, updated_at string, last_login_at string, "
    "trial_started_at string, trial_ended_at string, signup_source string, utm_source string, "
    "utm_medium string, utm_campaign string, referral_code string, is_test_user boolean, "
    "is_internal_user boolean, email_verified boolean, phone_verified boolean, deleted_at string, "
    "loaded_at timestamp"
)

SUBSCRIPTIONS = _schema(
    "id long, user_id long, plan_id long, product string, plan_name string, billing_period string, "
    "amount_cents long, discount_cents long, status string, quantity long, trial_start_date string, "
    "trial_end_date string, current_period_start string, current_period_end string, "
    "cancel_at_period_end boolean, canceled_at string, ended_at string, created_at string, "
    "updated_at string, stripe_subscription_id string, promo_code string, payment_method string, "
    "deleted_at string, loaded_at timestamp"
)

USAGE_EVENTS = _schema(
    "id long, user_id long, event_type string, product string, event_timestamp string, "
    "session_id string, page_url string, feature_name string, duration_seconds long, "
    "properties string, loaded_at timestamp"
)

BILLING_CUSTOMERS = _schema(
    "id string, email string, name string, description string, currency string, "
    "default_payment_method string, created long, livemode boolean, delinquent boolean, "
    "metadata_user_id string, loaded_at timestamp"
)

BILLING_CHARGES = _schema(
    "id string, amount long, amount_refunded long, currency string, customer_id string, "
    "subscription_id string, status string, paid boolean, failure_code string, "
    "failure_message string, created long, loaded_at timestamp"
)

BILLING_INVOICES = _schema(
    "id string, customer_id string, subscription_id string, status string, currency string, "
    "amount_due long, amount_paid long, amount_remaining long, subtotal long, tax long, total long, "
    "period_start long, period_end long, due_date long, created long, loaded_at timestamp"
)

TRACK_EVENTS = _schema(
    "id string, user_id string, anonymous_id string, event string, timestamp string, "
    "received_at string, context_page_url string, context_user_agent string, context_ip string, "
    "context_locale string, loaded_at timestamp"
)

IDENTIFY_CALLS = _schema(
    "id string, user_id string, anonymous_id string, timestamp string, received_at string, "
    "email string, name string, company_name string, plan string, context_ip string, "
    "loaded_at timestamp"
)

SUBSCRIPTION_EXTRACTS = _schema(
    "id long, user_id long, product string, plan_name string, billing_period string, "
    "amount_cents long, discount_cents long, status string, updated_at string, "
    "extracted_at timestamp"
)

PLAN_CATALOG = _schema(
    "plan_id int, product string, plan_name string, billing_period string, "
    "monthly_price_cents int, annual_price_cents int, max_users string, storage_gb string, "
    "support_tier string"
)

PRODUCT_FEATURES = _schema(
    "product string, feature_name string, starter_enabled boolean, professional_enabled boolean, "
    "enterprise_enabled boolean"
)

UTM_CHANNELS = _schema("utm_source string, utm_medium string, channel string")

CRM_ACCOUNTS = _schema(
    "id string, name string, created_date string, last_modified_date string, is_deleted boolean"
)

CRM_OPPORTUNITIES = _schema(
    "id string, account_id string, name string, amount long, is_won boolean, created_date string, close_date string"
)

MARKETING_SPEND = _schema("utm_campaign string, spend_month date, currency string, spend_cents long")

# Raw tables by file name, with the column holding their load time (None for lookups).
SOURCES: dict[str, tuple[T.StructType, str | None]] = {
    "users": (USERS, "loaded_at"),
    "subscriptions": (SUBSCRIPTIONS, "loaded_at"),
    "usage_events": (USAGE_EVENTS, "loaded_at"),
    "billing_customers": (BILLING_CUSTOMERS, "loaded_at"),
    "billing_charges": (BILLING_CHARGES, "loaded_at"),
    "billing_invoices": (BILLING_INVOICES, "loaded_at"),
    "track_events": (TRACK_EVENTS, "loaded_at"),
    "identify_calls": (IDENTIFY_CALLS, "loaded_at"),
    "subscription_extracts": (SUBSCRIPTION_EXTRACTS, "extracted_at"),
    "plan_catalog": (PLAN_CATALOG, None),
    "product_features": (PRODUCT_FEATURES, None),
    "utm_channels": (UTM_CHANNELS, None),
}

# ISO time text columns per raw table (typed in staging).
TIME_TEXT_COLUMNS: dict[str, tuple[str, ...]] = {
    "users": ("created_at", "updated_at", "last_login_at", "trial_started_at", "trial_ended_at", "deleted_at"),
    "subscriptions": (
        "trial_start_date",
        "trial_end_date",
        "current_period_start",
        "current_period_end",
        "canceled_at",
        "ended_at",
        "created_at",
        "updated_at",
        "deleted_at",
    ),
    "usage_events": ("event_timestamp",),
    "track_events": ("timestamp", "received_at"),
    "identify_calls": ("timestamp", "received_at"),
    "subscription_extracts": ("updated_at",),
}
