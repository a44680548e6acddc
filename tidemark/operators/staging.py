"""Staging: one cleaned, typed relation per raw source.

Staging renames, types and normalises; it drops only soft-deleted and test
rows where stated and never de-duplicates. Every function is a projection or
a filter, so it fuses into the scan's whole-stage-codegen span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import (
    cents_to_dollars,
    clean_text,
    monthly_amount,
    parse_iso_timestamp,
    parse_long_strict,
)

C = F.col


def stg_users(raw: DataFrame) -> DataFrame:
    """Application users without soft-deleted and test accounts.

    Email and names are stripped of edge spaces and lower-cased; ``full_name``
    joins the cleaned names with one space, a NULL part counting as empty.
    ``account_status`` is lower-cased, while ``is_active_user`` tests the raw
    status for exactly ``active``. NULL test and internal flags mean false.
    """
    kept = raw.filter(C("deleted_at").isNull() & ~F.coalesce(C("is_test_user"), F.lit(False)))
    first, last = clean_text(C("first_name")), clean_text(C("last_name"))
    return kept.select(
        C("id").alias("user_id"),
        clean_text(C("email")).alias("email"),
        first.alias("first_name"),
        last.alias("last_name"),
        F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit(""))).alias("full_name"),
        F.lower(C("account_status")).alias("account_status"),
        "account_tier",
        "company_name",
        "company_size",
        "industry",
        "country_code",
        "signup_source",
        "utm_source",
        "utm_medium",
        "utm_campaign",
        "referral_code",
        "uses_cloud_sync",
        "uses_team_chat",
        "uses_data_hub",
        parse_iso_timestamp(C("created_at")).alias("created_at"),
        parse_iso_timestamp(C("updated_at")).alias("updated_at"),
        parse_iso_timestamp(C("last_login_at")).alias("last_login_at"),
        parse_iso_timestamp(C("trial_started_at")).alias("trial_started_at"),
        parse_iso_timestamp(C("trial_ended_at")).alias("trial_ended_at"),
        "loaded_at",
        (C("account_status") == F.lit("active")).alias("is_active_user"),
        F.coalesce(C("is_test_user"), F.lit(False)).alias("is_test_user"),
        F.coalesce(C("is_internal_user"), F.lit(False)).alias("is_internal_user"),
    )


SUBSCRIPTION_TIMES = (
    "trial_start_date",
    "trial_end_date",
    "current_period_start",
    "current_period_end",
    "canceled_at",
    "ended_at",
    "created_at",
    "updated_at",
)

ACTIVE_STATUSES = ("active", "trial", "past_due")


def stg_subscriptions(raw: DataFrame) -> DataFrame:
    """Subscriptions without soft-deleted rows, amounts in dollars.

    ``monthly_amount`` spreads annual prices over 12 months; quantity and
    discount do not change it. ``is_active`` covers active, trial and
    past-due subscriptions. Subscriptions of unknown, test or deleted users
    stay.
    """
    kept = raw.filter(C("deleted_at").isNull())
    amount = cents_to_dollars(C("amount_cents"))
    status = F.lower(C("status"))
    t = {name: parse_iso_timestamp(C(name)).alias(name) for name in SUBSCRIPTION_TIMES}
    return kept.select(
        C("id").alias("subscription_id"),
        "user_id",
        "plan_id",
        "product",
        "plan_name",
        "billing_period",
        amount.alias("subscription_amount"),
        cents_to_dollars(C("discount_cents")).alias("discount_amount"),
        status.alias("subscription_status"),
        "quantity",
        t["trial_start_date"],
        t["trial_end_date"],
        t["current_period_start"],
        t["current_period_end"],
        "cancel_at_period_end",
        t["canceled_at"],
        t["ended_at"],
        "stripe_subscription_id",
        "promo_code",
        "payment_method",
        t["created_at"],
        t["updated_at"],
        "loaded_at",
        monthly_amount(amount, C("billing_period")).alias("monthly_amount"),
        status.isin(*ACTIVE_STATUSES).alias("is_active"),
        (status == F.lit("trial")).alias("is_trial"),
        (status == F.lit("canceled")).alias("is_canceled"),
    )


def stg_usage_events(raw: DataFrame) -> DataFrame:
    """Product usage events with a typed event time; every row kept as loaded."""
    return raw.select(
        C("id").alias("event_id"),
        "user_id",
        "event_type",
        "product",
        parse_iso_timestamp(C("event_timestamp")).alias("event_timestamp"),
        "session_id",
        "page_url",
        "feature_name",
        "duration_seconds",
        "properties",
        "loaded_at",
    )


def stg_billing_customers(raw: DataFrame) -> DataFrame:
    """Billing customers with normalised email, typed creation time and linked user id."""
    return raw.select(
        C("id").alias("customer_id"),
        clean_text(C("email")).alias("email"),
        C("name").alias("customer_name"),
        C("description").alias("company_name"),
        "currency",
        "default_payment_method",
        F.timestamp_seconds(C("created")).alias("created_at"),
        C("livemode").alias("is_live"),
        C("delinquent").alias("is_delinquent"),
        parse_long_strict(C("metadata_user_id"), "billing_customers.metadata_user_id").alias("user_id"),
        "loaded_at",
    )


def stg_charges(raw: DataFrame) -> DataFrame:
    """Billing charges in dollars with a typed creation time; status case kept."""
    return raw.select(
        C("id").alias("charge_id"),
        "customer_id",
        "subscription_id",
        cents_to_dollars(C("amount")).alias("amount_dollars"),
        cents_to_dollars(C("amount_refunded")).alias("amount_refunded_dollars"),
        "currency",
        C("status").alias("charge_status"),
        C("paid").alias("is_paid"),
        "failure_code",
        "failure_message",
        F.timestamp_seconds(C("created")).alias("created_at"),
        "loaded_at",
    )


def stg_invoices(raw: DataFrame) -> DataFrame:
    """Billing invoices: six cent amounts in dollars, four epoch times typed."""
    return raw.select(
        C("id").alias("invoice_id"),
        "customer_id",
        "subscription_id",
        C("status").alias("invoice_status"),
        "currency",
        cents_to_dollars(C("amount_due")).alias("amount_due_dollars"),
        cents_to_dollars(C("amount_paid")).alias("amount_paid_dollars"),
        cents_to_dollars(C("amount_remaining")).alias("amount_remaining_dollars"),
        cents_to_dollars(C("subtotal")).alias("subtotal_dollars"),
        cents_to_dollars(C("tax")).alias("tax_dollars"),
        cents_to_dollars(C("total")).alias("total_dollars"),
        F.timestamp_seconds(C("period_start")).alias("period_start_at"),
        F.timestamp_seconds(C("period_end")).alias("period_end_at"),
        F.timestamp_seconds(C("due_date")).alias("due_at"),
        F.timestamp_seconds(C("created")).alias("created_at"),
        "loaded_at",
    )


def stg_tracks(raw: DataFrame) -> DataFrame:
    """Tracked events with typed user id and times; retried messages all stay."""
    return raw.select(
        C("id").alias("track_id"),
        parse_long_strict(C("user_id"), "track_events.user_id").alias("user_id"),
        "anonymous_id",
        C("event").alias("event_name"),
        parse_iso_timestamp(C("timestamp")).alias("event_timestamp"),
        parse_iso_timestamp(C("received_at")).alias("received_at"),
        "context_page_url",
        "context_user_agent",
        "context_ip",
        "context_locale",
        "loaded_at",
    )


def stg_identifies(raw: DataFrame) -> DataFrame:
    """Identify calls with typed user id and times and a normalised email."""
    return raw.select(
        C("id").alias("identify_id"),
        parse_long_strict(C("user_id"), "identify_calls.user_id").alias("user_id"),
        "anonymous_id",
        parse_iso_timestamp(C("timestamp")).alias("event_timestamp"),
        parse_iso_timestamp(C("received_at")).alias("received_at"),
        clean_text(C("email")).alias("email"),
        C("name").alias("display_name"),
        "company_name",
        C("plan").alias("current_plan"),
        "context_ip",
        "loaded_at",
    )


def stg_crm_accounts(raw: DataFrame) -> DataFrame:
    """CRM accounts flagged not deleted; a NULL flag is dropped as well."""
    return raw.filter(C("is_deleted") == F.lit(False)).select(
        C("id").alias("account_id"),
        C("name").alias("account_name"),
        parse_iso_timestamp(C("created_date")).alias("created_at"),
        parse_iso_timestamp(C("last_modified_date")).alias("last_modified_at"),
        "is_deleted",
    )


def stg_crm_opportunities(raw: DataFrame) -> DataFrame:
    """CRM opportunities with typed close date and creation time; amount kept as given."""
    return raw.select(
        C("id").alias("opportunity_id"),
        "account_id",
        C("name").alias("opportunity_name"),
        C("amount").alias("opportunity_amount"),
        C("close_date").try_cast("date").alias("close_date"),
        parse_iso_timestamp(C("created_date")).alias("created_at"),
    )
