"""Analyses over the marts: retention triangle and lifetime-value features."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import cents, from_cents, month_diff, month_start, round_half_away, utc_date
from tidemark.functions.time import _as_date

C = F.col


def churn_cohorts(customers: DataFrame, engagement: DataFrame) -> DataFrame:
    """Retention triangle: per signup month and month offset, users with any activity.

    Cohort sizes count customer rows (a user with two billing customers counts
    twice); active users are distinct. Cells without activity are absent.
    Rows are ordered by cohort, then offset.
    """
    cohort_rows = customers.select("user_id", month_start(C("created_at")).alias("signup_cohort"))
    sizes = cohort_rows.groupBy("signup_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    members = cohort_rows.filter(C("user_id").isNotNull()).distinct()
    user_months = engagement.select("user_id", month_start(C("activity_date")).alias("activity_month")).distinct()
    active = (
        members.join(user_months, "user_id", "inner")
        .withColumn("months_since_signup", month_diff(C("signup_cohort"), C("activity_month")))
        .filter(C("months_since_signup") >= 0)
        .groupBy("signup_cohort", "months_since_signup")
        .agg(F.count("user_id").alias("active_users"))  # one row per user and month
    )
    joined = active.join(sizes, "signup_cohort", "inner")
    return joined.select(
        "signup_cohort",
        C("cohort_size").cast("long").alias("cohort_size"),
        "months_since_signup",
        "active_users",
        round_half_away(F.lit(100.0) * C("active_users") / C("cohort_size"), 1).alias("retention_pct"),
    ).orderBy("signup_cohort", "months_since_signup")


def ltv_features(
    customers: DataFrame,
    engagement: DataFrame,
    events: DataFrame,
    revenue: DataFrame,
    subs: DataFrame,
    as_of: dt.date | str,
) -> DataFrame:
    """Eighteen lifetime-value features per customer row.

    Revenue reaches a user through the billing subscription ids of the user's
    subscriptions; both charges and invoices count. ``annualized_revenue`` is
    revenue per day of account age times 365, 0 unless the age is positive.
    Missing aggregates are 0.
    """
    activity = engagement.filter(C("user_id").isNotNull()).groupBy("user_id").agg(
        F.count_distinct("activity_date").alias("total_active_days"),
        F.sum("event_count").alias("total_events"),
        F.avg("event_count").alias("avg_daily_events"),
    )
    lifecycle = events.filter(C("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_sub_events"),
        F.count_if(C("event_type") == F.lit("new")).alias("subscription_starts"),
        F.count_if(C("event_type") == F.lit("cancel")).alias("subscription_cancels"),
        F.count_if(C("event_type") == F.lit("churn")).alias("subscription_churns"),
    )
    # Fold revenue to one row per billing subscription before meeting subscriptions.
    per_billing_id = revenue.groupBy("stripe_subscription_id").agg(F.sum(cents(C("net_revenue"))).alias("net_c"))
    owners = subs.filter(C("user_id").isNotNull()).select("stripe_subscription_id", "user_id").distinct()
    earned = (
        per_billing_id.join(owners, "stripe_subscription_id", "inner")
        .groupBy("user_id")
        .agg(F.sum("net_c").alias("revenue_c"))
    )
    joined = (
        customers.join(activity, "user_id", "left").join(lifecycle, "user_id", "left").join(earned, "user_id", "left")
    )
    age = F.datediff(F.lit(_as_date(as_of)), utc_date(C("created_at"))).cast("long")
    total_revenue = from_cents(F.coalesce(C("revenue_c"), F.lit(0)))
    return joined.select(
        "user_id",
        "account_tier",
        "company_size",
        "industry",
        "signup_source",
        "total_subscriptions",
        "active_subscriptions",
        "current_mrr",
        age.alias("account_age_days"),
        F.coalesce(C("total_active_days"), F.lit(0)).cast("long").alias("total_active_days"),
        F.coalesce(C("total_events"), F.lit(0)).cast("long").alias("total_events"),
        F.coalesce(C("avg_daily_events"), F.lit(0.0)).alias("avg_daily_events"),
        F.coalesce(C("total_sub_events"), F.lit(0)).cast("long").alias("total_sub_events"),
        F.coalesce(C("subscription_starts"), F.lit(0)).cast("long").alias("subscription_starts"),
        F.coalesce(C("subscription_cancels"), F.lit(0)).cast("long").alias("subscription_cancels"),
        F.coalesce(C("subscription_churns"), F.lit(0)).cast("long").alias("subscription_churns"),
        total_revenue.alias("total_revenue"),
        F.when(age > 0, total_revenue / age * F.lit(365.0)).otherwise(F.lit(0.0)).alias("annualized_revenue"),
    )
