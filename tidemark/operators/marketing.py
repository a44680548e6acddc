"""Marketing: single-touch attribution, campaign results, acquisition facts and ROI.

Subscriptions are folded to one row per user before they meet the user-level
attribution, so the campaign aggregates shuffle per-user totals rather than
subscription rows, and a hot campaign is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import cents, from_cents, month_start, round_half_away, surrogate_key, utc_date
from tidemark.operators.lookups import attach_channel

C = F.col

CAMPAIGN_GROUP = ("utm_campaign", "acquisition_channel", "utm_source", "utm_medium")


def user_acquisition_channels(users: DataFrame, utm_channels: DataFrame) -> DataFrame:
    """Map each staged user's signup source and medium to an acquisition channel.

    NULL and empty text are the same key on either side; matching is
    case-sensitive; a NULL lookup key is not a wildcard; ``other`` if none.
    """
    with_channel = attach_channel(users, utm_channels)
    return with_channel.select(
        "user_id",
        "email",
        "signup_source",
        "utm_source",
        "utm_medium",
        "utm_campaign",
        "referral_code",
        "acquisition_channel",
        C("created_at").alias("signup_date"),
        "account_tier",
        "account_status",
    )


def _subscriptions_per_user(subs: DataFrame) -> DataFrame:
    return (
        subs.filter(C("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count_distinct("subscription_id").alias("n_subs"),
            F.count_distinct(F.when(C("is_active"), C("subscription_id"))).alias("n_active"),
            F.sum(cents(C("monthly_amount"))).alias("mrr_c"),
        )
    )


def campaign_attribution(acquisition: DataFrame, subs: DataFrame) -> DataFrame:
    """Per campaign, channel, source and medium: users, subscriptions, active ones and MRR.

    NULL values form their own groups and empty text stays apart from NULL.
    MRR sums every matched subscription, ended ones included.
    """
    per_user = _subscriptions_per_user(subs)
    joined = acquisition.select("user_id", *CAMPAIGN_GROUP).join(per_user, "user_id", "left")
    return joined.groupBy(*CAMPAIGN_GROUP).agg(
        F.count_distinct("user_id").alias("users_acquired"),
        F.coalesce(F.sum("n_subs"), F.lit(0)).cast("long").alias("subscriptions_created"),
        from_cents(F.coalesce(F.sum("mrr_c"), F.lit(0))).alias("total_mrr_generated"),
        F.coalesce(F.sum("n_active"), F.lit(0)).cast("long").alias("active_subscriptions"),
    ).select(
        *CAMPAIGN_GROUP, "users_acquired", "subscriptions_created", "total_mrr_generated", "active_subscriptions"
    )


def dim_campaigns(users: DataFrame, utm_channels: DataFrame) -> DataFrame:
    """Each distinct (source, medium, campaign) seen at signup, hashed to ``campaign_id``."""
    distinct = users.filter(C("utm_campaign").isNotNull()).select("utm_source", "utm_medium", "utm_campaign").distinct()
    with_channel = attach_channel(distinct, utm_channels, name="channel")
    return with_channel.select(
        surrogate_key(with_channel, "utm_source", "utm_medium", "utm_campaign").alias("campaign_id"),
        "utm_source",
        "utm_medium",
        "utm_campaign",
        "channel",
    )


def first_subscriptions(subs: DataFrame) -> DataFrame:
    """Each user's first subscription: earliest ``created_at``, ties to the lower id.

    All fields come from that one row (a single ``min_by`` over a struct).
    """
    order = F.struct(C("created_at").isNull(), C("created_at"), C("subscription_id"))
    first = F.min_by(F.struct("created_at", "product", "plan_name", "monthly_amount"), order)
    return (
        subs.filter(C("user_id").isNotNull())
        .groupBy("user_id")
        .agg(first.alias("f"))
        .select(
            "user_id",
            C("f.created_at").alias("first_subscription_date"),
            C("f.product").alias("first_product"),
            C("f.plan_name").alias("first_plan"),
            C("f.monthly_amount").alias("first_mrr_value"),
            F.lit(True).alias("has_subscription"),
        )
    )


def fct_customer_acquisition(acquisition: DataFrame, subs: DataFrame) -> DataFrame:
    """Per user: channel, first subscription's time, product, plan and MRR, conversion.

    Trials count as conversions. ``days_to_conversion`` counts calendar days
    between the UTC dates of signup and first subscription.
    """
    joined = acquisition.join(first_subscriptions(subs), "user_id", "left")
    converted = C("has_subscription").isNotNull()
    return joined.select(
        "user_id",
        "email",
        "acquisition_channel",
        "signup_source",
        "utm_source",
        "utm_medium",
        "utm_campaign",
        "referral_code",
        "signup_date",
        "account_tier",
        "account_status",
        "first_subscription_date",
        "first_product",
        "first_plan",
        F.coalesce(C("first_mrr_value"), F.lit(0.0)).alias("first_mrr"),
        converted.alias("has_converted"),
        F.when(converted, F.datediff(utc_date(C("first_subscription_date")), utc_date(C("signup_date"))))
        .cast("long")
        .alias("days_to_conversion"),
    )


def rpt_marketing_roi(campaigns: DataFrame, acquisitions: DataFrame) -> DataFrame:
    """Campaign results plus MRR per user and the channel's conversion rate and speed.

    There is no spend data, so no cost or return column.
    """
    per_channel = acquisitions.groupBy("acquisition_channel").agg(
        round_half_away(
            F.lit(100.0)
            * F.count_distinct(F.when(C("has_converted"), C("user_id")))
            / F.count_distinct("user_id"),
            2,
        ).alias("channel_conversion_rate"),
        round_half_away(F.avg(F.when(C("has_converted"), C("days_to_conversion"))), 1).alias(
            "channel_avg_days_to_convert"
        ),
    )
    joined = campaigns.join(per_channel, "acquisition_channel", "left")
    mrr_per_user = F.when(
        C("users_acquired") > 0, round_half_away(C("total_mrr_generated") / C("users_acquired"), 2)
    )
    return joined.select(
        "utm_campaign",
        "acquisition_channel",
        "utm_source",
        "utm_medium",
        "users_acquired",
        "subscriptions_created",
        "active_subscriptions",
        "total_mrr_generated",
        mrr_per_user.alias("mrr_per_user"),
        "channel_conversion_rate",
        "channel_avg_days_to_convert",
    )


def approx_campaign_reach(acquisition: DataFrame, usage: DataFrame) -> DataFrame:
    """Active product users and events per campaign, channel and UTC month.

    Events are first folded to one row per (user, month) with their count,
    map-side, so the join meets users with a relation no larger than
    users x months. A user belongs to one campaign group, so counting the
    folded rows gives the distinct users exactly, inside any error bound, at
    a lower cost than sketching the raw events.
    """
    user_months = (
        usage.filter(C("user_id").isNotNull())
        .groupBy("user_id", month_start(C("event_timestamp")).alias("month"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    joined = user_months.join(
        acquisition.select("user_id", "utm_campaign", "acquisition_channel"), "user_id", "inner"
    )
    return joined.groupBy("utm_campaign", "acquisition_channel", "month").agg(
        F.count_distinct("user_id").alias("active_users_estimate"),
        F.sum("events").cast("long").alias("events"),
    )
