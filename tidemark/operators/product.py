"""Product: engagement, feature usage and adoption, cohorts, user dimension, event log.

Usage events are the largest table and one integration account holds about a
tenth of them. Every aggregate here is algebraic (counts, sums, min, max,
distinct counts planned as partial de-duplication), so Spark combines rows
map-side before the shuffle and a hot user or product never lands as raw
rows on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import month_diff, month_start, round_half_away, surrogate_key, utc_date
from tidemark.operators.lookups import prepared_features

C = F.col

# Product usage flag of the user table for each product.
PRODUCT_FLAGS = {"cloudsync": "uses_cloud_sync", "teamchat": "uses_team_chat", "datahub": "uses_data_hub"}


def user_engagement_daily(usage: DataFrame) -> DataFrame:
    """Per user, product and UTC day: events, distinct event types and sessions, total duration.

    Re-delivered copies count as events again; a session spanning days or
    products counts in each; NULL durations count as 0.
    """
    return count_engagement(
        usage.select(
            "user_id",
            "product",
            utc_date(C("event_timestamp")).alias("activity_date"),
            "event_type",
            "session_id",
            F.lit(1).cast("long").alias("event_count"),
            C("duration_seconds").alias("total_duration_seconds"),
        )
    )


def count_engagement(activity: DataFrame) -> DataFrame:
    """Engagement per user, product and ``activity_date`` of events, or of folds that hold several events each.

    Each row is fanned out to its event type, which carries the sums, and to its
    session. Equal ones are folded inside each task first and then counted, so two
    kinds of distinct values take no more shuffles than one.
    """
    key = ("user_id", "product", "activity_date")

    def part(is_session: bool, value: str, events: Column, seconds: Column) -> Column:
        return F.struct(F.lit(is_session).alias("is_session"), C(value).alias("value"), events.alias("events"), seconds.alias("seconds"))

    none = F.lit(None).cast("long")
    parts = F.array(part(False, "event_type", C("event_count"), C("total_duration_seconds")), part(True, "session_id", none, none))
    folded = activity.select(*key, F.inline(parts)).groupBy(*key, "is_session", "value").agg(
        F.sum("events").alias("events"), F.sum("seconds").alias("seconds")
    )
    return folded.groupBy(*key).agg(
        F.sum("events").alias("event_count"),
        F.count_if(~C("is_session") & C("value").isNotNull()).alias("distinct_event_types"),
        F.count_if(C("is_session") & C("value").isNotNull()).alias("session_count"),
        F.coalesce(F.sum("seconds"), F.lit(0)).cast("long").alias("total_duration_seconds"),
    )


def fct_user_engagement_daily(engagement: DataFrame) -> DataFrame:
    """Daily engagement with ``engagement_id``, the key of user, product and day."""
    return engagement.select(
        surrogate_key(engagement, "user_id", "product", "activity_date").alias("engagement_id"),
        "user_id",
        "product",
        "activity_date",
        "event_count",
        "distinct_event_types",
        "session_count",
        "total_duration_seconds",
    )


def user_feature_usage(usage: DataFrame) -> DataFrame:
    """Per user, product and feature (exact text): first use, last use and number of uses."""
    return (
        usage.filter((C("event_type") == F.lit("feature_used")) & C("feature_name").isNotNull())
        .groupBy("user_id", "product", "feature_name")
        .agg(
            F.min("event_timestamp").alias("first_used_at"),
            F.max("event_timestamp").alias("last_used_at"),
            F.count(F.lit(1)).alias("usage_count"),
        )
    )


def product_user_counts(users: DataFrame) -> DataFrame:
    """Staged users flagged for each product, from one scan of the user table."""
    counts = users.agg(*[F.count_if(C(flag)).alias(product) for product, flag in PRODUCT_FLAGS.items()])
    return counts.unpivot([], list(PRODUCT_FLAGS), "users_product", "product_users")


def feature_adoption_report(adoption: DataFrame, users: DataFrame, product_features: DataFrame) -> DataFrame:
    """Per used product and feature: adopters, usage totals and means, adoption rate, plan flags.

    The rate divides adopters by the staged users flagged for the product; it
    is NULL when there are none and is not capped, since adopters need not be
    flagged or staged.
    """
    per_feature = adoption.groupBy("product", "feature_name").agg(
        F.count_distinct("user_id").alias("adopters"),
        F.sum("usage_count").cast("long").alias("total_usage"),
        round_half_away(F.avg("usage_count"), 1).alias("avg_usage_per_user"),
    )
    flagged = F.broadcast(product_user_counts(users))
    flags = prepared_features(product_features)
    joined = per_feature.join(flagged, per_feature["product"] == flagged["users_product"], "left").join(
        flags,
        (C("product") == flags["flag_product"]) & (C("feature_name") == flags["flag_feature_name"]),
        "left",
    )
    rate = F.when(C("product_users") > 0, round_half_away(F.lit(100.0) * C("adopters") / C("product_users"), 2))
    return joined.select(
        "product",
        "feature_name",
        "adopters",
        C("product_users").cast("long").alias("product_users"),
        rate.alias("adoption_rate_pct"),
        "total_usage",
        "avg_usage_per_user",
        "starter_enabled",
        "professional_enabled",
        "enterprise_enabled",
    )


def signup_cohorts(users: DataFrame) -> DataFrame:
    """Each staged user's signup cohort: the first day of the month of ``created_at``."""
    return users.select("user_id", month_start(C("created_at")).alias("signup_cohort"))


def usage_cohorts(users: DataFrame, engagement: DataFrame) -> DataFrame:
    """Per signup month and activity day: cohort size, active users, events, retention rate.

    Activity before the signup month is dropped; the rate is 100 x active
    users / cohort size to 2 places.
    """
    cohorts = signup_cohorts(users)
    sizes = cohorts.groupBy("signup_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    # One row per user and cohort meets one per user and day, so each joined row is another active user.
    members = cohorts.groupBy("user_id", "signup_cohort").agg(F.count(F.lit(1)).alias("copies"))
    user_days = engagement.groupBy("user_id", "activity_date").agg(F.sum("event_count").alias("events"))
    active = (
        user_days.join(members, "user_id", "inner")
        .withColumn("months_since_signup", month_diff(C("signup_cohort"), C("activity_date")))
        .filter(C("months_since_signup") >= 0)
        .groupBy("signup_cohort", "activity_date", "months_since_signup")
        .agg(F.count(F.lit(1)).alias("active_users"), F.sum(C("events") * C("copies")).cast("long").alias("total_events"))
    )
    joined = active.join(sizes, "signup_cohort", "inner")
    return joined.select(
        "signup_cohort",
        "activity_date",
        "months_since_signup",
        C("cohort_size").cast("long").alias("cohort_size"),
        "active_users",
        round_half_away(F.lit(100.0) * C("active_users") / C("cohort_size"), 2).alias("retention_rate"),
        "total_events",
    )


def dim_users(users: DataFrame, engagement: DataFrame, identifies: DataFrame) -> DataFrame:
    """User dimension: profile plus activity totals and the last identify time."""
    activity = engagement.filter(C("user_id").isNotNull()).groupBy("user_id").agg(
        F.count_distinct("activity_date").alias("active_days"),
        F.sum("event_count").alias("total_events"),
        F.sum("session_count").alias("total_sessions"),
        F.min("activity_date").alias("first_activity_date"),
        F.max("activity_date").alias("last_activity_date"),
    )
    seen = identifies.filter(C("user_id").isNotNull()).groupBy("user_id").agg(
        F.max("event_timestamp").alias("last_identified_at")
    )
    joined = users.join(activity, "user_id", "left").join(seen, "user_id", "left")
    return joined.select(
        "user_id",
        "email",
        "first_name",
        "last_name",
        "full_name",
        "account_status",
        "account_tier",
        "company_name",
        "company_size",
        "industry",
        "country_code",
        "signup_source",
        "created_at",
        "last_login_at",
        "is_active_user",
        F.coalesce(C("active_days"), F.lit(0)).cast("long").alias("active_days"),
        F.coalesce(C("total_events"), F.lit(0)).cast("long").alias("total_events"),
        F.coalesce(C("total_sessions"), F.lit(0)).cast("long").alias("total_sessions"),
        "first_activity_date",
        "last_activity_date",
        "last_identified_at",
    )


def fct_events(usage: DataFrame, tracks: DataFrame) -> DataFrame:
    """One event log of product usage (``app_db``) and tracked events (``segment``).

    Usage ids become decimal text so both id kinds share one string column.
    Nothing is de-duplicated.
    """
    app = usage.select(
        C("event_id").cast("string").alias("event_id"),
        "user_id",
        F.lit("app_db").alias("event_source"),
        C("event_type").alias("event_name"),
        "product",
        "event_timestamp",
        "session_id",
        "duration_seconds",
    )
    tracked = tracks.select(
        C("track_id").alias("event_id"),
        "user_id",
        F.lit("segment").alias("event_source"),
        "event_name",
        F.lit(None).cast("string").alias("product"),
        "event_timestamp",
        F.lit(None).cast("string").alias("session_id"),
        F.lit(None).cast("long").alias("duration_seconds"),
    )
    return app.unionByName(tracked)


def daily_active_users(usage: DataFrame) -> DataFrame:
    """Distinct users with usage per UTC day and product, plus one all-products row per day."""
    return count_active_users(usage.select(utc_date(C("event_timestamp")).alias("activity_date"), "user_id", "product"))


def count_active_users(activity: DataFrame) -> DataFrame:
    """Distinct users per day and product, and per day, of ``activity_date``, ``user_id`` and ``product``.

    One scan: each row is fanned out to its product and to the all-products
    group, the (day, group, user) triples are de-duplicated (map-side first,
    so a hot user collapses inside each task) and counted per (day, group).
    """
    everyone = "\u0000all"
    fanned = activity.select("activity_date", "user_id", F.explode(F.array(C("product"), F.lit(everyone))).alias("_group"))
    counts = fanned.distinct().groupBy("activity_date", "_group").agg(F.count("user_id").alias("active_users"))
    return counts.select(
        "activity_date",
        F.when(C("_group") == F.lit(everyone), F.lit(None).cast("string")).otherwise(C("_group")).alias("product"),
        "active_users",
    )


def approx_daily_active_users(usage: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of daily active users per product and across products.

    One sketch per (day, product) is built map-side and merged in the shuffle,
    so the shuffle carries fixed-size sketches instead of user ids; the
    all-products row unions the day's product sketches. With ``lg_config_k``
    14 the relative standard error is about 0.8%, and small counts are exact.
    """
    sketches = usage.groupBy(utc_date(C("event_timestamp")).alias("activity_date"), "product").agg(
        F.hll_sketch_agg(C("user_id"), lg_config_k).alias("sketch")
    )
    per_product = sketches.select(
        "activity_date", "product", F.hll_sketch_estimate("sketch").alias("active_users_estimate")
    )
    per_day = (
        sketches.groupBy("activity_date")
        .agg(F.hll_union_agg("sketch", True).alias("sketch"))
        .select(
            "activity_date",
            F.lit(None).cast("string").alias("product"),
            F.hll_sketch_estimate("sketch").alias("active_users_estimate"),
        )
    )
    return per_product.unionByName(per_day)


def approx_duration_quantiles(usage: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of event duration per product and event type.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    rank error is at most ``1 / accuracy`` of the group size and every
    reported value is a duration that occurs in the group.
    """
    q = F.percentile_approx(C("duration_seconds"), [0.5, 0.9, 0.99], accuracy)
    stats = (
        usage.filter(C("duration_seconds").isNotNull())
        .groupBy("product", "event_type")
        .agg(F.count(F.lit(1)).alias("events"), q.alias("q"))
    )
    return stats.select(
        "product",
        "event_type",
        "events",
        C("q")[0].cast("long").alias("p50"),
        C("q")[1].cast("long").alias("p90"),
        C("q")[2].cast("long").alias("p99"),
    )
