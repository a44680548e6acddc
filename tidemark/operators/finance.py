"""Finance: lifecycle events, daily MRR, revenue and the customer and subscription dimensions.

Money is summed as ``long`` cents (see ``tidemark.functions.money``), so every
total is exact and independent of partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import (
    cents,
    derived_subscription_status,
    from_cents,
    money_sum,
    month_start,
    round_half_away,
    surrogate_key,
    timestamp_literal,
    utc_date,
)
from tidemark.functions.time import _as_date
from tidemark.operators.lookups import attach_channel, prepared_plans

C = F.col

MOVEMENT_COLUMNS = ("new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr", "net_mrr_change")


def subscription_events(subs: DataFrame) -> DataFrame:
    """Unpivot each staged subscription into lifecycle events in one scan.

    ``new`` at ``created_at`` adds the monthly amount; ``cancel`` at
    ``canceled_at`` removes it; ``churn`` at ``ended_at`` removes it only for
    subscriptions never canceled. Events without a date are dropped. Upgrade,
    downgrade and reactivation come from the history table instead
    (``tidemark.operators.history.subscription_movements``).
    """
    m = C("monthly_amount")
    zero = F.lit(0.0)

    def event(kind: str, date, amount, previous, change):
        return F.struct(
            F.lit(kind).alias("event_type"),
            date.alias("event_date"),
            amount.alias("mrr_amount"),
            previous.alias("previous_mrr_amount"),
            change.alias("mrr_change"),
        )

    exploded = subs.select(
        "subscription_id",
        "user_id",
        "product",
        "plan_name",
        "billing_period",
        F.inline(
            F.array(
                event("new", C("created_at"), m, zero, m),
                event("cancel", C("canceled_at"), zero, m, -m),
                event("churn", F.when(C("canceled_at").isNull(), C("ended_at")), zero, m, -m),
            )
        ),
    ).filter(C("event_date").isNotNull())
    return exploded.select(
        surrogate_key(exploded, "subscription_id", "event_type", "event_date").alias("event_id"),
        "subscription_id",
        "user_id",
        "product",
        "plan_name",
        "billing_period",
        "event_type",
        "event_date",
        "mrr_amount",
        "previous_mrr_amount",
        "mrr_change",
    )


def product_day_grid(subs: DataFrame, start_date: dt.date | str, as_of: dt.date | str) -> DataFrame:
    """Every (date_day, product) from ``start_date`` to the day before ``as_of``.

    Products are the distinct products of the subscriptions; each product row
    expands its own day sequence, so no join builds the grid.
    """
    s, e = _as_date(start_date), _as_date(as_of)
    products = subs.select("product").distinct()
    if s >= e:
        return products.select(F.lit(s).alias("date_day"), "product").limit(0)
    last = e - dt.timedelta(days=1)
    return products.select(F.explode(F.sequence(F.lit(s), F.lit(last))).alias("date_day"), "product")


def daily_mrr_changes(
    events: DataFrame, subs: DataFrame, start_date: dt.date | str, as_of: dt.date | str
) -> DataFrame:
    """Per day and product: MRR movements by kind over a gap-free day grid.

    ``new`` events feed ``new_mrr``, ``upgrade`` feeds ``expansion_mrr``,
    ``downgrade`` feeds ``contraction_mrr``, ``cancel`` and ``churn`` feed
    ``churned_mrr`` (zero or negative); ``net_mrr_change`` sums all of them.
    Pairs without events get 0; events outside the days are ignored.
    """
    s, e = _as_date(start_date), _as_date(as_of)
    day = utc_date(C("event_date"))
    change = cents(C("mrr_change"))
    kind = C("event_type")

    def bucket(*kinds: str):
        return F.sum(F.when(kind.isin(*kinds), change).otherwise(F.lit(0)))

    per_day = (
        events.filter((day >= F.lit(s)) & (day < F.lit(e)))
        .groupBy(day.alias("date_day"), C("product"))
        .agg(
            bucket("new").alias("new_c"),
            bucket("upgrade").alias("expansion_c"),
            bucket("downgrade").alias("contraction_c"),
            bucket("cancel", "churn").alias("churned_c"),
            F.sum(change).alias("net_c"),
            F.count(F.lit(1)).alias("event_count"),
        )
    )
    grid = product_day_grid(subs, s, e)
    joined = grid.join(per_day, ["date_day", "product"], "left")
    return joined.select(
        "date_day",
        "product",
        from_cents(F.coalesce(C("new_c"), F.lit(0))).alias("new_mrr"),
        from_cents(F.coalesce(C("expansion_c"), F.lit(0))).alias("expansion_mrr"),
        from_cents(F.coalesce(C("contraction_c"), F.lit(0))).alias("contraction_mrr"),
        from_cents(F.coalesce(C("churned_c"), F.lit(0))).alias("churned_mrr"),
        from_cents(F.coalesce(C("net_c"), F.lit(0))).alias("net_mrr_change"),
        F.coalesce(C("event_count"), F.lit(0)).cast("long").alias("event_count"),
    )


def mrr_daily(changes: DataFrame, loaded_at: dt.datetime, opening: DataFrame | None = None) -> DataFrame:
    """Daily MRR fact: movements plus running ``cumulative_mrr`` per product.

    ``opening`` (``product``, ``opening_cents``) carries each product's closing
    balance from a stored table, so an incremental run continues the running
    total instead of restarting it. The window runs over the day grid, which
    holds one row per day and product whatever the event volume.
    """
    w = Window.partitionBy("product").orderBy("date_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.sum(cents(C("net_mrr_change"))).over(w)
    base = changes
    if opening is not None:
        # One row per product: adaptive execution broadcasts it from its measured size.
        base = base.join(opening, "product", "left")
        running = running + F.coalesce(C("opening_cents"), F.lit(0))
    with_total = base.withColumn("cumulative_mrr", from_cents(running))
    return with_total.select(
        surrogate_key(with_total, "date_day", "product").alias("mrr_daily_id"),
        "date_day",
        "product",
        *MOVEMENT_COLUMNS,
        "event_count",
        "cumulative_mrr",
        timestamp_literal(loaded_at).alias("loaded_at"),
    )


def fct_subscription_events(events: DataFrame) -> DataFrame:
    """Lifecycle events in the published column order."""
    return events.select(
        "event_id",
        "subscription_id",
        "user_id",
        "product",
        "plan_name",
        "billing_period",
        "event_type",
        "event_date",
        "mrr_amount",
        "previous_mrr_amount",
        "mrr_change",
    )


def subscription_plan_by_billing_id(subs: DataFrame) -> DataFrame:
    """One (product, plan_name) per billing subscription id, from its lowest subscription id."""
    return (
        subs.filter(C("stripe_subscription_id").isNotNull())
        .groupBy("stripe_subscription_id")
        .agg(F.min_by(F.struct("product", "plan_name"), C("subscription_id")).alias("p"))
        .select("stripe_subscription_id", "p.product", "p.plan_name")
    )


def fct_revenue(charges: DataFrame, invoices: DataFrame, subs: DataFrame) -> DataFrame:
    """Revenue from succeeded charges and paid invoices, tagged by ``revenue_source``.

    Charges: gross is the amount, the refund is subtracted for net. Invoices:
    gross is the total, net is the amount paid, no refund. Refunded-status
    charges are left out; a period both charged and invoiced counts twice;
    currencies are not converted. Product and plan come from the subscription
    with that billing subscription id, NULL if none.
    """
    charge_rows = charges.filter(C("charge_status") == F.lit("succeeded")).select(
        C("charge_id").alias("revenue_id"),
        F.lit("charge").alias("revenue_source"),
        "customer_id",
        C("subscription_id").alias("stripe_subscription_id"),
        C("amount_dollars").alias("revenue_amount"),
        C("amount_refunded_dollars").alias("refund_amount"),
        from_cents(cents(C("amount_dollars")) - cents(C("amount_refunded_dollars"))).alias("net_revenue"),
        "currency",
        C("charge_status").alias("status"),
        "is_paid",
        C("created_at").alias("revenue_date"),
    )
    invoice_rows = invoices.filter(C("invoice_status") == F.lit("paid")).select(
        C("invoice_id").alias("revenue_id"),
        F.lit("invoice").alias("revenue_source"),
        "customer_id",
        C("subscription_id").alias("stripe_subscription_id"),
        C("total_dollars").alias("revenue_amount"),
        F.lit(0.0).alias("refund_amount"),
        C("amount_paid_dollars").alias("net_revenue"),
        "currency",
        F.lit("paid").alias("status"),
        F.lit(True).alias("is_paid"),
        C("created_at").alias("revenue_date"),
    )
    revenue = charge_rows.unionByName(invoice_rows)
    plans = subscription_plan_by_billing_id(subs)
    joined = revenue.join(plans, "stripe_subscription_id", "left")
    return joined.select(
        "revenue_id",
        "revenue_source",
        "customer_id",
        "stripe_subscription_id",
        "product",
        "plan_name",
        "revenue_amount",
        "refund_amount",
        "net_revenue",
        "currency",
        "status",
        "is_paid",
        "revenue_date",
    )


def subscription_totals_by_user(subs: DataFrame) -> DataFrame:
    """Per user: subscription counts, current MRR over active ones, first and last start."""
    return (
        subs.filter(C("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("total_subscriptions"),
            F.count_if(C("is_active")).alias("active_subscriptions"),
            F.sum(F.when(C("is_active"), cents(C("monthly_amount")))).alias("current_mrr_c"),
            F.min("created_at").alias("first_subscription_at"),
            F.max("created_at").alias("last_subscription_at"),
        )
    )


def dim_customers(users: DataFrame, billing_customers: DataFrame, subs: DataFrame) -> DataFrame:
    """Customer dimension: every staged user, paying or not.

    A user linked to two billing customers appears twice. Subscription counts
    and ``current_mrr`` (active subscriptions only) default to 0.
    """
    billing = billing_customers.filter(C("user_id").isNotNull()).select(
        "user_id", C("customer_id").alias("stripe_customer_id"), C("is_delinquent").alias("is_stripe_delinquent")
    )
    totals = subscription_totals_by_user(subs)
    joined = users.join(billing, "user_id", "left").join(totals, "user_id", "left")
    return joined.select(
        surrogate_key(joined, "user_id").alias("customer_key"),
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
        "utm_source",
        "utm_medium",
        "utm_campaign",
        "stripe_customer_id",
        "is_stripe_delinquent",
        F.coalesce(C("total_subscriptions"), F.lit(0)).cast("long").alias("total_subscriptions"),
        F.coalesce(C("active_subscriptions"), F.lit(0)).cast("long").alias("active_subscriptions"),
        from_cents(F.coalesce(C("current_mrr_c"), F.lit(0))).alias("current_mrr"),
        "first_subscription_at",
        "last_subscription_at",
        "created_at",
        "last_login_at",
        "is_active_user",
    )


def dim_subscriptions(subs: DataFrame, plan_catalog: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Subscription dimension with a derived lifecycle status and plan limits.

    Plans match on product, plan name and billing period (never on the plan
    id); off-catalogue plans get NULL limits.
    """
    plans = prepared_plans(plan_catalog)
    joined = subs.join(
        plans,
        (subs["product"] == plans["plan_product"])
        & (subs["plan_name"] == plans["plan_plan_name"])
        & (subs["billing_period"] == plans["plan_billing_period"]),
        "left",
    )
    return joined.select(
        surrogate_key(joined, "subscription_id").alias("subscription_key"),
        "subscription_id",
        "user_id",
        "product",
        "plan_name",
        "billing_period",
        "subscription_amount",
        "discount_amount",
        "monthly_amount",
        "subscription_status",
        derived_subscription_status(
            C("subscription_status"), C("canceled_at"), C("ended_at"), C("trial_end_date"), _as_date(as_of)
        ).alias("derived_status"),
        "quantity",
        "stripe_subscription_id",
        "promo_code",
        "payment_method",
        "trial_start_date",
        "trial_end_date",
        "current_period_start",
        "current_period_end",
        "canceled_at",
        "ended_at",
        "created_at",
        "is_active",
        "is_trial",
        "is_canceled",
        "plan_max_users",
        "plan_storage_gb",
        "plan_support_tier",
    )


def revenue_attribution(subs: DataFrame, users: DataFrame, utm_channels: DataFrame) -> DataFrame:
    """Each subscription of a staged user with the user's acquisition source and channel."""
    user_side = users.select("user_id", "signup_source", "utm_source", "utm_medium", "utm_campaign")
    joined = attach_channel(subs.join(user_side, "user_id", "inner"), utm_channels)
    return joined.select(
        "subscription_id",
        "user_id",
        "product",
        "plan_name",
        "monthly_amount",
        "subscription_status",
        C("created_at").alias("subscription_created_at"),
        "signup_source",
        "utm_source",
        "utm_medium",
        "utm_campaign",
        "acquisition_channel",
    )


def month_end_mrr(mrr: DataFrame) -> DataFrame:
    """Per product and month: cumulative MRR on the month's last day present (as cents)."""
    return mrr.groupBy(month_start(C("date_day")).alias("month"), "product").agg(
        F.max_by(cents(C("cumulative_mrr")), C("date_day")).alias("mrr_c")
    )


def arr_by_product(mrr: DataFrame) -> DataFrame:
    """Month-end MRR and annual recurring revenue (12 x MRR) per product and month."""
    ends = month_end_mrr(mrr)
    return ends.select(
        "month", "product", from_cents(C("mrr_c")).alias("mrr"), from_cents(C("mrr_c") * 12).alias("arr")
    )


def monthly_churn_rate(mrr: DataFrame) -> DataFrame:
    """Per product and month: opening MRR, new MRR, MRR lost, and the loss as % of opening.

    The opening balance is the previous month's closing ``cumulative_mrr``
    (0 for the first month); the rate is NULL when the opening is not positive.
    """
    per_month = mrr.groupBy(month_start(C("date_day")).alias("month"), "product").agg(
        F.max_by(cents(C("cumulative_mrr")), C("date_day")).alias("close_c"),
        F.sum(cents(C("new_mrr"))).alias("new_c"),
        (-F.sum(cents(C("churned_mrr")))).alias("churned_c"),
    )
    w = Window.partitionBy("product").orderBy("month")
    with_open = per_month.withColumn("open_c", F.coalesce(F.lag("close_c").over(w), F.lit(0)))
    rate = F.when(C("open_c") > 0, round_half_away(F.lit(100.0) * C("churned_c") / C("open_c"), 2))
    return with_open.select(
        "month",
        "product",
        from_cents(C("open_c")).alias("opening_mrr"),
        from_cents(C("new_c")).alias("new_mrr"),
        from_cents(C("churned_c")).alias("churned_mrr"),
        rate.alias("churn_rate_pct"),
    )


def revenue_by_product_month(revenue: DataFrame) -> DataFrame:
    """Gross, refunded and net revenue per month, product, currency and revenue source."""
    return revenue.groupBy(
        month_start(C("revenue_date")).alias("month"), "product", "currency", "revenue_source"
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        money_sum("revenue_amount").alias("gross"),
        money_sum("refund_amount").alias("refunds"),
        money_sum("net_revenue").alias("net"),
    )
