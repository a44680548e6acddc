"""Reports that set two sources against each other: billing, advertising, usage and sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import cents, from_cents, month_start, utc_date
from tidemark.functions.text import clean_text
from tidemark.operators.finance import subscription_plan_by_billing_id

C = F.col


def _net_charges(charges: DataFrame) -> DataFrame:
    """Succeeded charges with ``net_c``, the amount less its refund in cents."""
    net = cents(C("amount_dollars")) - cents(C("amount_refunded_dollars"))
    return charges.filter(C("charge_status") == "succeeded").withColumn("net_c", net)


def billing_reconciliation(charges: DataFrame, invoices: DataFrame) -> DataFrame:
    """Succeeded charges against paid invoices: one row per invoice and per charge without one.

    A charge belongs to the invoice of its subscription and currency whose
    period holds it; of several, to that which started last, then to the
    smallest id. The join compares the periods of one subscription only, a
    few per year.
    """
    paid = invoices.filter(C("invoice_status") == "paid").select(
        "invoice_id", "subscription_id", "currency", "period_start_at", "period_end_at", cents(C("amount_paid_dollars")).alias("invoiced_c")
    )
    taken = _net_charges(charges).select("charge_id", "subscription_id", "currency", "created_at", "net_c")
    periods = paid.select(
        C("subscription_id").alias("s"), C("currency").alias("c"), "period_start_at", "period_end_at", "invoice_id"
    )
    holds = (C("subscription_id") == C("s")) & (C("currency") == C("c"))
    holds &= (C("period_start_at") <= C("created_at")) & (C("created_at") < C("period_end_at"))
    matched = (
        taken.join(periods, holds, "left")
        .groupBy("charge_id", "subscription_id", "currency", "net_c")
        .agg(F.min(F.struct(-F.unix_micros("period_start_at"), "invoice_id")).alias("best"))
        .withColumn("invoice_id", C("best.invoice_id"))
    )
    per_invoice = matched.filter(C("invoice_id").isNotNull()).groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("charges"), F.sum("net_c").alias("charged_c")
    )
    from_invoices = paid.join(per_invoice, "invoice_id", "left").select(
        F.lit("invoice").alias("record_source"),
        C("invoice_id").alias("record_id"),
        "subscription_id",
        "currency",
        F.coalesce("charges", F.lit(0)).cast("long").alias("charges"),
        "invoiced_c",
        F.coalesce("charged_c", F.lit(0)).alias("charged_c"),
    )
    alone = matched.filter(C("invoice_id").isNull()).select(
        F.lit("charge").alias("record_source"),
        C("charge_id").alias("record_id"),
        "subscription_id",
        "currency",
        F.lit(1).cast("long").alias("charges"),
        F.lit(0).cast("long").alias("invoiced_c"),
        C("net_c").alias("charged_c"),
    )
    return from_invoices.unionByName(alone).select(
        "record_source",
        "record_id",
        "subscription_id",
        "currency",
        "charges",
        from_cents(C("invoiced_c")).alias("invoiced"),
        from_cents(C("charged_c")).alias("charged"),
        from_cents(C("invoiced_c") - C("charged_c")).alias("difference"),
        F.when(C("record_source") == "charge", "no_invoice")
        .when(C("charges") == 0, "no_charge")
        .when(C("invoiced_c") == C("charged_c"), "equal")
        .otherwise("different")
        .alias("result"),
    )


def revenue_recognition(invoices: DataFrame, subs: DataFrame, start_date: dt.date, as_of: dt.date) -> DataFrame:
    """Earned and deferred revenue per month, product and currency, from ``start_date`` to before ``as_of``.

    A paid invoice earns its amount in equal shares on the days of its period,
    or all of it on the first day if the period has none. Each invoice yields
    one row per month of its period, not per day. Every pair of product and
    currency has a row for every month.
    """
    first_month, last_month = F.lit(start_date.replace(day=1)), F.lit((as_of - dt.timedelta(days=1)).replace(day=1))
    first, end = utc_date(C("period_start_at")), utc_date(C("period_end_at"))
    paid = (
        invoices.filter(C("invoice_status") == "paid")
        .select("subscription_id", "currency", C("amount_paid_dollars").alias("amount"), first.alias("first"), end.alias("end"))
        .withColumn("end", F.greatest("end", F.date_add("first", 1)))
        .join(subscription_plan_by_billing_id(subs), C("subscription_id") == C("stripe_subscription_id"), "left")
    )
    opens = F.greatest(month_start(C("first")), first_month)
    shuts = F.least(month_start(F.date_sub("end", 1)), last_month)
    month = F.explode(F.sequence(opens, shuts, F.expr("interval 1 month")))
    following = F.add_months("month", 1)
    share = C("amount") / F.datediff("end", "first")
    earned = (
        paid.filter(opens <= shuts)
        .withColumn("month", month)
        .select(
            "month",
            "product",
            "currency",
            (share * F.datediff(F.least("end", following), F.greatest("first", "month"))).alias("recognized"),
            (share * F.greatest(F.datediff("end", following), F.lit(0))).alias("deferred"),
        )
    )
    months = F.explode(F.sequence(first_month, last_month, F.expr("interval 1 month"))).alias("month")
    nothing = paid.select("product", "currency").distinct().select(
        months, "product", "currency", F.lit(0.0).alias("recognized"), F.lit(0.0).alias("deferred")
    )
    return earned.unionByName(nothing).groupBy("month", "product", "currency").agg(
        F.sum("recognized").alias("recognized_revenue"), F.sum("deferred").alias("deferred_revenue")
    )


def campaign_cost_return(spend: DataFrame, users: DataFrame, subs: DataFrame, charges: DataFrame) -> DataFrame:
    """Spend of each campaign, month and currency against the users who signed up then and what they paid since.

    Currencies are not converted: the users of a campaign and month count
    under each currency spent on it, their charges only under their own.
    """
    spent = spend.groupBy("utm_campaign", month_start(C("spend_month")).alias("month"), "currency").agg(
        F.sum("spend_cents").alias("spend_c")
    )
    cohort = users.filter(C("utm_campaign").isNotNull()).select("user_id", "utm_campaign", month_start(C("created_at")).alias("month"))
    customers = subs.select("user_id", F.lit(1).alias("customer")).distinct()
    acquired = (
        cohort.join(customers, "user_id", "left")
        .groupBy("utm_campaign", "month")
        .agg(F.count(F.lit(1)).alias("users_acquired"), F.count("customer").alias("customers_acquired"))
    )
    paid = _net_charges(charges).groupBy("subscription_id", "currency").agg(F.sum("net_c").alias("net_c"))
    revenue = (
        subs.select("user_id", C("stripe_subscription_id").alias("subscription_id"))
        .join(cohort, "user_id")
        .select("utm_campaign", "month", "subscription_id")
        .distinct()
        .join(paid, "subscription_id")
        .groupBy("utm_campaign", "month", "currency")
        .agg(F.sum("net_c").alias("revenue_c"))
    )
    joined = spent.join(acquired, ["utm_campaign", "month"], "left").join(revenue, ["utm_campaign", "month", "currency"], "left")
    return joined.na.fill(0, ["users_acquired", "customers_acquired", "revenue_c"]).select(
        "utm_campaign",
        "month",
        "currency",
        from_cents(C("spend_c")).alias("spend"),
        "users_acquired",
        "customers_acquired",
        F.when(C("customers_acquired") > 0, from_cents(C("spend_c")) / C("customers_acquired")).alias("acquisition_cost"),
        from_cents(C("revenue_c")).alias("net_revenue"),
        F.when(C("spend_c") > 0, 100.0 * (C("revenue_c") - C("spend_c")) / C("spend_c")).alias("return_pct"),
    )


def churn_signals(subs: DataFrame, engagement: DataFrame, charges: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Recent usage and failed payments of every running subscription.

    Usage of the last ``days`` days before ``as_of`` is set against that of as
    many days before them. It is that of the user and product, so several
    subscriptions of a user to one product each carry all of it.
    """
    recent, earlier = F.lit(as_of - dt.timedelta(days=days)), F.lit(as_of - dt.timedelta(days=2 * days))
    day = C("activity_date")
    usage = (
        engagement.filter(day < F.lit(as_of))
        .groupBy("user_id", "product")
        .agg(
            F.sum(F.when(day >= recent, C("event_count")).otherwise(0)).alias("events_recent"),
            F.sum(F.when((day >= earlier) & (day < recent), C("event_count")).otherwise(0)).alias("events_earlier"),
            F.count(F.when(day >= recent, 1)).alias("active_days_recent"),
            F.max(day).alias("last_used_date"),
        )
    )
    charged_on = utc_date(C("created_at"))
    failed = (
        charges.filter((C("charge_status") == "failed") & (charged_on >= recent) & (charged_on < F.lit(as_of)))
        .groupBy(C("subscription_id").alias("stripe_subscription_id"))
        .agg(F.count(F.lit(1)).alias("failed_charges_recent"))
    )
    running = subs.filter("is_active").select("subscription_id", "user_id", "product", "monthly_amount", "stripe_subscription_id")
    joined = running.join(usage, ["user_id", "product"], "left").join(failed, "stripe_subscription_id", "left")
    change = 100.0 * (C("events_recent") - C("events_earlier")) / C("events_earlier")
    return joined.na.fill(0, ["events_recent", "events_earlier", "active_days_recent", "failed_charges_recent"]).select(
        "subscription_id",
        "user_id",
        "product",
        "monthly_amount",
        "events_recent",
        "events_earlier",
        F.when(C("events_earlier") > 0, change).alias("usage_change_pct"),
        "active_days_recent",
        "last_used_date",
        "failed_charges_recent",
    )


def won_deals_vs_mrr(accounts: DataFrame, opportunities: DataFrame, users: DataFrame, subs: DataFrame) -> DataFrame:
    """Deals won and recurring revenue per company that has a kept sales account.

    ``accounts`` and ``opportunities`` are the raw sales tables. Companies are
    matched by name, whatever its case and outer spaces.
    """
    kept = accounts.filter(~C("is_deleted")).select(C("id").alias("account_id"), clean_text(C("name")).alias("company"))
    won = opportunities.filter("is_won").groupBy("account_id").agg(
        F.count(F.lit(1)).alias("deals"), F.sum(F.coalesce("amount", F.lit(0))).alias("amount")
    )
    sales = (
        kept.join(won, "account_id", "left")
        .groupBy("company")
        .agg(F.count(F.lit(1)).alias("accounts"), F.sum("deals").alias("won_deals"), F.sum("amount").alias("won_amount"))
    )
    mrr = subs.filter("is_active").groupBy("user_id").agg(F.sum(cents(C("monthly_amount"))).alias("mrr_c"))
    paying = (
        users.select("user_id", clean_text(C("company_name")).alias("company"))
        .filter(C("company").isNotNull())
        .join(mrr, "user_id", "left")
        .groupBy("company")
        .agg(F.count(F.lit(1)).alias("users"), F.sum("mrr_c").alias("mrr_c"))
    )
    has_won, has_mrr = C("won_deals") > 0, C("mrr_c") > 0
    return sales.join(paying, "company", "left").na.fill(0).select(
        "company",
        "accounts",
        "won_deals",
        "won_amount",
        "users",
        from_cents(C("mrr_c")).alias("current_mrr"),
        F.when(has_won & has_mrr, "won_and_paying")
        .when(has_won, "won_not_paying")
        .when(has_mrr, "paying_not_won")
        .otherwise("neither")
        .alias("finding"),
    )
