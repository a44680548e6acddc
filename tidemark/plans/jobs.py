"""Runnable jobs: each takes a session and the folder holding the raw tables.

Every function here reads the raw tables below ``root`` with their declared
schemas, builds its result with the operators, and returns a DataFrame.
Jobs that publish a table enforce its contract, write it, run the table's
declared checks and return the table as stored. Given a ``warehouse`` folder
they replace the table of that name in it; otherwise the table goes to a fresh
folder of the session's shared workspace. Time parameters default to ``BuildParameters``.
"""

from __future__ import annotations

import datetime as dt
import logging
import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import parse_iso_timestamp
from tidemark.operators import history, identity, marketing, models, product, quality, reports, staging
from tidemark.operators.quality import FreshnessPolicy, enforce_contract
from tidemark.plans import contracts
from tidemark.plans.build import BUILD_LEVELS, DAILY, MARTS, BuildParameters, Models, utc_session, with_day
from tidemark.plans.mrr import build_mrr_daily
from tidemark.plans.store import HistoryTable, new_workspace, publish_table, write_table
from tidemark.sources import Sources, read_source
from tidemark.sources.footers import newest_times
from tidemark.sources.schemas import CRM_ACCOUNTS, CRM_OPPORTUNITIES, MARKETING_SPEND, SOURCES, TIME_TEXT_COLUMNS

C = F.col
log = logging.getLogger(__name__)


class CheckFailed(AssertionError):
    """A declared check of a published table found violations."""


def _models(spark: SparkSession, root: str, params: BuildParameters | None = None) -> Models:
    return Models(spark, root, params)


def _require(report: DataFrame, what: str) -> None:
    """Fail when a check report has any failing row (one small action)."""
    bad = report.filter(C("status") != F.lit("pass")).limit(5).collect()
    if bad:
        raise CheckFailed(f"{what}: {[r.asDict() for r in bad]}")


def _report(report: DataFrame) -> None:
    """Log every failed check of a report; the table stays published."""
    for row in report.filter("status = 'fail'").collect():
        log.warning("check failed: %s", ", ".join(f"{k}={v}" for k, v in row.asDict().items()))


def _require_key(df: DataFrame, column: str, table: str) -> None:
    checks = [quality.Check(table, "unique", (column,)), quality.Check(table, "not_null", (column,))]
    _require(quality.run_checks(df.sparkSession, checks, {table: df}), f"{table}.{column} key")


def _publish(spark: SparkSession, df: DataFrame, name: str, warehouse: str | None = None) -> DataFrame:
    """Replace mart ``name`` below ``warehouse``; without one, store the table in a folder of this run."""
    by = DAILY.get(name, (None,))[0]
    if warehouse:
        return publish_table(with_day(name, df), warehouse, name, layer="marts", by=by)
    return write_table(with_day(name, df), f"{new_workspace(spark, name)}/{name}", by)


# ------------------------------------------------------------------ staging


def stg_users(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).stg_users


def stg_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).stg_subscriptions


def stg_usage_events(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).stg_usage_events


def stg_billing_customers(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).stg_billing_customers


def stg_charges(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).stg_charges


def stg_invoices(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).stg_invoices


def stg_tracks(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).stg_tracks


def stg_identifies(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).stg_identifies


# ------------------------------------------------------------------ finance


def subscription_events(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).subscription_events


def daily_mrr_changes(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).daily_mrr_changes


def revenue_attribution(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).revenue_attribution


def mrr_daily_build(
    spark: SparkSession, root: str, params: BuildParameters | None = None, warehouse: str | None = None
) -> DataFrame:
    """Build, publish and check the daily MRR fact; days with negative running MRR are reported."""
    m = _models(spark, root, params)
    p = m.params
    fact = build_mrr_daily(m.subscription_events, m.stg_subscriptions, p.start_date, p.as_of, p.loaded_at)
    stored = _publish(spark, fact, "fct_mrr_daily", warehouse)
    _require(quality.row_count_report([("fct_mrr_daily", stored)]), "fct_mrr_daily row count")
    negative = quality.negative_mrr_days(stored).count()
    if negative:
        log.warning("fct_mrr_daily: %d product-days with negative running MRR", negative)
    return stored


def subscription_events_build(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Publish lifecycle events as a contracted fact and check its key and values."""
    m = _models(spark, root)
    fact = enforce_contract(m.fct_subscription_events, contracts.FCT_SUBSCRIPTION_EVENTS, "fct_subscription_events")
    stored = _publish(spark, fact, "fct_subscription_events", warehouse)
    checks = quality.key("fct_subscription_events", "event_id") + [
        quality.Check(
            "fct_subscription_events",
            "accepted_values",
            ("event_type",),
            ("new", "upgrade", "downgrade", "cancel", "churn", "reactivate"),
        ),
        quality.Check("fct_subscription_events", "not_null", ("mrr_change",)),
    ]
    _require(quality.run_checks(spark, checks, {"fct_subscription_events": stored}), "fct_subscription_events")
    return stored


def revenue_build(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Publish the revenue fact, check its size, and report negative succeeded revenue."""
    m = _models(spark, root)
    fact = enforce_contract(m.fct_revenue, contracts.FCT_REVENUE, "fct_revenue")
    stored = _publish(spark, fact, "fct_revenue", warehouse)
    _require(quality.row_count_report([("fct_revenue", stored)]), "fct_revenue row count")
    negative = quality.negative_revenue(stored).count()
    if negative:
        log.warning("fct_revenue: %d succeeded rows with negative net revenue", negative)
    return stored


def customers_build(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Publish the customer dimension with its contract, keys and MRR range checked."""
    m = _models(spark, root)
    dim = enforce_contract(m.dim_customers, contracts.DIM_CUSTOMERS, "dim_customers")
    stored = _publish(spark, dim, "dim_customers", warehouse)
    checks = quality.key("dim_customers", "customer_key") + quality.key("dim_customers", "user_id") + [
        quality.Check("dim_customers", "between", ("current_mrr",), lo=0, hi=100_000)
    ]
    # A user with two billing customers repeats by design; the report keeps that visible.
    _report(quality.run_checks(spark, checks, {"dim_customers": stored}))
    return stored


def subscriptions_dim_build(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Publish the subscription dimension with its contract and amount range checked."""
    m = _models(spark, root)
    dim = enforce_contract(m.dim_subscriptions, contracts.DIM_SUBSCRIPTIONS, "dim_subscriptions")
    stored = _publish(spark, dim, "dim_subscriptions", warehouse)
    checks = [quality.Check("dim_subscriptions", "between", ("monthly_amount",), lo=0, hi=5_000)]
    _report(quality.run_checks(spark, checks, {"dim_subscriptions": stored}))
    return stored


def arr_by_product(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import finance

    return finance.arr_by_product(_models(spark, root).fct_mrr_daily)


def monthly_churn_rate(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import finance

    return finance.monthly_churn_rate(_models(spark, root).fct_mrr_daily)


def revenue_by_product_month(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import finance

    return finance.revenue_by_product_month(_models(spark, root).fct_revenue)


# ------------------------------------------------------------------ product


def user_engagement_daily(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).user_engagement_daily


def user_feature_usage(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).user_feature_usage


def usage_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).usage_cohorts


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return product.daily_active_users(_models(spark, root).stg_usage_events)


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return product.approx_daily_active_users(_models(spark, root).stg_usage_events)


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return product.approx_duration_quantiles(_models(spark, root).stg_usage_events)


def engagement_daily_build(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Publish daily engagement with its hashed key under the 8-column contract."""
    m = _models(spark, root)
    fact = enforce_contract(
        m.fct_user_engagement_daily, contracts.FCT_USER_ENGAGEMENT_DAILY, "fct_user_engagement_daily"
    )
    stored = _publish(spark, fact, "fct_user_engagement_daily", warehouse)
    _require_key(stored, "engagement_id", "fct_user_engagement_daily")
    return stored


def events_log_build(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Publish the combined event log of product usage and tracked events, one folder per day.

    The published table also has the day, ``event_date``: readers who filter by it read only those days.
    """
    events = _models(spark, root).fct_events
    return _publish(spark, events, "fct_events", warehouse).select(events.columns)


def users_dim_build(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Publish the user dimension and check its key."""
    stored = _publish(spark, _models(spark, root).dim_users, "dim_users", warehouse)
    _require_key(stored, "user_id", "dim_users")
    return stored


def feature_adoption_report(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Publish the feature adoption report and check its grain."""
    stored = _publish(spark, _models(spark, root).rpt_feature_adoption, "rpt_feature_adoption", warehouse)
    _require(quality.grain_report([("rpt_feature_adoption", stored, ("product", "feature_name"))]), "grain")
    return stored


# ---------------------------------------------------------------- marketing


def user_acquisition_channels(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).user_acquisition_channels


def campaign_attribution(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).campaign_attribution


def campaigns_dim_build(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Publish the campaign dimension and check its key."""
    stored = _publish(spark, _models(spark, root).dim_campaigns, "dim_campaigns", warehouse)
    _require_key(stored, "campaign_id", "dim_campaigns")
    return stored


def customer_acquisition_build(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Publish per-user acquisition facts and check the user key."""
    stored = _publish(spark, _models(spark, root).fct_customer_acquisition, "fct_customer_acquisition", warehouse)
    _require_key(stored, "user_id", "fct_customer_acquisition")
    return stored


def marketing_roi_report(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Publish the marketing ROI report and check its grain."""
    stored = _publish(spark, _models(spark, root).rpt_marketing_roi, "rpt_marketing_roi", warehouse)
    grain = ("utm_campaign", "acquisition_channel", "utm_source", "utm_medium")
    _require(quality.grain_report([("rpt_marketing_roi", stored, grain)]), "rpt_marketing_roi grain")
    return stored


def approx_campaign_reach(spark: SparkSession, root: str) -> DataFrame:
    m = _models(spark, root)
    return marketing.approx_campaign_reach(m.user_acquisition_channels, m.stg_usage_events)


# ----------------------------------------------------------------- analyses


def churn_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).churn_cohorts


def ltv_features(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).ltv_features


def churn_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Train on users outside the hold-out, score everyone; the AUC goes to the job description."""
    m = _models(spark, root)
    features = _publish(spark, m.ltv_features, "ltv_features")
    scores, auc = models.churn_propensity(features, m.stg_users)
    log.warning("churn propensity: held-out ROC AUC %s", auc)
    return scores


def ltv_model(
    spark: SparkSession, root: str, cutoff: dt.date = dt.date(2025, 7, 1), params: BuildParameters | None = None
) -> DataFrame:
    """Learn revenue after ``cutoff`` from what was known by then, and predict every customer's revenue after the build date."""
    m = _models(spark, root, params)

    def outlook(day: dt.date, name: str) -> DataFrame:
        known = models.revenue_outlook(
            m.stg_users, m.user_engagement_daily, m.subscription_events, m.fct_revenue, m.stg_subscriptions, day
        )
        return _publish(spark, known, name)

    predictions, rmse, mean_rmse = models.revenue_model(outlook(cutoff, "revenue_outlook"), outlook(m.params.as_of, "current_outlook"))
    log.warning("revenue model: held-out error of log revenue %s, of the mean %s", rmse, mean_rmse)
    return predictions


# ------------------------------------------------------------------ reports


def billing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    m = _models(spark, root)
    return reports.billing_reconciliation(m.stg_charges, m.stg_invoices)


def revenue_recognition(spark: SparkSession, root: str, params: BuildParameters | None = None) -> DataFrame:
    m = _models(spark, root, params)
    return reports.revenue_recognition(m.stg_invoices, m.stg_subscriptions, m.params.start_date, m.params.as_of)


def campaign_cost_return(spark: SparkSession, root: str) -> DataFrame:
    m = _models(spark, root)
    spend = read_source(spark, root, "marketing_spend", MARKETING_SPEND)
    return reports.campaign_cost_return(spend, m.stg_users, m.stg_subscriptions, m.stg_charges)


def churn_signals(spark: SparkSession, root: str, params: BuildParameters | None = None) -> DataFrame:
    m = _models(spark, root, params)
    return reports.churn_signals(m.stg_subscriptions, m.user_engagement_daily, m.stg_charges, m.params.as_of)


def won_deals_vs_mrr(spark: SparkSession, root: str) -> DataFrame:
    m = _models(spark, root)
    accounts = read_source(spark, root, "crm_accounts", CRM_ACCOUNTS)
    opportunities = read_source(spark, root, "crm_opportunities", CRM_OPPORTUNITIES)
    return reports.won_deals_vs_mrr(accounts, opportunities, m.stg_users, m.stg_subscriptions)


# ------------------------------------------------------------------ history


def pricing_history_table(spark: SparkSession, table_root: str) -> HistoryTable:
    """The subscription pricing history stored at ``table_root``."""
    return HistoryTable(spark, table_root, key="subscription_id")


def merge_pricing_history(spark: SparkSession, extracts: DataFrame, table_root: str) -> DataFrame:
    """Merge captured subscription rows into the pricing history stored at ``table_root``; return all of it."""
    return pricing_history_table(spark, table_root).merge(extracts, "id", history.subscription_pricing_history)


def subscription_pricing_history(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Merge all captured subscription rows into the stored pricing history and store it."""
    extracts = read_source(utc_session(spark), root, "subscription_extracts", with_position=True)
    return merge_pricing_history(spark, extracts, table_root or f"{new_workspace(spark, 'history')}/subscription_pricing_history")


def user_plan_history(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Take a snapshot of the staged users into the stored plan history and store it."""
    users = _models(spark, root).stg_users
    table = HistoryTable(spark, table_root or f"{new_workspace(spark, 'history')}/user_plan_history", key="user_id")
    return table.merge(users, "user_id", history.user_plan_history)


def _pricing_history(spark: SparkSession, root: str, stored: str | None) -> DataFrame:
    """The history stored at ``stored``; without one, what all captured rows below ``root`` give."""
    if stored is None:
        return subscription_pricing_history(spark, root)
    found = pricing_history_table(utc_session(spark), stored).read()
    if found is None:
        raise ValueError(f"no pricing history is stored at {stored}")
    return found


# Each report takes ``stored``, the folder of a history that ``merge_pricing_history`` keeps, and then reads nothing else.


def subscription_movements(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return history.subscription_movements(_pricing_history(spark, root, stored))


def expansion_by_plan(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return history.expansion_by_plan(_pricing_history(spark, root, stored))


def mrr_history_daily(
    spark: SparkSession, root: str, params: BuildParameters | None = None, stored: str | None = None
) -> DataFrame:
    """Daily MRR per product from the pricing history, with expansion and contraction filled."""
    p = params or BuildParameters()
    ledger = history.mrr_ledger(_pricing_history(spark, root, stored))
    return history.mrr_history_daily(ledger, p.start_date, p.as_of)


def net_revenue_retention(
    spark: SparkSession, root: str, params: BuildParameters | None = None, stored: str | None = None
) -> DataFrame:
    """Cohort MRR retention by month, from the pricing history."""
    p = params or BuildParameters()
    ledger = history.mrr_ledger(_pricing_history(spark, root, stored))
    return history.net_revenue_retention(ledger, p.as_of)


def trial_conversion_funnel(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Trial outcomes per product and trial-start month, from the pricing history."""
    return history.trial_conversion_funnel(_pricing_history(spark, root, stored))


def subscriptions_as_of(
    spark: SparkSession,
    root: str,
    at: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc),
    stored: str | None = None,
) -> DataFrame:
    return history.subscriptions_as_of(_pricing_history(spark, root, stored), at)


def identity_stitching(spark: SparkSession, root: str) -> DataFrame:
    m = _models(spark, root)
    return identity.identity_stitching(m.stg_tracks, m.stg_identifies)


# ------------------------------------------------------------------ quality


RAW_KEYS = (
    ("users", "id"),
    ("users", "email"),
    ("subscriptions", "id"),
    ("usage_events", "id"),
    ("billing_customers", "id"),
    ("billing_charges", "id"),
    ("billing_invoices", "id"),
    ("track_events", "id"),
    ("identify_calls", "id"),
)


def check_unique_ids(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(utc_session(spark), root)
    return quality.unique_report([(t, c, src.table(t)) for t, c in RAW_KEYS])


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    m = _models(spark, root)
    return quality.not_null_report(
        [
            ("stg_users", m.stg_users, ("user_id", "email", "is_active_user")),
            ("stg_subscriptions", m.stg_subscriptions, ("subscription_id", "user_id", "monthly_amount")),
            ("stg_usage_events", m.stg_usage_events, ("event_id", "user_id", "event_type")),
            ("stg_billing_customers", m.stg_billing_customers, ("customer_id", "email")),
            ("stg_charges", m.stg_charges, ("charge_id", "amount_dollars")),
            ("stg_invoices", m.stg_invoices, ("invoice_id",)),
            ("stg_tracks", m.stg_tracks, ("track_id", "event_name")),
            ("stg_identifies", m.stg_identifies, ("identify_id",)),
        ]
    )


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    m = _models(spark, root)
    return quality.accepted_values_report(
        [
            ("stg_users", m.stg_users, "account_status", ("active", "inactive", "churned", "suspended")),
            ("stg_subscriptions", m.stg_subscriptions, "product", ("cloudsync", "teamchat", "datahub")),
            ("stg_charges", m.stg_charges, "charge_status", ("succeeded", "failed", "refunded", "pending")),
            ("stg_invoices", m.stg_invoices, "invoice_status", ("paid", "open", "void", "uncollectible")),
            (
                "subscription_events",
                m.subscription_events,
                "event_type",
                ("new", "upgrade", "downgrade", "cancel", "churn", "reactivate"),
            ),
        ]
    )


def check_subscription_orphans(spark: SparkSession, root: str) -> DataFrame:
    m = _models(spark, root)
    return quality.orphans(m.stg_subscriptions, "user_id", m.stg_users, "user_id").select("subscription_id", "user_id")


def check_grain_unique(spark: SparkSession, root: str) -> DataFrame:
    m = _models(spark, root)
    campaign = ("utm_campaign", "acquisition_channel", "utm_source", "utm_medium")
    return quality.grain_report(
        [
            ("daily_mrr_changes", m.daily_mrr_changes, ("date_day", "product")),
            ("user_engagement_daily", m.user_engagement_daily, ("user_id", "product", "activity_date")),
            ("user_feature_usage", m.user_feature_usage, ("user_id", "product", "feature_name")),
            ("usage_cohorts", m.usage_cohorts, ("signup_cohort", "activity_date")),
            ("campaign_attribution", m.campaign_attribution, campaign),
            ("marketing_roi_report", m.rpt_marketing_roi, campaign),
            ("feature_adoption_report", m.rpt_feature_adoption, ("product", "feature_name")),
        ]
    )


def check_value_ranges(spark: SparkSession, root: str) -> DataFrame:
    m = _models(spark, root)
    return quality.range_report(
        [
            ("dim_customers", m.dim_customers, "user_id", "current_mrr", 0, 100_000),
            ("dim_subscriptions", m.dim_subscriptions, "subscription_id", "monthly_amount", 0, 5_000),
        ]
    )


def check_row_counts(spark: SparkSession, root: str) -> DataFrame:
    m = _models(spark, root)
    return quality.row_count_report([("fct_mrr_daily", m.fct_mrr_daily), ("fct_revenue", m.fct_revenue)])


def check_mrr_non_negative(spark: SparkSession, root: str) -> DataFrame:
    return quality.negative_mrr_days(_models(spark, root).fct_mrr_daily)


def check_revenue_non_negative(spark: SparkSession, root: str) -> DataFrame:
    return quality.negative_revenue(_models(spark, root).fct_revenue)


def check_subscription_state(spark: SparkSession, root: str) -> DataFrame:
    return quality.active_with_end(_models(spark, root).stg_subscriptions)


def contract_check(spark: SparkSession, root: str) -> DataFrame:
    """Compare intermediate relations with the contracts of the facts built from them."""
    m = _models(spark, root)
    return quality.contract_report(
        spark,
        [
            ("fct_mrr_daily", m.daily_mrr_changes, contracts.FCT_MRR_DAILY),
            ("fct_user_engagement_daily", m.user_engagement_daily, contracts.FCT_USER_ENGAGEMENT_DAILY),
        ],
    )


# Warn and error limits in hours per source system.
FRESHNESS = {
    "users": FreshnessPolicy(24, 48),
    "subscriptions": FreshnessPolicy(24, 48),
    "usage_events": FreshnessPolicy(24, 48),
    "subscription_extracts": FreshnessPolicy(24, 48),
    "billing_customers": FreshnessPolicy(12, 24),
    "billing_charges": FreshnessPolicy(12, 24),
    "billing_invoices": FreshnessPolicy(12, 24),
    "track_events": FreshnessPolicy(6, 12),
    "identify_calls": FreshnessPolicy(6, 12),
}


def source_freshness(
    spark: SparkSession, root: str, now: dt.datetime = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Grade every source by its newest load, which the files' footers tell without a scan."""
    src = Sources(utc_session(spark), root)
    newest = newest_times({name: (src.table(name), SOURCES[name][1]) for name in FRESHNESS})
    return quality.grade_freshness([(name, newest[name], policy) for name, policy in FRESHNESS.items()], now)


def source_load(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Read every source with its declared schema, write typed copies, report what was read.

    Schema drift fails before any copy is written. The copies keep the
    declared columns and types, so later jobs can read them instead of the
    landed files.
    """
    utc_session(spark)
    frames = {name: read_source(spark, root, name) for name in SOURCES}
    target = out_root or new_workspace(spark, "typed_sources")
    reports = []
    for name, df in frames.items():
        copy = write_table(df, f"{target}/{name}.parquet")
        times = TIME_TEXT_COLUMNS.get(name, ())
        unreadable = [C(t).isNotNull() & parse_iso_timestamp(C(t)).isNull() for t in times]
        bad = F.count_if(reduce(operator.or_, unreadable)) if unreadable else F.lit(0)
        load_col = SOURCES[name][1]
        newest = F.max(C(load_col)).cast("timestamp") if load_col else F.lit(None).cast("timestamp")
        reports.append(
            copy.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("rows_read"),
                bad.cast("long").alias("bad_time_rows"),
                newest.alias("newest_load"),
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def quality_relations(m: Models) -> dict[str, DataFrame]:
    """Every relation the declared checks name."""
    rel = {name: m.sources.table(name) for name in SOURCES if name not in ("plan_catalog", "product_features", "utm_channels")}
    for name in (
        "stg_users",
        "stg_subscriptions",
        "stg_usage_events",
        "stg_tracks",
        "stg_identifies",
        "stg_billing_customers",
        "stg_charges",
        "stg_invoices",
        "subscription_events",
        "daily_mrr_changes",
        "revenue_attribution",
        "user_acquisition_channels",
        "campaign_attribution",
        "user_engagement_daily",
        "user_feature_usage",
        "usage_cohorts",
        *MARTS,
    ):
        rel[name] = getattr(m, name)
    for name, schema in (("crm_accounts", CRM_ACCOUNTS), ("crm_opportunities", CRM_OPPORTUNITIES)):
        rel[name] = read_source(m.spark, m.sources.root, name, schema)
        rel[f"stg_{name}"] = getattr(staging, f"stg_{name}")(rel[name])
    return rel


def quality_suite(spark: SparkSession, root: str) -> DataFrame:
    """All 108 declared checks graded in one report.

    Relations that several checks read (the engagement aggregate, the customer
    dimension, ...) are stored first, each from the stored copies of its inputs,
    so none is computed twice.
    """
    m = _models(spark, root)
    workspace = new_workspace(spark, "checked")
    m.materialize(BUILD_LEVELS, lambda name: f"{workspace}/{name}", by_day=False)
    return quality.run_checks(spark, quality.declared_checks(), quality_relations(m))


def full_build(spark: SparkSession, root: str, params: BuildParameters | None = None) -> DataFrame:
    """Nightly build: stage, publish every mart and both histories, then grade all checks.

    Intermediates and marts are written once, in dependency order, each from
    the stored copies of its inputs; marts are checked against their contracts
    before they are written, and the checks read the stored tables. Returns the
    check report, itself stored.
    """
    m = _models(spark, root, params)
    workspace = new_workspace(spark, "nightly")

    def contracted(name: str, df: DataFrame) -> DataFrame:
        return enforce_contract(df, contracts.CONTRACTS[name], name) if name in contracts.CONTRACTS else df

    m.materialize(
        BUILD_LEVELS,
        lambda name: f"{workspace}/{'marts' if name in MARTS else 'intermediate'}/{name}",
        contracted,
    )
    subscription_pricing_history(spark, root, f"{workspace}/history/subscription_pricing_history")
    user_plan_history(spark, root, f"{workspace}/history/user_plan_history")
    report = quality.run_checks(spark, quality.declared_checks(), quality_relations(m))
    return write_table(report, f"{workspace}/check_report")
