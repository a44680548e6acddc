"""The model graph: every staged relation, intermediate and mart of one source folder.

``Models`` wires the operators together lazily. Each attribute is a
DataFrame plan built on first access and reused by later ones in the same
Python object, so a query that needs several marts states them once and
Catalyst sees a single plan (reusing identical shuffles). Nothing is cached
in executor memory unless a job asks for it.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import utc_date
from tidemark.operators import analyses, finance, lookups, marketing, product, staging
from tidemark.plans.store import write_table
from tidemark.sources import Sources


@dataclass(frozen=True)
class BuildParameters:
    """Time parameters of a build; results never read the clock.

    ``start_date`` opens the day grid of the MRR tables and ``as_of`` closes it
    (excluded); ``as_of`` is also "today" for lifecycle status and account
    age. ``loaded_at`` stamps the rows a run writes.
    """

    start_date: dt.date = dt.date(2024, 1, 1)
    as_of: dt.date = dt.date(2026, 1, 1)
    loaded_at: dt.datetime = dt.datetime(2026, 1, 1, 6, 0, 0)


def utc_session(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: every time in these tables is a UTC instant."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


class Models:
    """Lazily built relations over the raw tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str, params: BuildParameters | None = None):
        self.spark = utc_session(spark)
        self.root = root
        self.params = params or BuildParameters()
        self.sources = Sources(spark, root)

    # staging
    @cached_property
    def stg_users(self) -> DataFrame:
        return staging.stg_users(self.sources.users)

    @cached_property
    def stg_subscriptions(self) -> DataFrame:
        return staging.stg_subscriptions(self.sources.subscriptions)

    @cached_property
    def stg_usage_events(self) -> DataFrame:
        return staging.stg_usage_events(self.sources.usage_events)

    @cached_property
    def stg_billing_customers(self) -> DataFrame:
        return staging.stg_billing_customers(self.sources.billing_customers)

    @cached_property
    def stg_charges(self) -> DataFrame:
        return staging.stg_charges(self.sources.billing_charges)

    @cached_property
    def stg_invoices(self) -> DataFrame:
        return staging.stg_invoices(self.sources.billing_invoices)

    @cached_property
    def stg_tracks(self) -> DataFrame:
        return staging.stg_tracks(self.sources.track_events)

    @cached_property
    def stg_identifies(self) -> DataFrame:
        return staging.stg_identifies(self.sources.identify_calls)

    # Lookups are keyed once per model graph.
    @cached_property
    def plan_catalog(self) -> DataFrame:
        return lookups.prepared_plans(self.sources.plan_catalog)

    @cached_property
    def product_features(self) -> DataFrame:
        return lookups.prepared_features(self.sources.product_features)

    @cached_property
    def utm_channels(self) -> DataFrame:
        return lookups.prepared_channels(self.sources.utm_channels)

    # finance
    @cached_property
    def subscription_events(self) -> DataFrame:
        return finance.subscription_events(self.stg_subscriptions)

    @cached_property
    def daily_mrr_changes(self) -> DataFrame:
        p = self.params
        return finance.daily_mrr_changes(self.subscription_events, self.stg_subscriptions, p.start_date, p.as_of)

    @cached_property
    def fct_mrr_daily(self) -> DataFrame:
        return finance.mrr_daily(self.daily_mrr_changes, self.params.loaded_at)

    @cached_property
    def fct_subscription_events(self) -> DataFrame:
        return finance.fct_subscription_events(self.subscription_events)

    @cached_property
    def fct_revenue(self) -> DataFrame:
        return finance.fct_revenue(self.stg_charges, self.stg_invoices, self.stg_subscriptions)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return finance.dim_customers(self.stg_users, self.stg_billing_customers, self.stg_subscriptions)

    @cached_property
    def dim_subscriptions(self) -> DataFrame:
        return finance.dim_subscriptions(self.stg_subscriptions, self.plan_catalog, self.params.as_of)

    @cached_property
    def revenue_attribution(self) -> DataFrame:
        return finance.revenue_attribution(self.stg_subscriptions, self.stg_users, self.utm_channels)

    # product
    @cached_property
    def user_engagement_daily(self) -> DataFrame:
        return product.user_engagement_daily(self.stg_usage_events)

    @cached_property
    def fct_user_engagement_daily(self) -> DataFrame:
        return product.fct_user_engagement_daily(self.user_engagement_daily)

    @cached_property
    def user_feature_usage(self) -> DataFrame:
        return product.user_feature_usage(self.stg_usage_events)

    @cached_property
    def usage_cohorts(self) -> DataFrame:
        return product.usage_cohorts(self.stg_users, self.user_engagement_daily)

    @cached_property
    def dim_users(self) -> DataFrame:
        return product.dim_users(self.stg_users, self.user_engagement_daily, self.stg_identifies)

    @cached_property
    def fct_events(self) -> DataFrame:
        return product.fct_events(self.stg_usage_events, self.stg_tracks)

    @cached_property
    def rpt_feature_adoption(self) -> DataFrame:
        return product.feature_adoption_report(self.user_feature_usage, self.stg_users, self.product_features)

    # marketing
    @cached_property
    def user_acquisition_channels(self) -> DataFrame:
        return marketing.user_acquisition_channels(self.stg_users, self.utm_channels)

    @cached_property
    def campaign_attribution(self) -> DataFrame:
        return marketing.campaign_attribution(self.user_acquisition_channels, self.stg_subscriptions)

    @cached_property
    def dim_campaigns(self) -> DataFrame:
        return marketing.dim_campaigns(self.stg_users, self.utm_channels)

    @cached_property
    def fct_customer_acquisition(self) -> DataFrame:
        return marketing.fct_customer_acquisition(self.user_acquisition_channels, self.stg_subscriptions)

    @cached_property
    def rpt_marketing_roi(self) -> DataFrame:
        return marketing.rpt_marketing_roi(self.campaign_attribution, self.fct_customer_acquisition)

    # analyses
    @cached_property
    def churn_cohorts(self) -> DataFrame:
        return analyses.churn_cohorts(self.dim_customers, self.user_engagement_daily)

    @cached_property
    def ltv_features(self) -> DataFrame:
        return analyses.ltv_features(
            self.dim_customers,
            self.user_engagement_daily,
            self.subscription_events,
            self.fct_revenue,
            self.stg_subscriptions,
            self.params.as_of,
        )


    def materialize(self, levels, folder_of, transform=None, threads: int = 4, by_day: bool = True) -> dict[str, DataFrame]:
        """Write relations level by level and use the stored copies from then on.

        ``levels`` is a sequence of groups of relation names; a relation may
        depend only on relations of earlier levels, so each is computed from
        the stored copies of its inputs and no upstream shuffle runs twice. The
        relations of one level are written concurrently as separate Spark jobs.
        ``folder_of(name)`` gives the target folder and ``transform(name, df)``
        may adjust a relation before it is written (for example, enforce its
        contract). Without ``by_day`` no relation gets a folder per day, which only
        pays off for tables that others read.
        """
        stored: dict[str, DataFrame] = {}
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for level in levels:
                plans = {}
                for name in level:
                    df = getattr(self, name)
                    plans[name] = transform(name, df) if transform is not None else df
                days = {name: DAILY[name][0] for name in plans if by_day and name in DAILY}
                plans |= {name: with_day(name, plans[name]) for name in days}
                futures = {name: pool.submit(write_table, df, folder_of(name), days.get(name)) for name, df in plans.items()}
                for name, future in futures.items():
                    stored[name] = future.result()
                    self.__dict__[name] = stored[name]
                    if name in HOLDS:
                        self.__dict__[HOLDS[name]] = stored[name].select(getattr(self, HOLDS[name]).columns)
        return stored


# Aggregated relations worth storing once instead of recomputing.
DERIVED = (
    "subscription_events",
    "daily_mrr_changes",
    "revenue_attribution",
    "user_engagement_daily",
    "user_feature_usage",
    "usage_cohorts",
    "user_acquisition_channels",
    "campaign_attribution",
)

# Marts a nightly build publishes, in dependency order.
MARTS = (
    "dim_customers",
    "dim_subscriptions",
    "fct_subscription_events",
    "fct_mrr_daily",
    "fct_revenue",
    "dim_users",
    "fct_events",
    "fct_user_engagement_daily",
    "rpt_feature_adoption",
    "dim_campaigns",
    "fct_customer_acquisition",
    "rpt_marketing_roi",
)

# Marts that hold every row and column of an intermediate, which is read from there and not stored again.
HOLDS = {"fct_user_engagement_daily": "user_engagement_daily"}

# Marts stored in one folder per day: the day's column and the time it comes from.
DAILY = {"fct_events": ("event_date", "event_timestamp")}


def with_day(name: str, df: DataFrame) -> DataFrame:
    """A mart with the day column that it is stored by, if it is stored by day."""
    if name not in DAILY:
        return df
    day, time = DAILY[name]
    return df.withColumn(day, utc_date(F.col(time)))


# Intermediates and marts grouped so that each depends only on earlier groups.
BUILD_LEVELS = (
    (
        "subscription_events",
        "fct_user_engagement_daily",
        "user_feature_usage",
        "user_acquisition_channels",
        "revenue_attribution",
        "dim_customers",
        "dim_subscriptions",
        "fct_revenue",
        "fct_events",
        "dim_campaigns",
    ),
    (
        "daily_mrr_changes",
        "fct_subscription_events",
        "usage_cohorts",
        "dim_users",
        "rpt_feature_adoption",
        "campaign_attribution",
        "fct_customer_acquisition",
    ),
    ("fct_mrr_daily", "rpt_marketing_roi"),
)
