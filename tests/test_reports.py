"""Reports that set two sources against each other, on made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import frame

from tidemark.operators import history, reports
from tidemark.sources import schemas

D, T = dt.date, dt.datetime
CHARGES = (
    "charge_id string, subscription_id string, currency string, created_at timestamp,"
    " amount_dollars double, amount_refunded_dollars double, charge_status string"
)
INVOICES = (
    "invoice_id string, subscription_id string, currency string, period_start_at timestamp,"
    " period_end_at timestamp, amount_paid_dollars double, invoice_status string"
)
SUBS = (
    "subscription_id long, user_id long, product string, plan_name string, monthly_amount double,"
    " is_active boolean, stripe_subscription_id string"
)


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_billing_reconciliation(spark):
    march, april, may = T(2024, 3, 1), T(2024, 4, 1), T(2024, 5, 1)
    invoices = [
        ("i1", "s1", "usd", march, april, 30.0, "paid"),
        ("i2", "s1", "usd", T(2024, 3, 20), may, 20.0, "paid"),  # overlaps i1 and started later
        ("i3", "s2", "usd", march, april, 10.0, "paid"),
        ("i4", "s2", "usd", april, may, 10.0, "open"),
    ]
    charges = [
        ("c1", "s1", "usd", march, 40.0, 10.0, "succeeded"),  # the first instant of i1; 30 after the refund
        ("c2", "s1", "usd", T(2024, 3, 25), 15.5, 0.0, "succeeded"),  # in both periods
        ("c3", "s1", "eur", T(2024, 3, 2), 5.0, 0.0, "succeeded"),  # another currency
        ("c4", "s2", "usd", april, 10.0, 0.0, "succeeded"),  # i3 has just ended, i4 is not paid
        ("c5", "s2", "usd", T(2024, 3, 2), 10.0, 0.0, "failed"),
        ("c6", None, "usd", T(2024, 3, 2), 1.0, 0.0, "succeeded"),
    ]
    found = reports.billing_reconciliation(spark.createDataFrame(charges, CHARGES), spark.createDataFrame(invoices, INVOICES))
    assert rows_of(found, "record_source", "record_id", "charges", "invoiced", "charged", "difference", "result") == [
        ("charge", "c3", 1, 0.0, 5.0, -5.0, "no_invoice"),
        ("charge", "c4", 1, 0.0, 10.0, -10.0, "no_invoice"),
        ("charge", "c6", 1, 0.0, 1.0, -1.0, "no_invoice"),
        ("invoice", "i1", 1, 30.0, 30.0, 0.0, "equal"),
        ("invoice", "i2", 1, 20.0, 15.5, 4.5, "different"),
        ("invoice", "i3", 0, 10.0, 0.0, 10.0, "no_charge"),
    ]


def test_revenue_recognition(spark):
    subs = [(1, 1, "cloudsync", "pro", 10.0, True, "s1")]
    invoices = [
        ("i1", "s1", "usd", T(2024, 1, 22), T(2024, 3, 2), 40.0, "paid"),  # 40 days: 10 in January, 29 in February, 1 in March
        ("i2", "s1", "usd", T(2024, 2, 5), T(2024, 2, 5), 7.0, "paid"),  # no day: all on the first
        ("i3", "s1", "usd", T(2024, 2, 1), T(2024, 3, 1), 99.0, "void"),
        ("i4", None, "eur", T(2023, 12, 31), T(2024, 1, 2), 8.0, "paid"),  # half of it before the first month
    ]
    found = reports.revenue_recognition(
        spark.createDataFrame(invoices, INVOICES), spark.createDataFrame(subs, SUBS), D(2024, 1, 1), D(2024, 3, 1)
    )
    got = {(r.month, r["product"], r.currency): (r.recognized_revenue, r.deferred_revenue) for r in found.collect()}
    assert got == {
        (D(2024, 1, 1), "cloudsync", "usd"): pytest.approx((10.0, 30.0)),
        (D(2024, 2, 1), "cloudsync", "usd"): pytest.approx((36.0, 1.0)),
        (D(2024, 1, 1), None, "eur"): pytest.approx((4.0, 0.0)),
        (D(2024, 2, 1), None, "eur"): (0.0, 0.0),
    }


def test_campaign_cost_return(spark):
    spend = [("spring", D(2024, 3, 1), "usd", 6000), ("spring", D(2024, 3, 1), "usd", 4000), ("spring", D(2024, 3, 1), "eur", 0)]
    spend += [("idle", D(2024, 3, 1), "usd", 500)]
    users = [(1, "spring", T(2024, 3, 5)), (2, "spring", T(2024, 3, 31)), (3, "spring", T(2024, 4, 1)), (4, None, T(2024, 3, 5))]
    # User 1 has two subscriptions that are billed as one.
    subs = [(1, 1, "a", "p", 1.0, True, "s1"), (2, 1, "b", "p", 1.0, True, "s1"), (3, 3, "a", "p", 1.0, True, "s3")]
    charges = [
        ("c1", "s1", "usd", T(2024, 3, 6), 170.0, 20.0, "succeeded"),
        ("c2", "s1", "eur", T(2024, 3, 7), 9.0, 0.0, "succeeded"),
        ("c3", "s3", "usd", T(2024, 4, 7), 500.0, 0.0, "succeeded"),
    ]
    found = reports.campaign_cost_return(
        spark.createDataFrame(spend, "utm_campaign string, spend_month date, currency string, spend_cents long"),
        spark.createDataFrame(users, "user_id long, utm_campaign string, created_at timestamp"),
        spark.createDataFrame(subs, SUBS),
        spark.createDataFrame(charges, CHARGES),
    )
    columns = ("utm_campaign", "currency", "spend", "users_acquired", "customers_acquired", "acquisition_cost", "net_revenue", "return_pct")
    assert rows_of(found, *columns) == [
        ("idle", "usd", 5.0, 0, 0, None, 0.0, -100.0),
        ("spring", "eur", 0.0, 2, 1, 0.0, 9.0, None),
        ("spring", "usd", 100.0, 2, 1, 100.0, 150.0, 50.0),
    ]


def test_churn_signals(spark):
    subs = [(1, 1, "a", "p", 5.0, True, "s1"), (2, 2, "a", "p", 6.0, True, None), (3, 3, "a", "p", 7.0, False, "s3")]
    usage = [
        (1, "a", D(2024, 6, 30), 3),  # the build date itself is not over
        (1, "a", D(2024, 6, 29), 4),
        (1, "a", D(2024, 5, 31), 2),  # first of the last 30 days
        (1, "a", D(2024, 5, 30), 8),
        (1, "a", D(2024, 4, 30), 50),  # before both windows
        (1, "b", D(2024, 6, 1), 9),
    ]
    charges = [("c1", "s1", "usd", T(2024, 6, 1), 5.0, 0.0, "failed"), ("c2", "s1", "usd", T(2024, 5, 30), 5.0, 0.0, "failed")]
    found = reports.churn_signals(
        spark.createDataFrame(subs, SUBS),
        spark.createDataFrame(usage, "user_id long, product string, activity_date date, event_count long"),
        spark.createDataFrame(charges, CHARGES),
        D(2024, 6, 30),
    )
    columns = ("subscription_id", "events_recent", "events_earlier", "usage_change_pct", "active_days_recent", "last_used_date")
    assert rows_of(found, *columns, "failed_charges_recent") == [
        (1, 6, 8, -25.0, 2, D(2024, 6, 29), 1),
        (2, 0, 0, None, 0, None, 0),
    ]


def test_won_deals_vs_mrr(spark):
    accounts = [("a1", " Acme ", False), ("a2", "ACME", False), ("a3", "Birch", False), ("a4", "Cedar", False), ("a5", "Dune", True)]
    accounts += [("a6", "Elm", False)]
    deals = [("a1", True, 100.0), ("a2", True, None), ("a2", False, 50.0), ("a3", True, 10.0), ("a5", True, 10.0)]
    users = [(1, "acme"), (2, "Acme"), (3, "cedar "), (4, None)]
    subs = [(1, 1, "a", "p", 5.25, True, None), (2, 1, "b", "p", 1.0, False, None), (3, 3, "a", "p", 7.0, True, None)]
    found = reports.won_deals_vs_mrr(
        spark.createDataFrame(accounts, "id string, name string, is_deleted boolean"),
        spark.createDataFrame(deals, "account_id string, is_won boolean, amount double"),
        spark.createDataFrame(users, "user_id long, company_name string"),
        spark.createDataFrame(subs, SUBS),
    )
    assert rows_of(found, "company", "accounts", "won_deals", "won_amount", "users", "current_mrr", "finding") == [
        ("acme", 2, 2, 100.0, 2, 5.25, "won_and_paying"),
        ("birch", 1, 1, 10.0, 0, 0.0, "won_not_paying"),
        ("cedar", 1, 0, 0.0, 1, 7.0, "paying_not_won"),
        ("elm", 1, 0, 0.0, 0, 0.0, "neither"),
    ]


def test_expansion_by_plan(spark):
    def version(id_, day, plan, amount, status="active"):
        return {"id": id_, "user_id": id_, "product": "cloudsync", "plan_name": plan, "billing_period": "monthly",
                "amount_cents": amount, "discount_cents": 0, "status": status, "updated_at": f"2024-01-{day:02}T00:00:00",
                "extracted_at": T(2024, 1, day)}

    rows = [
        version(1, 1, "starter", 1000), version(1, 2, "pro", 2500), version(1, 3, "pro", 3000), version(1, 4, "starter", 1000),
        version(2, 1, "starter", 1000), version(2, 2, "pro", 800),  # a higher plan for less
        version(3, 1, "starter", 1000, "canceled"), version(3, 2, "pro", 2500),  # comes back
    ]
    found = history.expansion_by_plan(history.subscription_pricing_history(None, frame(spark, schemas.SUBSCRIPTION_EXTRACTS, rows)))
    columns = ("from_plan", "to_plan", "upgrades", "downgrades", "expansion_mrr", "contraction_mrr", "net_mrr_change")
    assert rows_of(found, *columns) == [("pro", "starter", 0, 1, 0.0, -20.0, -20.0), ("starter", "pro", 1, 1, 15.0, -2.0, 13.0)]
