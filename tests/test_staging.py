"""Staging rules on small made-up rows, including NULLs and odd spellings."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import frame
from pyspark.sql import types as T

from tidemark.operators import staging
from tidemark.sources import SchemaDriftError, conform, schemas


def test_users_filters_and_normalises(spark):
    # Made-up accounts for the test.
    raw = frame(
        spark,
        schemas.USERS,
        [
            {"id": 1, "email": " Ada@Example.COM ", "first_name": " Ada ", "last_name": None, "account_status": "Active",
             "is_test_user": None, "is_internal_user": None, "created_at": "2024-01-04 00:00:00", "updated_at": "2024-01-05T00:00:00.250000"},
            {"id": 2, "email": "b@x", "first_name": "B", "last_name": "C", "account_status": "active", "is_test_user": True,
             "created_at": "2024-01-04T00:00:00", "updated_at": "2024-01-04T00:00:00"},
            {"id": 3, "email": "c@x", "first_name": "C", "last_name": "D", "account_status": "churned",
             "deleted_at": "2024-03-01T00:00:00", "created_at": "2024-01-04T00:00:00", "updated_at": "2024-01-04T00:00:00"},
            {"id": 4, "email": "d@x", "first_name": None, "last_name": "Ørn", "account_status": "active", "is_test_user": False,
             "is_internal_user": True, "created_at": "2024-01-04T00:00:00", "updated_at": "2024-01-04T00:00:00"},
        ],
    )
    rows = {r.user_id: r for r in staging.stg_users(raw).collect()}
    assert sorted(rows) == [1, 4]
    ada = rows[1]
    assert (ada.email, ada.first_name, ada.last_name, ada.full_name) == ("ada@example.com", "ada", None, "ada ")
    assert (ada.account_status, ada.is_active_user, ada.is_test_user, ada.is_internal_user) == ("active", False, False, False)
    assert ada.created_at == dt.datetime(2024, 1, 4) and ada.updated_at == dt.datetime(2024, 1, 5, 0, 0, 0, 250000)
    assert rows[4].full_name == " ørn" and rows[4].is_active_user is True and rows[4].is_internal_user is True


def test_subscriptions_amounts_and_flags(spark):
    raw = frame(
        spark,
        schemas.SUBSCRIPTIONS,
        [
            {"id": 10, "user_id": 1, "billing_period": "annual", "amount_cents": 54990, "discount_cents": 500, "status": "TRIAL",
             "created_at": "2024-01-01T00:00:00"},
            {"id": 11, "user_id": 1, "billing_period": "monthly", "amount_cents": 999, "discount_cents": 0, "status": "past_due",
             "created_at": "2024-01-01T00:00:00"},
            {"id": 12, "user_id": 1, "billing_period": "Annual", "amount_cents": 12000, "discount_cents": 0, "status": "canceled",
             "created_at": "2024-01-01T00:00:00"},
            {"id": 13, "user_id": 1, "billing_period": "monthly", "amount_cents": 100, "discount_cents": 0, "status": "active",
             "created_at": "2024-01-01T00:00:00", "deleted_at": "2024-02-01T00:00:00"},
        ],
    )
    rows = {r.subscription_id: r for r in staging.stg_subscriptions(raw).collect()}
    assert sorted(rows) == [10, 11, 12]
    assert (rows[10].subscription_amount, rows[10].discount_amount, rows[10].monthly_amount) == (549.9, 5.0, 45.83)
    assert (rows[10].subscription_status, rows[10].is_active, rows[10].is_trial) == ("trial", True, True)
    assert rows[11].monthly_amount == 9.99 and rows[11].is_active
    # Only the exact period 'annual' is spread over twelve months.
    assert rows[12].monthly_amount == 120.0 and rows[12].is_canceled and not rows[12].is_active


def test_billing_user_id_must_be_numeric(spark):
    raw = frame(spark, schemas.BILLING_CUSTOMERS, [{"id": "cus_1", "metadata_user_id": "12x", "created": 0}])
    with pytest.raises(Exception):
        staging.stg_billing_customers(raw).collect()
    ok = frame(spark, schemas.BILLING_CUSTOMERS, [{"id": "cus_1", "metadata_user_id": None, "created": 86400},
                                                  {"id": "cus_2", "metadata_user_id": "7", "created": 0}])
    rows = {r.customer_id: r for r in staging.stg_billing_customers(ok).collect()}
    assert rows["cus_1"].user_id is None and rows["cus_1"].created_at == dt.datetime(1970, 1, 2)
    assert rows["cus_2"].user_id == 7


def test_crm_accounts_drop_null_and_true_deleted_flags(spark):
    raw = frame(spark, schemas.CRM_ACCOUNTS, [
        {"id": "a", "is_deleted": False, "created_date": "2023-01-01T00:00:00"},
        {"id": "b", "is_deleted": None},
        {"id": "c", "is_deleted": True},
    ])
    assert [r.account_id for r in staging.stg_crm_accounts(raw).collect()] == ["a"]


def test_conform_reports_missing_and_mistyped_columns(spark):
    df = spark.createDataFrame([(1, "x")], "id string, extra string")
    with pytest.raises(SchemaDriftError) as err:
        declared = T.StructType([*schemas.UTM_CHANNELS.fields, T.StructField("id", T.LongType())])
        conform(df, declared, "t")
    assert "missing column utm_source" in str(err.value) and "column id is string" in str(err.value)


def test_seed_csv_reads_blank_keys_as_null(spark, tmp_path):
    from tidemark.sources import load_seed

    path = tmp_path / "utm_channels.csv"
    # A made-up lookup in the seed file format.
    path.write_text("utm_source,utm_medium,channel\ngoogle,cpc,paid_search\ndirect,,direct\n")
    rows = load_seed(spark, str(path), schemas.UTM_CHANNELS).collect()
    assert [tuple(r) for r in rows] == [("google", "cpc", "paid_search"), ("direct", None, "direct")]


def test_publish_namespaces_and_views(spark):
    from tidemark.plans.store import new_workspace, publish_table, publish_view, schema_name

    assert schema_name("marts", "prod", "analytics") == "analytics_marts"
    assert schema_name("marts", "dev", "analytics") == "marts"
    assert schema_name(None, "prod", "analytics") == "analytics"
    df = spark.createDataFrame([(1,)], "x long")
    root = new_workspace(spark, "publish")
    publish_table(df, root, "t", layer="marts", env="prod")
    stored = publish_table(df.union(df), root, "t", layer="marts", env="prod")
    assert stored.count() == 2
    publish_view(stored, "published_t")
    assert spark.sql("SELECT count(*) FROM published_t").first()[0] == 2
