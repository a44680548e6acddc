"""Jobs over a source folder: contract check, schema-checked load, the check suite."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark.plans import jobs
from tidemark.plans.build import BuildParameters
from tidemark.plans.store import VersionedTable, new_workspace
from tidemark.sources import SchemaDriftError, read_source
from tidemark.sources.footers import newest_times
from tidemark.sources.schemas import SOURCES


def test_contract_check_lists_the_missing_columns(spark, data_dir):
    rows = sorted(tuple(r) for r in jobs.contract_check(spark, f"{data_dir}/sf0.01").collect())
    assert rows == [
        ("fct_mrr_daily", "cumulative_mrr", "missing", "double", None),
        ("fct_mrr_daily", "loaded_at", "missing", "timestamp", None),
        ("fct_mrr_daily", "mrr_daily_id", "missing", "string", None),
        ("fct_user_engagement_daily", "engagement_id", "missing", "string", None),
    ]


def test_source_load_counts_every_row(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    report = {r.table_name: r for r in jobs.source_load(spark, root).collect()}
    assert set(report) == set(SOURCES)
    for name, row in report.items():
        assert row.rows_read == pq.ParquetFile(f"{root}/{name}.parquet").metadata.num_rows
        assert (row.newest_load is None) == (SOURCES[name][1] is None)


def test_source_load_fails_on_schema_drift(spark, data_dir):
    root = new_workspace(spark, "drift")
    for name in SOURCES:
        df = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        if name == "users":
            # A made-up drifted copy: one declared column gone, another retyped.
            df = df.drop("account_tier").withColumn("id", F.col("id").cast("string"))
        df.write.parquet(f"{root}/{name}.parquet")
    with pytest.raises(SchemaDriftError) as err:
        jobs.source_load(spark, root)
    assert "missing column account_tier" in str(err.value) and "column id is string" in str(err.value)


def test_quality_suite_grades_all_declared_checks(spark, data_dir):
    rows = jobs.quality_suite(spark, f"{data_dir}/sf0.01").collect()
    assert len(rows) == 108
    statuses = {r.status for r in rows}
    assert statuses <= {"pass", "fail"}
    by = {(r.table_name, r.check_name, r.column_name): r.failures for r in rows}
    assert by[("stg_subscriptions", "relationship", "user_id")] == jobs.check_subscription_orphans(spark, f"{data_dir}/sf0.01").count()


def test_a_second_build_replaces_the_published_table(spark, data_dir):
    root, warehouse = f"{data_dir}/sf0.01", new_workspace(spark, "warehouse")
    first = jobs.mrr_daily_build(spark, root, BuildParameters(as_of=dt.date(2025, 1, 1)), warehouse).count()
    jobs.mrr_daily_build(spark, root, warehouse=warehouse)
    table = VersionedTable(spark, f"{warehouse}/marts/fct_mrr_daily")
    assert table.versions() == [1, 2]
    assert table.read().count() == jobs.mrr_daily_build(spark, root).count() > first
    jobs.customers_build(spark, root, warehouse)
    assert VersionedTable(spark, f"{warehouse}/marts/dim_customers").read().count() > 0


def test_every_file_of_a_table_is_checked(spark, data_dir):
    users = spark.read.parquet(f"{data_dir}/sf0.001/users.parquet")
    # Made-up drift: a later file lacks a column, has another type, or just has one more column.
    later = {
        "missing column email": users.drop("email"),
        "column id is int, declared bigint": users.withColumn("id", F.col("id").cast("int")),
        "": users.withColumn("more", F.lit(1)),
    }
    for problem, drifted in later.items():
        root = new_workspace(spark, "drift")
        users.repartition(3).write.parquet(f"{root}/users.parquet")
        assert read_source(spark, root, "users").count() == users.count()
        drifted.coalesce(1).write.mode("append").parquet(f"{root}/users.parquet")
        if problem:
            with pytest.raises(SchemaDriftError, match=problem):
                read_source(spark, root, "users")
        else:
            assert read_source(spark, root, "users").count() == 2 * users.count()


def test_column_that_names_the_folders(spark, data_dir):
    root = new_workspace(spark, "by-product")
    events = spark.read.parquet(f"{data_dir}/sf0.001/usage_events.parquet")
    events.write.partitionBy("product").parquet(f"{root}/usage_events.parquet")
    assert read_source(spark, root, "usage_events").filter("product = 'datahub'").count() == events.filter("product = 'datahub'").count() > 0


def test_time_text_that_staging_rejects_is_counted(spark, data_dir):
    root = new_workspace(spark, "bad-times")
    for name in SOURCES:
        df = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        if name == "usage_events":
            # Made-up times; the first two can be read.
            times = ["2024-01-01T00:00:00", "2024-01-01 00:00:00.123456", "2024", "T12:30", "2024-01-01T00:00:00.1234567", "2024-01-01T00:00:00Z", "2024-13-01T00:00:00", ""]
            df = df.limit(len(times)).coalesce(1).withColumn("n", F.monotonically_increasing_id().cast("int"))
            df = df.withColumn("event_timestamp", F.array(*map(F.lit, times))[F.col("n")]).drop("n")
        df.write.parquet(f"{root}/{name}.parquet")
    report = {r.table_name: r.bad_time_rows for r in jobs.source_load(spark, root).collect()}
    assert report.pop("usage_events") == 6 and not any(report.values())


def test_newest_load_from_footers_or_data(spark):
    times = [dt.datetime(2024, 1, 1, 12, 0, 0, 5), dt.datetime(1969, 7, 20), None]
    root = new_workspace(spark, "footers")
    rows = spark.createDataFrame([(t,) for t in times], "loaded_at timestamp").repartition(3)
    for kind in ("TIMESTAMP_MICROS", "TIMESTAMP_MILLIS", "INT96"):
        spark.conf.set("spark.sql.parquet.outputTimestampType", kind)
        rows.write.parquet(f"{root}/{kind}")
        rows.limit(0).write.parquet(f"{root}/{kind}-empty")
    spark.conf.unset("spark.sql.parquet.outputTimestampType")
    tables = {k: (spark.read.parquet(f"{root}/{k}"), "loaded_at") for e in ("", "-empty") for k in (f"TIMESTAMP_MICROS{e}", f"TIMESTAMP_MILLIS{e}", f"INT96{e}")}
    found = newest_times(tables)
    for name, (df, _) in tables.items():
        assert found[name].collect() == df.agg(F.max("loaded_at").alias("max_loaded_at")).collect()
        scans = "Scan parquet" in found[name]._jdf.queryExecution().executedPlan().toString()
        assert scans == name.startswith("INT96")
