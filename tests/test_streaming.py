"""Streaming jobs over files landed by the test, stopped and restarted midway."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from conftest import frame
from pyspark.sql import functions as F

from tidemark.operators import product, staging
from tidemark.plans.store import HistoryTable, new_workspace
from tidemark.sources import schemas
from tidemark.streaming import jobs


def _events(spark, n, offset):
    # Made-up events: late arrivals land in a later file than their day's other events.
    rows = []
    for i in range(n):
        rows.append({"id": offset + i, "user_id": 1 + i % 4, "event_type": ["a", "b", "c"][i % 3],
                     "product": ["p", "q"][i % 2], "event_timestamp": f"2024-01-{1 + (i % 5):02d}T0{i % 10}:00:00",
                     "session_id": f"s{i % 3}", "duration_seconds": None if i % 7 == 0 else i,
                     "loaded_at": None})
    return frame(spark, schemas.USAGE_EVENTS, rows).withColumn("loaded_at", F.current_timestamp())


def test_engagement_and_active_users_survive_restart(spark):
    work = new_workspace(spark, "test-stream")
    landing = f"{work}/landing"
    batches = [_events(spark, 30, 0), _events(spark, 25, 100), _events(spark, 30, 0)]  # the third re-delivers the first
    for i, b in enumerate(batches[:2]):
        b.coalesce(1).write.parquet(f"{landing}/f{i}")
    for job, out, ck in ((jobs.engagement_daily, f"{work}/eng", f"{work}/eng_ck"), (jobs.active_users_daily, f"{work}/dau", f"{work}/dau_ck")):
        job(spark, f"{landing}/*", out, ck, max_files=1).awaitTermination()
    batches[2].coalesce(1).write.parquet(f"{landing}/f2")
    for job, out, ck in ((jobs.engagement_daily, f"{work}/eng", f"{work}/eng_ck"), (jobs.active_users_daily, f"{work}/dau", f"{work}/dau_ck")):
        job(spark, f"{landing}/*", out, ck, max_files=1).awaitTermination()
        job(spark, f"{landing}/*", out, ck, max_files=1).awaitTermination()  # nothing new: no change

    # An attempt that was cut off is not read; one that was repeated counts once.
    first = next(Path(f"{work}/eng/batch=000000000000").iterdir())
    spark.read.parquet(str(first)).write.parquet(f"{first.parent}/attempt=again")
    (first.parent / "attempt=cut-off").mkdir()

    all_events = staging.stg_usage_events(batches[0].unionByName(batches[1]).unionByName(batches[2]))
    engagement = sorted(map(tuple, product.user_engagement_daily(all_events).collect()), key=str)
    active = sorted(map(tuple, product.daily_active_users(all_events).collect()), key=str)
    for _ in range(3):
        assert sorted(map(tuple, jobs.read_engagement(spark, f"{work}/eng").collect()), key=str) == engagement
        assert sorted(map(tuple, jobs.read_active_users(spark, f"{work}/dau").collect()), key=str) == active
        jobs.compact_engagement(spark, f"{work}/eng")
        jobs.compact_active_users(spark, f"{work}/dau")
    assert len(list(Path(f"{work}/eng").glob("compacted=*/*"))) == 1


def test_no_events_yet(spark):
    work = new_workspace(spark, "test-stream")
    assert jobs.read_engagement(spark, work).count() == jobs.read_active_users(spark, work).count() == 0


def test_ingest_writes_each_row_once_into_day_folders(spark):
    work = new_workspace(spark, "test-ingest")
    landing = f"{work}/landing"
    _events(spark, 20, 0).coalesce(1).write.parquet(f"{landing}/f0")
    jobs.ingest_usage_events(spark, f"{landing}/*", f"{work}/out", f"{work}/ck").awaitTermination()
    _events(spark, 20, 0).coalesce(1).write.parquet(f"{landing}/f1")
    jobs.ingest_usage_events(spark, f"{landing}/*", f"{work}/out", f"{work}/ck").awaitTermination()
    jobs.ingest_usage_events(spark, f"{landing}/*", f"{work}/out", f"{work}/ck").awaitTermination()
    out = spark.read.parquet(f"{work}/out")
    assert out.count() == 40
    assert out.filter(F.col("event_date") != F.to_date("event_timestamp")).count() == 0
    assert out.select("event_date").distinct().count() == 5


def test_history_breaks_ties_across_files_like_the_batch_job(spark):
    work = new_workspace(spark, "test-history-ties")
    at = dt.datetime(2024, 3, 1)
    row = {"id": 1, "user_id": 1, "product": "p", "plan_name": "starter", "billing_period": "monthly", "discount_cents": 0,
           "status": "active", "updated_at": "2024-02-01T00:00:00", "extracted_at": at}
    # Made-up extracts: two files capture the same subscription at the same instant with different amounts.
    for i, amount in enumerate((1000, 2000)):
        frame(spark, schemas.SUBSCRIPTION_EXTRACTS, [row | {"amount_cents": amount}]).coalesce(1).write.parquet(f"{work}/landing/f{i}")
    jobs.merge_history(spark, f"{work}/landing/*", f"{work}/stream", f"{work}/ck").awaitTermination()
    streamed = HistoryTable(spark, f"{work}/stream", "subscription_id").read().select("subscription_amount").collect()
    assert [r.subscription_amount for r in streamed] == [10.0]
