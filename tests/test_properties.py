"""Properties of whole outputs on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.functions import cents
from tidemark.plans import jobs

C = F.col


def test_history_ranges_never_overlap_and_one_is_open(spark, data_dir):
    h = jobs.subscription_pricing_history(spark, f"{data_dir}/sf0.01")
    w = Window.partitionBy("subscription_id").orderBy("valid_from")
    checked = h.withColumn("next_from", F.lead("valid_from").over(w))
    assert checked.filter(C("valid_to").isNull() & C("next_from").isNotNull()).count() == 0
    assert checked.filter(C("valid_to").isNotNull() & (C("valid_to") != C("next_from"))).count() == 0
    assert checked.filter(C("valid_from") >= F.coalesce(C("valid_to"), F.lit("9999-01-01").cast("timestamp"))).count() == 0
    open_per_key = h.groupBy("subscription_id").agg(F.count_if(C("valid_to").isNull()).alias("n"))
    assert open_per_key.filter(C("n") != 1).count() == 0


def test_mrr_buckets_sum_to_net_and_running_total_adds_up(spark, data_dir):
    mrr = jobs._models(spark, f"{data_dir}/sf0.01").fct_mrr_daily
    parts = cents(C("new_mrr")) + cents(C("expansion_mrr")) + cents(C("contraction_mrr")) + cents(C("churned_mrr"))
    assert mrr.filter(parts != cents(C("net_mrr_change"))).count() == 0
    w = Window.partitionBy("product").orderBy("date_day")
    step = cents(C("cumulative_mrr")) - F.coalesce(F.lag(cents(C("cumulative_mrr"))).over(w), F.lit(0))
    assert mrr.withColumn("step", step).filter(C("step") != cents(C("net_mrr_change"))).count() == 0


def test_history_mrr_ends_at_the_paying_versions(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    last = jobs.mrr_history_daily(spark, root).filter(C("date_day") == F.lit("2025-12-31").cast("date"))
    open_versions = jobs.subscription_pricing_history(spark, root).filter(
        C("valid_to").isNull() & (F.to_date("valid_from") < F.lit("2026-01-01").cast("date"))
    )
    paying = open_versions.filter(C("subscription_status").isin("active", "trial", "past_due"))
    want = {r.product: r.c for r in paying.groupBy("product").agg(F.sum(cents(C("monthly_amount"))).alias("c")).collect()}
    got = {r.product: round(r.cumulative_mrr * 100) for r in last.collect()}
    assert {p: got.get(p, 0) for p in want} == want and all(v == 0 for p, v in got.items() if p not in want)
