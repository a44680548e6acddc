"""Physical plans: filters reach the scan, scans read only needed columns, lookups broadcast, no Python."""

from __future__ import annotations

from tidemark.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_filter_and_pruning_reach_the_scan(spark, data_dir):
    df = jobs.stg_users(spark, f"{data_dir}/sf0.01").select("user_id", "email")
    plan = _plan(df)
    assert "PushedFilters: [IsNull(deleted_at)" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line][0]
    assert "properties" not in scan and "company_name" not in scan


def test_building_a_plan_starts_no_job(spark, data_dir):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("planning", "plans only")
    try:
        m = jobs._models(spark, f"{data_dir}/sf0.01")
        for df in (m.dim_subscriptions, m.rpt_marketing_roi, m.rpt_feature_adoption):
            _plan(df)
        started = tracker.getJobIdsForGroup("planning")
        scans = len(m.sources._frames)  # reading a table's schema is a job of its own
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(started) <= scans


def test_lookups_are_broadcast_and_no_python_runs(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    for df in (jobs.subscriptions_dim_build(spark, root), jobs._models(spark, root).dim_subscriptions,
               jobs.user_acquisition_channels(spark, root)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in _plan(jobs._models(spark, root).dim_subscriptions)


def test_mrr_window_is_partitioned_by_product(spark, data_dir):
    plan = _plan(jobs._models(spark, f"{data_dir}/sf0.01").fct_mrr_daily)
    assert "Window [" in plan and "[product" in plan.split("Window [")[1].split("\n")[0]


def test_results_do_not_depend_on_partition_count(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, jobs.campaign_attribution(spark, root).collect()), key=str)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(map(tuple, jobs.campaign_attribution(spark, root).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_engagement_is_counted_in_two_shuffles(spark, data_dir):
    plan = _plan(jobs._models(spark, f"{data_dir}/sf0.01").user_engagement_daily)
    assert plan.count("Exchange hashpartitioning") == 2 and "Expand" not in plan


def test_no_cartesian_products(spark, data_dir):
    m = jobs._models(spark, f"{data_dir}/sf0.01")
    for df in (m.daily_mrr_changes, m.fct_mrr_daily, m.usage_cohorts, m.churn_cohorts, m.ltv_features):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_no_window_runs_unpartitioned(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    m = jobs._models(spark, root)
    for df in (m.fct_mrr_daily, jobs.monthly_churn_rate(spark, root), jobs.subscription_movements(spark, root),
               jobs.net_revenue_retention(spark, root)):
        for line in _plan(df).splitlines():
            if "Window [" in line:
                # Window [functions], [partition keys], [order keys]
                parts = line.split("Window [", 1)[1].split("], [")
                assert len(parts) >= 2 and parts[1].strip() not in ("", "]"), line
