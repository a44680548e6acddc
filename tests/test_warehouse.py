"""A build published twice under the same names."""

from __future__ import annotations

from tidemark.plans import jobs
from tidemark.plans.build import Models
from tidemark.plans.store import VersionedTable, new_workspace
from tidemark.plans.warehouse import SEEDS, Warehouse
from tidemark.sources import read_source


def counts(warehouse):
    return {(r.namespace, r.relation_name, r.kind): r.row_count for r in warehouse.inventory().collect()}


def test_second_run_replaces_tables_and_merges_histories(spark, data_dir):
    root, folder = f"{data_dir}/sf0.001", new_workspace(spark, "warehouse-test")
    for name in SEEDS:
        spark.read.parquet(f"{root}/{name}.parquet").write.csv(f"{folder}/csv/{name}.csv", header=True)
    extracts = read_source(spark, root, "subscription_extracts", with_position=True)
    warehouse = Warehouse(spark, f"{folder}/out", env="prod")
    warehouse.publish(Models(spark, root), extracts.filter("extracted_at < '2025-07-01'"), f"{folder}/csv")
    first = counts(warehouse)
    warehouse.publish(Models(spark, root), extracts, f"{folder}/csv")
    second = counts(warehouse)
    history = ("analytics_snapshots", "subscription_pricing_history", "table")
    assert len(second) == 27 and {k: n for k, n in first.items() if k != history} == {k: n for k, n in second.items() if k != history}
    assert first[history] < second[history] == jobs.subscription_pricing_history(spark, root).count()
    assert len(VersionedTable(spark, f"{folder}/out/analytics_marts/fct_mrr_daily").versions()) == 2
    assert second["analytics_marts", "fct_mrr_daily", "table"] == jobs.mrr_daily_build(spark, root).count()
    engagement, stored = jobs.user_engagement_daily(spark, root), warehouse.read("marts", "fct_user_engagement_daily")
    assert sorted(map(tuple, stored.select(engagement.columns).collect())) == sorted(map(tuple, engagement.collect()))
    # A build that broke off after some tables changes nothing for readers, and old states can be listed.
    VersionedTable(spark, f"{folder}/out/analytics_marts/dim_users").write(spark.range(1))
    assert counts(warehouse) == second and warehouse.superseded() == []
    unused = warehouse.superseded(keep=1)
    assert len(unused) == 15 and all(path.endswith("v000001") for path in unused)
    # Lookups keep their values on the way through CSV, missing ones included.
    for name in SEEDS:
        stored, raw = warehouse.read("seeds", name), spark.read.parquet(f"{root}/{name}.parquet")
        assert stored.exceptAll(raw).count() == raw.exceptAll(stored).count() == 0
