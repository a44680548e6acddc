"""Versioned tables and history tables: only committed writes are visible."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tidemark.plans.store import HistoryTable, PartitionedTable, VersionedTable, new_workspace, write_table


def test_uncommitted_version_is_ignored(spark):
    root = new_workspace(spark, "store") + "/t"
    table = VersionedTable(spark, root)
    assert table.read() is None
    table.write(spark.createDataFrame([(1,)], "x long"))
    # A write that never committed: rows present, no _SUCCESS marker.
    spark.createDataFrame([(2,)], "x long").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{root}/v000002")
    assert [r.x for r in table.read().collect()] == [1]
    table.write(spark.createDataFrame([(3,)], "x long"))
    assert table.versions() == [1, 3] and [r.x for r in table.read().collect()] == [3]


SCHEMA = "k long, valid_from timestamp, valid_to timestamp"
T = [dt.datetime(2024, m, 1) for m in range(1, 13)]


def test_history_survives_failed_merges_retried_with_newer_rows(spark):
    root = new_workspace(spark, "history-store") + "/h"
    history = HistoryTable(spark, root, "k")
    history.write_merged(spark.createDataFrame([(1, T[0], None), (2, T[0], None)], SCHEMA))
    for n in range(1, 6):
        # A merge that wrote its rows but never committed; the next one closes the version at another time.
        lost = spark.createDataFrame([(1, T[n - 1], T[n + 5]), (1, T[n + 5], None)], SCHEMA)
        lost.withColumn("open", lost["valid_to"].isNull()).write.partitionBy("open").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(f"{root}/step={2 * n}")
        merged = [(1, T[n - 1], T[n]), (1, T[n], None), (2, T[0], None)]
        stored = history.write_merged(spark.createDataFrame(merged, SCHEMA))
        closed = [(1, T[i], T[i + 1]) for i in range(n)]
        assert sorted(map(tuple, stored.collect()), key=str) == sorted([*closed, (1, T[n], None), (2, T[0], None)], key=str)
        assert history.read_open().count() == 2


def test_history_without_rows(spark):
    history = HistoryTable(spark, new_workspace(spark, "history-store") + "/empty", "k")
    assert history.read() is None and history.read_open() is None
    assert history.write_merged(spark.createDataFrame([], SCHEMA)).count() == 0


def files(root):
    return {str(p): p.stat().st_mtime_ns for p in Path(root).rglob("*.parquet")}


def test_merge_touches_only_buckets_of_its_keys(spark):
    root = new_workspace(spark, "history-store") + "/buckets"
    history = HistoryTable(spark, root, "k", buckets=8)
    history.write_merged(spark.createDataFrame([(k, T[0], None) for k in range(100)], SCHEMA))
    before = files(root)
    seen = []

    def close(stored, batch):
        seen.append(stored.count())
        changed = stored.join(batch, "k")
        same = stored.join(batch, "k", "left_anti")
        return same.unionByName(changed.withColumn("valid_to", F.lit(T[1]))).unionByName(
            changed.withColumn("valid_from", F.lit(T[1])).withColumn("valid_to", F.lit(None).cast("timestamp"))
        )

    # The number of buckets stays as it was when the history began.
    merged = HistoryTable(spark, root, "k", buckets=3).merge(spark.createDataFrame([(7,), (7,)], "k long").distinct(), "k", close)
    assert 0 < seen[0] < 40
    added = files(root).keys() - before.keys()
    assert files(root).items() >= before.items()
    assert len({p.split("bucket=")[1].split("/")[0] for p in added}) == 2  # the key's bucket, and what was closed
    want = [(k, T[0], None) for k in range(100) if k != 7] + [(7, T[0], T[1]), (7, T[1], None)]
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(want, key=str)
    assert history.read_open().count() == 100
    with pytest.raises(ValueError, match="k is int"):
        history.merge(spark.createDataFrame([(7,)], "k int"), "k", close)


def test_partitioned_table_replaces_only_what_changed(spark):
    root = new_workspace(spark, "store") + "/months"
    table = PartitionedTable(spark, root, by="tens", of=F.floor(F.col("x") / 10))
    assert table.read() is None and table.parts() == {}
    table.write(spark.createDataFrame([(x, "a") for x in range(30)], "x long, y string"))
    before = files(root)
    # A write that never committed counts for nothing.
    lost = spark.createDataFrame([(5, "lost", 0)], "x long, y string, tens long")
    lost.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("tens").parquet(f"{root}/step=2")
    stored = table.replace(spark.createDataFrame([(15, "b", 1.5), (31, "b", None), (None, "b", None)], "x long, y string, z double"))
    assert stored.columns == ["x", "y", "z"] and files(root).items() >= before.items()
    rows = {r.x: (r.y, r.z) for r in stored.collect()}
    assert rows == {x: ("a", None) for x in [*range(10), *range(20, 30)]} | {15: ("b", 1.5), 31: ("b", None), None: ("b", None)}
    assert sorted(r.x for r in table.read(lambda tens: tens == "1").collect()) == [15]
    assert len(table.superseded()) == 2  # the first state of the tens, and the lost write
    assert table.write(spark.createDataFrame([(1, "c")], "x long, y string")).count() == 1
    assert table.write(stored.limit(0)).count() == 0 and table.read() is None


def test_table_by_day_reads_only_the_days_asked_for(spark):
    path = new_workspace(spark, "store") + "/days"
    days = spark.range(0, 20_000, 1, 8).withColumn("day", F.date_add(F.lit("2024-01-01").cast("date"), F.when(F.col("id") < 50, F.col("id") % 3).otherwise(5).cast("int")))
    one = write_table(days, path, by="day").filter("day = '2024-01-02'")
    assert one.count() == 17 and all("day=2024-01-02" in f for f in one.select(F.input_file_name()).distinct().toPandas().iloc[:, 0])
    assert "PartitionFilters: [isnotnull(day" in one._jdf.queryExecution().executedPlan().toString()
    empty = write_table(days.limit(0), path + "-empty", by="day")
    assert empty.count() == 0 and set(empty.columns) == {"id", "day"}
