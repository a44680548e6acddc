"""Every check kind is seen to pass and to fail; contracts refuse mismatched relations."""

from __future__ import annotations

import pytest
from tidemark.operators import quality
from tidemark.plans.contracts import FCT_USER_ENGAGEMENT_DAILY


def test_each_check_kind_passes_and_fails(spark):
    good = spark.createDataFrame([(1, "a", 5.0), (2, "b", 7.0)], "id long, s string, v double")
    bad = spark.createDataFrame([(1, "a", 5.0), (1, "zz", -1.0), (None, None, None)], "id long, s string, v double")
    parent = spark.createDataFrame([(1,), (2,)], "id long")
    checks = [
        quality.Check("t", "unique", ("id",)),
        quality.Check("t", "not_null", ("s",)),
        quality.Check("t", "accepted_values", ("s",), ("a", "b")),
        quality.Check("t", "relationship", ("id",), parent="p", parent_field="id"),
        quality.Check("t", "unique_combination", ("id", "s")),
        quality.Check("t", "between", ("v",), lo=0, hi=10),
        quality.Check("t", "min_rows", lo=3),
        quality.Check("t", "rule", ("v",), name="no_negative", condition="v < 0"),
        quality.Check("missing", "not_null", ("x",)),
    ]
    on_good = {(r.table_name, r.check_name): r.status for r in quality.run_checks(spark, checks, {"t": good, "p": parent}).collect()}
    assert on_good == {("t", "unique"): "pass", ("t", "not_null"): "pass", ("t", "accepted_values"): "pass",
                       ("t", "relationship"): "pass", ("t", "unique_combination"): "pass", ("t", "between"): "pass",
                       ("t", "min_rows"): "fail", ("t", "no_negative"): "pass", ("missing", "not_null"): "skipped"}
    rows = quality.run_checks(spark, checks, {"t": bad, "p": spark.createDataFrame([(2,)], "id long")}).collect()
    by = {(r.table_name, r.check_name): (r.failures, r.status) for r in rows}
    assert by[("t", "unique")] == (1, "fail")
    assert by[("t", "not_null")] == (1, "fail")
    assert by[("t", "accepted_values")] == (1, "fail")
    assert by[("t", "relationship")] == (2, "fail")
    assert by[("t", "unique_combination")] == (0, "pass")
    assert by[("t", "between")] == (1, "fail")
    assert by[("t", "min_rows")] == (0, "pass")
    assert by[("t", "no_negative")] == (1, "fail")
    assert by[("missing", "not_null")] == (None, "skipped")


def test_declared_suite_has_108_checks():
    assert len(quality.declared_checks()) == 108


def test_unique_report_and_accepted_values_rows(spark):
    df = spark.createDataFrame([("A@x",), ("a@x",), ("a@x",), (None,), (None,)], "email string")
    rows = quality.unique_report([("users", "email", df)]).collect()
    assert [(r.key_value, r.occurrences) for r in rows] == [("a@x", 2)]
    rows = quality.accepted_values_report([("t", df, "email", ("a@x",))]).collect()
    assert [(r.bad_value, r.rows) for r in rows] == [("A@x", 1)]


def test_freshness_grades(spark):
    import datetime as dt

    now = dt.datetime(2026, 1, 2)
    fresh = spark.createDataFrame([(dt.datetime(2026, 1, 1, 12),)], "loaded_at timestamp")
    stale = spark.createDataFrame([(dt.datetime(2025, 12, 31, 12),)], "loaded_at timestamp")
    empty = spark.createDataFrame([], "loaded_at timestamp")
    policy = quality.FreshnessPolicy(6, 24)
    rows = {r.table_name: (r.age_hours, r.status) for r in quality.source_freshness(
        [("f", fresh, "loaded_at", policy), ("s", stale, "loaded_at", policy), ("e", empty, "loaded_at", policy)], now).collect()}
    assert rows == {"f": (12.0, "warn"), "s": (36.0, "error"), "e": (None, "error")}


def test_contract_refuses_missing_extra_and_mistyped(spark):
    df = spark.createDataFrame([(1, "p", 2)], "user_id int, product string, surprise long")
    problems = {(c, p) for c, p, _, _ in quality.contract_mismatches(df.schema, FCT_USER_ENGAGEMENT_DAILY)}
    assert ("user_id", "type") in problems and ("surprise", "extra") in problems and ("engagement_id", "missing") in problems
    with pytest.raises(quality.ContractViolation):
        quality.enforce_contract(df, FCT_USER_ENGAGEMENT_DAILY, "fct_user_engagement_daily")
