"""Data-quality checks: each returns its violations, and a suite grades them all.

All row-level checks of one relation (NULLs, accepted values, ranges, row
counts and business rules) and all its uniqueness checks are answered by one
grouped aggregation over that relation, so the suite scans each relation once;
a relationship check adds one anti-join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import timestamp_literal
from tidemark.sources.ddl import flat_schema

C = F.col


# ---------------------------------------------------------------- single checks


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row: ``key_value``, ``occurrences``."""
    return (
        df.filter(C(column).isNotNull())
        .groupBy(C(column).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(C("occurrences") > 1)
    )


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows with NULL in ``column``."""
    return df.filter(C(column).isNull())


def unaccepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Values outside ``values`` (exact, case-sensitive; NULL passes): ``bad_value``, ``rows``."""
    return (
        df.filter(C(column).isNotNull() & ~C(column).isin(*values))
        .groupBy(C(column).cast("string").alias("bad_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def orphans(child: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent ``field_name``."""
    keys = parent.select(C(field_name).alias("_parent_key")).filter(C("_parent_key").isNotNull()).distinct()
    return child.filter(C(column).isNotNull()).join(keys, C(column) == C("_parent_key"), "left_anti")


def repeated_grain(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Grain values (NULLs grouping together) held by more than one row."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows")).filter(C("rows") > 1)


def out_of_range(df: DataFrame, column: str, lo: float, hi: float) -> DataFrame:
    """Rows whose non-NULL ``column`` lies outside ``[lo, hi]``."""
    return df.filter(C(column).isNotNull() & ~C(column).between(lo, hi))


def negative_mrr_days(mrr: DataFrame) -> DataFrame:
    """Days on which a product's running MRR is below zero."""
    return mrr.filter(C("cumulative_mrr") < 0).select("mrr_daily_id", "date_day", "product", "cumulative_mrr")


def negative_revenue(revenue: DataFrame) -> DataFrame:
    """Succeeded revenue rows with negative net revenue."""
    return revenue.filter((C("status") == F.lit("succeeded")) & (C("net_revenue") < 0)).select(
        "revenue_id", "revenue_source", "net_revenue"
    )


def active_with_end(subs: DataFrame) -> DataFrame:
    """Subscriptions marked active that already have an end time."""
    return subs.filter((C("subscription_status") == F.lit("active")) & C("ended_at").isNotNull()).select(
        "subscription_id", "subscription_status", "ended_at"
    )


# ------------------------------------------------------------ reports by kind


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union frames with identical column order, pairwise as a balanced tree (shallow plans analyse fast)."""
    level = list(frames)
    while len(level) > 1:
        level = [level[i].union(level[i + 1]) if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
    return level[0]


def unique_report(targets: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """Repeated key values per (table, column): ``table_name, column_name, key_value, occurrences``."""
    return _union_all(
        [
            duplicate_values(df, column).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "key_value", "occurrences"
            )
            for table, column, df in targets
        ]
    )


def _status(failures: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))


def not_null_report(targets: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """NULL counts per declared column, one scan per relation."""
    frames = []
    for table, df, columns in targets:
        counts = df.agg(*[F.count_if(C(c).isNull()).alias(c) for c in columns])
        rows = counts.unpivot([], list(columns), "column_name", "null_rows")
        frames.append(
            rows.select(
                F.lit(table).alias("table_name"),
                "column_name",
                C("null_rows").cast("long").alias("null_rows"),
                _status(C("null_rows")).alias("status"),
            )
        )
    return _union_all(frames)


def accepted_values_report(targets: Sequence[tuple[str, DataFrame, str, Sequence[str]]]) -> DataFrame:
    """Offending values per (table, column): ``table_name, column_name, bad_value, rows``."""
    return _union_all(
        [
            unaccepted_values(df, column, values).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "bad_value", "rows"
            )
            for table, df, column, values in targets
        ]
    )


def grain_report(targets: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """Repeated grain values per relation: ``relation_name, repeated_keys, status``."""
    frames = []
    for name, df, columns in targets:
        n = repeated_grain(df, columns).agg(F.count(F.lit(1)).alias("repeated_keys"))
        frames.append(
            n.select(
                F.lit(name).alias("relation_name"),
                C("repeated_keys").cast("long").alias("repeated_keys"),
                _status(C("repeated_keys")).alias("status"),
            )
        )
    return _union_all(frames)


def row_count_report(targets: Sequence[tuple[str, DataFrame]], minimum: int = 100) -> DataFrame:
    """Row count per table, passing at ``minimum`` rows or more."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            C("row_count").cast("long").alias("row_count"),
            F.when(C("row_count") >= minimum, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
        )
        for name, df in targets
    ]
    return _union_all(frames)


def range_report(targets: Sequence[tuple[str, DataFrame, str, str, float, float]]) -> DataFrame:
    """Rows outside a range: ``table_name, row_id, value``."""
    return _union_all(
        [
            out_of_range(df, column, lo, hi).select(
                F.lit(name).alias("table_name"),
                C(id_column).cast("long").alias("row_id"),
                C(column).cast("double").alias("value"),
            )
            for name, df, id_column, column, lo, hi in targets
        ]
    )


@dataclass(frozen=True)
class FreshnessPolicy:
    """Warn and error limits, in hours, for the age of a table's newest load."""

    warn_hours: float
    error_hours: float


def source_freshness(
    targets: Sequence[tuple[str, DataFrame, str, FreshnessPolicy]], now: dt.datetime
) -> DataFrame:
    """Grade each table by the age of its newest load: ``pass``, ``warn`` or ``error``.

    An empty table has no newest load and grades ``error``.
    """
    newest = [(name, df.agg(F.max(C(column)).cast("timestamp").alias("max_loaded_at")), policy) for name, df, column, policy in targets]
    return grade_freshness(newest, now)


def grade_freshness(newest: Sequence[tuple[str, DataFrame, FreshnessPolicy]], now: dt.datetime) -> DataFrame:
    """Grade tables whose newest load is known, as one row with ``max_loaded_at``."""
    now_ts = timestamp_literal(now)
    age = (F.unix_micros(now_ts) - F.unix_micros(C("max_loaded_at"))).cast("double") / F.lit(3_600_000_000.0)
    frames = []
    for name, row, policy in newest:
        status = (
            F.when(C("age_hours").isNull() | (C("age_hours") > policy.error_hours), F.lit("error"))
            .when(C("age_hours") > policy.warn_hours, F.lit("warn"))
            .otherwise(F.lit("pass"))
        )
        aged = row.select(F.lit(name).alias("table_name"), "max_loaded_at", age.alias("age_hours"))
        frames.append(aged.withColumn("status", status))
    return _union_all(frames)


# ------------------------------------------------------------------ contracts


class ContractViolation(ValueError):
    """A relation does not match its declared output contract."""


MISMATCH_SCHEMA = flat_schema(
    "contract_name string, column_name string, problem string, expected_type string, actual_type string"
)


def contract_mismatches(schema: T.StructType, contract: T.StructType) -> list[tuple[str, str, str | None, str | None]]:
    """Columns missing, extra or of another type (nullability and order ignored)."""
    have = {f.name: f.dataType for f in schema.fields}
    want = {f.name: f.dataType for f in contract.fields}
    out: list[tuple[str, str, str | None, str | None]] = []
    for name, dtype in want.items():
        if name not in have:
            out.append((name, "missing", dtype.simpleString(), None))
        elif have[name] != dtype:
            out.append((name, "type", dtype.simpleString(), have[name].simpleString()))
    for name, dtype in have.items():
        if name not in want:
            out.append((name, "extra", None, dtype.simpleString()))
    return out


def enforce_contract(df: DataFrame, contract: T.StructType, name: str) -> DataFrame:
    """Refuse a relation that does not match its contract; return it in contract column order."""
    problems = contract_mismatches(df.schema, contract)
    if problems:
        detail = "; ".join(f"{c} {p}" for c, p, _, _ in problems)
        raise ContractViolation(f"{name}: {detail}")
    return df.select(*[f.name for f in contract.fields])


def contract_report(spark: SparkSession, targets: Sequence[tuple[str, DataFrame, T.StructType]]) -> DataFrame:
    """Every contract mismatch of the given relations, compared on their analysed schemas."""
    rows = [
        (name, column, problem, expected, actual)
        for name, df, contract in targets
        for column, problem, expected, actual in contract_mismatches(df.schema, contract)
    ]
    return spark.createDataFrame(rows, MISMATCH_SCHEMA)


# ---------------------------------------------------------------------- suite


@dataclass(frozen=True)
class Check:
    """One declared check of a relation.

    ``kind`` is ``unique``, ``not_null``, ``accepted_values``, ``relationship``,
    ``unique_combination``, ``between``, ``min_rows`` or ``rule``; ``rule``
    checks carry a SQL condition that is true on failing rows.
    """

    relation: str
    kind: str
    columns: tuple[str, ...] = ()
    values: tuple[str, ...] = ()
    parent: str | None = None
    parent_field: str | None = None
    lo: float | None = None
    hi: float | None = None
    name: str | None = None
    condition: str | None = None

    @property
    def check_name(self) -> str:
        return self.name or self.kind

    @property
    def column_label(self) -> str:
        return ",".join(self.columns)


def key(relation: str, column: str) -> list[Check]:
    """A key column: unique and not NULL."""
    return [Check(relation, "unique", (column,)), Check(relation, "not_null", (column,))]


REPORT_SCHEMA = flat_schema(
    "table_name string, check_name string, column_name string, failures long, status string"
)

ROW_LEVEL = ("not_null", "accepted_values", "between", "min_rows", "rule")


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(value) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _key_sql(check: Check) -> str:
    """The checked key of one row as bytes; NULL where a uniqueness check ignores the row."""
    if check.kind == "unique":
        return f"CAST(CAST({_ident(check.columns[0])} AS STRING) AS BINARY)"
    # Composite keys group NULLs together, so every row has a key. A digest of 16 bytes stands for it in the shuffle.
    parts = ", ".join(f"{_text(c)}, {_ident(c)}" for c in check.columns)
    return f"unhex(md5(to_json(named_struct({parts}))))"


def _failing_sql(check: Check) -> str:
    """SQL condition true on rows a row-level check counts as failures."""
    if check.kind == "not_null":
        return f"{_ident(check.columns[0])} IS NULL"
    if check.kind == "accepted_values":
        c = _ident(check.columns[0])
        return f"{c} IS NOT NULL AND {c} NOT IN ({', '.join(_text(v) for v in check.values)})"
    if check.kind == "between":
        c = _ident(check.columns[0])
        return f"{c} IS NOT NULL AND NOT ({c} BETWEEN {float(check.lo)!r} AND {float(check.hi)!r})"
    if check.kind == "min_rows":
        return "true"
    if check.kind == "rule":
        return f"coalesce(({check.condition}), false)"
    raise ValueError(check.kind)


def _relation_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Failures of all row-level and uniqueness checks of one relation, from one scan and one shuffle.

    Each row is fanned out to (check number, key): the checked key for a
    uniqueness check, a constant for a row-level check when the row fails it
    (or always, for a row count). Counts per (check, key) are combined
    map-side; then a uniqueness check fails once per key held by more than one
    row and a row-level check by the number of rows counted.
    """
    facets = []
    for i, c in enumerate(checks):
        key = _key_sql(c) if c.kind in ("unique", "unique_combination") else f"CASE WHEN {_failing_sql(c)} THEN X'' END"
        facets.append(f"named_struct('check_no', {i}, 'key', {key})")
    fanned = df.selectExpr(f"inline(array({', '.join(facets)}))").filter("key IS NOT NULL")
    per_key = fanned.groupBy("check_no", "key").agg(F.count(F.lit(1)).alias("rows"))
    sums = []
    for i, c in enumerate(checks):
        if c.kind in ("unique", "unique_combination"):
            sums.append(f"count_if(check_no = {i} AND rows > 1) AS c{i}")
        elif c.kind == "min_rows":
            sums.append(f"CASE WHEN coalesce(sum(CASE WHEN check_no = {i} THEN rows END), 0) >= {int(c.lo or 0)} THEN 0 ELSE 1 END AS c{i}")
        else:
            sums.append(f"coalesce(sum(CASE WHEN check_no = {i} THEN rows END), 0) AS c{i}")
    return _stack(per_key.agg(*[F.expr(e) for e in sums]), checks)


def _stack(counts: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """One report row per check from a one-row frame of failure counts ``c0, c1, ...``."""
    rows = ", ".join(
        f"named_struct('table_name', {_text(c.relation)}, 'check_name', {_text(c.check_name)}, "
        f"'column_name', {_text(c.column_label)}, 'failures', CAST(c{i} AS BIGINT))"
        for i, c in enumerate(checks)
    )
    return counts.selectExpr(f"inline(array({rows}))")


def run_checks(spark: SparkSession, checks: Sequence[Check], relations: Mapping[str, DataFrame]) -> DataFrame:
    """Grade every check: ``table_name, check_name, column_name, failures, status``.

    Checks over a relation that is not supplied are reported as ``skipped``.
    The report is one DataFrame, so identical upstream stages of different
    checks are planned once and their shuffles reused.
    """
    frames: list[DataFrame] = []
    skipped = []
    by_relation: dict[str, list[Check]] = {}
    for check in checks:
        needed = [check.relation] + ([check.parent] if check.parent else [])
        if any(r not in relations for r in needed):
            skipped.append((check.relation, check.check_name, check.column_label, None, "skipped"))
            continue
        by_relation.setdefault(check.relation, []).append(check)

    for relation, rel_checks in by_relation.items():
        df = relations[relation]
        scanned = [c for c in rel_checks if c.kind in (*ROW_LEVEL, "unique", "unique_combination")]
        if scanned:
            frames.append(_relation_failures(df, scanned))
        for check in rel_checks:
            if check.kind == "relationship":
                n = orphans(df, check.columns[0], relations[check.parent], check.parent_field).agg(
                    F.count(F.lit(1)).alias("c0")
                )
                frames.append(_stack(n, [check]))

    report = _union_all(frames).withColumn("status", _status(C("failures"))) if frames else None
    if skipped:
        extra = spark.createDataFrame(skipped, REPORT_SCHEMA)
        report = extra if report is None else report.unionByName(extra)
    return report if report is not None else spark.createDataFrame([], REPORT_SCHEMA)


def declared_checks() -> list[Check]:
    """The 108 declared checks over sources, staged relations and marts."""
    statuses = ("active", "inactive", "churned", "suspended")
    products = ("cloudsync", "teamchat", "datahub")
    charge_statuses = ("succeeded", "failed", "refunded", "pending")
    invoice_statuses = ("paid", "open", "void", "uncollectible")
    event_types = ("new", "upgrade", "downgrade", "cancel", "churn", "reactivate")
    engagement_grain = ("user_id", "product", "activity_date")
    campaign_grain = ("utm_campaign", "acquisition_channel", "utm_source", "utm_medium")
    checks: list[Check] = []
    # raw sources
    checks += key("users", "id") + key("users", "email")
    for table in (
        "subscriptions",
        "usage_events",
        "crm_accounts",
        "crm_opportunities",
        "track_events",
        "identify_calls",
        "billing_customers",
        "billing_charges",
        "billing_invoices",
    ):
        checks += key(table, "id")
    # staged relations
    checks += key("stg_users", "user_id") + [
        Check("stg_users", "not_null", ("email",)),
        Check("stg_users", "accepted_values", ("account_status",), statuses),
        Check("stg_users", "not_null", ("is_active_user",)),
    ]
    checks += key("stg_subscriptions", "subscription_id") + [
        Check("stg_subscriptions", "not_null", ("user_id",)),
        Check("stg_subscriptions", "relationship", ("user_id",), parent="stg_users", parent_field="user_id"),
        Check("stg_subscriptions", "accepted_values", ("product",), products),
        Check("stg_subscriptions", "not_null", ("monthly_amount",)),
    ]
    checks += key("stg_usage_events", "event_id") + [
        Check("stg_usage_events", "not_null", ("user_id",)),
        Check("stg_usage_events", "not_null", ("event_type",)),
    ]
    checks += key("stg_crm_accounts", "account_id") + [Check("stg_crm_accounts", "not_null", ("account_name",))]
    checks += key("stg_crm_opportunities", "opportunity_id") + [
        Check("stg_crm_opportunities", "not_null", ("account_id",)),
        Check(
            "stg_crm_opportunities",
            "relationship",
            ("account_id",),
            parent="stg_crm_accounts",
            parent_field="account_id",
        ),
    ]
    checks += key("stg_tracks", "track_id") + [Check("stg_tracks", "not_null", ("event_name",))]
    checks += key("stg_identifies", "identify_id")
    checks += key("stg_billing_customers", "customer_id") + [Check("stg_billing_customers", "not_null", ("email",))]
    checks += key("stg_charges", "charge_id") + [
        Check("stg_charges", "not_null", ("amount_dollars",)),
        Check("stg_charges", "accepted_values", ("charge_status",), charge_statuses),
    ]
    checks += key("stg_invoices", "invoice_id") + [
        Check("stg_invoices", "accepted_values", ("invoice_status",), invoice_statuses)
    ]
    # intermediate relations
    checks += key("subscription_events", "event_id")
    checks += [Check("daily_mrr_changes", "unique_combination", ("date_day", "product"))]
    checks += key("revenue_attribution", "subscription_id")
    checks += key("user_acquisition_channels", "user_id")
    checks += [Check("campaign_attribution", "unique_combination", campaign_grain)]
    checks += [Check("user_engagement_daily", "unique_combination", engagement_grain)]
    checks += [Check("user_feature_usage", "unique_combination", ("user_id", "product", "feature_name"))]
    checks += [Check("usage_cohorts", "unique_combination", ("signup_cohort", "activity_date"))]
    # marts
    checks += key("dim_customers", "customer_key") + key("dim_customers", "user_id") + [
        Check("dim_customers", "not_null", ("current_mrr",)),
        Check("dim_customers", "between", ("current_mrr",), lo=0, hi=100_000),
    ]
    checks += key("dim_subscriptions", "subscription_key") + key("dim_subscriptions", "subscription_id") + [
        Check("dim_subscriptions", "not_null", ("monthly_amount",)),
        Check("dim_subscriptions", "between", ("monthly_amount",), lo=0, hi=5_000),
    ]
    checks += key("fct_subscription_events", "event_id") + [
        Check("fct_subscription_events", "accepted_values", ("event_type",), event_types),
        Check("fct_subscription_events", "not_null", ("mrr_change",)),
    ]
    checks += key("fct_mrr_daily", "mrr_daily_id") + [Check("fct_mrr_daily", "min_rows", lo=100)]
    checks += key("fct_revenue", "revenue_id") + [
        Check("fct_revenue", "not_null", ("net_revenue",)),
        Check("fct_revenue", "min_rows", lo=100),
    ]
    checks += key("dim_campaigns", "campaign_id")
    checks += key("fct_customer_acquisition", "user_id")
    checks += [Check("rpt_marketing_roi", "unique_combination", campaign_grain)]
    checks += key("dim_users", "user_id")
    checks += key("fct_events", "event_id")
    checks += key("fct_user_engagement_daily", "engagement_id")
    checks += [Check("rpt_feature_adoption", "unique_combination", ("product", "feature_name"))]
    # business rules
    checks += [
        Check(
            "fct_mrr_daily",
            "rule",
            ("cumulative_mrr",),
            name="mrr_never_negative",
            condition="cumulative_mrr < 0",
        ),
        Check(
            "fct_revenue",
            "rule",
            ("net_revenue",),
            name="succeeded_revenue_non_negative",
            condition="status = 'succeeded' AND net_revenue < 0",
        ),
        Check(
            "stg_subscriptions",
            "rule",
            ("subscription_status", "ended_at"),
            name="active_subscription_not_ended",
            condition="subscription_status = 'active' AND ended_at IS NOT NULL",
        ),
    ]
    return checks


__all__ = [
    "Check",
    "ContractViolation",
    "FreshnessPolicy",
    "accepted_values_report",
    "active_with_end",
    "contract_mismatches",
    "contract_report",
    "declared_checks",
    "duplicate_values",
    "enforce_contract",
    "grain_report",
    "negative_mrr_days",
    "negative_revenue",
    "not_null_report",
    "null_rows",
    "orphans",
    "out_of_range",
    "range_report",
    "repeated_grain",
    "row_count_report",
    "run_checks",
    "source_freshness",
    "unaccepted_values",
    "unique_report",
]
