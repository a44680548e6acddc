"""Type-2 history tables (slowly changing dimensions) and what they answer.

``scd2_merge`` applies a batch of captured rows to a stored history. Per key,
rows are applied in capture order; a row whose update time is strictly later
than the latest one applied closes the open version at that time and opens a
new one, even when no tracked value changed; an equal or earlier update time
changes nothing; a key missing from the batch stays open. Because the merge
only depends on the stored open versions and the batch, replaying a batch
changes nothing and any split of the input into batches gives the same
history.

The work is a shuffle of the batch by key plus a join with the stored open
versions; closed versions pass through untouched.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import (
    cents,
    cents_to_dollars,
    from_cents,
    month_diff,
    monthly_amount,
    parse_iso_timestamp,
    round_half_away,
    surrogate_key,
    timestamp_literal,
)
from tidemark.functions.time import _as_date

C = F.col


def scd2_merge(
    stored: DataFrame | None,
    batch: DataFrame,
    key: str,
    updated: str,
    order: Sequence[str],
    tracked: Sequence[str],
) -> DataFrame:
    """Merge ``batch`` into ``stored`` (or start a history when ``stored`` is None).

    ``batch`` holds ``key``, ``updated`` (a timestamp), the ``tracked`` columns
    and the ``order`` columns that give capture order. The result has
    ``key``, ``tracked``, ``updated``, ``valid_from``, ``valid_to`` (NULL while
    open) and ``version_id`` (the key of ``key`` and ``updated``).
    """
    value_cols = [key, *tracked, updated]
    out_cols = [*value_cols, "valid_from", "valid_to", "version_id"]

    rows = batch.filter(C(key).isNotNull() & C(updated).isNotNull()).select(*value_cols, *order)
    if stored is not None:
        open_versions = stored.filter(C("valid_to").isNull()).select(key, C(updated).alias("_stored_latest"))
        rows = rows.join(open_versions, key, "left")
    else:
        rows = rows.withColumn("_stored_latest", F.lit(None).cast(T.TimestampType()))

    capture = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    latest_before = F.greatest(F.max(C(updated)).over(capture), C("_stored_latest"))
    applied = rows.withColumn("_latest_before", latest_before).filter(
        C("_latest_before").isNull() | (C(updated) > C("_latest_before"))
    )
    chain = Window.partitionBy(key).orderBy(updated)
    new_versions = applied.select(
        *value_cols,
        C(updated).alias("valid_from"),
        F.lead(C(updated)).over(chain).alias("valid_to"),
    )
    new_versions = new_versions.withColumn("version_id", surrogate_key(new_versions, key, updated)).select(*out_cols)
    if stored is None:
        return new_versions

    first_new = new_versions.groupBy(key).agg(F.min("valid_from").alias("_closes_at"))
    closed = stored.filter(C("valid_to").isNotNull()).select(*out_cols)
    still_open = (
        stored.filter(C("valid_to").isNull())
        .join(first_new, key, "left")
        .withColumn("valid_to", C("_closes_at"))
        .select(*out_cols)
    )
    return closed.unionByName(still_open).unionByName(new_versions)


PRICING_TRACKED = (
    "user_id",
    "product",
    "plan_name",
    "billing_period",
    "subscription_amount",
    "monthly_amount",
    "subscription_status",
)


def stage_extracts(extracts: DataFrame) -> DataFrame:
    """Captured subscription rows staged like subscriptions, with capture order.

    Ties of ``extracted_at`` are broken by position in the input: the source
    file and row when the reader kept them (``read_source(...,
    with_position=True)``), else the row's position in its partition, taken
    right after the scan.
    """
    amount = cents_to_dollars(C("amount_cents"))
    if "_source_file" in extracts.columns:
        positioned = extracts.withColumn("capture_file", C("_source_file")).withColumn("capture_seq", C("_source_row"))
    else:
        positioned = extracts.withColumn("capture_file", F.lit("")).withColumn(
            "capture_seq", F.monotonically_increasing_id()
        )
    return positioned.select(
        C("id").alias("subscription_id"),
        "user_id",
        "product",
        "plan_name",
        "billing_period",
        amount.alias("subscription_amount"),
        monthly_amount(amount, C("billing_period")).alias("monthly_amount"),
        F.lower(C("status")).alias("subscription_status"),
        parse_iso_timestamp(C("updated_at")).alias("updated_at"),
        "extracted_at",
        "capture_file",
        "capture_seq",
    )


def subscription_pricing_history(stored: DataFrame | None, extracts: DataFrame) -> DataFrame:
    """Type-2 history of each subscription's plan, amounts and status."""
    staged = stage_extracts(extracts)
    return scd2_merge(
        stored, staged, "subscription_id", "updated_at", ("extracted_at", "capture_file", "capture_seq"), PRICING_TRACKED
    )


USER_PLAN_TRACKED = ("account_status", "account_tier", "is_active_user")


def user_plan_history(stored: DataFrame | None, users: DataFrame) -> DataFrame:
    """Type-2 history of each staged user's status, tier and active flag."""
    batch = users.select("user_id", *USER_PLAN_TRACKED, "updated_at", F.monotonically_increasing_id().alias("capture_seq"))
    return scd2_merge(stored, batch, "user_id", "updated_at", ("capture_seq",), USER_PLAN_TRACKED).select(
        "user_id", *USER_PLAN_TRACKED, "updated_at", "valid_from", "valid_to", "version_id"
    )


REACTIVATED_FROM = ("canceled", "expired")
ACTIVE_STATUSES = ("active", "trial", "past_due")


def _movements(history: DataFrame) -> DataFrame:
    """Consecutive versions of each subscription that differ by a movement, with its type and plans.

    A return from canceled or expired to active, trial or past-due is a
    reactivation; otherwise a higher monthly amount is an upgrade and a lower
    one a downgrade; other version changes give no row.
    """
    w = Window.partitionBy("subscription_id").orderBy("valid_from")
    paired = history.select(
        "subscription_id",
        "valid_from",
        "subscription_status",
        "monthly_amount",
        "product",
        "plan_name",
        F.lag("plan_name").over(w).alias("from_plan"),
        F.lag("subscription_status").over(w).alias("prev_status"),
        F.lag("monthly_amount").over(w).alias("prev_amount"),
        F.lag("valid_from").over(w).alias("prev_from"),
    ).filter(C("prev_from").isNotNull())
    change_c = cents(C("monthly_amount")) - cents(C("prev_amount"))
    kind = (
        F.when(
            C("prev_status").isin(*REACTIVATED_FROM) & C("subscription_status").isin(*ACTIVE_STATUSES),
            F.lit("reactivate"),
        )
        .when(change_c > 0, F.lit("upgrade"))
        .when(change_c < 0, F.lit("downgrade"))
    )
    return paired.withColumn("event_type", kind).withColumn("change_c", change_c).filter(C("event_type").isNotNull())


def subscription_movements(history: DataFrame) -> DataFrame:
    """Upgrade, downgrade and reactivation events from consecutive history versions."""
    return _movements(history).select(
        "subscription_id",
        "event_type",
        C("valid_from").alias("event_date"),
        C("prev_amount").alias("previous_mrr_amount"),
        C("monthly_amount").alias("mrr_amount"),
        from_cents(C("change_c")).alias("mrr_change"),
    )


def expansion_by_plan(history: DataFrame) -> DataFrame:
    """MRR gained by upgrades and lost by downgrades between each two plans of a product.

    The type follows the amount, not the plan's rank, so a pair can hold both.
    Reactivations and price changes within a plan do not count.
    """
    moved = _movements(history).filter(C("event_type").isin("upgrade", "downgrade") & (C("plan_name") != C("from_plan")))

    def total(kind: str):
        return from_cents(F.sum(F.when(C("event_type") == kind, C("change_c")).otherwise(0)))

    return moved.groupBy("product", "from_plan", C("plan_name").alias("to_plan")).agg(
        F.count_if(C("event_type") == "upgrade").alias("upgrades"),
        F.count_if(C("event_type") == "downgrade").alias("downgrades"),
        total("upgrade").alias("expansion_mrr"),
        total("downgrade").alias("contraction_mrr"),
        from_cents(F.sum("change_c")).alias("net_mrr_change"),
    )


def subscriptions_as_of(history: DataFrame, at) -> DataFrame:
    """Each subscription's plan, amount and status as they stood at instant ``at``."""
    t = timestamp_literal(at)
    return history.filter((C("valid_from") <= t) & (C("valid_to").isNull() | (C("valid_to") > t))).select(
        "subscription_id",
        "user_id",
        "product",
        "plan_name",
        "billing_period",
        "monthly_amount",
        "subscription_status",
    )


def mrr_ledger(history: DataFrame) -> DataFrame:
    """Signed MRR movements between consecutive versions of each subscription.

    A version contributes its monthly amount while its status is active, trial
    or past-due, and nothing otherwise. At each version start the change in
    contribution is a movement: ``new`` for a first paying version,
    ``reactivate`` when a subscription that contributed nothing pays again,
    ``churn`` when it stops paying, ``upgrade`` or ``downgrade`` for a higher or
    lower amount. A change of product is a churn from the old product and a
    new subscription of the new one. Output: ``subscription_id``, ``user_id``,
    ``event_date``, ``product``, ``event_type``, ``change_cents``.
    """
    w = Window.partitionBy("subscription_id").orderBy("event_date")
    paying = C("subscription_status").isin(*ACTIVE_STATUSES)
    versions = history.select(
        "subscription_id",
        "user_id",
        C("valid_from").alias("event_date"),
        "product",
        F.when(paying, cents(C("monthly_amount"))).otherwise(F.lit(0)).alias("contrib"),
    )
    paired = versions.select(
        "*",
        F.lag("contrib").over(w).alias("prev_contrib"),
        F.lag("product").over(w).alias("prev_product"),
    )
    same = C("prev_product").isNull() | (C("prev_product") == C("product"))
    delta = C("contrib") - F.coalesce(C("prev_contrib"), F.lit(0))
    kind = (
        F.when(C("prev_contrib").isNull(), F.lit("new"))
        .when((C("prev_contrib") == 0) & (C("contrib") > 0), F.lit("reactivate"))
        .when((C("prev_contrib") > 0) & (C("contrib") == 0), F.lit("churn"))
        .when(delta > 0, F.lit("upgrade"))
        .otherwise(F.lit("downgrade"))
    )

    def move(product, event_type, change, keep):
        return F.struct(
            product.alias("product"),
            event_type.alias("event_type"),
            change.alias("change_cents"),
            keep.alias("keep"),
        )

    moves = paired.select(
        "subscription_id",
        "user_id",
        "event_date",
        F.inline(
            F.array(
                move(C("product"), kind, delta, same),
                move(C("prev_product"), F.lit("churn"), -C("prev_contrib"), ~same),
                move(C("product"), F.lit("new"), C("contrib"), ~same),
            )
        ),
    )
    return moves.filter(C("keep") & (C("change_cents") != 0)).drop("keep")


def mrr_history_daily(ledger: DataFrame, start_date, as_of) -> DataFrame:
    """Daily MRR per product from the ledger, gap-free, with a true running total.

    Movements before ``start_date`` form each product's opening balance, so
    ``cumulative_mrr`` is the MRR of the subscriptions paying at the end of
    each day. ``new_mrr`` counts first paying versions and product switches,
    ``reactivation_mrr`` returns from a non-paying status.
    """
    s, e = _as_date(start_date), _as_date(as_of)
    day = F.to_date(C("event_date"))
    kind = C("event_type")

    def bucket(name: str):
        return F.sum(F.when(kind == F.lit(name), C("change_cents")).otherwise(F.lit(0)))

    opening = ledger.filter(day < F.lit(s)).groupBy("product").agg(F.sum("change_cents").alias("opening_cents"))
    per_day = (
        ledger.filter((day >= F.lit(s)) & (day < F.lit(e)))
        .groupBy(day.alias("date_day"), "product")
        .agg(
            bucket("new").alias("new_c"),
            bucket("reactivate").alias("reactivation_c"),
            bucket("upgrade").alias("expansion_c"),
            bucket("downgrade").alias("contraction_c"),
            bucket("churn").alias("churned_c"),
            F.sum("change_cents").alias("net_c"),
            F.count(F.lit(1)).alias("event_count"),
        )
    )
    products = ledger.select("product").distinct()
    if s >= e:
        grid = products.select(F.lit(s).alias("date_day"), "product").limit(0)
    else:
        grid = products.select(F.explode(F.sequence(F.lit(s), F.lit(e - dt.timedelta(days=1)))).alias("date_day"), "product")
    joined = grid.join(per_day, ["date_day", "product"], "left").join(opening, "product", "left")
    running = Window.partitionBy("product").orderBy("date_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    net = F.coalesce(C("net_c"), F.lit(0))
    return joined.select(
        "date_day",
        "product",
        *[
            from_cents(F.coalesce(C(f"{c}_c"), F.lit(0))).alias(f"{c}_mrr")
            for c in ("new", "reactivation", "expansion", "contraction", "churned")
        ],
        from_cents(net).alias("net_mrr_change"),
        F.coalesce(C("event_count"), F.lit(0)).cast("long").alias("event_count"),
        from_cents(F.coalesce(C("opening_cents"), F.lit(0)) + F.sum(net).over(running)).alias("cumulative_mrr"),
    )


def net_revenue_retention(ledger: DataFrame, as_of) -> DataFrame:
    """Per customer cohort and month: the cohort's MRR as a share of its starting MRR.

    A user's MRR at a month end is the sum of the contributions of the
    subscription versions open then (the ledger's running total per user).
    The cohort is the first month ending with MRR above zero; starting MRR is
    the cohort's MRR at that month end. Months run from the cohort month to
    the month before ``as_of``; users whose MRR fell to zero stay in their
    cohort with zero. The per-user month grid comes from ``sequence``, so a
    user contributes at most one row per month.
    """
    end = _as_date(as_of)
    last_month = (end.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    month = F.trunc(F.to_date(C("event_date")), "month")
    changes = (
        ledger.filter(C("user_id").isNotNull() & (F.to_date(C("event_date")) < F.lit(end)))
        .groupBy("user_id", month.alias("month"))
        .agg(F.sum("change_cents").alias("change_cents"))
    )
    first = changes.groupBy("user_id").agg(F.min("month").alias("first_month"))
    grid = first.filter(C("first_month") <= F.lit(last_month)).select(
        "user_id", F.explode(F.sequence(C("first_month"), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    running = Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balances = grid.join(changes, ["user_id", "month"], "left").withColumn(
        "mrr_cents", F.sum(F.coalesce(C("change_cents"), F.lit(0))).over(running)
    )
    cohorts = balances.filter(C("mrr_cents") > 0).groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    members = balances.join(cohorts, "user_id", "inner").filter(C("month") >= C("cohort_month"))
    per_cell = members.groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("cohort_users"), F.sum("mrr_cents").alias("mrr_c")
    )
    start = per_cell.filter(C("month") == C("cohort_month")).select("cohort_month", C("mrr_c").alias("start_c"))
    joined = per_cell.join(start, "cohort_month", "inner")
    return joined.select(
        "cohort_month",
        "month",
        month_diff(C("cohort_month"), C("month")).alias("months_since_start"),
        C("cohort_users").cast("long").alias("cohort_users"),
        from_cents(C("start_c")).alias("starting_mrr"),
        from_cents(C("mrr_c")).alias("mrr"),
        F.when(C("start_c") > 0, round_half_away(F.lit(100.0) * C("mrr_c") / C("start_c"), 2)).alias(
            "net_revenue_retention_pct"
        ),
    )


PAID_STATUSES = ("active", "past_due")
LOST_STATUSES = ("canceled", "expired")


def trial_conversion_funnel(history: DataFrame) -> DataFrame:
    """Per product and month of trial start: trials, conversions, losses, open trials, conversion rate.

    A subscription's trial starts at its first ``trial`` version. It converts
    at its first later version that is active or past-due, and is lost at its
    first later version that is canceled or expired, whichever comes first;
    otherwise it is still in trial. ``avg_days_to_convert`` is the mean number
    of days from trial start to conversion, to 1 place.
    """
    w = Window.partitionBy("subscription_id")
    with_start = history.withColumn(
        "trial_start", F.min(F.when(C("subscription_status") == F.lit("trial"), C("valid_from"))).over(w)
    ).filter(C("trial_start").isNotNull())
    later = C("valid_from") > C("trial_start")
    per_sub = with_start.groupBy("subscription_id").agg(
        F.min("trial_start").alias("trial_start"),
        F.min_by(C("product"), F.when(C("valid_from") == C("trial_start"), F.lit(0)).otherwise(F.lit(1))).alias("product"),
        F.min(F.when(later & C("subscription_status").isin(*PAID_STATUSES), C("valid_from"))).alias("paid_at"),
        F.min(F.when(later & C("subscription_status").isin(*LOST_STATUSES), C("valid_from"))).alias("lost_at"),
    )
    converted = C("paid_at").isNotNull() & (C("lost_at").isNull() | (C("paid_at") < C("lost_at")))
    lost = C("lost_at").isNotNull() & ~converted
    days = (F.unix_micros(C("paid_at")) - F.unix_micros(C("trial_start"))).cast("double") / F.lit(86_400_000_000.0)
    funnel = per_sub.groupBy("product", F.trunc(F.to_date(C("trial_start")), "month").alias("trial_month")).agg(
        F.count(F.lit(1)).alias("trials_started"),
        F.count_if(converted).alias("converted"),
        F.count_if(lost).alias("lost"),
        F.count_if(~converted & ~lost).alias("in_trial"),
        F.avg(F.when(converted, days)).alias("avg_days"),
    )
    return funnel.select(
        "product",
        "trial_month",
        C("trials_started").cast("long").alias("trials_started"),
        C("converted").cast("long").alias("converted"),
        C("lost").cast("long").alias("lost"),
        C("in_trial").cast("long").alias("in_trial"),
        round_half_away(F.lit(100.0) * C("converted") / C("trials_started"), 2).alias("conversion_rate_pct"),
        round_half_away(C("avg_days"), 1).alias("avg_days_to_convert"),
    )
