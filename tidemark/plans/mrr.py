"""Daily MRR table runs: full build, incremental continuation, restatement, replay.

The stored table lies in one folder per month (``mrr_table``), and a run writes only
the months it has new or changed days of. An incremental run computes
movements only for days after the stored maximum (the event filter sits
below the aggregate, so older events are pruned before the shuffle) and
continues each product's running total from its stored closing balance, so
any chain of incremental runs equals one full build. A restatement replaces
days from a given day on, for late-loaded changes. Upserts are keyed on
``mrr_daily_id``; columns new in a batch are appended after the stored ones.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import cents
from tidemark.operators import finance
from tidemark.operators.quality import enforce_contract
from tidemark.plans.contracts import FCT_MRR_DAILY
from tidemark.plans.store import PartitionedTable, new_workspace, write_table

C = F.col


def mrr_table(spark: SparkSession, root: str) -> PartitionedTable:
    """The daily MRR table stored below ``root``, one folder per month."""
    return PartitionedTable(spark, root, by="month", of=F.trunc("date_day", "month"))


def upsert(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Replace stored rows by batch rows with the same key and add the rest.

    Columns only in the batch are appended after the stored columns (stored
    rows get NULL there); stored columns keep their types.
    """
    stored_types = {f.name: f.dataType for f in stored.schema.fields}
    batch = batch.select(
        *[C(c).cast(stored_types[c]).alias(c) if c in stored_types else C(c) for c in batch.columns]
    )
    columns = stored.columns + [c for c in batch.columns if c not in stored_types]
    kept = stored.join(batch.select(key), key, "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True).select(*columns)


def closing_balances(mrr: DataFrame, before: dt.date | None = None) -> DataFrame:
    """Each product's running MRR (as cents) on its last stored day, optionally before a day."""
    rows = mrr if before is None else mrr.filter(C("date_day") < F.lit(before))
    return rows.groupBy("product").agg(F.max_by(cents(C("cumulative_mrr")), C("date_day")).alias("opening_cents"))


def build_mrr_daily(
    events: DataFrame, subs: DataFrame, start_date: dt.date, as_of: dt.date, loaded_at: dt.datetime
) -> DataFrame:
    """The contracted daily MRR fact over the whole day grid."""
    changes = finance.daily_mrr_changes(events, subs, start_date, as_of)
    return enforce_contract(finance.mrr_daily(changes, loaded_at), FCT_MRR_DAILY, "fct_mrr_daily")


def _run(
    table: PartitionedTable,
    changes: Callable[[dt.date, dt.date], DataFrame],
    start_date: dt.date,
    as_of: dt.date,
    loaded_at: dt.datetime,
) -> DataFrame:
    """Add the days after the stored ones; ``changes`` gives the movements from one day until before another."""
    newest = max(table.parts(), default=None)
    if newest is None:
        return table.write(enforce_contract(finance.mrr_daily(changes(start_date, as_of), loaded_at), FCT_MRR_DAILY, "fct_mrr_daily"))
    last_day = table.read(lambda month: month == newest).agg(F.max("date_day")).first()[0]
    first_new = max(last_day + dt.timedelta(days=1), start_date)
    if first_new >= as_of:
        return table.read()
    added = finance.mrr_daily(changes(first_new, as_of), loaded_at, opening=closing_balances(table.read()))
    return _replace_from(table, first_new, enforce_contract(added, FCT_MRR_DAILY, "fct_mrr_daily"))


def _replace_from(table: PartitionedTable, first: dt.date, days: DataFrame) -> DataFrame:
    """Store ``days`` from ``first`` on; of ``first``'s month, the stored days before it stay."""
    begun = table.read(lambda month: month == first.replace(day=1).isoformat())
    if begun is not None:
        days = upsert(begun.filter(C("date_day") < F.lit(first)), days, "mrr_daily_id")
    return table.replace(days)


def run_incremental(
    table: PartitionedTable,
    events: DataFrame,
    subs: DataFrame,
    start_date: dt.date,
    as_of: dt.date,
    loaded_at: dt.datetime,
) -> DataFrame:
    """Add the days after the stored ones, continuing each product's running MRR.

    A missing or empty stored table counts as a first run. When no day is new
    the stored table is returned unchanged and nothing is written, so a
    replayed run changes nothing.
    """
    return _run(table, lambda first, until: finance.daily_mrr_changes(events, subs, first, until), start_date, as_of, loaded_at)


def run_restatement(
    table: PartitionedTable,
    events: DataFrame,
    subs: DataFrame,
    restate_from: dt.date,
    as_of: dt.date,
    loaded_at: dt.datetime,
) -> DataFrame:
    """Recompute stored days from ``restate_from`` on; earlier days stay as stored.

    Running MRR restarts from each product's stored balance on the day before
    ``restate_from``.
    """
    stored = table.read()
    if stored is None:
        raise ValueError("nothing stored to restate")
    changes = finance.daily_mrr_changes(events, subs, restate_from, as_of)
    redone = finance.mrr_daily(changes, loaded_at, opening=closing_balances(stored, before=restate_from))
    redone = enforce_contract(redone, FCT_MRR_DAILY, "fct_mrr_daily")
    if max(table.parts()) >= as_of.isoformat():  # months that a shorter table must not keep
        return table.write(upsert(stored.filter(C("date_day") < F.lit(restate_from)), redone, "mrr_daily_id"))
    return _replace_from(table, restate_from, redone)


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of every month from ``first``'s month through ``last``'s."""
    out, d = [], first.replace(day=1)
    while d <= last:
        out.append(d)
        d = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def run_monthly_replay(
    table: PartitionedTable,
    events: DataFrame,
    subs: DataFrame,
    start_date: dt.date,
    as_of: dt.date,
    run_hour: int = 6,
) -> DataFrame:
    """Rebuild by one incremental run per month, each closing on the next month's first day.

    Each run is stamped with its closing day at ``run_hour`` UTC. Movements are
    summed by day and product once and stored, so the runs read that small
    table and not all events again.
    """
    spark = events.sparkSession
    daily = write_table(finance.daily_mrr_changes(events, subs, start_date, as_of), new_workspace(spark, "mrr-movements"))

    def changes(first: dt.date, until: dt.date) -> DataFrame:
        return daily.filter((C("date_day") >= F.lit(first)) & (C("date_day") < F.lit(until)))

    result = None
    for month in month_starts(start_date, as_of - dt.timedelta(days=1)):
        close = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        close = min(close, as_of)
        stamp = dt.datetime(close.year, close.month, close.day, run_hour)
        result = _run(table, changes, start_date, close, stamp)
    return result if result is not None else table.read()
