"""Structured Streaming jobs over landed Parquet files.

Sources are file streams over a landing folder, read with the declared
schema; progress lives in a checkpoint folder, so a stopped job restarts
where it left off and every file is processed exactly once.

* ``ingest_usage_events`` and ``land_tracks`` append typed rows through the
  file sink, whose commit log makes each batch visible exactly once.
* ``engagement_daily`` and ``active_users_daily`` fold each batch of events to
  one row per day and whatever has to be told apart, and append it. Reading
  adds the folds up, so an event counts for its own day however late it lands,
  and the jobs keep no state that could grow. ``compact`` joins the folds
  written so far into one, to keep reads short.
* ``merge_history`` applies each batch of captured subscription rows to the
  stored type-2 history with ``scd2_merge``; replaying a batch changes
  nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions import utc_date
from tidemark.operators import history, staging
from tidemark.operators.product import count_active_users, count_engagement
from tidemark.plans.store import HistoryTable, _fs
from tidemark.sources.schemas import SUBSCRIPTION_EXTRACTS, TRACK_EVENTS, USAGE_EVENTS

C = F.col


#: Input tasks of a batch whose events of one day are written together.
GATHERED = 8


def _file_stream(spark: SparkSession, landing: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_usage_events(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append typed usage events to ``table``, one folder per UTC event day.

    Each batch brings a day's events together from ``GATHERED`` of its input tasks at a
    time. So a small batch writes one file per day, and the events of a busy day in a
    large batch are spread over as many tasks as their number needs.
    """
    events = staging.stg_usage_events(_file_stream(spark, landing, USAGE_EVENTS, max_files))
    typed = events.withColumn("event_date", utc_date(C("event_timestamp")))
    typed = typed.withColumn("_part", F.floor(F.spark_partition_id() / GATHERED))
    gathered = typed.repartition("event_date", "_part").drop("_part")
    writer = (
        gathered.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("event_date")
        .outputMode("append")
        .option("path", table)
    )
    return _run(writer, available_now)


def land_tracks(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append typed tracked events to ``table``; retried messages stay separate rows."""
    tracks = staging.stg_tracks(_file_stream(spark, landing, TRACK_EVENTS, max_files))
    writer = (
        tracks.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .option("path", table)
    )
    return _run(writer, available_now)


def _append_folds(fold: Callable[[DataFrame], DataFrame], table: str):
    # A batch replayed after a restart is written again as another attempt with the same rows; nothing is replaced.
    def write(batch: DataFrame, batch_id: int) -> None:
        fold(batch).write.mode("errorifexists").parquet(f"{table}/batch={batch_id:012d}/attempt={uuid.uuid4().hex[:12]}")

    return write


def _committed(spark: SparkSession, table: str, prefix: str) -> dict[int, str]:
    """A completely written attempt of every ``<prefix><number>`` folder; all attempts of one hold the same rows."""
    fs, p = _fs(spark, table)
    found = {}
    for status in fs.listStatus(p) if fs.exists(p) else []:
        name = status.getPath().getName()
        if name.startswith(prefix):
            for attempt in fs.listStatus(status.getPath()):
                if fs.exists(attempt.getPath().suffix("/_SUCCESS")):
                    found[int(name[len(prefix) :])] = attempt.getPath().toString()
    return found


def _read_folds(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The newest compacted fold and those of all later batches."""
    compacted, batches = _committed(spark, table, "compacted="), _committed(spark, table, "batch=")
    last = max(compacted, default=-1)
    folders = [compacted[last]] if compacted else []
    folders += [folder for n, folder in sorted(batches.items()) if n > last]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _compact(spark: SparkSession, table: str, schema: str, fold: Callable[[DataFrame], DataFrame]) -> None:
    last = max(_committed(spark, table, "batch="), default=-1)
    if last > max(_committed(spark, table, "compacted="), default=-1):
        folds = fold(_read_folds(spark, table, schema))
        folds.write.mode("errorifexists").parquet(f"{table}/compacted={last:012d}/attempt={uuid.uuid4().hex[:12]}")


ENGAGEMENT_FOLD = (
    "user_id long, product string, activity_date date, event_type string, session_id string,"
    " event_count long, total_duration_seconds long"
)
ACTIVE_USERS_FOLD = "activity_date date, product string, user_id long"


def _fold_engagement(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id", "product", "activity_date", "event_type", "session_id").agg(
        F.sum("event_count").alias("event_count"), F.sum("total_duration_seconds").alias("total_duration_seconds")
    )


def engagement_daily(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Fold arriving usage events by user, product, day, event type and session; see ``read_engagement``."""
    events = staging.stg_usage_events(_file_stream(spark, landing, USAGE_EVENTS, max_files)).select(
        "user_id",
        "product",
        utc_date(C("event_timestamp")).alias("activity_date"),
        "event_type",
        "session_id",
        F.lit(1).cast("long").alias("event_count"),
        F.coalesce(C("duration_seconds"), F.lit(0)).cast("long").alias("total_duration_seconds"),
    )
    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_append_folds(_fold_engagement, table))
    return _run(writer, available_now)


def read_engagement(spark: SparkSession, table: str) -> DataFrame:
    """Per user, product and day: events, distinct event types and sessions, and duration of all events so far."""
    return count_engagement(_read_folds(spark, table, ENGAGEMENT_FOLD))


def compact_engagement(spark: SparkSession, table: str) -> None:
    """Join the folds of all batches so far into one. A second call without new batches writes nothing."""
    _compact(spark, table, ENGAGEMENT_FOLD, _fold_engagement)


def active_users_daily(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Fold arriving usage events to the users of each UTC day and product; see ``read_active_users``."""
    events = staging.stg_usage_events(_file_stream(spark, landing, USAGE_EVENTS, max_files))
    activity = events.select(utc_date(C("event_timestamp")).alias("activity_date"), "product", "user_id")
    writer = activity.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_append_folds(DataFrame.distinct, table))
    return _run(writer, available_now)


def read_active_users(spark: SparkSession, table: str) -> DataFrame:
    """Distinct active users per day and product, and per day across products, of all events so far."""
    return count_active_users(_read_folds(spark, table, ACTIVE_USERS_FOLD))


def compact_active_users(spark: SparkSession, table: str) -> None:
    """Join the folds of all batches so far into one. A second call without new batches writes nothing."""
    _compact(spark, table, ACTIVE_USERS_FOLD, DataFrame.distinct)


def merge_history(
    spark: SparkSession,
    landing: str,
    table_root: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge each batch of captured subscription rows into the stored pricing history."""
    extracts = _file_stream(spark, landing, SUBSCRIPTION_EXTRACTS, max_files).select(
        "*", C("_metadata.file_path").alias("_source_file"), C("_metadata.row_index").alias("_source_row")
    )
    table = HistoryTable(spark, table_root, key="subscription_id")

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        table.merge(batch, "id", history.subscription_pricing_history)

    writer = extracts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _run(writer, available_now)
