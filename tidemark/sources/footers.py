"""What the footers of a table's Parquet files say, read by the executors.

Spark takes a table's schema from one of its files and fills columns that others lack
with NULL, so a drifted file would go unnoticed. Here every file's footer is read, in
parallel and without any data, and files are grouped by the types of the declared
columns; what comes back is one example file per group, however many files there are.

Footers also hold the largest value of each column, which is all that a freshness
check needs.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

C = F.col
#: Footers that one task reads.
FILES_PER_TASK = 200
MICROSECONDS = {"s": 1_000_000, "ms": 1_000, "us": 1}


def _open(uri: str) -> pq.ParquetFile | None:
    """The file's footer; None where only Spark can open the store."""
    try:
        store, path = fs.FileSystem.from_uri(uri)
        return pq.ParquetFile(store.open_input_file(path))
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError):
        return None


def _column_types(columns: Sequence[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            types = []
            for uri in batch.column(0).to_pylist():
                footer = _open(uri)
                if footer is None:
                    types.append(uri)  # a group of its own, so Spark looks at it
                    continue
                have = {f.name: str(f.type) for f in footer.schema_arrow}
                types.append("; ".join(f"{c} {have.get(c, 'is missing')}" for c in columns))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(types, pa.string())], ["file", "types"])

    return run


def _in_tasks(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema).repartition(-(-len(rows) // FILES_PER_TASK) or 1)


def examples(table: DataFrame, columns: Sequence[str]) -> list[str]:
    """One file for each way in which the files of ``table`` store ``columns``; none if it has a single file."""
    files = table.inputFiles()
    if len(files) < 2:
        return []
    typed = _in_tasks(table.sparkSession, [(f,) for f in files], "file string").mapInArrow(_column_types(columns), "file string, types string")
    return [r.file for r in typed.groupBy("types").agg(F.min("file").alias("file")).orderBy("file").collect()]


def _newest(uri: str, column: str) -> tuple[int | None, bool]:
    """Largest time of a column in microseconds, and whether the footer knows it for all rows."""
    footer = _open(uri)
    if footer is None:
        return None, False
    kind = footer.schema_arrow.field(column).type
    if not pa.types.is_timestamp(kind) or kind.unit not in MICROSECONDS:
        return None, False
    place = footer.schema_arrow.get_field_index(column)
    newest = []
    for group in range(footer.metadata.num_row_groups):
        part = footer.metadata.row_group(group).column(place)
        found = part.statistics
        if found is not None and found.has_min_max:
            newest.append(found.max_raw * MICROSECONDS[kind.unit])
        elif part.num_values and (found is None or found.null_count != part.num_values):
            return None, False
    return max(newest, default=None), True


def _newest_times(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_newest(uri, column) for uri, column in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
        newest, known = ([x[i] for x in found] for i in range(2))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(newest, pa.int64()), pa.array(known, pa.bool_())], ["name", "newest", "known"])


def newest_times(tables: Mapping[str, tuple[DataFrame, str]]) -> dict[str, DataFrame]:
    """Per table a row ``max_loaded_at`` with the largest time of its column.

    It comes from the footers where they have it, without reading data. Files whose
    writer kept no such statistic make Spark scan the table's column.
    """
    spark = next(iter(tables.values()))[0].sparkSession
    files = [(name, f, column) for name, (df, column) in tables.items() for f in df.inputFiles()]
    found = {}
    if files:
        times = _in_tasks(spark, files, "name string, file string, time_column string").mapInArrow(_newest_times, "name string, newest long, known boolean")
        per_table = times.groupBy("name").agg(F.max("newest").alias("newest"), F.bool_and("known").alias("known")).collect()
        found = {r["name"]: F.timestamp_micros(F.lit(r.newest).cast("long")) for r in per_table if r.known}
    return {
        name: spark.range(1).select(found[name].alias("max_loaded_at"))
        if name in found
        else df.agg(F.max(C(column)).cast("timestamp").alias("max_loaded_at"))
        for name, (df, column) in tables.items()
    }
