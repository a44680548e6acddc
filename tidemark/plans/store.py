"""Where jobs keep their tables: a shared workspace and versioned table folders.

Plain Parquet tables cannot be overwritten while they are read, and have no
``MERGE``. A ``VersionedTable`` therefore writes every new state of a table
to a fresh numbered folder (``v000001``, ``v000002``, ...) and readers take the
highest folder whose write committed (Spark's ``_SUCCESS`` marker). The
stored table stays readable until the new version is complete, a failed
write leaves no committed folder behind, and the previous version is kept.
A single writer per table is assumed.

Tables that grow by parts keep the parts apart. A ``PartitionedTable`` writes only
the days or months that changed, and a ``HistoryTable`` only the key buckets that
a merge touches. Each write is one Spark job with one commit marker, so it counts
as a whole or not at all; of each part the newest committed write is current.

The workspace is the cluster's shared checkpoint folder, read from the
session (``spark.checkpoint.dir``), so tables and checkpoints survive the loss
of any executor.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_PATTERN = re.compile(r"^v(\d{6})$")
STEP_PATTERN = re.compile(r"^step=(\d+)(-all)?$")


#: How the folder of missing values is named.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints; also sets it on the context.

    On a cluster the folder must be configured (``spark.checkpoint.dir``). A
    local-mode session without one gets a fresh folder for its run.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set: name a shared folder for checkpoints and tables")
        root = tempfile.mkdtemp(prefix="run-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tidemark/{purpose}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    """Hadoop file system and path object for ``path`` (any scheme the cluster supports)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


class VersionedTable:
    """A table stored as numbered, committed Parquet folders below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        fs, p = _fs(self.spark, self.root)
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            m = VERSION_PATTERN.match(name)
            if m and status.isDirectory() and fs.exists(status.getPath().suffix("/_SUCCESS")):
                out.append(int(m.group(1)))
        return sorted(out)

    def path(self, version: int) -> str:
        """Folder of a version."""
        return f"{self.root}/v{version:06d}"

    def current_path(self) -> str | None:
        v = self.versions()
        return self.path(v[-1]) if v else None

    def read(self, version: int | None = None) -> DataFrame | None:
        """The latest committed state or that of a ``version``; None when the table was never written."""
        path = self.current_path() if version is None else self.path(version)
        return self.spark.read.parquet(path) if path else None

    def next_path(self) -> str:
        """Folder for the next version, behind all versions ever started."""
        fs, p = _fs(self.spark, self.root)
        used = [int(m.group(1)) for s in (fs.listStatus(p) if fs.exists(p) else []) if (m := VERSION_PATTERN.match(s.getPath().getName()))]
        return self.path((max(used) if used else 0) + 1)

    def write(self, df: DataFrame, by: str | None = None) -> DataFrame:
        """Commit ``df`` as the next version and return it read back from storage."""
        return write_table(df, self.next_path(), by)


def write_table(df: DataFrame, path: str, by: str | None = None, row_group: int | None = None) -> DataFrame:
    """Write ``df`` to a new folder and return it read back (cuts the lineage).

    With ``by``, each value of that column gets a folder, so that readers of a few
    values skip all others. Spark balances the files by size: a large value's rows are
    written by several tasks, small ones share a task.

    Writers and readers hold up to a row group in memory, and writers look at its size only
    every hundred rows. Tables whose rows take megabytes set ``row_group``: a group then ends
    at the first row that brings it to so many bytes. Such a table has no dictionaries, which
    every group would build anew.
    """
    if by is None:
        sized = {"parquet.block.size": row_group, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}
        sized = {} if row_group is None else sized | {"parquet.enable.dictionary": False}
        df.write.mode("errorifexists").options(**sized).parquet(path)
    else:
        _write_parts(df, path, by)
        fs, p = _fs(df.sparkSession, path)
        if not any(s.isDirectory() for s in fs.listStatus(p)):
            df.limit(0).write.mode("append").parquet(path)  # an empty table still has columns
    return df.sparkSession.read.parquet(path)


def _write_parts(df: DataFrame, path: str, by: str) -> None:
    df.hint("rebalance", F.col(by)).write.mode("errorifexists").partitionBy(by).parquet(path)


def schema_name(layer: str | None, env: str | None, default: str) -> str:
    """Namespace of a published table: ``<default>_<layer>`` in prod, ``<layer>`` elsewhere, ``<default>`` without a layer."""
    if not layer:
        return default
    return f"{default}_{layer}" if env == "prod" else layer


def publish_table(
    df: DataFrame,
    root: str,
    name: str,
    layer: str | None = None,
    env: str | None = None,
    default: str = "analytics",
    by: str | None = None,
) -> DataFrame:
    """Replace table ``name`` in its namespace below ``root`` with ``df`` and return it as stored.

    The table is a ``VersionedTable``: the new content becomes visible only once
    it is completely written, and readers of the previous version are unaffected.
    """
    table = VersionedTable(df.sparkSession, f"{root.rstrip('/')}/{schema_name(layer, env, default)}/{name}")
    return table.write(df, by)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a relation to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


class Steps:
    """Committed writes below ``root``, each split into folders by the values of some columns.

    With ``until`` set to the number of a write, reads see the table as it was after it.
    """

    until: int | None = None

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _found(self, pattern: str) -> list[str]:
        """Paths below ``root`` that fit a pattern, relative to it."""
        fs, p = _fs(self.spark, f"{self.root}/{pattern}")
        depth = pattern.count("/") + 1
        return sorted("/".join(s.getPath().toString().split("/")[-depth:]) for s in fs.globStatus(p) or ())

    def _started(self) -> list[tuple[int, bool, str]]:
        """Number of every write ever started, whether it replaced the whole table, and its folder's name."""
        found = [(STEP_PATTERN.match(name), name) for name in self._found("step=*")]
        return sorted((int(m[1]), bool(m[2]), name) for m, name in found if m)

    def last(self) -> int:
        """Number of the newest committed write; 0 before the first."""
        return max((int(STEP_PATTERN.match(path.partition("/")[0])[1]) for path in self._found("step=*/_SUCCESS")), default=0)

    def _committed(self, folders: str) -> list[list[str]]:
        """Folders of the given pattern in each committed write that still matters, oldest write first."""
        done = {name.partition("/")[0] for name in self._found("step=*/_SUCCESS")}
        steps = [(whole, name) for n, whole, name in self._started() if name in done and (self.until is None or n <= self.until)]
        whole = [i for i, (all_of_it, _) in enumerate(steps) if all_of_it]
        kept: dict[str, list[str]] = {name: [] for _, name in steps[whole[-1] if whole else 0 :]}
        for path in self._found(f"step=*/{folders}"):
            if path.partition("/")[0] in kept:
                kept[path.partition("/")[0]].append(path)
        return list(kept.values())

    def _next(self, whole: bool = False) -> str:
        return f"step={max([n for n, _, _ in self._started()], default=0) + 1}{'-all' if whole else ''}"

    def _load(self, folders: list[str], schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read.option("basePath", self.root)
        return (reader.schema(schema) if schema else reader).parquet(*[f"{self.root}/{folder}" for folder in folders])


class PartitionedTable(Steps):
    """A table stored by the values of one column, of which a write replaces only those it brings.

    ``by`` is the column's name. It may be one of the table's own or, with ``of``, be
    derived from others; a derived column is not part of what ``read`` returns. Columns
    that only newer parts have read as NULL in older ones.
    """

    def __init__(self, spark: SparkSession, root: str, by: str, of: Column | None = None):
        super().__init__(spark, root)
        self.by, self.of = by, of
        self._written: dict[str, T.StructType] = {}  # columns of the writes of this object

    def parts(self) -> dict[str, str]:
        """Current folder of each value, by the value's text."""
        return {path.partition("=")[2].partition("=")[2]: path for folders in self._committed(f"{self.by}=*") for path in folders}

    def read(self, only: Callable[[str], bool] | None = None) -> DataFrame | None:
        """The table, or those parts whose value's text ``only`` holds for; None if nothing is stored there."""
        parts = self.parts()
        folders = [path for value, path in sorted(parts.items()) if only is None or only(value)]
        if not folders:
            return None
        named = [path for value, path in parts.items() if value != NO_VALUE] or folders
        newest = max(named, key=lambda path: int(STEP_PATTERN.match(path.partition("/")[0])[1]))
        schema = self._written.get(newest.partition("/")[0]) or self._load([newest]).drop("step").schema
        table = self._load(folders, schema).select(schema.names)
        return table.drop(self.by) if self.of is not None else table

    def _store(self, rows: DataFrame, whole: bool) -> DataFrame:
        keyed = rows if self.of is None else rows.withColumn(self.by, self.of)
        step = self._next(whole)
        _write_parts(keyed, f"{self.root}/{step}", self.by)
        self._written[step] = keyed.schema
        stored = self.read()
        return rows.limit(0) if stored is None else stored.select(rows.columns)

    def write(self, rows: DataFrame) -> DataFrame:
        """Replace the whole table and return it as stored."""
        return self._store(rows, whole=True)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the parts that ``rows`` has values of, leave all others, and return the whole table.

        Columns new in ``rows`` come after the stored ones; stored columns that it lacks are NULL in it.
        """
        stored = self.read()
        if stored is not None:
            rows = stored.limit(0).unionByName(rows, allowMissingColumns=True)
        return self._store(rows, whole=False)

    def superseded(self) -> list[str]:
        """Folders that no reader of the current table needs, for whoever cleans up the storage."""
        unused = set(self._found(f"step=*/{self.by}=*")) - set(self.parts().values())
        return sorted(f"{self.root}/{path}" for path in unused)


class HistoryTable(Steps):
    """A type-2 history whose open versions lie in buckets by key.

    A merge reads and rewrites only the buckets that its batch has keys of, and adds
    the versions that it closed; those never change. So it costs as much as the open
    versions near the batch, not the whole history. All of a merge becomes visible in
    one step or, if it failed, nothing, so it can be retried with any other batch.

    ``key`` is the history's key column. ``buckets`` counts when the history is
    started: choose it so that a bucket's open versions suit a task. It is kept in the
    folders' names, and later merges go by them.

    Layout below ``root``: ``step=<n>/open=true/bucket=<number>-of-<buckets>`` and
    ``step=<n>/open=false/bucket=closed``.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = 16):
        super().__init__(spark, root)
        self.key, self.buckets = key, buckets

    def _layout(self) -> tuple[dict[int, str], list[str], int]:
        """Current folder of each open bucket, all folders of closed versions, and the number of buckets."""
        current, closed, buckets = {}, [], self.buckets
        for path in (path for folders in self._committed("open=*/bucket=*") for path in folders):
            bucket = path.rpartition("=")[2]
            if bucket == "closed":
                closed.append(path)
            else:
                number, buckets = map(int, bucket.split("-of-"))
                current[number] = path
        return current, closed, buckets

    def read_open(self, only: set[int] | None = None) -> DataFrame | None:
        """The open versions, one row per key, of all buckets or ``only`` some; None if there are none."""
        folders = [path for number, path in sorted(self._layout()[0].items()) if only is None or number in only]
        return self._load(folders).drop("step", "open", "bucket") if folders else None

    def read(self) -> DataFrame | None:
        """The whole history: all closed versions and the open ones; None before the first merge."""
        current, closed, _ = self._layout()
        folders = closed + list(current.values())
        return self._load(folders).drop("step", "open", "bucket") if folders else None

    def merge(self, batch: DataFrame, batch_key: str, merged: Callable[[DataFrame | None, DataFrame], DataFrame]) -> DataFrame:
        """Store what ``merged(open versions, batch)`` gives, and return the whole history.

        ``merged`` gets the open versions of the buckets that ``batch_key`` leads to.
        """
        buckets = self._layout()[2]
        kind = dict(batch.dtypes)[batch_key]
        touched = batch.select(F.pmod(F.xxhash64(batch_key), F.lit(buckets)).cast("int").alias("bucket")).distinct().collect()
        stored = self.read_open({r.bucket for r in touched})
        if stored is not None and dict(stored.dtypes)[self.key] != kind:
            raise ValueError(f"{batch_key} is {kind}, the history's {self.key} is {dict(stored.dtypes)[self.key]}")
        return self.write_merged(merged(stored, batch))

    def write_merged(self, merged: DataFrame) -> DataFrame:
        """Store versions as they are after a merge, with all open ones of each bucket they touch; return the whole history."""
        buckets = self._layout()[2]
        number = F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")
        is_open = F.col("valid_to").isNull()
        bucket = F.when(is_open, F.concat(number.cast("string"), F.lit(f"-of-{buckets}"))).otherwise(F.lit("closed"))
        placed = merged.repartition(number).withColumn("open", is_open).withColumn("bucket", bucket)
        placed.write.mode("errorifexists").partitionBy("open", "bucket").parquet(f"{self.root}/{self._next()}")
        stored = self.read()
        return merged if stored is None else stored
