"""Schema-checked readers for the raw sources.

``read_source`` reads one table, compares the columns of all its files with the
declared schema and selects exactly the declared columns. Extra columns are
ignored; a declared column that any file lacks or stores with another type
raises ``SchemaDriftError`` before any data is read. Selecting the declared
columns only names them: Catalyst still prunes the Parquet scan to the
columns a query uses and pushes its filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources import footers
from tidemark.sources.schemas import SOURCES


class SchemaDriftError(ValueError):
    """A source file no longer matches its declared schema."""


def source_path(root: str, table: str) -> str:
    """Location of a raw table below a source folder: one Parquet file or folder per table."""
    return f"{root.rstrip('/')}/{table}.parquet"


def _compatible(actual: T.DataType, declared: T.DataType) -> bool:
    if actual == declared:
        return True
    # A column that holds only NULLs can be written without a real type.
    if isinstance(actual, T.NullType):
        return True
    # Timestamps written without a zone are still instants in UTC.
    if isinstance(declared, T.TimestampType) and isinstance(actual, T.TimestampNTZType):
        return True
    return False


def schema_problems(actual: T.StructType, declared: T.StructType) -> list[str]:
    """Human-readable list of declared columns that are missing or mistyped."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif not _compatible(have[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, declared {field.dataType.simpleString()}"
            )
    return problems


def conform(df: DataFrame, declared: T.StructType, name: str = "relation", keep: tuple[str, ...] = ()) -> DataFrame:
    """Check ``df`` against ``declared`` and select the declared columns, cast to their types, plus ``keep``."""
    problems = schema_problems(df.schema, declared)
    if problems:
        raise SchemaDriftError(f"{name}: " + "; ".join(problems))
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in declared.fields:
        c = F.col(field.name)
        if have[field.name] != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols, *keep)


def read_source(
    spark: SparkSession, root: str, table: str, schema: T.StructType | None = None, with_position: bool = False
) -> DataFrame:
    """Read a raw table with its declared schema (see module docstring).

    ``with_position`` adds ``_source_file`` and ``_source_row``: the file each
    row was read from and its position in that file, for jobs whose result
    depends on input order.
    """
    declared = schema if schema is not None else SOURCES[table][0]
    raw = spark.read.parquet(source_path(root, table))
    for file in footers.examples(raw, declared.names):
        stored = T.StructType([f for f in declared.fields if f"/{f.name}=" not in file])  # others are in the folders' names
        if problems := schema_problems(spark.read.parquet(file).schema, stored):
            raise SchemaDriftError(f"{table}, {file}: " + "; ".join(problems))
    if not with_position:
        return conform(raw, declared, table)
    positioned = raw.select(
        "*",
        F.col("_metadata.file_path").alias("_source_file"),
        F.col("_metadata.row_index").alias("_source_row"),
    )
    return conform(positioned, declared, table, keep=("_source_file", "_source_row"))


def load_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a small lookup kept as CSV with a header row, typed by ``schema``.

    Empty fields read as NULL, which the lookups use for "absent" keys.
    """
    return spark.read.csv(path, schema=schema, header=True, enforceSchema=False, mode="FAILFAST")


@dataclass
class Sources:
    """Lazy access to the raw tables under one source folder.

    Each table is listed and schema-checked once; later reads return the same
    DataFrame, so every use shares one scan node. No rows are cached: Catalyst
    still prunes each query's scan to the columns and row groups it needs.
    """

    spark: SparkSession
    root: str
    _frames: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_source(self.spark, self.root, name)
        return self._frames[name]

    def use(self, name: str, df: DataFrame) -> None:
        """Read table ``name`` from ``df`` instead of the source folder; it must have the declared columns."""
        self._frames[name] = conform(df, SOURCES[name][0], name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCES:
            return self.table(name)
        raise AttributeError(name)
