"""From raw documents to a training mixture: each stage works on what the one before it kept.

Stages pass on all columns of their input, whatever their names; only columns
called ``ledger``, ``replaced``, ``copies`` or ``taken`` may be overwritten.
An empty table gives an empty mixture. Documents without a text fail the
quality rules. Different texts with the same id, or without one, are different
documents; rows that repeat both id and text are one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, mixing, pseudonyms, quality_rules, queries, simhash
from tidemark.plans.store import new_workspace, write_table

C = F.col


def _columns(docs: DataFrame) -> list[Column]:
    """All columns, whatever characters their names have."""
    return [C(f"`{name.replace('`', '``')}`") for name in docs.columns]


def _identified(docs: DataFrame) -> DataFrame:
    """The texts, with an id that tells apart texts of the same document id; missing ids come last."""
    version = F.struct(C("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("version"))
    return docs.select(version.alias("doc_id"), "text")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose id, as ``_identified`` gives it, is not among ``dropped``."""
    gone = dropped.select(C("doc_id.doc_id").alias("_id"), C("doc_id.version").alias("_version")).distinct()
    same = C("doc_id").eqNullSafe(C("_id")) & (F.xxhash64("text") == C("_version"))
    return docs.join(gone, same, "left_anti")


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return quality_rules.ledger(docs).filter(quality_rules.passes("all-rules")).select(*_columns(docs))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each near-duplicate group."""
    found = simhash.near_duplicates(_identified(docs), shingle=4, distance=4)
    return _without(docs, found.filter(C("doc_id") != C("component_id"))).dropDuplicates(["doc_id", "text"])


def decontamination_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.search(decontamination.build_index(_identified(docs)), items, length=10)
    return _without(docs, found.filter(C("n_hit") > 0))


def pseudonym_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal values replaced."""
    return pseudonyms.pseudonymise(docs, queries.pseudonym_key(spark)).select(*_columns(docs))


def mixture_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mixture takes, with the number of whole ``copies`` and of words ``taken`` of each."""
    size = queries.word_count()
    mixed = mixing.mix(quality_rules.ledger(docs), C("ledger.n_words"), quality_rules.weight())
    mixed = mixed.filter(C("taken") > 0).groupBy("doc_id", "size").agg(F.max("copies").alias("copies"), F.max("taken").alias("taken"))
    packed = docs.select(F.struct(*_columns(docs.drop("copies", "taken"))).alias("doc"), size.alias("words"))
    same = C("doc.doc_id").eqNullSafe(C("doc_id")) & (C("words") == C("size"))
    return packed.join(mixed, same).select("doc.*", "copies", "taken")


STAGES = [
    ("quality rules", quality_stage),
    ("near duplicates", near_duplicate_stage),
    ("benchmark decontamination", decontamination_stage),
    ("pseudonyms", pseudonym_stage),
    ("source mixture", mixture_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), new_workspace(spark, name.replace(" ", "-")))
    return docs
