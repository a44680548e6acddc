"""The operators applied to whole tables of a source folder.

Each function takes the session and the folder that holds ``documents.parquet``
and its neighbours, and returns one row per document or page.
"""

from __future__ import annotations

import logging
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    centroids,
    curve_search,
    decontamination,
    language_model,
    lexical_search,
    license_scan,
    line_dedup,
    mixing,
    pseudonyms,
    quality_rules,
    simhash,
    substring_dedup,
    url_filter,
)

C = F.col
log = logging.getLogger(__name__)
KEY_SETTING = "spark.tidemark.pseudonym.key"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def pseudonym_key(spark: SparkSession) -> str:
    """The secret of the pseudonyms, from the session's ``spark.tidemark.pseudonym.key``.

    A session without one gets a random secret, which stays the same until it ends:
    values are linked across its tables, but not to those of other runs, and nobody can
    restore them later.
    """
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        log.warning("%s is not set: pseudonyms of this session use a random key", KEY_SETTING)
        key = secrets.token_hex(32)
        spark.conf.set(KEY_SETTING, key)
    return key


def word_count(text: str = "text"):
    """Number of runs of non-space characters in a text column."""
    trimmed = F.btrim(text, F.lit(quality_rules.SPACES))
    return F.when(trimmed != "", F.size(F.split(trimmed, r"[ \x09-\x0D]+"))).otherwise(0)


def quality(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    judged = quality_rules.ledger(_table(spark, root, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id",
        *[C(f"ledger.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (~quality_rules.passes("length-and-repetition")).alias("base_failed"),
        quality_rules.passes("all-rules").alias("kept"),
        C("ledger.failures"),
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, root, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items and words that every document contains in windows of ten words."""
    index = decontamination.build_index(_table(spark, root, "documents"))
    found = decontamination.search(index, _table(spark, root, "benchmark"), length=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(C("items").cast("array<string>")), ","), 256).alias("items_sha256"),
        (C("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def pseudonymised(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal values replaced."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, pseudonym_key(spark)).select(
        "doc_id", "text", F.aggregate(F.map_values("replaced"), F.lit(0), lambda a, n: a + n).alias("n_replaced"), "replaced"
    )


def mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mixture of all sources takes from every document."""
    # Cleaner documents are likelier to be drawn, but no document counts more than ten times another.
    return mixing.mix(quality_rules.ledger(_table(spark, root, "documents")), C("ledger.n_words"), quality_rules.weight())


def licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = license_scan.scan(_table(spark, root, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


#: Host, path and verdict of the listed addresses.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the address of every page is allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = _table(spark, root, "pages").select("page_id", "url")
    return url_filter.judge(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the rows of sentences that an earlier document, or itself, already has."""
    return line_dedup.remove_repeated_units(_table(spark, root, "documents"))


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes or more that a smaller id already has."""
    found = substring_dedup.remove_repeated_passages(_table(spark, root, "documents"), length=50)
    return found.select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["length"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        "kept_sha256",
    )


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; a seventh of the documents is kept out of training."""
    docs = _table(spark, root, "documents")
    return language_model.score(docs, F.crc32(F.encode(C("doc_id").cast("string"), "utf-8")) % 7 == 2)


def lexical_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match the words of every benchmark item best."""
    return lexical_search.rank(_table(spark, root, "documents"), _table(spark, root, "benchmark"), top=50)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return curve_search.search(_table(spark, root, "embeddings"), C("vec_id") % 20 == 0, k=20)


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's cluster among eight, with its distance."""
    return centroids.cluster(_table(spark, root, "embeddings"), clusters=8, rounds=10)
