"""The stages from raw documents to a training mixture, on small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

#: Two columns of the documents, and extra ones that carry names the stages use themselves.
SCHEMA = "doc_id long, text string, source string, id string, fp long, label string, doc string, size long, words int, component_id long, n_hit long"
PASSAGE = "the quick brown fox jumps over the lazy dog near the old river bank today"


def prose(seed: int, n: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: prose(i) for i in range(1, 21)}
    texts |= {30: texts[3], 31: texts[4], 40: prose(40) + " " + PASSAGE, 41: prose(41) + " Mail anna.b@example.com", 50: "too short", 51: None, 52: ""}
    rows = [(i, t, "web" if i % 3 else None, "x", 1, "l", "d", 2, 3, 4, 5) for i, t in texts.items()]
    # A row that comes twice and documents without an id.
    rows += [rows[0], (None, prose(60), "web", *rows[0][3:]), (None, None, None, *[None] * 8)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def ids(df):
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda i: (i is None, i or 0))


def test_each_stage_drops_what_it_should_and_nothing_else(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, clean = docs.columns, list(range(1, 21))
    left = {
        "quality rules": [1, *clean, 30, 31, 40, 41, None],
        "near duplicates": [*clean, 40, 41, None],
        "benchmark decontamination": [*clean, 41, None],
        "pseudonyms": [*clean, 41, None],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder)
        assert ids(docs) == left[name] and docs.columns == columns
        assert docs.schema == before.schema
    mail = docs.filter("doc_id = 41").first().text
    assert "@example.com" in mail and "anna.b@" not in mail
    mixed = corpus_pipeline.mixture_stage(spark, docs, folder)
    assert mixed.columns == [*columns, "copies", "taken"]
    taken = {r.doc_id: r.taken for r in mixed.collect()}
    assert set(taken) <= {*clean, 41, None} and abs(sum(taken.values()) - docs.count() * 120) < 130


def test_an_id_with_several_texts_loses_none_of_its_own(spark, folder):
    leak = prose(70) + " " + PASSAGE
    rows = [(1, prose(1)), (2, prose(1)), (2, prose(2)), (3, leak), (3, prose(3)), (None, prose(4)), (None, leak), (5, prose(4))]
    docs = spark.createDataFrame([(*r, "web", "a") for r in rows], "doc_id long, text string, source string, `a.b``c` string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns[-1] == "a.b`c"
    assert {(r.doc_id, r.text) for r in docs.collect()} == {(1, prose(1)), (2, prose(2)), (3, prose(3)), (5, prose(4))}
    assert corpus_pipeline.mixture_stage(spark, docs, folder).count() == 4


def test_whole_run(spark, folder):
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.count() == len(set(ids(mixed))) > 10
    assert ids(corpus_pipeline.run(spark, folder)) == ids(mixed)


def test_empty_table(spark, folder, tmp_path):
    for table in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
