"""Ranking all documents for every item of a query set by the words they share, with dense matrix products.

Only words of the items matter, so each document is reduced once to its counts of
those words. A tile of documents then becomes a dense matrix of word impacts, a tile
of items a dense matrix of word weights over a compact vocabulary of their own, and
one BLAS product gives all their scores.

Weights and impacts are integers. Vocabulary tiles are so narrow that no partial sum
can reach 2^53, so the products are exact in double precision in whatever order BLAS
adds them up, and equal scores are equal. Only the best documents per item leave a
task; at the last place, equal scores are told apart by document id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text import ALPHANUMERIC, word_slices
from tidemark.plans.store import new_workspace, write_table

C = F.col
#: Words of items, counted per item, that one pass over the documents answers for.
POSTINGS = 500_000
#: Items, documents and vocabulary words of a tile.
ITEMS, DOCUMENTS, WORDS = 256, 1024, 4096
#: An impact is below this number.
IMPACT = 10**6


class Items(NamedTuple):
    """Items of one pass: their distinct words, and for each item the numbers of its words."""

    ids: list[int | None]
    words: pa.Array
    item: np.ndarray  # of each posting, ascending
    word: np.ndarray


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, words, lengths in word_slices(batch.column(1), ALPHANUMERIC):
            owner = pa.array(np.repeat(np.arange(row, row + len(lengths)), lengths))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(owner), words.cast(pa.string())], ["item_id", "word"])


def _counts(words: pa.Array):
    """Length of every document, and how often each of ``words`` stands in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = np.zeros(len(batch), np.int64)
            pairs, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for row, found, lengths in word_slices(batch.column(1), ALPHANUMERIC):
                length[row : row + len(lengths)] += lengths
                number = np.asarray(pc.fill_null(pc.index_in(found, words), -1)).astype(np.int64)
                pair = np.repeat(np.arange(row, row + len(lengths)), lengths) * len(words) + number
                pair, n = np.unique(pair[number >= 0], return_counts=True)
                pairs.append(pair)
                counts.append(n)
            pair, at = np.unique(np.concatenate(pairs), return_inverse=True)  # pieces of a long text count together
            n = np.bincount(at, np.concatenate(counts), len(pair)).astype(np.int64)
            ends = np.searchsorted(pair, np.arange(len(batch) + 1) * len(words)).astype(np.int32)
            number = pa.array((pair % max(len(words), 1)).astype(np.int32))
            columns = [pa.ListArray.from_arrays(pa.array(ends), x) for x in (number, pa.array(n))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(length), *columns], ["doc_id", "length", "words", "counts"])

    return run


class Best:
    """The best documents of each item so far."""

    def __init__(self, items: int, top: int):
        self.top = top
        self.scores = [np.zeros(0, np.int64)] * items
        self.docs = [np.zeros(0, np.int64)] * items
        self.least = np.ones(items, np.int64)  # lower scores cannot enter

    def add(self, first: int, scores: np.ndarray, docs: np.ndarray) -> None:
        """Take in ``scores``, one row per document and one column per item from ``first`` on."""
        enters = scores >= self.least[first : first + scores.shape[1]]
        for i in np.flatnonzero(enters.any(axis=0)):
            own = enters[:, i]
            score = np.concatenate([self.scores[first + i], scores[own, i]])
            doc = np.concatenate([self.docs[first + i], docs[own]])
            order = np.lexsort((doc, -score))[: self.top]
            self.scores[first + i], self.docs[first + i] = score[order], doc[order]
            if len(order) == self.top:
                self.least[first + i] = score[order[-1]]


def _ranker(shared, weights: np.ndarray, total: int, length: int, top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        tiles = []
        for first in range(0, len(items.ids), ITEMS):
            lo, hi = np.searchsorted(items.item, [first, first + ITEMS])
            own, column = np.unique(items.word[lo:hi], return_inverse=True)
            tiles.append((first, min(ITEMS, len(items.ids) - first), own, column, items.item[lo:hi] - first))
        best = Best(len(items.ids), top)
        column_of = np.full(len(items.words), -1)
        for batch in batches:
            for at in range(0, len(batch), DOCUMENTS):
                part = batch.slice(at, DOCUMENTS)
                docs, sizes = part.column(0).to_numpy(), np.asarray(pc.list_value_length(part.column(2)))
                word = part.column(2).flatten().to_numpy().astype(np.int64)
                times = part.column(3).flatten().to_numpy()
                # Python integers, as length times documents can exceed 64 bits.
                usual = np.array([50 + 50 * n * total // length for n in part.column(1).to_pylist()], np.int64)
                row = np.repeat(np.arange(len(part)), sizes)
                impact = 10**9 * times // (1000 * times + 20 * usual[row])
                for first, count, own, column, item in tiles:
                    scores = np.zeros((len(part), count), np.int64)
                    for start in range(0, len(own), WORDS):
                        tile = own[start : start + WORDS]
                        column_of[tile] = np.arange(len(tile))
                        here = column_of[word]
                        in_docs = np.zeros((len(part), len(tile)))
                        in_docs[row[here >= 0], here[here >= 0]] = impact[here >= 0]
                        column_of[tile] = -1
                        inside = (column >= start) & (column < start + WORDS)
                        in_items = np.zeros((len(tile), count))
                        in_items[column[inside] - start, item[inside]] = weights[tile[column[inside] - start]]
                        scores += (in_docs @ in_items).astype(np.int64)
                    best.add(first, scores, docs)
        item = np.repeat(np.arange(len(items.ids)), [len(x) for x in best.docs])
        found = [np.concatenate([np.zeros(0, np.int64), *x]) for x in (best.docs, best.scores)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(items.ids, pa.int64()).take(pa.array(item)), *map(pa.array, found)], ["item_id", "doc_id", "score"]
        )

    return run


def _rank_block(docs: DataFrame, postings: pa.Table, top: int) -> DataFrame:
    """The best documents of each task for the items of ``postings``."""
    spark = docs.sparkSession
    words = pc.unique(postings["word"].cast(pa.large_string()))
    ids = sorted(set(postings["item_id"].to_pylist()), key=lambda i: (i is None, i))
    number = {i: n for n, i in enumerate(ids)}
    item = np.array([number[i] for i in postings["item_id"].to_pylist()], np.int64)
    word = np.asarray(pc.index_in(postings["word"].cast(pa.large_string()), words)).astype(np.int64)
    order = np.lexsort((word, item))
    shared = spark.sparkContext.broadcast(Items(ids, words, item[order], word[order]))

    schema = "doc_id long, length long, words array<int>, counts array<long>"
    counted = write_table(docs.mapInArrow(_counts(words), schema), new_workspace(spark, "item-word-counts"))
    total, length = counted.filter(C("length") > 0).agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.zeros(len(words))
    for found, holding in counted.select(F.explode("words").alias("word")).groupBy("word").count().collect():  # one row per item word
        weights[found] = math.floor(1000 * math.log((2 * total + 2) / (2 * holding + 1)))
    if WORDS * IMPACT * weights.max(initial=0) >= 2**53:
        raise ValueError("too many documents for exact scores in double precision: lower WORDS")
    some = counted.filter(F.size("words") > 0)
    return some.mapInArrow(_ranker(shared, weights, total, max(length, 1), top), "item_id long, doc_id long, score long")


def rank(
    docs: DataFrame, items: DataFrame, top: int = 50, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The ``top`` documents for every item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, above zero.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased. Equal scores are ranked by smaller document id, documents without an
    id last. Rows of items with the same id, or without any, make one item with all
    their words. Repeated documents are ranked each. Items without a word, or whose
    words no document has, have no row; empty tables give an empty result.
    """
    spark = docs.sparkSession
    source = docs.select(F.coalesce(C(doc_id).cast("long"), F.lit((1 << 63) - 1)).alias("doc_id"), C(text).alias("text"))
    asked = items.select(C(item_id).cast("long").alias("item_id"), C(item_text).alias("text"))
    postings = write_table(asked.mapInArrow(_item_words, "item_id long, word string").distinct(), new_workspace(spark, "item-words"))
    blocks = -(-postings.count() // POSTINGS) or 1
    block = F.pmod(F.xxhash64(F.coalesce("item_id", F.lit(-1))), F.lit(blocks))
    found = reduce(DataFrame.unionByName, [_rank_block(source, postings.filter(block == b).toArrow(), top) for b in range(blocks)])
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    found = found.withColumn("rank", place).filter(C("rank") <= top)
    return found.select("item_id", "rank", F.nullif("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"), "score")
