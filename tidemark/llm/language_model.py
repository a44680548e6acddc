"""Scoring texts with word counts and a neural language model learned from the corpus.

Word counts cover every training text. The most frequent words travel to the
tasks that score; the long tail, which grows with the corpus, is joined.

The neural part is a log-bilinear model of the next word given the one before.
Its vocabulary grows with the cube root of the corpus; every word in it has a
vector as predecessor and one as successor. All other words are predicted through
classes by their last two bytes, and within its class a word follows from the counts.

Training is noise-contrastive: the model learns to tell true successors from words
drawn by frequency. With all successor vectors held fixed, each predecessor's vector
is a small regression of its own on the successors it had in the corpus, and the other
way round. So Spark deals the words out, each task solves its words by a few Newton
steps, and the two sides take turns. The noise is not drawn but summed over the whole
vocabulary in dense matrix products, so results don't depend on a random draw.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import LOWER, word_slices
from tidemark.plans.store import new_workspace, write_table

C = F.col
#: Most frequent words whose counts travel to the scoring tasks.
FREQUENT = 100_000
#: Words with vectors of their own, times the cube root of the training tokens.
VOCABULARY = 20
#: Classes of all other words.
ENDINGS = 127
DIMENSIONS, NOISE, TURNS, STEPS = 16, 10, 2, 3
#: Tokens, drawn by frequency, that every word is taken to have had after it besides those counted.
PRIOR = 50
#: Weight of the squared vectors against the counts.
RIDGE = 5.0
#: Cells of the dense matrices that a task works on at once.
CELLS = 1 << 21
#: Bytes of text whose words a task holds at once, and pairs of successive words it counts before handing them on.
TEXT_AT_ONCE, PAIRS_AT_ONCE = 1 << 21, 1 << 21


def endings(words: pa.Array) -> np.ndarray:
    """Class of each word by its last two bytes."""
    words = words.cast(pa.large_string())
    if not len(words):
        return np.zeros(0, np.int64)
    ends = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2], np.uint8)
    last = data[ends[1:] - 1].astype(np.int64)
    before = np.where(np.diff(ends) > 1, data[np.maximum(ends[1:] - 2, 0)], 0)
    return (last * 31 + before) % ENDINGS


class Counts(NamedTuple):
    """What the tasks know of the training texts.

    Units are what the neural part predicts: the vocabulary, then the classes of
    all other words, then the end of a text, which also stands before its first word.
    """

    words: pa.Array  # the most frequent words, most frequent first
    counts: np.ndarray
    vocabulary: int
    ends: int
    class_total: np.ndarray  # tokens and distinct words of each class
    class_distinct: np.ndarray

    @property
    def units(self) -> int:
        return self.vocabulary + ENDINGS + 1

    def unit_counts(self) -> np.ndarray:
        return np.concatenate([self.counts[: self.vocabulary], self.class_total, [self.ends]]).astype(np.float64)

    def transitions(self, column: pa.Array) -> Iterator[tuple]:
        """Rows, words, places among the frequent words (or -1), units before and own units of all tokens, a part at a time.

        The last part has each text's end, without words and places.
        """
        before_end = np.full(len(column), self.units - 1)
        for row, words, lengths in word_slices(column, LOWER, TEXT_AT_ONCE):
            if not len(words):
                continue
            owner = np.repeat(np.arange(row, row + len(lengths)), lengths)
            place = np.asarray(pc.fill_null(pc.index_in(words, self.words), -1)).astype(np.int64)
            own = np.where((place >= 0) & (place < self.vocabulary), place, self.vocabulary + endings(words))
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            before = np.roll(own, 1)
            before[starts] = before_end[owner[starts]]  # the last word so far, if a long text comes in pieces
            stops = np.append(starts[1:], len(own)) - 1
            before_end[owner[stops]] = own[stops]
            yield owner, words, place, before, own
        yield np.arange(len(column)), None, None, before_end, np.full(len(column), self.units - 1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, words, _ in word_slices(batch.column(0), LOWER, 4 * TEXT_AT_ONCE):
            found = words.value_counts()
            yield pa.RecordBatch.from_arrays([found.field(0).cast(pa.string()), found.field(1)], ["word", "n"])


def _class_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, distinct = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for batch in batches:
        kind = endings(batch.column(0))
        total += np.bincount(kind, batch.column(1).to_numpy(), ENDINGS)
        distinct += np.bincount(kind, minlength=ENDINGS)
    values = [pa.array(np.arange(ENDINGS)), pa.array(total.astype(np.int64)), pa.array(distinct.astype(np.int64))]
    yield pa.RecordBatch.from_arrays(values, ["class", "total", "distinct"])


def _successors(shared: Broadcast):
    """How often each unit follows each other one in a task's texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        pairs, times = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def packed():
            before, after = np.divmod(pairs, counts.units)
            return pa.RecordBatch.from_arrays(
                [pa.array(before.astype(np.int32)), pa.array(after.astype(np.int32)), pa.array(times)], ["before", "after", "n"]
            )

        for batch in batches:
            for _, _, _, before, own in counts.transitions(batch.column(0)):
                new, n = np.unique(before * counts.units + own, return_counts=True)
                pairs, at = np.unique(np.concatenate([pairs, new]), return_inverse=True)
                times = np.bincount(at, np.concatenate([times, n]), len(pairs)).astype(np.int64)
                if len(pairs) > PAIRS_AT_ONCE:
                    yield packed()
                    pairs, times = pairs[:0], times[:0]
        yield packed()

    return run


class Side(NamedTuple):
    """What it takes to fit one side's vectors while the other side's stay.

    A row of the side meets all units of the other side: with its counted
    successions plus ``prior_row * prior_column`` as true ones, and with
    ``noise_row * noise_column`` as noise.
    """

    own: np.ndarray
    other: np.ndarray
    offset: np.ndarray
    prior_row: np.ndarray
    prior_column: np.ndarray
    noise_row: np.ndarray
    noise_column: np.ndarray

    def solve(self, units: np.ndarray, counted: np.ndarray) -> np.ndarray:
        """Vectors of ``units`` after a few Newton steps; ``counted`` has a row for each."""
        own, other = self.own[units], self.other
        true = counted + self.prior_row[units, None] * self.prior_column
        both = true + self.noise_row[units, None] * self.noise_column
        i, j = np.triu_indices(other.shape[1])
        products = other[:, i] * other[:, j]
        for _ in range(STEPS):
            odds = 1 / (1 + np.exp(-np.clip(own @ other.T + self.offset, -30, 30)))
            expected = both * odds
            slope = (true - expected) @ other - RIDGE * own
            bend = np.zeros((len(own), other.shape[1], other.shape[1]), np.float32)
            bend[:, i, j] = bend[:, j, i] = (expected * (1 - odds)) @ products
            bend += RIDGE * np.eye(other.shape[1], dtype=np.float32)
            step = np.linalg.solve(bend, slope[:, :, None])[:, :, 0]
            own = own + step * np.minimum(1, 2 / np.maximum(np.linalg.norm(step, axis=1, keepdims=True), 1e-9))
        return own


def _solver(shared: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        side = shared.value
        rows = max(1, CELLS // len(side.other))
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.slice(at, rows)
                units, met = part.column(0).to_numpy(), part.column(1)
                counted = np.zeros((len(part), len(side.other)), np.float32)
                row = np.repeat(np.arange(len(part)), np.asarray(pc.list_value_length(met)))
                pairs = met.flatten()
                counted[row, pairs.field(0).to_numpy()] = pairs.field(1).to_numpy()
                found = side.solve(units, counted)
                ends = pa.array(np.arange(len(part) + 1, dtype=np.int32) * found.shape[1])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(ends, pa.array(found.ravel()))], ["unit", "vector"])

    return run


class LogBilinear(NamedTuple):
    """Vectors of each unit before and after, and a bias with the log frequency in it."""

    before: np.ndarray
    after: np.ndarray
    bias: np.ndarray
    total: np.ndarray  # log of the sum that makes each unit's successors add up to one

    def sums(self, units: np.ndarray) -> np.ndarray:
        """What ``total`` has to be for each of ``units``."""
        out, rows = np.zeros(len(units)), max(1, CELLS // len(self.bias))
        for at in range(0, len(units), rows):
            scores = (self.before[units[at : at + rows]] @ self.after.T + self.bias).astype(np.float64)
            most = scores.max(axis=1)
            out[at : at + rows] = most + np.log(np.exp(scores - most[:, None]).sum(axis=1))
        return out

    def log10(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Log10 probability of each ``after`` behind its ``before``."""
        score = np.einsum("ij,ij->i", self.before[before], self.after[after]) + self.bias[after]
        return (score - self.total[before]) / np.log(10)


def _sums(shared: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = batch.column(0)
            yield pa.RecordBatch.from_arrays([units, pa.array(shared.value.sums(units.to_numpy()))], ["unit", "total"])

    return run


def train(spark: SparkSession, pairs: DataFrame, counted: np.ndarray) -> LogBilinear:
    """Fit the model to ``pairs`` (``before``, ``after``, ``n``) of units that occur ``counted`` times each."""
    size = len(counted)
    share = ((counted + 1) / (counted.sum() + size)).astype(np.float32)
    seen, one = (counted + PRIOR).astype(np.float32), np.ones(size, np.float32)

    def stored(own: str, other: str) -> DataFrame:
        met = F.collect_list(F.struct(C(other).alias("unit"), C("n").cast("float").alias("n")))
        return write_table(pairs.groupBy(C(own).alias("unit")).agg(met.alias("met")), new_workspace(spark, f"units-{own}"))

    def solved(rows: DataFrame, side: Side) -> np.ndarray:
        shared = spark.sparkContext.broadcast(side)
        found = rows.mapInArrow(_solver(shared), "unit int, vector array<float>").toArrow()  # one short vector per unit
        out = side.own.copy()
        if len(found):
            out[found["unit"].to_numpy()] = found["vector"].combine_chunks().flatten().to_numpy().reshape(len(found), -1)
        return out

    befores, afters = stored("before", "after"), stored("after", "before")
    before = np.zeros((size, DIMENSIONS), np.float32)
    after = np.random.default_rng(1).normal(0, 0.5, (size, DIMENSIONS)).astype(np.float32)
    bias, drawn = np.zeros(size, np.float32), np.float32(np.log(NOISE))
    for turn in range(TURNS):
        before = solved(befores, Side(before, after, bias - drawn, PRIOR * one, share, NOISE * seen, share))
        known = np.column_stack([after if turn else 0 * after, bias])
        fixed = np.column_stack([before, one])
        known = solved(afters, Side(known, fixed, -drawn, PRIOR * share, one, NOISE * share, seen))
        after, bias = known[:, :-1].copy(), known[:, -1].copy()
    model = LogBilinear(before, after, bias + np.log(share), np.zeros(size))
    shared = spark.sparkContext.broadcast(model)
    sums = spark.range(size).select(C("id").alias("unit")).mapInArrow(_sums(shared), "unit long, total double").toArrow()
    total = np.zeros(size)
    total[sums["unit"].to_numpy()] = sums["total"].to_numpy()
    return model._replace(total=total)


def _score(shared_counts: Broadcast, shared_model: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, model = shared_counts.value, shared_model.value
        seen = np.append(counts.counts, 0)
        inside = np.log10(counts.class_total + counts.class_distinct + 1.0)
        for batch in batches:
            size = len(batch)
            tokens, known, rare = (np.zeros(size, np.int64) for _ in range(3))
            base, score, rest = np.zeros(size), np.zeros(size), []
            for owner, words, place, before, own in counts.transitions(batch.column(2)):
                tokens += np.bincount(owner, minlength=size)
                score += np.bincount(owner, model.log10(before, own), size)
                if words is None:
                    base += np.log10(counts.ends + 1.0)
                    known += int(counts.ends > 0)
                    continue
                # Rare words get their count later; until then they count as never seen.
                count = np.log10(seen[place] + 1.0)
                base += np.bincount(owner, count, size)
                of_class = own >= counts.vocabulary
                score += np.bincount(owner[of_class], count[of_class] - inside[own[of_class] - counts.vocabulary], size)
                known += np.bincount(owner[place >= 0], minlength=size)
                rare += np.bincount(owner[place < 0], minlength=size)
                rest.append(words.filter(pa.array(place < 0)).cast(pa.string()))
            ends = pa.array(np.concatenate([[0], np.cumsum(rare)]).astype(np.int32))
            rest = pa.ListArray.from_arrays(ends, pa.concat_arrays(rest) if rest else pa.array([], pa.string()))
            columns = [*batch.columns[:2], *map(pa.array, (tokens, known, base, score)), rest]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "n_tokens", "n_known", "base", "model", "rare"])

    return run


def score(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every document under word counts and under the neural model.

    Both learn from the documents that are not ``held_out`` (NULL counts as
    false). Tokens are a text's words with A-Z lower-cased and one end. Columns:
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (add-one word counts) and
    ``score``. A NULL or empty text consists of its end only. Each input row is
    scored on its own, repeated rows and NULL ids included.
    """
    spark = docs.sparkSession
    source = docs.select(C(doc_id).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), C(text).alias("text"))
    training = source.filter(~C("held_out")).select("text")
    words = training.mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = write_table(words, new_workspace(spark, "word-counts"))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    ends = training.count()
    vocabulary = int(VOCABULARY * total ** (1 / 3))
    frequent = words.orderBy(F.desc("n"), "word").limit(max(FREQUENT, vocabulary)).toArrow()
    names, seen = frequent["word"].cast(pa.large_string()).combine_chunks(), frequent["n"].to_numpy()
    vocabulary = min(vocabulary, len(names))
    sizes = np.zeros((ENDINGS, 2), np.int64)
    counted = words.mapInArrow(_class_sizes, "class long, total long, distinct long")
    for kind, n, types in counted.groupBy("class").agg(F.sum("total"), F.sum("distinct")).collect():
        sizes[kind] = n, types
    own = endings(names[:vocabulary])  # words of the vocabulary belong to no class
    np.subtract.at(sizes, own, np.stack([seen[:vocabulary], np.ones(len(own), np.int64)], axis=1))
    counts = Counts(names, seen, vocabulary, ends, sizes[:, 0], sizes[:, 1])
    shared = spark.sparkContext.broadcast(counts)

    pairs = training.mapInArrow(_successors(shared), "before int, after int, n long").groupBy("before", "after").agg(F.sum("n").alias("n"))
    pairs = write_table(pairs, new_workspace(spark, "successive-units"))
    model = spark.sparkContext.broadcast(train(spark, pairs, counts.unit_counts()))

    kind = dict(source.dtypes)["doc_id"]
    schema = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base double, model double, rare array<string>"
    scored = source.mapInArrow(_score(shared, model), schema).withColumn("row", F.monotonically_increasing_id())
    scored = write_table(scored, new_workspace(spark, "partial-scores"))
    rare = scored.select("row", F.explode("rare").alias("word")).join(words, "word")
    rare = rare.groupBy("row").agg(F.sum(F.log10(C("n") + 1)).alias("more"), F.count(F.lit(1)).alias("seen"))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (C("n_known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(total + ends).cast("long").alias("train_tokens"),
        (C("base") + more - C("n_tokens") * float(np.log10(total + ends + distinct + (ends > 0) + 1))).alias("base_score"),
        (C("model") + more).alias("score"),
    )
