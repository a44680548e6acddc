"""Benchmark decontamination with a positional inverted index of the training texts.

``build_index`` stores the postings of every word: per shard of documents, the
ascending positions at which each word stands. ``search`` looks up windows of
consecutive benchmark words: per shard it starts from the window's rarest word,
shifts each further word's postings by its offset in the window and keeps the
positions present in all. The index is written once and answers any number of
benchmarks; shards are searched independently, so no text or posting is ever
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import ALPHANUMERIC, flat_words
from tidemark.plans.store import new_workspace, write_table

C = F.col
#: Texts of about this many bytes share a shard; a longer text has one of its own.
SHARD_BYTES = 4 << 20
#: Bytes of postings that a task holds at once when it writes or reads the index, unless a single shard has more.
GROUP_BYTES = 8 << 20
#: Benchmark words that are searched for at once; more are searched in further passes over the index.
QUERY_WORDS = 2_000_000


def _shard(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    words, counts = flat_words(texts, ALPHANUMERIC)
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy()
    # One position stays free between documents, so no window can span two.
    places = np.arange(len(codes)) + np.repeat(np.arange(len(counts)), counts)
    order = np.argsort(codes, kind="stable")
    ends = np.cumsum(np.bincount(codes, minlength=len(coded.dictionary)))

    def one(values, kind: pa.DataType) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values).cast(kind))

    return pa.RecordBatch.from_arrays(
        [
            one(ids, ids.type),
            one(counts, pa.int64()),
            one(coded.dictionary, pa.string()),
            one(ends, pa.int32()),
            one(places[order], pa.int32()),
        ],
        ["doc_ids", "n_words", "words", "ends", "places"],
    )


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Postings of all words of ``docs``, stored, with one row per shard.

    ``doc_ids`` and ``n_words`` describe the shard's documents in order;
    ``places`` holds the positions of ``words[0]`` up to ``ends[0]``, then those
    of ``words[1]``, and so on. Words are runs of letters, digits and non-ASCII
    characters with A-Z lower-cased. NULL and empty texts have no words but
    keep their entry.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(1)), 0)).astype(np.int64)
            shard = np.cumsum(sizes) // SHARD_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1), len(batch)]
            for lo, hi in zip(cuts, cuts[1:], strict=False):
                if hi > lo:
                    yield _shard(batch.column(0).slice(lo, hi - lo), batch.column(1).slice(lo, hi - lo))

    source = docs.select(C(doc_id).alias("doc_id"), C(text).alias("text"))
    schema = f"doc_ids array<{dict(source.dtypes)['doc_id']}>, n_words array<long>, words array<string>, ends array<int>, places array<int>"
    return write_table(source.mapInArrow(run, schema), new_workspace(docs.sparkSession, "positional-index"), row_group=GROUP_BYTES)


class Windows:
    """The distinct windows of a set of benchmark items, as codes into their sorted words."""

    def __init__(self, items: list[tuple[object, str | None]], length: int):
        words, counts = flat_words(pa.array([t for _, t in items], pa.string()), ALPHANUMERIC)
        coded = words.dictionary_encode()
        self.words, codes = coded.dictionary, coded.indices.to_numpy()
        self.items: list[list[object]] = []
        at: dict[tuple[int, ...], int] = {}
        end = 0
        for (item, _), n in zip(items, counts, strict=True):
            start, end = end, end + int(n)
            for i in range(start, max(start + 1, end - length + 1) if n else start):
                window = tuple(codes[i : min(i + length, end)].tolist())
                if at.setdefault(window, len(at)) == len(self.items):
                    self.items.append([])
                if item is not None and item not in self.items[at[window]]:
                    self.items[at[window]].append(item)
        self.lengths = np.array([len(w) for w in at], np.int64)
        self.codes = np.full((len(at), length), -1)
        for i, w in enumerate(at):
            self.codes[i, : len(w)] = w


def _matches(lists: list[np.ndarray], slack: int) -> tuple[np.ndarray, bool]:
    """Starts of a phrase given its words' postings; whether all its words lie within ``slack`` words somewhere."""
    order = sorted(range(len(lists)), key=lambda i: len(lists[i]))
    anchor = lists[order[0]]
    starts, near = anchor - order[0], anchor
    for i in order[1:]:
        places = lists[i]
        if len(starts):
            hit = np.searchsorted(places, starts + i)
            starts = starts[places[np.minimum(hit, len(places) - 1)] == starts + i]
        if len(near):
            near = near[np.searchsorted(places, near - slack) < np.searchsorted(places, near + slack, "right")]
        if not len(near) and not len(starts):
            break
    return starts, len(near) > 0


def search(index: DataFrame, items: DataFrame, length: int = 10, slack: int = 15, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """One row per indexed document with what it shares with the benchmark ``items``.

    A window is ``length`` consecutive words of an item; an item with fewer
    words is one window, one without words none. Columns: ``doc_id``,
    ``n_words``, ``n_hit`` (words inside an exact occurrence), ``spans`` (first
    and last word of each run of those), ``items`` (ids with an exact
    occurrence) and ``near_items`` (ids with a window whose words all stand
    within ``slack`` words of its rarest one, in any order). An item that comes
    several times counts once. The words of an item without an id are hit like
    any other's, but it is in neither list. NULL texts match nothing.
    """
    spark = index.sparkSession
    kind = dict(index.dtypes)["doc_ids"][len("array<") : -1]
    named = items.select(C(item_id).alias("item_id"), C(text).alias("text"))
    total = named.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, -(-total // (5 * QUERY_WORDS)))
    id_kind = dict(named.dtypes)["item_id"]
    schema = (
        f"shard long, place int, doc_id {kind}, n_words long, spans array<struct<first:long,last:long>>,"
        f" items array<{id_kind}>, near_items array<{id_kind}>"
    )
    keyed = index.withColumn("shard", F.monotonically_increasing_id())
    found = None
    for k in range(passes):
        part = named.filter(F.pmod(F.xxhash64("item_id", F.when(C("item_id").isNull(), C("text"))), F.lit(passes)) == k)
        windows = spark.sparkContext.broadcast(Windows([tuple(r) for r in part.toLocalIterator()], length))
        hits = keyed.mapInArrow(_searcher(windows, slack, pa.int64() if id_kind == "bigint" else pa.string()), schema)
        found = hits if found is None else found.unionByName(hits)
    if passes > 1:
        found = found.groupBy("shard", "place", "doc_id", "n_words").agg(
            *[F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items", "near_items")]
        )
        merged = F.expr(
            "aggregate(array_sort(spans), cast(array() as array<struct<first:bigint,last:bigint>>), (a, s) -> CASE"
            " WHEN size(a) > 0 AND s.first <= element_at(a, -1).last + 1 THEN concat(slice(a, 1, size(a) - 1),"
            " array(named_struct('first', element_at(a, -1).first, 'last', greatest(element_at(a, -1).last, s.last))))"
            " ELSE concat(a, array(s)) END)"
        )
        found = found.withColumn("spans", merged)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), "spans", "items", "near_items")


def _searcher(shared, slack: int, id_type: pa.DataType):
    span = pa.struct([("first", pa.int64()), ("last", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows: Windows = shared.value
        for batch in batches:
            for row in range(len(batch)):
                ids, counts, words, ends, places = (batch.column(i)[row].values for i in range(5))
                counts, ends, places = counts.to_numpy(), ends.to_numpy(), places.to_numpy()
                ends = np.concatenate([[0], ends])
                # Position in this shard's word list of each benchmark word; the last entry stands for padding.
                code = np.append(np.asarray(pc.fill_null(pc.index_in(windows.words, words), -1)), 0)
                present = np.flatnonzero((code[windows.codes] >= 0).all(axis=1))
                first = np.concatenate([[0], np.cumsum(counts + 1)])
                exact, near = [set() for _ in ids], [set() for _ in ids]
                covered = np.zeros(int(first[-1]) + 1, np.int64)
                for w in present:
                    size = windows.lengths[w]
                    lists = [places[ends[c] : ends[c + 1]] for c in code[windows.codes[w, :size]]]
                    starts, close = _matches(lists, slack)
                    np.add.at(covered, starts, 1)
                    np.add.at(covered, starts + size, -1)
                    for d in np.unique(np.searchsorted(first, starts, "right") - 1):
                        exact[d].update(windows.items[w])
                    if close:
                        for d in _near_documents(lists, slack, first):
                            near[d].update(windows.items[w])
                edge = np.diff(np.concatenate([[0], (np.cumsum(covered) > 0).astype(np.int8)]))
                opens, shuts = np.flatnonzero(edge > 0), np.flatnonzero(edge < 0)
                owner = np.searchsorted(first, opens, "right") - 1
                spans = [[] for _ in ids]
                for d, a, b in zip(owner, opens, shuts, strict=True):
                    spans[d].append({"first": int(a - first[d]), "last": int(b - first[d] - 1)})
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("shard").take(pa.array(np.full(len(ids), row))),
                        pa.array(np.arange(len(ids)), pa.int32()),
                        ids,
                        pa.array(counts, pa.int64()),
                        pa.array(spans, pa.list_(span)),
                        pa.array([list(x) for x in exact], pa.list_(id_type)),
                        pa.array([list(x) for x in near], pa.list_(id_type)),
                    ],
                    ["shard", "place", "doc_id", "n_words", "spans", "items", "near_items"],
                )

    return run


def _near_documents(lists: list[np.ndarray], slack: int, first: np.ndarray) -> np.ndarray:
    """Documents in which every word stands within ``slack`` words of the rarest one."""
    anchor = min(lists, key=len)
    document = np.searchsorted(first, anchor, "right") - 1
    low, high = np.maximum(anchor - slack, first[document]), np.minimum(anchor + slack, first[document + 1] - 1)
    for places in lists:
        keep = np.searchsorted(places, low) < np.searchsorted(places, high, "right")
        document, low, high = document[keep], low[keep], high[keep]
    return np.unique(document)
