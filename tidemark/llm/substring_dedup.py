"""Removing passages that a document with a smaller id already has, byte for byte.

Every string of ``length`` bytes is judged. Comparing them all is too much, so
each document is cut into stretches of neighbouring strings that share an
anchor: the smallest hash of a few bytes inside them. Equal strings have equal
anchors, so only stretches whose anchor also occurs elsewhere need a closer
look. Most of those are equal as a whole and are settled by a digest; this is
the inside of a repeated passage. What is left, mostly the edges of passages,
is compared by sorting suffixes: a multikey quicksort orders them by their
first bytes, and blind tries, which look only at the bytes where suffixes part,
order the groups that still agree.

Common passages do not pile up in one task. Each task first settles the
stretches of its own documents and passes on only the first of equal ones. An
anchor that still has too many different stretches is taken apart: its strings
travel by a hash of all their bytes instead of the anchor's.

A place in a text is one number, ``at``: the number of starts in the lowest 16
bits, the first start above them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import text_bytes
from tidemark.plans.store import new_workspace, write_table

C = F.col
GRAM = 16
#: Bytes handled by one numpy operation; longer texts are handled in parts.
PART = 1 << 20
#: Bytes of text that a task handles together; stretches are settled among them before they are shuffled.
SLICE = 16 << 20
#: Suffixes sorted at once, unless a single anchor has more.
SUFFIXES = 1 << 18
#: Different stretches of one anchor beyond which its strings are compared one by one.
CROWD = 1 << 15
#: Words of eight bytes by which the quicksort orders suffixes before the tries take over.
SHALLOW = 2
#: Suffixes whose bytes are compared by one numpy operation.
COMPARED = 1 << 15
ODD = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of ``keys`` starts."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for k in keys:
        changed[1:] |= k[1:] != k[:-1]
    return np.flatnonzero(changed)


def _joined(first: np.ndarray, span: int, *keys: np.ndarray) -> np.ndarray:
    """Where a new combination of ``keys`` starts, or more than ``span`` starts have passed."""
    alike = _runs(*keys)
    within = first - np.repeat(first[alike], np.diff(np.append(alike, len(first))))
    return _runs(*keys, within // span)


class Anchors:
    """Cuts texts into stretches of string starts that share an anchor."""

    def __init__(self, length: int):
        self.length, self.window = length, length - GRAM + 1
        self.up, self.down = _powers(ODD, PART + length), _powers(pow(ODD, -1, 1 << 64), PART + length)

    def stretches(self, text: bytes) -> np.ndarray:
        """Rows: hash of the anchor, digest of the stretch's bytes, first start, number of starts."""
        found = [self._part(text[i : i + PART + self.length - 1], i) for i in range(0, len(text) - self.length + 1, PART)]
        return np.concatenate(found, axis=1) if found else np.zeros((4, 0), np.uint64)

    def _part(self, text: bytes, offset: int) -> np.ndarray:
        data = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * self.up[: len(data)])])
        n = len(data) - GRAM + 1
        grams = _mixed((sums[GRAM:] - sums[:n]) * self.down[:n])
        # The place in the low bits makes the leftmost of equal hashes the smallest.
        low = grams & np.uint64(0xFFFFFFFFFF000000) | np.arange(n, dtype=np.uint64)
        reach = 1
        while 2 * reach <= self.window:
            low, reach = np.minimum(low[:-reach], low[reach:]), 2 * reach
        rest = self.window - reach
        low = np.minimum(low[: len(low) - rest], low[rest:]) if rest else low
        anchor = (low & np.uint64(0xFFFFFF)).astype(np.int64)
        first = _runs(anchor)
        # In runs of one character the anchor moves with every byte but looks the same: such stretches are joined.
        first = first[_joined(first, self.window, grams[anchor[first]])]
        count = np.diff(np.append(first, len(anchor)))
        digest = (sums[first + count + self.length - 1] - sums[first]) * self.down[first]
        digest = _mixed(digest + count.astype(np.uint64) * np.uint64(ODD))
        return np.stack([grams[anchor[first]], digest, (first + offset).astype(np.uint64), count.astype(np.uint64)])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``SLICE`` bytes of text; a longer text has one of its own."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column("text")), 0)).astype(np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE)) + 1), len(batch)]
        for lo, hi in zip(cuts, cuts[1:], strict=False):
            if hi > lo:
                yield batch.slice(lo, hi - lo)


def _cut(length: int):
    """Stretches of all texts; those that a smaller document of the same slice has too come joined, as ``repeated``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(length)
        for batch in _slices(batches):
            ids, versions = batch.column("doc_id").to_numpy(), batch.column("version").to_numpy()
            rows = [anchors.stretches(t) for t in text_bytes(batch.column("text"))]
            owner = np.repeat(np.arange(len(rows)), [r.shape[1] for r in rows])
            anchor, digest, first, count = np.concatenate(rows, axis=1).view(np.int64)
            del rows
            order = np.argsort(digest)
            start = _runs(digest[order])
            if not len(start):
                continue
            least = np.empty(len(order), np.int64)
            least[order] = np.repeat(np.minimum.reduceat(ids[owner[order]], start), np.diff(np.append(start, len(order))))
            repeated = ids[owner] > least
            # Neighbouring repeated stretches become one, which travels by its document.
            lead = _joined(first, 1 << 15, owner, repeated)
            lead = lead[repeated[lead]]
            total = np.concatenate([[0], np.cumsum(np.where(repeated, count, 0))])
            count[lead] = np.diff(np.append(total[lead], total[-1]))
            anchor[lead], digest[lead] = ids[owner[lead]], 0
            chosen = np.sort(np.concatenate([np.flatnonzero(~repeated), lead]))
            for lo in range(0, len(chosen), 1 << 16):
                at = chosen[lo : lo + (1 << 16)]
                columns = [anchor[at], digest[at], ids[owner[at]], versions[owner[at]], first[at] << 16 | count[at], repeated[at]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in columns], ["anchor", "digest", "doc_id", "version", "at", "repeated"]
                )

    return run


def _settle(limit: int):
    """Stretches in order of anchor, digest and document: which are repeated as a whole, which need a closer look.

    Of the rows of one anchor only the first of each digest are held. Those of an
    anchor with more than ``limit`` are passed on as ``crowded``.
    """

    def flagged(rows: np.ndarray, repeated: bool, crowded: np.ndarray | bool = False) -> pa.RecordBatch:
        n = rows.shape[1]
        columns = [rows[2], rows[3], rows[0], rows[4], np.full(n, repeated), np.broadcast_to(crowded, n)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "version", "anchor", "at", "repeated", "crowded"])

    def unsettled(held: np.ndarray, crowd: int | None) -> pa.RecordBatch:
        start = _runs(held[0])
        size = np.diff(np.append(start, held.shape[1]))
        crowded = held[0] == crowd if crowd is not None else np.zeros(held.shape[1], bool)
        apart = np.repeat(np.minimum.reduceat(held[2], start) < np.maximum.reduceat(held[2], start), size) | crowded
        return flagged(held[:, apart], False, crowded[apart])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, crowd = np.zeros((5, 0), np.int64), None
        for batch in batches:
            rows = np.stack([batch.column(i).to_numpy() for i in range(5)])
            known = batch.column("repeated").to_numpy(zero_copy_only=False)
            yield flagged(rows[:, known], True)
            held = np.concatenate([held, rows[:, ~known]], axis=1)
            if not held.shape[1]:
                continue
            start = _runs(held[0], held[1])
            later = held[2] > np.repeat(held[2][start], np.diff(np.append(start, held.shape[1])))
            yield flagged(held[:, later], True)
            held = held[:, ~later]
            done = np.searchsorted(held[0], held[0][-1])
            if done:
                yield unsettled(held[:, :done], crowd)
                held = held[:, done:]
            if held.shape[1] > limit:
                crowd = held[0][0]
                # More rows of the last digest may follow, so its first document stays.
                last = _runs(held[1])[-1]
                yield unsettled(np.delete(held, last, axis=1), crowd)
                held = held[:, last : last + 1]
        if held.shape[1]:
            yield unsettled(held, crowd)

    return run


def equal_suffixes(words: np.ndarray) -> np.ndarray:
    """Deep-shallow sort of suffixes given as rows of eight-byte words; returns a class number per row.

    Rows have the same number if and only if they are equal.
    """
    label = np.zeros(len(words), np.int64)
    rows = np.arange(len(words))

    def split(rows: np.ndarray, key: np.ndarray) -> np.ndarray:
        """Order each group of ``rows`` by ``key``, number the parts anew and return rows of parts with company."""
        nonlocal numbered
        order = np.lexsort((key, label[rows]))
        rows, key = rows[order], key[order]
        start = _runs(label[rows], key)
        size = np.diff(np.append(start, len(rows)))
        label[rows] = numbered + np.repeat(np.arange(len(start)), size)
        numbered += len(start)
        return rows[np.repeat(size > 1, size)]

    numbered = 1
    for depth in range(min(SHALLOW, words.shape[1])):
        rows = split(rows, words[rows, depth])
    while len(rows):
        start = _runs(label[rows])
        size = np.diff(np.append(start, len(rows)))
        first, at, value = np.repeat(rows[start], size), np.empty(len(rows), np.int64), np.empty(len(rows), np.uint64)
        for lo in range(0, len(rows), COMPARED):
            part = slice(lo, lo + COMPARED)
            differ = words[rows[part]] ^ words[first[part]]
            at[part] = (differ != 0).argmax(axis=1)
            value[part] = differ[np.arange(len(differ)), at[part]]
        zeros = sum((value < np.uint64(1 << 64 - 8 * i)).astype(np.int64) for i in range(1, 8))
        byte = np.where(value == 0, 8 * words.shape[1], 8 * at + zeros)
        # Each trie node branches where its suffixes first part; equal suffixes never do.
        branch = np.repeat(np.minimum.reduceat(byte, start), size)
        parting = branch < 8 * words.shape[1]
        rows, branch = rows[parting], branch[parting]
        rows = split(rows, words[rows, branch // 8] >> ((7 - branch % 8) * 8).astype(np.uint64) & np.uint64(255))
    return label


def _compare(length: int):
    """Starts whose string also starts in a smaller document, from the bytes of stretches with the same anchor."""

    def marks(docs: np.ndarray, versions: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(docs), pa.array(versions), pa.array(starts << 16 | 1)], ["doc_id", "version", "at"])

    def repeated(docs: np.ndarray, versions: np.ndarray, firsts: np.ndarray, texts: list[bytes]) -> pa.RecordBatch:
        sizes = np.array([len(t) for t in texts])
        counts = sizes - length + 1
        data = np.frombuffer(b"".join(texts) + bytes(length + 8), np.uint8).astype(np.uint64)
        eight = np.zeros(len(data) - 7, np.uint64)
        for i in range(8):
            eight = eight << np.uint64(8) | data[i : len(data) - 7 + i]
        offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        place = np.repeat(np.cumsum(sizes) - sizes, counts) + offset
        words = np.stack([eight[place + i] for i in range(0, length, 8)], axis=1)
        if length % 8:
            words[:, -1] &= np.uint64(2**64 - 2 ** (64 - 8 * (length % 8)))
        label, row = equal_suffixes(words), np.repeat(np.arange(len(docs)), counts)
        owner = docs[row]
        order = np.lexsort((owner, label))
        start = _runs(label[order])
        least = np.repeat(owner[order][start], np.diff(np.append(start, len(order))))
        hit = order[owner[order] > least]
        return marks(owner[hit], versions[row[hit]], firsts[row[hit]] + offset[hit])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts = np.zeros((4, 0), np.int64), []
        for batch in batches:
            rows = np.stack([batch.column(i).to_numpy() for i in range(4)])
            known = batch.column("bytes").is_null().to_numpy(zero_copy_only=False)
            yield marks(*rows[1:, known])
            held = np.concatenate([held, rows[:, ~known]], axis=1)
            texts += batch.column("bytes").drop_null().to_pylist()
            done = int(np.searchsorted(held[0], held[0][-1])) if texts else 0
            if done and done * (length - GRAM) // 2 > SUFFIXES:
                yield repeated(*held[1:, :done], texts[:done])
                held, texts = held[:, done:], texts[done:]
        if texts:
            yield repeated(*held[1:], texts)

    return run


def _excerpts(length: int):
    """The bytes of those stretches that need a closer look.

    Stretches of crowded anchors come string by string. Where a smaller document
    of the slice has the same string, it is known to be repeated and comes without bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            ids, versions = batch.column("doc_id").to_pylist(), batch.column("version").to_pylist()
            rows, crowded, least = [], [], {}
            for i, text in enumerate(text_bytes(batch.column("text"))):
                for s in batch.column("stretches")[i].as_py() or ():
                    first, count = divmod(s["at"], 1 << 16)
                    if not s["crowded"]:
                        rows.append((s["anchor"], ids[i], versions[i], first, text[first : first + count + length - 1]))
                        continue
                    for start in range(first, first + count):
                        string = text[start : start + length]
                        least[string] = min(ids[i], least.get(string, ids[i]))
                        crowded.append((ids[i], versions[i], start, string))
            for doc, version, start, string in crowded:
                if doc > least[string]:
                    rows.append((doc, doc, version, start, None))
                else:
                    key = int.from_bytes(blake2b(string, digest_size=8).digest(), "big", signed=True)
                    rows.append((key, doc, version, start, string))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["anchor", "doc_id", "version", "first", "bytes"]
            )

    return run


def _remove(length: int):
    span = pa.struct([("start", pa.int64()), ("length", pa.int64())])

    def spans(at: np.ndarray) -> list[tuple[int, int]]:
        """First and end of each maximal run of bytes covered by the strings that start at ``at``."""
        at = np.sort(at)
        first, end = at >> 16, np.maximum.accumulate((at >> 16) + (at & 0xFFFF) + length - 1)
        opens = np.flatnonzero(np.concatenate([[True], first[1:] > end[:-1]]))
        return list(zip(first[opens].tolist(), end[np.append(opens[1:], len(at)) - 1].tolist(), strict=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            sizes, kept, removed = [], [], []
            for i, text in enumerate(text_bytes(batch.column("text"))):
                at = batch.column("marks")[i].values
                gone = spans(at.to_numpy()) if at is not None and len(at) else []
                edges = [0, *(x for s in gone for x in s), len(text)]
                sizes.append(len(text))
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append([{"start": a, "length": b - a} for a, b in gone])
            digests = [sha256(k).hexdigest() for k in kept]
            columns = [pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), pa.array(digests, pa.string()), pa.array(removed, pa.list_(span))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "kept", "kept_sha256", "removed"])

    return run


def _version(docs: DataFrame) -> Column:
    """Tells apart different texts of one id; a constant, which costs no room in the shuffles, where no id has several."""
    text = F.xxhash64("text")
    several = docs.groupBy("doc_id").agg(F.min(text).alias("low"), F.max(text).alias("high")).filter(C("low") < C("high"))
    return F.lit(0).cast("long") if several.isEmpty() else text


def remove_repeated_passages(
    docs: DataFrame, length: int = 50, doc_id: str = "doc_id", text: str = "text", crowd: int = CROWD
) -> DataFrame:
    """Documents without the bytes inside any ``length``-byte string that also starts in a smaller document.

    Columns: ``doc_id``, ``n_bytes``, ``kept`` (remaining bytes; a cut can fall
    inside a character), ``kept_sha256`` and ``removed`` (start and length of
    each removed run). All strings are judged on the texts as given. Ids are
    whole numbers. A NULL text is empty; rows with a NULL id are returned
    unchanged and remove nothing elsewhere. Rows with the same id, whether their
    texts are equal or not, remove nothing from each other. ``crowd`` bounds the
    memory that one common anchor takes; it changes no result.
    """
    spark = docs.sparkSession
    source = docs.select(C(doc_id).cast("long").alias("doc_id"), C(text).alias("text"))
    source = source.select("doc_id", _version(source.filter(C("doc_id").isNotNull())).alias("version"), "text")
    named = source.filter(C("doc_id").isNotNull())
    flags = (
        named.mapInArrow(_cut(length), "anchor long, digest long, doc_id long, version long, at long, repeated boolean")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "digest", "doc_id")
        .mapInArrow(_settle(crowd), "doc_id long, version long, anchor long, at long, repeated boolean, crowded boolean")
    )
    flags = write_table(flags, new_workspace(spark, "passage-flags"))
    unclear = flags.filter(~C("repeated")).groupBy("doc_id", "version")
    unclear = unclear.agg(F.collect_set(F.struct("anchor", "at", "crowded")).alias("stretches"))
    # Both joins keep all documents, so that Spark shuffles the texts once and reads them twice.
    starts = (
        source.join(unclear, ["doc_id", "version"], "left")
        .select("doc_id", "version", F.when(C("stretches").isNotNull(), C("text")).alias("text"), "stretches")
        .mapInArrow(_excerpts(length), "anchor long, doc_id long, version long, first long, bytes binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_compare(length), "doc_id long, version long, at long")
    )
    marks = flags.filter("repeated").select("doc_id", "version", "at").unionByName(starts)
    marks = marks.groupBy("doc_id", "version").agg(F.collect_set("at").alias("marks"))
    return source.join(marks, ["doc_id", "version"], "left").mapInArrow(
        _remove(length), "doc_id long, n_bytes long, kept binary, kept_sha256 string, removed array<struct<start:long,length:long>>"
    )
