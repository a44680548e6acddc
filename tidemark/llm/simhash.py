"""Near-duplicate groups by SimHash, with candidates pruned by the pigeonring principle.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles. Fingerprints are cut into one more segment than bits may differ and
laid on a ring. If two fingerprints differ in at most ``d`` bits, then from
some segment on, every chain of consecutive segments differs in no more than
its share of ``d``: nothing in the first segment, at most one bit in the first
two, and so on. The first two segments therefore give the join key (with each
way to clear one bit of the second), and the longer chains prune what meets
there before the whole fingerprints are compared.

Documents with equal fingerprints are folded into one before the search. Each
key's rows yield the links of a spanning forest, never all pairs, and keys
with very many rows are dealt out to several tasks as pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import LOWER, pieces, text_bytes
from tidemark.operators.components import connected_labels
from tidemark.plans.store import new_workspace, write_table

C = F.col
SEED = 42
#: Fingerprints of one key that a task compares as one block; more are dealt out.
BLOCK = 50_000
#: Pairs compared by one numpy operation.
PAIRS_AT_ONCE = 1 << 21


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text: a bit is 1 if it is set in over half of the shingles' XXH64 hashes."""
    ones, total, tail = np.zeros(64, np.int64), 0, []
    digest = partial(xxhash.xxh64_intdigest, seed=SEED)
    for piece in pieces(text):
        words = tail + piece.translate(LOWER).split()
        if len(words) < shingle:
            tail = words
            continue
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
        hashes = np.fromiter(map(digest, grams), np.uint64, len(words) - shingle + 1)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(hashes)
        tail = words[len(words) - shingle + 1 :]
    if not total:
        if not tail:
            return 0
        return digest(b" ".join(tail))
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint as a signed long) of every row; texts without a word have 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in text_bytes(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fp"])

    source = docs.select(C(doc_id).alias("doc_id"), C(text).alias("text"))
    return source.mapInArrow(run, f"doc_id {dict(source.dtypes)['doc_id']}, fp long")


def _segments(distance: int) -> list[tuple[int, int]]:
    """Offset and width of each segment of the ring."""
    n = distance + 1
    edges = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]


def _mask(segments: list[tuple[int, int]], first: int, length: int) -> int:
    return sum(((1 << w) - 1) << o for o, w in (segments[(first + i) % len(segments)] for i in range(length)))


def _signed(x: int) -> int:
    return x - (1 << 64) if x >= 1 << 63 else x


def _keyed(prints: DataFrame, distance: int) -> DataFrame:
    """Rows that meet on a key: ``partner`` rows carry the chain as it is, others also with one bit cleared."""
    segments = _segments(distance)
    plain, cleared = [], []
    for part, _ in enumerate(segments):
        chain = C("fp").bitwiseAND(F.lit(_signed(_mask(segments, part, 2))))
        plain.append(F.struct(F.lit(part).alias("part"), F.xxhash64(F.lit(part), chain).alias("key")))
        offset, width = segments[(part + 1) % len(segments)]
        for bit in range(offset, offset + width):
            flag = F.lit(_signed(1 << bit))
            cleared.append(
                F.when(
                    C("fp").bitwiseAND(flag) != 0,
                    F.struct(F.lit(part).alias("part"), F.xxhash64(F.lit(part), chain.bitwiseXOR(flag)).alias("key")),
                )
            )
    partners = prints.select("fp", F.explode(F.array(*plain)).alias("k"), F.lit(True).alias("partner"))
    members = prints.select("fp", F.explode(F.array(*plain, *cleared)).alias("k"), F.lit(False).alias("partner"))
    return partners.unionByName(members).filter(C("k").isNotNull()).select("fp", "k.part", "k.key", "partner")


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to the smallest node it is connected with."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v, label = at[: len(a)], at[len(a) :], np.arange(len(nodes))
    while True:
        low, high = np.minimum(label[u], label[v]), np.maximum(label[u], label[v])
        apart = low != high
        if not apart.any():
            break
        np.minimum.at(label, high[apart], low[apart])
        while (label[label] != label).any():
            label = label[label]
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def _close_pairs(key: np.ndarray, partner: np.ndarray, part: np.ndarray, fp: np.ndarray, distance: int):
    """Links between the rows of each key, which lie together with partners first."""
    segments = _segments(distance)
    chains = np.array([[_mask(segments, p, n) for n in range(1, distance + 2)] for p in range(distance + 1)], np.uint64)
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    sizes = np.diff(np.append(starts, len(key)))
    width = np.add.reduceat(partner.astype(np.int64), starts)
    rows = np.flatnonzero(~partner)
    count, first = np.repeat(width, sizes)[rows], np.repeat(starts, sizes)[rows]
    rows, count, first = rows[count > 0], count[count > 0], first[count > 0]
    ends = np.cumsum(count)
    found = [np.zeros((2, 0), np.uint64)]
    lo = 0
    while lo < len(rows):
        hi = max(lo + 1, int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + PAIRS_AT_ONCE, "right")))
        n = count[lo:hi]
        left = np.repeat(rows[lo:hi], n)
        right = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[lo:hi], n)
        differ = fp[left] ^ fp[right]
        keep = np.flatnonzero(differ)
        for length in range(3, distance + 2):
            chain = chains[part[left[keep]], length - 1]
            keep = keep[np.bitwise_count(differ[keep] & chain) <= length * distance // (distance + 1)]
        keep = keep[np.bitwise_count(differ[keep]) <= distance]
        if len(keep):
            found.append(np.stack(forest(fp[left[keep]], fp[right[keep]])))
        lo = hi
    links = np.concatenate(found, axis=1)
    return forest(links[0], links[1]) if links.shape[1] else links


def _linker(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def link(held):
            a, b = _close_pairs(held[0], held[1].astype(bool), held[2], held[3].view(np.uint64), distance)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["src", "dst"])

        held = None
        for batch in batches:
            new = np.stack([batch.column(c).cast(pa.int64()).to_numpy() for c in ("key", "partner", "part", "fp")])
            held = new if held is None else np.concatenate([held, new], axis=1)
            last = np.searchsorted(held[0], held[0][-1])  # the last key's rows may go on in the next batch
            if last:
                yield link(held[:, :last])
                held = held[:, last:]
        if held is not None and held.shape[1]:
            yield link(held)

    return run


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (``src``, ``dst``) that connect all distinct fingerprints ``fp`` within ``distance`` bits."""
    spark = prints.sparkSession
    if distance == 0:
        return spark.createDataFrame([], "src long, dst long")
    rows = _keyed(prints, distance)
    crowded = rows.filter("partner").groupBy("key").count().filter(C("count") > BLOCK).select("key")
    in_crowds = rows.filter("partner").join(crowded, "key", "left_semi").select("fp").distinct()
    busy = (
        _keyed(in_crowds, distance)
        .groupBy("key")
        .count()
        .select("key", F.ceil(C("count") / BLOCK).cast("int").alias("blocks"))
        .filter(C("blocks") > 1)
    )
    busy = write_table(busy, new_workspace(spark, "simhash-busy-keys"))  # its size on disk tells Spark how to join it
    own = F.pmod(F.xxhash64("fp"), C("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), C("blocks") - 1))
    dealt = (
        rows.join(busy, "key", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("other", other)
        .withColumn("own", own)
        .select(
            F.when(C("blocks") == 1, C("key"))
            .otherwise(F.xxhash64("key", F.when(C("partner"), C("own")).otherwise(C("other")), F.when(C("partner"), C("other")).otherwise(C("own"))))
            .alias("key"),
            "partner",
            "part",
            "fp",
        )
    )
    together = dealt.repartition("key").sortWithinPartitions("key", F.desc("partner"))
    return together.mapInArrow(_linker(distance), "src long, dst long").distinct()


def near_duplicates(
    docs: DataFrame, shingle: int = 4, distance: int = 4, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id``, the smallest id among documents linked directly or through others.

    Two documents are linked if their fingerprints differ in at most
    ``distance`` bits; those without a word share fingerprint 0 and are
    treated like any other. One row comes back for each input row, repeated
    rows and NULL ids included; an id that is NULL never names a component
    unless no other does. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    prints = write_table(fingerprints(docs, shingle, doc_id, text), new_workspace(spark, "simhash-fingerprints"))
    groups = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    linked = write_table(links(groups.select("fp"), distance), new_workspace(spark, "simhash-links"))
    labels = connected_labels(linked).select(C("node").alias("fp"), "label")
    labelled = groups.join(labels, "fp", "left").withColumn("label", F.coalesce("label", "fp"))
    components = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    named = labelled.join(components, "label").select("fp", "component_id")
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")
