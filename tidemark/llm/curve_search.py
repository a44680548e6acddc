"""Nearest neighbours by largest inner product, searched along shifted space-filling curves.

Vectors are projected to a few dimensions, several times with different random
axes and shifts, and each projection is laid on a Hilbert curve. Spark orders all
vectors along every curve by range partitioning. Near vectors tend to lie near
each other on at least one curve, so a query is compared with a window of its
neighbours on each; the windows' findings are merged and ranked by the exact product.

How wide a window must be depends on the vectors: a few thousand rows where they
form groups, a fixed share of the table where they point everywhere. It is
therefore measured. For a bounded sample of queries the true neighbours are found
by comparing with all rows, and the window is set so that it holds the wanted
share of them.

Equal vectors are folded into one before the search, with as many of their smallest
ids as a result can name, so a vector that fills a third of the table costs no more
than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.store import new_workspace, write_table

C = F.col
#: Distinct vectors that the projections are scaled by, and how many of them measure the window.
SAMPLE, SAMPLE_QUERIES = 4096, 128
#: Bits of the curve per projected dimension.
BITS = 7
#: Rows that a task holds at once; windows cover as many blocks as they need.
BLOCK = 16_384
#: Queries compared with a block by one matrix product.
QUERIES_AT_ONCE = 256


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of grid coordinates (``bits`` bits each) on the Hilbert curve through the grid."""
    x, axes = cells.astype(np.int64).T.copy(), cells.shape[1]
    for level in range(bits - 1, 0, -1):  # undo the rotation of each nested cube, largest first
        low = (1 << level) - 1
        for i in range(axes):
            flip = x[i] >> level & 1 == 1
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[i] ^= swap
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(axes):
            key = key << 1 | x[i] >> level & 1
    return key


class Curves:
    """Random axes, scales and shifts of several curves, fitted to a sample of vectors."""

    def __init__(self, sample: np.ndarray, curves: int, axes: int, seed: int = 1):
        random = np.random.default_rng(seed)
        axes = min(axes, sample.shape[1], 62 // BITS)
        self.axes = [np.linalg.qr(random.normal(size=(sample.shape[1], axes)))[0] for _ in range(curves)]
        self.shifts = random.uniform(0, 1, (curves, axes))
        self.middle = [(sample @ a).mean(axis=0) for a in self.axes]
        self.spread = [(sample @ a).std(axis=0) + 1e-300 for a in self.axes]

    def keys(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Place of every vector on each curve."""
        for axes, shift, middle, spread in zip(self.axes, self.shifts, self.middle, self.spread, strict=True):
            at = np.clip((vectors @ axes - middle) / spread / 8 + 0.5, 0, 1)  # four standard deviations to each side
            yield hilbert_keys(((at + shift) / 2 * ((1 << BITS) - 1)).astype(np.int64), BITS)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """For every row of ``scores`` the columns of its ``k`` largest, equal ones by smaller id, best first."""
    k = min(k, scores.shape[1])
    least = np.partition(scores, -k, axis=1)[:, -k]
    out = np.empty((len(scores), k), np.int64)
    for i, row in enumerate(scores):
        at = np.flatnonzero(row >= least[i])
        out[i] = at[np.lexsort((ids[at], -row[at]))[:k]]
    return out


def _on_curves(curves: Curves):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                for number, keys in enumerate(curves.keys(_matrix(batch.column(1)))):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0), pa.array(np.full(len(batch), number, np.int32)), pa.array(keys)], ["id", "curve", "key"]
                    )

    return run


def _true_neighbours(ids: np.ndarray, queries: np.ndarray, k: int):
    """The best ``k`` of each batch for a few queries, themselves left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                own = batch.column(0).to_numpy()
                scores = queries @ _matrix(batch.column(1)).T
                scores[ids[:, None] == own] = -np.inf
                at = _best(scores, own, k)
                found = [np.repeat(ids, at.shape[1]), own[at].ravel(), np.take_along_axis(scores, at, axis=1).ravel()]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query", "id", "score"])

    return run


def _compare(k: int):
    """Each query's best ``k`` in its block; a block's rows come first, then the queries whose windows touch it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = None, []
        ids = vectors = None
        for batch in batches:
            blocks, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            cuts = np.flatnonzero((blocks[1:] != blocks[:-1]) | (asks[1:] != asks[:-1])) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(blocks)], strict=True):
                if hi == lo:
                    continue
                part = batch.slice(lo, hi - lo)
                if blocks[lo] != block:
                    block, held, ids = blocks[lo], [], None
                if not asks[lo]:
                    held.append(part)
                    continue
                if ids is None:
                    # A block can hold the end of one curve and the start of the next, and so the same vector twice.
                    ids, once = np.unique(np.concatenate([p.column(2).to_numpy() for p in held]), return_index=True)
                    vectors, held = np.concatenate([_matrix(p.column(3)) for p in held])[once], []
                for at in range(0, len(part), QUERIES_AT_ONCE):
                    some = part.slice(at, QUERIES_AT_ONCE)
                    asked = _matrix(some.column(3))
                    best = _best(asked @ vectors.T, ids, k)
                    query = np.repeat(np.arange(len(some)), best.shape[1])
                    # Each product is summed in the same order wherever the pair meets, so equal pairs have equal scores.
                    score = np.einsum("ij,ij->i", asked[query], vectors[best.ravel()])
                    found = [some.column(2).to_numpy()[query], ids[best.ravel()], score]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query", "id", "score"])

    return run


def _ranked(order: DataFrame, spark: SparkSession) -> DataFrame:
    """``id`` and ``place``: numbers without gaps along the stored order."""
    part = F.shiftright("position", 33)
    sizes = sorted(order.groupBy(part.alias("part")).count().collect())  # one row per partition
    starts = np.cumsum([0, *[r["count"] for r in sizes]]).tolist()
    starts = spark.createDataFrame([(r.part, s) for r, s in zip(sizes, starts, strict=False)], "part long, start long")
    within = C("position").bitwiseAND(F.lit((1 << 33) - 1))
    return order.withColumn("part", part).join(F.broadcast(starts), "part").select("id", "curve", (C("start") + within).alias("place"))


def search(
    vectors: DataFrame,
    queries: Column,
    k: int = 20,
    curves: int = 4,
    axes: int = 8,
    recall: float = 0.95,
    dimensions: int = 64,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row that ``queries`` holds for.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the product in
    double precision; equal scores are ranked by smaller id. A query does not find
    its own id. ``recall`` is the share of true neighbours that the windows are
    set to hold.

    Rows without an id, and vectors that are NULL, zero, of another length than
    ``dimensions``, or hold a NULL or non-finite component take no part. Rows that
    repeat both id and vector count once. With fewer candidates than ``k``, all are
    returned; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.filter(C(vec_id).isNotNull() & (F.size(vector) == dimensions) & finite & F.exists(vector, lambda x: x != 0))
    usable = usable.select(C(vec_id).cast("long").alias("vec_id"), C(vector).alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks")).distinct()

    # One row per distinct vector; ``k`` ids and the query's own are all that a result can need of equal ones.
    place = F.row_number().over(Window.partitionBy("vector", "asks").orderBy("vec_id"))
    few = usable.withColumn("place", place).filter(C("place") <= k + 1)
    folded = few.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"), F.bool_or("asks").alias("asks"))
    folded = folded.select(C("ids")[0].alias("id"), "vector", F.slice("ids", 1, k + 1).alias("ids"), "asks")
    folded = write_table(folded, new_workspace(spark, "curve-vectors"))

    sample = folded.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow().combine_chunks()
    result = "query_id long, rank int, vec_id long, score double"
    if not len(sample):
        return spark.createDataFrame([], result)
    known = _matrix(sample["vector"].combine_chunks())
    keyed = folded.select("id", "vector").mapInArrow(_on_curves(Curves(known, curves, axes)), "id long, curve int, key long")
    order = keyed.repartitionByRange("curve", "key", "id").sortWithinPartitions("curve", "key", "id")
    order = order.select("id", "curve", F.monotonically_increasing_id().alias("position"))
    places = write_table(_ranked(write_table(order, new_workspace(spark, "curve-order")), spark), new_workspace(spark, "curve-places"))

    asked = sample["id"].to_numpy()[:SAMPLE_QUERIES]
    true = folded.select("id", "vector").mapInArrow(_true_neighbours(asked, known[:SAMPLE_QUERIES], k), "query long, id long, score double")
    nearest = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    true = true.withColumn("rank", nearest).filter(C("rank") <= k).select("query", "id")
    own = places.select(C("id").alias("query"), "curve", C("place").alias("own"))
    apart = true.join(places, "id").join(own, ["query", "curve"]).groupBy("query", "id").agg(F.min(F.abs(C("place") - C("own"))).alias("apart"))
    gaps = [r.apart for r in apart.collect()]  # at most SAMPLE_QUERIES * k
    window = int(np.quantile(gaps, recall, method="higher")) if gaps else 0

    placed = places.join(folded, "id")
    rows = placed.select(F.floor(C("place") / BLOCK).alias("block"), F.lit(False).alias("asks"), "id", "vector")
    last = places.count() - 1
    touched = F.sequence(F.floor(F.greatest(C("place") - window, F.lit(0)) / BLOCK), F.floor(F.least(C("place") + window, F.lit(last)) / BLOCK))
    asking = placed.filter("asks").select(F.explode(touched).alias("block"), F.lit(True).alias("asks"), "id", "vector")
    met = rows.unionByName(asking.distinct()).repartition("block").sortWithinPartitions("block", "asks")
    found = met.mapInArrow(_compare(k + 1), "query long, id long, score double").distinct()
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    found = found.withColumn("rank", best).filter(C("rank") <= k + 1)

    # Back to single ids: each distinct query's list is cut for every row that asked with that vector.
    listed = found.join(folded.select("id", "ids"), "id").select("query", F.explode("ids").alias("vec_id"), "score")
    listed = listed.groupBy("query").agg(F.array_sort(F.collect_list(F.struct((-C("score")).alias("far"), "vec_id", "score"))).alias("found"))
    listed = folded.filter("asks").join(listed.withColumnRenamed("query", "id"), "id").select("vector", "found")
    single = usable.filter("asks").select(C("vec_id").alias("query_id"), "vector").join(listed, "vector")
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != C("query_id")), 1, k)
    ranked = single.select("query_id", F.posexplode(others).alias("at", "hit"))
    return ranked.select("query_id", (C("at") + 1).cast("int").alias("rank"), "hit.vec_id", "hit.score")
