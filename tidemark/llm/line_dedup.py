"""Removing lines and sentences that an earlier document already has.

Texts are cut into units at line and sentence ends. Units are normalised (A-Z
lower-cased, spaces collapsed) and identified by a 128-bit digest. Of each digest the
occurrence in the smallest document id, and there the first, stays. Later ones are
removed where they stand together: a lone repeated "Thank you." says nothing about
where a text comes from, a row of repeated sentences does. Offsets in the original
text are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import LOWER
from tidemark.plans.store import new_workspace, write_table

C = F.col
#: What ends a unit and still belongs to it.
LINES, SENTENCES = r"\n", r"\n|[.!?]+\s+|[。！？]+\s*"
#: Characters of text whose units a task hands on together.
TEXT_AT_ONCE = 1 << 20


def units(text: str, end: re.Pattern) -> Iterator[tuple[int, str]]:
    """Start and text of each unit; together they are the whole text."""
    start = 0
    for m in end.finditer(text):
        yield start, text[start : m.end()]
        start = m.end()
    if start < len(text):
        yield start, text[start:]


def _units(pattern: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = re.compile(pattern)

        def packed(batch, owners, numbers, digests):
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            owners = pa.array(owners, pa.int64())
            columns = [batch.column(0).take(owners), batch.column(1).take(owners), pa.array(numbers, pa.int32())]
            return pa.RecordBatch.from_arrays(
                [*columns, pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())], ["doc_id", "version", "unit", "high", "low"]
            )

        for batch in batches:
            owners, numbers, digests, size = [], [], [], 0
            for i, text in enumerate(batch.column(2)):
                for n, (_, unit) in enumerate(units(text.as_py() or "", end)):
                    if words := unit.encode().translate(LOWER).split():
                        owners.append(i)
                        numbers.append(n)
                        digests.append(blake2b(b" ".join(words), digest_size=16).digest())
                    size += len(unit)
                    if size > TEXT_AT_ONCE:
                        yield packed(batch, owners, numbers, digests)
                        owners, numbers, digests, size = [], [], [], 0
            yield packed(batch, owners, numbers, digests)

    return run


def cut(text: str, repeated: set[int], end: re.Pattern, least: int) -> tuple[str, list[dict]]:
    """What is left of a text, and the removed stretches: repeated units in a row that hold ``least`` words together."""
    kept, spans, row, words = [], [], [], 0

    def close():
        if words >= least:
            spans.append({"start": row[0][0], "length": sum(len(u) for _, u in row)})
        else:
            kept.extend(u for _, u in row)

    for n, (start, unit) in enumerate(units(text, end)):
        size = len(unit.split())
        if n in repeated or (row and not size):  # units without a word don't end a row
            row.append((start, unit))
            words += size
            continue
        if row:
            close()
            row, words = [], 0
        kept.append(unit)
    if row:
        close()
    return "".join(kept), spans


def _remover(pattern: str, least: int):
    span = pa.struct([("start", pa.int64()), ("length", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = re.compile(pattern)
        for batch in batches:
            texts, removed = [], []
            for text, repeated in zip(batch.column(1), batch.column(2), strict=True):
                text, repeated = text.as_py(), repeated.as_py()
                left, spans = cut(text, set(repeated), end, least) if repeated else (text, [])
                texts.append(left)
                removed.append(spans)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(removed, pa.list_(span))], ["doc_id", "text", "removed"]
            )

    return run


def remove_repeated_units(
    docs: DataFrame, end: str = SENTENCES, least: int = 15, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id``, ``text`` without repeated units, and ``removed``: start and length, in characters, of each stretch.

    ``end`` is the pattern of what ends a unit: ``SENTENCES`` (lines too) or ``LINES``.
    Repeated units are removed where at least ``least`` words of them stand in a row.

    Units without a word never count as repeated. Different texts with the same id are
    different documents; rows that repeat both are the same one and get the same
    result. Rows with a NULL id rank last and keep all their units; a NULL text stays NULL.
    """
    source = docs.select(C(doc_id).alias("doc_id"), F.xxhash64(C(text)).alias("version"), C(text).alias("text"))
    kind = dict(source.dtypes)["doc_id"]
    found = source.filter(C("doc_id").isNotNull()).mapInArrow(_units(end), f"doc_id {kind}, version long, unit int, high long, low long")
    place = F.struct("doc_id", "version", "unit")
    first = found.groupBy("high", "low").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter(C("first") < C("last"))
    # Stored, so that Spark knows its size and can split the rows of a very common unit over several tasks.
    first = write_table(first.select("high", "low", "first"), new_workspace(docs.sparkSession, "repeated-units"))
    gone = found.join(first, ["high", "low"]).filter(place > C("first")).groupBy("doc_id", "version").agg(F.collect_set("unit").alias("units"))
    return (
        source.join(gone, ["doc_id", "version"], "left")
        .select("doc_id", "text", "units")
        .mapInArrow(_remover(end, least), f"doc_id {kind}, text string, removed array<struct<start:long,length:long>>")
    )
