"""Allowing and blocking web pages by a list of hosts and path beginnings.

Every beginning of a page's canonical address that the list could hold is
looked up. A blocked Bloom filter, whose bits for one entry all lie in one
64-bit block, passes the few that may be listed; an exact join with the list
removes false positives. The filter has a fixed largest size, so it can be
broadcast whatever the length of the list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

C = F.col
#: Most blocks of the filter: 2^20 blocks are 8 MB of bits, good for some ten million entries.
MOST_BLOCKS = 1 << 20
BITS_PER_ENTRY = 4


def canonical(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both are empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(rest, upper, upper.lower()), path


def _mask(mix: Column) -> Column:
    """The bits of an entry within its block, from six bits of a hash each."""
    places = [F.shiftright(mix, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(BITS_PER_ENTRY)]
    return reduce(Column.bitwiseOR, [F.call_function("shiftleft", F.lit(1).cast("long"), p) for p in places])


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """Blocks (``block``, ``bits``) of a filter over the strings in column ``key``."""
    return _hashed(keys, blocks).groupBy("block").agg(F.bit_or("mask").alias("bits"))


def _hashed(keys: DataFrame, blocks: int) -> DataFrame:
    return keys.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks))).withColumn("mask", _mask(F.xxhash64("key", F.lit(1))))


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """``pages`` with columns ``host``, ``path``, ``rule`` and ``verdict``; input columns of these names are replaced.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains where the page's path begins with the rule's. The longest
    fitting rule decides (``rule`` is its host and path); if a rule is listed
    with two verdicts, ``block`` wins. Pages that no rule fits get ``default``
    and a NULL rule. NULL and malformed addresses have an empty host and path.
    Each repeated row is kept.
    """
    listed = rules.filter(C("host").isNotNull() & C("path").isNotNull()).select(
        F.concat("host", "path").alias("key"), "host", "path", "verdict"
    )
    shape = listed.agg(
        F.count(F.lit(1)),
        F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(0)),
        F.collect_set(F.length("path")),  # no more values than characters in the longest path
    ).first()
    blocks = min(MOST_BLOCKS, max(1, shape[0] // 4))
    host, path = canonical(C(url))
    pages = pages.drop("host", "path", "rule", "verdict").withColumn("host", host).withColumn("path", path)
    hosts = F.array_distinct(F.array(*[F.substring_index("host", ".", -n) for n in range(1, shape[1] + 1)]).cast("array<string>"))
    beginnings = F.filter(
        F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sorted(shape[2])]).cast("array<string>"),
        lambda p: p.isNotNull(),
    )
    addresses = pages.select("host", "path").distinct()
    tried = (
        addresses.withColumn("h", F.explode(hosts))
        .withColumn("p", F.explode(beginnings))
        .withColumn("key", F.concat("h", "p"))
    )
    possible = _hashed(tried, blocks).join(F.broadcast(bloom_filter(listed, blocks)), "block")
    possible = possible.filter(C("bits").bitwiseAND(C("mask")) == C("mask")).select("host", "path", "h", "p", "key")
    entries = listed.select("key", C("host").alias("h"), C("path").alias("p"), "verdict")
    fitting = possible.join(entries, ["key", "h", "p"])
    best = fitting.groupBy("host", "path").agg(
        F.max(F.struct(F.length("key").alias("length"), F.length("h"), "key", "verdict")).alias("best")
    )
    return pages.join(best, ["host", "path"], "left").select(
        *[pages[c] for c in pages.columns],
        C("best.key").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
