"""Quality rules as a ledger: measure once, keep failures as bits, decide by policy.

``ledger`` evaluates every rule for every document in one pass and stores the
outcome as a bitmask next to the measurements. Which failures reject a
document is a separate, versioned policy, so changing a policy or asking what
a rule costs needs no second look at the texts.

All work is done by built-in Spark expressions within each row; nothing is
shuffled but the few distinct bitmasks that ``ablation`` counts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

C = F.col
SPACES = " \t\n\x0b\x0c\r"


class Rule(NamedTuple):
    """A condition on the measurements that marks a document as failing."""

    name: str
    fails: str


#: A rule's position is its bit; add new rules at the end only.
RULES = (
    Rule("too_few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbol_heavy", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("short_words", "word_chars < 2 * n_words"),
    Rule("long_words", "word_chars > 15 * n_words"),
)

#: Names of the rules that reject a document, by policy version.
POLICIES = {
    "length-and-repetition": ("too_few_words", "repeated_words"),
    "all-rules": tuple(r.name for r in RULES),
}


def mask_of(names: tuple[str, ...]) -> int:
    """Bitmask of the named rules."""
    known = [r.name for r in RULES]
    return sum(1 << known.index(n) for n in set(names))


def _bits(mask: int) -> Column:
    return F.lit(mask).cast("long")


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one more column, ``ledger``: measurements and the bitmask ``failures``.

    Words are runs of non-space characters. A NULL or empty text has no words,
    so it fails the length rule. Lines without a word are not counted. A word
    counts as repeated if any three-word window over it occurs twice in the
    text, compared by 64-bit digest. An input column named ``ledger`` is
    replaced; all others pass through, whatever their names. Repeated rows are
    each judged on their own.
    """
    packed = docs.drop("ledger").select(F.struct("*").alias("row"), F.coalesce(C(text), F.lit("")).alias("t"))
    trimmed = F.btrim("t", F.lit(SPACES))
    split = packed.select(
        "row",
        "t",
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \x09-\x0D]+")).alias("w"),
        F.filter(F.split("t", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("lines"),
    )
    counted = split.select(
        "row",
        F.size("w").alias("n_words"),
        F.length(F.array_join("w", "")).alias("word_chars"),
        (F.length("t") - F.length(F.regexp_replace("t", r"[#*$%&|<>]", ""))).alias("n_symbols"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.when(
            F.size("w") > 3,
            F.expr("transform(sequence(0, size(w) - 3), i -> xxhash64(w[i], w[i + 1], w[i + 2]))"),
        ).alias("grams"),
    )
    # Positions are only sorted for texts in which some window repeats.
    placed = counted.withColumn(
        "placed",
        F.when(
            F.size(F.array_distinct("grams")) < F.size("grams"),
            F.sort_array(F.transform("grams", lambda g, i: F.struct(g.alias("g"), i.alias("i")))),
        ),
    )
    repeated = placed.withColumn(
        "starts",
        F.expr(
            "sort_array(transform(filter(placed, (x, i) -> (i > 0 AND placed[greatest(i - 1, 0)].g = x.g)"
            " OR (i < size(placed) - 1 AND placed[least(i + 1, size(placed) - 1)].g = x.g)), x -> x.i))"
        ),
    )
    covered = F.expr(
        "aggregate(starts, named_struct('past', 0, 'n', 0),"
        " (a, s) -> named_struct('past', s + 3, 'n', a.n + s + 3 - greatest(a.past, s))).n"
    )
    measured = repeated.select(
        "row",
        *[C(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines")],
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )
    failures = sum((F.when(F.expr(r.fails), _bits(1 << i)).otherwise(_bits(0)) for i, r in enumerate(RULES)), _bits(0))
    measures = [c for c in measured.columns if c != "row"]
    # Exploding one element keeps filters on the ledger above it, so that nothing is measured again for them.
    entry = F.explode(F.array(F.struct(*measures, failures.alias("failures"))))
    return measured.select("row", entry.alias("ledger")).select("row.*", "ledger")


def passes(policy: str) -> Column:
    """True where the ledger has no failure that ``policy`` rejects."""
    return C("ledger.failures").bitwiseAND(_bits(mask_of(POLICIES[policy]))) == 0


def weight() -> Column:
    """Quality weight from 0.2 to 2 by the ledger's measurements, whatever the length of the text.

    It falls with the share of words that repeat, of lines that repeat, and of
    symbols per word, where one symbol in ten words is as bad as it gets.
    """

    def clean(bad: str, of: str, limit: float = 1.0) -> Column:
        words = F.greatest(C(f"ledger.{of}"), F.lit(1)) * limit
        return 1 - F.least(C(f"ledger.{bad}") / words, F.lit(1.0))

    return 0.2 + 1.8 * clean("n_repeat_words", "n_words") * clean("n_dup_lines", "n_lines") * clean("n_symbols", "n_words", 0.1)


def ablation(ledgered: DataFrame, policy: str) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and documents that only this rule rejects.

    Documents are first counted by distinct bitmask, so the texts' ledger is
    read once and only those few counts are compared with each rule. A rule that nothing
    fails has no row.
    """
    masks = (
        ledgered.select(C("ledger.failures").bitwiseAND(_bits(mask_of(POLICIES[policy]))).alias("mask"))
        .groupBy("mask")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rules = F.array(*[F.struct(F.lit(n).alias("rule"), _bits(mask_of((n,))).alias("bit")) for n in POLICIES[policy]])
    return (
        masks.select("mask", "n", F.explode(rules).alias("r"))
        .filter(C("mask").bitwiseAND(C("r.bit")) != 0)
        .groupBy(C("r.rule").alias("rule"))
        .agg(F.sum("n").alias("failing"), F.sum(F.when(C("mask") == C("r.bit"), C("n")).otherwise(0)).alias("only_this_rule"))
    )
