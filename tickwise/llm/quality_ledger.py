"""Quality rules as a ledger: each rule runs once per document and leaves one failure bit.

The ledger keeps the measurements and the failure bits. Policies are versioned sets of rules, so
changing a policy, or asking what one rule costs, is bit arithmetic on the ledger and never reads
the texts again.

Null and empty texts measure zero everywhere and fail ``few_words``. Repeated rows are judged
alike.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.common import let, words

SYMBOLS = "[#*$%&|<>]"

#: Rule name -> test over the measurements, true where the document fails. The order fixes the bits.
RULES = {
    "few_words": lambda m: m.n_words < 50,
    "repeated_words": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "symbols": lambda m: 10 * m.n_symbols > m.n_words,
    "repeated_lines": lambda m: 2 * m.n_dup_lines > m.n_lines,
    "capitals": lambda m: 2 * m.n_capitals > m.word_chars,
    "long_words": lambda m: m.word_chars > 20 * m.n_words,
}

#: Policy version -> rules whose failure rejects a document.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "strict-1": tuple(RULES),
}


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _repeated_words(w: Column) -> Column:
    """Words covered by a three-word window that occurs at least twice.

    Windows are sorted by hash with their position in the low bits, so equal windows become
    neighbours; neighbours are then compared word by word.
    """
    bits = F.length(F.bin(F.size(w)))
    up, down = (lambda x, n, f=f: F.call_function(f, x, n) for f in ("shiftleft", "shiftrightunsigned"))

    def repeated(bits: Column) -> Column:
        window = lambda i: F.slice(w, i.cast("int") + 1, 3)
        place = lambda key: key.bitwiseAND(up(F.lit(1).cast("long"), bits) - 1)
        keys = F.transform(w, lambda x, i: up(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)), bits).bitwiseOR(i.cast("long")))

        def places(s: Column) -> Column:
            same = lambda key, other: (down(key, bits) == down(other, bits)) & (window(place(key)) == window(place(other)))
            return F.filter(s, lambda key, i: same(key, F.get(s, i + 1)) | same(key, F.when(i > 0, F.get(s, i - 1))))

        found = let(F.sort_array(F.slice(keys, 1, F.size(w) - 2)), places)
        return let(F.sort_array(F.transform(found, place)), covered)

    def covered(at: Column) -> Column:
        reach = F.transform(at, lambda p, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n)

    return F.when(F.size(w) < 4, F.lit(0).cast("long")).otherwise(let(bits, repeated))


def measure(text: Column) -> Column:
    """A struct of what the rules look at, from one whole text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    kept = lambda pattern: F.length(F.regexp_replace(text, pattern, "")).cast("long")
    by_line = let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    by_word = let(words(text), lambda w: F.struct(F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), _repeated_words(w).alias("repeated")))
    return let(
        F.struct(by_word.alias("w"), by_line.alias("l")),
        lambda x: F.struct(
            x.w.n.cast("long").alias("n_words"),
            x.w.chars.cast("long").alias("word_chars"),
            kept("[^#*$%&|<>]+").alias("n_symbols"),
            (x.l.n - x.l.distinct).cast("long").alias("n_dup_lines"),
            x.w.repeated.alias("n_repeat_words"),
            x.l.n.cast("long").alias("n_lines"),
            kept(r"\P{Lu}+").alias("n_capitals"),
        ),
    )


def ledger(text: Column) -> Column:
    """The measurements of a text as ``m`` and its failed rules as bits of ``failures``."""

    def bits(m: Column) -> Column:
        failed = (F.when(test(m), F.lit(1 << i)).otherwise(0) for i, test in enumerate(RULES.values()))
        return F.struct(m.alias("m"), reduce(lambda a, b: a.bitwiseOR(b), failed).cast("long").alias("failures"))

    return let(measure(text), bits)


def passes(failures: Column, policy: str) -> Column:
    """Whether a document with these failure bits is kept under a policy."""
    return failures.bitwiseAND(mask(POLICIES[policy])) == 0


def ablation(failures: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: how many documents fail it, and how many only it rejects.

    ``failures`` has the bits in a column of that name. Documents are first counted per
    distinct bit pattern, so only the patterns are spread over the rules.
    """
    whole = mask(POLICIES[policy])
    rules = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(mask((rule,))).cast("long").alias("bit")) for rule in POLICIES[policy]))
    patterns = failures.groupBy(F.col("failures").bitwiseAND(whole).alias("failures")).count()
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))
    return (
        patterns.select("failures", "count", F.inline(rules))
        .groupBy("rule")
        .agg(count(F.col("failures").bitwiseAND(F.col("bit")) != 0).alias("n_failed"), count(F.col("failures") == F.col("bit")).alias("n_only"))
    )


def keep_good(docs: DataFrame, policy: str, text: str = "text") -> DataFrame:
    """The documents that a policy keeps, with all their columns."""
    return docs.filter(passes(ledger(F.col(text)).failures, policy))
