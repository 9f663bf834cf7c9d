"""Allow or block URLs by host and path rules, and judge the rest by how they are spelt.

URLs that a rule decides teach two character models, one of allowed and one of blocked URLs. Each model
predicts a character from the six before it, and leans on shorter contexts where longer ones are rare. A
URL's score is the mean log-likelihood difference per character. The block threshold is calibrated on
labelled URLs that the models have not seen, so that few allowed ones fall below it.

Characters count as they are, so the models tell digits, letter cases and scripts apart, and their table grows
with the URLs. Each sequence of characters is valued once, then looked up wherever it occurs.

Null URLs and URLs without ``://`` have an empty host and path and match no rule. Without labelled URLs of
both kinds there is nothing to learn, and URLs without a rule are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.common import land, lower_ascii

#: Most characters before each one that the models look at.
CONTEXT = 6
#: Stands for what is before and after a URL. No text holds this code point.
EDGE = "\uffff"
#: Weight of the shorter context, in occurrences of the longer one.
BACKOFF = 4.0
#: Sequences that make up more than one in FREQUENT of all are sent to every task, so no task gets all their uses.
FREQUENT = 10_000


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A to Z lower-cased, and path of a URL; both empty if there is no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda n: F.regexp_extract(F.coalesce(url, F.lit("")), pattern, n)
    return lower_ascii(part(1)), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits a URL and its verdict, or nulls. Rules read ``host/path``."""
    rule = verdict = F.lit(None).cast("string")
    for name in sorted(rules, key=len):
        domain, _, start = name.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        rule, verdict = F.when(fits, name).otherwise(rule), F.when(fits, rules[name]).otherwise(verdict)
    return rule, verdict


def sequences(url: Column) -> Column:
    """For each character of a URL and for its end: the CONTEXT characters before it and itself."""
    padded = F.concat(F.lit(EDGE * CONTEXT), F.coalesce(url, F.lit("")), F.lit(EDGE))
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{CONTEXT + 1}}}))."), F.lit(1))


def likelihood_ratios(counts: DataFrame) -> DataFrame:
    """Adds ``ratio`` to each sequence: 1000 (log P(last character | allowed) - log P(last character | blocked)).

    ``counts`` has each ``sequence`` once, with its uses in ``allow`` and ``block`` URLs.
    """
    shorter = None
    for size in range(1, CONTEXT + 2):
        ending = F.substring("sequence", CONTEXT + 2 - size, size).alias("sequence")
        level = counts.groupBy(ending).agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")) if size <= CONTEXT else counts
        context = Window.partitionBy(F.substring("sequence", 1, size - 1))
        level = level.select("*", *(F.sum(v).over(context).alias(f"{v}_context") for v in ("allow", "block")), F.count(F.lit(1)).over(context).alias("symbols"))
        if shorter is None:
            chance = lambda v: (F.col(v) + 1) / (F.col(f"{v}_context") + F.col("symbols"))
        else:
            level = level.withColumn("ending", F.substring("sequence", 2, size - 1)).join(shorter, "ending")
            chance = lambda v: (F.col(v) + BACKOFF * F.col(f"{v}_shorter")) / (F.col(f"{v}_context") + BACKOFF)
        shorter = level.select(F.col("sequence").alias("ending"), *(chance(v).alias(f"{v}_shorter") for v in ("allow", "block")))
    return level.select("sequence", "uses", F.round(1000 * (F.log(chance("allow")) - F.log(chance("block")))).cast("bigint").alias("ratio"))


def scores(rows: DataFrame) -> DataFrame | None:
    """``id`` and ``score`` of each row's ``url``, or None without URLs of both kinds to learn from.

    The models learn from the rows that have a ``verdict`` and are not ``held_out``.
    """
    taught = lambda v: F.count(F.when((F.col("verdict") == v) & ~F.col("held_out"), 1)).alias(v)
    uses = rows.select("id", "verdict", "held_out", F.explode(sequences(F.col("url"))).alias("sequence"))
    counts = land(uses.groupBy("sequence").agg(F.count(F.lit(1)).alias("uses"), taught("allow"), taught("block")), "url-sequences")
    total, allowed, blocked = counts.agg(F.sum("uses"), F.sum("allow"), F.sum("block")).first()
    if not allowed or not blocked:
        return None
    ratios = land(likelihood_ratios(counts), "url-ratios").select("sequence", "ratio", (F.col("uses") > total / FREQUENT).alias("frequent"))
    frequent = F.broadcast(ratios.filter("frequent").select("sequence", "ratio"))
    uses = uses.select("id", "sequence")
    rare = uses.join(frequent, "sequence", "left_anti").join(ratios.filter("not frequent").select("sequence", "ratio"), "sequence")
    return uses.join(frequent, "sequence").union(rare).groupBy("id").agg((F.sum("ratio") / F.count(F.lit(1)) / 1000).alias("score"))


def judge(pages: DataFrame, rules: dict[str, str], loss: float = 0.02, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Id, host, path, rule, verdict and score of every URL.

    At most about ``loss`` of the allowed URLs held out for calibration score below the threshold.
    """
    host, path = split_url(F.col(url))
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    rows = rows.select("*", rule.alias("rule"), verdict.alias("verdict"), (F.xxhash64("url") % 2 == 0).alias("held_out"))
    rows = land(rows.withColumn("id", F.monotonically_increasing_id()), "urls")
    found = scores(rows)
    if found is None:
        return rows.select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"), F.lit(None).cast("double").alias("score"))
    judged = land(rows.join(found, "id").drop("id", "url"), "url-scores")
    threshold = judged.filter("held_out and verdict = 'allow'").agg(F.percentile_approx("score", F.lit(loss), F.lit(10_000))).first()[0]
    learned = F.when(F.col("score") < F.lit(threshold).cast("double"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"), "score")
