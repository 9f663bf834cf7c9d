"""Find secrets in texts, linking the parts of credentials that only matter together.

Three kinds are certain on their own: values assigned to a secret's name, access identifiers, and long
hex strings. Two kinds are weak: opaque 40-character keys and login names. A weak part is reported only
where a part that completes it lies within the same scope, a fixed number of code points: a key needs an
identifier or an endpoint, a login needs a secret. Scopes are joined as intervals, by cells.

Null and empty texts have no spans. Rows equal in id and text are scanned once and all get the result.
Positions count code points from 0; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.common import land, let, row_key, text_of

#: Kind -> pattern, least characters of the part in brackets, and what the part can be.
KINDS = {
    "assign": (r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, "secret"),
    "access": (r"(AKIA[A-Z0-9]{12,})", 16, "identifier"),
    "hex": (r"([0-9a-f]{32,})", 32, "secret"),
    "key": (r"(?<![A-Za-z0-9+/])((?=[a-z+/]*[A-Z0-9])(?=[A-Z+/]*[a-z0-9])[A-Za-z0-9+/]{40})(?![A-Za-z0-9+/=])", 40, "key"),
    "login": (r"""(?i)\b(?:user(?:name)?|login)["']?\x20*[:=]\x20*["']?([a-z0-9_.@-]+)""", 2, "login"),
    "endpoint": (r"""(?i)\b((?:https?|ftp|jdbc|postgres|mysql|mongodb|redis|amqp|s3)[a-z0-9+:]{0,20}://[^\x20\x09-\x0D"'<>]+)""", 8, "endpoint"),
}
CERTAIN = ("assign", "access", "hex")
#: Weak kind -> roles of which one must lie in its scope.
COMPLETED_BY = {"key": ("identifier", "endpoint", "login"), "login": ("secret", "key")}


def _matches(text: Column, kind: str) -> Column:
    """Each match of a kind in order: what lies before it, its length, and whether it is long enough."""
    pattern, least, _ = KINDS[kind]

    def measured(x: Column) -> Column:
        return F.transform(
            x["all"],
            lambda m, i: F.struct(
                F.lit(kind).alias("kind"), i.alias("place"), F.length(F.get(x["gaps"], i)).alias("gap"), F.length(m).alias("length"), (F.length(F.get(x["part"], i)) >= least).alias("valid")
            ),
        )

    every = lambda group: F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    found = F.struct(F.split(text, pattern, -1).alias("gaps"), every(0).alias("all"), every(1).alias("part"))
    empty = F.array().cast("array<struct<kind:string,place:int,gap:int,length:int,valid:boolean>>")
    return F.when(text.rlike(pattern), let(found, measured)).otherwise(empty)


def parts(found: DataFrame) -> DataFrame:
    """Positions of all valid parts. A match starts after all earlier gaps and matches."""
    each = found.filter(F.size("matches") > 0).dropDuplicates(["key"]).select("key", F.inline("matches"))
    so_far = Window.partitionBy("key", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(so_far).cast("long")
    return each.select("key", "kind", "valid", (end - F.col("length")).alias("start"), end.alias("end")).filter("valid").drop("valid")


def linked(found: DataFrame, scope: int) -> DataFrame:
    """Weak parts with a part that completes them at most ``scope`` code points away."""
    cells = lambda start, end: F.explode(F.sequence(F.floor(start / scope), F.floor(end / scope)))
    role = F.create_map(*(F.lit(x) for kind, (_, _, role) in KINDS.items() for x in (kind, role)))
    needs = F.create_map(*(x for kind, roles in COMPLETED_BY.items() for x in (F.lit(kind), F.array(*map(F.lit, roles)))))
    weak = found.filter(F.col("kind").isin(*COMPLETED_BY)).select("*", needs[F.col("kind")].alias("needs"), cells(F.col("start") - scope, F.col("end") + scope).alias("cell"))
    other = found.select(F.col("key").alias("other_key"), role[F.col("kind")].alias("role"), F.col("start").alias("from"), F.col("end").alias("to"), cells(F.col("start"), F.col("end")).alias("other_cell"))
    near = (F.col("key") == F.col("other_key")) & (F.col("cell") == F.col("other_cell")) & F.array_contains("needs", F.col("role")) & (F.col("from") <= F.col("end") + scope) & (F.col("to") >= F.col("start") - scope)
    return weak.join(other, near, "left_semi").select("key", "kind", "start", "end").distinct()


def secrets(docs: DataFrame, scope: int = 200, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Id, row key and ``spans`` (start, rank, kind, end) of every document, sorted by start, then kind."""
    scanned = docs.select(F.col(doc_id).alias("doc_id"), row_key(F.col(doc_id), text_of(text)).alias("key"), F.concat(*(_matches(text_of(text), kind) for kind in KINDS)).alias("matches"))
    scanned = land(scanned, "secret-matches")
    found = land(parts(scanned), "secret-parts")
    spans = found.filter(F.col("kind").isin(*CERTAIN)).select("key", "kind", "start", "end").union(linked(found, scope))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    by_row = spans.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "kind", "end"))).alias("spans"))
    none = F.array().cast(by_row.schema["spans"].dataType)
    return scanned.select("doc_id", "key").join(by_row, "key", "left").select("doc_id", "key", F.coalesce("spans", none).alias("spans"))


def redact(docs: DataFrame, scope: int = 200, mark: str = "[SECRET]", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with every secret replaced by ``mark``; all else stays."""
    spans = secrets(docs, scope, doc_id, text).filter(F.size("spans") > 0).dropDuplicates(["key"])
    each = spans.select("key", F.inline("spans"))
    earlier = Window.partitionBy("key").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    kept = each.withColumn("from", F.coalesce(F.max("end").over(earlier), F.lit(0))).filter("end > from")
    # A span that overlaps the one before it leaves nothing between them and adds no second mark.
    pieces = kept.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("from", "start"))).alias("pieces"), F.max("end").alias("rest"))
    pieces = land(pieces.withColumnRenamed("key", "secret_key"), "secret-pieces")
    rows = docs.select(F.struct("*").alias("row"), row_key(F.col(doc_id), text_of(text)).alias("row_key"))
    whole = F.col("row")[text]
    cut = lambda start, end: F.substring(whole, (start + 1).cast("int"), (end - start).cast("int"))
    before = F.transform("pieces", lambda p, i: F.when((p["start"] > p["from"]) | (i == 0), F.concat(cut(p["from"], p["start"]), F.lit(mark))).otherwise(""))
    clean = F.when(F.col("secret_key").isNull(), whole).otherwise(F.concat(F.array_join(before, ""), cut(F.col("rest"), F.length(whole).cast("long"))))
    joined = rows.join(pieces, F.col("row_key") == F.col("secret_key"), "left").select("row", clean.alias("clean"))
    return joined.select(*((F.col("clean") if c == text else F.col("row")[c]).alias(c) for c in docs.columns))
