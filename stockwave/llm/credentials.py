"""Secrets in texts, single ones and those that only show as parts of one credential.

Three patterns are proof enough alone: an assignment to a name like password or
token, an access key id, and a long hexadecimal string.  Other parts are weak:
a user name, a mixed-character key or a service address is harmless in itself.
They are linked by an interval join: every part meets the parts of other kinds
within reach in the same text, and a weak one is reported only when its
complement is there.

Positions count code points, ends are exclusive.  All work is done in column
expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwave.llm.columns import cutter, let, running, running_totals
from stockwave.session import save_table

VALUE = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGN = r"(?i)(password|passwd|secret|token|api_?key)" + VALUE + r"([A-Za-z0-9+/_.=-]+)"
# Kinds in the order in which spans at one place are listed: pattern, role in a credential.
STRONG = {
    "assign": (ASSIGN, "secret"),
    "access": (r"AKIA[A-Z0-9]{14,}", "identifier"),
    "hex": (r"[0-9a-f]{16,}", "secret"),
}
WEAK = {
    "identifier": (r"(?i)(?<![a-z0-9])(?:access_?key_?id|client_?id|user_?name|user|login|account)" + VALUE
                   + r"[a-z0-9._@-]{3,}", "identifier"),
    "key": (r"(?i)(?<![a-z0-9])(?:access_?key|private_?key|client_?key|pwd|pass|credentials?)" + VALUE
            + r"[a-z0-9+/_.=-]{8,}", "secret"),
    "endpoint": (r"(?i)(?<![a-z0-9])(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://"
                 r"[a-z0-9._:@/-]+", "endpoint"),
}
KINDS = [*STRONG, *WEAK]
REACH = 300
SPAN = "array<struct<start:bigint,rank:int,stop:bigint>>"


def spans_of(text: Column, kind: str) -> Column:
    """Leftmost non-overlapping matches of one kind as an array of (start, rank of the kind, stop).

    Positions follow from the lengths of the matches and of the text between
    them.  An assignment's value must have 12 characters; a shorter one still
    uses up its match.
    """
    pattern = F.lit((STRONG | WEAK)[kind][0])
    pairs = F.filter(F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                                  F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit")), lambda z: z["hit"].isNotNull())

    def placed(found: Column) -> Column:
        ends = running_totals(F.transform(found, lambda z: (F.length(z["gap"]) + F.length(z["hit"])).cast("bigint")))
        both = F.arrays_zip(found.alias("found"), ends.alias("stop"))
        if kind == "assign":
            both = F.filter(both, lambda z: F.length(F.regexp_extract(z["found"]["hit"], ASSIGN, 2)) >= 12)
        return F.transform(both, lambda z: F.struct(
            (z["stop"] - F.length(z["found"]["hit"])).alias("start"), F.lit(KINDS.index(kind)).alias("rank"), z["stop"].alias("stop")))

    return F.when(F.regexp_like(text, pattern), let(pairs, placed).cast(SPAN)).otherwise(F.array().cast(SPAN))


def _role(rank: Column) -> Column:
    roles = F.array(*[F.lit(r) for _, r in (STRONG | WEAK).values()])
    return F.element_at(roles, rank + 1)


def linked_parts(parts: DataFrame, reach: int = REACH) -> DataFrame:
    """Weak spans whose complement lies within ``reach``: (key, linked), linked being an array of spans.

    ``parts`` has a text's key and its strong and weak spans.  Each text is
    divided into scopes of ``reach`` code points.  A part joins the scopes
    around its start, where the first and last part of each role answer whether
    one is near enough, so many parts in one place never pair up one by one.
    """
    every = (parts.filter(F.size("weak") > 0).select("key", F.explode(F.concat("strong", "weak")).alias("span")).distinct()
             .select("key", "span", _role(F.col("span.rank")).alias("role"), F.col("span.start").alias("at"),
                     F.floor(F.col("span.start") / reach).alias("scope")))
    scopes = (every.groupBy("key", "scope", F.col("role").alias("other")).agg(F.min("at").alias("first"), F.max("at").alias("last"))
              .withColumn("scope", F.explode(F.array(F.col("scope") - 1, F.col("scope"), F.col("scope") + 1))))
    near = (F.col("first") <= F.col("at") + reach) & (F.col("last") >= F.col("at") - reach) & (F.col("role") != F.col("other"))
    met = (every.filter(F.col("span.rank") >= len(STRONG)).join(scopes, ["key", "scope"]).filter(near)
           .groupBy("key", "span", "role").agg(F.collect_set("other").alias("others")))
    # An identifier needs a secret nearby, a secret an identifier or endpoint, and an endpoint both of the others.
    has = lambda role: F.array_contains("others", role)
    enough = (F.when(F.col("role") == "identifier", has("secret"))
              .when(F.col("role") == "secret", has("identifier") | has("endpoint"))
              .otherwise(has("identifier") & has("secret")))
    return met.filter(enough).groupBy("key").agg(F.collect_list("span").alias("linked"))


def find_secrets(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of every row as struct ``doc``, with its strong spans and all spans, both in order.

    A null text has none.  Texts are scanned where they lie; only the spans of
    texts with weak parts are shuffled, once for each distinct text.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    strong, weak = (F.flatten(F.array(*[spans_of(text, k) for k in kinds])) for kinds in (STRONG, WEAK))
    scanned = docs.select(F.struct(*keep).alias("doc"), F.sha2(text, 256).alias("key"),
                          F.array_sort(strong).alias("strong"), weak.alias("weak"))
    parts = save_table(scanned.filter(F.size("weak") > 0).select("key", "strong", "weak").distinct(), "weak-parts")
    linked = save_table(linked_parts(parts), "linked-parts")
    every = F.when(F.col("linked").isNull(), F.col("strong")).otherwise(F.array_sort(F.concat("strong", "linked")))
    return (scanned.drop("weak").join(linked, "key", "left").select("doc", "strong", every.alias("spans")))


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["rank"] + 1), s["start"].cast("string"), s["stop"].cast("string"))), ",")


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every span found replaced by ``mark``, overlapping ones by a single mark; n_chars follows the text.

    Texts without secrets stay as they are, null ones too.  Repeated rows are
    treated alike, all other columns are kept, and an empty table gives no rows.
    """
    text = F.col("doc.text")

    def rebuilt(cut) -> Column:
        def with_ends(ends: Column) -> Column:
            done = lambda i: F.when(i > 0, F.get(ends, i - 1)).otherwise(F.lit(0).cast("bigint"))
            marked = F.transform("spans", lambda s, i: F.when(s["start"] >= done(i), F.concat(cut(done(i), s["start"]), F.lit(mark))).otherwise(""))
            return F.concat(F.array_join(marked, ""), cut(F.element_at(ends, -1), F.length(text).cast("bigint")))
        return let(running(F.transform("spans", lambda s: s["stop"]), lambda last, stop: F.greatest(last, stop)), with_ends)

    found = find_secrets(docs, docs.columns)
    hit = F.size("spans") > 0
    new = found.select("doc", F.when(hit, cutter(text, rebuilt)).otherwise(text).alias("clean"), hit.alias("hit"))
    columns = {"text": F.col("clean")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(F.col("hit"), F.length("clean")).otherwise(F.col("doc.n_chars")).cast(docs.schema["n_chars"].dataType)
    return new.select(*[columns.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
