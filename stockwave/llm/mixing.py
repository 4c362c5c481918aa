"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, served at a rate
given by its target.  A document's virtual finish time is its source's words
up to its end, divided by the target; sorting all documents by that time
interleaves the sources in proportion at every point of the mix.  A source
that must give more than it has starts over, up to a set number of times.

The total budget is the sum of the targets, so it is spent exactly when the
virtual clock reaches 1: that is where the queue is truncated.  The document in
service there is cut, at most one in each source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwave.session import save_table

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """Target of each source: (source, source_size, target), from rows of (source, size).

    Sources in order, null last, take the ``weights`` in turn and share the sum
    of all sizes.  No target exceeds ``most`` times its source's size; what is
    over is shared by weight among the others.  The result is the level at
    which every source has the lesser of its cap and its weight times the
    level; caps are reached in the order of cap by weight, so running totals in
    that order tell which ones.  This works on one row for each source.
    """
    own = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    cap = (F.col("source_size") * most).cast("double")
    ratio = Window.orderBy("ratio", "turn")
    before, after = ratio.rowsBetween(Window.unboundedPreceding, -1), ratio.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after))
    ranked = (own.withColumn("turn", turn).withColumn("weight", weight).withColumn("cap", cap)
              .withColumn("ratio", F.col("cap") / F.col("weight"))
              .withColumn("total", F.sum("source_size").over(Window.partitionBy()).cast("double"))
              .withColumn("level", level))
    # All sources before the first whose cap is not reached get their caps.  The level there holds for
    # the rest, and it is the highest of those that follow.
    final = F.max(F.when(F.col("ratio") >= F.col("level"), F.col("level"))).over(Window.partitionBy())
    return (ranked.withColumn("final", final)
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("final") * F.col("weight"), F.col("cap"))).alias("target")))


def queue(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, seed: int = 17,
          slots: int | None = None, keep: list[str] | None = None) -> DataFrame:
    """Every row of ``docs`` with its place in the mix; column ``doc`` holds its columns, or those in ``keep``.

    Adds size, source_size, target, ``ends`` (words of its source up to its
    end) and ``taken`` (words that the mix takes of it, repeats counted).  The
    shuffled order comes from a hash of id and text, so reruns agree.  A source
    is counted in ``slots`` parts first, and each part continues from the sum
    of those before, so no task sees a whole source.  Parts are ranges of the
    shuffled order, so their number, by default four for each shuffle partition
    and 1024 at least, doesn't change the mix.  A null text has size 0
    and is never taken; null sources are one source.
    """
    slots = slots or max(1024, 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    row = F.struct(*(keep or docs.columns))
    sized = docs.select(row.alias("doc"), docs["source"].alias("source"), word_count(docs["text"]).alias("size"),
                        F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]).alias("draw"))
    sized = sized.withColumn("slot", F.floor((F.shiftright("draw", 32) + (1 << 31)) * slots / float(1 << 32)).cast("int"))
    parts = save_table(sized.groupBy("source", "slot").agg(F.sum("size").alias("size")), "mix-slots")
    targets = save_table(source_targets(parts, weights, most), "mix-targets")
    earlier = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("source", "slot", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base"))
    # One small row for each part; the null-safe keys keep the null source.
    known = save_table(bases.alias("b").join(targets.alias("t"), F.expr("b.source <=> t.source"))
                       .select(F.col("b.source").alias("of"), F.col("b.slot").alias("part"), "base", "source_size",
                               "target"), "mix-bases")
    run = (Window.partitionBy("source", "slot").orderBy("draw", "size")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (sized.withColumn("upto", F.sum("size").over(run))
              .join(known, F.col("source").eqNullSafe(F.col("of")) & (F.col("slot") == F.col("part")))
              .withColumn("ends", F.col("upto") + F.col("base")))
    rounds = [F.greatest(F.lit(0), F.least(F.col("size"), F.floor(F.col("target")) - F.lit(r) * F.col("source_size")
                                           - F.col("ends") + F.col("size"))) for r in range(most)]
    return placed.select("doc", "size", "source_size", "target", "ends",
                         sum(rounds[1:], rounds[0]).cast("bigint").alias("taken"))


def virtual_finish() -> Column:
    """A document's virtual finish time when its source first serves it."""
    return F.try_divide(F.col("ends"), F.col("target"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """``docs`` as the mix delivers them: repeated, cut or left out to meet the targets, sorted by virtual finish time.

    A cut document keeps its first words; n_chars follows the text.
    """
    turns = F.explode(F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1))
    served = (queue(docs, weights, most).filter(F.col("taken") > 0).withColumn("turn", turns)
              .withColumn("finish", (F.col("ends") + F.col("turn") * F.col("source_size")) / F.col("target"))
              .withColumn("words", F.least(F.col("size"), F.col("taken") - F.col("turn") * F.col("size"))))
    whole = F.col("words") == F.col("size")
    pieces = F.regexp_extract_all(F.col("doc.text"), F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    text = F.when(whole, F.col("doc.text")).otherwise(F.array_join(F.slice(pieces, F.lit(1), F.col("words").cast("int")), ""))
    columns = {"text": text, "n_chars": F.when(whole, F.col("doc.n_chars")).otherwise(F.length(text))
               } if "n_chars" in docs.columns else {"text": text}
    return served.sort("finish").select(*[columns.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
