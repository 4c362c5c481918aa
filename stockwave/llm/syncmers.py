"""Document fingerprints from closed syncmers of words.

A run of k words is an anchor when the least hash among its inner runs of s
words is that of its first or its last one.  Whether a run is an anchor depends
on its own words alone, so a passage has the same anchors wherever it stands,
and two anchors are never more than k - s words apart.  A fingerprint lists a
text's anchors in order.  Two texts are compared by the anchors that both have
at the same distance from each other, so order, position and repeats count.
All work is done in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwave.llm.columns import let

SPACE = r"[\x20\x09-\x0D]+"
LOWEST = -(1 << 63)
WORDS, INNER = 5, 2


def placed_anchors(text: Column, k: int = WORDS, s: int = INNER) -> Column:
    """Anchors of a text in order, as array<bigint>; empty for a null text or one without words.

    The upper half of each is the anchor's hash, the lower half twice the number of its first word.

    A text is framed by marks, ``k - 1`` before its first word and one after its
    last.  The inner run that holds the last mark counts as the least of all, so
    the first and last words of any text are in an anchor, and every word is.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")
    mark = lambda name: F.xxhash64(F.lit(name), F.lit("mark"))

    def chosen(runs: Column, framed: Column) -> Column:
        inner = k - s + 1
        starts = F.filter(F.sequence(F.lit(1), F.size(framed) - k + 1), lambda i: F.array_min(F.slice(runs, i, F.lit(inner)))
                          == F.least(F.element_at(runs, i), F.element_at(runs, i + inner - 1)))
        return F.transform(starts, lambda i: F.shiftleft(F.hash(F.slice(framed, i, F.lit(k))).cast("bigint"), 32)
                           .bitwiseOR(F.shiftleft(i.cast("bigint"), 1)))

    def of_words(hashes: Column) -> Column:
        framed = F.concat(F.array_repeat(mark("start"), k - 1), hashes, F.array(mark("end")))
        runs = lambda all_words: F.concat(F.transform(F.sequence(F.lit(1), F.size(all_words) - s), lambda i: F.xxhash64(F.slice(all_words, i, F.lit(s)))),
                                          F.array(F.lit(LOWEST)))
        return F.when(F.size(hashes) > 0, let(framed, lambda f: let(runs(f), lambda r: chosen(r, f)))).otherwise(F.array().cast("array<bigint>"))

    return let(F.transform(words, lambda w: F.xxhash64(w)), of_words)


def hashes_of(placed: Column) -> Column:
    """The hashes of placed anchors, as array<int>."""
    return F.transform(placed, lambda a: F.shiftright(a, 32).cast("int"))


def anchors(text: Column, k: int = WORDS, s: int = INNER) -> Column:
    """Hashes of a text's anchors in order, as array<int>."""
    return hashes_of(placed_anchors(text, k, s))


def fingerprint_text(found: Column) -> Column:
    """Anchors as text, eight hexadecimal digits each."""
    return F.lower(F.array_join(F.transform(found, lambda a: F.lpad(F.hex(a.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Shared by all placed anchors of two texts, from 0 to 1; two texts without words are alike.

    Anchors are shared when they are equal once one text is moved by a number
    of words, the one that most neighbouring pairs of equal anchors agree on.
    """
    def moves(both: Column) -> Column:
        # Equal anchors of the two texts are neighbours here, and those of ``b`` are odd.
        def move(x: Column, i: Column) -> Column:
            y = F.get(both, i + 1)
            pair = (F.shiftright(x, 32) == F.shiftright(y, 32)) & (x.bitwiseXOR(y).bitwiseAND(F.lit(1)) == 1)
            return F.when(pair, F.when(x.bitwiseAND(F.lit(1)) == 0, y - x).otherwise(x - y) - 1)
        return F.sort_array(F.array_compact(F.transform(both, move)))

    def most_common(found: Column) -> Column:
        state = lambda last, run, best, most: F.struct(last.alias("last"), run.alias("run"), best.alias("best"), most.alias("most"))
        none, zero = F.lit(None).cast("bigint"), F.lit(0)

        def count(s: Column, x: Column) -> Column:
            run = F.when(s["last"] == x, s["run"] + 1).otherwise(F.lit(1))
            return state(x, run, F.when(run > s["most"], x).otherwise(s["best"]), F.greatest(run, s["most"]))
        return F.aggregate(found, state(none, zero, none, zero), count, lambda s: s["best"])

    def shared(move: Column) -> Column:
        return F.when(move.isNull(), 0).otherwise(F.size(F.array_intersect(F.transform(a, lambda x: F.try_add(x, move)), b)))

    both = F.sort_array(F.concat(a, F.transform(b, lambda x: x + 1)))
    every = F.size(a) + F.size(b)
    return F.when(every == 0, 1.0).otherwise(let(let(let(both, moves), most_common), lambda m: let(shared(m), lambda n: n / (every - n))))


def fingerprint_documents(docs: DataFrame, k: int = WORDS, s: int = INNER) -> DataFrame:
    """(doc_id, anchors, fingerprint) of every row: the text's placed anchors, and their hashes as text.

    Null texts, and those without words, have no anchors and an empty
    fingerprint.  Repeated rows and null ids are treated like any other, and an
    empty table gives no rows.
    """
    found = docs.select(F.col("doc_id").cast("bigint"), placed_anchors(F.col("text"), k, s).alias("anchors"))
    return found.withColumn("fingerprint", fingerprint_text(hashes_of(F.col("anchors"))))
