"""Spelling variants: words of a corpus that are one edit away from a much more frequent one.

Two words one edit apart share their first half or, read backwards, the rest,
so words only meet those with which they share one of the two.  Such a group is
a sorted list.  Each word scans it with a matrix of edit distances, of which
only the band within one edit is kept.  Rows are kept for the letters that a
word of the list shares with the one before it, and once every value in a row
exceeds one edit, all words that share the letters up to there are skipped.
All words of a block of groups take their steps together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from stockwave.session import new_run_path, save_table

WORD = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCK = 200_000
GROUP = 100_000
FAR = 9


def count_words(docs: DataFrame, letters: int = 5, times: int = 3) -> DataFrame:
    """(word, n) of the words with at least ``letters`` code points that occur at least ``times`` times in all texts.

    A word is an unbroken row of Latin letters, of which A-Z are lower-cased.
    """
    found = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(WORD), F.lit(0))
    return (docs.select(F.explode(found).alias("word")).filter(F.length("word") >= letters)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= times))


def half(word: Column, other: Column | None = None) -> Column:
    """The first half, rounded down, of the shorter of two words, taken from ``word``."""
    shorter = F.length(word) if other is None else F.least(F.length(word), F.length(other))
    return F.substring(word, F.lit(1), F.floor(shorter / 2).cast("int"))


def in_groups(words: DataFrame, limit: int) -> DataFrame:
    """Each word in the groups in which it can meet a near one, at most about ``limit`` words in one group.

    A group holds the words of one length and those longer by one that share
    the shorter ones' first half, or backwards their other half.  Larger groups
    are cut into parts by a hash, and each pair of parts is a group.
    """
    size = F.length("word")
    head = F.floor(F.col("of") / 2).cast("int")
    places = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("of")).select(
        "word", "n", (size == F.col("of")).alias("short"), F.explode(F.array(
            F.struct(F.lit(False).alias("tail"), F.col("word").alias("read"), F.col("of"), head.alias("shared")),
            F.struct(F.lit(True).alias("tail"), F.reverse("word").alias("read"), F.col("of"), (F.col("of") - head).alias("shared")))).alias("at"))
    placed = places.select(
        "word", "n", "short", "at.tail", F.concat_ws(":", F.col("at.tail").cast("int"), "at.of", F.substring("at.read", F.lit(1), F.col("at.shared"))).alias("shared"),
        F.substring("at.read", F.col("at.shared") + 1, size).alias("rest"))
    large = save_table(placed.groupBy("shared").count().filter(F.col("count") > limit)
                       .select("shared", F.ceil(F.col("count") * 2 / limit).alias("parts")), "large-word-groups")
    parts = F.coalesce("parts", F.lit(1))
    tile = lambda i: F.struct(F.least(i, "part").alias("a"), F.greatest(i, "part").alias("b"))
    return (placed.join(large, "shared", "left").withColumn("part", F.pmod(F.xxhash64("word"), parts))
            .withColumn("tile", F.explode(F.transform(F.sequence(F.lit(0).cast("bigint"), parts - 1), tile)))
            .select("shared", "tile", "rest", "word", "n", "short", "tail", F.when(F.col("tile.a") != F.col("tile.b"), F.col("part")).alias("side")))


def _common_prefixes(code: np.ndarray, start: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Letters that each word shares with the one before it; -1 for the first of a group, and one such value more."""
    shared = np.zeros(len(size) + 1, np.int64)
    at = np.flatnonzero(~first)
    depth = 0
    while len(at):
        at = at[(size[at] > depth) & (size[at - 1] > depth)]
        at = at[code[start[at] + depth] == code[start[at - 1] + depth]]
        shared[at] += 1
        depth += 1
    shared[:-1][first] = -1
    shared[-1] = -1
    return shared


def scan_groups(rests: list[str], first: np.ndarray, asks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (asking word, word) of one group whose texts are exactly one edit apart, as positions.

    ``rests`` are sorted and distinct within each group, ``first`` marks where a group starts.
    """
    size = np.fromiter(map(len, rests), np.int64, len(rests))
    start = np.cumsum(size) - size
    code = np.frombuffer("".join(rests).encode("utf-32-le", "surrogatepass") + bytes(12), "<u4")
    shared = _common_prefixes(code, start, size, first)
    # The next word that shares fewer letters with its predecessor than this one does.
    jump = np.minimum(np.arange(1, len(shared) + 1), len(rests))
    while len(on := np.flatnonzero((shared[jump] >= shared) & (shared >= 0))):
        jump[on] = jump[jump[on]]
    opening = np.flatnonzero(first)
    group = np.cumsum(first) - 1
    end = np.append(opening[1:], len(rests))[group]
    q = np.flatnonzero(asks & (end - opening[group] > 1))
    # Row d of a word's matrix holds the edits from the list's first d letters to the word's first d - 1, d and d + 1.
    base = np.cumsum(size[q] + 3) - (size[q] + 3)
    rows = np.full((3, int((size[q] + 3).sum())), FAR, np.int8)
    rows[1, base], rows[2, base] = 0, 1
    at, depth = opening[group[q]], np.zeros(len(q), np.int64)
    hits = []
    while len(q):
        own, long, row = start[q] + depth, size[q], base + depth
        letter = code[start[at] + depth]
        low, mid, high = rows[0, row], rows[1, row], rows[2, row]
        new_low = np.minimum(mid + 1, low + (letter != code[own - 1]))
        new_low[depth > long] = FAR
        new_mid = np.minimum(np.minimum(mid + (letter != code[own]), high + 1), new_low + 1)
        new_mid[depth >= long] = FAR
        new_high = np.minimum(high + (letter != code[own + 1]), new_mid + 1)
        new_high[depth + 1 >= long] = FAR
        depth = depth + 1
        rows[0, row + 1], rows[1, row + 1], rows[2, row + 1] = new_low, new_mid, new_high
        over = np.minimum(np.minimum(new_low, new_mid), new_high) > 1
        ended = depth == size[at]
        edits = np.where(long == depth, new_mid, np.where(long < depth, new_low, new_high))
        hit = ended & (edits == 1) & (np.abs(long - depth) <= 1)
        if hit.any():
            hits.append((q[hit], at[hit]))
        on = over | ended
        ahead = at + on
        while len(far := np.flatnonzero(over & (shared[ahead] >= depth))):
            ahead[far] = jump[ahead[far]]
        depth = np.where(on, np.minimum(shared[ahead], depth), depth)
        at = ahead
        left = depth >= 0
        if not left.all():
            q, at, depth, base = q[left], at[left], depth[left], base[left]
    if not hits:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(side) for side in zip(*hits))


def near_words(words: DataFrame, limit: int = GROUP) -> DataFrame:
    """(word, near, near_n) for every two of the distinct ``words`` that are one edit apart, once for each of the two."""
    grouped = in_groups(words, limit)

    def near(rows: pa.Table) -> pa.RecordBatch:
        shared, tile = rows.column("shared").combine_chunks(), rows.column("tile").combine_chunks()
        key = [pa.compute.run_end_encode(c).run_ends.to_numpy() for c in (shared, tile.field("a"), tile.field("b"))]
        first = np.zeros(rows.num_rows + 1, bool)
        first[np.concatenate([[0], *key])] = True
        short = rows.column("short").to_numpy()
        a, b = scan_groups(rows.column("rest").to_pylist(), first[:-1], short)
        side = rows.column("side").fill_null(-1).to_numpy()
        apart = (side[a] != side[b]) | (side[a] < 0)
        a, b = a[apart], b[apart]
        longer = ~short[b]
        one, other = np.concatenate([a, b[longer]]), np.concatenate([b, a[longer]])
        word, n = rows.column("word"), rows.column("n")
        found = pa.table({"word": word.take(one), "near": word.take(other), "near_n": n.take(other), "tail": rows.column("tail").take(one)})
        return found.combine_chunks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size < BLOCK:
                continue
            rows = pa.Table.from_batches(held)
            # The last group may go on in the next batch.
            last = rows.slice(size - 1).select(["shared", "tile"]).to_pylist()[0]
            cut = size - 1
            while cut and rows.slice(cut - 1, 1).select(["shared", "tile"]).to_pylist()[0] == last:
                cut -= 1
            if cut:
                yield from near(rows.slice(0, cut)).to_batches()
            held, size = rows.slice(cut).to_batches(), size - cut
        if size:
            yield from near(pa.Table.from_batches(held)).to_batches()

    pairs = (grouped.repartition("shared", "tile").sortWithinPartitions("shared", "tile", "rest")
             .mapInArrow(run, "word string, near string, near_n bigint, tail boolean"))
    # Words that share their first half as well have met there already.
    return pairs.filter(~F.col("tail") | (half(F.col("word"), F.col("near")) != half(F.col("near"), F.col("word")))).drop("tail")


def follow(forms: DataFrame) -> DataFrame:
    """(word, root) of each row (word, form): the end of its chain of forms, which must not be circular.

    Every round doubles the steps looked ahead, and is written as a table.
    """
    path = new_run_path(forms.sparkSession, "spelling-roots")
    roots = save_table(forms.select("word", F.col("form").alias("root")), "roots", f"{path}/0")
    for i in range(1, 64):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = Observation(f"moved-{i}")
        step = (roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
                .observe(moved, F.count_if("moved").alias("n")).drop("moved"))
        roots = save_table(step, "roots", f"{path}/{i}")
        if not moved.get["n"]:
            break
    return roots


def spelling_variants(docs: DataFrame, letters: int = 5, times: int = 3, ratio: float = 2.0, limit: int = GROUP) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word that ``count_words`` finds in the texts.

    ``n_near`` is the number of words one edit away.  The one of them with the
    largest n (of equal ones the first in code-point order) is the word's
    ``form`` if it is at least ``ratio``, which must exceed 1, times as
    frequent; ``root`` is the last word on the chain of forms, the word itself
    if it has none.  Null texts hold no words; an empty table gives no rows.
    """
    words = save_table(count_words(docs, letters, times), "words")
    best = near_words(words, limit).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best"))
    enough = -F.col("best.n") >= ratio * F.col("n")
    known = save_table(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(enough, F.col("best.word")).alias("form"), F.when(enough, -F.col("best.n")).alias("form_n")), "word-forms")
    roots = follow(known.filter(F.col("form").isNotNull()))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
