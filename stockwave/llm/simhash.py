"""SimHash near-duplicates: a binary trie joined with itself.

A document's 64-bit fingerprint has a bit set when more than half of its word
shingles' hashes have it set.  Two fingerprints link when few bits differ.

The self-join walks pairs of trie nodes together, from the root down: a pair's
differing bits so far are its error, each step splits both nodes by their next
bit, and a pair is pruned once its error exceeds the budget.  To spread the
work, the trie is built several times, each time with other blocks of bits
moved to its top.  With m blocks and d allowed differences, two linked
fingerprints agree on at least m - d whole blocks, so for one choice of m - d
blocks they share the top of that trie.  Spark deals fingerprints out by that
top, and the walk starts below it with the whole budget left.  No pair is lost
at any m; m only follows the number of fingerprints so that tops stay small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwave.operators.graph import connected_components
from stockwave.session import save_table

BITS = 64
FRONTIER = 1 << 18


def _set_bits(hashes: np.ndarray) -> np.ndarray:
    """How many hashes have each bit set, lowest bit first.

    Every eighth bit is summed at once, in the bytes of one integer, over
    groups of 255 hashes, which is as far as a byte counts.
    """
    groups = np.zeros((-(-len(hashes) // 255), 255), "<u8")
    groups.reshape(-1)[:len(hashes)] = hashes
    ones = np.empty((8, 8), np.int64)
    for shift in range(8):
        lanes = ((groups >> np.uint64(shift)) & np.uint64(0x0101010101010101)).sum(1, dtype=np.uint64)
        ones[:, shift] = lanes.view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
    return ones.reshape(-1)


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit fingerprint of one text; zero without words.

    Words are runs of anything but ASCII white space, A-Z in lower case.  A
    text of fewer words than a shingle is one shingle.  Shingles are hashed
    in slices, so a very long text needs little memory.
    """
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    first, last = starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    ones, digest = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(first), 65280):
        ones += _set_bits(np.array([digest(joined[a:b], 42)
                                    for a, b in zip(first[at:at + 65280], last[at:at + 65280])], dtype="<u8"))
    bits = np.packbits(2 * ones > len(first), bitorder="little")
    return int(bits.view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, text_key, fingerprint) of every row; text_key is a hash of the text, fingerprint a signed integer."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(2)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints.view(np.int64))],
                                             ["doc_id", "text_key", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_key"), "text")
            .mapInArrow(run, "doc_id bigint, text_key bigint, fingerprint bigint"))


def block_count(count: int, distance: int) -> int:
    """Fewest blocks whose shared top has about as many values as there are fingerprints."""
    blocks = distance + 1
    while blocks < distance + 4 and BITS / blocks * (blocks - distance) < math.log2(max(count, 2)):
        blocks += 1
    return blocks


def trie_layouts(count: int, distance: int) -> list[tuple[int, list[int]]]:
    """For each trie the length of its top and the order in which it reads the bits (0 is the highest)."""
    blocks = block_count(count, distance)
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    spans = [list(range(a, b)) for a, b in zip(edges, edges[1:])]
    layouts = []
    for chosen in combinations(range(blocks), blocks - distance):
        rest = [i for i in range(blocks) if i not in chosen]
        layouts.append((sum(len(spans[i]) for i in chosen), [b for i in (*chosen, *rest) for b in spans[i]]))
    return layouts


def _permuted(values: np.ndarray, order: list[int]) -> np.ndarray:
    """``values`` with their bits, numbered from the highest, in the given order."""
    out = np.zeros_like(values)
    run = 0
    while run < BITS:
        end = run + 1
        while end < BITS and order[end] == order[end - 1] + 1:
            end += 1
        width = end - run
        part = (values >> np.uint64(BITS - order[run] - width)) & np.uint64((1 << width) - 1)
        out |= part << np.uint64(BITS - end)
        run = end
    return out


class _Forest:
    """Union-find over positions, with flat labels for whole-range questions."""

    def __init__(self, n: int):
        self.label = np.arange(n)
        self.flat()

    def flat(self) -> None:
        self.changes = np.concatenate([[0], np.cumsum(self.label[1:] != self.label[:-1])])

    def union(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the groups of a[i] and b[i] for all i, keeping the smallest position as label."""
        while True:
            x, y = self.label[a], self.label[b]
            apart = x != y
            if not apart.any():
                break
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.label, np.maximum(x, y), np.minimum(x, y))
            while True:
                up = self.label[self.label]
                if np.array_equal(up, self.label):
                    break
                self.label = up
        self.flat()

    def one_group(self, lo: np.ndarray, hi: np.ndarray, lo2: np.ndarray, hi2: np.ndarray) -> np.ndarray:
        """Whether positions lo..hi-1 and lo2..hi2-1 all lie in one group."""
        c = self.changes
        return (c[lo] == c[hi - 1]) & (c[lo2] == c[hi2 - 1]) & (self.label[lo] == self.label[lo2])


def trie_links(values: np.ndarray, top: int, distance: int) -> np.ndarray:
    """Group labels (positions) of sorted distinct ``values`` linked within equal tops.

    Walks node pairs of the binary trie over the values, a node being a range
    of positions.  Pairs over budget are pruned, and so are pairs whose leaves
    already form one group: they can add nothing to the groups.  The frontier
    is worked off in slices from a stack, so memory stays bounded however
    dense the trie is.
    """
    forest = _Forest(len(values))
    if len(values) < 2:
        return forest.label
    near = np.flatnonzero((np.bitwise_count(values[1:] ^ values[:-1]) <= distance)
                          & ((values[1:] ^ values[:-1]) >> np.uint64(BITS - top) == 0))
    forest.union(near, near + 1)
    heads = np.flatnonzero(np.concatenate([[True], values[1:] >> np.uint64(BITS - top)
                                           != values[:-1] >> np.uint64(BITS - top)]))
    tails = np.append(heads[1:], len(values))
    many = tails - heads > 1
    heads, tails = heads[many], tails[many]
    stack = [(top, heads, tails, heads, tails, np.zeros(len(heads), np.int8))]
    while stack:
        depth, a, b, c, d, wrong = stack.pop()
        if len(a) > FRONTIER:
            half = len(a) // 2
            stack.append((depth, *(x[half:] for x in (a, b, c, d, wrong))))
            a, b, c, d, wrong = (x[:half] for x in (a, b, c, d, wrong))
            stack.append((depth, a, b, c, d, wrong))
            continue
        open_ = ~forest.one_group(a, b, c, d)
        a, b, c, d, wrong = (x[open_] for x in (a, b, c, d, wrong))
        leaf = (b - a == 1) & (d - c == 1)
        if leaf.any():
            x, y = a[leaf], c[leaf]
            hit = np.bitwise_count(values[x] ^ values[y]) <= distance
            forest.union(x[hit], y[hit])
            a, b, c, d, wrong = (x[~leaf] for x in (a, b, c, d, wrong))
        if not len(a) or depth == BITS:
            continue
        m, n = _split(values, a, b, depth), _split(values, c, d, depth)
        same = (a == c) & (b == d)
        kids = [(a, m, c, n, wrong, np.ones(len(a), bool)), (m, b, n, d, wrong, np.ones(len(a), bool)),
                (a, m, n, d, wrong + 1, np.ones(len(a), bool)), (m, b, c, n, wrong + 1, ~same)]
        parts = []
        for p, q, r, s, w, wanted in kids:
            keep = wanted & (q > p) & (s > r) & (w <= distance) & ~((p == r) & (q == s) & (q - p == 1))
            parts.append([x[keep] for x in (p, q, r, s, w)])
        stack.append((depth + 1, *(np.concatenate(x) for x in zip(*parts))))
    return forest.label


def _split(values: np.ndarray, lo: np.ndarray, hi: np.ndarray, depth: int) -> np.ndarray:
    """First position in each sorted range lo..hi-1 whose bit ``depth`` (from the highest) is set."""
    bit = np.uint64(1 << (BITS - 1 - depth))
    lo, hi = lo.copy(), hi.copy()
    while (active := lo < hi).any():
        mid = (lo + hi) // 2
        high = (values[np.minimum(mid, len(values) - 1)] & bit) != 0
        hi = np.where(active & high, mid, hi)
        lo = np.where(active & ~high, mid + 1, lo)
    return lo


def fingerprint_links(prints: DataFrame, count: int, distance: int) -> DataFrame:
    """Edges (a, b) between distinct fingerprints whose closure links every pair within ``distance`` bits.

    ``prints`` has one row per distinct fingerprint, ``count`` in all.  Within
    each top, linked fingerprints come back as a star around one of them, not
    as all pairs.  A task holds the 9 bytes a row that it is dealt.
    """
    layouts = trie_layouts(count, distance)
    masks = [sum(1 << (BITS - 1 - b) for b in order[:top]) for top, order in layouts]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    trie = F.explode(F.array(*[F.struct(F.lit(i).cast("int").alias("trie"),
                                        F.col("fingerprint").bitwiseAND(F.lit(m)).alias("top"))
                               for i, m in enumerate(signed)]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b.column(0).to_numpy(zero_copy_only=False).astype(np.int16),
                 b.column(1).to_numpy(zero_copy_only=False)) for b in batches if b.num_rows]
        if not held:
            return
        tries, values = (np.concatenate(x) for x in zip(*held))
        values = values.view(np.uint64)
        for i, (top, order) in enumerate(layouts):
            own = values[tries == i]
            keys = _permuted(own, order)
            at = np.argsort(keys)
            keys, own = keys[at], own[at]
            label = trie_links(keys, top, distance)
            linked = np.flatnonzero(label != np.arange(len(label)))
            for s in range(0, len(linked), 100_000):
                part = linked[s:s + 100_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[part].view(np.int64)), pa.array(own[label[part]].view(np.int64))], ["a", "b"])

    return (prints.select("fingerprint", trie.alias("at"))
            .repartition("at.trie", "at.top")
            .select("at.trie", "fingerprint")
            .mapInArrow(run, "a bigint, b bigint"))


def _classed(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """(doc_id, text_key, fingerprint, class, component_id) for every row; a class is a near-duplicate group."""
    prints = save_table(with_fingerprints(docs, shingle), "simhash-prints")
    distinct = save_table(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "simhash-distinct")
    links = save_table(fingerprint_links(distinct, distinct.count(), distance).distinct(), "simhash-links")
    member = save_table(connected_components(links), "simhash-components").select(
        F.col("id").alias("fingerprint"), F.col("component_id").alias("class"))
    classes = save_table(distinct.join(member, "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("class", "fingerprint").alias("class")), "simhash-classes")
    least = save_table(classes.groupBy("class").agg(F.min("least").alias("component_id")), "simhash-least")
    lookup = save_table(classes.drop("least").join(least, "class"), "simhash-lookup")
    return prints.join(lookup, "fingerprint")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents link when their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest doc_id reachable over links.  Texts
    without words, null ones included, have fingerprint zero and link like any
    other.  Rows with a null doc_id take part; a group of only such rows has a
    null component_id.  Repeated rows stay repeated.  An empty table gives no
    rows.  Copies collapse to one fingerprint before the join.
    """
    return _classed(docs, shingle, distance).select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest doc_id.

    Ties, such as repeated rows, are broken by hashes of the text and then of
    the whole row; a null doc_id comes last.
    """
    groups = _classed(docs, shingle, distance)
    winner = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("w")
    winners = save_table(groups.groupBy("class").agg(winner)
                         .select(F.col("w.doc_id").alias("winner"), F.col("w.text_key").alias("winner_text")),
                         "simhash-winners")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").cast("bigint").alias("own"),
                       F.xxhash64("text").alias("own_text"))
    kept = rows.join(winners, F.col("own").eqNullSafe(F.col("winner")) & (F.col("own_text") == F.col("winner_text")),
                     "left_semi")
    first = Window.partitionBy("own", "own_text").orderBy(F.xxhash64("doc"))
    return kept.withColumn("nth", F.row_number().over(first)).filter("nth = 1").select("doc.*")
