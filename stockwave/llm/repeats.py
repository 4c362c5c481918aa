"""Runs: stretches of words that repeat themselves with a fixed period.

Every run holds a Lyndon word (one smaller than all its rotations) of the
period's length, and that word is the longest Lyndon word starting at its place
under the words' order or under the reverse of it.  The grouping phase of
Baier's suffix sorting gives these longest Lyndon words for all places at once.
Each is then extended to both sides as long as the text agrees with itself one
period further on, which yields every run.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwave.llm.tokens import text_batches

RUN = "struct<start:bigint,length:bigint,period:bigint>"


def lyndon_lengths(codes: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place; codes are numbers from 0 without gaps.

    Places begin in groups by their code.  Groups are taken from the greatest
    down.  Each place of a group adds its Lyndon word to that of the nearest
    place before it in a smaller group, which thereby rises just above its
    own group; the more words it takes up, the higher.
    """
    n, top = len(codes), max(codes, default=-1)
    group, length = [*codes, -1], [1] * n
    members: list[list[int]] = [[] for _ in range(top + 1)]
    for i, code in enumerate(codes):
        members[code].append(i)
    lower, upper = list(range(-1, top)), [*range(1, top + 1), -1]
    # Places whose groups were taken drop out of this chain; index -1 stands for the end on either side.
    left, right = list(range(-1, n)), [*range(1, n + 1), 0]
    g = top
    while g >= 0:
        risen: dict[tuple[int, int], list[int]] = {}
        for i in members[g]:
            if group[i] != g or group[left[i]] == g:
                continue
            before, after, times = left[i], i, 0
            while group[after] == g:
                after, times = right[after], times + 1
            left[after] = before
            right[before] = after
            if before >= 0:
                length[before] += times * length[i]
                risen.setdefault((-times, group[before]), []).append(before)
        for old, places in [(key[1], risen[key]) for key in sorted(risen)]:
            new = len(members)
            members.append(places)
            for i in places:
                group[i] = new
            above = upper[old]
            lower.append(old)
            upper.append(above)
            upper[old] = new
            lower[above] = new
        g = lower[g]
    return length


def _agreement(x: np.ndarray, a: int, b: int) -> int:
    """How many values from ``a`` on equal those from ``b`` on; ``a`` is less than ``b``."""
    same, step = 0, 8
    while b + same < len(x):
        one, other = x[a + same:a + same + step], x[b + same:b + same + step]
        differ = np.flatnonzero(one[:len(other)] != other)
        if len(differ):
            return same + int(differ[0])
        same, step = same + len(other), 2 * step
    return same


def runs_of(codes: list[int], least: int, times: int) -> set[tuple[int, int, int]]:
    """(start, length, period) of the runs with at least ``least`` words and ``times`` periods in a list of codes."""
    x, n, found = np.array(codes), len(codes), set()
    back, top = x[::-1], max(codes, default=0)
    for order in (codes, [top - c for c in codes]):
        period = np.array(lyndon_lengths(order))
        # The first Lyndon word of such a run has at least ``times - 1`` more periods after its start.
        at = np.flatnonzero(np.arange(n) + (times - 1) * period < n)
        at = at[x[at] == x[at + period[at]]]
        known: dict[int, int] = {}
        for i, p in zip(at.tolist(), period[at].tolist()):
            if i + p <= known.get(p, 0):
                continue  # within the stretch just measured
            stop = i + p + _agreement(x, i, i + p)
            start = i - _agreement(back, n - i - p, n - i)
            known[p] = stop
            if stop - start >= max(least, times * p):
                found.add((start, stop - start, p))
    return found


def find_runs(words: list[bytes], least: int = 6, times: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in a text's words, by start, then period.

    A run holds each of its words ``times`` times, so rarer words end the
    stretches that are searched.
    """
    counts = Counter(words)
    often = np.fromiter((counts[w] >= times for w in words), bool, len(words))
    edges = np.flatnonzero(np.diff(often, prepend=False, append=False))
    found = []
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if b - a >= least:
            codes: dict[bytes, int] = {}
            part = [codes.setdefault(w, len(codes)) for w in words[a:b]]
            found += [(a + start, length, p) for start, length, p in runs_of(part, least, times)]
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, without those that repeat a run's first period."""
    if runs:
        keep = bytearray(b"\1") * len(words)
        for start, length, period in runs:
            keep[start + period:start + length] = bytes(length - period)
        words = compress(words, keep)
    return b" ".join(words)


def repeated_runs(docs: DataFrame, least: int = 6, times: int = 4) -> DataFrame:
    """(doc_id, runs, collapsed) of every row: its text's runs and the text with each run cut to its first period.

    Words are separated by ASCII white space.  A run is a stretch of at least
    ``least`` words in which words a smallest period apart are equal, at least
    ``times`` periods long and not extendable.  ``runs`` is an array of (start,
    length, period) in words, by start, then period; ``collapsed`` joins the
    kept words by one space.  A null text has no runs and collapses to an
    empty one.  Repeated rows and null ids are treated like any other, and an
    empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            for a, b in text_batches(batch, 1):
                runs, texts = [], []
                for text in batch.column(1).slice(a, b - a).to_pylist():
                    words = (text or b"").split()
                    found = find_runs(words, least, times)
                    runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                    texts.append(collapse(words, found))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(runs, kind), pa.array(texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(
        run, f"doc_id bigint, runs array<{RUN}>, collapsed string")
