"""URL rules matched by a bit-parallel automaton.

All rules' globs are packed into one long bit mask, a bit for each of their
characters.  Reading a URL shifts the mask by one and keeps the bits whose
character was read, so every rule advances at once; a wildcard is a bit that
stays set.  Many URLs are read side by side, and the mask may take several
machine words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``action`` for a host with all its subdomains, where the path starts with ``path``.

    In both, ``?`` stands for one character and ``*`` for any number; neither
    goes over a slash in the host, and ``?`` doesn't in the path.
    """
    action: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


class RuleMasks:
    """The rules as masks over the characters that they tell apart; the longest rule comes first."""

    def __init__(self, rules: list[Rule]):
        self.rules = sorted(rules, key=lambda r: (-len(r.name), r.name, r.action))
        letters = sorted({"/", "."} | {c for r in self.rules for c in r.name} - {"*", "?"})
        self.codes = np.array([ord(c) for c in letters], np.uint32)
        kinds = len(letters) + 1  # the last kind is every other character
        slash = letters.index("/")
        steps, stays = [], []  # per bit: the kinds that lead to it, the kinds that leave it set
        anything, within = np.ones(kinds, bool), np.arange(kinds) != slash
        none = np.zeros(kinds, bool)
        self.first, self.last = [], []
        for rule in self.rules:
            self.first.append(len(steps))
            steps.append(none)
            stays.append(within)  # skips subdomains
            for part, wild in (("." + rule.host, within), (rule.path, anything)):
                for c in part:
                    if c == "*":
                        stays[-1] = stays[-1] | wild
                    else:
                        steps.append(within if c == "?" else np.arange(kinds) == letters.index(c))
                        stays.append(none)
            self.last.append([len(steps) - 1])
            if not rule.path:  # fits at the host's end, and after it once the path begins
                steps.append(np.arange(kinds) == slash)
                stays.append(none)
                self.last[-1].append(len(steps) - 1)
            stays[-1] = anything
        self.words = len(steps) // 64 + 1
        self.step, self.stay = self._packed(steps, kinds), self._packed(stays, kinds)
        self.start = self._packed([np.array([i in self.first]) for i in range(len(steps))], 1)[0]

    def _packed(self, bits: list[np.ndarray], kinds: int) -> np.ndarray:
        flat = np.zeros((kinds, self.words * 64), np.uint8)
        for i, wanted in enumerate(bits):
            flat[:, i] = wanted
        return np.packbits(flat, axis=1, bitorder="little").view("<u8")

    def match(self, hosts: list[str], paths: list[str]) -> np.ndarray:
        """For each URL the number of the longest rule that fits it, or -1."""
        urls = ["." + h + p for h, p in zip(hosts, paths)]
        lengths = np.array([len(u) for u in urls], np.int64)
        text = np.frombuffer("".join(urls).encode("utf-32-le", "surrogatepass"), "<u4")
        at = np.minimum(np.searchsorted(self.codes, text), len(self.codes) - 1)
        kind = np.where(self.codes[at] == text, at, len(self.codes))
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        going = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        state = np.tile(self.start, (len(urls), 1))
        for t, n in enumerate(going):
            own, read = state[:n], kind[starts[:n] + t]
            moved = own << np.uint64(1)
            moved[:, 1:] |= own[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.step[read]) | (own & self.stay[read])
        found = np.full(len(urls), -1)
        for i in reversed(range(len(self.rules))):
            for word, bit in (divmod(b, 64) for b in self.last[i]):
                found[order[(state[:, word] >> np.uint64(bit)) & np.uint64(1) != 0]] = i
        return found


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z in lower case; else empty."""
    return F.translate(_part(url, r"^[^/?#]*"), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty without a host part."""
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def _rest(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _part(url: Column, pattern: str) -> Column:
    return F.regexp_extract(_rest(url), pattern, 0)


def judge_urls(pages: DataFrame, rules: list[Rule], otherwise: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of ``pages``.

    The longest rule that fits gives the verdict; without one, rule is null and
    the verdict ``otherwise``.  A null URL or one without ``://`` has an empty
    host and path.  Repeated rows and null ids are judged like any other.
    """
    sent = pages.sparkSession.sparkContext.broadcast(list(rules))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = RuleMasks(sent.value)
        for batch in batches:
            if not batch.num_rows:
                continue
            found = masks.match(batch.column(1).to_pylist(), batch.column(2).to_pylist()).tolist()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([masks.rules[i].name if i >= 0 else None for i in found], pa.string()),
                 pa.array([masks.rules[i].action if i >= 0 else otherwise for i in found], pa.string())],
                ["page_id", "host", "path", "rule", "verdict"])

    url = F.coalesce(pages["url"], F.lit(""))
    return pages.select(F.col("page_id").cast("bigint"), host_of(url).alias("host"), path_of(url).alias("path")).mapInArrow(
        run, "page_id bigint, host string, path string, rule string, verdict string")
