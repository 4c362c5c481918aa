"""Hashed character n-grams of many texts at once."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Row

SLICE = 1 << 21
CODES = sys.maxunicode + 1
_IS_LETTER = None


def is_letter(codes: np.ndarray) -> np.ndarray:
    """Whether each code point is a letter."""
    global _IS_LETTER
    if _IS_LETTER is None:
        _IS_LETTER = np.fromiter((chr(c).isalpha() for c in range(CODES)), bool, CODES)
    return _IS_LETTER[codes]


def _slices(texts: list[str | None], overlap: int) -> Iterator[list[tuple[int, str, int, bool]]]:
    """Pieces (text number, characters, how many of them are only context, last piece) of bounded total length."""
    held, size = [], 0
    for i, text in enumerate(texts):
        text = text or ""
        for at in range(0, max(len(text), 1), SLICE):
            context = min(at, overlap)
            held.append((i, text[at - context:at + SLICE].lower(), context, at + SLICE >= len(text)))
            size += len(held[-1][1])
            if size >= SLICE:
                yield held
                held, size = [], 0
    if held:
        yield held


def hashed_ngrams(texts: list[str | None], sizes: tuple[int, ...], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of arrays (text number, n-gram number below 2**bits) that together cover every n-gram of every text.

    Texts are lower-cased.  Everything but letters is a word boundary, which
    is a character of its own at either end of an n-gram but never inside one,
    so prefixes and suffixes differ from the same letters within a word.
    """
    for pieces in _slices(texts, max(sizes)):
        codes, owner = [np.zeros(1, np.uint32)], [np.full(1, -1, np.int32)]
        for i, text, context, last in pieces:
            part = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
            mine = np.full(len(part) + 1, i, np.int32)
            mine[:context] = -1
            if not last:
                mine[-1] = -1
            codes += [part, np.zeros(1, np.uint32)]
            owner.append(mine)
        code, own = np.concatenate(codes), np.concatenate(owner)
        code = np.where(is_letter(code), code, 0).astype(np.uint32)
        inside = code != 0
        text_at = own >= 0
        hashed, whole = code.copy(), np.ones(len(code), bool)
        for n in range(1, max(sizes) + 1):
            if n > 1:
                if n > 2:
                    whole = np.concatenate([[False], whole[:-1] & inside[:-1]])
                hashed = np.concatenate([[np.uint32(0)], hashed[:-1]]) * np.uint32(0x01000193) + code
            if n in sizes:
                good = whole & text_at & (inside if n == 1 else np.concatenate([[False], inside[:-1]]) | inside)
                mixed = (hashed[good] ^ np.uint32(n * 0x3C6EF372 & 0xFFFFFFFF)) * np.uint32(2654435761)
                yield own[good], ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> np.uint32(32 - bits)


def rows_within(rows: DataFrame, key: str, max_bytes: int, parts: int = 16) -> list[Row]:
    """Rows for training on the driver, in an order fixed by a hash of ``key``, until their binary columns hold ``max_bytes``.

    They come a part at a time, so the driver never holds much more than that.
    """
    taken, held = [], 0
    for row in rows.repartition(parts, key).sortWithinPartitions(key).toLocalIterator():
        taken.append(row)
        held += sum(len(value) for value in row if isinstance(value, (bytes, bytearray)))
        if held >= max_bytes:
            break
    return taken
