"""Byte-level BPE by a file of ranks: texts to token ids and back.

A text is cut into pieces by a public pattern, and the bytes of each piece are
merged pair by pair, always the leftmost one of the lowest rank.  In a short
piece that pair is searched anew for every merge.  In a long one a segment tree
over the byte positions knows it at any time; a merge changes three of its
leaves, so even a piece of a million bytes takes time in proportion to its
length times the logarithm of it.  A worker looks up pieces that it has seen.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwave.llm.tokens import ASCII_PRE_TOKEN, PRE_TOKEN, ChunkTable, Learned, text_batches

PIECE = regex.compile(PRE_TOKEN)
NONE = (1 << 63) - 1
SHORT = 100


def pair_table(ranks: dict[bytes, int]) -> dict[int, int]:
    """The id that two neighbouring ids merge into, by ``first << 32 | second``."""
    return {ranks[token[:cut]] << 32 | ranks[token[cut:]]: i for token, i in ranks.items()
            for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks}


def merge_ids(ids: list[int], pairs: dict[int, int]) -> list[int]:
    """Merge the ids of a piece's bytes in place; the time grows with the square of their number."""
    merged = pairs.get
    found = [merged(a << 32 | b, NONE) for a, b in zip(ids, ids[1:])]
    while found and (least := min(found)) != NONE:
        i = found.index(least)
        ids[i] = least
        del ids[i + 1], found[i]
        if i < len(found):
            found[i] = merged(least << 32 | ids[i + 1], NONE)
        if i:
            found[i - 1] = merged(ids[i - 1] << 32 | least, NONE)
    return ids


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece, which must not be empty."""
    if piece in ranks:
        return [ranks[piece]]
    n, rank_of = len(piece), ranks.get
    size = 1 << (n - 1).bit_length()
    last = size - 1
    # The token that starts at a position ends at ``stop``; the one before it starts at ``before``.
    stop, before = list(range(1, n + 1)), list(range(-1, n - 1))
    # A leaf holds the rank of the pair that starts there, then its position, so the least is the leftmost of the lowest rank.
    tree = [NONE] * (2 * size)
    for i in range(n - 1):
        rank = rank_of(piece[i:i + 2])
        if rank is not None:
            tree[size + i] = rank * size + i
    for node in range(last, 0, -1):
        a, b = tree[2 * node], tree[2 * node + 1]
        tree[node] = a if a < b else b
    while tree[1] != NONE:
        i = tree[1] & last
        gone = stop[i]
        end = stop[i] = stop[gone]
        changed = [(gone, None)]
        if end < n:
            before[end] = i
            changed.append((i, rank_of(piece[i:stop[end]])))
        else:
            changed.append((i, None))
        if i:
            changed.append((before[i], rank_of(piece[before[i]:end])))
        for at, rank in changed:
            key = NONE if rank is None else rank * size + at
            node = size + at
            tree[node] = key
            while node > 1:
                other = tree[node ^ 1]
                node >>= 1
                if other < key:
                    key = other
                if tree[node] == key:
                    break
                tree[node] = key
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:stop[i]]])
        i = stop[i]
    return ids


class BytePairs:
    """Encoder and decoder for the content of a file of ranks: a line with a token in base64 and its id for each."""

    def __init__(self, content: bytes, cache: int = 300_000):
        self.ranks = {base64.b64decode(token): int(i) for token, i in map(bytes.split, content.splitlines())}
        self.token = {i: token for token, i in self.ranks.items()}
        self.pairs, self.of_byte = pair_table(self.ranks), [self.ranks[bytes([b])] for b in range(256)]
        self.merged = Learned(lambda piece: array("i", self.merge(piece.encode())).tobytes(), cache)
        self.chunks = ChunkTable(self.of_string, self.token, cache)

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece, which must not be empty."""
        if len(piece) > SHORT or piece in self.ranks:
            return merge_bytes(piece, self.ranks)
        return merge_ids([self.of_byte[b] for b in piece], self.pairs)

    def of_string(self, string: str) -> bytes:
        pieces = ASCII_PRE_TOKEN.findall(string) if string.isascii() else PIECE.findall(string)
        return b"".join(map(self.merged.__getitem__, pieces))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The whole texts' ids as 32-bit integers; a null text has none, and no string is special."""
        return list(self.chunks.encode([text or "" for text in texts]))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token.__getitem__, ids))


@lru_cache(maxsize=1)
def shared_pairs(content: bytes) -> BytePairs:
    """One table for all tasks that a worker runs."""
    return BytePairs(content)


def encode(docs: DataFrame, ranks_path: str, with_decoded: bool = False) -> DataFrame:
    """(doc_id, ids) of every row, ``ids`` being the whole text's token ids as array<int>.

    ``with_decoded`` adds the bytes that the ids stand for, as a check that nothing is lost.
    Null and empty texts have an empty array.  Repeated rows and null ids are
    encoded like any other, other columns are ignored, and an empty table gives no rows.
    """
    content = docs.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared_pairs(content.value)
        for batch in batches:
            for a, b in text_batches(batch, 1):
                found = table.encode(batch.column(1).slice(a, b - a).to_pylist())
                ends = array("i", [0])
                for ids in found:
                    ends.append(ends[-1] + len(ids) // 4)
                values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(found))])
                offsets = pa.Array.from_buffers(pa.int32(), len(ends), [None, pa.py_buffer(ends)])
                columns = {"doc_id": batch.column(0).slice(a, b - a), "ids": pa.ListArray.from_arrays(offsets, values)}
                if with_decoded:
                    columns["decoded"] = pa.array([table.decode(memoryview(ids).cast("i").tolist()) for ids in found], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, ids array<int>" + ", decoded binary" * with_decoded)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids, decoded): the rows of ``encode`` with the bytes that their ids stand for.

    An empty array gives no bytes and a null one null; an id that the file doesn't hold is an error.
    """
    content = encoded.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared_pairs(content.value)
        for batch in batches:
            decoded = [None if ids is None else table.decode(ids.values.to_numpy().tolist()) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, decoded binary")
