"""Packing documents into fixed windows of tokens by the sum-of-squares rule.

Open windows are kept by fill level.  A document goes to the level where the
sum over all levels of (open windows at that level) squared ends up least,
which keeps every level reachable for later documents and so leaves little
space behind.  Each task packs the documents it reads on its own, in one pass
and without a shuffle; what is still open at its end is cut to close up.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwave.llm.tokens import shared_encoder, text_batches, tokenizer_json

# A piece is (doc_id, start in its document, ids as bytes, tokens of its document).
Piece = tuple


class Packer:
    """Online packing into windows of ``size`` tokens; full windows come out of ``add`` and ``close``."""

    def __init__(self, size: int):
        self.size = size
        self.level = np.zeros(size + 1, np.int64)  # open windows at each fill
        self.open: dict[int, list[list[Piece]]] = {}

    def add(self, piece: Piece) -> list[Piece] | None:
        """Place a piece of at most ``size`` tokens; returns the window that it fills up, if it does."""
        n = len(piece[2]) // 4
        fills = self.level[:self.size - n + 1]
        after = self.level[n:].copy()
        after[-1] = -1  # a full window is no longer open, so it adds nothing
        change = 2 * (after - fills) + 2
        change[0] = 2 * after[0] + 1
        change[1:][fills[1:] == 0] = np.iinfo(np.int64).max
        at = int(change.argmin())
        window = []
        if at:
            window = self.open[at].pop()
            self.level[at] -= 1
        window.append(piece)
        if at + n == self.size:
            return window
        self.open.setdefault(at + n, []).append(window)
        self.level[at + n] += 1
        return None

    def close(self) -> Iterator[list[Piece]]:
        """The open windows, emptied into each other with pieces cut where one is full.

        What is left in the last one is cut into lengths that are powers of
        two, as such windows need no padding.
        """
        window, room = [], self.size
        left = [p for fill in sorted(self.open, reverse=True) for w in self.open[fill] for p in w]
        total = sum(len(p[2]) for p in left) // 4
        self.open, self.level = {}, np.zeros_like(self.level)
        for doc_id, start, ids, whole in left:
            while ids:
                if not window and room == self.size and total < self.size:
                    room = 1 << (total.bit_length() - 1)
                part, ids = ids[:4 * room], ids[4 * room:]
                n = len(part) // 4
                window.append((doc_id, start, part, whole))
                start, room, total = start + n, room - n, total - n
                if not room:
                    yield window
                    window, room = [], self.size


def pack(docs: DataFrame, tokenizer_path: str, size: int = 1024, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Pack every row of ``docs`` into windows of ``size`` tokens; one row for each piece of a document.

    A document is its text's ids followed by ``end_id``; a null text counts as
    empty.  Documents longer than a window fill whole windows first, and the
    rest is packed with others.  Returns (doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset), and the piece's ids with ``with_ids``.
    Repeated rows and null ids are packed like any other; an empty table gives
    no rows.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_path))
    schema = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
              "sequence_id bigint, offset bigint") + ", ids array<int>" * with_ids
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = shared_encoder(definition.value), Packer(size)
        base = TaskContext.get().partitionId() << 36
        rows, number = [], 0

        def put(window: list[Piece]) -> None:
            nonlocal number
            offset = 0
            for doc_id, start, ids, whole in window:
                n = len(ids) // 4
                rows.append((doc_id, start, n, zlib.crc32(ids), whole, base + number, offset, ids))
                offset += n
            number += 1

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 8
            arrays = [pa.array(c, pa.int64()) for c in columns[:7]]
            if with_ids:
                ends = np.concatenate([[0], np.cumsum(columns[2], dtype=np.int64)]).astype(np.int32)
                arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(columns[7]), "<i4"))))
            rows.clear()
            return pa.RecordBatch.from_arrays(arrays, [f.split()[0] for f in schema.split(", ")])

        for batch in batches:
            for a, b in text_batches(batch, 1):
                part = batch.slice(a, b - a)
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist())):
                    ids += end
                    whole = len(ids) // 4
                    cut = whole - whole % size
                    for start in range(0, cut, size):
                        put([(doc_id, start, ids[4 * start:4 * (start + size)], whole)])
                    if cut < whole:
                        window = packer.add((doc_id, cut, ids[4 * cut:], whole))
                        if window:
                            put(window)
                yield flush()
        for window in packer.close():
            put(window)
            if len(rows) >= 10_000:
                yield flush()
        yield flush()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)
