"""Token ids and token counts of a byte-level BPE tokenizer file, exactly as its library gives them.

Such a tokenizer cuts a text into pre-tokens and merges bytes only within
them, and no pre-token goes on from a visible character into white space.  A
text may therefore be cut before any space that follows a visible character,
and a chunk or pre-token that a worker has seen before is only looked up.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# White space by Unicode's definition, which the pre-tokenizer's pattern follows.
WHITE = "\t\n\x0b\x0c\r \x85\xa0 " + "".join(map(chr, range(0x2000, 0x200B))) + "    　"
WHITE_BEFORE_SPACE = [w + " " for w in WHITE]
ASCII_WHITE_BEFORE_SPACE = [w for w in WHITE_BEFORE_SPACE if w.isascii()]
# The public pattern by which byte-level BPE cuts a text into pre-tokens, and the same for ASCII texts.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ASCII_PRE_TOKEN = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+"
                             r"|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
# Byte-level BPE writes control characters and spaces as visible ones.
ASCII_AS_VISIBLE = {b: 256 + b for b in range(33)} | {127: 289}
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_OF = {chr(b): b for b in VISIBLE} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - VISIBLE))}
LONG = 64


def tokenizer_json(path: str) -> str:
    """The tokenizer file's content, read once where the job starts and sent to the tasks."""
    return Path(path).read_text(encoding="utf-8")


def read_tokenizer(definition: str) -> tuple:
    """The library's tokenizer, its special strings and the parsed definition."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    parts = json.loads(definition)
    if parts["pre_tokenizer"]["type"] != "ByteLevel":
        raise ValueError("the tokenizer's pre_tokenizer must be ByteLevel")
    return Tokenizer.from_str(definition), [t["content"] for t in parts["added_tokens"]], parts


class Learned(dict):
    """Results for strings, worked out when first looked up; at most ``limit`` are kept, and none of a long string."""

    def __init__(self, work: Callable[[str], object], limit: int):
        super().__init__()
        self.work, self.limit = work, limit

    def __missing__(self, string: str) -> object:
        result = self.work(string)
        if len(string) <= LONG:
            if len(self) >= self.limit:
                self.clear()
            self[string] = result
        return result


def splits_at_spaces(text: str) -> bool:
    """Whether every space of a text may start a chunk of its own, as none follows other white space."""
    return not any(map(text.__contains__, ASCII_WHITE_BEFORE_SPACE if text.isascii() else WHITE_BEFORE_SPACE))


def byte_ranks(vocabulary: dict[str, int], merges: list) -> dict[bytes, int]:
    """A byte-level vocabulary as bytes and ids; its merges must stand in the order of the ids they make."""
    made = [vocabulary["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in merges]
    if any(a >= b for a, b in zip(made, made[1:])):
        raise ValueError("the tokenizer's merges must be in the order of their ids")
    return {bytes(map(BYTE_OF.__getitem__, string)): i for string, i in vocabulary.items()}


class ChunkTable:
    """Ids of texts, put together from the ids of their chunks, which are the parts between single spaces.

    ``of_string`` gives the ids of a string as little-endian unsigned 32-bit
    integers, and ``tokens`` the bytes of every id.  All chunks of a batch that
    are new are encoded in one string; as only the start of a chunk is a space,
    tokens that start with one tell the chunks apart.
    """

    def __init__(self, of_string: Callable[[str], bytes], tokens: dict[int, bytes], limit: int):
        self.of_string, self.limit = of_string, limit
        self.opens = np.zeros(max(tokens) + 1, bool)
        self.opens[[i for i, token in tokens.items() if token.startswith(b" ")]] = True
        self.known: dict[str, bytes] = {}

    def learn(self, chunks: set[str]) -> list[str]:
        """Encode new chunks; returns the long ones, which should be forgotten after use."""
        last = {c for c in chunks if not c or c[-1].isspace()}  # white space would run on into the next chunk
        for chunk in last:
            self.known[chunk] = self.of_string(" " + chunk)
        others = list(chunks - last)
        ids = self.of_string("".join([" " + c for c in others]))
        ends = [*(4 * np.flatnonzero(self.opens[np.frombuffer(ids, "<u4")])).tolist(), len(ids)]
        for chunk, a, b in zip(others, ends[:-1], ends[1:], strict=True):
            self.known[chunk] = ids[a:b]
        return [c for c in chunks if len(c) > LONG]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids."""
        parts = [text.split(" ") if splits_at_spaces(text) else None for text in texts]
        if len(self.known) > self.limit:
            self.known.clear()
        new = set().union(*[p[1:] for p in parts if p]).difference(self.known)
        long = self.learn(new) if new else []
        for text, part in zip(texts, parts):
            if part is None:
                yield self.of_string(text)
            else:
                yield (self.of_string(part[0]) if part[0] else b"") + b"".join(map(self.known.__getitem__, part[1:]))
        for chunk in long:
            del self.known[chunk]


class Encoder:
    """Ids of whole texts as little-endian unsigned 32-bit integers.

    Merging by ranks gives the ids that the tokenizer's own library gives, at
    a fraction of the time.  The library itself encodes texts with special strings.
    """

    def __init__(self, definition: str, cache: int = 700_000):
        import tiktoken

        self.tokenizer, self.special, parts = read_tokenizer(definition)
        ranks = byte_ranks({s: i for s, i in parts["model"]["vocab"].items() if s not in self.special}, parts["model"]["merges"])
        merger = tiktoken.Encoding("ranks", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
        self.chunks = ChunkTable(lambda string: merger.encode_to_numpy(string).astype("<u4", copy=False).tobytes(),
                                 {i: token for token, i in ranks.items()}, cache)

    def whole_text(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Each text's ids; special strings count as special tokens, a null text as empty."""
        special = [bool(text) and any(s in text for s in self.special) for text in texts]
        found = self.chunks.encode(["" if own else text or "" for text, own in zip(texts, special)])
        for text, own, ids in zip(texts, special, found):
            yield self.whole_text(text) if own else ids


class Counter:
    """Token counts by the whole-token shortcut.

    Most pre-tokens are vocabulary strings that the model leaves whole.  Which
    ones is proven once, by merging every vocabulary string alone; such
    pre-tokens count as one token each, and only the others are merged.
    """

    def __init__(self, definition: str, cache: int = 1_000_000):
        self.tokenizer, self.special, _ = read_tokenizer(definition)
        self.cut, self.model = self.tokenizer.pre_tokenizer.pre_tokenize_str, self.tokenizer.model
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        whole = [s for s in vocabulary if s not in self.special and len(self.model.tokenize(s)) == 1]
        space = chr(ASCII_AS_VISIBLE[ord(" ")])
        self.whole = {*whole, *(s.replace(space, " ") for s in whole)}
        self.merged = Learned(self.merge, cache)
        self.at_start = Learned(self.of_string, cache // 10)
        self.after_space = Learned(lambda chunk: self.of_string(" " + chunk), cache)

    def pre_tokens(self, string: str) -> list[str]:
        """The string's pre-tokens; those of other than ASCII strings as the library writes their bytes."""
        return ASCII_PRE_TOKEN.findall(string) if string.isascii() else [p for p, _ in self.cut(string)]

    def merge(self, pre_token: str) -> int:
        return len(self.model.tokenize(pre_token.translate(ASCII_AS_VISIBLE)))

    def of_string(self, string: str) -> int:
        return sum([1 if p in self.whole else self.merged[p] for p in self.pre_tokens(string)])

    def count(self, texts: list[str | None]) -> list[int]:
        """Number of tokens of each text."""
        totals = []
        for text in texts:
            text = text or ""
            if any(s in text for s in self.special):
                totals.append(len(self.tokenizer.encode(text, add_special_tokens=False).ids))
            elif splits_at_spaces(text):
                first, *chunks = text.split(" ")
                totals.append(self.at_start[first] + sum(map(self.after_space.__getitem__, chunks)))
            else:
                totals.append(self.of_string(text))
        return totals


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """One encoder for all tasks that a worker runs, so that known chunks stay known."""
    return Encoder(definition)


@lru_cache(maxsize=1)
def shared_counter(definition: str) -> Counter:
    """The same for counts."""
    return Counter(definition)


def text_batches(batch: pa.RecordBatch, column: int, size: int = 1 << 22) -> Iterator[tuple[int, int]]:
    """Row ranges of a batch that hold about ``size`` bytes of text each."""
    at, held = 0, 0
    for i, n in enumerate(pa.compute.binary_length(batch.column(column)).to_pylist()):
        held += n or 0
        if held >= size:
            yield at, i + 1
            at, held = i + 1, 0
    if at < batch.num_rows:
        yield at, batch.num_rows


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row; a null text counts as empty, with 0 of each."""
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared_counter(definition.value)
        for batch in batches:
            for a, b in text_batches(batch, 1):
                part = batch.slice(a, b - a)
                n_bytes = pa.compute.fill_null(pa.compute.binary_length(part.column(1)), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), n_bytes, pa.array(counter.count(part.column(1).to_pylist()), pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n_bytes bigint, n_tokens bigint")
