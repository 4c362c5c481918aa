"""Language identification with error-correcting output codes.

Every language gets a codeword of bits.  For each bit a binary classifier over
hashed character n-grams says how far the text leans to 1 or 0; the language
whose codeword loses least against all of them, each weighted by how well it
did in training, is chosen.  A few wrong bits are thereby outvoted.  Texts
whose two best codewords lose almost the same are flagged as ambiguous, and so
are those whose halves clearly decode to different languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwave.llm.ngrams import hashed_ngrams, rows_within

UNKNOWN = "und"
SIZES = (1, 2, 3)
BITS = 12
BATCH = 256


def features(texts: list[str | None]) -> np.ndarray:
    """Square roots of each text's n-gram shares, one row a text; all zero for a text without letters."""
    counts = np.zeros((len(texts), 1 << BITS), np.float32)
    for at in range(0, len(texts), BATCH):
        part = texts[at:at + BATCH]
        for own, gram in hashed_ngrams(part, SIZES, BITS):
            flat = np.bincount(own.astype(np.int64) << BITS | gram, minlength=len(part) << BITS)
            counts[at:at + BATCH] += flat.reshape(len(part), -1)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))


def codewords(n: int) -> np.ndarray:
    """``n`` codewords of -1 and 1 in rows, far apart from each other.

    Up to five languages get every way of splitting them in two; more get the
    random code, of 200 drawn from a fixed seed, with the greatest least distance.
    """
    if n <= 5:
        splits = np.arange(1, max(1 << (n - 1), 1))
        return np.array([((splits >> i) & 1) * 2 - 1 for i in range(n)], np.float32).reshape(n, -1)
    rng, best, far = np.random.default_rng(7), None, -1
    width = int(np.ceil(10 * np.log2(n)))
    for _ in range(200):
        code = rng.integers(0, 2, (n, width)) * 2 - 1
        least = ((width - code @ code.T) // 2 + width * np.eye(n, dtype=int)).min()
        if least > far:
            best, far = code.astype(np.float32), least
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray      # languages x bits, -1 or 1
    weights: np.ndarray   # n-grams x bits
    bias: np.ndarray      # bits
    trust: np.ndarray     # bits, sums to 1

    def losses(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How far each row of ``features`` leans on every bit, and what each language's codeword loses against that."""
        lean = x @ self.weights + self.bias
        return lean, (np.logaddexp(0, -lean[:, None, :] * self.code[None]) * self.trust).sum(2)

    def predict(self, texts: list[str | None], margin: float) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language and score of each text, and whether its two best languages are nearly equal."""
        x = features(texts)
        letters = x.any(1)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        _, loss = self.losses(x)
        share = np.exp(-(loss - loss.min(1, keepdims=True)) * len(self.trust))
        share /= share.sum(1, keepdims=True)
        order = np.sort(share, axis=1)
        unsure = letters & (order[:, -1] - order[:, -2] < margin) if len(self.languages) > 1 else np.zeros(len(x), bool)
        best = share.argmax(1)
        return ([self.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters)],
                np.where(letters, share.max(1), 0.0).astype(float), unsure)

    def mixed(self, texts: list[str | None], lead: float = 4.0) -> np.ndarray:
        """Whether the halves of each text are in different languages.

        Both must be clear: on the bits in which the codewords of a half's two
        best languages differ, it leans to the first by ``lead`` on average.
        """
        if len(self.languages) < 2:
            return np.zeros(len(texts), bool)
        halves = [half for t in texts for half in ((t or "")[:len(t or "") // 2], (t or "")[len(t or "") // 2:])]
        lean, loss = self.losses(features(halves))
        order = np.argsort(loss, axis=1, kind="stable")
        first, second = self.code[order[:, 0]], self.code[order[:, 1]]
        apart = first != second
        clear = (lean * first * apart).sum(1) / np.maximum(apart.sum(1), 1) >= lead
        return (order[::2, 0] != order[1::2, 0]) & clear[::2] & clear[1::2]


def fit(x: np.ndarray, lang: list[str], rounds: int = 80, rate: float = 0.3) -> LanguageModel:
    """Fit one logistic classifier for each bit of the codewords, all at once, on rows of ``features``."""
    languages = sorted(set(lang))
    code = codewords(len(languages)) if languages else np.zeros((0, 0), np.float32)
    at = np.array([languages.index(v) for v in lang], int)
    y = code[at] if len(at) else np.zeros((0, code.shape[1]), np.float32)
    balance = (1 / np.bincount(at)[at] / len(languages)).astype(np.float32)[:, None] if len(at) else y
    w, b = np.zeros((x.shape[1], code.shape[1]), np.float32), np.zeros(code.shape[1], np.float32)
    m, v = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, rounds + 1 if code.size else 1):
        pull = -y * balance / (1 + np.exp(np.clip(y * (x @ w + b), -30, 30)))
        grad = x.T @ pull + 1e-6 * w
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad * grad
        w -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8)
        b -= rate * pull.sum(0)
    right = ((x @ w + b) * y > 0).mean(0) if len(x) else np.ones(code.shape[1])
    trust = np.maximum(right - 0.5, 1e-3)
    return LanguageModel(languages, code, w, b, trust / trust.sum() if trust.size else trust)


def learn(labelled: DataFrame, rows_per_language: int = 1000, max_bytes: int = 1 << 28) -> LanguageModel:
    """Train on (text, lang) rows, about ``rows_per_language`` texts of each language, chosen by a hash of the text.

    Copies of a text count once.  Only the chosen texts' features come to the
    driver, 8 kB for each and ``max_bytes`` together; with very many languages
    each therefore gets fewer texts.
    """
    usable = (labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
              .select("text", "lang", F.xxhash64("text", F.lit("language")).alias("key")))
    counts = {r["lang"]: r["count"] for r in usable.select("lang", "key").distinct().groupBy("lang").count().collect()}
    if not counts:
        return fit(np.zeros((0, 1 << BITS), np.float32), [])
    odds = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, rows_per_language / n))])
    draw = F.pmod("key", F.lit(1 << 30)) / float(1 << 30)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            new = []
            for i, pair in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                if pair not in seen:
                    seen.add(pair)
                    new.append(i)
            if new:
                batch = batch.take(pa.array(new))
                rows = features(batch.column(0).to_pylist()).astype(np.float16)
                yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array([r.tobytes() for r in rows], pa.binary())],
                                                 ["lang", "key", "x"])

    rows = rows_within(usable.filter(draw < odds[F.col("lang")]).mapInArrow(run, "lang string, key bigint, x binary")
                       .dropDuplicates(["lang", "key"]), "key", max_bytes)
    rows.sort(key=lambda r: (r["lang"], bytes(r["x"])))
    x = np.frombuffer(b"".join(r["x"] for r in rows), np.float16).reshape(len(rows), -1).astype(np.float32)
    keep = x.any(1)
    return fit(x[keep], [r["lang"] for r, k in zip(rows, keep) if k])


def identify(docs: DataFrame, model: LanguageModel, margin: float = 0.002) -> DataFrame:
    """(doc_id, lang_pred, score, ambiguous) for every row of ``docs``.

    A null text, an empty one or one without a letter is ``und`` with score 0.
    ``ambiguous`` marks texts whose two best languages' shares of the score
    differ by less than ``margin``, or whose halves are in different languages.
    Of equal shares the first language by name wins.  Repeated rows are judged
    alike, and an empty table gives no rows.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            for at in range(0, batch.num_rows, BATCH):
                part = texts.slice(at, BATCH).to_pylist()
                lang, score, unsure = sent.value.predict(part, margin)
                unsure = unsure | sent.value.mixed(part)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, BATCH), pa.array(lang), pa.array(score), pa.array(unsure)],
                    ["doc_id", "lang_pred", "score", "ambiguous"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, lang_pred string, score double, ambiguous boolean")


def keep_identified(docs: DataFrame, model: LanguageModel, margin: float = 0.002) -> DataFrame:
    """``docs`` without the rows whose language can't be told.

    Those are texts without a letter, null and empty ones among them, and texts
    whose two best languages are nearly equal.  A text with a half in each of two
    known languages stays.  Repeated rows are kept or dropped alike.  A model
    that knows no language can't tell any text from another and keeps all.
    """
    if not model.languages:
        return docs
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def clear(text):
        import pandas as pd
        out = []
        for at in range(0, len(text), BATCH):
            lang, _, unsure = sent.value.predict([t if isinstance(t, str) else None for t in text[at:at + BATCH]], margin)
            out += [n != UNKNOWN and not u for n, u in zip(lang, unsure)]
        return pd.Series(out, dtype=bool)

    return docs.filter(clear(F.col("text")))
