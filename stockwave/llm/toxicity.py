"""Toxicity scores from averaged subword embeddings under a linear softmax.

A text is the average of the embeddings of its hashed character n-grams; a
softmax over a linear map of that average gives the odds of either label.
Embeddings and map are trained jointly.  A misspelling never seen in training
still shares most n-grams, and so most of its meaning, with the word it hides.

A word counts as often as the root of its number in the text, so that a line
repeated many times doesn't drown the rest.  A fixed number of neutral n-grams
joins every average, so that a few odd letters don't decide about a short text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwave.llm.ngrams import hashed_ngrams, rows_within

SIZES = (3, 4)
BITS = 17
BATCH = 256
NEUTRAL, NEUTRAL_COUNT = 0, 60


def damped(text: str | None) -> str:
    """The words of a text in lower case, each as often as the root of its count."""
    counts = Counter((text or "").lower().split())
    return " ".join([w if n == 1 else " ".join([w] * round(n ** 0.5)) for w, n in counts.items()])


@dataclass
class ToxicityModel:
    embedding: np.ndarray  # n-grams x width
    softmax: np.ndarray    # width x 2
    bias: np.ndarray       # 2

    @property
    def pull(self) -> np.ndarray:
        """Each n-gram's pull towards label 1.

        Averaging and the softmax's map are both linear, so they may change
        places, and every embedding is mapped just once.
        """
        return (self.embedding @ (self.softmax[:, 1] - self.softmax[:, 0])).astype(np.float32)

    def score(self, texts: list[str | None]) -> np.ndarray:
        return ToxicityScorer(self.pull, self.bias).score(texts)


@dataclass
class ToxicityScorer:
    pull: np.ndarray
    bias: np.ndarray

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of label 1 for each text."""
        total = np.full(len(texts), NEUTRAL_COUNT * float(self.pull[NEUTRAL]))
        count = np.full(len(texts), float(NEUTRAL_COUNT))
        for own, gram in hashed_ngrams([damped(t) for t in texts], SIZES, BITS):
            total += np.bincount(own, weights=self.pull[gram], minlength=len(texts))
            count += np.bincount(own, minlength=len(texts))
        odds = total / count + self.bias[1] - self.bias[0]
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def fit(grams: list[np.ndarray], counts: list[np.ndarray], labels: np.ndarray, width: int = 8, epochs: int = 3,
        rate: float = 0.03, batch: int = 64, decay: float = 1e-5) -> ToxicityModel:
    """Train embeddings and softmax together with Adam on texts given as distinct n-grams and their counts.

    Few texts are gone over more often than ``epochs``, so that there are 300 steps at least.
    """
    epochs = max(epochs, -(-300 * batch // len(labels)))
    rng = np.random.default_rng(11)
    e = rng.normal(0, 0.1, (1 << BITS, width)).astype(np.float32)
    w = np.stack([-np.ones(width), np.ones(width)], 1).astype(np.float32) * 0.3
    b = np.log(np.maximum(np.bincount(labels, minlength=2), 1) / max(len(labels), 1)).astype(np.float32)
    me, ve = np.zeros_like(e), np.zeros_like(e)
    mw, vw = np.zeros_like(w), np.zeros_like(w)
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            step += 1
            gram = np.concatenate([grams[i] for i in rows])
            share = np.concatenate([counts[i] / counts[i].sum(dtype=np.float32) for i in rows])[:, None]
            starts = np.cumsum([0] + [len(grams[i]) for i in rows[:-1]])
            mean = np.add.reduceat(e[gram] * share, starts)
            z = mean @ w + b
            p = np.exp(z - z.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(rows)), labels[rows]] -= 1
            gw = mean.T @ p / len(rows)
            back = p @ w.T / len(rows)
            used, where = np.unique(gram, return_inverse=True)
            flow = share * np.repeat(back, [len(grams[i]) for i in rows], axis=0)
            ge = np.stack([np.bincount(where, weights=flow[:, j], minlength=len(used)) for j in range(width)], 1)
            ge += decay * e[used]
            me[used] = 0.9 * me[used] + 0.1 * ge
            ve[used] = 0.99 * ve[used] + 0.01 * ge * ge
            e[used] -= rate * me[used] / (np.sqrt(ve[used]) + 1e-7)
            mw, vw = 0.9 * mw + 0.1 * gw, 0.99 * vw + 0.01 * gw * gw
            w -= rate * mw / (np.sqrt(vw) + 1e-7)
            b -= rate * p.mean(0)
    return ToxicityModel(e, w, b)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(label, distinct n-grams, their counts) of each (id, text, label) row."""
    for batch in batches:
        grams, counts = [], []
        for text in batch.column(1):
            every = [g for _, g in hashed_ngrams([damped(text.as_py())], SIZES, BITS)]
            every.append(np.full(NEUTRAL_COUNT, NEUTRAL, np.uint32))
            distinct, times = np.unique(np.concatenate(every), return_counts=True)
            grams.append(distinct.astype("<u4").tobytes())
            counts.append(times.astype("<u4").tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(grams, pa.binary()), pa.array(counts, pa.binary())],
                                         ["labelled", "label", "grams", "counts"])


def learn(docs: DataFrame, labels: DataFrame, toxic_rows: int = 2000, clean_rows: int = 4000,
          max_bytes: int = 1 << 28) -> ToxicityModel:
    """Train on about ``toxic_rows`` documents labelled 1 and ``clean_rows`` labelled 0, chosen by a hash of their ids.

    Only the chosen documents' distinct n-grams come to the driver, at most
    ``max_bytes`` of them; with very long texts that means fewer texts.  With no
    usable label, or one kind only, the model gives every text that kind's share.
    """
    usable = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select(
        F.col("doc_id").cast("bigint").alias("labelled"), F.col("toxic").cast("int").alias("label"))
    counts = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    draw = F.pmod(F.xxhash64("labelled", F.lit("toxicity")), F.lit(1 << 30)) / float(1 << 30)
    odds = F.when(F.col("label") == 1, toxic_rows / counts.get(1, 1)).otherwise(clean_rows / counts.get(0, 1))
    chosen = F.broadcast(usable.filter(draw < odds))  # at most about toxic_rows + clean_rows ids
    rows = rows_within(docs.select(F.col("doc_id").cast("bigint").alias("labelled"), "text").join(chosen, "labelled")
                       .filter(F.length("text") > 0).select("labelled", "text", "label")
                       .mapInArrow(_features, "labelled bigint, label int, grams binary, counts binary"), "labelled", max_bytes)
    rows.sort(key=lambda r: (r["label"], bytes(r["grams"])))
    y = np.array([r["label"] for r in rows], np.int64)
    if len(set(y.tolist())) < 2:
        share = float(y.mean()) if len(y) else 0.0
        bias = np.log(np.clip([1 - share, share], 1e-3, 1)).astype(np.float32)
        return ToxicityModel(np.zeros((1 << BITS, 1), np.float32), np.zeros((1, 2), np.float32), bias)
    # Views of the bytes received: shares are worked out a batch at a time, to keep the driver small.
    return fit([np.frombuffer(r["grams"], "<u4") for r in rows], [np.frombuffer(r["counts"], "<u4") for r in rows], y)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every row; the score is the probability of label 1.

    Whole texts are read.  Null and empty texts get the score of the neutral n-grams alone;
    repeated rows and null ids are scored like any other.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ToxicityScorer(model.pull, model.bias))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sent.value.score(part.column(1).to_pylist()), pa.float64())],
                    ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, score double")
