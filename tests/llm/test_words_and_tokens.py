"""Spelling variants, repeated runs and byte pairs against plain versions of the same results."""

import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from stockwave.llm import byte_pairs, repeats, spelling
from stockwave.llm.jobs import token_digests_job, tokenizer_file
from stockwave.llm.tokens import PRE_TOKEN, Encoder, tokenizer_json

RANKS = tokenizer_file("byte_bpe_multi_50k.tiktoken")


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts, ratio=2):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, close in near.items():
        best = min(close, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= ratio * counts[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("limit", [100_000, 6])
def test_spelling_variants(spark, limit):
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(5, 8))) for _ in range(400)} | {"y" * 300, "y" * 301}
    counts = {w: rng.choice([3, 4, 8, 17, 40]) for w in sorted(words)}
    every = [w for w, n in counts.items() for _ in range(n)] + ["abcde", "abcdf"] * 2 + ["abcd"] * 9
    rng.shuffle(every)
    rows = [(i, "7 ".join(every[i::50]).replace("a", "A" if i % 2 else "a"), 1) for i in range(50)] + [(None, None, 1), (3, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n int").repartition(4)
    found = spelling.spelling_variants(docs, limit=limit)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_variants(counts), key=str)


def test_only_a_to_z_are_lower_cased(spark):
    docs = spark.createDataFrame([("ÉTAGE étage ÉTAGE Étage ÉTage étage étage",)], "text string")
    assert {r["word"]: r["n"] for r in spelling.count_words(docs).collect()} == {"Étage": 4, "étage": 3}


def plain_runs(words, least=6, times=4):
    """Every maximal stretch for every period, without those that a smaller period explains."""
    n, found = len(words), []
    for p in range(1, n):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            length = j + p - i
            smaller = any(all(words[k] == words[k + q] for k in range(i, j + p - q)) for q in range(1, p))
            if j > i and length >= max(least, times * p) and not smaller:
                found.append((i, length, p))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_of_random_words():
    rng = random.Random(3)
    for _ in range(1500):
        n = rng.randint(0, 40)
        words = [b"%d" % rng.randrange(rng.choice([1, 2, 3])) for _ in range(n)]
        if n and rng.random() < 0.7:
            a, p = rng.randrange(n), rng.randint(1, 5)
            words = [words[i] if i < a or a + p > n else words[a + (i - a) % p] for i in range(n)]
        assert repeats.find_runs(words) == plain_runs(words)
        assert set(repeats.find_runs(words, 2, 2)) == set(plain_runs(words, 2, 2))


def test_longest_lyndon_words():
    rng = random.Random(4)
    for _ in range(500):
        codes = [rng.randrange(3) for _ in range(rng.randint(0, 15))]
        codes = [sorted(set(codes)).index(c) for c in codes]
        longest = [max(j - i for j in range(i + 1, len(codes) + 1) if all(codes[i:j] < codes[k:j] for k in range(i + 1, j)))
                   for i in range(len(codes))]
        assert repeats.lyndon_lengths(codes) == longest


def test_repeated_runs_table(spark, docs):
    rows = {r["doc_id"]: r for r in repeats.repeated_runs(docs).collect()}
    assert [tuple(r) for r in rows[8]["runs"]] == [(0, 6000, 1)] and rows[8]["collapsed"] == "word"
    assert rows[3]["runs"] == [] and rows[3]["collapsed"] == "" and rows[7]["collapsed"].startswith("naïve café 😀 日本語")
    assert repeats.repeated_runs(docs).count() == docs.count()
    twice = spark.createDataFrame([(1, "so a b a b a b a b a end end end end end end end")], "doc_id bigint, text string")
    found = repeats.repeated_runs(twice).first()
    assert [tuple(r) for r in found["runs"]] == [(1, 9, 2), (10, 7, 1)] and found["collapsed"] == "so a b end"


def test_byte_pairs_equal_the_library(spark, docs):
    own = byte_pairs.BytePairs(open(RANKS, "rb").read())
    library = tiktoken.Encoding("ranks", pat_str=PRE_TOKEN, mergeable_ranks=own.ranks, special_tokens={})
    encoded = byte_pairs.encode(docs, RANKS)
    texts = {(r["doc_id"], r["text"] or "") for r in docs.collect()}
    found = {(r["doc_id"], bytes(r["decoded"]).decode(), tuple(r["ids"])) for r in byte_pairs.decode(encoded, RANKS).collect()}
    assert found == {(i, t, tuple(library.encode_ordinary(t))) for i, t in texts}
    rng = random.Random(6)
    texts = ["".join(rng.choice("aAé'st \n  1٣日!🙂́") for _ in range(rng.randint(0, 30))) for _ in range(5000)]
    for text, ids in zip(texts, own.encode(texts)):
        assert np.frombuffer(ids, "<i4").tolist() == library.encode_ordinary(text)


def test_short_and_long_pieces_are_merged_alike():
    own = byte_pairs.BytePairs(open(RANKS, "rb").read())
    library = tiktoken.Encoding("ranks", pat_str=PRE_TOKEN, mergeable_ranks=own.ranks, special_tokens={})
    rng = random.Random(8)
    for n in [*range(1, 40), *range(byte_pairs.SHORT - 3, byte_pairs.SHORT + 4)] * 10:
        piece = "".join(rng.choice(rng.choice(["ab", "etaoinshr", "abcdefghijklmnopqrstuvwxyz"])) for _ in range(n))
        ids = library.encode_ordinary(piece)
        in_bytes = piece.encode()
        assert own.merge(in_bytes) == byte_pairs.merge_bytes(in_bytes, own.ranks) == ids
        assert in_bytes in own.ranks or byte_pairs.merge_ids([own.of_byte[b] for b in in_bytes], own.pairs) == ids


def test_token_digests(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = token_digests_job(spark, str(tmp_path)).collect()
    expected = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256)).collect()
    assert sorted((str(r["doc_id"]), r["decoded_sha256"]) for r in rows) == sorted((str(a), b) for a, b in expected)


def test_merging_by_ranks_equals_the_tokenizers_library():
    encoder = Encoder(tokenizer_json(tokenizer_file()))
    vocabulary = [s for s in encoder.tokenizer.get_vocab() if s not in encoder.special]
    assert all(len(encoder.tokenizer.model.tokenize(s)) == 1 for s in vocabulary)
    rng = random.Random(7)
    texts = ["".join(rng.choice("aAé'st \n  1٣日!🙂́") for _ in range(rng.randint(0, 30))) for _ in range(2000)]
    texts += ["a<|endoftext|> b", "  ", "x" * 5000, None]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("work", [spelling.spelling_variants, repeats.repeated_runs, lambda d: byte_pairs.decode(byte_pairs.encode(d, RANKS), RANKS)])
def test_empty_tables(docs, work):
    assert work(docs.filter("false")).count() == 0
