"""Whole jobs over small folders of tables: their columns, what they learn from, and empty tables."""

import hashlib
import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stockwave.llm import jobs, language, toxicity
from stockwave.llm.ngrams import hashed_ngrams
from stockwave.session import new_run_path

SCHEMAS = {"documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
           "labels": "doc_id bigint, quality int, toxic int",
           "embeddings": "vec_id bigint, embedding array<float>",
           "pages": "page_id bigint, url string, html string"}
WORDS = {"en": "the river and morning with friends market weather".split(),
         "fr": "le fleuve et matin avec amis marché temps".split()}


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def folder(spark, **tables):
    """A folder with the given rows; the other tables are empty."""
    root = new_run_path(spark, "small-tables")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture(scope="module")
def rows():
    """Documents in two languages, every third with an insult made up for the test, and their labels."""
    rng = np.random.default_rng(4)
    docs, labels = [], []
    for i in range(400):
        lang = "en" if i % 2 else "fr"
        text = " ".join([*rng.choice(WORDS[lang], 12), *(["blockhead"] if i % 3 == 0 else [])])
        docs.append((i, text, lang, "web", len(text)))
        labels.append((i, 1, int(i % 3 == 0)))
    return docs, labels


def test_toxicity_ignores_held_out_labels(spark, rows):
    docs, labels = rows
    wrong = [(i, q, 1 - t if held_out(i) else t) for i, q, t in labels]
    first, second = ({r.doc_id: r for r in jobs.toxicity_scores_job(spark, folder(spark, documents=docs, labels=given)).collect()}
                     for given in (labels, wrong))
    assert first == second and len(first) == len(docs)
    for i, _, toxic in labels:
        assert first[i].held_out == held_out(i)
        assert first[i].predicted == int(first[i].score >= 0.5) == toxic


def test_languages_ignore_held_out_documents(spark, rows):
    docs, _ = rows
    wrong = [(i, text, "xx" if held_out(i) else lang, source, n) for i, text, lang, source, n in docs]
    first, second = ({r.doc_id: r for r in jobs.languages_job(spark, folder(spark, documents=given)).collect()}
                     for given in (docs, wrong))
    assert first == second
    for i, _, lang, *_ in docs:
        assert first[i].held_out == held_out(i) and first[i].lang_pred == lang and 0 <= first[i].score <= 1


def test_toxicity_is_a_softmax_of_averaged_embeddings():
    rng = np.random.default_rng(6)
    model = toxicity.ToxicityModel(rng.normal(size=(1 << toxicity.BITS, 5)).astype(np.float32),
                                   rng.normal(size=(5, 2)).astype(np.float32), rng.normal(size=2).astype(np.float32))
    texts = ["", None, "a", "One two two THREE", "x" * 5000, "é ß 12 !", "word " * 300]
    for text, score in zip(texts, model.score(texts)):
        grams = [int(g) for _, part in hashed_ngrams([toxicity.damped(text)], toxicity.SIZES, toxicity.BITS) for g in part]
        grams += [toxicity.NEUTRAL] * toxicity.NEUTRAL_COUNT
        mean = sum(model.embedding[g].astype(float) for g in grams) / len(grams)
        clean, toxic = (math.exp(z) for z in mean @ model.softmax + model.bias)
        assert score == pytest.approx(toxic / (clean + toxic), abs=1e-4)


def test_languages_are_the_codewords_that_lose_least():
    rng = np.random.default_rng(7)
    names = ["a", "b", "c", "d", "e", "f", "g"]
    code = language.codewords(len(names))
    bits = code.shape[1]
    trust = rng.random(bits)
    model = language.LanguageModel(names, code, rng.normal(size=(1 << language.BITS, bits)).astype(np.float32) * 5,
                                   rng.normal(size=bits).astype(np.float32), trust / trust.sum())
    texts = [" ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(9)) for _ in range(60)]
    for text, found in zip(texts, model.predict(texts, 0.0)[0]):
        x = language.features([text])[0]
        lean = [sum(float(x[g]) * float(model.weights[g, b]) for g in np.flatnonzero(x)) + float(model.bias[b])
                for b in range(bits)]
        loss = [sum(model.trust[b] * math.log1p(math.exp(-lean[b] * word[b])) for b in range(bits)) for word in code]
        assert loss[names.index(found)] == pytest.approx(min(loss), abs=1e-4)


def test_secret_columns(spark):
    # Credentials made up for the test.
    texts = ["password = 'abcdefgh12345' and AKIA" + "B7" * 9, "0123456789abcdef0 token:short", "é api-key Secret:ABCDEFGHIJKL==", "", None]
    found = {r.doc_id: r for r in jobs.secret_spans_job(
        spark, folder(spark, documents=[(i, t, None, None, None) for i, t in enumerate(texts)])).collect()}
    assign = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for i, text in enumerate(texts):
        text = text or ""
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[1]) >= 12]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        stated = ",".join(f"{['assign', 'access', 'hex'][kind]}:{a}:{b}" for a, kind, b in sorted(spans))
        assert found[i].base_sha256 == hashlib.sha256(stated.encode()).hexdigest()
        assert [found[i].n_assign, found[i].n_access, found[i].n_hex] == [sum(k == n for _, k, _ in spans) for n in range(3)]
        assert set(filter(None, stated.split(","))) <= set(found[i].spans.split(","))


@pytest.mark.parametrize("job", [
    jobs.secret_spans_job, jobs.toxicity_scores_job, jobs.languages_job, jobs.token_counts_job, jobs.packed_windows_job,
    jobs.source_mix_job, jobs.nearest_vectors_job, jobs.url_verdicts_job, jobs.near_duplicates_job, jobs.token_digests_job,
    corpus_pipeline.run], ids=lambda job: job.__name__)
def test_empty_tables_give_no_rows(spark, job):
    assert job(spark, folder(spark)).count() == 0


def test_pipeline_keeps_clean_documents_and_one_of_each_group(spark, rows):
    docs = [(i, f"{text} number{i} " + " ".join(f"w{i}x{j}" for j in range(20)), *rest) for i, (_, text, *rest) in enumerate(rows[0][:40])]
    odd = [(100, docs[3][1], "en", "web", 1), (None, docs[3][1], "en", "web", 1), (101, None, "en", None, 0), (102, "12 34", None, "web", 5)]
    packed = corpus_pipeline.run(spark, folder(spark, documents=docs + odd))
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert len(ids & {3, 100, None}) == 1 and ids - {3, 100, None} == set(range(40)) - {3}
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 1024").count() == 0
