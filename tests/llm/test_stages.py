"""Whole stages over odd rows: identification, redaction and bounded training samples."""

import random
import time

from pyspark.sql import functions as F

from stockwave.llm import credentials, language
from stockwave.llm.ngrams import rows_within

SENTENCES = {
    "en": "the weather is fine and we are walking to the market with our friends because there is nothing else that we should do",
    "fr": "le temps est beau et nous sommes au marché avec nos amis parce que nous ne devons rien faire dans cette ville pendant les vacances",
    "de": "das Wetter ist schön und wir gehen mit unseren Freunden auf den Markt weil wir heute nichts anderes zu tun haben und nicht arbeiten",
}


def sentences(rng, lang, n):
    return " ".join(rng.choice(SENTENCES[lang].split()) for _ in range(n))


def test_texts_in_two_languages_are_ambiguous():
    rng = random.Random(1)
    known = [(sentences(rng, lang, 60), lang) for lang in SENTENCES for _ in range(60)]
    model = language.fit(language.features([t for t, _ in known]), [lang for _, lang in known])
    pairs = [rng.sample(sorted(SENTENCES), 2) for _ in range(200)]
    assert model.mixed([f"{sentences(rng, a, 60)} {sentences(rng, b, 60)}" for a, b in pairs]).mean() >= 0.9
    assert not model.mixed([sentences(rng, lang, 80) for lang in SENTENCES for _ in range(100)] + [None, "", "7", "le"]).any()


def test_a_model_without_languages_keeps_all(spark, docs):
    nothing = language.learn(docs.withColumn("lang", F.lit(None).cast("string")))
    assert language.keep_identified(docs, nothing).count() == docs.count()


def test_training_rows_stay_within_their_bytes(spark):
    rows = spark.range(1000).select("id", F.encode(F.repeat(F.lit("x"), 100), "utf-8").alias("x"))
    assert len(rows_within(rows, "id", 1 << 20)) == 1000
    some = rows_within(rows, "id", 5000)
    assert len(some) == 50 and some == rows_within(rows.repartition(7), "id", 5000)


def test_many_secrets_are_redacted_in_time(spark):
    """20,000 passwords, made up for the test, some of them overlapping a long hexadecimal string."""
    text = "é ".join(f"password={i:020x} word{i}" for i in range(20_000))
    frame = spark.createDataFrame([(1, text), (2, None), (3, "no secret"), (4, "token: abcdefabcdefabcdef0123 end")], "doc_id bigint, text string")
    start = time.monotonic()
    got = {r["doc_id"]: r["text"] for r in credentials.redact_secrets(frame).collect()}
    assert time.monotonic() - start < 40
    assert got == {1: "é ".join(f"[SECRET] word{i}" for i in range(20_000)), 2: None, 3: "no secret", 4: "[SECRET] end"}
