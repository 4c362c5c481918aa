"""Jobs that apply the training-data operators to whole tables: each takes a session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwave.llm import (byte_pairs, credentials, language, mixing, neighbours, packing, simhash, tokens, toxicity,
                           urls)
from stockwave.sources.tables import read_table

# The longest of these rules that fits a page's URL decides about it.
URL_RULES = [
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
]

URL_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT page_id, CASE WHEN url LIKE '%://%' THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest FROM pages),
split AS (
    SELECT page_id,
           translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
    FROM parts),
matched AS (
    SELECT *, CASE WHEN '.' || host LIKE '%.www.example.com' AND path LIKE '/en/%' THEN 'www.example.com/en/'
                   WHEN '.' || host LIKE '%.example.com' AND path LIKE '/en/%' THEN 'example.com/en/'
                   WHEN '.' || host LIKE '%.net' AND path LIKE '/es/%' THEN 'net/es/'
                   WHEN '.' || host LIKE '%.net' AND path LIKE '/fr/%' THEN 'net/fr/'
                   WHEN '.' || host LIKE '%.com' AND path LIKE '/%' THEN 'com/' END AS rule
    FROM split)
SELECT page_id, host, path, rule,
       CASE WHEN rule IN ('example.com/en/', 'net/es/', 'net/fr/') THEN 'block' ELSE 'allow' END AS verdict
FROM matched"""


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by the checksum of its id; one without an id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def secret_spans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: how many of each kind, a digest of the certain ones and all spans."""
    found = credentials.find_secrets(read_table(spark, data_dir, "documents"), ["doc_id"])
    count = lambda kind: F.size(F.filter("strong", lambda s: s["rank"] == credentials.KINDS.index(kind))).cast("bigint")
    return found.select("doc.doc_id", *[count(k).alias(f"n_{k}") for k in credentials.STRONG],
                        F.sha2(credentials.span_text(F.col("strong")), 256).alias("base_sha256"),
                        credentials.span_text(F.col("spans")).alias("spans"))


def toxicity_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document under a model trained on the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~held_out(F.col("doc_id")))
    scored = toxicity.score_documents(docs, toxicity.learn(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document under a model trained on those that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    found = language.identify(docs, language.learn(docs.filter(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a window of 1024 tokens."""
    counted = tokens.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file())
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def packed_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of 1024 tokens, a row for each piece."""
    return packing.pack(read_table(spark, data_dir, "documents"), tokenizer_file(), 1024)


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all sources to target weights takes of every document, in the order of the mix."""
    queued = mixing.queue(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return queued.sort(mixing.virtual_finish()).select("doc.doc_id", "size", "source_size", "target", "taken")


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth vector."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def url_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page by its URL."""
    return urls.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle=4, distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_digests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded for many languages and decoded again, with digests of both."""
    found = byte_pairs.encode(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"), with_decoded=True)
    return found.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
