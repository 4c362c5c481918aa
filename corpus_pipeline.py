"""From raw documents to packed training windows, in five stages.

Each stage takes a session, the documents that its predecessor kept and the
folder of the tables, and returns what it keeps with the same columns; the last
one returns packed windows.  ``run`` writes every stage as Parquet before the
next one reads it, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwave.llm import credentials, language, mixing, packing, simhash
from stockwave.llm.jobs import tokenizer_file
from stockwave.session import save_table
from stockwave.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; those without letters or torn between two languages go."""
    return language.keep_identified(docs, language.learn(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with nearly the same words."""
    return simhash.keep_one_per_group(docs, shingle=4, distance=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials blotted out."""
    return credentials.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated, cut or left out so that sources have their target shares."""
    return mixing.mix(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in windows of 1024."""
    return packing.pack(docs, tokenizer_file(), 1024, with_ids=True)


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed windows."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-').lower()}")
    return docs
