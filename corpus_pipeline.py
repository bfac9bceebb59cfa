"""Prepares a text corpus for training: five stages from raw documents to token ids.

Every stage takes (spark, docs, root), where root is the folder of the companion tables, and
returns a DataFrame. ``run`` stores each stage's result and hands it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm import bpe, jobs, mixing, near_duplicates, quality_rules, secret_scans
from tabulon.session import fresh_dir


def drop_poor_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that pass the quality rules; NULL and empty texts fail them."""
    return quality_rules.keep_good(docs, jobs.quality_ratios(docs, jobs.table(spark, root, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near duplicates.

    Documents without words, NULL texts included, are classes of their own. Of fully repeated rows
    one stays; different texts under one doc_id are judged one by one.
    """
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays, and NULL and empty texts too."""
    spans = secret_scans.secret_spans(F.col("text"), jobs.secret_model(docs))
    found = docs.select(F.struct(*docs.columns).alias("doc"), spans.alias("spans"))
    clean = found.select("doc", secret_scans.redacted(F.col("doc.text"), F.col("spans")).alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast("bigint")}
    return clean.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def mix_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents of scarce languages until tokens meet the targets; none is dropped, NULL and
    empty texts included."""
    return mixing.repeat_rows(docs, jobs.mixing_rates(docs, least=1.0))


def encode_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """(doc_id, n_tokens, ids): the BPE ids of every row. NULL and empty texts have none."""
    tokens = bpe.tokenize(docs, jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken"), decode=False)
    return tokens.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("quality_rules", drop_poor_text),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_languages),
    ("bpe_encoding", encode_text),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table; results go to a new folder of the work folder."""
    folder = fresh_dir(spark, "corpus_pipeline")
    docs = jobs.table(spark, root, "documents")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
