"""The corpus jobs: each applies one operator, with production parameters, to a stored table.

Jobs have the form ``job(spark, root) -> DataFrame``; ``root`` holds ``documents.parquet`` and
its companions.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm import (bpe, line_dedup, mixing, near_duplicates, pii, quality_classifier,
                         quality_rules, secret_scans, token_store, topk_search, toxicity, whitening)
from tabulon.llm.columns import count_kind, span_text
from tabulon.llm.samples import bounded_sample
from tabulon.session import fresh_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def secret_model(docs: DataFrame, sample_docs: int = 5_000) -> secret_scans.RatioModel:
    """Character models fitted on random strings and on the words, identifiers and known secrets of
    about ``sample_docs`` documents at most."""
    found = secret_scans.labelled_tokens(bounded_sample(docs.select("doc_id", "text"), "doc_id", sample_docs))
    return secret_scans.fit_ratio_model(
        found.unionByName(secret_scans.random_strings(docs.sparkSession)))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the pattern spans, all spans."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = secret_scans.find_secrets(docs, secret_model(docs)).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *[count_kind(F.col("secrets"), k).alias(f"n_{k}") for k in secret_scans.KINDS[:3]],
        F.sha2(span_text(base, secret_scans.KINDS), 256).alias("base_sha256"),
        span_text(F.col("secrets"), secret_scans.KINDS).alias("spans"),
        count_kind(F.col("secrets"), "random").alias("n_random"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts per kind, a digest of the sure spans, all spans."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs).select("doc_id", "personal")
    sure = F.filter("personal", lambda s: s["kind"].isin(*pii.KINDS[:4]))
    return found.select(
        "doc_id", *[count_kind(F.col("personal"), k).alias(f"n_{k}") for k in pii.KINDS[:4]],
        F.sha2(span_text(sure, pii.KINDS), 256).alias("base_sha256"),
        span_text(F.col("personal"), pii.KINDS).alias("spans"),
        *[count_kind(F.col("personal"), k).alias(f"n_{k}") for k in pii.KINDS[4:]])


def _remainder(folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _training_rows(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """About ``most`` labelled documents at most, as (text, label)."""
    chosen = bounded_sample(labels.filter(F.col(label).isNotNull())
                            .select("doc_id", F.col(label).alias("label")), "doc_id", most)
    return docs.join(chosen, "doc_id").select("text", "label")


def _predictions(scored: DataFrame, folds: int, held: int) -> DataFrame:
    return scored.select(
        "doc_id", F.coalesce(_remainder(folds) == held, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, root: str, sample_docs: int = 20_000) -> DataFrame:
    """Probability that each document is of good quality, learned from four fifths of the labels.

    The model is fitted on about ``sample_docs`` labelled documents at most.
    """
    docs = table(spark, root, "documents").select("doc_id", "text")
    labels = table(spark, root, "labels").filter(_remainder(5) != 0)
    weights = quality_classifier.fit(_training_rows(docs, labels, "quality", sample_docs))
    return _predictions(quality_classifier.score_quality(docs, weights), 5, 0)


def document_toxicity(spark: SparkSession, root: str, sample_docs: int = 1_500) -> DataFrame:
    """Probability that each document is toxic, by a lexicon learned from three quarters of the
    labels.

    The lexicon is learned from about ``sample_docs`` labelled documents at most of each class.
    """
    docs = table(spark, root, "documents").select("doc_id", "text")
    labels = table(spark, root, "labels").filter(_remainder(4) != 2)
    rows = [_training_rows(docs, labels.filter(F.col("toxic") == y), "toxic", sample_docs)
            for y in (1, 0)]
    lexicon = toxicity.fit(rows[0].unionByName(rows[1]))
    return _predictions(toxicity.score_toxicity(docs, lexicon), 4, 2)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten closest vectors to every hundredth one, by integer inner product."""
    vectors = topk_search.scaled(table(spark, root, "embeddings"))
    return topk_search.top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors)


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(tokens: DataFrame) -> DataFrame:
    """Number of ids and digests of the ids and the decoded bytes, per encoded document."""
    return tokens.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def bpe_round_trip(spark: SparkSession, root: str,
                   ranks: str = "byte_bpe_multi_50k.tiktoken") -> DataFrame:
    """Every document encoded to BPE ids and decoded again, as digests."""
    return token_digests(bpe.tokenize(table(spark, root, "documents"), tokenizer_file(ranks)))


def stored_tokens(spark: SparkSession, root: str, tokenizer: str = "byte_bpe_50k.json",
                  end_id: int = 2) -> DataFrame:
    """All documents written as token shards in a new folder of the work folder, and read back."""
    folder = fresh_dir(spark, "token_store")
    token_store.write_store(table(spark, root, "documents"), folder, tokenizer_file(tokenizer),
                            end_id)
    return token_store.read_documents(spark, folder)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its class of near duplicates: five-word shingles, similarity 0.8."""
    return near_duplicates.near_duplicate_classes(table(spark, root, "documents"))


def quality_ratios(docs: DataFrame, labels: DataFrame, trusted_docs: int = 20_000) -> list[float]:
    """N-gram log ratios of good documents to the whole corpus.

    The corpus counts cover all documents. About ``trusted_docs`` documents at most that are
    labelled good stand for the trusted texts.
    """
    good = bounded_sample(labels.filter("quality = 1").select("doc_id").distinct(), "doc_id",
                          trusted_docs).withColumn("trusted", F.lit(True))
    marked = docs.select("doc_id", "text").join(F.broadcast(good), "doc_id", "left").select(
        "text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
    return quality_rules.log_ratios(quality_rules.count_ngrams(marked))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts and the keep verdict of every document."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return quality_rules.judge(docs, quality_ratios(docs, table(spark, root, "labels")))


#: Wanted share of tokens per language.
LANGUAGE_TARGETS = {"de": 0.15, "en": 0.55, "es": 0.15, "fr": 0.15}


def mixing_rates(docs: DataFrame, least: float, sample_docs: int = 5_000) -> DataFrame:
    """How often to use each document so that languages meet their target shares.

    The language classifier learns from about ``sample_docs`` documents at most whose language is
    known.
    """
    known = bounded_sample(docs.filter(F.col("lang").isNotNull()).select(
        "doc_id", "text", F.col("lang").alias("domain")), "doc_id", sample_docs)
    return mixing.mix_to_targets(docs.select("doc_id", "text"), known, LANGUAGE_TARGETS, least)


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Rate and number of uses of every document in a mixture of the corpus' present size."""
    return mixing_rates(table(spark, root, "documents"), least=0.0)


def whitened_vectors(spark: SparkSession, root: str, offset: int = 100_000) -> DataFrame:
    """Every embedding's whitened coordinates on the eight leading components.

    Vectors are taken in fixed point, ``offset`` added, so that sums and deviations are exact.
    """
    vectors = topk_search.scaled(table(spark, root, "embeddings"))
    return whitening.whiten(vectors.withColumn("vector", F.transform("vector", lambda x: x + offset)))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that it shares with newer ones, as counts and a digest."""
    docs = line_dedup.drop_repeated_lines(table(spark, root, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
