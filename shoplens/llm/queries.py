"""The corpus operators applied to whole tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (lm_scoring, mixing, neighbour_graph, packing, quality_ledger,
                          repeated_passages, secret_scan, sharding, shingle_join, toxicity,
                          url_filter)
from shoplens.session import run_folder

SHARDS = 40


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of four permitted lengths, packed from all documents."""
    return packing.pack(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity, likeliest grade and rejection of every document."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit(docs, table(spark, folder, "labels"))
    return toxicity.score(docs, model).select("doc_id", "toxicity.*")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes; the slot map stays in the work folder."""
    rows = sharding.assign_shards(table(spark, folder, "documents"), SHARDS,
                                  map_path=os.path.join(run_folder(spark, "shards"), "map"))
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements of every document, judged by the current policy."""
    rows = quality_ledger.ledger(table(spark, folder, "documents"))
    base = F.lit(quality_ledger.mask(quality_ledger.BASE_RULES)).cast("long")
    judged = quality_ledger.apply_policy(rows, max(quality_ledger.POLICIES))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words",
                         (F.col("failures").bitwiseAND(base) != 0).alias("base_failed"), "kept",
                         "failures", "policy")


def source_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Every source's text volume and its target share of the mixture."""
    docs = table(spark, folder, "documents")
    volumes = (docs.groupBy(F.coalesce("source", F.lit("")).alias("source"))
                   .agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("chars")))
    return volumes.join(mixing.source_shares(volumes).select("source", "share"), "source")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's time slot in a mixture with tempered source weights."""
    docs = table(spark, folder, "documents").select("doc_id", "source",
                                                    F.length("text").alias("chars"))
    return mixing.mix(docs, size=F.col("chars")).select("row.doc_id", "row.chars", "schedule.*")


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of every document under a model of six sevenths of them."""
    docs = table(spark, folder, "documents")
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    held_out = F.crc32(name.cast("binary")) % 7 == 2
    model, vocabulary = lm_scoring.train(docs.where(~held_out))
    scores = lm_scoring.score(docs, model, vocabulary)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allowed and blocked pages by host rules and URL terms."""
    return url_filter.judge_urls(table(spark, folder, "pages"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    rows = secret_scan.scan_secrets(table(spark, folder, "documents"))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size("secrets") - F.size(F.array_remove(kinds, kind))).cast("long")
              .alias(f"n_{name}")
              for kind, (name, _, _) in enumerate(secret_scan.KINDS[:secret_scan.BASE_KINDS])]
    base = F.filter("secrets", lambda s: s["kind"] < secret_scan.BASE_KINDS)
    return rows.select("doc_id", *counts,
                       F.sha2(secret_scan.spans_text(base), 256).alias("base_sha256"),
                       secret_scan.spans_text(F.col("secrets")).alias("spans"), "live")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 85% of their four-word shingles."""
    return shingle_join.link_documents(table(spark, folder, "documents"), shingle_words=4,
                                       percent=85)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbour_graph.nearest(table(spark, folder, "embeddings"), "id % 20 = 0", k=20)


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that stand elsewhere too."""
    kept = repeated_passages.drop_repeats(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
