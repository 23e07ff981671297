"""Corpus jobs over the tables ``documents``, ``benchmark``, ``labels`` and ``pages``.

Each function takes (spark, data_dir) and returns one row per input row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoforge.llm import (alignment, decontamination, exact_dedup, language_id, mixing, packing, secret_scan, simhash, token_counts, token_files,
                           url_filter)
from recoforge.operators.ranking import materialize
from recoforge.session import scratch_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, data_dir, "documents")
    models = language_id.fit(docs.where(language_id.training_rows()))
    found = language_id.identify(docs.select("doc_id", "text"), models)
    return found.select("doc_id", (~language_id.training_rows()).alias("held_out"), "lang_pred", "score",
                        "bits_per_char", "rejected")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in an order in which each source keeps its weight; small sources are repeated."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.mix(docs)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_overlaps(docs, _table(spark, data_dir, "benchmark"))
    items = F.array_distinct(F.flatten("overlaps.items"))
    return found.select("doc_id", "n_words", decontamination.hit_words().alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"),
                        decontamination.is_contaminated().alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id of its group of near-duplicates."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    prints = materialize(simhash.fingerprints(docs).select("doc_id", "fingerprint"))
    found = simhash.components(prints)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def corpus_token_ids(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the corpus as token files in the order of document ids, and describe each document from the files."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, tokenizer, end_id=2)
    return token_files.read_token_files(spark, path).withColumnRenamed("id", "doc_id")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have the same text up to white space, and which of them stays."""
    return exact_dedup.duplicate_groups(_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None, cache: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """The number of tokens of every document. Without a cache path, the run has a cache of its own."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", size.alias("n_bytes"))
    found = token_counts.count_tokens(docs, tokenizer, cache or scratch_path(spark, "token-counts"), keep=["doc_id", "n_bytes"])
    return found.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_alignment(spark: SparkSession, data_dir: str, first: str | None = None, second: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece-based tokenizer fit together in every document."""
    first = first or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    second = second or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return alignment.align(_table(spark, data_dir, "documents"), first, second).withColumnRenamed("id", "doc_id")


def training_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents in sequences of 4,096 tokens, beside the documents they have most in common with."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(_table(spark, data_dir, "documents"), tokenizer, end_id=2).withColumnRenamed("id", "doc_id")


#: Verdicts on hosts, their subdomains and the beginnings of their paths.
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl each page, by rules and by the record of similar URLs."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "template", "purity")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of the pattern matches, and all spans."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.infer_formats(docs))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != "format")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
