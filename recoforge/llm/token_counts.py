"""Token counts of documents, with a cache of counts by content.

The cache is a Parquet dataset of (tokenizer digest, content digest, count).
Texts are looked up by the digest of their normalised content; only distinct
contents that the cache lacks are encoded, and their counts are appended. A
changed tokenizer file has another digest and so never meets old counts.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recoforge.llm.buffers import append_by_text
from recoforge.llm.tokenizing import SLICE_BYTES, piece_encoder

CACHE = "tokenizer string, content binary, n_tokens long"


def one_space(text: Column) -> Column:
    """Null as empty, and runs of white space as one space: for tokenizers that drop white space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[ \\t-\\r]+", " ")


def _cached(spark: SparkSession, cache: str, version: str) -> DataFrame:
    try:
        known = spark.read.schema(CACHE).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        known = spark.createDataFrame([], CACHE)
    # runs at the same time may have appended the same content
    return known.where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, text: str = "text", normalise=one_space,
                 keep: list[str] | None = None) -> DataFrame:
    """Add ``n_tokens`` to every document. ``cache`` is a path that all executors reach; it need not exist.

    ``keep`` names the columns to return (all, unless given); without the text
    among them, counts meet the documents without moving texts.

    ``tokenizer`` is a file of the tokenizers library. ``normalise`` must not
    change what the tokenizer makes of a text.
    """
    with open(tokenizer, "rb") as file:
        version = sha256(file.read()).hexdigest()
    spark = docs.sparkSession
    content = F.unhex(F.sha2(normalise(F.col(text)), 256))
    fields = [T.StructField("n_tokens", T.LongType())]

    missing = (docs.select(content.alias("content"), normalise(F.col(text)).alias("text")).distinct()
               .join(_cached(spark, cache, version).select("content"), "content", "left_anti"))
    counted = append_by_text(missing, "text", fields, lambda: lambda texts: [piece_encoder(tokenizer).count(texts)], SLICE_BYTES)
    counted.select(F.lit(version).alias("tokenizer"), "content", "n_tokens").write.mode("append").parquet(cache)

    found = docs.select(*[c for c in keep or docs.columns if c != "n_tokens"], content.alias("_content"))
    counts = _cached(spark, cache, version).withColumnRenamed("content", "_content")
    return found.join(counts, "_content").drop("_content")
