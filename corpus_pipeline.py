"""From raw documents to token files for training, in five stages.

Each stage takes (spark, docs, data_dir), works on all documents that the stage
before kept, and returns a DataFrame. ``run`` writes every stage's result as
Parquet in the shared checkpoint folder and reads it back for the next one, so
a lost executor never repeats earlier stages. All stages but the last return
the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoforge.llm import decontamination, language_id, mixing, simhash, token_files
from recoforge.session import scratch_path

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2


def _set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The used columns, and all others in a struct, so that no computed column replaces one of the same name."""
    return docs.select(*used, F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in used]).alias("others"))


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of the documents in their order, from rows of ``_set_aside``."""
    return rows.select(*[F.col("others")[c].alias(c) if c in rows.schema["others"].dataType.names else F.col(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that no language model explains: those without letters and noise."""
    models = language_id.fit(docs.select("text", "lang"))
    return _restored(language_id.identify(_set_aside(docs, "text"), models).where("not rejected"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, words=3, max_bits=3)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents contaminated by benchmark items, and cut shorter overlaps out of the others."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _restored(decontamination.remove_benchmark_text(_set_aside(docs, "text", "n_chars"), benchmark, length="n_chars"), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Order the documents so that sources keep their weights throughout; small sources are repeated."""
    mixed = mixing.mix(_set_aside(docs, "doc_id", "source"))
    return _restored(mixed.repartitionByRange("position").sortWithinPartitions("position"), docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token files in the order of the mix and describe each document from them."""
    path = scratch_path(spark, "token-files")
    try:
        # the number of the part that Spark puts into file names: as text, part 100000 would come before part 10001
        part = F.regexp_extract("_metadata.file_name", "^part-([0-9]+)", 1).try_cast("long")
        ordered = docs.select("doc_id", "text", part.alias("part"), F.col("_metadata.file_name").alias("file"),
                              F.col("_metadata.row_index").alias("row"))
    except AnalysisException:  # not read from files: the order of the rows at hand
        ordered = docs.select("doc_id", "text", F.lit(0).alias("part"), F.lit("").alias("file"), F.monotonically_increasing_id().alias("row"))
    token_files.write_token_files(ordered, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID, order=["part", "file", "row"])
    return token_files.read_token_files(spark, path).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("mixing", mix_sources),
    ("token-files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"stage-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
