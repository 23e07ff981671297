"""Read a written storefront catalogue back, so that serving jobs need not clean the raw metadata again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoforge.sources.metadata import parse_line

RECORD = ("id string, title string, price double, image string, store string, main_category string, "
          "categories array<string>, average_rating double, rating_number bigint")


def read_catalog_file(spark: SparkSession, path: str) -> DataFrame:
    """One row per product from a file, or a folder of files, with a JSON record on each line.

    Blank lines are skipped. If an id repeats, its last record counts as a
    whole. A missing file, a line that is not valid JSON and a record without
    an id are errors.
    """
    # a partition may hold parts of several files, but keeps the order of lines within each part
    part = F.regexp_extract("_metadata.file_name", "^part-([0-9]+)", 1).try_cast("long").alias("part")
    place = F.struct(part, "_metadata.file_name", "_metadata.file_block_start", F.monotonically_increasing_id().alias("row"))
    lines = spark.read.text(path).select(F.col("value").alias("line"), place.alias("place")).where(r"line rlike '[^ \\t\\r]'")
    record = F.when(parse_line(lines).isNotNull(), F.from_json("line", RECORD))
    rows = lines.select("line", "place", F.explode(F.array(record)).alias("record"))
    broken = F.raise_error(F.concat(F.lit("not a catalogue record: "), F.substring("line", 1, 200))).cast("string")
    last = rows.groupBy(F.coalesce("record.id", broken).alias("_id")).agg(F.max_by("record", "place").alias("record"))
    return last.select("record.*")
