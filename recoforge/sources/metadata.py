"""Raw product metadata lines: parsing, usability rule, first-line-wins dedup.

A line is usable when it parses as a JSON object whose ``parent_asin`` is a
string and whose ``title`` is a string that is non-empty after trimming. For
each product the usable line with the smallest ``line_no`` (file order) wins;
unusable lines never claim their product, so a later usable line can still win.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recoforge.functions.catalog_columns import is_object, string_field, ws_strip

REJECT_REASONS = ("broken", "not_object", "no_id", "blank_title", "duplicate")


def parse_line(lines: DataFrame) -> Column:
    """The column ``line`` as VARIANT, or null if it is not exactly one JSON value.

    The parser stops after the first value. Text behind it cannot both continue
    a list and, after a key, an object, so the line is parsed inside each. Of
    repeated keys the last counts, in every session.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.expr("""CASE WHEN try_parse_json(concat('[', line, ']')) IS NOT NULL
                     THEN variant_get(try_parse_json(concat('{"v":', line, '}')), '$.v', 'variant') END""")


def parse_lines(meta_lines: DataFrame) -> DataFrame:
    """Parse each line once: adds ``rec`` (VARIANT), ``parent_asin`` (when a
    string) and ``reason`` (first failed usability check, NULL when usable)."""
    # The parsed value comes out of a one-element generator: filters on it are
    # then evaluated above the parse instead of being pushed below it with the
    # parse repeated inside every condition.
    parsed = meta_lines.select("line_no", "line", F.explode(F.array(parse_line(meta_lines))).alias("rec"))
    pa = string_field("rec", "parent_asin")
    title = string_field("rec", "title")
    reason = (F.when(F.col("rec").isNull(), F.lit("broken"))
              .when(~is_object("rec"), F.lit("not_object"))
              .when(pa.isNull(), F.lit("no_id"))
              .when(title.isNull() | (ws_strip(title) == ""), F.lit("blank_title")))
    return parsed.select("line_no", "line", "rec",
                         F.when(is_object("rec"), pa).alias("parent_asin"),
                         reason.alias("reason"))


def first_usable_lines(parsed: DataFrame) -> DataFrame:
    """One row per product: its usable line with the smallest line_no.

    A plain grouped ``min`` over (line_no, line) structs: partial aggregation
    runs before the shuffle, so products repeated on many lines cost one row
    per product per partition.
    """
    usable = parsed.where(F.col("reason").isNull())
    best = usable.groupBy("parent_asin").agg(F.min(F.struct("line_no", "line")).alias("w"))
    return best.select("parent_asin", F.col("w.line_no").alias("line_no"), F.col("w.line").alias("line"))


def winning_records(parsed: DataFrame) -> DataFrame:
    """The winning usable line of each product with its parsed record.

    Keeps (parent_asin, line_no, rec). ``min_by`` aggregates partially before
    the shuffle and carries the parsed record, so the winning text is never
    parsed again.
    """
    usable = parsed.where(F.col("reason").isNull())
    return usable.groupBy("parent_asin").agg(
        F.min("line_no").alias("line_no"), F.min_by("rec", "line_no").alias("rec"))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Every line that is not a product's winning line, with the reason."""
    winners = first_usable_lines(parsed).select("line_no", F.lit(True).alias("won"))
    joined = parsed.select("line_no", "parent_asin", "reason").join(winners, "line_no", "left")
    return joined.where(F.col("won").isNull()).select(
        "line_no", "parent_asin",
        F.coalesce(F.col("reason"), F.lit("duplicate")).alias("reason"))
