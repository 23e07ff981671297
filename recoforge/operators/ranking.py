"""Global and per-group ranking helpers.

A rank over a whole table must not funnel every row through one task, which an
ordered window without ``partitionBy`` does. ``global_row_number`` instead
range-partitions the rows by the order, stores them, numbers rows inside each
partition and adds the number of rows of all earlier partitions (a table with
one row per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Used before operators that scan their input several times (range
    bounds, partition counts, block pairing), so an expensive upstream plan
    runs once; the checkpoint also survives the loss of an executor.
    """
    from recoforge.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a dense 1..n position under ``order`` (which must be a total order).

    The ordered rows are stored once together with the number of their
    partition, and both counting and numbering read that copy: partition
    borders differ from one run of a range partitioning to the next. Pass only
    the columns that are needed.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = materialize(ordered.withColumn("_part", F.spark_partition_id()))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = Window.partitionBy("_part").orderBy(*order)
    # offsets holds one row per partition of the input, a bounded table.
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_off") + F.row_number().over(local)).cast("bigint"))
            .drop("_part", "_off"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order`` with a 1-based rank.

    ``row_number() <= k`` is planned as a per-partition group limit before the
    shuffle, so only k rows per group and partition travel.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= k)
