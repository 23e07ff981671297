"""Operators on timelines: running states, moving spans, and rows that lie close together in time.

No key has to fit into one task. A long timeline is cut into stretches; each
stretch is worked on by itself and takes over what the ones before it sum up to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recoforge.operators.ranking import materialize

#: Rows of one side of a group that one task compares with the other side, about.
SIDE_ROWS = 2_000


def state_before(queries: DataFrame, events: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """As-of join: add ``n_before`` and ``sum_before``, the number and the sum of the key's events with a smaller time.

    Every row of ``queries`` stays, also with a null key or time, which nothing
    comes before. ``events`` has the columns ``key``, ``time`` and ``value``.
    """
    asked = queries.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(None).alias("_value"))
    moments = (events.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.col(value).alias("_value")).unionByName(asked)
               .where("_key is not null and _time is not null").groupBy("_key", "_time")
               .agg(F.count("_value").alias("_n"), F.coalesce(F.sum("_value"), F.lit(0.0)).alias("_sum")))
    stretches = materialize(moments.repartitionByRange("_key", "_time").withColumn("_part", F.spark_partition_id()))
    earlier = lambda window, c: F.coalesce(F.sum(c).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(c)
    # one row for each stretch of a key
    whole = stretches.groupBy("_key", "_part").agg(F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum"))
    by_part = Window.partitionBy("_key").orderBy("_part")
    before = whole.select("_key", "_part", earlier(by_part, "_n").alias("_n0"), earlier(by_part, "_sum").alias("_sum0"))
    within = Window.partitionBy("_part", "_key").orderBy("_time")
    states = (stretches.select("_key", "_part", "_time", earlier(within, "_n"), earlier(within, "_sum")).join(before, ["_part", "_key"])
              .select("_key", "_time", (F.col("_n") + F.col("_n0")).alias("n_before"), (F.col("_sum") + F.col("_sum0")).alias("sum_before")))
    found = queries.join(states, (F.col(key) == F.col("_key")) & (F.col(time) == F.col("_time")), "left")
    return found.select(*[queries[c] for c in queries.columns], F.coalesce("n_before", F.lit(0)).alias("n_before"),
                        F.coalesce("sum_before", F.lit(0.0)).alias("sum_before"))


def moving_sums(daily: DataFrame, key: str, day: str, values: list[str], days: int) -> DataFrame:
    """Add the sums of the last ``days`` days (``*_now``) and of as many days before these (``*_earlier``, null without rows).

    ``daily`` has at most one row for each key and day number, so a key has no
    more rows than its history has days.
    """
    order = Window.partitionBy(key).orderBy(day)
    spans = {"now": order.rangeBetween(1 - days, 0), "earlier": order.rangeBetween(1 - 2 * days, -days)}
    return daily.select("*", *[F.sum(v).over(span).alias(f"{v}_{name}") for v in values for name, span in spans.items()])


def close_pairs(rows: DataFrame, user: str, key: str, time: str, within: int, side_rows: int = SIDE_ROWS) -> DataFrame:
    """Interval join: (user_a, user_b, key) once for each two users with rows of the same key at most ``within`` apart.

    Time is cut into slots as long as the interval. Two rows of one slot are
    always close enough; for neighbouring slots, a user's last time in the first
    and the other's first time in the second decide. A busy slot of a key is
    dealt over several tasks.
    """
    slot = F.floor(F.col(time) / (within + 1))
    visits = (rows.select(F.col(user).alias("user"), F.col(key).alias("key"), slot.alias("slot"), F.col(time).alias("time"))
              .groupBy("user", "key", "slot").agg(F.min("time").alias("first"), F.max("time").alias("last")))
    sizes = visits.groupBy("key", "slot").agg(F.ceil(F.count(F.lit(1)) / side_rows).cast("int").alias("parts"))
    visits = materialize(visits.join(sizes, ["key", "slot"]))
    dealt = visits.withColumn("part", F.pmod(F.xxhash64("user"), F.col("parts")))
    # a slot's rows meet all parts of their own slot and of the slot before
    parts = lambda frame: frame.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts").cast("long") - 1)))
    same = parts(visits).select("key", "slot", "part", F.col("user").alias("other"))
    before = sizes.select("key", "slot", "parts")
    later = parts(visits.select("key", (F.col("slot") - 1).alias("slot"), F.col("user").alias("other"), F.col("first").alias("then"))
                  .join(before, ["key", "slot"])).drop("parts")
    on = ["key", "slot", "part"]
    found = (dealt.join(same, on).where("user < other").select("user", "other", "key")
             .union(dealt.join(later, on).where((F.col("user") != F.col("other")) & (F.col("then") - F.col("last") <= within))
                    .select(F.least("user", "other"), F.greatest("user", "other"), "key")))
    # dealt by pair, so that sums over the products of a pair need no other shuffle
    return found.repartition("user", "other").distinct().select(F.col("user").alias("user_a"), F.col("other").alias("user_b"), F.col("key").alias(key))
