"""Interleave sources so that every prefix of the corpus keeps their target weights.

Each source delivers blocks of equally many documents. With weight w, its i-th
block (from 0) may not start before slot floor(i / w) and must be placed before
slot ceil((i + 1) / w). Placing, slot by slot, the released block with the
earliest deadline meets all deadlines, so at any slot each source is less than
one block away from its share.

Weights are whole parts of a total so large that rounding moves no block, also
for a source with a millionth of the mix. The schedule is computed for the whole
mix, with one step for each block. A source that runs out starts again; the mix
ends when every document of every source has occurred.
"""

from __future__ import annotations

import heapq
from array import array

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recoforge.operators.ranking import materialize

BLOCK_ROWS = 16
#: The total of which weights are whole parts in a mix.
PARTS = 1 << 40
#: A schedule of at most this many blocks is broadcast, so that documents need not move for it.
BROADCAST_BLOCKS = 1 << 20
#: Documents that are numbered together, about.
GROUP_ROWS = 5_000
#: Sources with a weight; their table is broadcast.
MAX_SOURCES = 10_000


def block_slots(parts: list[int], needed: list[int] | None = None) -> list[array]:
    """Slots of each source's blocks, up to the slot in which the last source has the blocks it needs.

    By default these are the blocks of one period of ``sum(parts)`` slots.
    """
    period = sum(parts)
    needed = needed or parts
    slots = [array("q") for _ in parts]
    waiting = [(0, s) for s in range(len(parts))]
    ready: list[tuple[int, int]] = []
    slot, open_ = 0, sum(n > 0 for n in needed)
    while open_:
        while waiting and waiting[0][0] <= slot:
            s = heapq.heappop(waiting)[1]
            heapq.heappush(ready, (-(-(len(slots[s]) + 1) * period // parts[s]), s))
        s = heapq.heappop(ready)[1]
        slots[s].append(slot)
        open_ -= len(slots[s]) == needed[s]
        heapq.heappush(waiting, (len(slots[s]) * period // parts[s], s))
        slot += 1
    return slots


def whole_parts(weights: list[float], total: int = 1000) -> list[int]:
    """Weights as whole parts, at least one each, by largest remainders."""
    total = max(total, 4 * len(weights))
    spare, scale = total - len(weights), sum(weights)
    exact = [w / scale * spare for w in weights]
    parts = [int(x) for x in exact]
    by_rest = sorted(range(len(weights)), key=lambda s: (parts[s] - exact[s], s))
    for s in by_rest[:spare - sum(parts)]:
        parts[s] += 1
    return [n + 1 for n in parts]


def tempered(counts: list[int], power: float = 0.8, most_epochs: float = 4.0) -> list[float]:
    """Weights that favour small sources: shares to a power, but none repeated more than about ``most_epochs`` times."""
    largest = max(counts, default=1)
    return [n * min(most_epochs, (largest / n) ** (1 - power)) for n in counts]


def mix(docs: DataFrame, weights: dict[str | None, float] | None = None, id: str = "doc_id", source: str = "source",
        block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``epoch``, ``block``, ``slot`` and ``position`` to the documents, in as many rows as they occur.

    Sort by ``position`` to read the mix. ``weights`` gives each source's
    target (null is a source too; a source without a weight is an error); by
    default see ``tempered``. Within a source, documents are in the order of a
    hash of their ids. The mix of an empty table is empty.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    n_groups = docs.count() // GROUP_ROWS + 1
    group = F.coalesce(F.pmod(F.xxhash64(id), F.lit(n_groups)), F.lit(0))

    sizes = docs.select(name.alias("_source"), group.alias("_group")).groupBy("_source", "_group").agg(F.count(F.lit(1)).alias("n"))
    sizes = materialize(sizes)
    totals = sizes.groupBy("_source").agg(F.sum("n").alias("n")).orderBy("_source").limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before giving them weights")
    if weights is None:
        shares = tempered([r.n for r in totals])
    else:
        shares = [weights[r._source[1:] or None] for r in totals]
    slots = block_slots(whole_parts(shares, PARTS), [-(-r.n // block_rows) for r in totals]) if totals else []
    plan = docs.sparkSession.createDataFrame(
        [(r._source, r.n, len(own) * block_rows) for r, own in zip(totals, slots)], "_source string, _n long, _times long")
    schedule = _schedule(docs.sparkSession, [r._source for r in totals], slots)
    earlier = Window.partitionBy("_source").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_source", "_group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))

    # numbering and the join with the groups' offsets use the same partitioning
    order = Window.partitionBy("_source", "_group").orderBy(F.xxhash64(id), id)
    numbered = (docs.withColumns({"_source": name, "_group": group}).withColumn("_rank", F.row_number().over(order) - 1)
                .join(before, ["_source", "_group"]).join(F.broadcast(plan), "_source"))
    first = F.col("_before") + F.col("_rank")
    occurs = (numbered.where(first < F.col("_times")).withColumn("_at", F.explode(F.sequence(first, F.col("_times") - 1, F.col("_n"))))
              .withColumn("_block", F.floor(F.col("_at") / block_rows)).join(schedule, ["_source", "_block"]))
    return occurs.select(*[F.col(c) for c in docs.columns if c not in ("epoch", "block", "slot", "position")],
                         F.floor(F.col("_at") / F.col("_n")).alias("epoch"), F.col("_block").alias("block"), F.col("_slot").alias("slot"),
                         (F.col("_slot") * block_rows + F.col("_at") % block_rows).alias("position"))


def _schedule(spark: SparkSession, names: list[str], slots: list[array]) -> DataFrame:
    """The slot of each block of each source, as a table."""
    tables = [pa.table({"_source": pa.array([name] * len(own), pa.string()), "_block": pa.array(range(len(own)), pa.int64()),
                        "_slot": pa.array(memoryview(own), pa.int64())}) for name, own in zip(names, slots)]
    empty = pa.table({"_source": pa.array([], pa.string()), "_block": pa.array([], pa.int64()), "_slot": pa.array([], pa.int64())})
    schedule = pa.concat_tables([empty, *tables])
    found = spark.createDataFrame(schedule)
    return F.broadcast(found) if len(schedule) <= BROADCAST_BLOCKS else found
