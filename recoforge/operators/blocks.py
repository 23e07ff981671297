"""Tables in a few large rows, for jobs in which everything meets everything.

A plain cross join sends each row of one table to each task of the other and
writes both again for every meeting. Here both are stored once, in pieces of
thousands of rows, and tasks read the pieces one after the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recoforge.operators.ranking import materialize


def packed_table(rows: pa.Table) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, rows.schema) as stream:
        stream.write_table(rows)
    return out.getvalue().to_pybytes()


def packed(rows: DataFrame, n: int, piece: Column, order: str, name: str) -> DataFrame:
    """One row for each of the ``n`` pieces that has rows, with all of them as column ``name``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some = [batch for batch in batches if batch.num_rows]
        if some:
            yield pa.RecordBatch.from_arrays([pa.array([packed_table(pa.Table.from_batches(some))], pa.binary())], names=[name])

    return rows.repartitionById(n, piece.cast("int")).sortWithinPartitions(order).mapInArrow(pack, f"{name} binary")


def unpacked(piece: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(piece.as_py()).read_all()


def each_with_all(held: DataFrame, passing: DataFrame) -> DataFrame:
    """Rows of both packed tables: a task has one piece of ``held`` and, one after the other, all of ``passing``."""
    return each_with_stored(held, materialize(passing))


def each_with_stored(held: DataFrame, passing: DataFrame) -> DataFrame:
    """``each_with_all`` for a stored ``passing``. Only the first row of a task has the columns of ``held``."""
    numbered = passing.coalesce(1).withColumn("_at", F.monotonically_increasing_id())
    once = [F.when(F.col("_at") == 0, F.col(name)).alias(name) for name in held.columns]
    return numbered.crossJoin(held.hint("shuffle_replicate_nl")).select(*passing.columns, *once)
