"""Write a corpus as compressed token ids, and read it back.

The corpus is one long sequence of ids in the order of a key. Each row of the
output table is a piece of it: the keys and lengths of whole documents, and
their ids as independently coded, checksummed blocks (see ``range_coder``).
Pieces lie in an ordinary Parquet dataset, so they can be in any store that
Spark reaches, and Spark's commit keeps partial output of lost executors out.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recoforge.llm import range_coder
from recoforge.llm.buffers import slices
from recoforge.llm.tokenizing import SLICE_BYTES, piece_encoder

#: Ids in one row of the table, about; a longer document has a row of its own.
PIECE_IDS = 8 << 20

_CODED = "n long, alphabet binary, frequency binary, sizes binary, checks binary, payload binary"
PIECES = f"part int, piece int, ids array<long>, lengths array<long>, {_CODED}"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int | None, id: str = "doc_id",
                      text: str = "text", order: list[str] | None = None) -> None:
    """Encode every text and write the ids to ``path``, sorted by ``order`` (the id, unless given).

    A null text counts as empty; rows with a null key come first, and equal
    keys stay next to each other. ``end_id`` follows each document.
    """
    keys = [F.col(c) for c in order or [id]]
    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"),
                       *[k.alias(f"_{i}") for i, k in enumerate(keys)], F.xxhash64(text).alias("_tie"))
    by = [f"_{i}" for i in range(len(keys))] + ["_tie"]
    # ids keep a row's own type: only the two first columns go to Python
    rows = rows.repartitionByRange(*by).sortWithinPartitions(*by).select("id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = piece_encoder(tokenizer), TaskContext.get().partitionId()
        piece, held, names, lengths, size = 0, [], [], [], 0
        for batch in slices(batches, "text", SLICE_BYTES):
            ids, counts = encoder.encode(batch.column(1), end_id)
            keys, at = batch.column(0).to_pylist(), 0
            while at < len(keys):
                ends = np.cumsum(counts[at:])
                to = at + max(int(np.searchsorted(ends, PIECE_IDS - size, side="right")), 0 if size else 1)
                taken = int(ends[to - at - 1]) if to > at else 0
                held.append(ids[:taken])
                ids, size = ids[taken:], size + taken
                names += keys[at:to]
                lengths += counts[at:to].tolist()
                at = to
                if at < len(keys):
                    yield _piece(part, piece, names, lengths, held)
                    piece, held, names, lengths, size = piece + 1, [], [], [], 0
        if names:
            yield _piece(part, piece, names, lengths, held)
        pa.default_memory_pool().release_unused()  # the worker lives on

    rows.mapInArrow(run, PIECES).write.parquet(path, compression="uncompressed")


def _piece(part: int, piece: int, names: list, lengths: list[int], held: list[np.ndarray]) -> pa.RecordBatch:
    ids = np.concatenate(held)
    held.clear()
    coded = range_coder.encode(ids)
    columns = {"part": pa.array([part], pa.int32()), "piece": pa.array([piece], pa.int32()),
               "ids": pa.array([names], pa.list_(pa.int64())), "lengths": pa.array([lengths], pa.list_(pa.int64())),
               "n": pa.array([coded.pop("n")], pa.int64()), **{k: pa.array([v], pa.binary()) for k, v in coded.items()}}
    return pa.RecordBatch.from_pydict(columns)


def read_token_files(spark: SparkSession, path: str, tokens: bool = False) -> DataFrame:
    """Decode token files into one row per document.

    Columns: ``id``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` (of the ids as little-endian 32-bit integers) and, if
    ``tokens`` is set, the ids themselves.
    """
    pieces = spark.read.schema(PIECES).parquet(path)
    sizes = pieces.groupBy("part").agg(F.sum("n").alias("n"))  # one row for each file
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (pieces.select("part", "piece", F.coalesce(F.sum("n").over(within), F.lit(0)).alias("inner"))
              .join(F.broadcast(parts), "part").select("part", "piece", (F.col("before") + F.col("inner")).alias("at")))
    fields = [T.StructField("part", T.IntegerType()), T.StructField("piece", T.IntegerType()), T.StructField("id", T.LongType()),
              T.StructField("within", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("ids_crc32", T.LongType())]
    if tokens:
        fields.append(T.StructField("tokens", T.ArrayType(T.LongType())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                coded = {name: batch.column(batch.schema.get_field_index(name))[row].as_py()
                         for name in ("n", "alphabet", "frequency", "sizes", "checks", "payload")}
                ids = range_coder.decode(coded).astype("<u4", copy=False)
                lengths = np.asarray(batch.column(3)[row].as_py(), dtype=np.int64)
                ends = np.cumsum(lengths)
                view, begins = memoryview(ids).cast("B"), ends - lengths
                crc = [zlib.crc32(view[4 * a:4 * b]) for a, b in zip(begins.tolist(), ends.tolist())]
                n = len(lengths)
                out = [pa.array(np.full(n, batch.column(0)[row].as_py()), pa.int32()),
                       pa.array(np.full(n, batch.column(1)[row].as_py()), pa.int32()),
                       batch.column(2)[row].values, pa.array(begins), pa.array(lengths), pa.array(crc, pa.int64())]
                if tokens:
                    edges = pa.array(np.append(0, ends), pa.int32())
                    out.append(pa.ListArray.from_arrays(edges, pa.array(ids.astype(np.int64))))
                yield pa.RecordBatch.from_arrays(out, names=[f.name for f in fields])

    found = pieces.mapInArrow(run, T.StructType(fields))
    return (found.join(starts, ["part", "piece"])
            .select("id", (F.col("at") + F.col("within")).alias("start"), "n_tokens", "ids_crc32", *["tokens"] * tokens))
