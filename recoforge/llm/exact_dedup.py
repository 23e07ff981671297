"""Exact duplicates by recipes of content-defined chunks.

Texts are equal if they are the same after every run of ASCII white space is
replaced by one space. Each text is cut where its content says so, so equal
passages give equal chunks wherever they stand. Distinct chunks are gathered
once, to verify that no two different ones share an identifier; after that,
documents are compared by their short ordered lists of identifiers, and long
texts do not move again.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recoforge.llm.buffers import WHITE_SPACE, append_by_text, byte_table, slices, text_buffer
from recoforge.operators.ranking import materialize

#: Shortest and longest chunk in bytes; a cut is found every 4096 bytes on average.
SHORTEST, LONGEST = 1024, 65536
_CUT_BITS = 12
ID_BYTES = 16


def normalised(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of the texts with one space for each run of white space."""
    data, offsets = text_buffer(texts)
    space = byte_table(WHITE_SPACE)[data]
    keep = np.ones(len(data), dtype=bool)
    keep[1:] = ~(space[1:] & space[:-1])
    keep[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    place = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(keep, out=place[1:])
    return np.where(space, np.uint8(32), data)[keep], place[offsets]


def _cuts(data: np.ndarray, offsets: np.ndarray) -> Iterator[list[int]]:
    """Chunk borders of each text, its start and end included; an empty text has no chunk."""
    marks = np.zeros(0, dtype=np.int64)
    if len(data) >= 8:
        windows = np.ndarray(len(data) - 7, dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,))
        marks = np.flatnonzero(windows * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _CUT_BITS) == 0) + 8
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        borders, at = [start], start
        while end - at > SHORTEST:
            # the window before a mark lies inside the chunk, so only content counts
            next_ = np.searchsorted(marks, at + SHORTEST)
            at = min(int(marks[next_]) if next_ < len(marks) else end, at + LONGEST, end)
            borders.append(at)
        if at < end:
            borders.append(end)
        yield borders


def _chunks(texts: pa.Array, salt: int, id_bytes: int):
    """(text hash, chunk identifiers, chunks) of each text."""
    data, offsets = normalised(texts)
    raw = data.tobytes()
    key = salt.to_bytes(8, "little")
    for borders in _cuts(data, offsets):
        parts = [raw[a:b] for a, b in zip(borders, borders[1:])]
        whole = sha256(raw[borders[0]:borders[-1]]).hexdigest()
        yield whole, [blake2b(p, digest_size=id_bytes, salt=key).digest() for p in parts], parts


def _verified_salt(docs: DataFrame, id_bytes: int) -> int:
    """The first salt under which all different chunks have different identifiers."""
    for salt in range(1000):

        def gather(batches: Iterator[pa.RecordBatch], salt=salt) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "text"):
                found = {(i, c) for _, ids, chunks in _chunks(part.column(0), salt, id_bytes) for i, c in zip(ids, chunks)}
                yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in found], pa.binary()),
                                                  pa.array([c for _, c in found], pa.binary())], names=["id", "chunk"])

        store = docs.select("text").mapInArrow(gather, "id binary, chunk binary").distinct()
        if store.groupBy("id").count().where("count > 1").isEmpty():
            return salt
    raise ValueError(f"identifiers of {id_bytes} bytes are too short for so many chunks")


def duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", id_bytes: int = ID_BYTES) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the smallest id is kept; of repeated rows just
    one, and a row without an id only if no equal text has one. Null counts as
    the empty text.
    """
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    salt = _verified_salt(texts, id_bytes)
    fields = [T.StructField("text_sha256", T.StringType()), T.StructField("recipe", T.ArrayType(T.BinaryType()))]

    def prepare():
        def recipes(part):
            found = [(whole, ids) for whole, ids, _ in _chunks(part, salt, id_bytes)]
            return [pa.array([w for w, _ in found], pa.string()), pa.array([r for _, r in found], pa.list_(pa.binary()))]
        return recipes

    rows = append_by_text(texts, "text", fields, prepare).drop("text")
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()))
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row"))
    groups = rows.groupBy("recipe").agg(first.alias("first"), F.count(F.lit(1)).alias("group_size"))
    return rows.join(groups, "recipe").select(
        F.col("id").alias(id), F.col("first.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")
