"""Vectorised access to the text of Arrow batches inside Spark tasks.

``append_by_text`` is the common shape of the per-document operators: Spark
partitions the rows, a task receives Arrow batches, cuts them into slices of a
few megabytes of text and appends computed columns to every row. Whole texts
are always processed; a text longer than a slice forms a slice of its own.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 2 << 20
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)


def byte_table(members: bytes) -> np.ndarray:
    """Boolean table over byte values that is true for ``members``."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(members, dtype=np.uint8)] = True
    return table


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after the other, and the n + 1 offsets. Null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    binary = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[binary.offset:binary.offset + len(binary) + 1]
    if data is None or len(offsets) == 0 or offsets[0] == offsets[-1]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(binary) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true positions that do not cross documents.

    Returns the starts, the ends (exclusive) and, with n + 1 entries, the index
    of the first run of each document.
    """
    if not len(inside):
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(len(offsets), dtype=np.int64)
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    filled = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[filled] = inside[filled]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    closes[last] = inside[last]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


class RunHasher:
    """64-bit hashes of many slices of one array, from a single running sum."""

    def __init__(self, codes: np.ndarray):
        """``codes``: bytes, or other unsigned integers such as code points."""
        if codes.dtype == np.uint8:
            values = _BYTE_CODES[codes]
        else:
            values = codes.astype(np.uint64) + np.uint64(1)
            values *= np.uint64(0xD6E8FEB86659FD93)
            values ^= values >> np.uint64(32)
        n = len(codes)
        values *= _powers(_ODD, n)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values, out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = self._sums[ends] - self._sums[starts]
        found *= _powers(_INVERSE, len(self._sums))[starts]
        found ^= found >> np.uint64(29)
        found *= np.uint64(0xBF58476D1CE4E5B9)
        found ^= found >> np.uint64(32)
        return found


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        size = max(n, SLICE_BYTES + 1)
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        known = np.cumprod(steps)
        if size == SLICE_BYTES + 1:
            _POWERS[base] = known
    return known[:n]


def once_per_worker(make: Callable, *args):
    """The result of ``make(*args)``, kept for later tasks of the same Python worker. Each function keeps its last one.

    Functions reach workers by value, so that their module's variables are new in each task.
    """
    kept = sys.modules.setdefault("_kept_by_recoforge", ModuleType("_kept_by_recoforge")).__dict__
    if make.__qualname__ not in kept or kept[make.__qualname__][0] != args:
        kept[make.__qualname__] = args, make(*args)
    return kept[make.__qualname__][1]


def sent_to_tasks(spark: SparkSession, value) -> Callable:
    """A function that returns ``value`` inside tasks. Workers need not have this package to unpack its classes."""
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: once_per_worker(cloudpickle.loads, packed.value)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of text, but at least one row."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        _, offsets = text_buffer(texts)
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to


def append_by_text(docs: DataFrame, text: str, fields: list[StructField],
                   prepare: Callable[[], Callable[[pa.Array], list]],
                   limit: int = SLICE_BYTES) -> DataFrame:
    """Append columns that are functions of one text column.

    ``prepare`` runs once in each task and returns the function that maps an
    array of texts to one array for each field. New columns replace columns of
    the same name; all other columns and all rows pass through.
    """
    names = [f.name for f in fields]
    kept = [f for f in docs.schema if f.name not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for part in slices(batches, text, limit):
            added = compute(part.column(part.schema.get_field_index(text)))
            own = [part.column(part.schema.get_field_index(f.name)) for f in kept]
            yield pa.RecordBatch.from_arrays([*own, *map(as_array, added)], names=[f.name for f in kept] + names)
        pa.default_memory_pool().release_unused()  # the worker lives on

    return docs.mapInArrow(run, StructType([*kept, *fields]))


def as_array(values) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)
