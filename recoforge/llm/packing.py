"""Pack documents into training sequences beside the documents they have most in common with.

Documents are encoded once and dealt to shards of a few million tokens by their
rarest tokens, so that related documents tend to meet. Each shard has an
inverted index of its tokens. The first unused document of a shard is a seed:
its best unused neighbours by BM25 fill the rest of its window, as far as they
fit, and the best one that does not fit is cut at the window's end. What is left
of it is the seed of the next window.

Only the last sequences of a shard are shorter. Their lengths are powers of two,
so that batches of equal lengths need no padding.

Document frequencies and the average length come from all documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoforge.llm.buffers import slices
from recoforge.llm.tokenizing import SLICE_BYTES, piece_encoder
from recoforge.operators.ranking import materialize

#: Tokens in a shard, about; a longer document has one of its own.
SHARD_TOKENS = 1 << 21
#: Terms of a seed that are looked up: those with the greatest weights.
QUERY_TERMS = 32
#: The usual saturation of repeated terms and influence of lengths.
K1, B = 1.2, 0.75

ENCODED = "id long, tokens binary, rarest long, holders array<long>"
PIECES = "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Index:
    """Inverted BM25 index of one shard."""

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray, idf: np.ndarray, average: float):
        """``tokens`` of all documents, one after the other; ``idf`` of each token id."""
        width, self.n = len(idf), len(lengths)
        keys = np.repeat(np.arange(self.n, dtype=np.int64) * width, lengths) + tokens
        keys.sort()
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        times = np.diff(np.append(first, len(keys)))
        doc, self._terms = np.divmod(keys[first], width)
        self._weights = idf[self._terms] * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[doc] / average))
        self._first = np.searchsorted(doc, np.arange(self.n + 1))
        by_term = np.argsort(self._terms, kind="stable")
        self._docs, self._impacts = doc[by_term], self._weights[by_term]
        self._postings = np.searchsorted(self._terms[by_term], np.arange(width + 1))

    def scores(self, doc: int, terms: int = QUERY_TERMS) -> np.ndarray:
        """The BM25 score of every document for the greatest terms of one."""
        own = slice(self._first[doc], self._first[doc + 1])
        query, weights = self._terms[own], self._weights[own]
        if len(query) > terms:
            query = query[np.argpartition(weights, -terms)[-terms:]]
        spans = [slice(a, b) for a, b in zip(self._postings[query].tolist(), self._postings[query + 1].tolist())]
        if not spans:
            return np.zeros(self.n)
        return np.bincount(np.concatenate([self._docs[s] for s in spans]), np.concatenate([self._impacts[s] for s in spans]), self.n)


def fill_order(index: Index, lengths: np.ndarray, window: int) -> np.ndarray:
    """The order in which a shard's documents fill windows, one after the other."""
    sizes, free = lengths.tolist(), np.ones(index.n, dtype=bool)
    order: list[int] = []
    following = 0  # no free document comes before it
    room = 0       # tokens left in the window at hand

    def take(doc: int) -> None:
        nonlocal room
        order.append(doc)
        free[doc] = False
        room -= sizes[doc]

    while len(order) < index.n:
        while following < index.n and not free[following]:
            following += 1
        if room == 0 or not order:
            room = room or window
            take(following)
        if room < 0:  # the last document goes on into later windows
            room %= window
        if room == 0:
            continue
        scores = index.scores(order[-1]) * free
        near = np.flatnonzero(scores)
        near = near[np.argsort(-scores[near], kind="stable")].tolist()
        cut = None
        for doc in near:
            if sizes[doc] <= room:
                take(doc)
                if not room:
                    break
            elif cut is None:
                cut = doc
        while room > 0 and len(order) < index.n:
            if cut is None:
                while not free[following]:
                    following += 1
                cut = following
            take(cut)
            cut = None
    return np.array(order, dtype=np.int64)


def borders(total: int, window: int) -> np.ndarray:
    """Ends of sequences over so many tokens: whole windows, then powers of two from the greatest on."""
    whole, rest = divmod(total, window)
    tail = [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]
    return np.cumsum([0, *[window] * whole, *tail])


def pack(docs: DataFrame, tokenizer: str, end_id: int, window: int = 4096, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut all documents into pieces and lay these into sequences of at most ``window`` tokens.

    ``end_id`` follows each document; a null text counts as empty. Every row is
    packed, also repeated ones and those without an id.

    Columns: ``id`` (as a long), ``start`` (tokens of the document before the
    piece), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)
        width = encoder.width
        kind = np.uint16 if width <= 1 << 16 else np.uint32
        holders = np.zeros(width, dtype=np.int64)
        for batch in slices(batches, "text", SLICE_BYTES):
            ids, counts = encoder.encode(batch.column(1), end_id)
            keys = np.repeat(np.arange(len(counts), dtype=np.int64) * width, counts) + ids
            keys.sort()
            keys = keys[np.append(True, keys[1:] != keys[:-1])]
            last = np.searchsorted(keys, np.arange(1, len(counts) + 1) * width) - 1
            terms = keys % width
            holders += np.bincount(terms, minlength=width)
            # tokenizers number rarer tokens later
            second = np.where(last > 0, keys[last - 1] - np.arange(len(counts)) * width, 0)
            rarest = terms[last] * width + np.maximum(second, 0)
            ends = np.append(0, np.cumsum(counts)) * np.dtype(kind).itemsize
            tokens = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype(kind))])
            yield pa.RecordBatch.from_arrays([batch.column(0), tokens.cast(pa.binary()), pa.array(rarest), pa.nulls(len(counts), pa.list_(pa.int64()))],
                                             names=["id", "tokens", "rarest", "holders"])
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([None], pa.binary()), pa.array([None], pa.int64()),
                                          pa.array([holders], pa.list_(pa.int64()))], names=["id", "tokens", "rarest", "holders"])
        pa.default_memory_pool().release_unused()  # the worker lives on

    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    encoded = materialize(rows.mapInArrow(encode, ENCODED))
    texts = encoded.where("tokens is not null").drop("holders")
    # one number for each token id
    found = (encoded.where("holders is not null").select(F.posexplode("holders").alias("token", "n"))
             .groupBy("token").agg(F.sum("n").alias("n")).orderBy("token").toArrow())
    width = max(len(found), 1)
    kind = np.uint16 if width <= 1 << 16 else np.uint32
    n, size = texts.agg(F.count(F.lit(1)), F.sum(F.octet_length("tokens"))).first()
    average = (size or 0) / np.dtype(kind).itemsize / max(n, 1)
    holders = found["n"].to_numpy()
    idf = np.log1p((n - holders + 0.5) / (holders + 0.5))

    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for names, tokens, lengths in _shards(batches, kind):
            out, used = _pieces(names, tokens, lengths, idf, average, window, number)
            number += used
            yield out

    tie = F.xxhash64("tokens")
    by = ["rarest", "id", "tie"]
    return texts.withColumn("tie", tie).repartitionByRange(*by).sortWithinPartitions(*by).select("id", "tokens").mapInArrow(lay, PIECES)


def _shards(batches: Iterator[pa.RecordBatch], kind) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, tokens and lengths of documents, a shard at a time."""
    names, tokens, size = [], [], 0
    joined = lambda: (pa.array(names, pa.int64()), np.concatenate(tokens), np.array([len(t) for t in tokens], dtype=np.int64))
    for batch in batches:
        for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
            own = np.frombuffer(value.as_buffer(), dtype=kind)
            if names and size + len(own) > SHARD_TOKENS:
                yield joined()
                names, tokens, size = [], [], 0
            names.append(name)
            tokens.append(own)
            size += len(own)
    if names:
        yield joined()


def _pieces(names: pa.Array, tokens: np.ndarray, lengths: np.ndarray, idf: np.ndarray, average: float, window: int,
            number: int) -> tuple[pa.RecordBatch, int]:
    """The pieces of one shard, and the number of its sequences, which are numbered from ``number`` on."""
    order = fill_order(Index(tokens, lengths, idf, average), lengths, window)
    ends = borders(int(lengths.sum()), window)
    begins = np.cumsum(lengths[order]) - lengths[order]  # of documents, in the order of filling
    at = np.union1d(begins, ends)
    at, size = at[:-1], np.diff(at)
    place, sequence = np.searchsorted(begins, at, side="right") - 1, np.searchsorted(ends, at, side="right") - 1
    doc, start = order[place], at - begins[place]
    ids = memoryview(tokens.astype("<u4")).cast("B")
    first = (np.cumsum(lengths) - lengths)[doc] + start
    crc = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(first.tolist(), (first + size).tolist())]
    columns = [names.take(pa.array(doc)), start, size, crc, lengths[doc], number + sequence, at - ends[sequence]]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns],
                                      names=[field.split()[0] for field in PIECES.split(", ")]), len(ends) - 1
