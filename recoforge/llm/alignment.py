"""Align the token ids of two tokenizers on the same texts.

Both tokenizers cut a text into spans of bytes. Where both have a cut, a group
ends; ids of tokens in the same group are linked. How often two ids belong
together is the number of documents that link them.

Most groups hold one token of each side with the same bytes. A table from each
id of the first tokenizer to the id with the same bytes recognises such pairs,
and vectors as long as the vocabulary count them. Only other pairs are shuffled,
once for each shard, which is a few megabytes of text.

The first tokenizer is byte-level, of the tokenizers library; the second is a
sentencepiece model with byte fallback, which puts a space before each text.
Both therefore see the text after a space.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoforge.llm.buffers import once_per_worker, slices, text_buffer
from recoforge.llm.tokenizing import REMEMBERED, gather, piece_encoder
from recoforge.operators.ranking import materialize

SPACE = "▁"

#: Documents of one shard with their links, as positions in its list of pairs; or the documents of each pair with the same bytes.
SHARDS = ("ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, digests array<string>, "
          "same_ends binary, same binary, same_times binary, other_ends binary, other binary, other_times binary, "
          "pairs array<long>, holders array<long>, same_holders array<long>")
ALIGNED = "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class ByteTokens:
    """Bytes of the tokens of a byte-level tokenizer file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel
        tokenizer = Tokenizer.from_file(path)
        if not isinstance(tokenizer.pre_tokenizer, ByteLevel) or tokenizer.normalizer is not None:
            raise ValueError("the first tokenizer must keep all bytes of a text")
        # the characters for bytes: those that can be seen stand for themselves, all others follow from U+0100 on
        seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        letter = {chr(b): b for b in seen} | {chr(0x100 + i): b for i, b in enumerate(sorted({*range(256)} - {*seen}))}
        special = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
        vocabulary = tokenizer.get_vocab()
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes[i] = special[i] if i in special else bytes(letter[c] for c in token)


class SentencePieces:
    """Ids of Arrow text arrays under a sentencepiece model. Repeated words are encoded once."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        self._model = SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.vocab_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        # tokens never go on into the next word
        self._by_word = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.is_byte = self._model.is_byte
        self._space = [self._model.piece_to_id(SPACE)]
        self._known: dict[str, tuple[bytes, bool]] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts, the number of each text's ids, and whether these stand for exactly the text's bytes.

        Each text must begin with a space, in place of the one that the model adds.
        """
        data, offsets = text_buffer(texts)
        cut = np.zeros(len(data), dtype=bool)
        if self._by_word:
            cut[1:] = (data[1:] == 32) & (data[:-1] != 32)
        cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts, len(data)).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)]).dictionary_encode()
        distinct, which = words.dictionary.to_pylist(), words.indices.to_numpy()
        new = [w for w in distinct if w not in self._known]
        found = dict(zip(new, map(self._exact, new, self._model.encode([w[1:] for w in new], num_threads=1))))
        coded = [self._known.get(w) or found[w] for w in distinct]
        if len(self._known) < REMEMBERED:
            self._known.update(found)
        first = np.searchsorted(starts, offsets)
        wrong = np.append(0, np.cumsum(~np.array([exact for _, exact in coded], dtype=bool)[which]))
        return *gather([ids for ids, _ in coded], which, first), wrong[first[1:]] == wrong[first[:-1]]

    def _exact(self, word: str, ids: list[int]) -> tuple[bytes, bool]:
        ids = self._space if word == " " else ids
        return np.array(ids, dtype=np.uint32).tobytes(), b"".join([self.bytes[i] for i in ids]) == word.encode()


class Aligner:
    """Groups and links of slices of texts."""

    def __init__(self, first: str, second: str):
        self._a, self._b = piece_encoder(first, plain=True), SentencePieces(second)
        a_bytes, b_bytes = ByteTokens(first).bytes, self._b.bytes
        self._sizes = [np.array([len(t) for t in tokens], dtype=np.int64) for tokens in (a_bytes, b_bytes)]
        self._names = [pa.array([str(i) for i in range(len(tokens))], pa.large_string()) for tokens in (a_bytes, b_bytes)]
        # pieces before single bytes, which only stand for what no piece covers
        by_bytes = {t: i for i, t in sorted(enumerate(b_bytes), key=lambda x: not self._b.is_byte(x[0])) if t}
        self.same = np.array([by_bytes.get(t, -1) for t in a_bytes], dtype=np.int64)
        self.width = len(b_bytes)

    def groups(self, texts: pa.Array):
        """Both sides' ids and groups, groups and tokens of each document. Texts without tokens have none.

        A text has no tokens if it is null or empty, or if some of its bytes are lost in the tokens.
        """
        spaced = pc.binary_join_element_wise(_text(""), texts.cast(pa.large_string()).fill_null(""), _text(" "))
        a, n_a = self._a.encode(spaced)
        b, n_b, exact = self._b.encode(spaced)
        keep = exact & (np.diff(text_buffer(texts)[1]) > 0)
        a, b, n_a, n_b = a[np.repeat(keep, n_a)], b[np.repeat(keep, n_b)], n_a * keep, n_b * keep
        a_ends, b_ends = np.cumsum(self._sizes[0][a]), np.cumsum(self._sizes[1][b])
        a_cut, b_cut = np.isin(a_ends, b_ends, assume_unique=True), np.isin(b_ends, a_ends, assume_unique=True)
        a_group, b_group = np.cumsum(a_cut) - a_cut, np.cumsum(b_cut) - b_cut
        edges = np.append(0, np.cumsum(a_cut))[np.append(0, np.cumsum(n_a))]
        return (a, a_group, n_a), (b, b_group, n_b), edges

    def digests(self, a, b, edges: np.ndarray) -> list[str]:
        """SHA-256 of each document's groups, as ``a1,a2|b1;a3|b2,b3``."""
        sides = []
        for (ids, group, _), names in zip((a, b), self._names):
            to = np.searchsorted(group, np.arange(edges[-1] + 1))
            sides.append(pc.binary_join(pa.LargeListArray.from_arrays(pa.array(to), names.take(pa.array(ids))), _text(",")))
        groups = pc.binary_join_element_wise(*sides, _text("|"))
        lines = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(edges), groups), _text(";"))
        return [sha256(line.encode()).hexdigest() if line else "" for line in lines.to_pylist()]

    def links(self, a, b, edges: np.ndarray):
        """Links of each document: (document, id, times) with the same bytes, and (document, pair, times) of all others."""
        (a, a_group, _), (b, b_group, _) = a, b
        n = int(edges[-1])
        doc = np.repeat(np.arange(len(edges) - 1), np.diff(edges))  # of each group
        a_size, b_size = np.bincount(a_group, minlength=n), np.bincount(b_group, minlength=n)
        single = (a_size == 1) & (b_size == 1)
        at_a, at_b = np.flatnonzero(single[a_group]), np.flatnonzero(single[b_group])
        equal = self.same[a[at_a]] == b[at_b]
        single[a_group[at_a[~equal]]] = False
        same_doc, same, same_times = [doc[a_group[at_a[equal]]]], [a[at_a[equal]].astype(np.int64)], [np.ones(equal.sum(), np.int64)]

        # other groups: every different id of one side with every different id of the other
        a_key, a_times = _tally(a_group[~single[a_group]] * len(self.same) + a[~single[a_group]])
        b_key, b_times = _tally(b_group[~single[b_group]] * self.width + b[~single[b_group]])
        a_group, a = np.divmod(a_key, len(self.same))
        b_group, b = np.divmod(b_key, self.width)
        first = np.searchsorted(b_group, a_group)
        partners = np.searchsorted(b_group, a_group, side="right") - first
        left = np.repeat(np.arange(len(a)), partners)
        right = np.arange(len(left)) + np.repeat(first - np.cumsum(partners) + partners, partners)
        times, of = a_times[left] * b_times[right], doc[a_group[left]]
        equal = self.same[a[left]] == b[right]
        same_doc, same, same_times = (np.concatenate([*x, y[equal]]) for x, y in ((same_doc, of), (same, a[left]), (same_times, times)))
        pair = a[left[~equal]] * self.width + b[right[~equal]]
        return _sum_links(same_doc, same, same_times, len(self.same)), _sum_links(of[~equal], pair, times[~equal], len(self.same) * self.width)


def _text(value: str) -> pa.Scalar:
    return pa.scalar(value, pa.large_string())


def _tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(keys, return_counts=True)


def _sum_links(doc: np.ndarray, link: np.ndarray, times: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's links once, sorted, with the sum of their times."""
    key = doc * width + link
    order = np.argsort(key)
    key, times = key[order], times[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
    return *np.divmod(key[first], width), np.add.reduceat(times, first) if len(first) else times


def align(docs: DataFrame, first: str, second: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Alignment of every document under the tokenizer files ``first`` and ``second``.

    Columns: ``id`` (as a long), ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``n_links``, ``n_best`` (links to the partner that the first tokenizer's id
    has in most documents of the corpus, ties included), ``count_sum`` (over
    links, the documents that have them) and ``groups_sha256`` (of the groups
    as ``a1,a2|b1;a3|b2,b3``). Texts without tokens have zeros and ''. Repeated
    rows count as documents of their own.
    """
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = once_per_worker(Aligner, first, second)
        same_holders = np.zeros(len(aligner.same), dtype=np.int64)
        for batch in slices(batches, "text"):
            a, b, edges = aligner.groups(batch.column(1))
            (same_doc, same, same_times), (other_doc, other, other_times) = aligner.links(a, b, edges)
            same_holders += np.bincount(same, minlength=len(same_holders))
            pairs, place, holders = np.unique(other, return_inverse=True, return_counts=True)
            ends = lambda of: np.searchsorted(of, np.arange(batch.num_rows), side="right").astype(np.uint32)
            links = np.zeros(batch.num_rows, dtype=np.int64)
            np.add.at(links, same_doc, same_times)
            np.add.at(links, other_doc, other_times)
            small = lambda x: x.astype(np.uint32).tobytes()
            yield _row(batch.column(0), a[2], b[2], np.diff(edges), links, aligner.digests(a, b, edges),
                       small(ends(same_doc)), small(same), small(same_times), small(ends(other_doc)), small(place), small(other_times), pairs, holders, None)
        yield _row([], [], [], [], [], [], *[b""] * 6, [], [], same_holders)
        pa.default_memory_pool().release_unused()  # the worker lives on

    spark = docs.sparkSession
    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    found = materialize(rows.mapInArrow(shards, SHARDS).withColumn("shard", F.monotonically_increasing_id()))
    width = len(SentencePieces(second).bytes)
    counts = materialize(found.select(F.explode(F.arrays_zip("pairs", "holders")).alias("p"))
                         .groupBy("p.pairs").agg(F.sum("p.holders").alias("n")))
    # two tables with at most one row for each id of the first tokenizer
    same = (found.where("same_holders is not null").select(F.posexplode("same_holders").alias("a", "n")).where("n > 0")
            .groupBy("a").agg(F.sum("n").alias("n")).toArrow())
    best = counts.groupBy(F.floor(F.col("pairs") / width).alias("a")).agg(F.max("n").alias("n")).toArrow()
    size = len(ByteTokens(first).bytes)
    same_count, most = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
    same_count[same["a"].to_numpy()] = same["n"].to_numpy()
    most[best["a"].to_numpy()] = best["n"].to_numpy()
    most = np.maximum(most, same_count)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield _scored({name: batch.column(name)[i] for name in batch.schema.names}, width, same_count, most)

    # a shard has each pair once, so even the commonest pair is a small share of these rows
    looked_up = (found.select("shard", F.explode("pairs").alias("pairs")).join(counts, "pairs").groupBy("shard")
                 .agg(F.transform(F.array_sort(F.collect_list(F.struct("pairs", "n"))), lambda p: p["n"]).alias("counts")))
    documents = found.where("same_holders is null").drop("same_holders", "holders").join(looked_up, "shard", "left")
    return documents.mapInArrow(score, ALIGNED)


def _row(*values) -> pa.RecordBatch:
    """One row of ``SHARDS``."""
    names = [field.split()[0] for field in SHARDS.split(", ")]
    kinds = {"array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string()), "binary": pa.binary()}
    arrays = [pa.array([v.to_pylist() if isinstance(v, pa.Array) else v], kinds[field.split()[1]])
              for v, field in zip(values, SHARDS.split(", "))]
    return pa.RecordBatch.from_arrays(arrays, names=names)


def _scored(row: dict, width: int, same_count: np.ndarray, most: np.ndarray) -> pa.RecordBatch:
    """The documents of a shard with the counts of their links."""
    best, total = np.zeros(len(row["ids"]), dtype=np.int64), np.zeros(len(row["ids"]), dtype=np.int64)
    listed = lambda name: row[name].values.to_numpy() if row[name].is_valid else np.zeros(0, dtype=np.int64)
    pairs, counts = listed("pairs"), listed("counts")
    numbers = lambda name: np.frombuffer(row[name].as_buffer(), dtype=np.uint32).astype(np.int64)
    same, other = numbers("same"), numbers("other")
    for ends, times, count, top in ((numbers("same_ends"), numbers("same_times"), same_count[same], most[same]),
                                    (numbers("other_ends"), numbers("other_times"), counts[other], most[pairs[other] // width])):
        for result, values in ((best, times * (count == top)), (total, times * count)):
            sums = np.append(0, np.cumsum(values))[np.append(0, ends)]
            result += np.diff(sums)
    return pa.RecordBatch.from_arrays(
        [*(row[name].values for name in ("ids", "n_a", "n_b", "n_groups", "n_links")), pa.array(best), pa.array(total), row["digests"].values], names=[field.split()[0] for field in ALIGNED.split(", ")])
