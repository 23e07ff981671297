"""Find and remove benchmark text in training documents.

All benchmark items go into one generalised suffix automaton over words. A
document's words are streamed through it; at each word the automaton knows the
longest run of words up to there that some item contains. A run of ``window``
words or more is an overlap, and so is a complete item that is shorter.

Words are runs of ASCII letters (lower-cased), digits and non-ASCII characters.
Null texts and null items have no words.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recoforge.llm.buffers import RunHasher, append_by_text, byte_table, runs, sent_to_tasks, text_buffer

WINDOW = 13
#: A document is contaminated if overlaps cover at least this share of its words.
COVERAGE = 0.05
#: Words in one automaton; a larger benchmark is searched with several, one after the other.
AUTOMATON_WORDS = 1_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD = byte_table(bytes([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]))

OVERLAPS = "array<struct<first:int,last:int,start:int,end:int,items:array<string>>>"


def _word_hashes(texts: pa.Array):
    data, offsets = text_buffer(texts)
    data = _LOWER[data]
    starts, ends, first = runs(_WORD[data], offsets)
    return RunHasher(data)(starts, ends), starts, ends, first, offsets


class SuffixAutomaton:
    """Generalised suffix automaton of word sequences; knows which items hold a run of ``window`` words."""

    def __init__(self, items: list[tuple[str, list[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.size = [-1], [0]
        ends = []
        for _, words in items:
            last, path = 0, []
            for word in words:
                last = self._extend(last, word)
                path.append(last)
            ends.append(path)
        self.items: dict[int, frozenset[str]] = {}
        self.short: dict[int, list[tuple[int, str]]] = defaultdict(list)
        holders = defaultdict(set)
        for (name, words), path in zip(items, ends):
            if len(words) < window:
                if path:
                    self.short[path[-1]].append((len(words), name))
            else:
                for state in path:
                    if self.size[state] >= window:
                        holders[state].add(name)
        for state in sorted(range(len(self.size)), key=self.size.__getitem__, reverse=True):
            if self.size[state] < window:
                break
            if self.size[self.link[state]] >= window:
                holders[self.link[state]] |= holders[state]
        self.items = {state: frozenset(names) for state, names in holders.items()}

    def _extend(self, last: int, word: int) -> int:
        """Append a word to the sequence that ends in state ``last``; returns the new end state."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.size[known] == self.size[last] + 1 else self._split(last, word, known)
        state = self._add(self.size[last] + 1, {})
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at < 0:
            self.link[state] = 0
        else:
            target = self.next[at][word]
            self.link[state] = target if self.size[target] == self.size[at] + 1 else self._split(at, word, target)
        return state

    def _add(self, size: int, moves: dict[int, int]) -> int:
        self.next.append(moves)
        self.size.append(size)
        self.link.append(0)
        return len(self.size) - 1

    def _split(self, at: int, word: int, target: int) -> int:
        """Give the shorter runs of state ``target`` a state of their own."""
        own = self._add(self.size[at] + 1, dict(self.next[target]))
        self.link[own], self.link[target] = self.link[target], own
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = own
            at = self.link[at]
        return own

    def overlaps(self, words: list[int]) -> list[tuple[int, int, set[str]]]:
        """Merged overlaps of a word sequence as (first word, last word + 1, items), in order."""
        found: list[tuple[int, int, set[str]]] = []
        state = length = 0
        for i, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.size[state]
            if word not in self.next[state]:
                continue
            state, length = self.next[state][word], length + 1
            cover, names, at = 0, set(), state
            if length >= self.window:
                while self.size[self.link[at]] >= self.window:
                    at = self.link[at]
                cover, names = length, set(self.items.get(at, ()))
            at = state
            while at > 0 and self.short:
                for size, name in self.short.get(at, ()):
                    if size <= length:
                        cover = max(cover, size)
                        names.add(name)
                at = self.link[at]
            if cover:
                first = i - cover
                while found and found[-1][1] >= first:
                    before = found.pop()
                    first, names = min(first, before[0]), names | before[2]
                found.append((first, i, names))
        return found


class Matcher:
    """A suffix automaton with the hashes of its words and word pairs, which let most text pass quickly."""

    def __init__(self, names: list[str], texts: pa.Array, window: int = WINDOW):
        hashes, _, _, first, _ = _word_hashes(texts)
        self.words, ids = np.unique(hashes, return_inverse=True)
        items = [(n, ids[a:b].tolist()) for n, a, b in zip(names, first[:-1], first[1:])]
        self.automaton = SuffixAutomaton(items, window)
        self.shortest = min([min(len(words), window) for _, words in items if words], default=window)
        inner = np.ones(len(ids), dtype=bool)
        inner[first[:-1][first[:-1] < len(ids)]] = False
        self.pairs = np.unique(ids[np.flatnonzero(inner) - 1] * len(self.words) + ids[inner])

    def find(self, texts: pa.Array) -> tuple[np.ndarray, list[list[dict] | None]]:
        """The number of words of each text, and its overlaps."""
        hashes, starts, ends, first, offsets = _word_hashes(texts)
        count, out = np.diff(first), [[] for _ in range(len(texts))]
        if not len(hashes) or not len(self.words):
            return count, out
        ids = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[ids] == hashes
        pair = ids[:-1] * len(self.words) + ids[1:]
        linked = np.zeros(len(ids), dtype=bool)  # to the word before
        both = np.flatnonzero(known[:-1] & known[1:])
        if len(self.pairs):
            at = np.minimum(np.searchsorted(self.pairs, pair[both]), len(self.pairs) - 1)
            linked[both + 1] = self.pairs[at] == pair[both]
        linked[first[:-1][count > 0]] = False
        begin = np.flatnonzero(known & ~linked)
        end = np.flatnonzero(known & ~np.append(linked[1:], False)) + 1
        long = end - begin >= self.shortest
        docs = np.searchsorted(first, begin[long], side="right") - 1
        for doc, a, b in zip(docs.tolist(), begin[long].tolist(), end[long].tolist()):
            for i, j, names in self.automaton.overlaps(ids[a:b].tolist()):
                out[doc].append({"first": a + i - first[doc], "last": a + j - first[doc], "start": starts[a + i] - offsets[doc],
                                 "end": ends[a + j - 1] - offsets[doc], "items": sorted(names)})
        return count, out


def _matchers(benchmark: DataFrame, item: str, text: str, window: int):
    """Automata of at most AUTOMATON_WORDS words (or one item), read one block of items at a time."""
    names, texts, words = [], [], 0
    for row in benchmark.select(F.col(item).cast("string"), text).where(F.col(text).isNotNull()).toLocalIterator():
        size = len(row[1]) // 2 + 1  # no text has more words
        if names and words + size > AUTOMATON_WORDS:
            yield Matcher(names, pa.array(texts, pa.string()), window)
            names, texts, words = [], [], 0
        names.append("" if row[0] is None else row[0])
        texts.append(row[1])
        words += size
    yield Matcher(names, pa.array(texts, pa.string()), window)


def find_overlaps(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Add ``n_words`` and ``overlaps`` to every document.

    An overlap has word positions (first, last + 1 as ``last``), byte positions
    in the UTF-8 text, and the items it occurs in. Items with a null id count as ''.
    """
    fields = [T.StructField("n_words", T.LongType()), T.StructField("_found", T._parse_datatype_string(OVERLAPS))]
    kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("start", pa.int32()), ("end", pa.int32()),
                               ("items", pa.list_(pa.string()))]))
    out = docs.withColumn("overlaps", F.array().cast(OVERLAPS))
    for matcher in _matchers(benchmark, item, item_text, window):
        sent = sent_to_tasks(docs.sparkSession, matcher)

        def prepare(sent=sent):
            def search(texts):
                count, found = sent().find(texts)
                return [pa.array(count, pa.int64()), pa.array(found, kind)]
            return search

        out = append_by_text(out, text, fields, prepare)
        out = out.withColumn("overlaps", F.concat("overlaps", "_found")).drop("_found")
    return out


def hit_words(overlaps: str = "overlaps") -> Column:
    """Number of words inside any overlap; overlaps of several automata may cross."""
    step = lambda seen, x: F.struct(
        (seen["n"] + F.greatest(F.lit(0), x["last"] - F.greatest(x["first"], seen["to"]))).alias("n"),
        F.greatest(seen["to"], x["last"]).alias("to"))
    begin = F.struct(F.lit(0).alias("n"), F.lit(0).alias("to"))
    return F.aggregate(F.array_sort(overlaps), begin, step, lambda seen: seen["n"]).cast("long")


def is_contaminated(coverage: float = COVERAGE) -> Column:
    """True where overlaps cover at least ``coverage`` of a document's words."""
    return (F.size("overlaps") > 0) & (hit_words() >= coverage * F.col("n_words"))


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text", length: str | None = None,
                          window: int = WINDOW, coverage: float = COVERAGE) -> DataFrame:
    """Drop contaminated documents and cut the overlaps out of all others.

    Documents without an overlap stay as they are. ``length`` names a column
    with the text's length in characters, which is kept right.
    """
    found = find_overlaps(docs, benchmark, text, window=window).where(~is_contaminated(coverage))
    raw = F.encode(text, "UTF-8")
    ends = F.array_sort("overlaps")
    cut = F.aggregate(
        ends, F.struct(F.lit(b"").alias("kept"), F.lit(0).alias("to")),
        lambda seen, x: F.struct(
            F.concat(seen["kept"], F.substring(raw, seen["to"] + 1, F.greatest(F.lit(0), x["start"] - seen["to"]))).alias("kept"),
            F.greatest(seen["to"], x["end"]).alias("to")),
        lambda seen: F.decode(F.concat(seen["kept"], F.substring(raw, seen["to"] + 1, F.length(raw))), "UTF-8"))
    has = F.size("overlaps") > 0
    out = found.withColumn("_cut", F.when(has, cut))
    if length:
        out = out.withColumn(length, F.when(has, F.length("_cut").cast(docs.schema[length].dataType)).otherwise(F.col(length)))
    return out.withColumn(text, F.when(has, F.col("_cut")).otherwise(F.col(text))).select(*docs.columns)
