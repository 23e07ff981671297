"""Find credentials in texts by patterns and by the formats they are seen to have.

Patterns find assigned passwords and tokens, access keys and long hexadecimal
strings. These matches are labelled examples: for each kind, their values form
a prefix tree whose statistically compatible states are merged into a
probabilistic automaton, the inferred grammar of the format. Every other
string of the texts is scored by how much likelier an automaton makes it than
ordinary text does, and taken if that is strong evidence and, for its length,
exceeds what ordinary strings show.

Spans are code-point positions, end exclusive. Null texts count as empty.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from math import log, log2, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recoforge.llm.buffers import append_by_text, sent_to_tasks, slices
from recoforge.operators.ranking import materialize, top_k_per_group

#: In the order in which kinds with the same start are listed.
KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: As long as the shortest value that a pattern finds, or longer.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{6,}")

#: Different values of each kind from which its grammar is inferred, at most.
EXAMPLES = 1_000
#: Share of ordinary strings whose score for their length lies below the limit.
ORDINARY = 0.99
#: Bits of evidence that a string needs in any case.
EVIDENCE = 20.0
#: Bits that a character costs at most in ordinary text, and in a format after a step that no example takes.
UNSEEN = 16.0
#: Confidence parameter of the test whether two states are compatible.
COMPATIBLE = 0.05

SPANS = "array<struct<kind:string,start:int,end:int>>"


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Pattern matches as (start, kind, end), in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def symbols(value: str) -> str:
    """Characters by class: digits, a-f, other lower-case letters, upper-case letters; the rest as they are."""
    return value.translate(_CLASSES)


_CLASSES = {**{ord(c): "0" for c in "0123456789"}, **{ord(c): "a" for c in "abcdef"},
            **{c: "g" for c in range(ord("g"), ord("z") + 1)}, **{c: "A" for c in range(ord("A"), ord("Z") + 1)}}
#: How many characters each class stands for.
_WIDTH = {"0": 10, "a": 6, "g": 20, "A": 26}


class Automaton:
    """A deterministic probabilistic automaton, inferred from examples by merging prefix-tree states."""

    def __init__(self, examples: list[str]):
        self.moves: list[dict[str, int]] = [{}]
        self.passes: list[dict[str, int]] = [{}]
        self.stops = [0]
        for value in examples:
            state = 0
            for c in value:
                self.passes[state][c] = self.passes[state].get(c, 0) + 1
                if c not in self.moves[state]:
                    self.moves[state][c] = len(self.moves)
                    self.moves.append({})
                    self.passes.append({})
                    self.stops.append(0)
                state = self.moves[state][c]
            self.stops[state] += 1
        self._merge_states()
        self.seen = [self._seen(state) for state in range(len(self.moves))]

    def _seen(self, state: int) -> int:
        return self.stops[state] + sum(self.passes[state].values())

    def _merge_states(self) -> None:
        """Compare each frontier state with the states kept so far, the most frequent frontier state first."""
        kept = [0]
        while True:
            frontier = {(s, c): t for s in kept for c, t in self.moves[s].items() if t not in kept}
            if not frontier:
                return
            (parent, c), state = max(frontier.items(), key=lambda x: (self._seen(x[1]), -x[1]))
            for other in kept:
                if self._compatible(other, state):
                    self.moves[parent][c] = other
                    self._fold(other, state)
                    break
            else:
                kept.append(state)

    def _compatible(self, a: int, b: int) -> bool:
        """Hoeffding tests on the shares of stops and of each next character, and so on below."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self._seen(a), self._seen(b)
            if not n or not m:
                continue
            bound = sqrt(log(2 / COMPATIBLE) / 2) * (1 / sqrt(n) + 1 / sqrt(m))
            if abs(self.stops[a] / n - self.stops[b] / m) > bound:
                return False
            for c in {*self.passes[a], *self.passes[b]}:
                if abs(self.passes[a].get(c, 0) / n - self.passes[b].get(c, 0) / m) > bound:
                    return False
                if c in self.moves[a] and c in self.moves[b]:
                    todo.append((self.moves[a][c], self.moves[b][c]))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to what lies below ``a``."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            self.stops[a] += self.stops[b]
            for c, n in self.passes[b].items():
                self.passes[a][c] = self.passes[a].get(c, 0) + n
                if c in self.moves[a]:
                    todo.append((self.moves[a][c], self.moves[b][c]))
                else:
                    self.moves[a][c] = self.moves[b][c]

    def log_likelihood(self, value: str) -> float:
        """log2 of the probability of a string of symbols; unseen steps are unlikely but possible."""
        state, total = 0, 0.0
        for at, c in enumerate(value):
            total += log2((self.passes[state].get(c, 0) + 0.01) / (self.seen[state] + 0.5))
            state = self.moves[state].get(c)
            if state is None:  # the other symbols and the end
                return total - UNSEEN * (len(value) - at)
        return total + log2((self.stops[state] + 0.01) / (self.seen[state] + 0.5))


@dataclass
class Formats:
    """The automata of all kinds, the likelihood of ordinary strings, and the bits per character from which a string is taken."""

    automata: list[Automaton] = field(default_factory=list)
    ordinary: dict[str, float] = field(default_factory=dict)
    limit: float = 0.0

    def score(self, value: str) -> float:
        """Bits by which the likeliest format beats ordinary text."""
        classes = symbols(value)
        within = sum(log2(_WIDTH.get(c, 1)) for c in classes)
        plain = sum(self.ordinary.get(a + b, -UNSEEN) for a, b in zip("^" + value, value + "$"))
        return max((a.log_likelihood(classes) for a in self.automata), default=-1e9) - within - plain

    def takes(self, value: str) -> bool:
        """Whether a string has the format of a credential."""
        return self.score(value) > max(EVIDENCE, self.limit * (len(value) + 1))


def _strings(text: str, base: list[tuple[int, int, int]]):
    """Strings outside the pattern matches."""
    for m in CANDIDATE.finditer(text):
        if not any(a < m.end() and m.start() < b for a, _, b in base):
            yield m


def _count_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Values of the pattern matches, and as the last kind all other strings."""
    for part in slices(batches, "text"):
        found = Counter()
        for value in part.column(0).to_pylist():
            base = base_spans(value)
            found.update((k, ASSIGN.match(value, a)[2] if k == 0 else value[a:b]) for a, k, b in base)
            found.update((3, v) for v in ([m[0] for m in _strings(value, base)] if base else CANDIDATE.findall(value)))
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.int32()), pa.array([v for _, v in found], pa.string()),
                                          pa.array(found.values(), pa.int64())], names=["kind", "value", "n"])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of neighbouring characters, with the start and the end of the string."""
    pairs = Counter()
    for part in batches:
        for value, n in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
            for a, b in zip("^" + value, value + "$"):
                pairs[a + b] += n
    yield pa.RecordBatch.from_arrays([pa.array(pairs.keys(), pa.string()), pa.array(pairs.values(), pa.int64())], names=["pair", "n"])


def _ordinary(pairs: dict[str, int]) -> dict[str, float]:
    """log2 p(character | the one before), with the evidence of 100 characters for its share in all strings."""
    before, after = Counter(), Counter()
    for (a, b), n in pairs.items():
        before[a] += n
        after[b] += n
    total = sum(after.values())
    return {a + b: max(log2((pairs.get(a + b, 0) + 100 * after[b] / total) / (before[a] + 100)), -UNSEEN) for a in before for b in after}


def infer_formats(docs: DataFrame, text: str = "text") -> Formats:
    """Learn the formats of the credentials that the patterns find in the documents."""
    texts = docs.select(F.col(text).alias("text")).where("text is not null")
    found = materialize(texts.mapInArrow(_count_strings, "kind int, value string, n long").groupBy("kind", "value").agg(F.sum("n").alias("n")))
    # the same examples whatever the order of the rows: those with the smallest hashes
    some = top_k_per_group(found.where("kind < 3"), ["kind"], [F.xxhash64("value"), F.col("value")], EXAMPLES).collect()
    values = {k: [r.value for r in sorted(some, key=lambda r: r["rank"]) if r.kind == k] for k in range(3)}
    strings = found.where("kind = 3").select("value", "n")
    pairs = strings.mapInArrow(_count_pairs, "pair string, n long").groupBy("pair").agg(F.sum("n")).collect()
    formats = Formats([Automaton([symbols(v) for v in values[k]]) for k in range(3) if values[k]], _ordinary(dict(pairs)))
    if formats.automata:
        formats.limit = _usual_score(strings, formats)
    return formats


def _usual_score(strings: DataFrame, formats: Formats) -> float:
    """The bits per character that few ordinary strings exceed, each counted as often as it occurs; at least 0."""
    sent = sent_to_tasks(strings.sparkSession, formats)

    def prepare():
        known = sent()
        return lambda values: [pa.array([int(100 * known.score(v) / (len(v) + 1)) for v in values.to_pylist()], pa.int64())]

    scored = append_by_text(strings, "value", [T.StructField("score", T.LongType())], prepare)
    counts = sorted(scored.groupBy("score").agg(F.sum("n")).collect())
    left = ORDINARY * sum(n for _, n in counts)
    for score, n in counts:
        left -= n
        if left <= 0:
            return max(score / 100, 0.0)
    return 0.0


def find_secrets(docs: DataFrame, formats: Formats, text: str = "text") -> DataFrame:
    """Add ``secrets``: all spans in order of their start, then of their kind."""
    sent = sent_to_tasks(docs.sparkSession, formats)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def prepare():
        takes = lru_cache(1 << 17)(sent().takes)

        def scan(texts):
            out = []
            for value in texts.to_pylist():
                value = value or ""
                found = base = base_spans(value)
                if any(map(takes, CANDIDATE.findall(value))):
                    found = sorted(base + [(m.start(), 3, m.end()) for m in _strings(value, base) if takes(m[0])])
                out.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in found])
            return [pa.array(out, kind)]
        return scan

    return append_by_text(docs, text, [T.StructField("secrets", T._parse_datatype_string(SPANS))], prepare)
