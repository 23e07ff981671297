"""Language identification with interpolated Kneser-Ney character models.

One model per language predicts each character of a word, and the word's end,
from the three characters before it. Spark counts the 4-grams of all training
documents; lower orders follow from them as continuation counts. Rare 4-grams
count too, so the models grow with the documents. They are kept as sorted
arrays of n-gram hashes with one log-probability per language, so a lookup is a
binary search. A text gets the language with the lowest cross-entropy per
character.

Rejection is calibrated on all training documents: a text is rejected if its
cross-entropy lies far above what documents of the chosen language show, or if
it has no letter. Null, empty and letterless texts get ``und`` and score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recoforge.llm.buffers import RunHasher, append_by_text, runs, sent_to_tasks, slices, text_buffer
from recoforge.operators.ranking import materialize

ORDER = 4
#: A text is rejected beyond this many times the training documents' upper spread.
TOLERANCE = 3.0
UNKNOWN = "und"
#: Bytes of text that a task takes apart at a time. Its arrays take many times as much memory.
PART_BYTES = 1 << 19

_BOUNDARY = 1
_LETTERS: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """Which code points are letters; built once in each worker."""
    if not _LETTERS:
        _LETTERS.append(np.array([chr(c).isalpha() for c in range(0x110000)], dtype=bool))
    return _LETTERS[0]


def _words(texts: pa.Array):
    """Distinct lower-case words of some texts as 4-gram hashes.

    Returns the hashes, the distinct word of each hash, the distinct word of
    each word in reading order, and the first word of each document.
    """
    data, offsets = text_buffer(pc.utf8_lower(texts.cast(pa.large_string())))
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    chars = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=chars[1:])
    starts, ends, first = runs(_letters()[codes], chars[offsets])
    if not len(starts):
        none = np.zeros(0, dtype=np.int64)
        return none.astype(np.uint64), none, none, first
    _, pick, word = np.unique(RunHasher(codes)(starts, ends), return_index=True, return_inverse=True)
    starts, sizes = starts[pick], ends[pick] - starts[pick] + 1
    owner = np.repeat(np.arange(len(pick)), sizes)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = np.repeat(starts, sizes) + within
    folded = np.where(codes < 0x10000, codes, 0xE000 + codes % 0x1900).astype(np.uint64)
    grams = np.where(within == sizes[owner] - 1, np.uint64(_BOUNDARY), folded[np.minimum(at, len(codes) - 1)])
    for back in range(1, ORDER):
        earlier = np.where(within >= back, folded[np.maximum(at - back, 0)], np.uint64(_BOUNDARY))
        grams |= earlier << np.uint64(16 * back)
    return grams, owner, word, first


@dataclass
class LanguageModels:
    """Sorted n-gram hashes of each order with a row of log2-probabilities, one per language."""

    languages: list[str]
    grams: list[np.ndarray]      # by order, ascending
    scores: list[np.ndarray]     # log2 p(last character | those before), float32 [grams, languages]
    contexts: list[np.ndarray]
    backoff: list[np.ndarray]    # log2 weight of the lower order after a context
    unseen: np.ndarray           # log2 p of a character that no document had
    centre: np.ndarray | None = None
    limit: np.ndarray | None = None

    def log_probability(self, grams: np.ndarray) -> np.ndarray:
        """log2 p of each 4-gram's last character, in every language."""
        out = np.zeros((len(grams), len(self.languages)), dtype=np.float32)
        open_, keys = np.arange(len(grams)), grams
        for order in range(ORDER, 0, -1):
            keys = keys & np.uint64((1 << (16 * order)) - 1)
            at, found = _find(self.grams[order - 1], keys)
            out[open_[found]] += self.scores[order - 1][at[found]]
            open_, keys = open_[~found], keys[~found]
            at, found = _find(self.contexts[order - 1], keys >> np.uint64(16))
            out[open_[found]] += self.backoff[order - 1][at[found]]
        out[open_] += self.unseen
        return out

    def cross_entropy(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text in every language, and the number of characters."""
        grams, owner, word, first = _words(texts)
        bits = np.zeros((len(texts), len(self.languages)))
        if not len(grams):
            return bits, np.zeros(len(texts), dtype=np.int64)
        scores = self.log_probability(grams)
        sizes = np.bincount(owner)
        doc = np.repeat(np.arange(len(texts)), np.diff(first))
        for k in range(len(self.languages)):
            by_word = np.bincount(owner, weights=scores[:, k])
            bits[:, k] = -np.bincount(doc, weights=by_word[word], minlength=len(texts))
        n = np.bincount(doc, weights=sizes[word], minlength=len(texts)).astype(np.int64)
        return bits / np.maximum(n, 1)[:, None], n

    def excess(self, bits: np.ndarray, n: np.ndarray, best: np.ndarray) -> np.ndarray:
        """How far the cross-entropy lies above the language's centre; short texts vary more."""
        return (bits - self.centre[best]) * np.sqrt(np.minimum(n, 400) / 400)


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.searchsorted(table, keys)
    at[at == len(table)] = 0
    return at, table[at] == keys if len(table) else np.zeros(len(keys), dtype=bool)


def gram_counts(labelled: DataFrame, text: str, lang: str) -> DataFrame:
    """How often each 4-gram occurs in the texts of each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", PART_BYTES):
            langs = part.column(1).dictionary_encode()
            grams, owner, word, first = _words(part.column(0))
            lang_of = np.repeat(langs.indices.to_numpy(), np.diff(first))
            for k, name in enumerate(langs.dictionary.to_pylist()):
                times = np.bincount(word[lang_of == k], minlength=owner[-1] + 1 if len(owner) else 0)
                found, where = np.unique(grams, return_inverse=True)
                n = np.bincount(where, weights=times[owner]).astype(np.int64) if len(found) else []
                keep = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(keep), pa.string()), pa.array(found[keep].view(np.int64)),
                     pa.array(np.asarray(n, dtype=np.int64)[keep])], names=["lang", "gram", "n"])

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    return rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModels:
    """Learn a model for each language of the labelled documents; rows with a null text or language are left out.

    Without any labelled letter there is no language, and every document is unknown and rejected.
    """
    counts = materialize(gram_counts(labelled, text, lang))
    languages = sorted(r.lang for r in counts.select("lang").distinct().collect())
    if not languages:
        return LanguageModels([], [], [], [], [], np.zeros(0, dtype=np.float32))
    which = F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
    table = counts.select(which.alias("lang"), "gram", "n").toArrow()
    models = _interpolate(languages, table["lang"].to_numpy(), table["gram"].to_numpy().view(np.uint64), table["n"].to_numpy())
    _calibrate(models, labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")))
    return models


def _interpolate(languages: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray) -> LanguageModels:
    """Kneser-Ney estimates of all orders from the 4-gram counts."""
    width = len(languages)
    levels = []
    for order in range(ORDER, 0, -1):
        keys, row = np.unique(gram, return_inverse=True)
        count = np.zeros((len(keys), width))
        np.add.at(count, (row, lang), n)
        levels.append((keys, count))
        # a lower order counts how many different characters precede its n-gram
        r, lang = np.nonzero(count)
        shorter = keys[r] & np.uint64((1 << (16 * (order - 1))) - 1)
        gram, n = shorter, np.ones(len(shorter))
    grams, scores, contexts, backoff = [], [], [], []
    keys, count = levels[-1]
    below, lower = np.zeros(1, dtype=np.uint64), np.full((1, width), 1 / (len(keys) + 1))
    for order, (keys, count) in enumerate(reversed(levels), 1):
        ones, twos = (count == 1).sum(0), (count == 2).sum(0)
        discount = np.clip((ones + 0.5) / (ones + 2 * twos + 1), 0.1, 0.9)
        context, row = np.unique(keys >> np.uint64(16), return_inverse=True)
        total, kinds = np.zeros((len(context), width)), np.zeros((len(context), width))
        np.add.at(total, row, count)
        np.add.at(kinds, row, count > 0)
        weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        suffix = np.searchsorted(below, keys & np.uint64((1 << (16 * (order - 1))) - 1))
        p = np.maximum(count - discount, 0) / np.maximum(total, 1)[row] + weight[row] * lower[suffix]
        grams.append(keys)
        scores.append(np.log2(p).astype(np.float32))
        contexts.append(context)
        backoff.append(np.log2(weight).astype(np.float32))
        below, lower = keys, p
    return LanguageModels(languages, grams, scores, contexts, backoff,
                          np.full(width, -np.log2(len(grams[0]) + 1), dtype=np.float32))


def _calibrate(models: LanguageModels, labelled: DataFrame) -> None:
    """Set each language's usual cross-entropy and the limit beyond which a text is rejected."""
    sent = sent_to_tasks(labelled.sparkSession, models)
    fields = [T.StructField("bits", T.ArrayType(T.DoubleType())), T.StructField("chars", T.LongType())]

    def prepare():
        def measure(texts):
            bits, n = sent().cross_entropy(texts)
            return [pa.array(list(bits)), pa.array(n)]
        return measure

    width = len(models.languages)
    rows = labelled.where("text is not null and lang is not null")
    own = F.array_position(F.lit(models.languages), F.col("lang")).cast("int") - 1
    found = materialize(append_by_text(rows, "text", fields, prepare, PART_BYTES).where("chars > 0")
                        .select(own.alias("own"), F.get("bits", own).alias("bits"), "chars"))
    usual = dict(found.groupBy("own").agg(F.percentile_approx("bits", 0.5)).collect())
    models.centre = np.array([usual[k] for k in range(width)])
    # as in ``LanguageModels.excess``
    excess = (F.col("bits") - F.get(F.lit(models.centre.tolist()), F.col("own"))) * F.sqrt(F.least("chars", F.lit(400)) / 400)
    spread = dict(found.rollup("own").agg(F.percentile_approx(excess, 0.995)).collect())
    # few documents show too little of their language's spread, so that of all documents is the least
    models.limit = np.array([TOLERANCE * max(spread[k], spread[None], 0.25) for k in range(width)])


def identify(docs: DataFrame, models: LanguageModels, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score``, ``bits_per_char`` and ``rejected`` to every document.

    ``score`` is the probability of the chosen language against the others,
    with the evidence of at most 50 characters. Equal cross-entropies go to
    the language first in alphabetical order.
    """
    if not models.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "bits_per_char": F.lit(0.0), "rejected": F.lit(True)})
    sent = sent_to_tasks(docs.sparkSession, models)
    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
              T.StructField("bits_per_char", T.DoubleType()), T.StructField("rejected", T.BooleanType())]

    def prepare():
        known = sent()
        names = np.array([*known.languages, UNKNOWN], dtype=object)

        def classify(texts):
            bits, n = known.cross_entropy(texts)
            best = bits.argmin(1)
            least = bits[np.arange(len(best)), best]
            odds = np.exp2(-(bits - least[:, None]) * np.minimum(n, 50)[:, None]).sum(1)
            rejected = (n == 0) | (known.excess(least, n, best) > known.limit[best])
            return [pa.array(names[np.where(n > 0, best, len(names) - 1)], pa.string()),
                    np.where(n > 0, 1 / odds, 0.0), least, rejected]
        return classify

    return append_by_text(docs, text, fields, prepare, PART_BYTES)


def training_rows(doc_id: str = "doc_id") -> Column:
    """Three quarters of the documents by a hash of their id; the rest is held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 != 2, F.lit(True))
