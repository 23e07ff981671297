"""Fast exact encoding with tokenizers that never join words.

Byte-level tokenizers that split before " word", and those that drop white
space, give the same ids whether a text is encoded whole or cut before each
space that a visible character follows, and between a letter and a punctuation
mark. The pieces repeat a lot, so each distinct piece of a slice is encoded
once, and pieces that occur again are remembered between the tasks of a worker.
Cuts before characters that may be Unicode white space, or that begin a special
string, are left out. Most new pieces are encoded many at a time, as one text:
the lengths of its tokens, or tokens that end words, tell which piece each belongs to.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from recoforge.llm.buffers import byte_table, once_per_worker, text_buffer

#: Bytes that can follow a cut: ASCII graphic characters, and lead bytes no white space begins with.
_VISIBLE = byte_table(bytes([*range(0x21, 0x7F), *(b for b in range(0xC3, 0xF5) if b not in (0xE1, 0xE2, 0xE3))]))

#: Pieces that can follow any other piece: those cut before a space and a visible character.
_FOLLOWS = re.compile(" [!-~\u00c0-\u0fff\u4000-\U0010ffff]")

#: Pieces that are one word under any pattern that keeps letters together, in any Unicode normal form.
_WORD = re.compile(" [A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")

_LETTER = byte_table(bytes([*range(0x41, 0x5B), *range(0x61, 0x7B)]))
_STOP = byte_table(b",.!?;:")

#: Text that is worth encoding together, as pieces repeat in it.
SLICE_BYTES = 8 << 20
#: Repeated pieces that a worker remembers; others are then looked up in the last slice alone.
REMEMBERED = 1 << 18


class PieceEncoder:
    """Token ids of Arrow text arrays under a tokenizer file of the tokenizers library."""

    def __init__(self, path: str, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = plain
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._visible = _VISIBLE.copy()
        self._visible[[t.encode()[0] for t in special if t]] = False
        self.width = max(self._tokenizer.get_vocab().values()) + 1  # all ids are below
        self._token_bytes = self._byte_lengths(special)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(self.width, dtype=bool)
        self._ends_word[[i for token, i in self._tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        self._known: dict[str, bytes] = {}   # pieces that occurred again
        self._recent: dict[str, bytes] = {}  # all pieces of the last slice

    def _byte_lengths(self, special: list[str]) -> np.ndarray | None:
        """Bytes of text that each token id stands for, or None if tokens do not stand for exact bytes."""
        from tokenizers.pre_tokenizers import ByteLevel
        vocabulary = self._tokenizer.get_vocab()
        if (self._tokenizer.normalizer is not None or not isinstance(self._tokenizer.pre_tokenizer, ByteLevel)
                or not vocabulary.keys() >= set(ByteLevel.alphabet())):
            return None
        sizes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, i in vocabulary.items():  # one character of a token is one byte of text
            sizes[i] = len(token)
        for token in special:
            sizes[vocabulary[token]] = len(token.encode())
        return sizes

    def _encode_joined(self, pieces: list[str], sizes: np.ndarray) -> list[bytes] | None:
        """Ids of pieces of the given sizes in bytes, encoded as one text. None if its tokens cannot be dealt to the pieces."""
        text = self._tokenizer.encode_batch_fast(["".join(pieces)], add_special_tokens=False)[0]
        ids = np.array(text.ids, dtype=np.uint32)
        if self._token_bytes is not None:
            ends = np.searchsorted(np.cumsum(self._token_bytes[ids]), np.cumsum(sizes)) + 1
        else:
            ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(ends) != len(pieces):
                return None
        flat, edges = ids.tobytes(), [0, *(4 * ends).tolist()]
        return [flat[a:b] for a, b in zip(edges, edges[1:])]

    def _pieces(self, texts: pa.Array):
        """Ids of the distinct pieces as bytes, the distinct piece of each piece, and each text's first piece."""
        data, offsets = text_buffer(texts)
        cut = np.zeros(len(data), dtype=bool)
        if len(data):
            cut[:-1] = (data[:-1] == 32) & self._visible[data[1:]]
            cut[1:] |= _LETTER[data[:-1]] & _STOP[data[1:]]
            cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts, len(data)).astype(np.int64)
        pieces = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
        pieces = pieces.dictionary_encode()
        distinct, which = pieces.dictionary.to_numpy(zero_copy_only=False).tolist(), pieces.indices.to_numpy()
        known, recent = self._known, self._recent
        ids = [known.get(x) or recent.get(x) for x in distinct]
        new = [i for i, found in enumerate(ids) if found is None]
        if self._token_bytes is not None or self._ends_word.any():
            sizes = pc.binary_length(pieces.dictionary).to_numpy()
            joins = _FOLLOWS.match if self._token_bytes is not None else _WORD.fullmatch
            follow = [i for i in new if joins(distinct[i])]
            for at in range(0, len(follow), 1024):
                some = follow[at:at + 1024]
                for i, found in zip(some, self._encode_joined([distinct[i] for i in some], sizes[some]) or []):
                    ids[i] = found
            new = [i for i in new if ids[i] is None]
        for at in range(0, len(new), 1024):
            some = new[at:at + 1024]
            for i, found in zip(some, self._tokenizer.encode_batch_fast([distinct[i] for i in some], add_special_tokens=False)):
                ids[i] = array("I", found.ids).tobytes()
        if len(known) < REMEMBERED:
            often = np.bincount(which, minlength=len(ids)) > 1
            known.update((x, found) for x, found, twice in zip(distinct, ids, often.tolist()) if twice or x in recent)
        self._recent = dict(zip(distinct, ids))
        return ids, which, np.searchsorted(starts, offsets)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text."""
        ids, which, first = self._pieces(texts)
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        sums = np.append(0, np.cumsum(sizes[which]))
        return sums[first[1:]] - sums[first[:-1]]

    def encode(self, texts: pa.Array, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the number of each text's ids. ``end`` is put after each text."""
        ids, which, first = self._pieces(texts)
        if end is not None:
            ids.append(array("I", [end]).tobytes())
            which = np.insert(which, first[1:], len(ids) - 1)
            first = first + np.arange(len(first))
        return gather(ids, which, first)


def gather(ids: list[bytes], which: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all pieces, one after the other, and the number of each text's ids.

    ``ids`` has those of each distinct piece as bytes, ``which`` the distinct
    piece of each piece, and ``first`` the first piece of each text and the end.
    """
    sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
    flat = np.frombuffer(b"".join(ids), dtype=np.uint32)
    size = sizes[which]
    sums = np.append(0, np.cumsum(size))
    shift = (np.cumsum(sizes) - sizes)[which] - sums[:-1]
    return flat[np.arange(sums[-1]) + np.repeat(shift, size)], sums[first[1:]] - sums[first[:-1]]


def piece_encoder(path: str, plain: bool = False) -> PieceEncoder:
    """The worker's encoder for a tokenizer file. ``plain`` takes special strings inside texts as ordinary text."""
    return once_per_worker(PieceEncoder, path, plain)
