"""Adaptive context-mixing range coder for token ids.

Ids are cut into blocks that are coded independently, each from a reset model.
For every id, the id last seen after the same two ids (order 2) and after the
same id (order 1) are mixed with the frequencies of single ids (order 0); the
more often a prediction held, the more of the code range it gets. The mixture
drives an arithmetic coder with 24-bit digits. The ranges of the two predicted
ids come first (one range if both agree), then those of all single ids.

All blocks of a call advance together, one id at a time, so each step is a few
array operations over the blocks. Order-0 frequencies belong to the call and
are stored with the blocks.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 2048

_SCALE = 18                      # order-0 frequencies sum to 2 ** _SCALE
_TOTAL = _SCALE + 6              # the mixture sums to 2 ** _TOTAL
_SLOTS = 10                      # log2 of a block's context slots of each order
_MASK = (1 << 32) - 1
_AHEAD = 3


def _mixture() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By confidence of order 2 and order 1 (0 to 7 each): the shift of order 0, and the ranges of both predictions."""
    trust = np.array([0, 0.15, 0.4, 0.6, 0.75, 0.85, 0.9, 0.95])
    two, one = np.repeat(trust, 8), np.tile(trust, 8)
    rest = (1 - two) * (1 - one)
    shift = np.clip(np.round(np.log2(np.maximum(rest, 1 / 64)) + 6), 0, 6).astype(np.int64)
    shift = np.where((two > 0) | (one > 0), np.minimum(shift, 5), 6)
    free = (1 << _TOTAL) - (1 << (_SCALE + shift))
    part = two / np.maximum(two + (1 - two) * one, 1e-9)
    first = np.where(one > 0, np.floor(free * part), free).astype(np.int64)
    return shift.astype(np.int32), first.astype(np.int32), (free - first).astype(np.int32)


_SHIFT, _TWO, _ONE = _mixture()
_HASHES = np.array([0x1E3779B1, 0x05EBCA6B], dtype=np.int32)
#: By trust, and 8 more if the prediction held: whether it stays, and its new trust.
_STAYS = np.arange(16) > 2
_TRUST = np.array([1, 1, 1, 1, 2, 2, 3, 3, 1, 2, 3, 4, 5, 6, 7, 7], dtype=np.int32)


class _Model:
    """Predictions of all blocks at one position."""

    def __init__(self, blocks: int, frequency: np.ndarray):
        # ids are numbered from 1: an empty context slot, 0, predicts none of them
        self.frequency = np.append(0, frequency).astype(np.int32)
        self.below = np.append(0, np.cumsum(frequency) - frequency).astype(np.int32)
        self.tables = [np.zeros(blocks << _SLOTS, dtype=np.int32) for _ in range(2)]
        self.base = np.arange(blocks, dtype=np.int32) << _SLOTS
        self.last = [np.zeros(blocks, dtype=np.int32) for _ in range(2)]

    def predict(self) -> None:
        before, earlier = self.last
        mask = np.int32((1 << _SLOTS) - 1)
        hashed = before * _HASHES[0]
        self.at = [self.base + ((hashed + earlier * _HASHES[1] >> 9) & mask), self.base + ((hashed >> 9) & mask)]
        two, one = (t.take(i) for t, i in zip(self.tables, self.at))
        self.trust = two & 7, one & 7
        self.guess = two >> 3, one >> 3
        mixed = (self.trust[0] << 3) + self.trust[1]
        self.shift, self.two, self.one = _SHIFT.take(mixed), _TWO.take(mixed), _ONE.take(mixed)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of the ids' ranges."""
        two, one = self.held = self.guess[0] == ids, self.guess[1] == ids
        predicted = two | one
        start = np.where(predicted, self.two * ~two, (self.below.take(ids) << self.shift) + self.two + self.one)
        return start, np.where(predicted, self.two * two + self.one * one, self.frequency.take(ids) << self.shift)

    def named(self, value: np.ndarray, symbol_at: np.ndarray) -> np.ndarray:
        """The ids whose ranges hold the values; ``symbol_at`` lists the single ids by frequency."""
        two, one = self.guess
        both = self.two + self.one
        single = symbol_at.take((value - both) >> self.shift, mode="clip")
        return np.where(value < both, np.where(value < self.two, two, one), single)

    def update(self, ids: np.ndarray) -> None:
        """Learn the ids that ``interval`` was last asked for."""
        for table, at, guess, trust, held in zip(self.tables, self.at, self.guess, self.trust, self.held):
            change = trust + (held.view(np.int8) << 3)
            table[at] = np.where(_STAYS.take(change), guess, ids) << 3 | _TRUST.take(change)
        self.last = [ids, self.last[0]]


def _scaled(counts: np.ndarray) -> np.ndarray:
    """Frequencies of at least 1 that sum to 2 ** _SCALE."""
    total = 1 << _SCALE
    if len(counts) > total // 2:
        raise ValueError(f"more than {total // 2} different ids in one call")
    scaled = 1 + counts * (total - len(counts)) // counts.sum()
    scaled[scaled.argmax()] += total - scaled.sum()
    return scaled


def encode(ids: np.ndarray) -> dict[str, bytes | int]:
    """Code ids; the result has everything that ``decode`` needs, as bytes and numbers."""
    ids = np.ascontiguousarray(ids, dtype=np.uint32)
    n = len(ids)
    if not n:
        return {"n": 0, "alphabet": b"", "frequency": b"", "sizes": b"", "checks": b"", "payload": b""}
    if int(ids.max()) < max(n, 1 << 20):
        counts = np.bincount(ids)
        alphabet = np.flatnonzero(counts)
        symbols = np.cumsum(counts > 0).astype(np.int32)[ids]
        counts = counts[alphabet]
    else:
        alphabet, symbols, counts = np.unique(ids, return_inverse=True, return_counts=True)
        symbols = symbols + 1
    frequency = _scaled(counts)
    blocks = -(-n // BLOCK_IDS)
    steps = min(n, BLOCK_IDS)
    grid = np.zeros(blocks * steps, dtype=np.int32)
    grid[:n] = symbols
    del symbols
    grid = np.ascontiguousarray(grid.reshape(blocks, steps).T)
    model = _Model(blocks, frequency)
    digits = np.zeros((steps + 2, blocks), dtype=np.uint32)
    flat, lane = digits.ravel(), np.arange(blocks)
    low, span = np.zeros(blocks, dtype=np.int64), np.full(blocks, (1 << 56) - 1, dtype=np.int64)
    used = np.zeros(blocks, dtype=np.int64)
    tail = n - (blocks - 1) * steps  # ids of the last block
    for step in range(steps):
        row = grid[step]
        model.predict()
        start, width = model.interval(row)
        model.update(row)
        unit = span >> _TOTAL
        if step >= tail:
            start[-1], width[-1] = 0, 1 << _TOTAL  # nothing to code
        low += unit * start
        span = unit * width
        out = np.flatnonzero(span <= _MASK)
        flat[used[out] * blocks + out] = low[out] >> 32
        used[out] += 1
        low[out] = (low[out] & _MASK) << 24
        span[out] <<= 24
    flat[used * blocks + lane] = (low >> 32) + 1
    used += 1
    for place in range(steps + 1, 0, -1):  # carries go to the digit before
        digits[place - 1] += digits[place] >> np.uint32(24)
    digits &= np.uint32(0xFFFFFF)
    del grid, model
    kept = digits.T[np.arange(steps + 2) < used[:, None]]
    payload = np.ascontiguousarray(kept.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]).tobytes()
    return {"n": n, "alphabet": alphabet.astype("<u4").tobytes(), "frequency": frequency.astype("<u4").tobytes(),
            "sizes": used.astype("<u4").tobytes(), "checks": _checks(payload, used), "payload": payload}


def _checks(payload: bytes, used: np.ndarray) -> bytes:
    """CRC-32 of each block's bytes."""
    edges = (np.append(0, np.cumsum(used)) * 3).tolist()
    return np.array([zlib.crc32(payload[a:b]) for a, b in zip(edges, edges[1:])], dtype="<u4").tobytes()


def decode(coded: dict[str, bytes | int]) -> np.ndarray:
    """The ids that ``encode`` was given. A damaged block raises an error."""
    n = coded["n"]
    if not n:
        return np.zeros(0, dtype=np.uint32)
    used = np.frombuffer(coded["sizes"], dtype="<u4").astype(np.int64)
    if _checks(coded["payload"], used) != coded["checks"]:
        raise ValueError("a block of token ids is damaged: its checksum differs")
    alphabet = np.frombuffer(coded["alphabet"], dtype="<u4")
    frequency = np.frombuffer(coded["frequency"], dtype="<u4").astype(np.int64)
    blocks, steps = len(used), min(n, BLOCK_IDS)
    three = np.frombuffer(coded["payload"], dtype=np.uint8).reshape(-1, 3)
    # each block's digits, then zeros, as deep as the decoder looks ahead
    begin = np.cumsum(used + _AHEAD) - (used + _AHEAD)
    digits = np.zeros((int((used + _AHEAD).sum()) + 1, 4), dtype=np.uint8)
    holds = np.ones(len(digits), dtype=bool)
    holds[(begin + used)[:, None] + np.arange(_AHEAD)] = holds[-1] = False
    digits[holds, :3] = three
    digits = digits.view("<i4").ravel()
    code = digits[begin].astype(np.int64) << 32 | digits[begin + 1].astype(np.int64) << 8 | digits[begin + 2] >> 16
    later = (digits[:-1] & 0xFFFF) << 8 | digits[1:] >> 16
    del holds, digits
    at = begin + 2

    symbol_at = np.repeat(np.arange(1, len(alphabet) + 1, dtype=np.int32), frequency)
    model = _Model(blocks, frequency)
    grid = np.zeros((steps, blocks), dtype=np.int32)
    span = np.full(blocks, (1 << 56) - 1, dtype=np.int64)
    tail = n - (blocks - 1) * steps
    for step in range(steps):
        unit = span >> _TOTAL
        value = np.minimum(code.view(np.uint64) // unit.view(np.uint64), np.uint64((1 << _TOTAL) - 1)).astype(np.int32)
        model.predict()
        ids = model.named(value, symbol_at)
        if step >= tail:
            ids[-1] = 0
        grid[step] = ids
        start, width = model.interval(ids)
        model.update(ids)
        if step >= tail:
            start[-1], width[-1] = 0, 1 << _TOTAL
        code = code - unit * start
        span = unit * width
        out = np.flatnonzero(span <= _MASK)
        code[out] = code[out] << 24 | later[at[out]]
        at[out] += 1
        span[out] <<= 24
    return alphabet[np.ascontiguousarray(grid.T).ravel()[:n] - 1]
