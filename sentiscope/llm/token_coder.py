"""Adaptive context-mixing range coder for token ids.

A sequence of ids is cut into blocks that are coded independently, each from a fresh model.
For the next id, the last two ids (order 2) and the last one (order 1) each predict the id that
followed them before. How often either was right lately, and whether they agree, selects one of
the adaptive distributions that mix the outcomes: the order-2 prediction holds, the order-1
prediction holds, or neither does and the id comes from one of 36 ranges (order 0). An
arithmetic coder writes the outcome and then the place in the range.

The blocks of a group are coded side by side, one array operation for the same position of all
blocks, so that plain numpy codes millions of ids a second.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 2048
MAX_ID = 65_535

_SLOTS = 1 << 11
_RATE = 5
_CONFIDENCE = 3


def _ranges() -> tuple[np.ndarray, np.ndarray]:
    """First id and number of place bits of each order-0 range: four for each power of two."""
    firsts, bits = [0, 1, 2, 3], [0, 0, 0, 0]
    for power in range(2, 16):
        for quarter in range(4 if power >= 8 else 1):
            width = power - (2 if power >= 8 else 0)
            firsts.append((1 << power) + (quarter << width))
            bits.append(width)
    return np.array(firsts, np.int64), np.array(bits, np.int64)


_FIRSTS, _BITS = _ranges()
_SYMBOLS = 2 + len(_FIRSTS)
_RANGE_OF = (np.searchsorted(_FIRSTS, np.arange(MAX_ID + 1), "right") - 1).astype(np.int64)
_STEPS = np.arange(_SYMBOLS + 1)
#: Cumulative frequencies, of 65,536, that give a symbol nearly everything, and the even start.
_TARGETS = np.where(_STEPS[None, :] > _STEPS[:-1, None], 65536 - (_SYMBOLS - _STEPS), _STEPS).astype(np.int32)
_EVEN = (_STEPS * 65536 // _SYMBOLS).astype(np.int32)


class _Model:
    """The adaptive state of many blocks, one row for each."""

    def __init__(self, blocks: int):
        self.cumulated = np.tile(_EVEN, (blocks * 2 * (_CONFIDENCE + 1) ** 2, 1))
        self.followers = np.zeros((2, blocks * _SLOTS), np.uint16)
        self.sure = np.zeros((2, blocks * _SLOTS), np.uint8)
        self.last = np.zeros((2, blocks), np.int64)
        self.rows = np.arange(blocks)

    def predict(self, n: int) -> None:
        """Look up both predictions of the first ``n`` blocks and select their distributions."""
        one, two = self.last[0, :n], self.last[1, :n]
        base = self.rows[:n] * _SLOTS
        self.at = (base + (one * 40503 >> 3 & _SLOTS - 1), base + ((one * 40503 + two * 30011) >> 2 & _SLOTS - 1))
        self.first, self.second = self.followers[0][self.at[0]], self.followers[1][self.at[1]]
        sure = self.sure[0][self.at[0]] * (_CONFIDENCE + 1) + self.sure[1][self.at[1]]
        self.context = (self.rows[:n] * 2 + (self.first == self.second)) * (_CONFIDENCE + 1) ** 2 + sure
        self.distribution = self.cumulated[self.context]

    def learn(self, ids: np.ndarray, symbols: np.ndarray) -> None:
        self.cumulated[self.context] = self.distribution + (_TARGETS[symbols] - self.distribution >> _RATE)
        for order, guess in enumerate((self.first, self.second)):
            at, right = self.at[order], guess == ids
            sure = self.sure[order][at]
            self.sure[order][at] = np.where(right, np.minimum(sure + 1, _CONFIDENCE), sure >> 1)
            self.followers[order][at] = np.where(right | (sure < 2), ids, guess)
        n = len(ids)
        self.last[1, :n] = self.last[0, :n]
        self.last[0, :n] = ids


def _sizes(total: int) -> np.ndarray:
    return np.diff([*range(0, total, BLOCK), total])


def encode(ids: np.ndarray) -> list[tuple[int, int, bytes]]:
    """Code ids from 0 to 65,535; for each block its number of ids, their CRC-32 and the code."""
    sizes = _sizes(len(ids))
    if not len(ids):
        return []
    table = np.zeros(len(sizes) * BLOCK, np.int64)
    table[: len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(-1, BLOCK).T)
    model = _Model(len(sizes))
    low, span = np.zeros(len(sizes), np.int64), np.full(len(sizes), 1 << 48)
    words = np.zeros((len(sizes), 2 * BLOCK + 4), np.int32)
    filled = np.zeros(len(sizes), np.int64)

    def narrow(n: int, start: np.ndarray, width: np.ndarray) -> None:
        """Take a part of each interval and write out 16 bits where it got small."""
        now = low[:n] + start
        over = np.flatnonzero(now >> 48)
        words[over, filled[over] - 1] += 1
        now &= (1 << 48) - 1
        small = np.flatnonzero(width < 1 << 32)
        words[small, filled[small]] = now[small] >> 32
        filled[small] += 1
        now[small] = (now[small] & (1 << 32) - 1) << 16
        width[small] <<= 16
        low[:n], span[:n] = now, width

    for t in range(int(sizes[0])):
        n = len(sizes) if t < sizes[-1] else len(sizes) - 1
        own = table[t, :n]
        model.predict(n)
        symbols = np.where(model.second == own, 0, np.where(model.first == own, 1, _RANGE_OF[own] + 2))
        unit = span[:n] >> 16
        a, b = model.distribution[model.rows[:n], symbols], model.distribution[model.rows[:n], symbols + 1]
        narrow(n, unit * a, unit * (b - a))
        escaped = symbols >= 2
        place = np.where(escaped, symbols - 2, 0)
        unit = span[:n] >> _BITS[place]
        narrow(n, unit * np.where(escaped, own - _FIRSTS[place], 0), unit)
        model.learn(own, symbols)
    for shift in (32, 16, 0):
        words[np.arange(len(sizes)), filled] = low >> shift & 0xFFFF
        filled += 1
    while (over := words >> 16).any():
        words &= 0xFFFF
        words[:, :-1] += over[:, 1:]
    starts = np.arange(0, len(ids), BLOCK)
    return [
        (int(n), zlib.crc32(ids[a : a + n].astype("<u2").tobytes()), row[:k].astype("<u2").tobytes())
        for a, n, row, k in zip(starts, sizes, words, filled)
    ]


def decode(blocks: list[tuple[int, int, bytes]]) -> np.ndarray:
    """The ids of the blocks that ``encode`` returned; raises ``ValueError`` if a block is damaged."""
    if not blocks:
        return np.zeros(0, np.int64)
    sizes = np.array([n for n, _, _ in blocks])
    code = [np.frombuffer(c, "<u2") for _, _, c in blocks]
    words = np.zeros((len(blocks), max(map(len, code)) + 2), np.int64)
    for row, own in zip(words, code):
        row[: len(own)] = own
    order = np.argsort(-sizes, kind="stable")
    words, counts = words[order], sizes[order]
    model = _Model(len(blocks))
    value = words[:, 0] << 32 | words[:, 1] << 16 | words[:, 2]
    span, read = np.full(len(blocks), 1 << 48), np.full(len(blocks), 3)
    table = np.zeros((int(counts[0]), len(blocks)), np.int64)

    def narrow(n: int, start: np.ndarray, width: np.ndarray) -> None:
        rest = value[:n] - start
        small = np.flatnonzero(width < 1 << 32)
        rest[small] = rest[small] << 16 | words[small, np.minimum(read[small], words.shape[1] - 1)]
        read[small] += 1
        width[small] <<= 16
        value[:n], span[:n] = rest, width

    for t in range(len(table)):
        n = int(np.searchsorted(-counts, -t, "left"))
        model.predict(n)
        unit = span[:n] >> 16
        reached = np.minimum(value[:n] // unit, 65535)
        symbols = (model.distribution[:, 1:-1] <= reached[:, None]).sum(1)
        a, b = model.distribution[model.rows[:n], symbols], model.distribution[model.rows[:n], symbols + 1]
        narrow(n, unit * a, unit * (b - a))
        escaped = symbols >= 2
        place = np.where(escaped, symbols - 2, 0)
        unit = span[:n] >> _BITS[place]
        offset = np.minimum(value[:n] // unit, (1 << _BITS[place]) - 1)
        narrow(n, unit * offset, unit)
        own = np.where(escaped, _FIRSTS[place] + offset, np.where(symbols == 0, model.second, model.first))
        model.learn(own, symbols)
        table[t, :n] = own
    found = [None] * len(blocks)
    for column, at in enumerate(order):
        found[at] = table[: sizes[at], column]
        if zlib.crc32(found[at].astype("<u2").tobytes()) != blocks[at][1]:
            raise ValueError(f"block {at} is damaged")
    return np.concatenate(found)
