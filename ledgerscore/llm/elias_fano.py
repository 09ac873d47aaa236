"""Sorted integers in little more than their information content, searched in place.

The lower bits of each value are packed side by side; the upper parts are
written in unary as a bit vector.  With a count of ones per 64-bit word, any
value can be read and any successor found without unpacking the sequence.  All
questions are put for whole arrays at once.
"""

from __future__ import annotations

import tempfile

import numpy as np


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest ``width`` bits of each value, side by side, with eight spare bytes."""
    # 64 values fill a whole number of words, so each of the 64 places is written for all of them at once.
    rows = np.zeros((-(-len(values) // 64), 64), np.uint64)
    rows.reshape(-1)[:len(values)] = values.astype(np.uint64) & np.uint64((1 << width) - 1)
    packed = np.zeros((len(rows), width + 1), np.uint64)
    for place in range(64):
        word, bit = divmod(place * width, 64)
        packed[:, word] |= rows[:, place] << np.uint64(bit)
        if bit + width > 64:
            packed[:, word + 1] |= rows[:, place] >> np.uint64(64 - bit)
    used = packed[:, :width].astype("<u8").tobytes()[:(len(values) * width + 7) // 8]
    return np.frombuffer(used + bytes(8), np.uint8)


def _select(words: np.ndarray, before: np.ndarray, nth: np.ndarray) -> np.ndarray:
    """Position of the nth set bit, given the number of set bits before each word."""
    at = np.searchsorted(before, nth, side="right") - 1
    word, left, place = words[at], nth - before[at], at * 64
    for step in (32, 16, 8, 4, 2, 1):
        ones = np.bitwise_count(word & np.uint64((1 << step) - 1)).astype(np.int64)
        beyond = left >= ones
        left -= np.where(beyond, ones, 0)
        place += np.where(beyond, step, 0)
        word = np.where(beyond, word >> np.uint64(step), word)
    return place


class EliasFano:
    """A non-decreasing sequence of non-negative integers, memory-mapped from an unnamed file."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        top = int(values[-1]) if self.size else 0
        self.width = max(0, (top // max(self.size, 1)).bit_length() - 1)
        high = (values >> self.width) + np.arange(self.size)
        bits = np.zeros(((top >> self.width) + self.size) // 64 * 64 + 64, bool)
        bits[high] = True
        self._high = self._mapped(np.packbits(bits, bitorder="little")).view("<u8")
        self._low = self._mapped(_pack(values, self.width))
        ones = np.bitwise_count(self._high).astype(np.int64)
        self._ones = np.cumsum(ones) - ones
        self._zeros = np.arange(len(ones)) * 64 - self._ones

    @staticmethod
    def _mapped(data: np.ndarray) -> np.ndarray:
        with tempfile.TemporaryFile() as file:
            data.tofile(file)
            file.flush()
            return np.memmap(file, data.dtype, "r", shape=data.shape)

    def _lower(self, index: np.ndarray) -> np.ndarray:
        """Lower bits by index: eight bytes from the one where they start, shifted and masked."""
        windows = np.ndarray((len(self._low) - 7,), "<u8", self._low, strides=(1,))
        bit = index * self.width
        return ((windows[bit >> 3] >> (bit & 7).astype(np.uint64)) & np.uint64((1 << self.width) - 1)).astype(np.int64)

    def get(self, index: np.ndarray) -> np.ndarray:
        """The values at the given places."""
        return (_select(self._high, self._ones, index) - index) << self.width | self._lower(index)

    def find(self, value: np.ndarray) -> np.ndarray:
        """Index of the first element that is at least ``value``, for values up to the last element."""
        high = value >> self.width
        low = value & ((1 << self.width) - 1)
        ends = lambda h: np.where(h < 0, 0, _select(~self._high, self._zeros, np.maximum(h, 0)) - h)
        first, last = ends(high - 1), ends(high)
        first[high == 0] = 0
        # Elements with the same upper part are sorted by their lower bits.
        busy = np.flatnonzero(first < last)
        while len(busy):
            middle = (first[busy] + last[busy]) >> 1
            less = self._lower(middle) < low[busy]
            first[busy] = np.where(less, middle + 1, first[busy])
            last[busy] = np.where(less, last[busy], middle)
            busy = busy[first[busy] < last[busy]]
        return first
