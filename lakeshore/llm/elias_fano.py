"""Ascending whole numbers in Elias-Fano form, searched without unpacking."""

from __future__ import annotations

import numpy as np


class EliasFano:
    """Distinct ascending numbers below ``universe``: low bits packed, high bits as a unary bit row.

    Each number takes about two bits more than the logarithm of the mean gap.
    """

    def __init__(self, values: np.ndarray, universe: int) -> None:
        values = values.astype(np.uint64)
        self.size = len(values)
        self.low_bits = max(int(universe // max(self.size, 1)).bit_length() - 1, 0)
        low = (values[:, None] >> np.arange(self.low_bits, dtype=np.uint64)) & np.uint64(1)
        self.low = np.append(np.packbits(low.astype(np.uint8).ravel(), bitorder="little"), np.zeros(8, np.uint8))
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        buckets = (universe >> self.low_bits) + 1
        row = np.zeros(-(-(self.size + buckets) // 64) * 64, dtype=np.uint8)
        row[high + np.arange(self.size)] = 1
        self.high = np.packbits(row, bitorder="little").view(np.uint64)
        zeros = 64 - np.bitwise_count(self.high).astype(np.int64)
        self.zeros_before = (np.cumsum(zeros) - zeros).astype(np.uint32 if len(row) < 1 << 32 else np.int64)

    def _zero(self, number: np.ndarray) -> np.ndarray:
        """Position of the zero with each number in the high bits."""
        at = np.searchsorted(self.zeros_before, number.astype(self.zeros_before.dtype), "right") - 1
        left = number - self.zeros_before[at]
        word, position = ~self.high[at], np.zeros(len(number), dtype=np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            ones = np.bitwise_count(word & np.uint64((1 << width) - 1)).astype(np.int64)
            later = left >= ones
            left = np.where(later, left - ones, left)
            position += later * width
            word = np.where(later, word >> np.uint64(width), word)
        return at * 64 + position

    def _low_of(self, at: np.ndarray) -> np.ndarray:
        words = np.ndarray((len(self.low) - 7,), np.dtype("<u8"), self.low, strides=(1,))
        bit = at * self.low_bits
        return (words[bit >> 3] >> (bit & 7).astype(np.uint64)) & np.uint64((1 << self.low_bits) - 1)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Places of the wanted numbers, -1 for those that are not there."""
        if not self.size:
            return np.full(len(wanted), -1)
        bucket = wanted >> self.low_bits
        low = (wanted & ((1 << self.low_bits) - 1)).astype(np.uint64)
        stop = self._zero(bucket) - bucket
        start = np.where(bucket > 0, self._zero(np.maximum(bucket - 1, 0)) - bucket + 1, 0)
        end = stop.copy()
        while (open_ := start < stop).any():  # the successor of the low bits within the bucket
            middle = (start + stop) // 2
            less = open_ & (self._low_of(np.minimum(middle, self.size - 1)) < low)
            start = np.where(less, middle + 1, start)
            stop = np.where(open_ & ~less, middle, stop)
        there = (start < end) & (self._low_of(np.minimum(start, self.size - 1)) == low)
        return np.where(there, start, -1)
