"""Helpers for functions that run over Arrow batches of texts."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
CACHED_WORDS = 500_000


def text_slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one slice hold about ``max_bytes`` (at least one row)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            yield batch.slice(start, stop - start)


def utf8_values(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The texts of a column as UTF-8 bytes; a null text is empty."""
    return [value or b"" for value in batch.column(column).cast(pa.binary()).to_pylist()]


def text_values(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a column; a null text is empty."""
    return [value or "" for value in batch.column(column).to_pylist()]


def worker_cache(name: str, build: Callable[[], Any], version: str = "") -> Any:
    """A value built once per Python worker process and kept for its later tasks.

    A worker keeps one value only: another name or version takes its place, so
    the operators of a long pipeline do not add up in memory.

    Functions reach the workers by value, so their module globals are new in
    every task; what is costly to build is kept on the interpreter instead.
    """
    store = sys.__dict__.setdefault("_lakeshore_worker_values", {})
    if (name, version) not in store:
        store.clear()
        store[name, version] = build()
    return store[name, version]


class WordNumbers(dict):
    """Numbers words in order of appearance; ``new`` lists those met since it was last taken."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list = []

    def __missing__(self, word) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number

    def take_new(self) -> list:
        new, self.new = self.new, []
        return new

    def of(self, lists: list[list]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words in a row, and the length of each list."""
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        return np.fromiter(map(self.__getitem__, chain.from_iterable(lists)), np.int64, int(sizes.sum())), sizes


class WordHashes:
    """Numbers of words with a 64-bit hash of each."""

    def __init__(self) -> None:
        self.forget()

    def forget(self) -> None:
        self.numbers, self.hashes = WordNumbers(), np.zeros(0, dtype=np.uint64)

    def of(self, words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words in a row (their places in ``hashes``), and the length of each list."""
        if len(self.numbers) > CACHED_WORDS:
            self.forget()
        found, sizes = self.numbers.of(words)
        if new := self.numbers.take_new():
            digests = b"".join(blake2b(word, digest_size=8).digest() for word in new)
            self.hashes = np.append(self.hashes, np.frombuffer(digests, np.uint64))
        return found, sizes


def sums_by_row(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each run of ``sizes[i]`` values; an empty run gives 0."""
    total = np.concatenate((np.zeros(1, values.dtype), np.cumsum(values)))
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def ragged_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes ``starts[i] .. starts[i] + lengths[i] - 1`` of all rows, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def packed(columns: list[np.ndarray]) -> bytes:
    """Columns of 64-bit numbers, compressed byte by byte place."""
    planes = np.stack([c.astype(np.uint64) for c in columns]).view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, columns: int, rows: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, columns * rows * 8, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(columns, 8, rows).transpose(0, 2, 1)).view(np.uint64)[:, :, 0]
