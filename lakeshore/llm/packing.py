"""Order-preserving packing of token ids into training windows.

Documents keep their order.  Windows may end after a document, after a
sentence or, at a higher price, inside a long sentence.  A dynamic programme
over these places chooses the cuts that minimise padding plus penalties; the
best earlier cut within a window's reach comes from a monotone queue, so the
work grows with the number of places only.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.batches import CACHED_WORDS, WordNumbers, ragged_positions, text_slices, text_values, worker_cache
from lakeshore.llm.token_counts import byte_letters
from lakeshore.session import read_table

WINDOW = 2048
END_ID = 1
#: Texts packed together; a sequence does not reach beyond them.
PACKED_BYTES = 8 << 20
#: In tokens of padding: what a window costs by itself, and a cut after or inside a sentence.
WINDOW_PENALTY, SENTENCE_PENALTY, INSIDE_PENALTY = 8, 1, 4
#: Sentences longer than this many tokens may be cut inside, at its multiples.
LONG_SENTENCE = 32

#: All white space but the four separator control characters, which the vocabulary keeps.
WORD = re.compile(r"[\S\x1c-\x1f]+")
#: ASCII marks but the apostrophe.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: Latin-1 letters, then such marks: one pre-token each.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")
SENTENCE_END = re.compile(r"[.!?…。！？][\"'”’)\]]*$")


def split_words(text: str) -> list[str]:
    """The words of a text; no token reaches over the white space between them."""
    if "\x1c" in text or "\x1d" in text or "\x1e" in text or "\x1f" in text:
        return WORD.findall(text)
    return text.split()


class WordIds:
    """Token ids of words, each word encoded once and kept in flat arrays."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.numbers = WordNumbers()  # the end mark is the first word
        self.numbers[None] = 0
        self.parts: dict[str, tuple[int, ...]] = {"": ()}
        self.ids = np.array([END_ID], dtype=np.uint32)
        self.starts, self.sizes = np.array([0]), np.array([1])
        self.ends_sentence = np.array([True])

    def keep_first(self, words: int) -> None:
        """Forget the words met last.  Frequent ones come up early, so they stay."""
        first = islice(self.numbers.items(), words)
        self.numbers = WordNumbers()
        self.numbers.update(first)
        self.parts = dict(islice(self.parts.items(), words))
        self.ids = self.ids[: self.starts[words]]
        self.starts, self.sizes, self.ends_sentence = self.starts[:words], self.sizes[:words], self.ends_sentence[:words]

    def _part(self, part: str) -> tuple[int, ...]:
        """Ids of one lower-case pre-token of Latin-1 letters, or of ASCII marks."""
        ids = self.parts.get(part)
        if ids is None:
            mapped = part if part.isascii() else "".join(map(self.letters.__getitem__, part.encode()))
            ids = self.parts[part] = tuple([t.id for t in self.tokenizer.model.tokenize(mapped)])
        return ids

    def _word(self, word: str) -> tuple[int, ...]:
        """Ids of a word; the usual ones skip the general rules for normalising and splitting."""
        letters = word.rstrip(MARKS)
        if letters.isascii() and letters.isalpha():
            ids = self._part(letters.lower())
            return ids if len(letters) == len(word) else ids + self._part(word[len(letters) :])
        if plain := PLAIN_WORD.fullmatch(word):
            return self._part(plain[1].lower()) + self._part(plain[2])
        return tuple(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts in a row, tokens of each text (with its end id), and the places after sentences."""
        if len(self.numbers) > CACHED_WORDS:
            self.keep_first(CACHED_WORDS // 2)
        found, counts = self.numbers.of([[*split_words(text), None] for text in texts])
        if new := self.numbers.take_new():
            coded = [self._word(word) for word in new]
            sizes = np.fromiter(map(len, coded), np.int64, len(new))
            self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes) - sizes)
            self.sizes = np.append(self.sizes, sizes)
            self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(coded), np.uint32, int(sizes.sum())))
            self.ends_sentence = np.append(self.ends_sentence, [SENTENCE_END.search(w) is not None for w in new])
        sizes = self.sizes[found]
        after = np.cumsum(sizes)
        ids = self.ids[ragged_positions(self.starts[found], sizes)]
        return ids, np.diff(after[np.cumsum(counts) - 1], prepend=0), after[self.ends_sentence[found]]


def encode_batch(words: WordIds, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``WordIds.encode`` of a batch's texts, a slice at a time so that few words are held at once."""
    ids, sizes, sentence_ends, before = [], [], [], 0
    for part in text_slices([batch], "text"):
        found = words.encode(text_values(part, "text"))
        ids.append(found[0])
        sizes.append(found[1])
        sentence_ends.append(found[2] + before)
        before += len(found[0])
    return np.concatenate(ids), np.concatenate(sizes), np.concatenate(sentence_ends)


def choose_cuts(places: np.ndarray, penalties: np.ndarray, window: int) -> list[int]:
    """Window ends among ``places`` (ascending, the last one included) at the lowest total cost.

    Two neighbouring places are at most ``window`` apart.  A window is padded to
    full length, except at a power of two.
    """
    at = [0, *places.tolist()]
    power = window // 2 if window & (window - 1) == 0 else 1 << (window.bit_length() - 1)
    positions = np.array(at)
    # Pairs of places a power of two apart, by the later place.
    later, sooner = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while power >= 32:
        found = np.searchsorted(positions, positions - power)
        later.append(np.flatnonzero(positions[found] == positions - power))
        sooner.append(found[later[-1]])
        power //= 2
    order = np.argsort(np.concatenate(later), kind="stable")
    exact_ends, exact_starts = [*np.concatenate(later)[order].tolist(), len(at)], np.concatenate(sooner)[order].tolist()
    exact = 0
    cost, came_from = [0] * len(at), [0] * len(at)
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # cost + position ascending, with the place
    for here, extra in enumerate(penalties.tolist(), 1):
        position = at[here]
        while at[queue[0][1]] < position - window:
            queue.popleft()
        best, source = queue[0]
        best += window - position
        while exact_ends[exact] == here:
            earlier = exact_starts[exact]
            exact += 1
            if cost[earlier] < best:
                best, source = cost[earlier], earlier
        best += extra
        cost[here], came_from[here] = best, source
        key = best + position
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, here))
    cuts, here = [], len(at) - 1
    while here:
        cuts.append(at[here])
        here = came_from[here]
    return cuts[::-1]


def merged(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The different values of two ascending arrays, ascending; a stable sort only merges them."""
    both = np.sort(np.concatenate((one, other)), kind="stable")
    return both[np.diff(both, prepend=both[:1] - 1) > 0]


def cut_places(doc_ends: np.ndarray, sentence_ends: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows may end, and what each place costs."""
    sure = merged(doc_ends, sentence_ends)
    gaps = np.diff(sure, prepend=0)
    step = min(LONG_SENTENCE, window)
    inside = (gaps - 1) // step
    within = ragged_positions(np.zeros(len(gaps), np.int64), inside) + 1
    places = merged(sure[sure > 0], np.repeat(sure - gaps, inside) + within * step)
    penalty = np.where(np.isin(places, doc_ends), 0, np.where(np.isin(places, sure), SENTENCE_PENALTY, INSIDE_PENALTY))
    return places, penalty + WINDOW_PENALTY


def pack_documents(docs: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """Cut all documents into pieces and place the pieces in sequences of at most ``window`` tokens.

    ``vocabulary`` is the path, on every executor, of a tokenizers file that
    drops white space.  Every document gets an end id; a null or empty text is
    that id alone.  Returns per piece ``doc_id, start, length, doc_tokens,
    sequence_id, offset, ids`` (little-endian unsigned 32-bit).  Each input
    partition fills its own sequences in order, so no rows move.  Repeated rows
    are packed each; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        words = worker_cache(f"word ids {vocabulary}", lambda: WordIds(vocabulary))
        sequence = TaskContext.get().partitionId() << 36
        for batch in text_slices(batches, "text", PACKED_BYTES):
            ids, sizes, sentence_ends = encode_batch(words, batch)
            doc_ends = np.cumsum(sizes)
            cuts = np.array(choose_cuts(*cut_places(doc_ends, sentence_ends, window), window))
            stops = merged(doc_ends, cuts)
            starts = np.append(0, stops[:-1])
            doc, filled = np.searchsorted(doc_ends, stops), np.searchsorted(cuts, stops)
            binary = pa.Array.from_buffers(
                pa.binary(), len(stops), [None, pa.py_buffer(np.append(0, stops * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
            )
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(doc)),
                "start": starts - (doc_ends - sizes)[doc],
                "length": stops - starts,
                "doc_tokens": sizes[doc],
                "sequence_id": sequence + filled,
                "offset": starts - np.append(0, cuts)[filled],
                "ids": binary,
            }
            yield pa.RecordBatch.from_pydict(columns)
            sequence += len(cuts)

    key = docs.schema["doc_id"].dataType.simpleString()
    numbers = "start long, length long, doc_tokens long, sequence_id long, offset long"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, {numbers}, ids binary")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into windows of ``WINDOW`` tokens, with a checksum of every piece's ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
