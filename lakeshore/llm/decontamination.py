"""Benchmark decontamination with a generalised suffix automaton.

The normalised words of all benchmark items form one automaton.  Every
document is streamed through it; the automaton tracks the longest benchmark
passage that ends at the current word.  Wherever that length covers a window
(``WINDOW`` words, or a whole shorter item), the window's words are a hit.
``remove_overlap`` cuts the hit passages out of the texts and drops documents
that consist mostly of them.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.llm.batches import text_slices, utf8_values
from lakeshore.session import cut_lineage, read_table

WINDOW = 10
#: Words of benchmark text in one automaton; a larger benchmark is matched in several passes.
AUTOMATON_WORDS = 500_000

#: Per byte: A-Z in lower case; digits, a-z and non-ASCII bytes as they are; all else is a blank.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """The normalised words of a UTF-8 text."""
    return text.translate(WORD_BYTES).split()


class SuffixAutomaton:
    """All passages of several word sequences; each state is a set of passages with the same end positions."""

    def __init__(self) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.longest = [0]

    def add(self, sequence: list[int]) -> None:
        last = 0
        for symbol in sequence:
            last = self._append(last, symbol)

    def _state(self, longest: int, moves: dict[int, int], link: int) -> int:
        self.longest.append(longest)
        self.moves.append(moves)
        self.link.append(link)
        return len(self.link) - 1

    def _append(self, last: int, symbol: int) -> int:
        known = self.moves[last].get(symbol)
        if known is not None:
            return self._exact(last, symbol, known)
        new, state = self._state(self.longest[last] + 1, {}, 0), last
        while state >= 0 and symbol not in self.moves[state]:
            self.moves[state][symbol] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._exact(state, symbol, self.moves[state][symbol])
        return new

    def _exact(self, state: int, symbol: int, target: int) -> int:
        """The target whose longest passage is that of ``state`` plus the symbol, split off if need be."""
        if self.longest[target] == self.longest[state] + 1:
            return target
        part = self._state(self.longest[state] + 1, dict(self.moves[target]), self.link[target])
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = part
            state = self.link[state]
        self.link[target] = part
        return part

    def stream(self, sequence: list[int]) -> Iterator[tuple[int, int]]:
        """After each symbol: the state and the length of the longest known passage ending there."""
        state = length = 0
        for symbol in sequence:
            while state and symbol not in self.moves[state]:
                state = self.link[state]
                length = self.longest[state]
            if symbol in self.moves[state]:
                state = self.moves[state][symbol]
                length += 1
            yield state, length


class WindowMatcher:
    """Finds the windows of benchmark items in sequences of words."""

    def __init__(self, items: list[tuple[int, list[bytes]]], window: int) -> None:
        self.numbers: dict[bytes, int] = {}
        self.automaton = SuffixAutomaton()
        coded = [(item, [self.numbers.setdefault(w, len(self.numbers)) for w in words]) for item, words in items if words]
        for _, sequence in coded:
            self.automaton.add(sequence)
        self.shortest = min((min(window, len(s)) for _, s in coded), default=window)
        self.windows: dict[int, dict[int, set[int]]] = {}
        for item, sequence in coded:
            size = min(window, len(sequence))
            for state, length in self.automaton.stream(sequence):
                if length >= size:
                    while self.automaton.longest[self.automaton.link[state]] >= size:
                        state = self.automaton.link[state]
                    self.windows.setdefault(state, {}).setdefault(size, set()).add(item)

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[int]]:
        """A flag per word (inside an occurrence of a window), and the items whose windows occur."""
        hit, items = np.zeros(len(words), dtype=bool), set()
        codes = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([0], codes >= 0, [0]))))
        starts, stops = edges[::2], edges[1::2]
        long_enough = stops - starts >= self.shortest
        for start, stop in zip(starts[long_enough].tolist(), stops[long_enough].tolist()):
            for at, (state, length) in enumerate(self.automaton.stream(codes[start:stop].tolist()), start + 1):
                while state > 0 and length >= self.shortest:
                    for size, found in self.windows.get(state, {}).items():
                        if size <= length:
                            hit[at - size : at] = True
                            items |= found
                    state = self.automaton.link[state]
        return hit, items


def _benchmark_parts(items: DataFrame, limit: int) -> list[list[tuple[int, bytes]]]:
    """The items in parts of at most ``limit`` words each (or one item)."""
    parts: list[list[tuple[int, bytes]]] = [[]]
    size = 0
    for item, text in items.select("item_id", "text").where("text is not null").toLocalIterator():
        data = text.encode()
        n = len(words_of(data))
        if parts[-1] and size + n > limit:
            parts.append([])
            size = 0
        parts[-1].append((item, data))
        size += n
    return parts


def _matcher(part: list[tuple[int, bytes]], window: int) -> WindowMatcher:
    return WindowMatcher([(item, words_of(text)) for item, text in part], window)


def find_overlap(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the items these come from.

    Returns ``doc_id, n_words, n_hit, items array<long>`` (ascending).  A null
    or empty text has no words; items without words match nothing; repeated
    documents or items count each on its own.  Other columns are ignored.
    """
    parts = _benchmark_parts(items, AUTOMATON_WORDS)
    empty = F.array().cast("array<int>").alias("hits"), F.array().cast("array<long>").alias("items")
    result = docs.select("doc_id", "text", *empty)
    for left, part in zip(range(len(parts) - 1, -1, -1), parts):
        columns = result.columns if left else ["doc_id", "hits", "items"]
        result = result.mapInArrow(_add_hits(part, window, columns), result.select(columns).schema)
    return result.select(
        "doc_id",
        F.element_at("hits", 1).cast("long").alias("n_words"),
        (F.size("hits") - 1).cast("long").alias("n_hit"),
        F.array_sort("items").alias("items"),
    )


def _add_hits(part: list[tuple[int, bytes]], window: int, columns: list[str]):
    """Extends ``hits`` (the number of words, then the hit word positions) and ``items``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _matcher(part, window)
        for batch in text_slices(batches, "text"):
            hits, items = [], []
            for text, old_hits, old_items in zip(
                utf8_values(batch, "text"), batch.column("hits").to_pylist(), batch.column("items").to_pylist()
            ):
                words = words_of(text)
                hit, found = matcher.find(words)
                hit[old_hits[1:]] = True
                hits.append([len(words), *np.flatnonzero(hit).tolist()])
                items.append([*old_items, *(found - set(old_items))])
            new = {"hits": pa.array(hits, pa.list_(pa.int32())), "items": pa.array(items, pa.list_(pa.int64()))}
            yield pa.RecordBatch.from_pydict({name: new[name] if name in new else batch.column(name) for name in columns})

    return run


def remove_overlap(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_share: float = 0.5) -> DataFrame:
    """The documents without benchmark passages.

    Every passage of words inside benchmark windows is cut out of its text, and
    the rest is searched again until no window is left.  Documents of which
    more than ``max_share`` of the words are hits go.  All columns stay; an
    ``n_chars`` column follows the new text.  Null and empty texts are kept.
    The result is the same whether the benchmark fits one automaton or not.
    """
    parts = _benchmark_parts(items, AUTOMATON_WORDS)
    if len(parts) == 1:
        clean = docs.mapInArrow(_cut_passages(parts[0], window, max_share), docs.schema)
    else:
        cut = _cut_by_parts(docs, parts, window)
        keyed = docs.withColumns(dict(zip(_TEXT_KEY, _text_key("text"))))
        own = keyed.join(cut.withColumnRenamed("text", "_text"), _TEXT_KEY, "left")
        kept = own.where(F.coalesce(F.col("_cut") <= max_share * F.col("_words"), F.lit(True)))
        clean = kept.withColumn("text", F.when(F.col("text").isNotNull(), F.coalesce("_text", "text"))).select(docs.columns)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        clean = clean.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.char_length("text")).cast(kind))
    return clean


#: Two hashes together stand for a text.
_TEXT_KEY = ["_one", "_two"]


def _text_key(text: str) -> list[Column]:
    return [F.xxhash64(text), F.xxhash64(F.lit(0), text)]


def _cut_by_parts(docs: DataFrame, parts: list[list[tuple[int, bytes]]], window: int) -> DataFrame:
    """Per text with hits: its key, the text without them, the words cut in all and the words it had.

    Each part of the benchmark has a stage of its own, so one automaton is held at
    a time.  The hits of all parts are cut together, and only texts that were cut are searched again.
    """
    opened = docs.where("text is not null").select(*[k.alias(n) for k, n in zip(_text_key("text"), _TEXT_KEY)], "text", F.lit(0).cast("long").alias("_cut"), F.lit(0).cast("long").alias("_words"))
    done = None
    while True:
        found = [cut_lineage(opened.mapInArrow(_find_hits(part, window), "_one long, _two long, _hits array<int>").distinct()) for part in parts]
        hits = functools.reduce(DataFrame.unionByName, found).groupBy(*_TEXT_KEY).agg(F.array_distinct(F.flatten(F.collect_list("_hits"))).alias("_hits"))
        cut = opened.join(hits, _TEXT_KEY).dropDuplicates(_TEXT_KEY)
        opened = cut_lineage(cut.mapInArrow(_cut_hits, opened.schema))
        if opened.isEmpty():
            return opened if done is None else done
        done = opened if done is None else cut_lineage(done.join(opened, _TEXT_KEY, "left_anti").unionByName(opened))


def _find_hits(part: list[tuple[int, bytes]], window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _matcher(part, window)
        for batch in text_slices(batches, "text"):
            hits = [np.flatnonzero(matcher.find(words_of(text))[0]).tolist() for text in utf8_values(batch, "text")]
            rows = pa.RecordBatch.from_arrays([batch.column("_one"), batch.column("_two"), pa.array(hits, pa.list_(pa.int32()))], names=["_one", "_two", "_hits"])
            yield rows.filter(pa.array([bool(h) for h in hits]))

    return run


def _cut_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        texts, cut, had = [], [], []
        for text, hits, before, words in zip(utf8_values(batch, "text"), *(batch.column(c).to_pylist() for c in ("_hits", "_cut", "_words"))):
            drop = np.zeros(len(words_of(text)), dtype=bool)
            drop[hits] = True
            texts.append(without_words(text, drop).decode())
            cut.append(before + len(hits))
            had.append(words or len(drop))
        columns = [batch.column("_one"), batch.column("_two"), pa.array(texts), pa.array(cut, pa.int64()), pa.array(had, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["_one", "_two", "text", "_cut", "_words"])


def _cut_passages(part: list[tuple[int, bytes]], window: int, max_share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _matcher(part, window)
        for batch in text_slices(batches, "text"):
            texts, keep = batch.column("text").to_pylist(), np.ones(batch.num_rows, dtype=bool)
            for row, text in enumerate(utf8_values(batch, "text")):
                n_words = len(words := words_of(text))
                cut = 0
                while (hit := matcher.find(words)[0]).any():
                    cut += int(hit.sum())
                    text = without_words(text, hit)
                    words = words_of(text)
                if cut:
                    texts[row] = text.decode()
                    keep[row] = cut <= max_share * n_words
            at = batch.schema.get_field_index("text")
            changed = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
            yield changed.filter(pa.array(keep))

    return run


def without_words(text: bytes, drop: np.ndarray) -> bytes:
    """The text without the passages of flagged words; a line break marks each cut."""
    inside = np.frombuffer(text.translate(WORD_BYTES), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).astype(np.int8)))
    runs = np.flatnonzero(np.diff(np.concatenate(([0], drop, [0]))))
    kept, at = [], 0
    for first, after in zip(runs[::2].tolist(), runs[1::2].tolist()):
        kept.append(text[at : edges[2 * first]])
        at = edges[2 * after - 1]
    return b"\n".join([*kept, text[at:]]).strip(b"\n")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and which items it holds.

    ``items_sha256`` is the digest of the found item ids, sorted as texts and joined by commas.
    """
    found = find_overlap(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    names = F.array_sort(F.col("items").cast(T.ArrayType(T.StringType())))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
