"""Byte-level BPE token counts by rank-synchronous merging of numpy arrays.

Pre-tokens that a worker has not met before are held together as one ragged
array of symbols.  In every round each pre-token finds its lowest-ranked pair
and all pre-tokens apply theirs at once; the symbols left at the end are the
tokens.  A text's count is the sum over its pre-tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.batches import CACHED_WORDS, WordNumbers, sums_by_row, text_slices, text_values, worker_cache
from lakeshore.session import read_table

CONTEXT_TOKENS = 1024
#: How the vocabulary cuts a text into pre-tokens; white space is Unicode's White_Space.
PRE_TOKEN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

#: White space with the word after it.  No pre-token reaches from one chunk into the next.
CHUNK = r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+"


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class MergeTable:
    """The vocabulary's merges as sorted pair keys with the rank and product of each."""

    def __init__(self, vocabulary: dict) -> None:
        model, letters = vocabulary["model"], byte_letters()
        ids: dict[str, int] = model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, made = (np.array([ids[x] for x in side]) for side in zip(*((a, b, a + b) for a, b in pairs)))
        if len(np.unique(made)) < len(made):
            raise ValueError("two merges make the same token, so equal pairs cannot merge at once")
        self.size = max(ids.values()) + 1
        keys = left * self.size + right
        order = np.argsort(keys)
        self.keys, self.ranks, self.made = keys[order], order, made[order]
        self.byte_ids = np.zeros(256, dtype=np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]

    def lookup(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and product of the pairs that start at ``at``; a pair without a merge ranks last."""
        after = np.minimum(at + 1, len(symbols) - 1)
        keys = symbols[at] * self.size + symbols[after]
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = (self.keys[found] == keys) & (owner[at] == owner[after]) & (after > at)
        return np.where(known, self.ranks[found], len(self.keys)), self.made[found]

    def count(self, pre_tokens: list[bytes]) -> np.ndarray:
        """The number of tokens of each pre-token."""
        counts = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        symbols = self.byte_ids[np.frombuffer(b"".join(pre_tokens), np.uint8)]
        owner = np.repeat(np.arange(len(pre_tokens)), counts)
        rank, made = self.lookup(symbols, owner, np.arange(len(symbols)))
        while len(symbols):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(np.append(first, len(owner)))
            counts[owner[first]] = sizes
            lowest = np.repeat(np.minimum.reduceat(rank, first), sizes)
            keep = lowest < len(self.keys)  # pre-tokens without a merge are done
            merge = np.flatnonzero(keep & (rank == lowest))
            run_start = np.maximum.accumulate(np.where(np.diff(merge, prepend=-2) > 1, merge, 0))
            merge = merge[(merge - run_start) % 2 == 0]  # of overlapping pairs, every other one from the left
            symbols[merge] = made[merge]
            keep[merge + 1] = False
            now = np.cumsum(keep)[merge] - 1
            symbols, owner, rank, made = symbols[keep], owner[keep], rank[keep], made[keep]
            changed = np.concatenate((now, now[now > 0] - 1))
            rank[changed], made[changed] = self.lookup(symbols, owner, changed)
        return counts


class TokenCounter:
    """Counts tokens of whole texts and remembers the counts of pre-tokens."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)
        self.table = MergeTable(vocabulary)
        self.pattern = regex.compile(PRE_TOKEN)
        self.chunks = re.compile(CHUNK)
        self.special_texts = [t["content"] for t in vocabulary.get("added_tokens", [])]
        self.special = re.compile("|".join(map(re.escape, self.special_texts)))
        self.forget()

    def forget(self) -> None:
        self.numbers, self.counts = WordNumbers(), np.zeros(0, dtype=np.int64)

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; a special token's string counts as that one token."""
        if len(self.numbers) > CACHED_WORDS:
            self.forget()
        chunks, extra = [], np.zeros(len(texts), dtype=np.int64)
        for row, text in enumerate(texts):
            parts = self.special.split(text) if any(s in text for s in self.special_texts) else [text]
            chunks.append(self.chunks.findall(text) if len(parts) == 1 else [c for part in parts for c in self.chunks.findall(part)])
            extra[row] = len(parts) - 1
        found, sizes = self.numbers.of(chunks)
        pieces = [self.pattern.findall(c) for c in self.numbers.take_new()]
        if pieces:
            counts = self.table.count([p.encode() for c in pieces for p in c])
            self.counts = np.append(self.counts, sums_by_row(counts, np.array([len(c) for c in pieces])))
        return sums_by_row(self.counts[found], sizes) + extra


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: ``doc_id, n_bytes, n_tokens`` of its whole text.

    ``vocabulary`` is the path, on every executor, of a byte-level BPE file in
    the tokenizers format.  A null text is empty and has no tokens; repeated
    rows are counted each; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = worker_cache(f"token counter {vocabulary}", lambda: TokenCounter(vocabulary))
        for batch in text_slices(batches, "text"):
            tokens = pa.array(counter.count(text_values(batch, "text")), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), tokens], names=["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    rows = docs.select("doc_id", size, "text")
    return rows.mapInArrow(run, rows.select("doc_id", "n_bytes", F.lit(0).cast("long").alias("n_tokens")).schema)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``CONTEXT_TOKENS``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counts = count_tokens(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
