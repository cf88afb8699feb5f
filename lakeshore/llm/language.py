"""Language identification by a linear-chain conditional random field over words.

Each word has features: itself, its first and last letters, and its character
n-grams.  The field weighs them per language and learns how likely the language
changes from one word to the next, so a text that switches languages is labelled
piece by piece.  Forward-backward gives every word's language probabilities;
their mean is the document's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.batches import CACHED_WORDS, WordNumbers, ragged_positions, text_slices, text_values, worker_cache
from lakeshore.llm.samples import remainder, sample_by_label
from lakeshore.session import read_table

#: Documents that the field is fitted on at most, and how many runs of words are taken from each.
SAMPLE_ROWS, RUNS_PER_DOCUMENT = 3000, 2
#: Words in one chain.  Longer texts are several chains.
CHAIN = 64
FEATURE_ROWS, STEPS, SEED = 1 << 16, 30, 11
UNDETERMINED = "und"


def features(word: str) -> list[int]:
    """Rows of a word's features: lexicon entry, affixes of up to three letters, n-grams of two and three."""
    whole = f"<{word}>"
    names = [whole, *(f"{word[:n]}-" for n in (1, 2, 3)), *(f"-{word[-n:]}" for n in (1, 2, 3))]
    names += [whole[i : i + n] for n in (2, 3) for i in range(len(whole) - n + 1)]
    return [crc32(name.encode()) % FEATURE_ROWS for name in names]


def letters_of(word: str) -> str:
    """The word's letters in lower case."""
    return word.lower() if word.isalpha() else "".join(filter(str.isalpha, word)).lower()


def marginals(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Probabilities of every label at every place of chains: arrays of (chains, places, labels)."""
    moves = np.exp(transitions - transitions.max())
    local = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    ahead, behind = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0]
    for t in range(1, local.shape[1]):
        ahead[:, t] = (ahead[:, t - 1] @ moves) * local[:, t]
        ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
        b = -t - 1
        behind[:, b] = (behind[:, b + 1] * local[:, b + 1]) @ moves.T
        behind[:, b] /= behind[:, b].sum(axis=1, keepdims=True)
    both = ahead * behind
    return both / both.sum(axis=2, keepdims=True)


def pair_sums(emissions: np.ndarray, transitions: np.ndarray, single: np.ndarray) -> np.ndarray:
    """Expected number of each pair of neighbouring labels, from the marginals of single places."""
    moves = np.exp(transitions - transitions.max())
    local = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    ahead = np.empty_like(local)
    ahead[:, 0] = local[:, 0]
    for t in range(1, local.shape[1]):
        ahead[:, t] = (ahead[:, t - 1] @ moves) * local[:, t]
        ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
    # p(a, b) = p(b) * p(a | b, earlier words)
    joint = ahead[:, :-1, :, None] * moves
    joint /= np.maximum(joint.sum(axis=2, keepdims=True), 1e-300)
    return (joint * single[:, 1:, None, :]).sum(axis=(0, 1))


@dataclass
class LanguageField:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, words: list[str]) -> np.ndarray:
        """Summed feature weights of each word, per language."""
        rows = [features(word) for word in words]
        starts = np.cumsum([0, *map(len, rows)])[:-1]
        return np.add.reduceat(self.weights[np.concatenate(rows)], starts, axis=0) if rows else np.zeros((0, len(self.languages)))


def fit(runs: list[tuple[str, list[str]]], steps: int = STEPS) -> LanguageField:
    """Learns from runs of words in one language each.

    Runs are joined in random order and cut into chains of ``CHAIN`` words, so
    most chains switch languages somewhere and teach how rarely that happens.
    """
    languages = sorted({language for language, _ in runs})
    size = len(languages)
    order = np.random.default_rng(SEED).permutation(len(runs))
    words = WordNumbers()
    sequence, _ = words.of([runs[i][1] for i in order])
    truth = np.repeat([languages.index(runs[i][0]) for i in order], [len(runs[i][1]) for i in order]).astype(int)
    whole = len(sequence) // CHAIN * CHAIN
    sequence, truth = (np.resize(a, max(whole, CHAIN)).reshape(-1, CHAIN) for a in (sequence, truth))
    rows = [features(word) for word in words]
    lengths = np.array([len(r) for r in rows])
    flat, owner = np.concatenate(rows), np.repeat(np.arange(len(rows)), lengths)
    starts = np.cumsum(lengths) - lengths
    observed = np.eye(size)[truth]
    observed_pairs = np.zeros((size, size))
    np.add.at(observed_pairs, (truth[:, :-1], truth[:, 1:]), 1)
    weights, transitions = np.zeros((FEATURE_ROWS, size)), np.zeros((size, size))
    squares, pair_squares = np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8)
    for _ in range(steps):
        emissions = np.add.reduceat(weights[flat], starts, axis=0)[sequence]
        single = marginals(emissions, transitions)
        pairs = observed_pairs - pair_sums(emissions, transitions, single)
        missing = (observed - single).reshape(-1, size)
        gradient = np.empty_like(weights)
        for k in range(size):
            per_word = np.bincount(sequence.ravel(), missing[:, k], len(rows))
            gradient[:, k] = np.bincount(flat, per_word[owner], FEATURE_ROWS)
        gradient -= 0.1 * weights
        squares += gradient**2
        pair_squares += pairs**2
        weights += 0.3 * gradient / np.sqrt(squares)
        transitions += 0.3 * pairs / np.sqrt(pair_squares)
    return LanguageField(languages, weights.astype(np.float32), transitions)


class WordEmissions:
    """Emissions of words under one field, computed once per word; words without letters are left out."""

    def __init__(self, model: LanguageField) -> None:
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.numbers, self.values, self.lettered = WordNumbers(), np.zeros((0, len(self.model.languages)), np.float32), np.zeros(0, dtype=bool)

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Emissions of all words with letters, and how many each text has."""
        if len(self.numbers) > CACHED_WORDS:
            self.forget()
        found, sizes = self.numbers.of([text.split() for text in texts])
        if new := self.numbers.take_new():
            letters = [letters_of(word) for word in new]
            self.values = np.concatenate((self.values, self.model.emissions(letters).astype(np.float32)))
            self.lettered = np.append(self.lettered, [bool(a) for a in letters])
        keep = self.lettered[found]
        return self.values[found[keep]], np.bincount(np.repeat(np.arange(len(texts)), sizes)[keep], minlength=len(texts))


def label_texts(texts: list[str], known: WordEmissions) -> tuple[np.ndarray, np.ndarray]:
    """Mean language probabilities of each text's words, and how many words have letters."""
    emissions, sizes = known.of(texts)
    chains = -(-sizes // CHAIN)
    padded = np.zeros((int(chains.sum()) * CHAIN, emissions.shape[1]), dtype=np.float32)
    starts = (np.cumsum(chains) - chains) * CHAIN
    places = ragged_positions(starts, sizes)
    padded[places] = emissions
    single = marginals(padded.reshape(-1, CHAIN, emissions.shape[1]), known.model.transitions).reshape(padded.shape)[places]
    total = np.vstack([np.zeros((1, emissions.shape[1])), np.cumsum(single, axis=0, dtype=np.float64)])
    ends = np.cumsum(sizes)
    return (total[ends] - total[ends - sizes]) / np.maximum(sizes, 1)[:, None], sizes


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Evenly spread runs of words from each document."""
    for batch in text_slices(batches, "text"):
        labels, runs = [], []
        for label, text in zip(batch.column("label").to_pylist(), text_values(batch, "text")):
            words = [w for w in map(letters_of, text.split()) if w]
            for start in sorted({(len(words) - CHAIN) * i // max(RUNS_PER_DOCUMENT - 1, 1) for i in range(RUNS_PER_DOCUMENT)}):
                if run := words[max(start, 0) : max(start, 0) + CHAIN]:
                    labels.append(label)
                    runs.append(" ".join(run))
        yield pa.RecordBatch.from_pydict({"label": pa.array(labels, pa.string()), "run": pa.array(runs, pa.string())})


def train_languages(docs: DataFrame, rows: int = SAMPLE_ROWS) -> LanguageField | None:
    """Fits a field on at most ``rows`` of the documents that have a ``lang``, rare languages included; None without any."""
    sample = sample_by_label(docs, "lang", rows)
    runs = sample.mapInArrow(_runs, "label string, run string").distinct().toPandas()  # at most rows * RUNS_PER_DOCUMENT runs of CHAIN words
    return fit([(r.label, r.run.split()) for r in runs.sort_values(["label", "run"]).itertuples()]) if len(runs) else None


def identify_languages(docs: DataFrame, model: LanguageField | None) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` and ``lang_score``.

    A text that is null or has no letters is ``und`` with a score of 0, and so is
    every text without a model.  Existing columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score")
    both = docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "lang_score": F.lit(0.0)})
    if model is None:
        return both
    version = uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = worker_cache("word emissions", lambda: WordEmissions(model), version)
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch in text_slices(batches, "text"):
            shares, sizes = label_texts(text_values(batch, "text"), known)
            best = np.where(sizes > 0, shares.argmax(axis=1), len(model.languages))
            scores = np.where(sizes > 0, np.clip(shares.max(axis=1), 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names[best], pa.string()), pa.array(scores)], names=[*batch.schema.names, "lang_pred", "lang_score"])

    return docs.mapInArrow(run, both.schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language; a quarter of the documents is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_languages(docs.where(remainder("doc_id", 4) != 2))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
