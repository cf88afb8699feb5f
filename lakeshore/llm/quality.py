"""Quality scores from random-indexing word vectors and a small network.

Every word has a fixed sparse random index vector.  A word's vector is its own
index vector plus the normalised sum of its neighbours' in the training sample,
so words in like company have like vectors.  Words stand for two things: their
letters, and their shape (case, digits, marks, repetition).  A document is the
mean of its word vectors; a two-layer network turns it into a probability,
calibrated by a temperature on samples the network has not seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.batches import CACHED_WORDS, WordNumbers, text_slices, text_values, worker_cache
from lakeshore.llm.samples import labelled_sample, remainder
from lakeshore.session import read_table

#: Labelled documents that the vectors and the network are fitted on at most.
SAMPLE_ROWS = 8000
ACCEPTED = 0.7
WIDTH, LETTER_ROWS, SHAPE_ROWS = 32, 1 << 14, 1 << 10
HIDDEN, STEPS, BATCH, SEED = 24, 1500, 256, 7
#: Tasks that add up neighbours; each sends one matrix of (LETTER_ROWS + SHAPE_ROWS) x WIDTH.
COUNTING_TASKS = 8

SHAPES = ((re.compile(r"[^\W\d_a-zß-öø-ÿ]{2,}"), "C"), (re.compile(r"[^\W\d_]+"), "a"), (re.compile(r"\d+"), "0"), (re.compile(r"([^a0C])\1+"), r"\1\1"))


def shape(word: str) -> str:
    """The word with runs of capitals as C, other letters as a, digits as 0 and repeated marks as two."""
    for pattern, sign in SHAPES:
        word = pattern.sub(sign, word)
    return word


class WordRows:
    """Rows of the letter and shape vectors for every word, found once per word."""

    def __init__(self) -> None:
        self.numbers, self.rows = WordNumbers(), np.zeros((0, 2), dtype=np.int64)

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Letter rows and shape rows of all words in a row, and the words of each text."""
        if len(self.numbers) > CACHED_WORDS:
            self.__init__()
        found, sizes = self.numbers.of([text.split() for text in texts])
        if new := self.numbers.take_new():
            letters = ("".join(filter(str.isalpha, w)).lower() for w in new)
            rows = [(crc32(a.encode()) % LETTER_ROWS, crc32(shape(w).encode()) % (SHAPE_ROWS - 1) + 1) for a, w in zip(letters, new)]
            self.rows = np.concatenate((self.rows, np.array(rows)))
        letter_rows, shape_rows = self.rows[found].T
        repeats = np.append(False, found[1:] == found[:-1])
        return letter_rows, np.where(repeats, 0, shape_rows), sizes


def index_vectors(rows: int) -> np.ndarray:
    """Sparse random vectors: four entries of +1 or -1 in each row."""
    random = np.random.default_rng(rows)
    vectors = np.zeros((rows, WIDTH), dtype=np.float32)
    places = random.permuted(np.tile(np.arange(WIDTH), (rows, 1)), axis=1)[:, :4]
    vectors[np.arange(rows)[:, None], places] = random.choice([-1, 1], (rows, 4))
    return vectors


def _neighbour_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = worker_cache("word rows", WordRows)
    kinds = [(index_vectors(n), np.zeros((n, WIDTH), dtype=np.float32)) for n in (LETTER_ROWS, SHAPE_ROWS)]
    for batch in text_slices(batches, "text", 1 << 20):
        *rows, sizes = known.of(text_values(batch, "text"))
        owner = np.repeat(np.arange(len(sizes)), sizes)
        inside = owner[1:] == owner[:-1]
        for own, (index, sums) in zip(rows, kinds):
            np.add.at(sums, own[:-1][inside], index[own[1:][inside]])
            np.add.at(sums, own[1:][inside], index[own[:-1][inside]])
    yield pa.RecordBatch.from_pydict({"sums": [np.concatenate([sums for _, sums in kinds]).tobytes()]}, schema=pa.schema([("sums", pa.binary())]))


def word_vectors(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The letter and the shape vectors learned from a sample."""
    parts = sample.select("text").repartition(COUNTING_TASKS).mapInArrow(_neighbour_sums, "sums binary").toLocalIterator()
    sums = sum((np.frombuffer(row.sums, np.float32) for row in parts), np.zeros((LETTER_ROWS + SHAPE_ROWS) * WIDTH, np.float32)).reshape(-1, WIDTH)
    length = np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-6)
    vectors = sums / length + np.concatenate([index_vectors(n) for n in (LETTER_ROWS, SHAPE_ROWS)]) / 2
    return vectors[:LETTER_ROWS].astype(np.float32), vectors[LETTER_ROWS:].astype(np.float32)


def pooled(texts: list[str], vectors: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Per text the mean letter vector and the mean shape vector of its words; zeros without words."""
    *rows, sizes = worker_cache("word rows", WordRows).of(texts)
    result = np.zeros((len(texts), 2 * WIDTH), dtype=np.float32)
    ends = np.cumsum(sizes)
    for side, (own, table) in enumerate(zip(rows, vectors)):
        for text, (start, stop) in enumerate(zip((ends - sizes).tolist(), ends.tolist())):
            if stop > start:
                result[text, side * WIDTH : (side + 1) * WIDTH] = table[own[start:stop]].mean(axis=0)
    return result


@dataclass
class Network:
    """Two layers over standardised inputs; ``temperature`` divides the output before the logistic function."""

    centre: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((inputs - self.centre) / self.spread @ w1 + b1) @ w2 + b2[0]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(inputs) / self.temperature, -30, 30)))


def fit(inputs: np.ndarray, labels: np.ndarray) -> Network:
    """Trains by Adam on four fifths of the rows and sets the temperature on the rest.

    With no rows or a single label the network answers the share of label 1.
    """
    random = np.random.default_rng(SEED)
    width = inputs.shape[1]
    if len(set(labels.tolist())) < 2:
        sure = 0.0 if not len(labels) else 4.0 if labels[0] else -4.0
        return Network(np.zeros(width), np.ones(width), [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.array([sure])])
    spare = np.arange(len(labels)) % 5 == 4
    net = Network(inputs.mean(axis=0), inputs.std(axis=0) + 1e-3, [random.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)])
    x, y = (inputs[~spare] - net.centre) / net.spread, labels[~spare]
    mean, square = [np.zeros_like(w) for w in net.weights], [np.zeros_like(w) for w in net.weights]
    for step in range(1, STEPS + 1):
        rows = random.integers(0, len(y), BATCH)
        w1, b1, w2, b2 = net.weights
        hidden = np.tanh(x[rows] @ w1 + b1)
        error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2[0], -30, 30))) - y[rows]) / BATCH
        back = error[:, None] * w2 * (1 - hidden**2)
        gradients = [x[rows].T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2, error.sum(keepdims=True)]
        for i, gradient in enumerate(gradients):
            mean[i] += 0.1 * (gradient - mean[i])
            square[i] += 0.001 * (gradient**2 - square[i])
            net.weights[i] = net.weights[i] - 0.01 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    if spare.any():
        logits, truth = net.logits(inputs[spare]), labels[spare]
        choices = np.geomspace(0.25, 8, 36)
        losses = [np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean() for t in choices]
        net.temperature = float(choices[int(np.argmin(losses))])
    return net


def score_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """All columns of ``docs`` and ``quality_score``, the probability of label 1.

    ``labels`` has ``doc_id, label`` (0 or 1; null is ignored) for the documents
    to learn from, of which at most ``rows`` are used.  A null or empty text is
    scored like a text without words.  An existing ``quality_score`` is replaced.
    """
    sample = labelled_sample(docs, labels, rows)
    vectors = word_vectors(sample)
    taught = sample.mapInArrow(_features(vectors), "label int, features array<float>").toPandas()  # at most ``rows`` rows
    inputs = np.stack(taught.features) if len(taught) else np.zeros((0, 2 * WIDTH))
    order = np.lexsort(np.column_stack([inputs, taught.label]).T) if len(taught) else []  # the same model however rows arrive
    shuffled = np.random.default_rng(SEED).permutation(order).astype(int)
    network = fit(inputs[shuffled].astype(float), taught.label.to_numpy()[shuffled].astype(float))
    docs = docs.drop("quality_score")
    return docs.mapInArrow(_scores(vectors, network), docs.withColumn("quality_score", F.lit(0.0)).schema)


def _features(vectors: tuple[np.ndarray, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            features = pa.array(list(pooled(text_values(batch, "text"), vectors)), pa.list_(pa.float32()))
            yield pa.RecordBatch.from_pydict({"label": batch.column("label").cast(pa.int32()), "features": features})

    return run


def _scores(vectors: tuple[np.ndarray, np.ndarray], network: Network):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            scores = network.probabilities(pooled(text_values(batch, "text"), vectors))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, "quality_score"])

    return run


def training_labels(labels: DataFrame) -> DataFrame:
    """The quality labels of documents that are not held out."""
    return labels.where(remainder("doc_id", 4) != 2).select("doc_id", F.col("quality").alias("label"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score and verdict; a quarter of the documents is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, training_labels(read_table(spark, tables_dir, "labels")))
    return scored.select(
        "doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= ACCEPTED).cast("int").alias("predicted"),
    )
