"""Text scores from n-gram tries in Elias-Fano arrays.

Every pair and triple of words that was seen ``LEAST_COUNT`` times is known.
Probabilities are interpolated with absolute discounting.  The logarithm of a
text's probability is a sum of one weight for each of its words, pairs and
triples, where a longer n-gram's weight is what it adds to the shorter ones.

Pairs are dealt to shards by a hash, and triples follow their last two words.  A
shard is a trie: one ascending row of pairs, and one of triples whose key is the
place of the pair and the word before it.  The words of texts are sent to the
shards that hold their pairs, so no machine needs the whole model.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.batches import CACHED_WORDS, WordHashes, packed, text_slices, unpacked, utf8_values, worker_cache
from lakeshore.llm.elias_fano import EliasFano
from lakeshore.llm.samples import remainder
from lakeshore.session import cut_lineage, read_table

#: Least share of all tokens for a word that is sent to every executor; at most 1 / share words have it, others are joined.
SENT_SHARE = 1e-6
#: Pairs and triples of words are known from this count on, whatever the size of the input.
LEAST_COUNT = 2
#: Tokens of the training texts for each shard.
SHARD_TOKENS = 2_000_000
#: Set in the hash of every word, and not in the numbers of frequent words.
HASHED = np.uint64(1 << 63)
DISCOUNT = 0.75
#: The end of a text, as a word that no text contains.
END = b""


def tokens_of(texts: list[bytes]) -> list[list[bytes]]:
    """Words without ASCII white space, A-Z in lower case, and the end."""
    return [[*text.lower().split(), END] for text in texts]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words, counts = WordHashes(), np.zeros(0, dtype=np.int64)

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": (words.hashes | HASHED).view(np.int64), "count": counts})

    for batch in text_slices(batches, "text"):
        if len(counts) > CACHED_WORDS:
            yield counted()
            words.forget()
            counts = counts[:0]
        found, _ = words.of(tokens_of(utf8_values(batch, "text")))
        counts = np.bincount(found, minlength=len(words.hashes)) + np.pad(counts, (0, len(words.hashes) - len(counts)))
    yield counted()


@dataclass
class WordTable:
    """The most frequent words by ascending hash, with count and weight; ``ranked`` has their hashes by falling count."""

    hashes: np.ndarray
    counts: np.ndarray
    weights: np.ndarray
    ranks: np.ndarray
    ranked: np.ndarray

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Short number (else the hash), count (else -1) and weight (else 0) of each word hash."""
        if not len(self.hashes):
            return words, np.full(len(words), -1), np.zeros(len(words))
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        there = self.hashes[at] == words
        return np.where(there, self.ranks[at], words), np.where(there, self.counts[at], -1), np.where(there, self.weights[at], 0.0)

    def hashes_of(self, numbers: np.ndarray) -> np.ndarray:
        if not len(self.ranked):
            return numbers
        return np.where(numbers >= HASHED, numbers, self.ranked[np.minimum(numbers, np.uint64(len(self.ranked) - 1)).astype(np.int64)])


def word_table(words: DataFrame, tokens: int) -> WordTable:
    """From ``word, count, weight``; gathers at most 1 / ``SENT_SHARE`` words."""
    sent = words.where(F.col("count") >= SENT_SHARE * tokens).select("word", "count", "weight").toPandas()
    hashes = sent.word.to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    hashes, counts = hashes[order], sent["count"].to_numpy()[order].astype(np.int64)
    falling = np.argsort(-counts, kind="stable")
    ranks = np.empty(len(hashes), np.uint64)
    ranks[falling] = np.arange(len(hashes), dtype=np.uint64)
    return WordTable(hashes, counts, sent.weight.to_numpy()[order].astype(float), ranks, hashes[falling])


class KnownWords:
    """Word numbers of a worker with what the table has of each word."""

    def __init__(self, table: WordTable) -> None:
        self.table, self.words = table, WordHashes()
        self.numbers, self.counts, self.weights = table.find(np.zeros(0, np.uint64))

    def of(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.numbers) > CACHED_WORDS:
            self.words.forget()
            self.numbers, self.counts, self.weights = self.numbers[:0], self.counts[:0], self.weights[:0]
        found, sizes = self.words.of(tokens_of(texts))
        new = self.table.find(self.words.hashes[len(self.numbers) :] | HASHED)
        self.numbers, self.counts, self.weights = (np.append(a, b) for a, b in zip((self.numbers, self.counts, self.weights), new))
        return found, sizes


def pair_keys(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of 48 bits of pairs of word hashes."""
    mixed = before * np.uint64(0x9E3779B97F4A7C15) + (last ^ (last >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)) >> np.uint64(16)


DEALT = "shard int, kind int, n int, texts binary, data binary"


def _deal(table: WordTable, shards: int, by_text: bool):
    """Each word with the two before it, 0 for none, to the shard of its pair; ``by_text`` adds the text's place in ``texts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownWords(table)
        for batch in text_slices(batches, "text"):
            texts = utf8_values(batch, "text")
            found, sizes = known.of(texts)
            last, hashes = known.numbers[found] + np.uint64(1), known.words.hashes[found] | HASHED
            shard = (pair_keys(np.append(hashes[-1:], hashes[:-1]), hashes) % np.uint64(shards)).astype(np.int64)
            before = np.append(last[-1:], last[:-1])  # every text ends with the end, which the first word follows
            third = np.append(before[-1:], before[:-1])
            third[np.cumsum(sizes) - sizes] = 0
            owner = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((last, before, shard))
            columns = [a[order] for a in ((before, last, third, owner) if by_text else (before, last, third))]
            ends = np.cumsum(np.bincount(shard, minlength=shards))
            keys = np.array([text_key(t) for t in texts] if by_text else [], np.int64)
            rows = {"shard": [], "kind": [], "n": [], "texts": [], "data": []}
            for number, (start, stop) in enumerate(zip([0, *ends[:-1]], ends)):
                if start < stop:
                    part = [c[start:stop] for c in columns]
                    there = b""
                    if by_text:
                        present, part[3] = np.unique(part[3], return_inverse=True)
                        there = keys[present].tobytes()
                    for name, value in zip(rows, (number, 1, int(stop - start), there, packed(part))):
                        rows[name].append(value)
            yield pa.RecordBatch.from_pydict(rows, schema=pa.schema([("shard", pa.int32()), ("kind", pa.int32()), ("n", pa.int32()), ("texts", pa.binary()), ("data", pa.binary())]))

    return run


def text_key(text: bytes) -> int:
    return int.from_bytes(blake2b(text, digest_size=8).digest(), "little", signed=True)


def _hashes(table: WordTable, numbers: np.ndarray) -> np.ndarray:
    """Word hashes of dealt numbers; 0 stays."""
    return np.where(numbers == 0, np.uint64(0), table.hashes_of(numbers - np.uint64(1)))


def _rows_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[dict]]]:
    """The rows of each shard in a partition that is sorted by shard."""
    shard, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if row["shard"] != shard and rows:
                yield shard, rows
                rows = []
            shard = row["shard"]
            rows.append(row)
    if rows:
        yield shard, rows


def _count_ngrams(table: WordTable):
    """``before, last, third, count`` of the known triples and, with 0 as the third word, of the known pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _rows_by_shard(batches):
            before, last, third = np.concatenate([unpacked(r["data"], 3, r["n"]) for r in rows], axis=1)
            order = np.lexsort((third, last, before))
            before, last, third = before[order], last[order], third[order]
            new_pair = np.append(True, (before[1:] != before[:-1]) | (last[1:] != last[:-1]))
            for new, is_pair in ((new_pair, True), (new_pair | np.append(True, third[1:] != third[:-1]), False)):
                starts = np.flatnonzero(new)
                counts = np.diff(np.append(starts, len(before)))
                kept = (counts >= LEAST_COUNT) & (is_pair | (third[starts] != 0))
                at = starts[kept]
                third_words = np.zeros(len(at), np.uint64) if is_pair else third[at]
                names = {"before": before[at], "last": last[at], "third": third_words}
                yield pa.RecordBatch.from_pydict({n: _hashes(table, a).view(np.int64) for n, a in names.items()} | {"count": counts[kept].astype(np.int64)})

    return run


@dataclass
class Trie:
    """Weights of a shard's pairs and triples."""

    pairs: EliasFano
    pair_weights: np.ndarray
    triples: EliasFano
    triple_weights: np.ndarray

    def weigh(self, before: np.ndarray, last: np.ndarray, third: np.ndarray) -> np.ndarray:
        """What the pair and the triple that end with each word add; 0 as the third word is none."""
        at = self.pairs.find(pair_keys(before, last).astype(np.int64))
        values, known = np.zeros(len(at)), np.flatnonzero(at >= 0)
        values[known] = self.pair_weights[at[known]]
        known = known[third[known] != 0]
        triple = self.triples.find(triple_keys(at[known], third[known]))
        values[known[triple >= 0]] += self.triple_weights[triple[triple >= 0]]
        return values


def triple_keys(pair: np.ndarray, third: np.ndarray) -> np.ndarray:
    return pair << 32 | (third & np.uint64(0xFFFFFFFF)).astype(np.int64)


def build_trie(before: np.ndarray, last: np.ndarray, third: np.ndarray, weights: np.ndarray) -> Trie:
    """From word hashes of pairs (0 as the third word) and triples."""
    keys, pair = pair_keys(before, last).astype(np.int64), third == 0
    places, first = np.unique(keys[pair], return_index=True)
    pairs = EliasFano(places, 1 << 48)
    longer, at = np.unique(triple_keys(pairs.find(keys[~pair]), third[~pair]), return_index=True)
    return Trie(pairs, weights[pair][first], EliasFano(longer, max(len(places), 1) << 32), weights[~pair][at])


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def built(shard: int, parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        column = lambda name: np.concatenate([p.column(name).to_numpy() for p in parts])
        trie = build_trie(*(column(n).view(np.uint64) for n in ("before", "last", "third")), column("weight"))
        data = pickle.dumps((vars(trie.pairs), trie.pair_weights, vars(trie.triples), trie.triple_weights))
        return pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "kind": pa.array([0], pa.int32()), "n": pa.array([0], pa.int32()), "texts": pa.array([b""], pa.binary()), "data": pa.array([data], pa.binary())})

    current, parts = None, []
    for batch in batches:
        shards = batch.column("shard").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
        for start, stop in zip(cuts, cuts[1:]):
            if start < stop:
                if parts and shards[start] != current:
                    yield built(current, parts)
                    parts = []
                current = int(shards[start])
                parts.append(batch.slice(start, stop - start))
    if parts:
        yield built(current, parts)


def _weigh(table: WordTable):
    """``text, copies, weight``: what a shard adds to each text; a text's first word counts its copies."""

    def level(values: dict) -> EliasFano:
        made = EliasFano.__new__(EliasFano)
        vars(made).update(values)
        return made

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = trie = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    shard, trie = row["shard"], None
                if row["kind"] == 0:
                    pairs, pair_weights, triples, triple_weights = pickle.loads(row["data"])
                    trie = Trie(level(pairs), pair_weights, level(triples), triple_weights)
                    continue
                before, last, third, owner = unpacked(row["data"], 4, row["n"])
                texts, owner = np.frombuffer(row["texts"], np.int64), owner.astype(np.int64)
                weights = trie.weigh(*(_hashes(table, a) for a in (before, last, third))) if trie else np.zeros(len(owner))
                copies = np.bincount(owner, third == 0, len(texts)).astype(np.int64)
                sums = np.bincount(owner, weights, len(texts))
                some = (copies > 0) | (sums != 0)
                yield pa.RecordBatch.from_pydict({"text": texts[some], "copies": copies[some], "weight": sums[some]})

    return run


@dataclass
class LanguageModel:
    """A trained model: ``words`` has ``word, count, weight`` of all words by hash, ``levels`` one trie per shard."""

    words: DataFrame
    table: WordTable
    levels: DataFrame
    shards: int
    tokens: int
    n_words: int
    #: log10 of the probability of a word that was never seen.
    unknown: float


def by_shard(rows: DataFrame) -> DataFrame:
    return rows.repartition("shard").sortWithinPartitions("shard", "kind")


def train(docs: DataFrame) -> LanguageModel:
    """Learns from the texts of all ``docs``; a null text is empty, other columns are ignored."""
    docs = docs.select("text")
    counts = cut_lineage(docs.mapInArrow(_count_words, "word long, count long").groupBy("word").agg(F.sum("count").alias("count")))
    total = counts.agg(F.sum("count").alias("n"), F.count("*").alias("v"), F.count_if(F.col("count") == 1).alias("once"), F.count_if(F.col("count") == 2).alias("twice")).first()
    tokens = total.n or 0
    shards = tokens // SHARD_TOKENS + 1
    table = word_table(counts.withColumn("weight", F.lit(0.0)), tokens)
    dealt = by_shard(docs.mapInArrow(_deal(table, shards, False), DEALT))
    ngrams = cut_lineage(dealt.mapInArrow(_count_ngrams(table), "before long, last long, third long, count long"))
    pairs, triples = ngrams.where("third = 0").drop("third"), ngrams.where("third <> 0")

    discount = min(max(total.once / max(total.once + 2 * total.twice, 1), 0.1), 0.9)
    kept = F.sum(F.col("count") - DISCOUNT).alias("kept")
    rest = lambda n: F.greatest(1 - F.coalesce("kept", F.lit(0.0)) / F.col(n), F.lit(1e-6))
    words = counts.join(pairs.groupBy(F.col("before").alias("word")).agg(kept), "word", "left")
    words = words.select("word", "count", ((F.col("count") - discount) / max(tokens, 1)).alias("p"), rest("count").alias("rest"))
    words = cut_lineage(words.withColumn("weight", F.log10("p") + F.log10("rest")))
    first = words.select(F.col("word").alias("before"), F.col("count").alias("before_count"), F.col("rest").alias("before_rest"))
    after = triples.groupBy(F.col("third").alias("before"), F.col("before").alias("last")).agg(kept)
    pairs = pairs.join(first, "before").join(words.select(F.col("word").alias("last"), F.col("p").alias("p1")), "last").join(after, ["before", "last"], "left")
    p2 = (F.col("count") - DISCOUNT) / F.col("before_count") + F.col("before_rest") * F.col("p1")
    pairs = cut_lineage(pairs.select("before", "last", "count", "before_rest", "p1", p2.alias("p2"), rest("count").alias("rest")))
    context = pairs.select(F.col("before").alias("third"), F.col("last").alias("before"), F.col("count").alias("context_count"), F.col("rest").alias("context_rest"))
    triples = triples.join(context, ["third", "before"]).join(pairs.select("before", "last", "p2"), ["before", "last"])
    p3 = (F.col("count") - DISCOUNT) / F.col("context_count") + F.col("context_rest") * F.col("p2")
    weights = pairs.select("before", "last", F.lit(0).cast("long").alias("third"), F.log10(F.col("p2") * F.col("rest") / F.col("before_rest") / F.col("p1")).alias("weight"))
    weights = weights.unionByName(triples.select("before", "last", "third", F.log10(p3 / F.col("context_rest") / F.col("p2")).alias("weight")))
    placed = weights.mapInArrow(_place(shards), "shard int, kind int, before long, last long, third long, weight double")
    levels = cut_lineage(by_shard(placed).mapInArrow(_build_shards, DEALT))
    unknown = float(np.log10(discount * total.v / tokens)) if tokens else 0.0
    return LanguageModel(words, word_table(words, tokens), levels, shards, tokens, total.v, unknown)


def _place(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, last = (batch.column(n).to_numpy().view(np.uint64) for n in ("before", "last"))
            shard = (pair_keys(before, last) % np.uint64(shards)).astype(np.int32)
            columns = {n: batch.column(n) for n in ("before", "last", "third", "weight")}
            yield pa.RecordBatch.from_pydict({"shard": shard, "kind": np.zeros(len(shard), np.int32)} | columns)

    return run


def _score(model: LanguageModel):
    table, version = model.table, uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = worker_cache("n-gram words", lambda: KnownWords(table), version)
        row = TaskContext.get().partitionId() << 36
        for batch in text_slices(batches, "text"):
            texts = utf8_values(batch, "text")
            found, sizes = known.of(texts)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            first = np.cumsum(sizes) - sizes
            counts, hashes = known.counts[found], known.words.hashes | HASHED
            per_text = lambda v: np.bincount(owner, v, len(sizes))
            # Words that are not in the table are counted by a join: one row per text and word.
            other = counts < 0
            pairs, times = np.unique(owner[other] << 32 | found[other], return_counts=True)
            ids = row + np.arange(len(sizes))
            # A text's own row has a key that spreads and no count.
            own = {
                "row": ids, "word": hashes[found[first]].view(np.int64) ^ ids, "text": np.array([text_key(t) for t in texts], np.int64), "times": np.zeros(len(sizes), np.int64),
                "doc_id": batch.column("doc_id"), "n_tokens": sizes, "n_known": per_text(~other).astype(np.int64),
                "base": per_text(np.log10(np.maximum(counts, 0) + 1.0)), "score": per_text(known.weights[found]),
            }
            yield pa.RecordBatch.from_pydict(own)
            zeros, n = np.zeros(len(pairs)), len(pairs)
            rest = {
                "row": row + (pairs >> 32), "word": hashes[pairs & 0xFFFFFFFF].view(np.int64), "text": pa.nulls(n, pa.int64()), "times": times,
                "doc_id": pa.nulls(n, batch.schema.field("doc_id").type), "n_tokens": np.zeros(n, np.int64), "n_known": np.zeros(n, np.int64), "base": zeros, "score": zeros,
            }
            yield pa.RecordBatch.from_pydict(rest)
            row += len(sizes)

    return run


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` of every text.

    ``base_score`` is the log10 probability by word counts alone with one added
    to each, ``score`` that of the model.  A null or empty text is its end.
    Repeated rows are scored each; other columns are ignored.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row long, word long, text long, times long, doc_id {key}, n_tokens long, n_known long, base double, score double"
    parts = docs.select("doc_id", "text").mapInArrow(_score(model), schema).join(model.words.select("word", "count", "weight"), "word", "left")
    known, times = F.col("count").isNotNull(), F.col("times")
    own = F.coalesce("weight", F.lit(model.unknown))
    sums = parts.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("text").alias("text"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(known, times).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + times * F.log10(F.coalesce("count", F.lit(0)) + 1)).alias("base"),
        F.sum(F.col("score") + times * own).alias("score"),
    )
    dealt = docs.select("text").mapInArrow(_deal(model.table, model.shards, True), DEALT)
    longer = by_shard(dealt.unionByName(model.levels)).mapInArrow(_weigh(model.table), "text long, copies long, weight double")
    longer = longer.groupBy("text").agg((F.sum("weight") / F.sum("copies")).alias("longer"))
    base = F.col("base") - F.col("n_tokens") * float(np.log10(model.tokens + model.n_words + 1))
    return sums.join(longer, "text").select("doc_id", "n_tokens", "n_known", base.alias("base_score"), (F.col("score") + F.col("longer")).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents; a seventh of them is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train(docs.where(remainder("doc_id", 7) != 2))
    return score_texts(docs, model).select(
        "doc_id", (remainder("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
