"""Frequent phrases whose words belong together, mined shard by shard.

The partitioning method for frequent patterns: whatever reaches a least count
in the whole collection also reaches its proportional part of that count in
some shard.  A shard holds a few million words, far less than a tenth of a
large collection, so the lowered count of 10 is one: shards leave nothing out.

* Every shard counts all its words and pairs, and in a further pass per length
  the longer phrases whose parts are frequent.  These counts are added up
  under a 64-bit hash, and what is frequent is marked in a bitmap of fixed size.
* In the last pass every shard counts the candidates, which are the marked
  phrases, by their text, and sends them compressed by part of the hashes.  Their sums are exact.  A bitmap that fills up on a
  very large collection leaves out less, which costs time but no phrase.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.batches import WordNumbers, packed, text_slices, unpacked, utf8_values
from lakeshore.session import cut_lineage, read_table

LEAST_COUNT, LONGEST = 10, 3
PHRASES_PER_LANGUAGE = 2000
#: A phrase goes when a longer one takes up at least this part of its occurrences.
LONGER_PERCENT = 50
UNKNOWN_LANGUAGE = "und"

SHARD_WORDS = 1_000_000
BITMAP_BITS = 1 << 27
#: Hashes with the same leading bits are added up together; this many bits are left within such a group.
GROUP_BITS = 24
#: Counted phrases that are held before equal ones are added up.
PHRASES_HELD = 1_000_000
#: Ends a piece; this byte is in no UTF-8 text.
BREAK = b"\xff"
_PIECE_ENDS = b".,;:!?\n\x0b\f\r"
_LETTERS = bytes.maketrans(_PIECE_ENDS, BREAK * len(_PIECE_ENDS))


def words_of(text: bytes) -> list[bytes]:
    """The lower-case words (A to Z only) of a text, with ``BREAK`` after every piece."""
    return (text.lower().translate(_LETTERS) + BREAK).replace(BREAK, b" \xff ").split()


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(31))


class Shard:
    """The words of some texts as numbers, by language; number 0 ends a piece."""

    def __init__(self) -> None:
        self.numbers = WordNumbers()
        self.numbers[BREAK]
        self.runs: dict[str, list[np.ndarray]] = defaultdict(list)
        self.size = 0

    def add(self, languages: list[str], texts: list[bytes]) -> None:
        by_language = defaultdict(list)
        for language, text in zip(languages, texts):
            by_language[language].append(words_of(text))
        for language, lists in by_language.items():
            ids, _ = self.numbers.of(lists)
            self.runs[language].append(ids)
            self.size += len(ids)

    def phrases(self, longest: int, marked: np.ndarray, known: int) -> Iterator[tuple[str, np.ndarray, int, np.ndarray, np.ndarray]]:
        """Yields language, its words, and per length: the phrases' hashes and the places where one starts.

        The places are those where all phrases inside are marked, as far as they have ``known`` words or fewer.
        """
        hashes = np.frombuffer(b"".join(blake2b(word, digest_size=8).digest() for word in self.numbers), np.uint64)
        for language, runs in self.runs.items():
            ids = np.concatenate(runs)
            salt = np.frombuffer(blake2b(language.encode(), digest_size=8).digest(), np.uint64)
            own = _mixed(hashes ^ salt)
            found, kept = own[ids], ids > 0
            for length in range(1, longest + 1):
                if length > 1:
                    found = _mixed(found[:-1] + own[ids[length - 1 :]])
                    kept = kept[:-1] & kept[1:]
                if length <= known:
                    slot = found & np.uint64(BITMAP_BITS - 1)
                    kept = kept & (marked[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                yield language, ids, length, found, np.flatnonzero(kept)


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    """Gathers ``lang, text`` rows into shards of about ``SHARD_WORDS`` words."""
    shard = Shard()
    for batch in text_slices(batches, "text"):
        shard.add(batch.column("lang").to_pylist(), utf8_values(batch, "text"))
        if shard.size >= SHARD_WORDS:
            yield shard
            shard = Shard()
    if shard.size:
        yield shard


def parts_of(hashes: np.ndarray) -> np.ndarray:
    """The leading bits of 32-bit hashes."""
    return (hashes >> np.uint32(GROUP_BITS)).astype(np.int32)


def hash_groups(hashes: np.ndarray, least: int) -> pa.RecordBatch:
    """How often each 32-bit hash occurs, counted up to ``least``: ``part, n, data`` with a row for each group of hashes."""
    values, counts = np.unique(hashes, return_counts=True)
    parts = parts_of(values)
    cuts = np.append(np.flatnonzero(np.diff(parts, prepend=-1)), len(values))
    inside, counts = (values & np.uint32((1 << GROUP_BITS) - 1)).astype(np.int64), np.minimum(counts, least)
    spans = list(zip(cuts, cuts[1:]))
    data = [packed([np.diff(inside[start:stop], prepend=0), counts[start:stop]]) for start, stop in spans]
    return pa.RecordBatch.from_arrays([pa.array(parts[cuts[:-1]]), pa.array(np.diff(cuts).astype(np.int32)), pa.array(data, pa.binary())], names=["part", "n", "data"])


def frequent_hashes(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The hashes that occur ``least`` times, from rows of ``hash_groups`` in order of their part."""

    def frequent() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"hash": np.flatnonzero(counts >= least) + (part << GROUP_BITS)})

    part, counts = None, np.zeros(0, np.int64)
    for batch in batches:
        for row in range(batch.num_rows):
            number, n, data = (batch.column(name)[row].as_py() for name in ("part", "n", "data"))
            if number != part:
                if part is not None:
                    yield frequent()
                part, counts = number, np.zeros(1 << GROUP_BITS, np.uint32)
            gaps, times = unpacked(data, 2, n)
            at = np.cumsum(gaps.astype(np.int64))
            counts[at] = np.minimum(counts[at] + times, least)
    if part is not None:
        yield frequent()


def _mark(texts: DataFrame, least: int, marked: np.ndarray, known: int, longest: int) -> np.ndarray:
    """The bitmap with the phrases of ``known`` + 1 to ``longest`` words that occur ``least`` times added.

    Phrases that share a hash count together, which marks too many but leaves none out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):
            phrases = shard.phrases(longest, marked, known)
            yield hash_groups(np.concatenate([found[places].astype(np.uint32) for _, _, length, found, places in phrases if length > known]), least)

    counted = texts.mapInArrow(run, "part int, n int, data binary").repartition("part").sortWithinPartitions("part")
    frequent = counted.mapInArrow(lambda batches: frequent_hashes(batches, least), "hash long")
    slot = F.col("hash").bitwiseAND(F.lit(BITMAP_BITS - 1)) + 1
    pages = frequent.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    more = marked.copy()
    for page in pages.toLocalIterator():  # no more than the bitmap's fixed size
        bits = np.frombuffer(page["bits"], np.uint8)
        start = (page["page"] - 1) * len(bits)
        more[start : start + len(bits)] |= bits
    return more


def phrase_groups(languages: list[str], phrases: pa.BinaryArray, parts: np.ndarray, language: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Counted phrases as ``part, n, languages, texts, data``, a compressed row for each part."""
    order = np.argsort(parts, kind="stable")
    parts, language, counts = parts[order], language[order], counts[order]
    phrases = phrases.take(pa.array(order))
    cuts = np.append(np.flatnonzero(np.diff(parts, prepend=-1)), len(parts))
    ends = np.append(0, np.cumsum(pc.binary_length(phrases).to_numpy(), dtype=np.int64))
    text = phrases.buffers()[2] or pa.py_buffer(b"")
    rows = {"part": parts[cuts[:-1]], "n": np.diff(cuts).astype(np.int32), "languages": [languages] * (len(cuts) - 1), "texts": [], "data": []}
    for start, stop in zip(cuts, cuts[1:]):
        rows["texts"].append(pa.compress(text[int(ends[start]) : int(ends[stop])], codec="zstd", asbytes=True))
        rows["data"].append(packed([np.diff(ends[start : stop + 1]), counts[start:stop], language[start:stop]]))
    return pa.RecordBatch.from_pydict(rows, schema=pa.schema({"part": pa.int32(), "n": pa.int32(), "languages": pa.list_(pa.string()), "texts": pa.binary(), "data": pa.binary()}))


def summed_phrases(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """``lang, phrase, n`` of the phrases that occur ``least`` times, from rows of ``phrase_groups`` in order of their part."""

    def added(tables: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(tables).group_by(["lang", "phrase"]).aggregate([("n", "sum")]).rename_columns({"n_sum": "n"}).select(["lang", "phrase", "n"])

    def frequent(tables: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        total = added(tables)
        yield from total.filter(pc.or_(pc.greater_equal(total["n"], least), pc.equal(total["phrase"], b""))).to_batches()

    part, tables, fresh = None, [], 0
    for batch in batches:
        for at in range(batch.num_rows):
            row = {name: batch.column(name)[at].as_py() for name in batch.schema.names}
            if row["part"] != part:
                if tables:
                    yield from frequent(tables)
                part, tables, fresh = row["part"], [], 0
            sizes, counts, language = unpacked(row["data"], 3, row["n"]).astype(np.int64)
            offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
            text = pa.decompress(row["texts"], int(offsets[-1]), codec="zstd")
            phrases = pa.Array.from_buffers(pa.binary(), row["n"], [None, pa.py_buffer(offsets), text])
            tables.append(pa.table({"lang": pa.array(row["languages"], pa.string()).take(pa.array(language)), "phrase": phrases, "n": counts}))
            fresh += row["n"]
            if fresh > PHRASES_HELD:
                tables, fresh = [added(tables)], 0
    if tables:
        yield from frequent(tables)


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """Exact counts ``lang, phrase, n`` of all phrases of 1 to ``longest`` words that occur ``least`` times.

    The empty phrase stands for all words of a language, whatever their number.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    marked = _mark(texts, least, np.zeros(BITMAP_BITS // 8, np.uint8), 0, min(longest, 2))
    for length in range(3, longest + 1):
        marked = _mark(texts, least, marked, length - 1, length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):
            words, languages = pa.array(list(shard.numbers), pa.binary()), list(shard.runs)
            found = [(pa.array([b""] * len(languages), pa.binary()), np.zeros(len(languages), np.int32), np.arange(len(languages)), np.array([sum(int((ids > 0).sum()) for ids in runs) for runs in shard.runs.values()]))]
            for language, ids, length, hashes, places in shard.phrases(longest, marked, longest):
                if length == 1:
                    phrase = np.zeros(len(ids), np.int64)
                # A phrase is numbered by the one without its last word and that word.
                keys = phrase[places] * len(words) + ids[places + length - 1]
                _, first, same, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
                phrase[places] = same
                first = places[first]
                joined = pc.binary_join_element_wise(*[words.take(pa.array(ids[first + k])) for k in range(length)], b" ")
                found.append((joined, parts_of(hashes[first].astype(np.uint32)), np.full(len(first), languages.index(language)), counts))
            phrases, parts, owner, counts = zip(*found)
            yield phrase_groups(languages, pa.concat_arrays(phrases), np.concatenate(parts), np.concatenate(owner), np.concatenate(counts))

    sent = texts.mapInArrow(run, "part int, n int, languages array<string>, texts binary, data binary").repartition("part").sortWithinPartitions("part")
    return sent.mapInArrow(lambda batches: summed_phrases(batches, least), "lang string, phrase binary, n long").withColumn("phrase", F.col("phrase").cast("string"))


def _part(start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def mine_collocations(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, longer_percent: int = LONGER_PERCENT) -> DataFrame:
    """Phrases of 2 to ``longest`` words: ``lang, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of the cut with the
    lowest score, ``n`` all words of the language; the score is the whole part
    of ``1000000 * a * a / (l * r)``.  A phrase goes when a longer one holds it
    in ``longer_percent`` of its occurrences.  Null texts have no words, a null
    language is ``und``, and repeated rows count each.
    """
    counted = cut_lineage(frequent_phrases(docs, least, longest))
    phrases = counted.where("phrase like '% %'").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    cut = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, F.size("words")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cut = cut.join(counted.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    # Counts below 10^13 keep every product within 38 digits.
    exact = {c: f"cast({c} as decimal(13, 0))" for c in "alr"}
    score = F.expr(f"(cast(1000000 as decimal(7, 0)) * {exact['a']} * {exact['a']}) div ({exact['l']} * {exact['r']})")
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("lowest"))

    inner = phrases.where(F.size("words") > 2).select("lang", F.col("a").alias("longer"), "words", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size"))
    inner = inner.select("lang", "longer", "words", "size", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("at"))
    inner = inner.groupBy("lang", _part(F.col("at"), F.col("size")).alias("phrase")).agg(F.max("longer").alias("longer"))
    alone = scored.join(inner, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < longer_percent * F.col("a"), F.lit(True)))
    totals = counted.where("phrase = ''").select("lang", "n")
    return alone.join(totals, "lang").select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")


def top_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's ``PHRASES_PER_LANGUAGE`` strongest phrases, ranked by score, count and text."""
    found = mine_collocations(read_table(spark, tables_dir, "documents"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = found.withColumn("rank", rank.cast("long")).where(F.col("rank") <= PHRASES_PER_LANGUAGE)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
