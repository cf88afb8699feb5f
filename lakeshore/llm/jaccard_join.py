"""Exact Jaccard self-join of documents by a count-vector R-tree.

A document is its set of five-word shingles.  Two sets of which one is at least
``LEAST_SHARE`` of their union share many of their first shingles, in any fixed
order; rare shingles come first here, so few texts share them by chance.  A
document that has too few of its first shingles in common with all others is
similar to none.  The others meet in a block for each shingle that they share.
Within a block every set is a point: its shingles hashed into groups and counted.
An R-tree over the points bounds the overlap of a set with a whole node by the sum
of the smaller coordinates.
Documents connected by the bound alone form clusters; the shingles of a document
go to its cluster once, and pairs are compared exactly there.  Equal sets are one
point, and documents already connected are not compared again, so groups of
copies cost little.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from lakeshore.llm.batches import WordHashes, text_slices, utf8_values, worker_cache
from lakeshore.llm.components import connected_components
from lakeshore.session import cut_lineage, read_table

SHINGLE = 5
LEAST_SHARE = (80, 100)
#: A set has one more key for every so many shingles; two similar sets share that many keys, instead of one.
SHARED_SPAN = 10
#: Shingles in one block task; blocks with more are cut into parts.
PART_SHINGLES = 4_000_000
#: Up to this many document ids are sent to all executors; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: Hash buckets for finding frequent shingles, and how often a bucket must fill in one task, in counts and in times the mean.
BUCKET_BITS, FREQUENT_COUNT, FREQUENT_TIMES = 20, 16, 8
#: Hash buckets and levels for how common words are; the levels of a shingle's words add up to less than 2 ** LEVEL_BITS.
WORD_BITS, WORD_LEVELS, LEVEL_BITS = 16, 16, 7
FANOUT = 16


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in a row, and how many each text has.

    Words are runs without ASCII white space, A-Z in lower case.
    """
    words = worker_cache("word hashes", WordHashes)
    found, sizes = words.of([text.lower().split() for text in texts])
    return words.hashes[found], sizes


@dataclass
class Commonness:
    """How often words and shingles occur, by hash bucket; see ``measure_commonness``."""

    word_levels: np.ndarray
    frequent: np.ndarray

    @classmethod
    def unpacked(cls, stored: bytes) -> Commonness:
        bits = np.unpackbits(np.frombuffer(stored, np.uint8), bitorder="little")
        levels = bits[1 << BUCKET_BITS :].reshape(WORD_LEVELS, -1) * np.arange(WORD_LEVELS, dtype=np.uint8)[:, None]
        return cls(levels.max(axis=0).astype(np.int64), bits[: 1 << BUCKET_BITS].astype(bool))


def shingle_hashes(hashes: np.ndarray, sizes: np.ndarray, common: Commonness | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles in a row, and how many each text has (repeats included).

    A text of fewer words than a shingle has one shingle of all of them.  With
    ``common`` the highest bits say how common a shingle is, so that the rarest
    are the smallest.
    """
    padded = np.append(hashes, np.zeros(SHINGLE, np.uint64))
    ends = np.cumsum(sizes)
    left = np.repeat(ends, sizes) - np.arange(len(hashes))  # words from here to the text's end
    rolled = np.zeros(len(hashes), dtype=np.uint64)
    for i in range(SHINGLE):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + np.where(left > i, padded[i : i + len(hashes)], np.uint64(i))
    whole = left >= SHINGLE
    whole[(ends - sizes)[sizes > 0]] = True
    shingles = _mixed(rolled[whole])
    if common is not None:
        before = np.append(0, np.cumsum(common.word_levels[_bucket(hashes, WORD_BITS)]))
        at = np.flatnonzero(whole)
        level = before[at + np.minimum(left[at], SHINGLE)] - before[at]
        level[common.frequent[_bucket(shingles, BUCKET_BITS)]] = (1 << LEVEL_BITS) - 1
        shingles = (shingles >> np.uint64(LEVEL_BITS)) | (level.astype(np.uint64) << np.uint64(64 - LEVEL_BITS))
    return shingles, np.where(sizes > 0, np.maximum(sizes - SHINGLE + 1, 1), 0)


def _bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def shingle_sets(texts: list[bytes], common: Commonness | None = None) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, ascending."""
    hashes, counts = shingle_hashes(*word_hashes(texts), common)
    return [np.unique(part) for part in np.split(hashes, np.cumsum(counts)[:-1])]


def _common_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingles, words = np.zeros(1 << BUCKET_BITS, dtype=np.int64), np.zeros(1 << WORD_BITS, dtype=np.int64)
    for batch in text_slices(batches, "text"):
        hashes, sizes = word_hashes(utf8_values(batch, "text"))
        words += np.bincount(_bucket(hashes, WORD_BITS), minlength=len(words))
        shingles += np.bincount(_bucket(shingle_hashes(hashes, sizes)[0], BUCKET_BITS), minlength=len(shingles))
    frequent = np.flatnonzero(shingles >= max(FREQUENT_COUNT, FREQUENT_TIMES * shingles.mean()))
    # Each level stands for words twice as common as those of the level below; the rarest have none.
    level = np.log2(np.maximum(words, 1) / max(words.sum(), 1)).astype(np.int64) + WORD_LEVELS
    known = np.flatnonzero((words > 0) & (level > 0))
    places = len(shingles) + np.minimum(level[known], WORD_LEVELS - 1) * len(words) + known
    yield pa.RecordBatch.from_pydict({"bucket": pa.array(np.append(frequent, places) + 1, pa.int64())})


def measure_commonness(docs: DataFrame) -> bytes:
    """One bit per hash bucket with a frequent shingle, then one per level and bucket of words.

    It only orders shingles, so it need not be exact; its size is fixed.
    """
    found = docs.select("text").mapInArrow(_common_buckets, "bucket long")
    pages = found.groupBy(F.bitmap_bucket_number("bucket").alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bucket")).alias("bits"))
    bits = np.zeros(((1 << BUCKET_BITS) + (WORD_LEVELS << WORD_BITS)) // 8, dtype=np.uint8)
    for row in pages.collect():  # one row per 32,768 bits
        at = (row.page - 1) * 4096
        bits[at : at + 4096] = np.frombuffer(row.bits, np.uint8)
    return bits.tobytes()


def _describe(stored: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = Commonness.unpacked(stored)
        part, whole = LEAST_SHARE
        seen: set[int] = set()
        for batch in text_slices(batches, "text"):
            sizes, digests, keys, points = [], [], [], []
            for found in shingle_sets(utf8_values(batch, "text"), common):
                digest = int(_mixed(_mixed(found).sum(keepdims=True) + np.uint64(len(found))).view(np.int64)[0])
                sizes.append(len(found))
                digests.append(digest)
                point = group_counts(found)
                points.append(bytes([point.itemsize]) + point.tobytes())
                if digest in seen or not len(found):
                    keys.append([])
                    continue
                seen.add(digest)
                least = -(-part * len(found) // whole)  # what a similar set has in common with this one
                keys.append(found[: len(found) - least + len(found) // SHARED_SPAN + 1].view(np.int64))
            columns = {"n_shingles": pa.array(sizes, pa.int64()), "digest": pa.array(digests, pa.int64()), "keys": pa.array(keys, pa.list_(pa.int64())), "point": pa.array(points, pa.binary())}
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")} | columns)

    return run


def similar(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether two ascending sets are at least ``LEAST_SHARE`` alike."""
    part, whole = LEAST_SHARE
    common = len(np.intersect1d(one, other, assume_unique=True))
    return whole * common >= part * (len(one) + len(other) - common)


def group_counts(found: np.ndarray) -> np.ndarray:
    """A set as a point: how many of its shingles each group has.  Larger sets have more groups, in powers of two."""
    width = 1 << int(np.clip(len(found) // 4, 32, 4096)).bit_length()
    counts = np.bincount((found & np.uint64(width - 1)).astype(np.int64), minlength=width)
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def folded(point: np.ndarray, width: int) -> np.ndarray:
    """The same point with fewer groups."""
    return point.reshape(-1, width).sum(axis=0, dtype=np.int32)


def may_be_similar(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether the overlap that two points allow is enough, with the most groups that both have."""
    part, whole = LEAST_SHARE
    one, other = (folded(p, min(len(one), len(other))) for p in (one, other))
    return (whole + part) * np.minimum(one, other).sum() >= part * (one.sum() + other.sum())


class CountTree:
    """R-tree over points in order of their sets' sizes; a node keeps the largest count of each group."""

    def __init__(self, points: list[np.ndarray]) -> None:
        width = min(map(len, points))
        self.levels = [np.stack([folded(p, width) for p in points])]
        self.sizes = self.levels[0].sum(axis=1)
        while len(self.levels[-1]) > FANOUT:
            below = self.levels[-1]
            self.levels.append(np.maximum.reduceat(below, np.arange(0, len(below), FANOUT)))

    def smaller_neighbours(self, at: int) -> np.ndarray:
        """Earlier points whose sets may be similar to that of point ``at``."""
        part, whole = LEAST_SHARE
        point, size = self.levels[0][at], self.sizes[at]
        first = np.searchsorted(self.sizes, -(-part * size // whole))
        nodes = np.arange(len(self.levels[-1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            span = FANOUT**depth
            nodes = nodes[(nodes * span < at) & ((nodes + 1) * span > first)]
            bound = np.minimum(self.levels[depth][nodes], point).sum(axis=1)
            nodes = nodes[whole * bound >= part * size]
            if depth:
                below = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = below[below < len(self.levels[depth - 1])]
            else:
                bound = bound[whole * bound >= part * size]
                nodes = nodes[(whole + part) * bound >= part * (size + self.sizes[nodes])]
        return nodes


def connect(points: list[np.ndarray], matches: Callable[[int, int], bool]) -> np.ndarray:
    """For points in order of their sets' sizes, the number of each one's connected group.

    ``matches`` decides on the pairs that the tree leaves.
    """
    label = np.arange(len(points))
    if len(points) < 2:
        return label
    tree = CountTree(points)
    for at in range(1, len(points)):
        near = tree.smaller_neighbours(at)
        near = near[label[near] != label[at]]
        while len(near):
            other, near = near[-1], near[:-1]
            if matches(at, other):
                label[label == label[at]] = label[other]
                near = near[label[near] != label[at]]
    return label


def _connect_points(stored: list[bytes]) -> np.ndarray:
    points = [np.frombuffer(p[1:], f"u{p[0]}") for p in stored]
    return connect(points, lambda one, other: may_be_similar(points[one], points[other]))


def _connect_sets(stored: list[bytes]) -> np.ndarray:
    sets = [np.frombuffer(s, np.uint64) for s in stored]
    return connect([group_counts(s) for s in sets], lambda one, other: similar(sets[one], sets[other]))


def _link_blocks(rows: DataFrame, connected: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """Ties every document of a block part to the smallest id it is connected with.

    ``rows`` has ``hub, part, is_hub, doc_id, n_shingles, value``.  Returns ``hub,
    a, b, settled``; the last says whether ``a`` is connected with the block's hub.
    """

    def link(block: pa.Table) -> dict[str, np.ndarray]:
        block = block.take(np.argsort(block.column("n_shingles").to_numpy(), kind="stable"))
        label, ids = connected(block.column("value").to_pylist()), block.column("doc_id").to_numpy()
        roots = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(roots, label, ids)
        settled = np.isin(label, label[block.column("is_hub").to_numpy()])
        return {"hub": block.column("hub").to_numpy(), "a": ids, "b": roots[label], "settled": settled}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            tables = [t for t in (rest, batch and pa.Table.from_batches([batch])) if t is not None]
            if not tables:
                return
            table = pa.concat_tables(tables)
            hub, part = table.column("hub").to_numpy(), table.column("part").to_numpy()
            starts = [0, *(np.flatnonzero((hub[1:] != hub[:-1]) | (part[1:] != part[:-1])) + 1).tolist()]
            if batch is None:
                starts.append(len(table))
            found = [link(table.slice(start, stop - start)) for start, stop in zip(starts, starts[1:])]
            rest = table.slice(starts[-1]) if batch is not None else None
            if found:
                yield pa.RecordBatch.from_pydict({name: np.concatenate([f[name] for f in found]) for name in found[0]})

    dealt = rows.repartition("hub", "part").sortWithinPartitions("hub", "part")
    return cut_lineage(dealt.mapInArrow(run, "hub long, a long, b long, settled boolean"))


def _with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and block part, with the document's shingles."""
    kind = pa.list_(pa.struct([("hub", pa.int64()), ("part", pa.int64()), ("is_hub", pa.bool_())]))
    for batch in text_slices(batches, "text"):
        sets = shingle_sets(utf8_values(batch, "text"))
        sizes, sets = pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())
        places = batch.column("places").cast(kind)
        row = pa.compute.list_parent_indices(places)
        place = places.flatten()
        for start in range(0, len(row), 2000):
            rows = row.slice(start, 2000)
            fields = {name: place.field(i).slice(start, 2000) for i, name in enumerate(("hub", "part", "is_hub"))}
            yield pa.RecordBatch.from_pydict(fields | {"doc_id": batch.column("doc_id").take(rows), "n_shingles": sizes.take(rows), "value": sets.take(rows)})


def _link_by_sets(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``_link_blocks`` by the documents' shingles, which are made again from the texts."""
    placed = places.groupBy("doc_id").agg(F.collect_list(F.struct("hub", "part", "is_hub")).alias("places"))
    placed = cut_lineage(placed)
    placed = F.broadcast(placed) if placed.count() <= BROADCAST_ROWS else placed
    schema = "hub long, part long, is_hub boolean, doc_id long, n_shingles long, value binary"
    return _link_blocks(docs.select("doc_id", "text").join(placed, "doc_id").mapInArrow(_with_shingles, schema), _connect_sets)


def _of_like_size(members: DataFrame) -> DataFrame:
    """The members whose block has another set of similar size; others cannot be similar to any.

    Sizes fall into steps of the largest allowed ratio, so partners are at most one step apart.
    """
    part, whole = LEAST_SHARE
    members = members.withColumn("step", F.floor(F.log("n_shingles") / float(np.log(whole / part)) + 1e-9))
    reach = F.explode(F.array(F.col("step") - 1, F.col("step"), F.col("step") + 1)).alias("step")
    met = members.groupBy("hub", "step").count().select("hub", reach, "count").groupBy("hub", "step").agg(F.sum("count").alias("met"))
    return members.join(met.where("met > 1").select("hub", "step"), ["hub", "step"], "left_semi").drop("step")


def _connect_members(members: DataFrame, link: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links ``a, b`` that connect all similar documents of each block.

    ``members`` has ``hub, doc_id, n_shingles, is_hub``; ``link`` is one of the
    functions that compare documents by ``hub, part``.  Large blocks are cut into parts.
    """
    parts = members.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / PART_SHINGLES).alias("parts"))
    own_part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    # A block's hub goes to all of its parts: what is connected with it is connected across parts.
    members = members.join(parts, "hub").withColumn("own", own_part)
    every = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    places = members.withColumn("part", F.explode(F.when(F.col("is_hub"), every).otherwise(F.array("own"))))
    links = link(places.select("doc_id", "hub", "part", "is_hub"))
    large = members.where("parts > 1")
    if large.isEmpty():
        return links.select("a", "b")
    # What is not connected with the hub still has to meet all other parts.
    settled = links.where("settled").select("hub", F.col("a").alias("doc_id"))
    strays = large.join(settled, ["hub", "doc_id"], "left_anti")
    groups = strays.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / PART_SHINGLES).alias("groups"))
    meeting = strays.join(groups, "hub").withColumn("group", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("groups")))
    meeting = meeting.select("doc_id", "hub", F.explode(every).alias("own"), "group", "parts")
    others = large.join(groups, "hub").withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)))
    both = meeting.unionByName(others.select("doc_id", "hub", "own", "group", "parts"))
    places = both.select("doc_id", "hub", (F.col("group") * F.col("parts") + F.col("own")).alias("part"), F.lit(False).alias("is_hub"))
    return links.select("a", "b").unionByName(link(places.distinct()).select("a", "b"))


def _with_hubs(keys: DataFrame) -> DataFrame:
    """The keys that different sets share, each with the smallest digest of these sets as its ``hub``."""
    same_key = Window.partitionBy("key")
    return keys.select("key", "digest", F.min("digest").over(same_key).alias("hub"), F.max("digest").over(same_key).alias("top")).where("hub < top")


def _of_shared_keys(keys: DataFrame, classes: DataFrame) -> DataFrame:
    """The shared keys of the sets that have enough of them to be similar to another set.

    The more texts there are, the more of them share a key or two by chance, and
    would meet in blocks for nothing.  Of similar sets, the first common shingles are
    keys of both: one, and one more for every ``SHARED_SPAN`` shingles of the smaller.
    """
    part, whole = LEAST_SHARE
    shared = cut_lineage(_with_hubs(keys).select("key", "digest").distinct())
    smallest = F.ceil(F.col("n_shingles") * part / whole)  # size of the smallest set that can be similar
    enough = shared.groupBy("digest").count().join(classes, "digest").where(F.col("count") >= F.floor(smallest / SHARED_SPAN) + 1)
    return shared.join(enough.select("digest"), "digest", "left_semi")


def _similar_sets(docs: DataFrame, described: DataFrame, classes: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all similar documents; of equal sets only the first document takes part."""
    hubs = _with_hubs(_of_shared_keys(described.select(F.explode("keys").alias("key"), "digest"), classes))
    members = hubs.select("hub", "digest").distinct().join(classes, "digest")
    members = cut_lineage(members.select("hub", F.col("first_id").alias("doc_id"), "n_shingles", (F.col("hub") == F.col("digest")).alias("is_hub")))
    points = described.select("doc_id", "n_shingles", F.col("point").alias("value"))
    near = _connect_members(_of_like_size(members), lambda places: _link_blocks(places.join(points, "doc_id"), _connect_points))
    clusters = cut_lineage(connected_components(near).select(F.col("root").alias("hub"), F.col("node").alias("doc_id")))
    clusters = clusters.unionByName(clusters.select("hub", F.col("hub").alias("doc_id")).distinct())
    sizes = classes.select(F.col("first_id").alias("doc_id"), "n_shingles")
    clusters = cut_lineage(clusters.join(sizes, "doc_id").withColumn("is_hub", F.col("hub") == F.col("doc_id")))
    return _connect_members(clusters, lambda places: _link_by_sets(docs, places))


def join_similar(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Documents link when at least 80 of 100 shingles of their union are common;
    the component is the smallest ``doc_id`` reachable by links.  A null text or
    one without words has no shingles and is linked with nothing.  ``doc_id`` is
    a whole number that identifies a document; repeated rows of one document are
    returned as often.  Sets and shingles are told apart by 64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    common = measure_commonness(docs)
    described = cut_lineage(docs.mapInArrow(_describe(common), "doc_id long, n_shingles long, digest long, keys array<long>, point binary"))
    classes = described.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"))
    roots = connected_components(_similar_sets(docs, described, classes))
    classes = classes.select("digest", "first_id").join(roots, F.col("first_id") == F.col("node"), "left")
    classes = classes.select("digest", F.coalesce("root", "first_id").alias("component"))
    found = described.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its component of near copies."""
    return join_similar(read_table(spark, tables_dir, "documents"))
