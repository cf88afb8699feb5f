"""Hard negatives for training embeddings: near misses of another label.

Vectors are placed in a tree of far-apart split points (GNAT): at every level a
row goes to its nearest point, so the borders are hyperplanes.  Each split
point stores the range of its distances to the rows of every leaf.  A search
asks for the scores in a window; with the norms, a window is an annulus around
the query, and the triangle inequality rules out the leaves whose range does
not meet it at some split point.  The rows of all other leaves are compared one by one,
so results are exact whatever the tree is like.

The tree is fitted on at most ``SAMPLE_ROWS`` rows; all rows are placed in it,
in blocks of bounded size, and a large leaf is dealt to many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.session import cut_lineage, read_table

SAMPLE_ROWS = 4096
SPLIT_POINTS = 8
#: A part of the sample with fewer rows is not split again.
LEAST_SPLIT = 128
BLOCK_ROWS, QUERIES_SENT = 4096, 256
#: Rows of a leaf that one task compares with the queries for it.
TASK_ROWS = 16384
POSITIVES, NEGATIVES = 5, 5
#: A negative's score lies between this part of the positive's score and the whole of it.
LEAST_PERCENT = 80

WINDOWS = "array<struct<tag: long, low: double, high: double>>"
_QUERIES = "leaf int, part int, ids binary, labels binary, vectors binary, tags binary, lows binary, highs binary"
_BLOCKS = "leaf int, block_rows long, block_ids binary, block_labels binary, block_vectors binary, nearest array<double>, farthest array<double>, least_norm double, most_norm double"


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distance of every vector to every point."""
    squares = (vectors**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * vectors @ points.T
    return np.sqrt(np.maximum(squares, 0))


class SplitTree:
    """Split points, with the rows nearest to each split again while the sample has enough of them."""

    def __init__(self, sample: np.ndarray) -> None:
        self.points, self.leaves = np.zeros((0, sample.shape[1])), 0
        self.root = self._split(sample)

    def _split(self, sample: np.ndarray):
        chosen = [0] if len(sample) >= LEAST_SPLIT else []
        near = distances(sample, sample[chosen]).min(axis=1, initial=np.inf)
        while chosen and len(chosen) < SPLIT_POINTS and near.max() > 0:
            chosen.append(int(near.argmax()))
            near = np.minimum(near, distances(sample, sample[chosen[-1:]])[:, 0])
        if len(chosen) < 2:
            self.leaves += 1
            return self.leaves - 1
        start = len(self.points)
        self.points = np.concatenate((self.points, sample[chosen]))
        nearest = distances(sample, sample[chosen]).argmin(axis=1)
        return start, [self._split(sample[nearest == k]) for k in range(len(chosen))]

    def place(self, far: np.ndarray) -> np.ndarray:
        """The leaf of each row, by its distances to all split points."""
        leaf, open_parts = np.zeros(len(far), np.int32), [(self.root, np.arange(len(far)))]
        while open_parts:
            node, rows = open_parts.pop()
            if isinstance(node, int):
                leaf[rows] = node
            else:
                start, below = node
                nearest = far[rows, start : start + len(below)].argmin(axis=1)
                open_parts += [(part, rows[nearest == k]) for k, part in enumerate(below)]
        return leaf


class LeafRanges:
    """Per leaf: the ranges of distances to all split points and of squared norms, and its number of rows."""

    def __init__(self, tree: SplitTree, blocks: DataFrame) -> None:
        shape = (tree.leaves, len(tree.points))
        self.rows = np.zeros(shape[0], np.int64)
        self.nearest, self.farthest = np.full(shape, np.inf), np.full(shape, -np.inf)
        self.least_norm, self.most_norm = np.full(shape[0], np.inf), np.full(shape[0], -np.inf)
        norms = blocks.groupBy("leaf").agg(F.sum("block_rows").alias("n"), F.min("least_norm").alias("low"), F.max("most_norm").alias("high"))
        for r in norms.collect():
            self.rows[r["leaf"]], self.least_norm[r["leaf"]], self.most_norm[r["leaf"]] = r["n"], r["low"], r["high"]
        ranges = blocks.select("leaf", F.posexplode(F.arrays_zip("nearest", "farthest")).alias("point", "of"))
        for r in ranges.groupBy("leaf", "point").agg(F.min("of.nearest").alias("low"), F.max("of.farthest").alias("high")).collect():
            self.nearest[r["leaf"], r["point"]], self.farthest[r["leaf"], r["point"]] = r["low"], r["high"]

    def parts(self) -> np.ndarray:
        """How many tasks share the rows of each leaf."""
        return np.maximum(-(-self.rows // TASK_ROWS), 1)

    def met(self, vectors: np.ndarray, far: np.ndarray, lows: np.ndarray, highs: np.ndarray, leaf: int) -> np.ndarray:
        """Which queries have a window that scores in the leaf can fall into."""
        if not self.rows[leaf]:
            return np.zeros(len(vectors), bool)
        least = np.maximum(self.nearest[leaf] - far, far - self.farthest[leaf]).max(axis=1, initial=0)
        most = (far + self.farthest[leaf]).min(axis=1, initial=np.inf)
        own = (vectors**2).sum(axis=1)
        spare = 1e-6 * (own + self.most_norm[leaf]) + 1  # more than rounding can take away
        top = (own + self.most_norm[leaf] - least**2) / 2 + spare
        bottom = (own + self.least_norm[leaf] - most**2) / 2 - spare
        return ((top[:, None] >= lows) & (bottom[:, None] <= highs)).any(axis=1)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of one matrix; shorter ones end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return rows


def _bytes(values: np.ndarray, kind: str) -> bytes:
    return np.ascontiguousarray(values, kind).tobytes()


def whole_scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of vectors of whole numbers."""
    if queries.size and rows.size and queries.shape[1] * np.abs(queries).max() * np.abs(rows).max() >= 2**53:
        raise OverflowError("vector components are too large for exact scores")
    return queries @ rows.T


def _in_blocks(rows: DataFrame, tree: SplitTree, width: int) -> DataFrame:
    """All rows by leaf, in blocks of at most ``BLOCK_ROWS`` that carry their ranges."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.place(distances(_matrix(batch.column("vector"), width), tree.points))
            yield pa.RecordBatch.from_arrays([pa.array(leaf), *batch.columns], names=["leaf", *batch.schema.names])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = batch.column("leaf").to_numpy()
            borders = {0, len(leaves), *(np.flatnonzero(np.diff(leaves)) + 1).tolist(), *range(0, len(leaves), BLOCK_ROWS)}
            for start, stop in zip(sorted(borders), sorted(borders)[1:]):
                part = batch.slice(start, stop - start)
                vectors = _matrix(part.column("vector"), width)
                far, norms = distances(vectors, tree.points), (vectors**2).sum(axis=1)
                ids, labels = part.column("vec_id").to_numpy(), part.column("label").to_numpy()
                block = [leaves[start], stop - start, _bytes(ids, "<i8"), _bytes(labels, "<i8"), _bytes(vectors, "<f8")]
                block += [far.min(axis=0), far.max(axis=0), norms.min(), norms.max()]
                yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(block, kinds)], names=names)

    double = pa.list_(pa.float64())
    kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), double, double, pa.float64(), pa.float64()]
    names = [column.split()[0] for column in _BLOCKS.split(", ")]
    placed = rows.select("vec_id", "label", "vector").mapInArrow(place, "leaf int, vec_id long, label long, vector array<double>")
    return placed.repartitionByRange("leaf", "vec_id").sortWithinPartitions("leaf", "vec_id").mapInArrow(pack, _BLOCKS)


def _search(queries: DataFrame, blocks: DataFrame, tree: SplitTree, ranges: LeafRanges, width: int, same_label: bool, most: int) -> DataFrame:
    """The best ``most`` rows in each window of each query: ``anchor_id, tag, found_id, score``.

    ``queries`` has ``vec_id, label, vector, windows``; rows of the same label or of all others are found.
    """
    parts = ranges.parts()

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, QUERIES_SENT):
                batch = whole.slice(start, QUERIES_SENT)
                vectors = _matrix(batch.column("vector"), width)
                windows = batch.column("windows").to_pylist()
                count = max(map(len, windows))
                tags, lows, highs = np.zeros((len(windows), count), np.int64), np.full((len(windows), count), np.inf), np.full((len(windows), count), -np.inf)
                for i, own in enumerate(windows):
                    for k, window in enumerate(own):
                        tags[i, k], lows[i, k], highs[i, k] = window["tag"], window["low"], window["high"]
                ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
                far = distances(vectors, tree.points)
                for leaf in range(tree.leaves):
                    met = ranges.met(vectors, far, lows, highs, leaf)
                    if met.any():
                        sent = [_bytes(ids[met], "<i8"), _bytes(labels[met], "<i8"), _bytes(vectors[met], "<f8"), _bytes(tags[met], "<i8"), _bytes(lows[met], "<f8"), _bytes(highs[met], "<f8")]
                        for part in range(parts[leaf]):
                            columns = [pa.array([leaf], pa.int32()), pa.array([part], pa.int32()), *(pa.array([value], pa.binary()) for value in sent)]
                            yield pa.RecordBatch.from_arrays(columns, names=[column.split()[0] for column in _QUERIES.split(", ")])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                ids, rows = np.frombuffer(r["ids"], "<i8"), np.frombuffer(r["block_ids"], "<i8")
                labels, others = np.frombuffer(r["labels"], "<i8"), np.frombuffer(r["block_labels"], "<i8")
                shape = (len(ids), -1)
                tags, lows, highs = (np.frombuffer(r[name], kind).reshape(shape) for name, kind in (("tags", "<i8"), ("lows", "<f8"), ("highs", "<f8")))
                scores = whole_scores(np.frombuffer(r["vectors"], "<f8").reshape(shape), np.frombuffer(r["block_vectors"], "<f8").reshape(len(rows), -1))
                wanted = ((labels[:, None] == others) == same_label) & (ids[:, None] != rows)
                for k in range(tags.shape[1]):
                    inside = np.where(wanted & (scores >= lows[:, k, None]) & (scores <= highs[:, k, None]), scores, -np.inf)
                    least = np.partition(inside, -most, axis=1)[:, -most, None] if len(rows) > most else -np.inf
                    query, row = np.nonzero((inside >= least) & (inside > -np.inf))
                    order = np.lexsort((rows[row], -inside[query, row], query))
                    query, row = query[order], row[order]
                    first = np.searchsorted(query, query)  # of equal scores, more than enough may have come along
                    query, row = query[np.arange(len(query)) - first < most], row[np.arange(len(query)) - first < most]
                    yield pa.RecordBatch.from_pydict({"anchor_id": ids[query], "tag": tags[query, k], "found_id": rows[row], "score": inside[query, row].astype(np.int64)})

    part = F.pmod(F.xxhash64("block_ids"), F.element_at(F.array(*[F.lit(int(n)) for n in parts]), F.col("leaf") + 1)).cast("int")
    tasks = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = blocks.select("leaf", part.alias("part"), "block_ids", "block_labels", "block_vectors").repartition(tasks, "leaf", "part")
    pairs = queries.mapInArrow(route, _QUERIES).repartition(tasks, "leaf", "part").join(dealt, ["leaf", "part"]).drop("leaf", "part")
    found = pairs.mapInArrow(compare, "anchor_id long, tag long, found_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "tag").orderBy(F.desc("score"), "found_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Per anchor and positive, the best rows of other labels that score no more than the positive does.

    ``vectors`` has ``vec_id, label, vector`` with whole numbers as components;
    ``anchors`` has the ``vec_id`` of the rows to search for.  An anchor's
    positives are the ``positives`` rows of its label with the highest inner
    product.  Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``; of equal scores the smaller id comes
    first.  Rows with a null take no part, of several rows with one id the
    least counts, and shorter vectors end in zeros.
    """
    whole = vectors.where("vec_id is not null and label is not null and vector is not null and forall(vector, x -> x is not null)")
    rows = whole.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector"))).alias("row"))
    rows = cut_lineage(rows.select("vec_id", "row.*"))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    known = _matrix(sample.column("vector").combine_chunks(), width) if sample.num_rows else np.zeros((0, width))
    known_ids, known_labels = sample.column("vec_id").to_numpy(), sample.column("label").to_numpy()
    tree = SplitTree(known)
    blocks = cut_lineage(_in_blocks(rows, tree, width))
    ranges = LeafRanges(tree, blocks)

    def from_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Gives every query a window that begins at the score of its last positive within the sample."""
        for batch in batches:
            scores = whole_scores(_matrix(batch.column("vector"), width), known)
            same = (batch.column("label").to_numpy()[:, None] == known_labels) & (batch.column("vec_id").to_numpy()[:, None] != known_ids)
            scores = np.where(same, scores, -np.inf)
            least = np.partition(scores, -positives, axis=1)[:, -positives] if len(known) >= positives else np.full(len(scores), -np.inf)
            windows = pa.array([[{"tag": 0, "low": low, "high": np.inf}] for low in least.tolist()], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, windows], names=[*batch.schema.names, "windows"])

    kind = pa.list_(pa.struct([("tag", pa.int64()), ("low", pa.float64()), ("high", pa.float64())]))
    chosen = cut_lineage(rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi"))
    queries = chosen.mapInArrow(from_sample, f"vec_id long, label long, vector array<double>, windows {WINDOWS}")
    positive = cut_lineage(_search(queries, blocks, tree, ranges, width, True, positives).select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")))

    # Scores are whole numbers, so the window begins at the least whole number that is enough.
    low = -F.floor(-least_percent * F.col("positive_score").cast("decimal(20, 0)") / 100)
    window = F.struct(F.col("positive_id").alias("tag"), low.cast("double").alias("low"), F.col("positive_score").cast("double").alias("high"))
    windows = positive.where(low <= F.col("positive_score")).groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("windows"))
    negative = _search(chosen.join(windows, "vec_id"), blocks, tree, ranges, width, False, negatives)
    named = negative.select("anchor_id", F.col("tag").alias("positive_id"), "rank", F.col("found_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return named.join(positive, ["anchor_id", "positive_id"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for one embedding in a hundred, in steps of 1/256.

    Where ``vec_id`` is divisible by 7 the label counts as the next of ten, a
    known share of wrong labels that training on the result has to bear.
    """
    rows = read_table(spark, tables_dir, "embeddings")
    finite = rows.where("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    vectors = finite.select("vec_id", label.alias("label"), steps.alias("vector"))
    return mine_hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))
