"""Caller-written functions over structures, against a plain-Python model."""

from __future__ import annotations

import math

import pytest

from lakeshore.plans.user_functions import similarity_to_first, udf_struct_similarity


def cosine(a: list | None, b: list | None) -> float | None:
    if a is None or b is None:
        return None
    a, b = ([0.0 if x is None else float(x) for x in v] for v in (a, b))
    norm = math.sqrt(sum(x * x for x in a)) * math.sqrt(sum(x * x for x in b))
    return sum(x * y for x, y in zip(a, b)) / norm if norm != 0 else 0.0


def near(found: float | None, wanted: float | None) -> bool:
    return found == wanted or (None not in (found, wanted) and (found == pytest.approx(wanted, abs=1e-12) or math.isnan(found) and math.isnan(wanted)))


def test_similarity_over_structures(spark):
    """Null elements, lists of other lengths, a zero length, empty lists and numbers that are not finite."""
    inf, nan = math.inf, math.nan
    vectors = {1: None, 2: [1.0, None, 2.0, -3.0], 3: [2.0, 5.0, 4.0, -6.0], 4: [1.0], 5: [], 6: [0.0, 0.0], 7: [None, None], 8: [1.0, 1.0, 1.0, 1.0, 9.0], 9: [nan, 1.0], 10: [inf, 1.0], 11: None, 12: [1.0, None, 2.0, -3.0]}
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>").repartition(3)
    found = {r["vec_id"]: r["similarity"] for r in similarity_to_first(frame, "vec_id", "embedding").collect()}
    assert found.keys() == vectors.keys()
    assert all(near(found[i], cosine(v, vectors[2])) for i, v in vectors.items()), found


def test_no_vector_gives_no_similarity(spark):
    frame = spark.createDataFrame([(1, None), (2, None)], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in similarity_to_first(frame, "vec_id", "embedding").orderBy("vec_id").collect()] == [(1, None), (2, None)]
    assert similarity_to_first(frame.limit(0), "vec_id", "embedding").count() == 0


def test_embedding_job(spark, tiny):
    rows = spark.read.parquet(f"{tiny}/embeddings.parquet").select("vec_id", "embedding").collect()
    first = min((r for r in rows if r["embedding"] is not None), key=lambda r: r["vec_id"])["embedding"]
    found = {r["vec_id"]: r["similarity"] for r in udf_struct_similarity(spark, tiny).collect()}
    assert len(found) == len(rows) and all(near(found[r["vec_id"]], cosine(r["embedding"], first)) for r in rows)
