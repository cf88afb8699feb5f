"""Collocations, shared lines and hard negatives against brute force, on rows built here."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from lakeshore.llm import collocations, hard_negatives, line_dedup

LOWER = {i: i + 32 for i in range(65, 91)}


def expected_collocations(rows: list[tuple], least: int) -> dict[tuple, tuple]:
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = {}
    for lang, own in counts.items():
        frequent = {p: n for p, n in own.items() if len(p) > 1 and n >= least}
        for p, n in frequent.items():
            if any(len(q) == 3 and len(p) == 2 and p in (q[:2], q[1:]) and 100 * m >= 50 * n for q, m in frequent.items()):
                continue
            score, k = min((1000000 * n * n // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            found[lang, " ".join(p)] = (n, own[p[:k]], own[p[k:]], totals[lang], score)
    return found


@pytest.mark.parametrize("shard_words", [1_000_000, 40])
def test_collocations_equal_plain_counts(spark, monkeypatch, shard_words):
    """Made-up texts with pieces, tabs, odd white space, nulls, repeats and one very long row."""
    monkeypatch.setattr(collocations, "SHARD_WORDS", shard_words)
    rng = random.Random(4)
    words = ["New", "york", "CITY", "the", "of", "é x", "a\x1cb", "ÉTÉ"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", "\x0b"]) for _ in range(n))
    rows = [(rng.choice(["aa", "bb", None]), text(rng.randint(0, 60))) for _ in range(150)]
    rows += [("aa", None), (None, ""), ("cc", " \t"), ("aa", rows[0][1]), ("aa", rows[0][1]), ("dd", "New York! " * 300_000)]
    frame = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, phrase int").repartition(5)
    found = {(r["lang"], r["phrase"]): (r["a"], r["l"], r["r"], r["n"], r["score"]) for r in collocations.mine_collocations(frame, least=4).collect()}
    assert found == expected_collocations(rows, 4)
    assert collocations.mine_collocations(frame.limit(0)).count() == 0


def test_phrase_hashes_are_counted_and_sent_in_few_bytes():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 1 << 32, 400_000, dtype=np.uint32)
    hashes[:9] = hashes[9]
    hashes[20:28] = hashes[28]
    sent = collocations.hash_groups(hashes, 10)
    assert sum(map(len, sent.column("data").to_pylist())) < 3 * len(hashes)
    halves = [collocations.hash_groups(part, 10).to_pylist() for part in (hashes[:5], hashes[5:])]
    rows = pa.RecordBatch.from_pylist(sorted(halves[0] + halves[1], key=lambda row: row["part"]), sent.schema)
    assert [h for batch in collocations.frequent_hashes([rows], 10) for h in batch.column("hash").to_pylist()] == [int(hashes[9])]


def test_counted_phrases_are_added_up_by_language_and_text(monkeypatch):
    monkeypatch.setattr(collocations, "PHRASES_HELD", 2)
    texts, parts = pa.array([b"a b", b"", b"c", b"a b"], pa.binary()), np.array([3, 0, 3, 3], np.int32)
    sent = collocations.phrase_groups(["xx", "yy"], texts, parts, np.array([0, 1, 0, 1]), np.array([4, 1, 2, 9]))
    rows = pa.RecordBatch.from_pylist(sorted(sent.to_pylist() * 3, key=lambda row: row["part"]), sent.schema)
    found = [tuple(row.values()) for batch in collocations.summed_phrases([rows], 10) for row in batch.to_pylist()]
    assert sorted(found) == [("xx", b"a b", 12), ("yy", b"", 3), ("yy", b"a b", 27)]


def test_registered_collocations_are_ranked_by_language(spark, workdir):
    rows = [("bb", "one two. " * 12 + "three four. " * 12 + "two one. " * 10), ("aa", "x y " * 5)]
    spark.createDataFrame(rows, "lang string, text string").write.parquet(f"{workdir}/documents.parquet")
    found = [tuple(r) for r in collocations.top_collocations(spark, workdir).orderBy("lang", "rank").collect()]
    assert found == [("bb", 1, "three four", 12, 12, 12, 68, 1000000), ("bb", 2, "one two", 12, 22, 22, 68, 297520), ("bb", 3, "two one", 10, 22, 22, 68, 206611)]


def test_shared_lines_stay_in_the_last_document_only(spark, workdir):
    """Made-up notices: shared by many, too short, in too few documents, repeated within one, and in a very long text."""
    notice, other, short = "All rights reserved by the made-up press of nowhere", "É" * 40, "x" * 39
    texts = [None, "", "\n", f"a\n {notice}\t\nb", notice.upper(), f"{notice}\n{notice}", f"{other}\n{short}", f"{notice}\n{other}\n{short}"]
    texts += [f"{short}\n{other}\n{i}" for i in range(3)] + ["\n".join(f"line {i}" if i % 3 else notice for i in range(100_000)), f"{notice}\nend\n{notice}"]
    rows = [(i * 2, text, 1) for i, text in enumerate(texts)]
    rows += [rows[3], (None, f"{notice}\nno id", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, bits int").write.parquet(f"{workdir}/documents.parquet")
    holders = collections.defaultdict(set)
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    for doc_id, text, _ in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40 and doc_id is not None:
                holders[key(line)].add(doc_id)
    wanted = []
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if doc_id is None or len(holders[key(line)]) < 5 or max(holders[key(line)]) == doc_id]
        wanted.append((doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    found = [tuple(r) for r in line_dedup.deduplicated_lines(spark, workdir).collect()]
    assert sorted(found, key=str) == sorted(wanted, key=str)
    assert sum(r[2] for r in wanted) > 33_000
    assert line_dedup.drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize(("split", "part"), [(128, 16384), (12, 20)])
def test_hard_negatives_equal_all_pairs(spark, workdir, monkeypatch, split, part):
    """Made-up embeddings with copies, ties, nulls, infinite parts and one large group of equal vectors."""
    monkeypatch.setattr(hard_negatives, "LEAST_SPLIT", split)
    monkeypatch.setattr(hard_negatives, "TASK_ROWS", part)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", part)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 8))
    vectors = [(centres[i % 6] + rng.normal(size=8) * 0.3).round(1).tolist() for i in range(400)] + [[0.5] * 8] * 200
    rows = [(i * 5, vector, int(rng.integers(0, 4))) for i, vector in enumerate(vectors)]
    odd = [(3001, None, 1), (3002, vectors[0], None), (3003, [1.0, None], 1), (3100, [float("nan")] * 8, 1), (3200, [float("inf")] * 8, 1), (3300, [], 2), (3400, [2.0], 2)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").write.parquet(f"{workdir}/embeddings.parquet")
    whole = [*rows, *odd[-2:]]
    ids = np.array([r[0] for r in whole])
    labels = np.array([(r[2] + 1) % 10 if r[0] % 7 == 0 else r[2] for r in whole])
    parts = np.array([[*np.floor(256 * np.float32(r[1]).astype(float)), *[0.0] * (8 - len(r[1]))] for r in whole]).astype(int)
    wanted = set()
    for i in np.flatnonzero(ids % 100 == 0):
        scores = parts @ parts[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i]
        for p in [j for j in order if labels[j] == labels[i]][:5]:
            near = [j for j in order if labels[j] != labels[i] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]][:5]
            wanted |= {(int(ids[i]), int(ids[p]), k + 1, int(ids[j]), int(scores[p]), int(scores[j])) for k, j in enumerate(near)}
    found = [tuple(r) for r in hard_negatives.embedding_hard_negatives(spark, workdir).collect()]
    assert len(found) == len(wanted) and set(found) == wanted
    empty = spark.createDataFrame([], "vec_id long, label int, vector array<double>")
    assert hard_negatives.mine_hard_negatives(empty, empty).count() == 0
