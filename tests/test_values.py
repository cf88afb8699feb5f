"""Values of single jobs against plain-Python models."""

from __future__ import annotations

import math

from lakeshore.plans import claims, spend, user_functions

MASK = 0xFFFFFFFF


def text_key(text: str | None, seed: int = 42) -> int:
    """32-bit Murmur3 of a text's UTF-8 bytes, whose last one to three bytes are mixed in one by one."""
    if text is None:
        return seed
    data = text.encode()
    whole = len(data) // 4 * 4
    blocks = [int.from_bytes(data[i : i + 4], "little") for i in range(0, whole, 4)]
    blocks += [(b - 256 if b > 127 else b) & MASK for b in data[whole:]]
    turn = lambda x, n: (x << n | x >> (32 - n)) & MASK
    h = seed
    for k in blocks:
        h = (turn(h ^ (turn(k * 0xCC9E2D51 & MASK, 15) * 0x1B873593 & MASK), 13) * 5 + 0xE6546B64) & MASK
    h ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        h = ((h ^ h >> shift) * factor) & MASK
    return h - (1 << 32) if h >> 31 else h


def test_fact_keys_are_murmur_hashes(spark):
    names = ["Acme", "Café Noël", "", None, "a", "abcd", "É"]
    rows = spark.createDataFrame([("f", i, n, n) for i, n in enumerate(names)], "file_name string, line_no int, Supplier string, Expense_Type string")
    found = {r["line_no"]: (r["supplier_hash"], r["expense_type_hash"]) for r in spend.hash_keys(rows).collect()}
    assert found == {i: (text_key(n), text_key(n)) for i, n in enumerate(names)}


def test_amounts_fall_into_their_ranges(spark, workdir):
    amounts = [-0.5, 0.0, 24999.99, 25000.0, 99999.0, 100000.0, 1e6, 1e9, None]
    rows = spark.createDataFrame([("f", i, a) for i, a in enumerate(amounts)], "file_name string, line_no int, Amount float")
    found = {r["line_no"]: r["bucket"] for r in spend.bucketize_amounts(rows, workdir).collect()}
    assert [found[i] for i in range(8)] == [0, 1, 1, 2, 2, 3, 4, 4]


def test_rows_as_maps_and_random_numbers(spark, tiny):
    rows = spark.read.parquet(f"{tiny}/order_item_snapshot.parquet").collect()
    maps = [r["fields"] for r in user_functions.row_to_map(spark, tiny).collect()]
    text = lambda name, v: v if v is None or name in ("Price_Sold", "Margin") else str(v)
    number = lambda name, v: None if v is None else float(v) if name in ("Price_Sold", "Margin") else v
    close = lambda a, b: a == b or (isinstance(a, float) and math.isclose(a, b, rel_tol=1e-6))
    assert len(maps) == len(rows)
    for row, found in zip(rows, maps):
        assert found.keys() == row.asDict().keys() and all(close(text(k, row[k]), number(k, v)) for k, v in found.items())
    draws = [r[-1] for r in claims.random_column(spark, tiny, seed=5).collect()]
    assert all(0 <= x < 1 for x in draws) and len(set(draws)) == len(draws)
    assert draws == [r[-1] for r in claims.random_column(spark, tiny, seed=5).collect()] != [r[-1] for r in claims.random_column(spark, tiny, seed=6).collect()]
