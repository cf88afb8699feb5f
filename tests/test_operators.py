"""Operators on small frames built here: prefix scan, merge, versioned table, row checks."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from lakeshore.operators.merge import (
    AmbiguousMergeError,
    check_unambiguous,
    WhenMatched,
    match_counts,
    merge_actions,
    merged_state,
)
from lakeshore.operators.quality import assert_rows_satisfy
from lakeshore.operators.scan import exclusive_running_max, with_next


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_running_max_matches_a_loop(spark, partitions):
    rng = random.Random(partitions)
    rows = [(rng.randint(0, 5), rng.randint(0, 3), i, rng.randint(-50, 1000)) for i in range(400)]
    df = spark.createDataFrame(rows, "a int, b int, c int, v long")
    got = {
        (r["a"], r["b"], r["c"]): r["m"]
        for r in exclusive_running_max(df, ["a", "b", "c"], "v", "m", partitions=partitions).collect()
    }
    best = None
    for a, b, c, v in sorted(rows):
        assert got[(a, b, c)] == best
        best = v if best is None else max(best, v)


def test_running_max_seed_carries_in(spark):
    df = spark.createDataFrame([(1, 5), (2, 3)], "k int, v long")
    got = [r["m"] for r in exclusive_running_max(df, ["k"], "v", "m", seed=9).orderBy("k").collect()]
    assert got == [9, 9]


def _people(spark, rows):
    return spark.createDataFrame(rows, "id long, name string")


def test_merge_clause_order_nulls_and_inserts(spark):
    target = _people(spark, [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "n")])
    source = _people(spark, [(1, "x"), (2, None), (3, "z"), (4, "new"), (None, "m")])
    clauses = [
        WhenMatched(lambda t, s: s["name"] == "x", {"name": lambda t, s: F.upper(s["name"])}),
        WhenMatched(lambda t, s: s["name"].isNull()),  # null source name: delete
        WhenMatched(lambda t, s: s["name"] == "zzz"),  # never true
    ]
    state = sorted(
        ((r["id"], r["name"]) for r in merged_state(merge_actions(target, source, ["id"], clauses)).collect()),
        key=str,
    )
    assert state == sorted([(1, "X"), (1, "X"), (3, "c"), (None, "n"), (4, "new"), (None, "m")], key=str)


def test_merge_fails_on_ambiguous_source(spark):
    target = _people(spark, [(1, "a")])
    source = _people(spark, [(1, "x"), (1, "y"), (7, "free"), (7, "twice")])
    with pytest.raises(Exception, match="merge is ambiguous"):
        merged_state(
            merge_actions(target, source, ["id"], [WhenMatched(None, {"name": lambda t, s: s["name"]})])
        ).collect()
    with pytest.raises(AmbiguousMergeError):
        check_unambiguous(target, source, ["id"], null_safe=False)
    # repeated keys that match nothing are simply inserted
    ok = merge_actions(_people(spark, [(2, "b")]), source.filter("id = 7"), ["id"], [])
    assert sorted(r["name"] for r in merged_state(ok).collect()) == ["b", "free", "twice"]


def test_merge_with_an_empty_side(spark):
    empty = spark.createDataFrame([], "id long, name string")
    target = _people(spark, [(1, "a")])
    assert merged_state(merge_actions(target, empty, ["id"], [])).count() == 1
    assert merged_state(merge_actions(empty, target, ["id"], [])).count() == 1


def test_match_counts_keep_null_keys_apart(spark):
    target = _people(spark, [(1, "a"), (1, "b"), (None, "c")])
    source = _people(spark, [(1, "x"), (2, "y"), (None, "z")])
    got = sorted((tuple(r) for r in match_counts(target, source, ["id"]).collect()), key=str)
    assert got == sorted(
        [(1, "both", 2, 1), (None, "target_only", 1, 0), (2, "source_only", 0, 1), (None, "source_only", 0, 1)],
        key=str,
    )


T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(hours: int) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def stock_of(df) -> list[tuple]:
    return sorted(((r["shelf"], r["item"], r["units"]) for r in df.collect()), key=str)


def test_row_check_fails_the_job(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", None), (None, 2.0)], "name string, cost double")
    cond = F.col("name").isNotNull()
    with pytest.raises(Exception, match="row check failed"):
        assert_rows_satisfy(df, cond, "name present").count()
    good = df.filter(F.col("name").isNotNull())
    assert assert_rows_satisfy(good, cond, "name present").count() == 2


def test_next_value_is_found_across_slices(spark):
    rng = random.Random(6)
    rows = sorted({(rng.choice(["hot", "hot", "b", "c"]), rng.randrange(5000)) for _ in range(900)})
    found = {(r["k"], r["at"]): r["next"] for r in with_next(spark.createDataFrame(rows, "k string, at long"), ["k"], "at", "next", 100).collect()}
    assert found == {(k, a): (nk == k and na) or None for (k, a), (nk, na) in zip(rows, [*rows[1:], (None, None)])}
