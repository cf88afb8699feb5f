"""Row-level merge of a source DataFrame into a target DataFrame.

Parquet tables cannot be updated in place, so a merge is planned as joins:
target rows are left-joined to the source (one shuffle of each side, with AQE
free to split a hot key), and unmatched source rows come from an anti join.
The result carries an ``_action`` per row so callers can derive both the new
state and the rows that entered or left it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOURCE_PREFIX = "__s_"


class Side:
    """Accessor for one side's columns inside merge conditions and assignments."""

    def __init__(self, prefix: str = ""):
        self._prefix = prefix

    def __getitem__(self, name: str) -> Column:
        return F.col(f"{self._prefix}{name}")


TARGET = Side()
SOURCE = Side(SOURCE_PREFIX)

Condition = Callable[[Side, Side], Column]
Assignment = Callable[[Side, Side], Column]


@dataclass
class WhenMatched:
    """A matched clause: ``update`` with assignments, or ``delete`` when ``assignments`` is None."""

    condition: Condition | None = None
    assignments: dict[str, Assignment] | None = field(default=None)

    @property
    def is_delete(self) -> bool:
        return self.assignments is None


class AmbiguousMergeError(ValueError):
    """Raised when one target row matches more than one source row (eager check)."""


def _key_condition(keys: Sequence[str], null_safe: bool) -> Column:
    cond = None
    for k in keys:
        c = TARGET[k].eqNullSafe(SOURCE[k]) if null_safe else TARGET[k] == SOURCE[k]
        cond = c if cond is None else cond & c
    return cond


def _true(c: Column | None) -> Column:
    """A clause condition counts only when TRUE; NULL is false."""
    return F.lit(True) if c is None else F.coalesce(c, F.lit(False))


def check_unambiguous(target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool) -> None:
    """Fail when a target row would match two or more source rows.

    Counts source rows per key (a partial aggregate) and semi-joins the
    repeated keys to the target; only a yes/no bit reaches the driver.
    """
    repeated = (
        source.groupBy(*keys).count().filter(F.col("count") > 1).drop("count")
    )
    probe = repeated.select(*[F.col(k).alias(f"{SOURCE_PREFIX}{k}") for k in keys])
    hit = target.select(*keys).join(probe, _key_condition(keys, null_safe), "left_semi")
    if hit.limit(1).count() > 0:
        raise AmbiguousMergeError(
            f"merge is ambiguous: a target row matches several source rows on {list(keys)}"
        )


def merge_actions(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    when_matched: Sequence[WhenMatched],
    insert_not_matched: bool = True,
    null_safe: bool = False,
    check: bool = True,
) -> DataFrame:
    """Plan a merge; returns target columns plus ``_action`` and ``_before``.

    ``_action`` is ``keep``, ``update``, ``delete`` or ``insert``.  Data
    columns hold the row after the merge (the old row for ``delete``), and
    ``_before`` holds the old row for ``update`` and ``delete``.  Clauses are
    tried in order and the first whose condition is TRUE applies.
    """
    cols = target.columns
    src = source.select(
        *[F.col(c).alias(f"{SOURCE_PREFIX}{c}") for c in source.columns],
        F.lit(True).alias("__matched"),
    )
    if check:
        # One row per source key (partially aggregated before the shuffle),
        # with the number of source rows behind it.  A target row matching a
        # key with several rows fails the job while the merge runs, so the
        # check costs no extra pass over the target.
        src_keys = [f"{SOURCE_PREFIX}{k}" for k in keys]
        others = [c for c in src.columns if c not in src_keys]
        per_key = src.groupBy(*src_keys).agg(
            F.count(F.lit(1)).alias("__n"),
            *[F.first(c).alias(c) for c in others],
        )
        joined = target.join(per_key, _key_condition(keys, null_safe), "left").filter(
            F.assert_true(
                F.coalesce(F.col("__n"), F.lit(0)) <= 1,
                F.lit(f"merge is ambiguous: a target row matches several source rows on {list(keys)}"),
            ).isNull()
        )
    else:
        joined = target.join(src, _key_condition(keys, null_safe), "left")
    matched = F.coalesce(F.col("__matched"), F.lit(False))

    action = F.lit("keep")
    values = {c: TARGET[c] for c in cols}
    # Build the first-true-clause chain from the last clause backwards.
    for clause in reversed(list(when_matched)):
        hit = matched & _true(clause.condition(TARGET, SOURCE) if clause.condition else None)
        action = F.when(hit, F.lit("delete" if clause.is_delete else "update")).otherwise(action)
        if not clause.is_delete:
            for c, fn in clause.assignments.items():
                values[c] = F.when(hit, fn(TARGET, SOURCE)).otherwise(values[c])
    before = F.struct(*[TARGET[c].alias(c) for c in cols])
    existing = joined.select(
        *[values[c].cast(target.schema[c].dataType).alias(c) for c in cols],
        action.alias("_action"),
        F.when(action.isin("update", "delete"), before).alias("_before"),
    )
    if not insert_not_matched:
        return existing

    tgt_keys = target.select(*[F.col(k).alias(k) for k in keys])
    unmatched = src.join(tgt_keys, _key_condition(keys, null_safe), "left_anti")
    inserted = unmatched.select(
        *[
            (F.col(f"{SOURCE_PREFIX}{c}") if c in source.columns else F.lit(None))
            .cast(target.schema[c].dataType)
            .alias(c)
            for c in cols
        ],
        F.lit("insert").alias("_action"),
        F.lit(None).cast(existing.schema["_before"].dataType).alias("_before"),
    )
    return existing.unionByName(inserted)


def merged_state(actions: DataFrame) -> DataFrame:
    """The table after the merge."""
    return actions.filter(F.col("_action") != "delete").drop("_action", "_before")


def match_counts(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: whether it is in the target, the source or both, with row counts.

    Both sides are pre-aggregated to one row per key before the full outer
    join, so repeated keys never multiply and a hot key costs one row.  Keys
    with a null part never match (SQL equality) and stay on their own side.
    """
    t = target.groupBy(*keys).agg(F.count(F.lit(1)).alias("target_rows"))
    s = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("source_rows"))
    s = s.select(*[F.col(k).alias(f"{SOURCE_PREFIX}{k}") for k in keys], "source_rows")
    joined = t.join(s, _key_condition(keys, False), "full")
    in_t = F.col("target_rows").isNotNull()
    in_s = F.col("source_rows").isNotNull()
    side = F.when(in_t & in_s, "both").when(in_t, "target_only").otherwise("source_only")
    return joined.select(
        *[F.when(in_t, F.col(k)).otherwise(F.col(f"{SOURCE_PREFIX}{k}")).alias(k) for k in keys],
        side.alias("side"),
        F.coalesce("target_rows", F.lit(0)).alias("target_rows"),
        F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
    )
