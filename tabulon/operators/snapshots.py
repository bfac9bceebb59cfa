"""Keyed snapshots kept current from a change feed.

A snapshot row carries the version of the change that made it (change time and change
number) and a delete mark, so a change is applied only when it is newer than what the snapshot
already holds. Applying a feed twice, or an older change arriving late, leaves the snapshot as
it is, and a later re-insert of a deleted key with an older change is refused.

Stored, a snapshot is a base table plus a small delta table of the rows accepted since the
base was written (merge on read). The state a reader sees is the base without the delta's
keys, plus the delta. Applying changes rewrites only the delta; the base is rewritten only when
the delta is folded into it. Both are stored in hash buckets of the key, so the current rows of
the changed keys are read from the buckets those keys fall in only.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .changes import winning_changes

VERSION_TIME = "_changed_at"
VERSION_SEQ = "_change_id"
DELETED = "_deleted"
BUCKET = "_bucket"
STATE_COLUMNS = [VERSION_TIME, VERSION_SEQ, DELETED]


def bucket_of(key: Column, buckets: int) -> Column:
    """The hash bucket of a key, 0..buckets-1."""
    return F.pmod(F.xxhash64(key.cast("bigint")), F.lit(buckets)).cast("int")


def as_state(table: DataFrame, value_cols: Sequence[str], key: str = "id") -> DataFrame:
    """A plain table as snapshot state: every row unversioned and not deleted."""
    return table.select(key, *value_cols, F.lit(None).cast("timestamp").alias(VERSION_TIME),
                        F.lit(None).cast("bigint").alias(VERSION_SEQ), F.lit(False).alias(DELETED))


def empty_like(state: DataFrame) -> DataFrame:
    return state.limit(0)


def merged(base: DataFrame, delta: DataFrame, key: str = "id") -> DataFrame:
    """The state a reader sees: base rows whose key is not in the delta, plus the delta."""
    return base.join(delta.select(key), key, "left_anti").unionByName(delta)


def visible(state: DataFrame, value_cols: Sequence[str], key: str = "id") -> DataFrame:
    """The rows a reader sees: not deleted, without version columns."""
    return state.where(~F.col(DELETED)).select(key, *value_cols)


class Advance(NamedTuple):
    state: DataFrame      # the whole new state
    accepted: DataFrame   # new versioned rows of the keys whose change was accepted
    leaving: DataFrame    # visible rows replaced or deleted by accepted changes
    entering: DataFrame   # visible rows created by accepted changes


def _newer(t: Column, s: Column, cur_t: Column, cur_s: Column) -> Column:
    return cur_t.isNull() | (t > cur_t) | ((t == cur_t) & (s > cur_s))


def advance(state: DataFrame, changes: DataFrame, value_cols: Sequence[str], change_key: str,
            key: str = "id", time_col: str = "changed_at", seq_col: str = "change_id",
            op_col: str = "op") -> Advance:
    """Applies ``changes`` to ``state``; only the rows of changed keys are looked up."""
    won = winning_changes(changes, change_key, value_cols, time_col, seq_col, op_col) \
        .withColumnRenamed(change_key, key)
    cur = state.join(won.select(key), key, "left_semi")
    pair = won.alias("w").join(cur.alias("c"), key, "left")
    accepted = pair.where(_newer(F.col(f"w.{time_col}"), F.col(f"w.{seq_col}"),
                                 F.col(f"c.{VERSION_TIME}"), F.col(f"c.{VERSION_SEQ}")))
    new_rows = accepted.select(F.col(key).cast("bigint").alias(key),
                               *[F.col(f"w.{c}").alias(c) for c in value_cols],
                               F.col(f"w.{time_col}").alias(VERSION_TIME),
                               F.col(f"w.{seq_col}").cast("bigint").alias(VERSION_SEQ),
                               (F.col(f"w.{op_col}") == "D").alias(DELETED))
    leaving = accepted.where(F.col(f"c.{DELETED}") == F.lit(False)).select(
        key, *[F.col(f"c.{c}").alias(c) for c in value_cols])
    entering = new_rows.where(~F.col(DELETED)).select(key, *value_cols)
    kept = state.join(new_rows.select(key), key, "left_anti")
    return Advance(kept.unionByName(new_rows), new_rows, leaving, entering)


def next_delta(delta: DataFrame, accepted: DataFrame, key: str = "id") -> DataFrame:
    """The delta after accepting ``accepted``: its other keys unchanged, these keys replaced."""
    return delta.join(accepted.select(key), key, "left_anti").unionByName(accepted)
