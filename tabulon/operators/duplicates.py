"""Key violations, groups of copies and de-duplication."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, key: str, out: str = "occurrences") -> DataFrame:
    """Key values that break a primary key: values on more than one row, and NULL if present."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(out))
    return counts.where((F.col(out) > 1) | F.col(key).isNull())


def copy_groups(df: DataFrame, value_cols: Sequence[str], id_col: str = "id") -> DataFrame:
    """Groups of rows equal in every value column (NULL equals NULL) with two or more rows:
    the values, copies, first_id and all ids in ascending order.

    The id list of a group is as long as the group; it is built by partial aggregation.
    """
    g = df.groupBy(*value_cols).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(id_col).alias("first_id"),
        F.sort_array(F.collect_list(id_col)).alias("ids"),
    )
    return g.where(F.col("copies") >= 2)


def copy_members(df: DataFrame, value_cols: Sequence[str], id_col: str = "id") -> DataFrame:
    """Every row that has at least one copy (equal in every value column, NULL equal to NULL),
    with its group's first_id and copies: one output row per input row.

    The long form of :func:`copy_groups`. Group sizes come from a partial aggregate; rows are
    then matched to groups of two or more by a null-safe equi-join, so each output row stays
    one row wide however large its group is. A group holding a large share of the table is one
    hot join key with a single row on the group side, which adaptive execution's skew handling
    splits over many tasks.
    """
    groups = (df.groupBy(*value_cols)
                .agg(F.count(F.lit(1)).alias("copies"), F.min(id_col).alias("first_id"))
                .where(F.col("copies") >= 2)
                .select(*[F.col(c).alias(f"_g_{c}") for c in value_cols], "copies", "first_id"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in value_cols])
    return df.join(groups, same, "inner").select("first_id", id_col, *value_cols, "copies")


def keep_first_copy(df: DataFrame, value_cols: Sequence[str], id_col: str = "id") -> DataFrame:
    """One row per group of copies: the values with the smallest id. Rows in a group share all
    value columns, so the output row is the first loaded copy unchanged."""
    g = df.groupBy(*value_cols).agg(F.min(id_col).alias(id_col))
    return g.select(id_col, *value_cols)
