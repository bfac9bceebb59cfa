"""Two states of the order table compared: a copy with its source, or before with after the changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import REVENUE_TYPE
from ..functions.text import fold_key
from ..schemas import ORDERS_VALUE_COLUMNS
from ..sources.tables import orders
from .changes import ORDERS_SNAPSHOT_MERGE_SQL, orders_snapshot_merge


def side_by_side(old: DataFrame, new: DataFrame, columns: list[str], key: str = "id") -> DataFrame:
    """(key, old, new): the columns of each key's row in both tables as structs, NULL where it is missing."""
    return old.select(key, F.struct(*columns).alias("old")).join(
        new.select(key, F.struct(*columns).alias("new")), key, "full")


def differences(source: DataFrame, copy: DataFrame, columns: list[str], key: str = "id") -> DataFrame:
    """Every key whose row is not the same in ``source`` and ``copy``, which have unique keys.

    ``finding`` is 'missing' if the copy lacks the row, 'surplus' if the source does, and 'different' if
    other columns differ, which ``different_columns`` names. NULL equals NULL, and text compares exactly.
    """
    unlike = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c))
                                       for c in columns]))
    finding = F.when(F.col("old").isNull(), "missing").when(F.col("new").isNull(), "surplus").when(
        F.size(unlike) > 0, "different")
    found = side_by_side(copy, source, columns, key).select(key, finding.alias("finding"), F.when(
        finding == "different", unlike).otherwise(F.array().cast("array<string>")).alias("different_columns"))
    return found.where(F.col("finding").isNotNull())


def warehouse_drift(spark: SparkSession, root: str) -> DataFrame:
    """Orders in which the stored table differs from its source, which has the change feed applied."""
    return differences(orders_snapshot_merge(spark, root), orders(spark, root), ORDERS_VALUE_COLUMNS)


_UNLIKE_SQL = ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in ORDERS_VALUE_COLUMNS)

WAREHOUSE_DRIFT_SQL = f"""
SELECT * FROM (
  SELECT COALESCE(o.id, n.id) AS id,
         CASE WHEN o.id IS NULL THEN 'missing' WHEN n.id IS NULL THEN 'surplus' ELSE 'different' END AS finding,
         CASE WHEN o.id IS NULL OR n.id IS NULL THEN CAST([] AS VARCHAR[])
              ELSE list_filter([{_UNLIKE_SQL}], lambda x: x IS NOT NULL) END AS different_columns
  FROM orders_big o FULL JOIN ({ORDERS_SNAPSHOT_MERGE_SQL}) n ON o.id = n.id) d
WHERE finding <> 'different' OR len(different_columns) > 0
"""

EFFECTS = ["revenue_before", "added", "removed", "moved", "quantity_effect", "price_effect", "revenue_after"]


def bridge(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per folded category, what leads from its revenue in ``old`` to that in ``new``.

    Orders that are new or gone count with their whole amount. An order that changed its category takes
    its old amount along. Otherwise, and after such a move, the change in quantity counts at the old price
    and the change in price at the new quantity. NULL quantities and prices count as 0.
    """
    def amount(side: str, quantity: str | None = None) -> Column:
        price = F.coalesce(f"{side}.price_per_unit", F.lit(0)).cast("decimal(10,2)")
        return price * F.coalesce(f"{quantity or side}.quantity", F.lit(0)).cast("decimal(10,0)")

    was, now = F.col("old").isNotNull(), F.col("new").isNotNull()
    before, after = (fold_key(F.col(f"{side}.product_category")) for side in ("old", "new"))
    moved = was & now & ~before.eqNullSafe(after)

    def entry(category: Column, effects: dict[str, Column]) -> Column:
        return F.struct(category.alias("category_key"), *[
            F.coalesce(effects.get(e, F.lit(None)), F.lit(0)).cast(REVENUE_TYPE).alias(e) for e in EFFECTS])

    left = entry(before, {"revenue_before": amount("old"), "removed": F.when(~now, -amount("old")),
                          "moved": F.when(moved, -amount("old"))})
    right = entry(after, {
        "revenue_after": amount("new"), "added": F.when(~was, amount("new")),
        "moved": F.when(moved, amount("old")),
        "quantity_effect": F.when(was & now, amount("old", "new") - amount("old")),
        "price_effect": F.when(was & now, amount("new") - amount("old", "new"))})
    columns = ["product_category", "quantity", "price_per_unit"]
    entries = side_by_side(old, new, columns).select(F.explode(F.array_compact(F.array(
        F.when(was, left), F.when(now, right)))).alias("e")).select("e.*")
    return entries.groupBy("category_key").agg(*[F.sum(e).cast(REVENUE_TYPE).alias(e) for e in EFFECTS])


def revenue_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Why each category's revenue differs before and after the order change feed."""
    return bridge(orders(spark, root), orders_snapshot_merge(spark, root))


_FOLDED = "lower(regexp_replace({}.product_category, '^\\s+|\\s+$', '', 'g'))"
_SUMS = ", ".join(f"CAST(SUM({e}) AS DECIMAL(31,2)) AS {e}" for e in EFFECTS)

REVENUE_BRIDGE_SQL = f"""
WITH o AS (SELECT id, {_FOLDED.format('t')} AS k, COALESCE(quantity, 0) AS q, COALESCE(price_per_unit, 0) AS p
           FROM orders_big t),
     n AS (SELECT id, {_FOLDED.format('t')} AS k, COALESCE(quantity, 0) AS q, COALESCE(price_per_unit, 0) AS p
           FROM ({ORDERS_SNAPSHOT_MERGE_SQL}) t),
     e AS (SELECT o.k AS category_key, o.q * o.p AS revenue_before, 0 AS added,
                  CASE WHEN n.id IS NULL THEN -o.q * o.p ELSE 0 END AS removed,
                  CASE WHEN n.id IS NOT NULL AND o.k IS DISTINCT FROM n.k THEN -o.q * o.p ELSE 0 END AS moved,
                  0 AS quantity_effect, 0 AS price_effect, 0 AS revenue_after
           FROM o LEFT JOIN n ON o.id = n.id
           UNION ALL
           SELECT n.k, 0, CASE WHEN o.id IS NULL THEN n.q * n.p ELSE 0 END, 0,
                  CASE WHEN o.id IS NOT NULL AND o.k IS DISTINCT FROM n.k THEN o.q * o.p ELSE 0 END,
                  CASE WHEN o.id IS NULL THEN 0 ELSE (n.q - o.q) * o.p END,
                  CASE WHEN o.id IS NULL THEN 0 ELSE (n.p - o.p) * n.q END, n.q * n.p
           FROM n LEFT JOIN o ON o.id = n.id)
SELECT category_key, {_SUMS} FROM e GROUP BY category_key
"""

# Jobs of this module that need only the folder of stored tables.
JOBS = ["warehouse_drift", "revenue_bridge"]
