"""The nightly refresh: the order table and its stored monthly report, published together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import TOTAL_TYPE, line_revenue
from ..operators.snapshots import advance
from ..schemas import ORDERS_VALUE_COLUMNS
from ..session import fresh_dir
from ..sources.tables import bind, orders, read_table
from ..sources.warehouse import write_version
from .changes import ORDERS_SNAPSHOT_MERGE_SQL, Snapshot, table_name_for
from .orders import MONTHLY_REVENUE_BY_CATEGORY_SQL, monthly_revenue_by_category


class ReportError(RuntimeError):
    """A report did not add up to its table; readers keep the earlier table and report."""


class OrdersWithReport:
    """The order table ``name`` under ``root`` and its report on revenue per month and category.

    One record of the table's commit log names the folders of both, so they change together or not at all.
    A refresh that fails or stops before its commit leaves nothing that readers see. Every order keeps the
    version of the change that made it, so late changes never replace newer ones, however many refreshes
    lie between them. One writer at a time.
    """

    def __init__(self, spark: SparkSession, name: str, root: str):
        self.spark, self.root, self.report = spark, root, f"{name}__monthly_revenue"
        self.table = Snapshot(spark, name, root, ORDERS_VALUE_COLUMNS)

    def published(self) -> tuple[DataFrame, DataFrame]:
        """The current table and the report that belongs to it."""
        record = self.table.log.latest()
        return self.table.rows_in(record), self.spark.read.parquet(record[self.report])

    def _reported(self, rows: DataFrame) -> str:
        """Write the report on ``rows`` and return its folder, once its total is that of the rows."""
        folder = write_version(monthly_revenue_by_category(self.spark, bind({"orders_big": rows})),
                               f"{self.root}/{self.report}")
        told = self.spark.read.parquet(folder).agg(F.sum("total_revenue").cast(TOTAL_TYPE)).first()[0]
        true = rows.agg(F.sum(line_revenue()).cast(TOTAL_TYPE)).first()[0]
        if told != true:
            raise ReportError(f"the monthly report adds up to {told}, its orders to {true}")
        return folder

    def refresh(self, source: DataFrame, changes: DataFrame) -> None:
        """Apply ``changes`` to the table, which starts as ``source``, and renew its report."""
        base, delta = self.table.open(source)
        record = self.table.log.latest()
        if self.report not in record:
            self.table.publish({self.report: self._reported(self.table.rows_in(record))})
        step = advance(self.table.lookup_state(base, delta, changes, "order_id"), changes,
                       ORDERS_VALUE_COLUMNS, "order_id")
        folders = self.table.prepare(delta, step.accepted)
        self.table.publish(folders | {self.report: self._reported(self.table.rows_in(record | folders))})


def orders_nightly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The monthly revenue report after a refresh of the order table from its change feed."""
    folder = fresh_dir(spark, "orders_nightly")
    stored = OrdersWithReport(spark, table_name_for("orders_nightly", folder), folder)
    stored.refresh(orders(spark, root), read_table(spark, root, "orders_changes"))
    return stored.published()[1]


ORDERS_NIGHTLY_REFRESH_SQL = MONTHLY_REVENUE_BY_CATEGORY_SQL.replace(
    "FROM orders_big", f"FROM ({ORDERS_SNAPSHOT_MERGE_SQL}) merged")

# Jobs of this module that need only the folder of stored tables.
JOBS = ["orders_nightly_refresh"]
