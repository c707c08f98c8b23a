"""Order reports over ``orders``, ``lineitem``, ``supplier``, ``customer`` and ``nation``."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.buckets import store_bucketed
from ..operators.reports import run_report
from ..session import scratch_path
from ..sources.tables import read_table

NATION_SALES_REPORT = """
SELECT n_name AS nation,
       count(DISTINCT o_orderkey) AS orders,
       count(*) AS lines,
       sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN supplier ON l_suppkey = s_suppkey
JOIN nation ON s_nationkey = n_nationkey
WHERE array_contains(:statuses, o_orderstatus)
  AND o_orderdate >= :first_day AND o_orderdate < :end_day
  AND l_extendedprice IS NOT NULL AND l_discount IS NOT NULL
GROUP BY n_name
ORDER BY revenue DESC, nation
"""


def nation_sales_report(spark: SparkSession, root: str, statuses: Sequence[str] = ("F", "P"),
                        first_day: dt.date = dt.date(1996, 1, 1), end_day: dt.date = dt.date(1998, 1, 1),
                        text: str = NATION_SALES_REPORT) -> DataFrame:
    """Revenue per supplier nation of orders with one of ``statuses``, from
    ``first_day`` up to but without ``end_day``."""
    tables = {name: read_table(spark, root, name) for name in ("lineitem", "orders", "supplier", "nation")}
    return run_report(spark, text, tables, statuses=list(statuses), first_day=first_day, end_day=end_day)


NATION_SALES_REPORT_SQL = """
SELECT n_name AS nation, COUNT(DISTINCT o_orderkey) AS orders, COUNT(*) AS lines,
       SUM(l_extendedprice * (1 - l_discount)) AS revenue
FROM lineitem, orders, supplier, nation
WHERE l_orderkey = o_orderkey AND l_suppkey = s_suppkey AND s_nationkey = n_nationkey
  AND o_orderstatus IN ('F', 'P') AND o_orderdate >= DATE '1996-01-01' AND o_orderdate < DATE '1998-01-01'
  AND l_extendedprice IS NOT NULL AND l_discount IS NOT NULL
GROUP BY n_name ORDER BY revenue DESC, nation
"""


def order_line_ledger(spark: SparkSession, root: str, path: str | None = None, buckets: int | None = None) -> DataFrame:
    """Every order line beside its order, supplier and both nations; orders
    without lines are kept.

    Lines and orders are first stored in buckets by order key, so the full join
    of the two largest tables moves no rows, nor does any later one on that key.
    """
    out, run = path or scratch_path(spark, "order-buckets"), uuid.uuid4().hex[:12]
    lines = store_bucketed(read_table(spark, root, "lineitem").select("l_orderkey", "l_suppkey", "l_linenumber", "l_extendedprice"),
                           f"ledger_lines_{run}", "l_orderkey", f"{out}/lines", buckets)
    orders = store_bucketed(read_table(spark, root, "orders").select("o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice"),
                            f"ledger_orders_{run}", "o_orderkey", f"{out}/orders", buckets)
    nation = read_table(spark, root, "nation")
    suppliers = read_table(spark, root, "supplier").join(nation, F.col("s_nationkey") == F.col("n_nationkey")).select(
        "s_suppkey", F.col("s_name").alias("supplier_name"), F.col("n_name").alias("supplier_nation"))
    customers = read_table(spark, root, "customer").join(nation, F.col("c_nationkey") == F.col("n_nationkey")).select(
        "c_custkey", F.col("n_name").alias("customer_nation"))
    return (lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"), "full")
            .join(suppliers, F.col("l_suppkey") == F.col("s_suppkey"), "left")
            .join(customers, F.col("o_custkey") == F.col("c_custkey"), "left")
            .select(F.coalesce("l_orderkey", "o_orderkey").alias("order_key"), F.col("l_linenumber").cast("int").alias("line_number"),
                    F.col("l_extendedprice").alias("price"), F.col("o_orderstatus").alias("order_status"),
                    F.col("o_totalprice").alias("order_total"), "supplier_name", "supplier_nation", "customer_nation"))


ORDER_LINE_LEDGER_SQL = """
SELECT COALESCE(l_orderkey, o_orderkey) AS order_key, CAST(l_linenumber AS INTEGER) AS line_number, l_extendedprice AS price,
       o_orderstatus AS order_status, o_totalprice AS order_total, s.s_name AS supplier_name, s.n_name AS supplier_nation,
       c.n_name AS customer_nation
FROM lineitem FULL JOIN orders ON l_orderkey = o_orderkey
LEFT JOIN (SELECT s_suppkey, s_name, n_name FROM supplier JOIN nation ON s_nationkey = n_nationkey) s ON l_suppkey = s_suppkey
LEFT JOIN (SELECT c_custkey, n_name FROM customer JOIN nation ON c_nationkey = n_nationkey) c ON o_custkey = c_custkey
"""
