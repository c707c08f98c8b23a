"""Order reports. The few orders written out here are made up."""

import os

import pytest
from pyspark.sql import functions as F

from lodestar.operators.reports import run_report
from lodestar.plans import sales
from oracle import assert_same


def test_report_matches_plain_sql(spark, sf001):
    assert_same(sales.nation_sales_report(spark, sf001), sales.NATION_SALES_REPORT_SQL, sf001, ordered=True)


def test_names_in_any_case_and_other_parameters(spark, sf001):
    loud = sales.NATION_SALES_REPORT
    for name in ("lineitem", "orders", "supplier", "nation", "o_orderkey", "l_discount"):
        loud = loud.replace(name, name.upper())
    mine = sales.nation_sales_report(spark, sf001, ["O"], text=loud).collect()
    assert mine and mine == sales.nation_sales_report(spark, sf001, ["O"]).collect()
    assert sales.nation_sales_report(spark, sf001, []).count() == 0


def test_report_keeps_to_its_own_tables(spark):
    spark.range(3).createOrReplaceTempView("things")
    own = run_report(spark, "WITH few AS (SELECT * FROM Things WHERE id < :most) SELECT '{x}' AS t, count(*) AS n FROM few;", {"things": spark.range(10)}, most=7)
    assert own.collect() == [("{x}", 7)]
    assert spark.table("things").count() == 3


def test_ledger_matches_plain_sql(spark, sf001):
    assert_same(sales.order_line_ledger(spark, sf001), sales.ORDER_LINE_LEDGER_SQL, sf001)


def test_lines_and_orders_join_without_a_shuffle(spark, sf001):
    ledger = sales.order_line_ledger(spark, sf001, buckets=4)
    ledger.collect()
    final = ledger._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    below = final[final.index("FullOuter"):]
    assert "Exchange hashpartitioning(l_orderkey" not in below and "Exchange hashpartitioning(o_orderkey" not in below
    assert "Bucketed: true" in ledger._jdf.queryExecution().toString()


@pytest.fixture
def small(spark, tmp_path):
    tables = {
        "orders": ([(1, 1, "F", 10.0), (2, None, "O", 20.0), (3, 9, "P", 5.0)], "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double"),
        "lineitem": ([(1, 1, 1, 4.0), (1, 1, 1, 4.0), (1, 2, 2, None), (7, 3, 1, 2.0), (None, 1, 1, 1.0)], "l_orderkey long, l_suppkey long, l_linenumber int, l_extendedprice double"),
        "supplier": ([(1, "S1", 5), (2, "S2", 99), (3, "S3", None)], "s_suppkey long, s_name string, s_nationkey int"),
        "customer": ([(1, 5)], "c_custkey long, c_nationkey int"),
        "nation": ([(5, "PERU")], "n_nationkey int, n_name string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    return str(tmp_path)


def test_ledger_keeps_every_line_and_order(spark, small):
    rows = sales.order_line_ledger(spark, small).orderBy(F.col("order_key").asc_nulls_first(), F.col("line_number").asc_nulls_first()).collect()
    assert [tuple(r) for r in rows] == [
        (None, 1, 1.0, None, None, "S1", "PERU", None),
        (1, 1, 4.0, "F", 10.0, "S1", "PERU", "PERU"), (1, 1, 4.0, "F", 10.0, "S1", "PERU", "PERU"), (1, 2, None, "F", 10.0, None, None, "PERU"),
        (2, None, None, "O", 20.0, None, None, None), (3, None, None, "P", 5.0, None, None, None), (7, 1, 2.0, None, None, None, None, None)]
