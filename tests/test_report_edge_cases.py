"""The five reports on small made-up tables with the awkward cases written out."""

from __future__ import annotations

import datetime as dt

from lakemarts.plans.reports import CUSTOMERS, LINEITEMS, ORDERS, PARTS, SUPPLIERS, build_report

D = dt.date

NATION = "n_nationkey bigint, n_name string, n_regionkey bigint"
REGION = "r_regionkey bigint, r_name string"


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_lineitems_report_edge_rows(spark):
    lineitem = spark.createDataFrame(
        [
            (1, 100.0, 0.02, 0.25, D(1995, 1, 30), D(1995, 2, 2), "A"),
            (1, 50.0, 0.08, 0.75, D(1996, 2, 28), D(1996, 3, 1), "R"),
            (2, 10.0, None, None, D(1995, 1, 1), None, "X"),
            (3, 20.0, 0.05, 0.5, D(1995, 1, 5), D(1995, 1, 1), None),
            (None, 7.0, 0.01, 0.0, D(1995, 1, 1), D(1995, 1, 2), "N"),
        ],
        "l_orderkey bigint, l_extendedprice double, l_discount double, l_tax double, "
        "l_shipdate date, l_receiptdate date, l_returnflag string",
    )
    out = build_report(LINEITEMS, {"lineitem": lineitem})
    assert rows(out) == [
        (None, 0, 7.0, 0.01, 0.0, 1.0, 0, 0, 1),
        (1, 2, 150.0, 0.02, 0.5, 2.5, 1, 1, 0),
        (2, 1, 10.0, None, None, None, 0, 0, 0),
        (3, 1, 20.0, 0.05, 0.5, -4.0, 0, 0, 0),
    ]
    assert out.schema.simpleString() == (
        "struct<l_orderkey:bigint,count:bigint,sum_extendprice:double,mean_discount:double,"
        "mean_tax:double,delivery_days:double,a_return_flags:bigint,r_return_flags:bigint,"
        "n_return_flags:bigint>"
    )


def test_parts_report_edge_rows(spark):
    part = spark.createDataFrame(
        [(1, "T", "BOX", 10, 100.0), (2, "T", "BOX", 5, 400.0), (3, "T", "BOX", 1, 1.0)],
        "p_partkey bigint, p_type string, p_container string, p_size int, p_retailprice double",
    )
    supplier = spark.createDataFrame([(1, 0), (2, 0)], "s_suppkey bigint, s_nationkey bigint")
    nation = spark.createDataFrame([(0, "A", 0)], NATION)
    partsupp = spark.createDataFrame(
        [(1, 1, 10.0), (1, 2, 20.0), (2, 1, 60.0), (9, 1, 5.0), (2, 99, 7.0)],
        "ps_partkey bigint, ps_suppkey bigint, ps_supplycost double",
    )
    out = build_report(PARTS, {"partsupp": partsupp, "part": part, "supplier": supplier, "nation": nation})
    assert rows(out) == [
        (None, "T", "BOX", 1, 400.0, 5, 400.0, 400.0, 400.0, 7.0, 7.0, 7.0, 7.0),
        ("A", None, None, 0, None, None, None, None, None, 5.0, 5.0, 5.0, 5.0),
        ("A", "T", "BOX", 2, 200.0, 25, 100.0, 100.0, 400.0, 30.0, 20.0, 10.0, 60.0),
    ]


def test_orders_report_keeps_orphans_and_ignores_other_statuses(spark):
    orders = spark.createDataFrame(
        [
            (1, 10, "F", 5.0, D(1995, 1, 31), "1-URGENT"),
            (2, 10, "f", 7.0, D(1995, 1, 15), "1-URGENT"),
            (3, 10, None, 9.0, D(1995, 1, 1), "1-URGENT"),
            (4, 99, "O", 1.0, D(1995, 2, 1), "1-URGENT"),
            (5, None, "P", None, None, "2-HIGH"),
        ],
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate date, o_orderpriority string",
    )
    customer = spark.createDataFrame([(10, 0)], "c_custkey bigint, c_nationkey bigint")
    nation = spark.createDataFrame([(0, "N0", 0)], NATION)
    out = build_report(ORDERS, {"orders": orders, "customer": customer, "nation": nation})
    assert rows(out) == [
        ("1995-02", None, "1-URGENT", 1, 1.0, 1.0, 1.0, 1.0, 0, 1, 0),
        (None, None, "2-HIGH", 1, None, None, None, None, 0, 0, 1),
        ("1995-01", "N0", "1-URGENT", 3, 7.0, 21.0, 5.0, 9.0, 1, 0, 0),
    ]


def test_orders_report_month_from_timestamps_and_text(spark):
    for dtype, values in (
        ("timestamp_ntz", (dt.datetime(1995, 1, 31, 23, 59), dt.datetime(1995, 2, 1, 0, 0))),
        ("string", ("1995-01-31", "1995-02-01")),
    ):
        orders = spark.createDataFrame(
            [(1, 10, "F", 1.0, values[0], "P"), (2, 10, "F", 1.0, values[1], "P")],
            "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
            f"o_orderdate {dtype}, o_orderpriority string",
        )
        customer = spark.createDataFrame([(10, 0)], "c_custkey bigint, c_nationkey bigint")
        nation = spark.createDataFrame([(0, "N0", 0)], NATION)
        out = build_report(ORDERS, {"orders": orders, "customer": customer, "nation": nation})
        assert [r.o_month for r in out.collect()] == ["1995-01", "1995-02"]


def test_repeated_customer_counts_once_in_distinct_twice_in_profile(spark):
    customer = spark.createDataFrame(
        [(1, 0, 10.0, "SEG"), (1, 0, 10.0, "SEG"), (2, 0, 40.0, "SEG"), (3, 0, 50.0, "SEG")],
        "c_custkey bigint, c_nationkey bigint, c_acctbal double, c_mktsegment string",
    )
    nation = spark.createDataFrame([(0, "N0", 0)], NATION)
    region = spark.createDataFrame([(0, "R0")], REGION)
    out = build_report(CUSTOMERS, {"customer": customer, "nation": nation, "region": region})
    assert rows(out) == [("R0", "N0", "SEG", 3, 27.5, 10.0, 10.0, 50.0)]


def test_customer_segments_keep_case_and_spaces(spark):
    customer = spark.createDataFrame(
        [(1, 0, 1.0, "HOMEWARE"), (2, 0, 2.0, "Homeware"), (3, 0, 3.0, "HOMEWARE "), (4, None, None, None)],
        "c_custkey bigint, c_nationkey bigint, c_acctbal double, c_mktsegment string",
    )
    nation = spark.createDataFrame([(0, "N0", 0)], NATION)
    region = spark.createDataFrame([(0, "R0")], REGION)
    out = build_report(CUSTOMERS, {"customer": customer, "nation": nation, "region": region})
    assert [(r.n_name, r.c_mktsegment, r.unique_customers_count, r.avg_acctbal) for r in out.collect()] == [
        (None, None, 1, None),
        ("N0", "HOMEWARE", 1, 1.0),
        ("N0", "HOMEWARE ", 1, 3.0),
        ("N0", "Homeware", 1, 2.0),
    ]


def test_supplier_of_nation_without_region_keeps_nation_name(spark):
    supplier = spark.createDataFrame(
        [(1, 0, 5.0), (2, 1, 6.0), (3, 7, 7.0)], "s_suppkey bigint, s_nationkey bigint, s_acctbal double"
    )
    nation = spark.createDataFrame([(0, "N0", 0), (1, "N1", 42)], NATION)
    region = spark.createDataFrame([(0, "R0")], REGION)
    out = build_report(SUPPLIERS, {"supplier": supplier, "nation": nation, "region": region})
    assert rows(out) == [
        (None, None, 1, 7.0, 7.0, 7.0, 7.0),
        ("R0", "N0", 1, 5.0, 5.0, 5.0, 5.0),
        (None, "N1", 1, 6.0, 6.0, 6.0, 6.0),
    ]


def test_empty_fact_table_gives_no_rows_and_full_schema(spark):
    lineitem = spark.createDataFrame(
        [],
        "l_orderkey bigint, l_extendedprice double, l_discount double, l_tax double, "
        "l_shipdate date, l_receiptdate date, l_returnflag string",
    )
    out = build_report(LINEITEMS, {"lineitem": lineitem})
    assert out.count() == 0
    assert out.columns == LINEITEMS.column_names
