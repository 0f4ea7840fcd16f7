"""Derived table definitions for customers, orders and order lines."""

from __future__ import annotations

from quayside.streaming.derived import KeepUnmatched, MaterializedJoin
from quayside.tables.keyed_table import KeyedTable

CUSTOMER_ORDER_COLUMNS = (
    "c_custkey",
    "c_name",
    "o_orderkey",
    "o_orderstatus",
    "o_orderpriority",
)
ORDER_LINE_COLUMNS = (*CUSTOMER_ORDER_COLUMNS, "l_linenumber", "l_partkey")


def customer_orders(
    path: str,
    customers: KeyedTable,
    orders: KeyedTable,
    keep_unmatched: KeepUnmatched = KeepUnmatched.NEITHER,
) -> MaterializedJoin:
    """Define a materialized join of orders to customers, stored at ``path``."""
    table = KeyedTable(orders.spark, path, orders.key)
    # Include the foreign key in outer joins so unmatched orders still identify their customer.
    columns = (
        (*CUSTOMER_ORDER_COLUMNS, "o_custkey")
        if keep_unmatched
        else CUSTOMER_ORDER_COLUMNS
    )
    return MaterializedJoin(
        table, customers, orders, "o_custkey", columns, keep_unmatched
    )


def define_customer_order_lines(
    path: str, orders: MaterializedJoin, lines: KeyedTable
) -> MaterializedJoin:
    """Define a materialized join of order lines to :func:`customer_orders`, stored at ``path``."""
    table = KeyedTable(lines.spark, path, lines.key)
    return MaterializedJoin(table, orders, lines, "l_orderkey", ORDER_LINE_COLUMNS)
