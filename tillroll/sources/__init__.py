"""Readers for the sales lines, the item catalog and user-proposed sets and rules."""

from tillroll.sources.tables import (
    CARTS_SCHEMA,
    CATALOG_SCHEMA,
    TRANS_SCHEMA,
    current_catalog,
    item_names,
    load_table,
    read_bundles,
    read_carts,
    read_items,
    read_rule_requests,
    read_sales_lines,
    read_transactions,
)

__all__ = [
    "CARTS_SCHEMA",
    "CATALOG_SCHEMA",
    "TRANS_SCHEMA",
    "current_catalog",
    "item_names",
    "load_table",
    "read_bundles",
    "read_carts",
    "read_items",
    "read_rule_requests",
    "read_sales_lines",
    "read_transactions",
]
