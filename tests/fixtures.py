"""Small shop tables built in the tests.

The golden shop is invented sample data (fictional people, products and
orders, with hand-computed answers); salts are fixed test values, never
secure ones.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from saltveil.sources import schemas as S

D = dt.date
TS = dt.datetime

POLICY_ROWS = [
    ("shop_customers", "customer_id", "keep", 1, None), ("shop_customers", "region", "keep", 2, None),
    ("shop_customers", "signup_date", "keep", 3, None), ("shop_customers", "email", "hash", 4, "customer_id"),
    ("shop_customers", "name", "drop", None, None),
    ("shop_order_items", "order_id", "keep", 1, None), ("shop_order_items", "product_id", "keep", 2, None),
    ("shop_order_items", "quantity", "keep", 3, None),
    ("shop_orders", "order_id", "keep", 1, None), ("shop_orders", "customer_id", "keep", 2, None),
    ("shop_orders", "order_date", "keep", 3, None), ("shop_orders", "status", "keep", 4, None),
    ("shop_orders", "notes", "length", 5, None),
    ("shop_products", "product_id", "keep", 1, None), ("shop_products", "name", "keep", 2, None),
    ("shop_products", "category", "keep", 3, None), ("shop_products", "unit_price", "keep", 4, None),
    ("support_tickets", "ticket_id", "keep", 1, None), ("support_tickets", "customer_id", "keep", 2, None),
    ("support_tickets", "order_id", "keep", 3, None), ("support_tickets", "opened_at", "keep", 4, None),
    ("support_tickets", "channel", "keep", 5, None), ("support_tickets", "email", "hash", 6, "customer_id"),
    ("support_tickets", "body", "length", 7, None),
]


def fixed_salt(customer_id: int) -> str:
    """A fixed, guessable salt for tests only."""
    return f"{customer_id:032x}"


def golden_tables():
    customers = [
        (1, "Ava Romano", "ava.romano@example.com", "West", D(2025, 1, 12), None),
        (2, "Liam Chen", "liam.chen@example.com", "East", D(2025, 2, 3), None),
        (3, "Noah Patel", "noah.patel@example.com", "West", D(2025, 2, 20), None),
        (4, "Mia Johnson", "mia.johnson@example.com", "Central", D(2025, 3, 11), None),
        (5, "Ethan Brooks", "ethan.brooks@example.com", "East", D(2025, 4, 1), None),
    ]
    products = [
        (1, "Standard Widget", "Widgets", Decimal("12.00")),
        (2, "Pro Widget", "Widgets", Decimal("49.00")),
        (3, "Gadget Mini", "Gadgets", Decimal("8.50")),
        (4, "Gadget Max", "Gadgets", Decimal("120.00")),
        (5, "Support Plan", "Services", Decimal("200.00")),
    ]
    orders = [
        (1, 2, D(2025, 5, 2), "completed", "reorder"),
        (2, 2, D(2025, 5, 9), "completed", "reorder"),
        (3, 2, D(2025, 5, 16), "completed", "reorder"),
        (4, 2, D(2025, 5, 23), "completed", "reorder"),
        (5, 5, D(2025, 5, 20), "completed", "bulk annual purchase"),
        (6, 1, D(2025, 5, 5), "completed", None),
        (7, 3, D(2025, 5, 18), "refunded", "returned, damaged in transit"),
        (8, 4, D(2025, 5, 25), "completed", None),
    ]
    orders = [o + (TS(o[2].year, o[2].month, o[2].day, 12, 0),) for o in orders]
    items = [(1, 1, 1), (2, 1, 1), (3, 3, 1), (4, 1, 1), (5, 5, 1), (5, 4, 2), (6, 2, 1), (7, 4, 1), (8, 2, 2)]
    salts = [(c[0], fixed_salt(c[0])) for c in customers]
    tickets = [
        (1, 2, 1, "liam.chen@example.com", TS(2025, 5, 3, 9, 0), "email", "Invoice", "where is my invoice"),
        (2, None, None, "guest@example.net", TS(2025, 5, 4, 9, 0), "chat", "Question", "hello"),
    ]
    feed = [(6, "Zoe Park", "zoe.park@example.com", "North", D(2025, 12, 20), None, TS(2025, 12, 21, 8, 0))]
    return {
        "shop_customers": (customers, S.CUSTOMERS),
        "shop_products": (products, S.PRODUCTS),
        "shop_orders": (orders, S.ORDERS),
        "shop_order_items": (items, S.ORDER_ITEMS),
        "salt_keys": (salts, S.SALT_KEYS),
        "support_tickets": (tickets, S.SUPPORT_TICKETS),
        "signup_feed": (feed, S.SIGNUP_FEED),
        "column_policies": (POLICY_ROWS, S.COLUMN_POLICIES),
    }


def nullable(schema):
    from pyspark.sql import types as T
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def write_tables(spark, folder: str, tables: dict) -> str:
    """Write each (rows, schema) as ``<folder>/<name>.parquet``."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, nullable(schema)).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder
