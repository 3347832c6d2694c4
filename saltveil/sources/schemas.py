"""Declared schemas of the shop's raw tables, the vault and the policy table."""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("email", T.StringType(), True),
    T.StructField("region", T.StringType(), False),
    T.StructField("signup_date", T.DateType(), False),
    T.StructField("phone", T.StringType(), True),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("category", T.StringType(), False),
    T.StructField("unit_price", T.DecimalType(10, 2), False),
])

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType(), False),
    T.StructField("customer_id", T.LongType(), True),
    T.StructField("order_date", T.DateType(), False),
    T.StructField("status", T.StringType(), True),
    T.StructField("notes", T.StringType(), True),
    T.StructField("received_at", T.TimestampType(), False),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_id", T.LongType(), False),
    T.StructField("product_id", T.LongType(), True),
    T.StructField("quantity", T.IntegerType(), True),
])

SALT_KEYS = T.StructType([
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("salt", T.StringType(), False),
])

SIGNUP_FEED = T.StructType(CUSTOMERS.fields + [
    T.StructField("received_at", T.TimestampType(), False),
])

SUPPORT_TICKETS = T.StructType([
    T.StructField("ticket_id", T.LongType(), False),
    T.StructField("customer_id", T.LongType(), True),
    T.StructField("order_id", T.LongType(), True),
    T.StructField("email", T.StringType(), True),
    T.StructField("opened_at", T.TimestampType(), False),
    T.StructField("channel", T.StringType(), False),
    T.StructField("subject", T.StringType(), False),
    T.StructField("body", T.StringType(), False),
])

COLUMN_POLICIES = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("action", T.StringType(), False),
    T.StructField("ordinal", T.IntegerType(), True),
    T.StructField("salt_key", T.StringType(), True),
])

# Raw table name -> declared schema.
DECLARED = {
    "shop_customers": CUSTOMERS,
    "shop_products": PRODUCTS,
    "shop_orders": ORDERS,
    "shop_order_items": ORDER_ITEMS,
    "salt_keys": SALT_KEYS,
    "signup_feed": SIGNUP_FEED,
    "support_tickets": SUPPORT_TICKETS,
    "column_policies": COLUMN_POLICIES,
}
