"""Column expressions shared by the jobs.

All are built from ``pyspark.sql.functions`` so they run inside whole-stage
codegen; the only Python code is the salt generator, which must draw from
the operating system's secure random source.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Statuses an order may legally carry.
ACCEPTED_STATUSES = ("completed", "refunded", "pending")

MICROS_PER_DAY = 86_400_000_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_amount(quantity="quantity", unit_price="unit_price") -> Column:
    """Exact quantity * unit_price as decimal(21,2); NULL when either is NULL."""
    return (col(quantity).cast("decimal(10,0)") * col(unit_price).cast("decimal(10,2)")).cast("decimal(21,2)")


def salted_sha256(value, salt) -> Column:
    """Lower-case hex SHA-256 of the value's UTF-8 bytes followed by the salt text.

    ``concat`` propagates NULL, so a NULL value gives a NULL pseudonym.
    """
    return F.sha2(F.concat(col(value), col(salt)), 256)


def code_points(text) -> Column:
    """Length in Unicode code points; NULL stays NULL."""
    return F.length(col(text)).cast("int")


def is_lower_hex(value, n: int) -> Column:
    """True when the value is exactly ``n`` characters of 0-9a-f.

    ``\\A`` and ``\\z`` anchor at the true ends, so a trailing newline fails.
    """
    return col(value).rlike(r"\A[0-9a-f]{%d}\z" % n)


def month_start(d) -> Column:
    return F.trunc(col(d), "month")


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def ascii_lower(text) -> Column:
    """A-Z in lower case, all other characters as they are."""
    return F.translate(col(text), ascii_uppercase, ascii_lowercase)


def normalized_email(email) -> Column:
    """Trimmed, lower-cased email; empty becomes NULL."""
    e = F.lower(F.trim(col(email)))
    return F.when(e != "", e)


def normalized_phone(phone, min_digits: int = 10) -> Column:
    """Digits only, kept when at least ``min_digits`` remain."""
    digits = F.regexp_replace(col(phone), r"[^0-9]", "")
    return F.when(F.length(digits) >= min_digits, digits)


@F.pandas_udf(T.StringType())
def _secure_salts(keys: pd.Series) -> pd.Series:
    raw = os.urandom(16 * len(keys)).hex()
    return pd.Series([raw[i * 32:(i + 1) * 32] for i in range(len(keys))], dtype=object)


# 128 random bits per row as 32 lower-case hex characters. Marked
# nondeterministic so Catalyst never duplicates or reorders its evaluation.
secure_salt = _secure_salts.asNondeterministic()
