"""Every pseudonym a customer has had, so that data published earlier can still be joined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltveil.functions import salted_sha256
from saltveil.operators.ranking import assign_consecutive, previous_in_key


def email_periods(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """customer_id, period, email, valid_from, valid_to: each customer's emails in time order.

    The stored email comes first, with no valid_from, then those of the feed by arrival.
    Equal emails in a row, NULLs included, make one period; an email that returns starts a new
    one. The last period has no valid_to. Rows without a customer_id are left out.

    A customer's rows may be any share of all: neighbours are found over range partitions.
    """
    stored = customers.select("customer_id", F.lit(None).cast("timestamp").alias("valid_from"), "email")
    arrived = feed.select("customer_id", F.col("received_at").alias("valid_from"), "email")
    rows = stored.unionAll(arrived).where(F.col("customer_id").isNotNull()).distinct()
    paired = previous_in_key(rows, "customer_id", ["valid_from"], ["email"])
    starts = paired.where(~F.col("_has_prev") | ~F.col("email").eqNullSafe(F.col("_prev_email")))
    numbered = assign_consecutive(starts.select("customer_id", "valid_from", "email"), ["customer_id", "valid_from"], "n").checkpoint()
    first = numbered.groupBy("customer_id").agg(F.min("n").alias("first"))
    following = numbered.select("customer_id", (F.col("n") - 1).alias("n"), F.col("valid_from").alias("valid_to"))
    return (numbered.join(following, ["customer_id", "n"], "left").join(first, "customer_id")
            .select("customer_id", (F.col("n") - F.col("first") + 1).cast("int").alias("period"), "email", "valid_from", "valid_to"))


def pseudonym_history(customers: DataFrame, feed: DataFrame, vault: DataFrame) -> DataFrame:
    """customer_id, period, email_hash, valid_from, valid_to, without emails or salts.

    ``vault`` is stored and holds a salt for every customer, so a returning email gets its
    earlier pseudonym again and the last one is that of the current curated customers.
    """
    salted = email_periods(customers, feed).join(vault.select("customer_id", "salt"), "customer_id")
    return salted.select("customer_id", "period", salted_sha256("email", "salt").alias("email_hash"), "valid_from", "valid_to")
