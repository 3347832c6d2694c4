"""The masking operators one by one."""

from __future__ import annotations

import hashlib

import pytest

from saltveil.operators import masking as M
from tests.fixtures import fixed_salt


def test_pseudonymize_replaces_the_column(spark):
    df = spark.createDataFrame([(1, "a@example.com", "x"), (2, None, "y"), (3, "c@example.com", "z")],
                               "customer_id long, email string, other string")
    vault = spark.createDataFrame([(1, fixed_salt(1)), (2, fixed_salt(2))], "customer_id long, salt string")
    out = M.pseudonymize(df, ["email"], vault)
    assert out.columns == ["customer_id", "other", "email_hash"]
    got = {r.customer_id: r.email_hash for r in out.collect()}
    assert got == {1: hashlib.sha256(("a@example.com" + fixed_salt(1)).encode()).hexdigest(), 2: None}


def test_text_to_length_and_allow_list(spark):
    # Made-up note text with a non-Latin letter and an emoji.
    df = spark.createDataFrame([(1, "né \U0001F4E6", "secret")], "id long, notes string, extra string")
    out = M.allow_list(M.text_to_length(df, ["notes"]), ["id", "notes_len"])
    assert out.columns == ["id", "notes_len"] and out.first().notes_len == 4


def test_join_on_pseudonym_skips_nulls(spark):
    left = spark.createDataFrame([(1, "h1"), (2, None)], "customer_id long, email_hash string")
    right = spark.createDataFrame([(10, "h1"), (11, None)], "ticket_id long, email_hash string")
    assert [tuple(r) for r in M.join_on_pseudonym(left, right).collect()] == [("h1", 1, 10)]


def test_policy_rules_are_ordered_and_validated(spark):
    rows = [("t", "b", "keep", 2, None), ("t", "a", "keep", 1, None), ("t", "c", "drop", None, None),
            ("t", "d", "length", 3, None)]
    policies = spark.createDataFrame(rows, "table_name string, column_name string, action string, "
                                           "ordinal int, salt_key string")
    rules = M.rules_for(policies, "t")
    assert [r.output_name for r in rules if r.action != M.DROP] == ["a", "b", "d_len"]
    bad = spark.createDataFrame([("t", "a", "shuffle", 1, None)], policies.schema)
    with pytest.raises(M.PolicyError):
        M.rules_for(bad, "t")
    df = spark.createDataFrame([(1, 2, "x", "text")], "a long, b long, c string, d string")
    out = M.apply_policy(df, rules)
    assert out.columns == ["a", "b", "d_len"]
