"""Finding values inside texts, against looking for every value in every text."""

from __future__ import annotations

import random

import pytest

from saltveil.operators import embedded
from saltveil.operators.embedded import customers_in_texts, values_in_texts


@pytest.mark.parametrize("chunk", [40, 2_000_000])
def test_found_values_equal_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(embedded, "CHUNK_BYTES", chunk)
    rng = random.Random(6)
    word = lambda n: "".join(rng.choices("abé ", k=n))
    texts = [(i, word(rng.choice([0, 3, 9, 60, 400]))) for i in range(150)] + [(900, None), (901, "a" * 30_000), (902, "ends with zürich")]
    values = [word(rng.randint(1, 14)) for _ in range(300)] + [None, "", "a" * 40, "zürich", "zürich!", "\x00", "é"]
    found = values_in_texts(spark.createDataFrame(texts, "text_id long, text string").repartition(3),
                            spark.createDataFrame([(v,) for v in values], "v string"))
    want = {(i, v) for i, t in texts for v in values if t and v and v in t}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want and len(want) > 1000


def test_customers_who_share_values(spark):
    # Made-up customers and notes.
    customers = [(1, " Ann Lee", "ann@x.example", "+1 (555) 010-0123"), (2, "ANN LEE ", None, "010-0123"),
                 (3, "Zoë Ré", " ", "5550100199"), (3, "Zoë Ré", " ", "5550100199")]
    orders = [(10, "call Joann Leeds"), (10, "for ann lee"), (11, "555.010 0123 now"), (12, "555/010-0199"), (13, None), (14, "ZOë Ré")]
    tickets = [(10, "ANN@X.EXAMPLE and 1555010(0199)")]
    frame = lambda rows: spark.createDataFrame(rows, "text_id long, text string")
    found = customers_in_texts(spark.createDataFrame(customers, "customer_id long, name string, email string, phone string"),
                               {"orders": frame(orders), "tickets": frame(tickets)})
    assert found.columns == ["customer_id", "value_type", "n_orders", "n_tickets"]
    assert sorted(map(tuple, found.collect())) == [
        (1, "email", 0, 1), (1, "name", 1, 0), (1, "phone", 1, 0), (2, "name", 1, 0), (3, "name", 1, 0), (3, "phone", 0, 1)]


def test_nothing_to_look_for(spark):
    texts = spark.createDataFrame([(1, "text")], "text_id long, text string")
    none = spark.createDataFrame([(None,)], "v string")
    assert values_in_texts(texts, none).count() == values_in_texts(texts.limit(0), texts.select("text")).count() == 0
