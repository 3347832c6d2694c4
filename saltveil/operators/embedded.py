"""Finding known values anywhere inside longer texts.

Each value is filed under a single piece of eight bytes, the one that fewest values share. A
text is then looked at once: of all its pieces, only those that some value is filed under go
on, with the text around them, to be compared with that value as a whole. So the work grows
with the texts and with what they really hold, not with values times texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from saltveil.functions import ascii_lower
from saltveil.operators.common import union_all
from saltveil.operators.orders import distinct_customers
from saltveil.session import ensure_checkpoint_dir

PIECE = 8
#: How many values share a piece is counted in 2 ** COUNTER_BITS counters.
COUNTER_BITS = 18
#: The filter of filed pieces has 16 bits for each value, and 2 ** MOST_FILTER_BITS (32 MB) at most.
MOST_FILTER_BITS = 28
#: Bytes of text looked at together.
CHUNK_BYTES = 2_000_000

#: A shorter value is filed whole: ``size`` bytes count, the others are zero.
_MASKS = np.array([(1 << 8 * size) - 1 for size in range(PIECE + 1)], np.uint64)


def _pieces(data: bytes) -> np.ndarray:
    """The eight bytes from each position on as one number; ``data`` must end with seven more bytes."""
    return np.ndarray((len(data) - PIECE + 1,), "<u8", data, 0, (1,))


def _place(pieces: np.ndarray, size: int, bits: int) -> np.ndarray:
    """A number of so many bits for each piece."""
    mixed = (pieces ^ (pieces >> np.uint64(29)) ^ np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - bits)).astype(np.int64)


def _filed(values: DataFrame) -> DataFrame:
    """value, size, piece: each distinct value (binary, not empty) under its rarest piece."""

    def pieces_of(value: bytes) -> tuple[int, np.ndarray]:
        size = min(len(value), PIECE)
        return size, _pieces(value + bytes(PIECE - size)) & _MASKS[size]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for value in batch.column(0).to_pylist():
                size, pieces = pieces_of(value)
                counts[np.unique(_place(pieces, size, COUNTER_BITS))] += 1
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["place", "n"])

    found = values.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNTER_BITS, np.int64)
    counts[found["place"].to_numpy()] = found["n"].to_numpy()
    shared = values.sparkSession.sparkContext.broadcast(counts)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, chosen = [], []
            for value in batch.column(0).to_pylist():
                size, pieces = pieces_of(value)
                sizes.append(size)
                chosen.append(pieces[np.argmin(shared.value[_place(pieces, size, COUNTER_BITS)])])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int32()),
                                              pa.array(np.array(chosen, np.uint64).view(np.int64))], ["value", "size", "piece"])

    return values.mapInArrow(file, "value binary, size int, piece long").checkpoint()


def _filter(filed: DataFrame, bits: int) -> dict[int, np.ndarray]:
    """Per size, a bit for the place of each piece that a value is filed under."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, pieces = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            for size in np.unique(sizes):
                place = np.unique(_place(pieces[sizes == size], int(size), bits))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(place), size, np.int32)), pa.array(place)], ["size", "place"])

    # 32 places in each row, so that few rows reach the driver.
    words = (filed.select("size", "piece").mapInArrow(places, "size int, place long")
             .groupBy("size", F.shiftright("place", 5).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 31 as int))")).alias("set")).toArrow())
    out: dict[int, np.ndarray] = {}
    sizes = words["size"].to_numpy()
    for size in np.unique(sizes):
        own = np.zeros(1 << max(bits - 5, 0), np.uint32)
        own[words["word"].to_numpy()[sizes == size]] = words["set"].to_numpy()[sizes == size]
        out[int(size)] = own
    return out


def values_in_texts(texts: DataFrame, values: DataFrame) -> DataFrame:
    """Each distinct pair of a text and a value that occurs anywhere in it, as ``text_id`` and ``value``.

    ``texts`` has ``text_id`` and ``text``; ``values`` is a single column of strings. Bytes are
    compared exactly, so fold case on both sides beforehand if it shouldn't matter. NULL and
    empty texts and values match nothing.
    """
    spark = texts.sparkSession
    ensure_checkpoint_dir(spark)
    value = F.col(values.columns[0]).cast("binary").alias("value")
    filed = _filed(values.select(value).where(F.octet_length("value") > 0).distinct())
    n, reach = filed.agg(F.count("*"), F.coalesce(F.max(F.octet_length("value")), F.lit(0))).first()
    bits = min(max((16 * n).bit_length(), 10), MOST_FILTER_BITS)
    known = spark.sparkContext.broadcast(_filter(filed, bits))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(text or "").encode() for text in batch.column(1).to_pylist()]
            block = np.cumsum([len(t) for t in texts]) // CHUNK_BYTES
            for first, last in zip(starts := np.flatnonzero(np.diff(block, prepend=-1)), [*starts[1:], len(texts)]):
                # Zeros keep the texts apart.
                data = b"".join(t + bytes(PIECE) for t in texts[first:last])
                ends = np.cumsum([len(t) + PIECE for t in texts[first:last]]) - PIECE
                pieces = _pieces(data)
                begins = np.concatenate([[0], ends[:-1] + PIECE])
                for size, own in known.value.items():
                    masked = pieces & _MASKS[size]
                    place = _place(masked, size, bits)
                    at = np.flatnonzero((own[place >> 5] >> (place & 31).astype(np.uint32)) & np.uint32(1))
                    text = np.minimum(np.searchsorted(ends, at, side="right"), len(ends) - 1)
                    inside = (begins[text] <= at) & (at < ends[text])
                    at, text = at[inside], text[inside]
                    around = [data[a:b] for a, b in zip(np.maximum(at - reach, begins[text]).tolist(), np.minimum(at + reach, ends[text]).tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(text + first)), pa.array(np.full(len(at), size, np.int32)),
                         pa.array(masked[at].view(np.int64)), pa.array(around, pa.binary())], ["text_id", "size", "piece", "around"])

    schema = StructType([texts.select("text_id").schema[0], *StructType.fromDDL("size int, piece long, around binary")])
    hits = texts.select("text_id", "text").where(F.col("text") != "").mapInArrow(look, schema)
    return (hits.join(filed, ["size", "piece"]).where(F.contains("around", "value"))
            .select("text_id", F.col("value").cast("string").alias("value")).distinct())


#: Characters that may stand between the digits of a phone number.
BETWEEN_DIGITS = " ().-"
PHONE_DIGITS = 10


def customers_in_texts(customers: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Whose name, email or phone stands somewhere in a text, and in how many texts of each source.

    ``sources`` maps a name to ``text_id`` and ``text``; a text_id with several texts counts once.
    Names and emails are compared without outer spaces and with A-Z equal to a-z, phones by their
    last ten digits. One row per customer and value_type found, with n_<source> for each source.
    """
    own = distinct_customers(customers, "customer_id", "name", "email", "phone")
    digits = F.regexp_replace("phone", "[^0-9]", "")
    values = own.select("customer_id", F.inline(F.array(*[
        F.struct(F.lit(kind).alias("value_type"), value.alias("value")) for kind, value in (
            ("name", ascii_lower(F.trim("name"))), ("email", ascii_lower(F.trim("email"))),
            ("phone", F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS)))))])))
    texts = union_all([df.select(F.struct(F.lit(name).alias("source"), F.col("text_id").alias("id")).alias("text_id"), "text")
                       for name, df in sources.items()])
    phone = F.col("value_type") == "phone"
    found = []
    for is_phone, text in ((False, ascii_lower("text")), (True, F.translate("text", BETWEEN_DIGITS, ""))):
        pairs = values_in_texts(texts.select("text_id", text.alias("text")), values.where(phone == is_phone).select("value"))
        # Counted per value first, since many customers may share one that many texts hold.
        counts = pairs.groupBy("value").agg(*[F.count_if(F.col("text_id.source") == name).alias(f"n_{name}") for name in sources])
        found.append(values.where(phone == is_phone).join(counts, "value").drop("value"))
    return union_all(found).distinct()
