"""Near-duplicate texts by SimHash fingerprints, matched through Golay codewords.

A text's 64-bit fingerprint changes in few bits when few of its shingles change. To find
fingerprints that differ in at most two bits without comparing all, each is cut into
three segments of 21 or 22 bits. Two differing bits leave one segment equal while the
next one (cyclically) differs in at most one bit: with the bits spread over two segments,
the equal third precedes one of them; else two segments are equal. A key is the equal
segment joined with a codeword index of the next. The binary Golay code splits all 23-bit
words into spheres of radius 3, and a word whose single-bit neighbours lie in other
spheres takes those indices too (1 or 6 in all), so words one bit apart share an index.
Fingerprints that share a key are compared; a key that very many share is split exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from saltveil.llm.storage import stored
from saltveil.operators.identity import connected_components

#: Spark's own xxhash64 uses this seed too.
SEED = 42
#: The code's generator: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
#: Holds all ids, and above them 64-bit hashes.
KEY = "decimal(20,0)"
#: (shift, bits) of the three segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Up to so many fingerprints of one key are compared with each other.
COMPARED = 32


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number; 0 without words."""
    # Without an argument, split cuts at ASCII white space only, and lower changes A-Z only.
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A row's id or, without one, a number above all ids that equal texts share."""
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    stand_in = (F.xxhash64(text).cast(KEY) + F.lit(str(1 << 64)).cast(KEY)).cast(KEY)
    return F.coalesce(F.col(id_col).cast("long").cast(KEY), stand_in)


def _id(key: str) -> Column:
    """The id that a row key stands for, NULL for the key of a text."""
    return F.when(F.col(key) < F.lit(str(1 << 63)).cast(KEY), F.col(key).cast("long"))


def fingerprints(df: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """key, fingerprint of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(x.as_py(), shingle) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())],
                                             ["key", "fingerprint"])

    rows = df.select(row_key(id_col, text_col).alias("key"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"key {KEY}, fingerprint long")


def _syndromes(words: np.ndarray) -> np.ndarray:
    """The remainder of 23-bit words by the generator."""
    for bit in range(22, 10, -1):
        words = words ^ (((words >> bit) & 1) * (GENERATOR << (bit - 11)))
    return words


def _nearest_errors() -> np.ndarray:
    """For each of the 2048 remainders, the only error of up to three bits that leaves it."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    table = np.zeros(2048, np.int64)
    table[_syndromes(errors)] = errors
    return table


ERRORS = _nearest_errors()


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """A row per 23-bit word: the indices of its sphere and of its single-bit neighbours', with repeats."""
    near = words[:, None] ^ np.concatenate([[0], 1 << np.arange(23)])
    return (near ^ ERRORS[_syndromes(near)]) >> 11


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 20_000):
            signed = batch.column(0).slice(at, 20_000).to_numpy()
            segments = [((signed.view(np.uint64) >> np.uint64(shift)) & np.uint64((1 << bits) - 1)).astype(np.int64)
                        for shift, bits in SEGMENTS]
            for i, same in enumerate(segments):
                indices = np.sort(codeword_indices(segments[(i + 1) % 3]), axis=1)
                new = np.ones(indices.shape, bool)
                new[:, 1:] = indices[:, 1:] != indices[:, :-1]
                row, _ = np.nonzero(new)
                keys = (i << 34) | (same[row] << 12) | indices[new]
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(signed[row]), batch.column(1).slice(at, 20_000).take(pa.array(row))],
                                                 ["key", "fingerprint", "node"])


def _linked(groups: DataFrame) -> DataFrame:
    """src, dst: links that join all fingerprints within two bits of each other.

    ``groups`` has one row per distinct fingerprint with its smallest document, ``node``.
    """
    keyed = stored(groups.select("fingerprint", "node").mapInArrow(_keys, f"key long, fingerprint long, node {KEY}"), "simhash_keys")
    shared = stored(keyed.groupBy("key").agg((F.count("*") > COMPARED).alias("crowded"), F.count("*").alias("n"))
                    .where("n > 1").select("key", "crowded"), "simhash_shared")
    one = keyed.join(shared.where("NOT crowded"), "key").select("key", "fingerprint", "node")
    pairs = (one.toDF("key", "a", "src").join(one.toDF("key", "b", "dst"), "key")
             .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2)).select("src", "dst"))
    # Two fingerprints within two bits have a common neighbour within one bit of both. A word
    # has 65 such neighbours, so crowded keys fall into small groups that hold no false pair.
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << b if b < 63 else -(1 << 63)).cast("long") for b in range(64)])
    near = (keyed.join(shared.where("crowded"), "key", "left_semi").select("node", "fingerprint").distinct()
            .select("node", "fingerprint", F.explode(flips).alias("flip"))
            .select(F.col("node").alias("src"), F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("between")))
    split = near.withColumn("dst", F.min("src").over(Window.partitionBy("between"))).where("src != dst").select("src", "dst")
    return pairs.unionAll(split).distinct()


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one, ``row``; ``row.*`` gives them back."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")


def _labelled(df: DataFrame, shingle: int, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """key, fingerprint of every row; fingerprint, node, label of every distinct fingerprint."""
    prints = stored(fingerprints(df, shingle, id_col, text_col), "simhash")
    groups = stored(prints.groupBy("fingerprint").agg(F.min("key").alias("node")), "simhash_groups")
    labels = connected_components(groups, _linked(groups))
    return prints, stored(groups.join(labels, "node").select("fingerprint", "node", "label"), "simhash_labels")


def near_duplicates(df: DataFrame, shingle: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """doc_id, fingerprint, component_id of every row of ``df``.

    Documents link when their fingerprints differ in two bits at most;
    ``component_id`` is the smallest document that links lead to. NULL, empty and blank
    texts have fingerprint 0 and link like any other; texts with fewer words than a
    shingle count as one shingle. Rows without an id link too; ``component_id`` is NULL
    where no linked row has one.
    """
    prints, found = _labelled(df, shingle, id_col, text_col)
    return prints.join(found, "fingerprint").select(_id("key").alias("doc_id"), "fingerprint", _id("label").alias("component_id"))


def without_near_duplicates(df: DataFrame, shingle: int = 3, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """One row of ``df`` for each group of near duplicates: that of the smallest id.

    A row without an id stays only if no row of its group has one. Of repeated rows one stays.
    """
    _, found = _labelled(df, shingle, id_col, text_col)
    # The columns travel inside one, so that none can clash with a name used here.
    keyed = df.select(row_key(id_col, text_col).alias("key"), whole_row(df))
    # Repeats shrink to one row per input partition before they meet in one task.
    order = Window.partitionBy("key").orderBy(F.xxhash64("row"))
    single = keyed.withColumn("place", F.row_number().over(order)).where("place = 1")
    kept = found.where("node = label").select(F.col("node").alias("key"))
    return single.join(kept, "key", "left_semi").select("row.*")


def near_duplicate_components(spark, sf_dir: str) -> DataFrame:
    """The near-duplicate component of every document, by 3-word shingles within 2 bits."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
