"""Corpora as files of token ids, coded by frequency.

Ids are replaced by their rank in the corpus, so the most frequent need one byte. A rank
takes 1 to 4 bytes; two bits for each, four ranks to a control byte, tell how many.
Control bytes and data bytes are stored apart, so a reader finds every length by looking
control bytes up in a table. A corpus is a folder with two Parquet tables:

- ``blocks``: a folder per shard, shards and the blocks in them in ascending document order
  (``doc_ids``, ``n_tokens`` per document, ``control``, ``data``, and ``start``: the ids
  before the block within its shard);
- ``ranks``: the token id at each rank.

Parquet holds the bytes because Spark then commits whole shards only, on any storage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saltveil.llm.storage import stored
from saltveil.llm.tokens import chunks, encoder, tokenizer_file
from saltveil.session import work_path

PLAIN = "shard int, start long, doc_ids array<long>, n_tokens array<int>, ids binary"
_PLAIN = pa.schema([("shard", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                    ("n_tokens", pa.list_(pa.int32())), ("ids", pa.binary())])
BLOCK = "shard int, start long, doc_ids array<long>, n_tokens array<int>, control binary, data binary"
DOCUMENT = "shard int, start long, doc_id long, n_tokens long, token_ids binary"
_DOCUMENT = pa.schema([("shard", pa.int32()), ("start", pa.int64()), ("doc_id", pa.int64()),
                       ("n_tokens", pa.int64()), ("token_ids", pa.binary())])

#: The byte lengths of the four ranks that a control byte describes.
LENGTHS = ((np.arange(256)[:, None] >> (2 * np.arange(4))) & 3).astype(np.int64) + 1


def coded(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """(control bytes, data bytes) of unsigned 32-bit ranks."""
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    bits = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    bits[:len(ranks)] = extra
    control = (bits.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) <= extra[:, None]
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decoded(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks that ``coded`` wrote."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


def _encoded(df: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Blocks of whole documents with plain ids, as 16-bit numbers if the vocabulary fits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, end, start = encoder(tokenizer), np.array([end_id], "<u4").tobytes(), 0
        for batch in batches:
            keys = batch.column(0)
            for first, run in chunks(batch.column(1).to_pylist()):
                ids = [x + end for x in codec.encode(run)]
                lengths = [len(x) // 4 for x in ids]
                plain = np.frombuffer(b"".join(ids), "<u4").astype(_width(codec.library.get_vocab_size(), end_id))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([start]),
                     pa.array([keys[first:first + len(run)].to_pylist()], pa.list_(pa.int64())),
                     pa.array([lengths], pa.list_(pa.int32())), pa.array([plain.tobytes()])], schema=_PLAIN)
                start += sum(lengths)

    return df.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, PLAIN)


def _width(vocabulary: int, end_id: int) -> str:
    return "<u2" if max(vocabulary, end_id + 1) <= 1 << 16 else "<u4"


def write_token_file(df: DataFrame, path: str, tokenizer: str, end_id: int,
                     id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of all texts, in ascending ``id_col`` order, to the folder ``path``.

    A NULL text counts as empty; each text is followed by ``end_id``. Documents that share
    an id stay beside each other. The rank table is as long as the vocabulary at most.
    """
    spark = df.sparkSession
    width = _width(encoder(tokenizer).library.get_vocab_size(), end_id)
    docs = df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    plain = stored(_encoded(docs, tokenizer, end_id), "token_ids", compression="zstd")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                found = np.bincount(np.frombuffer(ids.as_py(), width), minlength=len(counts))
                found[:len(counts)] += counts
                counts = found
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["token_id", "n"])

    counted = (plain.select("ids").mapInArrow(count, "token_id long, n long").groupBy("token_id")
               .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "token_id").collect())
    by_rank = [row.token_id for row in counted]
    spark.createDataFrame(list(enumerate(by_rank)), "rank long, token_id long").coalesce(1) \
        .write.parquet(f"{path}/ranks")
    ranks = np.zeros(max(by_rank, default=0) + 1, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank))
    shared = spark.sparkContext.broadcast(ranks)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                control, data = coded(shared.value[np.frombuffer(batch.column(4)[row].as_py(), width)])
                yield pa.RecordBatch.from_arrays([*(c.slice(row, 1) for c in batch.columns[:4]), pa.array([control]),
                                                  pa.array([data])], [*_PLAIN.names[:4], "control", "data"])

    (plain.mapInArrow(code, BLOCK).sortWithinPartitions("shard", "start")
     .write.partitionBy("shard").parquet(f"{path}/blocks"))


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (the ids of all documents before it), n_tokens, token_ids (little-endian unsigned 32-bit)."""
    ids = np.zeros(0, "<u4")
    if found := spark.read.parquet(f"{path}/ranks").orderBy("rank").collect():
        ids = np.array([row.token_id for row in found], "<u4")
    shared = spark.sparkContext.broadcast(ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, start, keys, lengths, control, data = (c[row].as_py() for c in batch.columns)
                stops = np.cumsum(lengths)
                own = shared.value[decoded(control, data, int(stops[-1]))].tobytes()
                starts = stops - lengths
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard] * len(keys), pa.int32()), pa.array(start + starts), pa.array(keys, pa.int64()),
                     pa.array(lengths, pa.int64()),
                     pa.array([own[4 * a:4 * b] for a, b in zip(starts, stops)], pa.binary())], schema=_DOCUMENT)

    columns = [part.split()[0] for part in BLOCK.split(", ")]
    blocks = spark.read.schema(BLOCK).parquet(f"{path}/blocks").select(*columns)
    # One row per shard.
    sizes = blocks.groupBy("shard").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return (blocks.mapInArrow(decode, DOCUMENT).join(F.broadcast(offsets), "shard")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "token_ids"))


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as a token file, read it back and digest each document's ids."""
    path = work_path(spark, "token_file")
    write_token_file(spark.read.parquet(f"{sf_dir}/documents.parquet"), path,
                     tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_token_file(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
