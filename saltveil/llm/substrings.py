"""Removing long byte strings that occur more than once, by distributed prefix doubling.

Suffixes that share a long prefix lie side by side in a suffix array. Prefix doubling
ranks all positions by a short prefix, then ranks pairs of neighbouring ranks, doubling
the length each time, and drops a position as soon as its prefix is unique. Ranking
every byte would move many times the text, so ranks start at anchors: positions that
the text around them selects, the same ones in equal strings. A string of the wanted
length holds at least two whole stretches between anchors, so each one that repeats has a
repeated pair of stretches. Where pairs repeat, strings of full length are then compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saltveil.llm.passages import PACKED, PACKED_SCHEMA, PLACE, SPAN, SPANS, runs, sliding_min
from saltveil.llm.storage import stored

#: Bytes whose hash decides whether a position is an anchor; a power of two.
MER = 16
CHUNK_BYTES = 1_500_000
BUCKET_BYTES = 4_000_000
#: Bytes of strings for each byte of repeated text, about.
OVERLAP = 3
#: A prefix shared by very many positions is counted in so many parts first.
PARTS = 64

ANCHORS = "doc_id long, number int, at int, rank long, known boolean, part int"
_ANCHORS = pa.schema([("doc_id", pa.int64()), ("number", pa.int32()), ("at", pa.int32()), ("rank", pa.int64()),
                      ("known", pa.bool_()), ("part", pa.int32())])
_POSITION = np.uint64((1 << 28) - 1)
_FACTORS = (0x9E3779B97F4A7C15, 0xD1B54A32D192ED03)
_BYTES = np.random.default_rng(0).integers(0, 1 << 63, (2, 256), dtype=np.uint64)


def _power(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Chunk:
    """Documents side by side, with hashes of all their substrings."""

    def __init__(self, docs: list[int], texts: list[bytes]):
        self.text = b"".join(texts)
        self.data = np.frombuffer(self.text, np.uint8)
        sizes = np.array([len(t) for t in texts])
        self.row = np.repeat(np.arange(len(texts)), sizes)
        self.first = np.cumsum(sizes) - sizes
        self.docs = np.array(docs, np.int64)
        self.sums: list[tuple[np.ndarray, np.ndarray]] = []
        for factor, values in zip(_FACTORS, _BYTES):
            total = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(values[self.data] * _power(factor, len(self.data)), out=total[1:])
            self.sums.append((total, _power(pow(factor, -1, 1 << 64), len(self.data) + 1)))

    def hashes(self, start: np.ndarray, stop: np.ndarray, which: int = 0) -> np.ndarray:
        """A 64-bit hash of each substring, one of two independent ones."""
        total, back = self.sums[which]
        return (total[stop] - total[start]) * back[start]

    def mers(self) -> np.ndarray:
        """A mixed hash of the MER bytes from each position on."""
        out, step, factor = _BYTES[0][self.data], 1, _FACTORS[0]
        while step < MER:
            out = out[:-step] * np.uint64(factor) + out[step:]
            step, factor = 2 * step, factor * factor % (1 << 64)
        out ^= out >> np.uint64(31)
        out *= np.uint64(_FACTORS[1])
        return out ^ (out >> np.uint64(29))

    def whole(self, width: int) -> np.ndarray:
        """The starts of all strings of ``width`` bytes that lie in one document."""
        return np.flatnonzero(self.row[:len(self.row) - width + 1] == self.row[width - 1:])

    def anchors(self, mers: np.ndarray, reach: int) -> np.ndarray:
        """For each position, the one with the smallest hash among the next ``reach``."""
        keys = (mers & ~_POSITION) | np.arange(len(mers), dtype=np.uint64)
        return (sliding_min(keys, reach) & _POSITION).astype(np.int64)


def _chunks(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[tuple[Chunk, list]]:
    """Chunks of the documents with at least ``least`` bytes, and what else the rows hold."""
    docs, texts, more, size = [], [], [], 0
    for batch in batches:
        for doc, text, *rest in zip(*batch.columns):
            data = text.as_py()
            if len(data) < least:
                continue
            docs.append(doc.as_py())
            texts.append(data)
            more.append(rest)
            size += len(data)
            if size >= CHUNK_BYTES:
                yield Chunk(docs, texts), more
                docs, texts, more, size = [], [], [], 0
    if docs:
        yield Chunk(docs, texts), more


def _repeats(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which strings occur more than once by their two hashes, and which come first of their kind."""
    order = np.argsort(first, kind="stable")
    same = np.diff(first[order]) == 0
    if (np.diff(second[order])[same] != 0).any():
        order = np.lexsort((second, first))
        same = (np.diff(first[order]) == 0) & (np.diff(second[order]) == 0)
    many, leads = np.zeros(len(order), bool), np.ones(len(order), bool)
    many[order[1:][same]] = True
    many[order[:-1][same]] = True
    leads[order[1:][same]] = False
    return many, leads


def _anchor_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The stretches between anchors, ranked by a hash of their text."""
    reach = (length - MER) // 3
    for chunk, _ in _chunks(batches, length):
        chosen = chunk.anchors(chunk.mers(), reach)[chunk.whole(reach + MER - 1)]
        at = chosen[np.concatenate([[True], np.diff(chosen) != 0])]
        row = chunk.row[at]
        follows = np.flatnonzero(row[:-1] == row[1:])
        start, stop, row = at[follows], at[follows + 1] + MER, row[follows]
        rank = chunk.hashes(start, stop) ^ (stop - start).astype(np.uint64)
        many, leads = _repeats(rank, rank)
        # Of the stretches that repeat within a chunk, one is enough to meet other chunks.
        part = np.where(leads, 0, 1 + np.arange(len(rank)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(chunk.docs[row]), pa.array(follows.astype(np.int32)),
             pa.array((start - chunk.first[row]).astype(np.int32)), pa.array(rank.view(np.int64)),
             pa.array(many), pa.array(part.astype(np.int32))], schema=_ANCHORS)


def _repeated(df: DataFrame, part: Column) -> DataFrame:
    """The rows whose rank occurs again; rows of one rank and part 0 are compared together."""
    count = F.count("*").over(Window.partitionBy("rank", part))
    return df.withColumn("again", count > 1).where(F.col("known") | F.col("again")).drop("again")


def repeated_pairs(docs: DataFrame, length: int) -> DataFrame:
    """doc_id, at: the anchors from which two stretches of text occur elsewhere too."""
    singles = docs.mapInArrow(lambda batches: _anchor_rows(batches, length), ANCHORS)
    singles = _repeated(singles, F.col("part"))
    # Ranks of length one become ranks of length two; a stretch after which a unique one follows drops out.
    following = F.lead(F.struct("number", "rank")).over(Window.partitionBy("doc_id").orderBy("number"))
    pairs = (singles.withColumn("next", following).where(F.col("next.number") == F.col("number") + 1)
             .select("doc_id", "at", F.xxhash64("rank", "next.rank").alias("rank")))
    # Parts keep a very common pair from meeting in one task: its first row per part meets the others.
    local = Window.partitionBy("rank", F.pmod(F.xxhash64("doc_id", "at"), F.lit(PARTS))).orderBy("doc_id", "at")
    pairs = (pairs.withColumn("place", F.row_number().over(local)).withColumn("after", F.lead("at").over(local))
             .withColumn("known", (F.col("place") > 1) | F.col("after").isNotNull()))
    spread = F.when(F.col("place") == 1, F.lit(0)).otherwise(F.xxhash64("doc_id", "at"))
    return _repeated(pairs, spread).select("doc_id", "at")


def _pack(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Strings that may repeat, dealt by their smallest mer, a row per chunk and bucket."""
    reach = (length - MER) // 3
    squeeze = zstandard.ZstdCompressor(level=1).compress
    for chunk, more in _chunks(batches, length):
        mers = chunk.mers()
        wanted = np.zeros(len(chunk.data), bool)
        wanted[np.concatenate([first + ats.values.to_numpy() for first, (ats,) in zip(chunk.first, more)])] = True
        starts = chunk.whole(length)
        starts = starts[wanted[chunk.anchors(mers, reach)[starts]]]
        if not len(starts):
            continue
        many, leads = _repeats(chunk.hashes(starts, starts + length), chunk.hashes(starts, starts + length, 1))
        row = chunk.row[starts]
        decided = runs(row[many], starts[many], length)
        least = sliding_min(mers, length - MER + 1)[starts]
        starts, least, row = starts[leads], least[leads], row[leads]
        new = np.concatenate([[True], (np.diff(starts) != 1) | (np.diff(least) != 0) | (np.diff(row) != 0)])
        first = np.flatnonzero(new)
        last = np.concatenate([first[1:], [len(starts)]]) - 1
        places = np.zeros(len(first), PLACE)
        places["doc"], places["start"] = chunk.docs[row[first]], starts[first] - chunk.first[row[first]]
        places["words"] = starts[last] - starts[first] + length
        bucket = (least[first] % np.uint64(buckets)).astype(np.int64)
        begin, end = starts[first].tolist(), (starts[last] + length).tolist()
        by_bucket = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[by_bucket], prepend=-1, append=-1))
        rows = [(int(bucket[group[0]]), squeeze(b"".join([chunk.text[begin[i]:end[i]] for i in group.tolist()])),
                 squeeze(places[group].tobytes()), None)
                for group in (by_bucket[a:b] for a, b in zip(cuts[:-1], cuts[1:]))]
        if len(decided):
            shift = chunk.first[decided["doc"]]
            decided["start"] -= shift.astype(np.int32)
            decided["stop"] -= shift.astype(np.int32)
            decided["doc"] = chunk.docs[decided["doc"]]
            rows.append((int(chunk.docs[0]) % buckets, None, None, decided.tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), PACKED_SCHEMA.types)], schema=PACKED_SCHEMA)


def _compare(table: pa.Table, length: int) -> pa.Table:
    """The spans of a bucket's strings that occur more than once, and those decided before."""
    known = [np.frombuffer(x.as_py(), SPAN) for x in table["decided"] if x.is_valid]
    expand = zstandard.ZstdDecompressor().decompress
    text = b"".join([expand(x.as_py()) for x in table["strings"] if x.is_valid])
    if text:
        places = np.frombuffer(b"".join([expand(x.as_py()) for x in table["places"] if x.is_valid]), PLACE)
        chunk = Chunk([0], [text])
        windows = places["words"] - length + 1
        string = np.repeat(np.arange(len(places)), windows)
        inside = np.arange(len(string)) - np.repeat(np.cumsum(windows) - windows, windows)
        starts = (np.cumsum(places["words"], dtype=np.int64) - places["words"])[string] + inside
        many, _ = _repeats(chunk.hashes(starts, starts + length), chunk.hashes(starts, starts + length, 1))
        known.append(runs(places["doc"][string][many], (places["start"][string] + inside)[many].astype(np.int32), length))
    spans = np.concatenate([np.zeros(0, SPAN), *known])
    return pa.table({"doc_id": spans["doc"].copy(), "start": spans["start"].copy(), "stop": spans["stop"].copy()})


def repeated_strings(df: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, start, stop: byte spans (stop exclusive) covered by strings of ``length`` bytes that occur again.

    Strings repeat within a document or across documents, never over an edge between
    two. Spans may overlap. Texts shorter than ``length``, and NULL ones, have none.
    """
    docs = df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text")).dropna()
    pairs = stored(repeated_pairs(docs, length).groupBy("doc_id").agg(F.collect_list("at").alias("ats")), "repeated_pairs")
    stretch = length / 6
    size = (pairs.agg(F.sum(F.size("ats"))).first()[0] or 0) * stretch
    buckets = math.ceil((size * OVERLAP + 1) / BUCKET_BYTES)
    packed = docs.join(pairs, "doc_id").mapInArrow(lambda batches: _pack(batches, length, buckets), PACKED)
    return packed.groupBy("bucket").applyInArrow(lambda table: _compare(table, length), SPANS)


def without_repeated_strings(df: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept: every text without its repeated strings.

    ``kept`` is binary, since a cut may fall inside a character. Ids must be unique, but
    for exact repeats of a row, which repeat each other.
    """
    spans = (repeated_strings(df, length, id_col, text_col).groupBy("doc_id")
             .agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    docs = df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                data = text.as_py() or b""
                if not spans.is_valid:
                    rows.append((len(data), 0, 0, data))
                    continue
                edges = np.zeros(len(data) + 1, np.int64)
                np.add.at(edges, spans.values.field(0).to_numpy(), 1)
                np.add.at(edges, spans.values.field(1).to_numpy(), -1)
                gone = np.cumsum(edges)[:-1] > 0
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                rows.append((len(data), len(data) - len(kept), int((np.diff(gone, prepend=False) & gone).sum()), kept))
            sizes, removed, n_spans, kept = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in (sizes, removed, n_spans)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(spans, "doc_id", "left").mapInArrow(
        keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def deduplicated_substrings(spark, sf_dir: str) -> DataFrame:
    """How many bytes of each document repeat 400-byte strings, and a digest of the rest."""
    found = without_repeated_strings(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
