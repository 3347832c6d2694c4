"""Removing word passages that an earlier document already holds.

Every window of 13 words is compared with all others. Windows are dealt to buckets by
their minimiser, the smallest hash of two words in a row inside them. Neighbouring
windows mostly share it, so such a run travels as one string, about three times the
text in all instead of thirteen. Sorting the windows of a bucket then counts them exactly.

Windows that an earlier document of the same chunk of input holds are decided before
anything is sent, so many copies of a passage send few strings.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

WINDOW = 13
MER = 2
#: Bytes of text looked at together, and bytes of strings in a bucket.
CHUNK_BYTES = 4_000_000
BUCKET_BYTES = 12_000_000
#: Words that strings hold for each word of text, at most.
OVERLAP = 3

PACKED = "bucket long, strings binary, places binary, decided binary"
PACKED_SCHEMA = pa.schema([("bucket", pa.int64()), ("strings", pa.binary()), ("places", pa.binary()), ("decided", pa.binary())])
SPANS = "doc_id long, start int, stop int"
PLACE = np.dtype([("doc", "<i8"), ("start", "<i4"), ("words", "<i4")])
SPAN = np.dtype([("doc", "<i8"), ("start", "<i4"), ("stop", "<i4")])


def word_numbers(text: bytes) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(number, first byte) of each word, and the distinct words; every word ends with one space."""
    stops = np.flatnonzero(np.frombuffer(text, np.uint8) == 32) + 1
    edges = np.concatenate([[0], stops])
    words = pa.Array.from_buffers(pa.binary(), len(stops), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(text)])
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(), edges, coded.dictionary


def rolled(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` values in a row."""
    n = len(values) - width + 1
    out = values[:n].copy()
    for k in range(1, width):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += values[k:k + n]
    return out ^ (out >> np.uint64(29))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:])


def first_holder(numbers: np.ndarray, starts: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each window (first words at ``starts``), the smallest document with the same words."""
    if not len(starts):
        return docs
    seed = 0
    while True:
        random = np.random.default_rng(seed).integers(0, 1 << 63, int(numbers.max()) + 1, dtype=np.uint64)
        hashed = rolled(random[numbers], WINDOW)[starts]
        order = np.lexsort((docs, hashed))
        same = np.flatnonzero(np.diff(hashed[order]) == 0)
        a, b = starts[order[same]], starts[order[same + 1]]
        if all((numbers[a + k] == numbers[b + k]).all() for k in range(WINDOW)):
            break
        seed += 1  # two different windows had one hash
    first = np.arange(len(order))
    first[same + 1] = 0
    holder = np.empty_like(docs)
    holder[order] = docs[order[np.maximum.accumulate(first)]]
    return holder


def runs(docs: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """The spans that windows at ``starts`` cover; neighbours in sequence are joined."""
    if not len(starts):
        return np.zeros(0, SPAN)
    new = np.concatenate([[True], (np.diff(docs) != 0) | (np.diff(starts) != 1)])
    last = np.concatenate([np.flatnonzero(new)[1:] - 1, [len(starts) - 1]])
    spans = np.zeros(len(last), SPAN)
    spans["doc"], spans["start"], spans["stop"] = docs[new], starts[new], starts[last] + width
    return spans


def _pack(docs: list[int], texts: list[bytes], buckets: int) -> Iterator[pa.RecordBatch]:
    """The strings of one chunk of documents, a row per bucket."""
    order = sorted(range(len(docs)), key=docs.__getitem__)
    lines = [b" ".join([*texts[i].split(), b""]) for i in order]
    text = b"".join(lines)
    sizes = np.array([line.count(b" ") for line in lines])
    if len(text) == 0 or sizes.max() < WINDOW:
        return
    owner = np.repeat(np.array([docs[i] for i in order], np.int64), sizes)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    row = np.repeat(np.arange(len(sizes)), sizes)
    numbers, edges, distinct = word_numbers(text)
    starts = np.flatnonzero(row[:len(row) - WINDOW + 1] == row[WINDOW - 1:])
    earlier = first_holder(numbers, starts, owner[starts]) < owner[starts]
    decided = runs(owner[starts[earlier]], place[starts[earlier]].astype(np.int32), WINDOW)

    hashes = np.fromiter((xxh64_intdigest(w.as_buffer()) for w in distinct), np.uint64, len(distinct))
    least = sliding_min(rolled(hashes[numbers], MER), WINDOW - MER + 1)
    starts = starts[~earlier]
    least = least[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) != 1) | (np.diff(least) != 0) | (np.diff(row[starts]) != 0)
    first = np.flatnonzero(new)
    last = np.concatenate([first[1:] - 1, [len(starts) - 1]]) if len(first) else first
    bucket = (least[first] % np.uint64(buckets)).astype(np.int64)
    places = np.zeros(len(first), PLACE)
    places["doc"], places["start"] = owner[starts[first]], place[starts[first]]
    places["words"] = starts[last] - starts[first] + WINDOW
    begin, end = edges[starts[first]].tolist(), edges[starts[last] + WINDOW].tolist()

    by_bucket = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[by_bucket], prepend=-1, append=-1))
    squeeze = zstandard.ZstdCompressor(level=3).compress
    rows = [(int(bucket[group[0]]), squeeze(b"".join([text[begin[i]:end[i]] for i in group.tolist()])),
             squeeze(places[group].tobytes()), None)
            for group in (by_bucket[a:b] for a, b in zip(cuts[:-1], cuts[1:]))]
    if len(decided):
        rows.append((docs[0] % buckets, None, None, decided.tobytes()))
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), PACKED_SCHEMA.types)], schema=PACKED_SCHEMA)


def packed_windows(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    docs, texts, size = [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0), batch.column(1)):
            docs.append(doc.as_py())
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= CHUNK_BYTES:
                yield from _pack(docs, texts, buckets)
                docs, texts, size = [], [], 0
    if docs:
        yield from _pack(docs, texts, buckets)


def _compare(table: pa.Table) -> pa.Table:
    """The spans of a bucket's windows that an earlier document holds, and those decided before."""
    known = [np.frombuffer(x.as_py(), SPAN) for x in table["decided"] if x.is_valid]
    expand = zstandard.ZstdDecompressor().decompress
    strings = b"".join([expand(x.as_py()) for x in table["strings"] if x.is_valid])
    if strings:
        places = np.frombuffer(b"".join([expand(x.as_py()) for x in table["places"] if x.is_valid]), PLACE)
        numbers, _, _ = word_numbers(strings)
        windows = places["words"] - WINDOW + 1
        string = np.repeat(np.arange(len(places)), windows)
        inside = np.arange(len(string)) - np.repeat(np.cumsum(windows) - windows, windows)
        starts = (np.cumsum(places["words"], dtype=np.int64) - places["words"])[string] + inside
        docs = places["doc"][string]
        earlier = first_holder(numbers, starts, docs) < docs
        known.append(runs(docs[earlier], (places["start"][string] + inside)[earlier].astype(np.int32), WINDOW))
    spans = np.concatenate([np.zeros(0, SPAN), *known])
    return pa.table({"doc_id": spans["doc"].copy(), "start": spans["start"].copy(), "stop": spans["stop"].copy()})


def repeated_spans(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, start, stop: runs of words (stop exclusive) that windows held by smaller ids cover.

    Spans of one document may overlap. Words are runs of anything but ASCII white space;
    NULL texts and those shorter than a window have no spans.
    """
    docs = df.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary")).dropna()
    size = docs.agg(F.sum(F.octet_length(docs.columns[1]))).first()[0] or 0
    buckets = math.ceil((size * OVERLAP + 1) / BUCKET_BYTES)
    packed = docs.mapInArrow(lambda batches: packed_windows(batches, buckets), PACKED)
    return packed.groupBy("bucket").applyInArrow(_compare, SPANS)


def without_repeated_passages(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_words, n_removed, kept: every text without the words of repeated passages.

    ``kept`` joins the other words with single spaces. Ids must be unique, but for exact
    repeats of a row.
    """
    spans = (repeated_spans(df, id_col, text_col).groupBy("doc_id")
             .agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    docs = df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or b"").split()
                total = len(words)
                if spans.is_valid:
                    edges = np.zeros(total + 1, np.int64)
                    np.add.at(edges, spans.values.field(0).to_numpy(), 1)
                    np.add.at(edges, spans.values.field(1).to_numpy(), -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0).tolist()]
                rows.append((total, total - len(words), b" ".join(words)))
            total, removed, kept = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.binary()).cast(pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept"])

    return docs.join(spans, "doc_id", "left").mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept string")


def deduplicated_passages(spark, sf_dir: str) -> DataFrame:
    """How many words of each document repeat earlier documents, and a digest of the rest."""
    found = without_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
