"""Packing token sequences under several limits at once.

Each training sequence has room for a number of tokens, of segments (pieces of
documents) and of loss-bearing tokens. Documents are vectors in these dimensions; the
next document for a sequence is the one whose vector has the largest dot product with
the room that is left. A gap that no whole document fits is closed by cutting one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltveil.llm.tokens import chunks, encoder, tokenizer_file

PIECES = ("doc_id long, start long, length long, token_ids binary, doc_tokens long, "
          "sequence_id long, offset long")
_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("token_ids", pa.binary()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64())])
#: Tokens that wait for a place at a time: more give a better choice, at a longer search.
WAITING_TOKENS = 1_000_000
#: Fewer pieces of text than a worker remembers by default, since it also holds the waiting documents.
REMEMBERED_PIECES = 400_000


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


class Packer:
    """Places token runs [start, stop) of documents into sequences.

    The first ``quiet`` tokens of a document (its prompt) bear no loss.
    """

    def __init__(self, limits: Limits):
        self.limits = limits
        self.start = np.zeros(0, np.int64)
        self.stop = np.zeros(0, np.int64)
        self.quiet = np.zeros(0, np.int64)
        self.doc = np.zeros(0, np.int64)

    def add(self, docs: list[int], lengths: list[int], quiet: list[int]) -> None:
        self.doc = np.concatenate([self.doc, np.array(docs, np.int64)])
        self.start = np.concatenate([self.start, np.zeros(len(docs), np.int64)])
        self.stop = np.concatenate([self.stop, np.array(lengths, np.int64)])
        self.quiet = np.concatenate([self.quiet, np.array(quiet, np.int64)])

    def waiting(self) -> int:
        return int((self.stop - self.start).sum())

    def _fitting(self, i: int, tokens: int, loss: int) -> int:
        """How many next tokens of run ``i`` fit into the room."""
        start = int(self.start[i])
        silent = max(0, int(self.quiet[i]) - start)
        return min(int(self.stop[i]) - start, tokens, silent + loss)

    def sequence(self) -> list[tuple[int, int, int]]:
        """The (document, start, length) pieces of the next sequence."""
        limits, pieces = self.limits, []
        tokens, segments, loss = limits.tokens, limits.segments, limits.loss_tokens
        length = self.stop - self.start
        bearing = self.stop - np.maximum(self.start, np.minimum(self.quiet, self.stop))
        left = length > 0
        while tokens and segments and left.any():
            fits = left & (length <= tokens) & (bearing <= loss)
            if fits.any():
                # Short runs cost as much of the segment limit as long ones.
                worth = (length * (tokens / limits.tokens ** 2) + bearing * (loss / limits.loss_tokens ** 2)
                         + segments / limits.segments ** 2)
                i = int(np.argmax(np.where(fits, worth, -1.0)))
            else:
                i = int(np.argmax(np.where(left, length, -1)))
            take = self._fitting(i, tokens, loss)
            if not take:
                # No room for loss: only a run that goes on with its prompt can follow.
                silent = left & (self.quiet > self.start)
                if not silent.any():
                    break
                i = int(np.argmax(silent))
                take = self._fitting(i, tokens, loss)
            start = int(self.start[i])
            pieces.append((int(self.doc[i]), start, take))
            tokens, segments = tokens - take, segments - 1
            loss -= start + take - max(start, min(int(self.quiet[i]), start + take))
            self.start[i] += take
            length[i] -= take
            bearing[i] = self.stop[i] - max(self.start[i], min(self.quiet[i], self.stop[i]))
            left[i] = length[i] > 0
        return pieces

    def drop_placed(self) -> None:
        keep = self.start < self.stop
        self.doc, self.start, self.stop, self.quiet = (x[keep] for x in (self.doc, self.start, self.stop, self.quiet))


def _pack(batches: Iterator[pa.RecordBatch], path: str, end_id: int, limits: Limits) -> Iterator[pa.RecordBatch]:
    codec, end = encoder(path, REMEMBERED_PIECES), np.array([end_id], "<u4").tobytes()
    packer, ids, names = Packer(limits), {}, {}
    sequence, serial = TaskContext.get().partitionId() << 33, 0

    def place(least: int) -> Iterator[pa.RecordBatch]:
        nonlocal sequence
        rows: list[tuple] = []
        waiting = packer.waiting()
        while waiting > least:
            at = 0
            for doc, start, length in packer.sequence():
                own = ids[doc]
                rows.append((names[doc], start, length, own[4 * start:4 * (start + length)],
                             len(own) // 4, sequence, at))
                at += length
            waiting -= at
            sequence += 1
        packer.drop_placed()
        for doc in ids.keys() - set(packer.doc.tolist()):
            del ids[doc], names[doc]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _ARROW.types)], schema=_ARROW)

    for batch in batches:
        keys, texts, prompts = (c.to_pylist() for c in batch.columns)
        for first, run in chunks(texts):
            told = codec.encode([p or "" for p in prompts[first:first + len(run)]])
            new = [p + t + end for p, t in zip(told, codec.encode(run))]
            numbers = list(range(serial, serial + len(new)))
            serial += len(new)
            ids.update(zip(numbers, new))
            names.update(zip(numbers, keys[first:first + len(new)]))
            packer.add(numbers, [len(x) // 4 for x in new], [len(p) // 4 for p in told])
            if packer.waiting() > WAITING_TOKENS:
                # A few long runs stay to choose from.
                yield from place(WAITING_TOKENS // 10)
    yield from place(0)


def packed_sequences(df: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits(),
                     id_col: str = "doc_id", text_col: str = "text", prompt_col: str | None = None) -> DataFrame:
    """Cut and pack all texts into sequences; one row per piece, with its token ids.

    ``token_ids`` holds little-endian unsigned 32-bit ids; ``end_id`` follows each text.
    A NULL text counts as empty and still has its end id. Repeated ids are packed as
    often as they occur. With ``prompt_col``, that text comes first and bears no loss.
    Every partition packs its own documents, so nothing is shuffled and at most one
    sequence per partition is short.
    """
    rows = df.select(F.col(id_col).cast("long"), F.col(text_col),
                     F.col(prompt_col) if prompt_col else F.lit(None).cast("string").alias("prompt"))
    return rows.mapInArrow(lambda batches: _pack(batches, tokenizer, end_id, limits), PIECES)


def pack_documents(spark, sf_dir: str) -> DataFrame:
    """Pack the corpus into sequences of 2048 tokens; one digest row per piece."""
    pieces = packed_sequences(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                              tokenizer_file("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
