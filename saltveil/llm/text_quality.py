"""Text quality scores: ridge regression on random Fourier features, calibrated.

Each text becomes a few statistics (shares of letters, capitals and symbols, repeated
words and lines). Random cosines of them approximate a Gaussian kernel; every task sums
its part of the normal equations, so fitting reads all labelled rows and sends a
fixed-size sum. Isotonic regression turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltveil.llm.language import held_out
from saltveil.llm.storage import stored

STATISTICS = ("log_length", "lower", "upper", "digits", "spaces", "breaks", "marks", "symbols", "other",
              "word_length", "word_spread", "distinct_words", "distinct_pairs", "distinct_lines", "line_length",
              "words_with_symbols")
#: Random cosines; the normal equations have as many rows and columns, and one more.
COSINES = 128
SEED = 7
#: Raw scores are calibrated in steps of this width, from -1 to 2.
STEP = 0.001


def _byte_classes() -> np.ndarray:
    """A column for each class of bytes, in the order of STATISTICS from ``lower`` on."""
    kinds = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r\v\f", ".,;:'\"-?()"]
    table = np.zeros((256, 8))
    for i, kind in enumerate(kinds):
        table[np.frombuffer(kind.encode(), np.uint8), i] = 1
    table[:128, 6] = table[:128, :6].sum(axis=1) == 0
    table[128:, 7] = 1
    return table


CLASSES = _byte_classes()


def statistics(text: bytes | None) -> list[float]:
    """The STATISTICS of one text; NULL counts as empty, for which all are 0."""
    if not text:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    lines = [line for line in text.split(b"\n") if line]
    sizes = np.fromiter(map(len, words), np.float64, len(words)) if words else np.zeros(1)
    n = max(len(words), 1)
    # A share of distinct words falls with length, so it is taken in runs of 100.
    runs = [words[i:i + 100] for i in range(0, len(words), 100)]
    distinct = sum(len(set(run)) for run in runs) / n
    pairs = sum(len(set(zip(run, run[1:]))) for run in runs) / n
    odd = sum(not word[-1:].isalnum() and word[-2:-1] in (b"!", b"*", b"#", b"$", b"%", b"&") for word in words) / n
    return [float(np.log(len(text))), *(counts @ CLASSES / len(text)), float(sizes.mean()), float(sizes.std()),
            distinct, pairs, len(set(lines)) / max(len(lines), 1), float(np.log1p(len(text) / max(len(lines), 1))), odd]


def text_statistics(df: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` and a column for each of STATISTICS, over whole texts."""
    kept = df.select(*keep)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema]
                       + [f"{name} double" for name in STATISTICS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.array([statistics(x.as_py()) for x in batch.column(len(keep))]).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], *(pa.array(np.ascontiguousarray(c)) for c in table.T)], [*keep, *STATISTICS])

    return df.select(*keep, F.col(text_col).cast("binary").alias("_text")).mapInArrow(run, schema)


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    #: Raw scores and their probabilities, both ascending; set after calibration.
    raw: np.ndarray | None = None
    probability: np.ndarray | None = None

    def cosines(self, table: np.ndarray) -> np.ndarray:
        """Random Fourier features of a Gaussian kernel, and a constant."""
        random = np.random.default_rng(SEED)
        waves = random.normal(size=(len(STATISTICS), COSINES)) / np.sqrt(len(STATISTICS))
        # Far outliers would only alias into the periods of the cosines.
        scaled = np.clip((table - self.mean) / self.spread, -5, 5)
        turned = scaled @ waves + random.uniform(0, 2 * np.pi, COSINES)
        return np.column_stack([np.sqrt(2 / COSINES) * np.cos(turned), np.ones(len(table))])

    def scores(self, table: np.ndarray) -> np.ndarray:
        raw = np.clip(self.cosines(table) @ self.weights, -1, 2)
        return raw if self.raw is None else np.interp(raw, self.raw, self.probability)


def _table(batch: pa.RecordBatch, first: int) -> np.ndarray:
    return np.column_stack([c.to_numpy() for c in batch.columns[first:]])


def _with_score(df: DataFrame, model: QualityModel, keep: list[str]) -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast(model)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keep).schema] + ["score double"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(_table(batch, len(keep))) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(scores)], [*keep, "score"])

    return df.select(*keep, *STATISTICS).mapInArrow(run, schema)


def isotonic(counts: np.ndarray, means: np.ndarray) -> np.ndarray:
    """The closest ascending values to ``means`` under weights ``counts`` (pool adjacent violators)."""
    pools: list[list[float]] = []
    for n, mean in zip(counts, means):
        pools.append([float(n), float(mean), 1])
        while len(pools) > 1 and pools[-2][1] >= pools[-1][1]:
            n2, m2, k2 = pools.pop()
            n1, m1, k1 = pools.pop()
            pools.append([n1 + n2, (n1 * m1 + n2 * m2) / (n1 + n2), k1 + k2])
    return np.repeat([m for _, m, _ in pools], [int(k) for _, _, k in pools])


def fit_quality(rows: DataFrame, ridge: float = 1e-3) -> QualityModel | None:
    """Fit on all rows of STATISTICS and a 0/1 ``label``; None without rows."""
    moments = rows.select(F.count("*").alias("n"), *[f(s).alias(f"{s}_{f.__name__}") for s in STATISTICS
                                                     for f in (F.avg, F.stddev_pop)]).first()
    if not moments.n:
        return None
    blank = QualityModel(np.array([moments[f"{s}_avg"] for s in STATISTICS]),
                         np.array([moments[f"{s}_stddev_pop"] or 1.0 for s in STATISTICS]), np.zeros(COSINES + 1))
    size = COSINES + 1
    upper = np.triu_indices(size)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        square, right = np.zeros((size, size)), np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                found = blank.cosines(_table(batch, 1))
                square += found.T @ found
                right += found.T @ batch.column(0).to_numpy()
        values = np.concatenate([square[upper], right])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["cell", "value"])

    cells = (rows.select(F.col("label").cast("double"), *STATISTICS).mapInArrow(sums, "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").collect())
    values = np.array([c.value for c in cells])
    square = np.zeros((size, size))
    square[upper] = values[:-size]
    square = square + np.triu(square, 1).T
    weights = np.linalg.solve(square + ridge * moments.n * np.eye(size) / size, values[-size:])
    model = QualityModel(blank.mean, blank.spread, weights)
    steps = (_with_score(rows, model, ["label"]).groupBy(F.round(F.col("score") / STEP).alias("step"))
             .agg(F.count("*").alias("n"), F.avg("label").alias("mean")).orderBy("step").collect())
    raw = np.array([s.step for s in steps]) * STEP
    return QualityModel(blank.mean, blank.spread, weights, raw,
                        isotonic(np.array([s.n for s in steps]), np.array([s["mean"] for s in steps])))


def document_quality(spark, sf_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of two thirds of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("held_out", held_out("doc_id", 3, 1))
    labels = (spark.read.parquet(f"{sf_dir}/labels.parquet").where(F.col("quality").isNotNull())
              .select("doc_id", F.col("quality").alias("label")))
    known = stored(text_statistics(docs, ["doc_id", "held_out"]), "text_statistics")
    model = fit_quality(known.where(~F.col("held_out")).join(labels, "doc_id"))
    if model is None:
        scored = known.select("doc_id", "held_out", F.lit(0.5).alias("score"))
    else:
        scored = _with_score(known, model, ["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
