"""Language identification with a blended-spectrum string kernel.

Two texts are as similar as the share of character n-grams (n = 1 to 3) that both hold,
however often. A bounded sample of landmark texts stands for all training texts
(Nyström), and one kernel ridge regression per language separates it from the rest.
Scoring a batch is a product of its n-gram presence matrix with the landmarks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ORDERS = (1, 2, 3)
#: N-grams are told apart by this many bits of a multiplicative hash.
HASH_BITS = 18
#: Characters whose n-grams are looked up together.
CHUNK_CHARS = 250_000
#: A language's texts are sampled in so many parts first.
PARTS = 64
UNKNOWN = "und"
PREDICTION = "lang_pred string, score double"


def held_out(id_col: str, parts: int, rest: int) -> Column:
    """Whether a row belongs to the part of all ids that no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == rest


def _grams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, hashed n-gram) of every n-gram of every order."""
    sizes = [len(t) for t in texts]
    owner = np.repeat(np.arange(len(texts)), sizes)
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    grams = np.zeros(len(codes), np.uint64)
    for n in ORDERS:
        grams = grams[:len(codes) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1:] + np.uint64(n)
        hashed = (grams * np.uint64(0xD1B54A32D192ED03)) >> np.uint64(64 - HASH_BITS)
        inside = owner[:len(grams)] == owner[n - 1:]
        yield owner[:len(grams)][inside], hashed[inside]
        if len(grams) <= 1:
            return


def _batches(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK_CHARS or i - start >= 255 or i == len(texts) - 1:
            yield start, [t.lower() for t in texts[start:i + 1]]
            start, size = i + 1, 0


def presence(texts: list[str], columns: np.ndarray, width: int) -> np.ndarray:
    """A row per text: which n-grams it holds, scaled to unit length.

    ``columns`` maps a hashed n-gram to its column; column 0 takes all others and is dropped.
    """
    held = np.zeros((len(texts), width), np.float32)
    for owner, hashed in _grams(texts):
        held[owner, columns[hashed]] = 1
    held = held[:, 1:]
    return held / np.sqrt(np.maximum(held.sum(axis=1, keepdims=True), 1))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    columns: np.ndarray
    #: The landmarks' presence rows times their regression coefficients, by language.
    weights: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text, and its regression score within 0 and 1."""
        names, scores = [], []
        for _, run in _batches(texts):
            found = presence(run, self.columns, len(self.weights) + 1) @ self.weights
            names += [self.languages[i] for i in found.argmax(axis=1)]
            scores += np.clip(found.max(axis=1), 0, 1).tolist()
        return names, scores

    def known(self, texts: list[str]) -> list[float]:
        """The share of each text's n-grams that any landmark holds."""
        shares = []
        for _, run in _batches(texts):
            held, total = np.zeros(len(run)), np.zeros(len(run))
            for owner, hashed in _grams(run):
                held += np.bincount(owner, self.columns[hashed] > 0, len(run))
                total += np.bincount(owner, minlength=len(run))
            shares += (held / np.maximum(total, 1)).tolist()
        return shares


def fit_languages(texts: list[str], languages: list[str], landmarks: int = 50, ridge: float = 0.1) -> LanguageModel:
    """Fit the classifier; the first ``landmarks`` texts of each language stand for all."""
    names = sorted(set(languages))
    chosen = [i for name in names for i in [k for k, x in enumerate(languages) if x == name][:landmarks]]
    seen = np.zeros(1 << HASH_BITS, bool)
    for _, run in _batches([texts[i] for i in chosen]):
        for _, hashed in _grams(run):
            seen[hashed] = True
    columns = np.where(seen, np.cumsum(seen), 0).astype(np.int32)
    width = int(seen.sum()) + 1
    rows = np.concatenate([presence(run, columns, width) for _, run in _batches([texts[i] for i in chosen])])
    values, vectors = np.linalg.eigh((rows @ rows.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    mapped = np.concatenate([presence(run, columns, width) @ rows.T for _, run in _batches(texts)]) @ whiten
    targets = np.array(languages)[:, None] == np.array(names)
    # Every language weighs the same, however many examples it has.
    weight = 1 / targets.sum(axis=0)[targets.argmax(axis=1)]
    gram = (mapped * weight[:, None]).T @ mapped + ridge / len(texts) * np.eye(mapped.shape[1])
    solved = np.linalg.solve(gram, (mapped * weight[:, None]).T @ targets)
    return LanguageModel(names, columns, (rows.T @ (whiten @ solved)).astype(np.float32))


def learn_languages(df: DataFrame, per_language: int = 400, id_col: str = "doc_id",
                    text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Fit on at most ``per_language`` labelled texts of each language, chosen by hashed id.

    Rows without a language or a letter teach nothing; without any, there is no model.
    """
    labelled = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")) \
        .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    ids = labelled.select("id", "lang")
    # A language may hold most rows, so its parts are cut before they meet in one task.
    for part in (["lang", F.pmod(F.xxhash64("id"), F.lit(PARTS))], ["lang"]):
        order = Window.partitionBy(*part).orderBy(F.xxhash64("id"), "id")
        ids = ids.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language).drop("n")
    # At most per_language ids for each language.
    rows = labelled.join(F.broadcast(ids.select("id")), "id", "left_semi").orderBy(F.xxhash64("id"), "id").collect()
    return fit_languages([r.text for r in rows], [r.lang for r in rows]) if rows else None


def once(function: Callable[..., Column]) -> Callable[..., Column]:
    """The function, called once for each row even where a filter and the result both use it.

    Spark repeats a deterministic call on either side of the filter, in Python workers of its own.
    """
    return function.asNondeterministic()


def language_of(spark: SparkSession, model: LanguageModel | None, text: Column) -> Column:
    """A struct of ``lang_pred`` and ``score`` for a whole text.

    A NULL text, one without a letter, and any text without a model is ``und`` with score 0.
    A score near 0 means that the text is like none of the learned languages.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(PREDICTION)
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = shared.value.predict(texts.tolist())
        return pd.DataFrame({"lang_pred": names, "score": scores})

    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(has_letter, once(predict)(F.coalesce(text, F.lit("")))).otherwise(unknown)


def known_share(spark: SparkSession, model: LanguageModel | None, text: Column) -> Column:
    """The share of a text's n-grams that the learned languages have, whatever its length.

    Only letters and the gaps between words count. A NULL text, one without a letter, and
    any text without a model has share 0.
    """
    if model is None:
        return F.lit(0.0)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def known(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.known(texts.tolist()), dtype="float64")

    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    letters = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}\p{M}]+", " ")
    return F.when(has_letter, once(known)(letters)).otherwise(0.0)


def document_languages(spark, sf_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "text", "lang", held_out("doc_id", 5, 0).alias("held_out"))
    model = learn_languages(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language_of(spark, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
