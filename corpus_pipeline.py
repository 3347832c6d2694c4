"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of tables) and returns what it keeps; its result is
written and read again before the next one starts. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltveil.llm.decontaminate import contained_items
from saltveil.llm.language import known_share, language_of, learn_languages
from saltveil.llm.packing import packed_sequences
from saltveil.llm.secrets import without_secrets
from saltveil.llm.simhash import row_key, whole_row, without_near_duplicates
from saltveil.llm.storage import stored
from saltveil.llm.tokens import tokenizer_file

#: A text of which less is known is mostly made of what no learned language has.
LEAST_KNOWN_SHARE = 0.5
#: From this score on, a text is taken to be in the language that it is told to be, whatever its label says.
SURE_SCORE = 0.5


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters, those like none of the labelled languages, and those labelled as another language.

    A text without a label gets the language that it is surely in.
    """
    model = learn_languages(docs)
    told = language_of(spark, model, F.col("text"))
    found = docs.select(whole_row(docs), known_share(spark, model, F.col("text")).alias("known"), told.alias("told"))
    sure = F.when(F.col("told.score") >= SURE_SCORE, F.col("told.lang_pred"))
    kept = found.where((F.col("known") >= LEAST_KNOWN_SHARE) & F.coalesce(F.col("row.lang") == sure, F.lit(True)))
    return kept.withColumn("lang", F.coalesce("row.lang", sure)).select(
        *[F.col("lang") if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns])


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, as one row."""
    return without_near_duplicates(docs, shingle=3)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    keyed = docs.select(row_key().alias("key"), "text", whole_row(docs))
    leaks = contained_items(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), doc_id="key")
    # Stored, so that Spark knows their size: few enough are sent to the texts, which then stay where they are.
    leaking = stored(leaks.select(F.col("doc_id").alias("key")).distinct(), "leaking_documents")
    return keyed.select("key", "row").join(leaking, "key", "left_anti").select("row.*")


def redacted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by their kind in brackets."""
    return without_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack the texts into sequences of 2048 tokens, a row per piece."""
    return packed_sequences(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("known languages", known_languages),
    ("near duplicates", one_of_near_duplicates),
    ("benchmark items", without_benchmark_items),
    ("secrets", redacted),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
