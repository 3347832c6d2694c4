"""Finding benchmark items inside training documents.

A short item inside a long document shares all of its own shingles but few of the
document's, so the search is for containment: the share of the item's 5-word shingles
that the document holds. Items are partitioned by size. An item keeps the smallest
hashes of its shingles (its MinHash sketch), one more than a match may lack in its
partition; so each document that matches holds at least one of them. Shingles that few
items hold come first, so stock phrases don't pair documents with every item that has them.
Pairs found this way are verified on the words themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saltveil.llm.storage import stored

SHINGLE = 5
#: Sketch or shingle rows that may be sent to every executor (about 200 bytes each).
BROADCAST_ROWS = 200_000


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(df: DataFrame, key: str, text: str) -> DataFrame:
    """(key, words, at) for every shingle start; fewer words than a shingle make one shingle."""
    return (df.select(F.col(key), _words(F.col(text)).alias("words")).where(F.size("words") > 0)
            .select(key, "words", F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - SHINGLE, F.lit(0)))).alias("at")))


def _word(i: int) -> Column:
    return F.get("words", F.col("at") + i)


def _small(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcast if it is small; else Spark shuffles both sides."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def contained_items(docs: DataFrame, items: DataFrame, least: float = 0.8, doc_id: str = "doc_id",
                    doc_text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """doc_id, item_id, containment of every item that a document holds to ``least`` or more.

    Letter case and punctuation don't count. NULL texts and texts without words match
    nothing; an item of fewer words than a shingle only matches a document of the same words.
    Items that share an id, or have none, are searched one by one; the id's best match counts.
    Documents without an id are left out.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(doc_text).alias("text"))
    items = items.select(F.struct(F.col(item_id).alias("id"), F.sha2(F.col(item_text), 256).alias("digest")).alias("item"),
                         F.col(item_text).alias("text"))
    hashed = F.xxhash64(*[_word(i) for i in range(SHINGLE)])
    exact = F.concat_ws(" ", *[_word(i) for i in range(SHINGLE)])

    wanted = stored(_shingles(items, "item", "text").select("item", exact.alias("shingle"), hashed.alias("hash")).distinct(),
                    "benchmark_shingles")
    common = wanted.groupBy("hash").agg(F.count("*").alias("holders")).where("holders > 1")
    by_item = Window.partitionBy("item")
    # Partition p holds the items of 2^(p-1)+1 to 2^p shingles.
    upper = F.pow(F.lit(2), F.ceil(F.log2(F.col("n"))))
    sized = wanted.withColumn("n", F.count("*").over(by_item))
    sketches = (sized.join(_small(common), "hash", "left")
                .withColumn("place", F.row_number().over(by_item.orderBy(F.coalesce("holders", F.lit(1)), "hash")))
                .where(F.col("place") <= F.floor((1 - least) * upper + 1e-9) + 1).select("hash", "item"))

    pairs = stored(_shingles(docs, "doc_id", "text").select("doc_id", hashed.alias("hash"))
                   .join(_small(stored(sketches, "benchmark_sketches")), "hash").select("doc_id", "item").distinct(), "benchmark_candidates")
    held = (_shingles(docs.join(pairs.select("doc_id").distinct(), "doc_id", "left_semi"), "doc_id", "text")
            .select("doc_id", exact.alias("shingle"))
            .join(_small(wanted.select("shingle").distinct()), "shingle", "left_semi").distinct())
    return (pairs.join(_small(sized.select("item", "shingle", "n")), "item").join(held, ["doc_id", "shingle"])
            .groupBy("doc_id", "item").agg((F.count("*") / F.first("n")).alias("containment"))
            .where(F.col("containment") >= least)
            .groupBy("doc_id", F.col("item.id").alias("item_id")).agg(F.max("containment").alias("containment")))


def benchmark_leaks(spark, sf_dir: str) -> DataFrame:
    """Every benchmark item that a document of the corpus contains."""
    return contained_items(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                           spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
