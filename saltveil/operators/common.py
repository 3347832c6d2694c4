"""Small helpers shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltveil.session import work_path


def one_row_of_counts(parts: dict[str, DataFrame]) -> DataFrame:
    """Combine one-value global aggregates into a single row, in the given order.

    Each part is a DataFrame holding one row with one bigint column. They are
    tagged, unioned and pivoted by a global aggregate, so no join is needed.
    A part with no rows counts as 0.
    """
    names = list(parts)
    tagged = [df.select(F.lit(name).alias("_metric"), F.col(df.columns[0]).cast("bigint").alias("_value"))
              for name, df in parts.items()]
    unioned = reduce(DataFrame.unionByName, tagged)
    wide = unioned.groupBy().pivot("_metric", names).agg(F.sum("_value"))
    return wide.select([F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to shared storage and read it back, which cuts its lineage as a checkpoint does.

    Columns are compressed and read one by one, and Spark knows the table's size.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def union_all(dfs) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)
