"""Generic DataFrame utilities with no price-specific logic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array, col, desc, inline, lit, row_number, struct
from pyspark.sql.types import StructType

# Default value of spark.sql.optimizer.windowGroupLimitThreshold.
WINDOW_GROUP_LIMIT_THRESHOLD = 1000


def require_columns(columns: Sequence[str], *required: str) -> None:
    """Raise ``ValueError`` if any ``required`` column is missing from ``columns``."""
    missing = [name for name in required if name not in columns]
    if missing:
        raise ValueError(f"The input has no column {', '.join(map(repr, missing))}.")


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as empty, so it launches no tasks."""
    null_struct = lit(None).cast(
        f"struct<{schema}>" if isinstance(schema, str) else schema
    )
    return spark.range(0).limit(0).select(null_struct.alias("row")).select("row.*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def make_struct(**fields: Column | str | int | float) -> Column:
    """Build a struct from named ``fields``, treating plain Python values as literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    The optimizer inlines a projected expression into every filter that references it, but does
    not push those filters through a generator.
    """
    return df.select("*", inline(array(make_struct(**columns))))


def get_latest_rows(
    df: DataFrame,
    n: int,
    keys: Sequence[str] = ("symbol",),
    order: Sequence[str] = ("ts", "seq"),
) -> DataFrame:
    """Return the latest ``n`` rows per key, with a ``recency`` rank of 1 for the newest.

    For ``n`` up to ``WINDOW_GROUP_LIMIT_THRESHOLD``, each task keeps only its local top ``n``
    before the shuffle, so hot keys do not cause skew.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*map(desc, order))
    ranked = df.withColumn("recency", row_number().over(newest_first))
    return ranked.where(col("recency") <= n)
