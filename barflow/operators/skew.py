"""Salted joins and group aggregates for skewed keys.

Salting distributes the rows of one key across many tasks. Only the (key, salt) pairs present in the
data are generated, so rare keys add no overhead and no list of hot keys is needed. The key and salt
columns of ``df`` are read twice. Rows with a null key never match.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import pmod, xxhash64

from barflow.session import get_shuffle_partitions

_SALT = "_salt"


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have one row per ``key``.

    ``spread_by`` is hashed to derive the salt, and can be any column that varies within a key.
    """
    salted_df = _with_salt(df, spread_by)
    salted_lookup_df = salted_df.select(key, _SALT).distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, _SALT], how).drop(_SALT)


def with_group_totals(
    df: DataFrame,
    key: str,
    spread_by: Column | str,
    **aggregates: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add per-``key`` aggregates to every row, each given as a (function, value) pair.

    The function must also be able to merge partial results, like ``sum``, ``min`` or ``max``.
    """
    salted_df = _with_salt(df, spread_by)
    partials_df = salted_df.groupBy(key, _SALT).agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items())
    )
    key_window = Window.partitionBy(key)
    merged = {
        name: agg_func(name).over(key_window)
        for name, (agg_func, _) in aggregates.items()
    }
    return salted_df.join(partials_df.withColumns(merged), [key, _SALT]).drop(_SALT)


def _with_salt(df: DataFrame, spread_by: Column | str) -> DataFrame:
    return df.withColumn(
        _SALT, pmod(xxhash64(spread_by), get_shuffle_partitions(df.sparkSession))
    )
