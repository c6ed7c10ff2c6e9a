"""Running NumPy code on batches of rows, and giving it the tables that it needs."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from functools import wraps
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

T = TypeVar("T")

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's limit on an Arrow batch to ``BATCH_BYTES``.

    Working on text takes many times its size in memory. A longer text ends its batch, uncut.
    """
    limit = spark.conf.get(BATCH_BYTES_CONFIG_KEY).removesuffix("b")
    if not limit.isdigit() or int(limit) > BATCH_BYTES:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def make_arrow_udf(
    spark: SparkSession, function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Make a column function of one that maps Arrow arrays to an Arrow array."""
    limit_arrow_batch_size(spark)

    def on_batch(*arrays: pa.Array) -> pa.Array:
        return function(*arrays)

    on_batch.__name__ = function.__name__
    return arrow_udf(on_batch, return_type)


def slice_by_bytes(texts: pa.Array, n_bytes: int) -> list[slice]:
    """Consecutive ranges of whole ``texts``, each with about ``n_bytes``."""
    lengths = pc.binary_length(texts).to_numpy()
    starts = np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // n_bytes)) + 1
    return [
        slice(start, end) for start, end in zip([0, *starts], [*starts, len(texts)])
    ]


def apply_in_slices(
    function: Callable[..., pa.Array], n_bytes: int
) -> Callable[..., pa.Array]:
    """``function`` applied to :func:`slices` of its first array, and the same rows of the others.

    Arrays with a number per character then stay in the processor's cache.
    """

    @wraps(function)
    def sliced(*arrays: pa.Array) -> pa.Array:
        parts = slice_by_bytes(arrays[0], n_bytes)
        return pa.concat_arrays(
            [function(*(array[part] for array in arrays)) for part in parts]
        )

    return sliced


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, in place of any column of that name."""
    names = rows.select(struct).schema[0].dataType.names
    return rows.withColumns({name: struct[name] for name in names})


def broadcast_value(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a ``value`` of bounded size. A worker keeps its copy from one task to the next."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Unpickles as the value that it wraps, also on executors that lack this package."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
