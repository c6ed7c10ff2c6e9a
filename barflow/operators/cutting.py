"""Choose partition counts and split long series into contiguous ranges to mitigate skew."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, spark_partition_id

from barflow.session import materialize, get_shuffle_partitions

# Series with more rows than this setting are split. If unset, the threshold is the smaller of the
# rows per core and the rows per task, with a lower bound of NEVER_CUT_UP_TO.
LONG_SERIES_ROWS = "spark.barflow.longSeriesRows"
NEVER_CUT_UP_TO = 100_000

# Target number of rows per task. A task sorts all of its rows, often several times, so larger
# inputs get more tasks rather than larger ones.
TASK_ROWS = "spark.barflow.taskRows"
DEFAULT_TASK_ROWS = 500_000

# These limits bound all data collected or broadcast for long series, regardless of input size.
MAX_LONG_SERIES = 50_000
MAX_PIECES = 200_000

# Pieces are hash-partitioned across tasks, so each core needs several for the load to balance.
PIECES_PER_CORE = 6

PIECE = "_piece"


class RowCounts(NamedTuple):
    """The total row count, and the counts by key hash of series with more than ``limit`` rows."""

    total: int
    limit: int
    long: dict[int, int]


@dataclass(frozen=True)
class SplitPlan:
    """A predicate matching rows of long series, and the total number of pieces to split them into.

    If there are too many long series to list, ``is_listed`` is false and every series is treated
    as long.
    """

    is_long: Column
    n_rows: int
    n_pieces: int
    is_listed: bool = True

    def cut(self, long_rows: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
        """Range-partition by ``sort_columns`` and add the partition ID as ``PIECE``.

        Spark may pick different range bounds each time it runs a plan, so the IDs are checkpointed.
        Sorting within partitions here makes later window sorts cheap.
        """
        partitioned = long_rows.repartitionByRange(self.n_pieces, *sort_columns)
        sorted_rows = partitioned.sortWithinPartitions(*sort_columns)
        return materialize(sorted_rows.withColumn(PIECE, spark_partition_id()))


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for ``n_rows``; small inputs are unchanged.

    Spark itself sizes partitions by compressed bytes and never exceeds
    ``spark.sql.shuffle.partitions``.
    """
    n_tasks = estimate_task_count(df.sparkSession, n_rows)
    return df.repartition(n_tasks, *keys) if n_tasks else df


def estimate_task_count(spark: SparkSession, n_rows: int) -> int | None:
    """Return the task count for ``n_rows``, rounded up to a multiple of the core count.

    Returns ``None`` if a single task is enough.
    """
    rows_per_task = _get_rows_per_task(spark)
    if n_rows <= rows_per_task:
        return None
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * ceil(n_rows / (n_cores * rows_per_task))


def count_rows(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> RowCounts:
    """Count rows per key in a single job, optionally weighted by the ``weight`` column.

    Keys are identified by hash, which also handles nulls. A collision only causes an extra series
    to be split.
    """
    spark = df.sparkSession
    setting = spark.conf.get(LONG_SERIES_ROWS, None)
    min_limit, max_limit = (
        (int(setting),) * 2 if setting else (NEVER_CUT_UP_TO, _get_rows_per_task(spark))
    )
    if min_limit < 1:
        raise ValueError(f"{LONG_SERIES_ROWS} must be positive, not {min_limit}.")

    # Collect the grand total, plus one series beyond MAX_LONG_SERIES to detect when it is exceeded.
    counts = dict(
        df.rollup(expr(_key_hash(keys)).alias("key_hash"))
        .agg((F.sum(weight) if weight else count("*")).alias("count"))
        .where((col("count") > min_limit) | col("key_hash").isNull())
        .orderBy(desc("count"), "key_hash")
        .take(MAX_LONG_SERIES + 2)
    )
    n_rows = counts.pop(None, 0)
    limit = max(
        min(n_rows // spark.sparkContext.defaultParallelism, max_limit), min_limit
    )
    return RowCounts(n_rows, limit, {key: n for key, n in counts.items() if n > limit})


def find_long_series(
    df: DataFrame, keys: Sequence[str], counts: RowCounts | None = None
) -> SplitPlan | None:
    """Return a split plan for the long series, or ``None`` if there are none.

    Triggers a job to count the rows unless ``counts`` is provided.
    """
    n_rows, limit, long_counts = counts or count_rows(df, keys)
    if not long_counts:
        return None

    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = get_shuffle_partitions(spark)
    is_listed = len(long_counts) <= MAX_LONG_SERIES
    n_long_rows = sum(long_counts.values()) if is_listed else n_rows
    pieces_for_task_size = (
        2
        * n_long_rows
        // min(max(limit, n_rows // n_tasks), ceil(_get_rows_per_task(spark) / 2))
    )
    pieces_for_load_balance = min(
        PIECES_PER_CORE * n_cores, PIECES_PER_CORE * n_long_rows // limit
    )
    in_predicate = f"{_key_hash(keys)} IN ({', '.join(f'{key_hash}L' for key_hash in long_counts)})"
    return SplitPlan(
        is_long=expr(in_predicate if is_listed else "true"),
        n_rows=n_long_rows,
        n_pieces=min(max(pieces_for_task_size, pieces_for_load_balance), MAX_PIECES),
        is_listed=is_listed,
    )


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})"


def _get_rows_per_task(spark: SparkSession) -> int:
    rows_per_task = int(spark.conf.get(TASK_ROWS, None) or DEFAULT_TASK_ROWS)
    if rows_per_task < 1:
        raise ValueError(f"{TASK_ROWS} must be positive, not {rows_per_task}.")
    return rows_per_task
