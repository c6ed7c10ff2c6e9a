"""Replays static tables through a micro-batch job, once per row across runs and files.

The store tracks processed files and the keys of ingested rows. A run reads only new or modified
files and keeps only rows with a new key, regardless of arrival time. These rows are staged once,
partitioned into batches, and the store records which batches are still pending.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_percentile, col
from pyspark.sql.types import TimestampNTZType

from barflow.functions.times import epoch_micros
from barflow.operators.frames import create_empty_df, union_all
from barflow.session import materialize, make_unique_path
from barflow.sources.store import COMPRESSION, Append, Commit, Store
from barflow.sources.tables import read_table, list_table_files
from barflow.streaming.lookups import get_column_bounds
from barflow.streaming.runner import BatchHandler, process_available

DEFAULT_BATCHES = 3

_BATCH_COLUMN = "arrival_batch"


class Replay:
    """A single incremental load of the tables in ``data_dir`` into ``store``."""

    def __init__(
        self, store: Store, data_dir: str, n_batches: int = DEFAULT_BATCHES
    ) -> None:
        if n_batches < 1:
            raise ValueError(f"A replay needs at least one batch, not {n_batches}.")
        self.store = store
        self._data_dir = data_dir
        self._n_batches = n_batches
        self._new_files: list[DataFrame] = []

    def read(self, name: str, *columns: str) -> DataFrame:
        """Read a table's rows from files that are new or modified since they were last ingested."""
        spark = self.store.spark
        files = list_table_files(spark, self._data_dir, name)
        df = read_table(spark, self._data_dir, name, *columns)
        if "replayed_files" in self.store.table_names:
            files = files.join(
                self.store.read("replayed_files"), files.columns, "left_anti"
            )
            paths = [file.file_path for file in files.collect()]
            df = df.where(col("_metadata.file_path").isin(paths))
        self._new_files.append(files)
        return df

    @contextmanager
    def take_in(
        self, df: DataFrame, key: Sequence[str]
    ) -> Iterator[tuple[DataFrame, Commit]]:
        """Yield rows with a new ``key`` and a commit that marks them and their files as ingested.

        The first key column must be numeric and roughly increasing in arrival order.
        """
        if "replayed_keys" in self.store.table_names:
            in_key_range = col(key[0]).between(*get_column_bounds(df, key[0]))
            ingested_keys = self.store.read("replayed_keys").where(in_key_range)
            df = materialize(df.join(ingested_keys, list(key), "left_anti"))
        with self.store.commit() as commit:
            commit.write(
                replayed_files=Append(union_all(self._new_files)),
                replayed_keys=Append(df.select(*key)),
            )
            yield df, commit

    def apply(
        self, df: DataFrame, arrival_col: str, key: Sequence[str], handler: BatchHandler
    ) -> None:
        """Pass new rows to ``handler`` in ``arrival_col`` order, with one commit per batch."""
        for folder in self._due_batches(df, arrival_col, key, handler):
            with self.store.commit() as commit:
                _with_progress_tracking(handler)(
                    self.store.spark.read.schema(df.schema).parquet(folder), commit
                )

    def stream(
        self, df: DataFrame, arrival_col: str, key: Sequence[str], handler: BatchHandler
    ) -> None:
        """Like :meth:`apply`, but with a file stream per batch, as a single stream is unordered."""
        for folder in self._due_batches(df, arrival_col, key, handler):
            stream = self.store.spark.readStream.schema(df.schema).parquet(folder)
            process_available(
                stream,
                self.store,
                _with_progress_tracking(handler),
                name=make_unique_path("_replays", "stream"),
            )

    def _due_batches(
        self, df: DataFrame, arrival_col: str, key: Sequence[str], handler: BatchHandler
    ) -> list[str]:
        """Stage new rows and list all pending batch folders, those of an interrupted run first."""
        with self.take_in(df, key) as (new_rows, commit):
            staged_folders = self._stage(new_rows, arrival_col)
            if not staged_folders and "due_batches" not in commit.progress:
                # Process one empty batch to create the job's tables.
                handler(create_empty_df(commit.spark, df.schema), commit)
            commit.progress.setdefault("due_batches", []).extend(staged_folders)
        return [
            f"{self.store.path}/{folder}"
            for folder in self.store.progress["due_batches"]
        ]

    def _stage(self, df: DataFrame, arrival_col: str) -> list[str]:
        """Write ``df`` as similarly sized batches and return their store-relative folders."""
        is_timestamp = isinstance(df.schema[arrival_col].dataType, TimestampNTZType)
        arrival_value = (
            epoch_micros(col(arrival_col)) if is_timestamp else col(arrival_col)
        )
        percentiles = [n / self._n_batches for n in range(self._n_batches)]
        lower_bounds = df.select(approx_percentile(arrival_value, percentiles)).first()[
            0
        ]
        if lower_bounds is None:
            return []
        folder = make_unique_path("feed", "rows")
        batch_id_expr = sum(
            (arrival_value >= bound).cast("int") for bound in lower_bounds
        )
        path = f"{self.store.path}/{folder}"
        writer = df.withColumn(_BATCH_COLUMN, batch_id_expr).write.partitionBy(
            _BATCH_COLUMN
        )
        writer.parquet(path, compression=COMPRESSION)
        files = self.store.spark.read.schema(df.schema).parquet(path).inputFiles()
        batch_ids = {
            int(re.findall(rf"{_BATCH_COLUMN}=(\d+)", file)[-1]) for file in files
        }
        return [
            f"{folder}/{_BATCH_COLUMN}={batch_id}" for batch_id in sorted(batch_ids)
        ]


def _with_progress_tracking(handler: BatchHandler) -> BatchHandler:
    def process_pending_batch(batch: DataFrame, commit: Commit) -> None:
        handler(batch, commit)
        del commit.progress["due_batches"][0]

    return process_pending_batch
