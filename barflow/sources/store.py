"""A job's output tables, stored as Parquet folders and committed atomically.

Every write goes to a new folder. A commit ends by adding a small manifest that records each
table's folders and the job's progress. If a job fails midway, the last commit stays valid and a
restart resumes from it. Nothing is overwritten or deleted; the owner can expire folders that the
latest manifest does not reference. A store supports one job at a time.

Tables with a ``day`` column are partitioned by it, so filters on it use partition pruning.
"""

from __future__ import annotations

import copy
import json
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    lit,
    row_number,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from barflow.operators.frames import create_empty_df
from barflow.session import make_unique_path, ensure_shared_dir, run_concurrently

# Compact this many folders of similar age into one, to keep long-running tables fast to open.
MERGE_FACTOR = 16

COMPRESSION = "zstd"
# Repartition by day if output files would otherwise average fewer rows than this.
FILE_ROWS = 5_000

_PARTITION = "day"
_VERSION = "_version"
_REMOVED = "_removed"


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to a table, first repartitioning them by day if ``regroup`` is set."""

    rows: DataFrame
    regroup: bool = True


@dataclass(frozen=True)
class Upsert:
    """Insert ``rows``, replacing any existing rows with the same ``key``.

    A row matching ``deletes`` is a tombstone: it deletes its key, unless ``rows`` also has a live
    row with that key. See :class:`Append` for ``regroup``.
    """

    rows: DataFrame
    key: Sequence[str]
    deletes: Column | bool = False
    regroup: bool = True


def needs_repartition(df: DataFrame) -> bool:
    """Return whether writing ``df`` without a shuffle would create small files. Runs one job."""
    file_keys = df.select(_PARTITION, spark_partition_id().alias("task"))
    rows_per_file = file_keys.groupBy(*file_keys.columns).count()
    return (rows_per_file.select(avg("count")).first()[0] or 0) < FILE_ROWS


class Tables:
    """A snapshot of the tables under ``path``, as defined by one manifest."""

    def __init__(self, spark: SparkSession, path: str, manifest: dict) -> None:
        self.spark = spark
        self.path = path
        self._manifest = manifest

    @property
    def progress(self) -> dict[str, Any]:
        """The job's progress metadata. Changes to it are committed along with the tables."""
        return self._manifest["progress"]

    @property
    def table_names(self) -> list[str]:
        """The names of the tables that have been written."""
        return sorted(self._manifest["tables"])

    def read(
        self, name: str, default_schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a table, or return an empty DataFrame with ``default_schema`` if it is missing."""
        table = self._manifest["tables"].get(name)
        if table is None:
            if default_schema is None:
                raise ValueError(f"There is no table {name!r} in {self.path}.")
            return create_empty_df(self.spark, default_schema)
        df = self._read_folders(table, table["folders"])
        return df.where(~col(_REMOVED)).drop(_VERSION, _REMOVED) if table["key"] else df

    def _read_folders(self, table: dict, folders: Sequence[dict]) -> DataFrame:
        """Read the given folders of a table, keeping the latest row per key if it has a key."""
        paths = [f"{self.path}/{folder['path']}" for folder in folders]
        schema = StructType.fromJson(table["schema"])
        # This option lets each folder act as its own root for partition discovery.
        reader = self.spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        df = reader.parquet(*paths).select(schema.names)
        if not table["key"] or len(folders) == 1:
            return df
        days = _find_single_folder_days(df) if _PARTITION in table["key"] else []
        if not days:
            return _deduplicate_by_key(df, table["key"])
        # Days stored in a single folder have no superseded rows, so they can skip the shuffle.
        skip_dedup = coalesce(col(_PARTITION).cast("string").isin(days), lit(False))
        return df.where(skip_dedup).unionByName(
            _deduplicate_by_key(df.where(~skip_dedup), table["key"])
        )


def _find_single_folder_days(df: DataFrame) -> list[str]:
    """Return the day partitions found in exactly one of ``df``'s folders, based on file paths."""
    partitions = {tuple(path.split("/")[-3:-1]) for path in df.inputFiles()}
    counts = Counter(
        partition.removeprefix(f"{_PARTITION}=") for _, partition in partitions
    )
    return sorted(day for day, n_folders in counts.items() if n_folders == 1)


def _deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    latest_first = Window.partitionBy(*key).orderBy(desc(_VERSION), _REMOVED)
    ranked = df.withColumn("_age", row_number().over(latest_first))
    return ranked.where(col("_age") == 1).drop("_age")


class Store(Tables):
    """The committed tables under ``path``, by default a new folder in ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        path = (
            path.rstrip("/")
            if path
            else make_unique_path(ensure_shared_dir(spark), "run")
        )
        self._manifests = _ManifestLog(spark, f"{path}/_manifests")
        manifest = self._manifests.newest() or {
            "version": 0,
            "tables": {},
            "progress": {},
        }
        super().__init__(spark, path, manifest)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Stage writes and commit them atomically if the block exits without an error."""
        pending_manifest = copy.deepcopy(self._manifest)
        pending_manifest["version"] += 1
        yield Commit(self.spark, self.path, pending_manifest)
        self._manifests.add(pending_manifest)
        self._manifest = pending_manifest


class Commit(Tables):
    """An open transaction on a store. Reads see the writes staged so far."""

    def write(self, **changes: DataFrame | Append | Upsert) -> None:
        """Write the named tables concurrently. A plain DataFrame replaces its table."""
        writes = [
            partial(self._change, name, change) for name, change in changes.items()
        ]
        self._manifest["tables"].update(
            zip(changes, run_concurrently(self.spark, writes))
        )

    def _change(self, name: str, change: DataFrame | Append | Upsert) -> dict:
        """Write one change and return the table's new manifest entry."""
        folders = self._manifest["tables"].get(name, {}).get("folders", [])
        key: list[str] = []
        if isinstance(change, Upsert):
            df = self._versioned(change)
            key = list(change.key)
        elif isinstance(change, Append):
            df = change.rows
        else:
            df, folders = change, []

        table = {"schema": df.schema.jsonValue(), "key": key}
        regroup = isinstance(change, DataFrame) or change.regroup
        folders = [*folders, self._write_folder(name, df, merges=0, regroup=regroup)]
        while len(folders) >= MERGE_FACTOR:
            older = folders[:-MERGE_FACTOR]
            candidates = folders[-MERGE_FACTOR:]
            if candidates[0]["merges"] != candidates[-1]["merges"]:
                break
            compacted = self._read_folders(table, candidates)
            folders = [
                *older,
                self._write_folder(name, compacted, candidates[0]["merges"] + 1),
            ]
        return {**table, "folders": folders}

    def _versioned(self, change: Upsert) -> DataFrame:
        version = lit(self._manifest["version"]).cast("long")
        return change.rows.withColumns(
            {_REMOVED: lit(change.deletes), _VERSION: version}
        )

    def _write_folder(
        self, name: str, df: DataFrame, merges: int, regroup: bool = True
    ) -> dict:
        path = make_unique_path(name, f"{self._manifest['version']:08d}")
        writer = df.write
        if _PARTITION in df.columns:
            output_df = df.hint("rebalance", _PARTITION) if regroup else df
            writer = output_df.write.partitionBy(_PARTITION)
        writer.parquet(f"{self.path}/{path}", compression=COMPRESSION)
        return {"path": path, "merges": merges}


def publish(
    df: DataFrame, name: str, output: str | None, **side_tables: DataFrame
) -> DataFrame:
    """Commit ``df`` as table ``name``, along with any ``side_tables``, and read it back."""
    store = Store(df.sparkSession, output)
    with store.commit() as commit:
        commit.write(**{name: df}, **side_tables)
    return store.read(name)


class _ManifestLog:
    """A log of versioned JSON manifests on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def newest(self) -> dict | None:
        statuses = self._files.globStatus(self._path(f"{self._folder}/*.json"))
        if not statuses:
            return None
        stream = self._files.open(statuses[len(statuses) - 1].getPath())
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def add(self, manifest: dict) -> None:
        temp_path = self._path(make_unique_path(self._folder, "draft"))
        final_path = self._path(f"{self._folder}/{manifest['version']:012d}.json")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(manifest).encode())
        finally:
            stream.close()
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise RuntimeError(
                f"Another job has committed {final_path.toString()} in the meantime."
            )
