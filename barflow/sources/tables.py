"""Input table readers. Each table is a file or folder named ``<table>.parquet`` in one data folder.

Timestamps are UTC. A feed may deliver a row more than once: rows with the same value in the first
column are duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.operators.frames import require_columns

PAYLOAD_SCHEMA = "payload_id long, symbol string, stored_at timestamp_ntz, body string"

SCHEMAS = {
    "price_ticks": (
        "seq long, symbol string, ts timestamp_ntz, close double, published_at timestamp_ntz"
    ),
    "kline_payloads": PAYLOAD_SCHEMA,
    "quote_payloads": PAYLOAD_SCHEMA,
    "labelled_bars": (
        "seq long, symbol string, ts timestamp_ntz, close double, sentiment string,"
        " instruction string"
    ),
    "market_notes": (
        "note_id long, symbol string, posted_at timestamp_ntz, channel string, sentiment string,"
        " body string"
    ),
    "instruments": "symbol string, asset string, sector string, peer_group_id long",
    "run_requests": (
        "request_id long, requested_at timestamp_ntz, run_mode string, source_name string,"
        " symbol string, bar_limit int"
    ),
    "strategy_configs": (
        "config_id long, strategy string, short_window int, long_window int, feature_window int,"
        " initial_cash double"
    ),
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read a table with its declared schema, optionally selecting only ``columns``.

    Raises ``ValueError`` if the files lack a selected column, which Spark would silently read as
    null.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    selected_columns = columns or df.columns
    require_columns(spark.read.parquet(path).columns, *selected_columns)
    return df.select(*selected_columns)


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List the path, size and modification time of a table's files without opening them."""
    files = spark.read.format("binaryFile").load(f"{data_dir}/{name}.parquet")
    metadata_fields = ("file_path", "file_size", "file_modification_time")
    return files.select(*(f"_metadata.{field}" for field in metadata_fields))


def read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``price_ticks`` without ``published_at``, which most jobs do not need."""
    return read_table(spark, data_dir, "price_ticks", "symbol", "ts", "seq", "close")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Read a table in place as a file stream, oldest file first."""
    # The file source only accepts directories and globs; the braces let a single file match too.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
