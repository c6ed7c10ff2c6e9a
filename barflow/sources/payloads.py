"""Logic shared by both price sources: decoder lookup, reject handling and deduplication."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    count,
    format_string,
    length,
    lit,
    max_by,
    posexplode_outer,
    raise_error,
    struct,
    when,
)

from barflow.operators.frames import union_all
from barflow.sources.klines import check_klines
from barflow.sources.quotes import check_quotes
from barflow.sources.tables import read_table

DECODERS = {"klines": check_klines, "quotes": check_quotes}
PAYLOAD_TABLES = {"klines": "kline_payloads", "quotes": "quote_payloads"}
DEFAULT_SOURCE = "quotes"


def get_decoder(source: str) -> Callable[[DataFrame], DataFrame]:
    """Return the function that parses and validates responses from ``source``."""
    if source not in DECODERS:
        raise ValueError(
            f"Unknown source {source!r}; choose from {', '.join(DECODERS)}."
        )
    return DECODERS[source]


def read_payloads(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the stored responses for every source, keyed by source name."""
    return {
        source: read_table(spark, data_dir, table)
        for source, table in PAYLOAD_TABLES.items()
    }


def read_validated_payloads(
    spark: SparkSession, data_dir: str, source: str
) -> DataFrame:
    """Read, parse and validate the stored responses for ``source``."""
    return get_decoder(source)(read_table(spark, data_dir, PAYLOAD_TABLES[source]))


def union_sources(payloads_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Union the responses from multiple sources, adding a ``source_name`` column."""
    return union_all(
        df.select(lit(source).alias("source_name"), "*")
        for source, df in payloads_by_source.items()
    )


def validate_sources(payloads_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Validate each source's responses with its decoder and union them under a common schema.

    Only rejected responses retain ``body``; ``body_chars`` holds the original length for all rows.
    """
    columns = [
        "payload_id",
        "symbol",
        "stored_at",
        "reason",
        "prices",
        "body_chars",
        "body",
    ]
    body_length = length("body").cast("long")
    return union_sources(
        {
            source: get_decoder(source)(
                df.withColumn("body_chars", body_length)
            ).select(*columns)
            for source, df in payloads_by_source.items()
        }
    )


def rejects(
    validated_df: DataFrame, key_columns: Sequence[str] = ("payload_id",)
) -> DataFrame:
    """Return rejected responses with their body and reason, deduplicated on ``key_columns``."""
    rejected_df = validated_df.where(col("reason").isNotNull()).drop(
        "candles", "prices"
    )
    return rejected_df.dropDuplicates(list(key_columns))


def extract_prices(validated_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode accepted responses into one row per price, with ``position`` and ``extra_columns``."""
    # A non-outer explode would add an array size filter, evaluating the array two more times.
    exploded_df = validated_df.select(
        *extra_columns,
        "symbol",
        "payload_id",
        posexplode_outer("prices").alias("position", "price"),
    )
    return (
        exploded_df.where(col("position").isNotNull())
        .select("*", "price.*")
        .drop("price")
    )


def deduplicate_downloads(
    df: DataFrame, key_columns: Sequence[str] = ("symbol", "ts")
) -> DataFrame:
    """Keep the row with the highest ``payload_id`` per key, breaking ties by last ``position``."""
    value_columns = [
        name for name in df.columns if name not in (*key_columns, "position")
    ]
    latest_row = max_by(struct(*value_columns), struct("payload_id", "position"))
    return (
        df.groupBy(*key_columns)
        .agg(latest_row.alias("winner"))
        .select(*key_columns, "winner.*")
    )


def get_latest_prices(validated_df: DataFrame, *group_columns: str) -> DataFrame:
    """Return the close from the latest download for each symbol and timestamp.

    ``group_columns`` extends the deduplication key, for example to keep sources separate.
    """
    latest_prices = deduplicate_downloads(
        extract_prices(validated_df, *group_columns), (*group_columns, "symbol", "ts")
    )
    return latest_prices.select(*group_columns, "symbol", "ts", "close", "payload_id")


def load_prices(payloads: DataFrame, source: str, *, strict: bool = False) -> DataFrame:
    """Build the price table from one source's responses.

    Rejected responses are skipped, or fail the job if ``strict`` is set.
    """
    validated_df = get_decoder(source)(payloads)
    if strict:
        error_message = format_string(
            "Payload %d is rejected: %s", "payload_id", "reason"
        )
        prices = when(col("reason").isNull(), col("prices")).otherwise(
            raise_error(error_message)
        )
        validated_df = validated_df.withColumn("prices", prices)
    return get_latest_prices(validated_df)


def build_ingest_manifest(validated_df: DataFrame) -> DataFrame:
    """Report status, statistics and copy count for each response from :func:`validate_sources`."""
    timestamps = col("prices.ts")
    n_prices = coalesce(array_size("prices"), lit(0)).cast("long")
    status = (
        when(col("reason").isNotNull(), "rejected")
        .when(n_prices == 0, "empty")
        .otherwise("loaded")
    )
    audit_columns = {
        "status": status,
        "n_prices": n_prices,
        "first_ts": array_min(timestamps),
        "last_ts": array_max(timestamps),
        "body_chars": col("body_chars"),
    }
    key_columns = ["source_name", "payload_id", "symbol"]
    return (
        validated_df.withColumns(audit_columns)
        .groupBy(*key_columns, *audit_columns)
        .agg(count("*").alias("n_copies"))
        .select(*key_columns, "n_copies", *audit_columns)
    )
