"""Jobs that ingest stored API responses, then validate and aggregate the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barflow.functions.times import MINUTE
from barflow.operators import candles
from barflow.session import cached, make_unique_path
from barflow.sources import klines, landing, payloads
from barflow.sources.payloads import read_validated_payloads, read_payloads
from barflow.sources.store import Store, publish
from barflow.sources.tables import read_table


def _ingest_prices(
    spark: SparkSession, data_dir: str, source: str, output: str | None
) -> DataFrame:
    with cached(
        read_validated_payloads(spark, data_dir, source).drop("candles")
    ) as validated:
        prices = payloads.get_latest_prices(validated)
        return publish(prices, "prices", output, rejects=payloads.rejects(validated))


def _load_latest_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = klines.decode_candles(read_validated_payloads(spark, data_dir, "klines"))
    return payloads.deduplicate_downloads(decoded)


def kline_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest candle responses, keeping the latest downloaded close per symbol and open time.

    Writes the result to ``prices`` and invalid responses to ``rejects``.
    """
    return _ingest_prices(spark, data_dir, "klines", output)


def quote_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest quote responses, keeping the latest downloaded USD price per asset and timestamp.

    Writes the result to ``prices`` and invalid responses to ``rejects``.
    """
    return _ingest_prices(spark, data_dir, "quotes", output)


def load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load prices from both sources into a common schema, tagged with ``source_name``."""
    validated = payloads.validate_sources(read_payloads(spark, data_dir))
    return payloads.get_latest_prices(validated, "source_name")


def decode_klines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid candle responses into typed rows with all twelve fields."""
    responses = read_table(spark, data_dir, "kline_payloads").dropDuplicates(
        ["payload_id"]
    )
    return klines.decode_candles(klines.check_klines(responses)).select(
        "payload_id",
        "symbol",
        col("position").alias("candle_no"),
        *klines.CANDLE_FIELDS,
    )


def kline_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List rejected candle responses with the rejection reason and any API error.

    Writes them to ``rejects``, including the response bodies.
    """
    rejects = payloads.rejects(read_validated_payloads(spark, data_dir, "klines"))
    stored_rejects = publish(rejects, "rejects", output)
    return stored_rejects.select(
        "payload_id", "symbol", "reason", "error_code", "message"
    )


def quote_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List rejected quote responses with the rejection reason and first invalid quote's index.

    Writes them to ``rejects``, including the response bodies.
    """
    rejects = payloads.rejects(read_validated_payloads(spark, data_dir, "quotes"))
    return publish(rejects, "rejects", output).select(
        "payload_id", "symbol", "reason", "quote_no"
    )


def payload_folder_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export both sources' responses to landing folders, ingest them and return the manifest.

    Writes ``prices``, ``rejects`` and a ``manifest`` of every download. For folders populated
    by a downloader, call :func:`barflow.sources.landing.ingest_landing` instead.
    """
    store = Store(spark, output)
    landing_dir = make_unique_path(store.path, "landing")
    for source, responses in read_payloads(spark, data_dir).items():
        landing.write_landing(responses, landing_dir, source)
    landing.ingest_landing(landing_dir, store)
    return store.read("manifest")


def source_reconciliation(
    spark: SparkSession, data_dir: str, interval_minutes: int = 60
) -> DataFrame:
    """Reconcile the two sources for each instrument, flagging mismatched or missing prices."""
    responses = read_payloads(spark, data_dir)
    return candles.reconcile_sources(
        payloads.load_prices(responses["klines"], "klines"),
        payloads.load_prices(responses["quotes"], "quotes"),
        read_table(spark, data_dir, "instruments"),
        interval=interval_minutes * MINUTE,
    )


def candle_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the versions of every candle whose close changed between overlapping downloads."""
    downloads = payloads.extract_prices(
        read_validated_payloads(spark, data_dir, "klines")
    )
    return candles.find_candle_revisions(downloads)


def candle_gaps(
    spark: SparkSession, data_dir: str, interval_minutes: int = 60
) -> DataFrame:
    """Find time ranges with missing or invalid candles that need a backfill."""
    prices = payloads.get_latest_prices(
        read_validated_payloads(spark, data_dir, "klines")
    )
    return candles.candle_gaps(prices, interval_minutes * MINUTE)


def candle_audit(
    spark: SparkSession, data_dir: str, interval_minutes: int = 60
) -> DataFrame:
    """Flag ingested candles with missing or inconsistent fields."""
    return candles.audit_candles(
        _load_latest_candles(spark, data_dir), interval_minutes * MINUTE
    )


def daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ingested candles by day, including volume and volume-weighted average price."""
    return candles.aggregate_daily_candles(_load_latest_candles(spark, data_dir))
