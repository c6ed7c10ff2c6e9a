"""Landing zone for downloaded responses, stored as JSON Lines in one directory per source."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from barflow.session import cached
from barflow.sources import payloads
from barflow.sources.store import Store
from barflow.sources.tables import PAYLOAD_SCHEMA

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "lineSep": "\n"}


def write_landing(responses: DataFrame, landing_dir: str, source: str) -> None:
    """Append ``responses`` to the landing directory for ``source``."""
    responses.write.mode("append").options(**_JSON_OPTIONS).json(
        f"{landing_dir}/{source}"
    )


def read_landing(spark: SparkSession, landing_dir: str, source: str) -> DataFrame:
    """Read responses from the landing directory for ``source``.

    A malformed record fails the job, since it cannot be tracked in the ingest manifest.
    """
    payloads.get_decoder(source)
    reader = spark.read.schema(PAYLOAD_SCHEMA).options(mode="FAILFAST", **_JSON_OPTIONS)
    return reader.json(f"{landing_dir}/{source}")


def ingest_landing(
    landing_dir: str, store: Store, sources: Iterable[str] = payloads.DECODERS
) -> None:
    """Ingest the landing directories into the ``prices``, ``rejects`` and ``manifest`` tables."""
    payloads_by_source = {
        source: read_landing(store.spark, landing_dir, source) for source in sources
    }
    with cached(
        payloads.validate_sources(payloads_by_source)
    ) as validated_df, store.commit() as commit:
        commit.write(
            prices=payloads.get_latest_prices(validated_df, "source_name"),
            rejects=payloads.rejects(validated_df, ("source_name", "payload_id")),
            manifest=payloads.build_ingest_manifest(validated_df),
        )
