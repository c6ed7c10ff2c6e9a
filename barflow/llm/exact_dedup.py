"""Exact deduplication against historical texts, using a minimal perfect hash of their digests.

The index is a table of bounded-size shards, so it is never broadcast or collected. Each slot stores
the full SHA-256 of a distinct text and its ``winner_id``, the id of the canonical row to keep. A
match requires the stored digest to be equal, and then the canonical row's text to be byte-identical.
Texts not found in the history are deduplicated among themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from barflow.llm.bloom import build_bloom_predicate
from barflow.llm.documents import compute_fingerprints, row_key, text_bytes, text_digest
from barflow.llm.perfect_hash import PerfectHash, digest_words
from barflow.operators.skew import salted_join, with_group_totals
from barflow.session import materialize

# Average number of digests per shard (about 2 MB).
SHARD_SIZE = 50_000

_SHARD_SCHEMA = (
    "shard long, levels array<binary>, digests binary, winner_ids array<long>"
)


def build_index(history: DataFrame, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Index the distinct texts in ``history``, using each text's largest ``doc_id`` as canonical.

    The index can be saved as Parquet and reused across calls to :func:`deduplicate_against`.
    """
    return _build_sharded_index(
        history.select("doc_id", text_digest().alias("digest")), shard_size
    )


def deduplicate_against(
    docs: DataFrame, history: DataFrame, index: DataFrame, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return the :func:`deduplicate` report for new ``docs``, preferring the rows in ``index``.

    The canonical texts are read from ``history``. A canonical row that was updated or deleted after
    indexing causes no rows to be dropped. ``group_size`` counts only rows in ``docs``.
    """
    return _build_report(docs, compute_fingerprints(docs), history, index, shard_size)


def deduplicate(docs: DataFrame, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Among rows with identical full text, exactly one is kept: the row with the largest id, which
    becomes the group's ``keep_id``. Null text is treated as empty, and null ids sort first. Repeated
    rows are counted and reported once per occurrence. Empty input produces an empty report.

    The upper half of the ids is used as the history, since no other row can outrank those rows.
    """
    fingerprints = compute_fingerprints(docs)
    median_id = fingerprints.select(approx_percentile("doc_id", 0.5, 100)).first()[0]
    index = _build_sharded_index(
        fingerprints.where(col("doc_id") >= lit(median_id)), shard_size
    )
    return _build_report(docs, fingerprints, docs, materialize(index), shard_size)


def _build_report(
    docs: DataFrame,
    fingerprints: DataFrame,
    history: DataFrame,
    index: DataFrame,
    shard_size: int,
) -> DataFrame:
    # Duplicates are aggregated before the shuffle, and each digest is looked up only once.
    singleton_id = when(count("*") == 1, F.max("doc_id")).cast("long")
    probes = materialize(
        fingerprints.groupBy("digest").agg(singleton_id.alias("only_id"))
    )
    hits = materialize(_probe_index(probes, index, shard_size))
    is_self_match = coalesce(col("only_id") == col("winner_id"), lit(False))
    verified_hits = hits.where(is_self_match).unionByName(
        _verify_exact_matches(hits.where(~is_self_match), docs, history)
    )
    winners = verified_hits.select("digest", struct("winner_id").alias("slot"))
    joined = materialize(
        salted_join(fingerprints, winners, "digest", spread_by="row", how="left")
    )

    in_history = col("slot").isNotNull()
    winner_id = col("slot.winner_id")
    sort_key = struct(in_history & winner_id.eqNullSafe(col("doc_id")), "doc_id", "row")
    grouped = with_group_totals(
        joined,
        "digest",
        spread_by="row",
        group_size=(F.sum, lit(1)),
        best=(F.max, sort_key),
    )
    keep_id = when(in_history, winner_id).otherwise(col("best.doc_id"))
    return grouped.select(
        "doc_id",
        keep_id.alias("keep_id"),
        "group_size",
        (keep_id.eqNullSafe(col("doc_id")) & (col("row") == col("best.row"))).alias(
            "kept"
        ),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def _build_sharded_index(fingerprints: DataFrame, shard_size: int) -> DataFrame:
    winner_id = F.max("doc_id").cast("long").alias("winner_id")
    winners = materialize(fingerprints.groupBy("digest").agg(winner_id))
    n_shards = winners.count() // shard_size + 1
    sharded = winners.withColumn("shard", pmod(xxhash64("digest"), n_shards))
    shards = sharded.groupBy("shard").applyInArrow(_build_shard, _SHARD_SCHEMA)
    return shards.withColumn("n_shards", lit(n_shards))


def _build_shard(winners: pa.Table) -> pa.Table:
    digests = digest_words(winners["digest"].combine_chunks())
    perfect_hash = PerfectHash.build(digests)
    slot_order = np.argsort(perfect_hash.slots(digests))
    winner_ids = winners["winner_id"].combine_chunks().take(slot_order)
    return pa.table(
        {
            "shard": winners["shard"][:1],
            "levels": [perfect_hash.levels],
            "digests": [digests[slot_order].tobytes()],
            "winner_ids": pa.ListArray.from_arrays([0, len(winner_ids)], winner_ids),
        }
    )


def _probe_index(probes: DataFrame, index: DataFrame, shard_size: int) -> DataFrame:
    """Return the ``probes`` whose digest is in the index, with the matching ``winner_id``."""
    n_shards = index.select(F.max("n_shards")).first()[0] or 1
    # Replicate a small index so that no shard replica receives more probes than fit in one task.
    n_replicas = probes.count() // (n_shards * shard_size) + 1
    n_partitions = n_shards * n_replicas
    partition_ids = sequence(col("shard"), lit(n_partitions - 1), lit(n_shards))
    grouped_shards = index.withColumn("part", explode(partition_ids)).groupBy("part")
    grouped_probes = probes.withColumn(
        "part", pmod(xxhash64("digest"), n_partitions)
    ).groupBy("part")
    schema = "digest binary, only_id long, winner_id long"
    return grouped_probes.cogroup(grouped_shards).applyInArrow(_probe_shard, schema)


def _probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
    probes = probes.select(["digest", "only_id"])
    if not probes.num_rows or not shard.num_rows:
        return probes[:0].append_column("winner_id", pa.array([], pa.int64()))
    digests = digest_words(probes["digest"].combine_chunks())
    slots = PerfectHash(shard["levels"][0].as_py()).slots(digests)
    stored_digests = digest_words(shard["digests"].combine_chunks())
    is_hit = (slots >= 0) & (stored_digests[slots] == digests).all(axis=1)
    winner_ids = shard["winner_ids"][0].values.take(slots[is_hit])
    return probes.filter(is_hit).append_column("winner_id", winner_ids)


def _verify_exact_matches(
    hits: DataFrame, docs: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the ``hits`` whose text in ``docs`` equals that of the referenced ``history`` row."""
    keyed_hits = hits.withColumn("locator", row_key("digest", "winner_id"))
    join_key = row_key(text_digest())
    content = text_bytes().alias("content")
    candidate_history = history.where(
        build_bloom_predicate(keyed_hits.select("locator"), join_key)
    )
    candidate_history = (
        candidate_history.select(join_key.alias("locator"), content)
        .distinct()
        .join(keyed_hits, "locator")
    )
    candidate_docs = docs.where(
        build_bloom_predicate(hits.select("digest"), text_digest())
    )
    return candidate_history.join(
        candidate_docs.select(content).distinct(), "content"
    ).select(*hits.columns)
