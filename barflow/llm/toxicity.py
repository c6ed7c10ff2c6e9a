"""A linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

See Wang and Manning, "Baselines and Bigrams" (2012). Text is lowercased, ASCII punctuation is
replaced with spaces, and n-grams use sublinear term frequency, ``1 + floor(log2(count))``. Repeated
abuse therefore outweighs a single mention, and its weight is independent of text length. The ratios
are computed over all labelled rows; only the final linear fit uses a sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, struct, xxhash64

from barflow.llm import logistic, ragged
from barflow.llm.batches import (
    make_arrow_udf,
    apply_in_slices,
    broadcast_value,
    slice_by_bytes,
)
from barflow.llm.bloom import build_bloom_predicate
from barflow.llm.documents import get_consistent_labels, text
from barflow.session import materialize

NGRAM_SIZES = (4, 5, 6)
HASH_BITS = 21
NUM_BUCKETS = 1 << HASH_BITS
THRESHOLD = 0.3

# Feature selection threshold: an n-gram's class rates must differ at the 0.1% level in a G-test.
MIN_EVIDENCE = 10.83
MAX_FEATURES = 1 << 15

_SLICE_BYTES = 64 << 10
_COUNT_SHARDS = 64
_BLOCK_EXAMPLES = 512
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NON_ALNUM_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds ``weights`` per n-gram hash bucket, plus a ``bias``. Uses 8 MB of memory."""

    weights: np.ndarray
    bias: float


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_entries: int = 6_000_000,
    penalty: float = 3.0,
) -> ToxicityModel:
    """Train on the ``docs`` found in ``labels``, which has ``doc_id`` and ``label`` (1 for toxic).

    The linear fit runs locally on a deterministic sample of at most ``max_examples`` rows. The
    sample is reduced if its expected total number of feature entries exceeds ``max_entries``.

    Null and conflicting labels are ignored, and rows are deduplicated. Every text scores 0 if
    there are no toxic examples, and 1 if there are only toxic examples.
    """
    valid_labels = materialize(get_consistent_labels(labels))
    doc_id = col("doc_id").cast("long")
    texts = docs.where(
        build_bloom_predicate(valid_labels.select(doc_id), doc_id)
    ).select(doc_id, text())
    joined = texts.toDF("doc_id", "text").join(valid_labels, "doc_id")
    examples = materialize(joined.distinct())

    counts = _count_ngrams(examples)
    if not counts.any(axis=1).all():
        return ToxicityModel(
            np.zeros(NUM_BUCKETS, np.float32), np.inf if counts[1].any() else -np.inf
        )
    features, ratios = log_count_ratios(*counts)
    n_examples = examples.count()
    n_entries = int(counts[:, features].sum())
    sample_size = max(
        min(max_examples, max_entries * n_examples // max(n_entries, 1)), 1
    )

    coefficients, bias = logistic.fit(
        _sample_examples(examples, features, sample_size, n_examples), ratios, penalty
    )
    weights = np.zeros(NUM_BUCKETS, np.float32)
    weights[features] = coefficients * ratios
    return ToxicityModel(weights, bias)


def score(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1] and ``predicted``, which is 1 if ``score >= threshold``.

    Null or empty texts are scored using only the bias. Rows are processed independently, with no
    truncation, deduplication or shuffle.
    """
    model_bc = broadcast_value(
        docs.sparkSession, (model.weights, model.weights != 0, model.bias)
    )

    def score_texts(texts: pa.Array) -> pa.Array:
        weights, is_feature, bias = model_bc.value
        row_indices, buckets = extract_ngram_buckets(texts, is_feature)
        return pa.array(
            logistic.probability(
                np.bincount(row_indices, weights[buckets], len(texts)) + bias
            )
        )

    score_udf = make_arrow_udf(
        docs.sparkSession, apply_in_slices(score_texts, _SLICE_BYTES), "double"
    )
    predicted = (col("score") >= threshold).cast("int")
    return docs.withColumn("score", score_udf(text())).withColumn(
        "predicted", predicted
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop the rows that :func:`score` predicts to be toxic, leaving the rest unchanged."""
    scored = score(docs.select("text", struct("*").alias("row")), model, threshold)
    return scored.where(col("predicted") == 0).select("row.*")


def extract_ngram_buckets(
    texts: pa.Array, bucket_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (row index, n-gram bucket) pairs as two arrays, filtered by ``bucket_mask``.

    A pair that occurs n times is emitted ``1 + floor(log2(n))`` times.
    """
    data, byte_bounds = ragged.from_strings(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_NON_ALNUM_TO_SPACE), np.uint8)
    padded = pc.binary_join_element_wise(
        " ", ragged.to_strings(data, byte_bounds), " ", ""
    )
    codepoints, bounds = ragged.code_points(padded)
    row_indices = ragged.value_row_indices(bounds)
    hashes = codepoints * _HASH_MULTIPLIER
    pairs = []
    for size in range(2, max(NGRAM_SIZES) + 1):
        hashes = (
            (hashes ^ (hashes >> 15))[:-1] + codepoints[size - 1 :]
        ) * _HASH_MULTIPLIER
        if size in NGRAM_SIZES:
            buckets = hashes >> (32 - HASH_BITS)
            starts = np.flatnonzero(bucket_mask.take(buckets))
            starts = starts[row_indices[starts] == row_indices[starts + size - 1]]
            pairs.append(row_indices[starts] << HASH_BITS | buckets[starts])
    sorted_pairs = np.sort(np.concatenate(pairs))
    run_starts = np.flatnonzero(ragged.run_start_mask(sorted_pairs))
    _, log_counts = np.frexp(np.diff(run_starts, append=len(sorted_pairs)))
    output_pairs = np.repeat(sorted_pairs[run_starts], log_counts)
    return output_pairs >> HASH_BITS, output_pairs & (NUM_BUCKETS - 1)


def log_count_ratios(
    clean: np.ndarray, toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most discriminative buckets, sorted by index, and their log-count ratios."""
    class_shares = np.array([[clean.sum()], [toxic.sum()]]) / (
        clean.sum() + toxic.sum()
    )

    def g_statistic(buckets: np.ndarray) -> np.ndarray:
        counts = np.array([clean[buckets], toxic[buckets]])
        log_ratios = np.log(np.maximum(counts, 1) / (class_shares * counts.sum(axis=0)))
        return 2 * (counts * log_ratios).sum(axis=0)

    bucket_chunks = np.array_split(
        np.flatnonzero((clean > 0) | (toxic > 0)), _COUNT_SHARDS
    )
    significant = np.concatenate(
        [chunk[g_statistic(chunk) >= MIN_EVIDENCE] for chunk in bucket_chunks]
    )
    selected = np.sort(
        significant[np.argsort(-g_statistic(significant), kind="stable")[:MAX_FEATURES]]
    )
    # Additive smoothing: split two pseudocounts by class size so that neither class is favoured.
    clean_rate, toxic_rate = (
        np.array([clean[selected], toxic[selected]]) / class_shares + 2
    )
    return selected, np.log(toxic_rate / clean_rate)


def _count_ngrams(examples: DataFrame) -> np.ndarray:
    """Count the entries emitted by :func:`extract_ngram_buckets` per label and bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * NUM_BUCKETS, np.int32)
        all_buckets = np.ones(NUM_BUCKETS, bool)
        for batch in (
            b[row_slice]
            for b in batches
            for row_slice in slice_by_bytes(b["text"], _SLICE_BYTES)
        ):
            row_indices, buckets = extract_ngram_buckets(batch["text"], all_buckets)
            np.add.at(
                counts,
                batch["label"].to_numpy()[row_indices] * NUM_BUCKETS + buckets,
                np.int32(1),
            )
        for shard, shard_counts in enumerate(np.split(counts, _COUNT_SHARDS)):
            if shard_counts.any():
                yield pa.record_batch(
                    {"shard": [shard], "counts": [shard_counts.tobytes()]}
                )

    def merge_counts(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * NUM_BUCKETS // _COUNT_SHARDS, np.int64)
        for batch in batches:
            for shard_counts in batch["counts"]:
                total += np.frombuffer(shard_counts.as_buffer(), np.int32)
        yield pa.record_batch({"shard": [key[0].as_py()], "counts": [total.tobytes()]})

    schema = "shard long, counts binary"
    partial_counts = examples.mapInArrow(count_partition, schema)
    totals = partial_counts.groupBy("shard").applyInArrow(merge_counts, schema)
    counts = np.zeros((_COUNT_SHARDS, 2 * NUM_BUCKETS // _COUNT_SHARDS), np.int64)
    for shard, total in totals.collect():
        counts[shard] = np.frombuffer(total, np.int64)
    return counts.reshape(2, NUM_BUCKETS)


def _sample_examples(
    examples: DataFrame, features: np.ndarray, sample_size: int, n_examples: int
) -> list[logistic.Examples]:
    """Sample up to ``sample_size`` examples, encoding n-grams as indices into ``features``."""
    is_feature = np.zeros(NUM_BUCKETS, bool)
    is_feature[features] = True
    is_feature_bc = broadcast_value(examples.sparkSession, is_feature)

    def extract_features(texts: pa.Array) -> pa.Array:
        row_indices, buckets = extract_ngram_buckets(texts, is_feature_bc.value)
        feature_indices = np.searchsorted(features, buckets).astype(np.int16)
        return ragged.to_lists(
            feature_indices, np.searchsorted(row_indices, range(len(texts) + 1))
        )

    def to_examples(batch: pa.RecordBatch) -> logistic.Examples:
        feature_indices, bounds = ragged.from_lists(batch["features"])
        return logistic.Examples(
            feature_indices.to_numpy(), bounds, batch["label"].to_numpy()
        )

    sample_hash = xxhash64("doc_id", "text")
    extract_in_slices = apply_in_slices(extract_features, _SLICE_BYTES)
    features_col = make_arrow_udf(
        examples.sparkSession, extract_in_slices, "array<short>"
    )("text")
    sampled_df = examples.where(pmod(sample_hash, n_examples) < sample_size)
    features_df = materialize(
        sampled_df.select(
            sample_hash.alias("lot"), "label", features_col.alias("features")
        )
    )
    sample = features_df.orderBy("lot").limit(sample_size).toArrow().combine_chunks()
    return [to_examples(batch) for batch in sample.to_batches(_BLOCK_EXAMPLES)]
