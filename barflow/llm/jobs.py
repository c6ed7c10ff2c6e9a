"""Jobs that run each text operator on a data directory's ``documents`` and return a compact report.

Reports contain digests instead of texts and token ids, so runs are cheap to store and compare.
Call the operators directly for their full output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
)

from barflow.llm import byte_bpe, packing, quality, toxicity
from barflow.llm.documents import assign_fold, read_documents, read_labels, text_bytes
from barflow.llm.exact_dedup import deduplicate
from barflow.llm.jaccard_join import find_similarity_classes
from barflow.llm.license_templates import PHRASES
from barflow.llm.licenses import scan_licenses
from barflow.llm.line_dedup import remove_repeated_lines
from barflow.llm.pii import find_pii
from barflow.llm.token_counts import count_tokens, with_sections
from barflow.llm.vocabulary import ids_as_bytes, resolve_vocabulary_path
from barflow.session import materialize

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY_FILE = "word_bpe_49k.json"

# Fold excluded from toxicity training so that it can be used to evaluate the classifier.
HELD_OUT_FOLD = 2
# PII kinds that can be detected by pattern alone, without a context keyword.
BASE_PII_KINDS = ("email", "ip", "card", "phone")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and its number of similar documents."""
    return find_similarity_classes(read_documents(spark, data_dir))


def paragraph_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count, with a per-paragraph breakdown."""
    docs = with_sections(read_documents(spark, data_dir))
    token_counts = count_tokens(
        docs, resolve_vocabulary_path(BYTE_RANKS_FILE, tokenizer_dir)
    )
    return token_counts.select("doc_id", "n_tokens", "sections")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    ranks_path = resolve_vocabulary_path(BYTE_RANKS_FILE, tokenizer_dir)
    decoded = byte_bpe.decode(
        byte_bpe.encode(read_documents(spark, data_dir), ranks_path), ranks_path
    )
    return decoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_as_bytes(spark, "token_ids"), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a classifier on ``labels.toxic``, excluding ``HELD_OUT_FOLD``."""
    labels = read_labels(spark, data_dir, "toxic").where(assign_fold() != HELD_OUT_FOLD)
    return toxicity.train(read_documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and ``held_out`` flag, which is false for null ids."""
    scored = toxicity.score(
        read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    held_out = assign_fold().eqNullSafe(HELD_OUT_FOLD).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter decision.

    Cutoffs are calibrated per language from ``labels.quality``.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "lang", "text")
    metrics = materialize(quality.compute_quality_metrics(docs).drop("text"))
    cutoffs = quality.calibrate_cutoffs(
        metrics, read_labels(spark, data_dir, "quality")
    )
    return quality.apply_cutoffs(metrics, cutoffs).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "severity", "cutoff"),
    )


def chunk_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` with the word-level vocabulary and split them into chunks for packing."""
    return packing.tokenize_and_chunk(
        docs, resolve_vocabulary_path(WORD_VOCABULARY_FILE, tokenizer_dir)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's position in the packed training sequences and its token id checksum."""
    docs = read_documents(spark, data_dir)
    chunks = chunk_documents(docs, tokenizer_dir).withColumn(
        "ids_crc32", crc32("tokens")
    )
    return packing.pack(chunks.drop("tokens"), packing.estimate_shard_count(docs))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of removed duplicate lines and a digest of its remaining text."""
    cleaned = remove_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    digest = sha2(text_bytes(), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license ``labels`` and ``score``, the fraction of words matched.

    The base columns give counts and positions for the short ``PHRASES`` only.
    """

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    phrase_matches = F.filter(
        "licenses", lambda match: match["template"] < len(PHRASES)
    )
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(phrase_matches).cast("long").alias("n_base"),
        array_min(phrase_matches["start"]).alias("first_word"),
        array_max(phrase_matches["start"]).alias("last_word"),
        format_labels(phrase_matches).alias("base_labels"),
        format_labels(col("licenses")).alias("labels"),
        col("coverage").alias("score"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII ``spans``, with counts and a digest for ``BASE_PII_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return find_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical id and the size of each document's exact-duplicate group."""
    return deduplicate(read_documents(spark, data_dir))
