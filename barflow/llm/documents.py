"""Shared helpers for reading, fingerprinting and filtering documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    row_number,
    sha2,
    struct,
    to_json,
    unhex,
)

from barflow.llm.bloom import build_bloom_predicate
from barflow.operators.frames import require_columns
from barflow.session import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"

NUM_FOLDS = 4


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the ``documents`` table, which must include ``doc_id`` and ``text``."""
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    require_columns(docs_df.columns, "doc_id", "text")
    return docs_df


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col``, aliased to ``label``, from the ``labels`` table."""
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels_df.select("doc_id", col(label_col).alias("label"))


def get_consistent_labels(labels_df: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping nulls and ids with conflicting labels."""
    label = col("label").cast("int")
    valid_df = labels_df.where(col("doc_id").isNotNull() & label.isin(0, 1))
    min_max_df = valid_df.groupBy("doc_id").agg(
        F.min(label).alias("label"), F.max(label).alias("highest")
    )
    return min_max_df.where(col("label") == col("highest")).drop("highest")


def assign_fold() -> Column:
    """Hash ``doc_id`` to one of ``NUM_FOLDS`` stable, equally likely folds. Null for a null id."""
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS


def text() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def text_bytes() -> Column:
    """Return the raw bytes of ``text``, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b""))


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of ``text``."""
    return unhex(sha2(text_bytes(), 256))


def row_key(digest: Column | str, id_col: str = "doc_id") -> Column:
    """Build a non-null join key that is equal exactly when rows have the same id and text.

    It distinguishes rows with duplicate or null ids, and spreads copies of a text across partitions
    to avoid skew.
    """
    return concat(digest, coalesce(col(id_col).cast("string"), lit("")).cast("binary"))


def compute_fingerprints(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return each row's ``doc_id``, text ``digest``, unique ``row`` id and any ``extra_cols``.

    The result is checkpointed, which also keeps the row ids stable across task retries.
    """
    row_id = monotonically_increasing_id().alias("row")
    return materialize(
        docs_df.select("doc_id", text_digest().alias("digest"), row_id, *extra_cols)
    )


def filter_kept_documents(docs_df: DataFrame, report_df: DataFrame) -> DataFrame:
    """Filter ``docs_df`` using a report with ``doc_id``, ``text_sha256`` and ``kept`` columns.

    At most one row is kept per id and text: the first when ordered by its other columns as JSON.
    Only texts that are candidates for removal are shuffled.
    """
    keep_flags_df = report_df.groupBy(row_key(unhex("text_sha256")).alias("key")).agg(
        bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay")
    )
    removals_df = materialize(keep_flags_df.where(~col("all_stay")))
    keyed_df = docs_df.select(
        struct("*").alias("row"), row_key(text_digest()).alias("key")
    )
    is_removal_candidate = build_bloom_predicate(removals_df.select("key"), col("key"))

    dedup_window = Window.partitionBy("key").orderBy(
        to_json(col("row").dropFields("text"))
    )
    # Spark applies this limit in each task before the shuffle, so duplicate rows do not cause skew.
    deduped_df = (
        keyed_df.where(is_removal_candidate)
        .withColumn("place", row_number().over(dedup_window))
        .where("place = 1")
    )
    retained_df = deduped_df.join(
        removals_df.where(~col("one_stays")), "key", "left_anti"
    )
    return (
        keyed_df.where(~is_removal_candidate)
        .select("row.*")
        .union(retained_df.select("row.*"))
    )
