"""Turns a table of raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory of input tables. Its
result is written to Parquet and read back as the next stage's ``docs``. Every stage except the
last preserves its input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from barflow.llm import jobs, packing
from barflow.llm.documents import filter_kept_documents, read_documents
from barflow.llm.exact_dedup import deduplicate
from barflow.llm.jaccard_join import find_similarity_classes
from barflow.llm.pii import redact_pii
from barflow.llm.toxicity import drop_toxic
from barflow.session import build_session, make_unique_path, ensure_shared_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Null text is scored as an empty string. Nothing is dropped if there are no toxic examples.
    """
    return drop_toxic(docs, jobs.train_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return filter_kept_documents(docs, deduplicate(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the largest id per near-duplicate class, even if that id is duplicated."""
    return filter_kept_documents(docs, find_similarity_classes(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and recompute ``n_chars``. Rows with no PII or null text are left unchanged."""
    redacted_docs = redact_pii(docs.select("text", struct("*").alias("row")))
    redacted_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    output_row = when(col("text") != col("row.text"), redacted_row).otherwise(
        col("row")
    )
    return redacted_docs.select(output_row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks and their ``tokens`` into sequences. Empty text yields one token."""
    chunks = jobs.chunk_documents(docs).withColumn("ids_crc32", crc32("tokens"))
    packed = packing.pack(chunks, packing.estimate_shard_count(docs))
    return packed.select(*packed.drop("tokens").columns, "tokens")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply all ``STAGES`` to the ``documents`` table. Empty input produces an empty result.

    Each stage writes to ``<output>/<stage name>``. By default, ``output`` is a new path in the
    shared directory.
    """
    output = output or make_unique_path(ensure_shared_dir(spark), "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder that holds documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the stages' results"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
