"""Near-duplicate detection using a Jaccard similarity self-join on word shingles.

Exact duplicates are collapsed first. A Chosen Path search over MinHash sketches then groups the
candidate texts, and only those are re-read and compared on their full shingle sets.
"""

from __future__ import annotations

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, struct

from barflow.llm import shingles
from barflow.llm.batches import make_arrow_udf
from barflow.llm.bloom import build_bloom_predicate
from barflow.llm.chosen_path import SMALL_BUCKET_SIZE, SearchPlan, find_candidate_links
from barflow.llm.documents import compute_fingerprints, row_key, text, text_digest
from barflow.llm.group_links import BLOCK_SETS, find_links_within_groups
from barflow.operators.components import connected_components
from barflow.operators.skew import salted_join, with_group_totals
from barflow.session import materialize


def find_similarity_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    target_recall: float = 0.999,
    small_bucket: int = SMALL_BUCKET_SIZE,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Cluster near-duplicate documents into similarity classes.

    The report has ``doc_id``, ``class_id``, ``n_links``, ``class_size``, ``kept`` and
    ``text_sha256`` for each input row.

    Two rows are linked if the Jaccard similarity of their full texts is at least ``threshold``.
    ``n_links`` counts a row's links, including those to exact duplicates. There are no false
    positives. A pair at the threshold is found with probability ``target_recall``, and more similar
    pairs with higher probability.

    A class is a connected component. Its ``class_id`` is its largest id, and only that row is
    ``kept``. Null text is treated as empty, and texts shorter than one shingle are linked if they
    have the same words. Null ids sort first. Repeated rows are counted and reported once per
    occurrence, and empty input produces an empty report. ``small_bucket`` and ``block_sets``
    control task size.
    """
    plan = SearchPlan.reaching(threshold, target_recall)
    if shingle_size < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_size}.")

    def sketch_texts(texts: pa.Array) -> pa.Array:
        return shingles.compute_minhash_sketches(texts, shingle_size)

    sketch = make_arrow_udf(docs.sparkSession, sketch_texts, "binary")(text())
    fingerprints = compute_fingerprints(docs, sketch.alias("sketch"))
    deduplicated = fingerprints.groupBy("digest", "sketch").agg(
        F.max(struct("doc_id", "row")).alias("best"), count("*").alias("weight")
    )
    distinct_texts = materialize(deduplicated.withColumn("id", col("best.row")))

    groups = connected_components(
        find_candidate_links(distinct_texts.select("id", "sketch"), plan, small_bucket)
    )
    sets = _build_shingle_sets(docs, distinct_texts, groups, shingle_size)
    links = find_links_within_groups(
        sets, Fraction(threshold).limit_denominator(), block_sets
    )
    return _build_report(fingerprints, distinct_texts, links)


def _build_shingle_sets(
    docs: DataFrame, distinct_texts: DataFrame, groups: DataFrame, shingle_size: int
) -> DataFrame:
    """Return ``id``, ``group``, ``weight`` and ``shingles`` for each distinct candidate text."""
    members = groups.union(groups.select("parent", "parent").distinct()).toDF(
        "id", "group"
    )
    keyed_texts = distinct_texts.select(
        "id", "weight", row_key("digest", "best.doc_id").alias("key")
    )
    candidates = materialize(members.join(keyed_texts, "id"))

    def extract_shingles(texts: pa.Array) -> pa.Array:
        return shingles.shingle_sets(texts, shingle_size)

    keyed_docs = docs.select(row_key(text_digest()).alias("key"), text().alias("text"))
    prefiltered_docs = keyed_docs.where(
        build_bloom_predicate(candidates.select("key"), col("key"))
    )
    matched_docs = prefiltered_docs.dropDuplicates(["key"]).join(candidates, "key")
    sets = make_arrow_udf(docs.sparkSession, extract_shingles, "array<long>")("text")
    return materialize(
        matched_docs.select("id", "group", "weight", sets.alias("shingles"))
    )


def _build_report(
    fingerprints: DataFrame, distinct_texts: DataFrame, links: DataFrame
) -> DataFrame:
    roots = connected_components(links.select("id", "other")).toDF("id", "root")
    link_counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    joined = distinct_texts.join(roots, "id", "left").join(link_counts, "id", "left")
    n_links = (coalesce("n_links", lit(0)) + col("weight") - 1).alias("n_links")
    root = coalesce("root", "id").alias("root")
    classes = with_group_totals(
        materialize(joined.select("digest", "best", "weight", root, n_links)),
        "root",
        spread_by="digest",
        leader=(F.max, "best"),
        class_size=(F.sum, "weight"),
    )
    return salted_join(
        fingerprints.drop("sketch"), classes, "digest", spread_by="row"
    ).select(
        "doc_id",
        col("leader.doc_id").alias("class_id"),
        "n_links",
        "class_size",
        (col("row") == col("leader.row")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )
