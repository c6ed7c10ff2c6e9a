"""A naive Bayes classifier that predicts note sentiment from unigrams and bigrams.

Terms are hashed into a fixed number of buckets, which bounds the model table regardless of
vocabulary size. Each term is counted once per note so that very long notes do not dominate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_position,
    array_union,
    avg,
    broadcast,
    col,
    count,
    count_if,
    element_at,
    explode,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    size,
    transform,
    when,
    zip_with,
)

from barflow.functions.sentiment import LABELS, label_to_action
from barflow.operators.frames import evaluate_once

TERM_BUCKETS = 1 << 19
# Every labelled note whose id is a multiple of this is held out for testing.
HOLD_OUT_EVERY = 5

# Sentinel term added to every note. Its row in the model stores the class priors.
_PRIOR_BUCKET = -1
_WORD_PATTERN = r"[\p{L}\p{N}]+"


def extract_note_terms(notes: DataFrame) -> DataFrame:
    """Return deduplicated notes with hashed ``terms`` and a ``split``; drop notes with no words."""
    words = col("words")
    unigrams = transform(words, lambda word: _hash_bucket(word))
    bigrams = zip_with(
        words, F.slice(words, 2, size(words)), lambda a, b: _hash_bucket(a, b)
    )
    is_labelled = col("sentiment").isin(*LABELS)
    split = (
        when(is_labelled & (col("note_id") % HOLD_OUT_EVERY == 0), "test")
        .when(is_labelled, "train")
        .otherwise("unlabelled")
    )
    return (
        evaluate_once(
            notes, words=regexp_extract_all(lower("body"), lit(_WORD_PATTERN), 0)
        )
        .where(size(words) > 0)
        .select(
            "note_id",
            "sentiment",
            split.alias("split"),
            array_append(array_union(unigrams, bigrams), _PRIOR_BUCKET).alias("terms"),
        )
        .dropDuplicates(["note_id"])
    )


def fit(training: DataFrame) -> DataFrame:
    """Fit the model: one row per ``term``, with its log-likelihood under each of ``LABELS``."""
    term, indices = col("term"), range(len(LABELS))
    # Add an unlabelled row for the prior so that it exists even when the training set is empty.
    prior_row = training.sparkSession.range(1, numPartitions=1).select(
        lit(_PRIOR_BUCKET), lit(None)
    )
    counts = (
        training.select(explode("terms").alias("term"), "sentiment")
        .union(prior_row)
        .groupBy("term")
        .agg(
            *(
                (count_if(col("sentiment") == LABELS[i]) + 1).alias(f"n_{i}")
                for i in indices
            )
        )
    )
    totals = counts.groupBy((term == _PRIOR_BUCKET).alias("is_prior")).agg(
        *(F.sum(f"n_{i}").alias(f"total_{i}") for i in indices)
    )
    scores = array(*(log(col(f"n_{i}") / col(f"total_{i}")) for i in indices))
    # Safe to broadcast: totals has one row for the prior and one for all other terms.
    with_totals = counts.join(
        broadcast(totals), (term == _PRIOR_BUCKET) == col("is_prior")
    )
    return with_totals.select("term", scores.alias("log_likelihoods"))


def predict(notes: DataFrame, model: DataFrame) -> DataFrame:
    """Return the ``predicted`` label and ``action`` for each row of :func:`extract_note_terms`."""
    scores = array(*(F.sum(col("log_likelihoods")[i]) for i in range(len(LABELS))))
    best_index = array_position(scores, array_max(scores)).cast("int")
    # Safe to broadcast: the model has at most one row per bucket, regardless of the note count.
    return (
        notes.withColumn("term", explode("terms"))
        .join(broadcast(model), "term")
        .groupBy("note_id", "split", "sentiment")
        .agg(element_at(lit(list(LABELS)), best_index).alias("predicted"))
        .withColumn("action", label_to_action(col("predicted")))
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return the test split's note count and accuracy against the author-provided labels."""
    is_correct = col("predicted") == col("sentiment")
    return predictions.where(col("split") == "test").agg(
        count("*").alias("n_notes"), avg(is_correct.cast("int")).alias("accuracy")
    )


def _hash_bucket(*words: Column) -> Column:
    return pmod(F.hash(*words), lit(TERM_BUCKETS))
