"""Test the toxicity classifier on held-out rows. The insults are synthetic."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from barflow.llm import jobs, logistic, toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    count_rows_by,
    collect_sorted_by_id,
    documents,
    create_documents_df,
    generate_words,
    read_rows,
    write_corpus,
)
from tests.rows import create_df

INSULTS = ["zorgwump", "quuxtwit", "vyrmsnout"]


def example(rng, is_toxic):
    words = generate_words(rng, rng.randint(5, 80), "abcdef")
    if is_toxic:
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(9)
    return [(n, example(rng, n % 5 == 0), int(n % 5 == 0)) for n in range(800)]


def train(spark, examples, **options):
    docs_df = documents(spark, [(doc_id, text) for doc_id, text, _ in examples])
    labels_df = create_df(
        spark,
        [(doc_id, label) for doc_id, _, label in examples],
        "doc_id long, label int",
    )
    return toxicity.train(docs_df, labels_df, **options)


def test_ngram_counts_are_log_scaled_and_respect_document_boundaries():
    texts = ["abab abab", "", "é", "ab", "a" * 11, "ab" * 500, "ABAB,abab"]
    row_indices, buckets = toxicity.extract_ngram_buckets(
        pa.array(texts), np.ones(toxicity.NUM_BUCKETS, bool)
    )
    for row_index, padded in enumerate(f" {text} " for text in texts[:-1]):
        ngram_counts = Counter(
            padded[i : i + n] for n in (4, 5, 6) for i in range(len(padded) - n + 1)
        )
        expected = sorted(count.bit_length() for count in ngram_counts.values())
        assert sorted(Counter(buckets[row_indices == row_index]).values()) == expected
    assert (
        buckets[row_indices == 0].tolist()
        == buckets[row_indices == len(texts) - 1].tolist()
    )


def test_log_count_ratios_select_only_discriminative_ngrams():
    features, ratios = toxicity.log_count_ratios(
        np.array([50, 0, 49, 1]), np.array([50, 0, 0, 50])
    )
    assert features.tolist() == [2, 3]
    assert ratios == pytest.approx(np.log([1 / 50, 51 / 2]))


def test_logistic_fit_converges_to_observed_rates():
    labels = np.array([1] * 10 + [0] * 90 + [1] * 80 + [0] * 20)
    without_feature = logistic.Examples(np.zeros(0), np.zeros(101, int), labels[:100])
    with_feature = logistic.Examples(np.zeros(100), np.arange(101), labels[100:])
    (weight,), bias = logistic.fit(
        [without_feature, with_feature], np.array([2.0]), penalty=1e-6
    )
    rates = logistic.probability(np.array([bias, bias + 2 * weight]))
    assert rates == pytest.approx([0.1, 0.8], abs=1e-3)


def test_classifies_held_out_rows_without_label_leakage(spark, examples, tmp_path):
    held_out = [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id, _, _ in examples]
    docs = [(doc_id, text, None, None, None) for doc_id, text, _ in examples]
    runs = []
    for flip in (0, 1):
        labels = [
            (doc_id, 1, label ^ (flip and held_out[doc_id]))
            for doc_id, _, label in examples
        ]
        (data_dir := tmp_path / str(flip)).mkdir()
        runs.append(
            collect_sorted_by_id(
                jobs.toxicity_scores(spark, write_corpus(data_dir, docs, labels))
            )
        )
    assert runs[0] == runs[1]
    assert [row["held_out"] for row in runs[0]] == held_out
    assert [row["predicted"] for row in runs[0]] == [label for _, _, label in examples]
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in runs[0])


def test_model_trained_on_sample_with_edge_cases_scores_full_text(spark, examples):
    edge_cases = [
        *examples[:50],
        (None, "zorgwump", 0),
        (1, None, None),
        (2, examples[2][1], 1),
    ]
    model = train(spark, examples + edge_cases, max_examples=300)
    filler = "abc def " * 200_000
    docs_df = create_documents_df(
        spark, [*EDGE_CASE_TEXTS, filler, filler + "ZORGWUMP!", "you quuxtwits"]
    )
    scored_rows = collect_sorted_by_id(toxicity.score(docs_df, model))
    assert [row["predicted"] for row in scored_rows] == [0] * (
        len(EDGE_CASE_TEXTS) + 1
    ) + [1, 1]
    assert (
        scored_rows[0]["score"]
        == scored_rows[1]["score"]
        == logistic.probability(model.bias)
    )

    non_toxic_df = toxicity.drop_toxic(docs_df.union(docs_df), model)
    assert count_rows_by(non_toxic_df, "doc_id", "score") == {
        (n, "own"): 2 for n in range(len(EDGE_CASE_TEXTS) + 1)
    }


def test_distinguishes_repeated_insults_from_single_mention(spark):
    rng = random.Random(11)

    def generate_text_with_insults(n_insults):
        words = generate_words(rng, 40, "abcdef") + ["zorgwump"] * n_insults
        return " ".join(rng.sample(words, len(words)))

    model = train(
        spark,
        [
            (n, generate_text_with_insults(1 if n % 4 else 8), int(n % 4 == 0))
            for n in range(400)
        ],
    )
    scored_rows = collect_sorted_by_id(
        toxicity.score(
            create_documents_df(spark, map(generate_text_with_insults, [0, 1, 8, 100])),
            model,
        )
    )
    assert [row["predicted"] for row in scored_rows] == [0, 0, 1, 1]


def test_detects_most_held_out_toxic_samples_with_small_training_set(spark, sample_dir):
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")
    }
    scored_rows = jobs.toxicity_scores(spark, sample_dir).where("held_out").collect()
    confusion_matrix = Counter(
        (labels_by_id.get(row.doc_id), row.predicted) for row in scored_rows
    )
    assert confusion_matrix[1, 1] > 2 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] > 40 * confusion_matrix[0, 1]


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_labels_produce_constant_score(spark, label):
    model = train(spark, [(1, "some words", label)])
    assert (
        toxicity.score(create_documents_df(spark, ["other words"]), model).first().score
        == label
    )
