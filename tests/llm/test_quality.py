"""Test quality metrics against a pure-Python reference, and the cutoffs' false rejection bound."""

import math
import random
import re
import unicodedata
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import avg, col

from barflow.llm import jobs, quality
from barflow.session import materialize
from tests.llm.corpus import (
    collect_sorted_by_id,
    create_documents_df,
    generate_words,
    read_rows,
)
from tests.rows import create_df


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    characters = "".join(words)
    repeated_positions = {
        start + i
        for start, gram in enumerate(trigrams)
        if counts[gram] > 1
        for i in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": len(characters),
        "n_symbols": sum(character in "#*$%&|<>" for character in characters),
        "n_capitals": sum(
            unicodedata.category(character) == "Lu" for character in characters
        ),
        "n_non_letters": sum(not character.isalpha() for character in characters),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
        "words": "own",
    }


def test_metrics_match_reference_without_python_udfs_or_shuffles(
    spark, mixed_texts, capsys
):
    rng = random.Random(7)
    random_texts = [
        "".join(rng.choices("aAé#  \n\r", k=rng.randint(0, 300))) for _ in range(200)
    ]
    texts = [*mixed_texts, *random_texts, "a a a a", "a b c a b c", "ab c d a bc d"]
    metrics_df = quality.compute_quality_metrics(create_documents_df(spark, texts))
    for row, text in zip(collect_sorted_by_id(metrics_df), texts, strict=True):
        expected = brute_force(text or "")
        assert {name: row[name] for name in expected} == expected
    metrics_df.explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)


def exact_binomial_cdf(k, n):
    return float(
        Fraction(sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n)
    )


def test_binomial_tail_matches_exact_cdf_even_when_first_term_underflows(spark):
    cases = [(0, 1), (0, 86), (3, 200), (49, 1000), (930, 20_000)]
    cases_df = create_df(spark, [*cases, (0, 0), (60, 1000)], "k long, n long")
    tails = cases_df.select(quality.binomial_tail(col("k"), col("n"), 0.05)).collect()
    assert [tail for (tail,) in tails] == pytest.approx(
        [*(exact_binomial_cdf(*c) for c in cases), 1, 1]
    )


@pytest.fixture(scope="module")
def graded(spark):
    """Return document quality metrics, and labels for the first half of each stratum.

    Low-quality documents contain many symbols. High-quality documents contain none in the
    "clear" and "rare" strata, but nearly as many in the null stratum.
    """
    rng, rows, labels = random.Random(8), [], []
    for lang, n_docs, good_symbol_rate in [
        ("clear", 1200, 0),
        (None, 5000, 0.3),
        ("rare", 60, 0),
    ]:
        for n in range(n_docs):
            is_good = n % 2
            symbol_rate = rng.gauss(
                good_symbol_rate if is_good else 0.5, 0.1 if good_symbol_rate else 0
            )
            text = " ".join(
                word + "##" * (rng.random() < symbol_rate)
                for word in generate_words(rng, 60)
            )
            labels += [(len(rows), is_good)] * (n < n_docs / 2)
            rows.append((len(rows), text, lang, is_good, int(n >= n_docs / 2)))
    labels += [*labels[:9], (0, 1), (None, 1), (3, None)]
    schema = "doc_id long, text string, lang string, is_good int, is_new int"
    metrics_df = materialize(
        quality.compute_quality_metrics(create_df(spark, rows + rows[:9], schema))
    )
    return metrics_df, create_df(spark, labels, "doc_id long, label int")


def test_cutoffs_bound_held_out_false_rejection_rate_per_stratum(graded, monkeypatch):
    metrics_df, labels_df = graded
    cutoffs_df = quality.calibrate_cutoffs(metrics_df, labels_df)
    cutoffs_by_stratum = {row.stratum.value: row for row in cutoffs_df.collect()}
    assert set(cutoffs_by_stratum) == {"clear", None}
    for row in cutoffs_by_stratum.values():
        assert row.p_value == pytest.approx(
            exact_binomial_cdf(row.n_good_rejected, row.n_good)
        )
        assert row.p_value <= 0.05 / 3

    def compute_pass_rates():
        grouped = (
            quality.apply_cutoffs(metrics_df, cutoffs_df)
            .where("is_new = 1")
            .groupBy("lang", "is_good")
        )
        return {
            row[:2]: row[2]
            for row in grouped.agg(avg(col("kept").cast("int"))).collect()
        }

    pass_rates = compute_pass_rates()
    assert [pass_rates[key] for key in [("clear", 1), ("clear", 0), ("rare", 0)]] == [
        1,
        0,
        1,
    ]
    assert pass_rates[None, 1] >= 0.95 and pass_rates[None, 0] < 0.8
    monkeypatch.setattr(quality, "BROADCAST_STRATA", 0)
    assert compute_pass_rates() == pass_rates


def test_job_rejects_low_quality_documents_missed_by_base_rules(spark, sample_dir):
    results_by_id = {
        row["doc_id"]: row
        for row in collect_sorted_by_id(jobs.quality_verdicts(spark, sample_dir))
    }
    assert not any(row["kept"] and row["base_failed"] for row in results_by_id.values())
    confusion_matrix = Counter(
        (label["quality"], row["kept"])
        for label in read_rows(sample_dir, "labels")
        if (row := results_by_id[label["doc_id"]])["cutoff"] is not None
        and not row["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > 4 * confusion_matrix[0, True]
