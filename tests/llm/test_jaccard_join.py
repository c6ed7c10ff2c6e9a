"""Tests for the near-duplicate join, checked against brute-force pairwise comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from barflow.llm import group_links, jobs, shingles
from barflow.llm.chosen_path import SearchPlan
from barflow.llm.jaccard_join import find_similarity_classes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    count_rows_by,
    documents,
    create_documents_df,
    generate_words,
)

REPORT_COLUMNS = ("doc_id", "class_id", "n_links", "class_size", "kept")


def shingle_set(text):
    words = (text or "").encode().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def brute_force(rows):
    sets = [shingle_set(text) for _, text in rows]
    n_links = [0] * len(rows)
    classes = [{i} for i in range(len(rows))]
    for a, b in itertools.combinations(range(len(rows)), 2):
        if 9 * len(sets[a] & sets[b]) >= 4 * (len(sets[a]) + len(sets[b])):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            for member in (merged := classes[a] | classes[b]):
                classes[member] = merged
    for i, members in enumerate(classes):
        representative = max(
            members, key=lambda m: (rows[m][0] is not None, rows[m][0], m)
        )
        yield rows[i][0], rows[representative][0], n_links[i], len(
            members
        ), i == representative


def edited(rng, words, n_edits):
    words = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = rng.choice(["x", "y"])
    return words


@pytest.mark.parametrize(
    "sizes", [{}, {"small_bucket": 6, "block_sets": 40}, {"block_sets": 6}]
)
def test_classes_and_link_counts_match_brute_force(spark, sizes):
    rng = random.Random(4)
    template = generate_words(rng, 200)
    passage = generate_words(rng, 60)
    chain = generate_words(rng, 500)
    texts = [edited(rng, template, rng.randint(0, 5)) for _ in range(200)]
    texts += [passage + generate_words(rng, rng.randint(1, 80)) for _ in range(120)]
    texts += [chain[start : start + 100] for start in range(0, 400, 7)]
    texts += [generate_words(rng, rng.randint(1, 40)) for _ in range(50)]
    rows = [
        *enumerate([*map(" ".join, texts), *EDGE_CASE_TEXTS, "b c", "b\nc ", "c b"])
    ]
    rows += [
        *rows[:5],
        *[rows[3]] * 30,
        (None, rows[9][1]),
        (None, "no id"),
        (2, rows[330][1]),
    ]
    report = find_similarity_classes(documents(spark, rows), **sizes)
    assert count_rows_by(report, *REPORT_COLUMNS) == Counter(brute_force(rows))


def filled_in_form(rng, form):
    """Return ``form`` with a random word substituted at one of a few fixed positions."""
    position = rng.choice([0, 1, 20, 21, 40])
    return [
        *form[:position],
        *generate_words(rng, 1, "qrstuvwxyz"),
        *form[position + 1 :],
    ]


def page_with_boilerplate(rng, boilerplate):
    """Return a random slice of ``boilerplate`` plus enough unique words to avoid near-duplicates."""
    return boilerplate[rng.randrange(6) : 60 - rng.randrange(6)] + generate_words(
        rng, rng.randint(8, 11)
    )


@pytest.mark.parametrize("vary", [filled_in_form, page_with_boilerplate])
def test_large_group_is_linked_exactly_without_all_pairs_comparison(
    spark, monkeypatch, vary
):
    rng, tile_row_counts = random.Random(7), []

    def count_tile_rows(members, make_tiles=group_links._tiles):
        tile_row_counts.append((tiles := make_tiles(members)).count())
        return tiles

    monkeypatch.setattr(group_links, "_tiles", count_tile_rows)
    template = generate_words(rng, 60)
    rows = [
        *enumerate(
            map(" ".join, [template, *(vary(rng, template) for _ in range(500))])
        )
    ]
    rows += rows[:20]
    report = find_similarity_classes(documents(spark, rows), block_sets=20)
    assert count_rows_by(report, *REPORT_COLUMNS) == Counter(brute_force(rows))
    # An all-pairs comparison would replicate each row across 25 tiles.
    assert sum(tile_row_counts) < 3 * len(rows)


def test_finds_pairs_at_threshold_without_false_positives(spark):
    rng = random.Random(5)
    originals = [generate_words(rng, 54) for _ in range(3_000)]
    # Even-indexed originals share 40 of their 50 shingles with their copy; odd-indexed share 39.
    copies = [words[: 44 - i % 2] for i, words in enumerate(originals)]
    report = find_similarity_classes(
        create_documents_df(spark, map(" ".join, originals + copies))
    )
    linked_by_parity = Counter(
        row.doc_id % 2 for row in report.where("n_links > 0").collect()
    )
    assert linked_by_parity[0] >= 0.995 * 3_000 and linked_by_parity[1] == 0


def test_minhash_agreement_has_binomial_mean_and_std():
    rng = random.Random(6)
    originals = [generate_words(rng, 54) for _ in range(2_000)]
    original_sketches, truncated_sketches = (
        shingles.unpack_sketches(
            shingles.compute_minhash_sketches(
                pa.array(" ".join(w[:n]) for w in originals), 5
            )
        )
        for n in (54, 44)
    )
    match_counts = (original_sketches == truncated_sketches).sum(axis=1)
    assert match_counts.mean() == pytest.approx(0.8 * 128, rel=0.01)
    assert match_counts.std() == pytest.approx(np.sqrt(128 * 0.8 * 0.2), rel=0.1)


def test_higher_target_recall_requires_more_paths():
    plans = [SearchPlan.reaching(0.8, target) for target in (0.9, 0.999, 0.99999)]
    assert [
        plan.recall >= target for plan, target in zip(plans, (0.9, 0.999, 0.99999))
    ] == [1] * 3
    assert sorted(plans, key=lambda plan: plan.runs * plan.branches) == plans
    assert SearchPlan.reaching(1, 0.999).runs == 1
    with pytest.raises(ValueError, match="recall"):
        SearchPlan.reaching(0.8, 1)


def test_job_matches_brute_force_with_executor_loss_after_each_checkpoint(
    spark, mixed_dir, mixed_texts, lose_executors, monkeypatch
):
    dataframe_class = type(spark.range(0))

    def checkpoint_with_executor_loss(df, checkpoint=dataframe_class.checkpoint):
        checkpointed = checkpoint(df)
        lose_executors()
        return checkpointed

    monkeypatch.setattr(dataframe_class, "checkpoint", checkpoint_with_executor_loss)
    expected = Counter(brute_force([*enumerate(mixed_texts)]))
    assert (
        count_rows_by(jobs.near_duplicates(spark, mixed_dir), *REPORT_COLUMNS)
        == expected
    )
