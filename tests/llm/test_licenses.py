"""Tests for license template matching, checked against regexes. The notices are synthetic."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barflow.llm import jobs
from barflow.llm.licenses import TemplateAutomaton, scan_licenses
from tests.llm.corpus import collect_sorted_by_id, create_documents_df

PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

BSD = """
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of
 *    conditions and the following disclaimer.
 * -  Redistributions in binary form must reproduce the above copyright notice, this list of
 *    conditions and the following disclaimer in the documentation and/or other materials provided
 *    with the distribution.
 {}
 * THIS SOFTWARE IS PROVIDED BY THE EXAMPLE COMPANY ``AS IS'' AND SO ON
"""
THIRD_CLAUSE = """3. Neither the name of Example Ltd nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written permission.
"""


def join_template_parts(parts):
    return " ".join(markup for markup, _ in parts), "".join(
        pattern for _, pattern in parts
    )


def optional(parts):
    markup, pattern = join_template_parts(parts)
    return f"<<beginOptional>>{markup}<<endOptional>>", f"({pattern})?"


REGIONS = st.recursive(
    st.sampled_from(
        [("a", "a"), ("B,", "b"), ('<<var;name="x";words="2">>', ".{0,2}")]
    ),
    lambda inner: st.lists(inner, min_size=1, max_size=2).map(optional),
    max_leaves=3,
)
TEMPLATES = st.builds(
    lambda before, after: join_template_parts([*before, ("c", "c"), *after]),
    st.lists(REGIONS, max_size=2),
    st.lists(REGIONS, max_size=3),
)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(TEMPLATES, min_size=1, max_size=2), st.lists(st.text("abcz", max_size=8))
)
def test_automaton_finds_longest_match_at_each_word(templates, texts):
    automaton = TemplateAutomaton([("label", markup) for markup, _ in templates])
    bounds = np.cumsum([0, *map(len, texts)])
    longest_matches = {
        (row_index, template_index, bounds[row_index] + start): bounds[row_index] + end
        for row_index, text in enumerate(texts)
        for template_index, (_, pattern) in enumerate(templates)
        for start in range(len(text))
        for end in range(start, len(text) + 1)
        if re.fullmatch(pattern, text[start:end])
    }
    actual = automaton.matches(pa.array(list("".join(texts)), pa.string()), bounds)
    assert sorted(actual) == sorted(
        (*match_key, end) for match_key, end in longest_matches.items()
    )


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "a <<endOptional>>",
        "a <<beginOptional>> b",
        "<<beginOptional>>a<<endOptional>>",
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError, match="'broken'"):
        TemplateAutomaton([("broken", markup)])


def test_required_text_determines_label(spark):
    gnu_notice = "under the terms of the GNU {} General Public License as published by the Free Software"
    cases = {
        BSD.format(""): ["bsd-2-clause"],
        BSD.format(THIRD_CLAUSE): ["bsd-3-clause"],
        BSD.format("").replace("are permitted", "are not permitted"): [],
        gnu_notice.format("") + " Foundation; either version 2": ["gpl-2"],
        gnu_notice.format("Affero") + " Foundation, version 3": ["agpl-3"],
        "Under the GNU General Public License, version 3.": ["gpl-3"],
        "under a Creative Commons Attribution-ShareAlike 4.0 licence": ["cc-by-sa"],
        "under the mit licenses, all rights": [],
        "reserved": [],
    }
    results = collect_sorted_by_id(
        scan_licenses(create_documents_df(spark, cases).coalesce(1))
    )
    assert [[match["label"] for match in row["licenses"]] for row in results] == [
        *cases.values()
    ]
    assert [row["coverage"] for row in results[-4:]] == [1, 8 / 9, 0, 0]


def test_job_counts_and_locates_short_phrases(spark, mixed_dir, mixed_texts):
    for row, text in zip(
        collect_sorted_by_id(jobs.license_findings(spark, mixed_dir)),
        mixed_texts,
        strict=True,
    ):
        lowercase_text = (text or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
        matches = [
            (start, label)
            for label, phrase in zip(PHRASES, map(str.split, PHRASES.values()))
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        starts = [start for start, _ in matches]
        labels = {label for _, label in matches}
        assert (row["n_words"], row["n_base"]) == (len(words), len(matches))
        assert row["first_word"] == min(starts, default=None)
        assert row["last_word"] == max(starts, default=None)
        assert row["base_labels"] == ",".join(sorted(labels))
        assert labels <= set(row["labels"].split(","))
        assert 0 <= row["score"] <= 1 and (row["score"] > 0) == bool(row["labels"])
