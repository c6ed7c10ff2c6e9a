"""Test the output of each pipeline stage. The toxic term and email address are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    generate_words,
    read_rows,
    write_corpus,
)


def test_each_stage_removes_only_expected_data(spark, tmp_path):
    rng = random.Random(10)
    texts = {
        n: " ".join(generate_words(rng, 80, "abcdef") + ["zorgwump"] * (n < 40))
        for n in range(200)
    }
    texts |= {
        200: texts[50],
        201: texts[51] + " postscript",
        202: "an unlabelled zorgwump",
        203: "write to ann@example.com",
        204: " ".join(generate_words(rng, 3_000, "ghijkl")),
        205: "",
        206: None,
    }
    rows = [
        (n, text, None, "web", text and len(text) or None) for n, text in texts.items()
    ]
    rows += [rows[60], (None, "a row without an id", None, None, None)]
    data_dir = write_corpus(tmp_path, rows, [(n, 1, int(n < 40)) for n in range(200)])
    table = pq.read_table(tmp_path / "documents.parquet")
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.repeat("own", len(table)))
    pq.write_table(table, tmp_path / "documents.parquet")

    packed_chunks = corpus_pipeline.run(
        spark, data_dir, str(tmp_path / "stages")
    ).collect()

    expected = read_rows(data_dir)
    removed_ids_by_stage = [[*range(40), 202], [50, 60, 205], [51], []]
    for (name, _), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        for doc_id in removed_ids:
            expected.remove(next(row for row in expected if row["doc_id"] == doc_id))
        if name == "pii":
            redacted_row = next(row for row in expected if row["doc_id"] == 203)
            redacted_row.update(text="write to [EMAIL]", n_chars=16)
        assert (
            pq.read_table(tmp_path / "stages" / name).sort_by("doc_id").to_pylist()
            == expected
        )

    assert {chunk.doc_id for chunk in packed_chunks} == {
        row["doc_id"] for row in expected
    }
    assert {chunk.doc_id for chunk in packed_chunks if chunk.piece > 0} == {204}
    assert all(len(chunk.tokens) == 4 * chunk.length for chunk in packed_chunks)
