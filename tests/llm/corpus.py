"""Test helpers for small document tables. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import create_arrow_table, create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\x0b\x0c\r",
    "a",
    "\x00",
    "It's  we'll 'S x''ve !'s ",
    "naïve İSTANBUL ΣΟΦΟΣ é J̌ ß ½ Ⅷ ٣",
    "今日は　良い 天気 😀👩‍👩‍👧 \x85\x1c",
    "<|endoftext|> 3.14, end.\r\nnext line \n",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key digest id best weight content words lines rest counts drop place sections pii licenses"
    " score label kept n_words n_lines n_tokens token_ids tokens piece stratum scales sketch _salt"
).split()


def generate_words(
    rng: random.Random, n_words: int, letters: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate random words that are unlikely to collide."""
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n_words)]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows and add the ``CONFLICTING_COLUMNS``."""
    docs = create_df(spark, rows, "doc_id long, text string")
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("own")))


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return documents(spark, enumerate(texts))


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, sorted by ``doc_id``."""
    return df.toArrow().sort_by("doc_id").to_pylist()


def count_rows_by(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each combination of values in ``columns``."""
    return Counter(map(tuple, df.select(*columns).collect()))


def write_corpus(data_dir, docs: Iterable[tuple], labels: Iterable[tuple] = ()) -> str:
    """Write the ``documents`` and ``labels`` tables to ``data_dir`` and return its path."""
    pq.write_table(
        create_arrow_table(docs, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        create_arrow_table(labels, LABELS_SCHEMA), data_dir / "labels.parquet"
    )
    return str(data_dir)


def read_rows(data_dir: str, table: str = "documents") -> list[dict]:
    """Read a table's rows as dicts, sorted by ``doc_id``."""
    return pq.read_table(f"{data_dir}/{table}.parquet").sort_by("doc_id").to_pylist()
