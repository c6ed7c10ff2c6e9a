"""Helpers for building small test inputs and collecting results."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from barflow.operators.series import Series
from barflow.sources.tables import SCHEMAS

START = datetime(2024, 1, 1)

_ARROW_TYPES = {
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` after ``START``."""
    return START + timedelta(hours=hours)


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Create an Arrow table from ``rows`` and a flat Spark DDL schema."""
    fields = [
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    ]
    records = [
        dict(zip((name for name, _ in fields), row, strict=True)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a DDL string or an input table name."""
    return spark.createDataFrame(
        create_arrow_table(rows, ddl := SCHEMAS.get(schema, schema)), ddl
    )


def create_hourly_ticks(
    spark: SparkSession, closes: Iterable, symbol: str = "A", **string_columns
) -> DataFrame:
    """Create hourly ticks from ``START``, with a zero-based ``seq`` and optional string columns."""
    schema = "symbol string, ts timestamp_ntz, seq long, close double"
    rows = [
        (symbol, at(i), i, *values)
        for i, values in enumerate(zip(closes, *string_columns.values()))
    ]
    return create_df(
        spark, rows, ", ".join([schema, *(f"{name} string" for name in string_columns)])
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def columns(result: DataFrame | Series, *sort_keys: str) -> dict[str, list]:
    """Collect ``result`` as a dict of column lists, sorted by ``sort_keys`` (default: ``seq``)."""
    df = result.rows if isinstance(result, Series) else result
    return (
        df.toArrow()
        .sort_by([(name, "ascending") for name in sort_keys or ["seq"]])
        .to_pydict()
    )


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows of ``df`` as tuples, sorted by all columns."""
    return list(zip(*columns(df, *df.columns).values()))
