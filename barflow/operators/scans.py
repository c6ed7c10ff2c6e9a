"""Prefix scans and reductions over a :class:`Series` for which Spark has no window aggregate.

A sequential recurrence, such as an exponential moving average, can be parallelized if its steps
compose associatively. Each row defines one step as a few named numeric values, and ``compose``
combines the steps of two adjacent row ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    inline,
    lead,
    least,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from barflow.operators.cutting import PIECE
from barflow.operators.frames import get_latest_rows, make_struct, union_all
from barflow.operators.series import CARRY, Series
from barflow.session import materialize

# A batch of steps in columnar form: one array per field.
Steps = Mapping[str, np.ndarray]
# Combines the earlier and the later steps, in that order. Must be associative.
Compose = Callable[[Steps, Steps], Steps]
# Equivalent of Compose for the internal representation: a matrix with one column per step.
_ComposeColumns = Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]]

_STEP = "_step"
_POSITION = "_position"
_PREFIX_SUFFIX_COLUMNS = ("_steps_before", "_steps_after")


def with_prefix_scan(
    series: Series, output_col: str, step: Mapping[str, Column], compose: Compose
) -> Series:
    """Add the exclusive prefix scan of ``step`` as struct ``output_col``, null on the first row."""
    packed, combine, unpack = _pack(series, step, compose)
    scanned = replace(
        packed, whole=_scan(packed.whole, series.window(series.keys), combine)
    )
    if series.pieces is not None:
        # Prepend a carry row to each chunk, holding the composed steps of all preceding chunks.
        chunk_prefixes_df = _scan(
            _reduce_chunks(packed, combine), series.piece_window(), combine
        )
        carry_df = materialize(chunk_prefixes_df.where(col(_STEP).isNotNull()))
        padded_df = union_all([packed.pieces.withColumn("_own", lit(True)), carry_df])
        window = Window.partitionBy(*series.piece_keys).orderBy(
            "_own", *series.ordering()
        )
        scanned = replace(
            scanned, pieces=_scan(padded_df, window, combine).where("_own").drop("_own")
        )
    return scanned.with_columns(**{output_col: unpack(_STEP)}).drop(_STEP)


def with_prefix_suffix_scans(
    series: Series,
    output_cols: tuple[str, str],
    step: Mapping[str, Column],
    compose: Compose,
) -> Series:
    """Add the exclusive prefix and suffix scans of ``step`` as two structs, null where empty.

    Both are computed in one pass, in which a task buffers one short series or one chunk at a time.
    """
    packed, combine, unpack = _pack(series, step, compose)
    scanned = replace(
        packed,
        whole=_scan_prefix_suffix(packed.whole, series.window(series.keys), combine),
    )
    if series.pieces is not None:
        # Pad each end of a chunk with a carry row that composes all the chunks on that side.
        chunk_scans_df = _scan_prefix_suffix(
            _reduce_chunks(packed, combine), series.piece_window(), combine
        )
        carries = [
            make_struct(_end=end, **{_STEP: col(name)})
            for end, name in zip((-1, 1), _PREFIX_SUFFIX_COLUMNS)
        ]
        carry_df = chunk_scans_df.select(*series.piece_keys, inline(array(*carries)))
        carry_df = materialize(carry_df.where(col(_STEP).isNotNull()))
        padded_df = packed.with_columns(_end=lit(0)).pieces_and(carry_df)
        window = Window.partitionBy(*series.piece_keys).orderBy(
            "_end", *series.ordering()
        )
        chunks_df = (
            _scan_prefix_suffix(padded_df, window, combine)
            .where(col("_end") == 0)
            .drop("_end")
        )
        scanned = replace(scanned, pieces=chunks_df, is_dealt=False)
    return scanned.with_columns(
        **dict(zip(output_cols, map(unpack, _PREFIX_SUFFIX_COLUMNS)))
    ).drop(*_PREFIX_SUFFIX_COLUMNS)


def scan_prefix_suffix_arrays(
    steps: np.ndarray, lengths: np.ndarray, compose: _ComposeColumns
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exclusive prefix and suffix scans over the columns of ``steps``, NaN where empty.

    The columns form consecutive segments of the given ``lengths``, each scanned independently.
    """
    n_before = np.arange(steps.shape[1]) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    n_after = np.repeat(lengths, lengths) - n_before - 1
    prefixes = _scan_prefixes(steps.copy(order="C"), n_before, compose)
    reversed_suffixes = _scan_prefixes(
        steps[:, ::-1].copy(order="C"),
        n_after[::-1],
        lambda later, earlier: compose(earlier, later),
    )
    return (
        np.where(n_before > 0, np.roll(prefixes, 1, axis=1), np.nan),
        np.where(n_after > 0, np.roll(reversed_suffixes[:, ::-1], -1, axis=1), np.nan),
    )


def reduce_series(
    series: Series, step: Mapping[str, Column], compose: Compose
) -> DataFrame:
    """Reduce each series to one row of composed steps, with one column per field of ``step``."""
    packed, combine, unpack = _pack(series, step, compose)
    result = _reduce_window_partitions(
        packed.whole, series.keys, series.window(series.keys), combine
    )
    if series.pieces is not None:
        partials_df = _reduce_chunks(packed, combine)
        result = result.unionByName(
            _reduce_window_partitions(
                partials_df, series.keys, series.piece_window(), combine
            )
        )
    return result.withColumn(_STEP, unpack(_STEP)).select(*series.keys, f"{_STEP}.*")


def with_preceding_top_k(
    series: Series, output_col: str, value_col: str, k: int
) -> Series:
    """Add ``output_col``: a descending array of the top ``k`` non-null values in preceding rows."""
    whole_df = _with_window_top_k(
        series.whole, series.window(series.keys), output_col, value_col, k
    )
    if series.pieces is None:
        return replace(series, whole=whole_df)

    # Nulls rank last, so an all-null chunk still has a row to receive its carry.
    chunk_top_k_df = get_latest_rows(series.pieces, k, series.piece_keys, [value_col])
    window = Window.partitionBy(*series.keys).orderBy(
        *series.ordering([PIECE]), "recency"
    )
    carry_df = _with_window_top_k(chunk_top_k_df, window, CARRY, value_col, k)
    joined_df = series.with_carry(
        carry_df.where((col("recency") == 1) & (size(CARRY) > 0))
    )
    chunks_df = _with_window_top_k(
        joined_df, series.window(series.piece_keys), output_col, value_col, k
    )
    merged = F.slice(sort_array(concat(output_col, CARRY), asc=False), 1, k)
    chunks_df = chunks_df.withColumn(output_col, coalesce(merged, output_col)).drop(
        CARRY
    )
    return replace(series, whole=whole_df, pieces=chunks_df)


def _with_window_top_k(
    df: DataFrame, window: WindowSpec, output_col: str, value_col: str, k: int
) -> DataFrame:
    """Add the top ``k`` values of the preceding rows, using ``k`` cascaded running maxima.

    At each rank, the smaller of the candidate and the running maximum moves on to the next rank.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    rank_cols = [f"_place_{rank}" for rank in range(k)]
    candidate = col("_contender")
    df = df.withColumn("_contender", col(value_col))
    for rank_col in rank_cols:
        both_non_null = candidate.isNotNull() & col(rank_col).isNotNull()
        df = df.withColumn(rank_col, F.max(candidate).over(preceding_window))
        df = df.withColumn(
            "_contender", when(both_non_null, least(candidate, rank_col))
        )
    return df.withColumn(output_col, array_compact(array(*rank_cols))).drop(
        "_contender", *rank_cols
    )


def _pack(
    series: Series, step: Mapping[str, Column], compose: Compose
) -> tuple[Series, _ComposeColumns, Callable[[str], Column]]:
    """Pack the fields of ``step`` into one array column.

    Return the packed series, ``compose`` adapted to arrays, and a function to unpack to a struct.
    """
    field_names = list(step)

    def unpack(column: str) -> Column:
        array_col = col(column)
        fields = (array_col[i].alias(name) for i, name in enumerate(field_names))
        return when(array_col.isNotNull(), struct(*fields))

    def compose_columns(earlier: np.ndarray, later: np.ndarray) -> list[np.ndarray]:
        composed = compose(
            dict(zip(field_names, earlier)), dict(zip(field_names, later))
        )
        return [composed[name] for name in field_names]

    packed = series.with_columns(**{_STEP: array(*step.values()).cast("array<double>")})
    return packed, compose_columns, unpack


def _reduce_chunks(packed: Series, compose: _ComposeColumns) -> DataFrame:
    keys = packed.piece_keys
    return _reduce_window_partitions(
        packed.dealt_pieces(), keys, packed.window(keys), compose
    )


def _reduce_window_partitions(
    df: DataFrame, keys: Sequence[str], window: WindowSpec, compose: _ComposeColumns
) -> DataFrame:
    """Reduce each partition of ``window`` to one row by composing all its steps."""
    numbered_df = df.select(
        *keys,
        _STEP,
        lead(lit(False), 1, True).over(window).alias("_is_last"),
        row_number().over(window).alias(_POSITION),
    )

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, composed in _scan_batches(batches, compose):
            is_last = batch["_is_last"].to_numpy(zero_copy_only=False)
            result = _replace_steps(batch, composed[:, 1:], is_last)
            yield result.filter(is_last).drop_columns("_is_last")

    return numbered_df.mapInArrow(
        reduce_batches, df.select(*keys, _STEP).schema.toNullable()
    )


def _scan(df: DataFrame, window: WindowSpec, compose: _ComposeColumns) -> DataFrame:
    """Replace the step column with its exclusive prefix scan over ``window``."""

    def compute_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, composed in _scan_batches(batches, compose):
            yield _replace_steps(
                batch, composed[:, :-1], batch[_POSITION].to_numpy() > 1
            )

    numbered_df = df.withColumn(_POSITION, row_number().over(window))
    return numbered_df.mapInArrow(compute_prefixes, df.schema.toNullable())


def _scan_prefix_suffix(
    df: DataFrame, window: WindowSpec, compose: _ComposeColumns
) -> DataFrame:
    """Replace the step column with its exclusive prefix and suffix scans over ``window``."""

    def compute_scans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_series(batches):
            is_first = batch[_POSITION].to_numpy() == 1
            lengths = np.diff(np.flatnonzero(is_first), append=len(batch))
            steps = batch[_STEP].flatten().to_numpy().reshape(len(batch), -1).T
            scans = scan_prefix_suffix_arrays(steps, lengths, compose)
            result = batch.drop_columns([_STEP, _POSITION])
            for name, scan, is_boundary in zip(
                _PREFIX_SUFFIX_COLUMNS, scans, (is_first, np.roll(is_first, -1))
            ):
                result = result.append_column(name, _to_list_array(scan, ~is_boundary))
            yield result

    null_array = lit(None).cast("array<double>")
    schema = (
        df.drop(_STEP)
        .withColumns(dict.fromkeys(_PREFIX_SUFFIX_COLUMNS, null_array))
        .schema
    )
    numbered_df = df.withColumn(_POSITION, row_number().over(window))
    return numbered_df.mapInArrow(compute_scans, schema.toNullable())


def _align_batches_to_series(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted, numbered rows so that every batch ends on a series boundary."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        last_series_start = len(batch) - batch[_POSITION][-1].as_py()
        if last_series_start > 0 or (last_series_start == 0 and buffer):
            yield pa.concat_batches([*buffer, batch.slice(0, last_series_start)])
            buffer = []
        buffer.append(batch.slice(max(last_series_start, 0)))
    if buffer:
        yield pa.concat_batches(buffer)


def _scan_batches(
    batches: Iterator[pa.RecordBatch], compose: _ComposeColumns
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each batch with its inclusive prefix scan. Rows must be sorted and numbered.

    A batch can hold many series and a series can span batches, so each result starts with a carry
    column for the last row of the previous batch.
    """
    composed = None
    for batch in batches:
        steps = batch[_STEP].flatten().to_numpy().reshape(len(batch), -1).T
        carry = steps[:, :1] if composed is None else composed[:, -1:]
        n_before = np.concatenate([[0], batch[_POSITION].to_numpy() - 1])
        lookback = np.minimum(n_before, np.arange(len(n_before)))
        composed = _scan_prefixes(
            np.hstack([carry, steps]).copy(order="C"), lookback, compose
        )
        yield batch, composed


def _scan_prefixes(
    steps: np.ndarray, lookback: np.ndarray, compose: _ComposeColumns
) -> np.ndarray:
    """Compose each column in place with the ``lookback`` columns before it (Hillis-Steele scan)."""
    stride = 1
    while stride <= lookback.max():
        composed = compose(steps[:, :-stride], steps[:, stride:])
        steps[:, stride:] = np.where(
            lookback[stride:] >= stride, composed, steps[:, stride:]
        )
        stride *= 2
    return steps


def _replace_steps(
    batch: pa.RecordBatch, steps: np.ndarray, is_valid: np.ndarray
) -> pa.RecordBatch:
    """Drop the row numbers and set the step column to ``steps``, or null where not ``is_valid``."""
    step_array = _to_list_array(steps, is_valid)
    names = [name for name in batch.schema.names if name != _POSITION]
    return pa.record_batch(
        {name: step_array if name == _STEP else batch[name] for name in names}
    )


def _to_list_array(steps: np.ndarray, is_valid: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(is_valid) * len(steps)]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, steps.T[is_valid].ravel(), mask=pa.array(~is_valid)
    )
