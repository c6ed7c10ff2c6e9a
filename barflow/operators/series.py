"""Skew-tolerant window functions over ordered series.

``Window.partitionBy("symbol")`` sends all of a symbol's rows to one task, so one hot key determines
the run time of the whole job. A :class:`Series` therefore holds two DataFrames:

* ``whole``: the series that fit in one task. They are shuffled once and use plain windows.
* ``pieces``: the long series, range-partitioned into consecutive chunks of similar size. Windows
  run per chunk, and the state needed across chunk boundaries (a few rows, or a running total) is
  propagated through a small table.

Both paths give the same results, so the split is transparent to operators. Both are repartitioned
according to their row counts, so that partition size does not grow with the input.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    flatten,
    inline,
    lit,
    max_by,
    min_by,
    rank,
    reverse,
    row_number,
    size,
    struct,
    when,
)

from barflow.operators.cutting import (
    PIECE,
    SplitPlan,
    RowCounts,
    count_rows,
    repartition_by_row_count,
    find_long_series,
    estimate_task_count,
)
from barflow.operators.frames import make_struct, union_all
from barflow.operators.running import RunningAggregate
from barflow.session import materialize

CARRY = "_carry"

WindowStep = Callable[[WindowSpec], Mapping[str, Column]]


@dataclass(frozen=True)
class Series:
    """Rows that form one ordered series per value of ``keys``. Build one with :meth:`of`."""

    whole: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    descending: bool = False
    pieces: DataFrame | None = None
    cutting: SplitPlan | None = None
    # Whether a window operation has already repartitioned ``pieces`` by chunk.
    is_dealt: bool = False
    # The input row count, if it was computed.
    n_rows: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        has_copies: bool = True,
        counts: RowCounts | None = None,
    ) -> Series:
        """Build series from ``df``, splitting the long ones. Runs one job to count rows per key.

        Rows are deduplicated on ``keys`` and ``order`` unless ``has_copies`` is false.
        ``df`` is evaluated up to three times, so materialize it first if that is expensive.
        Passing ``counts`` skips the count job. They only size partitions and chunks, so
        overestimates are safe.
        """
        counts = counts or count_rows(df, keys)
        split_plan = find_long_series(df, keys, counts)
        short_df, n_short_rows = df, counts.total
        if split_plan:
            short_df = df.where(~split_plan.is_long)
            n_short_rows = counts.total - split_plan.n_rows
        whole_df = repartition_by_row_count(short_df, keys, n_short_rows)
        series = cls(whole_df, tuple(keys), tuple(order), n_rows=counts.total)
        if has_copies:
            # Short series are sorted for downstream windows anyway, so duplicates are adjacent.
            window = series.window(keys)
            is_duplicate = row_number().over(window) > rank().over(window)
            flagged_df = series.whole.withColumn("_copy", is_duplicate)
            series = replace(
                series, whole=flagged_df.where(~col("_copy")).drop("_copy")
            )
        if split_plan is None:
            return series

        # Deduplicate long series before splitting, as duplicates of one row could fill a partition.
        row_key = [*keys, *order]
        long_df = df.where(split_plan.is_long)
        chunks_df = split_plan.cut(
            long_df.dropDuplicates(row_key) if has_copies else long_df, row_key
        )
        return replace(series, pieces=chunks_df, cutting=split_plan)

    @classmethod
    def bounded(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Series:
        """Build series known to be short from distinct rows, such as one per symbol and hour."""
        return cls(df, tuple(keys), tuple(order))

    @property
    def columns(self) -> list[str]:
        """The column names."""
        return self.whole.columns

    @property
    def rows(self) -> DataFrame:
        """All rows as one DataFrame."""
        return self.each(lambda df: df)

    def select(self, *columns: Column | str) -> DataFrame:
        """Select ``columns`` from all rows."""
        return self.each(lambda df: df.select(*columns))

    def each(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply a per-series ``transform`` that uses map-side aggregation, like ``groupBy``.

        Short series are not reshuffled; only the partial results of long series are.
        """
        result = transform(self.whole)
        if self.pieces is None:
            return result
        return result.unionByName(transform(self.pieces.drop(PIECE)))

    def aggregate(self, *group_cols: Column | str, **aggregates: Column) -> DataFrame:
        """Group by the series keys and ``group_cols``, and compute the named aggregates."""
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        return self.each(lambda df: df.groupBy(*self.keys, *group_cols).agg(*agg_exprs))

    def totals(self, **aggregates: RunningAggregate) -> DataFrame:
        """Return one row per series with the final value of each running aggregate."""
        return self.aggregate(
            **{name: self._over_group(agg) for name, agg in aggregates.items()}
        )

    def condense(self, summarise: Callable[[Series], DataFrame]) -> Series:
        """Reduce each chunk to one row with ``summarise``, and return those rows as short series.

        An unsplit series counts as one chunk. Each chunk is treated as an independent series, so
        the chunks are read only once.
        """
        summary_df = summarise(replace(self, pieces=None)).withColumn(PIECE, lit(0))
        if self.pieces is not None:
            summary_df = summary_df.unionByName(summarise(self.apart(self.pieces)))
        return self.of_pieces(summary_df)

    def latest(self, value: Column | str) -> Column:
        """Return an aggregate expression for ``value`` on the row with the highest ``order``."""
        return max_by(value, struct(*self.order))

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Series:
        """Apply a row-wise ``transform``, which must pass through any unknown columns."""
        chunks_df = None if self.pieces is None else transform(self.pieces)
        return replace(self, whole=transform(self.whole), pieces=chunks_df)

    def where(self, condition: Column) -> Series:
        """Filter rows by ``condition``. Subsequent windows only include the remaining rows."""
        return self.map(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> Series:
        """Add or replace columns that depend only on the current row."""
        return self.map(lambda df: df.withColumns(columns))

    def drop(self, *names: str) -> Series:
        """Remove columns."""
        return self.map(lambda df: df.drop(*names))

    def reversed(self) -> Series:
        """Reverse the sort direction, so that windows look ahead."""
        return replace(self, descending=not self.descending)

    def reordered(self, *order: str, within: Sequence[str] = ()) -> Series:
        """Change the sort columns to ``order``, adding ``within`` to the series keys."""
        keys = (*self.keys, *within)
        chunks_df = None
        if self.pieces is not None:
            chunks_df = self.cutting.cut(self.pieces.drop(PIECE), [*keys, *order])
        return Series(
            self.whole,
            keys,
            order,
            pieces=chunks_df,
            cutting=self.cutting,
            n_rows=self.n_rows,
        )

    def attach(self, lookup_df: DataFrame) -> Series:
        """Left-join ``lookup_df``, which must have at most one row per series.

        Only its rows for listed long series are broadcast, so at most ``cutting.MAX_LONG_SERIES``.
        """
        keys = list(self.keys)
        chunks_df = None
        if self.pieces is not None:
            long_lookup_df = lookup_df.where(self.cutting.is_long)
            if self.cutting.is_listed:
                long_lookup_df = broadcast(long_lookup_df)
            chunks_df = self.pieces.join(long_lookup_df, keys, "left")
        return replace(
            self, whole=self.whole.join(lookup_df, keys, "left"), pieces=chunks_df
        )

    def look_back(self, lookback: int, *steps: WindowStep) -> Series:
        """Add window columns that depend on the current row and up to ``lookback`` preceding rows.

        Each step maps the series' window to new columns and may use those of earlier steps.
        ``lookback`` must cover all steps combined. New columns with a leading underscore are
        temporary, and are dropped at the end.
        """

        def apply_steps(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
            window = self.window(partition_cols)
            temp_cols = []
            for step in steps:
                columns = dict(step(window))
                df = df.withColumns(columns)
                temp_cols += [name for name in columns if name.startswith("_")]
            return df.drop(*temp_cols) if temp_cols else df

        whole_df = apply_steps(self.whole, self.keys)
        if self.pieces is None:
            return replace(self, whole=whole_df)
        overlap_df = self._lead_in(max(lookback, 1)).withColumn("_own", lit(False))
        padded_df = self.with_columns(_own=lit(True)).pieces_and(overlap_df)
        chunks_df = apply_steps(padded_df, self.piece_keys).where("_own").drop("_own")
        return replace(self, whole=whole_df, pieces=chunks_df, is_dealt=True)

    def within_pieces(self, step: WindowStep) -> Series:
        """Add window columns computed per chunk, without crossing chunk boundaries."""
        whole_df = self.whole.withColumns(dict(step(self.window(self.keys))))
        if self.pieces is None:
            return replace(self, whole=whole_df)
        chunks_df = self.dealt_pieces().withColumns(
            dict(step(self.window(self.piece_keys)))
        )
        return replace(self, whole=whole_df, pieces=chunks_df, is_dealt=True)

    def running(self, **aggregates: RunningAggregate) -> Series:
        """Add cumulative aggregates over each series, all computed in the same pass."""

        def build_running_exprs(partition_cols: Sequence[str]) -> dict[str, Column]:
            return {
                n: agg.over(agg.value, self.window(partition_cols))
                for n, agg in aggregates.items()
            }

        whole_df = self.whole.withColumns(build_running_exprs(self.keys))
        if self.pieces is None:
            return replace(self, whole=whole_df)

        merged = {}
        for name, agg in aggregates.items():
            carry, local = col(CARRY)[name], col(name)
            both_non_null = carry.isNotNull() & local.isNotNull()
            merged[name] = coalesce(
                when(both_non_null, agg.merge(carry, local)), local, carry
            )
        chunk_window = self.piece_window()
        carries = {
            n: agg.before().over(col(n), chunk_window) for n, agg in aggregates.items()
        }
        chunks_df = self._with_other_pieces(aggregates, carries).withColumns(
            build_running_exprs(self.piece_keys)
        )
        chunks_df = chunks_df.withColumns(merged).drop(CARRY)
        return replace(self, whole=whole_df, pieces=chunks_df, is_dealt=True)

    def overall(self, **aggregates: RunningAggregate) -> Series:
        """Add aggregates over the entire series to each of its rows."""
        unbounded = (Window.unboundedPreceding, Window.unboundedFollowing)

        def aggregate_partition(
            agg: RunningAggregate, partition_cols: Sequence[str]
        ) -> Column:
            frame = self.window(partition_cols).rowsBetween(*unbounded)
            return agg.aggregate(agg.value).over(frame)

        whole_df = self.whole.withColumns(
            {n: aggregate_partition(agg, self.keys) for n, agg in aggregates.items()}
        )
        if self.pieces is None:
            return replace(self, whole=whole_df)

        merged = {
            name: coalesce(col(CARRY)[name], aggregate_partition(agg, self.piece_keys))
            for name, agg in aggregates.items()
        }
        chunk_window = self.piece_window().rowsBetween(*unbounded)
        carries = {
            n: agg.aggregate(col(n)).over(chunk_window) for n, agg in aggregates.items()
        }
        chunks_df = self._with_other_pieces(aggregates, carries).withColumns(merged)
        return replace(
            self, whole=whole_df, pieces=chunks_df.drop(CARRY), is_dealt=True
        )

    @property
    def piece_keys(self) -> tuple[str, ...]:
        """The columns that identify one chunk of one series."""
        return (*self.keys, PIECE)

    def apart(self, chunks_df: DataFrame) -> Series:
        """Treat each chunk in ``chunks_df`` as an independent series."""
        return Series(chunks_df, self.piece_keys, self.order, self.descending)

    def of_pieces(self, summary_df: DataFrame) -> Series:
        """Build series ordered by chunk from a DataFrame with one row per chunk."""
        return Series(summary_df, self.keys, (PIECE,), self.descending)

    def ordering(self, names: Sequence[str] | None = None) -> list[Column]:
        """Return sort expressions for ``names`` (default ``order``) in the series' direction."""
        direction = desc if self.descending else asc
        return [direction(name) for name in names or self.order]

    def window(self, partition_cols: Sequence[str]) -> WindowSpec:
        """Return a window partitioned by ``partition_cols`` and sorted in series order."""
        return Window.partitionBy(*partition_cols).orderBy(*self.ordering())

    def piece_window(self) -> WindowSpec:
        """Return a per-series window ordered by chunk, for a DataFrame with one row per chunk."""
        return Window.partitionBy(*self.keys).orderBy(*self.ordering([PIECE]))

    def pieces_and(self, extra_df: DataFrame) -> DataFrame:
        """Return the union of ``pieces`` and a small ``extra_df``, partitioned by chunk."""
        if not self.is_dealt:
            return repartition_by_row_count(
                union_all([self.pieces, extra_df]), self.piece_keys, self.cutting.n_rows
            )
        # Co-partition the extra rows with the chunks to avoid reshuffling the chunks.
        n_tasks = estimate_task_count(extra_df.sparkSession, self.cutting.n_rows)
        partitioning = (n_tasks, *self.piece_keys) if n_tasks else self.piece_keys
        return union_all([self.pieces, extra_df.repartition(*partitioning)])

    def dealt_pieces(self) -> DataFrame:
        """Return ``pieces`` partitioned by chunk, repartitioning only if needed."""
        if self.is_dealt:
            return self.pieces
        return repartition_by_row_count(
            self.pieces, self.piece_keys, self.cutting.n_rows
        )

    def with_carry(self, carry_df: DataFrame) -> DataFrame:
        """Broadcast-join each chunk's ``CARRY`` value from ``carry_df`` onto ``pieces``.

        ``carry_df`` must only contain chunks adjacent to a split, so at most two rows per split.
        """
        join_key = struct(*self.piece_keys)
        lookup_df = materialize(carry_df.select(join_key.alias("_address"), CARRY))
        joined_df = self.dealt_pieces().join(
            broadcast(lookup_df), join_key == col("_address"), "left"
        )
        return joined_df.drop("_address")

    def _with_other_pieces(
        self, aggregates: Mapping[str, RunningAggregate], carries: Mapping[str, Column]
    ) -> DataFrame:
        """Aggregate each chunk, evaluate ``carries`` on the partial results, and join them back."""
        partials_df = self.apart(self.pieces).totals(**aggregates)
        is_split = count("*").over(Window.partitionBy(*self.keys)) > 1
        carry_df = partials_df.withColumn(CARRY, when(is_split, make_struct(**carries)))
        return self.with_carry(carry_df.where(col(CARRY).isNotNull()))

    def _over_group(self, agg: RunningAggregate) -> Column:
        """Convert ``agg`` to a ``groupBy`` aggregate that does not require sorted input."""
        if agg.picks is None:
            return agg.aggregate(agg.value)
        agg_func = max_by if (agg.picks == "last") != self.descending else min_by
        return agg_func(agg.value, when(agg.value.isNotNull(), struct(*self.order)))

    def _lead_in(self, lookback: int) -> DataFrame:
        """Return the ``lookback`` rows preceding each chunk, tagged with that chunk's keys.

        After a filter, these rows can span several chunks. Each chunk's tail is therefore collected
        into an array, and a chunk takes its overlap from the tails starting shortly before its own.
        """
        reverse_row_number = row_number().over(self.reversed().window(self.piece_keys))
        value_cols = self.pieces.drop(*self.piece_keys).columns
        tails_df = self.pieces.withColumn("_from_end", reverse_row_number).where(
            col("_from_end") <= lookback
        )
        entry = struct(
            (-col("_from_end")).alias("place"), struct(*value_cols).alias("row")
        )
        sorted_entries = array_sort(
            collect_list(entry), lambda a, b: a["place"] - b["place"]
        )
        tail_arrays_df = tails_df.groupBy(*self.piece_keys).agg(
            sorted_entries["row"].alias("_pack")
        )

        start_offset = F.sum(size("_pack")).over(self.piece_window()) - size("_pack")
        window = (
            Window.partitionBy(*self.keys)
            .orderBy("_start")
            .rangeBetween(-2 * lookback, -1)
        )
        preceding_df = tail_arrays_df.withColumn("_start", start_offset).withColumn(
            "_before", flatten(collect_list("_pack").over(window))
        )
        overlap_rows = inline(F.slice(reverse("_before"), 1, lookback))
        return materialize(preceding_df.select(*self.piece_keys, overlap_rows))
