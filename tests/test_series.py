"""Tests that Series operations match standard window functions regardless of chunking."""

import random
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    expr,
    first,
    greatest,
    lag,
    last,
    lead,
    lit,
    product,
    struct,
    when,
)

from barflow.operators import cutting, running, scans
from barflow.operators.asof import asof_join
from barflow.operators.cutting import PIECE
from barflow.operators.series import Series
from tests.comparison import assert_same_rows
from tests.rows import columns, create_df, collect_sorted_tuples

SCHEMA = "key string, time long, id long, value double"


@pytest.fixture(scope="module")
def records():
    """Return two long series (one null-keyed) and two short ones; about half the rows tie on time."""
    rng = random.Random(1)
    keys = ["hot"] * 300 + [None] * 60 + ["short"] * 7 + ["single"]
    return [
        (
            key,
            rng.choice([50, rng.randrange(100)]),
            n,
            rng.choice([None, rng.uniform(0.5, 2)]),
        )
        for n, key in enumerate(keys)
    ]


@pytest.fixture
def rows(spark, records):
    return create_df(spark, records, SCHEMA)


@pytest.fixture
def series(rows, cut_above):
    cut_above(20)
    return Series.of(rows, ["key"], ["time", "id"])


def reference_window(direction=asc):
    return Window.partitionBy("key").orderBy(direction("time"), direction("id"))


def sort_and_group_by_key(records):
    sorted_records = sorted(records, key=lambda row: (str(row[0]), row[1], row[2]))
    return [list(group) for _, group in groupby(sorted_records, itemgetter(0))]


def test_short_series_are_not_chunked(rows):
    assert Series.of(rows, ["key"], ["time", "id"]).pieces is None


@pytest.mark.parametrize(("hot_rows", "is_cut"), [(100_000, False), (2_000_001, True)])
def test_default_chunking_threshold(spark, hot_rows, is_cut):
    keys_df = spark.range(hot_rows + 50).select(
        greatest("id", lit(hot_rows - 1)).alias("key")
    )
    long_series = cutting.find_long_series(keys_df, ["key"])
    assert (long_series is not None) == is_cut
    assert long_series is None or keys_df.where(long_series.is_long).count() == hot_rows


@pytest.mark.parametrize("most_listed", [100, 10])
def test_chunks_any_number_of_long_series(spark, cut_above, monkeypatch, most_listed):
    cut_above(20)
    monkeypatch.setattr(cutting, "MAX_LONG_SERIES", most_listed)
    series = Series.of(
        spark.range(90 * 21).withColumn("key", col("id") % 90), ["key"], ["id"]
    )
    assert series.whole.isEmpty() and series.cutting.is_listed == (most_listed >= 90)
    lookup_df = spark.range(90).select(
        col("id").alias("key"), (2 * col("id")).alias("double")
    )
    numbered_df = series.attach(lookup_df).running(n=running.count()).rows
    assert (
        numbered_df.where("n = id div 90 + 1 AND double = 2 * key").count() == 90 * 21
    )


def test_chunk_size_is_bounded_with_tied_times_and_duplicates(
    spark, records, cut_above
):
    cut_above(20)
    series = Series.of(
        create_df(spark, records + records[:1] * 500, SCHEMA), ["key"], ["time", "id"]
    )
    assert collect_sorted_tuples(series.whole.select("key").distinct()) == [
        ("short",),
        ("single",),
    ]
    assert max(columns(series.pieces.groupBy(PIECE).count(), PIECE)["count"]) <= 20
    assert series.rows.count() == len(records)


@pytest.mark.parametrize("kept", ["true", "id % 23 = 0 OR time > 90"])
def test_look_back_spans_short_and_empty_chunks(series, rows, kept):
    def build_window_columns(window):
        trailing = window.rowsBetween(-30, 0)
        return {"sum": F.sum("id").over(trailing), "lag": lag("id").over(window)}

    result = series.where(expr(kept)).look_back(30, build_window_columns)
    assert_same_rows(
        result.rows,
        rows.where(kept).withColumns(build_window_columns(reference_window())),
    )


@pytest.mark.parametrize("backwards", [False, True])
def test_running_and_overall_aggregates(series, rows, backwards):
    value = col("value")
    sparse_id = when(col("id") % 97 == 0, col("id"))
    aggregates = {
        "count": running.count(value > 1),
        "total": running.total(value),
        "product": running.product(value),
        "highest": running.highest(value).before(),
        "lowest": running.lowest(value),
        "first": running.first(sparse_id),
        "previous": running.previous(sparse_id),
        "following": running.following("id"),
    }
    window = reference_window(desc if backwards else asc)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = {
        "count": count_if(value > 1).over(window),
        "total": F.sum(value).over(window),
        "product": product(value).over(window),
        "highest": F.max(value).over(preceding_window),
        "lowest": F.min(value).over(window),
        "first": first(sparse_id, True).over(window),
        "previous": last(sparse_id, True).over(preceding_window),
        "following": lead(struct("id")).over(window),
        "size": count("*").over(Window.partitionBy("key")),
    }
    result = (series.reversed() if backwards else series).running(**aggregates)
    assert_same_rows(
        result.overall(size=running.count()).rows, rows.withColumns(expected)
    )


def test_reordering_with_additional_partition_keys(series, rows):
    parity = col("id") % 2
    result = series.with_columns(parity=parity).reordered("id", within=["parity"])
    row_number = count("*").over(Window.partitionBy("key", "parity").orderBy("id"))
    expected = rows.withColumn("parity", parity).withColumn("n", row_number)
    assert_same_rows(result.running(n=running.count()).rows, expected)


def test_attach_matches_left_join(spark, series, rows):
    lookup_df = create_df(
        spark,
        [("hot", "H"), ("short", "S"), ("absent", "A")],
        "key string, name string",
    )
    assert_same_rows(series.attach(lookup_df).rows, rows.join(lookup_df, "key", "left"))


@pytest.fixture
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_scan_and_reduce_preserve_order_across_chunks_and_batches(
    series, records, small_batches
):
    def combine_hashes(left, right):
        return {
            "shift": left["shift"] * right["shift"] % 1009,
            "number": (left["number"] * right["shift"] + right["number"]) % 1009,
        }

    expected_prefixes, expected_totals = {}, {}
    for group in sort_and_group_by_key(records):
        state = None
        for key, _, n, _ in group:
            expected_prefixes[n], row_state = state, {"shift": 10, "number": n}
            expected_totals[key] = state = (
                combine_hashes(state, row_state) if state else row_state
            )

    state_columns = {"shift": lit(10), "number": col("id")}
    result = columns(
        scans.with_prefix_scan(series, "state", state_columns, combine_hashes), "id"
    )
    assert dict(zip(result["id"], result["state"])) == expected_prefixes
    reduced = (
        scans.reduce_series(series, state_columns, combine_hashes).toArrow().to_pylist()
    )
    assert {row.pop("key"): row for row in reduced} == expected_totals


def test_prefix_and_suffix_scans_preserve_order(
    rows, records, both_layouts, small_batches
):
    def get_span(group):
        return (
            {"first": group[0][2], "last": group[-1][2], "n": len(group)}
            if group
            else None
        )

    def merge_spans(left, right):
        return {
            "first": left["first"],
            "last": right["last"],
            "n": left["n"] + right["n"],
        }

    expected = {
        row[2]: (get_span(group[:index]), get_span(group[index + 1 :]))
        for group in sort_and_group_by_key(records)
        for index, row in enumerate(group)
    }
    series = Series.of(rows, ["key"], ["time", "id"])
    state_columns = {"first": col("id"), "last": col("id"), "n": lit(1)}
    result = columns(
        scans.with_prefix_suffix_scans(
            series, ("before", "after"), state_columns, merge_spans
        ),
        "id",
    )
    assert dict(zip(result["id"], zip(result["before"], result["after"]))) == expected


def test_preceding_top_k(series, records):
    expected = {
        row[2]: sorted((value for *_, value in group[:index] if value), reverse=True)[
            :3
        ]
        for group in sort_and_group_by_key(records)
        for index, row in enumerate(group)
    }
    result = columns(scans.with_preceding_top_k(series, "top", "value", 3), "id")
    assert dict(zip(result["id"], result["top"])) == expected


@pytest.mark.parametrize("after", [False, True])
def test_asof_join(spark, rows, records, both_layouts, after):
    times = range(-1, 102, 3)
    left_rows = [
        (key, time, 0) for key in ("hot", "short", "absent", None) for time in times
    ]

    def find_match(key, time):
        candidates = [
            (t, n) for k, t, n, _ in records if key and k == key and (t > time) == after
        ]
        return (min if after else max)(candidates)[1] if candidates else None

    left_df = create_df(spark, left_rows * 2, "key string, asked long, n long")
    joined_df = asof_join(
        left_df, rows, ("asked", "n"), ("time", "id"), "m", on=["key"], after=after
    )
    result = joined_df.select("key", "asked", "m.id").collect()
    assert len(result) == len(left_rows)
    assert set(result) == {
        (key, time, find_match(key, time)) for key, time, _ in left_rows
    }
