"""Tests for the state that streaming jobs persist after each micro-batch."""

import pytest
from pyspark.sql.functions import col, inline

from barflow.plans import ingest_sql, live_sql
from barflow.sources import store as store_module
from barflow.sources.payloads import read_payloads, union_sources
from barflow.sources.store import Store
from barflow.sources.tables import SCHEMAS
from barflow.streaming import accounts, feature_store, lookups, ordered, price_store
from barflow.streaming.runner import start_stream
from barflow.streaming.ticks import update_sessions
from tests.comparison import assert_same_rows, run_sql
from tests.rows import at, columns, create_df, collect_sorted_tuples


def apply(store, job, batch):
    with store.commit() as commit:
        job(batch, commit)


def count_batch_scans(store, job, ticks):
    """Process ``ticks`` as one micro-batch and return how many times the job scanned it."""
    rows_read = store.spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for record_batch in record_batches:
            rows_read.add(record_batch.num_rows)
            yield record_batch

    batch = create_df(store.spark, ticks, "price_ticks").coalesce(1)
    apply(store, job, batch.mapInArrow(count_rows, batch.schema))
    return rows_read.value / len(ticks)


def test_stream_commits_each_micro_batch_on_arrival(spark, tmp_path):
    store = Store(spark)
    stream = spark.readStream.schema(SCHEMAS["price_ticks"]).parquet(str(tmp_path))
    query = start_stream(
        stream, store, update_sessions, processingTime="100 milliseconds"
    )

    def send_tick(seq, hour):
        tick_df = create_df(spark, [(seq, "A", at(hour), 1, at(hour))], "price_ticks")
        tick_df.coalesce(1).write.mode("append").parquet(str(tmp_path))
        query.processAllAvailable()
        return collect_sorted_tuples(
            Store(spark, store.path).read("sessions").drop("symbol", "day")
        )

    try:
        assert send_tick(1, 0) == [(at(0), at(0), 1)]
        assert send_tick(2, 12) == [(at(0), at(0), 1), (at(12), at(12), 1)]
        assert send_tick(3, 6) == [(at(0), at(12), 3)]
    finally:
        query.stop()


def test_price_upsert_is_idempotent(spark, odd_dir):
    store = Store(spark)
    payloads_df = union_sources(read_payloads(spark, odd_dir))
    for batch in (payloads_df.where("payload_id > 20"), payloads_df, payloads_df):
        apply(store, price_store.upsert_prices, batch)
    expected = run_sql(odd_dir, live_sql.PRICE_STORE_UPSERT)
    assert_same_rows(store.read("prices").drop("day"), expected)
    queries = (ingest_sql.KLINE_REJECTS, ingest_sql.QUOTE_REJECTS)
    expected_rejects = [run_sql(odd_dir, query) for query in queries]
    assert store.read("rejects").count() == sum(map(len, expected_rejects))


def test_rejects_payload_from_unknown_source(spark):
    store = Store(spark)
    payload_df = create_df(spark, [(1, "A", at(0), "[]")], "kline_payloads")
    apply(store, price_store.upsert_prices, union_sources({"ticks": payload_df}))
    assert collect_sorted_tuples(store.read("rejects").select("reason", "body")) == [
        ("unknown_source", "[]")
    ]


def test_late_ticks_update_and_delete_stored_features(spark):
    def process_batch(*ticks):
        rows = [(seq, "A", at(24 * day), close, at(2400)) for seq, day, close in ticks]
        apply(
            store, feature_store.refresh_features, create_df(spark, rows, "price_ticks")
        )
        return dict(store.read("features").select("seq", "rolling_mean").collect())

    store = Store(spark)
    assert process_batch(*((n, 10 * n, n) for n in range(1, 7))) == {5: 3, 6: 4}
    assert process_batch((7, 70, 7)) == {5: 3, 6: 4, 7: 5}
    assert process_batch((7, 70, 7)) == {5: 3, 6: 4, 7: 5}
    assert process_batch((8, 69, 18)) == {5: 3, 6: 4, 8: 7.2, 7: 8}
    assert process_batch((9, 25, None)) == {8: 7.2, 7: 8}


@pytest.mark.parametrize(("long_above", "n_scans"), [(1000, 2), (20, 3)])
def test_feature_refresh_scans_batch_twice_plus_once_for_long_series(
    spark, cut_above, long_above, n_scans
):
    store = Store(spark)
    ticks = [(n, "A", at(n), n, at(n)) for n in range(1, 61)]
    apply(
        store,
        feature_store.refresh_features,
        create_df(spark, ticks[:30], "price_ticks"),
    )
    cut_above(long_above)
    assert (
        count_batch_scans(store, feature_store.refresh_features, ticks[30:]) == n_scans
    )
    assert columns(store.read("features"))["rolling_mean"] == list(range(3, 59))


def test_feature_refresh_handles_empty_batches_duplicates_and_null_keys(spark):
    ticks = [(n, "A", at(24 * n), n, at(n)) for n in range(1, 8)]
    null_key_ticks = [
        (8, None, at(0), 1, at(8)),
        (9, "B", None, 1, at(9)),
        (None, "C", at(0), 1, None),
    ]
    store = Store(spark)
    for batch in (ticks[:6], [], ticks[5:6] * 5 + ticks[6:] + null_key_ticks, ticks):
        apply(
            store,
            feature_store.refresh_features,
            create_df(spark, batch, "price_ticks"),
        )
    assert (
        collect_sorted_tuples(store.read("ticks").drop("day")) == ticks + null_key_ticks
    )
    assert columns(store.read("tick_counts"), "count")["count"] == [1] * 10
    assert collect_sorted_tuples(
        store.read("features").select("seq", "rolling_mean")
    ) == [(5, 3), (6, 4), (7, 5)]


@pytest.mark.parametrize("file_rows", [1, 1000])
def test_ticks_are_deduplicated_and_stored_unchanged_with_or_without_shuffle_by_day(
    spark, monkeypatch, file_rows
):
    monkeypatch.setattr(store_module, "FILE_ROWS", file_rows)
    closes = [float("inf"), None, 3, 4, 5, 6, 7, 8]
    ticks = [(n, "A", at(6 * n), close, at(n)) for n, close in enumerate(closes)]
    store = Store(spark)
    for batch in (ticks[1:6:2] * 2, ticks + ticks[5:]):
        apply(
            store,
            feature_store.refresh_features,
            create_df(spark, batch, "price_ticks"),
        )
    assert collect_sorted_tuples(store.read("ticks").drop("day")) == ticks
    counts = store.read("tick_counts").groupBy("trade_date").sum("count")
    assert collect_sorted_tuples(counts) == [(at(0).date(), 4), (at(24).date(), 4)]
    assert collect_sorted_tuples(
        store.read("features").select("seq", "rolling_mean")
    ) == [(6, 5), (7, 6)]


@pytest.mark.parametrize(
    ("most_pairs", "is_shuffled"), [(3, False), (1, True), (0, True)]
)
def test_history_lookup_avoids_shuffle_within_broadcast_limit(
    spark, monkeypatch, capsys, most_pairs, is_shuffled
):
    monkeypatch.setattr(lookups, "BROADCAST_PAIRS", most_pairs)
    history = [(symbol, at(24 * day).date()) for symbol in "ABC" for day in range(3)]
    lookup_keys = [history[0], history[1], history[4]]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        dfs = (
            create_df(spark, rows, "symbol string, day date")
            for rows in (lookup_keys, history)
        )
        matched_df = lookups.filter_by_symbol_days(*dfs)
        matched_df.explain()
        assert ("Exchange hashpartitioning" in capsys.readouterr().out) == is_shuffled
        assert collect_sorted_tuples(matched_df) == lookup_keys
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    ("job", "table", "day", "days_needed"),
    [
        (feature_store.refresh_features, "features", 3, {"03", "04", "05"}),
        (update_sessions, "sessions", 9, {"09", "10"}),
    ],
)
def test_single_day_batch_prunes_unrelated_partitions(
    spark, tmp_path, job, table, day, days_needed
):
    store = Store(spark, str(tmp_path))
    history = [(n, "A", at(n), 1, at(n)) for n in range(240) if n % 24 < 12]
    apply(store, job, create_df(spark, history, "price_ticks"))
    files = tmp_path.glob("*/*/day=*/*.parquet")
    unrelated_files = [
        file for file in files if file.parent.name[-2:] not in days_needed
    ]
    for file in unrelated_files:
        file.write_bytes(b"corrupted by the test")

    apply(
        store,
        job,
        create_df(spark, [(999, "A", at(24 * day + 0.5), 6, at(999))], "price_ticks"),
    )
    is_updated = "rolling_mean = 2" if table == "features" else "n_ticks = 13"
    day_df = store.read(table).where(col("day") == at(24 * day).date())
    assert unrelated_files and day_df.where(is_updated).count() == (
        5 if table == "features" else 1
    )


def test_hourly_bar_is_finalised_once_after_ten_minute_watermark_delay(spark):
    def process_batch(*ticks):
        rows = [
            (seq, "A", at(ts / 60), seq, at(published / 60))
            for seq, ts, published in ticks
        ]
        apply(store, ordered.close_hours, create_df(spark, rows, "price_ticks"))
        return collect_sorted_tuples(
            store.read("bars").select("hour_start", "open", "close", "n_ticks")
        )

    store = Store(spark)
    assert process_batch((1, 30, 30)) == []
    assert process_batch((1, 30, 30), (2, 10, 69)) == []
    assert process_batch((2, 10, 69), (3, 59, 70), (4, 70, 70)) == [(at(0), 2, 1, 2)]
    assert process_batch((3, 59, 70), (4, 70, 70), (5, 20, 21)) == [(at(0), 2, 1, 2)]
    assert columns(store.read("late"))["seq"] == [3, 5]
    assert (
        process_batch((6, 75, 10**6))
        == process_batch((7, 80, 80))
        == [(at(0), 2, 1, 2)]
    )
    assert collect_sorted_tuples(
        ordered.get_current_bars(store).select("hour_start", "open", "close", "n_ticks")
    ) == [
        (at(0), 2, 1, 2),
        (at(1), 4, 7, 2),
    ]


def test_alerts_wait_for_out_of_order_ticks(spark):
    def process_batch(*ticks):
        rows = [
            (seq, "A", at(ts / 60), close, at(published / 60))
            for seq, ts, close, published in ticks
        ]
        apply(store, ordered.raise_alerts, create_df(spark, rows, "price_ticks"))
        return collect_sorted_tuples(store.read("alerts").select("seq", "signal"))

    store = Store(spark)
    assert process_batch(*((n, n, 1 + n, n) for n in range(20))) == []
    assert process_batch((19, 19, 20, 19), (20, 15.5, 16.5, 25), (21, 40, 30, 40)) == [
        (18, "buy")
    ]


@pytest.mark.parametrize(("long_above", "n_scans"), [(1000, 3), (20, 4)])
def test_alerts_and_recent_bars_are_computed_in_one_pass(
    spark, cut_above, long_above, n_scans
):
    store = Store(spark)
    ticks = [(n, "A", at(n), 99 - abs(n - 30), at(n)) for n in range(70)]
    apply(store, ordered.raise_alerts, create_df(spark, ticks[:30], "price_ticks"))
    cut_above(long_above)
    assert count_batch_scans(store, ordered.raise_alerts, ticks[30:] * 2) == n_scans
    assert columns(store.read("alerts"))["signal"] == ["buy", "sell"]
    assert columns(store.read("recent_bars").select(inline("bars")))["seq"] == list(
        range(49, 69)
    )


def test_alerts_handle_empty_batches_duplicates_and_nulls(spark):
    ticks = [
        (1, None, at(0), 1, at(0)),
        (2, "A", None, 1, at(0)),
        (3, "A", at(9), 1, None),
        (4, "A", at(0), 1, at(1)),
        (5, "A", at(0), None, at(1)),
        (6, "B", at(2), 1, at(2)),
    ]
    store = Store(spark)
    for batch in ([], ticks * 2):
        apply(store, ordered.raise_alerts, create_df(spark, batch, "price_ticks"))
    assert columns(store.read("waiting"))["seq"] == [6, 6]
    # A tick with a null price still advances the watermark, even for symbols not in the batch.
    apply(
        store,
        ordered.raise_alerts,
        create_df(spark, [(7, "C", at(3), None, at(3))], "price_ticks"),
    )
    assert store.read("waiting").isEmpty() and columns(store.read("late"))["seq"] == [4]
    assert columns(store.read("recent_bars").select(inline("bars")))["seq"] == [1, 6]


def test_duplicate_bar_in_next_batch_is_not_traded_again(spark):
    def process_batch(*bars):
        rows = [
            (seq, "A", at(hour), close, label, None) for seq, hour, close, label in bars
        ]
        apply(store, accounts.trade_labels, create_df(spark, rows, "labelled_bars"))
        account = store.read("accounts").first()
        return account.n_bars, account.n_stale, account.n_fills, account.portfolio_value

    store = Store(spark)
    assert process_batch((1, 5, 2, "Bullish"), (2, 6, 4, None)) == (2, 0, 1, 2000)
    assert process_batch((2, 6, 4, None), (3, 1, 9, "Bearish")) == (2, 1, 1, 2000)
    assert process_batch((3, 1, 9, "Bearish"), (4, 6, 1, "Bearish")) == (3, 1, 2, 500)
