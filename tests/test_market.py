"""Tests for the market feed: a worked example, late-arriving data and streaming state."""

import re

import pytest

from tests.support import assert_rows, physical_plan, collect_rows, stopping_at
from tidewater.plans.market import events, increments
from tidewater.plans.market.increments import ForwardFilledEventTable
from tidewater.plans.market.state import start_market_state_stream, get_state_table
from tidewater.session import changed_settings
from tidewater.sources.literal import create_dataframe
from tidewater.storage.files import Folder
from tidewater.storage.tables import KeyedTable, PartitionedTable
from tidewater.streaming.sinks import finish

TRADES_SCHEMA = "seq bigint, id bigint, ts_ms bigint, price double, quantity double"
PRICES_SCHEMA = "seq bigint, id bigint, ts_ms bigint, bid double, ask double"
DAY, NAN = 86_400_000, float("nan")


@pytest.fixture
def feeds(spark):
    return lambda trades=(), prices=(): (
        create_dataframe(spark, trades, TRADES_SCHEMA),
        create_dataframe(spark, prices, PRICES_SCHEMA),
    )


def test_merge_orders_and_forward_fills_example_events(feeds):
    trades = [
        (1, 10, 1546300800000, 37.50, 100.0),
        (2, 10, 1546300801000, 37.51, 100.0),
        (3, 20, 1546300804000, 12.67, 300.0),
        (4, 10, 1546300807000, 37.50, 200.0),
    ]
    prices = [
        (1, 10, 1546300799000, 37.50, 37.51),
        (2, 10, 1546300802000, 37.51, 37.52),
        (3, 10, 1546300806000, 37.50, 37.51),
    ]
    assert collect_rows(events.merge(*feeds(trades, prices))) == [
        (10, 1546300799000, 37.50, 37.51, None, None),
        (10, 1546300800000, 37.50, 37.51, 37.50, 100.0),
        (10, 1546300801000, 37.50, 37.51, 37.51, 100.0),
        (10, 1546300802000, 37.51, 37.52, 37.51, 100.0),
        (20, 1546300804000, None, None, 12.67, 300.0),
        (10, 1546300806000, 37.50, 37.51, 37.51, 100.0),
        (10, 1546300807000, 37.50, 37.51, 37.50, 200.0),
    ]


def test_merge_handles_empty_inputs(feeds):
    assert_rows(
        events.merge(*feeds(trades=[(1, 1, 5, NAN, 2.0)])),
        [(1, 5, None, None, None, 2.0)],
    )
    assert events.merge(*feeds()).isEmpty()


def test_trade_costs_exclude_infinite_prices_and_zero_quantity_trades(feeds):
    trades = [(1, 1, 10, 4.0, 1.0)] * 2 + [
        (2, 1, 30, 8.0, 3.0),
        (3, 1, 30, 9.0, 0.0),
        (4, 1, 30, float("inf"), 1.0),
    ]
    prices = [(1, 1, 20, 7.0, 5.0), (2, 1, 25, float("inf"), NAN)]
    assert_rows(
        events.compute_hourly_trade_costs(*feeds(trades, prices)).drop("hour_start"),
        [(1, 2, 1, 4.0, 7.0, 2.0)],
    )


def test_late_data_corrects_stored_rows_after_failure_and_retry(spark, root, feeds):
    def read_trade_bids():
        return (
            ForwardFilledEventTable(spark, root)
            .read()
            .filter("event_kind = 'trade'")
            .select("seq", "bid", "revised")
        )

    trades = [
        (1, 1, DAY + 10, 9.0, 1.0),
        (2, 1, 2 * DAY, 9.0, 1.0),
        (3, None, DAY, 9.0, 1.0),
    ]
    ForwardFilledEventTable(spark, root).apply(
        *feeds(trades * 2, [(1, 1, 5, 1.0, 1.0)]), "monday"
    )
    late_feeds = feeds([(4, 1, DAY, 9.0, 1.0)], [(2, 1, DAY + 5, 2.0, None)])
    with stopping_at(Folder, "write_text"):
        ForwardFilledEventTable(spark, root).apply(*late_feeds, "tuesday")
    for _ in range(2):
        ForwardFilledEventTable(spark, root).apply(*late_feeds, "tuesday")
    assert_rows(
        read_trade_bids(),
        [(1, 2.0, True), (2, 2.0, True), (3, None, False), (4, 1.0, False)],
    )

    ForwardFilledEventTable(spark, root).apply(
        *feeds(prices=[(3, 1, DAY + 20, 1.0, None)]), "wednesday"
    )
    assert_rows(
        read_trade_bids(),
        [(1, 2.0, True), (2, 1.0, False), (3, None, False), (4, 1.0, False)],
    )


def test_late_instrument_does_not_widen_scan_for_other_instruments(
    spark, root, feeds, monkeypatch
):
    monkeypatch.setattr(increments, "NAMED_LATE_INSTRUMENTS", 2)
    table = ForwardFilledEventTable(spark, root)
    table.apply(
        *feeds(
            [
                (10 * day + n, n, day * DAY + 5, 1.0, 1.0)
                for day in range(6)
                for n in range(3)
            ]
        ),
        "history",
    )
    plans = []
    original_append = PartitionedTable.append

    def capture_plan_and_append(log, rows, tag):
        plans.append(physical_plan(rows))
        original_append(log, rows, tag)

    monkeypatch.setattr(PartitionedTable, "append", capture_plan_and_append)
    late_prices = [
        (1, 0, 2 * DAY, 7.0, None),
        (2, 1, 5 * DAY, 8.0, None),
        (3, 2, 5 * DAY, 9.0, None),
    ]
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        table.apply(*feeds(prices=late_prices), "late")
    assert re.search(
        rf"PartitionFilters: \[[^]]*= event\), \(day#\d+L >= {2 * DAY}\)", plans[0]
    )
    assert f"Or(GreaterThanOrEqual(ts_ms,{5 * DAY}),EqualTo(id,0))" in plans[0]
    expected_revised = [
        (20, 7.0),
        (30, 7.0),
        (40, 7.0),
        (50, 7.0),
        (51, 8.0),
        (52, 9.0),
    ]
    assert_rows(table.read().filter("revised").select("seq", "bid"), expected_revised)


def test_streaming_state_ignores_stale_values_and_recovers_from_failure(
    spark, root, feeds, monkeypatch
):
    def append_feeds(**rows):
        for name, df in zip(("trades", "prices"), feeds(**rows)):
            df.write.mode("append").parquet(f"{root}/{name}")

    def run_stream():
        streams = (
            spark.readStream.schema(TRADES_SCHEMA).parquet(f"{root}/trades"),
            spark.readStream.schema(PRICES_SCHEMA).parquet(f"{root}/prices"),
        )
        finish(start_market_state_stream(*streams, root))

    def append_then_fail(table, rows, tag):
        table.append(rows, tag)
        raise InterruptedError("stopped for the test")

    append_feeds(
        trades=[(1, 1, 50, 5.0, NAN), (2, None, 60, 1.0, 1.0)],
        prices=[(1, 2, 10, 1.0, 2.0)],
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(KeyedTable, "upsert", append_then_fail)
        run_stream()
    append_feeds(trades=[(3, 1, 40, 4.0, 7.0), (1, 1, 50, 5.0, NAN)])
    run_stream()
    assert_rows(
        get_state_table(spark, root).read(),
        [(1, 50, None, None, 5.0, 7.0), (2, 10, 1.0, 2.0, None, None)],
    )
