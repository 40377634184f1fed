"""The distributed quote plans against a naive per-instrument model on random books."""

import random

import pytest
from pyspark.sql import functions as F
from bookline.operators.book import best_around, book_state
from bookline.operators.quotes import emit_quotes, l1_quotes, quotes_from_points
from bookline.operators.validation import clean_events
from bookline.schemas import L3_EVENTS
from tests import book_model, feeds
from tests.random_feeds import by_instrument, random_rows


@pytest.fixture(scope="module")
def rows():
    return random_rows()


@pytest.fixture(scope="module")
def feed(spark, rows):
    return spark.createDataFrame(rows, L3_EVENTS)


def _spark_quotes(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.instrument, []).append((r.seq_num, r.bid_price, r.ask_price, r.bid_size, r.ask_size))
    return {k: sorted(v) for k, v in out.items()}


def _model(rows, mode, opening=None):
    out = {}
    for name, book_rows in by_instrument(rows).items():
        q = book_model.quotes(book_rows, mode, (opening or {}).get(name, ()))
        if q:
            out[name] = q
    return out


def test_result_does_not_depend_on_row_order_or_partitions(spark, rows):
    shuffled = list(rows)
    random.Random(11).shuffle(shuffled)
    df = spark.createDataFrame(shuffled, L3_EVENTS).repartition(7)
    assert _spark_quotes(l1_quotes(clean_events(df))) == _model(rows, "book")


def test_tiny_buckets_and_a_hot_instrument_match_model(spark):
    # One instrument holds most rows; 3-bit buckets split every key into many buckets.
    rows = random_rows(seed=31, instruments=1, rows_per=600) + random_rows(seed=32, instruments=5, rows_per=20)
    for r in rows[600:]:
        r["instrument"] = "C" + r["instrument"]
    df = spark.createDataFrame(rows, L3_EVENTS)
    ev, acts, versions = book_state(clean_events(df), bits=3)
    got = _spark_quotes(quotes_from_points(ev, ev, acts, versions))
    assert got == _model(rows, "book")


def test_orders_resting_over_many_chunks_match_model(spark):
    rows = random_rows(seed=33, instruments=2, rows_per=400)
    ev, _, versions = book_state(clean_events(spark.createDataFrame(rows, L3_EVENTS)))
    for bits in (1, 4):
        best = best_around(ev, versions, carry=["seq_num", "time"], bits=bits)
        assert _spark_quotes(emit_quotes(best)) == _model(rows, "book")


def test_clean_events_are_numbered_after_a_single_shuffle_of_the_feed(feed):
    plan = clean_events(feed)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_versions_are_found_with_one_shuffle_of_the_actions(spark, scratch):
    rows = random_rows(seed=34, instruments=3, rows_per=50)
    _, _, versions = book_state(clean_events(spark.createDataFrame(rows, L3_EVENTS)), stage_to=f"{scratch}/events")
    assert versions._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_events_with_far_apart_numbers_stay_together(spark):
    # Numbers count all instruments' events, so a small instrument's are far apart in a long feed.
    rows = [feeds.action(i << 20, f"add BUY {i} 99 10") for i in range(20)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = clean_events(feeds.feed(spark, rows)).select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert tasks == 1
