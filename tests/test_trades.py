"""Trade reports and version priorities on small cases worked out by hand."""

from pyspark.sql import functions as F
from bookline.operators.arrivals import shard_order_report
from bookline.operators.book import _start_of, prioritized
from bookline.operators.quotes import l1_quotes
from tests.feeds import action, feed, row


def test_shards_report_copies_and_rows_out_of_order(spark):
    first, second = row(1), row(2)
    late = dict(row(1, time="other"), recv_ts=row(3)["recv_ts"])
    again = dict(first, recv_ts=row(4)["recv_ts"])
    unnumbered = dict(row(None), recv_ts=row(5)["recv_ts"])
    got = shard_order_report(feed(spark, [first, second, late, again, unnumbered]))
    assert [tuple(r) for r in got.collect()] == [(0, 5, 1, 1)]


def test_priorities_hold_long_sessions(spark):
    events = 1 << 50
    versions = spark.createDataFrame(
        [("X", "BUY", 99.0, events - 1, events, 2), ("X", "BUY", 98.0, 0, events, 0), ("X", "BUY", 99.0, 7, events, 0)],
        "instrument string, side string, price double, pos_from long, positions long, tie long",
    )
    best = prioritized(versions, versions.withColumn("action", F.lit("add"))).withColumn("start", _start_of(F.col("prio")))
    assert [(r.price, r.start) for r in best.orderBy("prio").collect()] == [(99.0, 28), (99.0, 4 * (events - 1) + 2), (98.0, 0)]
