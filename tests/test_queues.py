"""Queue positions, sweep costs, decayed mid prices and replacement chains against plain walks."""

import math
import random

import pytest

from bookline.operators.book import book_state
from bookline.operators.chains import chain_starts, replace_chains
from bookline.operators.validation import clean_events
from tests.feeds import action, feed


def _queues(rows):
    """(seq_num, orders ahead, size ahead) of each trade of a resting order, by replaying the rows."""
    book, found = {}, []
    for r in sorted(rows, key=lambda r: r["seq_num"]):
        traded = (r["trade_side"], r["trade_order_id"])
        if traded in book:
            price, start, _ = book[traded]
            ahead = [
                size for (side, oid), (other, since, size) in book.items()
                if side == traded[0] and other == price and (since, oid) < (start, traded[1])
            ]
            found.append((r["seq_num"], len(ahead), sum(ahead)))
        for kind in ("add", "delete", "update"):
            order = (r[f"{kind}_side"], r[f"{kind}_order_id"])
            if order[0] and kind == "delete":
                book.pop(order, None)
            elif order[0]:
                book[order] = (r[f"{kind}_price"], r["seq_num"], r[f"{kind}_qty"])
    return found


def test_replaced_orders_form_chains(spark, scratch):
    _, actions, _ = book_state(clean_events(feed(spark, [
        action(1, "add BUY 1 99 5"), action(2, "delete BUY 1"), action(3, "add BUY 2 98 5"), action(4, "add BUY 3 97 5"),
        action(5, "delete BUY 2"), action(6, "add BUY 1 99 5"),  # a reused id is another order
        action(7, "delete BUY 3"), action(9, "add BUY 4 99 5"),  # too late
        action(10, "add SELL 5 101 5"), action(11, "delete SELL 5"), action(12, "add SELL 5 101 5"),  # the same id
    ])))
    got = replace_chains(actions, f"{scratch}/run").orderBy("step").collect()
    assert [(r.chain_seq, r.chain_order_id, r.step, r.order_id, r.seq_num, r.chain_orders) for r in got] == [
        (1, 1, 0, 1, 1, 3), (1, 1, 1, 2, 3, 3), (1, 1, 2, 1, 6, 3),
    ]


def test_long_chains_take_few_rounds(spark, scratch):
    links = spark.range(1, 1000).selectExpr("'X' AS instrument", "id AS life", "id - 1 AS earlier")
    starts = chain_starts(links, f"{scratch}/links")
    assert starts.where("first != 0 OR steps != life").count() == 0 and starts.count() == 999
    assert chain_starts(links.where("life < 0"), f"{scratch}/none").count() == 0
