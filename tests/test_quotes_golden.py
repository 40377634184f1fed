"""The level-1 rule on a hand-traced parity feed and on edge cases of the book.

Every case is its own instrument of one feed, so a single run covers them all.
"""

import pytest

from bookline.operators.quotes import l1_quotes
from bookline.operators.validation import clean_events
from tests.feeds import action, feed, quotes_text, row

PARITY = [
    "add BUY 101 99 10",
    "add SELL 201 101 5",
    "add BUY 102 99.5 7",
    "add BUY 103 98 3",
    "add SELL 202 100.5 8",
    "update BUY 103 98.5 4",
    "trade SELL 202 100.5 3",
    "delete BUY 102",
    "delete BUY 103",
    "delete SELL 202",
]

PARITY_QUOTES = [
    "2: 99 101 10 5",
    "3: 99.5 101 7 5",
    "5: 99.5 100.5 7 8",
    "8: 99 100.5 10 8",
    "10: 99 101 10 5",
]

OPEN = ["add BUY 101 99 10", "add SELL 201 101 5"]

CASES = [
    ("deep book", ["add BUY 102 98 1", "add BUY 103 97 1", "add BUY 104 96 1", "delete BUY 101", "delete BUY 102"],
     ["6: 98 101 1 5", "7: 97 101 1 5"]),
    ("best amended", ["update BUY 101 99.5 4"], ["3: 99.5 101 4 5"]),
    ("best demoted", ["add BUY 102 98 1", "update BUY 101 97 10"], ["4: 98 101 1 5"]),
    ("promoted", ["add BUY 102 98 1", "update BUY 102 100 2"], ["4: 100 101 2 5"]),
    ("ask amended", ["add SELL 202 102 1", "update SELL 202 103 1", "add BUY 102 100 2"], ["5: 100 101 2 5"]),
    ("empty side", ["delete SELL 201", "update BUY 101 99.5 4", "add SELL 202 102 1"], ["5: 99.5 102 4 1"]),
    ("price tie", ["add BUY 102 99 3", "delete BUY 101"], ["4: 99 101 3 5"]),
    ("repeated id", ["add BUY 101 98 1"], ["3: 98 101 1 5"]),
    ("null id", ["delete BUY NULL", "add SELL 202 100 1"], ["4: 99 100 10 1"]),
    ("full fill ignored", ["trade SELL 201 101 5", "add BUY 102 100 1"], ["4: 100 101 1 5"]),
    ("unknown delete", ["delete BUY 999"], []),
    ("wrong-side delete", ["delete SELL 101"], []),
    ("crossed book", ["add BUY 102 102 1"], ["3: 102 101 1 5"]),
    ("update inserts", ["update BUY 102 98 1", "delete BUY 101"], ["4: 98 101 1 5"]),
    ("side refills", ["delete SELL 201", "add SELL 202 101 5"], ["4: 99 101 10 5"]),
    ("equal price add", ["add BUY 102 99 7"], []),
]


def _code(name):
    return name.replace(" ", "_").replace("-", "_").upper()


@pytest.fixture(scope="module")
def results(spark):
    rows = [action(i + 1, t, "PARITY") for i, t in enumerate(PARITY)]
    for name, lines, _ in CASES:
        rows += [action(i + 1, t, _code(name)) for i, t in enumerate(OPEN + lines)]
    # One row holding an add and a delete of the best bid: the add applies first.
    rows += [
        row(1, "MULTI", add_side="BUY", add_order_id=101, add_price=99.0, add_qty=10.0),
        row(2, "MULTI", add_side="SELL", add_order_id=201, add_price=101.0, add_qty=5.0),
        row(3, "MULTI", add_side="BUY", add_order_id=102, add_price=98.0, add_qty=1.0,
            delete_side="BUY", delete_order_id=101),
    ]
    out = l1_quotes(clean_events(feed(spark, rows)))
    by_name = {}
    for r in out.collect():
        by_name.setdefault(r.instrument, []).append(r)
    return {k: quotes_text(v) for k, v in by_name.items()}


def test_parity_feed(results):
    assert results["PARITY"] == PARITY_QUOTES


@pytest.mark.parametrize("name,lines,expected", CASES, ids=[c[0] for c in CASES])
def test_edge_cases(results, name, lines, expected):
    assert results.get(_code(name), [])[1:] == expected


def test_multi_action_row(results):
    assert results["MULTI"] == ["2: 99 101 10 5", "3: 98 101 1 5"]
