"""Level-1 quotes: the history of best bid and offer changes of every book.

The rule: an event emits a quote when both sides have a best version after it
and either best version differs from the one just before it. The quote carries
the event's instrument, seq_num and time with the best versions' prices and
sizes (one order's quantity). Crossed books are quoted as they stand; trades do
not change the book.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookline.operators.book import (
    best_after_events_sql,
    best_around,
    book_state,
)
from bookline.operators.validation import CLEAN_EVENTS_SQL
from bookline.schemas import QUOTE_COLUMNS


def _changed(after: str, before: str) -> Column:
    return ~F.col(after).eqNullSafe(F.col(before))


def emitted(best: DataFrame) -> DataFrame:
    """Rows of `best_around` output where both sides are set and a best version changed."""
    both = F.col("bid_after").isNotNull() & F.col("ask_after").isNotNull()
    changed = _changed("bid_after", "bid_before") | _changed("ask_after", "ask_before")
    return best.filter(both & changed)


def emit_quotes(best: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Quotes from `best_around` output."""
    return emitted(best).select(
        "instrument",
        "seq_num",
        "time",
        F.col("bid_after.price").alias("bid_price"),
        F.col("ask_after.price").alias("ask_price"),
        F.col("bid_after.size").alias("bid_size"),
        F.col("ask_after.size").alias("ask_size"),
        *extra,
    )


def quotes_from_points(
    points: DataFrame, events: DataFrame, actions: DataFrame, versions: DataFrame, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Quotes at `points` (positioned events) of the books given by `versions`."""
    return emit_quotes(best_around(points, versions, carry=["seq_num", "time", *extra]), extra)


def l1_quotes(events: DataFrame, stage_to: str | None = None) -> DataFrame:
    """Each instrument's level-1 history from its clean events (see `clean_events`).

    Columns: instrument, seq_num, time, bid_price, ask_price, bid_size, ask_size. With
    `stage_to`, the positioned events are written there once (see `book.stage`).
    """
    ev, acts, versions = book_state(events, stage_to=stage_to)
    return quotes_from_points(ev, ev, acts, versions)


TRIGGER_SIDES = ("add_side", "update_side", "delete_side")


def l1_quotes_with_trigger(events: DataFrame, stage_to: str | None = None) -> DataFrame:
    """Quotes with the triggering row's add, update and delete sides, for splitting by case."""
    ev, acts, versions = book_state(events, stage_to=stage_to)
    return quotes_from_points(ev, ev, acts, versions, extra=TRIGGER_SIDES)


def quotes_by_trigger(quotes_with_trigger: DataFrame, action: str, side: str) -> DataFrame:
    """Quotes whose triggering row holds `action` ('add', 'update' or 'delete') on `side`.

    A row with several actions can appear under several cases.
    """
    return quotes_with_trigger.filter(F.col(f"{action}_side") == side).select(*QUOTE_COLUMNS)


def l1_quotes_sql(events_sql: str) -> str:
    """Reference SQL (DuckDB) for the quotes of the events of `events_sql`: the best versions
    after each event by a range join, compared with those after the previous event."""
    return f"""
WITH b AS ({best_after_events_sql(events_sql)}),
c AS (
  SELECT *,
    lag(struct_pack(o := bid_order_id, f := bid_from, s := bid_sub)) OVER w AS prev_bid,
    lag(struct_pack(o := ask_order_id, f := ask_from, s := ask_sub)) OVER w AS prev_ask
  FROM b
  WINDOW w AS (PARTITION BY instrument ORDER BY seq_num)
)
SELECT instrument, seq_num, time, bid_price, ask_price, bid_size, ask_size
FROM c
WHERE bid_order_id IS NOT NULL AND ask_order_id IS NOT NULL
  AND (prev_bid IS NULL OR prev_ask IS NULL
       OR struct_pack(o := bid_order_id, f := bid_from, s := bid_sub) IS DISTINCT FROM prev_bid
       OR struct_pack(o := ask_order_id, f := ask_from, s := ask_sub) IS DISTINCT FROM prev_ask)
"""


# Reference SQL (DuckDB) for the quotes over the clean events of `l3_events`.
L1_QUOTES_SQL = l1_quotes_sql(CLEAN_EVENTS_SQL)


def quotes_by_trigger_sql(action: str, side: str) -> str:
    """Reference SQL (DuckDB) for the quotes whose triggering row holds `action` on `side`."""
    return f"""
SELECT q.* FROM ({L1_QUOTES_SQL}) q
JOIN ({CLEAN_EVENTS_SQL}) e ON e.instrument = q.instrument AND e.seq_num = q.seq_num
WHERE e.{action}_side = '{side}'
"""
