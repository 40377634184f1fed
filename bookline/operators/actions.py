"""Split feed rows into one row per action, and shape adds and updates into book entries.

The four action tests of a row are independent, so one row can hold several
actions. Within a row they apply in a fixed order; the default is add, delete,
update, with trades last (they do not change the book). `sub` records that order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookline.schemas import ACTIONS

# Order of the actions within one row when the book applies them.
BOOK_ORDER = {"add": 0, "delete": 1, "update": 2, "trade": 3}
# Order when trades reduce resting sizes: add, trade, delete, update.
TRADE_ORDER = {"add": 0, "trade": 1, "delete": 2, "update": 3}


def route_events(
    events: DataFrame,
    order: Mapping[str, int] = BOOK_ORDER,
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per (event, action) whose side is set.

    Columns: instrument, seq_num, time, action, side, order_id, price, qty, sub, plus
    `carry`. Delete rows have null price and qty; trade ids must already be whole numbers.
    """
    def one(a: str):
        has_values = a != "delete"
        return F.struct(
            F.lit(a).alias("action"),
            F.lit(order[a]).cast("int").alias("sub"),
            F.col(f"{a}_side").alias("side"),
            F.col(f"{a}_order_id").cast("bigint").alias("order_id"),
            (F.col(f"{a}_price") if has_values else F.lit(None).cast("double")).alias("price"),
            (F.col(f"{a}_qty") if has_values else F.lit(None).cast("double")).alias("qty"),
        )

    routed = events.select(
        "instrument", "seq_num", "time", *carry, F.inline(F.array(*[one(a) for a in ACTIONS]))
    ).filter(F.col("side").isNotNull())
    return routed.select(
        "instrument", "seq_num", "time", "action", "side", "order_id", "price", "qty", "sub", *carry
    )


def book_entries(actions: DataFrame) -> DataFrame:
    """Book entries (instrument, side, time, price, size, order_id, seq_num) of adds and updates."""
    return actions.filter(F.col("action").isin("add", "update")).select(
        "instrument", "side", "time", "price", F.col("qty").alias("size"), "order_id", "seq_num"
    )


def routed_actions_sql(events_sql: str) -> str:
    """Reference SQL (DuckDB) routing the events of `events_sql` into one row per action."""
    return f"""
WITH ev AS ({events_sql})
SELECT instrument, seq_num, time, 'add' AS action, 0 AS sub, add_side AS side, add_order_id AS order_id,
       add_price AS price, add_qty AS qty FROM ev WHERE add_side IS NOT NULL
UNION ALL
SELECT instrument, seq_num, time, 'delete', 1, delete_side, delete_order_id, NULL, NULL FROM ev
WHERE delete_side IS NOT NULL
UNION ALL
SELECT instrument, seq_num, time, 'update', 2, update_side, update_order_id, update_price, update_qty FROM ev
WHERE update_side IS NOT NULL
UNION ALL
SELECT instrument, seq_num, time, 'trade', 3, trade_side, trade_order_id, trade_price, trade_qty FROM ev
WHERE trade_side IS NOT NULL
"""
