"""Fixed schemas of the feed, the book and the quote history."""

from pyspark.sql import types as T

# The sixteen feed columns of a level-3 row, in delivery order.
FEED_COLUMNS = [
    "seq_num",
    "add_order_id", "add_side", "add_price", "add_qty",
    "update_order_id", "update_side", "update_price", "update_qty",
    "delete_order_id", "delete_side",
    "trade_order_id", "trade_side", "trade_price", "trade_qty",
    "time",
]

# Two rows are copies of one event when they agree on all of these.
COPY_KEY = ["instrument"] + FEED_COLUMNS

# The four action groups of a feed row, by column prefix.
ACTIONS = ["add", "update", "delete", "trade"]

SIDES = ("BUY", "SELL")

# Columns of a delivered CSV file, in header order: the feed columns, then the instrument.
CSV_COLUMNS = FEED_COLUMNS + ["instrument"]


def _feed_field(name: str, trade_id_type: T.DataType) -> T.StructField:
    if name == "trade_order_id":
        return T.StructField(name, trade_id_type, True)
    if name == "seq_num" or name.endswith("_order_id"):
        return T.StructField(name, T.LongType(), True)
    if name.endswith("_price") or name.endswith("_qty"):
        return T.StructField(name, T.DoubleType(), True)
    return T.StructField(name, T.StringType(), True)


# Typed feed table as the reader delivers it (trade ids are doubles, as in the feed's schema).
L3_EVENTS = T.StructType(
    [_feed_field("seq_num", T.LongType()), T.StructField("instrument", T.StringType(), True)]
    + [_feed_field(c, T.DoubleType()) for c in FEED_COLUMNS[1:]]
    + [
        T.StructField("bad_record", T.StringType(), True),
        T.StructField("shard", T.IntegerType(), True),
        T.StructField("recv_ts", T.TimestampType(), True),
    ]
)

# Level-1 quote rows.
QUOTE_COLUMNS = ["instrument", "seq_num", "time", "bid_price", "ask_price", "bid_size", "ask_size"]

# Opening-book rows (also the layout of the closing snapshot).
BOOK_ENTRY_COLUMNS = ["instrument", "side", "time", "price", "size", "order_id", "seq_num"]

# Column types of the published quote table in the database.
DB_QUOTE_TYPES = {
    "instrument": "varchar(255)",
    "time": "varchar(255)",
    "bid_price": "decimal(6,2)",
    "ask_price": "decimal(6,2)",
    "bid_size": "integer",
    "ask_size": "integer",
    "seq_num": "bigint",
}
DB_QUOTE_COLUMNS = list(DB_QUOTE_TYPES)
