"""Small hand-made feeds for tests: compact action notation turned into feed rows."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from bookline.schemas import L3_EVENTS

BASE = dt.datetime(2024, 1, 2, 9, 0, 0)


def row(seq, instrument="X", **cols):
    r = {f.name: None for f in L3_EVENTS.fields}
    r.update(seq_num=seq, instrument=instrument, shard=0)
    r["time"] = (BASE + dt.timedelta(seconds=seq)).strftime("%Y-%m-%d %H:%M:%S.%f") if seq is not None else None
    r["recv_ts"] = BASE + dt.timedelta(seconds=seq or 0)
    r.update(cols)
    return r


def action(seq, text, instrument="X"):
    """One row from 'add BUY 101 99 10', 'update SELL 7 100 2', 'delete BUY 101' or 'trade SELL 201 101 5'."""
    parts = text.split()
    kind, side = parts[0], parts[1]
    oid = None if parts[2] == "NULL" else int(parts[2])
    cols = {f"{kind}_side": side, f"{kind}_order_id": float(oid) if kind == "trade" and oid is not None else oid}
    if kind != "delete" and len(parts) > 3:
        cols[f"{kind}_price"] = float(parts[3])
        cols[f"{kind}_qty"] = float(parts[4])
    return row(seq, instrument, **cols)


def feed(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, L3_EVENTS)


def script(spark: SparkSession, lines, instrument="X", start=1):
    """A feed with one action per row, seq_num from `start` upward."""
    return feed(spark, [action(start + i, t, instrument) for i, t in enumerate(lines)])


def quotes_text(rows):
    """Quotes (a DataFrame or collected rows) as 'seq: bid ask bid_size ask_size' strings, in seq order."""
    if hasattr(rows, "collect"):
        rows = rows.collect()
    out = []
    for r in sorted(rows, key=lambda r: (r.instrument, r.seq_num)):
        def fmt(v):
            return "NULL" if v is None else f"{v:g}"
        out.append(f"{r.seq_num}: {fmt(r.bid_price)} {fmt(r.ask_price)} {fmt(r.bid_size)} {fmt(r.ask_size)}")
    return out
