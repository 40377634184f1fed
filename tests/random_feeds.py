"""Seeded random feeds: many small independent books in one DataFrame."""

import datetime as dt
import random

from bookline.schemas import L3_EVENTS

BASE = dt.datetime(2026, 3, 2, 8, 0, 0)


def _empty(seq, instrument):
    r = {f.name: None for f in L3_EVENTS.fields}
    r.update(seq_num=seq, instrument=instrument, shard=seq % 4)
    r["time"] = (BASE + dt.timedelta(seconds=seq)).strftime("%Y-%m-%d %H:%M:%S.%f")
    r["recv_ts"] = BASE + dt.timedelta(seconds=seq, milliseconds=3)
    return r


def random_rows(seed=7, instruments=40, rows_per=60, ids=6):
    """Valid rows for `instruments` books. Ids come from a small pool, prices from a coarse
    grid (so ties and re-adds are common), and some rows hold several actions."""
    rng = random.Random(seed)
    out = []
    seq = 1000
    for i in range(instruments):
        name = f"R{i:03d}.T"
        for _ in range(rows_per):
            seq += rng.choice([1, 1, 2, 7, 100])
            r = _empty(seq, name)
            kinds = rng.sample(["add", "update", "delete", "trade"], k=rng.choice([1, 1, 1, 2, 3]))
            for k in kinds:
                side = rng.choice(["BUY", "SELL"])
                oid = rng.randint(1, ids)
                r[f"{k}_side"] = side
                r[f"{k}_order_id"] = float(oid) if k == "trade" else oid
                if k in ("add", "update"):
                    base = 100.0 if side == "BUY" else 101.0
                    r[f"{k}_price"] = base + rng.choice([-1.0, -0.5, 0.0, 0.5, 1.0])
                    r[f"{k}_qty"] = float(rng.choice([1, 2, 3, 5, 10]))
                if k == "trade":
                    r["trade_price"] = 100.5
                    r["trade_qty"] = float(rng.choice([1, 2, 5, 20]))
            out.append(r)
    return out


def by_instrument(rows):
    books = {}
    for r in rows:
        clean = dict(r)
        if clean["trade_order_id"] is not None:
            clean["trade_order_id"] = int(clean["trade_order_id"])
        books.setdefault(r["instrument"], []).append(clean)
    return books
