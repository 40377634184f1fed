"""A deliberately naive, single-machine model of one instrument's book, used as a test oracle.

It replays rows one by one with plain dictionaries and recomputes the best order of each
side from scratch after every row; nothing is shared with the library's distributed plan.
"""

import math

BOOK_ORDER = ("add", "delete", "update")
TRADE_ORDER = ("add", "trade", "delete", "update")


def _best(book, side):
    live = [(k, v) for k, v in book.items() if k[0] == side]
    if not live:
        return None
    sign = -1 if side == "BUY" else 1
    return min(live, key=lambda kv: (sign * kv[1]["price"], kv[1]["start"]))


def quotes(rows, mode="book", opening=()):
    """Quotes of one instrument's valid rows (dicts with the feed columns), in seq_num order.

    mode: 'book' (one order's size), 'level' (size summed at the best price) or 'trades'
    (trades reduce sizes). `opening` holds (side, order_id, price, size, seq_num) orders
    resting before the first row.
    """
    book = {}
    piece = 0
    for side, oid, price, size, seq in opening:
        book[(side, oid)] = {"price": price, "size": size, "start": (-1, seq), "piece": 0}
    order = TRADE_ORDER if mode == "trades" else BOOK_ORDER
    tie = {a: i for i, a in enumerate(order)}

    def state():
        if mode == "level":
            out = []
            for side in ("BUY", "SELL"):
                prices = [v["price"] for k, v in book.items() if k[0] == side]
                if not prices:
                    out.append(None)
                    continue
                p = max(prices) if side == "BUY" else min(prices)
                out.append((p, sum(v["size"] for k, v in book.items() if k[0] == side and v["price"] == p)))
            return tuple(out)
        out = []
        for side in ("BUY", "SELL"):
            b = _best(book, side)
            out.append(None if b is None else (b[0], b[1]["start"], b[1]["piece"], b[1]["price"], b[1]["size"]))
        return tuple(out)

    before = state()
    result = []
    for r in sorted(rows, key=lambda r: r["seq_num"]):
        seq = r["seq_num"]
        for a in order:
            side = r.get(f"{a}_side")
            if side is None:
                continue
            oid = r[f"{a}_order_id"]
            if a == "delete":
                book.pop((side, oid), None)
            elif a == "trade":
                qty = r.get("trade_qty")
                cur = book.get((side, oid))
                if cur is None or qty is None or not math.isfinite(qty) or qty <= 0:
                    continue
                left = cur["size"] - qty
                if left > 0:
                    piece += 1
                    book[(side, oid)] = dict(cur, size=left, piece=piece)
                else:
                    del book[(side, oid)]
            else:
                book[(side, oid)] = {
                    "price": r[f"{a}_price"], "size": r[f"{a}_qty"], "start": (seq, tie[a]), "piece": 0,
                }
        after = state()
        bid, ask = after
        if bid is not None and ask is not None and after != before:
            if mode == "level":
                result.append((seq, bid[0], ask[0], bid[1], ask[1]))
            else:
                result.append((seq, bid[3], ask[3], bid[4], ask[4]))
        before = after
    return result
