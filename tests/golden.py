"""Hand-made trades and quotes with every report case, and their expected rows.

All rows are invented for these tests.  Expected values were worked out by hand
from the report rules.
"""

import datetime as dt
from decimal import Decimal

from tradelake.schemas import QUOTES, TRADES

D29, D30, N02 = dt.date(2020, 10, 29), dt.date(2020, 10, 30), dt.date(2020, 11, 2)
T0 = dt.datetime(2020, 10, 29, 16, 0)


def _d(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


TRADE_ROWS = [
    # broker, stock, date, seq, price, buy, sell
    ("B001", "2330", D29, 1, "100.00", 2000, 0),
    ("B001", "2330", D29, 2, "103.00", 1000, 1000),
    ("B002", "2330", D29, 3, "100.00", 1000, 0),
    ("B002", "2330", D29, 4, "102.00", 0, 3000),
    ("B003", "2330", D29, 5, "100.00", 1000, 0),
    ("B003", "2330", D29, 6, "105.00", 0, 1000),
    ("B004", "2330", D29, 7, "101.50", 0, 500),
    ("B005", "2330", D29, 8, "100.00", 0, 0),
    ("B006", "2330", D29, 9, "100.00", None, 100),
    ("B001", "0050", D29, 1, "50.25", 1000, 0),
    ("B001", "1101", D29, 1, "40.00", 100, 0),
    ("B001", "9999", D29, 1, "10.00", 100, 0),
    ("B001", "2330", D30, 1, "104.00", 1000, 0),
    ("B001", "2330", D30, 2, "104.50", 2000, 0),
    ("B001", "2330", N02, 1, "107.00", 0, 4000),
]

QUOTE_ROWS = [
    # stock, date, volume, turnover, open, high, low, close, change, count
    ("2330", D29, 5600, 574750, "100.00", "105.00", "100.00", "104.00", "4.00", 9),
    ("0050", D29, 2000, 99250, "50.00", "50.25", "49.00", "49.00", "-1.00", 3),
    ("1101", D29, 100, 4000, None, None, None, None, "0.00", 1),
    ("2317", D29, 2000, 161000, "80.00", "81.00", "80.00", "81.00", "1.00", 2),
    ("2330", D30, 4000, 418000, "104.00", "105.00", "104.00", "105.00", "1.00", 3),
    ("2330", N02, 5000, 534000, "106.00", "107.00", "106.00", "107.00", "2.00", 2),
]

# stock, broker, date, open, close, B, C, S, R, N, avg_b, avg_s, realized, unrealized, total, return
EXPECTED_REPORT = [
    ("0050", "B001", D29, 50, 49, 1000, 50250, 0, 0, 1000, 50.25, 0, 0, -1250, -1250, -0.02),
    ("1101", "B001", D29, None, None, 100, 4000, 0, 0, 100, 40, 0, 0, None, None, None),
    ("2330", "B001", D29, 100, 104, 3000, 303000, 1000, 103000, 2000, 101, 103, 103000, 6000, 109000, 0.36),
    ("2330", "B001", D30, 104, 105, 3000, 313000, 0, 0, 3000, 104.33, 0, 0, 2000, 2000, 0.01),
    ("2330", "B001", N02, 106, 107, 0, 0, 4000, 428000, -4000, 0, 107, 428000, 0, 428000, None),
    ("2330", "B002", D29, 100, 104, 1000, 100000, 3000, 306000, -2000, 100, 102, 206000, 0, 206000, 0.69),
    ("2330", "B003", D29, 100, 104, 1000, 100000, 1000, 105000, 0, 100, 105, 5000, 0, 5000, 0.05),
    ("2330", "B004", D29, 100, 104, 0, 0, 500, 50750, -500, 0, 101.5, 50750, 0, 50750, None),
    ("2330", "B005", D29, 100, 104, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, None),
]


def trades_df(spark, rows=TRADE_ROWS):
    data = [(b, s, d, n, _d(p), buy, sell, T0) for b, s, d, n, p, buy, sell in rows]
    return spark.createDataFrame(data, TRADES)


def quotes_df(spark, rows=QUOTE_ROWS):
    data = [
        (s, d, v, t, _d(o), _d(h), _d(lo), _d(c), _d(ch), n, T0)
        for s, d, v, t, o, h, lo, c, ch, n in rows
    ]
    return spark.createDataFrame(data, QUOTES)


def expected_report():
    out = []
    for row in EXPECTED_REPORT:
        s, b, d, o, c, tb, tc, ts, tr, n, ab, asl, rp, up, tp, rr = row
        out.append(
            (s, b, d, _d(o), _d(c), tb, _d(tc), ts, _d(tr), n, _d(ab), _d(asl), _d(rp), _d(up), _d(tp), _d(rr))
        )
    return out
