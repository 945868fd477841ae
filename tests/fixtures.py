"""Small hand-made raw tables with the awkward cases, written as Parquet to a fresh folder.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from salescope.sources import RAW_SCHEMAS


def _t(s):
    if s is None or s == "":
        return None
    return s if len(s) > 10 else s + " 00:00:00"


# id, company, closed, won, amount, created, pre_pitch, pitching, testing, price, negotiation, close
DEALS = [
    (1, 10, True, True, "1000", "2024-01-01", "2024-01-01", "2024-01-05", "2024-01-10", "2024-01-20",
     "2024-01-31 23:00:00", "2024-02-01 01:00:00"),
    (2, 10, True, True, " 3000 ", "2024-05-01", None, "2024-05-01", None, None, None, "2024-06-30 23:59:59"),
    (3, 20, True, False, "500.00", "2024-06-01", None, "2024-06-01", None, "2024-06-25", "2024-06-21",
     "2024-07-01"),
    (4, 99, True, True, None, "2024-06-15", "2024-06-15", "2024-06-20", "2024-06-25", None, None, "2024-07-15"),
    (5, 30, False, False, "700", "2024-07-01", "2024-07-01", "2024-07-05", None, None, "2024-07-20", None),
    (6, 30, True, None, "200", "2024-07-10", None, None, None, None, None, "2024-08-09"),
    (7, 20, True, False, "900", "2024-03-01", "2024-03-01", None, None, None, None, "junk"),
    (8, 40, True, True, "2000", "2024-02-01", None, "2024-02-01", None, "2024-02-10", None, "2024-02-20"),
]

COMPANIES = [(10, "Germany", "Dental"), (20, "Germany", "Imaging"), (30, "France", "Imaging"),
             (40, "France", None)]

# event, user, time
EVENTS = [
    ("e1", "u1", "2024-11-30 23:59:59"), ("e2", "u1", "2024-12-01"), ("e3", "u1", "2024-12-20"),
    ("e4", "u1", "2025-02-10"), ("e5", "u1", "2025-03-01"), ("e6", "u2", "2024-11-05"),
    ("e7", "u2", "2025-01-05"), ("e8", "u3", "2024-11-10"), ("e9", "u4", "2025-02-01"),
    ("e10", "u4", "2025-03-02"), ("e11", "u5", "2025-03-03"), ("e12", None, "2024-10-01"),
    ("e13", "u6", "junk"),
]


def write_tables(spark) -> str:
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    deals = []
    for (i, comp, closed, won, amount, created, pp, pi, te, pr, ne, close) in DEALS:
        deals.append((i, f"Deal {i}", "Sales Pipeline", closed, won, amount, _t(close), _t(created), comp,
                      "newbusiness", "EUR", _t(pp), _t(pi), _t(te), _t(pr), _t(ne),
                      _t(close) if won else None, _t(close) if closed and won is False else None))
    companies = [(c, f"Company {c}", f"c{c}.example", ind, country, "11-50", dt.datetime(2023, 1, 1))
                 for c, country, ind in COMPANIES]
    received = dt.datetime(2025, 6, 1)
    events = [(e, "SearchExecuted", _t(t) if t != "junk" else t, u, "org_1", received, None)
              for e, u, t in EVENTS]
    contacts = [("1", "Ann", "Lee", "ann@x.example", "CTO", "customer", 10, "2024-01-01 00:00:00")]
    for name, rows in (("deals", deals), ("companies", companies), ("backend_events", events),
                       ("contacts", contacts)):
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(
            os.path.join(root, f"{name}.parquet"))
    return root
