"""Small hand-written feeds with the awkward cases the domain rules must handle."""

from datetime import date, datetime

from lookupforge.sources.feeds import FEED_SCHEMAS


def d(month: int, day: int) -> date:
    return date(2024, month, day)


def ts(month: int, day: int) -> datetime:
    return datetime(2024, month, day, 12, 0, 0)


def edge_feeds(spark) -> dict:
    """Orders A..F: A has two versions, B sits on the window's first day, C one
    day before it, D has only a differently cased closed ticket, E has no
    customer, F has no date, and one row has no key."""
    orders = [("A", "c1", d(4, 1), "new", 10.0, ts(4, 1)),
              ("A", "c1", d(4, 5), "paid", 12.0, ts(4, 5)),
              ("B", "c2", d(1, 31), "new", 5.0, ts(1, 31)),
              ("C", "c1", d(1, 30), "new", 7.0, ts(1, 30)),
              ("D", "c9", d(5, 15), "new", float("nan"), ts(5, 15)),
              ("E", None, d(3, 1), "new", None, ts(3, 1)),
              ("F", "c1", None, "new", 1.0, ts(4, 2)),
              (None, "c1", d(4, 1), "new", 1.0, ts(4, 1))]
    customers = [("c1", "Ann", "ann@x.test", "bronze", d(1, 1), ts(1, 1)),
                 ("c1", "Ann", "ann@x.test", "gold", d(1, 1), ts(3, 1)),
                 ("c1", "Ann", "ann@x.test", "silver", d(1, 1), None),
                 ("c2", "Bo", "bo@x.test", "silver", d(1, 1), ts(1, 1)),
                 ("c2", "Bo", None, None, d(1, 1), ts(2, 1)),
                 (None, "Nobody", None, "gold", d(1, 1), ts(1, 1))]
    lines = [("A", 1, "p1", 2, 1.0), ("A", 2, "p1", 3, 1.0), ("A", 3, "p2", None, 1.0),
             ("B", 1, None, None, 1.0), ("C", 1, "p1", 1, 1.0), (None, 1, "p1", 1, 1.0)]
    scans = [(1, "A", "Kestrel", "T1", d(4, 7), "sent", ts(4, 7), ts(4, 7)),
             (2, "A", "Kestrel", "T1", d(4, 6), "delivered", ts(4, 9), ts(4, 9)),
             (3, "B", "Kestrel", "T2", d(2, 1), "sent", None, ts(2, 1))]
    tickets = [("t1", "A", "c1", "open", ts(4, 6), "s", None),
               ("t2", "A", "c1", "pending", ts(4, 8), "s", None),
               ("t3", "A", "c1", "closed", ts(4, 20), "s", None),
               ("t4", "B", "c2", "closed", ts(2, 2), "s", None),
               ("t5", "B", "c2", None, ts(2, 3), "s", None),
               ("t6", "D", "c9", "Closed", ts(5, 16), "s", None)]
    data = {"order_feed": orders, "customer_feed": customers, "order_lines": lines,
            "shipment_scans": scans, "support_tickets": tickets}
    return {name: spark.createDataFrame(rows, FEED_SCHEMAS[name]) for name, rows in data.items()}
