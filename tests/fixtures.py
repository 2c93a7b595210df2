"""Small hand-built tables with the edge cases the jobs must get right."""

import datetime as dt

from casematch import schemas


def t(day: int, month: int = 1, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, month, day, hour)


EDGE_REQUESTS = [
    ("r01", "Open", "A", t(1)), ("r02", "open", "A", t(2)), ("r03", "OPEN", "A", t(3)),
    ("r04", "Closed", "B", t(4)), ("r05", "Closed", "C", t(3)), ("r06", "Open", "D", t(1)),
    ("r07", None, "E", t(1)), ("r08", "Open", None, t(1)), ("r09", "Open", "a", t(1)),
    ("r10", "Closed", "A", None), ("r11", "Closed", "", t(1)),
]
EDGE_CACHE = [("A", "001"), ("B", "001"), ("C", "002"), ("D", ""), ("E", None)]
EDGE_VIOLATIONS = [
    (1, "001", t(3)), (2, "001", t(5)), (3, "002", t(1)), (4, "", t(1, 2)), (5, None, t(1, 2)), (6, "001", None),
]


def edge_tables(spark):
    req = spark.createDataFrame(EDGE_REQUESTS, schemas.REQUESTS)
    cache = spark.createDataFrame([(a, p, t(1), t(1)) for a, p in EDGE_CACHE], schemas.ADDRESS_CACHE)
    vio = spark.createDataFrame(EDGE_VIOLATIONS, schemas.VIOLATIONS)
    return req, cache, vio
