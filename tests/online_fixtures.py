"""Small hand-made inputs for the online score, built as the stored tables look.

All ids, scores and times are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pickwise import schemas

# Similarity edges, each listed in both directions.
EDGES = [
    (1, 2, 0.95), (1, 10, 0.9), (1, 11, 0.8), (1, 12, 0.7), (2, 10, 0.5),
    (3, 10, 0.6), (3, 11, 0.5), (4, 11, 0.45), (4, 12, 0.4),
]
NO_EDGE_PRODUCTS = list(range(100, 119))


def product_similars(spark):
    lists: dict[int, list[tuple[int, float]]] = {}
    for a, b, s in EDGES:
        lists.setdefault(a, []).append((b, s))
        lists.setdefault(b, []).append((a, s))
    rows = [(p, sorted(v, key=lambda e: -e[1])) for p, v in lists.items()]
    return spark.createDataFrame(rows, schemas.PRODUCT_SIMILARS)


def messages(spark, values, first_offset=0):
    t0 = dt.datetime(2024, 12, 20, tzinfo=dt.timezone.utc)
    rows = [
        (first_offset + i, 0, t0 + dt.timedelta(seconds=first_offset + i), v) for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, schemas.RATING_MESSAGES)


# User 7 rates four products; product 1, the newest, is the trigger.
USER7 = ["7|4|1.0|100", "7|3|3.0|200", "7|2|4.0|300", "7|1|5.0|400"]
# User 8's newest event; the rest of the window comes from the cache.
USER8 = ["8|1|5.0|1000"]
USER8_CACHE = [f"{p}:3.0" for p in NO_EDGE_PRODUCTS] + ["2:4.0", "3:1.0"]


def history(spark, lists=None):
    rows = lists if lists is not None else [("userId:8", USER8_CACHE)]
    return spark.createDataFrame(rows, schemas.HISTORY_LISTS)


def ratings(spark):
    rated = [(8, p, 3.0, 50) for p in NO_EDGE_PRODUCTS + [2, 3]]
    return spark.createDataFrame(rated, schemas.RATINGS)
